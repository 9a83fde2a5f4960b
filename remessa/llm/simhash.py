"""Near-duplicate documents by SimHash fingerprints, joined as a binary trie.

A fingerprint has 64 bits; a bit is set where more than half of the document's
word shingles set it in their hash. Two fingerprints are linked when at most
``max_bits`` bits differ, and a group of near copies is a connected component.

The join traverses a binary trie of the fingerprints with itself: a pair of nodes
carries the bits in which their prefixes already differ, and is dropped as soon as
these exceed the error budget. Cut into ``max_bits + 1`` blocks, two linked
fingerprints agree on at least one whole block, so the trie is built once per block
with that block first, and each subtrie below a block value is joined on its own.
Subtries that hold many fingerprints are cut once more by the same argument.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remessa.llm.components import connected_components
from remessa.llm.words import byte_words

HASH_SEED = 42
BITS = 64
# Shingles whose bits are counted at once, and node pairs compared at once.
STEP = 1 << 16
# A subtrie with more fingerprints is cut again by the blocks of its other bits.
SUBTRIE_ROWS = 512


def text_fingerprint(text: bytes | None, shingle: int) -> int:
    """The SimHash of a UTF-8 text as a signed 64-bit number; 0 without words."""
    words = byte_words(text and text.lower())  # lower-cases A-Z only
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    last = min(shingle, len(words)) - 1
    spans = list(zip(starts, ends[last:]))
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(spans), STEP):
        hashes = b"".join([xxhash.xxh64_digest(line[a:b - 1], HASH_SEED) for a, b in spans[i:i + STEP]])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(spans)).tobytes(), "big", signed=True)


def fingerprint(text: str, shingle: int):
    """Column: the fingerprint of a text column as a long; 0 for NULL and for a text without words."""
    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t.as_buffer().to_pybytes() if t.is_valid else None, shingle)
                         for t in texts], pa.int64())
    return of(F.col(text))


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of the linked positions; a group's label is its smallest position."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return label
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label != (up := label[label])).any():
            label = up


def trie_groups(prints: np.ndarray, roots: np.ndarray, max_bits: int) -> np.ndarray:
    """Group labels of sorted distinct fingerprints, joined within each root's subtrie.

    ``roots`` holds the first position of every subtrie. A trie node is a range of
    positions; the bit where it branches is the highest one in which its first and
    last fingerprints differ. A pair of nodes whose members are all in one group
    already cannot add anything and is dropped, so a dense group costs no more than
    a few comparisons per member.
    """
    n = len(prints)
    label = np.arange(n)
    ends = np.append(roots[1:], n)
    stack = [np.stack([roots, ends, roots, ends])]
    while stack:
        pairs = stack.pop()
        if pairs.shape[1] > STEP:
            stack.append(pairs[:, STEP:])
            pairs = pairs[:, :STEP]
        steps = np.concatenate([[0], np.cumsum(label[1:] != label[:-1])])
        a, a_end, b, b_end = pairs
        done = (steps[a] == steps[a_end - 1]) & (steps[b] == steps[b_end - 1]) & (label[a] == label[b])
        a, a_end, b, b_end = pairs[:, ~done]
        wide_a, wide_b = prints[a] ^ prints[a_end - 1], prints[b] ^ prints[b_end - 1]
        below = np.maximum(wide_a, wide_b)
        for shift in (1, 2, 4, 8, 16, 32):
            below = below | (below >> np.uint64(shift))
        open_bits = np.bitwise_count(below).astype(np.uint64)
        near = np.bitwise_count((prints[a] ^ prints[b]) & ~below) <= max_bits
        leaf = near & (open_bits == 0)
        if leaf.any():
            label = _merge(label, a[leaf], b[leaf])
        near &= ~leaf
        a, a_end, b, b_end, below = a[near], a_end[near], b[near], b_end[near], below[near]
        if not len(a):
            continue
        # Branch the node that branches at the higher bit; of a node paired with itself, both sides.
        swap = wide_a[near] < wide_b[near]
        a, a_end, b, b_end = (np.where(swap, b, a), np.where(swap, b_end, a_end),
                              np.where(swap, a, b), np.where(swap, a_end, b_end))
        half = np.searchsorted(prints, (prints[a] & ~below) | (below ^ (below >> np.uint64(1))))
        same = a == b
        other = ~same
        # Nodes paired with themselves come first, so that dense groups are found before pairs across them.
        pairs = np.concatenate([
            np.stack([a[same], half[same], a[same], half[same]]),
            np.stack([half[same], a_end[same], half[same], a_end[same]]),
            np.stack([a[same], half[same], half[same], a_end[same]]),
            np.stack([a[other], half[other], b[other], b_end[other]]),
            np.stack([half[other], a_end[other], b[other], b_end[other]])], axis=1)
        stack.append(pairs)
    return label


def _blocks(width: int, count: int) -> list[tuple[int, int]]:
    """Cut ``width`` bits into ``count`` blocks, as (bits below the block, bits in it)."""
    cuts = [width * i // count for i in range(count + 1)]
    return [(low, high - low) for low, high in zip(cuts, cuts[1:])]


def _rotated(column: str, low: int, size: int, width: int) -> str:
    """SQL: the lowest ``width`` bits of a column, with one block of them moved to the top of these."""
    upper = width - low - size
    kept = f"({column} & {(1 << low) - 1})"
    above = f"(shiftrightunsigned({column}, {low + size}) & {(1 << upper) - 1})"
    block = f"(shiftrightunsigned({column}, {low}) & {(1 << size) - 1})"
    return f"(shiftleft({block}, {width - size}) | shiftleft({above}, {low}) | {kept})"


def fingerprint_links(fingerprints: DataFrame, column: str, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect every two fingerprints with at most ``max_bits`` differing bits.

    Fingerprints within the distance end in one connected component; of the links
    inside a group only as many as connect it are returned. NULL takes no part.
    """
    blocks = _blocks(BITS, max_bits + 1)
    first = F.array(*[F.struct(F.lit(i).alias("block"),
                               F.expr(_rotated("print", low, size, BITS)).alias("turned"),
                               F.expr(f"shiftrightunsigned(print, {low}) & {(1 << size) - 1}").alias("value"))
                      for i, (low, size) in enumerate(blocks)])
    rows = (fingerprints.select(F.col(column).alias("print")).where("print IS NOT NULL").distinct()
            .select("print", F.inline(first)))
    # At most one row per block value: (max_bits + 1) * 2 ** (64 / (max_bits + 1)) rows.
    crowded = (rows.groupBy("block", "value").count().where(F.col("count") > SUBTRIE_ROWS)
               .select("block", "value", F.lit(True).alias("crowded")))
    rows = rows.join(crowded, ["block", "value"], "left")
    finer = F.lit(None)
    for i, (_, size) in reversed(list(enumerate(blocks))):
        rest = BITS - size
        top = f"(turned & {((1 << size) - 1 << rest) - (1 << 64 if size else 0)})"
        finer = F.when(F.col("block") == i, F.array(*[
            F.struct(F.lit(j).alias("inner"),
                     F.expr(f"{top} | {_rotated('turned', low, part, rest)}").alias("turned"),
                     F.lit(size + part).alias("shared"))
            for j, (low, part) in enumerate(_blocks(rest, max_bits + 1))])).otherwise(finer)
    whole = F.lit(None)
    for i, (_, size) in enumerate(blocks):
        whole = F.when(F.col("block") == i, F.array(F.struct(
            F.lit(-1).alias("inner"), F.col("turned"), F.lit(size).alias("shared")))).otherwise(whole)
    rows = rows.select("print", "block", F.inline(F.when(F.col("crowded"), finer).otherwise(whole)))
    rows = rows.withColumn("root", F.expr("shiftrightunsigned(turned, 64 - shared)"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows_held, enough = [], 0, STEP
        for batch in batches:
            held.append(batch)
            rows_held += batch.num_rows
            if rows_held >= enough:
                table = pa.Table.from_batches(held)
                keys = [table[c].to_numpy() for c in ("block", "inner", "root")]
                # Rows come sorted; the last subtrie may go on in the next batch.
                whole_rows = rows_held - int(np.all([k == k[-1] for k in keys], axis=0).sum())
                yield from linked(table.slice(0, whole_rows))
                held = table.slice(whole_rows).to_batches()
                rows_held -= whole_rows
                enough = STEP + 2 * rows_held
        if rows_held:
            yield from linked(pa.Table.from_batches(held))

    def linked(table: pa.Table) -> Iterator[pa.RecordBatch]:
        prints = table["print"].to_numpy()
        turned = table["turned"].to_numpy().view(np.uint64)
        tries = table["block"].to_numpy() * BITS + table["inner"].to_numpy()
        root = table["root"].to_numpy()
        for trie in np.unique(tries):
            at = np.flatnonzero(tries == trie)
            at = at[np.argsort(turned[at])]
            starts = np.flatnonzero(np.append(True, root[at][1:] != root[at][:-1]))
            label = trie_groups(turned[at], starts, max_bits)
            more = np.flatnonzero(label != np.arange(len(at)))
            yield pa.RecordBatch.from_arrays([pa.array(prints[at[more]]), pa.array(prints[at[label[more]]])], ["a", "b"])

    return (rows.repartition("block", "inner", "root").sortWithinPartitions("block", "inner", "root")
            .select("print", "block", "inner", "turned", "root").mapInArrow(join, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Rows ``(key, fingerprint, component_id)``: each document and the smallest key of its group.

    Texts without words, missing ones included, have fingerprint 0 and are linked like
    any other. Rows that share a key are separate documents with one name. A NULL key
    never names a group that holds another key. An empty table gives no rows.
    """
    prints = docs.select(F.col(key).alias("id"), fingerprint(text, shingle).alias("fingerprint")).checkpoint()
    groups = connected_components(fingerprint_links(prints, "fingerprint", max_bits), "a", "b")
    # One row per distinct fingerprint from here on, so copies never meet in one task.
    named = (prints.groupBy("fingerprint").agg(F.min("id").alias("first"))
             .join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
             .withColumn("component", F.coalesce("component", "fingerprint")))
    names = named.groupBy("component").agg(F.min("first").alias("component_id"))
    named = named.join(names, "component").select("fingerprint", "component_id")
    return (prints.join(named, "fingerprint")
            .select(F.col("id").alias(key), "fingerprint", "component_id"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                         shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents without near copies: of each group the one with the smallest key stays.

    All columns are kept. Texts that share a key are told apart by a hash of the text, and
    rows equal in both stay or go together. Rows without a key stay, and replace no other.
    """
    row = F.struct(docs[key].isNull().alias("keyless"), docs[key], F.xxhash64(docs[text]))
    surplus = (near_duplicates(docs.select(row.alias("row"), docs[text].alias("text")), "row", "text", shingle, max_bits)
               .where((F.col("row") != F.col("component_id")) & ~F.col("row").getField("keyless")).select(F.col("row").alias("surplus_row")).distinct())
    return docs.join(surplus, row == surplus["surplus_row"], "left_anti")
