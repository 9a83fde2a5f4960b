"""Passages that occur in an earlier document, found by sorting suffixes up to a fixed depth.

A window is a string of ``window`` bytes. It is repeated when the same bytes also start in
a document with a smaller key, and every byte under a repeated window is removed. Equal
windows stand next to each other in a suffix array, but suffixes need no order beyond
their first ``window`` bytes: most-significant-digit passes split groups of equal prefixes
further and further, and drop a group once it lies in one document. Windows still together
after the last pass are equal.

The passes run over many tasks. A window's first digit is the smallest hash of the short
strings in it, which equal windows share and neighbouring ones mostly do too. Documents are
dealt to stretches of a few megabytes, which go through these steps:

1. Each stretch sends its digits, without text, to buckets by digit.
2. A bucket tells each stretch which of them occur more than once.
3. Stretches send the pieces of text with such digits, and buckets sort their windows.
4. Stretches remove what the buckets found.

Copies within a stretch are settled there. A digit with more pieces than a bucket should hold
has its windows dealt one by one, by their own bytes, so no bucket gets crowded.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes of the strings whose smallest hash is a window's first digit.
GRAM = 16
# Bytes of text in a stretch, and per bucket, on average.
STRETCH = 4 << 20
BUCKET = 2 << 20
# A digit with more pieces has its windows dealt one by one, which takes more room.
CROWDED = 1 << 16

_DIGITS = "bucket bigint, stretch bigint, digits binary, runs binary"
_SHARED = "stretch bigint, bucket bigint, level binary"
_PIECES = "bucket bigint, stretch bigint, keys binary, rows binary, starts binary, counts binary, text binary"
_SPANS = "stretch bigint, rows binary, starts binary, lengths binary"


def _words(text: np.ndarray) -> np.ndarray:
    """The 8 bytes from each position of ``text`` as a big-endian number, zeros after its end."""
    padded = np.append(text, np.zeros(7, np.uint8))
    two = padded[:-1].astype(np.uint16) << np.uint16(8) | padded[1:]
    four = two[:-2].astype(np.uint32) << np.uint32(16) | two[2:]
    return four[:-4].astype(np.uint64) << np.uint64(32) | four[4:]


def window_digits(text: np.ndarray, window: int) -> np.ndarray:
    """For each window of ``text`` (bytes), the smallest hash of its strings of GRAM bytes."""
    words = _words(text)
    smallest = words[:len(text) - GRAM + 1] * np.uint64(0x9E3779B97F4A7C15)
    smallest ^= words[8:len(text) - GRAM + 9]
    smallest *= np.uint64(0xD6E8FEB86659FD93)
    smallest ^= smallest >> np.uint64(32)
    left, reach = window - GRAM, 1
    while left:
        step = min(reach, left)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        left, reach = left - step, reach + step
    return smallest


def repeated_windows(text: np.ndarray, at: np.ndarray, keys: np.ndarray, window: int) -> np.ndarray:
    """Which windows, starting at ``at``, equal one with a smaller key.

    Each pass sorts the windows still open by the group they are in and their next bytes.
    """
    repeated = np.zeros(len(at), bool)
    words = _words(text)
    members, group, depth = np.arange(len(at)), np.zeros(len(at), np.uint64), 0
    while len(members):
        # Beside five bytes there is room for the number of the group. At first there is one group.
        width = min(8 if depth == 0 else 5, window - depth)
        digit = words[at[members] + depth] >> np.uint64(64 - 8 * width)
        if depth:
            digit |= group << np.uint64(40)
        order = np.argsort(digit)
        members, digit = members[order], digit[order]
        first = np.flatnonzero(np.append(True, digit[1:] != digit[:-1]))
        size = np.diff(np.append(first, len(members)))
        owner = keys[members]
        least = np.minimum.reduceat(owner, first)
        depth += width
        if depth == window:
            repeated[members[owner > np.repeat(least, size)]] = True
            break
        shared = np.maximum.reduceat(owner, first) > least
        members, group = members[np.repeat(shared, size)], np.repeat(np.arange(shared.sum(), dtype=np.uint64), size[shared])
    return repeated


class _Stretch:
    """The texts of a stretch in order of key and text, which can be cut into runs of windows with one digit."""

    def __init__(self, table: pa.Table, key: str, text: str):
        keys, texts = table[key].to_pylist(), [t.as_py() or b"" for t in table[text].cast(pa.binary())]
        # The order makes a row's number the same in every step, whatever order rows arrive in.
        self.order = sorted((i for i, k in enumerate(keys) if k is not None), key=lambda i: (keys[i], texts[i]))
        self.texts = texts
        self.keys = np.array([keys[i] for i in self.order], np.int64)
        self.data = b"".join([texts[i] for i in self.order])
        self.ends = np.cumsum([len(texts[i]) for i in self.order], dtype=np.int64)

    def cut(self, window: int) -> _Stretch:
        """Find the runs: where they start, how many windows they have, and their digits."""
        self.window = window
        self.starts = self.counts = np.empty(0, np.int64)
        self.digits = np.empty(0, np.uint64)
        if len(self.data) >= window:
            digits = window_digits(np.frombuffer(self.data, np.uint8), window)
            inside = np.ones(len(digits), bool)
            for end in self.ends.tolist():  # windows that reach into the next text
                inside[max(0, end - window + 1):end] = False
            edges = np.flatnonzero(np.append(True, (digits[1:] != digits[:-1]) | (inside[1:] != inside[:-1])))
            counts, whole = np.diff(np.append(edges, len(digits))), inside[edges]
            self.starts, self.counts, self.digits = edges[whole], counts[whole], digits[edges[whole]]
        return self

    def listed(self, buckets: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Per bucket, its distinct digits, shortened, and how many runs have each."""
        digits, runs = np.unique(self.digits, return_counts=True)
        for bucket, part in _parts((digits % np.uint64(buckets)).astype(np.int64)):
            yield bucket, digits[part] >> np.uint64(32), runs[part]

    def pieces(self, shared: dict[int, np.ndarray], buckets: int) -> Iterator[tuple]:
        """Per bucket, the pieces of text whose digits are shared: keys, rows, starts, counts and text.

        A piece that a smaller key of the stretch has too is repeated for certain. It is
        listed under bucket -1 without its text.
        """
        digits = np.unique(self.digits)
        level = np.zeros(len(digits), np.uint8)
        for bucket, part in _parts((digits % np.uint64(buckets)).astype(np.int64)):
            level[part] = shared[bucket]
        level = level[np.searchsorted(digits, self.digits)]
        single = np.repeat(self.starts[level == 2], self.counts[level == 2])
        if len(single):
            before = np.cumsum(self.counts[level == 2]) - self.counts[level == 2]
            single += np.arange(len(single)) - np.repeat(before, self.counts[level == 2])
        own = np.array([zlib.crc32(self.data[s:s + self.window]) for s in single.tolist()], np.uint64)
        starts = np.append(self.starts[level == 1], single)
        counts = np.append(self.counts[level == 1], np.ones(len(single), np.int64))
        digits = np.append(self.digits[level == 1], own)
        order = np.argsort(starts)
        starts, counts, digits = starts[order], counts[order], digits[order]
        rows = np.searchsorted(self.ends, starts, "right")
        keys = self.keys[rows]
        pieces = [self.data[a:b] for a, b in zip(starts.tolist(), (starts + counts + self.window - 1).tolist())]
        holder: dict[bytes, int] = {}
        known = np.array([holder.setdefault(p, k) < k for p, k in zip(pieces, keys.tolist())], bool)
        starts = starts - np.append(0, self.ends)[rows]
        for bucket, part in _parts(np.where(known, -1, (digits % np.uint64(buckets)).astype(np.int64))):
            text = b"".join([pieces[i] for i in part.tolist()]) if bucket >= 0 else b""
            yield bucket, keys[part], rows[part], starts[part], counts[part], text

    def without(self, rows: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[list[bytes], list[int]]:
        """All texts without the given spans, and how many stretches each lost, in order of arrival."""
        kept, removed = list(self.texts), [0] * len(self.texts)
        order = np.lexsort((starts, rows))
        rows, starts, ends = rows[order], starts[order], (starts + lengths)[order]
        for row, part in _parts(rows):
            text, left, last = self.texts[self.order[row]], [], 0
            reached = np.maximum.accumulate(ends[part])
            new = np.flatnonzero(np.append(True, starts[part][1:] > reached[:-1]))
            for start, end in zip(starts[part][new].tolist(), reached[np.append(new[1:] - 1, len(part) - 1)].tolist()):
                left.append(text[last:start])
                last = end
            kept[self.order[row]], removed[self.order[row]] = b"".join([*left, text[last:]]), len(new)
        return kept, removed


def _parts(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct value with its positions in order."""
    if len(values):
        order = np.argsort(values, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(values[order])) + 1):
            yield int(values[part[0]]), part


def _packed(data: np.ndarray | bytes, kind: type = np.uint8) -> bytes:
    data = data if isinstance(data, bytes) else data.astype(kind).tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _unpacked(column: Iterable[bytes]) -> list[bytes]:
    return [pa.decompress(d[8:], int.from_bytes(d[:8], "little"), "zstd", asbytes=True) for d in column]


def _numbers(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(_unpacked(table[name].to_pylist())), kind)


def _table(rows: Iterable[tuple], schema: str) -> pa.Table:
    """Rows under a Spark schema of ``bigint`` and ``binary`` columns."""
    fields = [field.split() for field in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.table({name: pa.array(c, pa.int64() if kind == "bigint" else pa.binary())
                     for c, (name, kind) in zip(columns, fields)})


def _shared_digits(table: pa.Table) -> pa.Table:
    """For each stretch, which of its digits in one bucket occur once (0), more often (1) or too often (2)."""
    lists = [np.frombuffer(d, np.uint32) for d in _unpacked(table["digits"].to_pylist())]
    _, place = np.unique(np.concatenate(lists), return_inverse=True)
    total = np.bincount(place, _numbers(table, "runs", np.int32))[place]
    parts = np.split((total > 1) + (total > CROWDED).astype(np.uint8), np.cumsum([len(part) for part in lists])[:-1])
    return _table([(s, b, _packed(part)) for s, b, part in
                   zip(table["stretch"].to_pylist(), table["bucket"].to_pylist(), parts)], _SHARED)


def _sorted_spans(table: pa.Table, window: int) -> pa.Table:
    """The repeated spans among the pieces of a bucket, per stretch."""
    if table["bucket"][0].as_py() < 0:
        return _table([(s, r, a, _packed(np.frombuffer(n, np.int32) + (window - 1), np.int32)) for s, r, a, n in
                       zip(table["stretch"].to_pylist(), table["rows"].to_pylist(), table["starts"].to_pylist(),
                           _unpacked(table["counts"].to_pylist()))], _SPANS)
    keys, counts = _numbers(table, "keys", np.int64), _numbers(table, "counts", np.int32).astype(np.int64)
    rows, starts = _numbers(table, "rows", np.int32), _numbers(table, "starts", np.int32)
    held = [len(d) // 4 for d in _unpacked(table["rows"].to_pylist())]
    stretch = np.repeat(table["stretch"].to_numpy(), held)
    piece = np.repeat(np.arange(len(counts)), counts)
    inner = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = (np.cumsum(counts + window - 1) - (counts + window - 1))[piece] + inner
    hit = np.flatnonzero(repeated_windows(_numbers(table, "text", np.uint8), at, keys[piece], window))
    edge = np.flatnonzero(np.append(True, np.diff(at[hit]) != 1))[:len(hit)]
    first = hit[edge]
    lengths = np.diff(np.append(edge, len(hit))) + window - 1
    starts, rows, stretch = starts[piece[first]] + inner[first], rows[piece[first]], stretch[piece[first]]
    return _table([(s, *(_packed(c[part], np.int32) for c in (rows, starts, lengths))) for s, part in _parts(stretch)], _SPANS)


def drop_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 50) -> DataFrame:
    """All rows and columns, with ``kept`` (the bytes left of the text) and ``n_spans`` (stretches removed).

    A missing text counts as empty. Texts shorter than ``window`` bytes stay whole, and so
    do those without a key, which also count as nobody's earlier document. Rows that share
    a key are separate texts, none of which comes before the others. Columns named
    ``kept`` or ``n_spans`` are replaced. An empty table gives no rows. ``window`` is at
    least GRAM.
    """
    docs = docs.drop("kept", "n_spans")
    size = docs.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()[0]
    stretches, buckets = 1 + size // STRETCH, 1 + size // BUCKET
    # One layout by stretch serves all steps that read texts.
    laid = docs.withColumn("__stretch", F.pmod(F.xxhash64(key, text), F.lit(stretches)))
    by_stretch = laid.groupBy("__stretch")

    def list_digits(table: pa.Table) -> pa.Table:
        stretch = table["__stretch"][0].as_py()
        return _table([(b, stretch, _packed(d, np.uint32), _packed(n, np.int32)) for b, d, n in
                       _Stretch(table, key, text).cut(window).listed(buckets)], _DIGITS)

    def cut(table: pa.Table, shared: pa.Table) -> pa.Table:
        if not shared.num_rows:
            return _table([], _PIECES)
        stretch = table["__stretch"][0].as_py()
        levels = dict(zip(shared["bucket"].to_pylist(), [np.frombuffer(d, np.uint8) for d in _unpacked(shared["level"].to_pylist())]))
        # Buckets below zero only pass on what a stretch knows; there is one per stretch.
        return _table([(b if b >= 0 else -1 - stretch, stretch, _packed(k, np.int64), *(_packed(c, np.int32) for c in columns), _packed(t))
                       for b, k, *columns, t in _Stretch(table, key, text).cut(window).pieces(levels, buckets)], _PIECES)

    def remove(table: pa.Table, spans: pa.Table) -> pa.Table:
        found = [_numbers(spans, name, np.int32) for name in ("rows", "starts", "lengths")]
        kept, removed = _Stretch(table, key, text).without(*found)
        return (table.drop_columns("__stretch").append_column("kept", pa.array(kept, pa.binary()))
                .append_column("n_spans", pa.array(removed, pa.int64())))

    digits = by_stretch.applyInArrow(list_digits, _DIGITS)
    shared = digits.groupBy("bucket").applyInArrow(_shared_digits, _SHARED)
    pieces = by_stretch.cogroup(shared.groupBy("stretch")).applyInArrow(cut, _PIECES)
    spans = pieces.groupBy("bucket").applyInArrow(lambda table: _sorted_spans(table, window), _SPANS)
    out = docs.withColumn("kept", F.lit(b"")).withColumn("n_spans", F.lit(0).cast("bigint")).schema
    return by_stretch.cogroup(spans.groupBy("stretch")).applyInArrow(remove, out)
