"""Token counts of whole texts through a two-tier lookup, without shuffling pre-tokens.

The first tier is a compact table of the lengths of frequent pre-tokens, sent to
every worker; the second is a cache in each worker process, filled by encoding the
pre-tokens that the table lacks.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remessa.llm.pretokens import read_definition, splitter

# Entries of the broadcast table, a few megabytes.
FREQUENT = 50_000
# Documents that the table is made from, and the longest of them in characters.
SAMPLED, SAMPLED_CHARS = 2_000, 10_000
# Entries of a worker's cache, about a hundred bytes each; a full cache starts anew.
CACHED = 500_000


class Lengths(dict):
    """Tokens per pre-token: frequent ones from the start, others encoded when first met."""

    def __init__(self, definition: str, frequent: dict[str, int]):
        super().__init__(frequent)
        self.frequent = frequent
        self.encode = splitter(definition).tokenizer.encode

    def __missing__(self, piece: str) -> int:
        if len(self) >= CACHED:
            self.clear()
            self.update(self.frequent)
        self[piece] = length = len(self.encode(piece, add_special_tokens=False).ids)
        return length


_CACHES: dict[int, Lengths] = {}


def frequent_pretokens(docs: DataFrame, text: str, definition: str, size: int = FREQUENT) -> list[str]:
    """The most frequent pre-tokens of a few whole documents, at most SAMPLED of up to SAMPLED_CHARS each.

    Only as many input partitions are read as it takes to find these documents, and no
    pre-token is shuffled. Which ones make the table affects the speed of the count, never
    its result: every text is counted in full.
    """
    rows = docs.select(text).where(F.length(text) <= SAMPLED_CHARS).take(SAMPLED)
    pieces = splitter(definition).pieces
    seen: Counter[str] = Counter()
    for (value,) in rows:
        seen.update(pieces(value))
    return [piece for piece, _ in seen.most_common(size)]


def count_tokens(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                 over: int = 512) -> DataFrame:
    """Rows ``(key, n_bytes, n_tokens, over_limit)``, one per document.

    ``tokenizer`` is the path of a byte-level BPE tokenizer file. Special tokens written
    in a text count as the tokenizer reads them by default; none are added. A missing or
    empty text has no bytes and no tokens. Repeated keys give repeated rows.
    """
    context = docs.sparkSession.sparkContext
    definition = context.broadcast(read_definition(docs.sparkSession, tokenizer))
    lengths = Lengths(definition.value, {})
    frequent = context.broadcast({p: lengths[p] for p in frequent_pretokens(docs, text, definition.value)})

    @F.arrow_udf("bigint")
    def tokens(texts: pa.Array) -> pa.Array:
        cache = _CACHES.get(id(frequent.value))
        if cache is None:
            _CACHES.clear()
            cache = _CACHES[id(frequent.value)] = Lengths(definition.value, frequent.value)
        pieces = splitter(definition.value).pieces
        return pa.array([sum(map(cache.__getitem__, pieces(t.as_py()))) if t.is_valid else 0
                         for t in texts], pa.int64())

    return (docs.select(F.col(key), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
                        tokens(F.col(text)).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > over))
