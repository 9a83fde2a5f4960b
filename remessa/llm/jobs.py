"""Jobs that apply each operator to a whole table: ``(spark, tables_dir) -> DataFrame``.

``tables_dir`` holds ``documents``, ``pages`` and ``embeddings``. Jobs that need a
tokenizer read the file in the folder that TOKENIZER_DIR names, unless given a path.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remessa.llm import licenses, line_dedup, merge_automaton, mixing, multi_index, pii, quality, repeated_passages, simhash, token_counts, url_filter
from remessa.llm.url_filter import Rule
from remessa.sources.tables import read_table

URL_RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every vector whose id is divisible by 20."""
    return multi_index.nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that recur across its source."""
    return line_dedup.drop_boilerplate(read_table(spark, tables_dir, "documents"), "source", "text")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint, in hexadecimal, and the group of near copies it is in."""
    groups = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a window of 512 tokens."""
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"), tokenizer or default_tokenizer())


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named in each document."""
    return licenses.scan_licenses(read_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition measures of each document, and whether the quality rules keep it."""
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", quality.repetition_quality("text").alias("measured")).select("doc_id", "measured.*")


def token_digests(docs: DataFrame, tokenizer: str, *kept: str) -> DataFrame:
    """Each text's tokens after encoding, and digests of the ids and of the text decoded from them."""
    spark = docs.sparkSession
    tokens = docs.select("doc_id", merge_automaton.encode_and_decode(spark, tokenizer, "text").alias("t")).select("doc_id", "t.*")
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"), *kept)


def encoding_round_trip(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    return token_digests(read_table(spark, tables_dir, "documents"), tokenizer or default_tokenizer())


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that earlier ones hold."""
    docs = repeated_passages.drop_repeated_passages(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.select("doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("kept")).alias("n_removed"),
                       "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of 150% of all words takes from each document."""
    plan = mixing.mix_plan(read_table(spark, tables_dir, "documents"))
    return plan.withColumn("taken", F.col("copies") * F.col("size"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"),
                                                                  s["end"].cast("string"))), ",")


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of personal data and credentials in each document, counted by kind."""
    found = pii.find_personal_data(read_table(spark, tables_dir, "documents"))
    counts = [_count("patterns", kind).alias(f"n_{kind}") for kind in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(_joined(F.col("patterns")), 256).alias("base_sha256"),
                        _joined(F.concat("patterns", "secrets", "personal")).alias("spans"),
                        F.size("secrets").cast("long").alias("n_secret"))
