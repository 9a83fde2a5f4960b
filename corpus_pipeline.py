"""From raw documents to a tokenised training mix, in stages that each write a table.

A stage takes (spark, docs, tables_dir) and returns a DataFrame, which is written as
Parquet and read again as the next stage's documents. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remessa.llm import line_dedup, mixing, quality, simhash
from remessa.llm.jobs import default_tokenizer, token_digests
from remessa.session import work_dir
from remessa.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the repetition rules keep."""
    return docs.where(quality.repetition_quality("text")["kept"])


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that recur across their source."""
    cleaned = line_dedup.drop_boilerplate(docs, "source", "text")
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_duplicates(docs, shingle=4, max_bits=4)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target weights."""
    return mixing.mix(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document of the mix, with digests that prove the round trip."""
    return token_digests(docs, default_tokenizer(), "ids")


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_boilerplate_lines),
    ("near-duplicate removal", drop_near_copies),
    ("source mixing", mix_sources),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; stage tables go to a new folder in the shared one."""
    folder = work_dir(spark, f"corpus_pipeline/{uuid.uuid4().hex}")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
