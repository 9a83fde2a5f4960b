"""Input tables stored as Parquet, one ``<name>.parquet`` per table in a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from remessa import schema as S

_DECLARED = {
    "raw_movements": S.RAW_SCHEMA,
    "stored_movements": S.RAW_SCHEMA,
    "customer_ref": S.LOOKUP_SCHEMA,
    "extract_files": S.FILES_SCHEMA,
    "extract_lines": S.LINES_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table; project tables are read under their declared schema."""
    reader = spark.read
    if name in _DECLARED:
        reader = reader.schema(_DECLARED[name])
    return reader.parquet(table_path(tables_dir, name))


def stored_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """An input table with the columns and types that its files hold.

    A column that only some files have is part of it, and NULL in the rows of the others.
    Files that disagree on a column's type raise an error that names both types.
    """
    return spark.read.option("mergeSchema", True).parquet(table_path(tables_dir, name))


def raw_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_movements")


def customer_ref(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "customer_ref")


def extract_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "extract_files")


def extract_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "extract_lines")
