"""Streaming jobs run over the input tables until everything available is processed.

Each call uses fresh output and checkpoint folders below the shared folder and
returns the final content of its output.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from remessa import schema as S
from remessa.session import work_dir
from remessa.sources.tables import customer_ref, extract_lines, table_path
from remessa.streaming import streams as ST


def _dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = work_dir(spark, f"streams/{name}-{uuid.uuid4().hex[:8]}")
    return f"{base}/out", f"{base}/checkpoint"


def _raw_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.table_stream(spark, table_path(tables_dir, "raw_movements"), S.RAW_SCHEMA)


def stream_validation_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status-code failures quarantined as raw rows stream in."""
    out, ckpt = _dirs(spark, "validation")
    ST.stream_validation_failures(_raw_stream(spark, tables_dir), out, ckpt)
    return spark.read.schema("cod bigint, column_name string, check_name string, failure_case string") \
        .parquet(out)


def stream_split_by_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming rows appended to one output per line of business."""
    out, ckpt = _dirs(spark, "split")
    ST.stream_split_by_line(_raw_stream(spark, tables_dir), out, ckpt)
    cols = [f for f in S.RAW_SCHEMA.fields if f.name != "cod"]
    schema = T.StructType(cols + [T.StructField("table_name", T.StringType())])
    return spark.read.schema(schema).parquet(out).select("table_name", *[f.name for f in cols])


def stream_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming rows enriched with customer names from the static lookup."""
    out, ckpt = _dirs(spark, "enrich")
    ST.stream_enrich(_raw_stream(spark, tables_dir), customer_ref(spark, tables_dir), out, ckpt)
    fields = [f for f in S.RAW_SCHEMA.fields if f.name in S.REPORT_COLUMNS]
    names = [f for f in S.LOOKUP_SCHEMA.fields if f.name in ("nome_cliente", "segmento")]
    columns = [*S.REPORT_COLUMNS, "nome_cliente", "segmento"]
    return ST.read_output(spark, out, T.StructType(fields + names)).select(*columns)


def stream_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated daily totals per customer maintained over the stream."""
    out, ckpt = _dirs(spark, "totals")
    ST.stream_daily_totals(_raw_stream(spark, tables_dir), out, ckpt)
    return ST.read_daily_totals(spark, out)


def stream_arrival_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries per day of receipt as the manifest streams in."""
    out, ckpt = _dirs(spark, "arrivals")
    ST.stream_arrival_windows(ST.table_stream(spark, table_path(tables_dir, "extract_files"),
                                              S.FILES_SCHEMA), out, ckpt)
    return ST.read_arrival_windows(spark, out)


def stream_ingest_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract files ingested as their manifest rows arrive."""
    out, ckpt = _dirs(spark, "ingest")
    ST.stream_ingest_files(
        ST.table_stream(spark, table_path(tables_dir, "extract_files"), S.FILES_SCHEMA),
        extract_lines(spark, tables_dir), out, out + "_status", ckpt)
    return ST.read_ingested(spark, out)


# --- result SQL (DuckDB dialect) ----------------------------------------------

STREAM_ARRIVAL_WINDOWS_SQL = """
SELECT CAST(date_trunc('day', received_at) AS TIMESTAMP) AS window_start, count(*) AS files,
       count(*) FILTER (WHERE date_diff('microsecond', CAST(business_date AS TIMESTAMP), received_at)
                              > 48 * 3600000000) AS late_files,
       CAST(coalesce(sum(declared_rows), 0) AS BIGINT) AS declared_rows
FROM extract_files GROUP BY CAST(date_trunc('day', received_at) AS TIMESTAMP)
"""
