"""Streaming jobs: a restart on the same checkpoint neither loses nor repeats rows."""

from __future__ import annotations

import collections
import datetime as dt
import glob
import math
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from remessa import schema as S
from remessa.operators import quality as Q
from remessa.operators import report as R
from remessa.operators import split as SP
from remessa.sources import extract as X
from remessa.sources.tables import extract_files, extract_lines, raw_movements
from remessa.streaming import streams as ST


def parquet_parts(df, n):
    """``df`` written as ``n`` Parquet files; returns their paths."""
    d = tempfile.mkdtemp(prefix="remessa-parts-")
    df.repartition(n).write.mode("overwrite").parquet(f"{d}/t")
    return sorted(glob.glob(f"{d}/t/*.parquet"))


@pytest.fixture(scope="module")
def parts(spark, sf001):
    return parquet_parts(raw_movements(spark, sf001), 3)


def deliver(paths, into, tag):
    for i, p in enumerate(paths):
        shutil.copy(p, os.path.join(into, f"{tag}-{i}.parquet"))


def totals_map(df):
    return {(r.cod, r.dat_ult_at): tuple(r[c] for c in S.AMOUNT_COLUMNS) for r in df.collect()}


def test_daily_totals_across_restart_with_late_copies(spark, parts):
    src, work = tempfile.mkdtemp(prefix="remessa-src-"), tempfile.mkdtemp(prefix="remessa-work-")
    out, ckpt = f"{work}/out", f"{work}/ckpt"
    deliver(parts[:2], src, "a")
    ST.stream_daily_totals(ST.table_stream(spark, src, S.RAW_SCHEMA), out, ckpt)
    deliver(parts[2:] + parts[:1], src, "b")  # the last part, and a copy of the first
    ST.stream_daily_totals(ST.table_stream(spark, src, S.RAW_SCHEMA), out, ckpt)
    got = totals_map(ST.read_daily_totals(spark, out))
    want = totals_map(R.daily_totals(spark.read.parquet(*parts)))
    assert set(got) == set(want)
    for k in want:
        assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6) for a, b in zip(got[k], want[k])), k


def test_validation_and_split_exactly_once(spark, parts):
    src, work = tempfile.mkdtemp(prefix="remessa-src-"), tempfile.mkdtemp(prefix="remessa-work-")
    deliver(parts[:1], src, "a")
    for _ in range(2):
        ST.stream_validation_failures(ST.table_stream(spark, src, S.RAW_SCHEMA), f"{work}/v", f"{work}/vc")
        ST.stream_split_by_line(ST.table_stream(spark, src, S.RAW_SCHEMA), f"{work}/s", f"{work}/sc")
        deliver(parts[1:], src, "b")
    ST.stream_validation_failures(ST.table_stream(spark, src, S.RAW_SCHEMA), f"{work}/v", f"{work}/vc")
    ST.stream_split_by_line(ST.table_stream(spark, src, S.RAW_SCHEMA), f"{work}/s", f"{work}/sc")
    full = spark.read.parquet(*parts)
    got_v = collections.Counter(tuple(r) for r in spark.read.parquet(f"{work}/v").collect())
    want_v = collections.Counter(tuple(r) for r in Q.allowed_values_failures(full).collect())
    assert got_v == want_v
    cols = ["table_name"] + [c for c in S.RAW_COLUMNS if c != "cod"]
    got_s = collections.Counter(tuple(r) for r in spark.read.parquet(f"{work}/s").select(*cols).collect())
    want_s = collections.Counter(tuple(r) for r in SP.split_rows(full).select(*cols).collect())
    assert got_s == want_s


def test_stream_ingest_matches_batch_ingest(spark, sf001):
    files, lines = extract_files(spark, sf001), extract_lines(spark, sf001)
    manifest = parquet_parts(files, 3)
    src, work = tempfile.mkdtemp(prefix="remessa-src-"), tempfile.mkdtemp(prefix="remessa-work-")
    deliver(manifest[:1], src, "a")
    ST.stream_ingest_files(ST.table_stream(spark, src, S.FILES_SCHEMA), lines, f"{work}/o",
                           f"{work}/st", f"{work}/c")
    deliver(manifest[1:], src, "b")
    ST.stream_ingest_files(ST.table_stream(spark, src, S.FILES_SCHEMA), lines, f"{work}/o",
                           f"{work}/st", f"{work}/c")
    got = collections.Counter((r.file_id, r.line_no) for r in ST.read_ingested(spark, f"{work}/o").collect())
    rows, status = X.ingest_lines(lines, file_bound=files.count())
    want = collections.Counter((r.file_id, r.line_no) for r in rows.collect())
    assert got == want
    got_status = {r.file_id: r.reason for r in spark.read.parquet(f"{work}/st").collect()}
    assert got_status == {r.file_id: r.reason for r in status.collect()}


def test_stream_ingest_orders_lines_before_parsing_them(spark, monkeypatch):
    """Spark reads its input twice to order it, so parsed rows would be parsed once more."""
    src, work = tempfile.mkdtemp(prefix="remessa-src-"), tempfile.mkdtemp(prefix="remessa-work-")
    lines = spark.createDataFrame([(1, 1, "|".join(S.EXTRACT_HEADER)), (1, 2, "7" + "|" * 10)], S.LINES_SCHEMA)
    day = dt.datetime(2023, 1, 1)
    spark.createDataFrame([(1, "a.txt", "a", day.date(), day, 1)], S.FILES_SCHEMA).write.parquet(f"{src}/files")
    plans = []
    monkeypatch.setattr(ST, "_batch_writer", lambda out: lambda rows, batch_id: plans.append(rows._jdf.queryExecution().optimizedPlan().toString()))
    ST.stream_ingest_files(ST.table_stream(spark, f"{src}/files", S.FILES_SCHEMA), lines, f"{work}/o", f"{work}/st", f"{work}/c")
    above, below = plans[0].split("RepartitionByExpression")
    assert "split(" in above and "split(" not in below


def test_arrival_windows_across_batches_keep_late_files(spark, sf001):
    from tests.compare import duck_result, same_rows, spark_result
    from remessa.plans.streams import STREAM_ARRIVAL_WINDOWS_SQL
    files = extract_files(spark, sf001)
    src, work = tempfile.mkdtemp(prefix="remessa-src-"), tempfile.mkdtemp(prefix="remessa-work-")
    parts = parquet_parts(files, 3)
    deliver(parts[:1], src, "a")
    ST.stream_arrival_windows(ST.table_stream(spark, src, S.FILES_SCHEMA), f"{work}/o", f"{work}/c")
    deliver(parts[1:], src, "b")
    ST.stream_arrival_windows(ST.table_stream(spark, src, S.FILES_SCHEMA), f"{work}/o", f"{work}/c")
    got = spark_result(ST.read_arrival_windows(spark, f"{work}/o"))
    assert same_rows(got, duck_result(sf001, STREAM_ARRIVAL_WINDOWS_SQL)) is None


def test_a_batch_rewrites_only_the_months_it_touches(spark):
    src, work = tempfile.mkdtemp(prefix="remessa-src-"), tempfile.mkdtemp(prefix="remessa-work-")
    out = f"{work}/out"

    def arrive(tag, *rows):
        full = [(cod, None, None, None, day, None, None, *[amount] * 4) for cod, day, amount in rows]
        (spark.createDataFrame(full, ", ".join(f"{c} {'string' if c == S.DATE_COLUMN else t.simpleString()}" for c, t in S.RAW_FIELDS))
         .withColumn(S.DATE_COLUMN, F.col(S.DATE_COLUMN).cast("timestamp_ntz")).coalesce(1).write.parquet(f"{work}/{tag}"))
        deliver(glob.glob(f"{work}/{tag}/*.parquet"), src, tag)
        ST.stream_daily_totals(ST.table_stream(spark, src, S.RAW_SCHEMA), out, f"{work}/ckpt")
        return {os.path.dirname(f): f for f in ST.read_daily_totals(spark, out).inputFiles()}

    first = arrive("a", (1, "2023-01-05", 1.0), (1, "2023-02-05", 2.0))
    second = arrive("b", (1, "2023-02-05", 3.0), (2, "2023-03-01", None), (1, "2023-01-05", 1.0))
    kept = set(first.values()) & set(second.values())
    assert len(first) == 2 and len(second) == 3 and len(kept) == 1 and "month=2023-01" in kept.pop()
    got = {(r.cod, r.dat_ult_at.month): r.vlr_premio_cobra for r in ST.read_daily_totals(spark, out).collect()}
    assert got == {(1, 1): 1.0, (1, 2): 5.0, (2, 3): 0.0}
