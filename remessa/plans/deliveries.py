"""Jobs over the delivery manifest and the delivered lines."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from remessa import schema as S
from remessa.operators import deliveries as D
from remessa.operators.report import in_period
from remessa.plans.jobs import LINES, STATUS, TRACED_COLUMNS, default_store, run_ingest
from remessa.session import bounded_broadcast, shared_dir, work_dir
from remessa.sources import extract as X
from remessa.sources.store import TableStore
from remessa.sources.tables import extract_files, extract_lines, read_table

RECOVERED_TABLE = "tb_raw_data_recovered"
QUARANTINE_TABLE = "tb_raw_data_quarantine"
CURRENT_FILES_TABLE = "tb_raw_data_current_files"
INCREMENTAL_TABLE = "tb_raw_data_incremental"
LOADED_FILES_TABLE = "tb_raw_data_loaded_files"
# What loads append: typed lines with what they break, and the load.
LOADED_FIELDS = T.StructType([T.StructField("file_id", T.LongType()), T.StructField("line_no", T.LongType()), *S.RAW_SCHEMA.fields,
                              T.StructField("missing", T.ArrayType(T.StringType())), T.StructField("fatal", T.StringType()),
                              T.StructField("load_id", T.IntegerType())])


def latest_delivery_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current delivery of each file name and how many times it was delivered."""
    return D.latest_delivery_per_file(extract_files(spark, tables_dir))


def file_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival lag per sender and business month."""
    return D.file_arrival_lag(extract_files(spark, tables_dir))


def control_total_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared against actual data lines per delivery."""
    return D.control_total_reconcile(extract_files(spark, tables_dir), extract_lines(spark, tables_dir))


def late_rows_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines dated more than 30 days before their file's business date."""
    return D.late_rows_by_file(extract_files(spark, tables_dir), extract_lines(spark, tables_dir))


def header_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries whose header departs from the declared columns."""
    return D.header_schema_drift(extract_files(spark, tables_dir), extract_lines(spark, tables_dir))


def _judged_files(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The manifest, the header map and the per-file ingest status, the last two checkpointed.

    Both hold one small row per file but cost a scan of every line; they are
    written to the shared checkpoint folder so jobs that use them more than once
    read the headers and judge the lines only once.
    """
    files = extract_files(spark, tables_dir)
    shared_dir(spark)
    lines = extract_lines(spark, tables_dir)
    heads = X.header_map(lines).checkpoint()
    return files, heads, X.ingest_status(lines, files.count(), heads).checkpoint()


def _status(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The manifest and the per-file ingest status."""
    files, _, status = _judged_files(spark, tables_dir)
    return files, status


def file_load_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivery with whether the ingest accepts it and the rows it loads."""
    files, status = _status(spark, tables_dir)
    return D.file_load_status(files, status)


def rejection_rate_by_sender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each sender's deliveries that the ingest rejects."""
    files, status = _status(spark, tables_dir)
    return D.rejection_rate_by_sender(files, D.file_load_status(files, status))


def daily_load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business date, how many deliveries arrived, loaded or were rejected, and rows loaded."""
    files, status = _status(spark, tables_dir)
    return D.daily_load_summary(files, D.file_load_status(files, status))


def rejection_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rejection reason, the deliveries, senders and data lines it holds back."""
    files, status = _status(spark, tables_dir)
    return D.rejection_reasons(files, status)


def sender_quality_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sender and week: deliveries, rejected and late ones, and quarantined lines."""
    return D.sender_quality_trend(extract_files(spark, tables_dir), extract_lines(spark, tables_dir))


def missing_deliveries_by_sender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of days for which a sender delivered no file."""
    return D.missing_deliveries(extract_files(spark, tables_dir))


def reconcile_raw_with_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of which the stored raw table and a fresh ingest of its files hold different numbers."""
    files, heads, status = _judged_files(spark, tables_dir)
    fresh = X.accepted_rows(extract_lines(spark, tables_dir), status, files.count(), heads)
    return D.multiset_difference(read_table(spark, tables_dir, "stored_movements"), fresh, S.RAW_COLUMNS)


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines that break a parsing rule, written to the quarantine table."""
    store = default_store(spark)
    store.publish(D.quarantine_lines(X.typed_lines(extract_lines(spark, tables_dir))), QUARANTINE_TABLE)
    return store.read(QUARANTINE_TABLE)


def merge_new_deliveries(lines: DataFrame, files: DataFrame, store: TableStore) -> DataFrame:
    """Load new deliveries and let each replace the older ones of its file; returns the current rows.

    Rows are appended once per delivery. A small table names the accepted delivery that
    counts for each file, and switches to new ones in one atomic step, so a re-send
    costs its own rows and readers never see a file half replaced. Rows of replaced
    deliveries stay in the load table as history.
    """
    append_new_files(lines, files, store)
    judged = store.read(LOADED_FILES_TABLE).select("file_id", F.col("reason").isNotNull().alias("rejected"))
    store.publish(D.current_deliveries(files, judged), CURRENT_FILES_TABLE)
    current = store.read(CURRENT_FILES_TABLE).select("file_id")
    return loaded_rows(store).join(bounded_broadcast(current, rows=files.count()), "file_id", "left_semi").drop("load_id")


def merge_resent_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw rows of each file's current accepted delivery, all deliveries loaded anew."""
    store = TableStore(spark, work_dir(spark, f"merged-{uuid.uuid4().hex[:8]}"))
    return merge_new_deliveries(extract_lines(spark, tables_dir), extract_files(spark, tables_dir), store)


def reporting_development_by_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Premium and claims of each line and month as later files report them, to judge recent months."""
    files, heads, status = _judged_files(spark, tables_dir)
    current = D.current_deliveries(files, status)
    rows = X.rows_of_files(extract_lines(spark, tables_dir), current, files.count(), heads)
    return D.reporting_development(rows, files)


def expected_final_premium_by_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each month's premium should grow to once all files are in, per line of business."""
    first, last = extract_files(spark, tables_dir).agg(F.min(F.trunc("business_date", "month")),
                                                       F.max(F.trunc("business_date", "month"))).first()
    development = reporting_development_by_line(spark, tables_dir)
    if first is None:
        first = last = dt.date(1, 1, 1)  # without files there are no months either
    return D.expected_final_premium(development, first, last)


def recover_rejected(files: DataFrame, store: TableStore) -> DataFrame:
    """Sound rows of files that an ingest into ``store`` rejected whole, and that have no accepted delivery.

    They are published with the lines left out, which carry the rule they break. Each run
    replaces the table, so rows are gone once a delivery of their file is accepted.
    """
    status = store.read(S.RAW_TABLE, part=STATUS)
    lost = bounded_broadcast(D.deliveries_to_recover(files, status), rows=files.count())
    # A file whose header has no declared column holds nothing to recover.
    lines = (store.read(S.RAW_TABLE, part=LINES).join(lost, "file_id", "left_semi")
             .where(F.size("missing") < len(S.EXTRACT_HEADER)))
    store.publish(lines.select(*TRACED_COLUMNS, F.col("fatal").alias("problem")), RECOVERED_TABLE)
    return store.read(RECOVERED_TABLE).where("problem IS NULL").select(*TRACED_COLUMNS)


def recover_rejected_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows without a fault of the files that a fresh ingest rejects."""
    store, files = default_store(spark), extract_files(spark, tables_dir)
    run_ingest(extract_lines(spark, tables_dir), files, store)
    return recover_rejected(files, store)


def trace_loads_to_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file, how many of its rows the stored raw table lacks or holds too often."""
    store, files = default_store(spark), extract_files(spark, tables_dir)
    run_ingest(extract_lines(spark, tables_dir), files, store)
    return D.loads_by_file(store.read(S.RAW_TABLE, part=LINES), store.read(S.RAW_TABLE, part=STATUS), files,
                           read_table(spark, tables_dir, "stored_movements"))


def restated_period_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """February 2023 daily totals that changed after month end, as first closed and as known now."""
    files, heads, status = _judged_files(spark, tables_dir)
    states = D.closed_and_current(files, status, closed_at="2023-03-01 00:00:00").checkpoint()
    rows = X.rows_of_files(extract_lines(spark, tables_dir), states, files.count(), heads)
    return D.restated_totals(rows, states, in_period("2023-02-01", "2023-02-28"))


def resend_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line-level differences of each re-send against the file's first delivery."""
    return D.resend_differences(extract_files(spark, tables_dir), extract_lines(spark, tables_dir))


def append_new_files(lines: DataFrame, files: DataFrame, store: TableStore,
                     loaded_before: str | None = None) -> DataFrame:
    """Append the rows of files not loaded before and record them as loaded.

    The ledger of loaded files lives in the store; on the first run, files
    received before ``loaded_before`` count as loaded already. Each load writes one
    partition, numbered after the last load in the ledger. A run that stops between
    the rows and the ledger is followed by one with the same number, which replaces
    that partition, so no row is lost or repeated. Each line is parsed and written once,
    those of files then rejected too; ``loaded_rows`` leaves these out. Returns the rows
    of this load.
    """
    spark = files.sparkSession
    if store.exists(LOADED_FILES_TABLE):
        ledger = store.read(LOADED_FILES_TABLE)
    else:
        seed = files.where(F.col("received_at") < F.lit(loaded_before).cast("timestamp_ntz")) \
            if loaded_before else files.where(F.lit(False))
        store.append(seed.select("file_id", F.lit(None).cast("string").alias("reason"), F.lit(0).alias("load_id")),
                     LOADED_FILES_TABLE)
        ledger = store.read(LOADED_FILES_TABLE)
    load_id = (ledger.agg(F.max("load_id")).first()[0] or 0) + 1
    # Materialised in the shared checkpoint folder: the ledger changes below, and
    # the set of files this run loads must not change with it.
    shared_dir(spark)
    new_files = files.join(ledger.select("file_id"), "file_id", "left_anti") \
        .select("file_id").checkpoint(eager=True)
    bound = new_files.count()
    new_lines = X.lines_of_files(lines, new_files, bound)
    heads = X.header_map(new_lines).checkpoint()
    # By file, so that a load writes few Parquet files and readers skip those without their file. Large files are split.
    typed = X.typed_lines(new_lines.hint("rebalance", "file_id"), bound, spread_input=False, heads=heads)
    store.publish_partitions(typed.select(*TRACED_COLUMNS, "missing", "fatal", F.lit(load_id).alias("load_id")),
                             INCREMENTAL_TABLE, "load_id")
    written = store.read(INCREMENTAL_TABLE, LOADED_FIELDS).where(F.col("load_id") == load_id)
    status = X.status_of_files(new_files, X.ingest_status(new_lines, bound, heads, written))
    store.append(status.select("file_id", "reason", F.lit(load_id).alias("load_id")), LOADED_FILES_TABLE)
    return loaded_rows(store).where(F.col("load_id") == load_id).drop("load_id")


def loaded_rows(store: TableStore) -> DataFrame:
    """All rows of accepted files that loads have appended, with their file, line and load."""
    ledger = store.read(LOADED_FILES_TABLE).select("file_id", F.col("reason").isNotNull().alias("rejected"))
    rows = store.read(INCREMENTAL_TABLE, LOADED_FIELDS).drop("missing", "fatal")
    return X.accepted_rows(rows, ledger, ledger.count(), typed=True)


def ingest_new_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows appended by a daily run where files received before 2023 were loaded earlier."""
    store = TableStore(spark, work_dir(spark, f"incremental-{uuid.uuid4().hex[:8]}"))
    return append_new_files(extract_lines(spark, tables_dir), extract_files(spark, tables_dir),
                            store, loaded_before="2023-01-01 00:00:00")


# --- result SQL (DuckDB dialect), used to check the jobs above ---------------

MISSING_DELIVERIES_BY_SENDER_SQL = """
WITH span AS (SELECT sender, min(business_date) AS a, (SELECT max(business_date) FROM extract_files) AS b
              FROM extract_files GROUP BY sender),
     due AS (SELECT sender, CAST(unnest(generate_series(CAST(a AS TIMESTAMP), CAST(b AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day FROM span),
     missing AS (SELECT sender, day, day - CAST(row_number() OVER (PARTITION BY sender ORDER BY day) AS INTEGER) AS run
                 FROM due WHERE NOT EXISTS (SELECT 1 FROM extract_files f WHERE f.sender = due.sender AND f.business_date = due.day))
SELECT sender, min(day) AS gap_start, max(day) AS gap_end, count(*) AS days FROM missing GROUP BY sender, run
"""

LATEST_DELIVERY_PER_FILE_SQL = """
SELECT file_name, file_id, received_at, business_date, deliveries
FROM (SELECT file_name, file_id, received_at, business_date, count(*) OVER (PARTITION BY file_name) AS deliveries,
             row_number() OVER (PARTITION BY file_name ORDER BY received_at DESC, file_id DESC) AS k
      FROM extract_files) t
WHERE k = 1
"""

FILE_ARRIVAL_LAG_SQL = """
SELECT sender, month, count(*) AS files, count(*) FILTER (WHERE lag > 48) AS late_files,
       avg(lag) AS mean_lag_hours, max(lag) AS max_lag_hours
FROM (SELECT sender, CAST(date_trunc('month', business_date) AS DATE) AS month,
             date_diff('microsecond', CAST(business_date AS TIMESTAMP), received_at) / 3600000000.0 AS lag
      FROM extract_files) t
GROUP BY sender, month
"""

CONTROL_TOTAL_RECONCILE_SQL = """
SELECT f.file_id, f.file_name, f.declared_rows, coalesce(a.actual_rows, 0) AS actual_rows,
       CASE WHEN f.declared_rows IS NOT NULL THEN f.declared_rows = coalesce(a.actual_rows, 0) END AS matches
FROM extract_files f
LEFT JOIN (SELECT file_id, count(*) AS actual_rows FROM extract_lines
           WHERE line_no > 1 AND regexp_replace(line, '\\r$', '') <> '' GROUP BY file_id) a
ON f.file_id = a.file_id
"""

RESEND_DIFFERENCES_SQL = """
WITH d AS (SELECT file_id, regexp_replace(line, '\\r$', '') AS line FROM extract_lines WHERE line_no > 1),
     c AS (SELECT file_id, line, count(*) AS n FROM d WHERE line <> '' GROUP BY file_id, line),
     r AS (SELECT file_id, file_name,
                  first_value(file_id) OVER (PARTITION BY file_name ORDER BY received_at, file_id) AS first_id
           FROM extract_files),
     later AS (SELECT * FROM r WHERE file_id <> first_id),
     e AS (SELECT l.file_id, c.line, c.n AS n_first FROM later l JOIN c ON c.file_id = l.first_id),
     g AS (SELECT c.* FROM c JOIN later l ON c.file_id = l.file_id),
     x AS (SELECT coalesce(e.file_id, g.file_id) AS file_id, coalesce(e.line, g.line) AS line,
                  coalesce(e.n_first, 0) AS n_first, coalesce(g.n, 0) AS n_later
           FROM e FULL OUTER JOIN g ON e.file_id = g.file_id AND e.line = g.line)
SELECT l.file_name, x.file_id, x.line, CASE WHEN n_later > n_first THEN 'added' ELSE 'removed' END AS side,
       CAST(abs(n_later - n_first) AS BIGINT) AS copies
FROM x JOIN later l ON x.file_id = l.file_id
WHERE n_first <> n_later
"""
