"""Streaming ingest, totals, validation, split, enrichment and arrival counts.

Sources are any streaming DataFrame with the declared columns; the helpers
``table_stream`` read a Parquet folder or file as a stream, a few files per
micro-batch. Sinks are folders: the file sink commits each batch once, and
``foreachBatch`` sinks write each batch into its own partition with dynamic
overwrite, so a batch replayed after a failure replaces itself instead of
adding rows again.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from remessa import schema as S
from remessa.operators import enrich as E
from remessa.operators import quality as Q
from remessa.operators import split as SP
from remessa.operators.report import report_view, zero_if_null_sum
from remessa.sources import extract as X
from remessa.sources.store import TableStore


def table_stream(spark: SparkSession, path: str, schema: T.StructType,
                 files_per_batch: int | None = None) -> DataFrame:
    """A Parquet table (a folder, or a single file) read as a stream.

    A micro-batch takes all new files, or at most ``files_per_batch`` of them.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = path.rstrip("/")
    if os.path.isfile(path):
        # A single-file table: the stream source lists a folder unless the path
        # is a glob, so the file is named by a glob that matches only itself.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def run_to_end(writer, checkpoint: str, state_partitions: int | None = None) -> None:
    """Process everything available now, then stop; progress stays in ``checkpoint``.

    ``state_partitions`` sets the number of state partitions of a stateful
    stream when it first starts (Spark keeps that number in the checkpoint);
    small keyed state such as one row per day needs few.
    """
    conf = None
    if state_partitions is not None:
        from pyspark.sql import SparkSession
        conf = SparkSession.active().conf
        previous = conf.get("spark.sql.shuffle.partitions")
        conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        if conf is not None:
            conf.set("spark.sql.shuffle.partitions", previous)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _batch_writer(out: str, partition: str = "batch_id"):
    """A foreachBatch function writing each batch into its own, replaceable partition."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(partition, F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition).parquet(out))
    return write


TOTALS_SCHEMA = T.StructType([f for f in S.RAW_SCHEMA.fields if f.name in S.REPORT_COLUMNS]
                             + [T.StructField("month", T.StringType())])
ARRIVALS_SCHEMA = "window_start timestamp_ntz, files bigint, late_files bigint, declared_rows bigint, batch_id bigint"


def _newest(table: DataFrame) -> DataFrame:
    """The rows of the newest batch."""
    newest = table.agg(F.max("batch_id")).first()[0]
    return table.where(F.col("batch_id") == F.lit(newest).cast("bigint")).drop("batch_id")


# --- raw movement streams ----------------------------------------------------

def stream_validation_failures(raw: DataFrame, out: str, checkpoint: str) -> None:
    """Append the status-code failures of streaming rows to a quarantine folder."""
    run_to_end(Q.allowed_values_failures(raw).writeStream.format("parquet")
               .option("path", out).outputMode("append"), checkpoint)


def stream_split_by_line(raw: DataFrame, out: str, checkpoint: str) -> None:
    """Append streaming rows into one folder per line-of-business output name."""
    run_to_end(SP.split_rows(raw).writeStream.format("parquet").partitionBy("table_name")
               .option("path", out).outputMode("append"), checkpoint)


def read_output(spark: SparkSession, out: str, schema: T.StructType | str) -> DataFrame:
    """What a stream wrote, under its declared schema; no rows if it has not written yet."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(out)
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.read.schema(schema).parquet(out)
    return spark.createDataFrame([], schema)


def stream_enrich(raw: DataFrame, ref: DataFrame, out: str, checkpoint: str) -> None:
    """Append streaming rows enriched from the static lookup, batch by batch.

    Within a batch the join knows the lookup's size and the batch's hot customers.
    """
    write = _batch_writer(out)
    run_to_end(raw.writeStream.foreachBatch(lambda batch, batch_id: write(E.enrich_names(batch, ref), batch_id)), checkpoint)


def stream_daily_totals(raw: DataFrame, out: str, checkpoint: str) -> None:
    """Maintain deduplicated daily totals per customer while rows stream in.

    The six-column dedupe is a streaming ``dropDuplicates`` whose state lives in
    the checkpoint, so a copy arriving in a later batch is dropped. Late rows
    are never dropped, so the state holds every distinct report row. Totals are kept by
    month: a batch adds the sums of its new distinct rows to the months that they are in
    and switches to these in one step, while the files of other months stay as they are.
    The version in use names its batch, so a batch replayed after the switch counts once.
    The dedupe state grows with the distinct report rows; the RocksDB state
    store (``recommended_conf``) keeps it on local disk rather than the heap.
    """
    distinct = (report_view(raw)
                .where(F.col("cod").isNotNull() & F.col(S.DATE_COLUMN).isNotNull())
                .dropDuplicates(S.REPORT_COLUMNS))

    def write(batch: DataFrame, batch_id: int) -> None:
        store, name = _totals_store(batch.sparkSession, out)
        if batch_id <= int(os.path.basename(store.path(name)).partition("=")[2].partition("-")[0] or -1):
            return
        sums = [zero_if_null_sum(c) for c in S.AMOUNT_COLUMNS]
        added = (batch.groupBy("cod", S.DATE_COLUMN).agg(*sums)
                 .withColumn("month", F.date_format(S.DATE_COLUMN, "yyyy-MM")).persist())
        months = [r["month"] for r in added.select("month").distinct().collect()]
        if months:
            before = store.read_outputs(name, TOTALS_SCHEMA).where(F.col("month").isin(months))
            totals = added.unionByName(before).groupBy("cod", S.DATE_COLUMN, "month").agg(*sums)
            store.publish_outputs(totals.repartitionByRange("month", "cod"), name, "month", f"version={batch_id}-{uuid.uuid4().hex}")
        added.unpersist()

    run_to_end(distinct.writeStream.foreachBatch(write).outputMode("append"), checkpoint)


def _totals_store(spark: SparkSession, out: str) -> tuple[TableStore, str]:
    root, _, name = out.rstrip("/").rpartition("/")
    return TableStore(spark, root), name


def read_daily_totals(spark: SparkSession, out: str) -> DataFrame:
    """Current totals per customer and day."""
    store, name = _totals_store(spark, out)
    return store.read_outputs(name, TOTALS_SCHEMA).select(*S.REPORT_COLUMNS)


# --- manifest streams --------------------------------------------------------

def stream_arrival_windows(files: DataFrame, out: str, checkpoint: str,
                           late_hours: float = 48.0) -> None:
    """Deliveries, late deliveries and declared rows per day of receipt, late files included.

    No watermark: a delivery for an old day updates that day's window. Each
    batch writes the complete windowed result (one row per calendar day, so
    bounded by the calendar) into its own ``batch_id`` partition, moved into
    place at commit; ``read_arrival_windows`` reads the newest one, so readers
    never see a half-written result.
    """
    lag = F.expr("timestampdiff(MICROSECOND, CAST(business_date AS TIMESTAMP_NTZ), received_at)") \
        / F.lit(3_600_000_000.0)
    counts = (files.groupBy(F.window("received_at", "1 day").alias("w"))
              .agg(F.count(F.lit(1)).alias("files"),
                   F.count_if(lag > late_hours).alias("late_files"),
                   F.coalesce(F.sum("declared_rows"), F.lit(0).cast("bigint")).alias("declared_rows"))
              .select(F.col("w.start").alias("window_start"), "files", "late_files", "declared_rows"))

    run_to_end(counts.writeStream.foreachBatch(_batch_writer(out)).outputMode("complete"), checkpoint,
               state_partitions=8)


def read_arrival_windows(spark: SparkSession, out: str) -> DataFrame:
    """The newest complete result of ``stream_arrival_windows``."""
    return _newest(read_output(spark, out, ARRIVALS_SCHEMA))


def stream_ingest_files(files: DataFrame, lines: DataFrame, out: str, status_out: str,
                        checkpoint: str) -> None:
    """Ingest the lines of each delivery as its manifest row arrives.

    Each micro-batch of manifest rows selects its files' lines from the line
    table, parses and types them, and writes the accepted rows as one partition in
    order of files, so a replayed batch replaces itself and a batch writes few files.
    The status of every file, rejected ones with their reason, goes to
    ``status_out`` the same way.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        ids = batch.select("file_id").distinct()
        bound = ids.count()
        if bound == 0:
            return
        batch_lines = X.lines_of_files(lines, ids, bound)
        # The batch's status is written first and read back, so the row load
        # reuses it instead of parsing the lines a second time.
        heads = X.header_map(batch_lines).checkpoint()
        status = X.status_of_files(ids, X.ingest_status(batch_lines, bound, heads))
        (status.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(status_out))
        written = (batch.sparkSession.read.parquet(status_out)
                   .where(F.col("batch_id") == batch_id).drop("batch_id"))
        _batch_writer(out)(X.accepted_rows(batch_lines, written, bound, heads, in_order=True), batch_id)

    run_to_end(files.writeStream.foreachBatch(write), checkpoint)


def read_ingested(spark: SparkSession, out: str) -> DataFrame:
    schema = T.StructType([T.StructField("file_id", T.LongType()), T.StructField("line_no", T.LongType())]
                          + list(S.RAW_SCHEMA.fields))
    return read_output(spark, out, schema).select("file_id", "line_no", *S.RAW_COLUMNS)
