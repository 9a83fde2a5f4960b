"""Session settings shared by every job: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count of a side that a join may broadcast. Lookup and per-file
# tables stay far below it; above it the join falls back to a shuffle join.
MAX_BROADCAST_ROWS = 2_000_000
# Largest measured size of a broadcast side; every executor holds a copy.
MAX_BROADCAST_BYTES = 256 * 1024 * 1024


def recommended_conf() -> dict[str, str]:
    """Settings the jobs are designed for: AQE with skew splitting, UTC, ANSI casts."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.ansi.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.parquet.int96RebaseModeInWrite": "CORRECTED",
        "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
        "spark.scheduler.mode": "FAIR",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "remessa") -> SparkSession:
    """A local session with the recommended settings and the web UI off."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", "8g"))
    for key, value in recommended_conf().items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs cut lineage and publish tables there. In local mode, where no folder is
    set, a fresh temporary folder is made and registered; on a cluster the
    setting is required because a machine-local folder is not visible to all
    executors.
    """
    path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if path:
        return path.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # setCheckpointDir adds one folder level of its own; the parent is the shared folder.
        return os.path.dirname(current.rstrip("/"))
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="remessa-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def work_dir(spark: SparkSession, name: str) -> str:
    """A folder for one kind of job output below the shared folder."""
    return os.path.join(shared_dir(spark), name)


def _fixed_width(df: DataFrame) -> int:
    """Bytes per row of the columns whose size does not depend on the data."""
    return sum(8 if f.dataType.typeName() not in ("string", "binary", "array", "map", "struct")
               else 0 for f in df.schema.fields) + 16


def measured_bytes(df: DataFrame) -> tuple[int, int]:
    """Row count and total size in bytes of a small side, from one aggregate."""
    var = [F.coalesce(F.sum(F.octet_length(F.col(f"`{f.name}`").cast("string"))), F.lit(0))
           for f in df.schema.fields if f.dataType.typeName() in ("string", "binary")]
    var += [F.coalesce(F.sum(F.octet_length(F.to_json(F.col(f"`{f.name}`")))), F.lit(0))
            for f in df.schema.fields if f.dataType.typeName() in ("array", "map", "struct")]
    row = df.agg(F.count(F.lit(1)).alias("n"), *[v.alias(f"v{i}") for i, v in enumerate(var)]).first()
    n = row["n"]
    return n, n * _fixed_width(df) + sum(row[f"v{i}"] for i in range(len(var)))


def bounded_broadcast(df: DataFrame, rows: int | None = None,
                      max_rows: int = MAX_BROADCAST_ROWS,
                      max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only when its size is known to be small.

    ``rows`` is a bound the caller already knows (for example the manifest size); it
    is enough for a side of fixed-width columns. Any other side is measured: its rows
    and the actual bytes of its text columns, in one aggregate over the small side. Larger sides are left to a shuffle
    join, where adaptive execution splits skewed keys.
    """
    varying = any(f.dataType.typeName() in ("string", "binary", "array", "map", "struct") for f in df.schema.fields)
    if rows is not None and not varying:
        n, size = rows, rows * _fixed_width(df)
    else:
        n, size = measured_bytes(df)
    return F.broadcast(df) if n <= max_rows and size <= max_bytes else df


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all cores when the scan yields fewer splits than there are cores.

    CPU-heavy per-row parsing of a table held in few large files would
    otherwise run on a handful of tasks. A table read in many splits, as at
    cluster scale, is left as it is, so no shuffle is added there. Call it on
    a scan (optionally filtered or projected): asking a plan with a join or an
    exchange for its partition count would run that plan.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
