"""Relational databases over JDBC: reads in parallel key ranges, and tables published behind views.

Reads cut the keys of a table or SELECT into ranges of similar size, which Spark reads
concurrently. Writes load a new table created with the declared column types, then redefine
a view to show it, so readers see the rows before or the rows after. Statements other than
the bulk load run on one connection in the Spark driver and move no rows.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from remessa import schema as S

# Declared storage types of the raw movement table: integers as NUMBER, the
# status code as VARCHAR(6), amounts as 53-bit FLOAT, the date as TIMESTAMP.
RAW_COLUMN_TYPES = {
    "cod": "NUMBER", "cod_ra": "NUMBER", "cod_mo": "NUMBER", "cod_00aaaj": "VARCHAR(6)",
    "dat_ult_at": "TIMESTAMP", "qtd_doc_seg_n": "NUMBER", "qtd_doc_seg_r": "NUMBER",
    "vlr_doc_seg_emit": "FLOAT(53)", "vlr_premio_cobra": "FLOAT(53)",
    "vlr_sinistro_avi": "FLOAT(53)", "vlr_sinistro_pag": "FLOAT(53)",
}


@dataclass
class Database:
    """Where and how to connect; ``properties`` holds user, password and driver."""

    url: str
    properties: dict[str, str] = field(default_factory=dict)
    quote: str = '"'

    def name(self, identifier: str) -> str:
        return f"{self.quote}{identifier}{self.quote}"


def spark_type_ddl(schema: T.StructType) -> str:
    """A ``customSchema`` string declaring the Spark type of each column read."""
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields)


def create_table_sql(db: Database, table: str, column_types: dict[str, str]) -> str:
    cols = ", ".join(f"{db.name(c)} {t}" for c, t in column_types.items())
    return f"CREATE TABLE {db.name(table)} ({cols})"


def view_sql(db: Database, view: str, table: str, columns: list[str]) -> str:
    """The statement that makes ``view`` show the rows of ``table`` from now on."""
    return f"CREATE OR REPLACE VIEW {db.name(view)} AS SELECT {', '.join(map(db.name, columns))} FROM {db.name(table)}"


def range_bounds(keys: DataFrame, key: str, parts: int) -> list[int]:
    """Cut points that deal rows to at most ``parts`` ranges of similar size, from a quantile sketch of their keys.

    A key that fills several ranges by itself gets one of its own.
    """
    shares = [i / parts for i in range(1, parts)]
    if not shares:
        return []
    found = keys.agg(F.percentile_approx(key, shares, 100 * parts)).first()[0] or []
    return sorted({bound for cut in found for bound in ([cut, cut + 1] if found.count(cut) > 1 else [cut]) if bound < 2 ** 63})


def range_predicates(db: Database, key: str, bounds: list[int]) -> list[str]:
    """One condition per range between sorted cut points, which an index on the key can serve.

    Every row is in exactly one range; rows without a key are in the first.
    """
    name = db.name(key)
    if not bounds:
        return ["1 = 1"]
    between = [f"{name} >= {low} AND {name} < {high}" for low, high in zip(bounds, bounds[1:])]
    return [f"({name} < {bounds[0]} OR {name} IS NULL)", *between, f"{name} >= {bounds[-1]}"]


def source_of(db: Database, source: str) -> str:
    """What to read from: a table's quoted name, or a SELECT as a derived table."""
    text = source.strip().rstrip(";")
    return f"({text}) source_rows" if text[:7].upper().split() in (["SELECT"], ["WITH"]) and " " in text else db.name(source)


def read_table(spark: SparkSession, db: Database, source: str, key: str = "cod",
               schema: T.StructType = S.RAW_SCHEMA, num_partitions: int = 64) -> DataFrame:
    """Every row of a table or SELECT under the declared schema, read in parallel ranges of ``key``.

    The keys are read first, by themselves, to cut ranges of similar size.
    """
    props = dict(db.properties, customSchema=spark_type_ddl(schema), preferTimestampNTZ="true")
    keys = spark.read.jdbc(db.url, source_of(db, source), properties=db.properties).select(F.col(key).cast("bigint"))
    ranges = range_predicates(db, key, range_bounds(keys, key, num_partitions))
    df = spark.read.jdbc(db.url, source_of(db, source), predicates=ranges, properties=props)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def _execute(spark: SparkSession, db: Database, statements: list[str]) -> None:
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in db.properties.items():
        if k != "driver":
            props.setProperty(k, v)
    if "driver" in db.properties:
        jvm.java.lang.Class.forName(db.properties["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(db.url, props)
    try:
        stmt = conn.createStatement()
        for sql in statements:
            stmt.execute(sql)
    finally:
        conn.close()


def check_lengths(df: DataFrame, limits: dict[str, int]) -> None:
    """Fail before any write when a text value is longer than its column allows."""
    over = df.agg(*[F.count_if(F.char_length(c) > n).alias(c) for c, n in limits.items()]).first()
    bad = {c: over[c] for c in limits if over[c]}
    if bad:
        raise ValueError(f"values longer than their column allows: {bad}")


def publish_table(df: DataFrame, db: Database, table: str,
                  column_types: dict[str, str] = RAW_COLUMN_TYPES, source_tables: tuple[str, ...] = (),
                  batch_size: int = 500, num_partitions: int = 16) -> None:
    """Load ``df`` into a new table and point the view named ``table`` at it.

    The new table is created with the declared column types and loaded with batched
    inserts from at most ``num_partitions`` connections. One statement then redefines the
    view, so readers see the rows before or the rows after, and a job that fails leaves the
    view as it was. Earlier tables stay for readers still at work; drop them when no query
    uses them. A target that is also a source is refused, and so is a database in which
    ``table`` is a table and not a view, by the database itself.
    """
    if table.lower() in {s.lower() for s in source_tables}:
        raise ValueError(f"table {table} is also a source of the data written to it")
    limits = {c: int(t[t.index("(") + 1:-1]) for c, t in column_types.items()
              if t.upper().startswith("VARCHAR(")}
    if limits:
        check_lengths(df, limits)
    spark = df.sparkSession
    version = f"{table}_{uuid.uuid4().hex[:12]}"
    _execute(spark, db, [create_table_sql(db, version, column_types)])
    (df.coalesce(num_partitions).write.mode("append").option("batchsize", batch_size)
     .jdbc(db.url, db.name(version), properties=db.properties))
    _execute(spark, db, [view_sql(db, table, version, list(column_types))])


def publish_tables_per_value(df: DataFrame, db: Database, key: str = "cod_ra",
                             prefix: str = S.SPLIT_TABLE_PREFIX, drop: tuple[str, ...] = ("cod",),
                             column_types: dict[str, str] = RAW_COLUMN_TYPES,
                             max_parallel: int = 4) -> list[tuple[str, int]]:
    """One database table per non-NULL ``key`` value, written concurrently from one cached read.

    The value list (one row per value) is checked for valid, distinct table
    names before anything is written. Each name is a view of its
    own that shows the newest table; those of values absent today are left untouched. Returns
    (table name, rows) per written table.
    """
    from concurrent.futures import ThreadPoolExecutor

    from remessa.operators.split import check_names, output_name

    counts = (df.where(F.col(key).isNotNull()).groupBy(key).count()
              .select(key, output_name(F.col(key), prefix).alias("table_name"), "count").collect())
    check_names([r.table_name for r in counts], for_tables=True)
    types = {c: t for c, t in column_types.items() if c not in drop}
    source = df.drop(*drop).persist()
    try:
        def write(row):
            publish_table(source.where(F.col(key) == row[key]), db, row.table_name, types)
            return row.table_name, row["count"]
        with ThreadPoolExecutor(max_workers=max_parallel) as pool:
            return list(pool.map(write, counts))
    finally:
        source.unpersist()
