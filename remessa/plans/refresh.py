"""The daily run on new and re-sent deliveries only.

Rows are written once, when their delivery is first applied, and carry its id: those of
the raw table by ``append_new_files``, the enriched ones and those of each line of business
here. A list names the delivery that counts for each file. All tables change in one
step, when a run puts its list to use, so a re-send costs its own rows, whatever the size
of the tables. Readers must keep all folders of runs: later lists refer to their rows.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from remessa import schema as S
from remessa.operators import deliveries as D
from remessa.operators import enrich as E
from remessa.operators import report as R
from remessa.operators import split as SP
from remessa.plans.deliveries import LOADED_FILES_TABLE, append_new_files, loaded_rows
from remessa.plans.jobs import table_digest
from remessa.session import bounded_broadcast, shared_dir
from remessa.sources.extract import lines_of_files
from remessa.sources.store import POINTER, TableStore

# The lists of deliveries, and the rows that runs have derived, in a folder run=<id> each.
STATE, ENRICHED_ROWS, LINE_ROWS = "refreshed_tables", "refreshed_enriched", "refreshed_lines"
# Parts of a state: deliveries that count, and the period report.
FILES, REPORT = "files", "report"

ID, RUN, NAME = (T.StructField(n, t) for n, t in (("file_id", T.LongType()), ("run", T.StringType()), ("table_name", T.StringType())))
FILES_FIELDS = T.StructType([T.StructField("file_name", T.StringType()), ID, RUN])
ENRICHED_FIELDS = T.StructType([ID, *[S.RAW_SCHEMA[c] for c in S.REPORT_COLUMNS], *S.LOOKUP_SCHEMA.fields[1:], RUN])
LINE_FIELDS = T.StructType([ID, *[f for f in S.RAW_SCHEMA.fields if f.name != "cod"], RUN, NAME])
ENRICHED_COLUMNS = ENRICHED_FIELDS.names[1:-1]
LINE_COLUMNS = LINE_FIELDS.names[1:-2]


class RefreshedTables:
    """The tables as the last complete run left them.

    ``tables`` has, by table name, its rows, the state that lists its deliveries, and whether
    it has rows today: the table of a line of business that vanished stays as it was.
    """

    def __init__(self, store: TableStore):
        self.store = store
        self.version = store.read_text(f"{STATE}/{POINTER}")
        found = json.loads(store.read_text(f"{STATE}/{self.version}/_tables")) if self.version else {}
        self.tables: dict[str, dict] = found.get("tables", {})
        self.lookup: str | None = found.get("lookup")

    def part(self, part: str, schema: T.StructType, version: str | None = None) -> DataFrame:
        version = version or self.version
        if version is None:
            return self.store.spark.createDataFrame([], schema)
        return self.store.spark.read.schema(schema).parquet(f"{self.store.root}/{STATE}/{version}/{part}")

    def read(self, name: str) -> DataFrame:
        """The rows of one table."""
        version = self.tables[name]["version"]
        if name == S.REPORT_TABLE:
            return self.part(REPORT, T.StructType([S.RAW_SCHEMA[c] for c in S.REPORT_COLUMNS]), version)
        files = self.part(FILES, FILES_FIELDS, version)
        if name == S.RAW_TABLE:
            return _of(loaded_rows(self.store), files.select("file_id")).select(*S.RAW_COLUMNS)
        if name == S.ENRICHED_TABLE:
            return _of(self.store.read(ENRICHED_ROWS, ENRICHED_FIELDS), files).select(*ENRICHED_COLUMNS)
        return _of(self.store.read(LINE_ROWS, LINE_FIELDS).where(F.col("table_name") == name), files).select(*LINE_COLUMNS)


def _of(rows: DataFrame, files: DataFrame) -> DataFrame:
    """The rows of the listed deliveries, as the listed run derived them."""
    keys = [c for c in ("file_id", "run") if c in files.columns]
    return rows.join(bounded_broadcast(files.select(*keys)), keys, "left_semi")


def _changes(old: DataFrame | None, new: DataFrame, columns: list[str], *by) -> dict:
    """Rows that only the old or only the new side holds, copies counted, per value of ``by``.

    Without an old side (None) every new row is an addition, so rows are counted, not compared.
    """
    if old is None:
        return {tuple(row[:-1]): (0, row[-1]) for row in new.groupBy(*by).agg(F.count(F.lit(1))).collect()}
    surplus = D.multiset_difference(old, new, columns)
    sums = surplus.groupBy(*by).agg(*[F.coalesce(F.sum(F.when(F.col("side") == side, F.col("copies"))), F.lit(0))
                                      for side in ("stored", "ingest")])
    return {tuple(row[:-2]): (row[-2], row[-1]) for row in sums.collect()}


def _changed_days(rows: DataFrame, old: DataFrame, new: DataFrame, cod: int, days: list[str]) -> DataFrame:
    """Daily totals of the days on which the deduplicated rows differ, and whether each existed before and does now."""
    days = [F.lit(day).cast("timestamp_ntz") for day in days]
    sides = (old.select("file_id", F.lit(True).alias("old"), F.lit(False).alias("new"))
             .union(new.select("file_id", F.lit(False), F.lit(True))).groupBy("file_id").agg(F.max("old").alias("old"), F.max("new").alias("new")))
    seen = (rows.where((F.col("cod") == cod) & F.col(S.DATE_COLUMN).isin(days)).join(bounded_broadcast(sides), "file_id")
            .groupBy(*S.REPORT_COLUMNS).agg(F.max("old").alias("old"), F.max("new").alias("new")))
    totals = [F.coalesce(F.sum(F.when(F.col("new"), F.col(c))), F.lit(0.0)).alias(c) for c in S.AMOUNT_COLUMNS]
    return (seen.groupBy("cod", S.DATE_COLUMN)
            .agg(*totals, F.max(F.col("old") != F.col("new")).alias("changed"), F.max("old").alias("old"), F.max("new").alias("new"))
            .where("changed"))


def refresh_new_deliveries(lines: DataFrame, files: DataFrame, ref: DataFrame, store: TableStore, cod: int = 1,
                           start: str = "2023-02-01", end: str = "2023-02-28") -> DataFrame:
    """Apply the deliveries not applied before to the raw table, report, enriched and per-line tables.

    Each file counts with its latest accepted delivery. Returns one row per table: its
    rows before, those removed and added (as multisets of whole rows; a daily total
    changes with the deduplicated rows it sums), and its rows after. Tables whose rows stay
    the same are left untouched, so a re-send with unchanged lines and a second run change
    nothing. Applied deliveries are recorded with the reason if one is rejected, see
    ``rejected_deliveries``. A changed lookup derives the enriched rows of all files anew.
    A run that stops leaves all tables as they were, and the next one does its work.
    """
    spark = files.sparkSession
    shared_dir(spark)
    append_new_files(lines, files, store)
    before, run, lookup = RefreshedTables(store), uuid.uuid4().hex, table_digest(ref)
    judged = store.read(LOADED_FILES_TABLE).select("file_id", F.col("reason").isNotNull().alias("rejected"))
    old = before.part(FILES, FILES_FIELDS)
    kept_runs = old.where(F.lit(lookup == before.lookup)).select("file_id", F.col("run").alias("kept"))
    new = (D.current_deliveries(files, judged).join(kept_runs, "file_id", "left")
           .select("file_name", "file_id", F.coalesce("kept", F.lit(run)).alias("run")).checkpoint())
    entering, leaving = new.where(F.col("run") == run), old.join(new, ["file_id", "run"], "left_anti").checkpoint()
    n_entering, n_leaving = entering.count(), leaving.count()
    tables = {name: dict(table) for name, table in before.tables.items()}
    changes: dict[str, tuple[int, int]] = {}

    if n_entering or n_leaving or not before.version:
        loaded = loaded_rows(store)
        fresh = lines_of_files(loaded, entering, n_entering)
        store.write_version(E.enrich_names(fresh, ref, keep=("file_id",)), ENRICHED_ROWS, version=f"run={run}")
        by_line = SP.split_rows(fresh.select("file_id", *S.RAW_COLUMNS))
        # New rows are counted once, by day of the report and line of business.
        day = F.when((F.col("cod") == cod) & R.in_period(start, end), F.col(S.DATE_COLUMN).cast("string"))
        counted = _changes(None, fresh, S.RAW_COLUMNS, day, SP.output_name(F.col("cod_ra")))
        SP.check_names(sorted({name for _, name in counted if name is not None}), for_tables=False)
        store.write_version(SP.write_layout(by_line), LINE_ROWS, "table_name", version=f"run={run}")

        by_day = _changes(lines_of_files(loaded, leaving, n_leaving), fresh, S.RAW_COLUMNS, day) if n_leaving else counted
        changes[S.RAW_TABLE] = tuple(map(sum, zip((0, 0), *by_day.values())))
        enriched = store.read(ENRICHED_ROWS, ENRICHED_FIELDS)
        changes[S.ENRICHED_TABLE] = _changes(_of(enriched, leaving) if n_leaving else None, enriched.where(F.col("run") == run),
                                             ENRICHED_COLUMNS).get((), (0, 0))
        line_rows = store.read(LINE_ROWS, LINE_FIELDS)
        gone = [_of(line_rows, leaving).select("table_name", *LINE_COLUMNS)] if n_leaving else []
        # Rows that stayed when their line vanished are replaced if it is back.
        gone += [before.read(name).select(F.lit(name), *LINE_COLUMNS) for name, table in tables.items() if not table["present"]]
        if gone:
            by_name = _changes(reduce(DataFrame.union, gone), line_rows.where(F.col("run") == run), ["table_name", *LINE_COLUMNS], "table_name")
            changes |= {name: counts for (name,), counts in by_name.items()}
        else:
            for (_, name), (_, rows) in counted.items():
                if name is not None:
                    changes[name] = (0, changes.get(name, (0, 0))[1] + rows)

        days = _changed_days(loaded, old, new, cod, sorted({key[0] for key in by_day if key[0] is not None})).checkpoint()
        changes[S.REPORT_TABLE] = (days.where("old").count(), days.where("new").count())
        version = f"version={run}"
        if any(changes[S.REPORT_TABLE]) or not before.version:
            report = before.read(S.REPORT_TABLE) if before.version else days.select(*S.REPORT_COLUMNS).limit(0)
            report = report.join(days, ["cod", S.DATE_COLUMN], "left_anti").union(days.where("new").select(*S.REPORT_COLUMNS))
            store.write_version(report.coalesce(1), STATE, version=version, part=REPORT)
        for name, (removed, added) in changes.items():
            table = tables.get(name, {"rows": 0})
            rows = table["rows"] - removed + added
            if rows == 0 and name not in (S.RAW_TABLE, S.ENRICHED_TABLE, S.REPORT_TABLE):
                tables[name] = table | {"present": False}
            elif removed or added or name not in tables:
                tables[name] = {"rows": rows, "version": version, "present": True}
        store.write_version(new.coalesce(1), STATE, version=version, part=FILES)
        store.replace_text(f"{STATE}/{version}/_tables", json.dumps({"tables": tables, "lookup": lookup}))
        store.switch(STATE, version)

    result = [(name, before.tables.get(name, {"rows": 0})["rows"], *changes.get(name, (0, 0)), table["rows"])
              for name, table in tables.items() if table["present"]]
    return spark.createDataFrame(result, "table_name string, rows_before bigint, rows_removed bigint, rows_added bigint, rows_after bigint")


def rejected_deliveries(store: TableStore) -> DataFrame:
    """Deliveries that runs have rejected, with the reason."""
    return store.read(LOADED_FILES_TABLE).where("reason IS NOT NULL").select("file_id", "reason")
