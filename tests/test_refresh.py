"""The refresh of new deliveries against tables built from all current rows at once."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from remessa import schema as S
from remessa.operators import enrich as E
from remessa.operators import report as R
from remessa.operators import split as SP
from remessa.plans import refresh
from remessa.plans.deliveries import append_new_files, loaded_rows, merge_new_deliveries
from remessa.sources import extract as X
from remessa.sources import tables as T
from remessa.sources.store import TableStore

HEADER = "|".join(S.EXTRACT_HEADER) + "|"


def store_of(spark) -> TableStore:
    return TableStore(spark, tempfile.mkdtemp(prefix="remessa-refresh-"))


def multiset(df) -> Counter:
    return Counter(map(str, df.collect()))


def built_at_once(raw, ref) -> dict[str, Counter]:
    """All tables of the refresh, made from the raw rows without earlier tables."""
    tables = {S.RAW_TABLE: multiset(raw), S.REPORT_TABLE: multiset(R.period_report(raw)), S.ENRICHED_TABLE: multiset(E.enrich_names(raw, ref))}
    names = [r[0] for r in SP.split_counts(raw).where("table_name IS NOT NULL").select("table_name").collect()]
    split = SP.split_rows(raw).collect()
    return tables | {n: Counter(str(r).replace(f"table_name='{n}', ", "") for r in split if r["table_name"] == n) for n in names}


def deliveries(spark, found: dict[int, tuple[str, list[str]]]):
    """Manifest and lines of deliveries {id: (file name, lines)}, received in the order of their ids."""
    files = spark.createDataFrame([(i, name, f"2023-02-{i:02d} 10:00:00") for i, (name, _) in found.items()],
                                  "file_id bigint, file_name string, received_at string")
    files = files.select("file_id", "file_name", F.lit("x").alias("sender"), F.lit("2023-02-01").cast("date").alias("business_date"),
                         F.col("received_at").cast("timestamp_ntz"), F.lit(None).cast("bigint").alias("declared_rows"))
    lines = [(i, k, line) for i, (_, rows) in found.items() for k, line in enumerate([HEADER, *rows], 1)]
    return spark.createDataFrame(lines, S.LINES_SCHEMA), files


def row(cod, line, day, premium):
    return f"{cod}|{line}|1|aaaa|2023-02-{day:02d}|1|0|5|{premium}|0|0|"


@pytest.fixture(scope="module")
def ref(spark):
    return spark.createDataFrame([(1, "One", "a"), (1, "One", "a"), (2, None, "b")], S.LOOKUP_SCHEMA)


def test_runs_change_only_what_deliveries_change(spark, ref):
    store = store_of(spark)
    found = {1: ("a", [row(1, 7, 1, 10), row(1, 7, 1, 10), row(2, 8, 1, 3)]), 2: ("b", [row(1, 7, 2, 4), row(3, 7, 2, 4)])}

    def run(lookup=ref, check=True):
        lines, files = deliveries(spark, found)
        got = {r[0]: tuple(r)[1:] for r in refresh.refresh_new_deliveries(lines, files, lookup, store).collect()}
        tables = refresh.RefreshedTables(store)
        assert all(before - removed + added == after for before, removed, added, after in got.values())
        versions = {n: t["version"] for n, t in tables.tables.items()}
        if not check:
            return got, versions
        merged = merge_new_deliveries(lines, files, store_of(spark)).select(*S.RAW_COLUMNS)
        wanted = built_at_once(merged, lookup)
        assert {n: multiset(tables.read(n)) for n in got} == wanted
        assert {n: counts[3] for n, counts in got.items()} == {n: rows.total() for n, rows in wanted.items()}
        return got, versions

    got, first = run(check=False)
    assert got == {S.RAW_TABLE: (0, 0, 5, 5), S.REPORT_TABLE: (0, 0, 2, 2), S.ENRICHED_TABLE: (0, 0, 8, 8),
                   "tb_codra_7": (0, 0, 4, 4), "tb_codra_8": (0, 0, 1, 1)}
    # The same lines again, and a second run: no table is touched.
    found[3] = found[1]
    for _ in range(2):
        got, versions = run(check=False)
        assert versions == first and all(counts[1:3] == (0, 0) for counts in got.values())
    # A copy fewer of a repeated row leaves the deduplicated day as it was; line 8 vanishes; a broken file is rejected.
    found |= {4: ("a", [row(1, 7, 1, 10)]), 5: ("b", ["x|1|"])}
    got, versions = run()
    assert got == {S.RAW_TABLE: (5, 2, 0, 3), S.REPORT_TABLE: (2, 0, 0, 2), S.ENRICHED_TABLE: (8, 3, 0, 5), "tb_codra_7": (4, 1, 0, 3)}
    assert versions[S.REPORT_TABLE] == first[S.REPORT_TABLE]
    assert refresh.RefreshedTables(store).read("tb_codra_8").count() == 1
    assert [r["file_id"] for r in refresh.rejected_deliveries(store).collect()] == [5]
    # Line 8 is back with other rows, which replace those that stayed; a corrected day counts as removed and added.
    found[6] = ("b", [row(1, 7, 2, 9), row(2, 8, 3, 1), row(2, 8, 3, 1)])
    got, _ = run(check=False)
    assert got["tb_codra_8"] == (1, 1, 2, 2) and got[S.REPORT_TABLE] == (2, 1, 1, 2)
    # Another name changes the enriched rows of its customer, and nothing else.
    got, _ = run(spark.createDataFrame([(1, "One", "a"), (1, "One", "a"), (2, "Two", "b")], S.LOOKUP_SCHEMA))
    assert got[S.ENRICHED_TABLE][1:3] == (2, 2) and got[S.RAW_TABLE][1:3] == (0, 0)


def test_new_lines_are_parsed_once_and_rejected_ones_left_out(spark, monkeypatch):
    store, parsed, typed_lines = store_of(spark), [], X.typed_lines
    monkeypatch.setattr(X, "typed_lines", lambda *args, **named: parsed.append(args) or typed_lines(*args, **named))
    # Made-up deliveries: the second has a broken line, the third no data lines; the first is listed twice.
    lines, files = deliveries(spark, {1: ("a", [row(1, 7, 1, 10), "", row(1, 7, 1, 10)]), 2: ("b", [row(1, 7, 2, 4), "x|1|"]), 3: ("c", [])})
    files = files.union(files.where("file_id = 1"))
    new = append_new_files(lines, files, store)
    assert len(parsed) == 1
    assert sorted((r.file_id, r.line_no, r.vlr_premio_cobra) for r in new.collect()) == [(1, 2, 10.0), (1, 4, 10.0)]
    assert [r.file_id for r in refresh.rejected_deliveries(store).collect()] == [2]
    assert append_new_files(lines, files, store).count() == 0 and loaded_rows(store).count() == 2


def test_odd_deliveries_match_tables_built_at_once(spark, odd):
    lines, files, ref = T.extract_lines(spark, odd), T.extract_files(spark, odd), T.customer_ref(spark, odd)
    store = store_of(spark)
    refresh.refresh_new_deliveries(lines, files.where("file_id % 3 <> 0"), ref, store)
    got = refresh.refresh_new_deliveries(lines, files, ref, store).collect()
    wanted = built_at_once(merge_new_deliveries(lines, files, store_of(spark)).select(*S.RAW_COLUMNS), ref)
    assert {r["table_name"]: r["rows_after"] for r in got} == {n: rows.total() for n, rows in wanted.items()}
    tables = refresh.RefreshedTables(store)
    for name in (S.RAW_TABLE, S.ENRICHED_TABLE):
        assert multiset(tables.read(name)) == wanted[name]
