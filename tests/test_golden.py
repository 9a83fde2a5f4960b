"""Hand-derived results on a twelve-line extract, and the inputs the jobs must reject."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from remessa import schema as S
from remessa.functions import parsing as P
from remessa.sources import extract as X
from remessa.sources.store import TableStore

HEADER = "COD|COD_RA|COD_MO|00AAAJ|DAT_ULT_AT|QTD_DOC_SEG_N|QTD_DOC_SEG_R|VLR_DOC_SEG_EMIT|VLR_PREMIO_COBRA|VLR_SINISTRO_AVI|VLR_SINISTRO_PAG|"
# Made-up movement lines for the test: an exact copy (2), a copy after the
# report projection (3), a float-spelled key with an unpadded date and a NaN
# token (4), the period's last day with NULL measures (5), days just outside
# the period (6, 7), an impossible date (8), leading zeros (9), a NULL split key
# and code (10), a sentinel date (11) and a NULL key (12).
BODY = [
    "1|10|1|aaaa|2023-02-01|1|0|100.5|10|5|1|",
    "1|10|1|aaaa|2023-02-01|1|0|100.5|10|5|1|",
    "1|20|2|bbbb|2023-02-01|7|3|100.5|10|5|1|",
    "1.0|10|1|aaaa|2023-2-1|2||50.25|NaN|0|-1|",
    "1|20|1|aaaa|2023-02-28|1|1|20|2|||",
    "1|20|1|AAAA|2023-03-01|1|1|30|3|3|3|",
    "1|10|1|aaaa|2023-01-31|1|1|40|4|4|4|",
    "1|30|1|aaaa|2023-02-30|1|1|60|6|6|6|",
    "2|30|1|000123|2023-02-15|1|1|70|7|7|7|",
    "3||1||2023-02-15|1|1|80|8|8|8|",
    "4|10|1|aaaa|9999-12-31|1|1|90|9|9|9|",
    "|10|1|aaaa||1|1|5|5|5|5|",
]
# Made-up customer names for the test.
LOOKUP = [(1, "Alfa", "PF"), (2, "Beta", "PJ"), (2, "Beta Filial", "PJ"), (3, None, "PF"),
          (9, "Sem movimento", "PME")]


def lines_df(spark, files: dict[int, list[str]]):
    rows = [(fid, i + 1, line) for fid, ls in files.items() for i, line in enumerate(ls)]
    return spark.createDataFrame(rows, S.LINES_SCHEMA)


def files_df(spark, ids):
    rows = [(fid, f"f{fid}.txt", "S1", dt.date(2023, 3, 1), dt.datetime(2023, 3, 1, 6), None)
            for fid in ids]
    return spark.createDataFrame(rows, S.FILES_SCHEMA)


@pytest.fixture()
def store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="remessa-golden-"))


@pytest.fixture()
def golden(spark):
    lines = lines_df(spark, {1: [HEADER] + BODY})
    rows, status = X.ingest_lines(lines, file_bound=1)
    return rows.select(*S.RAW_COLUMNS), status


def test_ingest(golden):
    raw, status = golden
    got = raw.collect()
    assert len(got) == 12 and len(raw.columns) == 11
    nulls = sorted(r.cod_ra for r in got if r.dat_ult_at is None)
    assert nulls == [10, 30]
    assert status.collect()[0].rejected is False


def test_period_report(spark, golden):
    from remessa.operators.report import period_report
    got = sorted(tuple(r) for r in period_report(golden[0]).collect())
    assert got == [(1, dt.datetime(2023, 2, 1), 150.75, 10.0, 5.0, 0.0),
                   (1, dt.datetime(2023, 2, 28), 20.0, 2.0, 0.0, 0.0)]


def test_enrich(spark, golden):
    from remessa.operators.enrich import enrich_names
    ref = spark.createDataFrame(LOOKUP, S.LOOKUP_SCHEMA)
    names = [r.nome_cliente for r in enrich_names(golden[0], ref).collect()]
    assert len(names) == 13
    assert names.count("Alfa") == 8 and names.count("Beta") == 1 and names.count("Beta Filial") == 1
    assert names.count(S.DEFAULT_CUSTOMER_NAME) == 3


def test_enrich_with_empty_lookup(spark, golden):
    from remessa.operators.enrich import enrich_names
    ref = spark.createDataFrame([], S.LOOKUP_SCHEMA)
    names = [r.nome_cliente for r in enrich_names(golden[0], ref).collect()]
    assert names == [S.DEFAULT_CUSTOMER_NAME] * 12


def test_split_counts_and_columns(spark, golden):
    from remessa.operators.split import split_rows
    out = split_rows(golden[0])
    assert "cod" not in out.columns
    counts = {r.table_name: r["count"] for r in out.groupBy("table_name").count().collect()}
    assert counts == {"tb_codra_10": 6, "tb_codra_20": 3, "tb_codra_30": 2}


def test_validate(spark, golden):
    from remessa.operators.quality import allowed_values_failures
    got = sorted((r.cod, r.check_name, r.failure_case)
                 for r in allowed_values_failures(golden[0]).collect())
    assert got == [(1, "isin", "AAAA"), (1, "isin", "bbbb"), (2, "isin", "000123"),
                   (3, "not_null", None)]


@pytest.mark.parametrize("bad, reason", [
    ("1.5|10|1|aaaa|2023-02-01|1|0|1|1|1|1|", "cod is not a whole number"),
    ("abc|10|1|aaaa|2023-02-01|1|0|1|1|1|1|", "cod is not a whole number"),
    ("1|10|1|aaaa|2023-02-01|1|0|1,5|1|1|1|", "vlr_doc_seg_emit is not a number"),
    ("1|10|1|aaaaaaa|2023-02-01|1|0|1|1|1|1|", "cod_00aaaj over 6 characters"),
    ("1|10|1|aaaa|2023-02-01|1|0|1|1|1|1|x|", "more fields than the header"),
])
def test_fatal_values_reject_the_whole_file(spark, bad, reason):
    lines = lines_df(spark, {1: [HEADER] + BODY[:3] + [bad], 2: [HEADER] + BODY[:2]})
    rows, status = X.ingest_lines(lines, file_bound=2)
    st = {r.file_id: r.reason for r in status.collect()}
    assert st == {1: reason, 2: None}
    assert {r.file_id for r in rows.collect()} == {2}


def test_missing_column_rejects_and_header_only_loads_nothing(spark):
    no_cod = HEADER.replace("COD|", "", 1)
    lines = lines_df(spark, {1: [no_cod, "10|1|aaaa|2023-02-01|1|0|1|1|1|1|"], 2: [HEADER]})
    rows, status = X.ingest_lines(lines, file_bound=2)
    st = {r.file_id: (r.reason, r.data_lines) for r in status.collect()}
    assert st == {1: ("missing column COD", 1), 2: (None, 0)}
    assert rows.count() == 0


def test_reordered_extra_and_quoted_columns_bind_by_name(spark):
    header = 'EXTRA|COD_RA|COD|"00AAAJ"|COD_MO|DAT_ULT_AT|QTD_DOC_SEG_N|QTD_DOC_SEG_R|VLR_DOC_SEG_EMIT|VLR_PREMIO_COBRA|VLR_SINISTRO_AVI|VLR_SINISTRO_PAG|\r'
    line = 'x|10|7|"a|""b"|1|2023-02-01|1|0|1e2|2|3|4|\r'
    rows, _ = X.ingest_lines(lines_df(spark, {1: [header, line, ""]}), file_bound=1)
    r = rows.collect()
    assert len(r) == 1
    assert (r[0].cod, r[0].cod_ra, r[0].cod_00aaaj, r[0].vlr_doc_seg_emit) == (7, 10, 'a|"b', 100.0)


def test_large_codes_stay_exact(spark):
    big = 2 ** 53 + 1
    rows, _ = X.ingest_lines(lines_df(spark, {1: [HEADER, f"{big}|10|1|aaaa|2023-02-01|1|0|1|1|1|1|"]}), 1)
    assert rows.collect()[0].cod == big


def test_publish_refuses_own_source_and_reruns_replace(spark, store, golden):
    raw = golden[0]
    store.publish(raw, S.RAW_TABLE)
    again = store.read(S.RAW_TABLE)
    with pytest.raises(ValueError):
        store.publish(again.where(F.col("cod") == 1), S.RAW_TABLE)
    for _ in range(3):
        store.publish(raw, S.RAW_TABLE)
    assert store.read(S.RAW_TABLE).count() == 12
    assert not store.exists("_staging/" + S.RAW_TABLE)


def test_report_filter_as_text_expression(spark, golden):
    from remessa.operators.report import daily_totals, period_report
    text = "cod = 1 AND dat_ult_at BETWEEN '2023-02-01' AND '2023-02-28'"
    got = sorted(tuple(r) for r in daily_totals(golden[0], text).collect())
    assert got == sorted(tuple(r) for r in period_report(golden[0]).collect())


def test_integer_spellings(spark):
    body = ["+7|010|-3.00|aaaa|2023-02-01|7.|0|1|1|1|1|"]
    rows, status = X.ingest_lines(lines_df(spark, {1: [HEADER] + body}), 1)
    r = rows.collect()[0]
    assert (r.cod, r.cod_ra, r.cod_mo, r.qtd_doc_seg_n) == (7, 10, -3, 7)



def test_carriage_return_inside_a_field_is_not_a_number(spark):
    body = ["7\r|10|1|aaaa|2023-02-01|1|0|1|1|1|1|"]
    _, status = X.ingest_lines(lines_df(spark, {1: [HEADER] + body}), 1)
    assert status.collect()[0].reason == "cod is not a whole number"
    fields = spark.createDataFrame([('""\r|x|',)], "line string") \
        .select(P.split_fields(F.col("line")).alias("f")).collect()[0].f
    assert list(fields) == ['""\r', "x", ""]
