"""Reports and checks on six movements, against rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from remessa import schema as S
from remessa.operators import analytics as A
from remessa.operators import lookup as L
from remessa.operators import quality as Q
from remessa.operators import split as SP


def day(month: int, number: int) -> dt.datetime:
    return dt.datetime(2023, month, number)


FEB_1, FEB_2, FEB_3, MAR_5 = day(2, 1), day(2, 2), day(2, 3), day(3, 5)
# Made-up movements for the test: customers 1 and 3 tie on premium, the products of line
# 10 tie on claims paid, line 20 has no premium and no policies, and one customer's
# amounts, one line and one customer with its date are missing.
MOVES = [
    (1, 10, 1, "aaaa", FEB_1, 2, 1, 100.0, 50.0, 5.0, 4.0),
    (1, 10, 2, "aaaa", FEB_3, 1, 0, 10.0, 30.0, 0.0, 8.0),
    (2, 10, 1, "aaaa", FEB_1, 0, 0, 20.0, 20.0, 0.0, 4.0),
    (2, 20, 1, "AAAA", FEB_2, None, None, None, None, None, None),
    (3, None, 1, None, MAR_5, 1, 1, 5.0, 80.0, 1.0, 1.0),
    (None, 20, 2, "aaaa", None, 0, 0, 7.0, 0.0, 0.0, 2.0),
]
# Made-up customer names for the test; the second "ána" is spelled with a combining accent.
LOOKUP = [(1, "Ána", "PF"), (2, "Beta", "PJ"), (2, "Beta Filial", "PJ"), (9, " ána", "PF"), (None, "Sem", "PF")]

REPORTS = {
    A.totals_rollup_line_product: [
        (10, 1, 0, 2, 70.0, 120.0), (10, 2, 0, 1, 30.0, 10.0), (20, 1, 0, 1, 0.0, 0.0), (20, 2, 0, 1, 0.0, 7.0),
        (None, 1, 0, 1, 80.0, 5.0), (10, None, 1, 3, 100.0, 130.0), (20, None, 1, 2, 0.0, 7.0),
        (None, None, 1, 1, 80.0, 5.0), (None, None, 2, 6, 180.0, 142.0)],
    A.monthly_totals_by_line: [
        (10, FEB_1.date(), 3, 130.0, 100.0, 5.0, 16.0, 3, 1), (20, FEB_1.date(), 1, 0.0, 0.0, 0.0, 0.0, 0, 0),
        (None, dt.date(2023, 3, 1), 1, 5.0, 80.0, 1.0, 1.0, 1, 1)],
    A.loss_ratio_by_line: [(10, 100.0, 16.0, 5.0, 0.16), (20, 0.0, 2.0, 0.0, None)],
    A.renewal_share_by_line: [(10, 3, 1, 0.25), (20, 0, 0, None)],
    A.top_customers_by_premium: [(1, 1, 80.0, 2), (2, 3, 80.0, 1), (3, 2, 20.0, 2)],
    A.cumulative_premium_by_customer: [
        (1, FEB_1, 50.0, 50.0), (1, FEB_3, 30.0, 80.0), (2, FEB_1, 20.0, 20.0), (2, FEB_2, 0.0, 20.0),
        (3, MAR_5, 80.0, 80.0)],
    A.daily_line_change: [(10, FEB_1, 70.0, None, None), (10, FEB_3, 30.0, 70.0, -40.0), (20, FEB_2, 0.0, None, None)],
    A.top_products_per_line: [(10, 1, 1, 8.0), (10, 2, 2, 8.0), (20, 1, 2, 2.0), (20, 2, 1, 0.0)],
    A.customer_line_mix: [(1, 80.0, {10: 80.0}), (2, 20.0, {10: 20.0, 20: 0.0}), (3, 80.0, {})],
    A.customer_activity_span: [(1, 2, 2, FEB_1, FEB_3), (2, 2, 2, FEB_1, FEB_2), (3, 1, 1, MAR_5, MAR_5)],
    A.amount_outliers_by_line: [],
    SP.split_counts: [("tb_codra_10", 10, 3), ("tb_codra_20", 20, 2), (None, None, 1)],
    Q.allowed_values_summary: [("cod_00aaaj", "not_null", 1, 6, 0), ("cod_00aaaj", "isin", 1, 6, 1)],
    Q.allowed_values_failures: [(2, "cod_00aaaj", "isin", "AAAA"), (3, "cod_00aaaj", "not_null", None)],
    Q.exact_duplicates: [],
}


def rows_of(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def moves(spark):
    return spark.createDataFrame(MOVES, S.RAW_SCHEMA).cache()


@pytest.fixture(scope="module")
def lookup(spark):
    return spark.createDataFrame(LOOKUP, S.LOOKUP_SCHEMA).cache()


@pytest.mark.parametrize("report", REPORTS, ids=lambda f: f.__name__)
def test_report(moves, report):
    assert rows_of(report(moves)) == sorted(REPORTS[report], key=repr)


def test_rows_without_a_line_are_counted_even_if_there_are_none(moves):
    assert rows_of(SP.split_counts(moves.where("cod_ra = 10"))) == [("tb_codra_10", 10, 3), (None, None, 0)]


def test_outlier_distance(spark):
    rows = [(1, 10, 1, "aaaa", FEB_1, 1, 1, 1.0, premium, 0.0, 0.0) for premium in [10.0] * 20 + [1010.0]]
    found = A.amount_outliers_by_line(spark.createDataFrame(rows, S.RAW_SCHEMA)).collect()
    # One value among n lies the square root of n - 1 deviations from the mean.
    assert [(r["vlr_premio_cobra"], round(r["z"], 9)) for r in found] == [(1010.0, round(math.sqrt(20), 9))]


def test_duplicates(spark):
    other_product = (*MOVES[0][:2], 9, *MOVES[0][3:])
    raw = spark.createDataFrame([*MOVES, MOVES[0], other_product], S.RAW_SCHEMA)
    assert rows_of(Q.exact_duplicates(raw)) == [(*MOVES[0], 2)]
    assert rows_of(Q.projection_duplicates(raw)) == [(1, FEB_1, 100.0, 50.0, 5.0, 4.0, 3, 2)]


def test_profiles(moves):
    nulls = {r["column_name"]: tuple(r)[1:] for r in Q.null_profile(moves).collect()}
    assert nulls["cod"] == (6, 1, 1 / 6) and nulls["cod_mo"] == (6, 0, 0.0)
    columns = {r["column_name"]: tuple(r)[1:] for r in Q.column_profile(moves).collect()}
    assert columns["cod"] == (1.0, 3.0, 3, 1) and columns["vlr_premio_cobra"] == (0.0, 80.0, 5, 1)


def test_lookup_checks(moves, lookup):
    assert rows_of(L.unmatched_customer_codes(moves, lookup)) == [(3, 1)]
    assert rows_of(L.repeated_lookup_keys(lookup)) == [(2, 2, 2)]
    assert rows_of(L.inactive_customers(lookup, moves)) == [(9, 1)]
    assert rows_of(L.enrich_fanout_by_customer(moves, lookup)) == [(1, 2, 1, 2), (2, 2, 2, 4), (3, 1, 0, 1)]
    assert rows_of(L.similar_customer_names(lookup)) == [("ána", [1, 9], 2)]


def test_enriched_period_totals(moves, lookup):
    totals = L.enriched_period_totals(moves, lookup).select("cod", S.DATE_COLUMN, "vlr_premio_cobra", "nome_cliente")
    assert rows_of(totals) == [
        (1, FEB_1, 50.0, "Ána"), (1, FEB_3, 30.0, "Ána"), (2, FEB_1, 20.0, "Beta Filial"),
        (2, FEB_1, 20.0, "Beta"), (2, FEB_2, 0.0, "Beta Filial"), (2, FEB_2, 0.0, "Beta")]
