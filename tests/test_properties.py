"""Property tests: the field splitter against a plain reading, and laws of the report and split."""

from __future__ import annotations

import collections
import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from remessa import schema as S
from remessa.functions import parsing as P
from remessa.operators import report as R
from remessa.operators import split as SP
from tests import extract_rules as ref

# Lines drawn from the characters that matter to the splitter.
line_text = st.text(alphabet=st.sampled_from(list('ab|"\r x1ç')), max_size=40)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(line_text, min_size=50, max_size=200))
def test_split_fields_matches_plain_reading(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = {r.i: list(r.f) for r in df.select("i", P.split_fields(F.col("line")).alias("f")).collect()}
    for i, s in enumerate(lines):
        assert got[i] == ref.split_line(s), (s, got[i])


codes = st.one_of(st.none(), st.integers(1, 3))
days = st.one_of(st.none(), st.sampled_from([dt.datetime(2023, 2, 1), dt.datetime(2023, 2, 28),
                                              dt.datetime(2023, 3, 1)]))
amounts = st.one_of(st.none(), st.sampled_from([0.0, 1.5, -2.25, 10.0]))
rows = st.tuples(codes, st.one_of(st.none(), st.sampled_from([10, 20])), st.integers(1, 2),
                 st.sampled_from(["aaaa", "AAAA", None]), days, st.integers(0, 2), st.integers(0, 2),
                 amounts, amounts, amounts, amounts)


def _totals(df):
    return {(r.cod, r.dat_ult_at): tuple(r[c] for c in S.AMOUNT_COLUMNS)
            for r in R.daily_totals(df).collect()}


def _close(a, b):
    return set(a) == set(b) and all(
        all(math.isclose(x, y, abs_tol=1e-9) for x, y in zip(a[k], b[k])) for k in a)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(rows, min_size=1, max_size=60), st.integers(1, 7))
def test_report_ignores_copies_and_partitioning(spark, data, parts):
    df = spark.createDataFrame(data, S.RAW_SCHEMA)
    base = _totals(df)
    assert _close(base, _totals(df.unionByName(df.limit(len(data) // 2 + 1))))
    assert _close(base, _totals(df.repartition(parts)))


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(rows, min_size=1, max_size=60))
def test_split_outputs_plus_null_rows_equal_the_input(spark, data):
    df = spark.createDataFrame(data, S.RAW_SCHEMA)
    out = [tuple(r)[1:] for r in SP.split_rows(df).collect()]
    nulls = [tuple(r)[1:] for r in df.where(F.col("cod_ra").isNull()).collect()]
    want = [tuple(r)[1:] for r in data]
    assert collections.Counter(out + nulls) == collections.Counter(want)
