"""Physical plans: filters and column pruning reach the scan, joins broadcast, no Python per row."""

from __future__ import annotations

import re

from remessa import schema as S
from remessa.operators import analytics as A
from remessa.operators import enrich as E
from remessa.operators import lookup as L
from remessa.operators import quality as Q
from remessa.operators import report as R
from remessa.sources import extract as X
from remessa.sources.tables import customer_ref, extract_lines, raw_movements


def plan_of(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_period_report_pushes_filters_and_prunes_columns(spark, sf001):
    plan = plan_of(R.period_report(raw_movements(spark, sf001)))
    assert "PushedFilters: [IsNotNull(cod), IsNotNull(dat_ult_at), EqualTo(cod,1)" in plan
    assert "GreaterThanOrEqual(dat_ult_at,2023-02-01T00:00)" in plan
    assert ("ReadSchema: struct<cod:bigint,dat_ult_at:timestamp_ntz,vlr_doc_seg_emit:double,"
            "vlr_premio_cobra:double,vlr_sinistro_avi:double,vlr_sinistro_pag:double>") in plan


def test_enrichment_broadcasts_the_lookup(spark, sf001):
    plan = plan_of(E.enrich_names(raw_movements(spark, sf001), customer_ref(spark, sf001)))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_validation_reads_two_columns_in_one_pass(spark, sf001):
    plan = plan_of(Q.allowed_values_failures(raw_movements(spark, sf001)))
    assert "ReadSchema: struct<cod:bigint,cod_00aaaj:string>" in plan
    assert "Exchange" not in plan


def test_header_binding_is_a_broadcast_join(spark, sf001):
    plan = plan_of(X.typed_lines(extract_lines(spark, sf001), file_bound=100))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_outliers_never_shuffle_rows_by_line(spark, sf001):
    plan = plan_of(A.amount_outliers_by_line(raw_movements(spark, sf001)))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_only_the_name_key_runs_python(spark, sf001):
    raw, ref = raw_movements(spark, sf001), customer_ref(spark, sf001)
    for df in (R.daily_totals(raw), A.customer_line_mix(raw), A.cumulative_premium_by_customer(raw),
               X.typed_lines(extract_lines(spark, sf001), file_bound=100), Q.column_profile(raw)):
        plan = plan_of(df)
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "ArrowEvalPython" in plan_of(L.similar_customer_names(ref))


def test_line_parsing_compiles_to_short_methods(spark, capsys):
    """The JVM leaves methods of 8,000 bytes and more uncompiled, which makes parsing several times slower."""
    lines = spark.createDataFrame([(1, 1, "|".join(S.EXTRACT_HEADER) + "|")], S.LINES_SCHEMA)
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # shows the generated code before a run
    try:
        for parsed in (X.typed_lines(lines, 1), X.rows_of_files(lines, lines.select("file_id"), 1), X.ingest_status(lines, 1)):
            parsed.explain("codegen")
            sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
            assert sizes and max(sizes) < 8000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
