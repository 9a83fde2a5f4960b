"""The schema check reads what a table's files hold, and rules report every failure from one scan."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from remessa import schema as S
from remessa.operators import analytics as A
from remessa.plans import reports


def checked(spark, table) -> dict[str, tuple]:
    """The schema check of a stored table by column: (present, type_ok, null_count, passed)."""
    folder = tempfile.mkdtemp(prefix="remessa-contract-")
    table.write.parquet(f"{folder}/raw_movements.parquet")
    return {r.column_name: tuple(r)[1:] for r in reports.check_column_contract(spark, folder).collect()}


@pytest.fixture(scope="module")
def sound(spark):
    values = {"bigint": "7", "string": "'aaaa'", "timestamp_ntz": "TIMESTAMP_NTZ '2023-02-01'", "double": "1.5"}
    return spark.range(2).selectExpr(*[f"CAST({values[t.simpleString()]} AS {t.simpleString()}) AS {c}" for c, t in S.RAW_FIELDS])


def test_a_sound_table_passes_and_extra_columns_do_not_matter(spark, sound):
    assert set(checked(spark, sound.withColumn("extra", F.lit(1))).values()) == {(True, True, 0, True)}


def test_absent_and_misnamed_columns_and_wrong_types_fail(spark, sound):
    got = checked(spark, sound.drop("cod_mo").withColumnRenamed("cod_ra", "COD_RA")
                  .withColumn("vlr_premio_cobra", F.lit("1.5")).withColumn("cod", F.lit(7)))
    assert got["cod_mo"] == got["cod_ra"] == (False, False, None, False)
    assert got["vlr_premio_cobra"] == got["cod"] == (True, False, 0, False)
    assert sum(passed for *_, passed in got.values()) == len(S.RAW_COLUMNS) - 4


def test_a_column_that_some_files_lack_is_missing_in_their_rows(spark, sound):
    folder = tempfile.mkdtemp(prefix="remessa-contract-")
    sound.write.parquet(f"{folder}/raw_movements.parquet")
    sound.drop("cod_mo").write.mode("append").parquet(f"{folder}/raw_movements.parquet")
    got = {r.column_name: tuple(r)[1:] for r in reports.check_column_contract(spark, folder).collect()}
    assert got["cod_mo"] == (True, True, 2, False)


def test_customers_without_a_known_premium_rank_at_zero(spark):
    raw = spark.createDataFrame([(1, -5.0), (2, None), (2, None), (3, 4.0), (None, 9.0)], "cod bigint, vlr_premio_cobra double")
    assert [tuple(r) for r in A.top_customers_by_premium(raw).collect()] == [(1, 3, 4.0, 1), (2, 2, 0.0, 2), (3, 1, -5.0, 1)]
