"""The JDBC module's generated statements and declared types (no database is needed)."""

from __future__ import annotations

from remessa import schema as S
from remessa.sources import jdbc as J


def test_declared_storage_types_cover_the_raw_table():
    assert list(J.RAW_COLUMN_TYPES) == S.RAW_COLUMNS
    assert J.RAW_COLUMN_TYPES["cod_00aaaj"] == "VARCHAR(6)"


def test_create_table_quotes_names():
    db = J.Database("jdbc:example://host/db")
    sql = J.create_table_sql(db, "tb_raw_data", {"cod": "NUMBER", "cod_00aaaj": "VARCHAR(6)"})
    assert sql == 'CREATE TABLE "tb_raw_data" ("cod" NUMBER, "cod_00aaaj" VARCHAR(6))'


def test_custom_schema_declares_spark_types():
    ddl = J.spark_type_ddl(S.RAW_SCHEMA)
    assert ddl.startswith("cod BIGINT, cod_ra BIGINT")
    assert "dat_ult_at TIMESTAMP_NTZ" in ddl and "vlr_sinistro_pag DOUBLE" in ddl


def test_publish_refuses_its_own_source(spark):
    import pytest
    df = spark.createDataFrame([], S.RAW_SCHEMA)
    with pytest.raises(ValueError):
        J.publish_table(df, J.Database("jdbc:example://h/db"), "tb_raw_data",
                        source_tables=("TB_RAW_DATA",))


def test_length_check_fails_before_writing(spark):
    import pytest
    df = spark.createDataFrame([(1, "aaaaaaa")], "cod bigint, cod_00aaaj string")
    with pytest.raises(ValueError):
        J.check_lengths(df, {"cod_00aaaj": 6})
    J.check_lengths(df.where("cod = 2"), {"cod_00aaaj": 6})


def test_every_key_falls_into_one_range_of_similar_size(spark):
    odd = [None, 0, -1, -2 ** 63, -2 ** 63 + 1, 2 ** 53 + 1, 2 ** 63 - 1, 2 ** 63 - 2]
    keys = [*odd, *range(0, 3000, 3), *range(10 ** 12, 10 ** 12 + 1000), *[7] * 900]  # a third of the rows share a key
    rows = spark.createDataFrame([(k,) for k in keys], "cod bigint")
    bounds = J.range_bounds(rows, "cod", 16)
    parts = J.range_predicates(J.Database("jdbc:example://h/db", quote="`"), "cod", bounds)
    held = rows.selectExpr(*[f"coalesce(int({p}), 0) AS p{i}" for i, p in enumerate(parts)]).collect()
    assert {sum(r) for r in held} == {1}
    sizes = sorted(sum(column) for column in zip(*held))
    assert 10 <= len(parts) <= 17 and 900 <= sizes[-1] <= 910 and sizes[-2] <= 2 * len(keys) / 16
    assert J.range_predicates(J.Database("jdbc:example://h/db"), "cod", J.range_bounds(rows.limit(0), "cod", 16)) == ["1 = 1"]


def test_one_statement_switches_a_view_to_the_new_table():
    sql = J.view_sql(J.Database("jdbc:example://h/db"), "tb_raw_data", "tb_raw_data_1", ["cod", "cod_ra"])
    assert sql == 'CREATE OR REPLACE VIEW "tb_raw_data" AS SELECT "cod", "cod_ra" FROM "tb_raw_data_1"'


def test_a_select_is_read_as_a_derived_table():
    db = J.Database("jdbc:example://h/db")
    assert J.source_of(db, "select cod from t;") == "(select cod from t) source_rows"
    assert J.source_of(db, "tb_raw_data") == '"tb_raw_data"' and J.source_of(db, "selected") == '"selected"'
