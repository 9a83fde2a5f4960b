"""Data-quality checks and profiles, each computed in one distributed pass.

Checks report every failure as rows instead of stopping at the first one, and
nothing is collected to the driver: an empty result means the check passed.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from remessa import schema as S


def allowed_values_failures(df: DataFrame, column: str = S.STATUS_CODE_COLUMN,
                            allowed: list[str] = S.ALLOWED_STATUS_CODES,
                            key: str = "cod") -> DataFrame:
    """One row per failing row: key, column_name, check_name and failure_case.

    A NULL value fails ``not_null``; any other value outside ``allowed``
    (compared exactly) fails ``isin``.
    """
    value = F.col(column)
    failed = value.isNull() | ~value.isin(allowed)
    return df.where(failed).select(
        F.col(key),
        F.lit(column).alias("column_name"),
        F.when(value.isNull(), F.lit("not_null")).otherwise(F.lit("isin")).alias("check_name"),
        value.cast("string").alias("failure_case"))


class Rule(NamedTuple):
    """A check of one column, with its argument if it has one."""

    column: str
    check: str
    argument: object = None


# Conditions that a value breaks. A missing value breaks not_null only.
BROKEN: dict[str, Callable[[Column, object], Column]] = {
    "not_null": lambda value, _: value.isNull(),
    "isin": lambda value, allowed: ~value.isin(allowed),
    "max_length": lambda value, most: F.char_length(value) > most,
    "at_least": lambda value, least: value < F.lit(least),
    "at_most": lambda value, most: value > F.lit(most),
    "matches": lambda value, pattern: ~value.rlike(pattern),
}

RAW_RULES = [
    Rule("cod", "not_null"), Rule("cod_ra", "not_null"), Rule(S.DATE_COLUMN, "not_null"), Rule(S.STATUS_CODE_COLUMN, "not_null"),
    Rule(S.STATUS_CODE_COLUMN, "isin", S.ALLOWED_STATUS_CODES),
    Rule(S.STATUS_CODE_COLUMN, "max_length", S.STATUS_CODE_MAX_CHARS),
]


def with_failures(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """All rows with ``failures``: the rules that a row breaks, in order, as ``<column> <check>``.

    Any number of rules over any columns takes one scan. Without rules nothing fails.
    """
    unknown = [rule.check for rule in rules if rule.check not in BROKEN]
    if unknown:
        raise ValueError(f"unknown checks: {unknown}")
    broken = [F.when(BROKEN[rule.check](F.col(f"`{rule.column}`"), rule.argument), f"{rule.column} {rule.check}") for rule in rules]
    return df.withColumn("failures", F.array_compact(F.array(*broken).cast("array<string>")))


def allowed_values_summary(df: DataFrame, column: str = S.STATUS_CODE_COLUMN,
                           allowed: list[str] = S.ALLOWED_STATUS_CODES) -> DataFrame:
    """Failures per check (always both rows), rows checked and distinct failing values."""
    value = F.col(column)
    bad = value.isNotNull() & ~value.isin(allowed)
    agg = df.agg(
        F.count_if(value.isNull()).alias("nulls"),
        F.count_if(bad).alias("bad"),
        F.count(F.lit(1)).alias("rows_checked"),
        F.count_distinct(F.when(bad, value)).alias("bad_values"))
    return agg.select(F.inline(F.array(
        F.struct(F.lit(column).alias("column_name"), F.lit("not_null").alias("check_name"),
                 F.col("nulls").alias("failures"), F.col("rows_checked"),
                 F.lit(0).cast("bigint").alias("distinct_values")),
        F.struct(F.lit(column).alias("column_name"), F.lit("isin").alias("check_name"),
                 F.col("bad").alias("failures"), F.col("rows_checked"),
                 F.col("bad_values").alias("distinct_values")))))


def column_contract(df: DataFrame, declared: T.StructType = S.RAW_SCHEMA) -> DataFrame:
    """Per declared column: present, type_ok, null_count (NULL when absent) and passed.

    ``df`` must come with the columns and types that are stored, not with declared ones.
    Names are compared exactly, so ``COD`` is not ``cod``.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    present = [f for f in declared.fields if f.name in actual]
    counts = df.agg(*[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f.name) for f in present]) \
        if present else None
    rows = []
    for f in declared.fields:
        is_present = f.name in actual
        type_ok = is_present and actual[f.name] == f.dataType
        nulls = F.col(f"`{f.name}`") if is_present else F.lit(None).cast("bigint")
        rows.append(F.struct(
            F.lit(f.name).alias("column_name"), F.lit(is_present).alias("present"),
            F.lit(type_ok).alias("type_ok"), nulls.cast("bigint").alias("null_count"),
            (F.lit(is_present and type_ok) & F.coalesce(nulls == 0, F.lit(False))).alias("passed")))
    base = counts if counts is not None else df.sparkSession.range(1)
    return base.select(F.inline(F.array(*rows)))


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: all rows, NULL values and their share (0 for an empty table)."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in cols])
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("__rows").alias("rows"),
                 F.col(f"`{c}`").alias("null_count"),
                 F.when(F.col("__rows") > 0, F.col(f"`{c}`") / F.col("__rows"))
                 .otherwise(F.lit(0.0)).alias("null_share"))
        for c in cols])))


def column_profile(df: DataFrame, columns: list[str] = S.NUMERIC_COLUMNS) -> DataFrame:
    """Per numeric column: min and max as double, exact distinct count and NULL count.

    Each column is grouped on its own values (reading only that column, counts
    combined map-side), then reduced to one row; the rows are unioned. This
    avoids expanding every row once per column, as several distinct counts in
    one aggregate would. Distinct values are counted in the column's own type,
    so codes above 2^53 stay distinct.
    """
    rows = []
    for c in columns:
        values = df.groupBy(c).agg(F.count(F.lit(1)).alias("n"))
        rows.append(values.agg(
            F.lit(c).alias("column_name"),
            F.min(c).cast("double").alias("min_value"),
            F.max(c).cast("double").alias("max_value"),
            F.count(c).alias("distinct_values"),
            F.coalesce(F.sum(F.when(F.col(c).isNull(), F.col("n"))), F.lit(0)).cast("bigint")
            .alias("null_count")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def exact_duplicates(df: DataFrame) -> DataFrame:
    """Distinct rows that occur at least twice, with their number of copies."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")) \
        .where(F.col("copies") >= 2)


def projection_duplicates(df: DataFrame, view: list[str] = S.REPORT_COLUMNS) -> DataFrame:
    """Groups equal on ``view`` that hold at least two distinct full rows.

    Two aggregations: distinct full rows with their counts, then per view key
    the row total and the number of distinct full rows.
    """
    full = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    return full.groupBy(*view).agg(F.sum("n").alias("rows"),
                                   F.count(F.lit(1)).alias("distinct_rows")) \
        .where(F.col("distinct_rows") >= 2)
