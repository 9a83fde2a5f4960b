"""Deduplicated daily totals of the movement amounts.

A duplicate is judged on the report view only (customer, date and the four
amounts), so rows that differ in other columns count once. Plan: the key and
date filters are pushed below the dedupe into the Parquet scan; the dedupe is a
partial + final aggregate on all six columns, which spreads even a hot
customer-day over many tasks, and the daily sums combine map-side before their
own small shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remessa import schema as S


def zero_if_null_sum(column: str) -> Column:
    """Sum ignoring NULLs, 0 when every value is NULL."""
    return F.coalesce(F.sum(column), F.lit(0.0)).alias(column)


def report_view(df: DataFrame) -> DataFrame:
    """The six report columns: customer, date and the four amounts."""
    return df.select(*S.REPORT_COLUMNS)


def dedupe(df: DataFrame) -> DataFrame:
    """Drop rows equal on every column, NULL equal to NULL."""
    return df.dropDuplicates()


def in_period(start: dt.date | str, end: dt.date | str, column: str = S.DATE_COLUMN) -> Column:
    """Dates from ``start`` to ``end`` midnight, both included."""
    lo = F.lit(str(start)).cast("timestamp_ntz")
    hi = F.lit(str(end)).cast("timestamp_ntz")
    return F.col(column).between(lo, hi)


def daily_sums(df: DataFrame, keys: tuple[str, ...] = ("cod", S.DATE_COLUMN)) -> DataFrame:
    """Sums of the four amounts per key, dropping rows with a NULL key."""
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    return df.where(cond).groupBy(*keys).agg(*[zero_if_null_sum(c) for c in S.AMOUNT_COLUMNS])


def daily_totals(raw: DataFrame, where: Column | str | None = None) -> DataFrame:
    """Deduplicated daily totals per customer and date, optionally restricted by ``where``.

    ``where`` is a column condition or a Spark SQL expression such as
    ``"cod = 1 AND dat_ult_at BETWEEN '2023-02-01' AND '2023-02-28'"``. It may
    only use report columns; it is applied before the dedupe, which is
    equivalent because the dedupe keys include them, and so reaches the scan.
    """
    view = report_view(raw).where(F.col("cod").isNotNull() & F.col(S.DATE_COLUMN).isNotNull())
    if where is not None:
        view = view.where(F.expr(where) if isinstance(where, str) else where)
    return daily_sums(dedupe(view))


def period_report(raw: DataFrame, cod: int = 1, start: str = "2023-02-01",
                  end: str = "2023-02-28") -> DataFrame:
    """Deduplicated daily totals of one customer over a date range."""
    return daily_totals(raw, (F.col("cod") == F.lit(cod).cast("bigint")) & in_period(start, end))
