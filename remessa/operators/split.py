"""Splitting the raw table into one output per line-of-business value.

Routing is a column, not a loop: every row gets the name of its output, and a
single partitioned write produces all outputs in one pass over the data.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remessa import schema as S

# Identifiers a database accepts unquoted; folders also accept a minus sign
# (negative values).
_TABLE_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]{0,127}$")
_FOLDER_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_-]{0,127}$")


def output_name(value: Column, prefix: str = S.SPLIT_TABLE_PREFIX) -> Column:
    """``prefix`` followed by the value in decimal digits; NULL for a NULL value."""
    return F.concat(F.lit(prefix), value.cast("bigint").cast("string"))


def check_names(names: list[str], for_tables: bool = True) -> list[str]:
    """Generated names must be valid identifiers and distinct ignoring case."""
    rule = _TABLE_NAME if for_tables else _FOLDER_NAME
    bad = [n for n in names if n is None or not rule.match(n)]
    if bad:
        raise ValueError(f"invalid generated table names: {bad[:5]}")
    folded = {}
    for n in names:
        if n.lower() in folded and folded[n.lower()] != n:
            raise ValueError(f"generated table names collide: {folded[n.lower()]} and {n}")
        folded[n.lower()] = n
    return names


def split_rows(raw: DataFrame, key: str = "cod_ra", drop: tuple[str, ...] = ("cod",),
               prefix: str = S.SPLIT_TABLE_PREFIX) -> DataFrame:
    """Rows with a non-NULL key, labelled with their output name, without the dropped columns."""
    kept = [c for c in raw.columns if c not in drop]
    return raw.where(F.col(key).isNotNull()) \
        .select(output_name(F.col(key), prefix).alias("table_name"), *kept)


def split_counts(raw: DataFrame, key: str = "cod_ra",
                 prefix: str = S.SPLIT_TABLE_PREFIX) -> DataFrame:
    """Rows per output, plus one row (NULL name and key) for rows that go nowhere, 0 included."""
    grouped = raw.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    nowhere = grouped.agg(F.lit(None).cast(raw.schema[key].dataType).alias(key),
                          F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("rows"))), F.lit(0)).alias("rows"))
    return (grouped.where(F.col(key).isNotNull()).unionByName(nowhere)
            .select(output_name(F.col(key), prefix).alias("table_name"), key, "rows"))


def write_layout(rows: DataFrame, sort_within: tuple[str, ...] = ("cod_mo", "dat_ult_at")) -> DataFrame:
    """Range-partition routed rows by output name (and finer columns) before writing.

    Each task then holds a contiguous range of outputs and writes few folders,
    instead of every task writing a small file into every folder; the finer
    columns let a hot output span several tasks, whose range bounds come from
    a sample of the data.
    """
    return rows.repartitionByRange("table_name", *sort_within)
