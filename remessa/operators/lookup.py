"""Checks of the customer lookup against the movements.

The lookup is sized by the customer base, so its keys are broadcast after a
row-count check; the movement side is only ever aggregated or semi-joined.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from remessa import schema as S
from remessa.operators.report import daily_totals, in_period
from remessa.operators.enrich import left_lookup
from remessa.session import bounded_broadcast


def _rows_per_code(df: DataFrame, alias: str) -> DataFrame:
    return df.where(F.col("cod").isNotNull()).groupBy("cod").agg(F.count(F.lit(1)).alias(alias))


def unmatched_customer_codes(raw: DataFrame, ref: DataFrame) -> DataFrame:
    """Movement codes the lookup does not know, with their row counts."""
    known = bounded_broadcast(ref.where(F.col("cod").isNotNull()).select("cod").distinct())
    return _rows_per_code(raw, "rows").join(known, "cod", "left_anti")


def repeated_lookup_keys(ref: DataFrame) -> DataFrame:
    """Lookup codes held by two or more rows, with their distinct exact names."""
    return (ref.where(F.col("cod").isNotNull()).groupBy("cod")
            .agg(F.count(F.lit(1)).alias("ref_rows"),
                 F.count_distinct("nome_cliente").alias("distinct_names"))
            .where(F.col("ref_rows") >= 2))


def inactive_customers(ref: DataFrame, raw: DataFrame) -> DataFrame:
    """Lookup codes that no movement carries, with their lookup row counts.

    The movements are semi-joined to the broadcast lookup codes first, so only
    codes that are in the lookup reach the distinct and the anti join.
    """
    ref_codes = _rows_per_code(ref, "ref_rows")
    keys = bounded_broadcast(ref_codes.select("cod"))
    active = raw.select("cod").join(keys, "cod", "left_semi").distinct()
    return ref_codes.join(active, "cod", "left_anti")


def enrich_fanout_by_customer(raw: DataFrame, ref: DataFrame) -> DataFrame:
    """Per movement code: raw rows, lookup rows and the rows the enrichment will produce."""
    ref_counts = bounded_broadcast(_rows_per_code(ref, "ref_rows"))
    out = _rows_per_code(raw, "raw_rows").join(ref_counts, "cod", "left")
    ref_rows = F.coalesce(F.col("ref_rows"), F.lit(0)).cast("bigint")
    return out.select("cod", "raw_rows", ref_rows.alias("ref_rows"),
                      (F.col("raw_rows") * F.greatest(ref_rows, F.lit(1))).alias("enriched_rows"))


def name_key(names: Column) -> Column:
    """Comparison key of a name: NFC form, lower case, trimmed, inner white space made one space.

    A vectorised pandas UDF, as Spark has no Unicode normalisation built in.
    The batch function is defined here so it travels with the task by value and
    executors need no copy of this package.
    """
    def keys(batch: pd.Series) -> pd.Series:
        import unicodedata as ud

        def one(name):
            folded = ud.normalize("NFC", ud.normalize("NFC", name).lower())
            return " ".join(folded.split())
        return batch.map(one, na_action="ignore")

    return pandas_udf(keys, T.StringType())(names)


def similar_customer_names(ref: DataFrame) -> DataFrame:
    """Name keys shared by at least two distinct codes, with the codes and lookup rows."""
    keyed = (ref.where(F.col("cod").isNotNull() & F.col("nome_cliente").isNotNull())
             .select("cod", name_key("nome_cliente").alias("name_key")))
    return (keyed.groupBy("name_key")
            .agg(F.array_sort(F.collect_set("cod")).alias("codes"), F.count(F.lit(1)).alias("rows"))
            .where(F.size("codes") >= 2))


def enriched_period_totals(raw: DataFrame, ref: DataFrame, start: str = "2023-02-01",
                           end: str = "2023-02-28",
                           default_name: str = S.DEFAULT_CUSTOMER_NAME) -> DataFrame:
    """Daily totals of every customer over a period, labelled with the lookup name."""
    totals = daily_totals(raw, in_period(start, end))
    out = left_lookup(totals, ref.select("cod", "nome_cliente"), "cod")
    return out.fillna({"nome_cliente": default_name})
