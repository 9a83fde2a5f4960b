"""Reporting aggregates over the raw movement table.

Every aggregate combines map-side before its shuffle, so a hot customer or line
adds one partial row per task rather than all of its rows. Window functions run
only after an aggregation has reduced each partition key to one row per day or
product, which bounds the rows any one window partition holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remessa import schema as S
from remessa.operators.report import zero_if_null_sum
from remessa.session import bounded_broadcast, shared_dir


def zero_sum(column: str, alias: str | None = None, dtype: str = "double") -> Column:
    """Sum ignoring NULLs, 0 when every value is NULL."""
    return F.coalesce(F.sum(column), F.lit(0).cast(dtype)).alias(alias or column)


def month_of(column: str = S.DATE_COLUMN) -> Column:
    """First day of the month of a timestamp, as a date."""
    return F.trunc(F.col(column).cast("date"), "month")


def monthly_totals_by_line(raw: DataFrame) -> DataFrame:
    """Rows, amount sums and policy-count sums per line and month; NULL line is its own group."""
    return (raw.where(F.col(S.DATE_COLUMN).isNotNull())
            .groupBy("cod_ra", month_of().alias("month"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 *[zero_if_null_sum(c) for c in S.AMOUNT_COLUMNS],
                 *[zero_sum(c, dtype="bigint") for c in S.COUNT_COLUMNS]))


def loss_ratio_by_line(raw: DataFrame) -> DataFrame:
    """Premium, claims paid and notified per line, and claims paid over premium."""
    agg = raw.where(F.col("cod_ra").isNotNull()).groupBy("cod_ra").agg(
        zero_sum("vlr_premio_cobra", "premium"),
        zero_sum("vlr_sinistro_pag", "claims_paid"),
        zero_sum("vlr_sinistro_avi", "claims_notified"))
    return agg.withColumn("loss_ratio", F.when(F.col("premium") != 0,
                                               F.col("claims_paid") / F.col("premium")))


def renewal_share_by_line(raw: DataFrame) -> DataFrame:
    """New and renewed policies per line and the renewed share of their total."""
    agg = raw.where(F.col("cod_ra").isNotNull()).groupBy("cod_ra").agg(
        zero_sum("qtd_doc_seg_n", "new_policies", "bigint"),
        zero_sum("qtd_doc_seg_r", "renewed_policies", "bigint"))
    total = F.col("new_policies") + F.col("renewed_policies")
    return agg.withColumn("renewal_share",
                          F.when(total != 0, F.col("renewed_policies") / total))


def totals_rollup_line_product(raw: DataFrame) -> DataFrame:
    """Premium and issued totals per (line, product), per line and overall, with a level column."""
    return (raw.rollup("cod_ra", "cod_mo")
            .agg((F.grouping("cod_ra") + F.grouping("cod_mo")).cast("int").alias("level"),
                 F.count(F.lit(1)).alias("rows"),
                 zero_sum("vlr_premio_cobra", "premium"),
                 zero_sum("vlr_doc_seg_emit", "issued"))
            .select("cod_ra", "cod_mo", "level", "rows", "premium", "issued"))


def top_customers_by_premium(raw: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the largest premium, ranked, ties to the smaller code.

    The premium sum ignores NULL premiums and is 0 without any other; ``rows``
    counts every raw row of the customer.

    The ranking is a top-k: each task keeps its best ``n`` and only those meet.
    """
    per = (raw.where(F.col("cod").isNotNull())
           .groupBy("cod").agg(zero_sum("vlr_premio_cobra", "premium"),
                               F.count(F.lit(1)).alias("rows")))
    top = per.orderBy(F.col("premium").desc(), F.col("cod").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("premium").desc(), F.col("cod").asc()))
    return top.select(rank.cast("int").alias("rank"), "cod", "premium", "rows")


def cumulative_premium_by_customer(raw: DataFrame) -> DataFrame:
    """Daily premium per customer and its running total in date order."""
    daily = (raw.where(F.col("cod").isNotNull() & F.col(S.DATE_COLUMN).isNotNull())
             .groupBy("cod", S.DATE_COLUMN).agg(zero_sum("vlr_premio_cobra", "daily_premium")))
    w = (Window.partitionBy("cod").orderBy(S.DATE_COLUMN)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("cumulative_premium", F.sum("daily_premium").over(w))


def daily_line_change(raw: DataFrame) -> DataFrame:
    """Daily premium per line and its change from the line's previous active day."""
    daily = (raw.where(F.col("cod_ra").isNotNull() & F.col(S.DATE_COLUMN).isNotNull())
             .groupBy("cod_ra", S.DATE_COLUMN).agg(zero_sum("vlr_premio_cobra", "premium")))
    w = Window.partitionBy("cod_ra").orderBy(S.DATE_COLUMN)
    prev = F.lag("premium").over(w)
    return (daily.withColumn("previous_premium", prev)
            .withColumn("change", F.col("premium") - F.col("previous_premium")))


def top_products_per_line(raw: DataFrame, n: int = 3) -> DataFrame:
    """Per line, the ``n`` products with the most claims paid, ties to the smaller product."""
    per = (raw.where(F.col("cod_ra").isNotNull() & F.col("cod_mo").isNotNull())
           .groupBy("cod_ra", "cod_mo").agg(zero_sum("vlr_sinistro_pag", "claims_paid")))
    w = Window.partitionBy("cod_ra").orderBy(F.col("claims_paid").desc(), F.col("cod_mo").asc())
    return (per.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= n)
            .select("cod_ra", "rank", "cod_mo", "claims_paid"))


def customer_line_mix(raw: DataFrame) -> DataFrame:
    """Per customer: total premium and a map from each line to its premium."""
    per_line = (raw.where(F.col("cod").isNotNull())
                .groupBy("cod", "cod_ra").agg(zero_sum("vlr_premio_cobra", "premium")))
    entry = F.when(F.col("cod_ra").isNotNull(), F.struct("cod_ra", "premium"))
    return per_line.groupBy("cod").agg(
        F.sum("premium").alias("total_premium"),
        F.map_from_entries(F.coalesce(F.collect_list(entry),
                                      F.array().cast("array<struct<cod_ra:bigint,premium:double>>")))
        .alias("premium_by_line"))


def customer_activity_span(raw: DataFrame) -> DataFrame:
    """Per customer: rows, dated rows, first and last update date."""
    return raw.where(F.col("cod").isNotNull()).groupBy("cod").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(S.DATE_COLUMN).alias("dated_rows"),
        F.min(S.DATE_COLUMN).alias("first_date"),
        F.max(S.DATE_COLUMN).alias("last_date"))


def amount_outliers_by_line(raw: DataFrame, k: float = 3.0, value: str = "vlr_premio_cobra") -> DataFrame:
    """Rows whose value lies more than ``k`` population standard deviations from the line mean.

    The per-line statistics are one aggregate (one row per line), written once and
    joined back by broadcast, so the rows are never shuffled by line, however skewed
    the lines are.
    """
    shared_dir(raw.sparkSession)
    base = raw.where(F.col("cod_ra").isNotNull() & F.col(value).isNotNull())
    stats = base.groupBy("cod_ra").agg(F.avg(value).alias("line_mean"),
                                       F.stddev_pop(value).alias("line_stddev"))
    stats = bounded_broadcast(stats.checkpoint())
    z = (F.col(value) - F.col("line_mean")) / F.col("line_stddev")
    return (base.join(stats, "cod_ra")
            .where((F.col("line_stddev") > 0)
                   & (F.abs(F.col(value) - F.col("line_mean")) > k * F.col("line_stddev")))
            .select(*S.RAW_COLUMNS, "line_mean", "line_stddev", z.alias("z")))
