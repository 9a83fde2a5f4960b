"""Reports, profiles and checks over the raw movement table and the customer lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from remessa import schema as _S
from remessa.operators import analytics as A
from remessa.operators import approx as AP
from remessa.operators import lookup as L
from remessa.operators import quality as Q
from remessa.operators import report as R
from remessa.operators import split as SP
from remessa.sources.tables import customer_ref, raw_movements, stored_table


def daily_totals_all_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated daily sums for every customer and date."""
    return R.daily_totals(raw_movements(spark, tables_dir))


def monthly_totals_by_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly amount and policy totals per line of business."""
    return A.monthly_totals_by_line(raw_movements(spark, tables_dir))


def loss_ratio_by_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims paid over premium charged per line of business."""
    return A.loss_ratio_by_line(raw_movements(spark, tables_dir))


def renewal_share_by_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Renewed share of policies per line of business."""
    return A.renewal_share_by_line(raw_movements(spark, tables_dir))


def totals_rollup_line_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Premium and issued totals per line and product, with line subtotals and a grand total."""
    return A.totals_rollup_line_product(raw_movements(spark, tables_dir))


def top_customers_by_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten customers with the largest premium charged."""
    return A.top_customers_by_premium(raw_movements(spark, tables_dir))


def cumulative_premium_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily premium per customer with its running total."""
    return A.cumulative_premium_by_customer(raw_movements(spark, tables_dir))


def daily_line_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily premium per line and its change from the previous active day."""
    return A.daily_line_change(raw_movements(spark, tables_dir))


def top_products_per_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three products with the most claims paid in each line."""
    return A.top_products_per_line(raw_movements(spark, tables_dir))


def customer_line_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Premium per customer spread across lines of business as a map."""
    return A.customer_line_mix(raw_movements(spark, tables_dir))


def customer_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last update date and row count per customer."""
    return A.customer_activity_span(raw_movements(spark, tables_dir))


def amount_outliers_by_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose premium is more than three standard deviations from their line's mean."""
    return A.amount_outliers_by_line(raw_movements(spark, tables_dir))


def split_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows each per-line output would receive, plus the rows that go nowhere."""
    return SP.split_counts(raw_movements(spark, tables_dir))


def exact_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows delivered more than once, with their number of copies."""
    return Q.exact_duplicates(raw_movements(spark, tables_dir))


def projection_only_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report-column duplicates hidden by differences in other columns."""
    return Q.projection_duplicates(raw_movements(spark, tables_dir))


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per column of the raw table."""
    return Q.null_profile(raw_movements(spark, tables_dir))


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Range, distinct count and missing values of every numeric column."""
    return Q.column_profile(raw_movements(spark, tables_dir))


def check_column_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Presence, type and NULL count of each declared raw column."""
    return Q.column_contract(stored_table(spark, tables_dir, "raw_movements"))


def validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures per check of the status-code validation."""
    return Q.allowed_values_summary(raw_movements(spark, tables_dir))


def unmatched_customer_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movement codes the lookup does not know."""
    return L.unmatched_customer_codes(raw_movements(spark, tables_dir), customer_ref(spark, tables_dir))


def repeated_lookup_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup codes held by more than one row."""
    return L.repeated_lookup_keys(customer_ref(spark, tables_dir))


def inactive_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup customers with no movement."""
    return L.inactive_customers(customer_ref(spark, tables_dir), raw_movements(spark, tables_dir))


def enrich_fanout_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the enrichment will produce per customer code."""
    return L.enrich_fanout_by_customer(raw_movements(spark, tables_dir), customer_ref(spark, tables_dir))


def similar_customer_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different codes whose names match once case, spacing and Unicode form are ignored."""
    return L.similar_customer_names(customer_ref(spark, tables_dir))


def enriched_period_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """February 2023 daily totals of every customer, labelled with the lookup name."""
    return L.enriched_period_totals(raw_movements(spark, tables_dir), customer_ref(spark, tables_dir))


def approx_distinct_customers_by_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct customers per line of business."""
    return AP.approx_distinct_customers_by(raw_movements(spark, tables_dir), "cod_ra")


def approx_daily_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct active customers per update day."""
    return AP.approx_distinct_customers_by(raw_movements(spark, tables_dir), "dat_ult_at")


def approx_premium_quantiles_by_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median and 95th percentile of premium per line."""
    return AP.approx_premium_quantiles_by_line(raw_movements(spark, tables_dir))


def sample_rows_by_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 1% sample of raw rows, drawn independently within each line of business."""
    return AP.sample_by_line(raw_movements(spark, tables_dir), 0.01)


def frequent_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers holding at least 1% of all raw rows."""
    return AP.frequent_customers(raw_movements(spark, tables_dir))


# --- result SQL (DuckDB dialect), used to check the reports above ------------


_AMOUNT_SUMS = ", ".join(f"coalesce(sum({c}), 0) AS {c}" for c in _S.AMOUNT_COLUMNS)
_AMOUNTS = ", ".join(_S.AMOUNT_COLUMNS)
_RAW = ", ".join(_S.RAW_COLUMNS)

DAILY_TOTALS_ALL_CUSTOMERS_SQL = f"""
SELECT cod, dat_ult_at, {_AMOUNT_SUMS}
FROM (SELECT DISTINCT cod, dat_ult_at, {_AMOUNTS} FROM raw_movements
      WHERE cod IS NOT NULL AND dat_ult_at IS NOT NULL) d
GROUP BY cod, dat_ult_at
"""

MONTHLY_TOTALS_BY_LINE_SQL = f"""
SELECT cod_ra, CAST(date_trunc('month', dat_ult_at) AS DATE) AS month, count(*) AS rows, {_AMOUNT_SUMS},
       CAST(coalesce(sum(qtd_doc_seg_n), 0) AS BIGINT) AS qtd_doc_seg_n,
       CAST(coalesce(sum(qtd_doc_seg_r), 0) AS BIGINT) AS qtd_doc_seg_r
FROM raw_movements WHERE dat_ult_at IS NOT NULL
GROUP BY cod_ra, CAST(date_trunc('month', dat_ult_at) AS DATE)
"""

LOSS_RATIO_BY_LINE_SQL = """
SELECT cod_ra, premium, claims_paid, claims_notified,
       CASE WHEN premium <> 0 THEN claims_paid / premium END AS loss_ratio
FROM (SELECT cod_ra, coalesce(sum(vlr_premio_cobra), 0) AS premium,
             coalesce(sum(vlr_sinistro_pag), 0) AS claims_paid,
             coalesce(sum(vlr_sinistro_avi), 0) AS claims_notified
      FROM raw_movements WHERE cod_ra IS NOT NULL GROUP BY cod_ra) t
"""

RENEWAL_SHARE_BY_LINE_SQL = """
SELECT cod_ra, new_policies, renewed_policies,
       CASE WHEN new_policies + renewed_policies <> 0
            THEN CAST(renewed_policies AS DOUBLE) / (new_policies + renewed_policies) END AS renewal_share
FROM (SELECT cod_ra, CAST(coalesce(sum(qtd_doc_seg_n), 0) AS BIGINT) AS new_policies,
             CAST(coalesce(sum(qtd_doc_seg_r), 0) AS BIGINT) AS renewed_policies
      FROM raw_movements WHERE cod_ra IS NOT NULL GROUP BY cod_ra) t
"""

TOTALS_ROLLUP_LINE_PRODUCT_SQL = """
SELECT cod_ra, cod_mo, CAST(grouping(cod_ra) + grouping(cod_mo) AS INTEGER) AS level, count(*) AS rows,
       coalesce(sum(vlr_premio_cobra), 0) AS premium, coalesce(sum(vlr_doc_seg_emit), 0) AS issued
FROM raw_movements GROUP BY ROLLUP (cod_ra, cod_mo)
"""

TOP_CUSTOMERS_BY_PREMIUM_SQL = """
SELECT CAST(row_number() OVER (ORDER BY premium DESC, cod) AS INTEGER) AS rank, cod, premium, rows
FROM (SELECT cod, coalesce(sum(vlr_premio_cobra), 0) AS premium, count(*) AS rows FROM raw_movements
      WHERE cod IS NOT NULL GROUP BY cod) t
ORDER BY premium DESC, cod LIMIT 10
"""

CUMULATIVE_PREMIUM_BY_CUSTOMER_SQL = """
SELECT cod, dat_ult_at, daily_premium,
       sum(daily_premium) OVER (PARTITION BY cod ORDER BY dat_ult_at
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_premium
FROM (SELECT cod, dat_ult_at, coalesce(sum(vlr_premio_cobra), 0) AS daily_premium FROM raw_movements
      WHERE cod IS NOT NULL AND dat_ult_at IS NOT NULL GROUP BY cod, dat_ult_at) t
"""

DAILY_LINE_CHANGE_SQL = """
SELECT cod_ra, dat_ult_at, premium, previous_premium, premium - previous_premium AS change
FROM (SELECT cod_ra, dat_ult_at, premium,
             lag(premium) OVER (PARTITION BY cod_ra ORDER BY dat_ult_at) AS previous_premium
      FROM (SELECT cod_ra, dat_ult_at, coalesce(sum(vlr_premio_cobra), 0) AS premium FROM raw_movements
            WHERE cod_ra IS NOT NULL AND dat_ult_at IS NOT NULL GROUP BY cod_ra, dat_ult_at) d) t
"""

TOP_PRODUCTS_PER_LINE_SQL = """
SELECT cod_ra, rank, cod_mo, claims_paid
FROM (SELECT cod_ra, cod_mo, claims_paid,
             CAST(row_number() OVER (PARTITION BY cod_ra ORDER BY claims_paid DESC, cod_mo) AS INTEGER) AS rank
      FROM (SELECT cod_ra, cod_mo, coalesce(sum(vlr_sinistro_pag), 0) AS claims_paid FROM raw_movements
            WHERE cod_ra IS NOT NULL AND cod_mo IS NOT NULL GROUP BY cod_ra, cod_mo) p) t
WHERE rank <= 3
"""

CUSTOMER_ACTIVITY_SPAN_SQL = """
SELECT cod, count(*) AS rows, count(dat_ult_at) AS dated_rows,
       min(dat_ult_at) AS first_date, max(dat_ult_at) AS last_date
FROM raw_movements WHERE cod IS NOT NULL GROUP BY cod
"""

AMOUNT_OUTLIERS_BY_LINE_SQL = f"""
WITH b AS (SELECT * FROM raw_movements WHERE cod_ra IS NOT NULL AND vlr_premio_cobra IS NOT NULL),
     s AS (SELECT cod_ra AS line, avg(vlr_premio_cobra) AS line_mean,
                  stddev_pop(vlr_premio_cobra) AS line_stddev FROM b GROUP BY cod_ra)
SELECT {", ".join("b." + c for c in _S.RAW_COLUMNS)}, line_mean, line_stddev,
       (vlr_premio_cobra - line_mean) / line_stddev AS z
FROM b JOIN s ON b.cod_ra = s.line
WHERE line_stddev > 0 AND abs(vlr_premio_cobra - line_mean) > 3 * line_stddev
"""

SPLIT_ROW_COUNTS_SQL = f"""
SELECT CASE WHEN cod_ra IS NOT NULL THEN '{_S.SPLIT_TABLE_PREFIX}' || CAST(cod_ra AS VARCHAR) END AS table_name,
       cod_ra, count(*) AS rows
FROM raw_movements WHERE cod_ra IS NOT NULL GROUP BY cod_ra
UNION ALL SELECT NULL, NULL, count(*) FILTER (WHERE cod_ra IS NULL) FROM raw_movements
"""

EXACT_DUPLICATE_ROWS_SQL = f"""
SELECT {_RAW}, count(*) AS copies FROM raw_movements GROUP BY {_RAW} HAVING count(*) >= 2
"""

PROJECTION_ONLY_DUPLICATES_SQL = f"""
SELECT cod, dat_ult_at, {_AMOUNTS}, sum(n) AS rows, count(*) AS distinct_rows
FROM (SELECT {_RAW}, count(*) AS n FROM raw_movements GROUP BY {_RAW}) f
GROUP BY cod, dat_ult_at, {_AMOUNTS} HAVING count(*) >= 2
"""

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS null_count, "
    f"CASE WHEN count(*) > 0 THEN (count(*) - count({c})) / count(*) ELSE 0.0 END AS null_share "
    f"FROM raw_movements" for c in _S.RAW_COLUMNS)

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(min({c}) AS DOUBLE) AS min_value, "
    f"CAST(max({c}) AS DOUBLE) AS max_value, count(DISTINCT {c}) AS distinct_values, "
    f"count(*) - count({c}) AS null_count FROM raw_movements" for c in _S.NUMERIC_COLUMNS)

_STORED_TYPES = {"bigint": "BIGINT", "string": "VARCHAR", "timestamp_ntz": "TIMESTAMP", "double": "DOUBLE"}
_DECLARED = ", ".join(f"('{f.name}', '{_STORED_TYPES[f.dataType.simpleString()]}')" for f in _S.RAW_SCHEMA.fields)

CHECK_COLUMN_CONTRACT_SQL = f"""
WITH declared(column_name, data_type) AS (VALUES {_DECLARED}),
     stored AS (SELECT column_name, data_type FROM duckdb_columns() WHERE table_name = 'raw_movements'),
     nulls AS (FROM (SELECT count(*) - count(COLUMNS(*)) FROM raw_movements) UNPIVOT (null_count FOR column_name IN (*)))
SELECT d.column_name, s.column_name IS NOT NULL AS present, coalesce(s.data_type = d.data_type, false) AS type_ok, n.null_count,
       coalesce(s.data_type = d.data_type AND n.null_count = 0, false) AS passed
FROM declared d LEFT JOIN stored s ON s.column_name = d.column_name LEFT JOIN nulls n ON n.column_name = d.column_name
"""

VALIDATION_SUMMARY_SQL = """
SELECT 'cod_00aaaj' AS column_name, 'not_null' AS check_name,
       count(*) FILTER (WHERE cod_00aaaj IS NULL) AS failures, count(*) AS rows_checked,
       CAST(0 AS BIGINT) AS distinct_values
FROM raw_movements
UNION ALL
SELECT 'cod_00aaaj', 'isin', count(*) FILTER (WHERE cod_00aaaj <> 'aaaa'), count(*),
       count(DISTINCT cod_00aaaj) FILTER (WHERE cod_00aaaj <> 'aaaa')
FROM raw_movements
"""

UNMATCHED_CUSTOMER_CODES_SQL = """
SELECT cod, count(*) AS rows FROM raw_movements r
WHERE cod IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customer_ref c WHERE c.cod = r.cod)
GROUP BY cod
"""

REPEATED_LOOKUP_KEYS_SQL = """
SELECT cod, count(*) AS ref_rows, count(DISTINCT nome_cliente) AS distinct_names
FROM customer_ref WHERE cod IS NOT NULL GROUP BY cod HAVING count(*) >= 2
"""

INACTIVE_CUSTOMERS_SQL = """
SELECT cod, count(*) AS ref_rows FROM customer_ref c
WHERE cod IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_movements r WHERE r.cod = c.cod)
GROUP BY cod
"""

ENRICH_FANOUT_BY_CUSTOMER_SQL = """
SELECT r.cod, r.raw_rows, coalesce(f.ref_rows, 0) AS ref_rows,
       r.raw_rows * greatest(coalesce(f.ref_rows, 0), 1) AS enriched_rows
FROM (SELECT cod, count(*) AS raw_rows FROM raw_movements WHERE cod IS NOT NULL GROUP BY cod) r
LEFT JOIN (SELECT cod, count(*) AS ref_rows FROM customer_ref WHERE cod IS NOT NULL GROUP BY cod) f
ON r.cod = f.cod
"""

ENRICHED_PERIOD_TOTALS_SQL = f"""
SELECT t.cod, t.dat_ult_at, {", ".join("t." + c for c in _S.AMOUNT_COLUMNS)},
       coalesce(c.nome_cliente, '{_S.DEFAULT_CUSTOMER_NAME}') AS nome_cliente
FROM (SELECT cod, dat_ult_at, {_AMOUNT_SUMS}
      FROM (SELECT DISTINCT cod, dat_ult_at, {_AMOUNTS} FROM raw_movements
            WHERE cod IS NOT NULL AND dat_ult_at BETWEEN TIMESTAMP '2023-02-01' AND TIMESTAMP '2023-02-28') d
      GROUP BY cod, dat_ult_at) t
LEFT JOIN customer_ref c ON t.cod = c.cod
"""
