"""Result SQL per job name, in DuckDB's dialect, over the input tables as views.

Each statement states what its job returns, so a job can be checked against an
independent engine. Jobs whose result SQL cannot state (estimates, samples,
models, the extract parsing) have no entry.
"""

from __future__ import annotations

from remessa.plans import deliveries as D
from remessa.plans import jobs as J
from remessa.plans import reports as R
from remessa.plans import streams as ST


def result_sql() -> dict[str, str]:
    return {
        "period_daily_totals": J.PERIOD_DAILY_TOTALS_SQL,
        "enrich_customer_names": J.ENRICH_CUSTOMER_NAMES_SQL,
        "split_by_line_code": J.SPLIT_BY_LINE_CODE_SQL,
        "validate_code_column": J.VALIDATE_CODE_COLUMN_SQL,
        "validate_raw_table": J.VALIDATE_RAW_TABLE_SQL,
        "split_to_partitioned_files": J.SPLIT_TO_PARTITIONED_FILES_SQL,
        "daily_totals_all_customers": R.DAILY_TOTALS_ALL_CUSTOMERS_SQL,
        "monthly_totals_by_line": R.MONTHLY_TOTALS_BY_LINE_SQL,
        "loss_ratio_by_line": R.LOSS_RATIO_BY_LINE_SQL,
        "renewal_share_by_line": R.RENEWAL_SHARE_BY_LINE_SQL,
        "totals_rollup_line_product": R.TOTALS_ROLLUP_LINE_PRODUCT_SQL,
        "top_customers_by_premium": R.TOP_CUSTOMERS_BY_PREMIUM_SQL,
        "cumulative_premium_by_customer": R.CUMULATIVE_PREMIUM_BY_CUSTOMER_SQL,
        "daily_line_change": R.DAILY_LINE_CHANGE_SQL,
        "top_products_per_line": R.TOP_PRODUCTS_PER_LINE_SQL,
        "customer_activity_span": R.CUSTOMER_ACTIVITY_SPAN_SQL,
        "amount_outliers_by_line": R.AMOUNT_OUTLIERS_BY_LINE_SQL,
        "split_row_counts": R.SPLIT_ROW_COUNTS_SQL,
        "exact_duplicate_rows": R.EXACT_DUPLICATE_ROWS_SQL,
        "projection_only_duplicates": R.PROJECTION_ONLY_DUPLICATES_SQL,
        "null_profile": R.NULL_PROFILE_SQL,
        "column_profile": R.COLUMN_PROFILE_SQL,
        "check_column_contract": R.CHECK_COLUMN_CONTRACT_SQL,
        "validation_summary": R.VALIDATION_SUMMARY_SQL,
        "unmatched_customer_codes": R.UNMATCHED_CUSTOMER_CODES_SQL,
        "repeated_lookup_keys": R.REPEATED_LOOKUP_KEYS_SQL,
        "inactive_customers": R.INACTIVE_CUSTOMERS_SQL,
        "enrich_fanout_by_customer": R.ENRICH_FANOUT_BY_CUSTOMER_SQL,
        "enriched_period_totals": R.ENRICHED_PERIOD_TOTALS_SQL,
        "latest_delivery_per_file": D.LATEST_DELIVERY_PER_FILE_SQL,
        "missing_deliveries_by_sender": D.MISSING_DELIVERIES_BY_SENDER_SQL,
        "file_arrival_lag": D.FILE_ARRIVAL_LAG_SQL,
        "control_total_reconcile": D.CONTROL_TOTAL_RECONCILE_SQL,
        "resend_differences": D.RESEND_DIFFERENCES_SQL,
        "stream_validation_failures": J.VALIDATE_CODE_COLUMN_SQL,
        "stream_split_by_line": J.SPLIT_BY_LINE_CODE_SQL,
        "stream_enrich": J.ENRICH_CUSTOMER_NAMES_SQL,
        "stream_daily_totals": R.DAILY_TOTALS_ALL_CUSTOMERS_SQL,
        "stream_arrival_windows": ST.STREAM_ARRIVAL_WINDOWS_SQL,
    }
