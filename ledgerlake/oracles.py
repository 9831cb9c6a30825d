"""Reference SQL by job name, for comparing job output with DuckDB."""

from __future__ import annotations

from ledgerlake.plans import blocks_sql as B
from ledgerlake.plans import finance_sql as N
from ledgerlake.plans import reports_sql as R

ORACLE_SQL: dict[str, str] = {
    "key_profile": R.KEY_PROFILE_SQL,
    "duplicate_keys": R.DUPLICATE_KEYS_SQL,
    "distinct_values": R.DISTINCT_VALUES_SQL,
    "relationship_report": R.RELATIONSHIP_REPORT_SQL,
    "nightly_load_and_check": R.RELATIONSHIP_REPORT_SQL,
    "orphan_rows": R.ORPHAN_ROWS_SQL,
    "exact_duplicate_rows": R.EXACT_DUPLICATE_ROWS_SQL,
    "customer_key_conflicts": R.CUSTOMER_KEY_CONFLICTS_SQL,
    "subsidiary_code_conflicts": R.SUBSIDIARY_CODE_CONFLICTS_SQL,
    "fx_rate_gaps": R.FX_RATE_GAPS_SQL,
    "fx_rate_carry_forward": R.FX_RATE_CARRY_FORWARD_SQL,
    "fx_rate_jumps": R.FX_RATE_JUMPS_SQL,
    "fx_coverage_by_month": R.FX_COVERAGE_BY_MONTH_SQL,
    "transaction_current": R.TRANSACTION_CURRENT_SQL,
    "transactionline_current": R.TRANSACTIONLINE_CURRENT_SQL,
    "merge_line_increment": R.TRANSACTIONLINE_CURRENT_SQL,
    "stream_line_upsert": R.TRANSACTIONLINE_CURRENT_SQL,
    "apply_deletions": R.APPLY_DELETIONS_SQL,
    "stream_apply_deletions": R.APPLY_DELETIONS_SQL,
    "active_transactionlines": R.ACTIVE_TRANSACTIONLINES_SQL,
    "convert_lines_to_usd": R.CONVERT_LINES_TO_USD_SQL,
    "late_modifications": R.LATE_MODIFICATIONS_SQL,
    "transaction_change_counts": R.TRANSACTION_CHANGE_COUNTS_SQL,
    "status_transitions": R.STATUS_TRANSITIONS_SQL,
    "deleted_unknown_transactions": R.DELETED_UNKNOWN_TRANSACTIONS_SQL,
    "transactions_without_lines": R.TRANSACTIONS_WITHOUT_LINES_SQL,
    "customer_order_span": R.CUSTOMER_ORDER_SPAN_SQL,
    "sales_by_month_usd": R.SALES_BY_MONTH_USD_SQL,
    "transaction_totals": R.TRANSACTION_TOTALS_SQL,
    "budget_vs_actual": R.BUDGET_VS_ACTUAL_SQL,
    "top_customers_by_sales": R.TOP_CUSTOMERS_BY_SALES_SQL,
    "top_items_by_quantity": R.TOP_ITEMS_BY_QUANTITY_SQL,
    "sales_by_category_rollup": R.SALES_BY_CATEGORY_ROLLUP_SQL,
    "customer_running_sales": R.CUSTOMER_RUNNING_SALES_SQL,
    "transaction_size_distribution": R.TRANSACTION_SIZE_DISTRIBUTION_SQL,
    "open_order_backlog": R.OPEN_ORDER_BACKLOG_SQL,
    "heavy_hitter_items_approx": R.HEAVY_HITTER_ITEMS_APPROX_SQL,
    "unit_price_outliers": R.UNIT_PRICE_OUTLIERS_SQL,
    "budget_currency_mismatch": R.BUDGET_CURRENCY_MISMATCH_SQL,
    "item_dimension": R.ITEM_DIMENSION_SQL,
    "budget_customer_match": R.BUDGET_CUSTOMER_MATCH_SQL,
    "ingest_extracts": R.INGEST_EXTRACTS_SQL,
    "stream_line_changes_by_day": R.STREAM_LINE_CHANGES_BY_DAY_SQL,
    "drop_all": R.DROP_ALL_SQL,
    "truncate_all": R.TRUNCATE_ALL_SQL,
    "stream_extract_ingest": R.STREAM_EXTRACT_INGEST_SQL,
    "schema_conform": B.SCHEMA_CONFORM_SQL,
    "identity_column": B.IDENTITY_COLUMN_SQL,
    "date_column_select": B.DATE_COLUMN_SELECT_SQL,
    "fx_unpivot": B.FX_UNPIVOT_SQL,
    "strict_date_parse": B.STRICT_DATE_PARSE_SQL,
    "lenient_numeric_cast": B.LENIENT_NUMERIC_CAST_SQL,
    "clean_text": B.CLEAN_TEXT_SQL,
    "clean_code": B.CLEAN_CODE_SQL,
    "row_count": B.ROW_COUNT_SQL,
    "null_key_count": B.NULL_KEY_COUNT_SQL,
    "lines_missing_transactions": B.ORPHAN_COUNT_SQL[1],
    "lines_missing_items": B.ORPHAN_COUNT_SQL[2],
    "transactions_missing_customers": B.ORPHAN_COUNT_SQL[3],
    "items_missing_categories": B.ORPHAN_COUNT_SQL[4],
    "items_missing_patterns": B.ORPHAN_COUNT_SQL[5],
    "transactions_missing_subsidiaries": B.ORPHAN_COUNT_SQL[6],
    "budgets_missing_subsidiaries": B.ORPHAN_COUNT_SQL[7],
    "line_currencies_missing_fx": B.UNCOVERED_COUNT_SQL[8],
    "budget_currencies_missing_fx": B.UNCOVERED_COUNT_SQL[9],
    "line_currencies_missing_fx_detail": B.UNCOVERED_VALUES_SQL[8],
    "budget_currencies_missing_fx_detail": B.UNCOVERED_VALUES_SQL[9],
    "create_tables": B.CREATE_TABLES_SQL,
    "list_staging_views": B.LIST_STAGING_VIEWS_SQL,
    "ingest_directory": B.INGEST_DIRECTORY_SQL,
    "load_reconcile": B.LOAD_RECONCILE_SQL,
    "snapshot_replace": B.SNAPSHOT_REPLACE_SQL,
    "jdbc_roundtrip": R.RELATIONAL_TABLE_ROUNDTRIP_SQL,
    "cleaning_impact": R.CLEANING_IMPACT_SQL,
    "column_null_profile": R.COLUMN_NULL_PROFILE_SQL,
    "length_violations": R.LENGTH_VIOLATIONS_SQL,
    "rls_visible_sales": R.RLS_VISIBLE_SALES_SQL,
    "fx_triangulation": R.FX_TRIANGULATION_SQL,
    "bu_rate_deviation": R.BU_RATE_DEVIATION_SQL,
    "customer_name_groups": R.CUSTOMER_NAME_GROUPS_SQL,
    "load_base_tables": B.LOAD_BASE_TABLES_SQL,
    "csv_scan": B.CSV_SCAN_SQL,
    "customer_master_current": N.CUSTOMER_MASTER_CURRENT_SQL,
    "missing_item_lines": N.MISSING_ITEM_LINES_SQL,
    "line_currency_consistency": N.LINE_CURRENCY_CONSISTENCY_SQL,
    "customer_budget_vs_actual": N.CUSTOMER_BUDGET_VS_ACTUAL_SQL,
    "receivables_aging": N.RECEIVABLES_AGING_SQL,
    "sales_fact": N.SALES_FACT_SQL,
    "closed_period_restatement": N.CLOSED_PERIOD_RESTATEMENT_SQL,
}
