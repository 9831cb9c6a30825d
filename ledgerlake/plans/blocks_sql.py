"""Reference SQL (DuckDB dialect) for the building-block jobs in ``blocks``."""

from __future__ import annotations

from ledgerlake.plans.reports_sql import _EXTRACT_COUNTS, _KEYS, _RULES, WITH_STAGED

SCHEMA_CONFORM_SQL = """
SELECT transaction_nsid, bu_nsid, customer_nsid, transaction_type, transaction_status, transaction_number,
       CAST(strptime(trim(transaction_date, ' '), '%d/%m/%Y') AS DATE) AS transaction_date,
       transaction_last_modified_date,
       CAST(strptime(trim(expected_delivery_date, ' '), '%d/%m/%Y') AS DATE) AS expected_delivery_date
FROM erp_transaction"""

IDENTITY_COLUMN_SQL = """
SELECT row_number() OVER () AS sales_budget_id, customer_name, bu_code, bu_currency, budget_year, budget_version,
       CAST(strptime(trim(budget_date, ' '), '%d/%m/%Y') AS DATE) AS budget_date, sales_amount_bu_currency
FROM erp_sales_budget"""

DATE_COLUMN_SELECT_SQL = """
SELECT column_name, CAST(strptime(substr(column_name, 6), '%d_%m_%Y') AS DATE) AS rate_date
FROM (DESCRIBE erp_fx_avg_rate) WHERE regexp_full_match(trim(column_name, ' '), 'rate_[0-9]{2}_[0-9]{2}_[0-9]{4}')"""

FX_UNPIVOT_SQL = WITH_STAGED + """
SELECT original_currency, target_currency, rate_date, raw_value AS raw_rate FROM fx_cells"""

STRICT_DATE_PARSE_SQL = """
SELECT transaction_nsid, transaction_date AS transaction_date_text,
       CAST(strptime(trim(transaction_date, ' '), '%d/%m/%Y') AS DATE) AS transaction_date
FROM erp_transaction"""

LENIENT_NUMERIC_CAST_SQL = WITH_STAGED + """
SELECT original_currency, target_currency, rate_date, raw_value AS raw_rate,
       CASE WHEN regexp_full_match(raw_value, '[+-]?[0-9]+(\\.[0-9]+)?') THEN CAST(raw_value AS DECIMAL(18,8)) END AS avg_rate
FROM fx_cells"""

CLEAN_TEXT_SQL = """
SELECT customer_nsid, customer_name, NULLIF(trim(customer_name, ' '), '') AS clean_customer_name,
       customer_tier, NULLIF(trim(customer_tier, ' '), '') AS clean_customer_tier
FROM erp_customer"""

CLEAN_CODE_SQL = """
SELECT transaction_nsid, transaction_line_nsid, foreign_currency,
       upper(NULLIF(trim(foreign_currency, ' '), '')) AS clean_foreign_currency
FROM erp_transactionline"""

ROW_COUNT_SQL = WITH_STAGED + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{v}' AS table_name, count(*) AS row_count FROM {v}" for v, _pk, _ks in _KEYS
)

NULL_KEY_COUNT_SQL = WITH_STAGED + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{v}' AS table_name, count(*) FILTER (WHERE {' OR '.join(k + ' IS NULL' for k in ks)}) AS null_key_count FROM {v}"
    for v, _pk, ks in _KEYS
)

ORPHAN_COUNT_SQL = {
    no: WITH_STAGED + f"""
SELECT count(*) AS violation_count
FROM {child} c LEFT JOIN (SELECT DISTINCT {k} FROM {parent}) p ON c.{k} = p.{k}
WHERE c.{k} IS NOT NULL AND p.{k} IS NULL"""
    for no, _n, child, parent, k in _RULES
}

_COVER = {
    8: ("stg_transactionline", "foreign_currency"),
    9: ("stg_sales_budget", "bu_currency"),
}


def _uncovered(no: int) -> str:
    view, col = _COVER[no]
    return f"""
SELECT DISTINCT x.{col} FROM {view} x
WHERE x.{col} IS NOT NULL
  AND x.{col} NOT IN (SELECT original_currency FROM stg_fx_avg_rate
                      WHERE target_currency = 'USD' AND original_currency IS NOT NULL)"""


UNCOVERED_COUNT_SQL = {no: WITH_STAGED + f"\nSELECT count(*) AS violation_count FROM ({_uncovered(no)})" for no in _COVER}
UNCOVERED_VALUES_SQL = {no: WITH_STAGED + _uncovered(no) for no in _COVER}

_STAGED = ["customer", "deleted_records", "fx_avg_rate", "item", "item_category", "item_pattern",
           "sales_budget", "subsidiary", "transaction", "transactionline"]

CREATE_TABLES_SQL = WITH_STAGED + "\n" + "\nUNION ALL\n".join(
    ["SELECT 'audit_pipeline_run' AS table_name, CAST(2 AS BIGINT) AS row_count",
     "SELECT 'audit_table_load', CAST(11 AS BIGINT)"]
    + [f"SELECT 'raw_{t}', (SELECT count(*) FROM {'fx_cells' if t == 'fx_avg_rate' else 'erp_' + t})"
       for t in _STAGED + ["user_rls"]]
    + [f"SELECT '{t}', CAST(0 AS BIGINT)" for t in _STAGED + ["user_rls"]]
)

LIST_STAGING_VIEWS_SQL = "\nUNION ALL\n".join(f"SELECT '{v}' AS table_name" for v, _pk, _ks in _KEYS)

INGEST_DIRECTORY_SQL = WITH_STAGED + "\n" + _EXTRACT_COUNTS

LOAD_RECONCILE_SQL = WITH_STAGED + "\nSELECT table_name, source_row_count, loaded_row_count, loaded_row_count AS stored_row_count FROM (" + _EXTRACT_COUNTS + ")"

SNAPSHOT_REPLACE_SQL = """
SELECT 'raw_transactionline' AS table_name, count(*) AS row_count, CAST(2 AS BIGINT) AS loads FROM erp_transactionline"""

LOAD_BASE_TABLES_SQL = WITH_STAGED + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {'fx_cells' if t == 'fx_avg_rate' else 'erp_' + t}) AS row_count"
    for t in _STAGED + ["user_rls"]
)

CSV_SCAN_SQL = """
SELECT CAST(customer_nsid AS VARCHAR) AS customer_nsid, NULLIF(customer_name, '') AS customer_name,
       NULLIF(customer_tier, '') AS customer_tier
FROM erp_customer"""
