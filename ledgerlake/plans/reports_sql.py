"""Reference SQL (DuckDB dialect) for the reporting and quality jobs.

Each ``*_SQL`` constant computes, over the extracts registered as views
under their ``erp_*`` names, what the job of the same name returns.  They
are written independently of the Spark plans (window ranking instead of
struct maxima, outer joins instead of anti joins) and serve as test
oracles.
"""

from __future__ import annotations

_STG = """
stg_customer AS (
  SELECT customer_nsid, NULLIF(trim(customer_name, ' '), '') AS customer_name,
         NULLIF(trim(customer_tier, ' '), '') AS customer_tier
  FROM erp_customer),
stg_item AS (
  SELECT item_nsid, item_category_nsid, item_pattern_nsid,
         NULLIF(trim(item_name, ' '), '') AS item_name, NULLIF(trim(item_code, ' '), '') AS item_code,
         NULLIF(trim(item_type, ' '), '') AS item_type, NULLIF(trim(project_code, ' '), '') AS project_code
  FROM erp_item),
stg_item_category AS (
  SELECT item_category_nsid, NULLIF(trim(item_category, ' '), '') AS item_category,
         NULLIF(trim(item_sub_category, ' '), '') AS item_sub_category
  FROM erp_item_category),
stg_item_pattern AS (
  SELECT item_pattern_nsid, NULLIF(trim(item_pattern, ' '), '') AS item_pattern FROM erp_item_pattern),
stg_subsidiary AS (
  SELECT bu_nsid, upper(NULLIF(trim(bu_code, ' '), '')) AS bu_code, upper(NULLIF(trim(bu_currency, ' '), '')) AS bu_currency,
         upper(NULLIF(trim(bu_country_code, ' '), '')) AS bu_country_code,
         NULLIF(trim(bu_legal_name, ' '), '') AS bu_legal_name, NULLIF(trim(bu_commercial_group, ' '), '') AS bu_commercial_group
  FROM erp_subsidiary),
stg_sales_budget AS (
  SELECT row_number() OVER () AS sales_budget_id,
         NULLIF(trim(customer_name, ' '), '') AS customer_name, upper(NULLIF(trim(bu_code, ' '), '')) AS bu_code,
         upper(NULLIF(trim(bu_currency, ' '), '')) AS bu_currency, budget_year,
         NULLIF(trim(budget_version, ' '), '') AS budget_version,
         CAST(strptime(trim(budget_date, ' '), '%d/%m/%Y') AS DATE) AS budget_date, sales_amount_bu_currency
  FROM erp_sales_budget),
stg_transaction AS (
  SELECT transaction_nsid, bu_nsid, customer_nsid,
         NULLIF(trim(transaction_type, ' '), '') AS transaction_type,
         NULLIF(trim(transaction_status, ' '), '') AS transaction_status,
         NULLIF(trim(transaction_number, ' '), '') AS transaction_number,
         CAST(strptime(trim(transaction_date, ' '), '%d/%m/%Y') AS DATE) AS transaction_date,
         transaction_last_modified_date,
         CAST(strptime(trim(expected_delivery_date, ' '), '%d/%m/%Y') AS DATE) AS expected_delivery_date
  FROM erp_transaction),
stg_transactionline AS (
  SELECT transaction_nsid, item_nsid, transaction_line_nsid, quantity, foreign_amount,
         upper(NULLIF(trim(foreign_currency, ' '), '')) AS foreign_currency, bu_rate,
         transaction_line_last_modified_date
  FROM erp_transactionline),
stg_deleted_records AS (
  SELECT transaction_nsid, CAST(strptime(trim(deleted_date, ' '), '%d/%m/%Y') AS DATE) AS deleted_date
  FROM erp_deleted_records),
fx_cells AS (
  SELECT original_currency, target_currency,
         CAST(strptime(substr(name, 6), '%d_%m_%Y') AS DATE) AS rate_date,
         NULLIF(raw, chr(0)) AS raw_value
  FROM (UNPIVOT (SELECT original_currency, target_currency, coalesce(COLUMNS('^rate_'), chr(0))
                 FROM erp_fx_avg_rate)
        ON COLUMNS('^rate_') INTO NAME name VALUE raw)),
stg_fx_avg_rate AS (
  SELECT upper(NULLIF(trim(original_currency, ' '), '')) AS original_currency,
         upper(NULLIF(trim(target_currency, ' '), '')) AS target_currency, rate_date,
         CASE WHEN regexp_full_match(raw_value, '[+-]?[0-9]+(\\.[0-9]+)?')
              THEN CAST(raw_value AS DECIMAL(18,8)) END AS avg_rate
  FROM fx_cells)"""

_CURRENT = """,
tx_cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_nsid
                                 ORDER BY transaction_last_modified_date DESC) AS rn
    FROM stg_transaction WHERE transaction_nsid IS NOT NULL) WHERE rn = 1),
tl_cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_nsid, transaction_line_nsid
                                 ORDER BY transaction_line_last_modified_date DESC) AS rn
    FROM stg_transactionline WHERE transaction_nsid IS NOT NULL) WHERE rn = 1),
tx_active AS (
  SELECT * FROM tx_cur t
  WHERE NOT EXISTS (SELECT 1 FROM stg_deleted_records d WHERE d.transaction_nsid = t.transaction_nsid)),
tl_active AS (
  SELECT * FROM tl_cur l
  WHERE NOT EXISTS (SELECT 1 FROM stg_deleted_records d WHERE d.transaction_nsid = l.transaction_nsid)),
usd AS (
  SELECT original_currency AS currency, rate_date, min(avg_rate) AS usd_rate
  FROM stg_fx_avg_rate
  WHERE target_currency = 'USD' AND avg_rate IS NOT NULL AND original_currency IS NOT NULL
  GROUP BY 1, 2)"""


def _lines_usd(name: str, lines: str) -> str:
    return f""",
{name} AS (
  SELECT l.*, h.bu_nsid, h.customer_nsid, h.transaction_type, h.transaction_status, h.transaction_date,
         h.expected_delivery_date, last_day(h.transaction_date) AS rate_date,
         CAST(CASE WHEN l.foreign_currency = 'USD' THEN 1 ELSE r.usd_rate END AS DECIMAL(18,8)) AS usd_rate,
         CAST(round(CAST(l.foreign_amount AS DECIMAL(38,2)) *
              CAST(CASE WHEN l.foreign_currency = 'USD' THEN 1 ELSE r.usd_rate END AS DECIMAL(38,8)), 2)
              AS DECIMAL(18,2)) AS amount_usd
  FROM {lines} l
  LEFT JOIN tx_cur h ON h.transaction_nsid = l.transaction_nsid
  LEFT JOIN usd r ON r.currency = l.foreign_currency AND r.rate_date = last_day(h.transaction_date))"""


_SALES = _lines_usd("active_usd", "tl_active") + """,
sales AS (
  SELECT *, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
         CAST(year(transaction_date) AS INTEGER) AS year
  FROM active_usd
  WHERE lower(transaction_type) IN ('invoice', 'cash sale', 'credit memo') AND transaction_date IS NOT NULL)"""

WITH_STAGED = "WITH " + _STG
WITH_CURRENT = WITH_STAGED + _CURRENT
WITH_SALES = WITH_CURRENT + _SALES

_KEYS = [
    ("stg_customer", "customer_nsid", ["customer_nsid"]),
    ("stg_deleted_records", "transaction_nsid", ["transaction_nsid"]),
    ("stg_fx_avg_rate", "original_currency, target_currency, rate_date",
     ["original_currency", "target_currency", "rate_date"]),
    ("stg_item", "item_nsid", ["item_nsid"]),
    ("stg_item_category", "item_category_nsid", ["item_category_nsid"]),
    ("stg_item_pattern", "item_pattern_nsid", ["item_pattern_nsid"]),
    ("stg_sales_budget", "sales_budget_id", ["sales_budget_id"]),
    ("stg_subsidiary", "bu_nsid", ["bu_nsid"]),
    ("stg_transaction", "transaction_nsid", ["transaction_nsid"]),
    ("stg_transactionline", "transaction_nsid, transaction_line_nsid",
     ["transaction_nsid", "transaction_line_nsid"]),
]

KEY_PROFILE_SQL = WITH_STAGED + "\n" + "\nUNION ALL\n".join(
    f"""SELECT '{v}' AS table_name, '{pk}' AS primary_key,
  (SELECT count(*) FROM {v}) AS row_count,
  (SELECT count(*) FROM {v} WHERE {' OR '.join(k + ' IS NULL' for k in ks)}) AS null_key_count,
  (SELECT count(*) FROM (SELECT {', '.join(ks)} FROM {v} GROUP BY ALL HAVING count(*) > 1)) AS duplicate_groups"""
    for v, pk, ks in _KEYS
)

DUPLICATE_KEYS_SQL = WITH_STAGED + "\n" + "\nUNION ALL\n".join(
    f"""SELECT '{v}' AS table_name,
  {" || '|' || ".join(f"coalesce(CAST({k} AS VARCHAR), '')" for k in ks)} AS key_value,
  count(*) AS duplicate_count
FROM {v} GROUP BY {', '.join(ks)} HAVING count(*) > 1"""
    for v, pk, ks in _KEYS
)

DISTINCT_VALUES_SQL = WITH_STAGED + """
SELECT DISTINCT 'rated_to_usd' AS case_name, original_currency AS value FROM stg_fx_avg_rate
  WHERE target_currency = 'USD' AND original_currency IS NOT NULL
UNION ALL
SELECT DISTINCT 'line_currency', foreign_currency FROM stg_transactionline WHERE foreign_currency IS NOT NULL
UNION ALL
SELECT DISTINCT 'transaction_type', transaction_type FROM stg_transaction WHERE transaction_type IS NOT NULL"""

_RULES = [
    (1, "Transaction lines missing transactions", "stg_transactionline", "stg_transaction", "transaction_nsid"),
    (2, "Transaction lines missing items", "stg_transactionline", "stg_item", "item_nsid"),
    (3, "Transactions missing customers", "stg_transaction", "stg_customer", "customer_nsid"),
    (4, "Items missing item categories", "stg_item", "stg_item_category", "item_category_nsid"),
    (5, "Items missing item patterns", "stg_item", "stg_item_pattern", "item_pattern_nsid"),
    (6, "Transactions missing subsidiaries", "stg_transaction", "stg_subsidiary", "bu_nsid"),
    (7, "Sales budgets missing subsidiaries", "stg_sales_budget", "stg_subsidiary", "bu_code"),
]

_ORPHANS = "\nUNION ALL\n".join(
    f"""SELECT {no} AS check_no, CAST(c.{k} AS VARCHAR) AS missing_key
FROM {child} c LEFT JOIN (SELECT DISTINCT {k} FROM {parent}) p ON c.{k} = p.{k}
WHERE c.{k} IS NOT NULL AND p.{k} IS NULL"""
    for no, _n, child, parent, k in _RULES
)

ORPHAN_ROWS_SQL = WITH_STAGED + f"""
SELECT CAST(check_no AS INTEGER) AS check_no, missing_key, count(*) AS child_rows
FROM ({_ORPHANS}) GROUP BY 1, 2"""

_NAMES = "\n  UNION ALL ".join(f"SELECT {no} AS check_no, '{n}' AS check_name" for no, n, *_ in _RULES)

RELATIONSHIP_REPORT_SQL = WITH_STAGED + f""",
orphans AS ({_ORPHANS}),
names AS ({_NAMES}
  UNION ALL SELECT 8, 'Transaction currencies missing USD FX rates'
  UNION ALL SELECT 9, 'Budget currencies missing USD FX rates'),
rated AS (SELECT DISTINCT original_currency FROM stg_fx_avg_rate WHERE target_currency = 'USD'),
missing AS (
  SELECT 8 AS check_no, foreign_currency AS cur FROM (SELECT DISTINCT foreign_currency FROM stg_transactionline) x
    LEFT JOIN rated r ON r.original_currency = x.foreign_currency
    WHERE x.foreign_currency IS NOT NULL AND r.original_currency IS NULL
  UNION ALL
  SELECT 9, bu_currency FROM (SELECT DISTINCT bu_currency FROM stg_sales_budget) x
    LEFT JOIN rated r ON r.original_currency = x.bu_currency
    WHERE x.bu_currency IS NOT NULL AND r.original_currency IS NULL),
counts AS (
  SELECT check_no, count(*) AS n, NULL AS vals FROM orphans GROUP BY 1
  UNION ALL
  SELECT check_no, count(*), string_agg(cur, ', ' ORDER BY cur) FROM missing GROUP BY 1)
SELECT CAST(names.check_no AS INTEGER) AS check_no, check_name,
       CAST(coalesce(n, 0) AS BIGINT) AS violation_count,
       CASE WHEN coalesce(n, 0) = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
       CAST(CASE WHEN coalesce(n, 0) > 0 THEN vals END AS VARCHAR) AS missing_values
FROM names LEFT JOIN counts USING (check_no)"""

EXACT_DUPLICATE_ROWS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, sum(n) AS rows, count(*) AS distinct_rows,
  count(*) FILTER (WHERE n >= 2) AS repeated_groups, sum(n) - count(*) AS extra_copies
FROM (SELECT *, count(*) AS n FROM {t} GROUP BY ALL)"""
    for t in ["erp_customer", "erp_item", "erp_transaction", "erp_transactionline",
              "erp_sales_budget", "erp_deleted_records", "erp_user_rls"]
)

CUSTOMER_KEY_CONFLICTS_SQL = WITH_STAGED + """
SELECT customer_nsid, count(*) AS variants,
       string_agg(DISTINCT customer_name, ' | ' ORDER BY customer_name) AS names
FROM (SELECT DISTINCT customer_nsid, customer_name, customer_tier FROM stg_customer WHERE customer_nsid IS NOT NULL)
GROUP BY customer_nsid HAVING count(*) >= 2"""

SUBSIDIARY_CODE_CONFLICTS_SQL = WITH_STAGED + """
SELECT bu_code, count(DISTINCT bu_nsid) AS subsidiaries, count(DISTINCT bu_currency) AS currencies,
       array_to_string(list_sort(list(DISTINCT bu_nsid)), ',') AS bu_nsids
FROM stg_subsidiary WHERE bu_code IS NOT NULL GROUP BY bu_code HAVING count(*) >= 2"""

FX_RATE_GAPS_SQL = WITH_STAGED + """
SELECT upper(NULLIF(trim(original_currency, ' '), '')) AS original_currency,
       upper(NULLIF(trim(target_currency, ' '), '')) AS target_currency, rate_date, raw_value
FROM fx_cells
WHERE raw_value IS NULL OR NOT regexp_full_match(raw_value, '[+-]?[0-9]+(\\.[0-9]+)?')"""

FX_RATE_CARRY_FORWARD_SQL = WITH_STAGED + """,
months AS (SELECT DISTINCT rate_date FROM fx_cells),
cur AS (SELECT DISTINCT original_currency AS currency FROM stg_fx_avg_rate
        WHERE target_currency = 'USD' AND original_currency IS NOT NULL),
r AS (SELECT original_currency AS currency, rate_date, min(avg_rate) AS rate FROM stg_fx_avg_rate
      WHERE target_currency = 'USD' AND avg_rate IS NOT NULL GROUP BY 1, 2)
SELECT c.currency, m.rate_date,
  (SELECT r2.rate FROM r r2 WHERE r2.currency = c.currency AND r2.rate_date <= m.rate_date
   ORDER BY r2.rate_date DESC LIMIT 1) AS avg_rate,
  CASE WHEN (SELECT count(*) FROM r r3 WHERE r3.currency = c.currency AND r3.rate_date <= m.rate_date) = 0 THEN NULL
       ELSE NOT EXISTS (SELECT 1 FROM r r4 WHERE r4.currency = c.currency AND r4.rate_date = m.rate_date) END AS carried
FROM cur c, months m"""

FX_RATE_JUMPS_SQL = WITH_STAGED + """,
r AS (SELECT original_currency, target_currency, rate_date, min(avg_rate) AS avg_rate FROM stg_fx_avg_rate
      WHERE avg_rate IS NOT NULL AND original_currency IS NOT NULL AND target_currency IS NOT NULL GROUP BY 1, 2, 3),
p AS (SELECT a.*, (SELECT max(b.rate_date) FROM r b WHERE b.original_currency = a.original_currency
        AND b.target_currency = a.target_currency AND b.rate_date < a.rate_date AND b.avg_rate <> 0) AS prev_rate_date
      FROM r a)
SELECT p.original_currency, p.target_currency, p.rate_date, p.prev_rate_date, p.avg_rate, b.avg_rate AS prev_rate,
       CAST(p.avg_rate AS DOUBLE) / CAST(b.avg_rate AS DOUBLE) - 1 AS change
FROM p JOIN r b ON b.original_currency = p.original_currency AND b.target_currency = p.target_currency
  AND b.rate_date = p.prev_rate_date
WHERE p.avg_rate <> 0 AND abs(CAST(p.avg_rate AS DOUBLE) / CAST(b.avg_rate AS DOUBLE) - 1) > 0.25"""

FX_COVERAGE_BY_MONTH_SQL = WITH_CURRENT + """
SELECT l.foreign_currency AS currency, last_day(h.transaction_date) AS rate_date, count(*) AS lines
FROM tl_cur l JOIN tx_cur h ON h.transaction_nsid = l.transaction_nsid
LEFT JOIN usd u ON u.currency = l.foreign_currency AND u.rate_date = last_day(h.transaction_date)
WHERE l.foreign_currency IS NOT NULL AND h.transaction_date IS NOT NULL AND l.foreign_currency <> 'USD'
  AND u.currency IS NULL
GROUP BY 1, 2"""

TRANSACTION_CURRENT_SQL = WITH_CURRENT + "\nSELECT * FROM tx_cur"
TRANSACTIONLINE_CURRENT_SQL = WITH_CURRENT + "\nSELECT * FROM tl_cur"
APPLY_DELETIONS_SQL = WITH_CURRENT + "\nSELECT * FROM tx_active"
ACTIVE_TRANSACTIONLINES_SQL = WITH_CURRENT + "\nSELECT * FROM tl_active"

CONVERT_LINES_TO_USD_SQL = WITH_CURRENT + _lines_usd("conv", "tl_cur") + """
SELECT transaction_nsid, transaction_line_nsid, foreign_currency, rate_date, foreign_amount, usd_rate, amount_usd
FROM conv"""

LATE_MODIFICATIONS_SQL = WITH_CURRENT + """
SELECT transaction_nsid, transaction_date, transaction_last_modified_date,
       CAST(datediff('day', transaction_date, CAST(transaction_last_modified_date AS DATE)) AS INTEGER) AS days_late
FROM tx_cur
WHERE transaction_date IS NOT NULL
  AND datediff('day', transaction_date, CAST(transaction_last_modified_date AS DATE)) > 30"""

TRANSACTION_CHANGE_COUNTS_SQL = WITH_STAGED + """
SELECT transaction_nsid, count(*) AS rows, count(DISTINCT transaction_last_modified_date) AS versions,
       min(transaction_last_modified_date) AS first_modified, max(transaction_last_modified_date) AS last_modified
FROM stg_transaction WHERE transaction_nsid IS NOT NULL GROUP BY 1 HAVING count(*) > 1"""

STATUS_TRANSITIONS_SQL = WITH_STAGED + """,
v AS (SELECT DISTINCT transaction_nsid, transaction_last_modified_date, transaction_type, transaction_status
      FROM stg_transaction WHERE transaction_nsid IS NOT NULL),
s AS (SELECT *, lag(transaction_status) OVER (PARTITION BY transaction_nsid ORDER BY transaction_last_modified_date) AS from_status,
             row_number() OVER (PARTITION BY transaction_nsid ORDER BY transaction_last_modified_date) AS n
      FROM v)
SELECT transaction_type, from_status, transaction_status AS to_status, count(*) AS transitions
FROM s WHERE n > 1 GROUP BY 1, 2, 3"""

DELETED_UNKNOWN_TRANSACTIONS_SQL = WITH_STAGED + """
SELECT d.transaction_nsid, count(*) AS entries, max(d.deleted_date) AS last_deleted_date
FROM stg_deleted_records d
WHERE d.transaction_nsid IS NOT NULL
  AND d.transaction_nsid NOT IN (SELECT transaction_nsid FROM stg_transaction WHERE transaction_nsid IS NOT NULL)
  AND d.transaction_nsid NOT IN (SELECT transaction_nsid FROM stg_transactionline WHERE transaction_nsid IS NOT NULL)
GROUP BY 1"""

TRANSACTIONS_WITHOUT_LINES_SQL = WITH_CURRENT + """
SELECT transaction_nsid, transaction_type, transaction_date FROM tx_cur t
WHERE NOT EXISTS (SELECT 1 FROM erp_transactionline l WHERE l.transaction_nsid = t.transaction_nsid)"""

CUSTOMER_ORDER_SPAN_SQL = WITH_CURRENT + """
SELECT customer_nsid, min(transaction_date) AS first_date, max(transaction_date) AS last_date,
       count(*) AS transactions, count(DISTINCT date_trunc('month', transaction_date)) AS active_months
FROM tx_active WHERE customer_nsid IS NOT NULL GROUP BY 1"""

SALES_BY_MONTH_USD_SQL = WITH_SALES + """
SELECT bu_nsid, month, count(*) AS lines, CAST(coalesce(sum(amount_usd), 0) AS DECIMAL(28,2)) AS sales_usd,
       count(*) FILTER (WHERE amount_usd IS NULL) AS unconverted_lines
FROM sales GROUP BY 1, 2"""

TRANSACTION_TOTALS_SQL = WITH_SALES + """
SELECT transaction_nsid, count(*) AS line_count,
       CAST(coalesce(sum(round(CAST(foreign_amount AS DECIMAL(38,2)) * CAST(bu_rate AS DECIMAL(38,8)), 2)), 0) AS DECIMAL(28,2)) AS total_bu,
       CAST(coalesce(sum(amount_usd), 0) AS DECIMAL(28,2)) AS total_usd,
       count(*) FILTER (WHERE amount_usd IS NULL) AS missing_usd
FROM active_usd GROUP BY 1"""

BUDGET_VS_ACTUAL_SQL = WITH_SALES + """,
b AS (SELECT s.bu_code, CAST(date_trunc('month', s.budget_date) AS DATE) AS month,
             sum(round(CAST(s.sales_amount_bu_currency AS DECIMAL(38,2)) * CAST(CASE WHEN s.bu_currency = 'USD' THEN 1 ELSE u.usd_rate END AS DECIMAL(38,8)), 2)) AS budget_usd
      FROM stg_sales_budget s LEFT JOIN usd u ON u.currency = s.bu_currency AND u.rate_date = last_day(s.budget_date)
      WHERE lower(s.budget_version) = 'original' AND s.bu_code IS NOT NULL AND s.budget_date IS NOT NULL
        AND round(CAST(s.sales_amount_bu_currency AS DECIMAL(38,2)) * CAST(CASE WHEN s.bu_currency = 'USD' THEN 1 ELSE u.usd_rate END AS DECIMAL(38,8)), 2) IS NOT NULL
      GROUP BY 1, 2),
codes AS (SELECT DISTINCT bu_nsid, bu_code FROM stg_subsidiary WHERE bu_nsid IS NOT NULL AND bu_code IS NOT NULL),
a AS (SELECT c.bu_code, s.month, coalesce(sum(s.amount_usd), 0) AS actual_usd
      FROM sales s JOIN codes c ON c.bu_nsid = s.bu_nsid GROUP BY 1, 2)
SELECT coalesce(b.bu_code, a.bu_code) AS bu_code, coalesce(b.month, a.month) AS month,
       CAST(coalesce(budget_usd, 0) AS DECIMAL(28,2)) AS budget_usd,
       CAST(coalesce(actual_usd, 0) AS DECIMAL(28,2)) AS actual_usd,
       CAST(coalesce(actual_usd, 0) - coalesce(budget_usd, 0) AS DECIMAL(28,2)) AS variance_usd
FROM b FULL OUTER JOIN a ON a.bu_code = b.bu_code AND a.month = b.month"""

TOP_CUSTOMERS_BY_SALES_SQL = WITH_SALES + """
SELECT year, CAST(rank AS INTEGER) AS rank, customer_nsid, sales_usd FROM (
  SELECT year, customer_nsid, CAST(sum(amount_usd) AS DECIMAL(28,2)) AS sales_usd,
         row_number() OVER (PARTITION BY year ORDER BY sum(amount_usd) DESC, customer_nsid) AS rank
  FROM sales WHERE customer_nsid IS NOT NULL AND amount_usd IS NOT NULL GROUP BY 1, 2)
WHERE rank <= 10"""

TOP_ITEMS_BY_QUANTITY_SQL = WITH_SALES + """
SELECT year, CAST(rank AS INTEGER) AS rank, item_nsid, net_quantity FROM (
  SELECT year, item_nsid, CAST(sum(quantity) AS DECIMAL(28,4)) AS net_quantity,
         row_number() OVER (PARTITION BY year ORDER BY sum(quantity) DESC, item_nsid) AS rank
  FROM sales WHERE item_nsid IS NOT NULL AND quantity IS NOT NULL GROUP BY 1, 2)
WHERE rank <= 5"""

SALES_BY_CATEGORY_ROLLUP_SQL = WITH_SALES + """,
item_cat AS (
  SELECT item_nsid, min(item_category_nsid) AS item_category_nsid FROM stg_item WHERE item_nsid IS NOT NULL
  GROUP BY 1 HAVING count(DISTINCT coalesce(CAST(item_category_nsid AS VARCHAR), 'null')) = 1),
cat AS (
  SELECT item_category_nsid,
         CASE WHEN count(DISTINCT coalesce(item_category, chr(0))) = 1 THEN min(item_category) END AS item_category,
         CASE WHEN count(DISTINCT coalesce(item_sub_category, chr(0))) = 1 THEN min(item_sub_category) END AS item_sub_category
  FROM stg_item_category WHERE item_category_nsid IS NOT NULL GROUP BY 1),
x AS (SELECT s.amount_usd, c.item_category, c.item_sub_category
      FROM sales s LEFT JOIN item_cat i ON i.item_nsid = s.item_nsid LEFT JOIN cat c ON c.item_category_nsid = i.item_category_nsid)
SELECT item_category, item_sub_category, 'detail' AS level, count(*) AS lines,
       CAST(coalesce(sum(amount_usd), 0) AS DECIMAL(28,2)) AS sales_usd FROM x GROUP BY 1, 2
UNION ALL
SELECT item_category, NULL, 'category', count(*), CAST(coalesce(sum(amount_usd), 0) AS DECIMAL(28,2)) FROM x GROUP BY 1
UNION ALL
SELECT NULL, NULL, 'total', count(*), CAST(coalesce(sum(amount_usd), 0) AS DECIMAL(28,2)) FROM x"""

CUSTOMER_RUNNING_SALES_SQL = WITH_SALES + """
SELECT customer_nsid, month, month_usd,
       CAST(sum(month_usd) OVER (PARTITION BY customer_nsid ORDER BY month) AS DECIMAL(38,2)) AS running_usd
FROM (SELECT customer_nsid, month, CAST(coalesce(sum(amount_usd), 0) AS DECIMAL(28,2)) AS month_usd
      FROM sales WHERE customer_nsid IS NOT NULL GROUP BY 1, 2)"""

TRANSACTION_SIZE_DISTRIBUTION_SQL = WITH_CURRENT + """
SELECT bucket, count(*) AS transactions, sum(n) AS lines, max(n) AS max_lines FROM (
  SELECT n, CASE WHEN n <= 5 THEN CAST(n AS VARCHAR) WHEN n <= 10 THEN '6-10' WHEN n <= 50 THEN '11-50'
                 WHEN n <= 200 THEN '51-200' ELSE '201+' END AS bucket
  FROM (SELECT transaction_nsid, count(*) AS n FROM tl_active GROUP BY 1))
GROUP BY 1"""

OPEN_ORDER_BACKLOG_SQL = WITH_SALES + """,
o AS (SELECT transaction_nsid, bu_nsid, CAST(date_trunc('month', expected_delivery_date) AS DATE) AS delivery_month
      FROM tx_active WHERE lower(transaction_type) = 'sales order'
        AND lower(transaction_status) IN ('pending fulfillment', 'partially fulfilled', 'pending billing')),
v AS (SELECT transaction_nsid, sum(amount_usd) AS value FROM active_usd GROUP BY 1)
SELECT bu_nsid, delivery_month, count(*) AS orders, CAST(coalesce(sum(value), 0) AS DECIMAL(28,2)) AS backlog_usd
FROM o LEFT JOIN v USING (transaction_nsid) GROUP BY 1, 2"""

HEAVY_HITTER_ITEMS_APPROX_SQL = WITH_CURRENT + """
SELECT item_nsid, count(*) AS approx_lines FROM tl_cur WHERE item_nsid IS NOT NULL GROUP BY 1
HAVING count(*) >= 0.01 * (SELECT count(*) FROM tl_cur WHERE item_nsid IS NOT NULL)"""

UNIT_PRICE_OUTLIERS_SQL = WITH_CURRENT + """,
l AS (SELECT transaction_nsid, transaction_line_nsid, item_nsid, foreign_currency AS currency,
             CAST(foreign_amount AS DOUBLE) / CAST(quantity AS DOUBLE) AS unit_price
      FROM tl_cur WHERE item_nsid IS NOT NULL AND foreign_currency IS NOT NULL AND quantity IS NOT NULL
        AND quantity <> 0 AND foreign_amount IS NOT NULL),
r AS (SELECT item_nsid, currency, unit_price,
             row_number() OVER (PARTITION BY item_nsid, currency ORDER BY unit_price) AS k,
             count(*) OVER (PARTITION BY item_nsid, currency) AS n FROM l),
m AS (SELECT item_nsid, currency, unit_price AS median_price FROM r WHERE n >= 5 AND k = CAST(ceil(n / 2.0) AS BIGINT))
SELECT l.transaction_nsid, l.transaction_line_nsid, l.item_nsid, l.currency, l.unit_price, m.median_price,
       l.unit_price / m.median_price AS ratio
FROM l JOIN m USING (item_nsid, currency)
WHERE m.median_price > 0 AND (l.unit_price / m.median_price > 100 OR l.unit_price / m.median_price < 0.01)"""

BUDGET_CURRENCY_MISMATCH_SQL = WITH_STAGED + """
SELECT b.bu_code, b.bu_currency, count(*) AS budget_rows,
  (SELECT string_agg(DISTINCT s.bu_currency, ',' ORDER BY s.bu_currency) FROM stg_subsidiary s
   WHERE s.bu_code = b.bu_code) AS subsidiary_currencies
FROM stg_sales_budget b
WHERE b.bu_code IS NOT NULL AND b.bu_currency IS NOT NULL
  AND EXISTS (SELECT 1 FROM stg_subsidiary s WHERE s.bu_code = b.bu_code)
  AND NOT EXISTS (SELECT 1 FROM stg_subsidiary s WHERE s.bu_code = b.bu_code AND s.bu_currency = b.bu_currency)
GROUP BY 1, 2"""

ITEM_DIMENSION_SQL = WITH_STAGED + """,
i AS (SELECT item_nsid,
  CASE WHEN count(DISTINCT coalesce(item_name, chr(0))) = 1 THEN min(item_name) END AS item_name,
  CASE WHEN count(DISTINCT coalesce(item_code, chr(0))) = 1 THEN min(item_code) END AS item_code,
  CASE WHEN count(DISTINCT coalesce(item_type, chr(0))) = 1 THEN min(item_type) END AS item_type,
  CASE WHEN count(DISTINCT coalesce(CAST(item_category_nsid AS VARCHAR), 'null')) = 1 THEN min(item_category_nsid) END AS cat_id,
  CASE WHEN count(DISTINCT coalesce(CAST(item_pattern_nsid AS VARCHAR), 'null')) = 1 THEN min(item_pattern_nsid) END AS pat_id,
  (count(DISTINCT coalesce(item_name, chr(0))) > 1 OR count(DISTINCT coalesce(item_code, chr(0))) > 1
   OR count(DISTINCT coalesce(item_type, chr(0))) > 1 OR count(DISTINCT coalesce(project_code, chr(0))) > 1
   OR count(DISTINCT coalesce(CAST(item_category_nsid AS VARCHAR), 'null')) > 1
   OR count(DISTINCT coalesce(CAST(item_pattern_nsid AS VARCHAR), 'null')) > 1) AS conflict
  FROM stg_item WHERE item_nsid IS NOT NULL GROUP BY 1),
c AS (SELECT item_category_nsid,
  CASE WHEN count(DISTINCT coalesce(item_category, chr(0))) = 1 THEN min(item_category) END AS item_category,
  CASE WHEN count(DISTINCT coalesce(item_sub_category, chr(0))) = 1 THEN min(item_sub_category) END AS item_sub_category
  FROM stg_item_category WHERE item_category_nsid IS NOT NULL GROUP BY 1),
p AS (SELECT item_pattern_nsid,
  CASE WHEN count(DISTINCT coalesce(item_pattern, chr(0))) = 1 THEN min(item_pattern) END AS item_pattern
  FROM stg_item_pattern WHERE item_pattern_nsid IS NOT NULL GROUP BY 1)
SELECT i.item_nsid, i.item_name, i.item_code, i.item_type, c.item_category, c.item_sub_category, p.item_pattern,
       i.conflict
FROM i LEFT JOIN c ON c.item_category_nsid = i.cat_id LEFT JOIN p ON p.item_pattern_nsid = i.pat_id"""

_WHITE = ("'[\\s\\x{{00A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}"
          "\\x{{202F}}\\x{{205F}}\\x{{3000}}\\x{{0085}}]+'")


# Case folds of more than one letter, and the final sigma, which lower-casing alone misses (character -> folded text).
FULL_FOLDS = (
    ("\u00df", "ss"),  # sharp s
    ("\u1e9e", "ss"),  # capital sharp s
    ("\u03c2", "\u03c3"),  # final sigma -> sigma
    ("\ufb00", "ff"),
    ("\ufb01", "fi"),
    ("\ufb02", "fl"),
    ("\ufb03", "ffi"),
    ("\ufb04", "ffl"),
    ("\ufb05", "st"),
    ("\ufb06", "st"),
)


def _folded(expr: str) -> str:
    for ch, folded in FULL_FOLDS:
        expr = f"replace({expr}, chr({ord(ch)}), {' || '.join(f'chr({ord(x)})' for x in folded)})"
    return expr


_NAME_KEY = "NULLIF(" + _folded("lower(trim(regexp_replace({c}, " + _WHITE + ", ' ', 'g')))") + ", '')"

BUDGET_CUSTOMER_MATCH_SQL = f"""
WITH b AS (SELECT {_NAME_KEY.format(c='customer_name')} AS name_key FROM erp_sales_budget),
c AS (SELECT {_NAME_KEY.format(c='customer_name')} AS name_key, customer_nsid FROM erp_customer
      WHERE customer_nsid IS NOT NULL)
SELECT b.name_key, count(*) AS budget_rows,
  (SELECT min(c.customer_nsid) FROM c WHERE c.name_key = b.name_key) AS customer_nsid,
  (SELECT count(DISTINCT c.customer_nsid) FROM c WHERE c.name_key = b.name_key) AS candidates
FROM b WHERE b.name_key IS NOT NULL GROUP BY 1"""

_EXTRACT_COUNTS = "\nUNION ALL\n".join(
    f"SELECT 'raw_{e}' AS table_name, 'erp_{e}.parquet' AS source_file_name, "
    f"(SELECT count(*) FROM erp_{e}) AS source_row_count, "
    f"(SELECT count(*) FROM {'fx_cells' if e == 'fx_avg_rate' else 'erp_' + e}) AS loaded_row_count, "
    f"'SUCCESS' AS status"
    for e in ["customer", "deleted_records", "fx_avg_rate", "item", "item_category", "item_pattern",
              "sales_budget", "subsidiary", "transaction", "transactionline", "user_rls"]
)

INGEST_EXTRACTS_SQL = WITH_STAGED + "\n" + _EXTRACT_COUNTS

STREAM_LINE_CHANGES_BY_DAY_SQL = WITH_STAGED + """
SELECT CAST(transaction_line_last_modified_date AS DATE) AS day, foreign_currency AS currency, count(*) AS changes,
       CAST(coalesce(sum(foreign_amount), 0) AS DECIMAL(28,2)) AS amount
FROM stg_transactionline GROUP BY 1, 2"""

RELATIONAL_TABLE_ROUNDTRIP_SQL = "SELECT customer_nsid, customer_name, customer_tier FROM erp_customer"

CSV_EXTRACT_SCAN_SQL = """
SELECT transaction_nsid, item_nsid, transaction_line_nsid, quantity, foreign_amount,
       NULLIF(foreign_currency, '') AS foreign_currency, bu_rate, transaction_line_last_modified_date
FROM erp_transactionline"""

_STAGED_TABLES = ["customer", "deleted_records", "fx_avg_rate", "item", "item_category", "item_pattern",
                  "sales_budget", "subsidiary", "transaction", "transactionline"]

DROP_ALL_SQL = "\nUNION ALL\n".join(f"SELECT 'stg_{t}' AS object_name, 'VIEW' AS object_type" for t in _STAGED_TABLES)

TRUNCATE_ALL_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{n}' AS table_name, CAST(0 AS BIGINT) AS row_count"
     for n in ["audit_pipeline_run", "audit_table_load"]
     + [f"raw_{t}" for t in _STAGED_TABLES + ["user_rls"]] + _STAGED_TABLES + ["user_rls"]]
)

STREAM_EXTRACT_INGEST_SQL = WITH_STAGED + "\n" + "\nUNION ALL\n".join(
    f"SELECT 'raw_{e}' AS table_name, CAST(2 AS BIGINT) AS loads, "
    f"CAST(floor((SELECT count(*) FROM erp_{e}) * 9 / 10) AS BIGINT) * {m} AS row_count"
    for e, m in [("customer", 1), ("item", 1), ("transaction", 1), ("transactionline", 1),
                 ("fx_avg_rate", "(SELECT count(DISTINCT rate_date) FROM fx_cells)")]
)


# --------------------------------------------------- spec-driven profiles

def _spec_tables():
    from ledgerlake.specs import ALL_SPECS

    return ALL_SPECS


def _cleaning_impact_sql() -> str:
    parts = []
    for s in _spec_tables():
        src = "fx_cells" if s.wide_fx else s.extract
        for c in s.columns:
            if c.clean is None:
                continue
            cleaned = f"NULLIF(trim({c.name}, ' '), '')"
            if c.clean == "code":
                cleaned = f"upper({cleaned})"
            parts.append(
                f"""SELECT '{s.stg}' AS table_name, '{c.name}' AS column_name,
  count(*) FILTER (WHERE r IS NOT NULL AND (c IS NULL OR c <> r)) AS changed,
  count(*) FILTER (WHERE r IS NOT NULL AND c IS NULL) AS to_null,
  count(DISTINCT r) AS distinct_before, count(DISTINCT c) AS distinct_after
FROM (SELECT {c.name} AS r, {cleaned} AS c FROM {src})"""
            )
    return WITH_STAGED + "\n" + "\nUNION ALL\n".join(parts)


CLEANING_IMPACT_SQL = _cleaning_impact_sql()


def _cells(table: str) -> str:
    return f"""(SELECT c.column_name, c.v, t.column_type FROM
   (UNPIVOT (SELECT coalesce(CAST(COLUMNS(*) AS VARCHAR), chr(0)) FROM {table})
    ON COLUMNS(*) INTO NAME column_name VALUE v) c
   JOIN (SELECT column_name, column_type FROM (DESCRIBE {table})) t USING (column_name))"""


COLUMN_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{s.extract}' AS table_name, column_name, count(*) AS rows,
  count(*) FILTER (WHERE v = chr(0)) AS nulls,
  count(*) FILTER (WHERE column_type = 'VARCHAR' AND v <> chr(0) AND trim(v, ' ') = '') AS blanks,
  count(*) FILTER (WHERE column_type = 'VARCHAR' AND v <> chr(0) AND trim(v, ' ') <> '' AND trim(v, ' ') <> v) AS padded
FROM {_cells(s.extract)} GROUP BY column_name"""
    for s in _spec_tables()
)


def _length_violations_sql() -> str:
    parts = []
    for s in _spec_tables():
        if s.entity == "deleted_records":
            continue
        limits = {c.name: c.length for c in s.columns if c.length is not None}
        case = "CASE column_name " + " ".join(f"WHEN '{k}' THEN {v}" for k, v in limits.items()) + " ELSE 255 END"
        parts.append(
            f"""SELECT '{s.extract}' AS table_name, column_name,
  count(*) FILTER (WHERE v <> chr(0) AND length(v) > {case}) AS violations,
  CAST(max(CASE WHEN v <> chr(0) THEN length(v) END) AS INTEGER) AS max_length
FROM {_cells(s.extract)} WHERE column_type = 'VARCHAR' GROUP BY column_name"""
        )
    return "SELECT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n) WHERE violations > 0"


LENGTH_VIOLATIONS_SQL = _length_violations_sql()

# ------------------------------------------------------------ access rules

_GRANT = "list_filter(list_transform(string_split({c}, ','), lambda x: lower(trim(x, ' '))), lambda x: x <> '')"
_WILD = "({c} IS NULL OR lower(trim({c}, ' ')) = 'all')"

RLS_VISIBLE_SALES_SQL = WITH_SALES + f""",
codes AS (SELECT bu_nsid, list(DISTINCT lower(bu_code)) AS bu_codes FROM stg_subsidiary
          WHERE bu_nsid IS NOT NULL AND bu_code IS NOT NULL GROUP BY 1),
names AS (SELECT customer_nsid, list(DISTINCT lower(customer_name)) AS cust_names FROM stg_customer
          WHERE customer_nsid IS NOT NULL AND customer_name IS NOT NULL GROUP BY 1),
types AS (SELECT item_nsid, list(DISTINCT lower(item_type)) AS item_types FROM stg_item
          WHERE item_nsid IS NOT NULL AND item_type IS NOT NULL GROUP BY 1),
g AS (SELECT lower(trim(user_email, ' ')) AS user_email,
             {_WILD.format(c='authorized_bu_code')} AS bu_wild, {_GRANT.format(c='authorized_bu_code')} AS bu_list,
             {_WILD.format(c='authorized_customer_name')} AS cust_wild, {_GRANT.format(c='authorized_customer_name')} AS cust_list,
             {_WILD.format(c='authorized_item_type')} AS item_wild, {_GRANT.format(c='authorized_item_type')} AS item_list
      FROM erp_user_rls),
l AS (SELECT s.transaction_nsid, s.transaction_line_nsid, s.amount_usd, c.bu_codes, n.cust_names, t.item_types
      FROM sales s LEFT JOIN codes c ON c.bu_nsid = s.bu_nsid LEFT JOIN names n ON n.customer_nsid = s.customer_nsid
      LEFT JOIN types t ON t.item_nsid = s.item_nsid),
vis AS (SELECT DISTINCT g.user_email, l.transaction_nsid, l.transaction_line_nsid, l.amount_usd FROM l JOIN g
        ON (g.bu_wild OR coalesce(list_has_any(g.bu_list, l.bu_codes), false))
       AND (g.cust_wild OR coalesce(list_has_any(g.cust_list, l.cust_names), false))
       AND (g.item_wild OR coalesce(list_has_any(g.item_list, l.item_types), false)))
SELECT u.user_email, count(v.transaction_nsid) AS visible_lines,
       CAST(coalesce(sum(v.amount_usd), 0) AS DECIMAL(28,2)) AS visible_usd
FROM (SELECT DISTINCT user_email FROM g) u LEFT JOIN vis v USING (user_email) GROUP BY 1"""

# ---------------------------------------------------------- chained rates

_CHAINS = """,
edges AS (SELECT original_currency AS src, target_currency AS dst, rate_date, CAST(min(avg_rate) AS DOUBLE) AS rate
          FROM stg_fx_avg_rate
          WHERE avg_rate IS NOT NULL AND original_currency IS NOT NULL AND target_currency IS NOT NULL
            AND original_currency <> target_currency
          GROUP BY 1, 2, 3),
paths AS (
  SELECT src AS currency, rate_date, dst AS node, [src, dst] AS visited, CAST([] AS VARCHAR[]) AS via,
         rate AS prod, 1 AS hops
  FROM edges
  UNION ALL
  SELECT p.currency, p.rate_date, e.dst, list_append(p.visited, e.dst), list_append(p.via, p.node),
         p.prod * e.rate, p.hops + 1
  FROM paths p JOIN edges e ON e.src = p.node AND e.rate_date = p.rate_date
  WHERE p.node <> 'USD' AND NOT list_contains(p.visited, e.dst) AND p.hops < 12),
tri AS (
  SELECT currency, rate_date, prod AS usd_rate, CAST(hops AS INTEGER) AS hops, array_to_string(via, '>') AS via
  FROM (SELECT *, row_number() OVER (PARTITION BY currency, rate_date ORDER BY hops, via) AS rn
        FROM paths WHERE node = 'USD' AND currency <> 'USD')
  WHERE rn = 1)"""

FX_TRIANGULATION_SQL = WITH_STAGED.replace("WITH ", "WITH RECURSIVE ", 1) + _CHAINS + "\nSELECT * FROM tri"

BU_RATE_DEVIATION_SQL = WITH_CURRENT.replace("WITH ", "WITH RECURSIVE ", 1) + _CHAINS + """,
single AS (SELECT bu_nsid, min(bu_currency) AS bu_currency FROM stg_subsidiary WHERE bu_nsid IS NOT NULL
           GROUP BY 1 HAVING count(*) = 1),
x AS (
  SELECT l.transaction_nsid, l.transaction_line_nsid, l.foreign_currency, s.bu_currency, l.bu_rate,
         CASE WHEN l.foreign_currency = 'USD' THEN 1.0 ELSE tf.usd_rate END
         / NULLIF(CASE WHEN s.bu_currency = 'USD' THEN 1.0 ELSE tb.usd_rate END, 0) AS implied_rate
  FROM tl_cur l
  JOIN tx_cur h ON h.transaction_nsid = l.transaction_nsid AND h.transaction_date IS NOT NULL
  JOIN single s ON s.bu_nsid = h.bu_nsid AND s.bu_currency IS NOT NULL
  LEFT JOIN tri tf ON tf.currency = l.foreign_currency AND tf.rate_date = last_day(h.transaction_date)
  LEFT JOIN tri tb ON tb.currency = s.bu_currency AND tb.rate_date = last_day(h.transaction_date)
  WHERE l.bu_rate IS NOT NULL AND l.foreign_currency IS NOT NULL)
SELECT transaction_nsid, transaction_line_nsid, foreign_currency, bu_currency, bu_rate, implied_rate,
       abs(CAST(bu_rate AS DOUBLE) / implied_rate - 1) AS deviation
FROM x WHERE implied_rate IS NOT NULL AND implied_rate <> 0 AND abs(CAST(bu_rate AS DOUBLE) / implied_rate - 1) > 0.05"""

# ------------------------------------------------------ linked customers

CUSTOMER_NAME_GROUPS_SQL = f"""
WITH RECURSIVE e AS (
  SELECT DISTINCT customer_nsid AS id, {_NAME_KEY.format(c='customer_name')} AS k
  FROM erp_customer WHERE customer_nsid IS NOT NULL),
links AS (SELECT DISTINCT a.id AS src, b.id AS dst FROM e a JOIN e b ON a.k = b.k WHERE a.k IS NOT NULL),
reach(id, root) AS (
  SELECT src, src FROM links
  UNION
  SELECT l.dst, r.root FROM reach r JOIN links l ON l.src = r.id),
g AS (SELECT id, min(root) AS group_id FROM reach GROUP BY id),
sizes AS (SELECT group_id, count(*) AS group_size FROM g GROUP BY group_id)
SELECT g.id AS customer_nsid, g.group_id, s.group_size
FROM g JOIN sizes s USING (group_id) WHERE s.group_size >= 2"""
