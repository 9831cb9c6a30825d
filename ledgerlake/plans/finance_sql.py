"""DuckDB reference SQL for the finance jobs."""

from __future__ import annotations

from ledgerlake.plans.reports_sql import ITEM_DIMENSION_SQL, WITH_CURRENT, WITH_SALES, WITH_STAGED

_MASTER = """
SELECT customer_nsid,
  (SELECT customer_name FROM stg_customer n WHERE n.customer_nsid = c.customer_nsid AND customer_name IS NOT NULL
   GROUP BY 1 ORDER BY count(*) DESC, customer_name LIMIT 1) AS customer_name,
  (SELECT customer_tier FROM stg_customer t WHERE t.customer_nsid = c.customer_nsid AND customer_tier IS NOT NULL
   GROUP BY 1 ORDER BY count(*) DESC, customer_tier LIMIT 1) AS customer_tier
FROM (SELECT DISTINCT customer_nsid FROM stg_customer WHERE customer_nsid IS NOT NULL) c"""

CUSTOMER_MASTER_CURRENT_SQL = WITH_STAGED + _MASTER

_ENTRIES = """,
entry AS (
  SELECT transaction_nsid, transaction_line_nsid, max(upper(NULLIF(trim(line_type, ' '), ''))) AS line_type,
         max(upper(NULLIF(trim(entry_currency, ' '), ''))) AS entry_currency
  FROM erp_line_entry GROUP BY 1, 2)"""

MISSING_ITEM_LINES_SQL = WITH_CURRENT + _ENTRIES + """
SELECT l.transaction_nsid, l.transaction_line_nsid, e.line_type, l.foreign_amount, l.foreign_currency
FROM tl_cur l LEFT JOIN entry e USING (transaction_nsid, transaction_line_nsid)
WHERE l.item_nsid IS NULL AND e.line_type IS DISTINCT FROM 'DESCRIPTION'"""

LINE_CURRENCY_CONSISTENCY_SQL = WITH_CURRENT + _ENTRIES + """,
keyed AS (
  SELECT l.transaction_nsid, l.transaction_line_nsid, coalesce(e.entry_currency, l.foreign_currency) AS line_currency
  FROM tl_cur l LEFT JOIN entry e USING (transaction_nsid, transaction_line_nsid)),
n AS (SELECT transaction_nsid, line_currency, count(*) AS n FROM keyed WHERE line_currency IS NOT NULL GROUP BY 1, 2),
top AS (SELECT transaction_nsid, max(n) AS n FROM n GROUP BY 1),
usual AS (
  SELECT n.transaction_nsid, CASE WHEN count(*) = 1 THEN min(n.line_currency) END AS usual_currency
  FROM n JOIN top ON top.transaction_nsid = n.transaction_nsid AND top.n = n.n GROUP BY 1)
SELECT k.transaction_nsid, k.transaction_line_nsid, k.line_currency, u.usual_currency, n.n AS same_currency_lines
FROM keyed k JOIN usual u USING (transaction_nsid) JOIN n USING (transaction_nsid, line_currency)
WHERE u.usual_currency IS DISTINCT FROM k.line_currency"""

CUSTOMER_BUDGET_VS_ACTUAL_SQL = WITH_SALES + """,
rows AS (
  SELECT customer_nsid, year, 0 AS budget, amount_usd AS actual FROM sales
  WHERE amount_usd IS NOT NULL AND customer_nsid IS NOT NULL
  UNION ALL
  SELECT customer_nsid, year(day), usd, 0 FROM (
    SELECT b.customer_nsid, b.day,
           round(CAST(b.amount AS DECIMAL(38,2)) * CAST(CASE WHEN b.currency = 'USD' THEN 1 ELSE u.usd_rate END AS DECIMAL(38,8)), 2) AS usd
    FROM (SELECT customer_nsid, CAST(strptime(trim(budget_date, ' '), '%d/%m/%Y') AS DATE) AS day,
                 upper(trim(bu_currency, ' ')) AS currency, sales_amount_bu_currency AS amount
          FROM erp_customer_budget WHERE lower(trim(budget_version, ' ')) = 'original' AND customer_nsid IS NOT NULL) b
    LEFT JOIN usd u ON u.currency = b.currency AND u.rate_date = last_day(b.day))
  WHERE usd IS NOT NULL AND day IS NOT NULL)
SELECT customer_nsid, CAST(year AS INTEGER) AS year, CAST(sum(budget) AS DECIMAL(28,2)) AS budget_usd,
       CAST(sum(actual) AS DECIMAL(28,2)) AS actual_usd,
       CASE WHEN sum(budget) <> 0 THEN CAST(sum(actual) AS DOUBLE) / CAST(sum(budget) AS DOUBLE) END AS attainment
FROM rows GROUP BY 1, 2"""

RECEIVABLES_AGING_SQL = WITH_SALES + """,
doc AS (
  SELECT t.transaction_nsid, t.customer_nsid, DATE '2025-12-31' - t.transaction_date AS age,
         coalesce(sum(a.amount_usd), 0) AS usd,
         count(a.transaction_nsid) FILTER (WHERE a.amount_usd IS NULL) AS missing
  FROM tx_active t LEFT JOIN active_usd a ON a.transaction_nsid = t.transaction_nsid
  WHERE lower(t.transaction_type) IN ('invoice', 'credit memo') AND lower(t.transaction_status) = 'open'
    AND t.transaction_date <= DATE '2025-12-31'
  GROUP BY 1, 2, 3)
SELECT customer_nsid, count(*) AS documents, CAST(sum(usd) AS DECIMAL(28,2)) AS total_usd,
       CAST(coalesce(sum(usd) FILTER (WHERE age <= 30), 0) AS DECIMAL(28,2)) AS days_0_30,
       CAST(coalesce(sum(usd) FILTER (WHERE age > 30 AND age <= 60), 0) AS DECIMAL(28,2)) AS days_31_60,
       CAST(coalesce(sum(usd) FILTER (WHERE age > 60 AND age <= 90), 0) AS DECIMAL(28,2)) AS days_61_90,
       CAST(coalesce(sum(usd) FILTER (WHERE age > 90), 0) AS DECIMAL(28,2)) AS days_over_90,
       CAST(sum(missing) AS BIGINT) AS unconverted_lines
FROM doc GROUP BY 1"""

SALES_FACT_SQL = WITH_SALES + f""",
master AS ({_MASTER}),
items AS ({ITEM_DIMENSION_SQL}),
unit AS (SELECT bu_nsid, min(bu_code) AS bu_code, min(bu_commercial_group) AS bu_commercial_group
         FROM stg_subsidiary WHERE bu_nsid IS NOT NULL GROUP BY 1)
SELECT s.transaction_nsid, s.transaction_line_nsid, s.transaction_date, s.transaction_type, s.bu_nsid,
       u.bu_code, u.bu_commercial_group, s.customer_nsid, m.customer_name, m.customer_tier,
       s.item_nsid, i.item_type, i.item_category, s.quantity,
       CAST(round(CAST(s.foreign_amount AS DECIMAL(38,2)) * CAST(s.bu_rate AS DECIMAL(38,8)), 2) AS DECIMAL(28,2)) AS amount_bu,
       s.amount_usd
FROM sales s LEFT JOIN unit u ON u.bu_nsid = s.bu_nsid LEFT JOIN master m ON m.customer_nsid = s.customer_nsid
LEFT JOIN items i ON i.item_nsid = s.item_nsid"""

# Replays every close on its own: the versions and deletions known before it.
CLOSED_PERIOD_RESTATEMENT_SQL = WITH_SALES + """,
months AS (
  SELECT DISTINCT CAST(date_trunc('month', transaction_date) AS DATE) AS month,
         CAST(date_trunc('month', transaction_date) + INTERVAL 1 MONTH AS DATE) AS close
  FROM stg_transaction WHERE transaction_date IS NOT NULL),
headers AS (
  SELECT m.month, m.close, t.* FROM months m JOIN stg_transaction t ON t.transaction_last_modified_date < m.close
  WHERE t.transaction_nsid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY m.month, t.transaction_nsid ORDER BY t.transaction_last_modified_date DESC) = 1),
seen AS (
  SELECT * FROM headers h
  WHERE date_trunc('month', h.transaction_date) = h.month AND lower(h.transaction_type) IN ('invoice', 'cash sale', 'credit memo')
    AND NOT EXISTS (SELECT 1 FROM stg_deleted_records d WHERE d.transaction_nsid = h.transaction_nsid
                    AND (d.deleted_date IS NULL OR d.deleted_date < h.close))),
lines AS (
  SELECT s.bu_nsid, s.month, l.foreign_currency, l.foreign_amount
  FROM seen s JOIN stg_transactionline l ON l.transaction_nsid = s.transaction_nsid AND l.transaction_line_last_modified_date < s.close
  WHERE l.transaction_line_nsid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY s.month, l.transaction_nsid, l.transaction_line_nsid
                             ORDER BY l.transaction_line_last_modified_date DESC) = 1),
both_views AS (
  SELECT l.bu_nsid, l.month, round(CAST(l.foreign_amount AS DECIMAL(38,2)) *
         CAST(CASE WHEN l.foreign_currency = 'USD' THEN 1 ELSE u.usd_rate END AS DECIMAL(38,8)), 2) AS closed, 0 AS current
  FROM lines l LEFT JOIN usd u ON u.currency = l.foreign_currency AND u.rate_date = last_day(l.month)
  UNION ALL SELECT bu_nsid, month, 0, amount_usd FROM sales)
SELECT bu_nsid, month, CAST(coalesce(sum(closed), 0) AS DECIMAL(28,2)) AS closed_usd,
       CAST(coalesce(sum(current), 0) AS DECIMAL(28,2)) AS current_usd,
       CAST(coalesce(sum(current), 0) - coalesce(sum(closed), 0) AS DECIMAL(28,2)) AS restated_usd
FROM both_views GROUP BY 1, 2"""
