"""Quality and reporting jobs over an extract folder.

Each job takes a SparkSession and the folder holding the ``erp_*`` extracts
and returns a lazy DataFrame; nothing is collected.  Jobs that maintain a
table (current versions, active rows) write it under the shared checkpoint
folder and return the table read back, which also cuts the lineage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.parse import month_end, month_start
from ledgerlake.operators import access, approx, fx, history, masterdata, models, profiling, quality, sales
from ledgerlake.operators.graph import connected_components
from ledgerlake.functions.text import name_key
from ledgerlake.plans import frames
from ledgerlake.session import scratch_path
from ledgerlake.specs import (
    ALL_SPECS,
    CUSTOMER,
    DELETED_RECORDS,
    FX_AVG_RATE,
    ITEM,
    ITEM_CATEGORY,
    ITEM_PATTERN,
    SALES_BUDGET,
    STAGED_SPECS,
    SUBSIDIARY,
    TRANSACTION,
    TRANSACTIONLINE,
    USER_RLS,
)

# ---------------------------------------------------------------- helpers


def _materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def _stg(spark, folder, s):
    return frames.staged(spark, folder, s)


def _key_map():
    return {s.stg: s.key for s in STAGED_SPECS}


def _staged_by_view(spark, folder):
    return {s.stg: _stg(spark, folder, s) for s in STAGED_SPECS}


def _staged_by_entity(spark, folder, specs):
    return {s.entity: _stg(spark, folder, s) for s in specs}


def _sales(spark, folder) -> DataFrame:
    return sales.sales_lines(
        frames.active_lines(spark, folder),
        frames.current_transactions(spark, folder),
        _stg(spark, folder, FX_AVG_RATE),
    )


# ------------------------------------------------------------ key checks


def key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, NULL-key rows and duplicate key groups of every staging view."""
    return quality.key_profile(_staged_by_view(spark, folder), _key_map())


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every repeated key value of every staging view with its row count."""
    return quality.duplicate_key_report(_staged_by_view(spark, folder), _key_map())


def distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct cleaned values: currencies rated to USD, line currencies, transaction types."""
    fxs = _stg(spark, folder, FX_AVG_RATE)
    cases = [
        ("rated_to_usd", quality.distinct_values(fxs, "original_currency", F.col("target_currency") == "USD")),
        ("line_currency", quality.distinct_values(_stg(spark, folder, TRANSACTIONLINE), "foreign_currency")),
        ("transaction_type", quality.distinct_values(_stg(spark, folder, TRANSACTION), "transaction_type")),
    ]
    return quality.union_all(
        [df.select(F.lit(n).alias("case_name"), F.col(df.columns[0]).alias("value")) for n, df in cases]
    )


# ---------------------------------------------------- relationship checks

_REL_SPECS = (TRANSACTIONLINE, TRANSACTION, ITEM, CUSTOMER, ITEM_CATEGORY, ITEM_PATTERN, SUBSIDIARY, SALES_BUDGET)


def relationship_report(spark: SparkSession, folder: str) -> DataFrame:
    """The nine referential and FX-coverage checks with PASS/FAIL."""
    views = _staged_by_entity(spark, folder, _REL_SPECS)
    return quality.relationship_report(views, _stg(spark, folder, FX_AVG_RATE))


def orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each orphaned child key of the referential checks with its row count."""
    return quality.orphan_rows(_staged_by_entity(spark, folder, _REL_SPECS))


# ------------------------------------------------------------- profiling

_DUP_SPECS = (CUSTOMER, ITEM, TRANSACTION, TRANSACTIONLINE, SALES_BUDGET, DELETED_RECORDS, USER_RLS)


def exact_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows exported more than once verbatim, per extract as delivered."""
    return quality.union_all(
        [profiling.exact_duplicates(s.extract, frames.extract(spark, folder, s)) for s in _DUP_SPECS]
    )


def column_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULL, blank and padded values of every column of every extract."""
    return quality.union_all(
        [profiling.null_profile(s.extract, frames.extract(spark, folder, s)) for s in ALL_SPECS]
    )


def length_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Text values longer than their declared column length, before loading."""
    parts = []
    for s in ALL_SPECS:
        if s.entity == DELETED_RECORDS.entity:
            continue
        parts.append(
            profiling.length_violations(s.extract, frames.extract(spark, folder, s), profiling.declared_lengths(s))
        )
    return quality.union_all(parts)


def cleaning_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Values changed, blanked and distinct counts before/after per cleaned column."""
    return quality.union_all(
        [
            profiling.cleaning_impact(s.stg, frames.raw(spark, folder, s), s)
            for s in STAGED_SPECS
            if any(c.clean for c in s.columns)
        ]
    )


# ----------------------------------------------------------- master data


def customer_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Customer keys whose cleaned (name, tier) differ between rows."""
    return masterdata.customer_key_conflicts(_stg(spark, folder, CUSTOMER))


def subsidiary_code_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Business-unit codes shared by several subsidiaries."""
    return masterdata.subsidiary_code_conflicts(_stg(spark, folder, SUBSIDIARY))


def budget_currency_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Budget rows whose currency no subsidiary with that code uses."""
    return masterdata.budget_currency_mismatch(_stg(spark, folder, SALES_BUDGET), _stg(spark, folder, SUBSIDIARY))


def item_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """One row per item with category, sub-category and pattern names."""
    return masterdata.item_dimension(
        _stg(spark, folder, ITEM), _stg(spark, folder, ITEM_CATEGORY), _stg(spark, folder, ITEM_PATTERN)
    )


def budget_customer_match(spark: SparkSession, folder: str) -> DataFrame:
    """Budget customer names matched to customer ids by normalised name."""
    return masterdata.budget_customer_match(
        frames.extract(spark, folder, SALES_BUDGET), frames.extract(spark, folder, CUSTOMER)
    )


def customer_name_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids linked through shared names, directly or transitively."""
    cust = frames.extract(spark, folder, CUSTOMER).where(F.col("customer_nsid").isNotNull())
    edges = cust.select("customer_nsid", name_key("customer_name").alias("name_key"))
    groups = connected_components(edges, "customer_nsid", "name_key")
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).cast("bigint").alias("group_size"))
    return groups.join(sizes, "group_id").where(F.col("group_size") >= 2).select(
        "customer_nsid", "group_id", "group_size"
    )


# --------------------------------------------------------------------- FX


def fx_rate_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Cells of the FX sheet that give no usable rate, with their raw text."""
    return fx.rate_gaps(frames.extract(spark, folder, FX_AVG_RATE))


def fx_rate_carry_forward(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly USD series per currency with gaps filled from earlier months."""
    wide = frames.extract(spark, folder, FX_AVG_RATE)
    return fx.carry_forward(_stg(spark, folder, FX_AVG_RATE), fx.sheet_months(wide))


def fx_triangulation(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly USD rates through the shortest chain of sheet rates."""
    return fx.triangulate(_stg(spark, folder, FX_AVG_RATE))


def fx_rate_jumps(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly rates moving more than 25 % from the pair's previous rated month."""
    return fx.rate_jumps(_stg(spark, folder, FX_AVG_RATE))


def fx_coverage_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Currency-months that current lines need but the FX sheet lacks."""
    lines = frames.current_lines(spark, folder).where(F.col("foreign_currency").isNotNull())
    hdr = frames.current_transactions(spark, folder).where(F.col("transaction_date").isNotNull())
    needs = (
        lines.select("transaction_nsid", F.col("foreign_currency").alias("currency"))
        .join(hdr.select("transaction_nsid", month_end("transaction_date").alias("rate_date")), "transaction_nsid")
        .where(F.col("currency") != "USD")
        .groupBy("currency", "rate_date")
        .agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
    )
    rates = fx.direct_usd_rates(_stg(spark, folder, FX_AVG_RATE)).select("currency", "rate_date")
    return needs.join(rates, ["currency", "rate_date"], "left_anti")


def bu_rate_deviation(spark: SparkSession, folder: str, tolerance: float = 0.05) -> DataFrame:
    """Lines whose stored subsidiary rate strays from the FX sheet's implied rate."""
    lines = frames.current_lines(spark, folder).where(
        F.col("bu_rate").isNotNull() & F.col("foreign_currency").isNotNull()
    )
    hdr = frames.current_transactions(spark, folder).where(F.col("transaction_date").isNotNull())
    subs = _stg(spark, folder, SUBSIDIARY).where(F.col("bu_nsid").isNotNull())
    single = subs.groupBy("bu_nsid").agg(
        F.count(F.lit(1)).alias("_n"), F.first("bu_currency").alias("bu_currency")
    ).where((F.col("_n") == 1) & F.col("bu_currency").isNotNull()).drop("_n")
    usd = fx.triangulate(_stg(spark, folder, FX_AVG_RATE)).select("currency", "rate_date", "usd_rate").checkpoint()

    def rate_of(col: str, alias: str) -> DataFrame:
        return usd.select(F.col("currency").alias(col), "rate_date", F.col("usd_rate").alias(alias))

    x = (
        lines.join(hdr.select("transaction_nsid", "bu_nsid", month_end("transaction_date").alias("rate_date")),
                   "transaction_nsid")
        .join(single, "bu_nsid")
        .join(rate_of("foreign_currency", "_uf"), ["foreign_currency", "rate_date"], "left")
        .join(rate_of("bu_currency", "_ub"), ["bu_currency", "rate_date"], "left")
    )
    uf = F.when(F.col("foreign_currency") == "USD", F.lit(1.0)).otherwise(F.col("_uf"))
    ub = F.when(F.col("bu_currency") == "USD", F.lit(1.0)).otherwise(F.col("_ub"))
    implied = F.try_divide(uf, ub)
    dev = F.abs(F.col("bu_rate").cast("double") / F.col("implied_rate") - 1.0)
    return (
        x.withColumn("implied_rate", implied)
        .where(F.col("implied_rate").isNotNull() & (F.col("implied_rate") != 0))
        .withColumn("deviation", dev)
        .where(F.col("deviation") > tolerance)
        .select("transaction_nsid", "transaction_line_nsid", "foreign_currency", "bu_currency",
                "bu_rate", "implied_rate", "deviation")
    )


def convert_lines_to_usd(spark: SparkSession, folder: str) -> DataFrame:
    """Every current line's amount in USD at its transaction month's average rate."""
    return sales.converted_lines(
        frames.current_lines(spark, folder),
        frames.current_transactions(spark, folder),
        _stg(spark, folder, FX_AVG_RATE),
    )


# ------------------------------------------------------ current versions


def transaction_current(spark: SparkSession, folder: str) -> DataFrame:
    """Latest version of each transaction header, written as the current table."""
    return _materialize(spark, frames.current_transactions(spark, folder), "transaction_current")


def transactionline_current(spark: SparkSession, folder: str) -> DataFrame:
    """Latest version of each transaction line, written as the current table."""
    return _materialize(spark, frames.current_lines(spark, folder), "transactionline_current")


LINE_INCREMENT_CUTOFF = dt.datetime(2025, 1, 1)


def merge_line_increment(spark: SparkSession, folder: str, cutoff: dt.datetime = LINE_INCREMENT_CUTOFF) -> DataFrame:
    """Nightly upsert: lines modified from ``cutoff`` merged into the current table before it."""
    from ledgerlake.plans.current_store import CurrentStore

    stg = _stg(spark, folder, TRANSACTIONLINE)
    mod = F.col("transaction_line_last_modified_date")
    store = CurrentStore(spark, scratch_path(spark, "line_current_store"), TRANSACTIONLINE)
    store.merge(stg.where(mod < F.lit(cutoff)))
    store.merge(stg.where(mod >= F.lit(cutoff)))
    return store.read()


def apply_deletions(spark: SparkSession, folder: str) -> DataFrame:
    """Current transactions not named in the deletion log, written as the active table."""
    return _materialize(spark, frames.active_transactions(spark, folder), "transaction_active")


def active_transactionlines(spark: SparkSession, folder: str) -> DataFrame:
    """Current lines of transactions the deletion log does not name."""
    return frames.active_lines(spark, folder)


# --------------------------------------------------------------- history


def late_modifications(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    """Current transactions modified more than ``days`` days after their date."""
    return history.late_modifications(frames.current_transactions(spark, folder), days)


def transaction_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, versions and first/last modification of repeated transactions."""
    return history.change_counts(_stg(spark, folder, TRANSACTION))


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Status changes between successive versions, per transaction type."""
    return history.status_transitions(_stg(spark, folder, TRANSACTION))


def deleted_unknown_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Deletion-log entries naming transactions in no extract."""
    return history.deleted_unknown(
        _stg(spark, folder, DELETED_RECORDS), _stg(spark, folder, TRANSACTION), _stg(spark, folder, TRANSACTIONLINE)
    )


def transactions_without_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Current headers with no line in the line extract."""
    return history.without_lines(frames.current_transactions(spark, folder), frames.raw(spark, folder, TRANSACTIONLINE))


def customer_order_span(spark: SparkSession, folder: str) -> DataFrame:
    """First and last dates, transactions and active months per customer."""
    return history.customer_order_span(frames.active_transactions(spark, folder))


# ------------------------------------------------------------------ sales


def sales_by_month_usd(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly USD sales per subsidiary from active invoice, cash-sale and credit-memo lines."""
    return sales.sales_by_month(_sales(spark, folder))


def transaction_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Line count and subsidiary-currency and USD totals per transaction."""
    lines = sales.with_usd(
        frames.active_lines(spark, folder),
        frames.current_transactions(spark, folder),
        _stg(spark, folder, FX_AVG_RATE),
    )
    return sales.transaction_totals(lines)


def actual_by_code(spark: SparkSession, folder: str) -> DataFrame:
    """Actual sales in USD per business-unit code and month."""
    codes = _stg(spark, folder, SUBSIDIARY).where(
        F.col("bu_nsid").isNotNull() & F.col("bu_code").isNotNull()
    ).select("bu_nsid", "bu_code").distinct()
    monthly = sales.sales_by_month(_sales(spark, folder))
    return monthly.join(codes, "bu_nsid").groupBy("bu_code", "month").agg(F.sum("sales_usd").alias("actual_usd"))


def budget_vs_actual(spark: SparkSession, folder: str) -> DataFrame:
    """Original budget against actual sales in USD per business-unit code and month."""
    budget = _stg(spark, folder, SALES_BUDGET).where(
        (F.lower("budget_version") == "original") & F.col("bu_code").isNotNull() & F.col("budget_date").isNotNull()
    )
    b = sales.with_budget_usd(budget, _stg(spark, folder, FX_AVG_RATE))
    budget_m = b.groupBy("bu_code", month_start("budget_date").alias("month")).agg(
        F.sum("budget_usd").alias("budget_usd")
    )
    actual = actual_by_code(spark, folder)
    out = budget_m.join(actual, ["bu_code", "month"], "full")
    bu = F.coalesce(F.col("budget_usd"), F.lit(0)).cast("decimal(28,2)")
    ac = F.coalesce(F.col("actual_usd"), F.lit(0)).cast("decimal(28,2)")
    return out.select(
        "bu_code", "month", bu.alias("budget_usd"), ac.alias("actual_usd"),
        (ac - bu).cast("decimal(28,2)").alias("variance_usd"),
    )


def rls_visible_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales lines and USD visible to each user under the row-level grants."""
    return access.visible_sales(
        _sales(spark, folder),
        _stg(spark, folder, SUBSIDIARY),
        _stg(spark, folder, CUSTOMER),
        _stg(spark, folder, ITEM),
        frames.raw(spark, folder, USER_RLS),
    )


def top_customers_by_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The ten customers with the highest USD sales in each year."""
    return sales.top_customers(_sales(spark, folder), 10)


def top_items_by_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """The five items with the largest net quantity sold in each year."""
    return sales.top_items(_sales(spark, folder), 5)


def sales_by_category_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """USD sales by category and sub-category with subtotals and a grand total."""
    cats = masterdata.item_categories(_stg(spark, folder, ITEM), _stg(spark, folder, ITEM_CATEGORY))
    return sales.category_rollup(_sales(spark, folder), cats)


def customer_running_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly USD sales per customer with a running total."""
    return sales.running_sales(_sales(spark, folder))


def transaction_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions bucketed by their number of active lines."""
    return sales.size_distribution(frames.active_lines(spark, folder))


def open_order_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Open sales orders by subsidiary and expected delivery month with USD value."""
    active_hdr = frames.active_transactions(spark, folder)
    lines = sales.with_usd(
        frames.active_lines(spark, folder), frames.current_transactions(spark, folder), _stg(spark, folder, FX_AVG_RATE)
    )
    return sales.open_order_backlog(active_hdr, lines)


# ------------------------------------------------------------ approximate


def monthly_active_customers_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct customers per subsidiary and month."""
    return approx.monthly_active_customers(frames.active_transactions(spark, folder))


def line_amount_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50/p90/p99 of line amounts per currency."""
    return approx.amount_quantiles(frames.current_lines(spark, folder))


def heavy_hitter_items_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Items on at least one percent of current lines."""
    return approx.heavy_hitters(frames.current_lines(spark, folder))


def audit_sample_lines(spark: SparkSession, folder: str, seed: int = 17) -> DataFrame:
    """About one percent of current lines per currency, at least one each."""
    return approx.stratified_sample(frames.current_lines(spark, folder), "foreign_currency", 0.01, seed)


def unit_price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose unit price is over 100x or under 1/100 of the item's median."""
    return approx.unit_price_outliers(frames.current_lines(spark, folder))


# ----------------------------------------------------------------- models

FORECAST_HORIZON = 6
ANOMALY_HISTORY_GAP_DAYS = 90


def monthly_sales_forecast(spark: SparkSession, folder: str, horizon: int = FORECAST_HORIZON) -> DataFrame:
    """USD sales forecast per subsidiary, from the latest reforecast year to ``horizon`` months after the last sales.

    A least-squares trend plus a month-of-year index per subsidiary, fitted
    on the monthly sales before that year, so that its budgets can be compared; each forecast row carries the subsidiary's code and
    the latest reforecast budget of that code and month, for comparison.
    """
    # One row per subsidiary and month; written out because the fit reads it twice.
    monthly = sales.sales_by_month(_sales(spark, folder)).where(F.col("bu_nsid").isNotNull()).checkpoint()
    codes = _stg(spark, folder, SUBSIDIARY).where(F.col("bu_nsid").isNotNull()).groupBy("bu_nsid").agg(
        F.min("bu_code").alias("bu_code")
    )
    budget = _stg(spark, folder, SALES_BUDGET).where(
        F.lower("budget_version").startswith("reforecast") & F.col("bu_code").isNotNull()
        & F.col("budget_date").isNotNull()
    )
    # Two scalars: where the budgets that are compared begin, and the last month of sales.
    begins = budget.agg(F.trunc(F.max("budget_date"), "year")).first()[0]
    last = monthly.agg(F.max("month")).first()[0]
    known = monthly if begins is None else monthly.where(F.col("month") < F.lit(begins))
    passed = 0 if begins is None or last is None else max(0, (last.year - begins.year) * 12 + last.month - begins.month + 1)
    fc = models.forecast(known, "bu_nsid", "sales_usd", passed + horizon)
    rates = sales.usd_rate_table(_stg(spark, folder, FX_AVG_RATE)).withColumnRenamed("currency", "bu_currency")
    rate = F.when(F.col("bu_currency") == "USD", F.lit(1)).otherwise(F.col("usd_rate"))
    b = (
        budget.withColumn("rate_date", month_end("budget_date"))
        .join(rates, ["bu_currency", "rate_date"], "left")
        .select("bu_code", month_start("budget_date").alias("month"), F.upper("budget_version").alias("budget_version"),
                F.round(F.col("sales_amount_bu_currency") * rate, 2).alias("usd"))
    )
    latest = b.groupBy("bu_code", "month").agg(
        F.max_by(F.col("budget_version"), F.col("budget_version")).alias("budget_version")
    )
    reforecast = b.join(latest, ["bu_code", "month", "budget_version"]).groupBy("bu_code", "month").agg(
        F.sum("usd").cast("decimal(28,2)").alias("code_reforecast_usd"),
        F.first("budget_version").alias("reforecast_version"),
    )
    return (
        fc.join(codes, "bu_nsid", "left")
        .join(reforecast, ["bu_code", "month"], "left")
        .select("bu_nsid", "bu_code", "month", "forecast_usd", "history_months", "trend_per_month",
                "reforecast_version", "code_reforecast_usd")
    )


def amount_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions scored for unusual amount, line count, service mix and modification delay.

    The model (medians and deviations per type and currency) is trained on
    transactions dated more than 90 days before the latest transaction date.
    """
    headers = frames.current_transactions(spark, folder).where(F.col("transaction_date").isNotNull())
    last = headers.agg(F.max("transaction_date")).first()[0]
    cutoff = last - dt.timedelta(days=ANOMALY_HISTORY_GAP_DAYS)
    feats = models.transaction_features(headers, frames.current_lines(spark, folder), _stg(spark, folder, ITEM))
    return models.anomaly_scores(feats, cutoff)
