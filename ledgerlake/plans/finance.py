"""Finance jobs over an extract folder: receivables, restatements, customer budgets and the sales fact table.

Each job takes a SparkSession and the folder holding the ``erp_*`` extracts
and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.parse import month_start
from ledgerlake.operators import entries, fx, masterdata, restatement, sales
from ledgerlake.operators.staging import stage
from ledgerlake.plans import frames
from ledgerlake.plans.ingest import load_extract
from ledgerlake.plans.reports import actual_by_code
from ledgerlake.plans.warehouse import Warehouse
from ledgerlake.session import scratch_path
from ledgerlake.specs import (
    CUSTOMER,
    CUSTOMER_BUDGET,
    DELETED_RECORDS,
    FX_AVG_RATE,
    ITEM,
    ITEM_CATEGORY,
    ITEM_PATTERN,
    LINE_ENTRY,
    SALES_BUDGET,
    SUBSIDIARY,
    TRANSACTION,
    TRANSACTIONLINE,
)

AGING_DATE = dt.date(2025, 12, 31)
FORECAST_START = dt.date(2025, 1, 1)
FORECAST_HISTORY_MONTHS = 24


def _usd(col: str):
    return F.coalesce(F.col(col), F.lit(0)).cast("decimal(28,2)").alias(col)


def _sales(spark: SparkSession, folder: str) -> DataFrame:
    return sales.sales_lines(
        frames.active_lines(spark, folder),
        frames.current_transactions(spark, folder),
        frames.staged(spark, folder, FX_AVG_RATE),
    )


def customer_master_current(spark: SparkSession, folder: str) -> DataFrame:
    """One row per customer id with its most frequent name and tier."""
    return masterdata.most_frequent_values(
        frames.staged(spark, folder, CUSTOMER), "customer_nsid", ["customer_name", "customer_tier"]
    )


def missing_item_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Current lines that lack an item although they are no descriptions."""
    return entries.missing_items(frames.current_lines(spark, folder), frames.staged(spark, folder, LINE_ENTRY))


def line_currency_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Current lines keyed in another currency than most lines of their transaction."""
    return entries.currency_outliers(frames.current_lines(spark, folder), frames.staged(spark, folder, LINE_ENTRY))


def customer_budget_vs_actual(spark: SparkSession, folder: str) -> DataFrame:
    """Original budget against actual sales in USD per customer and year."""
    original = frames.staged(spark, folder, CUSTOMER_BUDGET).where(
        (F.lower("budget_version") == "original") & F.col("customer_nsid").isNotNull() & F.col("budget_date").isNotNull()
    )
    budget = sales.with_budget_usd(original, frames.staged(spark, folder, FX_AVG_RATE)).groupBy(
        "customer_nsid", F.year("budget_date").alias("year")
    ).agg(F.sum("budget_usd").alias("budget_usd"))
    actual = _sales(spark, folder).where(F.col("amount_usd").isNotNull() & F.col("customer_nsid").isNotNull()).groupBy(
        "customer_nsid", "year"
    ).agg(F.sum("amount_usd").alias("actual_usd"))
    both = budget.join(actual, ["customer_nsid", "year"], "full").select(
        "customer_nsid", "year", _usd("budget_usd"), _usd("actual_usd")
    )
    return both.withColumn(
        "attainment", F.try_divide(F.col("actual_usd").cast("double"), F.col("budget_usd").cast("double"))
    )


def receivables_aging(spark: SparkSession, folder: str, as_of: dt.date = AGING_DATE) -> DataFrame:
    """Open invoices and credit memos per customer in USD, split by their age on ``as_of``."""
    open_documents = frames.active_transactions(spark, folder).where(
        sales.is_type("transaction_type", ("invoice", "credit memo"))
        & sales.is_type("transaction_status", ("open",))
        & (F.col("transaction_date") <= F.lit(as_of))
    )
    lines = sales.with_usd(frames.current_lines(spark, folder), open_documents, frames.staged(spark, folder, FX_AVG_RATE))
    # A line without a dated header belongs to no open document.
    totals = sales.transaction_totals(lines.where(F.col("transaction_date").isNotNull()))
    age = F.date_diff(F.lit(as_of), "transaction_date")
    parts = {
        "days_0_30": age <= 30,
        "days_31_60": age.between(31, 60),
        "days_61_90": age.between(61, 90),
        "days_over_90": age > 90,
    }

    def total(value):
        return F.coalesce(F.sum(value), F.lit(0)).cast("decimal(28,2)")

    return open_documents.join(totals, "transaction_nsid", "left").groupBy("customer_nsid").agg(
        F.count(F.lit(1)).alias("documents"),
        total("total_usd").alias("total_usd"),
        *[total(F.when(inside, F.col("total_usd"))).alias(name) for name, inside in parts.items()],
        F.coalesce(F.sum("missing_usd"), F.lit(0)).alias("unconverted_lines"),
    )


def sales_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Every sales line with its customer, business unit, item and amounts, written as the fact table."""
    units = frames.staged(spark, folder, SUBSIDIARY).where(F.col("bu_nsid").isNotNull()).groupBy("bu_nsid").agg(
        F.min(F.struct("bu_code", "bu_commercial_group")).alias("unit")
    )
    items = masterdata.item_dimension(*[frames.staged(spark, folder, s) for s in (ITEM, ITEM_CATEGORY, ITEM_PATTERN)])
    fact = (
        _sales(spark, folder)
        .join(units, "bu_nsid", "left")
        .join(customer_master_current(spark, folder), "customer_nsid", "left")
        .join(items.select("item_nsid", "item_type", "item_category"), "item_nsid", "left")
        .select(
            "transaction_nsid", "transaction_line_nsid", "transaction_date", "transaction_type",
            "bu_nsid", "unit.bu_code", "unit.bu_commercial_group",
            "customer_nsid", "customer_name", "customer_tier",
            "item_nsid", "item_type", "item_category", "quantity",
            F.round(F.col("foreign_amount") * F.col("bu_rate"), 2).cast("decimal(28,2)").alias("amount_bu"),
            "amount_usd",
        )
    )
    path = scratch_path(spark, "sales_fact")
    fact.write.parquet(path)
    return spark.read.parquet(path)


def closed_period_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """How far each subsidiary's monthly sales moved after the month had closed."""
    closed = restatement.closed_sales(
        *[frames.staged(spark, folder, s) for s in (TRANSACTIONLINE, TRANSACTION, DELETED_RECORDS, FX_AVG_RATE)]
    )
    return restatement.restated_months(closed, _sales(spark, folder))


def budget_reforecast_vs_forecast(spark: SparkSession, folder: str, start: dt.date = FORECAST_START) -> DataFrame:
    """The latest reforecast budget per business-unit code and month against expected sales.

    Expected is the code's median month in the two years before ``start``,
    months without sales counting as 0: single large orders do not move it,
    and no later sale can.
    """
    is_reforecast = F.lower("budget_version").rlike("^reforecast q[0-9]$")
    budget = frames.staged(spark, folder, SALES_BUDGET).where(
        is_reforecast & F.col("bu_code").isNotNull() & (F.col("budget_date") >= F.lit(start))
    )
    latest = (
        sales.with_budget_usd(budget, frames.staged(spark, folder, FX_AVG_RATE))
        .groupBy("bu_code", month_start("budget_date").alias("month"), F.right("budget_version", F.lit(1)).alias("quarter"))
        .agg(F.sum("budget_usd").cast("decimal(28,2)").alias("budget_usd"))
        .groupBy("bu_code", "month")
        .agg(F.max(F.struct("quarter", "budget_usd")).alias("latest"))
    )
    past = actual_by_code(spark, folder).where(F.col("month") < F.lit(start))
    recent = F.col("month") >= F.add_months(F.lit(start), -FORECAST_HISTORY_MONTHS)
    months = F.filter(F.collect_list(F.when(recent, F.col("actual_usd"))), lambda x: x.isNotNull())
    # One value per month of the window at most; absent months are zeros.
    padded = F.array_sort(F.concat(months, F.array_repeat(
        F.lit(0).cast("decimal(38,2)"), F.lit(FORECAST_HISTORY_MONTHS) - F.size(months))))
    middle = FORECAST_HISTORY_MONTHS // 2
    expected = past.groupBy("bu_code").agg(padded.alias("months")).select(
        "bu_code", ((F.get("months", F.lit(middle - 1)) + F.get("months", F.lit(middle))) / 2).cast("decimal(28,2)").alias("forecast_usd")
    )
    return latest.join(expected, "bu_code", "left").select(
        "bu_code", "month", F.concat(F.lit("Reforecast Q"), "latest.quarter").alias("budget_version"),
        F.col("latest.budget_usd"), "forecast_usd",
        (F.abs(F.col("latest.budget_usd") - F.col("forecast_usd")) * 2 > F.abs("forecast_usd")).alias("far_from_trend"),
    )


def monthly_sales_under_sheet(wh: Warehouse, sheet: str, folder: str) -> DataFrame:
    """Load an FX sheet in place of the last one and report each month's USD sales under it.

    The result is stored, so it keeps standing when another sheet is loaded.
    """
    spark = wh.spark
    run = wh.begin_run("reload_fx_rates")
    try:
        load_extract(wh, FX_AVG_RATE, sheet, run)
    except Exception as exc:
        wh.fail_run(run, exc)
        raise
    wh.finish_run(run)
    rates = stage(spark.table(wh.table(FX_AVG_RATE.raw)), FX_AVG_RATE)
    lines = sales.sales_lines(frames.active_lines(spark, folder), frames.current_transactions(spark, folder), rates)
    path = scratch_path(spark, "monthly_sales")
    lines.groupBy("month").agg(F.sum("amount_usd").alias("sales_usd"), F.count("amount_usd").alias("converted")).write.parquet(path)
    return spark.read.parquet(path)


def sheet_correction_impact(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each month's USD sales under two sheets, and the lines that only the second one converts."""
    both = before.toDF("month", "before_usd", "_before").join(after.toDF("month", "after_usd", "_after"), "month")
    return both.select("month", _usd("before_usd"), _usd("after_usd"), (F.col("_after") - F.col("_before")).alias("newly_converted"))


def sales_growth_constant_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Year-on-year change of each subsidiary's monthly USD sales: real growth and the effect of FX rates."""
    months = fx.sheet_months(frames.extract(spark, folder, FX_AVG_RATE))
    return sales.growth_at_constant_rates(_sales(spark, folder), frames.staged(spark, folder, FX_AVG_RATE), months)
