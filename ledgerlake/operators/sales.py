"""USD conversion and sales reporting over current transaction lines.

Lines join their current header on ``transaction_nsid`` (the one fact-to-fact
shuffle; AQE splits skewed partitions) and the bounded USD-rate table by
(currency, month end), which is broadcast.  Aggregates are hash aggregates
with partial aggregation, so hot customers or items combine map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.parse import month_end, month_start
from ledgerlake.operators.fx import USD, direct_usd_rates

SALES_TYPES = ("invoice", "cash sale", "credit memo")
OPEN_ORDER_STATUSES = ("pending fulfillment", "partially fulfilled", "pending billing")

HEADER_COLUMNS = (
    "transaction_nsid",
    "bu_nsid",
    "customer_nsid",
    "transaction_type",
    "transaction_status",
    "transaction_date",
    "expected_delivery_date",
)


def usd_rate_table(stg_fx: DataFrame) -> DataFrame:
    # Bounded by currencies x sheet months, independent of fact volume; checked before broadcasting.
    return direct_usd_rates(stg_fx)


def with_usd(lines: DataFrame, headers: DataFrame, stg_fx: DataFrame) -> DataFrame:
    """Lines with their header attributes, rate_date, usd_rate and amount_usd.

    The header join is a left join, so lines without a header stay with
    NULL header attributes and no rate.
    """
    hdr = headers.select(*HEADER_COLUMNS)
    joined = lines.join(hdr, "transaction_nsid", "left").withColumn(
        "rate_date", month_end("transaction_date")
    )
    rates = usd_rate_table(stg_fx).withColumnRenamed("currency", "foreign_currency")
    rated = joined.join(rates, ["foreign_currency", "rate_date"], "left")
    usd_rate = (
        F.when(F.col("foreign_currency") == F.lit(USD), F.lit(1).cast("decimal(18,8)"))
        .otherwise(F.col("usd_rate"))
        .cast("decimal(18,8)")
    )
    rated = rated.withColumn("usd_rate", usd_rate)
    return rated.withColumn(
        "amount_usd",
        F.round(F.col("foreign_amount") * F.col("usd_rate"), 2).cast("decimal(18,2)"),
    )


def converted_lines(lines: DataFrame, headers: DataFrame, stg_fx: DataFrame) -> DataFrame:
    return with_usd(lines, headers, stg_fx).select(
        "transaction_nsid",
        "transaction_line_nsid",
        "foreign_currency",
        "rate_date",
        "foreign_amount",
        "usd_rate",
        "amount_usd",
    )


def is_type(col: str, values) -> Column:
    return F.lower(F.col(col)).isin(*values)


def sales_lines(active_lines: DataFrame, headers: DataFrame, stg_fx: DataFrame) -> DataFrame:
    """Active lines of invoices, cash sales and credit memos with a dated header."""
    hdr = headers.where(is_type("transaction_type", SALES_TYPES) & F.col("transaction_date").isNotNull())
    out = with_usd(active_lines, hdr, stg_fx)
    return out.where(F.col("transaction_date").isNotNull()).withColumns(
        {"month": month_start("transaction_date"), "year": F.year("transaction_date")}
    )


def _sum_usd(col: str = "amount_usd", alias: str = "sales_usd") -> Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast("decimal(28,2)").alias(alias)


def with_budget_usd(budget: DataFrame, stg_fx: DataFrame) -> DataFrame:
    """Budget rows with budget_usd at their month's average rate; rows without a rate or amount are left out."""
    rates = usd_rate_table(stg_fx).withColumnRenamed("currency", "bu_currency")
    rated = budget.withColumn("rate_date", month_end("budget_date")).join(rates, ["bu_currency", "rate_date"], "left")
    rate = F.when(F.col("bu_currency") == USD, F.lit(1)).otherwise(F.col("usd_rate"))
    usd = F.round(F.col("sales_amount_bu_currency") * rate, 2)
    return rated.withColumn("budget_usd", usd).where(F.col("budget_usd").isNotNull())


def sales_by_month(sales: DataFrame) -> DataFrame:
    return sales.groupBy("bu_nsid", "month").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        _sum_usd(),
        F.count_if(F.col("amount_usd").isNull()).cast("bigint").alias("unconverted_lines"),
    )


def transaction_totals(lines: DataFrame) -> DataFrame:
    """Per transaction of ``lines`` (with amount_usd): counts and totals."""
    bu_amount = F.round(F.col("foreign_amount") * F.col("bu_rate"), 2)
    return lines.groupBy("transaction_nsid").agg(
        F.count(F.lit(1)).cast("bigint").alias("line_count"),
        F.coalesce(F.sum(bu_amount), F.lit(0)).cast("decimal(28,2)").alias("total_bu"),
        _sum_usd(alias="total_usd"),
        F.count_if(F.col("amount_usd").isNull()).cast("bigint").alias("missing_usd"),
    )


def top_n_per_year(df: DataFrame, entity: str, value: str, n: int) -> DataFrame:
    """Rank entities within each year by value descending, ties by id ascending.

    Each year is one window partition holding one row per entity of that
    year (already aggregated), never raw lines.
    """
    w = Window.partitionBy("year").orderBy(F.col(value).desc(), F.col(entity).asc())
    return (
        df.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select(F.col("year").cast("int"), F.col("rank").cast("int"), entity, value)
    )


def top_customers(sales: DataFrame, n: int = 10) -> DataFrame:
    per = (
        sales.where(F.col("customer_nsid").isNotNull() & F.col("amount_usd").isNotNull())
        .groupBy("year", "customer_nsid")
        .agg(F.sum("amount_usd").cast("decimal(28,2)").alias("sales_usd"))
    )
    return top_n_per_year(per, "customer_nsid", "sales_usd", n)


def top_items(sales: DataFrame, n: int = 5) -> DataFrame:
    per = (
        sales.where(F.col("item_nsid").isNotNull() & F.col("quantity").isNotNull())
        .groupBy("year", "item_nsid")
        .agg(F.sum("quantity").cast("decimal(28,4)").alias("net_quantity"))
    )
    return top_n_per_year(per, "item_nsid", "net_quantity", n)


def category_rollup(sales: DataFrame, item_category: DataFrame) -> DataFrame:
    """Detail, category subtotal and grand total rows via one ROLLUP.

    ``item_category`` maps item_nsid to its (category, sub-category) pair
    (NULLs when unknown); grouping_id tells subtotal rows from NULL groups.
    """
    lines = sales.join(item_category, "item_nsid", "left")
    agg = lines.rollup("item_category", "item_sub_category").agg(
        F.grouping_id().alias("_g"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        _sum_usd(),
    )
    level = F.when(F.col("_g") == 0, "detail").when(F.col("_g") == 1, "category").otherwise("total")
    return agg.select("item_category", "item_sub_category", level.alias("level"), "lines", "sales_usd")


def running_sales(sales: DataFrame) -> DataFrame:
    monthly = (
        sales.where(F.col("customer_nsid").isNotNull())
        .groupBy("customer_nsid", "month")
        .agg(_sum_usd(alias="month_usd"))
    )
    w = Window.partitionBy("customer_nsid").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("running_usd", F.sum("month_usd").over(w).cast("decimal(38,2)"))


SIZE_BUCKETS = (
    ("1", 1, 1),
    ("2", 2, 2),
    ("3", 3, 3),
    ("4", 4, 4),
    ("5", 5, 5),
    ("6-10", 6, 10),
    ("11-50", 11, 50),
    ("51-200", 51, 200),
    ("201+", 201, None),
)


def size_bucket(col: Column) -> Column:
    expr = None
    for name, lo, hi in SIZE_BUCKETS:
        cond = col >= lo if hi is None else col.between(lo, hi)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def size_distribution(active_lines: DataFrame) -> DataFrame:
    per = active_lines.groupBy("transaction_nsid").agg(F.count(F.lit(1)).alias("n"))
    return per.groupBy(size_bucket(F.col("n")).alias("bucket")).agg(
        F.count(F.lit(1)).cast("bigint").alias("transactions"),
        F.sum("n").cast("bigint").alias("lines"),
        F.max("n").cast("bigint").alias("max_lines"),
    )


def open_order_backlog(active_headers: DataFrame, lines_usd: DataFrame) -> DataFrame:
    """Open sales orders per subsidiary and delivery month with their USD value.

    ``lines_usd`` holds active lines with amount_usd; values are summed per
    order first, so the order-level join is one row per order.
    """
    orders = active_headers.where(
        (F.lower(F.col("transaction_type")) == "sales order")
        & is_type("transaction_status", OPEN_ORDER_STATUSES)
    ).select("transaction_nsid", "bu_nsid", month_start("expected_delivery_date").alias("delivery_month"))
    value = lines_usd.groupBy("transaction_nsid").agg(F.sum("amount_usd").alias("value"))
    return (
        orders.join(value, "transaction_nsid", "left")
        .groupBy("bu_nsid", "delivery_month")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("orders"),
            _sum_usd("value", "backlog_usd"),
        )
    )


def growth_at_constant_rates(sales: DataFrame, stg_fx: DataFrame, months: list) -> DataFrame:
    """Each subsidiary's change of monthly sales from the year before, split into growth and the effect of FX rates.

    Growth is measured at the rates of the same month one year earlier; a line
    without such a rate keeps its own.  ``months`` are the FX sheet's month
    ends: the first one with a year before it in the sheet begins the report.
    """
    a_year_on = F.last_day(F.add_months("rate_date", 12))
    earlier = usd_rate_table(stg_fx).select(F.col("currency").alias("foreign_currency"), a_year_on.alias("rate_date"), F.col("usd_rate").alias("_rate"))
    at_earlier = F.round(F.col("foreign_amount") * F.col("_rate"), 2)
    lines = sales.join(earlier, ["foreign_currency", "rate_date"], "left").withColumn(
        "_constant", F.when(F.col("amount_usd").isNotNull(), F.coalesce(F.when(F.col("foreign_currency") != USD, at_earlier), F.col("amount_usd"))))
    monthly = lines.groupBy("bu_nsid", "month").agg(_sum_usd(), _sum_usd("_constant", "constant_usd"))
    none = F.lit(0).cast("decimal(28,2)")
    now = monthly.select("bu_nsid", "month", none.alias("prior_usd"), "sales_usd", "constant_usd")
    before = monthly.select("bu_nsid", F.add_months("month", 12).alias("month"), F.col("sales_usd").alias("prior_usd"), none.alias("sales_usd"), none.alias("constant_usd"))
    both = now.union(before).groupBy("bu_nsid", "month").agg(*[_sum_usd(c, c) for c in ("prior_usd", "sales_usd", "constant_usd")])
    first, last = F.add_months(month_start(F.lit(min(months))), 12), F.lit(max(months))
    return both.where(F.col("month").between(first, last)).select(
        "*", (F.col("constant_usd") - F.col("prior_usd")).cast("decimal(28,2)").alias("growth_usd"),
        (F.col("sales_usd") - F.col("constant_usd")).cast("decimal(28,2)").alias("rate_effect_usd"))
