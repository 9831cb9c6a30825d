"""What was keyed on transaction lines: their type and the currency chosen."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LINE_KEY = ["transaction_nsid", "transaction_line_nsid"]
DESCRIPTION = "DESCRIPTION"


def _per_line(entries: DataFrame, column: str) -> DataFrame:
    return entries.groupBy(*LINE_KEY).agg(F.max(column).alias(column))


def missing_items(lines: DataFrame, entries: DataFrame) -> DataFrame:
    """Lines without an item that are no description lines; untyped lines count as missing one."""
    typed = lines.where(F.col("item_nsid").isNull()).join(_per_line(entries, "line_type"), LINE_KEY, "left")
    return typed.where(~F.col("line_type").eqNullSafe(DESCRIPTION)).select(
        *LINE_KEY, "line_type", "foreign_amount", "foreign_currency"
    )


def currency_outliers(lines: DataFrame, entries: DataFrame) -> DataFrame:
    """Lines whose currency is not the one on most lines of their transaction.

    Lines collapse to one count per transaction and currency before the usual
    one is chosen; only the few mixed transactions go back to their lines.
    """
    keyed = lines.join(_per_line(entries, "entry_currency"), LINE_KEY, "left").select(
        *LINE_KEY, F.coalesce("entry_currency", "foreign_currency").alias("line_currency")
    ).where(F.col("line_currency").isNotNull())
    counts = keyed.groupBy("transaction_nsid", "line_currency").agg(F.count(F.lit(1)).alias("same_currency_lines"))
    transaction = Window.partitionBy("transaction_nsid")
    most = F.max("same_currency_lines").over(transaction)
    leaders = counts.withColumn("_leads", F.col("same_currency_lines") == most)
    usual = F.when(
        F.count_if("_leads").over(transaction) == 1, F.max(F.when(F.col("_leads"), F.col("line_currency"))).over(transaction)
    )
    others = leaders.withColumn("usual_currency", usual).where(
        ~F.col("line_currency").eqNullSafe(F.col("usual_currency"))
    )
    return keyed.join(others, ["transaction_nsid", "line_currency"]).select(
        *LINE_KEY, "line_currency", "usual_currency", "same_currency_lines"
    )


def double_postings(invoices: DataFrame, lines: DataFrame, days: int = 7) -> DataFrame:
    """Invoices with the same customer and lines as one dated at most ``days`` earlier.

    ``invoices`` have transaction_nsid, customer_nsid and transaction_date.
    An invoice's lines are summed up as counts and sums of their hashes, so a
    long one costs no more than its lines and their order does not matter.
    """
    content = [x for c in ("item_nsid", "quantity", "foreign_amount", "foreign_currency") for x in (F.col(c), F.col(c).isNull())]
    sums = []
    for seed in (1, 2):
        h = F.xxhash64(F.lit(seed), *content)
        sums += [F.sum(h.bitwiseAND(F.lit(0xFFFFFFFF))), F.sum(F.shiftrightunsigned(h, 32))]
    summed = lines.groupBy("transaction_nsid").agg(F.count(F.lit(1)).alias("line_count"), F.array(*sums).alias("_content"))
    known = invoices.where(F.col("customer_nsid").isNotNull() & F.col("transaction_date").isNotNull()).join(summed, "transaction_nsid")
    before = F.lag(F.struct("transaction_nsid", "transaction_date")).over(
        Window.partitionBy("customer_nsid", "line_count", "_content").orderBy("transaction_date", "transaction_nsid"))
    apart = F.date_diff("transaction_date", "_before.transaction_date")
    return known.withColumn("_before", before).where(apart <= days).select(
        "transaction_nsid", F.col("_before.transaction_nsid").alias("repeats_nsid"), apart.alias("days_apart"), "line_count")
