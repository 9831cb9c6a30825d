"""Sales of a month as they stood when the month closed.

A month closes at midnight on the first day of the next month.  A stored
version is the one a close sees when it was modified before that close and its
successor was not, so every month is judged in one pass over the versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.parse import month_start
from ledgerlake.operators.current import latest_version
from ledgerlake.operators.sales import sales_lines

ALWAYS = "0001-01-01"


def versions(df: DataFrame, keys, modified: str) -> DataFrame:
    """Each version of a key with ``_from``, its modification time, and ``_until``, that of the next one."""
    distinct = latest_version(df.where(F.col(modified).isNotNull()), [*keys, modified], modified)
    following = Window.partitionBy(*keys).orderBy(modified)
    return distinct.withColumns({"_from": F.col(modified), "_until": F.lead(modified).over(following)})


def _seen_at(close: Column) -> Column:
    return (F.col("_from") < close) & (F.col("_until").isNull() | (F.col("_until") >= close))


def _close(date: str) -> Column:
    return F.add_months(month_start(date), 1)


def closed_sales(lines: DataFrame, headers: DataFrame, deletions: DataFrame, stg_fx: DataFrame) -> DataFrame:
    """Sales lines of every month as of its own close; ``lines`` and ``headers`` hold all versions."""
    gone = deletions.where(F.col("transaction_nsid").isNotNull()).groupBy("transaction_nsid").agg(
        F.min(F.coalesce("deleted_date", F.lit(ALWAYS).cast("date"))).alias("_gone")
    )
    close = _close("transaction_date")
    seen = (
        versions(headers, ["transaction_nsid"], "transaction_last_modified_date")
        .where(_seen_at(close.cast("timestamp_ntz")))
        .join(gone, "transaction_nsid", "left")
        .where(F.col("_gone").isNull() | (F.col("_gone") >= close))
    )
    kept = versions(lines, ["transaction_nsid", "transaction_line_nsid"], "transaction_line_last_modified_date")
    return sales_lines(kept, seen, stg_fx).where(_seen_at(close.cast("timestamp_ntz")))


def restated_months(closed: DataFrame, current: DataFrame) -> DataFrame:
    """Per subsidiary and month: sales at the close, sales now, and the difference."""
    zero = F.lit(0).cast("decimal(18,2)")
    rows = closed.select("bu_nsid", "month", F.col("amount_usd").alias("closed"), zero.alias("current")).unionAll(
        current.select("bu_nsid", "month", zero.alias("closed"), F.col("amount_usd").alias("current"))
    )
    sums = rows.groupBy("bu_nsid", "month").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(28,2)").alias(f"{c}_usd") for c in ("closed", "current")]
    )
    return sums.withColumn("restated_usd", (F.col("current_usd") - F.col("closed_usd")).cast("decimal(28,2)"))
