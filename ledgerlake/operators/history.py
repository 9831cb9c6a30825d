"""Change history of transaction headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.parse import month_start


def late_modifications(current: DataFrame, days: int = 30) -> DataFrame:
    late = F.datediff(F.to_date("transaction_last_modified_date"), F.col("transaction_date"))
    return (
        current.where(F.col("transaction_date").isNotNull())
        .select("transaction_nsid", "transaction_date", "transaction_last_modified_date",
                late.cast("int").alias("days_late"))
        .where(F.col("days_late") > days)
    )


def change_counts(stg_transaction: DataFrame) -> DataFrame:
    return (
        stg_transaction.where(F.col("transaction_nsid").isNotNull())
        .groupBy("transaction_nsid")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.count_distinct("transaction_last_modified_date").cast("bigint").alias("versions"),
            F.min("transaction_last_modified_date").alias("first_modified"),
            F.max("transaction_last_modified_date").alias("last_modified"),
        )
        .where(F.col("rows") > 1)
    )


def status_transitions(stg_transaction: DataFrame) -> DataFrame:
    """Successive-version status changes per key, counted per later type.

    One window partition per transaction key, holding only that key's
    distinct versions (a handful), so no partition grows with the data.
    """
    versions = stg_transaction.where(F.col("transaction_nsid").isNotNull()).select(
        "transaction_nsid", "transaction_last_modified_date", "transaction_type", "transaction_status"
    ).distinct()
    w = Window.partitionBy("transaction_nsid").orderBy("transaction_last_modified_date")
    return (
        versions.withColumn("from_status", F.lag("transaction_status").over(w))
        .withColumn("_n", F.row_number().over(w))
        .where(F.col("_n") > 1)
        .groupBy("transaction_type", "from_status", F.col("transaction_status").alias("to_status"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("transitions"))
    )


def deleted_unknown(stg_deleted: DataFrame, stg_transaction: DataFrame, stg_lines: DataFrame) -> DataFrame:
    known = (
        stg_transaction.select("transaction_nsid")
        .unionByName(stg_lines.select("transaction_nsid"))
        .where(F.col("transaction_nsid").isNotNull())
        .distinct()
    )
    per = stg_deleted.where(F.col("transaction_nsid").isNotNull()).groupBy("transaction_nsid").agg(
        F.count(F.lit(1)).cast("bigint").alias("entries"),
        F.max("deleted_date").alias("last_deleted_date"),
    )
    return per.join(known, "transaction_nsid", "left_anti")


def without_lines(current: DataFrame, raw_lines: DataFrame) -> DataFrame:
    line_keys = raw_lines.where(F.col("transaction_nsid").isNotNull()).select("transaction_nsid").distinct()
    return current.join(line_keys, "transaction_nsid", "left_anti").select(
        "transaction_nsid", "transaction_type", "transaction_date"
    )


def customer_order_span(active_headers: DataFrame) -> DataFrame:
    return (
        active_headers.where(F.col("customer_nsid").isNotNull())
        .groupBy("customer_nsid")
        .agg(
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
            F.count(F.lit(1)).cast("bigint").alias("transactions"),
            F.count_distinct(month_start("transaction_date")).cast("bigint").alias("active_months"),
        )
    )


def runs_after_load(history: DataFrame, rows: DataFrame, keys, load: int) -> DataFrame:
    """``history`` after the ``load``-th load of a table without modification times held ``rows``.

    The history has a row for each key and unbroken run of loads that hold it
    with the same values: first_load, and last_load once the run has ended.
    Only runs still open are compared.  The same load again changes nothing.
    """
    values = [c for c in history.columns if c not in (*keys, "first_load", "last_load")]
    is_open = F.col("last_load").isNull()
    held = history.where(is_open).select(*keys, F.struct(*values).alias("old"), "first_load")
    found = rows.select(*keys, F.struct(*values).alias("new"))
    both = held.join(found, list(keys), "full")
    old, new = F.col("old"), F.col("new")
    same = old.isNotNull() & new.isNotNull() & old.eqNullSafe(new)
    first, last = F.col("first_load"), F.lit(None).cast("int")

    def run(when, value, begins, ends):
        return F.when(when, F.struct(value.alias("v"), begins.cast("int").alias("first_load"), ends.cast("int").alias("last_load")))

    runs = F.array(
        run(same, old, first, last),
        run(~same & old.isNotNull() & (first < load), old, first, F.lit(load - 1)),
        run(~same & new.isNotNull(), new, F.lit(load), last))
    after = both.select(*keys, F.explode(F.filter(runs, lambda r: r.isNotNull())).alias("r")).select(*keys, "r.v.*", "r.first_load", "r.last_load")
    return history.where(~is_open).unionByName(after)
