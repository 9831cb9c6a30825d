"""FX-rate lookups and FX-sheet analyses.

The FX sheet is a fixed-size dimension (currency pairs x months), so the
rate tables derived here are bounded whatever the fact volume, and joins of
fact rows against them broadcast the rate side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.parse import is_rate_text
from ledgerlake.functions.text import clean_code
from ledgerlake.operators.reshape import date_columns, unpivot_months

USD = "USD"


def pair_rates(stg_fx: DataFrame) -> DataFrame:
    """One non-NULL rate per cleaned pair and month: the smallest if repeated."""
    return (
        stg_fx.where(F.col("avg_rate").isNotNull()
                     & F.col("original_currency").isNotNull()
                     & F.col("target_currency").isNotNull())
        .groupBy("original_currency", "target_currency", "rate_date")
        .agg(F.min("avg_rate").alias("avg_rate"))
    )


def direct_usd_rates(stg_fx: DataFrame) -> DataFrame:
    """(currency, rate_date, usd_rate) of direct non-NULL rates to USD."""
    return (
        pair_rates(stg_fx)
        .where(F.col("target_currency") == F.lit(USD))
        .select(F.col("original_currency").alias("currency"), "rate_date",
                F.col("avg_rate").alias("usd_rate"))
    )


def rate_gaps(fx_wide: DataFrame) -> DataFrame:
    """Cells of the wide sheet that give no rate, with their raw text."""
    long = unpivot_months(fx_wide, value_col="raw_value")
    return long.where(F.col("raw_value").isNull() | ~is_rate_text("raw_value")).select(
        clean_code("original_currency").alias("original_currency"),
        clean_code("target_currency").alias("target_currency"),
        "rate_date",
        "raw_value",
    )


def repaired_sheet(fx_wide: DataFrame) -> DataFrame:
    """The wide sheet with its gaps mended, usable rates unchanged.

    A decimal comma is read as a point; a cell that still holds no rate takes
    the row's nearest earlier one, if there is any.
    """
    months = [c for c, _ in sorted(date_columns(fx_wide), key=lambda m: m[1])]

    def usable(cell: Column) -> Column:
        pointed = F.replace(cell, F.lit(","), F.lit("."))
        return F.when(is_rate_text(cell), cell).when(is_rate_text(pointed), pointed)

    rates = F.transform(F.array(*[F.col(f"`{c}`") for c in months]), usable)
    sheet = fx_wide.withColumn("_rates", rates)

    def mended(c: str) -> Column:
        # The last rate up to this month.
        known = F.filter(F.slice("_rates", 1, months.index(c) + 1), lambda r: r.isNotNull())
        return F.coalesce(F.try_element_at(known, F.lit(-1)), F.col(f"`{c}`")).alias(c)

    return sheet.select(*[mended(c) if c in months else F.col(f"`{c}`") for c in fx_wide.columns])


def sheet_months(fx_wide: DataFrame) -> list:
    """Month-end dates of the sheet's month columns, ascending."""
    return sorted({d for _, d in date_columns(fx_wide)})


def carry_forward(stg_fx: DataFrame, months: list) -> DataFrame:
    """Complete monthly USD series per currency, filling gaps from earlier months.

    Each currency row is expanded to the sheet's months by a generator (the
    month list comes from the sheet header), then a running last-non-NULL
    window fills the gaps.
    """
    rates = direct_usd_rates(stg_fx)
    currencies = (
        stg_fx.where((F.col("target_currency") == F.lit(USD)) & F.col("original_currency").isNotNull())
        .select(F.col("original_currency").alias("currency")).distinct()
    )
    grid = currencies.select("currency", F.explode(F.array(*[F.lit(d) for d in months])).alias("rate_date"))
    series = grid.join(rates, ["currency", "rate_date"], "left")
    w = Window.partitionBy("currency").orderBy("rate_date").rowsBetween(Window.unboundedPreceding, 0)
    filled = F.last("usd_rate", ignorenulls=True).over(w)
    return series.select(
        "currency",
        "rate_date",
        filled.cast("decimal(18,8)").alias("avg_rate"),
        F.when(filled.isNull(), F.lit(None).cast("boolean"))
        .otherwise(F.col("usd_rate").isNull())
        .alias("carried"),
    )


def rate_jumps(stg_fx: DataFrame, threshold: float = 0.25) -> DataFrame:
    """Months whose rate moves more than ``threshold`` from the pair's previous rated month; rates of 0 have no change."""
    rates = pair_rates(stg_fx)
    w = Window.partitionBy("original_currency", "target_currency").orderBy("rate_date")
    nonzero = F.when(F.col("avg_rate") != 0, F.struct("rate_date", "avg_rate"))
    prev = F.last(nonzero, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    with_prev = rates.withColumn("_prev", prev)
    change = F.col("avg_rate").cast("double") / F.col("_prev.avg_rate").cast("double") - F.lit(1.0)
    return with_prev.where(F.col("_prev").isNotNull() & (F.col("avg_rate") != 0)).select(
        "original_currency",
        "target_currency",
        "rate_date",
        F.col("_prev.rate_date").alias("prev_rate_date"),
        "avg_rate",
        F.col("_prev.avg_rate").alias("prev_rate"),
        change.alias("change"),
    ).where(F.abs(F.col("change")) > F.lit(threshold))


def triangulate(stg_fx: DataFrame, target: str = USD, max_hops: int | None = None) -> DataFrame:
    """Shortest rate chains to ``target`` per month, by level-synchronous reverse BFS.

    Level k holds currencies whose shortest chain has k edges.  A currency's
    chain is its first hop X followed by X's own chain, and among equal-length
    chains the smallest sequence of intermediate codes wins, which picking the
    minimum (first hop, continuation) per level yields.  The edge set is the
    bounded FX sheet; the loop runs once per chain length.
    """
    edges = pair_rates(stg_fx).select(
        F.col("original_currency").alias("src"),
        F.col("target_currency").alias("dst"),
        "rate_date",
        F.col("avg_rate").cast("double").alias("rate"),
    ).where(F.col("src") != F.col("dst")).checkpoint()
    level = edges.where(F.col("dst") == F.lit(target)).select(
        F.col("src").alias("currency"),
        "rate_date",
        F.col("rate").alias("usd_rate"),
        F.lit(1).alias("hops"),
        F.array().cast("array<string>").alias("path"),
    )
    found = level
    hops = 1
    while True:
        if max_hops is not None and hops >= max_hops:
            break
        step = edges.join(
            level.select(F.col("currency").alias("dst"), "rate_date",
                         F.col("usd_rate").alias("tail_rate"), F.col("path").alias("tail_path")),
            ["dst", "rate_date"],
        ).where(F.col("src") != F.lit(target))
        cand = step.select(
            F.col("src").alias("currency"),
            "rate_date",
            F.struct(
                F.concat(F.array(F.col("dst")), F.col("tail_path")).alias("path"),
                (F.col("rate") * F.col("tail_rate")).alias("usd_rate"),
            ).alias("c"),
        )
        cand = cand.join(found.select("currency", "rate_date"), ["currency", "rate_date"], "left_anti")
        nxt = cand.groupBy("currency", "rate_date").agg(F.min("c").alias("c")).select(
            "currency", "rate_date", F.col("c.usd_rate").alias("usd_rate"),
            F.lit(hops + 1).alias("hops"), F.col("c.path").alias("path"),
        ).checkpoint()
        if nxt.isEmpty():
            break
        found = found.unionByName(nxt)
        level = nxt
        hops += 1
    return found.where(F.col("currency") != F.lit(target)).select(
        "currency",
        "rate_date",
        "usd_rate",
        F.col("hops").cast("int").alias("hops"),
        F.array_join("path", ">").alias("via"),
    )
