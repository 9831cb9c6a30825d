"""Sketch-based, sampling and outlier operators.

Distinct counts use HyperLogLog++ and quantiles use Spark's mergeable
percentile sketch; both aggregate partially on every partition, so a hot
group never gathers its rows in one task.  Sampling is keyed by a hash of
the line key and a seed, so the draw is reproducible whatever the
partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.parse import month_start

LINE_KEY = ("transaction_nsid", "transaction_line_nsid")


def monthly_active_customers(active_headers: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (
        active_headers.where(F.col("customer_nsid").isNotNull() & F.col("transaction_date").isNotNull())
        .groupBy("bu_nsid", month_start("transaction_date").alias("month"))
        .agg(F.approx_count_distinct("customer_nsid", rsd).cast("bigint").alias("approx_customers"))
    )


def amount_quantiles(current_lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per currency: exact n and approximate p50/p90/p99 (rank error <= n/accuracy)."""
    q = F.percentile_approx(F.col("foreign_amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        current_lines.where(F.col("foreign_amount").isNotNull() & F.col("foreign_currency").isNotNull())
        .groupBy(F.col("foreign_currency").alias("currency"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q"))
        .select("currency", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                F.col("_q")[2].alias("p99"))
    )


def heavy_hitters(current_lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Items on at least ``share`` of lines.

    Per-item counts are a partial aggregate (combined map-side), one row per
    item, written out once; the line total is summed from them and is the one scalar
    brought to the driver, so the current lines are computed once.  The
    counts reported are exact, which is within any error bound.
    """
    lines = current_lines.where(F.col("item_nsid").isNotNull())
    per_item = lines.groupBy("item_nsid").agg(F.count(F.lit(1)).cast("bigint").alias("approx_lines")).checkpoint()
    total = per_item.agg(F.coalesce(F.sum("approx_lines"), F.lit(0))).first()[0]
    return per_item.where(F.col("approx_lines") >= F.lit(share * total))


def _uniform(seed: int, cols) -> Column:
    """A reproducible uniform [0, 1) draw per key."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)


def stratified_sample(
    df: DataFrame, stratum: str, fraction: float = 0.01, seed: int = 17, key=LINE_KEY
) -> DataFrame:
    """Bernoulli(``fraction``) per row within each stratum, at least one row per stratum.

    A stratum that draws nothing gets the row with the smallest second draw,
    which is a uniform pick.  Only one key per such stratum is joined back.
    """
    key = list(key)
    drawn = df.withColumns({"__u": _uniform(seed, key), "__v": _uniform(seed + 1, key)})
    per = drawn.groupBy(stratum).agg(
        F.max(F.col("__u") < fraction).alias("__any"),
        F.min(F.struct("__v", *key)).alias("__pick"),
    )
    fallback = per.where(~F.col("__any")).select(*[F.col(f"__pick.{k}").alias(k) for k in key])
    # One key per empty stratum: AQE broadcasts it at run time from its measured size.
    picked = drawn.join(fallback, key, "left_semi")
    sampled = drawn.where(F.col("__u") < fraction)
    return sampled.unionByName(picked).drop("__u", "__v")


def lower_medians(values: DataFrame, group: list[str], value: str, min_count: int = 1,
                  accuracy: int = 100000) -> DataFrame:
    """Exact lower median (the ceil(n/2)-th smallest value) per group, skew-proof.

    A mergeable quantile sketch (partial aggregation, so a hot group never
    sits in one task) brackets the median between two values whose ranks
    provably straddle ceil(n/2).  Only the rows inside the bracket, about
    12/accuracy of a group, are ranked exactly, after equal values collapse
    to counts.  A group whose bracket check fails falls back to ranking all
    of its distinct values.
    """
    d = 6.0 / accuracy
    stats = values.groupBy(*group).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx(value, [max(0.0, 0.5 - d), min(1.0, 0.5 + d)], accuracy).alias("_b"),
    ).where(F.col("_n") >= min_count).select(
        *group, "_n", F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi"),
        F.ceil(F.col("_n") / 2).alias("_k"),
    )
    tagged = values.join(stats, group)
    counts = tagged.groupBy(*group).agg(
        F.count_if(F.col(value) < F.col("_lo")).alias("_below"),
        F.count_if((F.col(value) >= F.col("_lo")) & (F.col(value) <= F.col("_hi"))).alias("_inside"),
    )
    checked = stats.join(counts, group).withColumn(
        "_ok", (F.col("_below") < F.col("_k")) & (F.col("_below") + F.col("_inside") >= F.col("_k"))
    )
    lo = F.when(F.col("_ok"), F.col("_lo"))
    hi = F.when(F.col("_ok"), F.col("_hi"))
    base = F.when(F.col("_ok"), F.col("_below")).otherwise(F.lit(0))
    window_rows = tagged.drop("_n", "_lo", "_hi", "_k").join(
        checked.select(*group, "_k", lo.alias("_wlo"), hi.alias("_whi"), base.alias("_base")), group
    ).where(F.col("_wlo").isNull() | ((F.col(value) >= F.col("_wlo")) & (F.col(value) <= F.col("_whi"))))
    distinct = window_rows.groupBy(*group, value, "_k", "_base").agg(F.count(F.lit(1)).alias("_c"))
    running = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = distinct.withColumn("_cum", F.col("_base") + F.sum("_c").over(running))
    return ranked.where(F.col("_cum") >= F.col("_k")).groupBy(*group).agg(F.min(value).alias("median"))


def unit_price_outliers(current_lines: DataFrame, min_lines: int = 5, factor: float = 100.0) -> DataFrame:
    """Lines priced over ``factor`` x or under 1/``factor`` of the item's lower median.

    Unit price = amount / quantity per line; the median per (item, currency)
    is exact (see ``lower_medians``) for groups of at least ``min_lines``.
    """
    lines = current_lines.where(
        F.col("item_nsid").isNotNull()
        & F.col("foreign_currency").isNotNull()
        & F.col("quantity").isNotNull()
        & (F.col("quantity") != 0)
        & F.col("foreign_amount").isNotNull()
    ).select(
        *LINE_KEY,
        "item_nsid",
        F.col("foreign_currency").alias("currency"),
        (F.col("foreign_amount").cast("double") / F.col("quantity").cast("double")).alias("unit_price"),
    )
    lines = lines.checkpoint()  # read three times: sketch, bracket counts, candidates
    grp = ["item_nsid", "currency"]
    medians = (
        lower_medians(lines.select(*grp, "unit_price"), grp, "unit_price", min_lines)
        .withColumnRenamed("median", "median_price")
        .where(F.col("median_price") > 0)
    )
    out = lines.join(medians, grp).withColumn("ratio", F.col("unit_price") / F.col("median_price"))
    return out.where((F.col("ratio") > factor) | (F.col("ratio") < 1.0 / factor)).select(
        *LINE_KEY, "item_nsid", "currency", "unit_price", "median_price", "ratio"
    )
