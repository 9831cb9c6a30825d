"""Statistical models fitted with distributed aggregates.

Both models are fitted with plain aggregates (sums, approximate medians),
so fitting is one shuffle of per-group partial results and scoring is a
join with the small per-group model table.  Only the latest history month
reaches the driver, as one scalar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ------------------------------------------------------------- forecasting


def _month_index(col: str, origin: Column) -> Column:
    return F.months_between(F.col(col), origin).cast("int")


def fit_trend(monthly: DataFrame, key: str, value: str) -> tuple[DataFrame, DataFrame]:
    """Least-squares line y = a + b*t per key, t in months since the first month.

    Fitted from five sums per key; a key with one month or no spread gets a
    flat line at its mean.  Returns the model per key and the mean residual
    per key and calendar month (a seasonal index).
    """
    origin = F.lit("2000-01-01").cast("date")
    pts = monthly.where(F.col(key).isNotNull() & F.col(value).isNotNull()).select(
        key, "month", _month_index("month", origin).cast("double").alias("t"),
        F.col(value).cast("double").alias("y"),
    )
    sums = pts.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.sum("t").alias("st"), F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("t")).alias("stt"), F.sum(F.col("t") * F.col("y")).alias("sty"),
        F.max("month").alias("last_month"),
    )
    den = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(den > 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / den).otherwise(F.lit(0.0))
    model = sums.withColumn("slope", slope).withColumn(
        "intercept", (F.col("sy") - F.col("slope") * F.col("st")) / F.col("n")
    )
    seasonal = (
        pts.join(model.select(key, "slope", "intercept"), key)
        .groupBy(key, F.month("month").alias("moy"))
        # One year says little about a season, so the mean is drawn to 0 as if one more year had shown none.
        .agg((F.sum(F.col("y") - (F.col("intercept") + F.col("slope") * F.col("t"))) / (F.count(F.lit(1)) + 1)).alias("season"))
    )
    return model.select(key, "n", "slope", "intercept", "last_month"), seasonal


def forecast(monthly: DataFrame, key: str, value: str, horizon: int = 6) -> DataFrame:
    """The next ``horizon`` months after the latest month of the history, per key: trend plus season."""
    model, seasonal = fit_trend(monthly, key, value)
    last = monthly.agg(F.max("month")).first()[0]  # one scalar: the latest month of history
    origin = F.lit("2000-01-01").cast("date")
    m = F.lit(last).cast("date")
    future = model.select(
        key, "n", "slope", "intercept",
        F.explode(F.sequence(F.add_months(m, 1), F.add_months(m, horizon), F.expr("interval 1 month")))
        .alias("month"),
    )
    t = _month_index("month", origin).cast("double")
    out = future.join(seasonal, (future[key] == seasonal[key]) & (F.month(future.month) == seasonal.moy), "left")
    season = F.coalesce(F.col("season"), F.lit(0.0))
    return out.select(
        future[key].alias(key), future.month.alias("month"),
        F.round(F.col("intercept") + F.col("slope") * t + season, 2).alias("forecast_usd"),
        F.col("n").cast("bigint").alias("history_months"),
        F.col("slope").alias("trend_per_month"),
    )


# ---------------------------------------------------------- anomaly scores

FEATURE_FLOORS = {"amount": 0.1, "lines": 0.1, "mix": 0.05, "delay": 1.0}


def transaction_features(headers: DataFrame, lines: DataFrame, items: DataFrame) -> DataFrame:
    """Per transaction: log amount, log line count, service share and modification delay."""
    services = items.where(F.col("item_nsid").isNotNull()).groupBy("item_nsid").agg(
        F.max(F.lower(F.col("item_type")) == "service").alias("is_service")
    )
    per = (
        lines.join(services, "item_nsid", "left")
        .groupBy("transaction_nsid")
        .agg(
            F.sum("foreign_amount").alias("total"),
            F.count(F.lit(1)).alias("n_lines"),
            F.avg(F.coalesce(F.col("is_service").cast("double"), F.lit(0.0))).alias("mix"),
            F.min("foreign_currency").alias("currency"),
        )
    )
    return headers.join(per, "transaction_nsid").select(
        "transaction_nsid",
        F.lower(F.coalesce(F.col("transaction_type"), F.lit(""))).alias("ttype"),
        F.coalesce(F.col("currency"), F.lit("")).alias("currency"),
        "transaction_date",
        F.log1p(F.abs(F.col("total").cast("double"))).alias("amount"),
        F.log1p(F.col("n_lines").cast("double")).alias("lines"),
        F.col("mix"),
        F.datediff(F.to_date("transaction_last_modified_date"), F.col("transaction_date"))
        .cast("double").alias("delay"),
    )


def anomaly_scores(features: DataFrame, train_before, prior: int = 20) -> DataFrame:
    """Robust z-scores against history, per (type, currency).

    A group's figures are averaged with those of its type, which weigh as much
    as ``prior`` transactions of the group.

    Medians and median absolute deviations come from transactions dated
    before ``train_before``; every transaction is scored.  The score is the
    root of the summed squared z-scores; ``top_reason`` names the feature
    with the largest |z|.
    """
    train = features.where(F.col("transaction_date") < F.lit(train_before))

    def fit(keys: list[str], sfx: str) -> DataFrame:
        meds = train.groupBy(*keys).agg(
            F.count(F.lit(1)).alias(f"n{sfx}"),
            *[F.percentile_approx(f, 0.5, 1000).alias(f"{f}_med{sfx}") for f in FEATURE_FLOORS],
        )
        dev = train.join(meds, keys).groupBy(*keys).agg(
            *[F.percentile_approx(F.abs(F.col(f) - F.col(f"{f}_med{sfx}")), 0.5, 1000).alias(f"{f}_mad{sfx}")
              for f in FEATURE_FLOORS]
        )
        return meds.join(dev, keys)

    fine = fit(["ttype", "currency"], "_g")
    coarse = fit(["ttype"], "_t")
    x = features.join(fine, ["ttype", "currency"], "left").join(coarse, ["ttype"], "left")
    own = F.coalesce(F.col("n_g"), F.lit(0))
    zs = {}

    def blended(name: str):
        mine = F.coalesce(F.col(f"{name}_g"), F.lit(0.0))
        return (own * mine + prior * F.col(f"{name}_t")) / (own + prior)

    for f, floor in FEATURE_FLOORS.items():
        med, mad = blended(f"{f}_med"), blended(f"{f}_mad")
        zs[f] = (F.col(f) - med) / F.greatest(F.lit(1.4826) * mad, F.lit(floor))
    scored = x.select(
        "transaction_nsid", "ttype", "currency",
        *[F.coalesce(z, F.lit(0.0)).alias(f"{f}_z") for f, z in zs.items()],
    )
    score = F.sqrt(sum(F.col(f"{f}_z") * F.col(f"{f}_z") for f in FEATURE_FLOORS))
    top = F.greatest(*[F.struct(F.abs(F.col(f"{f}_z")).alias("a"), F.lit(f).alias("f")) for f in FEATURE_FLOORS])
    return scored.select(
        "transaction_nsid",
        F.col("ttype").alias("transaction_type"),
        "currency",
        score.alias("score"),
        F.col("amount_z"), F.col("lines_z"), F.col("mix_z"), F.col("delay_z"),
        top["f"].alias("top_reason"),
    )
