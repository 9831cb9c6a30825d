import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import models


def _months(n, start=dt.date(2023, 1, 1)):
    out, y, m = [], start.year, start.month
    for _ in range(n):
        out.append(dt.date(y, m, 1))
        m += 1
        if m > 12:
            y, m = y + 1, 1
    return out


def test_trend_matches_least_squares(spark):
    rng = np.random.default_rng(5)
    rows = []
    series = {}
    for key in (1, 2):
        ms = _months(30)
        ys = 1000 + 25 * key * np.arange(30) + rng.normal(0, 50, 30)
        series[key] = ys
        rows += [(key, m, float(y)) for m, y in zip(ms, ys)]
    df = spark.createDataFrame(rows, "k bigint, month date, v double")
    model, _ = models.fit_trend(df, "k", "v")
    got = {r.k: r.slope for r in model.collect()}
    for key, ys in series.items():
        slope, _ = np.polyfit(np.arange(30), ys, 1)
        assert got[key] == pytest.approx(slope, rel=1e-9)


def test_forecast_extends_a_clean_line(spark):
    ms = _months(12)
    df = spark.createDataFrame([(7, m, 100.0 + 10 * i) for i, m in enumerate(ms)], "k bigint, month date, v double")
    fc = models.forecast(df, "k", "v", horizon=3).orderBy("month").collect()
    assert [r.month for r in fc] == _months(3, dt.date(2024, 1, 1))
    assert [r.forecast_usd for r in fc] == pytest.approx([220.0, 230.0, 240.0])


def test_planted_anomalies_rank_first(spark):
    # Made-up transactions: regular ones plus three planted outliers.
    rng = np.random.default_rng(11)
    rows = []
    for i in range(400):
        d = dt.date(2024, 1, 1) + dt.timedelta(days=int(i % 300))
        rows.append((i, "invoice", "EUR", d, float(np.log1p(1000 + rng.normal(0, 50))),
                     float(np.log1p(3)), 0.0, float(rng.integers(0, 3))))
    late = dt.date(2024, 12, 1)
    rows += [
        (900, "invoice", "EUR", late, float(np.log1p(1000 * 10000)), float(np.log1p(3)), 0.0, 1.0),
        (901, "invoice", "EUR", late, float(np.log1p(1000)), float(np.log1p(1500)), 0.0, 1.0),
        (902, "invoice", "EUR", late, float(np.log1p(1000)), float(np.log1p(3)), 0.0, 200.0),
    ]
    feats = spark.createDataFrame(
        rows, "transaction_nsid bigint, ttype string, currency string, transaction_date date, "
        "amount double, lines double, mix double, delay double",
    )
    scores = models.anomaly_scores(feats, dt.date(2024, 11, 1)).orderBy(F.col("score").desc()).collect()
    assert {r.transaction_nsid for r in scores[:3]} == {900, 901, 902}
    reasons = {r.transaction_nsid: r.top_reason for r in scores[:3]}
    assert reasons == {900: "amount", 901: "lines", 902: "delay"}
