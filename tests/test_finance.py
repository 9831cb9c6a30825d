"""Finance operators on small hand-written rows."""

import datetime as dt
from decimal import Decimal

from ledgerlake.operators import entries, masterdata, restatement
from ledgerlake.operators.entries import double_postings
from ledgerlake.operators.sales import growth_at_constant_rates
from ledgerlake.plans import finance


def test_most_frequent_values_break_ties_by_code_point(spark):
    rows = [(1, "b", None), (1, "a", "T1"), (1, None, "T2"), (1, None, "T2"), (2, None, None), (None, "x", "y")]
    df = spark.createDataFrame(rows, "id long, name string, tier string")
    got = {tuple(r) for r in masterdata.most_frequent_values(df, "id", ["name", "tier"]).collect()}
    assert got == {(1, "a", "T2"), (2, None, None)}


def test_currency_outliers(spark):
    lines = spark.createDataFrame(
        [(1, 1, "EUR"), (1, 2, "EUR"), (1, 3, "EUR"), (2, 1, "USD"), (2, 2, "EUR"), (3, 1, "USD"), (3, 2, None)],
        "transaction_nsid long, transaction_line_nsid long, foreign_currency string")
    keyed = spark.createDataFrame(
        [(1, 3, "GBP"), (1, 3, "GBP"), (9, 9, "GBP")],
        "transaction_nsid long, transaction_line_nsid long, entry_currency string")
    got = {tuple(r) for r in entries.currency_outliers(lines, keyed).collect()}
    assert got == {(1, 3, "GBP", "EUR", 1), (2, 1, "USD", None, 1), (2, 2, "EUR", None, 1)}


def test_versions_know_their_successor(spark):
    day = dt.datetime(2025, 1, 1)
    later = day + dt.timedelta(days=40)
    df = spark.createDataFrame([(1, day, "a"), (1, day, "a"), (1, later, "b"), (2, None, "c")], "id long, at timestamp_ntz, v string")
    got = {(r.id, r.v, r._from, r._until) for r in restatement.versions(df, ["id"], "at").collect()}
    assert got == {(1, "a", day, later), (1, "b", later, None)}


def test_reforecast_expects_the_median_month(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = finance.budget_reforecast_vs_forecast(spark, folder).toPandas()
    assert len(got) and not got.duplicated(["bu_code", "month"]).any()
    assert got.budget_version.str.fullmatch(r"Reforecast Q\d").all()
    assert got.month.min() >= dt.date(2025, 1, 1)

    actual = finance.actual_by_code(spark, folder).toPandas()
    past = actual[actual.month < dt.date(2025, 1, 1)].astype({"actual_usd": float})
    median = past.pivot(index="bu_code", columns="month", values="actual_usd").fillna(0.0).median(axis=1)
    expected = got.bu_code.map(median)
    assert (expected.isna() == got.forecast_usd.isna()).all()
    known = got[expected.notna()]
    assert ((known.forecast_usd.astype(float) - expected[expected.notna()]).abs() < 0.02).all()
    apart = (known.budget_usd.astype(float) - known.forecast_usd.astype(float)).abs() > known.forecast_usd.astype(float).abs() / 2
    assert (apart == known.far_from_trend.astype(bool)).all()


def test_double_postings_ignore_line_order_and_ids(spark):
    day = dt.date
    invoices = spark.createDataFrame(
        [(1, 7, day(2025, 1, 1)), (2, 7, day(2025, 1, 5)), (3, 7, day(2025, 1, 20)), (4, 8, day(2025, 1, 2)), (5, 7, day(2025, 1, 2)), (6, None, day(2025, 1, 1)), (7, 7, day(2025, 1, 5))],
        "transaction_nsid long, customer_nsid long, transaction_date date")
    two = [(10, 1, 5, "EUR"), (11, 2, None, "EUR")]
    lines = {1: two, 2: two[::-1], 3: two, 4: two, 5: two + two[:1], 6: two, 7: two}
    rows = spark.createDataFrame([(t, *x) for t, xs in lines.items() for x in xs], "transaction_nsid long, item_nsid long, quantity int, foreign_amount int, foreign_currency string")
    assert sorted(tuple(r) for r in double_postings(invoices, rows).collect()) == [(2, 1, 4, 2), (7, 2, 0, 2)]


def test_growth_at_constant_rates(spark):
    day, D = dt.date, Decimal
    sales = spark.createDataFrame([
        (1, day(2024, 1, 1), day(2024, 1, 31), "EUR", D(100), D(110)), (1, day(2025, 1, 1), day(2025, 1, 31), "EUR", D(200), D(240)),
        (1, day(2025, 1, 1), day(2025, 1, 31), "USD", D(10), D(10)), (None, day(2025, 1, 1), day(2025, 1, 31), "SEK", D(100), D(9)), (1, day(2025, 1, 1), day(2025, 1, 31), "XXX", D(1), None),
        (2, day(2024, 2, 1), day(2024, 2, 29), "USD", D(5), D(5)),
    ], "bu_nsid long, month date, rate_date date, foreign_currency string, foreign_amount decimal(18,2), amount_usd decimal(18,2)")
    fx = spark.createDataFrame([("EUR", "USD", day(2024, 1, 31), D("1.1")), ("EUR", "USD", day(2025, 1, 31), D("1.2"))],
                               "original_currency string, target_currency string, rate_date date, avg_rate decimal(18,8)")
    found = growth_at_constant_rates(sales, fx, [day(2024, 1, 31), day(2025, 2, 28)])
    assert {(r.bu_nsid, r.month.month): tuple(map(int, r[2:])) for r in found.collect()} == {
        (1, 1): (110, 250, 230, 120, 20), (None, 1): (0, 9, 9, 9, 0), (2, 2): (5, 0, 0, -5, 0)}
