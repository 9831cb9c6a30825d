import datetime as dt
from decimal import Decimal

import pytest

from ledgerlake.operators.conform import SchemaMismatch, conform
from ledgerlake.operators.identity import with_identity
from ledgerlake.operators.reshape import NoMonthColumns, date_columns, unpivot_rates
from ledgerlake.plans.frames import typed
from ledgerlake.specs import FX_AVG_RATE, ITEM, SALES_BUDGET, SUBSIDIARY


def test_binds_by_name_not_position(spark):
    df = spark.createDataFrame(
        [(1, "BU1", "FR", "eur", "Name, SA", "EMEA")],
        "bu_nsid bigint, bu_code string, bu_country_code string, bu_currency string, "
        "bu_legal_name string, bu_commercial_group string",
    )
    row = conform(df, SUBSIDIARY).first()
    assert row.bu_currency == "eur" and row.bu_country_code == "FR" and row.bu_legal_name == "Name, SA"


def test_omitted_column_is_null_and_unknown_fails(spark):
    df = spark.createDataFrame([(1, "x")], "item_nsid bigint, item_name string")
    row = conform(df, ITEM).first()
    assert row.item_code is None and row.item_name == "x"
    with pytest.raises(SchemaMismatch):
        conform(spark.createDataFrame([(1, "x")], "item_nsid bigint, note string"), ITEM)


def test_overlong_text_and_bad_number_fail(spark):
    df = spark.createDataFrame([(1, "BU", " usd")], "bu_nsid bigint, bu_code string, bu_currency string")
    with pytest.raises(Exception, match="longer than 3"):
        conform(df, SUBSIDIARY).collect()
    bad = spark.createDataFrame([("1.5",)], "item_nsid string")
    with pytest.raises(Exception, match="bad bigint"):
        conform(bad, ITEM).collect()


def test_fx_month_columns_and_unpivot(spark):
    # Made-up FX sheet with dirty cells and an extra column.
    df = spark.createDataFrame(
        [("EUR", "USD", "1.1", "", "x"), ("sek", "EUR", "n/a", "1,5", None)],
        "original_currency string, target_currency string, rate_31_01_2024 string, "
        "` rate_29_02_2024 ` string, note string",
    )
    assert [d for _, d in date_columns(df)] == [dt.date(2024, 1, 31), dt.date(2024, 2, 29)]
    long = unpivot_rates(df)
    rows = sorted(long.collect(), key=lambda r: (r.original_currency, r.rate_date))
    assert len(rows) == 4 and "note" not in long.columns
    assert rows[0].avg_rate == Decimal("1.10000000")
    assert all(r.avg_rate is None for r in rows[1:])
    typed_rows = typed(df, FX_AVG_RATE).collect()
    assert len(typed_rows) == 4


def test_fx_header_errors(spark):
    none = spark.createDataFrame([("EUR", "USD")], "original_currency string, target_currency string")
    with pytest.raises(NoMonthColumns):
        date_columns(none)
    bad = spark.createDataFrame([("EUR", "USD", "1")], "original_currency string, target_currency string, rate_31_02_2024 string")
    with pytest.raises(ValueError):
        date_columns(bad)


def test_dense_ids_follow_file_order(spark, tmp_dir):
    rows = [(f"c{i}", "bu1", "EUR", 2024, "Original", "01/01/2024", Decimal("1.00")) for i in range(7)]
    df = spark.createDataFrame(
        rows, "customer_name string, bu_code string, bu_currency string, budget_year int, "
        "budget_version string, budget_date string, sales_amount_bu_currency decimal(18,2)"
    )
    df.coalesce(1).write.parquet(f"{tmp_dir}/a")
    scanned = spark.read.parquet(f"{tmp_dir}/a")
    out = typed(scanned, SALES_BUDGET, id_start=4).orderBy("sales_budget_id").collect()
    assert [r.sales_budget_id for r in out] == list(range(4, 11))
    assert [r.customer_name for r in out] == [f"c{i}" for i in range(7)]


def test_identity_without_file_positions(spark):
    df = spark.range(10).repartition(3)
    ids = sorted(r.sid for r in with_identity(df, "sid").collect())
    assert ids == list(range(1, 11))


def test_default_fills_only_an_omitted_ingestion_time(spark):
    from ledgerlake.operators.lineage import apply_defaults

    now = dt.datetime(2025, 6, 30, 12, 0, 0)
    omitted = spark.createDataFrame([(1,)], "customer_nsid bigint")
    assert apply_defaults(omitted, now).first().ingestion_timestamp == now
    explicit = spark.createDataFrame([(1, None)], "customer_nsid bigint, ingestion_timestamp timestamp_ntz")
    assert apply_defaults(explicit, now).first().ingestion_timestamp is None
