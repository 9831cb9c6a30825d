"""Tables kept from night to night, and FX corrections, on hand-written rows."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlake.operators.fx import repaired_sheet
from ledgerlake.operators.history import runs_after_load
from ledgerlake.plans import kept
from ledgerlake.plans.finance import sheet_correction_impact
from ledgerlake.specs import CURRENT_TRANSACTION, CURRENT_TRANSACTIONLINE, ITEM_HISTORY, TRANSACTION, TRANSACTIONLINE


def at(day):
    return dt.datetime(2025, 1, day)


def headers(spark, rows):
    return spark.createDataFrame([(i, None, None, None, s, None, None, at(d), None) for i, s, d in rows], TRANSACTION.ddl(with_lineage=False))


def lines(spark, rows):
    return spark.createDataFrame([(t, None, i, Decimal(q), None, None, None, at(d)) for t, i, q, d in rows], TRANSACTIONLINE.ddl(with_lineage=False))


def deletions(spark, ids):
    return spark.createDataFrame([(i, None) for i in ids], "transaction_nsid long, deleted_date date")


def changed(df):
    return {r.table_name: (r.inserted, r.updated, r.removed, r.row_count) for r in df.collect()}


def nights(spark):
    return [
        (headers(spark, [(1, "a", 1), (2, "a", 1), (None, "x", 1)]), lines(spark, [(1, 1, 5, 1), (1, 2, 5, 1), (2, 1, 5, 1), (9, 1, 1, 1)]), deletions(spark, [])),
        (headers(spark, [(1, "a", 1), (1, "b", 2), (2, "a", 1), (3, "a", 2)]), lines(spark, [(1, 1, 5, 1), (1, 1, 6, 3), (1, 2, 5, 1), (2, 1, 5, 1), (9, 1, 1, 1)]),
         deletions(spark, [2, 2, 77])),
    ]


def test_nights_update_the_same_tables(spark):
    wh = kept.open_kept(spark)
    first, second = nights(spark)
    assert changed(kept.refresh_current(wh, *first)) == {"transaction": (2, 0, 0, 2), "transactionline": (4, 0, 0, 4)}
    assert changed(kept.refresh_current(wh, *second)) == {"transaction": (1, 1, 1, 2), "transactionline": (0, 1, 1, 3)}
    assert changed(kept.refresh_current(wh, *second)) == {"transaction": (0, 0, 0, 2), "transactionline": (0, 0, 0, 3)}
    assert sorted((r.transaction_nsid, r.transaction_status) for r in kept.snapshot(wh, CURRENT_TRANSACTION).collect()) == [(1, "b"), (3, "a")]
    assert [r.status for r in wh.pipeline_runs().collect()] == ["SUCCESS"] * 3


def test_a_stop_leaves_both_tables_as_they_were(spark, tmp_dir):
    wh = kept.open_kept(spark, tmp_dir)
    first, second = nights(spark)
    kept.refresh_current(wh, *first).collect()
    kept.stage_tables(wh, kept.current_after(*second), wh.begin_run("refresh_current_tables"))  # written, not committed: the job is killed here
    again = kept.open_kept(spark, tmp_dir)
    assert (kept.snapshot(again, CURRENT_TRANSACTION).count(), kept.snapshot(again, CURRENT_TRANSACTIONLINE).count()) == (2, 4)
    assert changed(kept.refresh_current(again, *second)) == {"transaction": (1, 1, 1, 2), "transactionline": (0, 1, 1, 3)}


def test_history_of_a_master_without_times(spark):
    ddl = ", ".join(f"{c.name} {c.dtype}" for c in ITEM_HISTORY.columns[:-2])
    items = [
        {1: "a", 2: "a", 3: None},
        {1: "a", 2: "b", 4: "a"},
        {1: "a", 2: "a", 3: None},
    ]
    wh = kept.open_kept(spark)
    for n, load in enumerate(items, 1):
        rows = spark.createDataFrame([(i, "name", code, None, None, None, None) for i, code in load.items()], ddl)
        for _ in range(2):  # the same load again changes nothing
            got = kept.refresh_item_history(wh, rows, n).collect()
    assert sorted((r.item_nsid, r.first_load, r.last_load or 0, r.item_code or "") for r in got) == [
        (1, 1, 0, "a"), (2, 1, 1, "a"), (2, 2, 2, "b"), (2, 3, 0, "a"), (3, 1, 1, ""), (3, 3, 0, ""), (4, 2, 2, "a")]


def test_a_repeated_load_with_other_values_replaces_its_own_run(spark):
    history = spark.createDataFrame([(1, "a", 2, None)], "id long, v string, first_load int, last_load int")
    rows = spark.createDataFrame([(1, "b")], "id long, v string")
    assert [tuple(r) for r in runs_after_load(history, rows, ("id",), 2).collect()] == [(1, "b", 2, None)]


@pytest.mark.parametrize("cells, mended", [
    (("1.1", "n/a", "1,3"), ("1.1", "1.1", "1.3")),
    ((None, "", "2"), (None, "", "2")),
    (("1,2,3", "5", None), ("1,2,3", "5", "5")),
])
def test_sheet_repair(spark, cells, mended):
    # The months stand out of order in the sheet.
    sheet = spark.createDataFrame([("EUR", cells[1], cells[0], cells[2])], "original_currency string, rate_29_02_2024 string, rate_31_01_2024 string, rate_31_03_2024 string")
    row = repaired_sheet(sheet).first()
    assert (row.rate_31_01_2024, row.rate_29_02_2024, row.rate_31_03_2024) == mended and row.original_currency == "EUR"


def test_correction_impact(spark):
    ddl = "month date, sales_usd decimal(18,2), converted long"
    before = spark.createDataFrame([(dt.date(2024, 1, 1), None, 0), (dt.date(2024, 2, 1), Decimal(5), 1)], ddl)
    after = spark.createDataFrame([(dt.date(2024, 1, 1), Decimal(7), 2), (dt.date(2024, 2, 1), Decimal(5), 1)], ddl)
    got = sorted(tuple(r) for r in sheet_correction_impact(before, after).collect())
    assert got == [(dt.date(2024, 1, 1), Decimal(0), Decimal(7), 2), (dt.date(2024, 2, 1), Decimal(5), Decimal(5), 0)]
