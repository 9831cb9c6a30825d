"""Extracts delivered as folders of part files, read as streams."""

import datetime as dt
from decimal import Decimal

from ledgerlake.plans.jobs import new_warehouse
from ledgerlake.specs import CUSTOMER, DELETED_RECORDS, TRANSACTION, TRANSACTIONLINE
from ledgerlake.streaming.jobs import active_transactions_stream, line_changes_by_day, upsert_lines
from ledgerlake.streaming.landing import ingest_landing, landing_summary


def _land(spark, feed, spec, rows, parts=3):
    """``rows`` as a folder of part files under the extract's name; columns not given are null."""
    ddl = spec.ddl(with_lineage=False)
    names = [c.name for c in spec.columns]
    frame = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], ddl)
    frame.repartition(parts).write.parquet(f"{feed}/{spec.extract}.parquet")


def _day(n):
    return dt.datetime(2024, 5, 1) + dt.timedelta(days=n)


def test_deletions_and_headers_in_folders(spark, tmp_dir):
    headers = [{"transaction_nsid": i, "transaction_status": s, "transaction_last_modified_date": _day(d)}
               for i in range(12) for d, s in enumerate(("open", "closed"))]
    _land(spark, f"{tmp_dir}/feed", TRANSACTION, headers)
    _land(spark, f"{tmp_dir}/feed", DELETED_RECORDS, [{"transaction_nsid": i} for i in (0, 5, 99)])
    active = active_transactions_stream(spark, f"{tmp_dir}/feed", f"{tmp_dir}/state")
    assert {(r.transaction_nsid, r.transaction_status) for r in active.collect()} == {
        (i, "closed") for i in range(12) if i not in (0, 5)}


def _lines():
    """Two versions of each of ten lines, on two days."""
    return [{"transaction_nsid": i, "transaction_line_nsid": 1, "foreign_currency": "EUR", "foreign_amount": Decimal(i + d),
             "transaction_line_last_modified_date": _day(d)} for i in range(10) for d in (0, 1)]


def test_line_changes_in_a_folder(spark, tmp_dir):
    _land(spark, f"{tmp_dir}/feed", TRANSACTIONLINE, _lines())
    days = line_changes_by_day(spark, f"{tmp_dir}/feed", f"{tmp_dir}/days")
    assert {tuple(r) for r in days.collect()} == {
        (_day(0).date(), "EUR", 10, Decimal(45)), (_day(1).date(), "EUR", 10, Decimal(55))}


def test_line_upsert_from_a_folder(spark, tmp_dir):
    _land(spark, f"{tmp_dir}/feed", TRANSACTIONLINE, _lines())
    store = upsert_lines(spark, f"{tmp_dir}/feed", f"{tmp_dir}/table", f"{tmp_dir}/ckpt")
    assert {(r.transaction_nsid, r.foreign_amount) for r in store.read().collect()} == {(i, Decimal(i + 1)) for i in range(10)}
    assert store.read().count() == 10


def test_landed_folder_is_loaded_once(spark, tmp_dir):
    wh = new_warehouse(spark, "folders")
    landing = f"{tmp_dir}/landing"
    for loads, n in ((1, 9), (2, 6)):
        _land(spark, f"{tmp_dir}/{n}", CUSTOMER, [{"customer_nsid": i} for i in range(n)])
        name = CUSTOMER.extract if loads == 1 else CUSTOMER.extract.upper()
        spark.read.parquet(f"{tmp_dir}/{n}/{CUSTOMER.extract}.parquet").repartition(3).write.parquet(f"{landing}/{name}.parquet")
        for _ in range(2):  # a restart with nothing new loads nothing
            ingest_landing(wh, landing, f"{tmp_dir}/ckpt")
        found = {r.table_name: (r.loads, r.row_count) for r in landing_summary(wh).collect()}
        assert found == {CUSTOMER.raw: (loads, n)}
