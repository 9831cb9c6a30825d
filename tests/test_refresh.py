"""A session that runs on refreshed extracts sees the new rows."""

import os
import shutil

import pytest

from ledgerlake.operators.conform import conform
from ledgerlake.plans import reports
from ledgerlake.plans.warehouse import Warehouse
from ledgerlake.specs import ITEM


def test_reports_follow_replaced_extracts(spark, data_dir, tmp_dir):
    folder = f"{tmp_dir}/extracts"
    shutil.copytree(f"{data_dir}/sf0.001", folder)
    for name in os.listdir(folder):
        os.chmod(f"{folder}/{name}", 0o644)
    total = lambda: sum(r.sales_usd or 0 for r in reports.sales_by_month_usd(spark, folder).collect())
    hits = lambda: {r.item_nsid: r.approx_lines for r in reports.heavy_hitter_items_approx(spark, folder).collect()}
    sales, items = total(), hits()
    path = f"{folder}/erp_transactionline.parquet"
    half = spark.read.parquet(path).where("transaction_nsid % 2 = 0").toPandas()
    half.to_parquet(path, coerce_timestamps="us")
    spark.catalog.refreshByPath(path)
    assert total() != sales
    again = hits()
    assert again != items and max(again.values()) < max(items.values())


def test_fractions_are_no_ids(spark):
    good = spark.createDataFrame([(1.0, "a")], "item_nsid double, item_name string")
    assert conform(good, ITEM).first().item_nsid == 1
    with pytest.raises(Exception, match="bad bigint value"):
        conform(good.selectExpr("item_nsid + 0.5 AS item_nsid", "item_name"), ITEM).collect()


def test_dropped_tables_come_back_empty(spark, data_dir, tmp_dir):
    from ledgerlake.plans.ingest import ingest

    wh = Warehouse(spark, f"{tmp_dir}/wh", "dropped_then_opened").create_tables()
    ingest(wh, f"{data_dir}/sf0.001")
    assert sum(r.row_count for r in wh.row_counts().collect()) > 0
    wh.drop_all()
    again = Warehouse.open(spark, f"{tmp_dir}/wh", "dropped_then_opened")
    assert sum(r.row_count for r in again.row_counts().collect()) == 0
    again.drop_all()
