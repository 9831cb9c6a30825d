import uuid
from decimal import Decimal

import pytest

from ledgerlake.plans.ingest import ingest, stage_extract
from ledgerlake.plans.warehouse import Warehouse
from ledgerlake.specs import CUSTOMER, STAGED_SPECS

CUST_DDL = "customer_nsid bigint, customer_name string, customer_tier string"
BUDGET_DDL = ("customer_name string, bu_code string, bu_currency string, budget_year int, "
              "budget_version string, budget_date string, sales_amount_bu_currency decimal(18,2)")


def _wh(spark, tmp_dir):
    return Warehouse.open(spark, f"{tmp_dir}/wh", f"t_{uuid.uuid4().hex[:8]}")


def _write(spark, rows, ddl, path):
    spark.createDataFrame(rows, ddl).coalesce(1).write.parquet(path)


def test_failed_load_keeps_previous_snapshot_and_fails_run(spark, tmp_dir):
    wh = _wh(spark, tmp_dir)
    good, bad = f"{tmp_dir}/good", f"{tmp_dir}/bad"
    _write(spark, [(1, "a", "Tier 1")], CUST_DDL, f"{good}/erp_customer.parquet")
    _write(spark, [(1, "01/01/2024")], "transaction_nsid bigint, deleted_date string", f"{good}/erp_deleted_records.parquet")
    ingest(wh, good)
    # Made-up extracts: the second file carries an invalid date.
    _write(spark, [(2, "b", None), (3, "c", None)], CUST_DDL, f"{bad}/erp_customer.parquet")
    _write(spark, [(9, "31/02/2024")], "transaction_nsid bigint, deleted_date string", f"{bad}/erp_deleted_records.parquet")
    _write(spark, [("x", "BU", "EUR", 2024, "Original", "01/01/2024", Decimal("1"))], BUDGET_DDL,
           f"{bad}/erp_sales_budget.parquet")
    with pytest.raises(Exception):
        ingest(wh, bad)
    assert sorted(r.customer_nsid for r in spark.table(wh.table("raw_customer")).collect()) == [2, 3]
    assert [r.transaction_nsid for r in spark.table(wh.table("raw_deleted_records")).collect()] == [1]
    assert spark.table(wh.table("raw_sales_budget")).count() == 0
    runs = {r.status: r for r in wh.pipeline_runs().collect()}
    assert set(runs) == {"SUCCESS", "FAILED"} and "erp_deleted_records" in runs["FAILED"].error_message
    assert wh.table_loads().count() == 3


def test_header_only_file_loads_empty(spark, tmp_dir):
    wh = _wh(spark, tmp_dir)
    _write(spark, [], CUST_DDL, f"{tmp_dir}/in/erp_customer.parquet")
    out = ingest(wh, f"{tmp_dir}/in").collect()
    assert [(r.source_row_count, r.loaded_row_count, r.status) for r in out] == [(0, 0, "SUCCESS")]


def test_budget_ids_continue_across_loads(spark, tmp_dir):
    wh = _wh(spark, tmp_dir)
    row = ("x", "BU", "EUR", 2024, "Original", "01/01/2024", Decimal("1.00"))
    _write(spark, [row] * 3, BUDGET_DDL, f"{tmp_dir}/a/erp_sales_budget.parquet")
    _write(spark, [row] * 2, BUDGET_DDL, f"{tmp_dir}/b/erp_sales_budget.parquet")
    ingest(wh, f"{tmp_dir}/a")
    assert sorted(r[0] for r in spark.table(wh.table("raw_sales_budget")).select("sales_budget_id").collect()) == [1, 2, 3]
    ingest(wh, f"{tmp_dir}/b")
    assert sorted(r[0] for r in spark.table(wh.table("raw_sales_budget")).select("sales_budget_id").collect()) == [4, 5]


def test_uncommitted_write_is_not_served_after_reopen(spark, tmp_dir):
    wh = _wh(spark, tmp_dir)
    _write(spark, [(1, "a", None)], CUST_DDL, f"{tmp_dir}/a/erp_customer.parquet")
    _write(spark, [(2, "b", None)], CUST_DDL, f"{tmp_dir}/b/erp_customer.parquet")
    ingest(wh, f"{tmp_dir}/a")
    run = wh.begin_run("test")
    stage_extract(wh, CUSTOMER, f"{tmp_dir}/b/erp_customer.parquet", run)  # no commit record
    reopened = Warehouse.open(spark, wh.root, f"t_{uuid.uuid4().hex[:8]}")
    assert [r.customer_nsid for r in spark.table(reopened.table("raw_customer")).collect()] == [1]


def test_truncate_and_drop_keep_views(spark, tmp_dir):
    wh = _wh(spark, tmp_dir)
    _write(spark, [(1, "a", None)], CUST_DDL, f"{tmp_dir}/a/erp_customer.parquet")
    ingest(wh, f"{tmp_dir}/a")
    wh.create_staging_views()
    counts = {r.table_name: r.row_count for r in wh.truncate_all().collect()}
    assert set(counts.values()) == {0} and len(counts) == 24
    assert spark.table(wh.table("stg_customer")).count() == 0
    ingest(wh, f"{tmp_dir}/a")
    assert spark.table(wh.table("stg_customer")).count() == 1
    objs = wh.drop_all().collect()
    assert sorted(r.object_name for r in objs) == sorted(s.stg for s in STAGED_SPECS)
    assert {r.object_type for r in objs} == {"VIEW"}


def test_text_extract_ingest_binds_by_header(spark, tmp_dir):
    import os

    folder = f"{tmp_dir}/text"
    os.makedirs(folder)
    # Made-up text extract: reordered header, quoted separator, doubled quote, empty field.
    with open(f"{folder}/erp_customer.csv", "w", encoding="utf-8") as fh:
        fh.write('customer_tier;customer_nsid;customer_name\n')
        fh.write('Tier 1;1;"x;y"\n')
        fh.write(';2;"a""b"\n')
        fh.write('  Tier 2 ;3; padded \n')
    wh = _wh(spark, tmp_dir)
    out = ingest(wh, folder, extension="csv").collect()
    assert [(r.table_name, r.loaded_row_count) for r in out] == [("raw_customer", 3)]
    rows = {r.customer_nsid: r for r in spark.table(wh.table("raw_customer")).collect()}
    assert rows[1].customer_name == "x;y" and rows[1].customer_tier == "Tier 1"
    assert rows[2].customer_name == 'a"b' and rows[2].customer_tier is None
    assert rows[3].customer_name == " padded " and rows[3].customer_tier == "  Tier 2 "
    assert rows[1].source_file_name == "erp_customer.csv"
