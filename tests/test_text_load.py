"""Landing folders of text files, bad lines set aside, and the declared base tables, on hand-written files."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlake.plans import jobs
from ledgerlake.plans.ingest import ingest
from ledgerlake.plans.quarantine import OUTCOMES, load_with_quarantine, serve_quarantine
from ledgerlake.plans.warehouse import Warehouse
from ledgerlake.specs import CUSTOMER, DELETED_RECORDS, USER_RLS


def write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")


def rows(wh, table):
    return sorted((tuple(r) for r in wh.spark.table(wh.table(table)).drop("pipeline_run_id", "ingestion_timestamp", "source_file_name").collect()), key=str)


@pytest.fixture()
def landing(tmp_path):
    folder = tmp_path / "landing"
    write(folder / "Customer.csv" / "part-0.csv", 'customer_nsid;customer_name;customer_tier\n1;"Semi;colon ""quoted""";Tier 1\n2; padded ;\n')
    write(folder / "Customer.csv" / "part-1.csv", "customer_tier;customer_nsid;customer_name\nTier 2;3;Third\n")
    write(folder / "fx_avg_rate.csv", "original_currency;31/01/2024;target_currency;29/02/2024;remarks\nEUR;1.1;USD;n/a;x\n")
    write(folder / "user_rls.csv", "user_email;authorized_bu_code;authorized_customer_name;authorized_item_type\na@b.example;All;All;\n")
    write(folder / "notes.csv", "id\n1\n")
    write(folder / "archive" / "item.csv", "item_nsid\n1\n")
    return folder


def test_text_and_parquet_load_in_one_run(spark, landing):
    spark.createDataFrame([(7, "05/02/2024")], "transaction_nsid long, deleted_date string").write.parquet(str(landing / "deleted_records.parquet"))
    wh = jobs.new_warehouse(spark)
    loads = {r.table_name: (r.source_file_name, r.source_row_count, r.loaded_row_count) for r in ingest(wh, str(landing)).collect()}
    assert loads == {
        "raw_customer": ("Customer.csv", 3, 3), "raw_deleted_records": ("deleted_records.parquet", 1, 1),
        "raw_fx_avg_rate": ("fx_avg_rate.csv", 1, 2), "raw_user_rls": ("user_rls.csv", 1, 1),
    }
    assert rows(wh, "raw_customer") == [(1, 'Semi;colon "quoted"', "Tier 1"), (2, " padded ", None), (3, "Third", "Tier 2")]
    assert rows(wh, "raw_fx_avg_rate") == [("EUR", "USD", dt.date(2024, 1, 31), Decimal("1.10000000")), ("EUR", "USD", dt.date(2024, 2, 29), None)]


def test_plain_names_are_foreign_beside_prefixed_ones(spark, landing):
    write(landing / "erp_user_rls.csv", "user_email\nc@d.example\n")
    loaded = ingest(jobs.new_warehouse(spark), str(landing)).collect()
    assert [(r.table_name, r.source_file_name) for r in loaded] == [("raw_user_rls", "erp_user_rls.csv")]


def test_bad_text_fails_the_load(spark, tmp_path):
    write(tmp_path / "deleted_records.csv", "transaction_nsid;deleted_date\n1;31/02/2024\n")
    wh = jobs.new_warehouse(spark)
    with pytest.raises(Exception):
        ingest(wh, str(tmp_path))
    assert rows(wh, "raw_deleted_records") == [] and [r.status for r in wh.pipeline_runs().collect()] == ["FAILED"]


def test_base_tables_as_declared(spark, landing):
    wh = jobs.new_warehouse(spark)
    ingest(wh, str(landing))
    wh.create_staging_views()
    for _ in range(2):
        counts = {r.table_name: r.row_count for r in wh.publish_base().collect()}
        assert counts["customer"] == 3 and counts["user_rls"] == 1 and counts["item"] == 0 and len(counts) == 11
    assert spark.table(wh.table("customer")).columns == CUSTOMER.names
    lineage = ["pipeline_run_id", "ingestion_timestamp", "source_file_name"]
    assert spark.table(wh.table("user_rls")).columns == USER_RLS.names + lineage
    assert spark.table(wh.table("deleted_records")).columns == DELETED_RECORDS.names + lineage
    assert rows(wh, "customer")[1] == (2, "padded", None)


def test_dictionary_describes_filled_columns(spark, landing):
    found = {(r.table_name, r.position): tuple(r)[2:] for r in jobs.base_layer_dictionary(spark, str(landing)).collect()}
    assert found["customer", 3] == ("customer_tier", "string", 100, 3, 2)
    assert found["fx_avg_rate", 4] == ("avg_rate", "decimal(18,8)", None, 2, 1)
    assert found["user_rls", 5] == ("pipeline_run_id", "string", None, 1, 1) and found["user_rls", 7] == ("source_file_name", "string", 255, 1, 1)
    assert len(found) == 62


# Made-up lines: two good ones, then one of each fault, the last with two faults at once.
HEADERS = """transaction_nsid;transaction_status;transaction_date
1;Open;01/02/2024
2;;
3;Open;31/02/2024
4;Open
5;Open;01/02/2024;surplus
x;Open;01/02/2024
6;{long};01/02/2024
7;{long};32/01/2024
""".format(long="x" * 101)


def test_bad_lines_are_set_aside_as_read(spark, tmp_path):
    write(tmp_path / "transaction.csv" / "part-0.csv", HEADERS)
    write(tmp_path / "transaction.csv" / "part-1.csv", "transaction_date;transaction_nsid\n03/02/2024;8\n;;\n")
    root = str(tmp_path / "wh")
    wh = Warehouse.open(spark, root, "quarantine_first")
    transaction = next(s for s in wh.specs if s.entity == "transaction")
    found = {r.outcome: r.row_count for r in load_with_quarantine(wh, transaction, str(tmp_path / "transaction.csv"), wh.begin_run("load")).collect()}
    assert found == {"loaded": 3, "field count": 3, "bad value": 3, "too long": 1} and tuple(found) == OUTCOMES
    assert [(r[0], r[4], r[6]) for r in rows(wh, "raw_transaction")] == [(1, "Open", dt.date(2024, 2, 1)), (2, None, None), (8, None, dt.date(2024, 2, 3))]
    lines = {(r.line, r.outcome, r.source_file_name) for r in spark.table(wh.table("quarantine_transaction")).collect()}
    assert ("4;Open", "field count", "transaction.csv") in lines and ("x;Open;01/02/2024", "bad value", "transaction.csv") in lines and len(lines) == 7
    load = wh.table_loads().first()
    assert (load.source_row_count, load.loaded_row_count) == (10, 3)
    again = Warehouse.open(spark, root, "quarantine_again")
    assert len(rows(again, "raw_transaction")) == 3 and spark.table(again.table(serve_quarantine(again, transaction))).count() == 7


def test_only_bad_lines(spark, tmp_path):
    write(tmp_path / "transaction.csv", "transaction_nsid;transaction_date\nx;\n")
    found = jobs.load_text_with_quarantine(spark, str(tmp_path / "transaction.csv"), "transaction").collect()
    assert {r.outcome: r.row_count for r in found} == {"loaded": 0, "field count": 0, "bad value": 1, "too long": 0}
