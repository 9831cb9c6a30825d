from ledgerlake.operators import quality
from ledgerlake.specs import COVERAGES, FOREIGN_KEYS


def test_null_keys_and_duplicates(spark):
    df = spark.createDataFrame([(None,), (None,), (1,), (2,), (2,)], "k bigint")
    prof = quality.profile_one("t", df, ["k"]).first()
    assert (prof.row_count, prof.null_key_count, prof.duplicate_groups) == (5, 2, 2)
    dups = {(r.k, r.duplicate_count) for r in quality.duplicate_keys(df, ["k"]).collect()}
    assert dups == {(None, 2), (2, 2)}


def test_empty_table_profile_is_zero(spark):
    df = spark.createDataFrame([], "k bigint")
    prof = quality.profile_one("t", df, ["k"]).first()
    assert (prof.row_count, prof.null_key_count, prof.duplicate_groups) == (0, 0, 0)


def test_orphans_ignore_null_children_and_duplicate_parents(spark):
    child = spark.createDataFrame([(None,), (7,), (7,), (7,), (1,)], "k bigint")
    parent = spark.createDataFrame([(1,), (1,), (2,)], "k bigint")
    assert quality.orphan_count(child, parent, ["k"], ["k"]).first()[0] == 3
    rows = quality.orphan_keys(child, parent, ["k"], ["k"]).collect()
    assert [(r.k, r.child_rows) for r in rows] == [(7, 3)]


def test_coverage_ignores_dates_and_null_rates(spark):
    child = spark.createDataFrame([("SEK",), ("GBP",), (None,), ("GBP",)], "c string")
    fx = spark.createDataFrame(
        [("SEK", "EUR", None), ("GBP", "USD", None)],
        "original_currency string, target_currency string, avg_rate decimal(18,8)",
    )
    assert [r.currency for r in quality.uncovered_values(child, "c", fx).collect()] == ["SEK"]


def _views(spark, orphan: bool):
    t = spark.createDataFrame([(1, 1, 1)], "transaction_nsid bigint, customer_nsid bigint, bu_nsid bigint")
    lines = spark.createDataFrame(
        [(2 if orphan else 1, 5, "USD" if orphan else "EUR")],
        "transaction_nsid bigint, item_nsid bigint, foreign_currency string",
    )
    return {
        "transactionline": lines,
        "transaction": t,
        "item": spark.createDataFrame([(5, 1, 1)], "item_nsid bigint, item_category_nsid bigint, item_pattern_nsid bigint"),
        "customer": spark.createDataFrame([(1,)], "customer_nsid bigint"),
        "item_category": spark.createDataFrame([(1,)], "item_category_nsid bigint"),
        "item_pattern": spark.createDataFrame([(1,)], "item_pattern_nsid bigint"),
        "subsidiary": spark.createDataFrame([(1, "BU")], "bu_nsid bigint, bu_code string"),
        "sales_budget": spark.createDataFrame([("BU", "EUR")], "bu_code string, bu_currency string"),
    }


def test_relationship_report_pass_and_fail(spark):
    fx = spark.createDataFrame([("EUR", "USD", None)], "original_currency string, target_currency string, avg_rate decimal(18,8)")
    clean = quality.relationship_report(_views(spark, False), fx, FOREIGN_KEYS, COVERAGES).orderBy("check_no").collect()
    assert [r.status for r in clean] == ["PASS"] * 9
    assert all(r.missing_values is None for r in clean)
    bad = {r.check_no: r for r in quality.relationship_report(_views(spark, True), fx).collect()}
    assert bad[1].violation_count == 1 and bad[1].status == "FAIL"
    assert bad[8].missing_values == "USD" and bad[9].status == "PASS"


def test_anti_join_plan(spark):
    child = spark.createDataFrame([(1,)], "k bigint")
    plan = quality.orphan_count(child, child, ["k"], ["k"])._jdf.queryExecution().executedPlan().toString()
    assert "LeftAnti" in plan and "PythonUDF" not in plan and "BatchEvalPython" not in plan
