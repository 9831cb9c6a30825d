"""Physical plan shapes of the main jobs."""

import pytest

from ledgerlake.plans import reports


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["sales_by_month_usd", "relationship_report", "key_profile",
                                  "budget_vs_actual", "unit_price_outliers", "fx_triangulation"])
def test_no_python_evaluation(spark, data_dir, name):
    plan = _plan(getattr(reports, name)(spark, f"{data_dir}/sf0.001"))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_top_k_limits_before_the_shuffle(spark, data_dir):
    plan = _plan(reports.top_customers_by_sales(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in plan


def test_key_profile_scans_only_key_columns(spark, data_dir):
    df = reports.key_profile(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<customer_nsid:bigint>" in plan
    assert "ReadSchema: struct<transaction_nsid:bigint,transaction_line_nsid:bigint>" in plan
