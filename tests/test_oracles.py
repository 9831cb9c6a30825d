"""Each job against its reference SQL in DuckDB, at the smallest scale and on odd rows."""

import glob
import os

import duckdb
import pytest

from ledgerlake.compare import diff
from ledgerlake.oracles import ORACLE_SQL
from ledgerlake.plans import blocks, finance, jobs, reports
from ledgerlake.streaming import jobs as streams

JOBS = {
    **{n: getattr(reports, n) for n in dir(reports) if n in ORACLE_SQL},
    **{n: getattr(finance, n) for n in dir(finance) if n in ORACLE_SQL},
    **{n: getattr(jobs, n) for n in dir(jobs) if n in ORACLE_SQL},
    **{n: getattr(streams, n) for n in dir(streams) if n in ORACLE_SQL},
    **{n: getattr(blocks, n) for n in dir(blocks) if n in ORACLE_SQL},
}


def _duck(folder):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for p in glob.glob(f"{folder}/erp_*.parquet"):
        con.sql(f"CREATE VIEW {os.path.basename(p)[:-8]} AS SELECT * FROM read_parquet('{p}')")
    return con


@pytest.fixture(scope="module")
def small(data_dir):
    folder = f"{data_dir}/sf0.001"
    return folder, _duck(folder)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, small, name):
    folder, con = small
    expected = con.sql(ORACLE_SQL[name]).fetchall()
    got = JOBS[name](spark, folder).collect()
    assert diff(got, expected) is None, diff(got, expected)


ODD = ["key_profile", "relationship_report", "duplicate_keys", "orphan_rows", "transaction_current",
       "transactionline_current", "sales_by_month_usd", "budget_vs_actual", "item_dimension",
       "fx_rate_carry_forward", "unit_price_outliers", "exact_duplicate_rows",
       "customer_master_current", "missing_item_lines", "line_currency_consistency",
       "customer_budget_vs_actual", "receivables_aging", "sales_fact", "closed_period_restatement"]


@pytest.mark.parametrize("name", ODD)
def test_odd_rows(spark, data_dir, name):
    odd = f"{data_dir}/odd"  # small tables with nulls, repeated rows and repeated keys
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables")
    con = _duck(odd)
    expected = con.sql(ORACLE_SQL[name]).fetchall()
    got = JOBS[name](spark, odd).collect()
    assert diff(got, expected) is None, diff(got, expected)
