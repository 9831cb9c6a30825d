import datetime as dt
from decimal import Decimal

from ledgerlake.functions.literal import literal_frame


def test_literal_frame_is_a_local_relation(spark):
    rows = [(1, "a", dt.datetime(2024, 1, 2, 3, 4, 5, 6), dt.date(2024, 2, 29), Decimal("1.25"), [(7, "x")]),
            (2, None, None, None, None, [])]
    ddl = "id bigint, s string, ts timestamp_ntz, d date, amt decimal(18,2), m array<struct<k:bigint,v:string>>"
    df = literal_frame(spark, rows, ddl)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "LogicalRDD" not in plan
    got = df.collect()
    assert got[0].ts == dt.datetime(2024, 1, 2, 3, 4, 5, 6) and got[0].amt == Decimal("1.25")
    assert got[0].m[0].k == 7 and got[1].m == [] and got[1].s is None
    assert literal_frame(spark, [], ddl).count() == 0

