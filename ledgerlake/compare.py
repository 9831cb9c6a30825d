"""Comparing a job's rows with reference rows, as multisets.

Values are normalised before comparison: decimals and floats to a fixed
number of significant digits, dates and times to ISO text, so that the
same result from two engines compares equal.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return f"{float(v):.10g}"
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return f"{v:.9g}"
    if isinstance(v, int):
        return f"{float(v):.10g}" if abs(v) > 10**15 else str(v)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return str(v)


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff(actual_rows, expected_rows, limit: int = 5) -> str | None:
    """None when the multisets are equal, else a short description."""
    a, e = normalise(actual_rows), normalise(expected_rows)
    if a == e:
        return None
    extra = list((a - e).elements())[:limit]
    missing = list((e - a).elements())[:limit]
    return (
        f"rows: actual {sum(a.values())}, expected {sum(e.values())}; "
        f"unexpected {extra}; missing {missing}"
    )
