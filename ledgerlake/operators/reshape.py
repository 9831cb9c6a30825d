"""Wide-to-long reshaping of the monthly FX sheet.

The sheet has one row per currency pair and one text column per month end,
named ``rate_dd_MM_yyyy``, or ``dd/MM/yyyy`` in text files.  Month columns are found from the header at run
time; every other column except the pair is dropped.  The unpivot is a
narrow transformation (one generator per row), so it runs inside the scan's
stage with no shuffle, however many rows the sheet has.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.parse import parse_rate
from ledgerlake.specs import FX_ID_COLUMNS, FX_MONTH_PATTERN


class NoMonthColumns(ValueError):
    """The FX sheet has no month column."""


def date_columns(df: DataFrame, pattern: str = FX_MONTH_PATTERN) -> list[tuple[str, dt.date]]:
    """(column name, month-end date) of every month column, in sheet order.

    A column is a month column when its trimmed name fully matches the
    pattern.  Its date is parsed strictly (day, month, year), so a header
    such as ``rate_31_02_2024`` fails.
    """
    rx = re.compile(pattern)
    out = []
    for name in df.columns:
        m = rx.fullmatch(name.strip())
        if not m:
            continue
        day, month, year = (int(g) for g in m.groups() if g)
        try:
            out.append((name, dt.date(year, month, day)))
        except ValueError as exc:
            raise ValueError(f"month column {name!r} is not a valid date") from exc
    if not out:
        raise NoMonthColumns("the FX sheet has no month columns matching " + pattern)
    return out


def unpivot_months(
    df: DataFrame,
    ids=FX_ID_COLUMNS,
    date_col: str = "rate_date",
    value_col: str = "raw_rate",
    months: list[tuple[str, dt.date]] | None = None,
) -> DataFrame:
    """N sheet rows x M month columns -> N*M rows of (ids..., date, raw text).

    Rows are kept whatever the cell holds, NULL included.
    """
    months = months if months is not None else date_columns(df)
    cells = F.array(
        *[
            F.struct(F.lit(d).alias(date_col), F.col(f"`{c}`").cast("string").alias(value_col))
            for c, d in months
        ]
    )
    return df.select(*[F.col(i) for i in ids], F.inline(cells))


def unpivot_rates(df: DataFrame, ids=FX_ID_COLUMNS) -> DataFrame:
    """The long FX table: ids, rate_date, avg_rate decimal(18,8)."""
    long = unpivot_months(df, ids)
    return long.select(*ids, "rate_date", parse_rate("raw_rate").alias("avg_rate"))
