"""Parsing of extract text into typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.specs import DATE_FORMAT

# A rate cell is a plain decimal number: optional sign, digits, optional
# fraction.  Anything else (empty, "n/a", comma decimals) carries no rate.
RATE_TEXT_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(col: Column | str, fmt: str = DATE_FORMAT, *, what: str = "date") -> Column:
    """Strict day-first date parse: NULL stays NULL, bad text fails the job."""
    c = _col(col)
    text = F.trim(c.cast("string"))
    parsed = F.try_to_date(text, fmt)
    return F.when(
        c.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"unparseable {what}: "), F.coalesce(text, F.lit("")))),
    ).otherwise(parsed)


def is_rate_text(col: Column | str) -> Column:
    return _col(col).rlike(RATE_TEXT_PATTERN)


def parse_rate(col: Column | str, dtype: str = "decimal(18,8)") -> Column:
    """Lenient rate parse: numbers round half up to the declared scale, junk is NULL."""
    c = _col(col).cast("string")
    return F.when(is_rate_text(c), c.cast(dtype))


def month_end(col: Column | str) -> Column:
    return F.last_day(_col(col))


def month_start(col: Column | str) -> Column:
    return F.trunc(_col(col), "month")


def round_half_up(col: Column, scale: int = 2) -> Column:
    return F.round(col, scale)
