"""Column-level functions shared by every job (all JVM-side expressions)."""

from ledgerlake.functions.text import (
    clean_code,
    clean_code_sql,
    clean_text,
    clean_text_sql,
    clean_sql,
    name_key,
)
from ledgerlake.functions.parse import (
    month_end,
    month_start,
    parse_date,
    parse_rate,
    is_rate_text,
    round_half_up,
)

__all__ = [
    "clean_code",
    "clean_code_sql",
    "clean_text",
    "clean_text_sql",
    "clean_sql",
    "name_key",
    "month_end",
    "month_start",
    "parse_date",
    "parse_rate",
    "is_rate_text",
    "round_half_up",
]
