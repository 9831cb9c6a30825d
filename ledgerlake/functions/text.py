"""Text cleaning used by the staging views.

``clean_text`` removes U+0020 spaces at both ends and turns the empty string
into NULL; tabs, no-break spaces and inner spaces are content and stay.
``clean_code`` also upper-cases.  Both exist as Column functions and as SQL
fragments so that catalog views and DataFrame jobs share one definition.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.specs import CODE, TEXT


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def clean_text_sql(name: str) -> str:
    # Spark's TRIM removes only U+0020, which is the rule we want.
    return f"NULLIF(TRIM({_q(name)}), '')"


def clean_code_sql(name: str) -> str:
    return f"UPPER({clean_text_sql(name)})"


def clean_sql(name: str, rule: str | None) -> str:
    if rule == TEXT:
        return clean_text_sql(name)
    if rule == CODE:
        return clean_code_sql(name)
    return _q(name)


def clean_text(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(F.trim(c), F.lit(""))


def clean_code(col: Column | str) -> Column:
    return F.upper(clean_text(col))


# Any Unicode white space, the no-break space included.
_WHITE_RUN = r"(?U)\s+"


# Cherokee is the one script that folds to its capitals.
_CHEROKEE = (range(0xAB70, 0xABC0), range(0x13A0, 0x13F0)), (range(0x13F8, 0x13FE), range(0x13F0, 0x13F6))


def case_fold(col: Column) -> Column:
    """Full Unicode case folding: texts that differ in case alone become equal.

    Upper-casing first spells out ligatures and unites the variants of a
    letter, such as the two small sigmas, so that lower-casing gives one form.
    """
    # Capital sharp s has no other capital form.
    upper = F.replace(F.upper(col), F.lit("\u1e9e"), F.lit("SS"))
    lower = F.replace(F.lower(upper), F.lit("\u03c2"), F.lit("\u03c3"))
    small, capital = ("".join(chr(c) for pair in _CHEROKEE for c in pair[k]) for k in (0, 1))
    return F.translate(lower, small, capital)


def name_key(col: Column | str) -> Column:
    """Matching key of a free-text name.

    White space of any kind is trimmed at both ends and each inner run becomes
    one space; the result is case-folded.  Empty results are NULL, so they
    match nothing.
    """
    c = F.col(col) if isinstance(col, str) else col
    collapsed = F.trim(F.regexp_replace(c, _WHITE_RUN, " "))
    return F.nullif(case_fold(collapsed), F.lit(""))
