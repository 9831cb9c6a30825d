"""Binding extract columns to a table spec and typing them.

Columns bind by name, never by position (the subsidiary extract has country
before currency, the table the reverse).  A declared column absent from the
extract becomes NULL; a column the spec does not know fails the load.  Values
are converted to the declared types; a value that does not convert, or text
longer than its declared length, raises inside the write job so the load
fails without touching the previous snapshot.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, FractionalType, StringType, TimestampNTZType, TimestampType

from ledgerlake.functions.parse import parse_date
from ledgerlake.specs import DATE_FORMAT, LINEAGE_COLUMNS, ColumnSpec, TableSpec


class SchemaMismatch(ValueError):
    """The extract's columns cannot be bound to the table spec."""


def _fail(msg: Column | str) -> Column:
    return F.raise_error(msg if isinstance(msg, Column) else F.lit(msg))


def _snippet(c: Column) -> Column:
    return F.substring(F.coalesce(c.cast("string"), F.lit("")), 1, 60)


def converted(text: Column, col: ColumnSpec) -> Column:
    """Text of an extract as the column's declared type; null where it does not convert."""
    if col.is_text:
        return text
    return F.try_to_date(F.trim(text), DATE_FORMAT) if col.dtype == "date" else F.trim(text).try_cast(col.dtype)


def line_problem(spec: TableSpec, columns: list[str]) -> Column:
    """Why a line of text columns cannot be loaded: 'bad value', else 'too long', else null."""
    declared = [(F.col(f"`{src}`"), spec.column(name)) for name, src in ((c.strip().lower(), c) for c in columns) if name in spec.names]
    bad = reduce(or_, [text.isNotNull() & converted(text, c).isNull() for text, c in declared], F.lit(False))
    long = reduce(or_, [F.coalesce(F.length(text) > c.length, F.lit(False)) for text, c in declared if c.length], F.lit(False))
    return F.when(bad, "bad value").when(long, "too long")


def typed_column(src: Column, src_type, col: ColumnSpec, table: str) -> Column:
    """Convert one source column to its declared type, failing on bad values."""
    where = f"{table}.{col.name}"
    if col.dtype == "date":
        if isinstance(src_type, DateType):
            return src
        if isinstance(src_type, (TimestampType, TimestampNTZType)):
            return src.cast("date")
        return parse_date(src, what=f"date in {where}")
    if col.dtype == "timestamp_ntz":
        if isinstance(src_type, TimestampNTZType):
            return src
        if isinstance(src_type, StringType):
            conv = F.trim(src).try_cast("timestamp_ntz")
        else:
            conv = src.try_cast("timestamp_ntz")
    elif col.dtype == "string":
        return src if isinstance(src_type, StringType) else src.cast("string")
    else:
        if src_type.simpleString() == col.dtype:
            return src
        text = F.trim(src) if isinstance(src_type, StringType) else src
        conv = text.try_cast(col.dtype)
        if col.dtype in ("int", "bigint") and isinstance(src_type, FractionalType):
            conv = F.when(src == F.floor(src), conv)  # a cast would drop the fraction
    return F.when(
        src.isNotNull() & conv.isNull(),
        _fail(F.concat(F.lit(f"bad {col.dtype} value in {where}: "), _snippet(src))),
    ).otherwise(conv)


def checked_length(c: Column, length: int | None, where: str) -> Column:
    if length is None:
        return c
    return F.when(
        F.length(c) > length,
        _fail(F.concat(F.lit(f"text longer than {length} in {where}: "), _snippet(c))),
    ).otherwise(c)


def bind_columns(df: DataFrame, spec: TableSpec, extra_allowed=()) -> dict[str, str]:
    """Map declared column name -> extract column name; fail on unknown columns."""
    declared = {c.name.lower(): c.name for c in spec.columns}
    allowed = {n.lower() for n in (*LINEAGE_COLUMNS, *extra_allowed)}
    bound: dict[str, str] = {}
    unknown = []
    for src in df.columns:
        key = src.strip().lower()
        if key in declared:
            if declared[key] in bound:
                raise SchemaMismatch(f"{spec.extract}: column {src!r} appears twice")
            bound[declared[key]] = src
        elif key not in allowed:
            unknown.append(src)
    if unknown:
        raise SchemaMismatch(f"{spec.extract}: unknown columns {unknown}")
    return bound


def conform(df: DataFrame, spec: TableSpec, passthrough: tuple[str, ...] = ()) -> DataFrame:
    """Select the spec's columns by name, typed and length-checked, in table order.

    A generated identity column is left out; ``with_identity`` adds it.
    Lineage columns and the named ``passthrough`` columns already on the
    frame are kept after the spec's columns.
    """
    bound = bind_columns(df, spec, extra_allowed=passthrough)
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for col in spec.columns:
        if col.generated:
            continue
        if col.name in bound:
            src_name = bound[col.name]
            c = typed_column(F.col(f"`{src_name}`"), types[src_name], col, spec.raw)
        else:
            c = F.lit(None).cast(col.dtype)
        if col.is_text:
            c = checked_length(c, col.length, f"{spec.raw}.{col.name}")
        out.append(c.alias(col.name))
    for n in (*LINEAGE_COLUMNS, *passthrough):
        if n in df.columns:
            out.append(F.col(n))
    return df.select(*out)
