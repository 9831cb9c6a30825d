"""Column and row profiles of extracts and staging views.

Each profile is one aggregate pass per table that computes every column's
figures together, then turns the one wide result row into one row per
column with a generator, so a table with many columns is still scanned once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerlake.functions.literal import literal_frame
from ledgerlake.functions.text import clean_sql
from ledgerlake.operators.quality import union_all
from ledgerlake.specs import TableSpec

DEFAULT_TEXT_LENGTH = 255


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _long(table: str, agg: DataFrame, columns: list[str], metrics: list[str]) -> DataFrame:
    """Wide (one row, metric_column fields) -> one row per column."""
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            *[F.col(f"`{m}__{i}`").alias(m) for m in metrics],
        )
        for i, c in enumerate(columns)
    ]
    return agg.select(F.lit(table).alias("table_name"), F.inline(F.array(*structs)))


def exact_duplicates(table: str, df: DataFrame) -> DataFrame:
    """Rows, distinct rows, repeated groups and extra copies of one extract."""
    groups = df.groupBy(*[F.col(_q(c)) for c in df.columns]).agg(F.count(F.lit(1)).alias("__n"))
    return groups.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        F.count_if(F.col("__n") >= 2).cast("bigint").alias("repeated_groups"),
    ).select(
        F.lit(table).alias("table_name"),
        "rows",
        "distinct_rows",
        "repeated_groups",
        (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("extra_copies"),
    )


def null_profile(table: str, df: DataFrame) -> DataFrame:
    cols = df.columns
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    aggs = [F.count(F.lit(1)).cast("bigint").alias("__rows")]
    for i, c in enumerate(cols):
        col = F.col(_q(c))
        aggs.append(F.count_if(col.isNull()).cast("bigint").alias(f"nulls__{i}"))
        if c in text:
            trimmed = F.trim(col)
            aggs.append(F.count_if(trimmed == "").cast("bigint").alias(f"blanks__{i}"))
            aggs.append(
                F.count_if((trimmed != "") & (trimmed != col)).cast("bigint").alias(f"padded__{i}")
            )
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"blanks__{i}"))
            aggs.append(F.lit(0).cast("bigint").alias(f"padded__{i}"))
    agg = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("__rows").alias("rows"),
            F.col(f"nulls__{i}").alias("nulls"),
            F.col(f"blanks__{i}").alias("blanks"),
            F.col(f"padded__{i}").alias("padded"),
        )
        for i, c in enumerate(cols)
    ]
    return agg.select(F.lit(table).alias("table_name"), F.inline(F.array(*structs)))


def declared_lengths(spec: TableSpec) -> dict[str, int]:
    return {c.name: c.length for c in spec.columns if c.length is not None}


def length_violations(table: str, df: DataFrame, lengths: dict[str, int],
                      default: int = DEFAULT_TEXT_LENGTH) -> DataFrame:
    """Text columns with values longer than their declared length (raw text)."""
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    if not text:
        return literal_frame(
            df.sparkSession, [], "table_name string, column_name string, violations bigint, max_length int"
        )
    aggs = []
    for i, c in enumerate(text):
        n = lengths.get(c, default)
        ln = F.length(F.col(_q(c)))
        aggs.append(F.count_if(ln > n).cast("bigint").alias(f"violations__{i}"))
        aggs.append(F.max(ln).cast("int").alias(f"max_length__{i}"))
    return (
        _long(table, df.agg(*aggs), text, ["violations", "max_length"])
        .where(F.col("violations") > 0)
    )


def cleaning_impact(view_name: str, raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Per cleaned column: values changed, blanked, and distinct counts before/after."""
    cols = [c for c in spec.columns if c.clean is not None and c.name in raw.columns]
    aggs = []
    for i, c in enumerate(cols):
        r = F.col(_q(c.name))
        cl = F.expr(clean_sql(c.name, c.clean))
        aggs += [
            F.count_if(r.isNotNull() & (cl.isNull() | (cl != r))).cast("bigint").alias(f"changed__{i}"),
            F.count_if(r.isNotNull() & cl.isNull()).cast("bigint").alias(f"to_null__{i}"),
            F.count_distinct(r).cast("bigint").alias(f"distinct_before__{i}"),
            F.count_distinct(cl).cast("bigint").alias(f"distinct_after__{i}"),
        ]
    return _long(view_name, raw.agg(*aggs), [c.name for c in cols],
                 ["changed", "to_null", "distinct_before", "distinct_after"])


__all__ = [
    "exact_duplicates",
    "null_profile",
    "length_violations",
    "cleaning_impact",
    "declared_lengths",
    "union_all",
]


def column_dictionary(tables: dict) -> DataFrame:
    """One row per column of each table (frame, declared columns): position, type, declared length, rows and filled rows.

    Every table is read once: all its columns are counted in one aggregate.
    """
    parts = []
    for name, (df, columns) in tables.items():
        counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c.name)).alias(c.name) for c in columns])
        described = [
            F.struct(
                F.lit(i).alias("position"), F.lit(c.name).alias("column_name"), F.lit(c.dtype).alias("column_type"),
                F.lit(c.length).cast("int").alias("max_length"), F.col("_rows").alias("row_count"), F.col(c.name).alias("filled_count"))
            for i, c in enumerate(columns, 1)
        ]
        parts.append(counts.select(F.lit(name).alias("table_name"), F.inline(F.array(*described))))
    return union_all(parts)
