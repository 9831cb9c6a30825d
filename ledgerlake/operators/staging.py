"""Staging: cleaned, one-row-in-one-row-out projections of the raw tables.

Each staging view keeps the raw column order, passes keys, numbers, dates and
lineage through, and applies ``clean_text`` or ``clean_code`` to the columns
its spec marks.  Nothing is filtered, joined or deduplicated.  The same SQL
expressions back both the catalog views and the DataFrame form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.functions.text import _q, clean_sql
from ledgerlake.specs import LINEAGE_COLUMNS, TableSpec


def staging_exprs(spec: TableSpec, columns=None) -> list[str]:
    present = set(columns) if columns is not None else None
    exprs = []
    for c in spec.columns:
        if present is not None and c.name not in present:
            continue
        exprs.append(f"{clean_sql(c.name, c.clean)} AS {_q(c.name)}")
    for n in LINEAGE_COLUMNS:
        if present is None or n in present:
            exprs.append(_q(n))
    return exprs


def stage(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """The staging projection of a raw frame (lineage columns optional)."""
    return raw.selectExpr(*staging_exprs(spec, raw.columns))


def view_sql(spec: TableSpec, database: str) -> str:
    body = ",\n  ".join(staging_exprs(spec))
    return (
        f"CREATE OR REPLACE VIEW {_q(database)}.{_q(spec.stg)} AS\nSELECT\n  {body}\n"
        f"FROM {_q(database)}.{_q(spec.raw)}"
    )


def create_staging_view(spark: SparkSession, spec: TableSpec, database: str) -> str:
    spark.sql(view_sql(spec, database))
    return f"{database}.{spec.stg}"
