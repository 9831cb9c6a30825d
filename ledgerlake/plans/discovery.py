"""Keys and references of the extracts, found from their values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.functions.literal import literal_frame
from ledgerlake.operators import discovery
from ledgerlake.plans import frames
from ledgerlake.specs import ALL_SPECS


def _entities(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Distinct rows of every entity's business columns, cleaned where it has a staging view."""
    out = {}
    for s in ALL_SPECS:
        rows = (frames.staged if s.staged else frames.raw)(spark, folder, s)
        out[s.entity] = discovery.distinct_rows(rows.select(*[c.name for c in s.columns if not c.generated]), s.entity)
    return out


def key_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """The smallest column sets that identify the rows of each entity."""
    found = []
    for entity, rows in _entities(spark, folder).items():
        keys, total = discovery.minimal_keys(rows)
        found += [(entity, ", ".join(columns), len(columns), n, total) for columns, n in keys]
    return literal_frame(spark, found, "table_name string, key_columns string, key_size int, distinct_keys bigint, distinct_rows bigint")


def reference_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Which column refers to which column of another entity."""
    return literal_frame(
        spark, discovery.references(_entities(spark, folder)),
        "table_name string, column_name string, parent_table string, parent_column string, child_values bigint, matched_values bigint, fit double")
