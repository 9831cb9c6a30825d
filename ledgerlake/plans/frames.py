"""Typed and staged frames built straight from an extract folder.

Reporting and quality jobs read the extracts as the load would type them
(``typed``) and as the staging views would clean them (``staged``), without
materialising a warehouse first.  The plans are lazy; Catalyst prunes each
job down to the columns it uses and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators.conform import conform
from ledgerlake.operators.current import apply_deletions, current_table
from ledgerlake.operators.identity import POSITION_COLUMNS, with_identity, with_row_position
from ledgerlake.operators.reshape import unpivot_rates
from ledgerlake.operators.staging import stage
from ledgerlake.sources.extracts import extract_path, read_extract
from ledgerlake.specs import (
    DELETED_RECORDS,
    FX_ID_COLUMNS,
    TRANSACTION,
    TRANSACTIONLINE,
    TableSpec,
    spec as spec_of,
)


def _spec(entity: str | TableSpec) -> TableSpec:
    return entity if isinstance(entity, TableSpec) else spec_of(entity)


def extract(spark: SparkSession, folder: str, entity: str | TableSpec) -> DataFrame:
    return read_extract(spark, extract_path(folder, _spec(entity)))


def typed(df: DataFrame, s: TableSpec, id_start: int = 1) -> DataFrame:
    """An extract frame bound and typed as its raw table (lineage not added).

    The FX sheet is unpivoted first; a table with a generated id gets dense
    ids in extract row order starting at ``id_start``.
    """
    if s.wide_fx:
        return conform(unpivot_rates(df, FX_ID_COLUMNS), s)
    if s.identity is not None:
        positioned = df if POSITION_COLUMNS[0] in df.columns else with_row_position(df)
        bound = conform(positioned, s, passthrough=POSITION_COLUMNS)
        return with_identity(bound, s.identity.name, start=id_start)
    return conform(df, s)


def raw(spark: SparkSession, folder: str, entity: str | TableSpec) -> DataFrame:
    s = _spec(entity)
    return typed(extract(spark, folder, s), s)


def staged(spark: SparkSession, folder: str, entity: str | TableSpec) -> DataFrame:
    s = _spec(entity)
    return stage(raw(spark, folder, s), s)


def staged_views(spark: SparkSession, folder: str, entities) -> dict[str, DataFrame]:
    return {e: staged(spark, folder, e) for e in entities}


def current_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return current_table(staged(spark, folder, TRANSACTION), TRANSACTION)


def current_lines(spark: SparkSession, folder: str) -> DataFrame:
    return current_table(staged(spark, folder, TRANSACTIONLINE), TRANSACTIONLINE)


def active_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return apply_deletions(current_transactions(spark, folder), staged(spark, folder, DELETED_RECORDS))


def active_lines(spark: SparkSession, folder: str) -> DataFrame:
    return apply_deletions(current_lines(spark, folder), staged(spark, folder, DELETED_RECORDS))
