"""Latest-version tables and deletion handling.

The extracts are change logs: a key can appear in several versions and as
verbatim repeats.  The current version of a key is the row with the greatest
modification time.  It is computed as ``max(struct(mod_time, ...))`` per key,
combined on the map side, so a repeated key collapses before the shuffle and
no window is needed.  Ties on (key, time) are verbatim
copies in the extracts; comparing the whole struct still makes the pick
deterministic if they were not.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.specs import LINEAGE_COLUMNS, TRANSACTION, TRANSACTIONLINE, TableSpec

_V = "__ll_version"


def latest_version(df: DataFrame, keys, order_col: str, columns=None) -> DataFrame:
    """One row per non-NULL key: the version with the greatest ``order_col``."""
    keys = list(keys)
    columns = list(columns) if columns is not None else [c for c in df.columns if c not in LINEAGE_COLUMNS]
    others = [c for c in columns if c not in keys and c != order_col]
    not_null = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    agg = (
        df.where(not_null)
        .groupBy(*keys)
        .agg(F.max(F.struct(F.col(order_col), *[F.col(c) for c in others])).alias(_V))
    )
    return agg.select(*[F.col(c) if c in keys else F.col(f"{_V}.{c}").alias(c) for c in columns])


def current_table(stg: DataFrame, spec: TableSpec) -> DataFrame:
    mod = {
        TRANSACTION.entity: "transaction_last_modified_date",
        TRANSACTIONLINE.entity: "transaction_line_last_modified_date",
    }[spec.entity]
    keys = ("transaction_nsid",) if spec.entity == TRANSACTION.entity else spec.key
    return latest_version(stg, keys, mod, [c.name for c in spec.columns])


def transaction_current(stg_transaction: DataFrame) -> DataFrame:
    return current_table(stg_transaction, TRANSACTION)


def transactionline_current(stg_transactionline: DataFrame) -> DataFrame:
    return current_table(stg_transactionline, TRANSACTIONLINE)


def merge_latest(current: DataFrame, increment: DataFrame, spec: TableSpec) -> DataFrame:
    """Upsert: per key keep the newest of the stored and incoming versions.

    Idempotent and order-free, so re-applying an increment, or applying it in
    parts in any order, gives the same table.
    """
    cols = [c.name for c in spec.columns]
    return current_table(current.select(*cols).unionByName(increment.select(*cols)), spec)


def deleted_keys(stg_deleted: DataFrame) -> DataFrame:
    return stg_deleted.where(F.col("transaction_nsid").isNotNull()).select("transaction_nsid").distinct()


def apply_deletions(current: DataFrame, stg_deleted: DataFrame) -> DataFrame:
    """Rows whose transaction the deletion log does not name (any date)."""
    return current.join(deleted_keys(stg_deleted), "transaction_nsid", "left_anti")
