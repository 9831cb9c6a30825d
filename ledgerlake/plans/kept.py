"""Tables that are kept up to date from night to night.

They live in a warehouse beside the loads: a refresh writes new snapshots and
commits all of them with one record, so a stop leaves every table as it was
before the night, and the night can simply be run again.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.literal import literal_frame
from ledgerlake.operators.current import apply_deletions, current_table
from ledgerlake.operators.history import runs_after_load
from ledgerlake.operators.lineage import with_lineage
from ledgerlake.operators.quality import compared_report, missing_values
from ledgerlake.plans.warehouse import Run, StagedLoad, Warehouse, utc_now
from ledgerlake.session import scratch_path
from ledgerlake.specs import (
    COVERAGES,
    CURRENT_TRANSACTION,
    CURRENT_TRANSACTIONLINE,
    FOREIGN_KEYS,
    ITEM_HISTORY,
    MISSING_VALUES,
    TRANSACTION,
    TRANSACTIONLINE,
    TableSpec,
)

CURRENT = {CURRENT_TRANSACTION: "transaction_last_modified_date", CURRENT_TRANSACTIONLINE: "transaction_line_last_modified_date"}


def open_kept(spark: SparkSession, root: str | None = None, specs=(*CURRENT, ITEM_HISTORY, MISSING_VALUES)) -> Warehouse:
    """The kept tables under ``root``, as their last commit left them; a new, empty set if no root is given."""
    return Warehouse.open(spark, root or scratch_path(spark, "kept"), f"ll_kept_{uuid.uuid4().hex[:10]}", specs, base=False)


def snapshot(wh: Warehouse, spec: TableSpec) -> DataFrame:
    """The rows that the table holds now, whatever is committed to it later."""
    path = wh._committed_paths().get(spec.raw)
    rows = wh.spark.table(wh.table(spec.raw)) if path is None else wh.spark.read.schema(spec.ddl()).parquet(path)
    return rows.select(*spec.names)


def stage_tables(wh: Warehouse, frames: dict[TableSpec, DataFrame], run: Run) -> list[StagedLoad]:
    """Write a new snapshot of each table; none is served yet."""
    staged = []
    for spec, rows in frames.items():
        start, produced = utc_now(), Observation(f"produced_{uuid.uuid4().hex[:8]}")
        rows = rows.select(*spec.names).observe(produced, F.count(F.lit(1)).alias("n"))
        staged.append(wh.stage_snapshot(spec, with_lineage(rows, run.run_id, start, run.pipeline_name), run, run.pipeline_name, produced, start))
    return staged


def replace_tables(wh: Warehouse, frames: dict[TableSpec, DataFrame], job: str) -> None:
    """Replace the rows of several tables together, in an audited run."""
    run = wh.begin_run(job)
    try:
        wh.commit_snapshots(stage_tables(wh, frames, run))
    except Exception as exc:
        wh.fail_run(run, exc)
        raise
    wh.finish_run(run)


def current_after(headers: DataFrame, lines: DataFrame, deletions: DataFrame) -> dict[TableSpec, DataFrame]:
    """Both current tables after a night that delivered these staged rows."""
    return {
        CURRENT_TRANSACTION: apply_deletions(current_table(headers, TRANSACTION), deletions),
        CURRENT_TRANSACTIONLINE: apply_deletions(current_table(lines, TRANSACTIONLINE), deletions),
    }


def changes(before: DataFrame, after: DataFrame, keys, modified: str) -> DataFrame:
    """How many keys came, went, or have a later modification time, and the rows after."""
    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(*keys, F.col(modified).alias("at"), F.lit(name == "old").alias("old"))

    both = side(before, "old").union(side(after, "new")).groupBy(*keys).agg(
        F.bool_or("old").alias("was"), F.bool_or(~F.col("old")).alias("is"),
        F.max(F.when(F.col("old"), F.col("at"))).alias("old_at"), F.max(F.when(~F.col("old"), F.col("at"))).alias("new_at"))
    return both.agg(
        F.count_if(~F.col("was")).alias("inserted"), F.count_if(F.col("new_at") > F.col("old_at")).alias("updated"),
        F.count_if(~F.col("is")).alias("removed"), F.count_if("is").alias("row_count"))


def refresh_current(wh: Warehouse, headers: DataFrame, lines: DataFrame, deletions: DataFrame) -> DataFrame:
    """Bring both current tables to a night's snapshot and deletions; one row per table says what changed."""
    before = {spec: snapshot(wh, spec) for spec in CURRENT}
    replace_tables(wh, current_after(headers, lines, deletions), "refresh_current_tables")
    found = [
        changes(before[spec], snapshot(wh, spec), spec.key, modified).select(F.lit(spec.entity.removeprefix("current_")).alias("table_name"), "*")
        for spec, modified in CURRENT.items()
    ]
    return reduce(DataFrame.unionByName, found)


def refresh_item_history(wh: Warehouse, items: DataFrame, load: int) -> DataFrame:
    """Bring the history of the item master up to its ``load``-th load; returns the history."""
    history = runs_after_load(snapshot(wh, ITEM_HISTORY), items, ("item_nsid",), load)
    replace_tables(wh, {ITEM_HISTORY: history}, "refresh_item_history")
    return snapshot(wh, ITEM_HISTORY)


def refresh_relationships(wh: Warehouse, views: dict[str, DataFrame]) -> DataFrame:
    """The relationship report of a load's staging views, with the missing values that are new or resolved since the last one.

    What each check misses is kept, so the comparison never reads an earlier load.
    """
    before = snapshot(wh, MISSING_VALUES)
    replace_tables(wh, {MISSING_VALUES: missing_values(views, views["fx_avg_rate"])}, "refresh_relationships")
    checks = literal_frame(wh.spark, [(r.check_no, False) for r in FOREIGN_KEYS] + [(c.check_no, True) for c in COVERAGES], "check_no int, named boolean")
    return compared_report(before, snapshot(wh, MISSING_VALUES), checks)
