"""Loading extracts into raw tables, one audited snapshot per table.

Per file the plan is: scan -> observe source rows -> (unpivot for the FX
sheet) -> bind and type -> dense ids (budgets) -> lineage -> observe loaded
rows -> write a new folder.  The scan-to-write job runs on the executors;
only counts reach the driver.  The load is reconciled, recorded, and then
served (see ``Warehouse``).  Tables load one at a time in file-name order; the
first failure fails the run, leaves that table and all later ones untouched,
records the run FAILED and re-raises.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.identity import with_row_position
from ledgerlake.operators.lineage import with_lineage
from ledgerlake.plans.frames import typed
from ledgerlake.plans.warehouse import Run, StagedLoad, Warehouse, utc_now
from ledgerlake.sources.extracts import read_extract
from ledgerlake.sources.routing import list_files, tables_for_files
from ledgerlake.specs import ALL_SPECS, TableSpec

DEFAULT_PIPELINE = "erp_extract_ingestion"
FORMATS = ("parquet", "csv")
LOAD_AUDIT_COLUMNS = ("table_name", "source_file_name", "source_row_count", "loaded_row_count", "status")


def prepare_load(
    wh: Warehouse, spec: TableSpec, path: str, run: Run, now: dt.datetime | None = None
) -> tuple[DataFrame, Observation, str]:
    """The lazy load plan of one extract file and its source-row observation."""
    file_name = path.rstrip("/").rsplit("/", 1)[-1]
    src = read_extract(wh.spark, path, empty_as_null=True)
    if spec.identity is not None:
        src = with_row_position(src)
    obs = Observation(f"source_{uuid.uuid4().hex[:8]}")
    src = src.observe(obs, F.count(F.lit(1)).alias("n"))
    id_start = wh.loaded_rows_before(spec.raw) + 1 if spec.identity is not None else 1
    frame = with_lineage(typed(src, spec, id_start=id_start), run.run_id, now or utc_now(), file_name)
    return frame, obs, file_name


def stage_extract(wh: Warehouse, spec: TableSpec, path: str, run: Run) -> StagedLoad:
    start = utc_now()
    frame, obs, file_name = prepare_load(wh, spec, path, run, now=start)
    return wh.stage_snapshot(spec, frame, run, file_name, obs, start)


def load_extract(wh: Warehouse, spec: TableSpec, path: str, run: Run) -> int:
    """Load one extract file as the new snapshot of its raw table; returns the load id."""
    return wh.commit_snapshot(stage_extract(wh, spec, path, run))


def routed_files(spark: SparkSession, folder: str, specs=ALL_SPECS, extension: str | tuple[str, ...] = FORMATS):
    """(file name, path, spec) of every loadable file, in file-name order."""
    files = list_files(spark, folder, extension)
    tables = tables_for_files([name for name, _ in files], specs)
    out = [(name, path, tables[name]) for name, path in files if tables[name] is not None]
    return sorted(out, key=lambda t: t[0].lower())


def ingest(
    wh: Warehouse,
    folder: str,
    pipeline_name: str = DEFAULT_PIPELINE,
    run_id: str | None = None,
    specs=ALL_SPECS,
    extension: str | tuple[str, ...] = FORMATS,
) -> DataFrame:
    """Load every routed extract of ``folder``, whatever its format; returns this run's load records."""
    run = wh.begin_run(pipeline_name, run_id)
    current = None
    try:
        for name, path, s in routed_files(wh.spark, folder, specs, extension):
            current = name
            load_extract(wh, s, path, run)
        wh.finish_run(run)
    except Exception as exc:
        where = f"loading {current}: " if current else ""
        wh.fail_run(run, f"{where}{exc}")
        raise
    return run_loads(wh, run.run_id)


def run_loads(wh: Warehouse, run_id: str) -> DataFrame:
    return wh.table_loads().where(F.col("pipeline_run_id") == run_id).select(*LOAD_AUDIT_COLUMNS)
