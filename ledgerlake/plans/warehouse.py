"""A warehouse of Parquet tables with all-or-nothing snapshot replacement.

Layout under the warehouse root (shared storage):

    data/<table>/load=<id>/          one folder per load attempt
    audit/pipeline_run/gen=<k>/      append-only run events
    audit/table_load/gen=<k>/        append-only load records (the commits)
    base/<entity>/gen=<k>/           published base tables

Every raw table is an external catalog table whose location is the folder of
its newest *committed* load.  A load writes a new folder, reconciles the
stored row count, appends its load record (the commit point), and only then
points the table at the new folder.  A failure before the record leaves the
table on its previous snapshot; an uncommitted folder is never served.
``open`` rebuilds the catalog from the load records, which also repairs a
crash between the record and the location switch.  A single writer per
warehouse is assumed.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.literal import literal_frame
from ledgerlake.operators.staging import view_sql
from ledgerlake.specs import ALL_SPECS, LINEAGE_DDL, STAGED_SPECS, TableSpec

RUN_EVENT_DDL = (
    "pipeline_run_id string, pipeline_name string, start_time timestamp_ntz, end_time timestamp_ntz, "
    "status string, error_message string, event_seq bigint"
)
TABLE_LOAD_DDL = (
    "table_load_id bigint, pipeline_run_id string, table_name string, source_file_name string, "
    "source_row_count bigint, loaded_row_count bigint, start_time timestamp_ntz, end_time timestamp_ntz, "
    "status string, error_message string, data_path string"
)
AUDIT_TABLES = {"audit_pipeline_run": RUN_EVENT_DDL, "audit_table_load": TABLE_LOAD_DDL}

RUNNING, SUCCESS, FAILED = "RUNNING", "SUCCESS", "FAILED"


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class ReconcileError(ValueError):
    """Stored rows of a run differ from the rows the load produced."""


@dataclass(frozen=True)
class Run:
    run_id: str
    pipeline_name: str
    start_time: dt.datetime


@dataclass(frozen=True)
class StagedLoad:
    """A written but not yet committed snapshot."""

    spec: TableSpec
    run: Run
    path: str
    file_name: str
    source_row_count: int
    loaded_row_count: int
    start_time: dt.datetime


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, database: str, specs=ALL_SPECS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self.specs = tuple(specs)
        self._next_load_id: int | None = None  # single writer: tracked after the first read

    # ------------------------------------------------------------ files

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _latest_gen(self, folder: str) -> int:
        fs, p = self._fs(folder)
        if not fs.exists(p):
            return 0
        gens = [
            int(s.getPath().getName().split("=", 1)[1])
            for s in fs.listStatus(p)
            if s.isDirectory() and s.getPath().getName().startswith("gen=")
        ]
        return max(gens, default=0)

    def _write_empty(self, path: str, ddl: str) -> None:
        """An empty table folder: the catalog holds the schema, so no files are needed."""
        fs, p = self._fs(path)
        if fs.exists(p):
            raise FileExistsError(path)
        fs.mkdirs(p)

    def _audit_path(self, name: str, gen: int | None = None) -> str:
        folder = f"{self.root}/audit/{name}"
        return f"{folder}/gen={self._latest_gen(folder) if gen is None else gen}"

    def table(self, name: str) -> str:
        return f"{_q(self.database)}.{_q(name)}"

    # ---------------------------------------------------------- catalog

    def create_tables(self, base: bool = True) -> "Warehouse":
        """Create the database and every raw, audit and base table if absent."""
        spark = self.spark
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_q(self.database)}")
        for name, ddl in AUDIT_TABLES.items():
            folder = f"{self.root}/audit/{name}"
            path = self._audit_path(name)
            fs, p = self._fs(path)
            if not fs.exists(p):
                self._write_empty(path, ddl)
            self._register(name, ddl, path)
        committed = self._committed_paths()
        for s in self.specs:
            ddl = s.ddl()
            path = committed.get(s.raw)
            if path is None:
                path = f"{self.root}/data/{s.raw}/empty"
                fs, p = self._fs(path)
                if not fs.exists(p):
                    self._write_empty(path, ddl)
            self._register(s.raw, ddl, path)
            if base:
                bfolder = f"{self.root}/base/{s.entity}"
                bpath = f"{bfolder}/gen={self._latest_gen(bfolder)}"
                fs, p = self._fs(bpath)
                if not fs.exists(p):
                    self._write_empty(bpath, ddl)
                self._register(s.base, s.ddl(with_lineage=s.base_lineage), bpath)
        return self

    def _register(self, name: str, ddl: str, path: str) -> None:
        t = self.table(name)
        if self.spark.catalog.tableExists(f"{self.database}.{name}"):
            self.spark.sql(f"ALTER TABLE {t} SET LOCATION '{path}'")
        else:
            self.spark.sql(f"CREATE TABLE {t} ({ddl}) USING parquet LOCATION '{path}'")

    @classmethod
    def open(cls, spark: SparkSession, root: str, database: str, specs=ALL_SPECS, base: bool = True) -> "Warehouse":
        """Register the warehouse's tables, each raw table on its newest committed load."""
        return cls(spark, root, database, specs).create_tables(base=base)

    def create_staging_views(self, specs=STAGED_SPECS) -> list[str]:
        names = []
        for s in specs:
            self.spark.sql(view_sql(s, self.database))
            names.append(s.stg)
        return names

    def list_tables(self, prefix: str = "") -> DataFrame:
        """Names of the schema's tables and views starting with the literal ``prefix``, sorted."""
        names = sorted({t.name for t in self.spark.catalog.listTables(self.database) if t.name.startswith(prefix)})
        return literal_frame(self.spark, [(n,) for n in names], "table_name string")

    def objects(self) -> DataFrame:
        rows = sorted(
            (t.name, "VIEW" if (t.tableType or "").upper() == "VIEW" else "TABLE")
            for t in self.spark.catalog.listTables(self.database)
            if not t.isTemporary
        )
        return literal_frame(self.spark, rows, "object_name string, object_type string")

    def table_names(self) -> list[str]:
        return sorted(
            t.name
            for t in self.spark.catalog.listTables(self.database)
            if not t.isTemporary and (t.tableType or "").upper() != "VIEW"
        )

    def row_counts(self, names=None) -> DataFrame:
        """One row per table: table_name, row_count (one aggregate per table, unioned)."""
        names = names if names is not None else self.table_names()
        parts = [
            self.spark.table(self.table(n)).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
            .select(F.lit(n).alias("table_name"), "row_count")
            for n in names
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def truncate_all(self) -> DataFrame:
        """Empty every table, audit tables included, keeping definitions and views.

        External tables cannot be truncated in place, so each table is pointed
        at a new empty folder; audit tables move to a new generation, so a
        reopened warehouse sees them empty too.
        """
        for name in self.table_names():
            ddl = self._ddl_of(name)
            path = self._new_generation(name) or f"{self.root}/data/{name}/empty-{uuid.uuid4().hex[:12]}"
            self._write_empty(path, ddl)
            self.spark.sql(f"ALTER TABLE {self.table(name)} SET LOCATION '{path}'")
        self._next_load_id = None
        return self.row_counts()

    def _new_generation(self, name: str) -> str | None:
        """The next folder of an audit or base table; None for raw tables, whose folders the audit names."""
        base = {s.base: s.entity for s in self.specs}
        if name not in AUDIT_TABLES and name not in base:
            return None
        folder = f"{self.root}/audit/{name}" if name in AUDIT_TABLES else f"{self.root}/base/{base[name]}"
        return f"{folder}/gen={self._latest_gen(folder) + 1}"

    def drop_all(self) -> DataFrame:
        """Drop every table of the schema; views stay defined.

        Audit and base tables move to a new, empty generation first, so tables
        that are created again do not serve the dropped data.
        """
        for name in self.table_names():
            path = self._new_generation(name)
            if path:
                self._write_empty(path, self._ddl_of(name))
            self.spark.sql(f"DROP TABLE IF EXISTS {self.table(name)}")
        self._next_load_id = None
        return self.objects()

    def _ddl_of(self, name: str) -> str:
        if name in AUDIT_TABLES:
            return AUDIT_TABLES[name]
        return self.spark.table(self.table(name)).schema.simpleString()[len("struct<"):-1].replace(":", " ")

    # ------------------------------------------------------------ audit

    def _append(self, name: str, rows: list[tuple]) -> None:
        df = literal_frame(self.spark, rows, AUDIT_TABLES[name])
        df.coalesce(1).write.mode("append").parquet(self._audit_path(name))
        self.spark.catalog.refreshTable(f"{self.database}.{name}")

    def begin_run(self, pipeline_name: str, run_id: str | None = None, now: dt.datetime | None = None) -> Run:
        run = Run(run_id or str(uuid.uuid4()), pipeline_name, now or utc_now())
        self._append("audit_pipeline_run", [(run.run_id, pipeline_name, run.start_time, None, RUNNING, None, time.time_ns())])
        return run

    def finish_run(self, run: Run, now: dt.datetime | None = None) -> None:
        self._append("audit_pipeline_run", [
            (run.run_id, run.pipeline_name, run.start_time, now or utc_now(), SUCCESS, None, time.time_ns())
        ])

    def fail_run(self, run: Run, error: BaseException | str, now: dt.datetime | None = None) -> None:
        msg = str(error) or type(error).__name__
        self._append("audit_pipeline_run", [
            (run.run_id, run.pipeline_name, run.start_time, now or utc_now(), FAILED, msg, time.time_ns())
        ])

    def pipeline_runs(self) -> DataFrame:
        """Current state of every run: its latest event."""
        ev = self.spark.table(self.table("audit_pipeline_run"))
        latest = ev.groupBy("pipeline_run_id").agg(
            F.max_by(F.struct("pipeline_name", "start_time", "end_time", "status", "error_message"), "event_seq").alias("e")
        )
        return latest.select(
            "pipeline_run_id",
            "e.pipeline_name",
            "e.start_time",
            "e.end_time",
            "e.status",
            "e.error_message",
        )

    def table_loads(self) -> DataFrame:
        return self.spark.table(self.table("audit_table_load")).drop("data_path")

    def _committed_paths(self) -> dict[str, str]:
        path = self._audit_path("audit_table_load")
        fs, p = self._fs(path)
        if not fs.exists(p):
            return {}
        loads = self.spark.read.schema(TABLE_LOAD_DDL).parquet(path).where(F.col("status") == SUCCESS)
        latest = loads.groupBy("table_name").agg(F.max_by("data_path", "table_load_id").alias("p"))
        return {r["table_name"]: r["p"] for r in latest.collect()}

    def loaded_rows_before(self, table_name: str) -> int:
        """Rows committed by all earlier loads of a table (identity continuation)."""
        loads = self.spark.table(self.table("audit_table_load")).where(
            (F.col("table_name") == table_name) & (F.col("status") == SUCCESS)
        )
        return int(loads.agg(F.coalesce(F.sum("loaded_row_count"), F.lit(0))).first()[0])

    # ----------------------------------------------------------- loads

    def stage_snapshot(
        self,
        spec: TableSpec,
        frame: DataFrame,
        run: Run,
        file_name: str,
        source_obs: Observation,
        start_time: dt.datetime,
    ) -> StagedLoad:
        """Write a new snapshot folder and reconcile it; the table is not switched yet."""
        path = f"{self.root}/data/{spec.raw}/load={uuid.uuid4().hex}"
        out_obs = Observation(f"loaded_{uuid.uuid4().hex[:8]}")
        observed = frame.observe(out_obs, F.count(F.lit(1)).alias("n"))
        observed.write.mode("errorifexists").parquet(path)
        transformed = int(out_obs.get["n"])
        source = int(source_obs.get["n"])
        stored = self.spark.read.parquet(path).where(F.col("pipeline_run_id") == run.run_id).count()
        if stored != transformed:
            raise ReconcileError(
                f"{spec.raw}: {stored} rows stored for run {run.run_id}, {transformed} produced"
            )
        return StagedLoad(spec, run, path, file_name, source, transformed, start_time)

    def commit_snapshot(self, staged: StagedLoad, now: dt.datetime | None = None) -> int:
        """Append the load record (the commit), then serve the new folder."""
        return self.commit_snapshots([staged], now)[0]

    def commit_snapshots(self, loads_staged: list[StagedLoad], now: dt.datetime | None = None) -> list[int]:
        """Commit several tables together: their records are one file, so either all of them count or none."""
        if self._next_load_id is None:
            loads = self.spark.table(self.table("audit_table_load"))
            self._next_load_id = int(loads.agg(F.coalesce(F.max("table_load_id"), F.lit(0))).first()[0]) + 1
        ids = list(range(self._next_load_id, self._next_load_id + len(loads_staged)))
        self._append("audit_table_load", [(
            i, staged.run.run_id, staged.spec.raw, staged.file_name, staged.source_row_count,
            staged.loaded_row_count, staged.start_time, now or utc_now(), SUCCESS, None, staged.path,
        ) for i, staged in zip(ids, loads_staged)])
        self._next_load_id = ids[-1] + 1
        for staged in loads_staged:
            self.spark.sql(f"ALTER TABLE {self.table(staged.spec.raw)} SET LOCATION '{staged.path}'")
        return ids

    def publish_base(self, specs=None) -> DataFrame:
        """Replace each base table with the rows of its staging view, or of its raw table where it has no view."""
        names = []
        for s in specs or self.specs:
            folder = f"{self.root}/base/{s.entity}"
            path = f"{folder}/gen={self._latest_gen(folder) + 1}"
            rows = self.spark.table(self.table(s.stg if s.staged else s.raw))
            rows.select(*[c.name for c in s.base_columns]).write.mode("errorifexists").parquet(path)
            self.spark.sql(f"ALTER TABLE {self.table(s.base)} SET LOCATION '{path}'")
            names.append(s.base)
        return self.row_counts(names)


__all__ = ["Warehouse", "Run", "StagedLoad", "ReconcileError", "utc_now", "LINEAGE_DDL"]
