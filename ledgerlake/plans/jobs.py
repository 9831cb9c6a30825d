"""End-to-end warehouse jobs: ingest, load one table, stage, check, reset.

Each job creates its own warehouse under the shared checkpoint folder and a
catalog database of its own, so jobs never see each other's tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import profiling, quality
from ledgerlake.plans.ingest import DEFAULT_PIPELINE, ingest, load_extract
from ledgerlake.plans.quarantine import load_with_quarantine
from ledgerlake.plans.warehouse import Warehouse
from ledgerlake.session import scratch_path
from ledgerlake.sources.extracts import extract_path
from ledgerlake.sources.routing import route_sources
from ledgerlake.specs import COVERAGES, FOREIGN_KEYS, STAGED_SPECS, spec as spec_of


def new_warehouse(spark: SparkSession, name: str = "warehouse") -> Warehouse:
    db = f"ll_{name}_{uuid.uuid4().hex[:10]}"
    return Warehouse.open(spark, scratch_path(spark, name), db)


def load_table(spark: SparkSession, folder: str, entity: str, wh: Warehouse | None = None) -> Warehouse:
    wh = wh or new_warehouse(spark, f"load_{entity}")
    s = spec_of(entity)
    run = wh.begin_run(f"load_{entity}")
    try:
        load_extract(wh, s, extract_path(folder, s), run)
    except Exception as exc:
        wh.fail_run(run, exc)
        raise
    wh.finish_run(run)
    return wh


def _loader(entity: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        wh = load_table(spark, folder, entity)
        return spark.table(wh.table(spec_of(entity).raw))

    job.__name__ = f"load_{entity}"
    job.__doc__ = f"Load the {entity} extract into raw_{entity} as a new audited snapshot."
    return job


def _stager(entity: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        wh = load_table(spark, folder, entity)
        s = spec_of(entity)
        wh.create_staging_views([s])
        return spark.table(wh.table(s.stg))

    job.__name__ = f"stg_{entity}"
    job.__doc__ = f"Load the {entity} extract and serve it through its staging view."
    return job


load_customer = _loader("customer")
load_item = _loader("item")
load_item_category = _loader("item_category")
load_item_pattern = _loader("item_pattern")
load_subsidiary = _loader("subsidiary")
load_sales_budget = _loader("sales_budget")
load_transaction = _loader("transaction")
load_transactionline = _loader("transactionline")
load_deleted_records = _loader("deleted_records")
load_user_rls = _loader("user_rls")
load_fx_avg_rate = _loader("fx_avg_rate")

stg_customer = _stager("customer")
stg_deleted_records = _stager("deleted_records")
stg_fx_avg_rate = _stager("fx_avg_rate")
stg_item = _stager("item")
stg_item_category = _stager("item_category")
stg_item_pattern = _stager("item_pattern")
stg_sales_budget = _stager("sales_budget")
stg_subsidiary = _stager("subsidiary")
stg_transaction = _stager("transaction")
stg_transactionline = _stager("transactionline")


def ingest_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Load every extract of ``folder`` into a new warehouse; one audit row per table."""
    wh = new_warehouse(spark, "ingest")
    return ingest(wh, folder, DEFAULT_PIPELINE)


def source_routing(spark: SparkSession, folder: str) -> DataFrame:
    """The extract files of ``folder`` with the raw table each loads into, or skip."""
    return route_sources(spark, folder)


def staged_checks(wh: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Key profile and relationship report over the warehouse's staging views.

    The views are found by listing the schema for the literal prefix stg_;
    views without a configured key are skipped.
    """
    spark = wh.spark
    listed = [r["table_name"] for r in wh.list_tables("stg_").collect()]
    by_view = {s.stg: s for s in STAGED_SPECS}
    views = {n: spark.table(wh.table(n)) for n in listed if n in by_view}
    profile = quality.key_profile(views, {n: by_view[n].key for n in views})
    entities = {by_view[n].entity: df for n, df in views.items()}
    report = quality.relationship_report(entities, entities["fx_avg_rate"], FOREIGN_KEYS, COVERAGES)
    return profile, report


def nightly_load_and_check(spark: SparkSession, folder: str, wh: Warehouse | None = None,
                           run_id: str | None = None) -> DataFrame:
    """Ingest every extract, define the staging views, profile keys and report relationships.

    The key profile is written as a result table next to the warehouse; the
    relationship report is returned.  Failing checks never fail the run.
    """
    wh = wh or new_warehouse(spark, "nightly")
    ingest(wh, folder, "nightly_load_and_check", run_id)
    wh.create_staging_views()
    profile, report = staged_checks(wh)
    results = f"{wh.root}/results/{uuid.uuid4().hex[:12]}"
    profile.write.parquet(f"{results}/key_profile")
    report.write.parquet(f"{results}/relationship_report")
    return spark.read.parquet(f"{results}/relationship_report")


def load_text_with_quarantine(spark: SparkSession, path: str, entity: str) -> DataFrame:
    """Load a text extract into its raw table, bad lines into quarantine; the number of lines of each outcome."""
    wh = new_warehouse(spark, f"quarantine_{entity}")
    run = wh.begin_run(f"load_{entity}")
    try:
        found = load_with_quarantine(wh, spec_of(entity), path, run)
    except Exception as exc:
        wh.fail_run(run, exc)
        raise
    wh.finish_run(run)
    return found


def truncate_all(spark: SparkSession, folder: str) -> DataFrame:
    """After one ingestion with staging views, empty every table; row counts are all 0."""
    wh = new_warehouse(spark, "truncate")
    ingest(wh, folder)
    wh.create_staging_views()
    return wh.truncate_all()


def drop_all(spark: SparkSession, folder: str) -> DataFrame:
    """After one ingestion with staging views, drop every table; the views remain listed."""
    wh = new_warehouse(spark, "drop")
    ingest(wh, folder)
    wh.create_staging_views()
    return wh.drop_all()


def load_base_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest, stage, and publish each entity into its unprefixed base table."""
    wh = new_warehouse(spark, "base")
    ingest(wh, folder)
    wh.create_staging_views()
    return wh.publish_base()


def base_layer_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every entity into its base table and describe the filled columns: type, declared length, rows, filled rows."""
    wh = new_warehouse(spark, "dictionary")
    ingest(wh, folder)
    wh.create_staging_views()
    wh.publish_base()
    return profiling.column_dictionary({s.base: (spark.table(wh.table(s.base)), s.base_columns) for s in wh.specs})


def ingest_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Load a landing folder as the source system fills it: Parquet and text extracts, with or without the erp_ prefix."""
    return ingest(new_warehouse(spark, "text_folder"), folder)


def run_history(wh: Warehouse) -> DataFrame:
    return wh.pipeline_runs()


def table_load_history(wh: Warehouse) -> DataFrame:
    return wh.table_loads()


__all__ = [n for n in dir() if not n.startswith("_")]
