"""Each building block of the loader and the checks, run over an extract folder.

These jobs expose one step of the pipeline at a time (a parse, a cleaning
rule, a single referential check, one audit event) as a DataFrame over the
real extracts, for inspecting and testing a step in isolation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.literal import literal_frame
from ledgerlake.functions.parse import parse_date, parse_rate
from ledgerlake.functions.text import clean_code as _clean_code
from ledgerlake.functions.text import clean_text as _clean_text
from ledgerlake.operators import quality
from ledgerlake.operators.lineage import apply_defaults, ntz_literal, with_lineage
from ledgerlake.operators.reshape import date_columns, unpivot_months
from ledgerlake.plans import frames
from ledgerlake.plans.ingest import DEFAULT_PIPELINE, ingest, routed_files
from ledgerlake.plans.jobs import load_table, new_warehouse
from ledgerlake.plans.warehouse import utc_now
from ledgerlake.specs import (
    COVERAGES,
    CUSTOMER,
    FOREIGN_KEYS,
    FX_AVG_RATE,
    SALES_BUDGET,
    STAGED_SPECS,
    TRANSACTION,
    TRANSACTIONLINE,
)

# ------------------------------------------------------------ loading steps


def schema_conform(spark: SparkSession, folder: str) -> DataFrame:
    """The transaction-header extract bound by name and typed as its raw table."""
    return frames.raw(spark, folder, TRANSACTION)


def identity_column(spark: SparkSession, folder: str) -> DataFrame:
    """The budget extract with dense ids 1..n in extract row order."""
    return frames.raw(spark, folder, SALES_BUDGET)


def column_default(spark: SparkSession, folder: str) -> DataFrame:
    """The customer extract with the omitted ingestion time filled with the load time."""
    return apply_defaults(frames.raw(spark, folder, CUSTOMER), utc_now())


def lineage_stamp(spark: SparkSession, folder: str) -> DataFrame:
    """The customer extract stamped with a run id, one load time and its file name."""
    return with_lineage(frames.raw(spark, folder, CUSTOMER), "lineage-run", utc_now(), f"{CUSTOMER.extract}.parquet")


def date_column_select(spark: SparkSession, folder: str) -> DataFrame:
    """The FX sheet's month columns and the month-end date each header names."""
    cols = date_columns(frames.extract(spark, folder, FX_AVG_RATE))
    return literal_frame(spark, cols, "column_name string, rate_date date")


def fx_unpivot(spark: SparkSession, folder: str) -> DataFrame:
    """The FX sheet unpivoted: one row per pair and month with the raw cell text."""
    return unpivot_months(frames.extract(spark, folder, FX_AVG_RATE), value_col="raw_rate")


def strict_date_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction dates parsed day first; an invalid date fails the job."""
    t = frames.extract(spark, folder, TRANSACTION)
    return t.select(
        "transaction_nsid",
        F.col("transaction_date").alias("transaction_date_text"),
        parse_date("transaction_date").alias("transaction_date"),
    )


def lenient_numeric_cast(spark: SparkSession, folder: str) -> DataFrame:
    """FX cells parsed as rates of 8 decimals; text that is no number gives NULL."""
    cells = unpivot_months(frames.extract(spark, folder, FX_AVG_RATE), value_col="raw_rate")
    return cells.select("original_currency", "target_currency", "rate_date", "raw_rate",
                        parse_rate("raw_rate").alias("avg_rate"))


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    """Customer names and tiers before and after trimming spaces and blanking empties."""
    c = frames.extract(spark, folder, CUSTOMER)
    return c.select(
        "customer_nsid", "customer_name", _clean_text("customer_name").alias("clean_customer_name"),
        "customer_tier", _clean_text("customer_tier").alias("clean_customer_tier"),
    )


def clean_code(spark: SparkSession, folder: str) -> DataFrame:
    """Line currency codes before and after cleaning and upper-casing."""
    lines = frames.extract(spark, folder, TRANSACTIONLINE)
    return lines.select(
        "transaction_nsid", "transaction_line_nsid", "foreign_currency",
        _clean_code("foreign_currency").alias("clean_foreign_currency"),
    )


def snapshot_replace(spark: SparkSession, folder: str) -> DataFrame:
    """The line extract loaded twice into one table; the table holds the second snapshot only."""
    wh = load_table(spark, folder, TRANSACTIONLINE.entity)
    load_table(spark, folder, TRANSACTIONLINE.entity, wh)
    t = spark.table(wh.table(TRANSACTIONLINE.raw))
    return t.groupBy("pipeline_run_id").agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
        F.lit(TRANSACTIONLINE.raw).alias("table_name"), "row_count",
        F.lit(wh.table_loads().count()).cast("bigint").alias("loads"),
    )


def load_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Per extract: source rows, rows produced by the load plan and rows stored for the run."""
    wh = new_warehouse(spark, "reconcile")
    ingest(wh, folder, DEFAULT_PIPELINE)
    loads = wh.table_loads()
    runs = loads.select("pipeline_run_id").distinct()
    stored = [
        spark.table(wh.table(s.raw)).join(runs, "pipeline_run_id").agg(
            F.count(F.lit(1)).cast("bigint").alias("stored_row_count")
        ).select(F.lit(s.raw).alias("table_name"), "stored_row_count")
        for s in wh.specs
    ]
    return loads.select("table_name", "source_row_count", "loaded_row_count").join(
        quality.union_all(stored), "table_name"
    )


# ------------------------------------------------------------- audit steps


def run_begin(spark: SparkSession, folder: str) -> DataFrame:
    """A run recorded as begun, beside the extracts it is about to load.

    One row per routed extract: the run's recorded id, name, start time and
    status (RUNNING), the extract's raw table, and its source row count
    counted from the extract.
    """
    wh = new_warehouse(spark, "run_begin")
    wh.begin_run(DEFAULT_PIPELINE)
    run = wh.pipeline_runs().first()  # the one run of this new warehouse
    counts = quality.union_all([
        frames.extract(spark, folder, s).agg(F.count(F.lit(1)).cast("bigint").alias("source_row_count"))
        .select(F.lit(s.raw).alias("table_name"), "source_row_count")
        for _name, _path, s in routed_files(spark, folder)
    ])
    return counts.select(
        F.lit(run["pipeline_run_id"]).alias("pipeline_run_id"),
        F.lit(run["pipeline_name"]).alias("pipeline_name"),
        ntz_literal(run["start_time"]).alias("start_time"),
        F.lit(run["status"]).alias("status"),
        "table_name",
        "source_row_count",
    )


def run_success(spark: SparkSession, folder: str) -> DataFrame:
    """The run record after a successful ingestion of the folder."""
    wh = new_warehouse(spark, "run_success")
    ingest(wh, folder, DEFAULT_PIPELINE)
    return wh.pipeline_runs()


def table_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The load records of one ingestion of the folder."""
    wh = new_warehouse(spark, "table_load_audit")
    ingest(wh, folder, DEFAULT_PIPELINE)
    return wh.table_loads()


def ingest_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Every extract of the folder loaded in one audited run; one row per table loaded."""
    return ingest(new_warehouse(spark, "ingest_directory"), folder, DEFAULT_PIPELINE)


# ------------------------------------------------------------ catalog steps


def create_tables(spark: SparkSession, folder: str) -> DataFrame:
    """A new warehouse's tables (raw, audit and base), then filled by one ingestion.

    Row counts per table after the extracts are loaded into the created
    tables: raw tables hold their extracts, the audit tables one run's
    events and loads, and base tables stay empty until published.
    """
    wh = new_warehouse(spark, "create_tables")
    ingest(wh, folder, DEFAULT_PIPELINE)
    return wh.row_counts()


def list_staging_views(spark: SparkSession, folder: str) -> DataFrame:
    """After one ingestion, the schema's objects whose names start with stg_, sorted."""
    wh = new_warehouse(spark, "list_views")
    ingest(wh, folder, DEFAULT_PIPELINE)
    wh.create_staging_views()
    return wh.list_tables("stg_")


# ------------------------------------------------------------- key checks


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of every staging view."""
    return quality.union_all([
        quality.row_count(frames.staged(spark, folder, s)).select(F.lit(s.stg).alias("table_name"), "row_count")
        for s in STAGED_SPECS
    ])


def null_key_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with a NULL key column in every staging view."""
    return quality.union_all([
        quality.null_key_count(frames.staged(spark, folder, s), s.key).select(
            F.lit(s.stg).alias("table_name"), "null_key_count")
        for s in STAGED_SPECS
    ])


# --------------------------------------------------- referential checks


def _rule(no: int):
    r = next(r for r in FOREIGN_KEYS if r.check_no == no)

    def job(spark: SparkSession, folder: str) -> DataFrame:
        child = frames.staged(spark, folder, r.child)
        parent = frames.staged(spark, folder, r.parent)
        return quality.orphan_count(child, parent, r.child_keys, r.parent_keys)

    job.__doc__ = f"{r.name}: child rows whose non-NULL key has no parent row."
    return job


lines_missing_transactions = _rule(1)
lines_missing_items = _rule(2)
transactions_missing_customers = _rule(3)
items_missing_categories = _rule(4)
items_missing_patterns = _rule(5)
transactions_missing_subsidiaries = _rule(6)
budgets_missing_subsidiaries = _rule(7)


def _coverage(no: int, detail: bool):
    c = next(c for c in COVERAGES if c.check_no == no)

    def job(spark: SparkSession, folder: str) -> DataFrame:
        child = frames.staged(spark, folder, c.child)
        fx = frames.staged(spark, folder, FX_AVG_RATE)
        if detail:
            return quality.uncovered_values(child, c.column, fx, c.target).withColumnRenamed(
                "currency", c.column).orderBy(c.column)
        return quality.uncovered_count(child, c.column, fx, c.target)

    job.__doc__ = f"{c.name}: distinct currencies with no rate to {c.target}" + (", listed." if detail else ", counted.")
    return job


line_currencies_missing_fx = _coverage(8, False)
budget_currencies_missing_fx = _coverage(9, False)
line_currencies_missing_fx_detail = _coverage(8, True)
budget_currencies_missing_fx_detail = _coverage(9, True)


__all__ = [n for n in dir() if not n.startswith("_")]
