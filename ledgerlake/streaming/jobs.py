"""Structured Streaming jobs over extract change feeds.

Each job reads extract files as a stream (the Parquet file source records
which files each micro-batch consumed in its checkpoint), cleans rows as the
staging views do, and writes through ``foreachBatch`` into a store whose
commits carry the batch id, so a batch replayed after a restart is skipped
and a stop between any two batches resumes with the same final result.
State and progress live under the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.conform import conform
from ledgerlake.operators.staging import stage
from ledgerlake.plans.current_store import CurrentStore
from ledgerlake.session import scratch_path
from ledgerlake.specs import DELETED_RECORDS, TRANSACTION, TRANSACTIONLINE, TableSpec
from ledgerlake.streaming.changelog import KeyedChangelog


def read_extract_stream(
    spark: SparkSession, folder: str, spec: TableSpec, files_per_batch: int | None = None
) -> DataFrame:
    """The extract of one entity in ``folder`` as a stream of staged rows.

    Extracts named ``erp_<entity>.parquet``, or that name followed by ``.``, ``_``
    or ``-`` and a part label, are picked up as they appear (so the header
    feed never picks up the line feed); each is a file or a folder of part
    files.  The schema is taken from the files already present.  A micro-batch
    takes all files that have arrived, or at most ``files_per_batch`` of them.
    """
    extracts = f"{folder.rstrip('/')}/{{{spec.extract}.parquet,{spec.extract}[._-]*.parquet}}"
    reader = spark.readStream.schema(spark.read.parquet(extracts).schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return stage(conform(reader.parquet(extracts), spec), spec)


def _run(query_writer, checkpoint: str):
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def upsert_lines(spark: SparkSession, folder: str, store_root: str, checkpoint: str) -> CurrentStore:
    """Keep the current line table up to date from the line feed (newest version wins)."""
    store = CurrentStore(spark, store_root, TRANSACTIONLINE, source="line_feed")

    def apply(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch, batch_id)

    feed = read_extract_stream(spark, folder, TRANSACTIONLINE)
    _run(feed.writeStream.foreachBatch(apply), checkpoint)
    return store


def stream_line_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Current line table maintained from the line extract read as a stream."""
    root = scratch_path(spark, "stream_line_upsert")
    return upsert_lines(spark, folder, f"{root}/table", f"{root}/checkpoint").read()


def line_changes_by_day(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Changes and amounts per modification day and currency, late rows included.

    A stateful streaming aggregation without a watermark: no row is ever
    dropped as late; the state holds one row per (day, currency).
    """
    feed = read_extract_stream(spark, folder, TRANSACTIONLINE)
    agg = feed.groupBy(
        F.to_date("transaction_line_last_modified_date").alias("day"),
        F.col("foreign_currency").alias("currency"),
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("changes"),
        F.coalesce(F.sum("foreign_amount"), F.lit(0)).cast("decimal(28,2)").alias("amount"),
    )
    log = KeyedChangelog(spark, f"{root}/table", ("day", "currency"))
    _run(agg.writeStream.outputMode("update").foreachBatch(log.append), f"{root}/checkpoint")
    return log.latest()


def stream_line_changes_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Line changes and amounts per modification day and currency from the line feed."""
    return line_changes_by_day(spark, folder, scratch_path(spark, "stream_line_changes_by_day"))


_HEADER_FIELDS = [c.name for c in TRANSACTION.columns if c.name != "transaction_nsid"]


def active_transactions_stream(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Active transaction table from header changes and deletions streaming in.

    Both feeds become one stream of per-key events; a streaming aggregation
    keeps, per transaction, its newest header version and whether any
    deletion named it, so a deletion arriving before or after a change
    removes the transaction either way.
    """
    headers = read_extract_stream(spark, folder, TRANSACTION).where(F.col("transaction_nsid").isNotNull())
    deletions = read_extract_stream(spark, folder, DELETED_RECORDS).where(F.col("transaction_nsid").isNotNull())
    version = F.struct(
        F.col("transaction_last_modified_date").alias("_mod"), *[F.col(c) for c in _HEADER_FIELDS]
    )
    ev_h = headers.select("transaction_nsid", version.alias("hdr"), F.lit(False).alias("deleted"))
    ev_d = deletions.select(
        "transaction_nsid", F.lit(None).cast(ev_h.schema["hdr"].dataType).alias("hdr"), F.lit(True).alias("deleted")
    )
    state = ev_h.unionByName(ev_d).groupBy("transaction_nsid").agg(
        F.max("hdr").alias("hdr"), F.max("deleted").alias("deleted")
    )
    log = KeyedChangelog(spark, f"{root}/table", ("transaction_nsid",))
    _run(state.writeStream.outputMode("update").foreachBatch(log.append), f"{root}/checkpoint")
    latest = log.latest()
    return latest.where(~F.col("deleted") & F.col("hdr").isNotNull()).select(
        "transaction_nsid", *[F.col(f"hdr.{c}").alias(c) for c in _HEADER_FIELDS]
    ).select(*[c.name for c in TRANSACTION.columns])


def stream_apply_deletions(spark: SparkSession, folder: str) -> DataFrame:
    """Active transactions maintained from the header and deletion feeds."""
    return active_transactions_stream(spark, folder, scratch_path(spark, "stream_apply_deletions"))


__all__ = [
    "read_extract_stream",
    "upsert_lines",
    "stream_line_upsert",
    "line_changes_by_day",
    "stream_line_changes_by_day",
    "active_transactions_stream",
    "stream_apply_deletions",
]
