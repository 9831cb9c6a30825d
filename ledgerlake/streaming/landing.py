"""Loading extracts as they land in a folder.

An extract is a file, or a folder of part files that appears complete (written
elsewhere and renamed, say).  The binary-file stream source lists new files
(only their paths are read, never their contents through the stream); the
extracts of a micro-batch are loaded one by one, oldest first, exactly as a
batch ingestion loads them, each under its own run.  The run id is derived from
the extract's path and the micro-batch, and an extract whose run already
committed a load is skipped, so a restart never loads one twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.plans.ingest import load_extract
from ledgerlake.plans.warehouse import Warehouse
from ledgerlake.sources.routing import _fs, table_for_file

PIPELINE = "extract_landing_stream"


def _run_id(batch_id: int, path: str) -> str:
    return str(uuid.uuid5(uuid.NAMESPACE_URL, f"{batch_id}:{path}"))


def ingest_landing(wh: Warehouse, landing: str, checkpoint: str, extension: str = "parquet") -> None:
    """Process every extract that landed since the last checkpoint, then stop."""
    spark: SparkSession = wh.spark
    fs, folder = _fs(spark, landing)
    # A part file stands for the extract that lies directly in the landing folder.
    levels = fs.makeQualified(folder).toString().count("/") + 2
    files = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("pathGlobFilter", f"*.{extension}")
        .load(f"{landing.rstrip('/')}/*.{extension}")
        .select(F.substring_index("path", "/", levels).alias("path"), "modificationTime")
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        extracts = batch.groupBy("path").agg(F.max("modificationTime").alias("landed"))
        for row in extracts.orderBy("landed", "path").collect():
            path = row["path"]
            name = path.rsplit("/", 1)[-1]
            s = table_for_file(name, wh.specs)
            if s is None:
                continue
            run_id = _run_id(batch_id, path)
            done = wh.table_loads().where(F.col("pipeline_run_id") == run_id)
            if not done.isEmpty():
                continue
            run = wh.begin_run(PIPELINE, run_id)
            try:
                load_extract(wh, s, path, run)
            except Exception as exc:
                wh.fail_run(run, f"loading {name}: {exc}")
                raise
            wh.finish_run(run)

    q = (
        files.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def landing_summary(wh: Warehouse) -> DataFrame:
    """Per raw table: audited loads and rows now stored."""
    loads = wh.table_loads().groupBy("table_name").agg(F.count(F.lit(1)).cast("bigint").alias("loads"))
    counts = wh.row_counts([s.raw for s in wh.specs])
    return loads.join(counts, "table_name").select("table_name", "loads", "row_count")
