"""An append-only per-key changelog written by streaming micro-batches.

Each micro-batch appends its updated rows tagged with the batch id, after
which a commit marker row for the batch is appended.  A batch that already
has a marker is skipped when replayed after a restart; a batch that died
before its marker is rewritten under a fresh folder and the orphaned rows are
ignored because reads only take rows of committed batches.  The current
table is the newest committed row per key.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.literal import literal_frame
MARKER_DDL = "batch_id bigint, part string"


class KeyedChangelog:
    def __init__(self, spark: SparkSession, root: str, keys):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(p)

    def _markers(self) -> DataFrame | None:
        path = f"{self.root}/_commits"
        return self.spark.read.schema(MARKER_DDL).parquet(path) if self._exists(path) else None

    def append(self, batch: DataFrame, batch_id: int) -> None:
        markers = self._markers()
        if markers is not None and not markers.where(F.col("batch_id") == batch_id).isEmpty():
            return
        part = f"batch={batch_id}-{uuid.uuid4().hex[:8]}"
        batch.withColumn("__batch_id", F.lit(batch_id).cast("bigint")).write.parquet(f"{self.root}/rows/{part}")
        literal_frame(self.spark, [(batch_id, part)], MARKER_DDL).write.mode("append").parquet(
            f"{self.root}/_commits"
        )

    def latest(self) -> DataFrame:
        markers = self._markers()
        if markers is None:
            raise RuntimeError(f"no committed batches under {self.root}")
        parts = [r["part"] for r in markers.select("part").distinct().collect()]
        rows = self.spark.read.parquet(*[f"{self.root}/rows/{p}" for p in parts])
        value_cols = [c for c in rows.columns if c not in self.keys and c != "__batch_id"]
        newest = rows.groupBy(*self.keys).agg(
            F.max_by(F.struct(*value_cols), "__batch_id").alias("__v")
        )
        return newest.select(*self.keys, *[F.col(f"__v.{c}").alias(c) for c in value_cols])
