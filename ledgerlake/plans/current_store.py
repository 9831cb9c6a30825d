"""A current-version table maintained by idempotent, bucket-local merges.

Rows live in buckets by transaction-id range (``transaction_nsid`` divided
by ``bucket_width``).  Source ids grow with time, so a nightly increment or
a streaming micro-batch, which is mostly recent changes, touches a few
recent buckets; a merge rewrites only those buckets and carries every other
bucket's folder over unchanged.

Each merge writes the touched buckets to a new folder and then appends one
commit record holding the full bucket-to-folder manifest of the new
version (one small entry per bucket).  Readers take the newest committed
manifest.  A merge that dies before its record leaves the previous version
in force, and re-running it gives the same table because a merge keeps the
newest version per key.  A commit may carry a batch id so a streaming
micro-batch replayed after a restart is recognised and skipped.

Layout: ``<root>/v=<n>-<id>/bucket=<b>/`` data, ``<root>/_commits/`` records.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.literal import literal_frame
from ledgerlake.operators.current import current_table
from ledgerlake.specs import TableSpec

COMMIT_DDL = (
    "version bigint, batch_id bigint, source string, "
    "manifest array<struct<bucket:bigint,path:string>>"
)
DEFAULT_BUCKET_WIDTH = 100_000
WRITE_SPREAD = 16


class CurrentStore:
    def __init__(self, spark: SparkSession, root: str, spec: TableSpec, source: str = "merge",
                 bucket_width: int = DEFAULT_BUCKET_WIDTH):
        self.spark = spark
        self.root = root.rstrip("/")
        self.spec = spec
        self.source = source
        self.bucket_width = bucket_width

    @property
    def _ddl(self) -> str:
        return self.spec.ddl(with_lineage=False)

    def _bucket(self):
        return F.floor(F.col("transaction_nsid") / F.lit(self.bucket_width)).cast("bigint")

    def _commits(self) -> DataFrame | None:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(f"{self.root}/_commits")
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(p):
            return None
        return self.spark.read.schema(COMMIT_DDL).parquet(f"{self.root}/_commits")

    def head(self) -> tuple[int, dict[int, str]]:
        """The newest committed version and its bucket -> folder manifest."""
        commits = self._commits()
        if commits is None:
            return 0, {}
        row = commits.agg(F.max_by(F.struct("version", "manifest"), "version").alias("h")).first()["h"]
        if row is None:
            return 0, {}
        return int(row["version"]), {int(e["bucket"]): e["path"] for e in row["manifest"]}

    def committed_batch(self, batch_id: int) -> bool:
        commits = self._commits()
        return commits is not None and not commits.where(
            (F.col("batch_id") == batch_id) & (F.col("source") == self.source)
        ).isEmpty()

    def _read_paths(self, paths) -> DataFrame:
        if not paths:
            return literal_frame(self.spark, [], self._ddl)
        return self.spark.read.schema(self._ddl).parquet(*paths)

    def read(self) -> DataFrame:
        _, manifest = self.head()
        return self._read_paths(sorted(manifest.values()))

    def merge(self, increment: DataFrame, batch_id: int | None = None) -> int:
        """Merge rows (staged, any versions) into the table; returns the new version.

        Only the buckets the increment touches are read and rewritten; the
        list of touched buckets (at most one entry per bucket) is the only
        data brought to the driver.
        """
        if batch_id is not None and self.committed_batch(batch_id):
            return self.head()[0]
        version, manifest = self.head()
        cols = [c.name for c in self.spec.columns]
        # Rows with a NULL key are never current, so they touch no bucket.
        not_null = F.col(self.spec.key[0]).isNotNull()
        for k in self.spec.key[1:]:
            not_null = not_null & F.col(k).isNotNull()
        inc = increment.select(*cols).where(not_null).withColumn("bucket", self._bucket())
        touched = sorted(r[0] for r in inc.select("bucket").distinct().collect())
        if not touched:
            return version
        stored = self._read_paths([manifest[b] for b in touched if b in manifest]).select(*cols)
        merged = current_table(stored.unionByName(inc.drop("bucket")), self.spec).withColumn("bucket", self._bucket())
        folder = f"{self.root}/v={version + 1}-{uuid.uuid4().hex[:8]}"
        # A bucket is written by up to WRITE_SPREAD tasks (salted by line key), so one
        # heavy bucket neither lands on a single task nor explodes into tiny files.
        salt = F.pmod(F.xxhash64(*[F.col(k) for k in self.spec.key]), F.lit(WRITE_SPREAD))
        merged.repartition("bucket", salt).write.mode("errorifexists").partitionBy("bucket").parquet(folder)
        new_manifest = dict(manifest)
        for b in touched:
            new_manifest[b] = f"{folder}/bucket={b}"
        entries = [(int(b), p) for b, p in sorted(new_manifest.items())]
        literal_frame(
            self.spark, [(version + 1, batch_id, self.source, entries)], COMMIT_DDL
        ).write.mode("append").parquet(f"{self.root}/_commits")
        return version + 1
