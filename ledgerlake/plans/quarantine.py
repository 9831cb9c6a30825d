"""Loading a text extract that holds some bad lines.

Good lines become the new snapshot of the raw table; bad ones go, as read, to
a quarantine table beside it, each with the first reason that applies: it has
not as many fields as the header, a value does not convert, or a text is longer
than declared.  One pass writes both: the snapshot's folder is divided by
outcome, the raw table is served from the part that loaded and the quarantine
table from the others.  Both are replaced by the next load.
"""

from __future__ import annotations

import csv
import uuid
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.literal import literal_frame
from ledgerlake.operators.conform import bind_columns, converted, line_problem
from ledgerlake.operators.lineage import with_lineage
from ledgerlake.plans.warehouse import ReconcileError, Run, StagedLoad, Warehouse, utc_now
from ledgerlake.sources.extracts import parts_by_header
from ledgerlake.specs import LINEAGE_DDL, TableSpec

LOADED = "loaded"
OUTCOMES = (LOADED, "field count", "bad value", "too long")
_BROKEN = "_broken"
_OPTIONS = {"sep": ";", "quote": '"', "escape": '"', "mode": "PERMISSIVE", "columnNameOfCorruptRecord": _BROKEN,
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def judged_lines(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Every line of a text extract with its outcome, and the declared columns, typed, of those that load.

    Fields must not hold line breaks.  An empty field is null.
    """
    frames = []
    for header, files in sorted(parts_by_header(spark, path).items()):
        names = next(csv.reader([header], delimiter=_OPTIONS["sep"]))
        lines = spark.read.text(files).where(F.col("value") != header)
        schema = ", ".join(f"`{n}` string" for n in [*names, _BROKEN])
        fields = lines.select(F.col("value").alias("line"), F.from_csv("value", schema, _OPTIONS).alias("f")).select("line", "f.*")
        fields = fields.select("line", _BROKEN, *[F.when(F.col(f"`{n}`") != "", F.col(f"`{n}`")).alias(n) for n in names])
        source = bind_columns(fields.drop("line", _BROKEN), spec)
        outcome = F.when(F.col(_BROKEN).isNotNull(), "field count").otherwise(F.coalesce(line_problem(spec, names), F.lit(LOADED)))
        judged = fields.withColumn("outcome", outcome)
        good = F.col("outcome") == LOADED
        columns = [F.when(good, converted(F.col(f"`{source[c.name]}`"), c)) if c.name in source else F.lit(None).cast(c.dtype) for c in spec.columns]
        frames.append(judged.select(*[v.alias(c.name) for v, c in zip(columns, spec.columns)], F.when(~good, F.col("line")).alias("line"), "outcome"))
    if not frames:
        return literal_frame(spark, [], f"{spec.ddl(with_lineage=False)}, line string, outcome string")
    return reduce(DataFrame.unionByName, frames)


def load_with_quarantine(wh: Warehouse, spec: TableSpec, path: str, run: Run) -> DataFrame:
    """Load the good lines of a text extract, set the bad ones aside; one row per outcome with its number of lines."""
    if spec.wide_fx or spec.identity is not None:
        raise ValueError(f"{spec.extract}: lines of this extract do not stand for rows of its table")
    start = utc_now()
    file_name = path.rstrip("/").rsplit("/", 1)[-1]
    folder = f"{wh.root}/data/{spec.raw}/load={uuid.uuid4().hex}"
    counts = Observation(f"outcomes_{uuid.uuid4().hex[:8]}")
    rows = with_lineage(judged_lines(wh.spark, path, spec), run.run_id, start, file_name)
    rows = rows.observe(counts, *[F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES])
    rows.write.partitionBy("outcome").parquet(folder)
    found = {o: int(counts.get[o]) for o in OUTCOMES}
    good = f"{folder}/outcome={LOADED}"
    if not found[LOADED]:
        wh._write_empty(good, spec.ddl())
    stored = wh.spark.read.schema(spec.ddl()).parquet(good).count()
    if stored != found[LOADED]:
        raise ReconcileError(f"{spec.raw}: {stored} rows stored for run {run.run_id}, {found[LOADED]} good lines")
    wh.commit_snapshot(StagedLoad(spec, run, good, file_name, sum(found.values()), found[LOADED], start))
    serve_quarantine(wh, spec)
    return literal_frame(wh.spark, list(found.items()), "outcome string, row_count bigint")


def serve_quarantine(wh: Warehouse, spec: TableSpec) -> str:
    """Define quarantine_<entity> over the bad lines of the newest committed load; returns its name."""
    name = f"quarantine_{spec.entity}"
    table, lineage = wh.table(name), ", ".join(f"{n} {t}" for n, t in LINEAGE_DDL)
    wh.spark.sql(f"DROP TABLE IF EXISTS {table}")
    good = wh._committed_paths().get(spec.raw, "")
    folder = good.removesuffix(f"/outcome={LOADED}") if good.endswith(f"/outcome={LOADED}") else f"{wh.root}/quarantine/empty"
    wh.spark.sql(f"CREATE TABLE {table} (line string, {lineage}, outcome string) USING parquet PARTITIONED BY (outcome) LOCATION '{folder}'")
    for outcome in OUTCOMES[1:]:
        fs, part = wh._fs(f"{folder}/outcome={outcome}")
        if fs.exists(part):
            wh.spark.sql(f"ALTER TABLE {table} ADD PARTITION (outcome = '{outcome}') LOCATION '{folder}/outcome={outcome}'")
    return name
