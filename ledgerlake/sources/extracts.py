"""Reading ERP extracts.

An extract is one full snapshot of an entity, delivered as ``erp_<entity>``
in Parquet (typed by the exporter) or as ``;``-separated text with a header.
Text extracts are read as all-string columns; typing happens in ``conform``
so that columns bind by name and bad values fail the load.  The part files of
a text extract may have their columns in different orders: parts with the same
header line are read together, each group by its own header.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources.routing import _fs, visible
from ledgerlake.specs import TableSpec

TEXT_EXTENSIONS = (".csv", ".txt")


def extract_path(folder: str, spec: TableSpec, fmt: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{spec.extract}.{fmt}"


def parts_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The part files of a text extract by header line; only the first line of each is read here."""
    fs, jpath = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    out: dict[str, list[str]] = {}
    for found in fs.globStatus(jpath):
        for part in visible(fs, found.getPath()) if found.isDirectory() else [found]:
            reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(part.getPath()), "UTF-8"))
            try:
                header = reader.readLine()
            finally:
                reader.close()
            if header is not None:
                out.setdefault(header, []).append(part.getPath().toString())
    return out


def read_extract(
    spark: SparkSession,
    path: str,
    *,
    sep: str = ";",
    multiline: bool = False,
    empty_as_null: bool = False,
) -> DataFrame:
    """Read one extract file (or folder of parts), choosing the reader by extension."""
    ext = os.path.splitext(path.rstrip("/"))[1].lower()
    if ext in TEXT_EXTENSIONS:
        reader = (
            spark.read.option("header", True)
            .option("sep", sep)
            .option("quote", '"')
            .option("escape", '"')
            .option("mode", "FAILFAST")
            .option("columnPruning", False)  # every field is parsed, so a bad line always fails
            .option("multiLine", multiline)
            .option("inferSchema", False)
            .option("enforceSchema", False)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
        )
        parts = parts_by_header(spark, path)
        if not parts:
            return reader.csv(path)
        frame = reduce(DataFrame.unionByName, [reader.csv(files) for _, files in sorted(parts.items())])
        if empty_as_null:
            frame = frame.select(*[F.when(F.col(f"`{c}`") != "", F.col(f"`{c}`")).alias(c) for c in frame.columns])
        return frame
    return spark.read.parquet(path)


def read_entity(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    return read_extract(spark, extract_path(folder, spec))
