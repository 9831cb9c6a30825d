"""Routing the files of a landing folder to raw tables.

Only extracts of the given formats directly inside the folder are listed
(no recursion, other extensions ignored): files, or folders of part files that
a Spark job wrote under an extract's name.  The lower-cased stem is looked up
among the configured names; unknown stems are skipped.  A folder names its
extracts either with the ``erp_`` prefix or, if none has it, by entity alone.
Listing goes through the Hadoop FileSystem API, so it works the same on a
local disk and on cluster storage, and zero-byte files are kept.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.literal import literal_frame
from ledgerlake.specs import ALL_SPECS, TableSpec


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def visible(fs, jpath) -> list:
    """Statuses of what a folder holds, hidden files left out."""
    return [st for st in fs.listStatus(jpath) if not st.getPath().getName().startswith((".", "_"))]


def list_files(spark: SparkSession, folder: str, extension: str | tuple[str, ...] = "parquet") -> list[tuple[str, str]]:
    """(base name, full path) of the extracts of some extensions directly in a folder, by name."""
    fs, jpath = _fs(spark, folder)
    if not fs.exists(jpath):
        return []
    out = []
    suffixes = tuple("." + e.lower() for e in ([extension] if isinstance(extension, str) else extension))
    for st in visible(fs, jpath):
        name = st.getPath().getName()
        if not name.lower().endswith(suffixes):
            continue
        if st.isDirectory() and not any(part.isFile() for part in visible(fs, st.getPath())):
            continue  # a subfolder that is no extract
        out.append((name, st.getPath().toString()))
    return sorted(out)


def table_for_file(file_name: str, specs: Iterable[TableSpec] = ALL_SPECS) -> TableSpec | None:
    stem = os.path.splitext(file_name)[0].lower()
    for s in specs:
        if s.extract == stem:
            return s
    return None


def tables_for_files(file_names: Iterable[str], specs: Iterable[TableSpec] = ALL_SPECS) -> dict[str, TableSpec | None]:
    """The table each file of one folder loads into, or None."""
    names = list(file_names)
    found = {n: table_for_file(n, specs) for n in names}
    if any(found.values()):
        return found
    by_entity = {s.entity: s for s in specs}
    return {n: by_entity.get(os.path.splitext(n)[0].lower()) for n in names}


def route_sources(
    spark: SparkSession,
    folder: str,
    specs: Iterable[TableSpec] = ALL_SPECS,
    extension: str = "parquet",
) -> DataFrame:
    """One row per listed file: file_name, table_name (raw_X or NULL), action."""
    specs = tuple(specs)
    tables = tables_for_files([name for name, _ in list_files(spark, folder, extension)], specs)
    rows = [(name, s.raw if s else None) for name, s in tables.items()]
    df = literal_frame(spark, rows, "file_name string, table_name string")
    return df.withColumn(
        "action", F.when(F.col("table_name").isNotNull(), F.lit("load")).otherwise(F.lit("skip"))
    )
