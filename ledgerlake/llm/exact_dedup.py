"""Exact deduplication through an extendible-hash index kept as shared files.

Texts are equal when they are identical after every run of white space is
replaced by one space.  One aggregation compares whole texts byte by byte and
collapses copies before they are shuffled, so a group with a third of all rows
costs no more than any other.  The surviving entries form an index: a bucket
is a range of hash values, and a bucket with more entries than its capacity
doubles the directory and is split by one more bit.  Owner tasks each take
whole buckets and chain entries whose hashes collide.  Documents then find
their entry by hash and digest.

Only DataFrame functions are used.  Defined results: a null text counts as
empty, empty texts are copies of each other, ties and repeated rows keep the
smallest id, and ids that are null are never the one kept unless a group has
no other.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerlake.llm.words import WHITE_RUN, documents, packed
from ledgerlake.session import scratch_path

BUCKET_CAPACITY = 65_536


def normalised(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_RUN, " ")


def _cell(depth: int) -> Column:
    """The directory cell of a key: its top ``depth`` bits."""
    return F.shiftrightunsigned("key", 64 - depth) if depth else F.lit(0).cast("long")


def directory(entries: DataFrame, capacity: int) -> tuple[DataFrame, int]:
    """Cells of the directory with the first cell of their bucket, and the directory's depth in bits.

    Doubling goes on while a bucket that holds different hashes is overfull.
    A bucket that is full earlier keeps its depth, so several cells point to it.
    """
    depth = max(0, math.ceil(math.log2(max(1, entries.count()) / capacity)))
    settled, last = None, None
    while True:
        counts = entries.groupBy(_cell(depth).alias("cell")).agg(
            F.count("*").alias("n"), (F.min("key") != F.max("key")).alias("splits"))
        if last is not None:
            counts = counts.join(last.select((F.col("cell") * 2).alias("cell")).union(last.select(F.col("cell") * 2 + 1)), "cell")
        over = (F.col("n") > capacity) & F.col("splits")
        done = counts.where(~over).select(F.col("cell").alias("bucket"), F.lit(depth).alias("depth"))
        settled = done if settled is None else settled.union(done)
        last = counts.where(over)
        if last.isEmpty():
            break
        depth += 1
    shift = F.pow(F.lit(2.0), F.lit(depth) - F.col("depth")).cast("long")
    cells = settled.select((F.col("bucket") * shift).alias("bucket"), shift.alias("width"))
    return cells.select(F.explode(F.sequence("bucket", F.col("bucket") + F.col("width") - 1)).alias("cell"), "bucket"), depth


def build_index(docs: DataFrame, path: str, text_col: str = "text", id_col: str = "doc_id", capacity: int = BUCKET_CAPACITY) -> DataFrame:
    """Write the index of the distinct texts to ``path`` and return it.

    Columns: bucket, key, chain (position among entries with the same key),
    text_sha256, keep_id, group_size.
    """
    spark = docs.sparkSession
    text = normalised(F.col(text_col))
    entries = docs.select(F.col(id_col).alias("id"), text.alias("text")).groupBy("text").agg(
        F.min("id").alias("keep_id"), F.count("*").alias("group_size")).select(
        F.xxhash64("text").alias("key"), F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    entry_path = scratch_path(spark, "entries")
    entries.write.parquet(entry_path)
    entries = spark.read.parquet(entry_path)
    cells, depth = directory(entries, capacity)
    owned = entries.withColumn("cell", _cell(depth)).join(cells, "cell").drop("cell")
    chain = W.partitionBy("bucket", "key").orderBy("text_sha256")
    owned.repartition("bucket").select(
        "bucket", "key", F.row_number().over(chain).alias("chain"), "text_sha256", "keep_id", "group_size").write.parquet(path)
    return spark.read.parquet(path)


def find_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", capacity: int = BUCKET_CAPACITY) -> DataFrame:
    """Each document (struct doc) with text_sha256, and keep_id and group_size of its group of equal texts."""
    index = build_index(docs, scratch_path(docs.sparkSession, "text-index"), text_col, id_col, capacity)
    rows = docs.select(packed(docs), normalised(F.col(text_col)).alias("_text")).select(
        "doc", F.xxhash64("_text").alias("key"), F.sha2("_text", 256).alias("text_sha256"))
    return rows.join(index.select("key", "text_sha256", "keep_id", "group_size"), ["key", "text_sha256"]).drop("key")


def without_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", capacity: int = BUCKET_CAPACITY) -> DataFrame:
    """``docs`` with one row for each distinct text: the one with the smallest id.

    Of rows that share both id and text, one stays.
    """
    index = build_index(docs, scratch_path(docs.sparkSession, "text-index"), text_col, id_col, capacity)
    # The id is part of the join key, so copies are dealt to many tasks and only the rows that stay meet their entry.
    # An id in a struct is never null, so rows without one match as well.
    rows = docs.select(packed(docs), normalised(F.col(text_col)).alias("_text"), F.struct(F.col(id_col).alias("id")).alias("id")).select(
        "doc", "id", F.xxhash64("_text").alias("key"), F.sha2("_text", 256).alias("text_sha256"))
    stays = index.select("key", "text_sha256", F.struct(F.col("keep_id").alias("id")).alias("id"))
    same = ["key", "text_sha256", "id"]
    kept = rows.join(stays, same).withColumn("_n", F.row_number().over(W.partitionBy(*same).orderBy("id")))
    return kept.where("_n = 1").select("doc.*")


def duplicate_texts(spark, sf_dir: str) -> DataFrame:
    """Every document with the document that stays for its text, the size of the group and the text's digest."""
    return marked(find_duplicates(documents(spark, sf_dir, "doc_id", "text")))


def marked(found: DataFrame) -> DataFrame:
    """One row per document of ``found``, with ``kept``: of rows that share both id and text, one is kept."""
    rows = found.select("doc.doc_id", "keep_id", "group_size", "text_sha256")
    place = F.row_number().over(W.partitionBy("doc_id", "text_sha256").orderBy("doc_id"))
    return rows.select("doc_id", "keep_id", "group_size", (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (place == 1)).alias("kept"), "text_sha256")
