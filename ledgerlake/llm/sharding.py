"""Shards of near-equal size, cut by sampled splitters.

Documents are ordered by a hash of their text.  A sample of the distinct texts,
drawn with a chance in proportion to the bytes that each holds, gives quantiles
of the bytes; they cut the order into ranges that are summed in parallel.  An
overfull range is subdivided at the exact place where a shard is full, between
two texts.  Equal texts share a shard, unless they are more than a shard holds:
such a group is spread over the shards that its range covers.

Defined results: size is the UTF-8 length of the text plus 1, so null and empty
texts count as 1 and are equal; ties have one order, by id; repeated rows are
placed each.  The same rows always give the same shards.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerlake.llm.words import documents, packed, running_total
from ledgerlake.session import scratch_path

#: Ranges for each shard, and sampled texts for each range, on average.
RANGES, SAMPLES = 32, 32
BEFORE = (W.unboundedPreceding, -1)


def splitters(groups: DataFrame, total: int, ranges: int) -> list[int]:
    """Boundaries of about ``ranges`` ranges of ``key`` with near-equal sums of ``bytes``.

    About ``SAMPLES`` texts per range reach the driver, whatever the table's size.
    """
    draws = ranges * SAMPLES
    chance = F.least(F.lit(1.0), F.col("bytes") * (draws / max(total, 1)))
    drawn = groups.where(F.shiftrightunsigned(F.xxhash64("key", F.lit(3)), 11) < chance * float(2**53)).select("key", F.greatest(F.lit(1.0), F.col("bytes") * (draws / max(total, 1))).alias("weight"))
    sample = drawn.orderBy("key").toPandas()
    if sample.empty:
        return []
    share = np.cumsum(sample["weight"].to_numpy()) / sample["weight"].sum()
    at = np.searchsorted(share, np.arange(1, ranges) / ranges)
    return sorted({int(k) for k in sample["key"].to_numpy()[np.minimum(at, len(sample) - 1)]})


def _range_of(bounds: list[int]):
    limits = np.array(bounds, np.int64)

    @F.pandas_udf("int")
    def range_of(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(limits, key.to_numpy()))

    return range_of


def shard(docs: DataFrame, shards: int = 8, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Each document (struct doc) with size, shard (from 0) and slot (its place in the shard, gapless from 0)."""
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(packed(docs), F.col(id_col).alias("id"), F.xxhash64(text).alias("key"), (F.octet_length(text) + 1).cast("long").alias("size"))
    path = scratch_path(spark, "text-sizes")
    rows.groupBy("key").agg(F.sum("size").alias("bytes")).write.parquet(path)
    groups = spark.read.parquet(path)
    total = groups.agg(F.sum("bytes")).first()[0] or 0

    ranged = groups.withColumn("range", _range_of(splitters(groups, total, shards * RANGES))("key"))
    starts = ranged.groupBy("range").agg(F.sum("bytes").alias("held"))  # as many rows as there are ranges
    starts = starts.select("range", F.coalesce(F.sum("held").over(W.orderBy("range").rowsBetween(*BEFORE)), F.lit(0)).alias("first"))
    inside = F.coalesce(F.sum("bytes").over(W.partitionBy("range").orderBy("key").rowsBetween(*BEFORE)), F.lit(0))
    placed = ranged.withColumn("inside", inside).join(starts, "range").select("key", "bytes", (F.col("first") + F.col("inside")).alias("start"))

    full = total / shards
    # A group goes where its middle lies; each row of a group that no shard can hold has a place of its own.
    spread = F.shiftrightunsigned(F.xxhash64("id", F.lit(5)), 11) / float(2**53)
    place = F.col("start") + F.col("bytes") * F.when(F.col("bytes") > full, spread).otherwise(0.5)
    number: Column = F.least(F.lit(shards - 1), F.floor(place / full)).cast("int")
    sharded = rows.join(placed, "key").select("doc", "id", "size", "key", number.alias("shard"), F.lit(1).alias("one"), F.xxhash64("id", "key").alias("order"))
    return running_total(sharded, "shard", "order", "one", "slot", ties=("id", "key")).select("doc", "size", "shard", F.col("slot").cast("long").alias("slot"))


def document_shards(spark, sf_dir: str) -> DataFrame:
    """The shard and place of every document, eight shards of near-equal bytes in all."""
    docs = documents(spark, sf_dir, "doc_id", "text")
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    found = shard(docs.select("doc_id", "text", crc.alias("text_crc32")).select("doc_id", "text", "text_crc32"))
    return found.select(F.col("doc.doc_id").alias("doc_id"), "size", F.col("doc.text_crc32").alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
