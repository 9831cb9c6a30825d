"""Comparing two copies of a table without sorting or joining all of it.

Keys are dealt into a fixed number of ranges of their hash.  Each copy is
reduced to one line per range: the number of rows and sums of the rows'
hashes, which do not depend on their order.  Only rows of ranges that differ
are shuffled and compared in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Ranges that both copies are summed up in; the list of differing ones is at most 8 MB.
RANGES = 1 << 20


def _summed(df: DataFrame) -> DataFrame:
    # Nulls leave a hash unchanged, so where they stand is hashed too.
    row = [x for c in df.columns if c != "_range" for x in (F.col(c), F.col(c).isNull())]
    sums = []
    for seed in (1, 2):
        h = F.xxhash64(F.lit(seed), *row)
        sums += [F.sum(h.bitwiseAND(F.lit(0xFFFFFFFF))), F.sum(F.shiftrightunsigned(h, 32))]
    return df.groupBy("_range").agg(F.struct(F.count(F.lit(1)), *sums).alias("sums"))


def differing_keys(left: DataFrame, right: DataFrame, keys) -> DataFrame:
    """One row per key whose rows are not the same on both sides: the key, left_rows, right_rows and difference.

    Rows are equal when all columns are, null equal to null; how often a row
    occurs counts, its place does not.
    """
    keys = list(keys)
    dealt = F.pmod(F.xxhash64(*[x for k in keys for x in (F.col(k), F.col(k).isNull())]), F.lit(RANGES)).cast("int")
    left, right = (df.select(*left.columns, dealt.alias("_range")) for df in (left, right))
    both = _summed(left).join(_summed(right).withColumnRenamed("sums", "others"), "_range", "full")
    differing = F.broadcast(both.where(~F.col("sums").eqNullSafe(F.col("others"))).select("_range"))
    sides = [df.join(differing, "_range", "left_semi").drop("_range").withColumn("_left", F.lit(is_left)) for df, is_left in ((left, 1), (right, 0))]
    columns = [c for c in left.columns if c != "_range"]
    rows = sides[0].union(sides[1]).groupBy(*columns).agg(F.sum("_left").alias("l"), F.sum(1 - F.col("_left")).alias("r"))
    found = rows.groupBy(*keys).agg(F.sum("l").alias("left_rows"), F.sum("r").alias("right_rows"), F.bool_or(F.col("l") != F.col("r")).alias("_differs"))
    difference = F.when(F.col("right_rows") == 0, "only left").when(F.col("left_rows") == 0, "only right").otherwise("changed")
    return found.where("_differs").select(*keys, "left_rows", "right_rows", difference.alias("difference"))
