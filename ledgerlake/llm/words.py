"""Words, white space and row order shared by the corpus operators.

White space is the six ASCII characters space, tab, line feed, vertical tab,
form feed and carriage return; a word is a run of anything else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerlake.session import scratch_path

ROWS_PER_BATCH = 500
#: A filter of keys has 16 bits for each, but no more than this many (32 MB).
FILTER_BITS = 1 << 28
WHITE_CHARS = " \t\n\x0b\f\r"
WHITE_RUN = r"[\x20\x09-\x0D]+"


def _trimmed(text: Column) -> Column:
    return F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_CHARS))


def has_words(text: Column) -> Column:
    return _trimmed(text) != ""


def words(text: Column) -> Column:
    """The words of a text, in order; none for a null or blank text."""
    return F.when(has_words(text), F.split(_trimmed(text), WHITE_RUN)).otherwise(F.array().cast("array<string>"))


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def documents(spark, sf_dir: str, *columns: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return docs.select(*columns) if columns else docs


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, with few rows at a time sent to Python in this session: texts are long, and a batch is held in memory twice."""
    conf = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if int(docs.sparkSession.conf.get(conf)) > ROWS_PER_BATCH:
        docs.sparkSession.conf.set(conf, ROWS_PER_BATCH)
    return docs


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to the shared scratch folder and read back, so that what follows never repeats their work."""
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def maybe_among(rows: DataFrame, key: str, keys: DataFrame, count: int) -> DataFrame:
    """The rows of ``rows`` whose ``key`` is among the ``count`` values of that column in ``keys``, and a few others.

    To be used before a join that would shuffle wide rows, most of which find
    no partner.  A bitmap of hashed keys is broadcast in blocks of 4 KB; with
    more keys than it has room for, more rows pass, but none is lost.
    """
    bits = min(max(1 << 15, 16 * count), FILTER_BITS)
    place = F.pmod(F.xxhash64(key), F.lit(bits))
    block, bit = F.shiftright(place, 15), place.bitwiseAND(F.lit((1 << 15) - 1))
    blocks = keys.select(block.alias("_block"), bit.alias("_bit")).groupBy("_block").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    held = F.getbit(byte, bit.bitwiseAND(F.lit(7)).cast("int")) == 1
    return rows.withColumn("_block", block).join(F.broadcast(blocks), "_block").where(held).select(*rows.columns)


def packed(docs: DataFrame) -> Column:
    """All columns of ``docs`` as one struct, so that added columns cannot clash with them."""
    return F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc")


def byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and the others, in order, from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = sorted(set(range(256)) - set(plain))
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def running_total(rows: DataFrame, group: str, order: str, value: str, name: str, ties: tuple = ()) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same group that come before.

    ``order`` is a long spread evenly over its whole range, such as a hash.
    Its top 20 bits cut each group into cells of near-equal size, so a group
    with a third of all rows is summed by many tasks; only the cells' sums
    meet, 1,024 at most in one task and group.
    """
    rows = rows.withColumn("_cell", F.shiftrightunsigned(order, 44))
    cells = rows.groupBy(group, "_cell").agg(F.sum(value).alias("_sum"))
    cells = cells.withColumn("_top", F.shiftright("_cell", 10))
    tops = cells.groupBy(group, "_top").agg(F.sum("_sum").alias("_top_sum"))
    before = (W.unboundedPreceding, -1)
    tops = tops.withColumn("_top_before", F.sum("_top_sum").over(W.partitionBy(group).orderBy("_top").rowsBetween(*before)))
    cells = cells.withColumn("_cell_before", F.sum("_sum").over(W.partitionBy(group, "_top").orderBy("_cell").rowsBetween(*before)))
    starts = cells.join(tops, [group, "_top"]).select(
        group, "_cell", (F.coalesce("_cell_before", F.lit(0)) + F.coalesce("_top_before", F.lit(0))).alias("_start"))
    inside = W.partitionBy(group, "_cell").orderBy(order, *ties)
    rows = rows.withColumn("_inside", F.coalesce(F.sum(value).over(inside.rowsBetween(*before)), F.lit(0)))
    return rows.join(starts, [group, "_cell"]).withColumn(name, F.col("_start") + F.col("_inside")).drop("_cell", "_start", "_inside")
