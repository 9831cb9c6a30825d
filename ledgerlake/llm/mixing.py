"""Mixing sources to target weights by a low-discrepancy schedule.

Each source's documents are put in a shuffled order, and this stream is read
as often as its target asks for.  The stream is cut into blocks of equal word
counts.  A schedule deals the blocks out: the points of a van der Corput
sequence are mapped through the sources' cumulative weights, so that every
stretch of the mix holds the sources in their target proportions, and the k-th
slot of a source receives its k-th block.

Defined results: size is the number of words; a null source is a source of its
own, sorted last; documents without words take no room.  A document that
crosses the end of its source's target is taken in part.  No document is taken
more than ``max_repeats`` times.  The order depends on ids and sizes alone, so
reruns agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerlake.llm.words import documents, packed, running_total, word_count, words
from ledgerlake.session import scratch_path

BLOCK_WORDS = 4096


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """Add target to a table of sources (source, source_size).

    Sources in code-point order weigh ``weights`` in turn.  They share the sum
    of all sizes by weight; a target stops at ``max_repeats`` times its
    source's size and the rest is shared anew.  That is a common level per
    unit of weight, found as the largest level that any set of smallest caps
    leaves to the others.  The table has one row per source.
    """
    turn = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    w = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(x)) for x in weights]), (turn % len(weights) + 1).cast("int")))
    w = w.withColumn("cap", (max_repeats * F.col("source_size")).cast("double"))
    by_cap = W.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    rest = F.sum("source_size").over(W.partitionBy()) - F.coalesce(F.sum("cap").over(by_cap.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    w = w.withColumn("level", rest / F.sum("weight").over(by_cap.rowsBetween(0, W.unboundedFollowing)))
    return w.withColumn("target", F.least("cap", F.max("level").over(W.partitionBy()) * F.col("weight"))).drop("cap", "level")


def schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """(source_key, block, slot): the place in the mix of every block of every source."""
    before = F.sum("blocks").over(W.orderBy("source_key").rowsBetween(W.unboundedPreceding, -1))
    shares = targets.withColumn("blocks", F.ceil(F.col("target") / block_words)).withColumn("first", F.coalesce(before, F.lit(0)))
    total = shares.agg(F.sum("blocks")).first()[0] or 0
    bits = max(1, int(total).bit_length())
    step = 65_536
    runs = shares.where("blocks > 0").select("source_key", (F.col("first") + F.col("blocks")).alias("end"), F.explode(F.sequence("first", F.col("first") + F.col("blocks") - 1, F.lit(step))).alias("start"))
    points = runs.repartition("source_key", "start").select("source_key", F.explode(F.sequence("start", F.least(F.col("start") + step, "end") - 1)).alias("point"))
    # The slot at which the sequence visits a point is the point with its bits reversed.
    slot = F.conv(F.reverse(F.lpad(F.bin("point"), bits, "0")), 2, 10).cast("long")
    points = points.select("source_key", slot.alias("slot"), F.lit(1).alias("one")).withColumn("order", F.shiftleft("slot", 63 - bits))
    return running_total(points, "source_key", "order", "one", "block").select("source_key", "block", "slot")


def mix(docs: DataFrame, size_col: str, id_col: str = "doc_id", source_col: str = "source", weights: tuple[int, ...] = (1, 2, 3),
        max_repeats: int = 3, block_words: int = BLOCK_WORDS, seed: int = 11) -> DataFrame:
    """The mix, one row for each time a document is taken, plus one for each document never taken.

    Columns: doc, size, source_size, target, start (the document's place in its
    source's stream), copy (null if never taken), taken (words of this copy),
    all_taken (words of all its copies) and slot (the copy's block in the mix;
    order by slot, start to read it).
    """
    spark = docs.sparkSession
    rows = docs.select(packed(docs), F.col(size_col).cast("long").alias("size"), F.col(source_col).alias("source"),
                       F.xxhash64(F.lit(seed), id_col, size_col).alias("order"))
    rows = rows.withColumn("source_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit("~")))
    path = scratch_path(spark, "targets")
    source_targets(rows.groupBy("source", "source_key").agg(F.sum("size").alias("source_size")), weights, max_repeats).write.parquet(path)
    targets = spark.read.parquet(path)

    placed = running_total(rows, "source_key", "order", "size", "start").join(targets.select("source_key", "source_size", "target"), "source_key")
    target = F.round("target").cast("long")
    last = F.when((F.col("size") > 0) & (F.col("start") < target), F.floor((target - F.col("start") - 1) / F.col("source_size")))
    # Only the last copy can cross the target.
    all_taken = last * F.col("size") + F.least(F.col("size"), target - F.col("start") - last * F.col("source_size"))
    placed = placed.withColumn("last", last).withColumn("all_taken", F.when(last.isNotNull(), all_taken).otherwise(0))
    copies = F.when(F.col("last").isNotNull(), F.sequence(F.lit(0).cast("long"), "last"))
    taken = placed.select("*", F.explode_outer(copies).alias("copy")).withColumn("at", F.col("start") + F.col("copy") * F.col("source_size"))
    taken = taken.withColumn("taken", F.when(F.col("copy").isNotNull(), F.least(F.col("size"), target - F.col("at"))).otherwise(0)).withColumn("block", F.floor(F.col("at") / block_words))
    return taken.join(schedule(targets, block_words), ["source_key", "block"], "left").select(
        "doc", "size", "source_size", "target", "start", "copy", "taken", "all_taken", "slot")


def mixed_documents(docs: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """``docs`` as the mix holds them, in its order; a document taken in part keeps its first words, joined by spaces."""
    sized = docs.select(packed(docs), word_count(F.col(text_col)).alias("size"), "doc_id", "source")
    taken = mix(sized, "size", **options).where("copy is not null")
    inner = F.col("doc.doc")
    text = inner[text_col]
    cut = F.when(F.col("taken") < F.col("size"), F.array_join(F.slice(words(text), 1, F.col("taken").cast("int")), " ")).otherwise(text)
    changed = {text_col: cut}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length(cut).cast("long")
    ordered = taken.repartitionByRange("slot", "start").sortWithinPartitions("slot", "start")
    return ordered.select(*[changed.get(c, inner[c]).alias(c) for c in docs.columns])


def source_mix(spark, sf_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    docs = documents(spark, sf_dir).select("doc_id", "source", word_count(F.col("text")).alias("size"))
    # Each document has one row that is its first copy or stands for none.
    first = mix(docs, "size").where("copy is null or copy = 0")
    return first.select(F.col("doc.doc_id").alias("doc_id"), "size", "source_size", "target", F.col("all_taken").alias("taken"), F.col("doc.source").alias("source"))
