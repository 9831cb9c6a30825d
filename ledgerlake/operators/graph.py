"""Connected components of ids linked directly or through shared attribute values.

Components are found by alternating star contractions: every node points its
larger neighbours at the smallest id it knows, then every node passes its
smaller neighbours on to the smallest of them.  The longest path shrinks
geometrically, so the number of passes grows with the logarithm of the
longest chain and there is no limit on it.  Each pass is a few distributed
aggregations and joins; its links are checkpointed to the shared checkpoint
folder, so a lost executor recomputes one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of the links ``a``-``b``; component is its smallest node.

    Links with a null end are ignored; repeated links and self-links are harmless.
    """
    pairs = links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull()
    ).distinct().checkpoint()
    alone = pairs.where("hi = lo").select(F.col("hi").alias("node"))
    cur = pairs.where("hi > lo")
    before = _fingerprint(cur)
    while before[0]:
        both = cur.select("hi", "lo").union(cur.select(F.col("lo"), F.col("hi"))).toDF("u", "v")
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        low = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(low, "hi").where("lo <> m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        cur = small.union(low).distinct().checkpoint()
        after = _fingerprint(cur)
        if after == before:
            break
        before = after
    roots = cur.select(F.col("lo").alias("node")).distinct()
    return (
        cur.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
        .union(roots.union(alone).select("node", F.col("node").alias("component")))
        .groupBy("node").agg(F.min("component").alias("component"))
    )


def connected_components(edges: DataFrame, id_col: str, value_col: str) -> DataFrame:
    """(id, group_id) for every id with at least one edge; group_id = smallest id of its component."""
    e = edges.select(id_col, value_col).where(F.col(id_col).isNotNull() & F.col(value_col).isNotNull())
    first = e.groupBy(value_col).agg(F.min(id_col).alias("first_id"))
    links = e.join(first, value_col).select(F.col(id_col).alias("a"), F.col("first_id").alias("b"))
    return components(links, "a", "b").toDF(id_col, "group_id")
