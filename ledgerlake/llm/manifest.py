"""A Merkle manifest of a data set: one digest for all rows, and a proof for each.

Every row has a digest, the leaf.  Within a group the leaves are put in order,
and every two neighbours are hashed together, level by level, until one digest
is left; an odd one out is hashed alone.  The groups' digests are combined the
same way into the root.

Only every few levels are kept.  Proofs regenerate what lies between: each
kept node's subtree is at most 2**STRIDE nodes of the next kept level below,
whose interior is worked out again, gives each of them its siblings, and is
dropped.

Digests are SHA-256 in lowercase hexadecimal, and hashed as such.  Defined
results: nulls in any column have a digest of their own; groups and order keys
may be null and come first; rows with equal order keys are ordered by leaf;
repeated rows are leaves each.  An empty table has no proofs and no root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerlake.llm.words import stored

#: Levels from one kept level to the next.
STRIDE = 6
SIBLING = "struct<before: string, after: string>"


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def leaf(*values: Column) -> Column:
    """The digest of a row: each value as ``-`` if null, else its length in bytes, a colon and its text."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _placed(nodes: DataFrame, group: str, order: str) -> DataFrame:
    """Add place (from 0, without gaps) and total of each node in its group, without gathering a group in one task."""
    ranged = nodes.repartitionByRange(F.col(group), F.col(order), F.col("node")).sortWithinPartitions(group, order, "node")
    rows = stored(ranged.withColumn("_row", F.monotonically_increasing_id()), "leaves").withColumn("_part", F.shiftright("_row", 33))
    parts = rows.groupBy(group, "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    before = W.partitionBy(group).orderBy("_part").rowsBetween(W.unboundedPreceding, -1)
    parts = parts.select(F.struct(group).alias("_group"), "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"), F.sum("_n").over(W.partitionBy(group)).alias("total"))
    # A struct is never null, so rows without a group find theirs.
    rows = rows.withColumn("_group", F.struct(group)).join(parts, ["_group", "_part"])
    return rows.withColumn("place", F.col("_row") - F.col("_first") + F.col("_before")).drop("_group", "_part", "_row", "_first", "_before")


def _pair_of(level: Column):
    """A function of i: the digest of the i-th pair of a level, or of its last node alone."""
    return lambda i: digest(F.get(level, 2 * i), F.coalesce(F.get(level, 2 * i + 1), F.lit("")))


def _subtrees(level: DataFrame, group: str) -> DataFrame:
    """The nodes of each subtree in order (members), with its interior: levels l0 to lN, the last one or more being its top."""
    member = F.struct("place", *[c for c in level.columns if c not in ("place", "total", group)])
    trees = level.groupBy(group, F.shiftright("place", STRIDE).alias("tree"), "total").agg(F.sort_array(F.collect_list(member)).alias("members"))
    trees = trees.withColumn("l0", F.transform("members", lambda m: m["node"]))
    for k in range(STRIDE):
        below = F.col(f"l{k}")
        runs = F.sequence(F.lit(0), F.floor((F.size(below) + 1) / 2).cast("int") - 1)
        # A group that has come down to one node goes no higher.
        trees = trees.withColumn(f"l{k + 1}", F.when(F.col("total") > 2**k, F.transform(runs, _pair_of(below))).otherwise(below))
    return trees


def _siblings(trees: DataFrame, group: str) -> DataFrame:
    """Every member of each subtree with its siblings, from the lowest level up."""

    def beside(k: int, i: Column) -> Column:
        at = F.shiftright(i, k)
        level, odd = F.col(f"l{k}"), F.shiftright(i, k) % 2 == 1
        return F.struct(F.when(odd, F.get(level, at - 1)).alias("before"), F.when(~odd, F.get(level, at + 1)).alias("after"))

    def path(m: Column, i: Column) -> Column:
        steps = F.array(*[F.when(F.col("total") > 2**k, beside(k, i)) for k in range(STRIDE)])
        return F.struct(m.alias("member"), F.filter(steps, lambda s: s.isNotNull()).alias("steps"))

    return trees.select(group, "tree", F.explode(F.transform("members", path)).alias("m")).select(group, "tree", "m.member.*", F.col("m.steps").alias("siblings"))


def _tree(nodes: DataFrame, group: str, order: str) -> tuple[DataFrame, DataFrame]:
    """Proofs of all nodes within their groups, with the columns of ``nodes``; and the top node of each group."""
    levels = [_placed(nodes, group, order)]
    highest = levels[0].agg(F.max("total")).first()[0] or 0
    while highest > 1:
        tops = _subtrees(levels[-1].select(group, "place", "total", "node"), group)
        above = tops.select(group, F.col("tree").alias("place"), F.ceil(F.col("total") / 2**STRIDE).alias("total"), F.col(f"l{STRIDE}")[0].alias("node"))
        levels.append(stored(above, "level"))
        highest = -(-highest // 2**STRIDE)
    top = levels[-1].select(group, "node")
    proofs = None
    for level in reversed(levels[:-1]):
        found = _siblings(_subtrees(level, group), group)
        if proofs is not None:
            higher = proofs.select(F.struct(group).alias("_group"), F.col("place").alias("tree"), F.col("siblings").alias("_higher"))
            found = found.withColumn("_group", F.struct(group)).join(higher, ["_group", "tree"]).withColumn("siblings", F.concat("siblings", "_higher")).drop("_group", "_higher")
        proofs = found.drop("tree")
    if proofs is None:
        proofs = levels[0].drop("total").withColumn("siblings", F.array().cast(f"array<{SIBLING}>"))
    return proofs.drop("place"), top


def prove(rows: DataFrame, group: str, order: str, leaf_col: str = "leaf") -> DataFrame:
    """``rows`` with subroot, root and siblings (before, after), level by level from the leaf to the root.

    ``rows`` are narrow: digests and keys, not the data themselves.
    """
    nodes = rows.select(F.struct(*rows.columns).alias("row"), F.col(group).alias("group"), F.col(order).alias("key"), F.col(leaf_col).alias("node"))
    proofs, tops = _tree(nodes, "group", "key")
    tops = tops.select(F.col("group").alias("name"), F.lit(0).alias("all"), "node")
    upper, root = _tree(tops, "all", "name")
    upper = upper.select(F.struct(F.col("name").alias("group")).alias("_group"), F.col("node").alias("subroot"), F.col("siblings").alias("_higher"))
    found = proofs.withColumn("_group", F.struct("group")).join(upper, "_group").join(root.select(F.col("node").alias("root")), F.lit(True))
    return found.select("row.*", "subroot", "root", F.concat("siblings", "_higher").alias("siblings"))


def folded(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    empty = F.lit("")
    return F.aggregate(siblings, leaf, lambda node, s: digest(F.coalesce(s["before"], empty), node, F.coalesce(s["after"], empty)))


def verified_rows(docs: DataFrame, claims: Column) -> DataFrame:
    """Every document with its proof in the manifest by language, and whether the claimed number of characters leads to the same root.

    ``claims`` is the number of characters that a copy of the data states.
    """
    def of(n_chars: Column) -> Column:
        return leaf(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    n_chars = F.col("n_chars")
    rows = docs.select("doc_id", "lang", of(n_chars).alias("leaf"), F.when(~claims.eqNullSafe(n_chars), of(claims)).alias("claimed"))
    proofs = prove(rows, "lang", "doc_id").withColumn("folded_root", folded(F.coalesce("claimed", "leaf"), F.col("siblings")))
    beside = F.array_join(F.transform("siblings", lambda s: F.coalesce(s["before"], s["after"], F.lit(""))), "")
    return proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(beside, 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
