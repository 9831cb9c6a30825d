"""Near-duplicate join: documents whose sets of five-word runs have a Jaccard similarity of 0.8 or more.

MinHash signatures are cut into bands; rows per band and number of bands
follow from the similarity and the recall asked for.  Documents with equal
n-gram sets are one node and take part once.  Nodes that agree on a band are
candidates.  In a band value that few nodes share they are paired, and a
256-bit sketch of the signature drops pairs that are far below the threshold;
where many share one, each is tied to the first of them, so candidates never
outgrow the signatures.  Nodes tied together form a cluster.  Within it every
pair is verified on the full n-gram sets, in blocks of bounded size that are
compared in memory; only link counts and one tie per node leave a block.

Defined results: white space separates words, and case and punctuation count.
A text of one to four words is a single run of that length.  A text without
words (null, empty, blank) has no links and is its own class.  Equal texts are
linked.  Repeated rows count as copies.  Ids need not be unique and may be
null: a document is told apart by its id and text together.  The first document
of a class is the one with the smallest id; those without an id come last.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerlake.llm.words import documents, has_words, in_small_batches, maybe_among, packed, words
from ledgerlake.operators.graph import components
from ledgerlake.session import scratch_path

SKETCH_BITS = 256
#: Nodes of one band value that are paired one by one.
PAIRED = 16
#: Nodes and n-grams of a block, on average.
BLOCK_NODES, BLOCK_GRAMS = 256, 4_000_000
#: Tasks that share the members of a class when these look up its first document.
CLASS_SHARES = 16


def band_count(similarity: float, recall: float, rows: int) -> int:
    """Bands needed so that a pair at ``similarity`` agrees on one of them with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def sketch_limit(similarity: float) -> int:
    """Differing sketch bits that a pair at ``similarity`` stays under but for one case in 30,000."""
    p = (1 - similarity) / 2
    return math.ceil(SKETCH_BITS * p + 4 * math.sqrt(SKETCH_BITS * p * (1 - p)))


def _grams(tokens: np.ndarray, n: int) -> np.ndarray:
    """Distinct hashes of the runs of ``n`` tokens, sorted."""
    k = max(1, len(tokens) - n + 1)
    h = np.zeros(k, np.uint64)
    for i in range(min(n, len(tokens))):
        h = (h ^ tokens[i:i + k]) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(29)
    return np.unique(h)


def _signer(n: int, bands: int, rows: int, seed: int):
    """A function over Arrow batches of (id, text key, token hashes): one signature for each text that has words."""

    def sign(batches):
        rng = np.random.default_rng(seed)
        mul = rng.integers(1, 2**31, bands * rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        add = rng.integers(0, 2**32, bands * rows, dtype=np.uint32)
        mix = rng.integers(1, 2**62, rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        for batch in batches:
            ids, texts, lists = batch.columns
            flat, ends = lists.values.to_numpy(zero_copy_only=False).view(np.uint64), lists.offsets.to_numpy()
            sets, sizes, keys, sketches = [], [], [], []
            for start, end in zip(ends[:-1], ends[1:]):
                g = _grams(flat[start:end], n)
                x = (g >> np.uint64(32)).astype(np.uint32)[:, None]
                low = np.full(bands * rows, 0xFFFFFFFF, np.uint32)
                for i in range(0, len(x), 2048):
                    np.minimum(low, (x[i:i + 2048] * mul + add).min(axis=0), out=low)
                key = (low.reshape(bands, rows).astype(np.uint64) * mix).sum(axis=1, dtype=np.uint64)
                key ^= key >> np.uint64(31)
                keys.append((key * np.uint64(0xBF58476D1CE4E5B9) + np.arange(bands, dtype=np.uint64)).view(np.int64))
                mixed = low * np.uint32(0x85EBCA6B)
                sketches.append(np.packbits((mixed[:SKETCH_BITS] >> 31).astype(np.uint8)).view(np.int64))
                sets.append(hashlib.blake2b(g.tobytes(), digest_size=16).digest())
                sizes.append(len(g))

            def lists_of(arrays, width):
                values = np.concatenate(arrays) if arrays else np.empty(0, np.int64)
                return pa.ListArray.from_arrays(pa.array(np.arange(0, len(values) + 1, width), pa.int32()), pa.array(values))

            yield pa.RecordBatch.from_arrays(
                [ids, texts, pa.array(sets, pa.binary()), pa.array(sizes, pa.int32()), lists_of(keys, bands), lists_of(sketches, SKETCH_BITS // 64)],
                names=["id", "text_key", "gram_set", "n_grams", "keys", "sketch"])

    return sign


def _text_key(text: Column) -> Column:
    return F.unhex(F.md5(text))


def _token_hashes(texts: DataFrame, *columns: str) -> DataFrame:
    return texts.where(has_words(F.col("text"))).select(*columns, F.transform(words(F.col("text")), lambda w: F.xxhash64(w)).alias("tokens"))


def _classified(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", n: int = 5,
                similarity: float = 0.8, recall: float = 0.999, rows: int = 8, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """The documents that have words (id, gram_set), and each n-gram set with its first document, that of its class, and n_links."""
    bands = max(band_count(similarity, recall, rows), math.ceil(SKETCH_BITS / rows))
    texts = in_small_batches(docs).select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn("text_key", _text_key(F.col("text")))
    signed = _stored(_token_hashes(texts, "id", "text_key").mapInArrow(
        _signer(n, bands, rows, seed), "id long, text_key binary, gram_set binary, n_grams int, keys array<long>, sketch array<long>"), "signatures")

    # One node for each distinct n-gram set, numbered as it is stored; its text is that of its first document.
    nodes = _stored(signed.groupBy("gram_set").agg(
        F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "text_key")).alias("first"), F.count("*").alias("copies"),
        F.first("n_grams").alias("n_grams"), F.first("keys").alias("keys"), F.first("sketch").alias("sketch")).withColumn(
        "node", F.monotonically_increasing_id()), "nodes")

    clusters = components(_candidates(nodes, similarity), "x", "y").toDF("node", "cluster")
    verified = _stored(_verified(clusters, nodes, texts, n, similarity), "links")
    linked = verified.groupBy("node").agg(F.sum("linked").alias("linked"))
    # A cluster of one block is settled there; ties from several blocks are joined up.
    spread = components(verified.where("not settled"), "node", "root").toDF("node", "root")
    roots = verified.where("settled").select("node", "root").union(spread)
    heads = roots.join(nodes.select("node", "first"), "node").groupBy("root").agg(F.min("first").alias("head"))
    # A class can be very large: its members are dealt to several tasks, each with a copy of its first document.
    shares = F.sequence(F.lit(0), F.lit(CLASS_SHARES - 1))
    heads = roots.withColumn("share", F.pmod(F.xxhash64("node"), F.lit(CLASS_SHARES)).cast("int")).join(
        heads.withColumn("share", F.explode(shares)), ["root", "share"]).select("node", "head")

    found = nodes.select("gram_set", "node", "copies", "first").join(heads, "node", "left").join(linked, "node", "left").select(
        "gram_set", "first", F.coalesce("head", "first").alias("head"), (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"))
    return signed.select("id", "gram_set"), found


def near_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", **options) -> DataFrame:
    """One row per document: id, class_id and n_links.

    class_id is the smallest id among the documents connected by links, or a
    hash if none of them has an id; n_links is the number of other documents
    that are similar enough to this one.
    """
    signed, found = _classified(docs, text_col, id_col, **options)
    class_id = F.coalesce("head.id", F.xxhash64("head.text_key")).alias("class_id")
    with_words = signed.join(found.select("gram_set", class_id, "n_links"), "gram_set").select("id", "class_id", "n_links")
    wordless = docs.where(~has_words(F.col(text_col))).select(F.col(id_col).alias("id"), F.col(id_col).alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return with_words.union(wordless).withColumnRenamed("id", id_col)


def _stored(rows: DataFrame, name: str) -> DataFrame:
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _candidates(nodes: DataFrame, similarity: float) -> DataFrame:
    """Pairs (x, y) of nodes that tie all candidates of a node to it, directly or through others."""
    banded = nodes.select(F.explode("keys").alias("key"), "node")
    shared = banded.groupBy("key").agg(F.count("*").alias("members"), F.min("node").alias("first")).where("members > 1")
    shared = _stored(banded.join(shared, "key"), "bands")
    few = shared.where(F.col("members") <= PAIRED).select("key", "node")
    pairs = few.toDF("key", "x").join(few.toDF("key", "y"), "key").where("x < y").select("x", "y").distinct()
    known = nodes.select("node", "n_grams", "sketch")
    pairs = pairs.join(known.toDF("x", "nx", "sx"), "x").join(known.toDF("y", "ny", "sy"), "y")
    differing = sum((F.bit_count(F.col("sx")[i].bitwiseXOR(F.col("sy")[i])) for i in range(SKETCH_BITS // 64)), F.lit(0))
    near = (differing <= sketch_limit(similarity)) & (F.least("nx", "ny") >= similarity * F.greatest("nx", "ny"))
    many = shared.where(F.col("members") > PAIRED).select(F.col("node").alias("x"), F.col("first").alias("y"))
    return pairs.where(near).select("x", "y").union(many)


def _comparer(n: int, similarity: float):
    """A function over the Arrow table of one block: links of its nodes, verified on full n-gram sets."""

    def links(sets, copies, side):
        sizes = np.array([len(g) for g in sets])
        grams, place = np.unique(np.concatenate(sets), return_inverse=True)
        starts = np.r_[0, np.cumsum(sizes)[:-1]]
        linked = np.zeros((len(sets), len(sets)), bool)
        mark = np.zeros(len(grams), np.int32)
        for k, (s, size) in enumerate(zip(starts, sizes)):
            mark[place[s:s + size]] = 1
            common = np.add.reduceat(mark[place], starts)
            mark[place[s:s + size]] = 0
            linked[k] = common >= similarity * (size + sizes - common)
        linked &= ~np.eye(len(sets), dtype=bool)
        if side is not None:
            linked &= side[:, None] != side[None, :]
        root = np.arange(len(sets))
        while True:
            nearest = np.minimum(root, np.where(linked, root, len(sets)).min(axis=1))
            if (nearest == root).all():
                return linked @ copies, root
            root = nearest

    def compare(table):
        table = table.combine_chunks().sort_by([("cluster", "ascending"), ("node", "ascending")])
        node, cluster, copies, block = (table[c].to_numpy() for c in ("node", "cluster", "copies", "block"))
        tokens = table["tokens"].combine_chunks()
        flat, ends = tokens.values.to_numpy(zero_copy_only=False).view(np.uint64), tokens.offsets.to_numpy()
        settled = len(node) > 0 and table["i"][0].as_py() < 0
        cross = not settled and table["i"][0].as_py() != table["j"][0].as_py()
        cuts = np.r_[0, np.flatnonzero(np.diff(cluster)) + 1, len(node)]
        counts, roots = np.zeros(len(node), np.int64), node.copy()
        for s, e in zip(cuts[:-1], cuts[1:]):
            if e - s > 1:
                sets = [_grams(flat[a:b], n) for a, b in zip(ends[s:e], ends[s + 1:e + 1])]
                counts[s:e], root = links(sets, copies[s:e], block[s:e] if cross else None)
                roots[s:e] = node[s:e][root]
        return pa.table({"node": node, "linked": counts, "root": roots, "settled": np.full(len(node), settled)})

    return compare


def _verified(clusters: DataFrame, nodes: DataFrame, texts: DataFrame, n: int, similarity: float) -> DataFrame:
    """(node, linked, root, settled) for each node and block that it took part in."""
    members = clusters.join(nodes.select("node", "n_grams", "copies", "first"), "node")
    sizes = members.groupBy("cluster").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_NODES), F.ceil(F.sum("n_grams") / BLOCK_GRAMS)).cast("int").alias("blocks"))
    members = _stored(members.join(sizes, "cluster"), "clusters")
    count = members.count()
    bins = count // BLOCK_NODES + 1
    # A row can be repeated; one stands for the node.
    first = members.select("node", F.col("first.id").alias("first_id"), F.col("first.text_key").alias("first_key"))
    # Most documents are in no cluster; their texts are not shuffled.
    rows = maybe_among(texts, "text_key", first.select(F.col("first_key").alias("text_key")), count)
    rows = rows.join(first, (F.col("text_key") == F.col("first_key")) & F.col("id").eqNullSafe(F.col("first_id")))
    rows = _token_hashes(rows, "node").groupBy("node").agg(F.first("tokens").alias("tokens"))
    rows = rows.join(members.drop("first"), "node").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    alone = F.col("blocks") == 1
    rows = rows.select("node", "cluster", "copies", "tokens", "block", F.when(alone, F.pmod(F.xxhash64("cluster"), F.lit(bins))).otherwise(F.col("cluster")).alias("bin"),
                       F.explode(F.when(alone, F.array(F.lit(-1))).otherwise(F.sequence(F.lit(0), F.col("blocks") - 1))).alias("other"))
    rows = rows.withColumn("i", F.when(F.col("other") < 0, -1).otherwise(F.least("block", "other"))).withColumn("j", F.greatest("block", "other"))
    return rows.groupBy("bin", "i", "j").applyInArrow(_comparer(n, similarity), "node long, linked long, root long, settled boolean")


def without_near_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` with one document of each class of near duplicates: the one with the smallest id.

    Of rows that share both id and text, one stays.  Documents without words are kept.
    """
    _, found = _classified(docs, text_col, id_col, **options)
    no_id, same = F.lit(-(2**63)), ["id", "text_key"]
    stays = found.where("first = head").select(F.coalesce("head.id", no_id).alias("id"), F.col("head.text_key").alias("text_key"))
    text = F.col(text_col)
    rows = docs.where(has_words(text)).select(packed(docs), F.coalesce(F.col(id_col), no_id).alias("id"), _text_key(text).alias("text_key"))
    kept = rows.join(stays, same).withColumn("_n", F.row_number().over(W.partitionBy(*same).orderBy("id")))
    return kept.where("_n = 1").select("doc.*").union(docs.where(~has_words(text)))


def near_duplicate_classes(spark, sf_dir: str) -> DataFrame:
    """Every document with its class of near duplicates and its number of links."""
    return near_duplicates(documents(spark, sf_dir, "doc_id", "text"))
