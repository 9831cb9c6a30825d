"""Dropping lines that many documents share, with two Bloom filters in front of the shuffle.

A first pass notes the hash of every line in a filter of lines seen once and,
when it is there already, in a filter of lines seen twice.  Tasks keep filters
of their own, which are merged piece by piece; what two of them have seen once
counts as seen twice.  Only lines that the second filter suspects are shuffled.
Their documents are then counted exactly, so a false alarm of the filters
costs a little traffic and never a line.

A line's key is the line without white space at its ends and with A-Z in lower
case.  Filters have ``filter_bits`` bits each, whatever the size of the table;
this bounds what is broadcast.

Defined results: a null or empty text is one empty line; empty keys are never
dropped.  Each row counts as a document, repeated rows too.  When
``keep_first``, the line stays where its document's id is smallest (null ids
last), at its first place there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.words import documents, in_small_batches, packed
from ledgerlake.session import scratch_path

FILTER_BITS = 1 << 26
PIECE_BYTES = 1 << 16
WHITE = b" \t\n\x0b\f\r"


def _keys(text: str | None) -> list[bytes]:
    return [line.strip(WHITE).lower() for line in (text or "").encode().split(b"\n")]


def _bits(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Two places in a filter for each hash."""
    return hashes % np.uint64(size), (hashes >> np.uint64(32)) * np.uint64(0x9E3779B1) % np.uint64(size)


def _held(filter_: np.ndarray, places: np.ndarray) -> np.ndarray:
    return filter_[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1


def _add(filter_: np.ndarray, places: np.ndarray) -> None:
    np.bitwise_or.at(filter_, places >> np.uint64(3), np.uint8(1) << (places & np.uint64(7)).astype(np.uint8))


def _distinct(text: str | None, shortest: int) -> list[bytes]:
    return [k for k in dict.fromkeys(_keys(text)) if len(k) >= shortest and (shortest < 2 or len(k.decode()) >= shortest)]


def seen_twice(texts: DataFrame, shortest: int, filter_bits: int) -> np.ndarray:
    """The filter of line keys that two documents or more hold; others are in it by chance only."""
    from xxhash import xxh3_64_intdigest

    schema = "piece int, once binary, twice binary"
    pieces = filter_bits // 8 // PIECE_BYTES

    def note(batches):
        once, twice = np.zeros(filter_bits // 8, np.uint8), np.zeros(filter_bits // 8, np.uint8)
        for batch in batches:
            hashes = [xxh3_64_intdigest(k) for t in batch.column(0).to_pylist() for k in _distinct(t, shortest)]
            hashes, times = np.unique(np.array(hashes, np.uint64), return_counts=True)
            a, b = _bits(hashes, filter_bits)
            again = (times > 1) | (_held(once, a) & _held(once, b) == 1)
            for places in (a, b):
                _add(twice, places[again])
                _add(once, places)
        yield from _pieces(once, twice, range(pieces))

    def merge(batches):
        known = {}
        for batch in batches:
            for piece, once, twice in zip(*(c.to_pylist() for c in batch.columns)):
                once, twice = np.frombuffer(once, np.uint8), np.frombuffer(twice, np.uint8)
                if piece in known:
                    o, t = known[piece]
                    t |= twice | (o & once)
                    o |= once
                else:
                    known[piece] = once.copy(), twice.copy()
        for piece, (o, t) in known.items():
            yield pa.RecordBatch.from_pydict({"piece": pa.array([piece], pa.int32()), "once": [o.tobytes()], "twice": [t.tobytes()]})

    def _pieces(once, twice, which):
        for piece in which:
            part = slice(piece * PIECE_BYTES, (piece + 1) * PIECE_BYTES)
            if once[part].any():
                yield pa.RecordBatch.from_pydict({"piece": pa.array([piece], pa.int32()), "once": [once[part].tobytes()], "twice": [twice[part].tobytes()]})

    merged = texts.mapInArrow(note, schema).repartition("piece").mapInArrow(merge, schema)
    out = np.zeros(filter_bits // 8, np.uint8)
    for row in merged.select("piece", "twice").toLocalIterator():  # filter_bits in all
        out[row.piece * PIECE_BYTES:(row.piece + 1) * PIECE_BYTES] = np.frombuffer(row.twice, np.uint8)
    return out


def drop_repeated_lines(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", documents_least: int = 10, shortest: int = 1,
                        keep_first: bool = False, filter_bits: int = FILTER_BITS) -> DataFrame:
    """Each document (struct doc) with kept_text, n_lines (before) and n_dropped.

    Lines whose key has ``shortest`` code points or more and is found in
    ``documents_least`` documents or more are dropped.
    """
    from xxhash import xxh3_64_intdigest

    spark = in_small_batches(docs).sparkSession
    text = F.col(text_col)
    suspects = spark.sparkContext.broadcast(seen_twice(docs.select(text), shortest, filter_bits))
    row_key = F.xxhash64(F.col(id_col), text)

    def suspected(batches):
        for batch in batches:
            rows, keys, places = [], [], []
            for row, t in enumerate(batch.column(2).to_pylist()):
                at = {}
                for i, k in enumerate(_keys(t)):
                    at.setdefault(k, []).append(i)
                at = {k: v for k, v in at.items() if len(k) >= shortest and (shortest < 2 or len(k.decode()) >= shortest)}
                if at:
                    a, b = _bits(np.array([xxh3_64_intdigest(k) for k in at], np.uint64), filter_bits)
                    for hit, (k, v) in zip(_held(suspects.value, a) & _held(suspects.value, b), at.items()):
                        if hit:
                            rows.append(row)
                            keys.append(k)
                            places.append(v)
            rows = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), batch.column(1).take(rows), pa.array(keys, pa.binary()), pa.array(places, pa.list_(pa.int32()))],
                                             names=["row_key", "id", "key", "places"])

    kind = dict(docs.dtypes)[id_col]
    path = scratch_path(spark, "suspected-lines")
    docs.select(row_key.alias("row_key"), F.col(id_col).alias("id"), text.alias("text")).mapInArrow(
        suspected, f"row_key long, id {kind}, key binary, places array<int>").write.parquet(path)
    lines = spark.read.parquet(path)
    first = F.struct(F.col("id").isNull(), "id", "row_key")
    shared = lines.groupBy("key").agg(F.count("*").alias("n"), F.min(first).alias("first")).where(F.col("n") >= documents_least)
    dropped = lines.join(shared, "key")
    if keep_first:
        dropped = dropped.withColumn("places", F.when(first == F.col("first"), F.slice("places", 2, F.size("places"))).otherwise(F.col("places")))
    # A document's lines are bounded by its text; repeated rows share one entry.
    dropped = dropped.groupBy("row_key").agg(F.array_distinct(F.flatten(F.collect_set("places"))).alias("places"))

    rows = docs.select(packed(docs), row_key.alias("row_key"), F.split(F.coalesce(text, F.lit("")), "\n").alias("lines")).join(dropped, "row_key", "left")
    places = F.coalesce("places", F.array().cast("array<int>"))
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), places)
    kept = F.when(F.size(places) == 0, F.coalesce(F.col("doc")[text_col], F.lit(""))).otherwise(F.array_join(F.transform(stay, lambda i: F.get("lines", i)), "\n"))
    return rows.select("doc", kept.alias("kept_text"), F.size("lines").cast("long").alias("n_lines"), F.size(places).cast("long").alias("n_dropped"))


def shared_lines(spark, sf_dir: str) -> DataFrame:
    """Every document's number of lines, how many of them ten documents share, and the digest of the rest."""
    found = drop_repeated_lines(documents(spark, sf_dir, "doc_id", "text"))
    return found.select(F.col("doc.doc_id").alias("doc_id"), "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
