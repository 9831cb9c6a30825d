"""Alignment of two tokenizers' tokens over the same texts, byte by byte.

Both tokenizers cut the bytes of a space and the text.  Where tokens of both
end at the same byte, a group closes: it holds the tokens that cover the same
stretch of text.  A token of one and a token of the other are linked when
their byte ranges overlap.

Long texts are cut into byte ranges that are tokenised by different tasks,
each tokenizer at its own next safe place.  A range yields a fragment: an open
prefix up to its first common end, its closed groups, and an open suffix.
Fragments compose associatively: the suffix of one and the prefix of the next
are aligned together.  A tree of such steps, several fragments at a time, puts
a text together again.

The first tokenizer is a byte-level BPE, the second a piece model with byte
fallback.  Strings of special tokens inside texts are plain text.

Defined results: null and empty texts, and those that the second tokenizer
does not keep byte for byte, have no tokens, groups or links.  Repeated rows
are aligned each.  An empty table gives no rows.
"""

from __future__ import annotations

import json
import os
import re
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerlake.llm.words import byte_of_symbol, documents, in_small_batches, stored

#: Texts of more characters are cut; so long is a range, at least.
RANGE_CHARS = 65_536
#: Fragments that are composed in one step.
FAN_IN = 8
#: Texts whose link counts are looked up together.
BLOCK_SHIFT = 10

# The split pattern of the byte-level vocabulary, as published with it.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Neither tokenizer joins what these places part: white space before a word goes with the word.
CUT_A = re.compile(r"(?<=\w)(?=[ \n]\w)")
CUT_B = re.compile("(?<=[^ ▁])(?= [^ ])")

LINKS = "array<struct<a: int, b: int, times: int>>"
FRAGMENT = "struct<place: long, prefix: binary, closed: struct<n_a: long, n_b: long, n_groups: long, groups: string, links: binary>, suffix: binary>"
TOKENS = np.dtype([("side", "i4"), ("id", "i4"), ("end", "i8")])


class Tokenizers:
    """Both tokenizers with the bytes of their tokens."""

    def __init__(self, definition: str, model: bytes):
        import sentencepiece
        import tiktoken

        symbol = byte_of_symbol()
        spec = json.loads(definition)
        special = {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes(symbol[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.a = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.piece = [bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.length_a = np.zeros(max(ranks.values()) + 1, np.int64)
        self.length_a[list(ranks.values())] = [len(t) for t in ranks]
        self.length_b = np.array([len(p) for p in self.piece], np.int64)
        # A token's text as it follows another group, another token of its side, or the first side of its group.
        self.size = max(len(self.length_a), len(self.length_b))
        self.written = [f"{mark}{i}" for mark in ";,|" for i in range(self.size)]

    def encode_b(self, texts: list[str]) -> list[np.ndarray | None]:
        """Token ids of each text, read with a space before it; None where they do not spell it."""
        found = self.b.encode(texts, num_threads=1)
        spelled = self.piece.__getitem__
        return [np.array(ids, np.int32) if b"".join(map(spelled, ids)) == b" " + t.encode() else None for t, ids in zip(texts, found)]


_loaded: dict[int, Tokenizers] = {}


def _tokenizers(files) -> Tokenizers:
    definition, model = files.value
    key = hash((definition, model))
    return _loaded.get(key) or _loaded.setdefault(key, Tokenizers(definition, model))


class Aligned(NamedTuple):
    """Closed groups of one or more texts, with an entry for each text."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    groups: list[str]
    link_ends: np.ndarray  # where each text's links end in the three below
    link_a: np.ndarray
    link_b: np.ndarray
    times: np.ndarray


def align(t: Tokenizers, a: np.ndarray, a_ends: np.ndarray, b: np.ndarray, b_ends: np.ndarray, text_ends: np.ndarray) -> Aligned:
    """Align tokens that end, on both sides, at each of ``text_ends``.  All ends ascend."""
    common = a_ends[b_ends[np.searchsorted(b_ends, a_ends)] == a_ends]
    group_a, group_b = np.searchsorted(common, a_ends), np.searchsorted(common, b_ends)
    groups = np.arange(len(common) + 1)
    start_a, start_b = np.searchsorted(group_a, groups), np.searchsorted(group_b, groups)
    # All tokens in one row: group by group, first those of a, then those of b.
    row = np.empty(len(a) + len(b), np.int64)
    first_a, first_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
    first_a[start_a[:-1]], first_b[start_b[:-1]] = True, True
    row[np.arange(len(a)) + start_b[group_a]] = a + np.where(first_a, 0, t.size)
    row[np.arange(len(b)) + start_a[group_b + 1]] = b + np.where(first_b, 2 * t.size, t.size)
    last_a, last_b = np.searchsorted(a_ends, text_ends, "right"), np.searchsorted(b_ends, text_ends, "right")
    cuts = [0, *(last_a + last_b).tolist()]
    written, codes = t.written.__getitem__, row.tolist()
    texts = ["".join(map(written, codes[s:e]))[1:] for s, e in zip(cuts[:-1], cuts[1:])]
    # Between two neighbouring ends lies exactly one overlap of a token with a token.
    ends = np.union1d(a_ends, b_ends)
    text = np.searchsorted(text_ends, ends)
    pair = a[np.searchsorted(a_ends, ends)].astype(np.int64) * t.size + b[np.searchsorted(b_ends, ends)]
    keys, times = np.unique(text * t.size**2 + pair, return_counts=True)
    link_text, pair = np.divmod(keys, t.size**2)
    before = np.r_[0, np.searchsorted(common, text_ends, "right")]
    return Aligned(np.diff(np.r_[0, last_a]), np.diff(np.r_[0, last_b]), np.diff(before), texts,
                   np.searchsorted(link_text, np.arange(len(text_ends)), "right"), pair // t.size, pair % t.size, times)


class Fragment(NamedTuple):
    """The tokens of a byte range.  Without a common end all are in ``prefix`` and ``suffix`` is None."""

    prefix: np.ndarray
    closed: Aligned | None
    suffix: np.ndarray | None


def _merged(t: Tokenizers, parts: list[Aligned]) -> Aligned | None:
    """Groups of neighbouring stretches of one text as one."""
    parts = [p for p in parts if p is not None]
    if len(parts) < 2:
        return parts[0] if parts else None
    pair = np.concatenate([p.link_a.astype(np.int64) * t.size + p.link_b for p in parts])
    keys, place = np.unique(pair, return_inverse=True)
    times = np.bincount(place, np.concatenate([p.times for p in parts])).astype(np.int64)
    total = [np.array([sum(int(getattr(p, c)[0]) for p in parts)]) for c in ("n_a", "n_b", "n_groups")]
    return Aligned(*total, [";".join(p.groups[0] for p in parts)], np.array([len(keys)]), keys // t.size, keys % t.size, times)


def _closed(t: Tokenizers, tokens: np.ndarray) -> Aligned | None:
    """The groups of ``tokens``, which end together."""
    if not len(tokens):
        return None
    a, b = tokens[tokens["side"] == 0], tokens[tokens["side"] == 1]
    return align(t, a["id"], a["end"], b["id"], b["end"], a["end"][-1:])


def fragment(t: Tokenizers, tokens: np.ndarray) -> Fragment:
    """The fragment of a stretch of tokens, those of each side in order."""
    common = np.intersect1d(tokens["end"][tokens["side"] == 0], tokens["end"][tokens["side"] == 1])
    if not len(common):
        return Fragment(tokens, None, None)
    end = tokens["end"]
    return Fragment(tokens[end <= common[0]], _closed(t, tokens[(end > common[0]) & (end <= common[-1])]), tokens[end > common[-1]])


def compose(t: Tokenizers, left: Fragment, right: Fragment) -> Fragment:
    """The fragment of two neighbouring ranges."""
    opened = left.prefix if left.suffix is None else left.suffix
    middle = fragment(t, np.concatenate([opened, right.prefix]))
    if left.suffix is None:
        prefix, closed = middle.prefix, [middle.closed]
    elif middle.suffix is None:
        return Fragment(left.prefix, left.closed, middle.prefix)
    else:
        prefix, closed = left.prefix, [left.closed, _closed(t, middle.prefix), middle.closed]
    if right.suffix is None:
        return Fragment(prefix, _merged(t, closed), middle.suffix)
    return Fragment(prefix, _merged(t, [*closed, right.closed]), right.suffix)


def whole(t: Tokenizers, f: Fragment) -> Aligned | None:
    """All groups of a text, from its only fragment."""
    return _merged(t, [_closed(t, f.prefix), f.closed])


def _links(x: Aligned, none_before: np.ndarray) -> pa.ListArray:
    """Links as lists; ``none_before`` gives the number of texts up to each row."""
    ends = np.r_[0, x.link_ends][none_before]
    values = pa.StructArray.from_arrays([pa.array(v.astype(np.int32)) for v in (x.link_a, x.link_b, x.times)], names=["a", "b", "times"])
    return pa.ListArray.from_arrays(pa.array(np.r_[0, ends].astype(np.int32)), values)


def _rows(ids: pa.Array, full: np.ndarray, x: Aligned | None) -> pa.RecordBatch:
    """One row for each id; those that are ``full`` take the texts of ``x`` in order."""
    columns = [np.zeros(len(full), np.int64) for _ in range(3)]
    groups = np.full(len(full), "", object)
    if x is None:
        links = pa.array([[]] * len(full), pa.list_(pa.struct([(c, pa.int32()) for c in ("a", "b", "times")])))
    else:
        for column, values in zip(columns, (x.n_a, x.n_b, x.n_groups)):
            column[full] = values
        groups[full] = x.groups
        links = _links(x, np.cumsum(full))
    return pa.RecordBatch.from_arrays([ids, *map(pa.array, columns), pa.array(groups, pa.string()), links], names=["id", "n_a", "n_b", "n_groups", "groups", "links"])


def _aligner(files, batch_texts: int = 64):
    """A function over Arrow batches of (id, text), each text short enough to be aligned whole."""

    def run(batches):
        t = _tokenizers(files)
        for batch in batches:
            for k in range(0, batch.num_rows, batch_texts):
                part = batch.slice(k, batch_texts)
                texts = [x or "" for x in part.column(1).to_pylist()]
                found = t.encode_b(texts)
                full = np.array([x is not None and text != "" for x, text in zip(found, texts)])
                if not full.any():
                    yield _rows(part.column(0), full, None)
                    continue
                b = [x for x, f in zip(found, full) if f]
                a = [t.a.encode_ordinary(" " + text) for text, f in zip(texts, full) if f]
                all_a, all_b = np.concatenate([np.array(x, np.int32) for x in a]), np.concatenate(b)
                a_ends, b_ends = np.cumsum(t.length_a[all_a]), np.cumsum(t.length_b[all_b])
                yield _rows(part.column(0), full, align(t, all_a, a_ends, all_b, b_ends, a_ends[np.cumsum([len(x) for x in a]) - 1]))

    return run


def _cutter(range_chars: int):
    """A function over Arrow batches of (id, text): the byte ranges of each text, with a place for each tokenizer to start and stop."""

    def places(text: str, pattern: re.Pattern) -> list[int]:
        out = [0]
        while found := pattern.search(text, out[-1] + range_chars):
            out.append(found.start())
        return [*out, len(text)]

    def run(batches):
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            for k in range(batch.num_rows):
                text = " " + batch.column(1)[k].as_py()
                a, b = places(text, CUT_A), places(text, CUT_B)
                parts = max(len(a), len(b)) - 1
                a, b = [x + [len(text)] * (parts + 1 - len(x)) for x in (a, b)]
                start, rows = 0, []
                for i in range(parts):
                    low, high = min(a[i], b[i]), max(a[i + 1], b[i + 1])
                    rows.append((number, parts, i, text[low:high], start, a[i] - low, a[i + 1] - low, b[i] - low, b[i + 1] - low))
                    if i + 1 < parts:
                        start += len(text[low:min(a[i + 1], b[i + 1])].encode())
                columns = [pa.array(c, pa.string() if j == 3 else pa.int64()) for j, c in enumerate(zip(*rows))]
                ids = pa.concat_arrays([batch.column(0).slice(k, 1)] * parts)
                yield pa.RecordBatch.from_arrays([ids, *columns], names=["id", "text_no", "parts", "place", "part", "start", "a_from", "a_to", "b_from", "b_to"])
                number += 1

    return run


def _packed(place: int, f: Fragment | None) -> dict:
    if f is None:
        return {"place": place}
    c = f.closed
    closed = c and {"n_a": int(c.n_a[0]), "n_b": int(c.n_b[0]), "n_groups": int(c.n_groups[0]), "groups": c.groups[0],
                    "links": np.stack([c.link_a, c.link_b, c.times]).astype(np.int64).tobytes()}
    return {"place": place, "prefix": f.prefix.tobytes(), "closed": closed, "suffix": None if f.suffix is None else f.suffix.tobytes()}


def _unpacked(row: dict) -> Fragment | None:
    if row["prefix"] is None:
        return None
    c = row["closed"]
    if c:
        links = np.frombuffer(c["links"], np.int64).reshape(3, -1)
        c = Aligned(*(np.array([c[k]]) for k in ("n_a", "n_b", "n_groups")), [c["groups"]], np.array([links.shape[1]]), *links)
    return Fragment(np.frombuffer(row["prefix"], TOKENS), c, None if row["suffix"] is None else np.frombuffer(row["suffix"], TOKENS))


_FRAGMENT_TYPE = pa.struct([
    ("place", pa.int64()), ("prefix", pa.binary()),
    ("closed", pa.struct([("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("groups", pa.string()), ("links", pa.binary())])),
    ("suffix", pa.binary())])


def _fragmenter(files):
    """A function over Arrow batches of byte ranges: the fragment of each, without a prefix where the text is not kept byte for byte."""

    def run(batches):
        t = _tokenizers(files)
        for batch in batches:
            for k in range(batch.num_rows):
                text, start, a_from, a_to, b_from, b_to, place = (batch.column(c)[k].as_py() for c in ("part", "start", "a_from", "a_to", "b_from", "b_to", "place"))
                found, made = [np.zeros(0, np.int32)] if b_from == b_to else t.encode_b([text[b_from + 1:b_to]]), None
                if found[0] is not None:
                    a, b = np.array(t.a.encode_ordinary(text[a_from:a_to]), np.int32), found[0]
                    tokens = np.zeros(len(a) + len(b), TOKENS)
                    tokens["side"][len(a):] = 1
                    tokens["id"] = np.r_[a, b]
                    tokens["end"] = start + np.r_[len(text[:a_from].encode()) + np.cumsum(t.length_a[a]), len(text[:b_from].encode()) + np.cumsum(t.length_b[b])]
                    made = fragment(t, tokens)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(k, 1) for c in ("id", "text_no", "parts")), pa.array([_packed(place, made)], _FRAGMENT_TYPE)], names=["id", "text_no", "parts", "fragment"])

    return run


def _composer(files):
    """A function over the Arrow table of neighbouring fragments of one text: their composition."""

    def run(table):
        t = _tokenizers(files)
        rows = sorted(table["fragment"].to_pylist(), key=lambda r: r["place"])
        made = _unpacked(rows[0])
        for row in rows[1:]:
            after = _unpacked(row)
            made = None if made is None or after is None else compose(t, made, after)
        first = table.slice(0, 1)
        return pa.table({"id": first["id"], "text_no": first["text_no"], "parts": first["parts"],
                         "fragment": pa.array([_packed(rows[0]["place"] // FAN_IN, made)], _FRAGMENT_TYPE)})

    return run


def _finisher(files):
    """A function over Arrow batches of the only fragments of their texts."""

    def run(batches):
        t = _tokenizers(files)
        for batch in batches:
            for k in range(batch.num_rows):
                f = _unpacked(batch.column("fragment")[k].as_py())
                x = f and whole(t, f)
                yield _rows(batch.column("id").slice(k, 1), np.array([x is not None]), x)

    return run


def aligned(docs: DataFrame, byte_file: str | None = None, piece_file: str | None = None, text_col: str = "text", id_col: str = "doc_id",
            range_chars: int = RANGE_CHARS) -> DataFrame:
    """One row per document: id, n_a, n_b, n_groups, groups and links.

    ``groups`` lists token ids, as in ``12,7|90;3|4,5``: a bar between the two
    sides of a group, a semicolon between groups.  ``links`` holds each pair of
    linked ids with the number of its occurrences.  The files default to
    byte_bpe_50k.json and piece_bpe_32k.model in the folder that TOKENIZER_DIR
    names.
    """
    byte_file = byte_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    piece_file = piece_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    files = docs.sparkSession.sparkContext.broadcast((Path(byte_file).read_text(encoding="utf-8"), Path(piece_file).read_bytes()))  # vocabularies, a few MB
    kind = dict(docs.dtypes)[id_col]
    texts = in_small_batches(docs).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    long = F.coalesce(F.length("text") > range_chars, F.lit(False))
    result = f"id {kind}, n_a long, n_b long, n_groups long, groups string, links {LINKS}"
    found = texts.where(~long).mapInArrow(_aligner(files), result)

    ranges = texts.where(long).mapInArrow(
        _cutter(range_chars), f"id {kind}, text_no long, parts long, place long, part string, start long, a_from long, a_to long, b_from long, b_to long")
    ranges = stored(ranges.repartition("text_no", "place"), "byte-ranges")
    head = f"id {kind}, text_no long, parts long, fragment {FRAGMENT}"
    fragments = ranges.mapInArrow(_fragmenter(files), head)
    most = ranges.agg(F.max("parts")).first()[0] or 0
    while most > 1:
        step = F.floor(F.col("fragment.place") / FAN_IN).alias("step")
        fragments = fragments.groupBy("text_no", step).applyInArrow(_composer(files), head)
        most = -(-most // FAN_IN)
    return found.union(fragments.mapInArrow(_finisher(files), result)).withColumnRenamed("id", id_col)


def _weigher(block_col: str):
    """A function over the Arrow tables of a block's texts and its pairs: the texts with sums over their links."""

    def run(texts, pairs):
        keys = (pairs["a"].to_numpy().astype(np.int64) << 32) | pairs["b"].to_numpy()
        order = np.argsort(keys)
        keys, documents, best = keys[order], pairs["documents"].to_numpy()[order], pairs["best"].to_numpy()[order]
        lists = texts["links"].combine_chunks()
        flat, ends = lists.flatten(), np.r_[0, np.cumsum(lists.value_lengths().to_numpy())].astype(np.int64)
        a, b, times = (flat.field(c).to_numpy().astype(np.int64) for c in ("a", "b", "times"))
        place = np.searchsorted(keys, (a << 32) | b)
        out = texts.drop_columns([block_col])
        for name, value in (("n_links", times), ("n_best", times * best[place]), ("count_sum", times * documents[place])):
            out = out.append_column(name, pa.array(np.diff(np.r_[0, np.cumsum(value)][ends])))
        return out

    return run


def with_link_counts(texts: DataFrame) -> DataFrame:
    """Add sums over each text's links, weighed by how many texts hold the same pair linked.

    ``texts`` has a column ``links`` as ``aligned`` returns it.  n_links is the
    number of links, count_sum the sum of their pairs' counts, and n_best the
    number of links whose pair is the most frequent one of its first id.

    Neighbouring texts form blocks; only a block's distinct pairs meet the
    counts of the whole corpus, so a pair that every text holds is looked up
    once a block.
    """
    number = F.monotonically_increasing_id()
    # Texts with many links are blocks of their own, so a block's size is bounded by its texts'.
    block = F.when(F.size("links") > 10_000, -1 - number).otherwise(F.shiftright(number, BLOCK_SHIFT))
    texts = stored(texts.withColumn("_block", block), "aligned-texts")
    inside = stored(texts.select("_block", F.explode("links").alias("link")).groupBy("_block", "link.a", "link.b").agg(F.count("*").alias("n")), "block-pairs")
    counts = inside.groupBy("a", "b").agg(F.sum("n").alias("documents"))
    counts = counts.withColumn("best", F.col("documents") == F.max("documents").over(W.partitionBy("a")))
    pairs = inside.select("_block", "a", "b").join(counts, ["a", "b"])
    kept = [f.simpleString().replace(":", " ", 1) for f in texts.drop("_block").schema.fields]
    return texts.groupBy("_block").cogroup(pairs.groupBy("_block")).applyInArrow(
        _weigher("_block"), ", ".join([*kept, "n_links long", "n_best long", "count_sum long"]))


def token_alignment(spark, sf_dir: str) -> DataFrame:
    """Every document with the sizes of its alignment, a digest of its groups and how common its links are."""
    found = aligned(documents(spark, sf_dir, "doc_id", "text")).select(
        "doc_id", "n_a", "n_b", "n_groups", "links", F.when(F.col("n_a") == 0, "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"))
    return with_link_counts(found).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
