"""Packing documents into training sequences of bounded length, in order.

Documents are tokenised and laid end to end, each closed by an end token.
Dynamic programming chooses where to cut this stream into windows: a cut at a
document's end is free, one at a sentence's end costs a little, one inside a
sentence more, and every unfilled place of a window costs one.  The best
predecessor of a cut is the minimum over a sliding range, kept in a monotone
queue, so the work grows with the number of possible cuts.

Each task packs the documents of its own partition in the order they have
there, so nothing is shuffled.  Defined results: a null or empty text is its
end token alone; long texts span as many windows as they need; repeated rows
are packed each.
"""

from __future__ import annotations

import json
import os
import re
from collections import deque
from functools import cached_property
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.words import byte_of_symbol, documents, in_small_batches

LENGTH = 2048
END_TOKEN = 1
SENTENCE_CUT, INNER_CUT = 4, 64
#: A worker that remembers more words than this starts afresh.
REMEMBERED = 200_000
#: Printable ASCII, and Latin letters and signs up to U+012F.
PLAIN = re.compile("[\n!-~\u00a1-\u012f]*")
#: Windows that are planned together.
AHEAD = 32


class Numbers(dict):
    """Numbers words from 0 in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class Encoder:
    """Token ids of whole texts, looked up word by word.

    The tokenizer never joins what white space separates, so the ids of a text
    are those of its words in a row, and each distinct word is encoded once
    while it is remembered.  Words of Latin letters and ASCII marks are encoded
    many at a time from the vocabulary's ranks; others, and those that hold a
    special token, are left to the tokenizer itself.
    """

    def __init__(self, definition: str):
        import regex
        import tiktoken

        self.definition = definition
        spec = json.loads(definition)
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.parts = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        # A space stands for the end of a part: no part holds one.
        symbol = byte_of_symbol()
        ranks = {}
        for token, i in spec["model"]["vocab"].items():
            if token not in self.special:
                part = token.removesuffix("</w>")
                ranks[bytes(symbol[c] for c in part) + b" " * (part != token)] = i
        self.ranked = tiktoken.Encoding("parts", pat_str=r"[^ \n]+ |\n", mergeable_ranks=ranks, special_tokens={})
        self.line_feed = ranks[b"\n"]
        self.numbers, self.tokens = Numbers(), []
        self.stops = np.array([ranks[x] for x in (b". ", b"! ", b"? ")], np.uint32)

    @cached_property
    def tokenizer(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_str(self.definition)

    def _encode_plain(self, words: list[str]) -> list[bytes]:
        ids = self.ranked.encode_to_numpy(self.parts.sub(r"\g<0> ", "\n".join([*words, ""]).lower()), disallowed_special=())
        data, ends = ids.tobytes(), (np.flatnonzero(ids == self.line_feed) * 4).tolist()
        return [data[s:e] for s, e in zip([0, *[e + 4 for e in ends]], ends)]

    def _plain(self, text: str) -> bool:
        return PLAIN.fullmatch(text) is not None and not any(x in text for x in self.special)

    def _encode_new(self, words: list[str]) -> list[bytes]:
        if self._plain("\n".join(words)):
            return self._encode_plain(words)
        plain = [w for w in words if self._plain(w)]
        found = dict(zip(plain, self._encode_plain(plain)))
        return [found[w] if w in found else np.array(self.tokenizer.encode(w, add_special_tokens=False).ids, np.uint32).tobytes() for w in words]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.numbers) > REMEMBERED:
            self.numbers, self.tokens = Numbers(), []
        # Only the two commonest kinds of white space part words here; others stay inside and are left to the tokenizer.
        number = self.numbers.__getitem__
        numbered = [list(map(number, t.replace("\n", " ").split(" "))) for t in texts]
        new = list(islice(reversed(self.numbers), len(self.numbers) - len(self.tokens)))[::-1]
        self.tokens += self._encode_new(new)
        tokens = self.tokens.__getitem__
        return [np.frombuffer(b"".join(map(tokens, ws)), np.uint32) for ws in numbered]


def cuts(ends: np.ndarray, costs: np.ndarray, length: int) -> list[int]:
    """The positions that close the windows, out of ``ends`` (ascending) with their ``costs``.

    Minimises unfilled places plus costs.  No two neighbouring ends, nor 0 and
    the first, may be more than ``length`` apart.
    """
    at, price = [0, *ends.tolist()], [0, *costs.tolist()]
    best, back = [0] * len(at), [0] * len(at)
    queue = deque([(0, 0)])  # (best + position, index), both rising
    for j in range(1, len(at)):
        p = at[j]
        low = p - length
        while at[queue[0][1]] < low:
            queue.popleft()
        least, i = queue[0]
        best[j] = f = least + length - p + price[j]
        back[j] = i
        f += p
        while queue and queue[-1][0] >= f:
            queue.pop()
        queue.append((f, j))
    out, j = [], len(at) - 1
    while j:
        out.append(at[j])
        j = back[j]
    return out[::-1]


_encoders: dict[int, Encoder] = {}


def _packer(definition, length: int, end_token: int, batch_texts: int = 64):
    """A function over Arrow batches of (id, text) that returns the pieces of the sequences."""

    def windows(stream, stops, last: bool):
        """Plan the documents of ``stream``; all windows but the last are final unless ``last``."""
        ids = np.concatenate([d[1] for d in stream])
        closes = np.cumsum([len(d[1]) for d in stream])
        sentence = np.flatnonzero(np.isin(ids, stops)) + 1
        inner = np.arange(length // 4, len(ids), length // 4)
        ends = np.concatenate([closes, sentence, inner])
        costs = np.repeat([0, SENTENCE_CUT, INNER_CUT], [len(closes), len(sentence), len(inner)])
        order = np.lexsort((costs, ends))
        ends, costs = ends[order], costs[order]
        first = np.r_[True, ends[1:] != ends[:-1]]
        planned = cuts(ends[first], costs[first], length)
        return ids, closes, planned if last else planned[:-1]

    def pack(batches):
        definition_text = definition.value
        key = hash(definition_text)
        encoder = _encoders.get(key) or _encoders.setdefault(key, Encoder(definition_text))
        sequence = TaskContext.get().partitionId() << 33
        stream: list[tuple] = []  # (id, token ids left, tokens before them, tokens in all)
        waiting = 0

        def flush(last: bool):
            nonlocal sequence, stream, waiting
            ids, closes, planned = windows(stream, encoder.stops, last)
            rows, begin, d = [], 0, 0
            for end in planned:
                pos = begin
                while pos < end:
                    opened = closes[d] - len(stream[d][1])
                    stop = min(end, int(closes[d]))
                    rows.append((stream[d][0], stream[d][2] + pos - int(opened), stop - pos, ids[pos:stop].tobytes(), stream[d][3], sequence, pos - begin))
                    pos = stop
                    if stop == closes[d]:
                        d += 1
                begin = end
                sequence += 1
            rest = stream[d:]
            if rest:
                used = begin - int(closes[d] - len(rest[0][1]))
                rest[0] = (rest[0][0], rest[0][1][used:], rest[0][2] + used, rest[0][3])
            stream, waiting = rest, len(ids) - begin
            columns = list(zip(*rows)) if rows else [()] * 7
            types = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        id_type = pa.int64()
        for batch in batches:
            id_type = batch.schema.field(0).type
            for k in range(0, batch.num_rows, batch_texts):
                part = batch.slice(k, batch_texts)
                names, texts = part.column(0).to_pylist(), [t or "" for t in part.column(1).to_pylist()]
                for name, ids in zip(names, encoder.encode(texts)):
                    ids = np.append(ids, np.uint32(end_token))
                    stream.append((name, ids, 0, len(ids)))
                    waiting += len(ids)
                if waiting > AHEAD * length:
                    yield flush(False)
        if stream:
            yield flush(True)

    return pack


def pack(docs: DataFrame, tokenizer_file: str | None = None, text_col: str = "text", id_col: str = "doc_id", length: int = LENGTH, end_token: int = END_TOKEN) -> DataFrame:
    """The pieces of all sequences.

    Columns: the id, start (the document's tokens before the piece), length,
    ids (the piece's token ids, 32 bits each, little-endian), doc_tokens,
    sequence_id and offset (the piece's place in its sequence).  The tokenizer
    must be a lower-casing byte-level BPE with word ends that drops white space;
    by default it is word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    file = Path(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    definition = docs.sparkSession.sparkContext.broadcast(file.read_text(encoding="utf-8"))  # a vocabulary file, a few MB
    kind = dict(docs.dtypes)[id_col]
    pieces = in_small_batches(docs).select(id_col, text_col).mapInArrow(
        _packer(definition, length, end_token), f"id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
    return pieces.withColumnRenamed("id", id_col)


def packed_sequences(spark, sf_dir: str) -> DataFrame:
    """The pieces of the training sequences that hold all documents."""
    pieces = pack(documents(spark, sf_dir, "doc_id", "text"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
