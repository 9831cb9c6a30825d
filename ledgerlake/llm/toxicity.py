"""Toxicity by multiple-instance learning: documents are labelled, sentences are scored.

A sentence's probability is a logistic function of its words and
their beginnings.  A document is
toxic if any of its sentences is, so its probability is their noisy-or.  The
weights are trained from document labels alone by gradient descent on that
combination; the sentence scores then locate the offending sentences.

Training uses at most ``max_rows`` labelled documents, those with the smallest
hashes of their ids.  Every document is scored in whole.

Defined results: a null, empty or wordless text has no sentence to object to
and scores 0.  Labels without a document, or documents without an id, are not
used in training; of repeated labels the highest counts.
"""

from __future__ import annotations

import math
import re
from array import array
from collections import Counter
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.words import documents, in_small_batches, packed

MAX_ROWS = 6_000
#: A word or beginning of one has a weight of its own if so many training documents hold it.
MIN_DOCUMENTS = 10
#: Lengths of the beginnings of words that have weights, so that inflected forms share theirs.
BEGINNINGS = (3, 4, 5, 6, 7)
#: Words whose weight a worker remembers; beyond that it starts anew.
REMEMBERED = 1_000_000
SENTENCE = re.compile(r"[.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")


def _parts(word: str) -> list[str]:
    return [word, *(word[:k] + "*" for k in BEGINNINGS if len(word) > k)]


class Weights:
    """Weight of a word: the sum of those of its parts.  ``start`` is what every sentence starts from."""

    def __init__(self, start: float, parts: dict[str, float]):
        self.start, self.parts, self.known = start, parts, {}

    def logit(self, sentence: str) -> float | None:
        """Log-odds that a sentence is toxic; None if it has no words."""
        words = set(WORD.findall(sentence))
        if not words:
            return None
        if len(self.known) > REMEMBERED:
            self.known.clear()
        for w in words.difference(self.known):
            self.known[w] = sum(self.parts.get(p, 0.0) for p in _parts(w.lower()))
        return self.start + sum(map(self.known.__getitem__, words))


def _descend(y, word, sentence, document, size: int, sparsity: float, steps: int, rate: float = 0.3) -> tuple[np.ndarray, float]:
    """Adagrad on the mean log loss of the documents; ``sparsity`` draws weights to zero."""
    w, b, seen_w, seen_b = np.zeros(size), -7.0, np.full(size, 1e-8), 1e-8
    for _ in range(steps):
        z = np.bincount(sentence, w[word], len(document)) + b
        none = np.bincount(document, np.logaddexp(0, z), len(y))  # -log of the chance that no sentence is toxic
        pull = np.where(y == 1, -1 / np.expm1(np.maximum(none, 1e-9)), 1.0) / len(y)
        g = pull[document] / (1 + np.exp(-z))
        gw, gb = np.bincount(word, g[sentence], size) + 1e-5 * w, g.sum()
        seen_w, seen_b = seen_w + gw**2, seen_b + gb**2
        w, b = w - rate * gw / np.sqrt(seen_w), b - rate * gb / np.sqrt(seen_b)
        w = np.sign(w) * np.maximum(0, np.abs(w) - rate * sparsity / np.sqrt(seen_w))
    return w, b


def fit(texts: Iterable[str | None], labels: Iterable[int], sparsity: float = 3e-4) -> Weights:
    """Train on whole documents: a sparse fit chooses the parts of words that matter, a second one weighs them."""
    ids: dict[str, int] = {}
    spread: Counter = Counter()
    word, sentence, document, y = array("i"), array("i"), array("i"), []
    for text, label in zip(texts, labels):
        held = set()
        for s in SENTENCE.split((text or "").lower()):
            found = set(WORD.findall(s))
            if found:
                word.extend([ids.setdefault(w, len(ids)) for w in found])
                sentence.extend([len(document)] * len(found))
                document.append(len(y))
                held |= found
        if held:
            y.append(label)
            spread.update({p for w in held for p in _parts(w)})
    y = np.array(y, float)
    if not len(y) or y.min() == y.max():
        return Weights(-12.0, {})
    index = {p: i for i, p in enumerate(sorted(p for p, n in spread.items() if n >= MIN_DOCUMENTS))}
    parts = [[index[p] for p in _parts(w) if p in index] for w in ids]
    sizes = np.array([len(p) for p in parts])
    starts, flat = np.r_[0, np.cumsum(sizes)], np.array([i for p in parts for i in p], np.int32)
    word, sentence, document = (np.frombuffer(x, np.int32) for x in (word, sentence, document))
    times = sizes[word]
    part = flat[np.repeat(starts[word] - np.r_[0, np.cumsum(times)[:-1]], times) + np.arange(times.sum())]
    sentence = np.repeat(sentence, times)
    w, _ = _descend(y, part, sentence, document, len(index), sparsity, 150)
    chosen = w[part] != 0
    w, b = _descend(y, part[chosen], sentence[chosen], document, len(index), 0.0, 300)
    return Weights(float(b), {p: float(w[i]) for p, i in index.items() if w[i]})


def train(docs: DataFrame, labels: DataFrame, text_col: str = "text", id_col: str = "doc_id", label_col: str = "toxic", max_rows: int = MAX_ROWS) -> Weights:
    """Fit the sentence model on documents joined to ``labels`` (id, label)."""
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).alias("label"))
    known = known.orderBy(F.xxhash64("id"), "id").limit(max_rows)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = texts.join(F.broadcast(known), "id").groupBy("id").agg(F.first("text").alias("text"), F.first("label").alias("label")).orderBy("id").toPandas()
    return fit(rows["text"].tolist(), rows["label"].astype(int).tolist())


def sentence_scores(text: str | None, weights: Weights) -> list[tuple[str, float]]:
    """The sentences of a text that have a word, with their probabilities."""
    found = [(s.strip(), weights.logit(s)) for s in SENTENCE.split(text or "")]
    return [(s, float(1 / (1 + np.exp(-z)))) for s, z in found if z is not None]


def score(text: Column, weights: Weights) -> Column:
    """Struct of score (noisy-or of the sentences), worst (the most suspect sentence) and worst_score."""

    @F.pandas_udf("score double, worst string, worst_score double")
    def scored(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            none, worst, top = 0.0, None, -math.inf
            for s in SENTENCE.split(text or ""):
                z = weights.logit(s)
                if z is not None:
                    none += math.log1p(math.exp(z)) if z < 30 else z
                    if z > top:
                        worst, top = s, z
            rows.append((-math.expm1(-none), worst and worst.strip(), 0.0 if worst is None else 1 / (1 + math.exp(-max(top, -500)))))
        return pd.DataFrame(rows, columns=["score", "worst", "worst_score"])

    return scored(text)


def score_documents(docs: DataFrame, weights: Weights, text_col: str = "text") -> DataFrame:
    """Each document (struct doc) with score, worst and worst_score."""
    return in_small_batches(docs).select(packed(docs), score(F.col(text_col), weights).alias("found")).select("doc", "found.*")


def document_toxicity(spark, sf_dir: str) -> DataFrame:
    """Every document's toxicity, by a model that has not seen the labels of a fifth of them."""
    docs = documents(spark, sf_dir, "doc_id", "text")
    held_out = lambda doc_id: F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    found = score_documents(docs, train(docs, labels))
    doc_id = F.col("doc.doc_id")
    return found.select(doc_id.alias("doc_id"), held_out(doc_id).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "worst", "worst_score")
