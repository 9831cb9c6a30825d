"""Language identification by fusing evidence in Bayes' rule.

Text evidence is the likelihood of a text's byte trigrams under each language.
It is combined with the language that the markup declares, the suffix of the
address, and a prior for the host.  All tables are learned from the documents
themselves by grouped aggregation over all rows: trigram counts under the
declared languages, then how often a declaration or suffix goes with each
language as the text shows it, and the languages of each host, smoothed towards
those of its parent domain and those of the whole table.

Defined results: a null, empty or very short text leaves the decision to the
other evidence; a null or unknown declaration, suffix or host has no say.
A document is rejected when its best language is less probable than
``min_confidence``.  Ties go to the first language.  Repeated rows count each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.words import documents, in_small_batches, packed
from ledgerlake.session import scratch_path

LANGUAGES = ("de", "en", "es", "fr")
BUCKETS = 1 << 15
#: Trigrams overlap, so each tells less than an independent observation would.
TEXT_WEIGHT = 0.3
#: Pseudo-rows that a host or domain takes from the level above it.
PRIOR_ROWS = 20.0


def _trigrams(data: np.ndarray) -> np.ndarray:
    """The bucket of the trigram that starts at each byte; ASCII letters count without case."""
    b = data.astype(np.uint32)
    b = np.where((b >= 65) & (b <= 90), b + 32, b)
    return ((b[:-2] * np.uint32(0x9E3779B1) + b[1:-1] * np.uint32(0x85EBCA77) + b[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(17)).astype(np.int32)


def _spans(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its values."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)), offsets


def trigram_model(texts: DataFrame, languages: tuple[str, ...] = LANGUAGES) -> np.ndarray:
    """Log-probabilities (bucket x language) learned from (text, declared) over all rows."""
    index = {x: i for i, x in enumerate(languages)}

    def count(batches):
        total = np.zeros((len(languages), BUCKETS), np.int64)
        for batch in batches:
            data, at = _spans(batch.column(0))
            for lang, s, e in zip(batch.column(1).to_pylist(), at[:-1], at[1:]):
                for i in range(s, e, 1 << 20):
                    if e - i > 2:
                        total[index[lang]] += np.bincount(_trigrams(data[i:min(e, i + (1 << 20) + 2)]), minlength=BUCKETS)
        lang, bucket = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(lang, pa.int32()), pa.array(bucket, pa.int32()), pa.array(total[lang, bucket])], names=["lang", "bucket", "n"])

    known = texts.where(F.col("declared").isin(*languages) & F.col("text").isNotNull()).select("text", "declared")
    counts = known.mapInArrow(count, "lang int, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = np.ones((BUCKETS, len(languages)))
    rows = counts.toPandas()  # at most one row per bucket and language
    table[rows["bucket"], rows["lang"]] += rows["n"]
    return np.log(table / table.sum(axis=0)).astype(np.float32)


def text_likelihoods(text: Column, model: np.ndarray) -> Column:
    """Weighted log-likelihood of a text under each language, as an array, 0 for the best."""

    @F.pandas_udf("array<float>")
    def score(values):
        import pandas as pd

        out = []
        for value in values:
            total = np.zeros(model.shape[1])
            data = np.frombuffer((value or "").encode(), np.uint8)
            for i in range(0, len(data) - 2, 1 << 16):
                total += np.take(model, _trigrams(data[i:i + (1 << 16) + 2]), axis=0).sum(axis=0, dtype=np.float64)
            out.append(((total - total.max()) * TEXT_WEIGHT).astype(np.float32))
        return pd.Series(out)

    return score(text)


def _best(scores: Column) -> Column:
    return F.array_position(scores, F.array_max(scores)).cast("int")


def _log_rate(table: DataFrame, key: str, n: int, name: str) -> DataFrame:
    """Per value of ``key``: log P(value | language) as an array, from counts in c0, c1, ..."""
    sums = table.agg(*[F.sum(f"c{i}").alias(f"t{i}") for i in range(n)]).first()
    return table.select(key, F.array(*[F.log((F.col(f"c{i}") + 1) / F.lit(float((sums[i] or 0) + 100))) for i in range(n)]).alias(name))


def _summed(*scores: Column) -> Column:
    total = scores[0]
    for s in scores[1:]:
        total = F.zip_with(total, s, lambda a, b: a + b)
    return total


def identify(docs: DataFrame, text: Column, declared: Column, suffix: Column, host: Column, parent: Column,
             languages: tuple[str, ...] = LANGUAGES, min_confidence: float = 0.5) -> DataFrame:
    """Each document (struct doc) with language, confidence and accepted."""
    docs = in_small_batches(docs)
    spark, n = docs.sparkSession, len(languages)
    model = trigram_model(docs.select(text.alias("text"), F.lower(declared).alias("declared")), languages)
    evidence = docs.select(packed(docs), text_likelihoods(text, model).alias("by_text"), F.lower(declared).alias("declared"), suffix.alias("suffix"), host.alias("host"), parent.alias("parent"))

    path = scratch_path(spark, "evidence")
    # Texts that say something count; the others' language is not known yet.
    seen = evidence.select("declared", "suffix", "host", "parent", _best(F.col("by_text")).alias("best"), (F.array_min("by_text") < -3).alias("tells"))
    seen.where("tells").groupBy("declared", "suffix", "host", "parent").agg(
        *[F.sum((F.col("best") == i + 1).cast("double")).alias(f"c{i}") for i in range(n)]).write.parquet(path)
    counts = spark.read.parquet(path)
    sums = [F.sum(f"c{i}").alias(f"c{i}") for i in range(n)]

    by = {k: _log_rate(counts.where(F.col(k).isNotNull()).groupBy(k).agg(*sums), k, n, f"by_{k}") for k in ("declared", "suffix")}
    overall = counts.agg(*sums).first()
    base = [(x or 0.0) + 1.0 for x in overall]
    base = [x / sum(base) for x in base]

    def smoothed(above: list[Column]) -> list[Column]:
        rows = sum((F.col(f"c{i}") for i in range(n)), F.lit(0.0))
        return [(F.col(f"c{i}") + PRIOR_ROWS * above[i]) / (rows + PRIOR_ROWS) for i in range(n)]

    parents = counts.where("parent is not null").groupBy("parent").agg(*sums)
    parents = parents.select("parent", F.array(*smoothed([F.lit(x) for x in base])).alias("up"))
    hosts = counts.where("host is not null").groupBy("host", "parent").agg(*sums).join(parents, "parent", "left")
    above = [F.coalesce(F.col("up")[i], F.lit(base[i])) for i in range(n)]
    hosts = hosts.select(F.col("host"), F.array(*[F.log(p) for p in smoothed(above)]).alias("by_host"), F.sum(F.lit(1)).over(_one_per("host")).alias("_n")).where("_n = 1").drop("_n")

    fused = evidence.join(by["declared"], "declared", "left").join(by["suffix"], "suffix", "left").join(hosts, "host", "left")
    none = F.array(*[F.lit(0.0)] * n)
    prior = F.array(*[F.lit(float(np.log(x))) for x in base])
    score = _summed(F.col("by_text").cast("array<double>"), F.coalesce("by_declared", none), F.coalesce("by_suffix", none), F.coalesce("by_host", prior))
    fused = fused.select("doc", score.alias("score"))
    confidence = 1 / F.aggregate(F.transform("score", lambda x: F.exp(x - F.array_max("score"))), F.lit(0.0), lambda a, b: a + b)
    return fused.select("doc", F.element_at(F.array(*[F.lit(x) for x in languages]), _best(F.col("score"))).alias("language"),
                        confidence.alias("confidence"), (confidence >= min_confidence).alias("accepted"))


def _one_per(key: str):
    from pyspark.sql import Window

    return Window.partitionBy(key).orderBy("parent").rowsBetween(Window.unboundedPreceding, 0)


def identify_documents(docs: DataFrame, **options) -> DataFrame:
    """``identify`` for plain documents: lang is the declaration, source the host."""
    nothing = F.lit(None).cast("string")
    return identify(docs, F.col("text"), F.col("lang"), nothing, F.col("source"), nothing, **options)


def identify_pages(pages: DataFrame, **options) -> DataFrame:
    """``identify`` for web pages (url, html): the html tag's lang, the address's last label, the host and its parent domain."""
    html = F.coalesce("html", F.lit(""))
    text = F.regexp_replace(F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1>", " "), r"<[^>]*>", " ")
    declared = F.nullif(F.substring(F.regexp_extract(html, r"(?i)<html[^>]*\blang\s*=\s*[\"']?([a-z]{2})", 1), 1, 2), F.lit(""))
    host = F.nullif(F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z]+://(?:[^/@?#]*@)?([^/:?#]+)", 1)), F.lit(""))
    return identify(pages, text, declared, F.substring_index(host, ".", -1), host, F.substring_index(host, ".", -2), **options)


def in_known_language(docs: DataFrame, **options) -> DataFrame:
    """``docs`` without those whose language stays unclear."""
    return identify_documents(docs, **options).where("accepted").select("doc.*")


def document_languages(spark, sf_dir: str) -> DataFrame:
    """Every document with its language, how sure that is, and whether it is accepted."""
    found = identify_documents(documents(spark, sf_dir))
    return found.select(F.col("doc.doc_id").alias("doc_id"), "language", "confidence", "accepted", F.col("accepted").alias("kept"))


def page_languages(spark, sf_dir: str) -> DataFrame:
    """Every web page with its language, how sure that is, and whether it is accepted."""
    found = identify_pages(spark.read.parquet(f"{sf_dir}/pages.parquet"))
    return found.select(F.col("doc.page_id").alias("page_id"), F.col("doc.url").alias("url"), "language", "confidence", "accepted")
