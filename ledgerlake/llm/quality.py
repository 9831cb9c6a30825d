"""Quality rules on the text itself, compiled from a table of thresholds into one projection.

Each rule bounds one ratio: word length, symbols per word, the share of stop
words, repeated lines and repeated passages.  ``RULES`` is data; ``verdict``
turns it into a single Boolean column, and everything is evaluated by built-in
functions, so a scan and a projection are the whole job.

Defined results: a null, empty or blank text has no words, so every count is 0
and it is rejected.  Rows are judged one by one; repeated rows and ids, null
ids and further columns make no difference.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.words import documents, packed, words

SYMBOLS = "[#*$%&|<>]"
HAS_WORD = r"[^\x20\x09-\x0D]"
WINDOW = 3

#: Function words of English, German, French and Spanish.
STOP_WORDS = (
    "a", "and", "as", "at", "be", "by", "for", "from", "in", "is", "it", "of", "on", "that", "the", "this", "to", "was", "with",
    "auf", "das", "dem", "den", "der", "des", "die", "ein", "eine", "für", "im", "ist", "mit", "nicht", "sich", "und", "von", "zu",
    "au", "avec", "dans", "de", "du", "en", "est", "et", "la", "le", "les", "par", "pas", "pour", "que", "qui", "sur", "un", "une",
    "al", "con", "del", "el", "es", "las", "lo", "los", "no", "para", "por", "se", "su", "una", "y",
)

#: (numerator, denominator, least, most) of each ratio; None leaves an end open.
RULES = (
    ("word_chars", "n_words", 2.5, 12.0),
    ("n_symbols", "n_words", None, 0.2),
    ("n_stop_words", "n_words", 0.05, None),
    ("n_dup_lines", "n_lines", None, 0.5),
)
MIN_WORDS, MAX_REPEATED = 50, 0.5


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is evaluated once."""
    return F.transform(F.array(value), body)[0]


def repeated_words(w: Column) -> Column:
    """Number of words that lie in a window of three words found twice or more in the text.

    Windows are sorted by hash with their place in the low bits; neighbours
    with equal hashes are compared word by word.
    """
    n = F.size(w)
    bits = F.length(F.bin(n.cast("long")))
    hashed = F.transform(F.sequence(F.lit(0), n - WINDOW), lambda i: F.call_function(
        "shiftleft", F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)]), bits) + i)

    def repeated(s: Column) -> Column:
        place = lambda x: x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1).cast("int")
        top = lambda x: F.call_function("shiftright", x, bits)

        def same(x: Column, y: Column) -> Column:
            equal = top(x) == top(y)
            for k in range(WINDOW):
                equal = equal & (F.get(w, place(x) + k) == F.get(w, place(y) + k))
            return F.coalesce(equal, F.lit(False))

        found = F.filter(s, lambda x, k: same(x, F.get(s, k + 1)) | same(x, F.get(s, k - 1)))
        return F.sort_array(F.transform(found, place))

    def covered(places: Column) -> Column:
        return F.aggregate(F.transform(places, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(places, k + 1) - p, F.lit(WINDOW)))), F.lit(0), lambda a, b: a + b)

    return F.when(n >= WINDOW, _let(_let(F.sort_array(hashed), repeated), covered)).otherwise(0).cast("long")


def measures(text: Column, w: Column, lines: Column) -> dict[str, Column]:
    """The counts that rules refer to; ``w`` are the text's words, ``lines`` those of its lines that have a word."""
    text = F.coalesce(text, F.lit(""))
    return {
        "n_words": F.size(w).cast("long"),
        "word_chars": F.length(F.array_join(w, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long"),
        "n_lines": F.size(lines).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "n_stop_words": F.size(F.filter(w, lambda x: F.lower(x).isin(*STOP_WORDS))).cast("long"),
        "n_repeat_words": repeated_words(w),
    }


def verdict(rules=RULES) -> Column:
    """One Boolean column: every ratio of the table lies within its bounds."""
    passed = F.lit(True)
    for part, whole, least, most in rules:
        if least is not None:
            passed = passed & (F.col(part) >= least * F.col(whole))
        if most is not None:
            passed = passed & (F.col(part) <= most * F.col(whole))
    return passed


def judge(docs: DataFrame, text_col: str = "text", rules=RULES) -> DataFrame:
    """Each document (struct doc) with its counts, base_failed (too short or too repetitive) and kept."""
    text = F.col(text_col)
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(HAS_WORD))
    split = docs.select(packed(docs), text.alias("text"), words(text).alias("words"), lines.alias("lines"))
    counted = split.select("doc", *[c.alias(k) for k, c in measures(F.col("text"), F.col("words"), F.col("lines")).items()])
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumn("kept", ~failed & verdict(rules))


def document_quality(spark, sf_dir: str) -> DataFrame:
    """Every document with its counts and whether the quality rules keep it."""
    return judge(documents(spark, sf_dir, "doc_id", "text")).select(
        F.col("doc.doc_id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_lines", "n_stop_words")
