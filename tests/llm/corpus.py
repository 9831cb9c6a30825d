"""Small made-up documents for the tests, odd rows included."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def make_words(rng: random.Random, n: int, vocabulary: int = 400) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def docs(spark, rows, extra: bool = False):
    """(doc_id, text, lang, source) rows as a table of documents; ``extra`` adds columns named like results."""
    full = [(i, t, lang, s, None if t is None else len(t)) for i, t, lang, s in rows]
    df = spark.createDataFrame(full, SCHEMA)
    if extra:
        df = df.selectExpr("*", "'x' AS doc", "1 AS size", "2 AS id", "'k' AS key", "0 AS keep_id", "'t' AS target", "7 AS slot", "'s' AS shard", "0D AS score", "'l' AS language")
    return df


#: Null, empty, blank and tiny texts, null ids and sources, repeated rows.
ODD = [
    (9001, None, None, None), (9002, "", "en", "a"), (9003, " \t\n", "en", None), (9004, "one", None, "a"),
    (9005, "two words", "xx", "b"), (9006, "two words", "xx", "b"), (9006, "two words", "xx", "b"), (None, "no id here", "en", "a"),
    (9007, "\n\nline\n\nline\n", "de", "ü"),
]
