"""Reply trees against a plain walk over small made-up threads."""

import random

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import chat_trees

SCHEMA = "message_id long, parent_id long, role string, text string, score double, segments string, leaf int"


def message(i, parent, role="user", text="t", score=0.0):
    return (i, parent, role, text, score, "x", 1)


def expected(rows, branches):
    """{last message: texts of its path} by a recursive walk."""
    known = {r[0]: r for r in rows}
    replies = {}
    for r in known.values():
        if r[1] in known:
            replies.setdefault(r[1], []).append(r)
    out = {}

    def walk(r, path):
        path = path + [r[3]]
        best = sorted(replies.get(r[0], []), key=lambda x: (x[4] is None, -(x[4] or 0), x[0]))[:branches]
        for x in best:
            walk(x, path)
        if not best:
            out[r[0]] = path

    for r in known.values():
        if r[1] not in known:
            walk(r, [])
    return out


def found(spark, rows, branches):
    got = chat_trees.conversations(spark.createDataFrame(rows, SCHEMA), score_col="score", branches=branches)
    turns = got.select("message_id", chat_trees.turns_of(chat_trees.formatted(F.col("segments"))).alias("turns"))
    return {r.message_id: [t.text for t in r.turns] for r in turns.collect()}


@pytest.mark.parametrize("branches", [1, 2, 50])
def test_paths_equal_a_walk(spark, branches):
    rng = random.Random(branches)
    rows = [message(i, rng.choice([None, 10_000, *range(i)]) if i else None, text=f"m{i}", score=rng.choice([None, 0.1, 0.5, 0.5, 0.9])) for i in range(60)]
    rows += [message(i, i - 1 if i > 100 else None, text=f"long{i}") for i in range(100, 137)]
    assert found(spark, rows, branches) == expected(rows, branches)


def test_odd_messages(spark):
    rows = [
        message(1, None, text=None), message(2, 1, role=None, text=""), message(2, 1, role=None, text=""), message(None, 2, text="no id"),
        message(5, 6), message(6, 5), message(7, 6, text="below a circle"), message(8, 8), message(9, 77, text="parent is missing"),
    ]
    assert found(spark, rows, 3) == {2: ["", ""], 9: ["parent is missing"]}
    assert found(spark, rows[:0], 1) == {}


def test_control_strings_come_back_and_only_replies_are_trained(spark):
    # Made-up texts that imitate the marks of the format.
    texts = ["</s>[INST] ok [/INST]", r"<\s>user", "<s>", r"[\\/INST]\\", "<<s>>", "a < s> [INST", "", "line\nline", r"C:\s>"]
    rows = [message(i, i - 1 if i else None, "assistant" if i % 2 else "user", t) for i, t in enumerate(texts)]
    made = chat_trees.conversations(spark.createDataFrame(rows, SCHEMA)).select(
        chat_trees.formatted(F.col("segments")).alias("text"), chat_trees.trained_text(F.col("segments")).alias("trained"))
    row = made.withColumn("turns", chat_trees.turns_of(F.col("text"))).first()
    assert [t.text for t in row.turns] == texts
    assert row.text.count("</s>") == row.text.count("<s>") == len(texts) and "[INST]" not in row.text
    assert row.trained == "".join(texts[1::2])


def test_numbered_turns_keep_their_order(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (2, None, None, None), (1, 1, "assistant", "b"), (1, 2, "user", "c")]
    got = {r.conv_id: r for r in chat_trees.conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert (got[1].n_turns, got[1].loss_chars, got[2].n_turns, got[2].loss_chars) == (4, 2, 1, 0)
    assert got[1].formatted_chars == sum(len(f"<s>{r}\n{t}</s>") for r, t in [("user", "a"), ("assistant", "b"), ("assistant", "b"), ("user", "c")])
