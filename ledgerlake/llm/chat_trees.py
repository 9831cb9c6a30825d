"""Training conversations from reply trees.

A message replies to its parent, so a thread is a tree and every path from its
first message to one without replies is a conversation.  Each message first
points to its parent; joining that table with itself doubles the reach of the
pointers until none is left, so a thread of a thousand turns takes ten joins.
The same tables then carry each last message back over its whole path.  At
every fork the replies are ranked by score, and only the best ``branches`` of
them lead on.

Each path is formatted as one conversation:

    <s>role
    text</s><s>role
    text</s>

Control strings inside texts and roles get a backslash after their first
character, one more if they hold some already, which ``unescaped`` takes away
again.

Only DataFrame functions are used.  Defined results: a null text or role is
empty; line breaks in a role become spaces; a message whose parent is null or
missing starts a thread; of messages with the same id the smallest in parent,
score, role and text counts; messages without an id are in no thread, nor are
those that reply to each other in a circle; replies with equal scores are
ranked by id, and those without a score come last.  An empty table gives no
conversations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerlake.llm.words import stored

OPEN, CLOSE = "<s>", "</s>"
# What follows the first character of the control strings: <s>, </s>, [INST] and [/INST].
_AFTER_FIRST = r"(?:/?s>|/?INST\])"
_UNESCAPED = rf"(?<=[<\[])(?=\\*{_AFTER_FIRST})"
_ESCAPED = rf"(?<=[<\[])\\(?=\\*{_AFTER_FIRST})"


def escaped(text: Column) -> Column:
    """``text`` without control strings."""
    return F.regexp_replace(text, _UNESCAPED, r"\\")


def unescaped(text: Column) -> Column:
    """What ``escaped`` was given."""
    return F.regexp_replace(text, _ESCAPED, "")


def reply_paths(messages: DataFrame, id_col: str, parent_col: str, score_col: str | None = None, branches: int = 1) -> DataFrame:
    """The chosen paths: (leaf, id, back), one row for each message of a path, ``back`` steps before its last one."""
    score = F.col(score_col) if score_col else F.lit(0)
    nodes = messages.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(parent_col).alias("parent"), score.alias("score"))
    nodes = nodes.groupBy("id").agg(F.min(F.struct("parent", "score")).alias("m")).select("id", "m.parent", "m.score")
    nodes = stored(nodes, "messages")
    replies = nodes.join(nodes.select(F.col("id").alias("parent")), "parent")
    firsts = stored(nodes.join(replies.select("id"), "id", "left_anti").select("id"), "first-messages")
    order = W.partitionBy("parent").orderBy(F.desc_nulls_last("score"), "id")
    chosen = replies.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= branches)

    count = nodes.count()
    reach = [stored(chosen.select("id", F.col("parent").alias("up")), "replies")]
    while not reach[-1].isEmpty() and 2 ** (len(reach) - 1) <= count:
        last = reach[-1]
        reach.append(stored(last.join(last.toDF("up", "higher"), "up").select("id", F.col("higher").alias("up")), "replies"))
    up = reach[0]
    leaves = firsts.union(up.select("id")).join(up.select(F.col("up").alias("id")), "id", "left_anti")
    if not reach[-1].isEmpty():  # only a circle reaches back further than there are messages
        leaves = leaves.join(reach[-1].select("id"), "id", "left_anti")
    paths = leaves.select(F.col("id").alias("leaf"), "id", F.lit(0).cast("long").alias("back"))
    for k in reversed(range(len(reach) - 1)):
        here = F.struct("id", "back")
        there = F.struct(F.col("up").alias("id"), (F.col("back") + 2**k).alias("back"))
        both = F.when(F.col("up").isNull(), F.array(here)).otherwise(F.array(here, there))
        paths = paths.join(reach[k], "id", "left").select("leaf", F.explode(both).alias("step")).select("leaf", "step.*")
    paths = stored(paths, "paths")
    # A path that ends below a reply that was not chosen leads to no first message.
    whole = paths.join(firsts, "id", "left_semi").select("leaf")
    return paths.join(whole, "leaf", "left_semi")


def conversations(messages: DataFrame, id_col: str = "message_id", parent_col: str = "parent_id", role_col: str = "role", text_col: str = "text",
                  score_col: str | None = None, branches: int = 1, trained_role: str = "assistant") -> DataFrame:
    """One row per chosen path: the id of its last message and the conversation as segments.

    ``segments`` are pieces (text, trained) in order; joined, they are the
    formatted conversation.  Only those that are ``trained``, the texts of
    ``trained_role``, count in the loss.
    """
    # The same message as in the paths is chosen among repeats: the smallest parent and score come first.
    score = F.col(score_col) if score_col else F.lit(0)
    said = messages.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(
        F.min(F.struct(F.col(parent_col).alias("parent"), score.alias("score"), F.col(role_col).alias("role"), F.col(text_col).alias("text"))).alias("m"))
    turns = reply_paths(messages, id_col, parent_col, score_col, branches).join(said, "id").groupBy("leaf").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("back")).alias("place"), F.col("m.role").alias("role"), F.col("m.text").alias("text")))).alias("turns"))

    def segments(turn: Column) -> Column:
        role = F.regexp_replace(F.coalesce(turn["role"], F.lit("")), r"[\r\n]+", " ")
        trained = F.coalesce(turn["role"] == trained_role, F.lit(False))
        return F.array(
            F.struct(F.concat(F.lit(OPEN), escaped(role), F.lit("\n")).alias("text"), F.lit(False).alias("trained")),
            F.struct(escaped(F.coalesce(turn["text"], F.lit(""))).alias("text"), trained.alias("trained")),
            F.struct(F.lit(CLOSE).alias("text"), F.lit(False).alias("trained")))

    return turns.select(F.col("leaf").alias(id_col), F.flatten(F.transform("turns", segments)).alias("segments"))


def formatted(segments: Column) -> Column:
    """The conversation as one string."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def trained_text(segments: Column) -> Column:
    """All text that counts in the loss, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["trained"]), lambda s: unescaped(s["text"])), "")


def turns_of(text: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    pieces = F.filter(F.split(text, CLOSE), lambda p: p != "")

    def turn(piece: Column) -> Column:
        end = F.locate("\n", piece)
        return F.struct(unescaped(F.substring(piece, F.lit(len(OPEN) + 1), end - len(OPEN) - 1)).alias("role"),
                        unescaped(F.substring(piece, end + 1, F.length(piece))).alias("text"))

    return F.transform(pieces, turn)


def threads(rows: DataFrame, group_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Conversations kept as numbered turns, as messages that each reply to the turn before.

    Turns with the same number follow each other by role and text.
    """
    place = F.row_number().over(W.partitionBy(group_col).orderBy(turn_col, role_col, text_col))
    rows = rows.select(group_col, role_col, text_col, place.alias("place"))
    group = F.col(group_col).alias("thread")
    return rows.select(
        F.struct(group, F.col("place")).alias("message_id"),
        F.when(F.col("place") > 1, F.struct(group, (F.col("place") - 1).alias("place"))).alias("parent_id"),
        F.col(role_col).alias("role"), F.col(text_col).alias("text"))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Every conversation of ``rows`` (conv_id, turn, role, text), formatted, with digests of what its output holds.

    Turns and sizes are read back from the formatted text, the loss columns
    from the text that counts in the loss.
    """
    made = conversations(threads(rows)).select(
        F.col("message_id.thread").alias("conv_id"), formatted(F.col("segments")).alias("formatted"), trained_text(F.col("segments")).alias("trained"))
    turns = turns_of(F.col("formatted"))
    said = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return made.select(
        "conv_id", F.size(turns).cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"), F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))
