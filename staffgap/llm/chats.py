"""Reply trees turned into conversations for training.

A message names the one it answers, so the messages of a discussion form
trees. Every way from a root to a last reply is a path. Paths are ranked by
the mean score of their messages, and each chosen one is written as one
conversation in which roles, turns and the texts to learn are marked.

Paths are found by self-joins in which every message looks twice as far up the
tree as before, so their number grows with the logarithm of a tree's depth.
Only ids take part; texts are joined once, to the paths that were chosen.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffgap.llm.tables import number_rows, stage

# Marks of this format: a turn begins, its text begins, the turn ends.
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

# Strings that open a turn or end a sequence here or in other chat formats. No text may hold one.
CONTROLS = (
    TURN, TEXT, END, "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<|startoftext|>",
    "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
)
_FIRST = "([" + "".join(re.escape(x) for x in sorted({x[0] for x in CONTROLS})) + "])"
_REST = r"(?=\\*(?:" + "|".join(re.escape(x[1:]) for x in CONTROLS) + "))"


def escape_controls(text: str | Column) -> Column:
    """Put a backslash into control strings: ``</s>`` becomes ``<\\/s>``.

    One that holds backslashes there already gets one more, so that
    :func:`unescape_controls` restores every text.
    """
    return F.regexp_replace(text, _FIRST + _REST, r"$1\\")


def unescape_controls(text: str | Column) -> Column:
    """Undo :func:`escape_controls`."""
    return F.regexp_replace(text, _FIRST + r"\\" + _REST, "$1")


def chain_turns(turns: DataFrame) -> DataFrame:
    """Messages of plain conversations (``conv_id, turn, role, text``), each answering the turn before it.

    Turns with equal numbers follow each other by role and text, and those
    without a number come first, so every row stays a turn of its own.
    """
    rows = number_rows(turns.select("conv_id", "turn", "role", "text"), "conv_id", ["turn", "role", "text"], "message_id")
    parent = F.when(F.col("message_id") > 0, F.col("message_id") - 1)
    return rows.select("conv_id", "message_id", parent.alias("parent_id"), "role", "text", F.lit(None).cast("double").alias("score"))


def _ancestors(links: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Follow ``up`` from every ``node`` to its root.

    Returns the nodes with the ``total`` and ``count`` of scores on their way,
    and a table for each distance 1, 2, 4, ... with the ancestor that far ``up``.
    Nodes whose parents form a loop have no root and aren't among the first.
    """
    far, most, jumps, rooted = stage(links, "reply-links"), links.count(), [], []
    while True:
        rooted.append(far.where("up is null"))
        ways = reduce(DataFrame.unionByName, rooted)
        open_ends = far.where("up is not null")
        if 2 ** len(jumps) > most or open_ends.isEmpty():
            return ways, jumps
        jumps.append(open_ends.select(F.col("node").alias("from"), "up"))
        # Only messages that haven't reached their root go on; those above them may have.
        beyond = ways.unionByName(open_ends).select(
            F.col("node").alias("at"), F.col("up").alias("next"), F.col("total").alias("more"), F.col("count").alias("further")
        )
        far = stage(open_ends.join(beyond, F.col("up") == F.col("at")).select(
            "node", F.col("next").alias("up"), (F.col("total") + F.col("more")).alias("total"), (F.col("count") + F.col("further")).alias("count")
        ), "reply-links")


def format_conversations(messages: DataFrame, branches: int = 1, learned: str = "assistant") -> DataFrame:
    """Write the best paths of reply trees as conversations.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``role``,
    ``text`` and ``score``. For each ``conv_id`` the ``branches`` paths with the
    highest mean score are kept (null counts as 0; ties: smaller id of the last
    message). Columns: ``conv_id``, ``branch`` (from 1), ``score`` and
    ``segments``: pieces of text that make up the conversation when joined, each
    with ``learn``, which is true for texts of the role ``learned``.

    Null roles and texts are empty. A message whose parent isn't there starts a
    tree. Where an id repeats, replies go to one of the messages, and the
    others end paths of their own. Messages without an id have no replies.
    Messages whose parents form a loop are on no path. No messages give no rows.
    """
    columns = ["conv_id", "message_id", "parent_id", "role", "text", F.nanvl(F.coalesce(F.col("score").cast("double"), F.lit(0.0)), F.lit(0.0)).alias("score")]
    rows = stage(messages.select(*columns).withColumn("node", F.monotonically_increasing_id()), "reply-messages")
    ids = rows.where("message_id is not null").groupBy(F.col("conv_id").alias("of"), F.col("message_id").alias("id")).agg(F.min("node").alias("up"))
    parents = rows.join(ids, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("parent_id") == F.col("id")) & (F.col("up") != F.col("node")), "left")
    links = parents.select("node", "up", F.col("score").alias("total"), F.lit(1).cast("long").alias("count"))
    ways, jumps = _ancestors(links)

    answered = jumps[0].select(F.col("up").alias("node")).distinct() if jumps else ways.select("node").limit(0)
    ends = ways.join(answered, "node", "left_anti").join(rows.select("node", "conv_id", "message_id"), "node")
    mean = F.col("total") / F.col("count")
    best = Window.partitionBy("conv_id").orderBy(mean.desc(), "message_id", "node")
    chosen = ends.select("conv_id", "node", mean.alias("score"), F.row_number().over(best).alias("branch")).where(F.col("branch") <= branches)

    # Doubling back: after the jumps of 4, 2 and 1, each path has all of its last 8 messages once.
    path = stage(chosen.withColumn("end", F.col("node")).withColumn("above", F.lit(0).cast("long")), "reply-paths")
    for k in reversed(range(len(jumps))):
        higher = path.join(jumps[k], F.col("node") == F.col("from")).select(
            *(x for x in path.columns if x not in ("node", "above")), F.col("up").alias("node"), (F.col("above") + 2**k).alias("above")
        )
        path = stage(path.unionByName(higher), "reply-paths")

    texts = rows.select("node", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = path.join(texts, "node").groupBy("conv_id", "end", "branch", "score").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("above")).alias("place"), "role", "text"))).alias("turns")
    )
    piece = lambda text, learn: F.struct(text.alias("text"), learn.alias("learn"))
    segments = F.flatten(F.transform("turns", lambda turn: F.array(
        piece(F.concat(F.lit(TURN), escape_controls(turn["role"]), F.lit(TEXT)), F.lit(False)),
        piece(escape_controls(turn["text"]), turn["role"] == learned),
        piece(F.lit(END), F.lit(False)),
    )))
    return turns.select("conv_id", "branch", "score", segments.alias("segments"))


def conversation_text(segments: str | Column) -> Column:
    """The whole conversation as one string."""
    return F.array_join(F.transform(segments, lambda piece: piece["text"]), "")


def learned_texts(segments: str | Column) -> Column:
    """The original texts that are to be learned, in order."""
    return F.transform(F.filter(segments, lambda piece: piece["learn"]), lambda piece: unescape_controls(piece["text"]))


def read_turns(conversation: str | Column) -> Column:
    """The turns (``role``, ``text``) that a conversation was written from."""
    marked = F.split(conversation, re.escape(TURN))
    return F.transform(F.slice(marked, F.lit(2), F.size(marked) - 1), lambda turn: F.struct(
        unescape_controls(F.substring_index(turn, TEXT, 1)).alias("role"),
        unescape_controls(F.substring_index(F.substring_index(turn, TEXT, -1), END, 1)).alias("text"),
    ))
