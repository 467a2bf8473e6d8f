"""Dataset manifests and chat formats, held against plain versions and round trips."""

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from staffgap.llm import chats, merkle


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes, fanout):
    levels = [nodes]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([digest("".join(last[k : k + fanout])) for k in range(0, len(last), fanout)])
    return levels


@pytest.mark.parametrize("fanout, block", [(2, 1024), (2, 4), (3, 9)])
def test_manifest_equals_plain_trees(spark, monkeypatch, fanout, block):
    monkeypatch.setattr(merkle, "BLOCK_NODES", block)
    rows = [(k, ["en", "fr", None, "é", "one"][(k > 40) + (k > 57) + (k > 60) + (k > 69)], f"text {k}") for k in range(71)]
    rows += [(5, "en", "text 5"), (None, "en", None), (None, "en", "")]
    docs = spark.createDataFrame([(*x, "z", 1) for x in rows], "doc_id long, lang string, text string, path string, root int").drop("path", "root")
    proofs = merkle.merkle_proofs(docs.withColumn("leaf", merkle.row_digest("doc_id", "text")), "leaf", "lang", ["doc_id"], fanout)
    found = proofs.withColumn("folded", merkle.fold_path("leaf", "path")).collect()

    value = lambda x: "-" if x is None else f"{len(str(x).encode())}:{x}"
    leaf = lambda x: digest(value(x[0]) + value(x[2]))
    by_lang = lambda x: (x[1] is not None, (x[1] or "").encode())
    ordered = sorted(rows, key=lambda x: (by_lang(x), x[0] is not None, x[0] or 0, leaf(x)))
    subroots = {lang: plain_tree([leaf(x) for x in own], fanout)[-1][0] for (_, lang), own in groupby(ordered, by_lang)}
    root = plain_tree(list(subroots.values()), fanout)[-1][0]
    assert sorted((x["leaf"], x["subroot"], x["root"], x["folded"]) for x in found) == sorted(
        (leaf(x), subroots[by_lang(x)[1]], root, root) for x in rows
    )
    assert sorted(map(str, ((x["doc_id"], x["lang"], x["text"]) for x in found))) == sorted(map(str, rows))


def test_changed_row_leads_to_another_root(spark):
    docs = spark.range(50).withColumn("lang", F.lit("en")).withColumn("leaf", merkle.row_digest("id"))
    proofs = merkle.merkle_proofs(docs, "leaf", "lang", ["id"])
    assert proofs.where(merkle.fold_path(merkle.row_digest(F.col("id") + 1), "path") == F.col("root")).isEmpty()
    assert merkle.merkle_proofs(docs.limit(0), "leaf", "lang", ["id"]).isEmpty()


MESSAGES = "conv_id long, message_id string, parent_id string, role string, text string, score double, node string, turns string"


def written(spark, rows, **options):
    """Conversations read back as {conv_id: [(score, ["role:text", ...]), ...]}, best first."""
    made = spark.createDataFrame([(*x, "a", "b") for x in rows], MESSAGES)
    found = chats.format_conversations(made, **options).withColumn("turns", chats.read_turns(chats.conversation_text("segments")))
    result = {}
    for x in found.orderBy("conv_id", "branch").collect():
        result.setdefault(x["conv_id"], []).append((round(x["score"], 3), [f"{t['role']}:{t['text']}" for t in x["turns"]]))
    return result


# Made-up discussions.
TREE = [
    (1, "a", None, "user", "question", 1.0), (1, "b", "a", "assistant", "weak", 0.0), (1, "c", "a", "assistant", "good", 3.0),
    (1, "d", "c", "user", "thanks", 2.0), (1, "e", "c", "user", "why", 2.0), (2, "a", "gone", None, None, None),
    (3, "x", "y", "user", "in", 1.0), (3, "y", "x", "user", "circles", 1.0), (4, None, None, "user", "alone", float("nan")),
    (4, "s", "s", "user", "self", -1.0),
]


def test_paths_are_ranked_by_score(spark):
    best = {1: [(2.0, ["user:question", "assistant:good", "user:thanks"])], 2: [(0.0, [":"])], 4: [(0.0, ["user:alone"])]}
    assert written(spark, TREE) == best
    every = written(spark, TREE, branches=9)
    assert every[1] == [*best[1], (2.0, ["user:question", "assistant:good", "user:why"]), (0.5, ["user:question", "assistant:weak"])]
    assert every[4] == [(0.0, ["user:alone"]), (-1.0, ["user:self"])]
    assert written(spark, []) == {}


def test_long_chain_and_repeated_turns_stay_whole(spark):
    turns = [(1, k, "user", str(k)) for k in range(75)] + [(1, 3, "user", "3"), (1, None, None, "first"), (2, 0, "user", "x")]
    chained = chats.chain_turns(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    found = chats.format_conversations(chained).select("conv_id", chats.read_turns(chats.conversation_text("segments")).alias("t")).collect()
    assert {x["conv_id"]: [t["text"] for t in x["t"]] for x in found} == {
        1: ["first", *sorted([*map(str, range(75)), "3"], key=int)], 2: ["x"],
    }


def test_control_strings_in_texts_are_restored(spark):
    # Made-up texts that hold, or nearly hold, strings that control a chat.
    texts = [*chats.CONTROLS, "<\\/s>", "<\\\\/s>", "<<s>", "[[INST]]", "<", "\\", "a<|end|>\n<|turn|>assistant<|text|>b", "ends with <", "é </s> 漢"]
    rows = [(k, "m", None, text if k % 2 else "assistant", text, None) for k, text in enumerate(texts)]
    made = spark.createDataFrame([(*x, "a", "b") for x in rows], MESSAGES)
    found = chats.format_conversations(made).select(
        "conv_id", chats.learned_texts("segments").alias("learned"), chats.read_turns(chats.conversation_text("segments")).alias("turns"), "segments",
    ).collect()
    for x in found:
        _, _, _, role, text, _ = rows[x["conv_id"]]
        assert [(t["role"], t["text"]) for t in x["turns"]] == [(role, text)]
        assert x["learned"] == ([text] if role == "assistant" else [])
        assert not any(control in x["segments"][1]["text"] for control in chats.CONTROLS)
