"""Ranked search by weighted terms, held against scoring every pair."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from staffgap.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return Counter("".join(x.lower() if x.isascii() else x for x in term) for term in TERM.findall(text or ""))


def plain(docs, items, k):
    """The ranking from the definition of the score, without any pruning."""
    counted = [(doc_id, words(text)) for doc_id, text in docs]
    n = sum(1 for _, own in counted if own)
    length = sum(sum(own.values()) for _, own in counted)
    held = Counter(term for _, own in counted for term in own)
    found = []
    for item_id, text in items:
        scores = []
        for doc_id, own in counted:
            m = 25 + (75 * sum(own.values()) * n) // max(length, 1)
            score = sum(
                times * math.floor(1000 * math.log((2 * n + 2) / (2 * held[term] + 1))) * ((10**9 * own[term]) // (1000 * own[term] + 8 * m))
                for term, times in words(text).items() if term in own
            )
            scores += [(-score, doc_id is None, doc_id or 0)] if score else []
        found += [(item_id, rank, None if none else doc_id, -score) for rank, (score, none, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found, key=str)


@pytest.fixture(scope="module")
def tables():
    """Made-up texts with ties, copies, other scripts, empty and very long ones."""
    rng = np.random.default_rng(3)
    vocabulary = [f"w{k}" for k in range(300)] + ["Été", "ÉTÉ", "straße", "漢字", "x" * 500]
    text = lambda most: " ".join(rng.choice(vocabulary, rng.integers(1, most)))
    docs = [(k, text(80)) for k in range(300)]
    docs += [(400 + k, docs[7][1]) for k in range(40)] + [(900, docs[7][1] * 300), (901, None), (902, ""), (903, "?!"), (None, docs[7][1]), (3, docs[7][1])]
    items = [(k, text(30)) for k in range(40)] + [(50, docs[7][1]), (51, None), (52, "nowhere"), (53, "w1 w1 W1"), (53, "w1 w1 W1"), (None, "w2")]
    return docs, items


@pytest.mark.parametrize("limits", [{}, {"BLOCK_TERMS": 60, "FIRST_DOCUMENTS": 50, "TREE_DOCUMENTS": 64, "DOCUMENT_LEAF": 4}])
def test_ranking_equals_scoring_every_pair(spark, tables, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(lexical_search, name, value)
    docs, items = tables
    made = spark.createDataFrame([(*x, 1, "y") for x in docs], "doc_id long, text string, score long, item string")
    asked = spark.createDataFrame([(*x, 1) for x in items], "item_id long, text string, rank int")
    found = [tuple(x) for x in lexical_search.search_documents(made, asked, k=7).collect()]
    assert sorted(found, key=str) == plain(docs, dict.fromkeys(items), 7)


def test_whole_numbers_beyond_doubles_stay_exact():
    vectors = [(np.array([0, 1]), np.array([2**60, 1])), (np.array([0, 1]), np.array([2**60, 2]))]
    weights = np.ones(2, np.int64)
    docs = lexical_search.build_tree(vectors, 2, weights, np.int64)
    items = lexical_search.build_tree([(np.array([0, 1]), np.array([1, 1]))], 2, weights, np.int64)
    assert lexical_search.search_trees(items, docs, np.arange(2), 2, np.ones(1, np.int64), 2) == [[(2**60 + 2, 1), (2**60 + 1, 0)]]


def test_no_documents_or_items(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert lexical_search.search_documents(docs.limit(0), items).collect() == []
    assert lexical_search.search_documents(docs, items.limit(0)).collect() == []
