"""Ranked search of whole documents by weighted terms, exact and with pruning.

The score of a document for an item is the sum, over the item's terms, of a
term weight times a saturated term frequency, so both are vectors over terms
and the score is their product. Items and documents are arranged in trees
whose nodes keep the maximum of each coordinate. The product of two nodes then
bounds the score of every pair below them, and a pair of nodes is left out if
the bound is below what any of its items needs to change its best documents.

The text is read once to turn documents into sparse vectors over the terms of
the items. Items come in blocks of bounded size, each searched in turn.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffgap.llm.tables import stage

# ASCII letters in lower case, digits and all bytes of other characters make up terms.
_FOLD = bytes(x + 32 if 65 <= x <= 90 else x if x > 127 or chr(x).isalnum() else 32 for x in range(256))

# Terms and items that are searched at once; an item of more terms is a block of its own.
BLOCK_TERMS = 30_000
BLOCK_ITEMS = 2_000

# Items and documents in a leaf, nodes below a node, and documents in one tree.
ITEM_LEAF, DOCUMENT_LEAF, FANOUT, TREE_DOCUMENTS = 8, 32, 8, 4096

# Documents that give the first bounds, about; they only make the search faster.
FIRST_DOCUMENTS = 50_000


def terms(text: str | bytes | None) -> list[bytes]:
    """Runs of letters and digits of any script, ASCII in lower case, as UTF-8."""
    return (text.encode() if isinstance(text, str) else text or b"").translate(_FOLD).split()


@dataclass(frozen=True)
class ItemBlock:
    """Items searched at once: row numbers, terms (index into ``vocabulary``) and their repeats."""

    rows: list[int]
    terms: list[np.ndarray]
    repeats: list[np.ndarray]
    vocabulary: dict[bytes, int]


def item_blocks(items: Iterable[tuple[int, str | None]]) -> Iterator[ItemBlock]:
    """Cut items (row number, text) into blocks, as they come."""
    block = ItemBlock([], [], [], {})
    for row, text in items:
        found = Counter(terms(text))
        if block.rows and (len(block.rows) >= BLOCK_ITEMS or len(block.vocabulary) + len(found) > BLOCK_TERMS):
            yield block
            block = ItemBlock([], [], [], {})
        block.rows.append(row)
        block.terms.append(np.array([block.vocabulary.setdefault(x, len(block.vocabulary)) for x in found], np.int64))
        block.repeats.append(np.array(list(found.values()), np.int64))
    if block.rows:
        yield block


def _vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Each document's number of terms, and how often it holds those of the vocabulary."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, found = [], []
            for text in batch.column("text").cast(pa.binary()):
                words = terms(text.as_py())
                own = Counter(map(vocabulary.get, words))
                own.pop(None, None)
                lengths.append(len(words))
                found.append(own)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(lengths, pa.int64()),
                pa.array([list(x) for x in found], pa.list_(pa.int32())), pa.array([list(x.values()) for x in found], pa.list_(pa.int32())),
            ], ["doc_id", "n", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<int>")


@dataclass(frozen=True)
class Node:
    """Part of a tree: its members and the maximum of each coordinate.

    ``terms`` lists the coordinates that aren't zero, ``top`` their maxima. A
    leaf has a ``table`` with a row for each member and a column for each of these coordinates.
    """

    members: np.ndarray
    terms: np.ndarray
    top: np.ndarray
    below: tuple[Node, ...] = ()
    table: np.ndarray | None = None


def _leaf(members: np.ndarray, vectors: list[tuple[np.ndarray, np.ndarray]], kind: type) -> Node:
    own = [vectors[k] for k in members]
    found, at = np.unique(np.concatenate([x for x, _ in own]), return_inverse=True)
    table = np.zeros((members.size, found.size), kind)
    table[np.repeat(np.arange(members.size), [x.size for x, _ in own]), at] = np.concatenate([x for _, x in own])
    return Node(members, found, table.max(axis=0), table=table)


def _parent(below: tuple[Node, ...]) -> Node:
    found, at = np.unique(np.concatenate([x.terms for x in below]), return_inverse=True)
    top = np.zeros(found.size, below[0].top.dtype)
    np.maximum.at(top, at, np.concatenate([x.top for x in below]))
    return Node(np.concatenate([x.members for x in below]), found, top, below)


def build_tree(vectors: list[tuple[np.ndarray, np.ndarray]], leaf: int, weights: np.ndarray, kind: type) -> Node:
    """A tree over sparse vectors. Those with the same rarest term, by ``weights``, lie together."""
    rarest = [int(t[np.argmax(weights[t])]) if t.size else -1 for t, _ in vectors]
    order = np.argsort(rarest, kind="stable")
    nodes = [_leaf(part, vectors, kind) for part in np.split(order, range(leaf, order.size, leaf))]
    while len(nodes) > 1:
        nodes = [_parent(tuple(nodes[k : k + FANOUT])) for k in range(0, len(nodes), FANOUT)]
    return nodes[0]


def search_trees(items: Node, docs: Node, doc_ids: np.ndarray, k: int, least: np.ndarray, width: int) -> list[list[tuple[int, int]]]:
    """The ``k`` best documents of each item, as (score, place), where they reach ``least``.

    ``least`` holds a score for each item that its best documents are known to
    reach. Of equal scores, the smaller ``doc_ids`` win. ``width`` is the number of terms.
    """
    found: list[list[tuple[int, int]]] = [[] for _ in least]
    # Where a term's column is in the document node at hand; 0 is a column of zeros.
    least, column, pairs = least.copy(), np.zeros(width, np.int64), [(items, docs)]
    while pairs:
        item_node, doc_node = pairs.pop()
        column[doc_node.terms] = np.arange(1, doc_node.terms.size + 1)
        at = column[item_node.terms]
        column[doc_node.terms] = 0
        shared = at > 0
        at = at[shared] - 1
        if item_node.top[shared] @ doc_node.top[at] < least[item_node.members].min():
            continue
        if doc_node.below and (not item_node.below or item_node.members.size < doc_node.members.size):
            pairs += [(item_node, x) for x in doc_node.below]
        elif item_node.below:
            pairs += [(x, doc_node) for x in item_node.below]
        else:
            scores = item_node.table[:, shared] @ doc_node.table[:, at].T
            good = scores >= least[item_node.members, None]
            for row in np.flatnonzero(good.any(axis=1)):
                item, places = int(item_node.members[row]), np.flatnonzero(good[row])
                best = found[item] + list(zip(scores[row, places].astype(np.int64).tolist(), doc_node.members[places].tolist(), strict=True))
                best.sort(key=lambda x: (-x[0], doc_ids[x[1]]))
                found[item] = best[:k]
                if len(best) >= k:
                    least[item] = max(least[item], best[k - 1][0])
    return found


def _best(vectors: DataFrame, block: ItemBlock, weights: np.ndarray, shift: tuple[int, int], k: int, least: np.ndarray) -> DataFrame:
    """Candidates for the best documents of a block's items, at most ``k`` an item from each tree of documents."""
    item_vectors = list(zip(block.terms, block.repeats, strict=True))
    rows, width, (documents, length) = np.array(block.rows), len(block.vocabulary), shift
    # Doubles hold whole numbers below 2^53 exactly and multiply faster than integers.
    highest = max(int(x.sum()) for x in block.repeats) * int(weights.max(initial=0)) * 1_000_000
    kind = np.float64 if highest < 2**53 else np.int64

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = build_tree(item_vectors, ITEM_LEAF, weights, kind)
        for whole in batches:
            for start in range(0, whole.num_rows, TREE_DOCUMENTS):
                batch = whole.slice(start, TREE_DOCUMENTS)
                ids, n = batch.column("doc_id"), batch.column("n").to_numpy()
                # Ids compare by rank; null comes last.
                order = ids.fill_null(2**63 - 1).to_numpy(zero_copy_only=False)
                found_terms, counts = batch.column("terms"), batch.column("counts")
                ends = found_terms.offsets.to_numpy()
                every, times = found_terms.values.to_numpy(), counts.values.to_numpy().astype(np.int64)
                spread = np.repeat(25 + (75 * n * documents) // max(length, 1), np.diff(ends))
                own, tf = every[ends[0] : ends[-1]], times[ends[0] : ends[-1]]
                parts = weights[own] * ((1_000_000_000 * tf) // (1000 * tf + 8 * spread))
                vectors = [(every[a:b], parts[a - ends[0] : b - ends[0]]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
                best = search_trees(items, build_tree(vectors, DOCUMENT_LEAF, weights, kind), order, k, least, width)
                flat = [(rows[item], place, score) for item, own in enumerate(best) for score, place in own]
                yield pa.RecordBatch.from_arrays([
                    pa.array([x[0] for x in flat], pa.int64()), ids.take(pa.array([x[1] for x in flat], pa.int64())),
                    pa.array([x[2] for x in flat], pa.int64()),
                ], ["item", "doc_id", "score"])

    return vectors.where("size(terms) > 0").mapInArrow(search, "item long, doc_id long, score long")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    by = Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(by)).where(F.col("rank") <= k)


def search_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest score for each item.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``. Columns: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    A term's weight is floor(1000 * ln((2N + 2) / (2df + 1))) with N documents
    that hold a term at all and df that hold this one. A document's part in the
    score is the weight times (10^9 tf) div (1000 tf + 8m), where m is 25 plus 75
    times its length over the mean length, rounded down. Terms that an item
    repeats count as often. Equal scores rank by ``doc_id``, null last. Only
    scores above 0 count, so a text without terms, or a null one, finds nothing
    and isn't found. Repeated documents each have a rank; items that repeat in id and text count once,
    and an id with several texts has a ranking for each of them.
    """
    numbered = stage(items.select("item_id", "text").distinct().withColumn("item", F.monotonically_increasing_id()), "search-items")
    results = []
    for block in item_blocks((x["item"], x["text"]) for x in numbered.select("item", "text").toLocalIterator()):
        vectors = stage(_vectors(docs, block.vocabulary), "search-vectors")
        documents, length = vectors.agg(F.count(F.when(F.col("n") > 0, 1)), F.coalesce(F.sum("n"), F.lit(0))).first()
        held = vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
        weights = np.zeros(len(block.vocabulary), np.int64)
        weights[held["term"].to_numpy()] = [math.floor(1000 * math.log((2 * documents + 2) / (2 * x + 1))) for x in held["count"].to_pylist()]

        least, every = np.ones(len(block.rows), np.int64), max(1, documents // FIRST_DOCUMENTS)
        if every > 1:
            some = vectors.where(F.pmod(F.xxhash64("doc_id", "n"), F.lit(every)) == 0)
            first = _ranked(_best(some, block, weights, (documents, length), k, least), k).where(F.col("rank") == k)
            at = {row: place for place, row in enumerate(block.rows)}
            for row in first.select("item", "score").collect():
                least[at[row["item"]]] = row["score"]
        results.append(stage(_ranked(_best(vectors, block, weights, (documents, length), k, least), k), "search-results"))
    if not results:
        return docs.select(F.lit(None).cast("string").alias("item_id"), F.lit(1).alias("rank"), F.col("doc_id").cast("long"), F.lit(0).cast("long").alias("score")).limit(0)
    ranked = results[0]
    for more in results[1:]:
        ranked = ranked.unionByName(more)
    return ranked.join(numbered.drop("text"), "item").select("item_id", "rank", "doc_id", "score")
