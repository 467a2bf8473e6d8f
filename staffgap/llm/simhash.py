"""Near-duplicate groups of documents by SimHash fingerprints.

A document's fingerprint has a bit for each bit of its shingles' hashes: set if
it is set in over half of them. Alike documents differ in few bits. Two
fingerprints that differ in at most r of 64 bits agree in whole on at least
blocks - r of any number of blocks, so every such pair shares the value of some
choice of that many blocks. Pairs are looked for only among fingerprints that
share one, and their distance is then counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffgap.llm.components import component_roots
from staffgap.llm.tables import stage

HASH_SEED = 42

# Fingerprints of one block value compared in one step. Larger sets are cut into
# slices of about this size, and each pair of slices is compared.
SLICE = 2048

# Hashes whose bits are counted at once.
HASHES = 65536


def fingerprint(text: str | None, words: int) -> int:
    """64-bit fingerprint over shingles of ``words`` words, repeats included.

    Words end at ASCII white space and A-Z is lower-cased. A text of fewer
    words has one shingle, one without words the fingerprint 0.
    """
    import xxhash

    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    joined, ends = b" ".join(found), np.cumsum([len(word) + 1 for word in found]) - 1
    starts, width = np.append(0, ends[:-1] + 1), min(words, len(found))
    spans = zip(starts[: len(found) - width + 1].tolist(), ends[width - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in spans), np.uint64, len(found) - width + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, hashes.size, HASHES):
        some = hashes[at : at + HASHES].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > hashes.size, bitorder="little").view("<u8")[0])


def document_fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits, as a signed long) of each document."""

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text.as_py(), words) for text in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(apply, "doc_id long, fingerprint long")


def links_within(values: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between values at most ``bits`` bits apart, as few as connect all
    that such links connect."""
    rest, ends = values, ([], [])
    while rest.size > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and rest.size:
            value = queue.pop()
            near = np.bitwise_count((rest ^ value).view(np.uint64)) <= bits
            found, rest = rest[near], rest[~near]
            ends[0].append(np.full(found.size, value))
            ends[1].append(found)
            queue.extend(found)
    return tuple(np.concatenate(x) if x else values[:0] for x in ends)


def fingerprint_links(fingerprints: DataFrame, bits: int, blocks: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint`` values at most
    ``bits`` bits apart, directly or through others as near to each other."""
    edges = [64 * k // blocks for k in range(blocks + 1)]
    masks = [sum((1 << b) - (1 << a) for a, b in chosen) for chosen in combinations(list(zip(edges, edges[1:])), blocks - bits)]
    signed = [mask - 2**64 if mask >> 63 else mask for mask in masks]
    keys = F.array(*(F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(mask))) for k, mask in enumerate(signed)))
    keyed = fingerprints.select("fingerprint", F.explode(keys).alias("key"))
    # Slices are only needed for a key that many distinct fingerprints share.
    full = stage(keyed.groupBy("key").count().where(F.col("count") > SLICE), "full-keys")
    full = full.select("key", F.ceil(F.col("count") / SLICE).cast("int").alias("slices"))
    keyed = keyed.join(full, "key", "left").withColumn("slices", F.coalesce("slices", F.lit(1)))
    own = F.pmod(F.hash("fingerprint"), F.col("slices"))
    cells = F.transform(F.sequence(F.lit(0), F.col("slices") - 1), lambda k: F.least(own, k) * F.col("slices") + F.greatest(own, k))
    shared = keyed.select("key", F.explode(cells).alias("cell"), "fingerprint").groupBy("key", "cell")
    shared = shared.agg(F.collect_list("fingerprint").alias("values")).where(F.size("values") > 1).select("values")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("values")
            for k in range(0, len(lists), 1024):
                found = [links_within(x.values.to_numpy(), bits) for x in lists[k : k + 1024]]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], names=["a", "b"])

    return shared.mapInArrow(compare, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, words: int = 4, bits: int = 4, blocks: int = 7) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns for every row ``doc_id``, ``fingerprint`` (signed long) and
    ``component_id``, the smallest ``doc_id`` of the group. Exact copies share a
    fingerprint and are compared once. Null and empty texts share the
    fingerprint 0 and so form a group; a group of null ids alone has a null id.
    """
    marked = stage(document_fingerprints(docs, words), "fingerprints")
    classes = stage(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "fingerprint-classes")
    roots = component_roots(fingerprint_links(classes.select("fingerprint"), bits, blocks))
    rooted = classes.join(roots, F.col("fingerprint") == F.col("node"), "left")
    rooted = rooted.select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    # Written, so that the join below can split a fingerprint that many rows share.
    groups = stage(rooted.join(lowest, "root").select("fingerprint", "component_id"), "fingerprint-groups")
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
