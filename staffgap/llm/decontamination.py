"""Passages of benchmark items in documents.

Items and documents are compared by shingles of five words. Each stretch of a
document as long as an item is a window; its SimHash fingerprint must lie
within ``RADIUS`` bits of the item's, and the weighted similarity of their
shingles, where a shingle counts as often as it occurs, decides.

Only windows that can be similar are fingerprinted, and none of these is left
out. A similar window holds at least one of the item's rarest shingles, which
gives the pairs of documents and items to look at. It also holds as many shared
shingles as the similarity asks for, and the best window begins with one of them:
one that begins otherwise only gains by beginning a word later. Each window
is compared with the item it was found for. All steps are DataFrame operations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffgap.llm.tables import stage

# Words in a shingle; items with fewer words are one shingle and must stand in a document as they are.
SHINGLE = 5

# Fingerprints of texts with a similarity of 0.8 differ in 10 bits on average, with a deviation of 3.
RADIUS = 24


def text_words(text: Column) -> Column:
    """Lower-case words: runs of letters and digits. A null text has none."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def shingles(words: Column, length: int = SHINGLE) -> Column:
    """Hash of each run of ``length`` words."""

    def hashed(words: Column) -> Column:
        one = lambda k: F.xxhash64(*(F.get(words, k + n) for n in range(length)))
        whole = F.transform(F.sequence(F.lit(0), F.size(words) - length), one)
        return F.when(F.size(words) >= length, whole).otherwise(F.array().cast("array<bigint>"))

    # As a variable of a lambda the words are split once for each text, not once for each shingle.
    return F.get(F.transform(F.array(words), hashed), F.lit(0))


def fingerprint(hashes: Column) -> Column:
    """SimHash: the bits set in over half of the hashes."""
    masks = F.array(*(F.lit(1 << k if k < 63 else -(1 << 63)) for k in range(64)))
    ones = lambda mask: F.size(F.filter(hashes, lambda h: h.bitwiseAND(mask) != 0))
    chosen = F.transform(masks, lambda mask: F.when(2 * ones(mask) > F.size(hashes), mask).otherwise(F.lit(0).cast("long")))
    return F.aggregate(chosen, F.lit(0).cast("long"), lambda all_, mask: all_.bitwiseOR(mask))


def block_keys(print_: Column, item: Column) -> Column:
    """Keys of the fingerprint's ``RADIUS`` + 1 blocks. Fingerprints within the
    radius agree in one block at least; windows only meet the item they were found for."""
    edges = [64 * k // (RADIUS + 1) for k in range(RADIUS + 2)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    signed = [mask - 2**64 if mask >> 63 else mask for mask in masks]
    return F.array(*(F.xxhash64(item, F.lit(k), print_.bitwiseAND(F.lit(mask))) for k, mask in enumerate(signed)))


def weighted_similarity(a: Column, b: Column) -> Column:
    """Shingles in common over all shingles, each counted as often as it occurs."""
    times = lambda values, x: F.size(F.filter(values, lambda y: y == x))
    common = F.aggregate(F.array_distinct(a), F.lit(0), lambda n, x: n + F.least(times(a, x), times(b, x)))
    return common / (F.size(a) + F.size(b) - common)


def _windows(texts: DataFrame, items: DataFrame, similarity: float) -> DataFrame:
    """Places in documents where a window may be similar to an item: ``doc``, ``windows`` (``item``, ``first_word``, ``size``)."""
    parts = stage(items.select("item", "size", F.explode("item_shingles").alias("shingle")), "benchmark-shingles")
    known = parts.select("shingle").distinct()
    hits = texts.select("doc", F.posexplode(shingles(text_words(F.col("text")))).alias("first_word", "shingle"))
    hits = stage(hits.join(known, "shingle", "left_semi"), "shared-shingles")

    # A similar text lacks few of an item's shingles, so it holds one of these.
    needed = F.ceil(F.col("size") * similarity - 1e-9).cast("int")
    common = parts.groupBy("shingle").agg(F.count_distinct("item").alias("items"))
    rarest = F.row_number().over(Window.partitionBy("item").orderBy("items", "shingle"))
    telling = parts.join(common, "shingle").withColumn("rank", rarest).where(F.col("rank") <= F.col("size") - needed + 1)
    pairs = hits.join(telling.select("item", "shingle").distinct(), "shingle").select("doc", "item").distinct()

    shared = hits.join(pairs, "doc").join(parts.distinct(), ["item", "shingle"])
    places = shared.groupBy("doc", "item", "size").agg(F.sort_array(F.collect_set("first_word")).alias("places"))
    # The last of the shared shingles that are needed must still lie in the window.
    enough = lambda place, k: F.get("places", k + needed - 1) < place + F.col("size")
    starts = places.select("doc", "item", "size", F.explode(F.filter("places", enough)).alias("first_word"))
    return starts.groupBy("doc").agg(F.collect_list(F.struct("item", "first_word", "size")).alias("windows"))


def _short_matches(texts: DataFrame, items: DataFrame) -> DataFrame:
    """First places of items with fewer words than a shingle."""
    lengths = [x[0] for x in items.select("n_words").distinct().collect()]
    found = [texts.select("doc", F.posexplode(shingles(text_words(F.col("text")), n)).alias("first_word", "item")) for n in lengths]
    if not found:
        return texts.limit(0).select("doc", F.lit(0).cast("long").alias("item"), F.lit(0).alias("first_word"))
    own = reduce(DataFrame.unionByName, found).join(items.select("item").distinct(), "item", "left_semi")
    return own.groupBy("doc", "item").agg(F.min("first_word").alias("first_word"))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Documents that hold a passage similar to a benchmark item.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``.
    Returns for each document and item the best window: ``doc_id``, ``item_id``,
    ``first_word`` (from 0), ``n_words`` of the item, ``bits`` (distance of the fingerprints) and
    ``similarity``. Clean documents have no row. Null and empty texts match nothing.
    Items of fewer than five words match where they stand word for word, which
    may well be by chance. Rows that repeat an id count as one document.
    """
    words = text_words(F.col("text"))
    items = benchmark.select("item_id", words.alias("words"), shingles(words).alias("item_shingles"), F.size(words).alias("n_words"))
    items = stage(items.where("n_words > 0"), "benchmark-items")
    # Items with the same words are compared once. A short one is known by its only shingle.
    long, short = (items.where(x) for x in (F.col("n_words") >= SHINGLE, F.col("n_words") < SHINGLE))
    long = long.withColumn("item", F.xxhash64("item_shingles")).withColumn("size", F.size("item_shingles"))
    distinct = long.dropDuplicates(["item"]).select("item", "size", "item_shingles")
    one = reduce(lambda rest, n: F.when(F.col("n_words") == n, F.get(shingles(F.col("words"), n), F.lit(0))).otherwise(rest), range(1, SHINGLE), F.lit(None).cast("long"))
    short = short.select("item_id", "n_words", one.alias("item"))

    # Null ids compare as equal within a struct.
    texts = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_key")).alias("doc"), "text")
    starts = stage(_windows(texts, distinct, similarity).withColumnRenamed("doc", "of"), "windows")
    windows = texts.join(starts, F.col("doc") == F.col("of")).select("doc", shingles(words).alias("shingles"), F.explode("windows").alias("window"))
    own = F.slice("shingles", F.col("window.first_word") + 1, F.col("window.size"))
    windows = windows.select("doc", "window.item", "window.first_word", own.alias("shingles")).withColumn("passage", F.xxhash64("item", "shingles"))
    windows = stage(windows, "window-shingles")

    # A passage that many documents share is compared once.
    passages = windows.groupBy("passage").agg(F.first("item").alias("item"), F.first("shingles").alias("shingles"))
    passages = stage(passages.withColumn("print", fingerprint(F.col("shingles"))), "passages")
    prints = distinct.select("item", fingerprint(F.col("item_shingles")).alias("item_print"))
    near = passages.select("passage", "print", F.explode(block_keys(F.col("print"), F.col("item"))).alias("block")).join(
        prints.select("item_print", F.explode(block_keys(F.col("item_print"), F.col("item"))).alias("block")), "block"
    )
    bits = F.bit_count(F.col("print").bitwiseXOR(F.col("item_print")))
    near = near.select("passage", bits.alias("bits")).where(F.col("bits") <= RADIUS).distinct()
    alike = near.join(passages, "passage").join(distinct, "item")
    alike = alike.withColumn("similarity", weighted_similarity(F.col("shingles"), F.col("item_shingles")))
    alike = stage(alike.where(F.col("similarity") >= similarity).select("passage", "bits", "similarity"), "leaked-passages")

    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("from_end"), "bits")).alias("best")
    found = windows.drop("shingles").join(alike, "passage").groupBy("doc", "item").agg(best)
    found = found.join(long.select("item", "item_id", "n_words"), "item").select(
        "doc.doc_id", "item_id", (-F.col("best.from_end")).alias("first_word"), "n_words", "best.bits", "best.similarity"
    )
    exact = _short_matches(texts, short).join(short, "item").select(
        "doc.doc_id", "item_id", "first_word", "n_words", F.lit(0).alias("bits"), F.lit(1.0).alias("similarity")
    )
    # Rows that repeat an id with other texts are one document.
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("from_end"), "n_words", "bits")).alias("best")
    every = found.unionByName(exact).groupBy("doc_id", "item_id").agg(best)
    return every.select("doc_id", "item_id", (-F.col("best.from_end")).alias("first_word"), "best.n_words", "best.bits", "best.similarity")
