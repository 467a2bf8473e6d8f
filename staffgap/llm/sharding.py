"""Shards of nearly equal size by a k-d tree over document metadata.

Starting from all documents, a node is split along the dimension in which its
documents spread widest, at the point that halves its bytes, until every leaf
is one shard. Documents of like metadata so share shards, while a source that
holds much of the corpus is split like any other. The cut points come from
quantile sketches and exact byte sums for all nodes of a level at once; no
node is gathered in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffgap.llm.tables import number_rows, stage

# A place along a dimension is its value in the high bits and a hash that tells
# equal values apart in the low bits. Both fit the 53 bits of the sketches.
VALUE_BITS = 26
TIE_BITS = 26

# Cut points considered in each node; a cut is off by at most the weight between two.
CANDIDATES = 1024

# The tree's nodes and their candidate points are broadcast: 8 KB for each shard.
MAX_SHARDS = 4096


def document_sizes(docs: DataFrame) -> DataFrame:
    """Metadata of each document: ``doc_id``, ``size`` (UTF-8 bytes of the text
    plus 8; a null text has none), ``text_crc32`` of those bytes, ``lang``
    and ``source``."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), "lang", "source"
    )


def _places(sizes: DataFrame) -> Column:
    """Each document's place along every dimension: source, language, length, id.

    Names are hashed, so that equal ones lie together; null counts as a name.
    """
    low, high = sizes.agg(F.min("doc_id"), F.max("doc_id")).first()
    width = max((high or 0) - (low or 0), 1)
    top = 2**VALUE_BITS - 1
    named = [F.pmod(F.xxhash64(F.coalesce(F.col(x), F.lit("")), F.lit(x)), F.lit(top)) for x in ("source", "lang")]
    length = (F.log2("size") / 40 * top).cast("long")
    position = ((F.coalesce(F.col("doc_id"), F.lit(low or 0)) - F.lit(low or 0)) / width * top).cast("long")
    tie = F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(2**TIE_BITS))
    return F.array(*(F.shiftleft(value, TIE_BITS) + tie for value in (*named, length, position)))


def _split(rows: DataFrame, leaves: dict[int, int]) -> list[tuple[int, int, int]]:
    """The widest dimension of each node in ``leaves`` and the place in it that
    divides the node's bytes as its shards are divided: (node, dimension, cut)."""
    spark, points = rows.sparkSession, [k / CANDIDATES for k in range(CANDIDATES + 1)]
    share = spark.createDataFrame([(n, (k // 2) / k) for n, k in leaves.items()], "node long, share double")
    rows = rows.join(F.broadcast(share), "node")
    sketches = [F.percentile_approx(F.get("places", F.lit(d)), points).alias(f"d{d}") for d in range(4)]
    spreads = [F.struct((F.get(f"d{d}", F.lit(CANDIDATES)) - F.get(f"d{d}", F.lit(0))).alias("width"), F.lit(-d).alias("first"), F.col(f"d{d}").alias("points")) for d in range(4)]
    nodes = rows.groupBy("node").agg(*sketches).select("node", F.greatest(*spreads).alias("widest"))
    nodes = nodes.select("node", (-F.col("widest.first")).alias("dimension"), F.array_distinct("widest.points").alias("points"))
    # How many points lie below a row's place, by binary search.
    place, points = F.col("places")[F.col("dimension")], F.col("points")
    strides = F.array(*(F.lit(2**k) for k in range(CANDIDATES.bit_length() - 1, -1, -1)))
    below = F.aggregate(strides, F.lit(0), lambda n, step: n + F.when(F.get(points, n + step - 1) < place, step).otherwise(0))
    weighed = rows.join(F.broadcast(nodes), "node").groupBy("node", "dimension", "share", below.alias("below"))
    weighed = weighed.agg(F.sum("size").alias("bytes"), F.max(place).alias("cut"))
    by = Window.partitionBy("node")
    so_far, whole = F.sum("bytes").over(by.orderBy("below")), F.sum("bytes").over(by)
    off = F.abs(so_far - whole * F.col("share"))
    best = weighed.select("node", F.struct(off.alias("off"), "dimension", "cut").alias("at")).groupBy("node").agg(F.min("at").alias("at"))
    return [tuple(row) for row in best.select("node", "at.dimension", "at.cut").collect()]


def shard_documents(docs: DataFrame, shards: int | None = None, target_bytes: int | None = None) -> DataFrame:
    """Put every document into one of ``shards`` shards of nearly equal bytes.

    Give the number of shards, or ``target_bytes`` for as many as keep each near
    that size (at most ``MAX_SHARDS``). Returns ``doc_id``, ``size``,
    ``text_crc32``, ``shard`` from 0 and ``slot``, the place in the shard from 0
    without gaps. A document larger than a shard's share has a shard that much
    larger; rows equal in id and text stay together; no documents give no rows.
    """
    sizes = stage(document_sizes(docs), "document-sizes")
    if shards is None:
        if not target_bytes:
            raise ValueError("give shards or target_bytes")
        shards = max(1, math.ceil((sizes.agg(F.sum("size")).first()[0] or 0) / target_bytes))
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"{shards} shards; from 1 to {MAX_SHARDS} can be made at once")
    rows = sizes.withColumns({"places": _places(sizes), "node": F.lit(1).cast("long")})
    # Children of node n are 2n and 2n + 1; the number says how many shards a node becomes.
    leaves, first = {1: shards}, {1: 0}
    while open_nodes := {n: k for n, k in leaves.items() if k > 1}:
        cuts = _split(rows, open_nodes)
        for n, k in open_nodes.items():
            leaves |= {2 * n: k // 2, 2 * n + 1: k - k // 2}
            first |= {2 * n: first[n], 2 * n + 1: first[n] + k // 2}
            del leaves[n]
        table = docs.sparkSession.createDataFrame(cuts, "node long, dimension int, cut long")
        beyond = (F.col("places")[F.col("dimension")] > F.col("cut")).cast("long")
        child = F.when(F.col("cut").isNull(), F.col("node")).otherwise(2 * F.col("node") + beyond)
        rows = rows.join(F.broadcast(table), "node", "left").withColumn("node", child).drop("dimension", "cut")
        if not cuts:
            break
    numbers = docs.sparkSession.createDataFrame([(n, first[n]) for n in leaves], "node long, shard int")
    placed = rows.join(F.broadcast(numbers), "node").select("doc_id", "size", "text_crc32", "shard")
    return number_rows(placed, "shard", ["doc_id", "text_crc32"], "slot")


def write_shards(docs: DataFrame, placed: DataFrame, folder: str) -> None:
    """Write the documents as Parquet, one new subfolder ``shard=k`` of ``folder``
    for each shard. ``placed`` is a table of :func:`shard_documents`; rows that
    repeat an id are each written once, in the shard of the smallest number."""
    of = placed.groupBy(F.col("doc_id").alias("_id")).agg(F.min("shard").alias("shard"))
    joined = docs.drop("shard").join(of, docs["doc_id"].eqNullSafe(of["_id"])).drop(of["_id"])
    joined.write.partitionBy("shard").parquet(folder)
