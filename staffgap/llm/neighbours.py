"""Nearest neighbours by cosine, with one-bit codes of rotated vectors.

Unit vectors are turned by a random rotation into ``bits`` dimensions and only
the signs are kept. The inner product of two vectors is estimated from one's
signs and the other's rotated values, divided by a scalar stored with the code,
and the error of that estimate has a known bound. Only candidates whose upper
bound reaches the k-th best lower bound are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of one tile of candidates and of queries; every tile is one task's work at a time.
CANDIDATE_ROWS = 4096
QUERY_ROWS = 4096

# Queries whose estimates are held at once.
ESTIMATE_ROWS = 256


def rotation(dimensions: int, bits: int, seed: int) -> np.ndarray:
    """Orthonormal columns that carry a vector into ``bits`` dimensions."""
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((bits, dimensions)))[0].astype(np.float32)


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs of rotated unit vectors, and each code's inner product with its vector."""
    turned = vectors.astype(np.float32) @ turn.T
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / np.sqrt(turn.shape[0])


def estimate(codes: np.ndarray, scalars: np.ndarray, queries: np.ndarray, turn: np.ndarray, sigmas: float) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products (queries x codes), and the bound on each code's error."""
    bits = turn.shape[0]
    signs = np.unpackbits(codes, axis=1, count=bits).astype(np.float32) * 2 - 1
    found = (queries.astype(np.float32) @ turn.T) @ signs.T / (np.sqrt(bits) * scalars)
    return found, sigmas * np.sqrt(np.maximum(1 - scalars**2, 0) / (scalars**2 * (bits - 1)))


def nearest_in(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, turn: np.ndarray, sigmas: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest of ``ids`` to each query, in double precision: query id, id, cosine."""
    norms, query_norms = (np.sqrt((x * x).sum(axis=1)) for x in (vectors, queries))
    codes, scalars = encode(vectors / norms[:, None], turn)
    found = []
    for at in range(0, len(queries), ESTIMATE_ROWS):
        own = slice(at, at + ESTIMATE_ROWS)
        guess, error = estimate(codes, scalars, queries[own] / query_norms[own, None], turn, sigmas)
        itself = query_ids[own, None] == ids[None, :]
        lowest = np.where(itself, -np.inf, guess - error)
        kth = np.partition(lowest, -k, axis=1)[:, -k, None] if len(ids) > k else -np.inf
        q, c = np.nonzero((guess + error >= kth) & ~itself)
        q += at
        for part in range(0, max(len(q), 1), 65536):
            a, b = q[part : part + 65536], c[part : part + 65536]
            found.append((a, b, (queries[a] * vectors[b]).sum(axis=1) / (query_norms[a] * norms[b])))
    q, c, score = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((ids[c], -score, q))
    q, c, score = q[order], c[order], score[order]
    rank = np.arange(len(q)) - np.searchsorted(q, q)
    return query_ids[q[rank < k]], ids[c[rank < k]], score[rank < k]


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int, bits: int = 256, sigmas: float = 4.0, seed: int = 7) -> DataFrame:
    """For each row of ``vectors`` that satisfies ``queries``, its ``k`` nearest others.

    ``vectors`` has ``vec_id`` and ``embedding``. Every query is held against all
    rows of its dimension, in tiles of bounded size. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``, the cosine in double precision;
    ties go to the smaller id, and there are fewer rows if there are fewer
    candidates. Rows with a null id, and vectors that are null, empty, zero or hold a
    null or non-finite component, take no part. ``sigmas`` is the width of the error bound:
    at 4 a neighbour is missed about once in 10,000.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), queries.alias("asked"))
    rows = rows.where(F.col("vec_id").isNotNull() & usable).withColumn("dimensions", F.size("embedding"))
    total, asked = rows.agg(F.count("*"), F.count_if("asked")).first()
    tiles, blocks = max(1, -(-total // CANDIDATE_ROWS)), max(1, -(-asked // QUERY_ROWS))
    # Every block of candidates meets every block of queries in a tile of its own.
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = rows.select("*", F.pmod(F.hash("vec_id"), F.lit(tiles)).alias("tile"), each(blocks).alias("block"))
    wanted = rows.where("asked").select("*", each(tiles).alias("tile"), F.pmod(F.hash("vec_id"), F.lit(blocks)).alias("block"))
    key = ["dimensions", "tile", "block"]

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not (left.num_rows and right.num_rows):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        (ids, points), (query_ids, asked) = (
            (t["vec_id"].to_numpy(), t["embedding"].combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1)) for t in (left, right)
        )
        wide = max(bits, -(-points.shape[1] // 8) * 8)
        found = nearest_in(ids, points, query_ids, asked, k, rotation(points.shape[1], wide, seed), sigmas)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found)))

    found = candidates.select(*key, "vec_id", "embedding").groupBy(*key).cogroup(wanted.select(*key, "vec_id", "embedding").groupBy(*key))
    found = found.applyInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
