"""Packing of documents into training sequences by minimum bin slack.

Only the lengths matter for how full the sequences get, and there are at most
as many lengths as a sequence has places. So the driver plans on the count of
pieces of each length: the longest piece left opens a sequence, dynamic
programming over the lengths left finds the fullest combination beside it, and
that combination is used as often as the counts allow. The plan's size and
time do not depend on the number of documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffgap.llm.tables import number_rows, stage
from staffgap.llm.text_encoding import process_encoder


def fullest(counts: dict[int, int], room: int) -> Counter:
    """Lengths, from those counted, with the largest sum of at most ``room``.

    The set of reachable sums is one integer whose bit s is set if s can be
    reached; adding a piece of length n shifts it by n. Long pieces are tried
    first, and the search ends once the room can be filled.
    """
    mask, sums, steps = (1 << (room + 1)) - 1, 1, []
    for length in sorted((n for n, count in counts.items() if count and n <= room), reverse=True):
        for _ in range(min(counts[length], room // length)):
            more = (sums | sums << length) & mask
            if more == sums:
                break
            steps.append((length, sums))
            sums = more
        if sums >> room & 1:
            break
    left, chosen = sums.bit_length() - 1, Counter()
    for length, before in reversed(steps):
        if not before >> left & 1:
            chosen[length] += 1
            left -= length
    return chosen


def plan(counts: dict[int, int], size: int) -> list[tuple[int, Counter]]:
    """How to pack pieces of the counted lengths into sequences of ``size``:
    (number of sequences, lengths in each of them)."""
    counts, found = dict(counts), []
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        chosen = fullest(counts, size - longest)
        counts[longest] += 1
        chosen[longest] += 1
        times = min(counts[n] // k for n, k in chosen.items())
        found.append((times, chosen))
        for n, k in chosen.items():
            counts[n] -= times * k
            if not counts[n]:
                del counts[n]
    return found


def token_pieces(docs: DataFrame, tokenizer: str, size: int, end_id: int) -> DataFrame:
    """Token ids of whole texts, in pieces of at most ``size`` ids.

    A document's ids end with ``end_id``; a null text has only that one. Longer
    documents are cut from their end into pieces of ``size``, so that only
    the first piece may be shorter. Columns: ``doc_id``, ``piece`` from 0,
    ``start``, ``length`` and ``ids``, as little-endian unsigned 32-bit integers.
    """
    with open(tokenizer, encoding="utf-8") as source:
        definition = source.read()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = process_encoder(definition), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = {"doc_id": [], "piece": [], "start": [], "length": [], "ids": []}
            texts = encoder.encode(batch.column("text").to_pylist())
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), texts, strict=True):
                ids, total = ids + end, len(ids) // 4 + 1
                cuts = [0, *range((total - 1) % size + 1, total + 1, size)]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    for name, value in zip(rows, (doc_id, k, a, b - a, ids[4 * a : 4 * b])):
                        rows[name].append(value)
            types = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()}
            yield pa.RecordBatch.from_arrays([pa.array(rows[k], t) for k, t in types.items()], names=list(types))

    wanted = docs.select(F.col("doc_id").cast("long"), "text")
    return wanted.mapInArrow(encode, "doc_id long, piece int, start long, length long, ids binary")


def pack_sequences(pieces: DataFrame, size: int, order: list[str]) -> DataFrame:
    """Place each row of ``pieces``, of ``length`` 1 to ``size``, in a sequence.

    Adds ``sequence_id`` and ``offset``, the row's place there; the rows of a
    sequence follow each other without gaps from 0. Which of the rows of one
    length goes where is decided by the columns in ``order``.
    """
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    if any(n is None or not 1 <= n <= size for n in counts):
        raise ValueError(f"a piece's length is not from 1 to {size}")
    # The runs of each length: from which of its rows on, how many in a sequence, the first sequence, the place there.
    runs, used, sequence = [], Counter(), 0
    for times, chosen in plan(counts, size):
        offset = 0
        for length, k in sorted(chosen.items(), reverse=True):
            runs.append((length, used[length], k, sequence, offset))
            used[length] += times * k
            offset += length * k
        sequence += times
    table = np.array(sorted(runs), np.int64).reshape(-1, 5)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The runs are in order of length and first row, so one key finds a row's run.
        keys = (table[:, 0] << 48) + table[:, 1]
        for batch in batches:
            length, rank = (batch.column(name).to_numpy() for name in ("length", "_rank"))
            run = table[np.searchsorted(keys, (length << 48) + rank, "right") - 1]
            within = rank - run[:, 1]
            batch = batch.drop_columns(["_rank"])
            batch = batch.append_column("sequence_id", pa.array(run[:, 3] + within // run[:, 2]))
            yield batch.append_column("offset", pa.array(run[:, 4] + within % run[:, 2] * length))

    ranked = number_rows(pieces, "length", order, "_rank")
    schema = ranked.drop("_rank").withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    return ranked.mapInArrow(place, schema)


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 0) -> DataFrame:
    """Encode whole texts and pack them into as few sequences as possible.

    Returns the pieces of :func:`token_pieces` with their place, ids included:
    a sequence's ids are those of its rows by ``offset``. Repeated rows are packed
    as often as they occur; no documents give no rows.
    """
    pieces = token_pieces(docs, tokenizer, size, end_id)
    pieces = stage(pieces.withColumn("_piece", F.monotonically_increasing_id()), "token-pieces")
    # Places are found without the ids, which so move through one join alone.
    places = pack_sequences(pieces.drop("ids"), size, ["doc_id", "piece"]).select(F.col("_piece").alias("_of"), "sequence_id", "offset")
    return pieces.join(places.hint("shuffle_hash"), F.col("_piece") == F.col("_of")).drop("_piece", "_of")
