"""Files of token ids packed at a fixed number of bits.

A file holds some documents' ids, each id in the fewest bits that the
vocabulary needs. The ids are cut into blocks of equal length, each starting
on a byte of its own; a table of block offsets leads to any id without reading
what is before it, and a block unpacks in a few numpy operations.

Layout, all integers little-endian::

    8 bytes   TOKENIDS
    u32 x 4   bits an id, ids a block, documents, blocks
    i64 x d   document ids (the smallest long stands for null)
    u64 x d+1 first id of each document, then the number of ids
    u64 x b+1 byte offset of each block, then the end of the file
    bytes     blocks
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffgap.llm.tables import stage
from staffgap.llm.text_encoding import process_encoder
from staffgap.sources.workspace import run_folder

MAGIC = b"TOKENIDS"
BLOCK_IDS = 4096
NULL_ID = -(2**63)
# Widths that are integers of their own, so that no bits need moving.
WHOLE = {8: "<u1", 16: "<u2", 32: "<u4"}


def bits_for(vocabulary: int) -> int:
    """Bits that ids from 0 to ``vocabulary`` - 1 need."""
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids one after the other, ``bits`` each, lowest bit first."""
    if ids.size and int(ids.max()) >> bits:
        raise ValueError(f"an id does not fit {bits} bits")
    if bits in WHOLE:
        return ids.astype(WHOLE[bits]).tobytes()
    raw = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    wide = np.unpackbits(raw, axis=1, bitorder="little")
    return np.packbits(wide[:, :bits], bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of ``packed``."""
    if bits in WHOLE:
        return np.frombuffer(packed, WHOLE[bits], count).astype("<u4")
    flat = np.unpackbits(np.frombuffer(packed, np.uint8), count=count * bits, bitorder="little")
    wide = np.zeros((count, 32), np.uint8)
    wide[:, :bits] = flat.reshape(count, bits)
    return np.packbits(wide, axis=1, bitorder="little").view("<u4").ravel()


def to_file(doc_ids: list[int | None], ids: list[np.ndarray], bits: int) -> bytes:
    """The file with the ids of some documents, in the order given."""
    every = np.concatenate(ids) if ids else np.empty(0, "<u4")
    blocks = [pack(every[at : at + BLOCK_IDS], bits) for at in range(0, every.size, BLOCK_IDS)]
    head = 24 + 8 * (2 * len(ids) + 1) + 8 * (len(blocks) + 1)
    return b"".join((
        MAGIC,
        np.array([bits, BLOCK_IDS, len(ids), len(blocks)], "<u4").tobytes(),
        np.array([NULL_ID if x is None else x for x in doc_ids], "<i8").tobytes(),
        np.cumsum([0, *map(len, ids)]).astype("<u8").tobytes(),
        (head + np.cumsum([0, *map(len, blocks)])).astype("<u8").tobytes(),
        *blocks,
    ))


class TokenFile:
    """Random access to the ids in one file, opened as a binary file object."""

    def __init__(self, source) -> None:
        self.source = source
        source.seek(0)
        if source.read(8) != MAGIC:
            raise ValueError("not a file of packed token ids")
        self.bits, self.block, documents, blocks = np.frombuffer(source.read(16), "<u4").tolist()
        self.doc_ids = np.frombuffer(source.read(8 * documents), "<i8")
        self.starts = np.frombuffer(source.read(8 * documents + 8), "<u8").astype(np.int64)
        self.offsets = np.frombuffer(source.read(8 * blocks + 8), "<u8").astype(np.int64)

    def read(self, start: int, end: int) -> np.ndarray:
        """Ids ``start`` to ``end`` (exclusive) of the file."""
        end = min(end, int(self.starts[-1]))
        if start >= end:
            return np.empty(0, "<u4")
        first, last = start // self.block, (end - 1) // self.block
        self.source.seek(int(self.offsets[first]))
        raw, parts = self.source.read(int(self.offsets[last + 1] - self.offsets[first])), []
        for k in range(first, last + 1):
            at = int(self.offsets[k] - self.offsets[first])
            count = min(self.block, int(self.starts[-1]) - k * self.block)
            parts.append(unpack(raw[at : at + int(self.offsets[k + 1] - self.offsets[k])], self.bits, count))
        return np.concatenate(parts)[start - first * self.block : end - first * self.block]

    def document(self, k: int) -> np.ndarray:
        """Ids of the file's ``k``-th document."""
        return self.read(int(self.starts[k]), int(self.starts[k + 1]))


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str | None = None) -> DataFrame:
    """Encode whole texts and write them as files of packed ids, by ascending ``doc_id``.

    Every document ends with ``end_id``. ``folder`` is a new folder on storage
    that the driver and executors share, as a path or URI that pyarrow opens.
    Returns the list of files in order: ``file_no``, ``path``, ``n_docs``,
    ``n_tokens`` and ``first_token``, the ids in all files before. A null text
    has only the end id, documents with a null ``doc_id`` come first, repeated
    ids follow each other by text, and no documents give no files. A task that
    runs again writes files of a new name, and only those it lists count.
    """
    folder = folder or run_folder(docs.sparkSession, "token-files")
    with open(tokenizer, encoding="utf-8") as source:
        definition = source.read()

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import uuid

        from pyarrow import fs

        encoder, end = process_encoder(definition), np.array([end_id], "<u4")
        bits = bits_for(max(encoder.tokenizer.get_vocab_size(), end_id + 1))
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        part = TaskContext.get().partitionId()
        for k, batch in enumerate(batch for batch in batches if batch.num_rows):
            texts = encoder.encode(batch.column("text").to_pylist())
            ids = [np.append(np.frombuffer(x, "<u4"), end) for x in texts]
            name = f"{part:06d}-{k:06d}-{uuid.uuid4().hex}.ids"
            with store.open_output_stream(f"{root}/{name}") as out:
                out.write(to_file(batch.column("doc_id").to_pylist(), ids, bits))
            yield pa.RecordBatch.from_pydict(
                {"part": [part], "k": [k], "name": [name], "n_docs": [len(ids)], "n_tokens": [sum(map(len, ids))]}
            )

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = stage(ordered.mapInArrow(write, "part long, k long, name string, n_docs long, n_tokens long"), "token-file-list")
    # One row a file, so that one task can number them all.
    by = Window.orderBy("part", "k")
    before = F.sum("n_tokens").over(by.rowsBetween(Window.unboundedPreceding, -1))
    return files.select(
        (F.row_number().over(by) - 1).alias("file_no"), F.concat(F.lit(f"{folder}/"), "name").alias("path"),
        "n_docs", "n_tokens", F.coalesce(before, F.lit(0)).alias("first_token"),
    )


def read_token_files(files: DataFrame, measure: Callable[[np.ndarray], int], name: str) -> DataFrame:
    """Read files of packed ids and return a row for each document.

    ``files`` is a table as :func:`write_token_files` returns it. Columns:
    ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``name``, which holds ``measure`` of the document's ids.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        for batch in batches:
            for row in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(row["path"])
                with store.open_input_file(path) as source:
                    file = TokenFile(source)
                    every = file.read(0, int(file.starts[-1]))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array([None if x == NULL_ID else x for x in file.doc_ids.tolist()], pa.int64()),
                    "start": row["first_token"] + file.starts[:-1],
                    "n_tokens": np.diff(file.starts),
                    name: pa.array([measure(every[a:b]) for a, b in zip(file.starts[:-1], file.starts[1:])], pa.int64()),
                })

    dealt = files.repartition(max(1, files.count()), "file_no")
    return dealt.mapInArrow(read, f"doc_id long, start long, n_tokens long, {name} long")


def crc32(ids: np.ndarray) -> int:
    """Unsigned CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4").tobytes())
