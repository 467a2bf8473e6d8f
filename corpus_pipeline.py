"""Training-data pipeline: from raw documents to packed token sequences.

Each stage works on the documents that the one before it kept, and is written
as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffgap.llm.decontamination import SHINGLE, benchmark_matches
from staffgap.llm.jobs import trusted_documents
from staffgap.llm.packing import pack_documents
from staffgap.llm.quality import classify_quality
from staffgap.llm.secret_tags import learn_secrets, mask_secrets
from staffgap.llm.simhash import near_duplicate_groups
from staffgap.llm.tables import stage
from staffgap.llm.text_encoding import tokenizer_path
from staffgap.sources.tables import read_table


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents whose id isn't in ``dropped``; those without an id stay."""
    ids = stage(dropped.select("doc_id").where("doc_id is not null").distinct(), "dropped-documents")
    # Ids grow with the corpus, so they are never broadcast; only they are hashed, and texts needn't be sorted.
    ids = ids.alias("dropped").hint("shuffle_hash")
    return docs.alias("docs").join(ids, F.col("docs.doc_id") == F.col("dropped.doc_id"), "left_anti")


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that don't read like trusted text, and empty ones."""
    judged = classify_quality(docs, trusted_documents(read_table(spark, root, "labels")))
    return _without(docs, judged.where("not keep"))


def distinct_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Rows that repeat both id and text count as one document.
    """
    kept = _without(docs, near_duplicate_groups(docs, words=4, bits=4).where("doc_id != component_id"))
    return kept.withColumn("_text_key", F.xxhash64("text")).dropDuplicates(["doc_id", "_text_key"]).drop("_text_key")


def documents_without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark.

    Items of fewer words than a shingle stand in many documents by chance and drop none.
    """
    found = benchmark_matches(docs, read_table(spark, root, "benchmark"))
    return _without(docs, found.where(F.col("n_words") >= SHINGLE))


def documents_without_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets in the texts by a mark; every document stays."""
    return mask_secrets(docs, learn_secrets(docs))


def packed_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode the documents and pack them into sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), size=2048, end_id=0)


STAGES = [
    ("quality", good_documents),
    ("near-duplicates", distinct_documents),
    ("decontamination", documents_without_benchmark),
    ("secrets", documents_without_secrets),
    ("packing", packed_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of folder ``root``."""
    docs = read_table(spark, root, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, root), f"corpus-{name}")
    return docs
