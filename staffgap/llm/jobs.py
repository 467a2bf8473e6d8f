"""The corpus operators applied to the tables of a folder.

Each job takes the session and the folder, reads whole tables and returns one
table of results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffgap.llm import (
    decontamination, language, lexical_search, licences, neighbours, packing, quality, secret_tags, sharding, simhash, token_files,
)
from staffgap.llm.tables import stage
from staffgap.llm.text_encoding import tokenizer_path
from staffgap.sources.tables import read_table


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    placed = sharding.shard_documents(read_table(spark, root, "documents"), shards=24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    found = simhash.near_duplicate_groups(read_table(spark, root, "documents"), words=4, bits=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def token_id_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as files of packed token ids and read them back."""
    files = token_files.write_token_files(read_table(spark, root, "documents"), tokenizer_path("word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(files, token_files.crc32, "ids_crc32")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    pieces = packing.token_pieces(read_table(spark, root, "documents"), tokenizer_path("byte_bpe_50k.json"), size=2048, end_id=0)
    pieces = stage(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "token-pieces")
    return packing.pack_sequences(pieces, 2048, ["doc_id", "piece"])


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 5 nearest vectors to every 50th of the embeddings."""
    return neighbours.nearest_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def license_passages(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and passages of every document, as counts and labels."""
    found = licences.scan_licences(read_table(spark, root, "documents"))
    labels = lambda *columns: F.array_join(F.array_sort(F.array_distinct(F.concat(*columns))), ",")
    starts = F.col("places.word")
    best = F.coalesce(F.array_max("spans.share"), F.lit(0.0))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels("places.label").alias("base_labels"), labels("places.label", "spans.label").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(best).alias("score"),
    )


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold passages of the benchmark."""
    return decontamination.benchmark_matches(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def benchmark_matches_ranked(spark: SparkSession, root: str) -> DataFrame:
    """The 10 documents that match each benchmark item best by weighted terms."""
    return lexical_search.search_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), k=10)


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Documents labelled as good and not toxic."""
    return labels.where("quality = 1 and toxic = 0").select("doc_id")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Perplexity of every document and whether it is good enough to keep."""
    trusted = trusted_documents(read_table(spark, root, "labels"))
    return quality.classify_quality(read_table(spark, root, "documents"), trusted)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document. A third of the documents, told by a checksum of
    their id, takes no part in learning."""
    docs = read_table(spark, root, "documents")
    held_out = lambda doc_id: F.crc32(F.col(doc_id).cast("string")) % 3 == 1
    found = language.label_languages(docs, usable=~held_out("doc_id"))
    return found.select("doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"), "lang_pred", "score")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of their places and all spans."""
    docs = read_table(spark, root, "documents")
    found = secret_tags.find_secrets(docs, secret_tags.learn_secrets(docs))
    count = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    sure = secret_tags.span_list(F.filter("secrets", lambda x: x["kind"] != "tagged"))
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(sure, 256).alias("base_sha256"),
        secret_tags.span_list(F.col("secrets")).alias("spans"),
    )
