"""Publishing a streaming result as versioned tables.

Each micro-batch writes its output to a folder of its own and then records it
in a small manifest, which so says after every batch which files make up the
current table. A batch replayed after a failure writes its version again, and
readers use only the latest recorded write of each version: publishing is
idempotent, a restart from the checkpoint never double-counts, and nothing is
deleted.

A version is either *complete* (the whole table) or holds *changes* (one row
for each key that changed in the batch). Changes are merged into a complete
version every few batches, so a reader opens that one and the few after it,
however long the stream has run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staffgap.operators.relational import keep_last
from staffgap.sources.workspace import new_write_id

# Versions with changes that a reader may have to open besides a complete one.
MERGE_EVERY = 8


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream, ``files_per_batch`` files per micro-batch."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _folder(folder: str, version: int, write: str) -> str:
    return f"{folder}/snapshots/version={version}/write={write}"


def _publish(df: DataFrame, folder: str, version: int, complete: bool) -> None:
    write = new_write_id()
    df.write.parquet(_folder(folder, version, write))
    record = df.sparkSession.createDataFrame([(version, write, complete)], "version long, write string, complete boolean")
    record.write.mode("append").parquet(f"{folder}/manifest")


def publish(df: DataFrame, folder: str, version: int) -> None:
    """Publish ``df`` as the whole table at ``folder``."""
    _publish(df, folder, version, complete=True)


def publish_changes(df: DataFrame, folder: str, version: int, key: str, merge_every: int = MERGE_EVERY) -> None:
    """Publish the rows of the keys that changed.

    Once ``merge_every`` versions have come since the last complete one, the
    current table is written as a whole too.
    """
    _publish(df, folder, version, complete=False)
    complete = _last_complete(df.sparkSession, folder)
    if version - (-1 if complete is None else complete) >= merge_every:
        _publish(current_by_key(df.sparkSession, folder, key), folder, version, complete=True)


def _manifest(spark: SparkSession, folder: str) -> DataFrame | None:
    try:
        manifest = spark.read.parquet(f"{folder}/manifest")
        manifest.schema  # resolves the path
        return manifest
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def latest_version(spark: SparkSession, folder: str) -> int | None:
    """Greatest published version, or None before the first publication."""
    manifest = _manifest(spark, folder)
    if manifest is None:
        return None
    return manifest.agg(F.max("version")).first()[0]


def _last_complete(spark: SparkSession, folder: str) -> int | None:
    return _manifest(spark, folder).where("complete").agg(F.max("version")).first()[0]


def current_files(spark: SparkSession, folder: str) -> list[str]:
    """Folders that make up the current table: the last complete version, if any, and the changes after it."""
    complete = _last_complete(spark, folder)
    first = -1 if complete is None else complete
    needed = _manifest(spark, folder).where((F.col("version") > first) | F.col("complete") & (F.col("version") == first))
    writes = needed.groupBy("version").agg(F.max("write").alias("write")).orderBy("version").collect()
    return [_folder(folder, x["version"], x["write"]) for x in writes]


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The most recently published complete version."""
    if latest_version(spark, folder) is None:
        raise FileNotFoundError(f"nothing published under {folder}")
    return spark.read.parquet(current_files(spark, folder)[0])


def current_by_key(spark: SparkSession, folder: str, key: str, schema: StructType | None = None) -> DataFrame:
    """The current row of every key of a table published by its changes
    (empty with ``schema`` before the first publication)."""
    if latest_version(spark, folder) is None:
        if schema is None:
            raise FileNotFoundError(f"nothing published under {folder}")
        return spark.createDataFrame([], schema)
    table = spark.read.option("basePath", f"{folder}/snapshots").parquet(*current_files(spark, folder))
    return keep_last(table.drop("write"), key, order="version").drop("version")


def run_available(
    stream: DataFrame,
    checkpoint: str,
    on_batch: Callable[[DataFrame, int], None],
    output_mode: str = "complete",
) -> None:
    """Process everything that has arrived, batch by batch, then stop.

    Progress and operator state live in ``checkpoint``; running again with
    the same checkpoint resumes where the last run stopped.
    """
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(on_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
