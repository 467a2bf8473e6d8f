"""Helpers shared by the corpus operators: tables written between steps and
gapless numbering of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffgap.sources.workspace import run_folder

# Whether Spark removes the shuffle files of a query when it ends, not when its plan is garbage.
REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Folders that this process wrote, by their unique names.
_written: set[str] = set()


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared storage and read it back.

    Later steps read the written table, so lost executors cost no
    recomputation of what came before, and row ids made on the way stay fixed.
    Nothing reads the shuffle files of a written table again, so Spark removes them at once.
    """
    spark = df.sparkSession
    path, before = run_folder(spark, name), spark.conf.get(REMOVE_SHUFFLES, None)
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.unset(REMOVE_SHUFFLES) if before is None else spark.conf.set(REMOVE_SHUFFLES, before)
    _written.add(path.rsplit("/", 1)[-1])
    return spark.read.schema(df.schema).parquet(path)


def discard(df: DataFrame) -> None:
    """Remove the folders of a table that :func:`stage` wrote, once no later step reads it."""
    context = df.sparkSession.sparkContext
    for folder in {file.rsplit("/", 1)[0] for file in df.inputFiles()}:
        name = folder.rsplit("/", 1)[-1]
        if name in _written:
            path = context._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
            _written.remove(name)


def number_rows(df: DataFrame, group: str, order: list[Column | str], name: str) -> DataFrame:
    """Add column ``name``: 0, 1, 2, ... within each value of ``group``, by ``order``.

    Rows are dealt out by ranges of (group, order), so a group that holds much
    of the table spreads over many tasks. Each task numbers its own rows; a
    small table with the rows that earlier tasks hold of the group joins them
    up. Rows equal in ``group`` and ``order`` are numbered in any order.
    """
    by = [F.col(group), *order]
    rows = stage(
        df.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_row", F.monotonically_increasing_id()),
        name,
    ).withColumn("_part", F.shiftright("_row", 33))
    parts = rows.groupBy(F.col(group).alias("_group"), "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
    earlier = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        "_group", F.col("_part").alias("_of"), (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift")
    )
    joined = rows.join(parts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_of")))
    return joined.withColumn(name, F.col("_row") + F.col("_shift")).drop("_row", "_part", "_group", "_of", "_shift")
