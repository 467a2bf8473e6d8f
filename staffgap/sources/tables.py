"""Raw export tables stored as Parquet, one table per export sheet."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Export tables the daily report reads, by the name they are stored under.
ROSTER = "staff_roster"
SNAPSHOTS = "roster_snapshots"
HR_MASTER = "hr_master"
HIRES = "hire_records"
TERMINATIONS = "termination_records"
LEAVES = "leave_records"
BUDGET = "budget_monthly"
TITLE_MAP = "title_map"
COMPOSITION = "fte_composition"
EXPORT_FILES = "export_files"
SHEET_CELLS = "sheet_cells"


def read_table(spark: SparkSession, root: str, name: str, spread: bool = False) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``.

    With ``spread``, a table whose files give fewer splits than the cluster
    has cores is redistributed first (see :func:`spread_rows`).
    """
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return spread_rows(df) if spread else df


def spread_rows(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over at least ``min_partitions`` tasks (default: the
    cluster's parallelism) when the source yields fewer splits, as a single
    large row group does. Parsing free-text dates and IDs is CPU-bound, so
    it should not run in one task. Sources already split finer, as large
    tables are, are returned unchanged and cost no shuffle.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


@dataclass(frozen=True)
class RawFeeds:
    """The eight raw exports behind one daily report."""

    roster: DataFrame
    hr_master: DataFrame
    hires: DataFrame
    terminations: DataFrame
    leaves: DataFrame
    budget: DataFrame
    title_map: DataFrame
    composition: DataFrame


def read_feeds(spark: SparkSession, root: str) -> RawFeeds:
    """Read the eight raw exports from one folder of Parquet tables."""
    return RawFeeds(
        roster=read_table(spark, root, ROSTER),
        hr_master=read_table(spark, root, HR_MASTER),
        hires=read_table(spark, root, HIRES),
        terminations=read_table(spark, root, TERMINATIONS),
        leaves=read_table(spark, root, LEAVES, spread=True),
        budget=read_table(spark, root, BUDGET),
        title_map=read_table(spark, root, TITLE_MAP),
        composition=read_table(spark, root, COMPOSITION),
    )
