"""Streaming jobs over the leave register and the HR master.

State is kept by Structured Streaming aggregations: one row per person for
the chosen leave (the best leave under the choice order, merged with every
new leave of that person) and one row per person for the override (the
last numeric value by row). Results are published as versioned snapshots
after every micro-batch.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffgap.config import StaffingRules
from staffgap.functions import normalize_id, to_number
from staffgap.operators import feeds as clean
from staffgap.operators import staffing
from staffgap.operators.leaves import CHOSEN_COLUMNS, registration_lag, registration_lag_rows, with_current
from staffgap.operators.relational import decimals_to_double
from staffgap.plans import daily
from staffgap.sources import tables as t
from staffgap.sources.tables import read_feeds, read_table
from staffgap.sources.workspace import run_folder
from staffgap.streaming.snapshots import (
    current_by_key,
    file_stream,
    latest_snapshot,
    latest_version,
    publish,
    publish_changes,
    run_available,
)

DEFAULT_RULES = StaffingRules()


def chosen_leave_state(leaves: DataFrame, as_of: dt.date) -> DataFrame:
    """Chosen leave per person as an aggregation that merges batches.

    The ordering key is current first, then the longest (unknown duration
    sorts lowest), then the latest start, then the smallest row, so the
    maximum key is the chosen leave no matter how rows are split.
    """
    flagged = with_current(leaves, as_of)
    key = F.struct(
        F.col("is_current"), F.col("duration_days"), F.col("start_date"), (-F.col("source_row")).alias("row_desc")
    )
    payload = F.struct(*[F.col(c) for c in CHOSEN_COLUMNS if c != "person_id"])
    return flagged.groupBy("person_id").agg(F.max_by(payload, key).alias("_c")).select("person_id", "_c.*")


def override_state(hr_master: DataFrame) -> DataFrame:
    """Last numeric inclusion FTE per person, as a mergeable aggregation."""
    rows = hr_master.select(
        "source_row", normalize_id(F.col("rut")).alias("person_id"),
        to_number(F.col("fte_inclusion")).alias("override_fte"),
    ).where(F.col("override_fte").isNotNull())
    return rows.groupBy("person_id").agg(F.max_by("override_fte", "source_row").alias("override_fte"))


def _stream(spark: SparkSession, root: str, table: str, files_per_batch: int | None, source: str | None):
    schema = read_table(spark, root, table).schema
    # A table is one file or a folder of files. As a pattern, its path stands for either; a plain one must be a folder.
    return file_stream(spark, source or f"{root.rstrip('/')}/{{{table}.parquet}}", schema, files_per_batch)


def stream_chosen_leave(
    spark: SparkSession,
    root: str,
    rules: StaffingRules = DEFAULT_RULES,
    output: str | None = None,
    source: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep each person's chosen leave current as leave files arrive.

    Reads leave files from ``source`` (default: the leave table under
    ``root``), keeps per-person state across micro-batches and publishes the
    current table under ``output`` after each batch, of which only the people
    whose chosen leave changed are written. Returns the current table. Running
    again with the same ``output`` resumes from the saved progress.
    """
    output = output or run_folder(spark, "stream_chosen_leave")
    leaves = clean.clean_leaves(_stream(spark, root, t.LEAVES, files_per_batch, source))
    state = chosen_leave_state(leaves, rules.as_of)
    on_batch = lambda df, batch: publish_changes(df, f"{output}/chosen", batch, "person_id")
    run_available(state, f"{output}/_checkpoint", on_batch, output_mode="update")
    return current_by_key(spark, f"{output}/chosen", "person_id")


def leave_registration_lag(
    spark: SparkSession,
    root: str,
    rules: StaffingRules = DEFAULT_RULES,
    output: str | None = None,
    source: str | None = None,
    files_per_batch: int | None = None,
    late_days: int = 15,
) -> DataFrame:
    """Per registration day and category, leaves entered and those entered
    ``late_days`` or more after they began, kept current as leaves arrive.

    No watermark drops late rows: a leave registered for an earlier day
    updates that day's row. The state holds one row per day and category.
    """
    output = output or run_folder(spark, "leave_registration_lag")
    raw = _stream(spark, root, t.LEAVES, files_per_batch, source)
    result = registration_lag(registration_lag_rows(raw, rules), late_days)
    run_available(result, f"{output}/_checkpoint", lambda df, batch: publish(df, f"{output}/lag", batch))
    return latest_snapshot(spark, f"{output}/lag")


def stream_store_fte_gap(
    spark: SparkSession,
    root: str,
    rules: StaffingRules = DEFAULT_RULES,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep the per-store FTE gap current as leave and override records stream in.

    Two streams maintain overrides and chosen leaves, in that order, so that the
    first summary knows both. After every micro-batch of either, the store summary is
    recomputed from them and the static exports, which are cleaned once a run, and published.
    """
    output = output or run_folder(spark, "stream_store_fte_gap")
    feeds = daily.clean_feeds(read_feeds(spark, root), rules)
    chosen_folder, override_folder, summary_folder = (
        f"{output}/chosen", f"{output}/overrides", f"{output}/summary"
    )
    chosen_schema = daily.choose_leave(feeds.leaves, rules.as_of).schema
    override_schema = feeds.overrides.schema
    # Leaves and overrides come from the streams.
    static = replace(feeds, leaves=feeds.leaves.limit(0), overrides=feeds.overrides.limit(0))
    static = daily.stage_feeds(static, run_folder(spark, "stream_store_fte_gap_feeds"))

    def refresh() -> None:
        chosen = current_by_key(spark, chosen_folder, "person_id", chosen_schema)
        overrides = current_by_key(spark, override_folder, "person_id", override_schema)
        people = daily.person_fte(static, rules, chosen=chosen, overrides=overrides)
        totals = staffing.store_totals(people, weight="weight", blank_heads=rules.drop_blank_ids)
        summary = staffing.store_summary(totals, static.budget)
        previous = latest_version(spark, summary_folder)
        publish(decimals_to_double(summary), summary_folder, 0 if previous is None else previous + 1)

    def on_overrides(df: DataFrame, batch: int) -> None:
        publish_changes(df, override_folder, batch, "person_id")
        if latest_version(spark, chosen_folder) is not None:
            refresh()

    def on_leaves(df: DataFrame, batch: int) -> None:
        publish_changes(df, chosen_folder, batch, "person_id")
        refresh()

    hr = _stream(spark, root, t.HR_MASTER, files_per_batch, None)
    run_available(override_state(hr), f"{output}/_checkpoint_overrides", on_overrides, "update")
    leaves = clean.clean_leaves(_stream(spark, root, t.LEAVES, files_per_batch, None))
    run_available(chosen_leave_state(leaves, rules.as_of), f"{output}/_checkpoint_leaves", on_leaves, "update")
    if latest_version(spark, summary_folder) is None:
        refresh()
    return latest_snapshot(spark, summary_folder).orderBy("cost_center")
