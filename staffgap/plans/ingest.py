"""Ingest jobs over the export folder listing and the workbook cell table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffgap.config import StaffingRules
from staffgap.operators.relational import decimals_to_double
from staffgap.plans import daily
from staffgap.sources import cells as ops
from staffgap.sources import tables as t
from staffgap.sources.exports import workbook_feeds
from staffgap.sources.tables import read_table
from staffgap.sources.workspace import run_folder

DEFAULT_RULES = StaffingRules()


# Where the HR system drops its exports, as the listing names it.
EXPORT_FOLDER = "/data/hr/input"


def _cells(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, t.SHEET_CELLS)


def latest_export_files(spark: SparkSession, root: str) -> DataFrame:
    """Newest export file per feed; fails if a feed has none."""
    return ops.latest_export_files(read_table(spark, root, t.EXPORT_FILES), EXPORT_FOLDER)


def workbook_sheet_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every sheet of every workbook with its size."""
    return ops.workbook_sheet_inventory(_cells(spark, root))


def latest_period_sheet(spark: SparkSession, root: str, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """The latest month sheet of each workbook."""
    return ops.latest_period_sheet(_cells(spark, root), rules)


def header_row_detection(spark: SparkSession, root: str) -> DataFrame:
    """Header row of each sheet under the budget, title-map and composition rules."""
    return ops.header_row_detection(_cells(spark, root))


def promote_header_rows(spark: SparkSession, root: str) -> DataFrame:
    """Data cells named by the fixed header row of their sheet."""
    return ops.promote_header_rows(_cells(spark, root))


def resolve_leave_columns(spark: SparkSession, root: str) -> DataFrame:
    """Leave workbook columns per field."""
    return ops.resolve_leave_columns(_cells(spark, root))


def resolve_hr_master_columns(spark: SparkSession, root: str) -> DataFrame:
    """HR master workbook columns per field."""
    return ops.resolve_hr_master_columns(_cells(spark, root))


def feed_schema_violations(spark: SparkSession, root: str) -> DataFrame:
    """Required columns missing from each workbook, with their policy."""
    return ops.feed_schema_violations(_cells(spark, root))


def load_workbook_feeds(spark: SparkSession, root: str, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """Clean tables of all feeds from the newest workbooks, written to a new run folder.

    Returns for each feed the workbook it comes from, whether it was ``loaded``
    or is ``empty`` because its export lacks a column, and its clean rows.
    """
    found = workbook_feeds(_cells(spark, root), rules)
    tables = vars(daily.stage_feeds(daily.clean_feeds(found.raw, rules), run_folder(spark, "workbook-feeds")))
    loaded = None
    for feed, table in tables.items():
        status = "empty" if feed in found.empty else "loaded"
        one = table.agg(F.count("*").alias("rows")).select(
            F.lit(feed).alias("feed"), F.lit(found.paths[feed]).alias("path"), F.lit(status).alias("status"), "rows"
        )
        loaded = one if loaded is None else loaded.unionByName(one)
    return loaded


def composition_from_cells(spark: SparkSession, root: str, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """FTE factor per title group from each budget workbook."""
    return decimals_to_double(ops.composition_from_cells(_cells(spark, root), rules))


def override_sheet_from_cells(spark: SparkSession, root: str) -> DataFrame:
    """Inclusion overrides from the INCLS sheet of each title-map workbook."""
    return decimals_to_double(ops.override_sheet_from_cells(_cells(spark, root)))


def export_changes(spark: SparkSession, root: str) -> DataFrame:
    """What changed in each export workbook since the one before it."""
    return ops.export_changes(_cells(spark, root))
