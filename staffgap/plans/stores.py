"""Store-matching and budget jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffgap.config import StaffingRules
from staffgap.operators import feeds as clean
from staffgap.operators import stores as ops
from staffgap.operators.relational import decimals_to_double
from staffgap.sources import tables as t
from staffgap.sources.tables import read_table
from staffgap.sources.workspace import run_folder

DEFAULT_RULES = StaffingRules()


def _roster_and_budget(spark, root, rules):
    roster = ops.roster_keys(read_table(spark, root, t.ROSTER), rules)
    budget = clean.clean_budget(read_table(spark, root, t.BUDGET), rules)
    return roster, budget


def roster_store_match(spark: SparkSession, root: str, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """Roster rows attached to the budgeted stores sharing their key."""
    return decimals_to_double(ops.roster_store_match(*_roster_and_budget(spark, root, rules)))


def roster_headcount_by_store(spark: SparkSession, root: str, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """Distinct people and roster rows per matched store."""
    return decimals_to_double(ops.roster_headcount_by_store(*_roster_and_budget(spark, root, rules)))


def approx_roster_headcount(spark: SparkSession, root: str, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """Approximate distinct people per matched store (exact for small stores)."""
    return ops.approx_roster_headcount(*_roster_and_budget(spark, root, rules))


def shared_store_keys(spark: SparkSession, root: str, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """Budgeted stores whose normalized names collide."""
    return ops.shared_store_keys(clean.clean_budget(read_table(spark, root, t.BUDGET), rules))


def unmatched_store_labels(spark: SparkSession, root: str, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """Roster labels that match no budgeted store."""
    return ops.unmatched_store_labels(*_roster_and_budget(spark, root, rules))


def store_label_suggestion(spark: SparkSession, root: str, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """The budgeted store that each misspelt roster label most likely means."""
    return ops.store_label_suggestion(*_roster_and_budget(spark, root, rules))


def roster_people_multiple_stores(spark: SparkSession, root: str, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """Roster people listed under more than one store."""
    return ops.roster_people_multiple_stores(ops.roster_keys(read_table(spark, root, t.ROSTER), rules))


def budget_month_over_month(spark: SparkSession, root: str, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """Authorized FTE per store and month, with the change from the month before."""
    return ops.budget_month_over_month(read_table(spark, root, t.BUDGET), rules)


def budget_store_churn(spark: SparkSession, root: str, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """Stores added to or dropped from the budget between consecutive months."""
    return ops.budget_store_churn(read_table(spark, root, t.BUDGET), rules)


def budget_quarantine(
    spark: SparkSession, root: str, output: str | None = None, rules: StaffingRules = DEFAULT_RULES
) -> DataFrame:
    """Write the rejected rows of the chosen budget sheet with their reason
    to a quarantine table and return the table as written."""
    output = output or run_folder(spark, "budget_quarantine")
    ops.budget_quarantine(read_table(spark, root, t.BUDGET), rules).write.mode("error").parquet(output)
    return spark.read.parquet(output)
