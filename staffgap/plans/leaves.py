"""Leave register jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffgap.config import StaffingRules
from staffgap.operators import feeds as clean
from staffgap.operators import leaves as ops
from staffgap.operators.stores import roster_keys
from staffgap.sources import tables as t
from staffgap.sources.tables import read_table
from staffgap.sources.workspace import run_folder, write_once

DEFAULT_RULES = StaffingRules()

# Tasks that share the leaves of one split of the register, which take far more room in memory than in its file.
TASKS_PER_SPLIT = 8


def _leaves(spark: SparkSession, root: str) -> DataFrame:
    return clean.clean_leaves(read_table(spark, root, t.LEAVES, spread=True))


def leave_flags(spark: SparkSession, root: str, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """Current, medical and vacation flags per leave."""
    return ops.leave_flags(_leaves(spark, root), rules)


def chosen_leave(spark: SparkSession, root: str, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """One chosen leave per person for the snapshot date."""
    return ops.choose_leave(_leaves(spark, root), rules.as_of)


def long_medical_leave_people(spark: SparkSession, root: str, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """People whose chosen leave zeroes their FTE."""
    return ops.long_medical_leave_people(ops.choose_leave(_leaves(spark, root), rules.as_of), rules)


def hidden_medical_leaves(spark: SparkSession, root: str, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """People whose long current medical leave lost the choice to another leave."""
    return ops.hidden_medical_leaves(_leaves(spark, root), rules)


def current_leave_conflicts(spark: SparkSession, root: str, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """People with several current leaves and the one the choice kept."""
    return ops.current_leave_conflicts(_leaves(spark, root), rules)


def open_ended_medical_leaves(spark: SparkSession, root: str, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """Started medical leaves with no usable end date."""
    return ops.open_ended_medical_leaves(_leaves(spark, root), rules)


def leave_episodes(spark: SparkSession, root: str, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """Continuous medical-leave episodes per person."""
    return ops.leave_episodes(_leaves(spark, root), rules)


def monthly_leave_days(spark: SparkSession, root: str, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """Leave days per calendar month and category."""
    splits = read_table(spark, root, t.LEAVES).rdd.getNumPartitions()
    return ops.monthly_leave_days(_leaves(spark, root), rules, tasks=max(TASKS_PER_SPLIT * splits, spark.sparkContext.defaultParallelism))


def approx_leave_duration_quantiles(
    spark: SparkSession, root: str, rules: StaffingRules = DEFAULT_RULES
) -> DataFrame:
    """Approximate leave-length quantiles per category."""
    return ops.leave_duration_quantiles(_leaves(spark, root), rules)


def leave_type_classification(spark: SparkSession, root: str, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """Every free-text leave type with its count and rule flags."""
    return ops.leave_type_classification(read_table(spark, root, t.LEAVES, spread=True), rules)


def leave_quarantine(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write flagged leave rows with their first problem to a quarantine
    table and return the table as written."""
    output = output or run_folder(spark, "leave_quarantine")
    ops.leave_quarantine(read_table(spark, root, t.LEAVES, spread=True)).write.mode("error").parquet(output)
    return spark.read.parquet(output)


def upcoming_absence_peaks(spark: SparkSession, root: str, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """Per store, the day of the coming month with most people on leave."""
    roster = roster_keys(read_table(spark, root, t.ROSTER), rules)
    return ops.upcoming_absence_peaks(roster, _leaves(spark, root), rules.as_of)


def late_leave_restatement(spark: SparkSession, root: str, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """Per day of the past year, long medical leaves that its report didn't know yet."""
    register = read_table(spark, root, t.LEAVES, spread=True)
    entered = F.to_date("registrado_en").alias("registered")
    # Two steps read the leaves; written once, their dates are parsed once.
    leaves = write_once(clean.typed_leaves(register, entered), "typed-leaves").where("start_date is not null")
    roster = roster_keys(read_table(spark, root, t.ROSTER), rules)
    return ops.late_leave_restatement(roster.select("person_id"), leaves, rules.as_of, rules=rules)
