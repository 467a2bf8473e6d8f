"""Person-ID quality jobs across the HR feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from staffgap.config import StaffingRules
from staffgap.operators import feeds as clean
from staffgap.operators import identities
from staffgap.operators import people as ops
from staffgap.operators.relational import decimals_to_double
from staffgap.sources import tables as t
from staffgap.sources.tables import read_table

DEFAULT_RULES = StaffingRules()

# ID column of each export that carries a person ID.
ID_COLUMNS = (
    (t.ROSTER, "identificador"),
    (t.HR_MASTER, "rut"),
    (t.HIRES, "chile_run"),
    (t.TERMINATIONS, "chile_run"),
    (t.LEAVES, "rut"),
)
REPEAT_TABLES = (t.ROSTER, t.HR_MASTER, t.HIRES, t.TERMINATIONS, t.LEAVES, t.BUDGET)


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The leave register is large and its IDs are parsed, so spread it."""
    return read_table(spark, root, name, spread=name == t.LEAVES)


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def blank_id_rows(spark: SparkSession, root: str) -> DataFrame:
    """Blank and NULL person IDs per feed, and how concentrated IDs are."""
    return _union([ops.id_profile(_read(spark, root, name), name, col) for name, col in ID_COLUMNS])


def duplicate_export_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows repeated in full within each export."""
    return _union([ops.full_row_repeats(_read(spark, root, name), name) for name in REPEAT_TABLES])


def cross_feed_id_coverage(spark: SparkSession, root: str) -> DataFrame:
    """For each roster person, rows carrying their ID in every other feed."""
    return ops.cross_feed_id_coverage(*[_read(spark, root, name) for name, _ in ID_COLUMNS])


def people_missing_from_hr_master(spark: SparkSession, root: str) -> DataFrame:
    """Roster people absent from the HR master."""
    return ops.people_missing_from_hr_master(read_table(spark, root, t.ROSTER), read_table(spark, root, t.HR_MASTER))


def person_identity_map(spark: SparkSession, root: str) -> DataFrame:
    """One identity for all spellings of a person's ID in the rosters and the HR master."""
    tables = ((t.ROSTER, "identificador"), (t.SNAPSHOTS, "identificador"), (t.HR_MASTER, "rut"))
    return identities.person_identity_map(*((read_table(spark, root, name), column) for name, column in tables))


def leavers_on_roster(spark: SparkSession, root: str, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """Roster people terminated by the snapshot date and not rehired since."""
    return ops.leavers_on_roster(
        read_table(spark, root, t.ROSTER),
        clean.clean_hires(read_table(spark, root, t.HIRES)),
        clean.clean_terminations(read_table(spark, root, t.TERMINATIONS)),
        rules.as_of,
    )


def override_people(spark: SparkSession, root: str) -> DataFrame:
    """Roster people whose inclusion FTE overrides every other rule."""
    overrides = clean.clean_overrides(read_table(spark, root, t.HR_MASTER))
    return decimals_to_double(ops.override_people(read_table(spark, root, t.ROSTER), overrides))


def person_employment_dates(spark: SparkSession, root: str) -> DataFrame:
    """Hire and termination record counts and latest dates per person."""
    return ops.person_employment_dates(
        clean.clean_hires(read_table(spark, root, t.HIRES)),
        clean.clean_terminations(read_table(spark, root, t.TERMINATIONS)),
    )


def hire_cohort_retention(spark: SparkSession, root: str, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """How many of each month's new hires are still employed after 30 to 360 days."""
    hires = clean.clean_hires(read_table(spark, root, t.HIRES))
    return ops.hire_cohort_retention(hires, clean.clean_terminations(read_table(spark, root, t.TERMINATIONS)), rules.as_of)
