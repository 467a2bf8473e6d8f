"""Feed-cleaning jobs: each reads one raw export and returns the clean feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffgap.config import StaffingRules
from staffgap.operators import feeds as clean
from staffgap.operators.relational import decimals_to_double
from staffgap.sources import tables as t
from staffgap.sources.tables import read_table

DEFAULT_RULES = StaffingRules()


def clean_budget(spark: SparkSession, root: str, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """Authorized FTE per store from the latest month sheet."""
    return decimals_to_double(clean.clean_budget(read_table(spark, root, t.BUDGET), rules))


def clean_roster(spark: SparkSession, root: str, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """Normalized attendance roster, every row kept."""
    return clean.clean_roster(read_table(spark, root, t.ROSTER), rules)


def clean_hires(spark: SparkSession, root: str) -> DataFrame:
    """Person ID and hire timestamp per hire record."""
    return clean.clean_hires(read_table(spark, root, t.HIRES))


def clean_terminations(spark: SparkSession, root: str) -> DataFrame:
    """Person ID and termination timestamp per termination record."""
    return clean.clean_terminations(read_table(spark, root, t.TERMINATIONS))


def clean_overrides(spark: SparkSession, root: str) -> DataFrame:
    """Fixed inclusion FTE per person from the HR master."""
    return decimals_to_double(clean.clean_overrides(read_table(spark, root, t.HR_MASTER)))


def clean_titles(spark: SparkSession, root: str) -> DataFrame:
    """Current HR title per person from the HR master."""
    return clean.clean_titles(read_table(spark, root, t.HR_MASTER))


def clean_leaves(spark: SparkSession, root: str) -> DataFrame:
    """Typed leave register."""
    return clean.clean_leaves(read_table(spark, root, t.LEAVES, spread=True))


def clean_title_map(spark: SparkSession, root: str, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """Title to group and title FTE factor."""
    return decimals_to_double(clean.clean_title_map(read_table(spark, root, t.TITLE_MAP), rules))


def clean_title_map_lenient(spark: SparkSession, root: str, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """Title map read leniently: the factor, without comma decimals, is nominal FTE."""
    return decimals_to_double(clean.clean_title_map_lenient(read_table(spark, root, t.TITLE_MAP), rules))


def clean_composition(spark: SparkSession, root: str, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """FTE factor per title group."""
    return decimals_to_double(clean.clean_composition(read_table(spark, root, t.COMPOSITION), rules))
