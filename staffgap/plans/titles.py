"""Job-title jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffgap.config import StaffingRules
from staffgap.functions import normalize_id, normalize_text
from staffgap.operators import feeds as clean
from staffgap.operators import titles as ops
from staffgap.operators.relational import decimals_to_double, keep_last
from staffgap.sources import tables as t
from staffgap.sources.tables import read_table

DEFAULT_RULES = StaffingRules()


def _titles(spark, root):
    return clean.clean_titles(read_table(spark, root, t.HR_MASTER))


def title_nominal_fte(spark: SparkSession, root: str, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """Nominal FTE per current HR title."""
    return decimals_to_double(
        ops.title_nominal_fte(
            _titles(spark, root),
            clean.clean_title_map(read_table(spark, root, t.TITLE_MAP), rules),
            clean.clean_composition(read_table(spark, root, t.COMPOSITION), rules),
            rules,
        )
    )


def nominal_fte_vs_hours(spark: SparkSession, root: str, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """Nominal FTE per title against the hours that its holders are contracted for."""
    return ops.nominal_fte_vs_hours(
        read_table(spark, root, t.HR_MASTER),
        clean.clean_title_map(read_table(spark, root, t.TITLE_MAP), rules),
        clean.clean_composition(read_table(spark, root, t.COMPOSITION), rules),
        rules,
    )


def part_time_title_fte(spark: SparkSession, root: str, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """Part-time FTE read from the weekly hours in each HR title."""
    return ops.part_time_titles(read_table(spark, root, t.HR_MASTER), rules)


def unmapped_hr_titles(spark: SparkSession, root: str, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """Current HR titles missing from the title map."""
    hr = read_table(spark, root, t.HR_MASTER).select(
        "source_row", normalize_id(F.col("rut")).alias("person_id"), normalize_text(F.col("cargo")).alias("title")
    )
    return ops.unmapped_hr_titles(
        keep_last(hr, "person_id"), read_table(spark, root, t.TITLE_MAP), read_table(spark, root, t.ROSTER), rules
    )


def title_group_suggestion(spark: SparkSession, root: str, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """Suggested group and factor for HR titles missing from the title map."""
    return ops.title_group_suggestion(
        _titles(spark, root),
        decimals_to_double(clean.clean_title_map(read_table(spark, root, t.TITLE_MAP), rules)),
        decimals_to_double(clean.clean_composition(read_table(spark, root, t.COMPOSITION), rules)),
        rules,
    )
