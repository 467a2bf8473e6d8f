"""Joins, per-person FTE rules and per-store aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffgap.config import StaffingRules
from staffgap.functions.numbers import FTE_TYPE
from staffgap.operators.leaves import is_medical, is_vacation

DEFAULT_RULES = StaffingRules()


def attach_store(roster: DataFrame, budget: DataFrame) -> DataFrame:
    """Cost center and authorized FTE by normalized store name.

    A roster row matches every store with the same key, so stores sharing a
    key fan out; rows with no store keep NULL.
    """
    stores = budget.select("store_key", "cost_center", "authorized_fte")
    return roster.join(stores, "store_key", "left")


def attach_hires(df: DataFrame, hires: DataFrame) -> DataFrame:
    """Hire timestamp, once per matching hire record."""
    return df.join(hires.select("person_id", "hired_at"), "person_id", "left")


def attach_terminations(df: DataFrame, terminations: DataFrame) -> DataFrame:
    """Termination timestamp, once per matching termination record."""
    return df.join(terminations.select("person_id", "terminated_at"), "person_id", "left")


def attach_title(df: DataFrame, titles: DataFrame) -> DataFrame:
    """HR title per person; people missing from the HR master get ``''``."""
    return df.join(titles.select("person_id", "title"), "person_id", "left").withColumn(
        "title", F.coalesce(F.col("title"), F.lit(""))
    )


def attach_title_group(df: DataFrame, title_map: DataFrame) -> DataFrame:
    """Title group and title factor from the title map."""
    return df.join(title_map.select("title", "title_group", "title_fte"), "title", "left")


def attach_group_fte(df: DataFrame, composition: DataFrame) -> DataFrame:
    """The group's composition factor."""
    return df.join(composition.select("title_group", "group_fte"), "title_group", "left")


def resolve_nominal_fte(df: DataFrame, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """Nominal FTE: the group factor, else the title factor, else the default."""
    default = F.lit(rules.default_nominal_fte).cast(FTE_TYPE)
    return df.withColumn(
        "nominal_fte", F.coalesce(F.col("group_fte"), F.col("title_fte"), default).cast(FTE_TYPE)
    )


def attach_leave(df: DataFrame, chosen: DataFrame) -> DataFrame:
    """Type, current flag and duration of the person's chosen leave."""
    return df.join(chosen.select("person_id", "leave_type", "is_current", "duration_days"), "person_id", "left")


def attach_override(df: DataFrame, overrides: DataFrame) -> DataFrame:
    """The person's fixed FTE override, NULL without one (an empty feed included)."""
    return df.join(overrides.select("person_id", "override_fte"), "person_id", "left")


def apply_fte_rules(df: DataFrame, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """Actual FTE per row.

    An override wins. Otherwise a current medical leave whose whole length
    exceeds ``max_leave_days`` gives 0. Otherwise nominal FTE. Missing
    becomes 0. Vacation never changes FTE.
    """
    medical = is_medical("leave_type", rules)
    long_leave = medical & F.coalesce(F.col("is_current"), F.lit(False)) & (
        F.col("duration_days") > rules.max_leave_days
    )
    zero = F.lit(0).cast(FTE_TYPE)
    actual = F.coalesce(
        F.col("override_fte"), F.when(long_leave, zero).otherwise(F.col("nominal_fte")), zero
    ).cast(FTE_TYPE)
    return df.withColumns(
        {
            "has_override": F.col("override_fte").isNotNull(),
            "is_medical_leave": medical,
            "is_vacation": is_vacation("leave_type", rules),
            "actual_fte": actual,
        }
    )


def store_totals(detail: DataFrame, weight: str | None = None, blank_heads: bool = False) -> DataFrame:
    """Distinct people and summed actual FTE per non-missing cost center.

    People at zero FTE still count as heads. ``weight`` names a column giving
    how many detail rows each input row stands for. With ``blank_heads``,
    every blank-ID row counts as its own head instead of all counting as one.
    """
    rows = detail.where(F.col("cost_center").isNotNull())
    w = F.col(weight) if weight else F.lit(1)
    fte = F.sum(F.col("actual_fte") * w).cast(FTE_TYPE)
    if not blank_heads:
        return rows.groupBy("cost_center").agg(
            F.count_distinct("person_id").alias("headcount"), fte.alias("actual_fte")
        )
    per_person = rows.groupBy("cost_center", "person_id").agg(
        F.count(F.lit(1)).alias("_rows"), fte.alias("_fte")
    )
    heads = F.when(F.col("person_id") == "", F.col("_rows")).otherwise(F.lit(1))
    return per_person.groupBy("cost_center").agg(
        F.sum(heads).cast("long").alias("headcount"), F.sum("_fte").cast(FTE_TYPE).alias("actual_fte")
    )


def store_summary(totals: DataFrame, budget: DataFrame) -> DataFrame:
    """Per staffed budgeted store: headcount, authorized and actual FTE and
    the gap (actual minus authorized; negative means understaffed)."""
    stores = budget.select("cost_center", "store_name", "authorized_fte")
    joined = stores.join(totals, "cost_center").where(F.col("headcount") > 0)
    return joined.select(
        "cost_center",
        "store_name",
        "headcount",
        "authorized_fte",
        "actual_fte",
        (F.col("actual_fte") - F.col("authorized_fte")).cast(FTE_TYPE).alias("fte_gap"),
    )


def sort_by_store(summary: DataFrame) -> DataFrame:
    return summary.orderBy("cost_center")


def store_pivot(summary: DataFrame) -> DataFrame:
    """Gap, actual and authorized FTE summed by cost center and store name."""
    return summary.groupBy("cost_center", "store_name").agg(
        F.sum("fte_gap").alias("fte_gap"),
        F.sum("actual_fte").alias("actual_fte"),
        F.sum("authorized_fte").alias("authorized_fte"),
    )


def store_absence(people: DataFrame, budget: DataFrame, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """Per staffed store: people whose chosen leave is current, by category,
    and the FTE that long medical leaves take away (weighted like the summary).

    ``people`` is the weighted person table with leave, override and FTE
    columns.
    """
    current = F.coalesce(F.col("is_current"), F.lit(False))
    medical = current & is_medical("leave_type", rules)
    vacation = current & ~is_medical("leave_type", rules) & is_vacation("leave_type", rules)
    other = current & ~is_medical("leave_type", rules) & ~is_vacation("leave_type", rules)
    long_leave = medical & (F.col("duration_days") > rules.max_leave_days)
    lost = F.when(long_leave & F.col("override_fte").isNull(), F.col("nominal_fte") * F.col("weight"))

    def people_where(cond):
        return F.count_distinct(F.when(cond, F.col("person_id")))

    totals = people.where(F.col("cost_center").isNotNull()).groupBy("cost_center").agg(
        F.count_distinct("person_id").alias("headcount"),
        people_where(medical).alias("on_medical_leave"),
        people_where(vacation).alias("on_vacation"),
        people_where(other).alias("on_other_leave"),
        people_where(long_leave).alias("long_medical_leave"),
        F.coalesce(F.sum(lost), F.lit(0)).cast(FTE_TYPE).alias("fte_lost_to_long_medical"),
    )
    return budget.select("cost_center", "store_name").join(totals, "cost_center").where(F.col("headcount") > 0)


def staffing_by_contract(people: DataFrame, budget: DataFrame) -> DataFrame:
    """Per staffed store, contract type and shift: distinct people and
    summed actual FTE (weighted like the summary), to see where part-time
    and night staffing concentrate."""
    rows = people.where(F.col("cost_center").isNotNull()).select(
        "cost_center", "person_id", "actual_fte", "weight",
        F.coalesce(F.upper(F.trim("tipo")), F.lit("")).alias("contract_type"),
        F.coalesce(F.upper(F.trim("turno")), F.lit("")).alias("shift"),
    )
    totals = rows.groupBy("cost_center", "contract_type", "shift").agg(
        F.count_distinct("person_id").alias("headcount"),
        F.sum(F.col("actual_fte") * F.col("weight")).cast(FTE_TYPE).alias("actual_fte"),
    )
    return budget.select("cost_center", "store_name").join(totals, "cost_center")
