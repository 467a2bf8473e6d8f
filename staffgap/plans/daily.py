"""The daily FTE report as one lazy plan.

Roster rows are joined with their store, title, title group, chosen leave
and override to get each row's actual FTE. Hire and termination records only
multiply rows (a person hired twice appears twice), so the store summary and
the diagnostics do not build that fan-out: each roster row carries a
``weight``, the number of detail rows it stands for, and sums are weighted.
The fanned-out ``person_detail`` is built only when it is written out, and
there rows without a person ID keep a weight instead of being fanned out.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffgap.config import StaffingRules
from staffgap.operators import feeds as clean
from staffgap.operators import staffing
from staffgap.operators.leaves import choose_leave
from staffgap.sources.tables import RawFeeds

DEFAULT_RULES = StaffingRules()


@dataclass(frozen=True)
class CleanFeeds:
    """Typed feeds of one report run."""

    roster: DataFrame
    budget: DataFrame
    hires: DataFrame
    terminations: DataFrame
    titles: DataFrame
    overrides: DataFrame
    leaves: DataFrame
    title_map: DataFrame
    composition: DataFrame


def clean_feeds(raw: RawFeeds, rules: StaffingRules = DEFAULT_RULES) -> CleanFeeds:
    """Clean the eight raw exports; the HR master yields titles and overrides."""
    return CleanFeeds(
        roster=clean.clean_roster(raw.roster, rules, taken=(*BASE_COLUMNS, *DETAIL_COLUMNS)),
        budget=clean.clean_budget(raw.budget, rules),
        hires=clean.clean_hires(raw.hires),
        terminations=clean.clean_terminations(raw.terminations),
        titles=clean.clean_titles(raw.hr_master),
        overrides=clean.clean_overrides(raw.hr_master),
        leaves=clean.clean_leaves(raw.leaves),
        title_map=clean.clean_title_map(raw.title_map, rules),
        composition=clean.clean_composition(raw.composition, rules),
    )


def stage_feeds(feeds: CleanFeeds, folder: str) -> CleanFeeds:
    """Write each clean feed once to ``folder`` and read it back.

    A report run has several outputs (detail, summary, pivot, diagnostics);
    staging the typed feeds in the run's shared folder means free-text
    parsing and deduplication happen once per run, and later actions read
    compact Parquet instead of re-parsing the exports. It also cuts lineage,
    so a lost executor recomputes from the staged tables.
    """
    staged = {}
    for name, df in vars(feeds).items():
        path = f"{folder}/{name}"
        df.write.mode("error").parquet(path)
        staged[name] = df.sparkSession.read.parquet(path)
    return CleanFeeds(**staged)


def _identified(df: DataFrame, rules: StaffingRules) -> DataFrame:
    return df.where(F.col("person_id") != "") if rules.drop_blank_ids else df


def latest_dates(records: DataFrame, date_col: str) -> DataFrame:
    """One row per person with their latest date (NULL if none parses)."""
    return records.groupBy("person_id").agg(F.max(date_col).alias(date_col))


def employment_records(feeds: CleanFeeds, rules: StaffingRules = DEFAULT_RULES) -> tuple[DataFrame, DataFrame]:
    """Hire and termination records as the report joins them."""
    hires = _identified(feeds.hires, rules)
    terminations = _identified(feeds.terminations, rules)
    if rules.latest_dates_only:
        hires = latest_dates(hires, "hired_at")
        terminations = latest_dates(terminations, "terminated_at")
    return hires, terminations


def record_counts(records: DataFrame, name: str) -> DataFrame:
    """Records per person, pre-aggregated before any join."""
    return records.groupBy("person_id").agg(F.count(F.lit(1)).alias(name))


def with_titles(df: DataFrame, feeds: CleanFeeds, rules: StaffingRules) -> DataFrame:
    """HR title, title group and nominal FTE."""
    df = staffing.attach_title(df, _identified(feeds.titles, rules))
    df = staffing.attach_title_group(df, feeds.title_map)
    df = staffing.attach_group_fte(df, feeds.composition)
    return staffing.resolve_nominal_fte(df, rules)


def with_fte(
    df: DataFrame,
    feeds: CleanFeeds,
    rules: StaffingRules,
    chosen: DataFrame | None = None,
    overrides: DataFrame | None = None,
) -> DataFrame:
    """Chosen leave, override, flags and actual FTE.

    ``chosen`` and ``overrides`` replace the ones derived from the feeds,
    for callers that maintain them incrementally.
    """
    if chosen is None:
        chosen = choose_leave(_identified(feeds.leaves, rules), rules.as_of)
    if overrides is None:
        overrides = feeds.overrides
    df = staffing.attach_leave(df, _identified(chosen, rules))
    df = staffing.attach_override(df, _identified(overrides, rules))
    return staffing.apply_fte_rules(df, rules)


ROSTER_COLUMNS = ["source_row", "person_id", "store_label", "store_key", "roster_title"]


def person_fte(
    feeds: CleanFeeds,
    rules: StaffingRules = DEFAULT_RULES,
    chosen: DataFrame | None = None,
    overrides: DataFrame | None = None,
) -> DataFrame:
    """One row per roster row and matched store, with its actual FTE and
    ``weight``: how many rows it becomes once every hire and termination
    record is attached (at least one each)."""
    return with_fte(person_titles(feeds, rules), feeds, rules, chosen, overrides)


def person_titles(feeds: CleanFeeds, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """One row per roster row and matched store, with title, title group,
    nominal FTE and ``weight``, for uses that need no leaves or overrides."""
    hires, terminations = employment_records(feeds, rules)
    df = with_titles(staffing.attach_store(feeds.roster, feeds.budget), feeds, rules)
    return with_weight(df, hires, terminations)


def with_weight(df: DataFrame, hires: DataFrame, terminations: DataFrame) -> DataFrame:
    """Add ``weight``: the pairs of hire and termination records of the row's
    person, where a person without records of one kind counts as having one."""
    df = df.join(record_counts(hires, "hire_records"), "person_id", "left")
    df = df.join(record_counts(terminations, "termination_records"), "person_id", "left")
    weight = F.greatest(F.coalesce("hire_records", F.lit(0)), F.lit(1)) * F.greatest(
        F.coalesce("termination_records", F.lit(0)), F.lit(1)
    )
    return df.withColumn("weight", weight.cast("long")).drop("hire_records", "termination_records")


BASE_COLUMNS = [
    "cost_center", "authorized_fte", "hired_at", "terminated_at", "title", "title_group",
    "title_fte", "group_fte", "nominal_fte", "weight",
]
DETAIL_COLUMNS = [
    "leave_type", "is_current", "duration_days", "override_fte", "has_override",
    "is_medical_leave", "is_vacation", "actual_fte",
]


def _roster_columns(roster: DataFrame) -> list[str]:
    return ROSTER_COLUMNS + [c for c in roster.columns if c not in ROSTER_COLUMNS]


def person_base(feeds: CleanFeeds, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """Roster rows with store, budget, hire and termination dates, HR title,
    title group and nominal FTE, fanned out by every matching record.

    A blank ID names nobody, so a roster row without one has no dates and stays
    one row for each store, however many records lack an ID too. Its ``weight``
    says how often the store totals count it; every other row has weight 1.
    """
    hires, terminations = employment_records(feeds, rules)
    known, blank = F.col("person_id") != "", F.col("person_id") == ""
    df = staffing.attach_store(feeds.roster, feeds.budget)
    df = staffing.attach_hires(df, hires.where(known))
    df = staffing.attach_terminations(df, terminations.where(known))
    df = with_weight(with_titles(df, feeds, rules), hires.where(blank), terminations.where(blank))
    return df.select(*_roster_columns(feeds.roster), *BASE_COLUMNS)


def person_detail(feeds: CleanFeeds, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """Person base plus chosen leave, override, flags and actual FTE."""
    base = person_base(feeds, rules)
    return with_fte(base, feeds, rules).select(*base.columns, *DETAIL_COLUMNS)


def detail_of_people(people: DataFrame, feeds: CleanFeeds, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """The same table as :func:`person_detail`, from the rows of :func:`person_fte`
    where they are at hand: only the hire and termination records are joined."""
    hires, terminations = employment_records(feeds, rules)
    known = F.col("person_id") != ""
    df = staffing.attach_hires(people, hires.where(known))
    df = staffing.attach_terminations(df, terminations.where(known))
    weight = F.when(F.col("person_id") == "", F.col("weight")).otherwise(F.lit(1)).cast("long")
    return df.withColumn("weight", weight).select(*_roster_columns(feeds.roster), *BASE_COLUMNS, *DETAIL_COLUMNS)


def store_totals(feeds: CleanFeeds, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """Distinct people and summed actual FTE per cost center of the detail."""
    return staffing.store_totals(person_fte(feeds, rules), weight="weight", blank_heads=rules.drop_blank_ids)


def store_summary(feeds: CleanFeeds, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """Per staffed budgeted store, ordered by cost center."""
    totals = store_totals(feeds, rules)
    return staffing.sort_by_store(staffing.store_summary(totals, feeds.budget))


def store_pivot(feeds: CleanFeeds, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    return staffing.store_pivot(store_summary(feeds, rules))
