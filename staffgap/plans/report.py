"""Daily FTE report jobs: person detail, store summary, pivot, diagnostics,
the date-partitioned sink and a daily backfill."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffgap.config import StaffingRules
from staffgap.functions.numbers import FTE_TYPE
from staffgap.operators import diagnostics as diag
from staffgap.operators import staffing, transfers
from staffgap.operators.leaves import is_medical
from staffgap.operators.relational import decimals_to_double, keep_first_ranked
from staffgap.plans import daily
from staffgap.sources.exports import chosen_cells, workbook_feeds
from staffgap.sources import tables as t
from staffgap.sources.tables import read_feeds, read_table
from staffgap.sources.workspace import new_write_id, run_folder, write_once

DEFAULT_RULES = StaffingRules()
REPORT_TABLES = ("person_detail", "store_summary", "store_pivot")


def load(spark: SparkSession, root: str, rules: StaffingRules = DEFAULT_RULES) -> daily.CleanFeeds:
    """Clean feeds of the exports stored under ``root``."""
    return daily.clean_feeds(read_feeds(spark, root), rules)


@dataclass(frozen=True)
class DailyReport:
    """The three report tables and the diagnostics of one snapshot date."""

    as_of: dt.date
    person_detail: DataFrame
    store_summary: DataFrame
    store_pivot: DataFrame
    diagnostics: dict[str, DataFrame]

    def tables(self) -> dict[str, DataFrame]:
        return {
            "person_detail": self.person_detail,
            "store_summary": self.store_summary,
            "store_pivot": self.store_pivot,
        }


def diagnostics(people: DataFrame, rules: StaffingRules = DEFAULT_RULES) -> dict[str, DataFrame]:
    """Checks printed with every report, computed on the weighted table of people."""
    return {
        "top_unmapped_titles": diag.top_unmapped_titles(people, rules.top_unmapped),
        "nominal_fte_describe": diag.describe_measure(people, "nominal_fte"),
        "top_nominal_fte_values": diag.top_values(people, "nominal_fte", rules.top_values),
        "sample_title_mappings": diag.sample_mappings(people, rules.sample_mappings),
    }


def build_daily_report(
    feeds: daily.CleanFeeds, rules: StaffingRules = DEFAULT_RULES, titles: DataFrame | None = None
) -> DailyReport:
    """The report of ``rules.as_of``.

    All its tables come from one table of people, which is written once: each of
    its joins may send a lookup table through the driver. ``titles`` is the table of
    people's titles, for callers that build reports of several dates from it.
    """
    if titles is None:
        titles = daily.person_titles(feeds, rules)
    people = write_once(daily.with_fte(titles, feeds, rules), "report_people")
    totals = staffing.store_totals(people, weight="weight", blank_heads=rules.drop_blank_ids)
    summary = staffing.sort_by_store(staffing.store_summary(totals, feeds.budget))
    return DailyReport(
        as_of=rules.as_of,
        person_detail=daily.detail_of_people(people, feeds, rules),
        store_summary=summary,
        store_pivot=staffing.store_pivot(summary),
        diagnostics=diagnostics(people, rules),
    )


def write_report(tables: dict[str, DataFrame], path: str, as_of: dt.date, fmt: str = "parquet") -> str:
    """Write each table under ``<path>/<table>/as_of=<date>/run=<id>``.

    Every run appends under a new run id and, once all tables are written,
    records itself in ``<path>/_runs``. Readers take the latest recorded run
    of each date, so a same-day rerun replaces that date's output and leaves
    other dates, without deleting anything. Returns the run id.
    """
    run = new_write_id()
    spark = None
    for name, df in tables.items():
        spark = df.sparkSession
        writer = (
            decimals_to_double(df)
            .withColumn("as_of", F.lit(as_of))
            .withColumn("run", F.lit(run))
            .write.mode("append")
            .partitionBy("as_of", "run")
            .format(fmt)
        )
        if fmt == "csv":
            writer = writer.option("header", "true")
        writer.save(f"{path}/{name}")
    spark.createDataFrame([(as_of, run)], "as_of date, run string").write.mode("append").parquet(f"{path}/_runs")
    return run


def read_report(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """The latest recorded run of every date of one report table."""
    runs = spark.read.parquet(f"{path}/_runs").groupBy("as_of").agg(F.max("run").alias("run"))
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true").option("inferSchema", "true")
    data = reader.load(f"{path}/{table}")
    # One row per date: small, and it lets Spark prune the other runs' folders.
    return data.join(F.broadcast(runs), ["as_of", "run"]).drop("run")


def print_diagnostics(report: DailyReport) -> None:
    """Print the small diagnostic tables (each is a bounded top-k or one row)."""
    for name, df in report.diagnostics.items():
        print(f"== {name} ({report.as_of}) ==")
        df.show(50, truncate=False)


def run_report(
    spark: SparkSession,
    feeds: daily.CleanFeeds,
    output: str | None = None,
    rules: StaffingRules = DEFAULT_RULES,
    show_diagnostics: bool = True,
) -> DataFrame:
    """Build the report from clean feeds, print diagnostics, write all three
    tables under the snapshot date, and return the written store summary.

    The clean feeds are staged once in a new run folder first, so every
    output reads them instead of re-parsing the exports.
    """
    feeds = daily.stage_feeds(feeds, run_folder(spark, "daily_report_feeds"))
    report = build_daily_report(feeds, rules)
    if show_diagnostics:
        print_diagnostics(report)
    output = output or run_folder(spark, "daily_report")
    write_report(report.tables(), output, rules.as_of)
    summary = read_report(spark, output, "store_summary")
    return summary.where(F.col("as_of") == F.lit(rules.as_of)).drop("as_of")


def run_daily_report(
    spark: SparkSession,
    root: str,
    output: str | None = None,
    rules: StaffingRules = DEFAULT_RULES,
    show_diagnostics: bool = True,
) -> DataFrame:
    """The daily entry job over a folder of export tables."""
    return run_report(spark, load(spark, root, rules), output, rules, show_diagnostics)


def run_daily_report_from_workbooks(
    spark: SparkSession,
    export_folder: str,
    output: str | None = None,
    rules: StaffingRules = DEFAULT_RULES,
    show_diagnostics: bool = True,
) -> DataFrame:
    """The daily entry job over a folder of HR workbook exports: the newest
    workbook of each feed is decoded on executors and read by its layout."""
    raw = workbook_feeds(chosen_cells(spark, export_folder), rules).raw
    feeds = daily.clean_feeds(raw, rules)
    return run_report(spark, feeds, output, rules, show_diagnostics)


# Jobs over a folder of export tables -----------------------------------------


def person_base(spark: SparkSession, root: str, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """Roster rows with store, dates, title, group and nominal FTE, fanned out."""
    return decimals_to_double(daily.person_base(load(spark, root, rules), rules))


def person_fte_detail(spark: SparkSession, root: str, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """Person detail with chosen leave, override, flags and actual FTE."""
    return decimals_to_double(daily.person_detail(load(spark, root, rules), rules))


def store_fte_summary(spark: SparkSession, root: str, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """Per staffed store: headcount, authorized and actual FTE and gap."""
    return decimals_to_double(daily.store_summary(load(spark, root, rules), rules))


def staff_transfer_plan(spark: SparkSession, root: str, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """Which overstaffed stores could lend FTE to which understaffed ones of their zone."""
    zones = transfers.store_zones(read_table(spark, root, t.BUDGET))
    return decimals_to_double(transfers.staff_transfer_plan(daily.store_summary(load(spark, root, rules), rules), zones))


def store_fte_pivot(spark: SparkSession, root: str, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """Gap, actual and authorized FTE summed by cost center and store name."""
    return decimals_to_double(daily.store_pivot(load(spark, root, rules), rules))


def store_totals(spark: SparkSession, root: str, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """Distinct people and summed actual FTE per cost center of the detail."""
    return decimals_to_double(daily.store_totals(load(spark, root, rules), rules))


def daily_fte_report(spark: SparkSession, root: str, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """Daily report with the default rules; returns the store summary."""
    return run_daily_report(spark, root, rules=rules)


def daily_fte_report_latest_dates(spark: SparkSession, root: str) -> DataFrame:
    """Daily report with hire and termination records reduced to each
    person's latest date."""
    return run_daily_report(spark, root, rules=DEFAULT_RULES.with_(latest_dates_only=True))


def daily_fte_report_drop_blank_ids(spark: SparkSession, root: str) -> DataFrame:
    """Daily report with blank IDs removed from the person-keyed lookups;
    each blank-ID roster row then counts as its own head."""
    return run_daily_report(spark, root, rules=DEFAULT_RULES.with_(drop_blank_ids=True))


def daily_report_sink(spark: SparkSession, root: str, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """Write the report for the snapshot date and the day before, rerun the
    snapshot date, and list what the sink holds per table and date.

    The rerun supersedes only its own date's output.
    """
    feeds = daily.stage_feeds(load(spark, root, rules), run_folder(spark, "daily_report_sink_feeds"))
    output = run_folder(spark, "daily_report_sink")
    previous = rules.with_(as_of=rules.as_of - dt.timedelta(days=1))
    titles = write_once(daily.person_titles(feeds, rules), "report_titles")
    for run in (rules, previous, rules):
        report = build_daily_report(feeds, run, titles)
        write_report(report.tables(), output, run.as_of)
    parts = [
        read_report(spark, output, name).groupBy("as_of").agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("table_name", F.lit(name))
        for name in REPORT_TABLES
    ]
    listing = parts[0]
    for p in parts[1:]:
        listing = listing.unionByName(p)
    return listing.select("table_name", "as_of", "rows")


def _people(spark, root, rules):
    return daily.person_titles(load(spark, root, rules), rules)


def nominal_fte_describe(spark: SparkSession, root: str, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """Distribution summary of nominal FTE over the person table."""
    return diag.describe_measure(_people(spark, root, rules), "nominal_fte")


def nominal_fte_value_counts(spark: SparkSession, root: str, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """Person-table rows per nominal FTE value."""
    return decimals_to_double(diag.value_counts(_people(spark, root, rules), "nominal_fte"))


def top_nominal_fte_values(spark: SparkSession, root: str, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """The most frequent nominal FTE values, ties by ascending value."""
    return decimals_to_double(diag.top_values(_people(spark, root, rules), "nominal_fte", rules.top_values))


def distinct_title_mappings(spark: SparkSession, root: str, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """Distinct (title, group, nominal FTE) with their first roster row."""
    return decimals_to_double(diag.distinct_mappings(_people(spark, root, rules)))


def sample_title_mappings(spark: SparkSession, root: str, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """The first distinct title mappings in roster order."""
    return decimals_to_double(diag.sample_mappings(_people(spark, root, rules), rules.sample_mappings))


def top_unmapped_titles(spark: SparkSession, root: str, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """The most frequent non-blank titles missing from the title map."""
    return diag.top_unmapped_titles(_people(spark, root, rules), rules.top_unmapped)


def store_absence_today(spark: SparkSession, root: str, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """Per staffed store: people on a current leave by category and the FTE
    lost to long medical leaves on the snapshot date."""
    feeds = load(spark, root, rules)
    return decimals_to_double(staffing.store_absence(daily.person_fte(feeds, rules), feeds.budget, rules))


def staffing_by_contract(spark: SparkSession, root: str, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """Per staffed store, contract type and shift: people and actual FTE."""
    feeds = load(spark, root, rules)
    return decimals_to_double(staffing.staffing_by_contract(daily.person_fte(feeds, rules), feeds.budget))


# Backfill ---------------------------------------------------------------------


def days_zeroed(leaves: DataFrame, first: dt.date, last: dt.date, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """``(person_id, day)`` for every day in ``[first, last]`` on which the
    person's chosen leave is a medical leave longer than the limit.

    Each leave is spread over the days of the range it is current on; the
    chosen leave of a day is the longest current one (then latest start,
    then earliest row), so no day needs its own job.
    """
    lo, hi = F.lit(first), F.lit(last)
    # A leave that ends before it starts is current on no day.
    ends = F.col("end_date").isNull() | (F.col("end_date") >= F.greatest(F.col("start_date"), lo))
    current = leaves.where((F.col("start_date") <= hi) & ends)
    spread = current.select(
        "person_id",
        "source_row",
        "leave_type",
        "start_date",
        "duration_days",
        F.explode(
            F.sequence(F.greatest(F.col("start_date"), lo), F.least(F.coalesce(F.col("end_date"), hi), hi))
        ).alias("day"),
    )
    order = [
        F.col("duration_days").desc_nulls_last(),
        F.col("start_date").desc_nulls_last(),
        F.col("source_row").asc(),
    ]
    chosen = keep_first_ranked(spread, ["person_id", "day"], order)
    return chosen.where(
        is_medical("leave_type", rules) & (F.col("duration_days") > rules.max_leave_days)
    ).select("person_id", "day")


def gap_history(
    feeds: daily.CleanFeeds, first: dt.date, last: dt.date, rules: StaffingRules = DEFAULT_RULES
) -> DataFrame:
    """Store summary for every day of ``[first, last]`` from one set of exports."""
    people = daily.person_fte(feeds, rules).where(F.col("cost_center").isNotNull())
    full = people.withColumn(
        "_full", (F.coalesce(F.col("override_fte"), F.col("nominal_fte")) * F.col("weight")).cast(FTE_TYPE)
    )
    heads = staffing.store_totals(people, weight="weight", blank_heads=rules.drop_blank_ids).select(
        "cost_center", "headcount"
    )
    totals = heads.join(
        full.groupBy("cost_center").agg(F.sum("_full").cast(FTE_TYPE).alias("full_fte")), "cost_center"
    )
    leaves = feeds.leaves.where(F.col("person_id") != "") if rules.drop_blank_ids else feeds.leaves
    zeroed = days_zeroed(leaves, first, last, rules)
    reductions = (
        people.where(F.col("override_fte").isNull())
        .select("person_id", "cost_center", (F.col("nominal_fte") * F.col("weight")).alias("_cut"))
        .join(zeroed, "person_id")
        .groupBy("cost_center", "day")
        .agg(F.sum("_cut").cast(FTE_TYPE).alias("_cut"))
    )
    stores = feeds.budget.select("cost_center", "store_name", "authorized_fte").join(totals, "cost_center")
    days = stores.where(F.col("headcount") > 0).withColumn(
        "day", F.explode(F.sequence(F.lit(first), F.lit(last)))
    )
    history = days.join(reductions, ["cost_center", "day"], "left").withColumn(
        "actual_fte", (F.col("full_fte") - F.coalesce(F.col("_cut"), F.lit(0))).cast(FTE_TYPE)
    )
    return history.select(
        F.col("day").alias("as_of"),
        "cost_center",
        "store_name",
        "headcount",
        "authorized_fte",
        "actual_fte",
        (F.col("actual_fte") - F.col("authorized_fte")).cast(FTE_TYPE).alias("fte_gap"),
    )


def fte_gap_backfill(
    spark: SparkSession, root: str, rules: StaffingRules = DEFAULT_RULES, days: int = 31
) -> DataFrame:
    """Daily staffing history: each store's gap for the ``days`` days ending
    on the snapshot date, recomputed from the same exports."""
    first = rules.as_of - dt.timedelta(days=days - 1)
    return decimals_to_double(gap_history(load(spark, root, rules), first, rules.as_of, rules))
