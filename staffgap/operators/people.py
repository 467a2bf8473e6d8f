"""Person-ID checks across feeds: blank IDs, coverage, repeats, leavers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffgap.functions import normalize_id


def id_profile(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """Rows, NULL IDs, blank IDs and the largest share of rows on one ID."""
    per_id = df.select(
        normalize_id(F.col(column)).alias("_id"), F.col(column).isNull().cast("long").alias("_null")
    ).groupBy("_id").agg(F.count(F.lit(1)).alias("_rows"), F.sum("_null").alias("_nulls"))
    return per_id.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum("_nulls"), F.lit(0)).cast("long").alias("null_rows"),
        F.coalesce(F.sum(F.when(F.col("_id") == "", F.col("_rows"))), F.lit(0)).cast("long").alias("blank_rows"),
        F.max("_rows").alias("_top"),
    ).select(
        F.lit(table_name).alias("table_name"),
        F.lit(column).alias("column_name"),
        "rows",
        "null_rows",
        "blank_rows",
        F.try_divide("_top", "rows").alias("top_share"),
    )


def full_row_repeats(df: DataFrame, table_name: str, ignore=("source_row",)) -> DataFrame:
    """Rows, distinct rows (NULL equals NULL) and repeated rows of a table."""
    cols = [c for c in df.columns if c not in ignore]
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    ).select(
        F.lit(table_name).alias("table_name"),
        "rows",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
    )


def roster_people(roster: DataFrame) -> DataFrame:
    """Non-blank roster person IDs with their row counts."""
    return (
        roster.select(normalize_id(F.col("identificador")).alias("person_id"))
        .where(F.col("person_id") != "")
        .groupBy("person_id")
        .agg(F.count(F.lit(1)).alias("roster_rows"))
    )


def id_counts(df: DataFrame, column: str, name: str) -> DataFrame:
    return df.select(normalize_id(F.col(column)).alias("person_id")).groupBy("person_id").agg(
        F.count(F.lit(1)).alias(name)
    )


def cross_feed_id_coverage(
    roster: DataFrame, hr_master: DataFrame, hires: DataFrame, terminations: DataFrame, leaves: DataFrame
) -> DataFrame:
    """For each roster person, how many rows of each other feed carry their ID.

    Each feed is reduced to one row per ID before joining.
    """
    out = roster_people(roster)
    for df, column, name in (
        (hr_master, "rut", "hr_rows"),
        (hires, "chile_run", "hire_rows"),
        (terminations, "chile_run", "termination_rows"),
        (leaves, "rut", "leave_rows"),
    ):
        out = out.join(id_counts(df, column, name), "person_id", "left").withColumn(
            name, F.coalesce(F.col(name), F.lit(0)).cast("long")
        )
    return out.select("person_id", "roster_rows", "hr_rows", "hire_rows", "termination_rows", "leave_rows")


def people_missing_from_hr_master(roster: DataFrame, hr_master: DataFrame) -> DataFrame:
    """Roster people whose ID is not in the HR master."""
    hr_ids = hr_master.select(normalize_id(F.col("rut")).alias("person_id"))
    return roster_people(roster).join(hr_ids, "person_id", "left_anti")


def person_employment_dates(hires: DataFrame, terminations: DataFrame) -> DataFrame:
    """Per person: hire and termination record counts and latest dates.

    Both feeds are stacked and grouped once, so there is a single shuffle.
    """
    stacked = hires.select(
        "person_id", F.lit(1).alias("_h"), F.lit(0).alias("_t"), "hired_at",
        F.lit(None).cast("timestamp_ntz").alias("terminated_at"),
    ).unionByName(
        terminations.select(
            "person_id", F.lit(0).alias("_h"), F.lit(1).alias("_t"),
            F.lit(None).cast("timestamp_ntz").alias("hired_at"), "terminated_at",
        )
    )
    return stacked.groupBy("person_id").agg(
        F.sum("_h").cast("long").alias("hire_rows"),
        F.sum("_t").cast("long").alias("termination_rows"),
        F.max("hired_at").alias("latest_hired_at"),
        F.max("terminated_at").alias("latest_terminated_at"),
    )


def leavers_on_roster(roster: DataFrame, hires: DataFrame, terminations: DataFrame, as_of: dt.date) -> DataFrame:
    """Roster people terminated on or before ``as_of`` and not rehired since."""
    left = (
        terminations.where(F.to_date("terminated_at") <= F.lit(as_of))
        .groupBy("person_id")
        .agg(F.max("terminated_at").alias("latest_terminated_at"))
    )
    hired = hires.groupBy("person_id").agg(F.max("hired_at").alias("latest_hired_at"))
    out = roster_people(roster).join(left, "person_id").join(hired, "person_id", "left")
    return out.where(
        F.col("latest_hired_at").isNull() | (F.col("latest_hired_at") <= F.col("latest_terminated_at"))
    ).select("person_id", "latest_terminated_at", "latest_hired_at", "roster_rows")


def override_people(roster: DataFrame, overrides: DataFrame) -> DataFrame:
    """Roster people with a fixed inclusion FTE override."""
    return roster_people(roster).join(overrides, "person_id").select("person_id", "override_fte", "roster_rows")


def hire_cohort_retention(hires: DataFrame, terminations: DataFrame, as_of: dt.date, step: int = 30, last: int = 360) -> DataFrame:
    """Per month of hire and number of days, how many of its hires are still employed.

    ``hires`` and ``terminations`` are the clean feeds. A hire is a person and a
    day, however often it is recorded, and ends on the person's first later
    termination. Days run from ``step`` to ``last`` as far as the whole month
    can be judged on ``as_of``.
    """
    begun = hires.select("person_id", F.to_date("hired_at").alias("hired")).where((F.col("person_id") != "") & (F.col("hired") <= F.lit(as_of))).distinct()
    # A person has at most as many terminations here as there are days.
    ended = terminations.select("person_id", F.to_date("terminated_at").alias("day")).where("person_id != '' and day is not null")
    ended = ended.groupBy("person_id").agg(F.collect_set("day").alias("ends"))
    end = F.array_min(F.filter("ends", lambda day: day > F.col("hired")))
    stays = begun.join(ended, "person_id", "left").select(F.trunc("hired", "month").alias("hire_month"), F.datediff(end, "hired").alias("stayed"))
    spans = range(step, last + 1, step)
    still = [F.count_if(F.col("stayed").isNull() | (F.col("stayed") > days)).alias(f"after_{days}") for days in spans]
    months = stays.groupBy("hire_month").agg(F.count("*").alias("hires"), *still)
    points = F.array(*(F.struct(F.lit(days).alias("days"), F.col("hires"), F.col(f"after_{days}").alias("remaining")) for days in spans))
    found = months.select("hire_month", F.inline(points))
    return found.where(F.date_add(F.last_day("hire_month"), F.col("days")) <= F.lit(as_of))
