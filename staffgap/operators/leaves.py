"""Leave register operators: flags, the chosen leave per person, episodes,
calendar spreading and data-quality checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffgap.config import StaffingRules
from staffgap.functions import normalize_id, normalize_text, to_date_dayfirst
from staffgap.operators.relational import keep_computed, keep_first_ranked

DEFAULT_RULES = StaffingRules()


def is_medical(leave_type, rules: StaffingRules = DEFAULT_RULES) -> Column:
    """Medical leave: the type contains the medical token, ignoring case."""
    c = F.col(leave_type) if isinstance(leave_type, str) else leave_type
    return F.upper(F.coalesce(c, F.lit(""))).contains(rules.medical_token)


def is_vacation(leave_type, rules: StaffingRules = DEFAULT_RULES) -> Column:
    """Vacation: the type contains the vacation token, ignoring case."""
    c = F.col(leave_type) if isinstance(leave_type, str) else leave_type
    return F.upper(F.coalesce(c, F.lit(""))).contains(rules.vacation_token)


def leave_category(leave_type, rules: StaffingRules = DEFAULT_RULES) -> Column:
    """``medical``, else ``vacation``, else ``other``."""
    return (
        F.when(is_medical(leave_type, rules), F.lit("medical"))
        .when(is_vacation(leave_type, rules), F.lit("vacation"))
        .otherwise(F.lit("other"))
    )


def flag_current(start, end, as_of: dt.date) -> Column:
    """Current on ``as_of``: started on or before it and not yet ended."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    day = F.lit(as_of)
    return F.coalesce((s <= day) & (e.isNull() | (e >= day)), F.lit(False))


def with_current(leaves: DataFrame, as_of: dt.date) -> DataFrame:
    return leaves.withColumn("is_current", flag_current("start_date", "end_date", as_of))


def leave_flags(leaves: DataFrame, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """Current, medical and vacation flags per leave; no row is removed."""
    return leaves.select(
        "source_row",
        "person_id",
        flag_current("start_date", "end_date", rules.as_of).alias("is_current"),
        is_medical("leave_type", rules).alias("is_medical"),
        is_vacation("leave_type", rules).alias("is_vacation"),
    )


CHOSEN_COLUMNS = ["person_id", "source_row", "leave_type", "start_date", "end_date", "duration_days", "is_current"]


def choice_order() -> list[Column]:
    """Preference among a person's leaves: current first, then the longest
    (unknown duration last), then the latest start, then the earliest row."""
    return [
        F.col("is_current").desc(),
        F.col("duration_days").desc_nulls_last(),
        F.col("start_date").desc_nulls_last(),
        F.col("source_row").asc(),
    ]


def choose_leave(leaves: DataFrame, as_of: dt.date) -> DataFrame:
    """One leave per person for ``as_of``; people without a current leave
    still get their top row. The blank ID is a person like any other."""
    flagged = with_current(leaves, as_of)
    return keep_first_ranked(flagged, "person_id", choice_order()).select(*CHOSEN_COLUMNS)


def long_medical_leave_people(chosen: DataFrame, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """People whose chosen leave is a current medical leave longer than the
    limit; open-ended leaves never qualify."""
    return chosen.where(
        F.col("is_current")
        & is_medical("leave_type", rules)
        & (F.col("duration_days") > rules.max_leave_days)
    ).select("person_id", "source_row", "leave_type", "start_date", "end_date", "duration_days")


def chosen_among_current(leaves: DataFrame, as_of: dt.date, *totals: Column) -> DataFrame:
    """Per person with a current leave: ``chosen_type`` and ``chosen_duration``
    of the leave that :func:`choose_leave` keeps, which is a current one, and
    ``totals`` over all current leaves. The register is read once."""
    # Greatest first, as in choice_order: a missing value loses, except that of source_row.
    order = F.struct("duration_days", "start_date", F.coalesce(-F.col("source_row"), F.lit(2**63 - 1)))
    best = F.max_by(F.struct("leave_type", "duration_days"), order).alias("_best")
    people = with_current(leaves, as_of).where("is_current").groupBy("person_id").agg(best, *totals)
    return people.select(
        "*", F.col("_best.leave_type").alias("chosen_type"), F.col("_best.duration_days").alias("chosen_duration")
    )


def hidden_medical_leaves(leaves: DataFrame, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """People with a long current medical leave that the choice did not pick,
    because another current leave won; their FTE is not zeroed."""
    long_medical = is_medical("leave_type", rules) & (F.col("duration_days") > rules.max_leave_days)
    people = chosen_among_current(
        leaves, rules.as_of,
        F.count_if(long_medical).alias("hidden_leaves"),
        F.max(F.when(long_medical, F.col("duration_days"))).alias("longest_hidden"),
    )
    return people.where((F.col("hidden_leaves") > 0) & ~is_medical("chosen_type", rules)).select(
        "person_id", "chosen_type", "chosen_duration", "hidden_leaves", "longest_hidden"
    )


def open_ended_medical_leaves(leaves: DataFrame, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """Started medical leaves with no usable end; their duration is unknown,
    so they never zero a person's FTE."""
    return leaves.where(
        (F.col("start_date") <= F.lit(rules.as_of)) & F.col("end_date").isNull() & is_medical("leave_type", rules)
    ).select("source_row", "person_id", "leave_type", "start_date")


def bounded_medical_leaves(leaves: DataFrame, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    return leaves.where(
        is_medical("leave_type", rules)
        & (F.col("person_id") != "")
        & F.col("end_date").isNotNull()
        & (F.col("end_date") >= F.col("start_date"))
    )


def leave_episodes(leaves: DataFrame, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """Chain each person's overlapping or back-to-back medical leaves.

    Leaves starting on the same day always share an episode, so they are
    first combined per person and start day (map-side); the chaining window
    then sees at most one row per person and calendar day, however many
    leaves a person has. A day opens a new episode when it starts more than
    one day after every earlier leave of the person has ended.
    """
    days = (
        bounded_medical_leaves(leaves, rules)
        .groupBy("person_id", "start_date")
        .agg(F.max("end_date").alias("end_date"), F.count(F.lit(1)).alias("leaves"))
    )
    ordered = Window.partitionBy("person_id").orderBy("start_date")
    reach = F.max("end_date").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reach.isNull() | (F.col("start_date") > F.date_add(reach, 1)), 1).otherwise(0)
    numbered = days.withColumn("_opens", opens).withColumn(
        "_episode", F.sum("_opens").over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    )
    return (
        numbered.groupBy("person_id", "_episode")
        .agg(
            F.min("start_date").alias("episode_start"),
            F.max("end_date").alias("episode_end"),
            F.sum("leaves").cast("long").alias("leaves"),
        )
        .select(
            "person_id",
            "episode_start",
            "episode_end",
            (F.datediff("episode_end", "episode_start") + 1).cast("int").alias("episode_days"),
            "leaves",
        )
    )


def monthly_leave_days(leaves: DataFrame, rules: StaffingRules = DEFAULT_RULES, tasks: int | None = None) -> DataFrame:
    """Leave days per calendar month and category, and the people they touch.

    Leaves equal in person, type, start and end count once; each remaining
    leave is spread over the months it covers. People are dealt out over ``tasks``
    tasks; a number that grows with the register keeps the memory of each the same.
    """
    bounded = leaves.where(
        (F.col("person_id") != "") & F.col("end_date").isNotNull() & (F.col("end_date") >= F.col("start_date"))
    ).select("person_id", "leave_type", "start_date", "end_date")
    # With all leaves of a person in one task, neither step below has to move or hold them again.
    distinct = (bounded.repartition(tasks, "person_id") if tasks else bounded).distinct()
    months = distinct.select(
        "person_id",
        leave_category("leave_type", rules).alias("category"),
        "start_date",
        "end_date",
        F.explode(
            F.sequence(F.trunc("start_date", "month"), F.trunc("end_date", "month"), F.expr("interval 1 month"))
        ).alias("month"),
    )
    days = months.select(
        "month",
        "category",
        "person_id",
        (
            F.datediff(F.least(F.col("end_date"), F.last_day("month")), F.greatest(F.col("start_date"), F.col("month")))
            + 1
        ).alias("days"),
    )
    per_person = days.groupBy("month", "category", "person_id").agg(F.sum("days").alias("days"))
    return per_person.groupBy("month", "category").agg(
        F.sum("days").cast("long").alias("leave_days"), F.count(F.lit(1)).alias("people")
    )


def leave_duration_quantiles(
    leaves: DataFrame, rules: StaffingRules = DEFAULT_RULES, accuracy: int = 10000
) -> DataFrame:
    """Approximate quartiles and 95th percentile of leave length per category.

    Uses Spark's mergeable quantile summaries, whose rank error is at most
    ``1 / accuracy`` of the category's count; the count itself is exact.
    """
    rows = leaves.where(F.col("duration_days").isNotNull()).select(
        leave_category("leave_type", rules).alias("category"), "duration_days"
    )
    q = F.percentile_approx("duration_days", [0.25, 0.5, 0.75, 0.95], accuracy)
    agg = rows.groupBy("category").agg(F.count(F.lit(1)).alias("leaves"), q.alias("_q"))
    return agg.select(
        "category",
        "leaves",
        *[F.col("_q")[i].cast("int").alias(name) for i, name in enumerate(["p25", "p50", "p75", "p95"])],
    )


def leave_type_classification(raw: DataFrame, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """Every normalized leave type with its row count and FTE-rule flags."""
    return (
        raw.select(normalize_text(F.col("tipo_permiso")).alias("leave_type"))
        .groupBy("leave_type")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("leave_type", "rows", is_medical("leave_type", rules).alias("is_medical"),
                is_vacation("leave_type", rules).alias("is_vacation"))
    )


def leave_quarantine(raw: DataFrame) -> DataFrame:
    """Leave rows that cleaning drops or silently reinterprets, with the first
    problem: ``no_start``, ``bad_end``, ``end_before_start`` or ``blank_id``."""
    start = to_date_dayfirst(F.col("fecha_inicio"))
    end = to_date_dayfirst(F.col("fecha_fin"))
    reason = (
        F.when(start.isNull(), F.lit("no_start"))
        .when((normalize_text(F.col("fecha_fin")) != "") & end.isNull(), F.lit("bad_end"))
        .when(end < start, F.lit("end_before_start"))
        .when(normalize_id(F.col("rut")) == "", F.lit("blank_id"))
    )
    return keep_computed(raw.select("source_row", reason.alias("reason")), F.col("reason").isNotNull())


def registration_lag_rows(raw: DataFrame, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """Leaves with a start and a registration time, with their lag in days."""
    start = to_date_dayfirst(F.col("fecha_inicio"))
    rows = raw.select(
        F.to_date("registrado_en").alias("registered_on"),
        leave_category(normalize_text(F.col("tipo_permiso")), rules).alias("category"),
        F.datediff(F.to_date("registrado_en"), start).alias("lag_days"),
    )
    return keep_computed(rows, F.col("registered_on").isNotNull() & F.col("lag_days").isNotNull())


def registration_lag(rows: DataFrame, late_days: int = 15) -> DataFrame:
    """Per registration day and category: leaves, late leaves and the worst lag."""
    return rows.groupBy("registered_on", "category").agg(
        F.count(F.lit(1)).alias("leaves"),
        F.sum(F.when(F.col("lag_days") >= late_days, 1).otherwise(0)).cast("long").alias("late_leaves"),
        F.max("lag_days").cast("int").alias("max_lag_days"),
    )


def current_leave_conflicts(leaves: DataFrame, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """People with two or more current leaves (all overlap on the snapshot
    date), which the leave choice resolves silently: how many, of how many
    types, whether one is medical, and the type that was chosen."""
    people = chosen_among_current(
        leaves.where(F.col("person_id") != ""), rules.as_of,
        F.count(F.lit(1)).alias("current_leaves"),
        F.count_distinct("leave_type").alias("leave_types"),
        F.bool_or(is_medical("leave_type", rules)).alias("has_medical"),
    )
    return people.where(F.col("current_leaves") >= 2).select(
        "person_id", "current_leaves", "leave_types", "has_medical", "chosen_type", "chosen_duration"
    )


def disjoint_absences(leaves: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Each person's days on leave within ``[first, last]`` as periods that don't
    overlap: ``person_id, start_date, end_date``.

    Leaves are cut to the range and reduced to one for each start day, so a
    person has at most as many as the range has days.
    """
    start = F.greatest("start_date", F.lit(first))
    end = F.least(F.coalesce("end_date", F.lit(last)), F.lit(last))
    # A leave that ends before it starts covers no day.
    ongoing = leaves.where(F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date")))
    inside = ongoing.select("person_id", start.alias("start_date"), end.alias("end_date")).where("start_date <= end_date")
    longest = inside.groupBy("person_id", "start_date").agg(F.max("end_date").alias("end_date"))
    before = Window.partitionBy("person_id").orderBy("start_date").rowsBetween(Window.unboundedPreceding, -1)
    rest = F.greatest("start_date", F.date_add(F.max("end_date").over(before), 1))
    return longest.select("person_id", rest.alias("start_date"), "end_date").where("start_date <= end_date")


def upcoming_absence_peaks(roster: DataFrame, leaves: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """Per store, the first of the ``days`` after ``as_of`` on which most of its people are on leave.

    ``roster`` has ``person_id`` and ``store_key``. Each absence adds one on its
    first day and takes one off after its last, so the people away are running
    sums over the days on which something changes.
    """
    staff = roster.where("person_id != '' and store_key != ''").select("store_key", "person_id").distinct()
    away = disjoint_absences(leaves, as_of + dt.timedelta(days=1), as_of + dt.timedelta(days=days))
    step = lambda day, change: F.struct(day.alias("day"), F.lit(change).alias("change"))
    steps = staff.join(away, "person_id").select(
        "store_key", F.inline(F.array(step(F.col("start_date"), 1), step(F.date_add("end_date", 1), -1)))
    )
    changes = steps.groupBy("store_key", "day").agg(F.sum("change").alias("change"))
    absent = F.sum("change").over(Window.partitionBy("store_key").orderBy("day")).alias("absent")
    peaks = changes.select("store_key", "day", absent).groupBy("store_key").agg(
        F.min(F.struct((-F.col("absent")).alias("fewest"), "day")).alias("peak")
    )
    sizes = staff.groupBy("store_key").agg(F.count("*").alias("people"))
    return peaks.join(sizes, "store_key").select(
        "store_key", F.col("peak.day").alias("peak_day"), (-F.col("peak.fewest")).alias("people_absent"), "people"
    )


def late_leave_restatement(
    people: DataFrame, leaves: DataFrame, as_of: dt.date, days: int = 365, rules: StaffingRules = DEFAULT_RULES
) -> DataFrame:
    """Per day, people whom a long medical leave keeps away, and how many of them
    that day's report missed because the leave was entered later.

    ``people`` lists ``person_id``; ``leaves`` are typed leaves with ``registered``,
    the day of entry (NULL: known from the start). Only people with a long
    medical leave in the range can be away, so only their leaves are spread over its days.
    """
    first, last = F.lit(as_of - dt.timedelta(days=days - 1)), F.lit(as_of)
    is_long = is_medical("leave_type", rules) & F.coalesce(F.col("duration_days") > rules.max_leave_days, F.lit(False))
    ends = F.coalesce("end_date", last)
    inside = leaves.where((F.col("start_date") <= last) & (ends >= first) & (ends >= F.col("start_date"))).withColumn("is_long", is_long)
    concerned = inside.where("is_long and person_id != ''").select("person_id").distinct().join(people, "person_id", "left_semi")
    spread = inside.join(concerned, "person_id", "left_semi").withColumn("day", F.explode(F.sequence(F.greatest("start_date", first), F.least(ends, last))))
    # The greatest is the leave that counts: the longest (open ones last), then the latest start, then the first row.
    choice = F.struct("duration_days", "start_date", (-F.col("source_row")).alias("from_end"), "is_long")
    known = F.col("registered").isNull() | (F.col("registered") <= F.col("day"))
    chosen = spread.groupBy("person_id", "day").agg(F.max(choice).alias("actual"), F.max(F.when(known, choice)).alias("reported"))
    away = chosen.select("day", F.col("actual.is_long").alias("actual"), F.coalesce("reported.is_long", F.lit(False)).alias("reported"))
    counts = away.groupBy("day").agg(
        F.count_if("reported").alias("reported_out"), F.count_if("actual").alias("actual_out"), F.count_if(F.expr("actual and not reported")).alias("missed")
    )
    calendar = leaves.sparkSession.range(1).select(F.explode(F.sequence(first, last)).alias("day"))
    names = ("reported_out", "actual_out", "missed")
    return calendar.join(counts, "day", "left").select("day", *(F.coalesce(x, F.lit(0)).cast("long").alias(x) for x in names))
