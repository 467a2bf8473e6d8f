"""Job-title checks: nominal FTE per title, part-time hours, unmapped titles
and group suggestions for them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffgap.config import StaffingRules
from staffgap.functions import normalize_id, normalize_text, part_time_fte, part_time_hours, to_number, to_number_comma
from staffgap.operators.relational import filter_range, keep_last

DEFAULT_RULES = StaffingRules()


def current_titles(titles: DataFrame) -> DataFrame:
    """Distinct current HR titles."""
    return titles.select("title").distinct()


def title_nominal_fte(
    titles: DataFrame, title_map: DataFrame, composition: DataFrame, rules: StaffingRules = DEFAULT_RULES
) -> DataFrame:
    """Nominal FTE per current title (and the blank title)."""
    universe = current_titles(titles).unionByName(titles.sparkSession.range(1).select(F.lit("").alias("title")))
    df = universe.distinct().join(title_map, "title", "left").join(composition, "title_group", "left")
    return df.select(
        "title",
        "title_group",
        "title_fte",
        "group_fte",
        F.coalesce("group_fte", "title_fte", F.lit(rules.default_nominal_fte)).alias("nominal_fte"),
    )


def part_time_titles(raw_hr_master: DataFrame, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """Distinct HR titles with weekly hours read from the text and the
    part-time FTE they imply."""
    titles = raw_hr_master.select(normalize_text(F.col("cargo")).alias("title")).distinct()
    return titles.select(
        "title",
        part_time_hours(F.col("title")).alias("hours"),
        part_time_fte(F.col("title"), rules.week_hours).alias("part_time_fte"),
    )


def nominal_fte_vs_hours(
    raw_hr_master: DataFrame, title_map: DataFrame, composition: DataFrame, rules: StaffingRules = DEFAULT_RULES
) -> DataFrame:
    """Nominal FTE of each title next to the mean FTE that its holders' weekly hours imply.

    Hours outside 1 to a full week count as full time, missing ones don't count.
    """
    rows = raw_hr_master.select(
        "source_row", normalize_id("rut").alias("person_id"), normalize_text("cargo").alias("title"), to_number("jornada").alias("hours")
    ).where("person_id != ''")
    current = keep_last(rows, "person_id").where("hours is not null")
    implied = F.when(F.col("hours").between(1, rules.week_hours), F.col("hours") / rules.week_hours).otherwise(1.0)
    held = current.groupBy("title").agg(F.count("*").alias("people"), F.avg(implied).alias("hours_fte"))
    known = held.join(title_map, "title", "left").join(composition, "title_group", "left")
    nominal = F.coalesce("group_fte", "title_fte", F.lit(rules.default_nominal_fte))
    return known.select("title", nominal.alias("nominal_fte"), "people", "hours_fte")


def map_titles(raw_title_map: DataFrame, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """Titles of every title-map row with a factor in range."""
    lo, hi = rules.title_fte_range
    rows = raw_title_map.select(
        normalize_text(F.col("cargo")).alias("title"), to_number_comma(F.col("fte_teorico")).alias("_f")
    )
    return filter_range(rows, "_f", lo, hi).select("title").distinct()


def unmapped_hr_titles(titles: DataFrame, raw_title_map: DataFrame, raw_roster: DataFrame,
                       rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """Current non-blank titles missing from the map, with people holding
    them and how many of those are on the roster."""
    roster_ids = raw_roster.select(normalize_id(F.col("identificador")).alias("person_id")).distinct().withColumn(
        "_on_roster", F.lit(1)
    )
    unmapped = titles.where(F.col("title") != "").join(map_titles(raw_title_map, rules), "title", "left_anti")
    return (
        unmapped.join(roster_ids, "person_id", "left")
        .groupBy("title")
        .agg(
            F.count(F.lit(1)).alias("people"),
            F.count("_on_roster").alias("roster_people"),
        )
    )


def _title_words(c):
    """Title without hour markers, as a word array."""
    stripped = F.regexp_replace(c, r"(?U)\b(?:PT|PART\s*TIME|FULL\s*TIME)\b|\d+|\b(?:HRS|HORAS)\b|[^\w ]", " ")
    return F.split(F.btrim(F.regexp_replace(stripped, r"\s+", " "), F.lit(" ")), " ")


def title_group_suggestion(
    titles: DataFrame, title_map: DataFrame, composition: DataFrame, rules: StaffingRules = DEFAULT_RULES
) -> DataFrame:
    """Suggest a group and factor for current titles missing from the map.

    Mapped titles vote: a title with weekly hours in its text takes the group
    most often given to mapped titles with the same hours; otherwise the
    group most often given to mapped titles sharing its first word (among
    those without hours). The factor is the group's composition factor,
    else the group's most common title factor. Titles with no voters get
    no suggestion.
    """
    mapped = title_map.select(
        "title", "title_group", "title_fte",
        part_time_hours(F.col("title")).alias("hours"),
        F.get(_title_words(F.col("title")), 0).alias("first_word"),
    )

    def vote(key: str, where):
        votes = mapped.where(where).groupBy(key, "title_group").agg(F.count(F.lit(1)).alias("support"))
        best = votes.groupBy(key).agg(
            F.max_by(F.struct("title_group", "support"), F.struct("support", F.col("title_group"))).alias("_b")
        )
        return best.select(key, F.col("_b.title_group").alias(f"{key}_group"), F.col("_b.support").alias(f"{key}_support"))

    by_hours = vote("hours", F.col("hours").isNotNull())
    by_word = vote("first_word", F.col("hours").isNull() & (F.col("first_word") != ""))
    factor_votes = mapped.groupBy("title_group", "title_fte").agg(F.count(F.lit(1)).alias("_n"))
    group_factor = factor_votes.groupBy("title_group").agg(
        F.max_by("title_fte", F.struct("_n", F.col("title_fte"))).alias("typical_fte")
    )
    people = titles.where(F.col("title") != "").groupBy("title").agg(F.count(F.lit(1)).alias("people"))
    unmapped = people.join(title_map.select("title"), "title", "left_anti").select(
        "title", "people",
        part_time_hours(F.col("title")).alias("hours"),
        F.get(_title_words(F.col("title")), 0).alias("first_word"),
    )
    joined = unmapped.join(by_hours, "hours", "left").join(by_word, "first_word", "left")
    use_hours = F.col("hours").isNotNull() & F.col("hours_group").isNotNull()
    suggested = joined.select(
        "title",
        "people",
        "hours",
        F.when(use_hours, F.col("hours_group")).otherwise(
            F.when(F.col("hours").isNull(), F.col("first_word_group"))
        ).alias("suggested_group"),
        F.when(use_hours, F.lit("hours")).when(
            F.col("hours").isNull() & F.col("first_word_group").isNotNull(), F.lit("first_word")
        ).alias("basis"),
        F.when(use_hours, F.col("hours_support")).when(F.col("hours").isNull(), F.col("first_word_support"))
        .alias("support"),
    )
    with_factor = suggested.join(
        composition.withColumnRenamed("title_group", "suggested_group"), "suggested_group", "left"
    ).join(group_factor.withColumnRenamed("title_group", "suggested_group"), "suggested_group", "left")
    return with_factor.select(
        "title", "people", "hours", "suggested_group",
        F.coalesce("group_fte", "typical_fte").cast("double").alias("suggested_fte"),
        "basis", F.col("support").cast("long").alias("support"),
    )
