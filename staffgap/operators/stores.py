"""Store matching between roster labels and budget names, and budget checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffgap.config import StaffingRules
from staffgap.functions import normalize_id, normalize_text, period_start, store_key
from staffgap.operators import feeds as clean
from staffgap.operators.relational import filter_pattern, filter_range, keep_last

DEFAULT_RULES = StaffingRules()


def roster_keys(raw_roster: DataFrame, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """Roster rows with normalized person ID, label and store key."""
    return raw_roster.select(
        "source_row",
        normalize_id(F.col("identificador")).alias("person_id"),
        normalize_text(F.col("grupo")).alias("store_label"),
        store_key(F.col("grupo"), rules.store_prefixes).alias("store_key"),
    )


def roster_store_match(roster: DataFrame, budget: DataFrame) -> DataFrame:
    """Each roster row once per store sharing its key, or once with no store."""
    stores = budget.select("store_key", "cost_center", "authorized_fte")
    return roster.join(stores, "store_key", "left").select(
        "source_row", "person_id", "store_key", "cost_center", "authorized_fte"
    )


def roster_headcount_by_store(roster: DataFrame, budget: DataFrame) -> DataFrame:
    """Distinct people (the blank ID is one) and rows per matched store."""
    stores = budget.select("store_key", "cost_center", "authorized_fte")
    matched = roster.join(stores, "store_key")
    return matched.groupBy("cost_center", "authorized_fte").agg(
        F.count_distinct("person_id").alias("headcount"), F.count(F.lit(1)).alias("roster_rows")
    )


def approx_roster_headcount(
    roster: DataFrame, budget: DataFrame, rsd: float = 0.01, exact_below: int = 100
) -> DataFrame:
    """Approximate distinct people per matched store.

    HyperLogLog++ sketches with relative standard deviation ``rsd`` are
    merged map-side; stores whose estimate is under ``exact_below`` are then
    counted exactly, which is cheap because they are small.
    """
    stores = budget.select("store_key", "cost_center")
    matched = roster.join(stores, "store_key").select("cost_center", "person_id")
    approx = matched.groupBy("cost_center").agg(F.approx_count_distinct("person_id", rsd).alias("approx"))
    small = approx.where(F.col("approx") < exact_below).select("cost_center")
    exact = (
        matched.join(small, "cost_center", "left_semi")
        .groupBy("cost_center")
        .agg(F.count_distinct("person_id").alias("exact"))
    )
    return approx.join(exact, "cost_center", "left").select(
        "cost_center", F.coalesce(F.col("exact"), F.col("approx")).cast("long").alias("approx_headcount")
    )


def shared_store_keys(budget: DataFrame) -> DataFrame:
    """Store keys held by two or more budgeted stores."""
    return (
        budget.groupBy("store_key")
        .agg(F.count(F.lit(1)).alias("stores"), F.array_sort(F.collect_list("cost_center")).alias("cost_centers"))
        .where(F.col("stores") >= 2)
    )


def unmatched_store_labels(roster: DataFrame, budget: DataFrame) -> DataFrame:
    """Roster labels matching no budgeted store, with rows and people."""
    unmatched = roster.join(budget.select("store_key"), "store_key", "left_anti")
    return unmatched.groupBy("store_label", "store_key").agg(
        F.count(F.lit(1)).alias("roster_rows"), F.count_distinct("person_id").alias("people")
    )


def shortened(text: str, letters: int) -> Column:
    """All texts that column ``text`` becomes with up to ``letters`` characters left out."""

    def without_one(word: Column) -> Column:
        drop = lambda at: F.concat(F.substring(word, F.lit(1), at), F.substring(word, at + 2, F.length(word)))
        places = F.when(F.length(word) > 0, F.sequence(F.lit(0), F.length(word) - 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(places, drop)

    found = last = F.array(F.col(text))
    for _ in range(letters):
        last = F.array_distinct(F.flatten(F.transform(last, without_one)))
        found = F.concat(found, last)
    return found


def store_label_suggestion(roster: DataFrame, budget: DataFrame, most: int = 2) -> DataFrame:
    """The nearest budgeted store for each roster key that matches none.

    Two keys within ``most`` edits (characters inserted, deleted or replaced)
    become equal when each loses at most that many characters, so keys meet on
    what is left of them and only those pairs are compared. Ties go to the
    alphabetically first store; keys with no store near them aren't returned.
    """
    stores = budget.select(F.col("store_key").alias("suggested_key")).distinct()
    labels = roster.where("store_key != ''").groupBy("store_key").agg(F.count("*").alias("roster_rows"))
    labels = labels.join(stores, F.col("store_key") == F.col("suggested_key"), "left_anti")
    meeting = lambda df, key: df.select("*", F.explode(shortened(key, most)).alias("rest")).withColumn("rest", F.xxhash64("rest"))
    distance = F.levenshtein("store_key", "suggested_key", most)
    near = meeting(labels, "store_key").join(meeting(stores, "suggested_key"), "rest").withColumn("distance", distance).where("distance >= 0")
    best = near.groupBy("store_key", "roster_rows").agg(F.min(F.struct("distance", "suggested_key")).alias("best"))
    return best.select("store_key", "best.suggested_key", "best.distance", "roster_rows")


def roster_people_multiple_stores(roster: DataFrame) -> DataFrame:
    """People listed under two or more distinct store keys."""
    per_key = (
        roster.where(F.col("person_id") != "")
        .groupBy("person_id", "store_key")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    return (
        per_key.groupBy("person_id")
        .agg(
            F.count(F.lit(1)).alias("_keys"),
            F.array_sort(F.collect_list("store_key")).alias("store_keys"),
            F.sum("_rows").cast("long").alias("roster_rows"),
        )
        .where(F.col("_keys") >= 2)
        .select("person_id", "store_keys", "roster_rows")
    )


def budget_month_rows(raw: DataFrame, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """Authorized FTE per store and month sheet: ``cost_center, period,
    sheet_name, authorized_fte``.

    When several sheets share a month, the greatest name counts; within a
    sheet the last valid row of a code wins.
    """
    typed = clean.typed_budget_rows(raw).withColumn("period", period_start(F.col("sheet_name"), rules.month_names))
    dated = typed.where(F.col("period").isNotNull())
    # One sheet per period (the greatest name): a small aggregate joined back.
    best = dated.groupBy("period").agg(F.max("sheet_name").alias("sheet_name"))
    counted = dated.join(best, ["period", "sheet_name"], "left_semi")
    lo, hi = rules.budget_fte_range
    rows = filter_pattern(counted, "cost_center", rules.store_code_pattern).where(F.col("master_name") != "")
    rows = filter_range(rows, "authorized_fte", lo, hi)
    return keep_last(rows, ["cost_center", "period"]).select("cost_center", "period", "sheet_name", "authorized_fte")


def budget_month_over_month(raw: DataFrame, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """Authorized FTE per store and month sheet, with the change from the
    store's nearest earlier month present."""
    last = budget_month_rows(raw, rules)
    previous = F.lag("authorized_fte").over(Window.partitionBy("cost_center").orderBy("period"))
    return last.select(
        "cost_center",
        "period",
        "sheet_name",
        F.col("authorized_fte").cast("double").alias("authorized_fte"),
        previous.cast("double").alias("previous_fte"),
    ).withColumn("change", F.col("authorized_fte") - F.col("previous_fte"))


def budget_store_churn(raw: DataFrame, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """Stores that enter or leave the budget between consecutive months.

    ``added``: budgeted in a month but not in the month before it;
    ``dropped``: budgeted in a month but not in the next one, reported at
    that next month. The first month adds nothing. Months are consecutive
    sheets present in the workbook, whatever the gap between them.
    """
    rows = budget_month_rows(raw, rules)
    # The month calendar has one row per sheet month, so ordering it needs
    # no partitioning.
    months = rows.select("period").distinct()
    chain = months.select(
        "period", F.lag("period").over(Window.orderBy("period")).alias("previous_period")
    ).where(F.col("previous_period").isNotNull())
    current = rows.join(chain, "period")
    added = current.join(
        rows.select("cost_center", F.col("period").alias("previous_period")),
        ["cost_center", "previous_period"], "left_anti",
    ).select("period", "previous_period", "cost_center", F.lit("added").alias("change"), "authorized_fte")
    before = rows.withColumnRenamed("period", "previous_period").join(chain, "previous_period")
    dropped = before.join(rows.select("cost_center", "period"), ["cost_center", "period"], "left_anti").select(
        "period", "previous_period", "cost_center", F.lit("dropped").alias("change"), "authorized_fte"
    )
    return added.unionByName(dropped).withColumn("authorized_fte", F.col("authorized_fte").cast("double"))


def budget_quarantine(raw: DataFrame, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """Rows of the chosen budget sheet that cleaning rejects, with the first
    failing check: ``bad_code``, ``blank_name``, ``bad_fte``,
    ``fte_out_of_range``, ``superseded`` or ``not_a_store``."""
    sheet = clean.latest_budget_sheet(raw, rules)
    rows = clean.typed_budget_rows(raw.join(F.broadcast(sheet), "sheet_name", "left_semi"))
    lo, hi = rules.budget_fte_range
    bad_code = ~F.coalesce(F.col("cost_center").rlike(rules.code_pattern), F.lit(False))
    blank_name = F.col("master_name") == ""
    bad_fte = F.col("authorized_fte").isNull()
    out_of_range = ~F.col("authorized_fte").between(lo, hi)
    early = F.when(bad_code, "bad_code").when(blank_name, "blank_name").when(bad_fte, "bad_fte").when(
        out_of_range, "fte_out_of_range"
    )
    checked = rows.withColumn("_early", early)
    # Last row per code that passes the early checks, combined map-side.
    last_valid = (
        checked.where(F.col("_early").isNull())
        .groupBy("cost_center")
        .agg(F.max("source_row").alias("_last_valid"))
    )
    checked = checked.join(last_valid, "cost_center", "left")
    reason = (
        F.when(F.col("_early").isNotNull(), F.col("_early"))
        .when(F.col("source_row") < F.col("_last_valid"), F.lit("superseded"))
        .when(~F.col("cost_center").rlike(rules.store_code_pattern), F.lit("not_a_store"))
    )
    return checked.select("source_row", "ceco", reason.alias("reason")).where(F.col("reason").isNotNull())
