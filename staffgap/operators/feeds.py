"""Cleaners that turn each raw export into a typed feed.

Each cleaner takes the raw table, with ``source_row`` giving the row's
position in its export where order matters, and returns the clean feed.
Filters run before deduplication, so the last *valid* row of a key wins.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffgap.config import StaffingRules
from staffgap.functions import (
    display_name,
    inclusive_days,
    normalize_code,
    normalize_id,
    normalize_text,
    parse_period,
    store_key,
    to_date_dayfirst,
    to_number,
    to_number_comma,
    to_timestamp_monthfirst,
)
from staffgap.operators.relational import filter_pattern, filter_range, keep_computed, keep_last

DEFAULT_RULES = StaffingRules()


def sheet_rank_order(name_col: str = "sheet_name", position_col: str = "sheet_position", month_names=None):
    """Ordering that puts the latest month sheet first.

    Dated sheets come first, by (year, month, name) descending; then the
    first sheet whose name contains ``_``; then the first sheet.
    """
    kwargs = {} if month_names is None else {"month_names": month_names}
    period = parse_period(F.col(name_col), **kwargs)
    dated = period.isNotNull()
    tier = F.when(dated, 0).when(F.col(name_col).contains("_"), 1).otherwise(2)
    return [
        tier.asc(),
        period["year"].desc_nulls_last(),
        period["month"].desc_nulls_last(),
        F.when(dated, F.col(name_col)).desc_nulls_last(),
        F.col(position_col).asc(),
    ]


def latest_budget_sheet(raw: DataFrame, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """The one sheet of a budget workbook the report uses: ``sheet_name``.

    Sheets are positioned by their first ``source_row``. The result is a
    single row (a distributed top-1), so it is safe to broadcast.
    """
    sheets = raw.groupBy("sheet_name").agg(F.min("source_row").alias("sheet_position"))
    return sheets.orderBy(*sheet_rank_order(month_names=rules.month_names)).limit(1).select("sheet_name")


def typed_budget_rows(raw: DataFrame) -> DataFrame:
    """Budget rows with parsed code, name and FTE, before any filtering."""
    return raw.select(
        "source_row",
        "sheet_name",
        "ceco",
        normalize_code(F.col("ceco")).alias("cost_center"),
        normalize_text(F.col("nombre_maestra")).alias("master_name"),
        to_number(F.col("fte_aut")).alias("authorized_fte"),
    )


def valid_budget_rows(typed: DataFrame, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """Rows with a well-formed code, a name and an FTE in range."""
    lo, hi = rules.budget_fte_range
    rows = filter_pattern(typed, "cost_center", rules.code_pattern)
    rows = rows.where(F.col("master_name") != "")
    return filter_range(rows, "authorized_fte", lo, hi)


def with_store_names(df: DataFrame, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    return df.withColumns(
        {
            "store_key": store_key(F.col("master_name"), rules.store_prefixes),
            "store_name": display_name(F.col("master_name"), rules.display_prefixes),
        }
    )


def clean_budget(raw: DataFrame, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """Authorized FTE per store from the latest month sheet.

    Keeps codes matching ``code_pattern`` with a non-blank name and an FTE in
    ``budget_fte_range``, then the last row per code, then only store codes
    (``store_code_pattern``). Columns: ``cost_center, master_name,
    authorized_fte, store_key, store_name``.
    """
    sheet = latest_budget_sheet(raw, rules)
    rows = raw.join(F.broadcast(sheet), "sheet_name", "left_semi")
    valid = valid_budget_rows(typed_budget_rows(rows), rules)
    last = keep_last(valid, "cost_center")
    stores = filter_pattern(last, "cost_center", rules.store_code_pattern)
    return with_store_names(stores, rules).select(
        "cost_center", "master_name", "authorized_fte", "store_key", "store_name"
    )


def clean_roster(raw: DataFrame, rules: StaffingRules = DEFAULT_RULES, taken: Iterable[str] = ()) -> DataFrame:
    """Normalized attendance roster; every row is kept, repeats included.

    ``person_id`` from the ID column, ``store_label`` and its ``store_key``,
    ``roster_title`` (``''`` when the export has no title column). Other
    columns pass through; those named like one of these or of ``taken``, the
    names that later steps add, get the prefix ``roster_`` until the name is free.
    """
    title = normalize_text(F.col("cargo")) if "cargo" in raw.columns else F.lit("")
    derived = {
        "source_row": F.col("source_row"),
        "person_id": normalize_id(F.col("identificador")),
        "store_label": normalize_text(F.col("grupo")),
        "store_key": store_key(F.col("grupo"), rules.store_prefixes),
        "roster_title": title,
    }
    names = [c for c in raw.columns if c not in ("source_row", "identificador", "grupo", "cargo")]
    clashing, others = {*derived, *taken}, []
    for name in names:
        free = name
        while free in clashing or free != name and free in names:
            free = f"roster_{free}"
        others.append(F.col(name).alias(free))
    return raw.select(*[v.alias(k) for k, v in derived.items()], *others)


def clean_hires(raw: DataFrame) -> DataFrame:
    """Person ID and hire timestamp per record; repeats and unparsed dates kept."""
    return raw.select(
        normalize_id(F.col("chile_run")).alias("person_id"),
        to_timestamp_monthfirst(F.col("hire_date")).alias("hired_at"),
    )


def clean_terminations(raw: DataFrame) -> DataFrame:
    """Person ID and termination timestamp per record; repeats and unparsed dates kept."""
    return raw.select(
        normalize_id(F.col("chile_run")).alias("person_id"),
        to_timestamp_monthfirst(F.col("termination_date")).alias("terminated_at"),
    )


def clean_overrides(raw: DataFrame) -> DataFrame:
    """Fixed FTE per person for inclusion staff: last numeric value wins.

    No range check: 0 is a valid override, ``0,5`` and ``N/A`` are not.
    """
    rows = raw.select(
        "source_row",
        normalize_id(F.col("rut")).alias("person_id"),
        to_number(F.col("fte_inclusion")).alias("override_fte"),
    ).where(F.col("override_fte").isNotNull())
    return keep_last(rows, "person_id").select("person_id", "override_fte")


def clean_titles(raw: DataFrame) -> DataFrame:
    """Current HR title per person: the last row wins, even with a blank title."""
    rows = raw.select(
        "source_row",
        normalize_id(F.col("rut")).alias("person_id"),
        normalize_text(F.col("cargo")).alias("title"),
    )
    return keep_last(rows, "person_id").select("person_id", "title")


def typed_leaves(raw: DataFrame, *more: Column) -> DataFrame:
    """Every leave row typed, including those without a usable start, with ``more`` columns.

    Dates are parsed in one projection and the duration computed from the
    parsed columns in the next, so each text is parsed once.
    """
    parsed = raw.select(
        "source_row",
        normalize_id(F.col("rut")).alias("person_id"),
        normalize_text(F.col("tipo_permiso")).alias("leave_type"),
        to_date_dayfirst(F.col("fecha_inicio")).alias("start_date"),
        to_date_dayfirst(F.col("fecha_fin")).alias("end_date"),
        *more,
    )
    return parsed.withColumn("duration_days", inclusive_days("start_date", "end_date"))


def clean_leaves(raw: DataFrame) -> DataFrame:
    """Typed leave register; rows without a start date are dropped.

    A missing or unparseable end means open-ended, with NULL duration.
    """
    return keep_computed(typed_leaves(raw), F.col("start_date").isNotNull())


def clean_title_map(raw: DataFrame, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """Title to group and factor; comma decimals, range check, last row wins."""
    lo, hi = rules.title_fte_range
    rows = raw.select(
        "source_row",
        normalize_text(F.col("cargo")).alias("title"),
        normalize_text(F.col("agrupa_cargo_2")).alias("title_group"),
        to_number_comma(F.col("fte_teorico")).alias("title_fte"),
    )
    rows = filter_range(rows, "title_fte", lo, hi)
    return keep_last(rows, "title").select("title", "title_group", "title_fte")


def clean_title_map_lenient(raw: DataFrame, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """Alternative title map: the factor, without comma decimals, is nominal FTE."""
    lo, hi = rules.title_fte_range
    rows = raw.select(
        "source_row",
        normalize_text(F.col("cargo")).alias("title"),
        normalize_text(F.col("agrupa_cargo_2")).alias("title_group"),
        to_number(F.col("fte_teorico")).alias("nominal_fte"),
    )
    rows = filter_range(rows, "nominal_fte", lo, hi)
    return keep_last(rows, "title").select("title", "title_group", "nominal_fte")


def clean_composition(raw: DataFrame, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """FTE factor per title group; label rows dropped, last row per group wins.

    No range check is made on the factor.
    """
    rows = raw.select(
        "source_row",
        normalize_text(F.col("cargo_grupo")).alias("title_group"),
        to_number(F.col("factor")).alias("group_fte"),
    ).where(
        F.col("group_fte").isNotNull()
        & (F.col("title_group") != "")
        & ~F.col("title_group").isin(*rules.composition_labels)
    )
    return keep_last(rows, "title_group").select("title_group", "group_fte")
