"""Operators on the cell table of decoded spreadsheet workbooks.

The cell table has one row per non-empty cell: ``path, sheet, sheet_index,
row, col, kind, value`` with 0-based physical positions; an empty sheet has
one row with a NULL value. These operators find sheets, header rows and
columns in many workbooks at once, each keyed by file, so exports whose
layouts differ are read by one job.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffgap.config import StaffingRules
from staffgap.functions import normalize_header, normalize_id, normalize_text, period_start, to_number
from staffgap.operators.feeds import sheet_rank_order
from staffgap.operators.relational import keep_first_ranked, keep_last

DEFAULT_RULES = StaffingRules()

# File-name patterns of the seven exports, as the export folder names them.
EXPORT_PATTERNS = {
    "roster": "GestionAsistencia*.xls*",
    "terminations": "Copia_de_bajas*.xls*",
    "hires": "Activos_inactivos*.xls*",
    "hr_master": "Lista*Empleados_Talana*.xls*",
    "leaves": "PermisosAsignados*.xls*",
    "budget": "00 - FTE AUTORIZADO*.xls*",
    "title_map": "Agrupador 5*.xls*",
}

# The same exports as workbooks in the cell table.
WORKBOOK_PATTERNS = {
    "roster": "GestionAsistencia*",
    "terminations": "Copia_de_bajas*",
    "hires": "Activos_inactivos*",
    "hr_master": "Lista*Empleados_Talana*",
    "leaves": "PermisosAsignados*",
    "budget": "00 - FTE AUTORIZADO*",
    "title_map": "Agrupador 5*",
}


def glob_regex(pattern: str) -> str:
    """Anchored, case-sensitive regex for a glob where ``*`` is any text."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append(".*")
        elif ch.isalnum() or ch in " _":
            out.append(ch)
        else:
            out.append("\\" + ch)
    return "^" + "".join(out) + "$"


def file_name(path="path") -> Column:
    """The part of a path after the last ``/``."""
    c = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(c, r"[^/]*$", 0)


def name_matches(pattern: str, path="path") -> Column:
    return file_name(path).rlike(glob_regex(pattern))


def cell_text(c="value") -> Column:
    """Cell value trimmed of white space and upper-cased."""
    v = F.col(c) if isinstance(c, str) else c
    return F.upper(F.regexp_replace(v, r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$", ""))


# Sheets -----------------------------------------------------------------------


def workbook_sheet_inventory(cells: DataFrame) -> DataFrame:
    """Every sheet with its position, filled cells, distinct data rows and
    last filled row; a sheet with only a NULL placeholder is empty."""
    filled = F.col("value").isNotNull()
    return cells.groupBy("path", "sheet").agg(
        F.min("sheet_index").alias("sheet_index"),
        F.count("value").alias("cells"),
        F.count_distinct(F.when(filled, F.col("row"))).alias("data_rows"),
        F.max(F.when(filled, F.col("row"))).alias("last_row"),
    ).withColumn("is_empty", F.col("cells") == 0)


def latest_period_sheet(cells: DataFrame, rules: StaffingRules = DEFAULT_RULES) -> DataFrame:
    """Per workbook, the latest month sheet (else the first with ``_``, else
    the first) with its period."""
    sheets = cells.select("path", "sheet", "sheet_index").distinct()
    order = sheet_rank_order("sheet", "sheet_index", rules.month_names)
    chosen = keep_first_ranked(sheets, "path", order)
    return chosen.select("path", "sheet", period_start(F.col("sheet"), rules.month_names).alias("period"))


# Header rows ------------------------------------------------------------------


def header_row_detection(cells: DataFrame) -> DataFrame:
    """Smallest row meeting each header rule, per sheet (NULL if none).

    ``budget``: within 200 rows, a cell equal to ``CECO`` and one containing
    ``NOMBRE MAESTRA``. ``title_map``: within 200 rows, a cell equal to
    ``CARGO`` and one containing ``FTE``. ``composition``: within 50 rows,
    the column-1 cell is text equal to ``CARGO``.
    """
    v = cell_text()
    flags = cells.groupBy("path", "sheet", "row").agg(
        F.bool_or(F.coalesce(v == "CECO", F.lit(False))).alias("_ceco"),
        F.bool_or(F.coalesce(v.contains("NOMBRE MAESTRA"), F.lit(False))).alias("_maestra"),
        F.bool_or(F.coalesce(v == "CARGO", F.lit(False))).alias("_cargo"),
        F.bool_or(F.coalesce(v.contains("FTE"), F.lit(False))).alias("_fte"),
        F.bool_or(
            F.coalesce((F.col("col") == 1) & (F.col("kind") == "text") & (v == "CARGO"), F.lit(False))
        ).alias("_comp"),
    )
    found = flags.groupBy("path", "sheet").agg(
        F.min(F.when(F.col("_ceco") & F.col("_maestra") & (F.col("row") < 200), F.col("row"))).alias("budget"),
        F.min(F.when(F.col("_cargo") & F.col("_fte") & (F.col("row") < 200), F.col("row"))).alias("title_map"),
        F.min(F.when(F.col("_comp") & (F.col("row") < 50), F.col("row"))).alias("composition"),
    )
    return found.select(
        "path",
        "sheet",
        F.explode(
            F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("header_row")) for r in
                      ("budget", "title_map", "composition")])
        ).alias("_r"),
    ).select("path", "sheet", "_r.rule", "_r.header_row")


@dataclass(frozen=True)
class SheetLayout:
    """Where a feed's table sits: files matching ``pattern``, the sheet named
    ``sheet`` (or the first sheet), with column names in ``header_row``."""

    feed: str
    pattern: str
    header_row: int
    sheet: str | None = None

    def selects(self) -> Column:
        on_sheet = (F.col("sheet") == self.sheet) if self.sheet is not None else (F.col("sheet_index") == 0)
        return name_matches(self.pattern) & on_sheet


# Fixed header layouts of the exports.
FIXED_LAYOUTS = (
    SheetLayout("roster", "GestionAsistencia*", 1, "Sheet1"),
    SheetLayout("title_map", "Agrupador 5*", 4, "AGRUPADOR"),
    SheetLayout("override_sheet", "Agrupador 5*", 3, "INCLS"),
    SheetLayout("hires", "Activos_inactivos*", 0),
    SheetLayout("terminations", "Copia_de_bajas*", 0),
    SheetLayout("hr_master", "Lista*Empleados_Talana*", 0),
    SheetLayout("leaves", "PermisosAsignados*", 0),
)


def with_layout(cells: DataFrame, layouts=FIXED_LAYOUTS) -> DataFrame:
    """Cells of the sheets some layout selects, with its feed and header row."""
    feed, header = None, None
    for layout in layouts:
        feed = (F.when(layout.selects(), F.lit(layout.feed)) if feed is None
                else feed.when(layout.selects(), F.lit(layout.feed)))
        header = (F.when(layout.selects(), F.lit(layout.header_row)) if header is None
                  else header.when(layout.selects(), F.lit(layout.header_row)))
    return cells.withColumns({"feed": feed, "header_row": header.cast("long")}).where(F.col("feed").isNotNull())


def header_cells(laid_out: DataFrame, clean=normalize_header) -> DataFrame:
    """Non-NULL cells of each sheet's header row as ``(path, sheet, col, header)``."""
    return (
        laid_out.where((F.col("row") == F.col("header_row")) & F.col("value").isNotNull())
        .select("feed", "path", "sheet", "col", clean(F.col("value")).alias("header"))
        .dropDuplicates(["path", "sheet", "col"])
    )


def promote_header_rows(cells: DataFrame, layouts=FIXED_LAYOUTS) -> DataFrame:
    """Named fields below each fixed header row: one row per data cell that
    has a header cell above it."""
    laid_out = with_layout(cells, layouts)
    headers = header_cells(laid_out).drop("feed")
    data = laid_out.where((F.col("row") > F.col("header_row")) & F.col("value").isNotNull()).select(
        "path", "sheet", "row", "col", "value"
    )
    return data.join(headers, ["path", "sheet", "col"]).select("path", "sheet", "row", "col", "header", "value")


# Columns ----------------------------------------------------------------------


@dataclass(frozen=True)
class FieldSpec:
    """How a feed field finds its column: an exact header name first, then
    substring tokens in priority order (leftmost column wins)."""

    field: str
    tokens: tuple[str, ...]
    exact: str | None = None


LEAVE_FIELDS = (
    FieldSpec("person_id", ("RUT", "RUN", "NATIONAL ID", "IDENTIFICADOR"), "RUT"),
    FieldSpec("leave_type", ("TIPO", "MOTIVO", "PERMISO", "AUSENCIA", "CLASE"), "TIPO PERMISO"),
    FieldSpec("start_date", ("INICIO", "DESDE", "START"), "FECHA INICIO"),
    FieldSpec("end_date", ("TERMINO", "HASTA", "FIN", "END"), "FECHA FIN"),
)
HR_MASTER_FIELDS = (
    FieldSpec("person_id", ("RUT", "RUN", "NATIONAL ID", "IDENTIFICADOR")),
    FieldSpec("title", ("CARGO", "PUESTO", "POSICION", "POSITION", "JOB")),
    FieldSpec("override_fte", ("FTE INCLUSION", "INCLUSION FTE", "INCLUSION")),
)
OVERRIDE_SHEET_FIELDS = (
    FieldSpec("person_id", ("IDENTIFICADOR", "RUT", "RUN"), "IDENTIFICADOR"),
    FieldSpec("override_fte", ("FTE INCLS", "INCLS", "FTE"), "FTE INCLS"),
)


def _priority(spec: FieldSpec, header: Column) -> Column:
    expr = F.when(header == spec.exact, F.lit(0)) if spec.exact else None
    for i, token in enumerate(spec.tokens, start=1):
        cond = header.contains(token)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def resolve_columns(headers: DataFrame, files: DataFrame, specs) -> DataFrame:
    """Which column supplies each field, per file: ``path, field, col, header``.

    ``headers`` has ``path, col, header``; ``files`` lists the paths to
    resolve, so files without a match still get rows with NULL ``col``.
    Each header gets its best priority per field, so no join with the token
    list is needed.
    """
    candidates = headers.select(
        "path",
        "col",
        "header",
        F.explode(
            F.array(*[F.struct(F.lit(s.field).alias("field"), _priority(s, F.col("header")).alias("priority"))
                      for s in specs])
        ).alias("_f"),
    ).where(F.col("_f.priority").isNotNull())
    best = candidates.groupBy("path", F.col("_f.field").alias("field")).agg(
        F.min(F.struct(F.col("_f.priority"), F.col("col"), F.col("header"))).alias("_b")
    )
    universe = files.select("path").distinct().select(
        "path", F.explode(F.array(*[F.lit(s.field) for s in specs])).alias("field")
    )
    return universe.join(best, ["path", "field"], "left").select(
        "path", "field", F.col("_b.col").alias("col"), F.col("_b.header").alias("header")
    )


def first_sheet_headers(cells: DataFrame, pattern: str, clean=cell_text) -> tuple[DataFrame, DataFrame]:
    """Row-0 headers of the first sheet of files matching ``pattern``, and the files."""
    files = cells.where(name_matches(pattern)).select("path").distinct()
    headers = cells.where(
        name_matches(pattern) & (F.col("sheet_index") == 0) & (F.col("row") == 0) & F.col("value").isNotNull()
    ).select("path", "col", clean(F.col("value")).alias("header")).dropDuplicates(["path", "col"])
    return headers, files


def resolve_leave_columns(cells: DataFrame) -> DataFrame:
    """Leave workbook columns for person, type, start and end."""
    headers, files = first_sheet_headers(cells, WORKBOOK_PATTERNS["leaves"])
    return resolve_columns(headers, files, LEAVE_FIELDS)


def resolve_hr_master_columns(cells: DataFrame) -> DataFrame:
    """HR master workbook columns for person ID, title and inclusion FTE."""
    headers, files = first_sheet_headers(cells, WORKBOOK_PATTERNS["hr_master"])
    return resolve_columns(headers, files, HR_MASTER_FIELDS)


# Schema checks ----------------------------------------------------------------


@dataclass(frozen=True)
class RequiredColumns:
    """Columns a feed cannot do without, and what a missing one means:
    ``error`` stops the run, ``empty`` makes the feed empty."""

    layout: SheetLayout
    names: tuple[str, ...]
    on_missing: str


REQUIRED_COLUMNS = (
    RequiredColumns(SheetLayout("roster", "GestionAsistencia*", 1, "Sheet1"), ("IDENTIFICADOR", "GRUPO"), "error"),
    RequiredColumns(
        SheetLayout("hires", "Activos_inactivos*", 0),
        ("CHILE RUN - ROL ÚNICO NACIONAL NATIONAL ID INFORMATION", "EMPLOYMENT DETAILS HIRE DATE"),
        "empty",
    ),
    RequiredColumns(
        SheetLayout("terminations", "Copia_de_bajas*", 0),
        ("CHILE RUN - ROL ÚNICO NACIONAL NATIONAL ID INFORMATION", "EMPLOYMENT DETAILS TERMINATION DATE"),
        "empty",
    ),
    RequiredColumns(
        SheetLayout("title_map", "Agrupador 5*", 4, "AGRUPADOR"), ("CARGO", "AGRUPA CARGO_2", "FTE TEORICO"), "error"
    ),
)


def feed_schema_violations(cells: DataFrame, required=REQUIRED_COLUMNS) -> DataFrame:
    """One row per file and required column its header row lacks:
    ``path, feed, missing_column, on_missing``. A missing sheet lacks all."""
    parts = []
    for req in required:
        lay = req.layout
        files = cells.where(name_matches(lay.pattern)).select("path").distinct()
        needed = files.select(
            "path", F.explode(F.array(*[F.lit(n) for n in req.names])).alias("missing_column")
        )
        present = cells.where(
            lay.selects() & (F.col("row") == lay.header_row) & F.col("value").isNotNull()
        ).select("path", normalize_header(F.col("value")).alias("missing_column"))
        parts.append(
            needed.join(present, ["path", "missing_column"], "left_anti").select(
                "path", F.lit(lay.feed).alias("feed"), "missing_column", F.lit(req.on_missing).alias("on_missing")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class SchemaError(ValueError):
    """A chosen workbook lacks a column its feed cannot do without."""


def enforce_schema(violations: DataFrame, chosen_paths: DataFrame) -> DataFrame:
    """Stop on an ``error`` violation of a chosen file; return the feeds that
    must be treated as empty (``feed, path``)."""
    relevant = violations.join(chosen_paths.select("path"), "path", "left_semi")
    errors = relevant.where(F.col("on_missing") == "error").limit(20).collect()
    if errors:
        listed = ", ".join(f"{r.path}: {r.missing_column}" for r in errors)
        raise SchemaError(f"required columns missing: {listed}")
    return relevant.where(F.col("on_missing") == "empty").select("feed", "path").distinct()


# Sheet readers ----------------------------------------------------------------


class LayoutError(ValueError):
    """A workbook lacks the sheet, header or column a reader needs."""


def _fail_if_any(df: DataFrame, message: str) -> None:
    bad = [r[0] for r in df.limit(20).collect()]
    if bad:
        raise LayoutError(f"{message}: {', '.join(map(str, bad))}")


def composition_from_cells(cells: DataFrame, rules: StaffingRules = DEFAULT_RULES, check: bool = True) -> DataFrame:
    """FTE factor per title group from the ``COMPOSICION FTE`` sheet of each
    budget workbook, below the first row (within 50) whose column-1 cell is
    the text ``CARGO``. Fails if a workbook lacks the sheet or the header."""
    files = cells.where(name_matches(WORKBOOK_PATTERNS["budget"])).select("path").distinct()
    sheet = cells.where(name_matches(WORKBOOK_PATTERNS["budget"]) & (F.col("sheet") == "COMPOSICION FTE"))
    header = sheet.where(
        (F.col("col") == 1) & (F.col("kind") == "text") & (cell_text() == "CARGO") & (F.col("row") < 50)
    ).groupBy("path").agg(F.min("row").alias("header_row"))
    if check:
        _fail_if_any(files.join(header, "path", "left_anti"), "no COMPOSICION FTE sheet or CARGO header in")
    below = sheet.join(header, "path").where(F.col("row") > F.col("header_row"))
    rows = below.groupBy("path", "row").agg(
        F.max(F.when(F.col("col") == 0, F.col("value"))).alias("_factor"),
        F.max(F.when(F.col("col") == 1, F.col("value"))).alias("_group"),
    ).select(
        "path", "row",
        normalize_text(F.col("_group")).alias("title_group"),
        to_number(F.col("_factor")).alias("group_fte"),
    ).where(
        F.col("group_fte").isNotNull() & (F.col("title_group") != "")
        & ~F.col("title_group").isin(*rules.composition_labels)
    )
    return keep_last(rows, ["path", "title_group"], order="row").select("path", "title_group", "group_fte")


def override_sheet_from_cells(cells: DataFrame, check: bool = True) -> DataFrame:
    """Inclusion FTE overrides from the ``INCLS`` sheet of title-map
    workbooks (header row 3), last row per person winning. Fails if a
    workbook lacks the ID or FTE column."""
    layout = SheetLayout("override_sheet", WORKBOOK_PATTERNS["title_map"], 3, "INCLS")
    sheet = cells.where(layout.selects())
    files = cells.where(name_matches(layout.pattern)).select("path").distinct()
    headers = sheet.where((F.col("row") == layout.header_row) & F.col("value").isNotNull()).select(
        "path", "col", normalize_header(F.col("value")).alias("header")
    ).dropDuplicates(["path", "col"])
    resolved = resolve_columns(headers, files, OVERRIDE_SHEET_FIELDS)
    if check:
        _fail_if_any(resolved.where(F.col("col").isNull()).select(F.concat_ws(" ", "path", "field")),
                     "INCLS column missing")
    picked = sheet.where(F.col("row") > layout.header_row).join(
        resolved.where(F.col("col").isNotNull()).select("path", "col", "field"), ["path", "col"]
    )
    rows = picked.groupBy("path", "row").agg(
        F.max(F.when(F.col("field") == "person_id", F.col("value"))).alias("_id"),
        F.max(F.when(F.col("field") == "override_fte", F.col("value"))).alias("_fte"),
    ).select(
        "path", "row", normalize_id(F.col("_id")).alias("person_id"), to_number(F.col("_fte")).alias("override_fte")
    ).where(F.col("override_fte").isNotNull())
    return keep_last(rows, ["path", "person_id"], order="row").select("path", "person_id", "override_fte")


# Export folder ----------------------------------------------------------------


def latest_export_files(listing: DataFrame, folder: str, patterns=EXPORT_PATTERNS, check: bool = True) -> DataFrame:
    """Newest file per feed among files directly in ``folder``.

    ``listing`` has ``path, modified_at``. Ties on time go to the greatest
    path. Files in subfolders or elsewhere don't count. Fails if a feed has no file.
    """
    # The listing may name the store that holds the files where the folder doesn't, or the other way round.
    store = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"
    parent = F.regexp_extract(F.regexp_replace("path", store, ""), r"^(.*/)[^/]*$", 1)
    in_folder = listing.where(parent == re.sub(store, "", folder).rstrip("/") + "/")
    feed = None
    for name, pattern in patterns.items():
        cond = name_matches(pattern)
        feed = F.when(cond, F.lit(name)) if feed is None else feed.when(cond, F.lit(name))
    candidates = in_folder.withColumn("feed", feed).where(F.col("feed").isNotNull())
    newest = keep_first_ranked(candidates, "feed", [F.col("modified_at").desc(), F.col("path").desc()])
    result = newest.select("feed", "path", "modified_at")
    if check:
        found = {r.feed for r in result.select("feed").collect()}
        missing = sorted(set(patterns) - found)
        if missing:
            raise FileNotFoundError(f"no export file for feed(s): {', '.join(missing)}")
    return result


def export_changes(cells: DataFrame, patterns=WORKBOOK_PATTERNS) -> DataFrame:
    """Rows kept, added and removed in each sheet since the feed's workbook before it.

    Rows are equal if they hold the same values in the same columns, wherever
    they stand; a row that repeats is kept as often as both workbooks have it. Every
    row is counted for its own workbook and for the next one, where the two counts meet.
    """
    feed = F.coalesce(*(F.when(name_matches(pattern), F.lit(name)) for name, pattern in patterns.items()))
    files = cells.select("path").distinct().withColumn("feed", feed).where("feed is not null")
    by = Window.partitionBy("feed").orderBy("path")
    files = files.select("path", F.lag("path").over(by).alias("previous_path"), F.lead("path").over(by).alias("next_path"))

    filled = F.when(F.col("value").isNotNull(), F.struct("col", "value"))
    rows = cells.groupBy("path", "sheet", "row").agg(F.sort_array(F.collect_set(filled)).alias("values"))
    # Rows without values only say that the sheet is there.
    rows = rows.select("path", "sheet", F.sha2(F.to_json("values"), 256).alias("content"), (F.size("values") > 0).cast("long").alias("n"))
    rows = rows.groupBy("path", "sheet", "content").agg(F.sum("n").alias("n")).join(files, "path")
    none = F.lit(0).cast("long")
    sides = F.array(
        F.struct(F.when(F.col("previous_path").isNotNull(), F.col("path")).alias("of"), F.col("n").alias("now"), none.alias("before")),
        F.struct(F.col("next_path").alias("of"), none.alias("now"), F.col("n").alias("before")),
    )
    both = rows.select("sheet", "content", F.inline(sides)).where("of is not null").groupBy("of", "sheet", "content")
    both = both.agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    totals = both.groupBy(F.col("of").alias("path"), "sheet").agg(
        F.sum("before").alias("rows_before"), F.sum("now").alias("rows_now"), F.sum(F.least("now", "before")).alias("kept")
    )
    return totals.join(files, "path").select(
        "path", "previous_path", "sheet", "rows_before", "rows_now", "kept",
        (F.col("rows_now") - F.col("kept")).alias("added"), (F.col("rows_before") - F.col("kept")).alias("removed"),
    )
