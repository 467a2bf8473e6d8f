"""From HR workbook exports to the raw feed tables.

The newest workbook of each feed is decoded on executors into the cell table,
which is written once. A first pass over it finds each feed's sheet, header
row and columns; few enough to plan with, they say which cells make up which
column of a feed, however the export names and orders them. The raw tables
have the same columns as the Parquet exports, so the same cleaners and report
run on them. The roster keeps all other columns that its sheet has.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffgap.config import StaffingRules
from staffgap.functions.text import fold_accents
from staffgap.sources import cells as cell_ops
from staffgap.sources.cells import FieldSpec, name_matches
from staffgap.sources.tables import RawFeeds
from staffgap.sources.workbook import decode_files, export_listing
from staffgap.sources.workspace import write_once

DEFAULT_RULES = StaffingRules()

# Cell texts that mean a missing value, as spreadsheet readers commonly take them.
MISSING_VALUES = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

HIRE_ID = "CHILE RUN - ROL ÚNICO NACIONAL NATIONAL ID INFORMATION"

# Raw columns of each feed and the header that supplies them.
ROSTER_COLUMNS = (
    FieldSpec("identificador", (), "IDENTIFICADOR"),
    FieldSpec("grupo", (), "GRUPO"),
    FieldSpec("cargo", ("CARGO", "PUESTO", "POSICION", "POSITION", "JOB"), "CARGO"),
)
HIRE_COLUMNS = (FieldSpec("chile_run", (), HIRE_ID), FieldSpec("hire_date", (), "EMPLOYMENT DETAILS HIRE DATE"))
TERMINATION_COLUMNS = (
    FieldSpec("chile_run", (), HIRE_ID),
    FieldSpec("termination_date", (), "EMPLOYMENT DETAILS TERMINATION DATE"),
)
HR_MASTER_COLUMNS = (
    FieldSpec("rut", ("RUT", "RUN", "NATIONAL ID", "IDENTIFICADOR")),
    FieldSpec("cargo", ("CARGO", "PUESTO", "POSICION", "POSITION", "JOB")),
    FieldSpec("fte_inclusion", ("FTE INCLUSION", "INCLUSION FTE", "INCLUSION")),
)
# Overrides need an ID column by another name than the titles do.
OVERRIDE_COLUMNS = (FieldSpec("rut", ("RUT", "RUN", "NATIONAL ID")), HR_MASTER_COLUMNS[2])
LEAVE_COLUMNS = (
    FieldSpec("rut", ("RUT", "RUN", "NATIONAL ID", "IDENTIFICADOR"), "RUT"),
    FieldSpec("tipo_permiso", ("TIPO", "MOTIVO", "PERMISO", "AUSENCIA", "CLASE"), "TIPO PERMISO"),
    FieldSpec("fecha_inicio", ("INICIO", "DESDE", "START"), "FECHA INICIO"),
    FieldSpec("fecha_fin", ("TERMINO", "HASTA", "FIN", "END"), "FECHA FIN"),
)
BUDGET_COLUMNS = (
    FieldSpec("ceco", (), "CECO"), FieldSpec("nombre_maestra", (), "NOMBRE MAESTRA"), FieldSpec("fte_aut", (), "FTE AUT"),
)
TITLE_MAP_COLUMNS = (
    FieldSpec("cargo", (), "CARGO"), FieldSpec("agrupa_cargo_2", (), "AGRUPA CARGO_2"),
    FieldSpec("fte_teorico", (), "FTE TEORICO"),
)


@dataclass(frozen=True)
class Sheet:
    """Where a feed's table stands: workbook, sheet, header row, and the
    header of each column in use (None for a column without one)."""

    path: str
    sheet: str | None
    header_row: int | None
    headers: dict[int, str | None]

    def column(self, spec: FieldSpec) -> int | None:
        """The column with the exact name, else the leftmost with the first token that any holds."""
        named = sorted((col, header) for col, header in self.headers.items() if header)
        for token in (None, *spec.tokens):
            for col, header in named:
                if header == spec.exact if token is None else token in header:
                    return col
        return None


@dataclass(frozen=True)
class WorkbookFeeds:
    """Raw feeds of the newest workbooks, the path each feed comes from and
    those that are empty because their export lacks a column."""

    raw: RawFeeds
    paths: dict[str, str]
    empty: frozenset[str]


def newest_workbooks(cells: DataFrame) -> dict[str, str]:
    """The greatest path of each feed's workbooks. Fails if a feed has none."""
    patterns = cell_ops.WORKBOOK_PATTERNS
    found = cells.agg(*(F.max(F.when(name_matches(p), F.col("path"))).alias(feed) for feed, p in patterns.items())).first().asDict()
    if missing := sorted(feed for feed, path in found.items() if path is None):
        raise FileNotFoundError(f"no workbook for feed(s): {', '.join(missing)}")
    return found


def _locate(cells: DataFrame, paths: dict[str, str], rules: StaffingRules) -> dict[str, Sheet]:
    """The sheet, header row and headers of every feed's table, by one row for each column."""
    budget = cells.where(F.col("path") == paths["budget"])
    month = cell_ops.latest_period_sheet(budget, rules).select("sheet")
    detected = cell_ops.header_row_detection(budget)
    fixed = {layout.feed: layout for layout in cell_ops.FIXED_LAYOUTS if layout.feed in paths}
    starts = [
        cells.where((F.col("path") == paths[feed]) & layout.selects()).select(
            F.lit(feed).alias("feed"), "path", "sheet", F.lit(layout.header_row).cast("long").alias("header_row")
        ).distinct()
        for feed, layout in fixed.items()
    ] + [
        detected.where("rule = 'budget'").join(month, "sheet", "left_semi").select(F.lit("budget").alias("feed"), "path", "sheet", "header_row"),
        detected.where("rule = 'composition' and sheet = 'COMPOSICION FTE'").select(F.lit("composition").alias("feed"), "path", "sheet", "header_row"),
    ]
    tables = starts[0]
    for start in starts[1:]:
        tables = tables.unionByName(start)
    at_header = F.max(F.when(F.col("row") == F.col("header_row"), cell_ops.normalize_header(F.col("value")))).alias("header")
    columns = cells.join(tables, ["path", "sheet"]).where("row >= header_row and value is not null").groupBy("feed", "sheet", "header_row", "col").agg(at_header)
    sheets = {feed: Sheet(path, None, None, {}) for feed, path in ({**paths, "composition": paths["budget"]}).items()}
    for x in columns.collect():
        known = sheets[x["feed"]]
        sheets[x["feed"]] = Sheet(known.path, x["sheet"], x["header_row"], {**known.headers, x["col"]: x["header"]})
    return sheets


def _table(cells: DataFrame, at: Sheet, columns: dict[str, int | None]) -> DataFrame:
    """Rows below the header, with the named columns and ``source_row``."""
    rows = cells.where((F.col("path") == at.path) & (F.col("sheet") == at.sheet) & (F.col("row") > F.lit(at.header_row)))
    value = lambda col: F.lit(None).cast("string") if col is None else F.max(F.when(F.col("col") == col, F.col("value")))
    # Every row with a cell is a row, even if none of its cells is in a needed column.
    return rows.groupBy(F.col("row").alias("source_row")).agg(*(value(col).alias(name) for name, col in columns.items()))


def other_columns(at: Sheet, used: dict[str, int | None]) -> dict[str, int]:
    """Names for the columns that no field uses: the header in plain lower-case
    letters, ``column_5`` for a column without one, and a number where names repeat."""
    names: dict[str, int] = {}
    for col, header in sorted(at.headers.items()):
        if col in used.values():
            continue
        name = re.sub("[^a-z0-9]+", "_", fold_accents(header or "").lower()).strip("_") or f"column_{col}"
        repeats = [f"{name}_{k}" for k in range(2, len(names) + 3)]
        names[next(x for x in (name, *repeats) if x not in names and x not in used and x != "source_row")] = col
    return names


def workbook_feeds(cells: DataFrame, rules: StaffingRules = DEFAULT_RULES) -> WorkbookFeeds:
    """Raw feed tables from the newest workbook of each feed in ``cells``.

    A missing workbook, sheet, header row or needed column stops the run. Only
    hires, terminations, overrides and leaves come out empty instead where their
    export lacks a column. Texts such as ``N/A`` count as missing values.
    """
    paths = newest_workbooks(cells)
    missing = (F.col("kind") == "text") & F.col("value").isin(*MISSING_VALUES)
    chosen = cells.where(F.col("path").isin(*paths.values())).withColumn("value", F.when(~missing, F.col("value")))
    cells = write_once(chosen, "workbook-cells")
    sheets, empty = _locate(cells, paths, rules), set()
    if sheets["budget"].header_row is None:
        raise cell_ops.LayoutError(f"no CECO / NOMBRE MAESTRA header in {paths['budget']}")

    def read(feed: str, specs, needed: tuple[str, ...] | None = None, or_empty: bool = False, keep_others: bool = False) -> DataFrame:
        at = sheets[feed]
        columns = {spec.field: at.column(spec) for spec in specs}
        lacking = [name for name, col in columns.items() if col is None and (needed is None or name in needed)]
        if lacking and not or_empty:
            raise cell_ops.SchemaError(f"required columns missing: {at.path}: {', '.join(lacking)}")
        if lacking:
            empty.add(feed)
            return _table(cells.where(F.lit(False)), at, columns)
        return _table(cells, at, columns | (other_columns(at, columns) if keep_others else {}))

    master = sheets["hr_master"]
    override_columns = [master.column(spec) for spec in OVERRIDE_COLUMNS]
    hr_master = read("hr_master", HR_MASTER_COLUMNS, needed=("rut", "cargo"))
    if None in override_columns:
        empty.add("overrides")
        hr_master = hr_master.withColumn("fte_inclusion", F.lit(None).cast("string"))
    raw = RawFeeds(
        roster=read("roster", ROSTER_COLUMNS, needed=("identificador", "grupo"), keep_others=True),
        hr_master=hr_master,
        hires=read("hires", HIRE_COLUMNS, or_empty=True),
        terminations=read("terminations", TERMINATION_COLUMNS, or_empty=True),
        leaves=read("leaves", LEAVE_COLUMNS, or_empty=True),
        budget=read("budget", BUDGET_COLUMNS).withColumn("sheet_name", F.lit(sheets["budget"].sheet)),
        title_map=read("title_map", TITLE_MAP_COLUMNS),
        composition=_table(cells, sheets["composition"], {"factor": 0, "cargo_grupo": 1}),
    )
    if sheets["composition"].header_row is None:
        raise cell_ops.LayoutError(f"no COMPOSICION FTE sheet with a CARGO header in {paths['budget']}")
    sources = {feed: at.path for feed, at in sheets.items() if feed != "hr_master"}
    return WorkbookFeeds(raw, {**sources, "titles": master.path, "overrides": master.path}, frozenset(empty))


def chosen_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Cells of the newest workbook of each feed in the export folder, each decoded once.

    Fails if a feed has no workbook. Only the chosen paths (one per feed) reach the driver.
    """
    chosen = cell_ops.latest_export_files(export_listing(spark, folder), folder)
    return write_once(decode_files(spark, [r.path for r in chosen.select("path").collect()]), "decoded-workbooks")


# The alternative title-map reader: header row detected (a cell equal to
# CARGO and one containing FTE), columns matched by tokens.
LENIENT_TITLE_MAP_COLUMNS = (
    FieldSpec("cargo", ("CARGO",), "CARGO"),
    FieldSpec("agrupa_cargo_2", ("AGRUPA CARGO",)),
    FieldSpec("fte_teorico", ("FTE TEORICO", "FTE TEORI", "FTE")),
)


def lenient_title_map_rows(cells: DataFrame) -> DataFrame:
    """Raw title-map rows of each ``AGRUPADOR`` sheet below its detected
    header. Fails if a sheet has no header or lacks a column."""
    sheet = cells.where(name_matches(cell_ops.WORKBOOK_PATTERNS["title_map"]) & (F.col("sheet") == "AGRUPADOR"))
    detected = cell_ops.header_row_detection(sheet).where(F.col("rule") == "title_map")
    missing = detected.where(F.col("header_row").isNull()).limit(20).collect()
    if missing:
        raise cell_ops.LayoutError("no CARGO / FTE header in " + ", ".join(r.path for r in missing))
    laid = sheet.join(detected.select("path", "sheet", "header_row"), ["path", "sheet"])
    headers = laid.where("row = header_row and value is not null").select(
        "path", "col", cell_ops.normalize_header(F.col("value")).alias("header")
    ).dropDuplicates(["path", "col"])
    columns = cell_ops.resolve_columns(headers, detected.select("path"), LENIENT_TITLE_MAP_COLUMNS).select("path", "col", "field")
    data = laid.where("row > header_row").join(columns, ["path", "col"], "left")
    fields = [F.max(F.when(F.col("field") == s.field, F.col("value"))).alias(s.field) for s in LENIENT_TITLE_MAP_COLUMNS]
    return data.groupBy("path", F.col("row").alias("source_row")).agg(*fields)
