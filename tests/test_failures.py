"""Jobs that must stop instead of returning rows."""

import datetime as dt

import pytest

from staffgap.sources import cells as cell_ops

CELL_SCHEMA = "path string, sheet string, sheet_index int, row long, col int, kind string, value string"


def cells_df(spark, rows):
    return spark.createDataFrame(rows, CELL_SCHEMA)


def test_missing_export_feed_fails(spark):
    listing = spark.createDataFrame(
        [("/in/GestionAsistencia_1.xlsx", dt.datetime(2026, 1, 1)), ("/in/~$Copia_de_bajas_1.xlsx", dt.datetime(2026, 1, 1))],
        "path string, modified_at timestamp",
    )
    with pytest.raises(FileNotFoundError, match="terminations"):
        cell_ops.latest_export_files(listing, "/in")


def test_exports_in_other_folders_do_not_count(spark):
    names = ["GestionAsistencia", "Copia_de_bajas", "Activos_inactivos", "Lista_Empleados_Talana",
             "PermisosAsignados", "00 - FTE AUTORIZADO", "Agrupador 5"]
    rows = [(f"file:/{folder}/{n}.xlsx", dt.datetime(2026, 1, 1)) for n in names for folder in ("hr/in/old", "hr/up", "x")]
    listing = spark.createDataFrame(rows, "path string, modified_at timestamp")
    with pytest.raises(FileNotFoundError):
        cell_ops.latest_export_files(listing, "/hr/in")
    assert cell_ops.latest_export_files(listing, "/hr/up/").count() == 7


def test_latest_export_file_ties_and_subfolders(spark):
    t = dt.datetime(2026, 1, 1)
    names = ["GestionAsistencia", "Copia_de_bajas", "Activos_inactivos", "Lista_Empleados_Talana",
             "PermisosAsignados", "00 - FTE AUTORIZADO", "Agrupador 5"]
    rows = [(f"/in/{n}_a.xlsx", t) for n in names] + [
        ("/in/GestionAsistencia_b.xlsx", t),            # same time, greater path wins
        ("/in/old/GestionAsistencia_z.xlsx", dt.datetime(2027, 1, 1)),  # subfolder ignored
        ("/in/GestionAsistencia_c.csv", dt.datetime(2027, 1, 1)),       # not a workbook
        ("/in/GestionAsistencia_d.xls", dt.datetime(2026, 6, 1)),       # old format still matches
    ]
    listing = spark.createDataFrame(rows, "path string, modified_at timestamp")
    chosen = {r.feed: r.path for r in cell_ops.latest_export_files(listing, "/in").collect()}
    assert chosen["roster"] == "/in/GestionAsistencia_d.xls"
    assert len(chosen) == 7


def test_composition_sheet_missing_fails(spark):
    cells = cells_df(spark, [("/in/00 - FTE AUTORIZADO_1.xlsx", "ENERO_26", 0, 0, 0, "text", "CECO")])
    with pytest.raises(cell_ops.LayoutError):
        cell_ops.composition_from_cells(cells).collect()


def test_override_sheet_missing_column_fails(spark):
    cells = cells_df(spark, [("/in/Agrupador 5_1.xlsx", "INCLS", 1, 3, 0, "text", "Identificador")])
    with pytest.raises(cell_ops.LayoutError):
        cell_ops.override_sheet_from_cells(cells).collect()


def test_schema_violation_stops_chosen_file_only(spark):
    cells = cells_df(spark, [
        ("/in/GestionAsistencia_1.xlsx", "Sheet1", 0, 1, 0, "text", "Identificador"),
        ("/in/Activos_inactivos_1.xlsx", "Reporte", 0, 0, 0, "text", "CHILE RUN - ROL ÚNICO NACIONAL NATIONAL ID INFORMATION"),
    ])
    violations = cell_ops.feed_schema_violations(cells)
    missing = {(r.feed, r.missing_column) for r in violations.collect()}
    assert ("roster", "GRUPO") in missing and ("hires", "EMPLOYMENT DETAILS HIRE DATE") in missing
    hires_only = spark.createDataFrame([("/in/Activos_inactivos_1.xlsx",)], "path string")
    empty = cell_ops.enforce_schema(violations, hires_only).collect()
    assert [(r.feed, r.path) for r in empty] == [("hires", "/in/Activos_inactivos_1.xlsx")]
    roster = spark.createDataFrame([("/in/GestionAsistencia_1.xlsx",)], "path string")
    with pytest.raises(cell_ops.SchemaError, match="GRUPO"):
        cell_ops.enforce_schema(violations, roster)
