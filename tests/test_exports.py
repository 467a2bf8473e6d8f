"""The daily report run straight from workbook exports."""

import datetime as dt
import os
import tempfile
import time

import pytest

from staffgap.plans import report
from staffgap.plans.daily import clean_feeds
from staffgap.sources.cells import LayoutError, SchemaError
from staffgap.sources.exports import workbook_feeds
from staffgap.sources.workbook import decode_workbooks
from tests.fixtures import GOLDEN
from tests.test_report import summary_rows
from tests.workbook_files import write_workbook


def _text_rows(header_row, headers, rows):
    cells = [(header_row, c, "text", h) for c, h in enumerate(headers)]
    for i, row in enumerate(rows, start=header_row + 1):
        for c, v in enumerate(row):
            if v is not None:
                cells.append((i, c, "number" if isinstance(v, (int, float)) else "text", str(v)))
    return cells


def golden_workbooks(folder, budget_banner=True):
    """The golden feeds written as the seven workbook exports (made up for the test)."""
    roster = [(r[1], r[2], r[3], r[5], r[6]) for r in GOLDEN["staff_roster"]]
    write_workbook(os.path.join(folder, "GestionAsistencia_20260205.xlsx"), [
        ("Sheet1", [(0, 0, "text", "Reporte de asistencia")] +
         _text_rows(1, ["Identificador", "Nombre", "Grupo", "Tipo", "Turno"], roster)),
        ("Hoja2", []),
    ])
    hr = [(r[1], r[2], r[3], r[4]) for r in GOLDEN["hr_master"]]
    write_workbook(os.path.join(folder, "Lista_de_Empleados_Talana_20260205.xlsx"), [
        ("Empleados", _text_rows(0, ["RUT", "Nombre", "Cargo", "FTE INCLUSION"], hr)),
    ])
    hires = [("1008-8", "2023-03-01"), ("1008-8", "2025-06-01")]
    write_workbook(os.path.join(folder, "Activos_inactivos_20260205.xlsx"), [
        ("Reporte", [(0, 0, "text", "Chile RUN - Rol Único Nacional National ID Information"),
                     (0, 1, "text", "Employment Details Hire Date")] +
         [(i + 1, 0, "text", h[0]) for i, h in enumerate(hires)] +
         [(i + 1, 1, "date", h[1]) for i, h in enumerate(hires)]),
    ])
    write_workbook(os.path.join(folder, "Copia_de_bajas_20260205.xlsx"), [
        ("Reporte", [(0, 0, "text", "Chile RUN - Rol Único Nacional National ID Information"),
                     (0, 1, "text", "Employment Details Termination Date"),
                     (1, 0, "text", "1008-8"), (1, 1, "date", "2024-01-31")]),
    ])
    leaves = [(r[1], r[2], r[3], r[4]) for r in GOLDEN["leave_records"]]
    write_workbook(os.path.join(folder, "PermisosAsignados_20260205.xlsx"), [
        ("Permisos", _text_rows(0, ["RUT", "TIPO PERMISO", "FECHA INICIO", "FECHA FIN", "Tienda"], leaves)),
    ])
    month = {}
    for r in GOLDEN["budget_monthly"]:
        month.setdefault(r[1], []).append((r[2], r[3], float(r[4])))
    banner = [(0, 0, "text", "FTE AUTORIZADO POR TIENDA"), (1, 0, "text", "Periodo")] if budget_banner else []
    sheets = [("RESUMEN", [(0, 0, "text", "ver hojas")])]
    for name in ("DICIEMBRE_25", "FEBRERO_26", "ENERO_26"):
        sheets.append((name, banner + _text_rows(2, ["CECO", "Nombre Maestra", "FTE AUT"], month[name])))
    sheets.append(("COMPOSICION FTE", [(2, 0, "text", "Factor"), (2, 1, "text", "CARGO")] + [
        (3 + i, c, kind, v) for i, r in enumerate(GOLDEN["fte_composition"])
        for c, kind, v in ((0, "number", r[1]), (1, "text", r[2]))]))
    write_workbook(os.path.join(folder, "00 - FTE AUTORIZADO_20260205.xlsx"), sheets)
    titles = [(r[1], r[2], r[3]) for r in GOLDEN["title_map"]]
    write_workbook(os.path.join(folder, "Agrupador 5_20260205.xlsx"), [
        ("AGRUPADOR", [(0, 0, "text", "Agrupador de cargos")] +
         _text_rows(4, ["CARGO", "AGRUPA CARGO_2", "FTE TEORICO"], titles)),
        ("INCLS", []),
    ])


def test_golden_report_from_workbooks(spark, tmp_path):
    folder = tempfile.mkdtemp(prefix="staffgap-exports-")
    golden_workbooks(folder)
    # An older roster export with other content must be ignored.
    old = os.path.join(folder, "GestionAsistencia_20240101.xlsx")
    write_workbook(old, [("Sheet1", _text_rows(1, ["Identificador", "Grupo"], [("9.999-9", "Oxxo Ñuñoa")]))])
    past = time.time() - 86400 * 400
    os.utime(old, (past, past))
    summary = report.run_daily_report_from_workbooks(spark, folder, output=str(tmp_path / "out"),
                                                     show_diagnostics=False)
    assert summary_rows(summary) == {
        "50A01": ("ÑUÑOA", 5, 5.0, 2.65, -2.35),
        "50B02": ("PLAZA–ITALIA", 3, 3.5, 4.0, 0.5),
    }
    detail = spark.read.parquet(str(tmp_path / "out" / "person_detail"))
    assert detail.count() == 10


def feeds_of(spark, folder):
    """Clean feeds of the workbooks in ``folder``, and those that are empty for want of a column."""
    found = workbook_feeds(decode_workbooks(spark, folder))
    return clean_feeds(found.raw), found.empty


def changed_workbook(name, sheet, row, headers, values):
    """The made-up workbooks, with a newer one of that name."""
    folder = tempfile.mkdtemp(prefix="staffgap-exports-")
    golden_workbooks(folder)
    write_workbook(os.path.join(folder, name), [(sheet, _text_rows(row, headers, values))])
    return folder


HIRE_ID = "Chile RUN - Rol Único Nacional National ID Information"


# Exports that lack a column, and the feeds that are then empty.
@pytest.mark.parametrize("name, headers, values, empty", [
    ("Activos_inactivos_9.xlsx", [HIRE_ID, "Hire date"], ("1-1", "2025-01-01"), {"hires"}),
    ("Copia_de_bajas_9.xlsx", ["RUN", "Employment Details Termination Date"], ("1-1", "2025-01-01"), {"terminations"}),
    ("PermisosAsignados_9.xlsx", ["RUT", "Motivo", "Desde"], ("1-1", "Licencia", "01/01/2026"), {"leaves"}),
    ("Lista_de_Empleados_Talana_9.xlsx", ["RUT", "Cargo"], ("1-1", "Full"), {"overrides"}),
    ("Lista_de_Empleados_Talana_9.xlsx", ["Identificador", "Cargo", "FTE inclusion"], ("1-1", "Full", 1), {"overrides"}),
])
def test_feeds_that_may_lack_a_column_are_empty(spark, name, headers, values, empty):
    feeds, found = feeds_of(spark, changed_workbook(name, "Hoja1", 0, headers, [values]))
    assert found == empty
    counts = {feed: table.count() for feed, table in vars(feeds).items()}
    assert {feed for feed, rows in counts.items() if not rows} == empty


@pytest.mark.parametrize("name, sheet, row, headers", [
    ("GestionAsistencia_9.xlsx", "Sheet1", 1, ["Identificador", "Tienda"]),
    ("GestionAsistencia_9.xlsx", "Hoja1", 1, ["Identificador", "Grupo"]),
    ("Agrupador 5_9.xlsx", "AGRUPADOR", 4, ["Cargo", "Agrupa Cargo_2"]),
    ("Lista_de_Empleados_Talana_9.xlsx", "Hoja1", 0, ["RUT", "FTE inclusion"]),
])
def test_feeds_that_need_a_column_fail_without_it(spark, name, sheet, row, headers):
    with pytest.raises(SchemaError):
        feeds_of(spark, changed_workbook(name, sheet, row, headers, [("1-1", "x")]))


def test_budget_without_composition_sheet_fails(spark):
    folder = changed_workbook("00 - FTE AUTORIZADO_9.xlsx", "MARZO_26", 2, ["CECO", "Nombre Maestra", "FTE AUT"], [("50A01", "Sur", 1)])
    with pytest.raises(LayoutError, match="COMPOSICION"):
        feeds_of(spark, folder)


def test_missing_workbook_fails(spark):
    folder = tempfile.mkdtemp(prefix="staffgap-exports-")
    write_workbook(os.path.join(folder, "GestionAsistencia_1.xlsx"), [("Sheet1", _text_rows(1, ["Identificador", "Grupo"], []))])
    with pytest.raises(FileNotFoundError, match="budget"):
        feeds_of(spark, folder)


def test_roster_keeps_its_columns_and_reads_missing_values(spark):
    headers = ["Identificador", "Grupo", "Puesto", "Title", "Fecha de Ingreso", "Ñ", "ñ", "weight", None]
    rows = [("1-1", "Sur", "Cajero", "N/A", "2025", "a", "b", "c", "d"), ("2-2", "NULL", "#N/A", "x", "nan", None, None, None, None), ("N/A", None)]
    feeds, _ = feeds_of(spark, changed_workbook("GestionAsistencia_9.xlsx", "Sheet1", 1, headers, rows))
    found = {r["person_id"]: r.asDict() for r in feeds.roster.drop("source_row", "store_label").collect()}
    names = ("person_id", "store_key", "roster_title", "roster_roster_title", "fecha_de_ingreso", "n", "n_2", "roster_weight", "column_8")
    assert set(found) == {"11", "22", ""}
    assert tuple(found["11"]) == names
    assert tuple(found["11"].values()) == ("11", "SUR", "CAJERO", None, "2025", "a", "b", "c", "d")
    assert tuple(found["22"].values()) == ("22", "", "", "x", None, None, None, None, None)


def test_budget_sheet_without_header_fails(spark, tmp_path):
    folder = tempfile.mkdtemp(prefix="staffgap-exports-")
    golden_workbooks(folder)
    write_workbook(os.path.join(folder, "00 - FTE AUTORIZADO_20260206.xlsx"), [
        ("MARZO_26", [(0, 0, "text", "sin tabla")]),
    ])
    with pytest.raises(LayoutError):
        report.run_daily_report_from_workbooks(spark, folder, output=str(tmp_path / "o"), show_diagnostics=False)


@pytest.mark.parametrize("name, sheet, row, header", [
    ("00 - FTE AUTORIZADO_20260206.xlsx", "MARZO_26", 2, ["CECO", "Nombre Maestra", "Zona"]),
    ("Lista_Empleados_Talana_20260206.xlsx", "Hoja1", 0, ["RUT", "Nombre"]),
])
def test_missing_required_column_fails(spark, tmp_path, name, sheet, row, header):
    folder = tempfile.mkdtemp(prefix="staffgap-exports-")
    golden_workbooks(folder)
    write_workbook(os.path.join(folder, name), [(sheet, _text_rows(row, header, [("50A01", "Oxxo Ñuñoa", "x")[: len(header)]]))])
    with pytest.raises(SchemaError):
        report.run_daily_report_from_workbooks(spark, folder, output=str(tmp_path / "o"), show_diagnostics=False)


def test_leaves_without_an_end_column_count_as_none(spark, tmp_path):
    folder = tempfile.mkdtemp(prefix="staffgap-exports-")
    golden_workbooks(folder)
    write_workbook(os.path.join(folder, "PermisosAsignados_20260206.xlsx"), [
        ("Hoja1", _text_rows(0, ["RUT", "Tipo Permiso", "Fecha Inicio"], [("1003-3", "Licencia", "01/01/2026")]))])
    summary = report.run_daily_report_from_workbooks(spark, folder, output=str(tmp_path / "o"), show_diagnostics=False)
    assert summary_rows(summary)["50A01"][3] == 3.65


def test_lenient_title_map_from_cells(spark):
    from staffgap.operators.feeds import clean_title_map_lenient
    from staffgap.sources.exports import lenient_title_map_rows

    # Made-up grouping sheet with banner rows and a header found by detection.
    rows = [
        ("/in/Agrupador 5_1.xlsx", "AGRUPADOR", 0, 0, 0, "text", "Agrupador"),
        ("/in/Agrupador 5_1.xlsx", "AGRUPADOR", 0, 2, 0, "text", "Cargo"),
        ("/in/Agrupador 5_1.xlsx", "AGRUPADOR", 0, 2, 1, "text", "Agrupa Cargo_2"),
        ("/in/Agrupador 5_1.xlsx", "AGRUPADOR", 0, 2, 2, "text", "FTE Teorico"),
        ("/in/Agrupador 5_1.xlsx", "AGRUPADOR", 0, 3, 0, "text", "Vendedor PT30"),
        ("/in/Agrupador 5_1.xlsx", "AGRUPADOR", 0, 3, 1, "text", "PT 30"),
        ("/in/Agrupador 5_1.xlsx", "AGRUPADOR", 0, 3, 2, "number", "0.68"),
        ("/in/Agrupador 5_1.xlsx", "AGRUPADOR", 0, 4, 0, "text", "Cajero PT20"),
        ("/in/Agrupador 5_1.xlsx", "AGRUPADOR", 0, 4, 1, "text", "PT 20"),
        ("/in/Agrupador 5_1.xlsx", "AGRUPADOR", 0, 4, 2, "text", "0,45"),
    ]
    cells = spark.createDataFrame(rows, "path string, sheet string, sheet_index int, row long, col int, kind string, value string")
    got = [(r.title, r.title_group, float(r.nominal_fte)) for r in clean_title_map_lenient(lenient_title_map_rows(cells)).collect()]
    assert got == [("VENDEDOR PT30", "PT 30", 0.68)]


def test_report_stamp(spark):
    from staffgap.functions import report_stamp

    assert spark.range(1).select(report_stamp(dt.date(2026, 2, 5))).first()[0] == "2026-02-05_000000"
