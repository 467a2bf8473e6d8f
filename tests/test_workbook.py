"""Workbook decoding: exact round trip of cells written to .xlsx files."""

import datetime as dt
import os
import tempfile

import pytest

from staffgap.sources import cells as cell_ops
from staffgap.sources.workbook import WorkbookError, decode_workbooks, workbook_cells
from tests.workbook_files import write_workbook

# Made-up cells for the test, with odd ones: accents, a no-break space,
# markup characters, a whole number, a fraction, a date, a boolean and an
# empty sheet.
BUDGET_SHEETS = [
    ("RESUMEN", [(0, 0, "text", "Resumen FTE autorizado")]),
    ("FEBRERO_26", [
        (0, 0, "text", "FTE AUTORIZADO"), (2, 0, "text", "CECO"), (2, 1, "text", "Nombre Maestra "),
        (2, 2, "text", "FTE AUT"), (3, 0, "number", "50000"), (3, 1, "text", "OXXO Ñuñoa <&>"),
        (3, 2, "number", "16.7"), (4, 0, "text", "50b02"), (4, 2, "number", "3.5"),
    ]),
    ("Vacía", []),
    ("COMPOSICION FTE", [(2, 1, "text", "CARGO"), (3, 0, "number", "1"), (3, 1, "text", "FULL"),
                         (4, 0, "date", "2026-02-05"), (4, 1, "bool", "true")]),
]


def test_round_trip_single_workbook():
    folder = tempfile.mkdtemp(prefix="staffgap-wb-")
    path = os.path.join(folder, "00 - FTE AUTORIZADO_x.xlsx")
    write_workbook(path, BUDGET_SHEETS)
    with open(path, "rb") as f:
        got = list(workbook_cells("p", f.read()))
    want = []
    for index, (name, cells) in enumerate(BUDGET_SHEETS):
        if not cells:
            want.append(("p", name, index, 0, 0, "text", None))
        for row, col, kind, value in sorted(cells):
            want.append(("p", name, index, row, col, kind, value))
    assert sorted(got, key=str) == sorted(want, key=str)


def test_cells_without_references_follow_each_other():
    folder = tempfile.mkdtemp(prefix="staffgap-wb-")
    path = os.path.join(folder, "x.xlsx")
    table = [(row, col, "text", f"{row}/{col}") for row in range(3) for col in range(4)]
    write_workbook(path, [("Hoja1", table), ("Hoja2", table[:4])], places=False)
    with open(path, "rb") as f:
        got = [cell[3:] for cell in workbook_cells("p", f.read())]
    assert got == table + table[:4]


def test_not_a_workbook():
    with pytest.raises(WorkbookError):
        list(workbook_cells("bad.xlsx", b"not a zip"))


def test_decode_many_workbooks_with_spark(spark):
    folder = tempfile.mkdtemp(prefix="staffgap-wb-")
    for i in range(3):
        write_workbook(os.path.join(folder, f"00 - FTE AUTORIZADO_{i}.xlsx"), BUDGET_SHEETS)
    decoded = decode_workbooks(spark, folder)
    assert decoded.count() == 3 * (sum(len(c) for _, c in BUDGET_SHEETS) + 1)
    inventory = {(r.sheet, r.is_empty) for r in cell_ops.workbook_sheet_inventory(decoded).collect()}
    assert ("Vacía", True) in inventory and ("FEBRERO_26", False) in inventory
    headers = {(r.sheet, r.rule, r.header_row) for r in cell_ops.header_row_detection(decoded).collect()}
    assert ("FEBRERO_26", "budget", 2) in headers and ("COMPOSICION FTE", "composition", 2) in headers
    dates = decoded.where("kind = 'date'").select("value").distinct().collect()
    assert [r.value for r in dates] == [dt.date(2026, 2, 5).isoformat()]
