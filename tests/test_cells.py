"""Cell-table operators on small made-up workbooks."""

from staffgap.operators import feeds as clean
from staffgap.operators.relational import keep_last
from staffgap.plans import leaves
from staffgap.sources import cells as cell_ops
from staffgap.sources.tables import read_table

SCHEMA = "path string, sheet string, sheet_index int, row long, col int, kind string, value string"


def sheets(spark, path, names):
    return spark.createDataFrame([(path, n, i, 0, 0, "text", "x") for i, n in enumerate(names)], SCHEMA)


def chosen(spark, names):
    return cell_ops.latest_period_sheet(sheets(spark, "/in/b.xlsx", names)).first().sheet


def test_latest_period_sheet_fallbacks(spark):
    assert chosen(spark, ["DICIEMBRE_25", "ENERO_26"]) == "ENERO_26"
    assert chosen(spark, ["A", "B_1", "C_1"]) == "B_1"
    assert chosen(spark, ["A", "B"]) == "A"
    assert chosen(spark, ["SETIEMBRE_25", "febrero_26_v2", "FEBRERO_26", " MARZO_26"]) == "febrero_26_v2"


def resolve(spark, headers, specs):
    cells = spark.createDataFrame([("/in/f.xlsx", i, h) for i, h in enumerate(headers)], "path string, col int, header string")
    files = cells.select("path").distinct()
    return {r.field: r.header for r in cell_ops.resolve_columns(cells, files, specs).collect()}


def test_resolve_columns_token_priority(spark):
    spec = (cell_ops.FieldSpec("person_id", ("RUT", "RUN")),)
    assert resolve(spark, ["RUN", "RUT EMPLEADO"], spec) == {"person_id": "RUT EMPLEADO"}
    assert resolve(spark, ["SUELDO BRUTO", "RUT"], spec) == {"person_id": "SUELDO BRUTO"}
    exact = (cell_ops.FieldSpec("end_date", ("TERMINO", "HASTA", "FIN", "END"), "FECHA FIN"),)
    assert resolve(spark, ["TIENDA", "FECHA FIN"], exact) == {"end_date": "FECHA FIN"}
    assert resolve(spark, ["TIENDA", "HASTA"], exact) == {"end_date": "HASTA"}
    assert resolve(spark, ["NOMBRE"], exact) == {"end_date": None}


def test_glob_patterns_match_whole_names():
    import re

    rx = re.compile(cell_ops.glob_regex("Lista*Empleados_Talana*.xls*"))
    assert rx.match("Lista_de_Empleados_Talana_2024.xlsx")
    assert not rx.match("~$Lista_de_Empleados_Talana_2024.xlsx")
    assert not rx.match("Lista_de_Empleados_Talana_2024.csv")


def test_deduplications_give_one_row_per_key(spark, medium_root):
    chosen_rows = leaves.chosen_leave(spark, medium_root)
    assert chosen_rows.count() == chosen_rows.select("person_id").distinct().count()
    titles = clean.clean_titles(read_table(spark, medium_root, "hr_master"))
    assert titles.count() == titles.select("person_id").distinct().count()
    df = spark.createDataFrame([(1, "a", 1), (1, "b", 3), (2, "c", 2), (1, "d", 2)], "k int, v string, source_row int")
    assert sorted((r.k, r.v) for r in keep_last(df, "k").collect()) == [(1, "b"), (2, "c")]
