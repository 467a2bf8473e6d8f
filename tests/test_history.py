"""Rosters over time, absences to come and label suggestions, on small made-up tables."""

import datetime as dt
import itertools
import random

import pytest

from staffgap.functions import store_key
from staffgap.operators import leaves, people, stores, titles
from staffgap.sources.cells import export_changes

D = dt.date
SNAPSHOTS = "source_row long, snapshot_date date, identificador string, nombre string, grupo string, cargo string, tipo string, turno string"


def snapshots(spark, rows):
    """Rows of (date, ID, store label)."""
    return spark.createDataFrame([(k, day, person, "x", label, None, None, None) for k, (day, person, label) in enumerate(rows)], SNAPSHOTS)


JAN, FEB, APR = D(2025, 1, 5), D(2025, 2, 5), D(2025, 4, 5)
ROSTERS = [
    (JAN, "1-1", "OXXO Sur"), (JAN, "11", "Tienda Sur"), (JAN, "2-2", "Sur"), (JAN, "3-3", None), (JAN, "", "Sur"), (JAN, "4-4", "Norte"),
    (FEB, "1.1", "Norte"), (FEB, "2-2", "sur"), (FEB, "2-2", "Norte"), (FEB, "3-3", None), (FEB, "5-k", "Súr"),
    (APR, "5-K", "Sur"), (APR, "1-1", "Sur"), (APR, "4-4", "Norte"),
]


def test_upcoming_absence_peaks(spark):
    roster = spark.createDataFrame([
        ("1", "SUR"), ("1", "SUR"), ("2", "SUR"), ("3", "SUR"), ("1", "NORTE"), ("4", "OESTE"), ("", "SUR"), ("5", ""), ("6", "ESTE"),
    ], "person_id string, store_key string")
    register = spark.createDataFrame([
        ("1", D(2026, 2, 1), D(2026, 2, 10)), ("1", D(2026, 2, 8), D(2026, 2, 12)), ("2", D(2026, 2, 12), D(2026, 2, 13)),
        ("3", D(2026, 3, 1), None), ("2", D(2026, 3, 7), D(2026, 3, 7)), ("4", D(2026, 1, 1), D(2026, 2, 5)), ("4", D(2026, 3, 8), None),
        ("", D(2026, 2, 12), None), ("5", D(2026, 2, 12), None), ("6", D(2026, 2, 20), D(2026, 2, 19)),
    ], "person_id string, start_date date, end_date date")
    found = sorted(map(tuple, leaves.upcoming_absence_peaks(roster, register, D(2026, 2, 5)).collect()))
    assert found == [("NORTE", D(2026, 2, 6), 1, 1), ("SUR", D(2026, 2, 12), 2, 3)]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_label_suggestions_equal_all_pairs(spark):
    rng = random.Random(5)
    names = ["MAIPU", "SUR 1", "SUR 2", "A", "AB", *("".join(rng.choices("ABC ", k=rng.randrange(3, 9))).strip() or "X" for _ in range(40))]
    labels = [*names[:5], "MAPIU", "MAIP", "ZZZZZZZZ", "", "B", *("".join(rng.choices("ABC ", k=rng.randrange(1, 10))).strip() for _ in range(80))]
    roster = spark.createDataFrame([(x,) for x in [*labels, "MAIP"]], "store_key string")
    budget = spark.createDataFrame([(x,) for x in names], "store_key string")
    want = set()
    for label in {*labels} - {*names, ""}:
        distance, name = min((edits(label, x), x) for x in names)
        if distance <= 2:
            want.add((label, name, distance, [*labels, "MAIP"].count(label)))
    assert {tuple(r) for r in stores.store_label_suggestion(roster, budget).collect()} == want


@pytest.mark.parametrize("label, key", [("Local Ⅱ Centro", "II CENTRO"), ("Plaza ½", "PLAZA 1 2"), ("ＯＸＸＯ Ｓｕｒ", "SUR"), ("Ĳssel", "IJSSEL")])
def test_store_keys_fold_characters_that_give_several_letters(spark, label, key):
    assert spark.createDataFrame([(label,)], "x string").select(store_key("x")).first()[0] == key


def test_nominal_fte_vs_hours(spark):
    master = spark.createDataFrame([
        (1, "1-1", "old", "44"), (2, "1-1", " Part ", "22"), (3, "2-2", "PART", "11"), (4, "3-3", "part", "0"), (5, "4-4", "part", "x"),
        (6, "", "part", "30"), (7, "5-5", None, "44"), (8, "6-6", "exact", "33"), (9, "7-7", "nobody", None),
    ], "source_row long, rut string, cargo string, jornada string")
    title_map = spark.createDataFrame([("PART", "PT", 0.7), ("EXACT", "", 0.1234567)], "title string, title_group string, title_fte double")
    composition = spark.createDataFrame([("PT", 0.5)], "title_group string, group_fte double")
    found = {r["title"]: tuple(r)[1:] for r in titles.nominal_fte_vs_hours(master, title_map, composition).collect()}
    assert found == {"PART": (0.5, 3, pytest.approx((0.5 + 0.25 + 1) / 3)), "": (1.0, 1, 1.0), "EXACT": (0.1234567, 1, 0.75)}
    assert {r["title"]: r["nominal_fte"] for r in titles.title_nominal_fte(master.selectExpr("upper(trim(cargo)) as title"), title_map, composition).collect()}["EXACT"] == 0.1234567


def test_hire_cohort_retention(spark):
    at = lambda *day: dt.datetime(*day, 9)
    hires = spark.createDataFrame([
        ("1", at(2025, 10, 1)), ("1", at(2025, 10, 1)), ("1", at(2025, 10, 31)), ("2", at(2025, 10, 5)), ("3", at(2025, 10, 6)), ("", at(2025, 10, 1)),
        ("4", None), ("5", at(2025, 12, 31)), ("6", at(2026, 1, 2)), ("7", at(2026, 2, 6)),
    ], "person_id string, hired_at timestamp_ntz")
    terminations = spark.createDataFrame([
        ("1", at(2025, 10, 31)), ("1", at(2025, 12, 30)), ("2", at(2025, 10, 5)), ("2", None), ("3", at(2025, 12, 6)), ("", at(2025, 10, 2)), ("5", at(2026, 1, 30)),
    ], "person_id string, terminated_at timestamp_ntz")
    found = sorted(map(tuple, people.hire_cohort_retention(hires, terminations, D(2026, 2, 5)).collect()))
    # The first hire of 1 lasts 30 days, the second 60; that of 3 lasts 61 and that of 2 has no end.
    assert found == [(D(2025, 10, 1), 30, 4, 3), (D(2025, 10, 1), 60, 4, 2), (D(2025, 10, 1), 90, 4, 1), (D(2025, 12, 1), 30, 1, 0)]


def test_late_leave_restatement(spark):
    roster = spark.createDataFrame([("1",), ("2",), ("2",), ("3",), ("",)], "person_id string")
    rows = [
        # Entered two days late; on its last day a longer vacation counts instead.
        (1, "1", "LICENCIA", D(2026, 1, 10), D(2026, 1, 31), D(2026, 2, 2)), (2, "1", "VACACIONES", D(2026, 1, 31), D(2026, 3, 1), None),
        (3, "2", "LICENCIA", D(2026, 1, 29), D(2026, 2, 20), D(2026, 1, 30)), (4, "2", "PERMISO", D(2026, 1, 29), D(2026, 1, 29), None),
        (5, "3", "LICENCIA", D(2026, 1, 1), None, None), (6, "", "LICENCIA", D(2026, 1, 1), D(2026, 2, 28), None), (7, "9", "LICENCIA", D(2026, 1, 1), D(2026, 2, 28), None),
    ]
    made = spark.createDataFrame(
        [(*x[:5], (x[4] - x[3]).days + 1 if x[4] else None, x[5]) for x in rows],
        "source_row long, person_id string, leave_type string, start_date date, end_date date, duration_days int, registered date",
    )
    found = {r["day"].day: tuple(r)[1:] for r in leaves.late_leave_restatement(roster, made, D(2026, 2, 1), days=5).collect()}
    # reported, actual, missed
    assert found == {28: (0, 1, 1), 29: (0, 2, 2), 30: (1, 2, 1), 31: (1, 1, 0), 1: (1, 1, 0)}


def test_export_changes(spark):
    row = lambda path, sheet, at, *values: [(path, sheet, 0, at, col, "text", value) for col, value in enumerate(values)]
    one, two, three = "/in/PermisosAsignados_1.xlsx", "/in/PermisosAsignados_2.xlsx", "/in/PermisosAsignados_3.xlsx"
    cells = [
        *row(one, "a", 0, "x", "y"), *row(one, "a", 1, "x", "y"), *row(one, "a", 2, "x", None), *row(one, "b", 0, "1"),
        *row(two, "a", 5, "x", "y"), *row(two, "a", 6, None, "x"), *row(two, "c", 0, None), *row(two, "a", 7, "x"),
        *row(three, "a", 0, "x", "y"), *row("/in/GestionAsistencia_1.xlsx", "a", 0, "x"), *row("/in/other.xlsx", "a", 0, "x"),
    ]
    made = spark.createDataFrame(cells, "path string, sheet string, sheet_index int, row long, col int, kind string, value string")
    # before, now, kept, added, removed
    assert {(r["path"], r["sheet"]): tuple(r)[3:] for r in export_changes(made).collect()} == {
        (two, "a"): (3, 3, 2, 1, 1), (two, "b"): (1, 0, 0, 0, 1), (two, "c"): (0, 0, 0, 0, 0), (three, "a"): (3, 1, 1, 0, 2), (three, "c"): (0, 0, 0, 0, 0),
    }
