import datetime as dt

import pytest
from pyspark.sql import functions as F

from staffgap import functions as sf


def evaluate(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_normalize_id(spark):
    assert evaluate(spark, sf.normalize_id, ["12.345.678-k", "01-9", "abc", None, " 30012345K "]) == [
        "12345678K", "019", "", "", "30012345K"]


def test_normalize_id_is_idempotent(spark):
    once = evaluate(spark, sf.normalize_id, ["30.012.345-k", "x9k"])
    assert evaluate(spark, sf.normalize_id, once) == once


def test_strip_accents(spark):
    assert evaluate(spark, sf.strip_accents, ["Ñuñoa", "Maipú", "ÁÉÍÓÚÜ"]) == ["Nunoa", "Maipu", "AEIOUU"]


def test_normalize_text(spark):
    assert evaluate(spark, sf.normalize_text, ["jefe \tde línea ", None, "  a  b\x1c"]) == [
        "JEFE DE LÍNEA", "", "A B"]


def test_normalize_text_is_idempotent(spark):
    once = evaluate(spark, sf.normalize_text, [" Cajera \t pt 20 ", "x y"])
    assert evaluate(spark, sf.normalize_text, once) == once


def test_store_key(spark):
    got = evaluate(spark, sf.store_key, [
        "OKM OXXO Maipú–2", "Tienda Oxxo Sur", "OXXO-Sur", "Local Nº 5", "OXXO TIENDA X",
        "TIENDA OXXO X", None, "Oxxo Lílí – 1", " TIENDA LILI 1.", "OKM"])
    assert got == ["MAIPU 2", "OXXO SUR", "OXXO SUR", "N 5", "X", "OXXO X", "", "LILI 1", "LILI 1", "OKM"]


def test_display_name(spark):
    assert evaluate(spark, sf.display_name, ["Oxxo Ñuñoa", "Tienda Maipú", "OKM  OXXO x"]) == [
        "ÑUÑOA", "TIENDA MAIPÚ", "X"]


def test_to_number(spark):
    got = evaluate(spark, sf.to_number, ["1.5", "0,5", "x", " 0.6 ", "NaN", "1e3", "", None, "-2", "inf"])
    assert [None if g is None else float(g) for g in got] == [1.5, None, None, 0.6, None, None, None, None, -2.0, None]


def test_to_number_comma(spark):
    got = evaluate(spark, sf.to_number_comma, ["0,68", "1.234,5", "1"])
    assert [None if g is None else float(g) for g in got] == [0.68, None, 1.0]


def test_to_timestamp_monthfirst(spark):
    got = evaluate(spark, sf.to_timestamp_monthfirst, [
        "03/02/2026", "13/02/2026", "2025-11-24 00:00:00", "2024-03-05", "pendiente", "31/02/2025",
        "#N/A", None, "2/21/2024 08:30"])
    assert got == [
        dt.datetime(2026, 3, 2), dt.datetime(2026, 2, 13), dt.datetime(2025, 11, 24), dt.datetime(2024, 3, 5),
        None, None, None, None, dt.datetime(2024, 2, 21, 8, 30)]


def test_to_date_dayfirst(spark):
    got = evaluate(spark, sf.to_date_dayfirst, [
        "03/02/2026", "31/02/2026", "5-2-2026", "05.02.2026", "2026-02-05 10:00:00", "indefinido", "",
        None, "2/13/2026", "sin fecha", "02-13-2026", "02.13.2026"])
    assert got == [
        dt.date(2026, 2, 3), None, dt.date(2026, 2, 5), dt.date(2026, 2, 5), dt.date(2026, 2, 5), None, None,
        None, dt.date(2026, 2, 13), None, dt.date(2026, 2, 13), dt.date(2026, 2, 13)]


def test_inclusive_days(spark):
    df = spark.createDataFrame(
        [(dt.date(2026, 2, 5), dt.date(2026, 2, 5)), (dt.date(2026, 2, 5), dt.date(2026, 2, 4)),
         (dt.date(2026, 2, 5), None)], "s date, e date")
    assert [r[0] for r in df.select(sf.inclusive_days("s", "e")).collect()] == [1, 0, None]


def test_parse_period(spark):
    got = evaluate(spark, sf.parse_period, ["febrero_26", "FEBRERO_26_v2", "FEBRERO_2026", "SETIEMBRE_25",
                                            " ENERO_26", "Hoja_respaldo", "DICIEMBRE_25"])
    assert [None if g is None else (g["year"], g["month"]) for g in got] == [
        (2026, 2), (2026, 2), None, None, None, None, (2025, 12)]


@pytest.mark.parametrize("title,expected", [
    ("PT30", 0.681818), ("PT-30", 0.681818), ("PT30HRS", 0.681818), ("PT 20 HORAS", 0.454545),
    ("part time 25", 0.568182), ("PT", 1.0), ("PT 0", 1.0), ("PT 45", 1.0), ("PT 100", 1.0),
    ("PART-TIME 30", 1.0), ("PART TIME 30HRS", 1.0), (None, 1.0), ("Vendedor PT 20", 0.454545)])
def test_part_time_fte(spark, title, expected):
    assert evaluate(spark, sf.part_time_fte, [title]) == [expected]


def test_strip_accents_of_characters_that_give_several(spark):
    texts = ["Ĳssel ½ Ñuñoa", "ⅡⅢ", "ｎ\u0303", "", None, "ﬁn"]
    assert evaluate(spark, sf.strip_accents, texts) == ["IJssel 1⁄2 Nunoa", "IIIII", "n", "", None, "fin"]


def test_report_stamp_format(spark):
    assert spark.range(1).select(sf.report_stamp(dt.date(2026, 2, 5))).first()[0] == "2026-02-05_000000"


def test_numbers_keep_their_value(spark):
    got = evaluate(spark, sf.to_number, ["500.0000001", "-0.0000001", "1234567890123", " 0.68 ", "1e3", "0,5"])
    assert got == [500.0000001, -0.0000001, 1234567890123.0, 0.68, None, None]
