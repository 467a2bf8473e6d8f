"""The daily report: a hand-computed golden report and properties."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from staffgap.config import StaffingRules
from staffgap.operators import staffing
from staffgap.operators.diagnostics import describe_measure
from staffgap.plans import daily, report
from staffgap.sources.tables import read_feeds
from tests.fixtures import GOLDEN, write_tables


@pytest.fixture(scope="module")
def golden_root(spark):
    return write_tables(spark, GOLDEN)


def summary_rows(df):
    return {r.cost_center: (r.store_name, r.headcount, round(r.authorized_fte, 6), round(r.actual_fte, 6),
                            round(r.fte_gap, 6)) for r in df.collect()}


def test_golden_store_summary(spark, golden_root):
    got = summary_rows(report.store_fte_summary(spark, golden_root))
    assert got == {
        "50A01": ("ÑUÑOA", 5, 5.0, 2.65, -2.35),
        "50B02": ("PLAZA–ITALIA", 3, 3.5, 4.0, 0.5),
    }


def test_golden_person_detail(spark, golden_root):
    detail = report.person_fte_detail(spark, golden_root)
    assert detail.count() == 10
    actual = {r.person_id: r.actual_fte for r in detail.select("person_id", "actual_fte").distinct().collect()}
    assert actual == {"10011": 1.0, "1002K": 0.7, "10033": 0.0, "10044": 0.45, "10055": 0.5, "10066": 1.0,
                      "10077": 1.0, "10088": 1.0, "10099": 1.0}
    nominal = {r.person_id: r.nominal_fte for r in detail.select("person_id", "nominal_fte").distinct().collect()}
    assert nominal["1002K"] == 0.7 and nominal["10044"] == 0.45 and nominal["10066"] == 1.0


def test_golden_unmapped_titles(spark, golden_root):
    rows = report.top_unmapped_titles(spark, golden_root).collect()
    assert [(r.title, r["rows"]) for r in rows] == [("PRACTICANTE", 1)]


def test_golden_latest_dates_only(spark, golden_root):
    rules = StaffingRules(latest_dates_only=True)
    feeds = daily.clean_feeds(read_feeds(spark, golden_root), rules)
    assert daily.person_detail(feeds, rules).count() == 9
    got = summary_rows(report.decimals_to_double(daily.store_summary(feeds, rules)))
    assert got["50B02"][3:] == (3.0, -0.5)


def test_golden_backfill_matches_summary_on_snapshot_day(spark, golden_root):
    history = report.fte_gap_backfill(spark, golden_root, days=10)
    today = summary_rows(history.where(F.col("as_of") == F.lit(dt.date(2026, 2, 5))))
    assert today == summary_rows(report.store_fte_summary(spark, golden_root))
    before = summary_rows(history.where(F.col("as_of") == F.lit(dt.date(2026, 2, 4))))
    # On 4 February the 16-day leave of 1003-3 has not started (1.0), while the
    # 35-day leave of 1004-4 is still current and zeroes that person.
    assert before["50A01"][3] == pytest.approx(1 + 0.7 + 1 + 0 + 0.5)


def test_golden_drop_blank_ids_counts_each_blank_row(spark):
    tables = dict(GOLDEN)
    # Two made-up roster rows without an ID in the same store.
    tables["staff_roster"] = GOLDEN["staff_roster"] + [
        (9, None, "Sin Id", "Oxxo Ñuñoa", None, "INDEFINIDO", "NOCHE"),
        (10, "S/I", "Sin Id Dos", "Oxxo Ñuñoa", None, "INDEFINIDO", "NOCHE"),
    ]
    root = write_tables(spark, tables)
    default = summary_rows(report.store_fte_summary(spark, root))
    dropped = summary_rows(report.store_fte_summary(spark, root, StaffingRules(drop_blank_ids=True)))
    assert default["50A01"][1] == 6 and dropped["50A01"][1] == 7
    assert default["50A01"][3] == pytest.approx(4.65) and dropped["50A01"][3] == pytest.approx(4.65)


def test_blank_ids_match_no_records_in_the_detail(spark):
    tables = dict(GOLDEN)
    # Made-up rows without an ID: 20 on the roster, 30 hires and 40 terminations.
    tables["staff_roster"] = GOLDEN["staff_roster"] + [
        (100 + k, None, "Sin Id", "Oxxo Ñuñoa", None, "INDEFINIDO", "NOCHE") for k in range(20)
    ]
    for name, count in (("hire_records", 30), ("termination_records", 40)):
        width = len(GOLDEN[name][0])
        tables[name] = GOLDEN[name] + [("S/I", "2025-01-01", *[None] * (width - 2))] * count
    root = write_tables(spark, tables)
    detail = report.person_fte_detail(spark, root)
    assert detail.count() == 10 + 20
    blank = detail.where("person_id = ''").select("weight", "hired_at", "terminated_at").distinct().collect()
    assert [tuple(r) for r in blank] == [(30 * 40, None, None)]
    totals = detail.where("cost_center = '50A01'").agg(F.sum(F.col("actual_fte") * F.col("weight"))).first()[0]
    assert totals == pytest.approx(summary_rows(report.store_fte_summary(spark, root))["50A01"][3])


def test_weighted_totals_equal_fanned_out_detail(spark, medium_root):
    feeds = daily.clean_feeds(read_feeds(spark, medium_root))
    weighted = summary_rows(report.decimals_to_double(daily.store_summary(feeds)))
    fanned = staffing.store_summary(staffing.store_totals(daily.person_detail(feeds), weight="weight"), feeds.budget)
    assert summary_rows(report.decimals_to_double(fanned)) == weighted


def test_summary_does_not_depend_on_partitioning(spark, medium_root):
    base = summary_rows(report.store_fte_summary(spark, medium_root))
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            assert summary_rows(report.store_fte_summary(spark, medium_root)) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def test_daily_report_sink_replaces_only_its_date(spark, golden_root):
    listing = {(r.table_name, r.as_of, r.rows) for r in report.daily_report_sink(spark, golden_root).collect()}
    day, before = dt.date(2026, 2, 5), dt.date(2026, 2, 4)
    assert ("person_detail", day, 10) in listing and ("person_detail", before, 10) in listing
    assert ("store_summary", day, 2) in listing and ("store_pivot", before, 2) in listing
    assert len(listing) == 6


def test_daily_fte_report_writes_under_date(spark, golden_root, tmp_path):
    out = str(tmp_path / "report")
    summary = report.run_daily_report(spark, golden_root, output=out, show_diagnostics=False)
    assert summary_rows(summary) == summary_rows(report.store_fte_summary(spark, golden_root))
    assert os.path.isdir(os.path.join(out, "person_detail", "as_of=2026-02-05"))


def test_diagnostics_are_bounded(spark, medium_root):
    top = report.top_nominal_fte_values(spark, medium_root).collect()
    assert len(top) <= 15 and [r.rank for r in top] == list(range(1, len(top) + 1))
    sample = report.sample_title_mappings(spark, medium_root).collect()
    assert len(sample) == 25 and [r.first_row for r in sample] == sorted(r.first_row for r in sample)
    desc = report.nominal_fte_describe(spark, medium_root).first()
    counts = report.nominal_fte_value_counts(spark, medium_root).agg(F.sum("rows")).first()[0]
    assert desc["rows"] == counts == report.person_fte_detail(spark, medium_root).agg(F.sum("weight")).first()[0]
    assert desc["min"] <= desc["p25"] <= desc["p50"] <= desc["p75"] <= desc["max"]


def test_summary_plan_stays_in_the_jvm(spark, medium_root, capsys):
    report.store_fte_summary(spark, medium_root).explain("formatted")
    plan = capsys.readouterr().out
    assert "Python" not in plan and "ArrowEval" not in plan
    # Per-person choices keep one row per key before their shuffle.
    assert "WindowGroupLimit" in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_equal_values_have_no_deviation(spark):
    rows = spark.range(1000).selectExpr("cast(0.68 as decimal(18,6)) as nominal_fte", "3L as weight")
    found = describe_measure(rows, "nominal_fte").first()
    assert (found["rows"], found["mean"], found["std"]) == (3000, 0.68, 0.0)


def test_title_diagnostics_read_no_leaves(spark, golden_root, capsys):
    report.top_unmapped_titles(spark, golden_root).explain()
    plan = capsys.readouterr().out
    assert "staff_roster" in plan and "leave_records" not in plan
