"""Jobs without an exact reference: approximations, statistics and
suggestions, checked against brute force or held-out accuracy."""

import bisect
import statistics

import pandas as pd
from pyspark.sql import functions as F

from staffgap.operators import feeds as clean
from staffgap.operators import titles as title_ops
from staffgap.operators.leaves import leave_category
from staffgap.plans import leaves, report, stores
from staffgap.sources.tables import read_table


def test_approx_headcount_within_error(spark, medium_root):
    exact = {r.cost_center: r.headcount for r in stores.roster_headcount_by_store(spark, medium_root).collect()}
    approx = {r.cost_center: r.approx_headcount for r in stores.approx_roster_headcount(spark, medium_root).collect()}
    assert set(approx) == set(exact)
    for cc, n in exact.items():
        assert approx[cc] == n if n < 50 else abs(approx[cc] - n) <= 0.05 * n


def test_leave_quantiles_within_rank_error(spark, medium_root):
    got = {r.category: r for r in leaves.approx_leave_duration_quantiles(spark, medium_root).collect()}
    rows = clean.clean_leaves(read_table(spark, medium_root, "leave_records")).where(
        F.col("duration_days").isNotNull()
    ).select(leave_category("leave_type").alias("category"), "duration_days").collect()
    by_category = {}
    for r in rows:
        by_category.setdefault(r.category, []).append(r.duration_days)
    assert set(got) == set(by_category)
    for cat, values in by_category.items():
        values.sort()
        n = len(values)
        assert got[cat].leaves == n
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95")):
            v = getattr(got[cat], name)
            lo, hi = bisect.bisect_left(values, v) + 1, bisect.bisect_right(values, v)
            assert lo <= hi, f"{cat} {name}={v} is not a duration of the category"
            assert lo <= q * n + 0.01 * n and hi >= q * n - 0.01 * n


def test_describe_matches_pandas_over_fanned_out_detail(spark, medium_root):
    desc = report.nominal_fte_describe(spark, medium_root).first()
    detail = report.person_fte_detail(spark, medium_root).collect()
    values = pd.Series([r.nominal_fte for r in detail for _ in range(r.weight)])
    want = values.describe()
    assert desc["rows"] == want["count"]
    for ours, theirs in (("mean", "mean"), ("std", "std"), ("min", "min"), ("p25", "25%"), ("p50", "50%"),
                         ("p75", "75%"), ("max", "max")):
        assert abs(desc[ours] - want[theirs]) < 1e-9


def test_describe_interpolates_quartiles(spark):
    df = spark.createDataFrame([(float(v), 1) for v in (1, 2, 3, 4)], "nominal_fte double, weight long")
    row = report.diag.describe_measure(df, "nominal_fte").first()
    assert (row.p25, row.p50, row.p75) == (1.75, 2.5, 3.25)
    assert abs(row["std"] - statistics.stdev([1, 2, 3, 4])) < 1e-12


def test_title_group_suggestion_held_out_accuracy(spark, medium_root):
    mapped = clean.clean_title_map(read_table(spark, medium_root, "title_map"))
    composition = clean.clean_composition(read_table(spark, medium_root, "fte_composition"))
    ranked = mapped.withColumn("_h", F.abs(F.hash("title")) % 4)
    known = ranked.where(F.col("_h") != 0).drop("_h")
    held = {r.title: r.title_group for r in ranked.where(F.col("_h") == 0).collect()}
    titles = spark.createDataFrame([(f"p{i}", t) for i, t in enumerate(held)], "person_id string, title string")
    got = {r.title: r.suggested_group for r in title_ops.title_group_suggestion(
        titles, report.decimals_to_double(known), report.decimals_to_double(composition)).collect()}
    answered = [t for t in held if got.get(t) is not None]
    correct = sum(got[t] == held[t] for t in answered)
    assert len(answered) >= 0.8 * len(held)
    assert correct >= 0.7 * len(answered), (correct, len(answered))
