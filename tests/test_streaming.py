"""Streaming jobs: per-person state across batches, resume from saved
progress, out-of-order arrival, late registrations."""

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from staffgap.plans import leaves as batch_leaves
from staffgap.plans.reference_sql import LEAVE_REGISTRATION_LAG_SQL
from staffgap.streaming import leaves as streams
from tests.compare import as_bag, duckdb_views


def split_leaves(spark, root, parts, order):
    """Leave rows split into ``parts`` files, assigned by ``order`` (a column)."""
    folder = tempfile.mkdtemp(prefix="staffgap-arrivals-")
    rows = spark.read.parquet(os.path.join(root, "leave_records.parquet"))
    ranked = rows.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    files = []
    for p in range(1, parts + 1):
        path = os.path.join(folder, f"part-{p:02d}")
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        files.append(path)
    return files


def move_in(src_dir, landing, name):
    """Place one arrival file into the landing folder."""
    for f in os.listdir(src_dir):
        if f.endswith(".parquet"):
            os.link(os.path.join(src_dir, f), os.path.join(landing, f"{name}.parquet"))


def test_chosen_leave_stream_resumes_and_matches_batch(spark, small_root):
    # Rows arrive newest registration first, so late entries come last.
    files = split_leaves(spark, small_root, 3, F.col("registrado_en").desc_nulls_first())
    landing = tempfile.mkdtemp(prefix="staffgap-landing-")
    output = tempfile.mkdtemp(prefix="staffgap-stream-")
    move_in(files[0], landing, "a")
    move_in(files[1], landing, "b")
    first = streams.stream_chosen_leave(spark, small_root, output=output, source=landing, files_per_batch=1)
    assert first.count() > 0
    move_in(files[2], landing, "c")
    resumed = streams.stream_chosen_leave(spark, small_root, output=output, source=landing, files_per_batch=1)
    expected = batch_leaves.chosen_leave(spark, small_root)
    cols = expected.columns
    assert as_bag(resumed.select(*cols).collect()) == as_bag(expected.collect())
    versions = spark.read.parquet(os.path.join(output, "chosen", "manifest")).collect()
    assert sorted(r.version for r in versions) == [0, 1, 2]


def test_registration_lag_stream_matches_reference(spark, small_root):
    files = split_leaves(spark, small_root, 4, F.col("source_row").desc())
    landing = tempfile.mkdtemp(prefix="staffgap-landing-")
    for i, f in enumerate(files):
        move_in(f, landing, f"p{i}")
    got = streams.leave_registration_lag(spark, small_root, source=landing, files_per_batch=2)
    want = duckdb_views(small_root).sql(LEAVE_REGISTRATION_LAG_SQL).fetchall()
    assert as_bag(got.collect()) == as_bag(want)


def test_store_gap_stream_matches_batch_summary(spark, small_root):
    from staffgap.plans import report

    streamed = streams.stream_store_fte_gap(spark, small_root)
    assert as_bag(streamed.collect()) == as_bag(report.store_fte_summary(spark, small_root).collect())


def test_streams_read_tables_stored_as_folders(spark, small_root, tmp_path):
    root = str(tmp_path)
    for name in ("staff_roster", "hr_master", "hire_records", "termination_records", "leave_records",
                 "budget_monthly", "title_map", "fte_composition"):
        spark.read.parquet(f"{small_root}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    for job in (streams.stream_chosen_leave, streams.leave_registration_lag, streams.stream_store_fte_gap):
        assert as_bag(job(spark, root).collect()) == as_bag(job(spark, small_root).collect())
    partly = streams.stream_chosen_leave(spark, root, files_per_batch=1)
    assert as_bag(partly.collect()) == as_bag(batch_leaves.chosen_leave(spark, small_root).select(*partly.columns).collect())


def test_first_store_gap_knows_overrides(spark, small_root):
    output = tempfile.mkdtemp(prefix="staffgap-gap-")
    last = streams.stream_store_fte_gap(spark, small_root, output=output)
    summaries = os.listdir(os.path.join(output, "summary", "snapshots"))
    assert [x for x in summaries if x.startswith("version=")] == ["version=0"]
    assert last.count() > 0


def test_replayed_version_supersedes_without_duplicates(spark):
    from staffgap.streaming.snapshots import current_by_key, latest_snapshot, publish, publish_changes

    folder = tempfile.mkdtemp(prefix="staffgap-publish-")
    schema = "person_id string, value int"
    publish_changes(spark.createDataFrame([("a", 1), ("b", 1)], schema), folder, 0, "person_id")
    publish_changes(spark.createDataFrame([("a", 2)], schema), folder, 1, "person_id")
    # Batch 1 replayed after a failure, with the same content.
    publish_changes(spark.createDataFrame([("a", 2)], schema), folder, 1, "person_id")
    assert sorted(map(tuple, current_by_key(spark, folder, "person_id").collect())) == [("a", 2), ("b", 1)]
    publish(spark.createDataFrame([("c", 3)], schema), folder, 2)
    assert sorted(map(tuple, latest_snapshot(spark, folder).collect())) == [("c", 3)]


def test_changes_are_merged_so_that_readers_open_few_versions(spark):
    from staffgap.streaming.snapshots import current_by_key, current_files, publish_changes

    folder, most = tempfile.mkdtemp(prefix="staffgap-merge-"), 0
    for batch in range(8):
        changed = spark.createDataFrame([("a", batch), (f"p{batch}", batch)], "person_id string, value int")
        publish_changes(changed.where(F.lit(batch != 4)), folder, batch, "person_id", merge_every=3)
        most = max(most, len(current_files(spark, folder)))
    assert most == 3
    found = dict(map(tuple, current_by_key(spark, folder, "person_id").collect()))
    assert found == {"a": 7, **{f"p{batch}": batch for batch in range(8) if batch != 4}}


def test_report_rerun_supersedes_its_date_only(spark, tmp_path):
    import datetime as dt

    from staffgap.plans.report import read_report, write_report

    out = str(tmp_path / "sink")
    day, before = dt.date(2026, 2, 5), dt.date(2026, 2, 4)
    write_report({"t": spark.createDataFrame([(1,), (2,)], "x int")}, out, day)
    write_report({"t": spark.createDataFrame([(9,)], "x int")}, out, before)
    write_report({"t": spark.createDataFrame([(3,)], "x int")}, out, day)
    got = sorted((r.as_of, r.x) for r in read_report(spark, out, "t").collect())
    assert got == [(before, 9), (day, 3)]
