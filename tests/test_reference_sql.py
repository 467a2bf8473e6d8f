"""Every job with a fixed result matches its DuckDB reference SQL at sf0.01."""

import pytest

from staffgap.plans import feeds, ingest, leaves, people, report, stores, titles
from staffgap.plans.reference_sql import REFERENCE_SQL
from staffgap.streaming import leaves as streams
from tests.compare import as_bag, bag_diff, duckdb_views

JOBS = {
    "clean_budget": feeds.clean_budget,
    "clean_roster": feeds.clean_roster,
    "clean_hires": feeds.clean_hires,
    "clean_terminations": feeds.clean_terminations,
    "clean_overrides": feeds.clean_overrides,
    "clean_titles": feeds.clean_titles,
    "clean_leaves": feeds.clean_leaves,
    "clean_title_map": feeds.clean_title_map,
    "clean_title_map_lenient": feeds.clean_title_map_lenient,
    "clean_composition": feeds.clean_composition,
    "leave_flags": leaves.leave_flags,
    "chosen_leave": leaves.chosen_leave,
    "stream_chosen_leave": streams.stream_chosen_leave,
    "long_medical_leave_people": leaves.long_medical_leave_people,
    "hidden_medical_leaves": leaves.hidden_medical_leaves,
    "open_ended_medical_leaves": leaves.open_ended_medical_leaves,
    "leave_episodes": leaves.leave_episodes,
    "monthly_leave_days": leaves.monthly_leave_days,
    "leave_type_classification": leaves.leave_type_classification,
    "leave_quarantine": leaves.leave_quarantine,
    "leave_registration_lag": streams.leave_registration_lag,
    "roster_store_match": stores.roster_store_match,
    "roster_headcount_by_store": stores.roster_headcount_by_store,
    "shared_store_keys": stores.shared_store_keys,
    "unmatched_store_labels": stores.unmatched_store_labels,
    "roster_people_multiple_stores": stores.roster_people_multiple_stores,
    "budget_month_over_month": stores.budget_month_over_month,
    "budget_quarantine": stores.budget_quarantine,
    "budget_store_churn": stores.budget_store_churn,
    "blank_id_rows": people.blank_id_rows,
    "duplicate_export_rows": people.duplicate_export_rows,
    "cross_feed_id_coverage": people.cross_feed_id_coverage,
    "people_missing_from_hr_master": people.people_missing_from_hr_master,
    "leavers_on_roster": people.leavers_on_roster,
    "override_people": people.override_people,
    "person_employment_dates": people.person_employment_dates,
    "title_nominal_fte": titles.title_nominal_fte,
    "part_time_title_fte": titles.part_time_title_fte,
    "unmapped_hr_titles": titles.unmapped_hr_titles,
    "store_fte_summary": report.store_fte_summary,
    "store_fte_pivot": report.store_fte_pivot,
    "person_base": report.person_base,
    "staffing_by_contract": report.staffing_by_contract,
    "current_leave_conflicts": leaves.current_leave_conflicts,
    "nominal_fte_describe": report.nominal_fte_describe,
    "daily_report_sink": report.daily_report_sink,
    "fte_gap_backfill": report.fte_gap_backfill,
    "person_fte_detail": report.person_fte_detail,
    "daily_fte_report": report.daily_fte_report,
    "daily_fte_report_latest_dates": report.daily_fte_report_latest_dates,
    "daily_fte_report_drop_blank_ids": report.daily_fte_report_drop_blank_ids,
    "stream_store_fte_gap": streams.stream_store_fte_gap,
    "store_totals": report.store_totals,
    "nominal_fte_value_counts": report.nominal_fte_value_counts,
    "top_nominal_fte_values": report.top_nominal_fte_values,
    "distinct_title_mappings": report.distinct_title_mappings,
    "sample_title_mappings": report.sample_title_mappings,
    "top_unmapped_titles": report.top_unmapped_titles,
    "store_absence_today": report.store_absence_today,
    "workbook_sheet_inventory": ingest.workbook_sheet_inventory,
    "latest_period_sheet": ingest.latest_period_sheet,
    "header_row_detection": ingest.header_row_detection,
    "promote_header_rows": ingest.promote_header_rows,
    "resolve_leave_columns": ingest.resolve_leave_columns,
    "resolve_hr_master_columns": ingest.resolve_hr_master_columns,
    "feed_schema_violations": ingest.feed_schema_violations,
    "composition_from_cells": ingest.composition_from_cells,
    "override_sheet_from_cells": ingest.override_sheet_from_cells,
    "latest_export_files": ingest.latest_export_files,
}


def test_every_reference_has_a_job():
    assert set(REFERENCE_SQL) == set(JOBS)


@pytest.fixture(scope="module")
def duck(medium_root):
    return duckdb_views(medium_root)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, medium_root, duck, name):
    df = JOBS[name](spark, medium_root)
    got = as_bag(df.collect())
    rel = duck.sql(REFERENCE_SQL[name])
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    want = as_bag(rel.fetchall())
    assert got == want, bag_diff(got, want)
