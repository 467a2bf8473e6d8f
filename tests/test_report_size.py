"""What large exports cost: joins of a report, and tasks that share the leave register."""

import pytest

from staffgap.config import StaffingRules
from staffgap.functions.dates import to_date_dayfirst
from staffgap.operators.leaves import monthly_leave_days
from staffgap.plans import daily, report
from tests.compare import as_bag


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("changes", [{}, {"drop_blank_ids": True}, {"latest_dates_only": True}])
def test_report_joins_people_once(spark, small_root, changes):
    rules = StaffingRules().with_(**changes)
    feeds = report.load(spark, small_root, rules)
    built = report.build_daily_report(feeds, rules)
    # Hires and terminations for the detail, the budget for the summary; all else is in the table of people.
    assert plan(built.person_detail).count("Join ") == 2
    assert plan(built.store_summary).count("Join ") <= 2
    assert not any("Join " in plan(x) for x in built.diagnostics.values())
    assert as_bag(built.person_detail.collect()) == as_bag(daily.person_detail(feeds, rules).collect())


def test_leaves_of_a_person_share_a_task(spark):
    rows = [("a", "LICENCIA", "2026-01-30", "2026-02-02"), ("a", "LICENCIA", "2026-01-30", "2026-02-02"),
            ("b", "VACACIONES", "2026-02-01", "2026-02-01"), ("", "VACACIONES", "2026-02-01", "2026-02-01")]
    leaves = spark.createDataFrame(rows, "person_id string, leave_type string, s string, e string").select(
        "person_id", "leave_type", to_date_dayfirst("s").alias("start_date"), to_date_dayfirst("e").alias("end_date")
    )
    found = monthly_leave_days(leaves, tasks=5)
    executed = found._jdf.queryExecution().executedPlan().toString()
    assert executed.count("hashpartitioning(person_id") == 1 and ", 5)" in executed
    assert sorted((str(r.month), r.category, r.leave_days, r.people) for r in found.collect()) == [
        ("2026-01-01", "medical", 2, 1), ("2026-02-01", "medical", 2, 1), ("2026-02-01", "vacation", 1, 1),
    ]
