import pytest

from deskflow.operators import reports
from deskflow.plans import reports as jobs
from tests.oracle import assert_matches_sql

CASES = [
    ("requester_summary", reports.REQUESTER_SUMMARY_SQL),
    ("staff_workload", reports.STAFF_WORKLOAD_SQL),
    ("staff_throughput", reports.STAFF_THROUGHPUT_SQL),
    ("staff_scorecard", reports.STAFF_SCORECARD_SQL),
    ("staff_leaderboard", reports.STAFF_LEADERBOARD_SQL),
    ("unread_counts", reports.UNREAD_COUNTS_SQL),
    ("operations_summary", reports.OPERATIONS_SUMMARY_SQL),
    ("admin_summary", reports.ADMIN_SUMMARY_SQL),
    ("average_resolution_hours", reports.AVERAGE_RESOLUTION_HOURS_SQL),
    ("project_summary", reports.PROJECT_SUMMARY_SQL),
    ("tickets_by_status", reports.TICKETS_BY_STATUS_SQL),
    ("tickets_by_priority", reports.TICKETS_BY_PRIORITY_SQL),
    ("projects_by_status", reports.PROJECTS_BY_STATUS_SQL),
    ("tickets_by_category", reports.TICKETS_BY_CATEGORY_SQL),
    ("tickets_by_department", reports.TICKETS_BY_DEPARTMENT_SQL),
    ("live_priority_breakdown", reports.LIVE_PRIORITY_BREAKDOWN_SQL),
    ("department_workload", reports.DEPARTMENT_WORKLOAD_SQL),
    ("department_headcount", reports.DEPARTMENT_HEADCOUNT_SQL),
    ("ticket_trend", reports.TICKET_TREND_SQL),
    ("project_progress", reports.PROJECT_PROGRESS_SQL),
    ("stale_project_progress", reports.STALE_PROJECT_PROGRESS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_report_matches_sql(spark, request, folder, name, sql):
    root = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, root)
    assert_matches_sql(df, root, sql)


@pytest.mark.parametrize("name", ["operations_summary", "admin_summary", "tickets_by_status", "tickets_by_priority",
                                  "tickets_by_category", "tickets_by_department", "live_priority_breakdown"])
def test_cube_gives_the_same_counts(spark, odd, name):
    from deskflow.tables import read_tables

    t = read_tables(spark, odd)
    fn = getattr(reports, name)
    plain = sorted(tuple(r) for r in fn(t).collect())
    assert plain == sorted(tuple(r) for r in fn(t, reports.ticket_cube(t)).collect())


def test_cube_workload(spark, odd):
    from deskflow.tables import read_tables

    t = read_tables(spark, odd)
    a = [tuple(r) for r in reports.department_workload(t).orderBy("pos").collect()]
    assert a == [tuple(r) for r in reports.department_workload(t, cube=reports.ticket_cube(t)).orderBy("pos").collect()]
