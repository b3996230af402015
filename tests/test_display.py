import datetime as dt

import pytest
from pyspark.sql import functions as F

from deskflow.functions.display import ReportSpec, relative_age, with_report_columns
from deskflow.plans import dashboards

AS_OF = dt.datetime(2027, 1, 1, 0, 0, 0)

CASES = [
    (dt.timedelta(seconds=10), "a few seconds ago"),
    (dt.timedelta(seconds=60), "a minute ago"),
    (dt.timedelta(minutes=5), "5 minutes ago"),
    (dt.timedelta(minutes=60), "an hour ago"),
    (dt.timedelta(hours=5), "5 hours ago"),
    (dt.timedelta(hours=30), "a day ago"),
    (dt.timedelta(days=3), "3 days ago"),
    (dt.timedelta(days=40), "a month ago"),
    (dt.timedelta(days=100), "3 months ago"),
    (dt.timedelta(days=400), "a year ago"),
    (dt.timedelta(days=1100), "3 years ago"),
    (-dt.timedelta(days=3), "in 3 days"),
]


@pytest.mark.parametrize("delta,text", CASES, ids=[c[1] for c in CASES])
def test_relative_age_bands(spark, delta, text):
    df = spark.createDataFrame([(AS_OF - delta,)], "ts timestamp_ntz")
    assert df.select(relative_age(F.col("ts"), AS_OF)).first()[0] == text


def test_report_columns(spark):
    # Made-up rows for the display columns.
    df = spark.createDataFrame(
        [("In Progress", "Urgent", None, "it_staff", "alice", 1536, dt.datetime(2026, 5, 1, 9, 5, 7)),
         ("weird", "urgent", "Sam", "admin", "Ébène", 511, None)],
        "status string, priority string, assignee string, role string, author string, size long, at timestamp_ntz")
    spec = ReportSpec(times=("at",), status="status", priority="priority", placeholders={"assignee": "— Unassigned —"},
                      initial="author", role="role", size_bytes="size")
    rows = with_report_columns(df, spec).collect()
    assert rows[0].status_class == "badge-primary" and rows[1].status_class == "badge-muted"
    assert rows[0].priority_class == "badge-danger" and rows[1].priority_class == "badge-muted"
    assert rows[0].assignee_shown == "— Unassigned —" and rows[1].assignee_shown == "Sam"
    assert rows[0].role_label == "it staff" and rows[1].role_label == "admin"
    assert rows[0].author_initial == "A" and rows[1].author_initial == "É"
    assert rows[0].size_kb == 2 and rows[1].size_kb == 0
    assert rows[0].at_text == "2026-05-01 09:05" and rows[1].at_text == ""


def test_pages_run(spark, sf001):
    for job in (dashboards.admin_dashboard, dashboards.staff_dashboard, dashboards.reports_page):
        panels = {r.panel for r in job(spark, sf001).select("panel").distinct().collect()}
        assert len(panels) >= 6
    req = dashboards.requester_dashboard(spark, sf001)
    assert req.count() == spark.read.parquet(f"{sf001}/users.parquet").count()
    assert dashboards.with_report_columns(spark, sf001).count() == spark.read.parquet(f"{sf001}/tickets.parquet").count()


def test_requester_dashboard_matches_sql(spark, sf01, odd):
    from tests.oracle import assert_matches_sql

    for root in (sf01, odd):
        assert_matches_sql(dashboards.requester_dashboard(spark, root), root, dashboards.REQUESTER_DASHBOARD_SQL)


def test_wall_clock_months_match_months_between_in_utc(spark):
    from deskflow.functions.display import _months_between

    rows = [(dt.datetime(2027, 1, 1, 0, 0, 0), dt.datetime(2026, 3, 15, 13, 30, 0)),
            (dt.datetime(2026, 2, 28, 10, 0, 0), dt.datetime(2026, 1, 31, 8, 0, 0)),
            (dt.datetime(2026, 5, 10, 0, 0, 0), dt.datetime(2026, 5, 10, 23, 0, 0))]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    got = [round(r[0], 8) for r in df.select(_months_between(F.col("a"), F.col("b"))).collect()]
    want = [round(r[0], 8) for r in df.select(
        F.months_between(F.col("a").cast("timestamp"), F.col("b").cast("timestamp"), False)).collect()]
    assert got == want
