"""Dashboard and report pages, each computed as one Spark run.

A page is a set of panels; every panel is an ordinary operator result.  The
page returns one long table ``panel, pos, row`` (``row`` is the panel row as
JSON), built as a single union so all panels run as one query.  The count
panels are all derived from one ticket cube (counts per status, priority,
department and category); the cube's plan is identical in every panel, so
Spark computes its exchange once and the tickets are scanned once for them.  The requester dashboard is per user instead: one
row per user with the counters and the ten latest tickets as an array.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskflow.functions.display import COMMENT_THREAD, TICKET_PAGE
from deskflow.functions.display import with_report_columns as add_report_columns
from deskflow.operators import rankings, reports, views
from deskflow.tables import read_tables


def _panel(name: str, df: DataFrame, pos_col: str | None = None) -> DataFrame:
    pos = F.col(pos_col).cast("bigint") if pos_col else F.lit(None).cast("bigint")
    return df.select(F.lit(name).alias("panel"), pos.alias("pos"),
                     F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row"))


def _page(panels: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, panels)


def admin_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Counters, trend, status, priority and department panels, the ten
    oldest open tickets, project counts and the staff leaderboard."""
    t = read_tables(spark, root)
    cube = reports.ticket_cube(t)
    return _page([
        _panel("summary", reports.admin_summary(t, cube)),
        _panel("trend", reports.ticket_trend(t).withColumn(
            "pos", F.row_number().over(Window.orderBy("day"))), "pos"),
        _panel("by_status", reports.tickets_by_status(t, cube)),
        _panel("live_priority", reports.live_priority_breakdown(t, cube), "pos"),
        _panel("department_workload", reports.department_workload(t, cube=cube), "pos"),
        _panel("aging", rankings.aging_tickets(t, k=10), "pos"),
        _panel("projects_by_status", reports.projects_by_status(t)),
        _panel("leaderboard", reports.staff_leaderboard(t), "pos"),
    ])


def staff_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Desk counters, category and department counts, staff workload, the
    triage queue, recent activity and project counts."""
    t = read_tables(spark, root)
    cube = reports.ticket_cube(t)
    return _page([
        _panel("summary", reports.operations_summary(t, cube)),
        _panel("by_category", reports.tickets_by_category(t, cube)),
        _panel("by_department", reports.tickets_by_department(t, cube)),
        _panel("workload", reports.staff_workload(t)),
        _panel("triage", rankings.triage_queue(t), "pos"),
        _panel("activity", rankings.recent_activity(t), "pos"),
        _panel("projects_by_status", reports.projects_by_status(t)),
    ])


def reports_page(spark: SparkSession, root: str) -> DataFrame:
    """Status, priority, department and category counts, staff throughput,
    average resolution hours, the fifty oldest open tickets (whose count is
    the page's aging figure) and projects by status."""
    t = read_tables(spark, root)
    cube = reports.ticket_cube(t)
    return _page([
        _panel("by_status", reports.tickets_by_status(t, cube)),
        _panel("by_priority", reports.tickets_by_priority(t, cube)),
        _panel("by_department", reports.tickets_by_department(t, cube)),
        _panel("by_category", reports.tickets_by_category(t, cube)),
        _panel("throughput", reports.staff_throughput(t)),
        _panel("resolution", reports.average_resolution_hours(t)),
        _panel("aging", rankings.aging_tickets(t), "pos"),
        _panel("projects_by_status", reports.projects_by_status(t)),
    ])


def requester_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """For every user: ticket counters by status set and the ten most
    recently updated tickets (with category), as one row per user."""
    t = read_tables(spark, root)
    counts = reports.requester_summary(t)
    recent = rankings.recent_tickets(t).groupBy(F.col("requester_id").alias("user_id")).agg(
        F.sort_array(F.collect_list(F.struct("pos", "ticket_id", "ticket_number", "status", "updated_at",
                                             "category_name"))).alias("recent"))
    out = counts.join(recent, "user_id", "left")
    return out.withColumn("recent", F.coalesce(F.col("recent"), F.array().cast(recent.schema["recent"].dataType)))


def with_report_columns(spark: SparkSession, root: str) -> DataFrame:
    """The ticket page's display columns over every ticket."""
    t = read_tables(spark, root)
    named = views.with_ticket_names(t, t["tickets"])
    return with_report_columns_for(named)


def with_report_columns_for(tickets: DataFrame) -> DataFrame:
    out = add_report_columns(tickets, TICKET_PAGE)
    return out.select("id", "ticket_number", "status", "priority", "created_at_text", "updated_at_text",
                      "resolved_at_text", "closed_at_text", "due_date_text", "created_at_ago", "status_class",
                      "priority_class", "category_name_shown", "department_name_shown", "assignee_name_shown",
                      "due_date_text_shown")


def comment_display(spark: SparkSession, root: str) -> DataFrame:
    """The comment thread's display columns over every kept comment."""
    t = read_tables(spark, root)
    return add_report_columns(views.comment_threads(t), COMMENT_THREAD)


REQUESTER_DASHBOARD_SQL = """
WITH c AS (""" + reports.REQUESTER_SUMMARY_SQL + """),
r AS (""" + rankings.RECENT_TICKETS_SQL + """),
g AS (SELECT requester_id,
             list({'pos': pos, 'ticket_id': ticket_id, 'ticket_number': ticket_number, 'status': status,
                   'updated_at': updated_at, 'category_name': category_name} ORDER BY pos) AS recent
      FROM r GROUP BY requester_id)
SELECT c.user_id, c.total, c.open, c.pending, c.resolved,
       CASE WHEN g.recent IS NULL THEN [] ELSE g.recent END AS recent
FROM c LEFT JOIN g ON g.requester_id = c.user_id
"""
