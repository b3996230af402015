"""View, filter and listing jobs with their default parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskflow.operators import access, filters, numbering, rankings, views
from deskflow.tables import read_tables

# Default search text of the ticket-search job.
DEFAULT_SEARCH_TEXT = "printer"


def visible_tickets(spark: SparkSession, root: str) -> DataFrame:
    return access.visible_tickets(read_tables(spark, root))


def visible_comments(spark: SparkSession, root: str) -> DataFrame:
    return access.visible_comments(read_tables(spark, root))


def filter_tickets(spark: SparkSession, root: str) -> DataFrame:
    return filters.filter_tickets(read_tables(spark, root)["tickets"])


def search_tickets(spark: SparkSession, root: str) -> DataFrame:
    tickets = read_tables(spark, root)["tickets"]
    return filters.search_tickets(tickets, DEFAULT_SEARCH_TEXT).select("id", "ticket_number")


def filter_projects(spark: SparkSession, root: str) -> DataFrame:
    return filters.filter_projects(read_tables(spark, root)["projects"]).select("id", "name", "status")


def claimable_tickets(spark: SparkSession, root: str) -> DataFrame:
    return filters.claimable_tickets(read_tables(spark, root)["tickets"])


def overdue_tasks(spark: SparkSession, root: str) -> DataFrame:
    return filters.overdue_tasks(read_tables(spark, root)["project_tasks"])


def task_next_states(spark: SparkSession, root: str) -> DataFrame:
    return filters.task_next_states(read_tables(spark, root)["project_tasks"])


def enrich_tickets(spark: SparkSession, root: str) -> DataFrame:
    return views.enrich_tickets(read_tables(spark, root))


def comment_threads(spark: SparkSession, root: str) -> DataFrame:
    return views.comment_threads(read_tables(spark, root))


def ticket_timelines(spark: SparkSession, root: str) -> DataFrame:
    return views.ticket_timelines(read_tables(spark, root))


def ticket_dossiers(spark: SparkSession, root: str) -> DataFrame:
    return views.ticket_dossiers(read_tables(spark, root), "staff")


def user_directory(spark: SparkSession, root: str) -> DataFrame:
    return views.user_directory(read_tables(spark, root))


def staff_directory(spark: SparkSession, root: str) -> DataFrame:
    return views.staff_directory(read_tables(spark, root))


def project_details(spark: SparkSession, root: str) -> DataFrame:
    return views.project_details(read_tables(spark, root))


def task_details(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root)
    return views.task_details(t, t["project_task_comments"])


def recent_tickets(spark: SparkSession, root: str) -> DataFrame:
    return rankings.recent_tickets(read_tables(spark, root))


def notification_inbox(spark: SparkSession, root: str) -> DataFrame:
    return rankings.notification_inbox(read_tables(spark, root))


def list_tickets(spark: SparkSession, root: str) -> DataFrame:
    return rankings.list_tickets(read_tables(spark, root))


def triage_queue(spark: SparkSession, root: str) -> DataFrame:
    return rankings.triage_queue(read_tables(spark, root))


def aging_tickets(spark: SparkSession, root: str) -> DataFrame:
    return rankings.aging_tickets(read_tables(spark, root))


def recent_activity(spark: SparkSession, root: str) -> DataFrame:
    return rankings.recent_activity(read_tables(spark, root))


def project_portfolio(spark: SparkSession, root: str) -> DataFrame:
    return rankings.project_portfolio(read_tables(spark, root))


def task_board(spark: SparkSession, root: str) -> DataFrame:
    return rankings.task_board(read_tables(spark, root))


def dimension_listing(spark: SparkSession, root: str) -> DataFrame:
    return rankings.dimension_listing(read_tables(spark, root))


def fan_out_notifications(spark: SparkSession, root: str) -> DataFrame:
    return numbering.fan_out_notifications(read_tables(spark, root))


def assign_ticket_numbers(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root)
    return numbering.assign_ticket_numbers(t["tickets"], numbering.submissions(t["ticket_commands"]))
