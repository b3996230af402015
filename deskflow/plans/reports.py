"""Report jobs: dashboard counters, per-status and per-staff aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskflow.operators import presence, reports as r, service_levels, suggestions
from deskflow.tables import read_table, read_tables


def requester_summary(spark: SparkSession, root: str) -> DataFrame:
    return r.requester_summary(read_tables(spark, root))


def staff_workload(spark: SparkSession, root: str) -> DataFrame:
    return r.staff_workload(read_tables(spark, root))


def staff_throughput(spark: SparkSession, root: str) -> DataFrame:
    return r.staff_throughput(read_tables(spark, root))


def staff_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return r.staff_scorecard(read_tables(spark, root))


def staff_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return r.staff_leaderboard(read_tables(spark, root))


def unread_counts(spark: SparkSession, root: str) -> DataFrame:
    return r.unread_counts(read_tables(spark, root))


def operations_summary(spark: SparkSession, root: str) -> DataFrame:
    return r.operations_summary(read_tables(spark, root))


def admin_summary(spark: SparkSession, root: str) -> DataFrame:
    return r.admin_summary(read_tables(spark, root))


def average_resolution_hours(spark: SparkSession, root: str) -> DataFrame:
    return r.average_resolution_hours(read_tables(spark, root))


def project_summary(spark: SparkSession, root: str) -> DataFrame:
    return r.project_summary(read_tables(spark, root))


def tickets_by_status(spark: SparkSession, root: str) -> DataFrame:
    return r.tickets_by_status(read_tables(spark, root))


def tickets_by_priority(spark: SparkSession, root: str) -> DataFrame:
    return r.tickets_by_priority(read_tables(spark, root))


def projects_by_status(spark: SparkSession, root: str) -> DataFrame:
    return r.projects_by_status(read_tables(spark, root))


def tickets_by_category(spark: SparkSession, root: str) -> DataFrame:
    return r.tickets_by_category(read_tables(spark, root))


def tickets_by_department(spark: SparkSession, root: str) -> DataFrame:
    return r.tickets_by_department(read_tables(spark, root))


def live_priority_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return r.live_priority_breakdown(read_tables(spark, root))


def department_workload(spark: SparkSession, root: str) -> DataFrame:
    return r.department_workload(read_tables(spark, root))


def department_headcount(spark: SparkSession, root: str) -> DataFrame:
    return r.department_headcount(read_tables(spark, root))


def ticket_trend(spark: SparkSession, root: str) -> DataFrame:
    return r.ticket_trend(read_tables(spark, root))


def project_progress(spark: SparkSession, root: str) -> DataFrame:
    return r.project_progress(read_tables(spark, root))


def stale_project_progress(spark: SparkSession, root: str) -> DataFrame:
    return r.stale_project_progress(read_tables(spark, root))


def ticket_status_history(spark: SparkSession, root: str) -> DataFrame:
    return service_levels.ticket_status_history(read_tables(spark, root)["ticket_activity_log"])


def first_response_times(spark: SparkSession, root: str) -> DataFrame:
    return service_levels.first_response_times(read_tables(spark, root))


def sla_compliance(spark: SparkSession, root: str) -> DataFrame:
    return service_levels.sla_compliance(read_tables(spark, root))


def ticket_backlog(spark: SparkSession, root: str) -> DataFrame:
    return service_levels.ticket_backlog(read_tables(spark, root))


def concurrent_users(spark: SparkSession, root: str) -> DataFrame:
    return presence.concurrent_users(read_table(spark, root, "sign_ins"))


def suggest_resolutions(spark: SparkSession, root: str) -> DataFrame:
    return suggestions.suggest_resolutions(read_table(spark, root, "tickets"))
