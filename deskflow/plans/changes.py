"""Change-application jobs over the request logs.

Each job writes the tables that its requests change to ``out`` (a new folder,
by default one in the shared checkpoint folder) and returns what became of
the requests.  Whole tables are written under their own name, rows that only
get appended to a table under ``new/<table>``, and refused requests under
``rejects``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.operators import audit, project_changes as pc, project_replay, replay, request_log, requests, ticket_changes as tc
from deskflow.session import scratch_root
from deskflow.sources import versions
from deskflow.tables import COMPACT, one_table, read_tables


def save_changes(spark: SparkSession, job: str, out: str | None, **tables: DataFrame) -> str:
    """Write each of ``tables`` below ``out``; names starting with ``new_`` hold appended rows."""
    out = out or scratch_root(spark, job)
    for name, rows in tables.items():
        rows.write.options(**COMPACT).parquet(f"{out}/{name.replace('new_', 'new/', 1)}")
    return out


def _moved(tickets: DataFrame, changes: DataFrame, **columns: str) -> DataFrame:
    """``tickets`` with the columns that ``changes`` sets on its ``ticket_id``s."""
    late = changes.select(F.col("ticket_id").alias("__id"), *[F.col(c).alias(f"__{k}") for k, c in columns.items()])
    joined = tickets.join(late, F.col("id") == F.col("__id"), "left")
    return joined.select(*[F.coalesce(f"__{c}", c).alias(c) if c in columns else c for c in tickets.columns])


def intake_tickets(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = read_tables(spark, root)
    done = tc.intake_tickets(t, t["ticket_commands"])
    save_changes(spark, "intake", out, new_tickets=done.ticket_rows, new_ticket_activity_log=done.activity,
                 new_audit_log=done.audit, new_notifications=done.notifications, rejects=done.rejects)
    return done.tickets


def claim_tickets(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = read_tables(spark, root)
    done = tc.claim_tickets(t, t["ticket_commands"])
    save_changes(spark, "claims", out, tickets=done.tickets, new_ticket_activity_log=done.activity,
                 notifications=done.notifications.select(*t["notifications"].columns))
    return done.claims


def apply_requester_updates(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = read_tables(spark, root)
    done = tc.apply_requester_updates(t, t["ticket_commands"])
    tickets = _moved(t["tickets"], done.changes, status="status", closed_at="closed_at", updated_at="updated_at")
    save_changes(spark, "requester-updates", out, tickets=tickets, new_ticket_activity_log=done.activity, rejects=done.rejects)
    return done.changes


def append_comments(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = read_tables(spark, root)
    done = tc.append_comments(t, t["ticket_commands"])
    save_changes(spark, "comments", out, new_ticket_comments=done.comment_rows, new_ticket_activity_log=done.activity,
                 tickets=_moved(t["tickets"], done.ticket_updates, updated_at="updated_at"))
    return done.comments


def mark_notifications_read(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = read_tables(spark, root)
    marked = tc.mark_notifications_read(t, t["ticket_commands"])
    read = marked.select("id", F.col("is_read").alias("__read"))
    stored = t["notifications"].join(read, "id").withColumn("is_read", F.col("__read")).select(*t["notifications"].columns)
    save_changes(spark, "notification-reads", out, notifications=stored)
    return marked


def apply_staff_updates(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One row per staff update request: its outcome, the reason if it was
    refused, and the activity it logged."""
    t = read_tables(spark, root)
    done = replay.replay_tickets(t, tc.staff_commands(t, t["ticket_commands"]), kinds=("update",))
    save_changes(spark, "staff-updates", out, tickets=done.tickets, new_ticket_activity_log=done.activity.drop("seq"),
                 rejects=done.results.filter("outcome = 'rejected'"))
    logged = done.activity.groupBy("seq").agg(F.sort_array(F.collect_list(F.struct("action", "detail"))).alias("activity"))
    return done.results.join(logged, "seq", "left")


def replay_ticket_commands(spark: SparkSession, root: str) -> DataFrame:
    """All claims, updates and comments replayed: a row per final ticket,
    activity and refused request, told apart by ``record``."""
    t = read_tables(spark, root)
    done = replay.replay_tickets(t, t["ticket_commands"])
    return one_table(ticket=done.tickets, activity=done.activity, reject=done.results.filter("outcome IN ('rejected', 'lost')"))


def create_projects(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = read_tables(spark, root)
    done = pc.create_projects(t, requests.project_creates(t["project_commands"]))
    save_changes(spark, "project-creates", out, new_projects=done.changed.drop("seq"), rejects=done.rejects)
    return done.changed


def update_projects(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = read_tables(spark, root)
    done = pc.update_projects(t, requests.project_updates(t["project_commands"]))
    save_changes(spark, "project-updates", out, projects=done.table, rejects=done.rejects)
    return done.changed


def apply_task_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = read_tables(spark, root)
    done = pc.apply_task_changes(t, requests.task_changes(t["project_commands"]))
    save_changes(spark, "task-changes", out, project_tasks=done.tasks, projects=done.projects, rejects=done.rejects)
    return done.tasks


def append_task_comments(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = read_tables(spark, root)
    rows = pc.append_task_comments(t, requests.task_comments(t["project_commands"]))
    save_changes(spark, "task-comments", out, new_project_task_comments=rows.drop("seq"))
    return rows


def apply_member_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = read_tables(spark, root)
    done = pc.apply_member_changes(t, requests.member_changes(t["project_commands"]))
    save_changes(spark, "member-changes", out, project_members=done.table, rejects=done.rejects)
    return done.table


def apply_user_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = read_tables(spark, root)
    done = pc.apply_user_changes(t, requests.user_changes(t["project_commands"]))
    save_changes(spark, "user-changes", out, users=done.table, rejects=done.rejects)
    return done.table


def derive_audit_log(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root)
    asked = requests.user_changes(t["project_commands"])
    users = pc.user_change_audit(t, asked, pc.apply_user_changes(t, asked))
    return audit.derive_audit_log(t, t["ticket_commands"], users, audit.sign_in_audit(t, t["sign_ins"]))


def audit_trail(spark: SparkSession, root: str) -> DataFrame:
    return audit.audit_trail(read_tables(spark, root), derive_audit_log(spark, root))


def apply_request_log(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Applies the whole ticket request log and publishes the next version of
    all tables that it changes in ``store``; returns the rows of each."""
    t = read_tables(spark, root)
    store = store or scratch_root(spark, "helpdesk")
    done = request_log.apply_request_log(t, t["ticket_commands"])
    versions.publish(spark, store, {**done.tables, "rejects": done.rejects})
    return request_log.count_changes(t, versions.read_latest(spark, store), done.tables)


def replay_project_commands(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = read_tables(spark, root)
    done = project_replay.replay_project_commands(t, t["project_commands"])
    save_changes(spark, "project-replay", out, projects=done.projects, project_tasks=done.project_tasks,
                 project_members=done.project_members, rejects=done.rejects)
    return done.summary
