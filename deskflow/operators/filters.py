"""Filters and predicates over tickets, projects and tasks.

All of these are plain ``filter`` chains, so Catalyst pushes the equality
tests into the Parquet scan; substring search still reads the text columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskflow.functions.dates import as_of_date
from deskflow.functions.text import like_contains
from deskflow.vocab import RESOLVED_OR_ENDED


def _given(v) -> bool:
    return v is not None and v != ""


def filter_tickets(tickets: DataFrame, status: str | None = None, priority: str | None = None,
                   category_id: int | None = None, department_id: int | None = None,
                   assigned_to: int | None = None) -> DataFrame:
    """Tickets matching every supplied equality filter; absent or empty adds none."""
    out = tickets
    for col, value in (("status", status), ("priority", priority), ("category_id", category_id),
                       ("department_id", department_id), ("assigned_to", assigned_to)):
        if _given(value):
            out = out.filter(F.col(col) == F.lit(value))
    return out


def search_tickets(tickets: DataFrame, text: str) -> DataFrame:
    """Tickets whose title, description or number contains ``text``.

    ``%`` and ``_`` in the text are wildcards and only A-Z fold case, as in
    the application's LIKE search.
    """
    if not _given(text):
        return tickets
    return tickets.filter(
        like_contains("title", text) | like_contains("description", text)
        | like_contains("ticket_number", text)
    )


SEARCH_TICKETS_SQL = """
SELECT id, ticket_number FROM tickets
WHERE translate(title, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%printer%'
   OR translate(description, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%printer%'
   OR translate(ticket_number, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%printer%'
"""


def filter_projects(projects: DataFrame, status: str | None = None, text: str | None = None) -> DataFrame:
    """Projects with an exact status and/or ``%text%`` in name or description."""
    out = projects
    if _given(status):
        out = out.filter(F.col("status") == F.lit(status))
    if _given(text):
        out = out.filter(like_contains("name", text) | like_contains("description", text))
    return out


# Both parameters absent: every project.
FILTER_PROJECTS_SQL = "SELECT id, name, status FROM projects"

# The same filter with status 'Ongoing' and text 'print'.
FILTER_PROJECTS_ONGOING_PRINT_SQL = """
SELECT id, name, status FROM projects
WHERE status = 'Ongoing'
  AND (translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%print%'
       OR COALESCE(translate(description, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%print%', FALSE))
"""


def claimable_tickets(tickets: DataFrame) -> DataFrame:
    """Unassigned tickets not Resolved, Closed or Cancelled (compared exactly)."""
    return tickets.filter(
        F.col("assigned_to").isNull() & ~F.col("status").isin(*RESOLVED_OR_ENDED)
    ).select("id", "ticket_number", "status", "priority")


CLAIMABLE_TICKETS_SQL = """
SELECT id, ticket_number, status, priority FROM tickets
WHERE assigned_to IS NULL AND status NOT IN ('Resolved','Closed','Cancelled')
"""


def overdue_tasks(tasks: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Open tasks due strictly before as_of's date, with whole days overdue."""
    today = as_of_date(as_of)
    return tasks.filter(
        F.col("due_date").isNotNull() & (F.col("due_date") < today)
        & ~F.col("status").isin("Completed", "Cancelled")
    ).select("id", "project_id", "due_date", "status",
             F.datediff(today, F.col("due_date")).cast("int").alias("days_overdue"))


OVERDUE_TASKS_SQL = """
SELECT id, project_id, due_date, status,
       CAST(DATE '2027-01-01' - due_date AS INTEGER) AS days_overdue
FROM project_tasks
WHERE due_date IS NOT NULL AND due_date < DATE '2027-01-01'
  AND status NOT IN ('Completed','Cancelled')
"""

# Status moves the task board offers from each task status.
TASK_MOVES = {
    "Pending": ("In Progress",),
    "In Progress": ("Completed", "Pending"),
    "Completed": ("In Progress",),
    "Cancelled": ("Pending",),
}


def task_next_states(tasks: DataFrame) -> DataFrame:
    """One row per task and offered next status; other statuses offer nothing."""
    moves = F.lit(None).cast("array<string>")
    for status, nxt in reversed(list(TASK_MOVES.items())):
        moves = F.when(F.col("status") == status, F.array(*[F.lit(s) for s in nxt])).otherwise(moves)
    return tasks.select(F.col("id").alias("task_id"), "status", F.explode(moves).alias("next_status"))


TASK_NEXT_STATES_SQL = """
WITH m(status, next_status) AS (VALUES ('Pending','In Progress'), ('In Progress','Completed'),
  ('In Progress','Pending'), ('Completed','In Progress'), ('Cancelled','Pending'))
SELECT pt.id AS task_id, pt.status, m.next_status
FROM project_tasks pt JOIN m ON m.status = pt.status
"""

# No parameters: every ticket, columns unchanged.
FILTER_TICKETS_SQL = "SELECT * FROM tickets"

# Status 'Open' and priority 'High'.
FILTER_TICKETS_OPEN_HIGH_SQL = "SELECT * FROM tickets WHERE status = 'Open' AND priority = 'High'"
