"""Dashboard and report aggregates over tickets, staff and projects.

Every report aggregates the fact table first (partial plus final hash
aggregation, so a hot requester or assignee is combined map-side) and joins
the small result to its dimension afterwards.  Counts are zero, never null.
Each ``*_SQL`` constant states the same result in DuckDB SQL over tables
registered under their own names; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskflow.functions.dates import as_of_date, as_of_literal, elapsed_seconds
from deskflow.functions.numbers import round_half_away, rounded_percent
from deskflow.functions.ordering import ordinal, top_k
from deskflow.operators.people import staff_users
from deskflow.vocab import (
    DONE, NOT_LIVE, PRIORITY_RANK, RESOLVED_OR_ENDED, WAITING, WORKING,
)


def count_if(cond: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("bigint")


def _zero(*names: str) -> dict[str, int]:
    return {n: 0 for n in names}


def _status(*values: str) -> Column:
    return F.col("status").isin(*values)


def _live() -> Column:
    return ~F.col("status").isin(*NOT_LIVE)


def _unresolved() -> Column:
    return ~F.col("status").isin(*RESOLVED_OR_ENDED)


def _one_row(*frames: DataFrame) -> DataFrame:
    """Combine one-row aggregates side by side with an equi-join on a constant."""
    out = frames[0].withColumn("__one", F.lit(1))
    for f in frames[1:]:
        out = out.join(F.broadcast(f.withColumn("__one", F.lit(1))), "__one")
    return out.drop("__one")


# --- per user --------------------------------------------------------------

def requester_summary(t) -> DataFrame:
    """Per user: requested tickets in total and by working, waiting and done sets."""
    counts = t["tickets"].groupBy(F.col("requester_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("total"),
        count_if(_status(*WORKING)).alias("open"),
        count_if(_status(*WAITING)).alias("pending"),
        count_if(_status(*DONE)).alias("resolved"),
    )
    return (
        t["users"].select(F.col("id").alias("user_id"))
        .join(counts, "user_id", "left")
        .fillna(_zero("total", "open", "pending", "resolved"))
    )


REQUESTER_SUMMARY_SQL = """
SELECT u.id AS user_id,
       CAST(COALESCE(c.total, 0) AS BIGINT) AS total,
       CAST(COALESCE(c.open, 0) AS BIGINT) AS open,
       CAST(COALESCE(c.pending, 0) AS BIGINT) AS pending,
       CAST(COALESCE(c.resolved, 0) AS BIGINT) AS resolved
FROM users u LEFT JOIN (
  SELECT requester_id, COUNT(*) AS total,
         COUNT_IF(status IN ('New','Open','In Progress')) AS open,
         COUNT_IF(status IN ('Pending','Waiting for User')) AS pending,
         COUNT_IF(status IN ('Resolved','Closed')) AS resolved
  FROM tickets GROUP BY requester_id) c ON c.requester_id = u.id
"""


def _assignee_counts(t, **aggs: Column) -> DataFrame:
    return t["tickets"].groupBy(F.col("assigned_to").alias("user_id")).agg(
        *[c.alias(n) for n, c in aggs.items()]
    )


def staff_workload(t) -> DataFrame:
    """Unresolved tickets per staff member, idle and inactive staff at zero."""
    counts = _assignee_counts(t, open_count=count_if(_unresolved()))
    return (
        staff_users(t).select(F.col("id").alias("user_id"), "full_name")
        .join(counts, "user_id", "left").fillna(_zero("open_count"))
    )


STAFF_WORKLOAD_SQL = """
SELECT u.id AS user_id, u.full_name,
       CAST(COUNT(tk.id) AS BIGINT) AS open_count
FROM users u JOIN roles r ON r.id = u.role_id AND r.name IN ('admin','it_staff')
LEFT JOIN tickets tk ON tk.assigned_to = u.id
     AND tk.status NOT IN ('Resolved','Closed','Cancelled')
GROUP BY u.id, u.full_name
"""


def staff_throughput(t) -> DataFrame:
    """Per staff member: assigned tickets in total, done and still unresolved."""
    counts = _assignee_counts(
        t, total=F.count(F.lit(1)), resolved=count_if(_status(*DONE)), open=count_if(_unresolved())
    )
    return (
        staff_users(t).select(F.col("id").alias("user_id"), "full_name")
        .join(counts, "user_id", "left").fillna(_zero("total", "resolved", "open"))
    )


STAFF_THROUGHPUT_SQL = """
SELECT u.id AS user_id, u.full_name,
       CAST(COUNT(tk.id) AS BIGINT) AS total,
       CAST(COALESCE(COUNT_IF(tk.status IN ('Resolved','Closed')), 0) AS BIGINT) AS resolved,
       CAST(COALESCE(COUNT_IF(tk.status NOT IN ('Resolved','Closed','Cancelled')), 0) AS BIGINT) AS open
FROM users u JOIN roles r ON r.id = u.role_id AND r.name IN ('admin','it_staff')
LEFT JOIN tickets tk ON tk.assigned_to = u.id
GROUP BY u.id, u.full_name
"""


def _resolution_seconds() -> Column:
    return F.when(
        F.col("resolved_at").isNotNull() & F.col("created_at").isNotNull(),
        elapsed_seconds(F.col("created_at"), F.col("resolved_at")),
    )


def staff_scorecard(t) -> DataFrame:
    """Per active staff member: tickets and tasks assigned and done, mean hours.

    One aggregate per fact table, each joined once to the active staff.
    """
    secs = _resolution_seconds()
    tickets = _assignee_counts(
        t,
        tickets_assigned=F.count(F.lit(1)),
        tickets_resolved=count_if(_status(*DONE)),
        __secs=F.sum(secs),
        __n=F.count(secs),
    ).withColumn(
        "avg_hours",
        F.when(F.col("__n") > 0,
               round_half_away(F.col("__secs").cast("double") / F.col("__n") / 3600.0, 1)),
    ).drop("__secs", "__n")
    tasks = t["project_tasks"].groupBy(F.col("assigned_to").alias("user_id")).agg(
        F.count(F.lit(1)).alias("tasks_assigned"),
        count_if(F.col("status") == "Completed").alias("tasks_done"),
    )
    card = (
        staff_users(t, active_only=True).select(F.col("id").alias("user_id"), "full_name")
        .join(tickets, "user_id", "left").join(tasks, "user_id", "left")
        .fillna(_zero("tickets_assigned", "tickets_resolved", "tasks_assigned", "tasks_done"))
    )
    card = ordinal(
        card, [F.col("tickets_resolved").desc(), F.col("tasks_done").desc(), F.col("user_id").asc()]
    )
    return card.select(
        "user_id", "full_name", "pos", "tickets_assigned", "tickets_resolved", "avg_hours",
        "tasks_assigned", "tasks_done",
    )


STAFF_SCORECARD_SQL = """
WITH s AS (
  SELECT u.id, u.full_name FROM users u JOIN roles r ON r.id = u.role_id
  WHERE u.is_active AND r.name IN ('admin','it_staff')),
tk AS (
  SELECT assigned_to, COUNT(*) AS n, COUNT_IF(status IN ('Resolved','Closed')) AS done,
         SUM(CASE WHEN resolved_at IS NOT NULL AND created_at IS NOT NULL
                  THEN epoch(resolved_at) - epoch(created_at) END) AS secs,
         COUNT(CASE WHEN resolved_at IS NOT NULL AND created_at IS NOT NULL THEN 1 END) AS nres
  FROM tickets GROUP BY assigned_to),
ta AS (
  SELECT assigned_to, COUNT(*) AS n, COUNT_IF(status = 'Completed') AS done
  FROM project_tasks GROUP BY assigned_to),
j AS (
  SELECT s.id AS user_id, s.full_name,
         CAST(COALESCE(tk.n, 0) AS BIGINT) AS tickets_assigned,
         CAST(COALESCE(tk.done, 0) AS BIGINT) AS tickets_resolved,
         CASE WHEN tk.nres > 0 THEN ROUND(CAST(tk.secs AS DOUBLE) / tk.nres / 3600.0, 1) END AS avg_hours,
         CAST(COALESCE(ta.n, 0) AS BIGINT) AS tasks_assigned,
         CAST(COALESCE(ta.done, 0) AS BIGINT) AS tasks_done
  FROM s LEFT JOIN tk ON tk.assigned_to = s.id LEFT JOIN ta ON ta.assigned_to = s.id)
SELECT user_id, full_name,
       CAST(ROW_NUMBER() OVER (ORDER BY tickets_resolved DESC, tasks_done DESC, user_id) AS BIGINT) AS pos,
       tickets_assigned, tickets_resolved, avg_hours, tasks_assigned, tasks_done
FROM j
"""


def staff_leaderboard(t) -> DataFrame:
    """Staff scorecard with rounded rates, the overall score, a band and the top flag."""
    card = staff_scorecard(t)
    ticket_rate = rounded_percent(F.col("tickets_resolved"), F.col("tickets_assigned"))
    task_rate = rounded_percent(F.col("tasks_done"), F.col("tasks_assigned"))
    out = card.withColumn("ticket_rate", ticket_rate).withColumn("task_rate", task_rate)
    out = out.withColumn(
        "overall", F.floor((F.col("ticket_rate") + F.col("task_rate")).cast("double") / 2 + 0.5).cast("bigint")
    )
    out = out.withColumn(
        "band",
        F.when(F.col("overall") >= 75, "success").when(F.col("overall") >= 40, "warning").otherwise("danger"),
    ).withColumn(
        "is_top",
        (F.col("pos") == 1) & ((F.col("tickets_resolved") > 0) | (F.col("tasks_done") > 0)),
    )
    return out.select("user_id", "pos", "ticket_rate", "task_rate", "overall", "band", "is_top")


STAFF_LEADERBOARD_SQL = """
WITH c AS (""" + STAFF_SCORECARD_SQL + """),
r AS (
  SELECT user_id, pos, tickets_resolved, tasks_done,
         CAST(CASE WHEN tickets_assigned = 0 THEN 0
              ELSE FLOOR(CAST(tickets_resolved AS DOUBLE) / tickets_assigned * 100 + 0.5) END AS BIGINT) AS ticket_rate,
         CAST(CASE WHEN tasks_assigned = 0 THEN 0
              ELSE FLOOR(CAST(tasks_done AS DOUBLE) / tasks_assigned * 100 + 0.5) END AS BIGINT) AS task_rate
  FROM c)
SELECT user_id, pos, ticket_rate, task_rate,
       CAST(FLOOR((ticket_rate + task_rate) / 2.0 + 0.5) AS BIGINT) AS overall,
       CASE WHEN FLOOR((ticket_rate + task_rate) / 2.0 + 0.5) >= 75 THEN 'success'
            WHEN FLOOR((ticket_rate + task_rate) / 2.0 + 0.5) >= 40 THEN 'warning'
            ELSE 'danger' END AS band,
       (pos = 1 AND (tickets_resolved > 0 OR tasks_done > 0)) AS is_top
FROM r
"""


def unread_counts(t) -> DataFrame:
    """Unread notifications per staff member with the top-bar badge label."""
    counts = t["notifications"].groupBy("user_id").agg(count_if(~F.col("is_read")).alias("unread"))
    out = (
        staff_users(t).select(F.col("id").alias("user_id"))
        .join(counts, "user_id", "left").fillna(_zero("unread"))
    )
    return out.withColumn(
        "label",
        F.when(F.col("unread") == 0, F.lit(None).cast("string"))
        .when(F.col("unread") > 99, "99+")
        .otherwise(F.col("unread").cast("string")),
    )


UNREAD_COUNTS_SQL = """
WITH c AS (SELECT u.id AS user_id, CAST(COUNT(n.id) AS BIGINT) AS unread
  FROM users u JOIN roles r ON r.id = u.role_id AND r.name IN ('admin','it_staff')
  LEFT JOIN notifications n ON n.user_id = u.id AND NOT n.is_read
  GROUP BY u.id)
SELECT user_id, unread,
       CASE WHEN unread = 0 THEN NULL WHEN unread > 99 THEN '99+' ELSE CAST(unread AS VARCHAR) END AS label
FROM c
"""


# --- ticket counts shared by the dashboard panels ---------------------------

CUBE_KEYS = ("status", "priority", "department_id", "category_id")


def ticket_cube(t) -> DataFrame:
    """Ticket counts per (status, priority, department, category): a small
    table every count panel of a page can be derived from, so a page scans
    the tickets once.  Its size is bounded by the distinct key combinations,
    not by the number of tickets."""
    return t["tickets"].groupBy(*CUBE_KEYS).agg(F.count(F.lit(1)).alias("n"))


def _counted(t, cube: DataFrame | None) -> DataFrame:
    """Tickets (or a ticket cube) as rows of the cube keys with a count ``n``."""
    if cube is not None:
        return cube
    return t["tickets"].select(*CUBE_KEYS, F.lit(1).cast("bigint").alias("n"))


def sum_if(cond: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col("n")).otherwise(0)), F.lit(0)).cast("bigint")


def _total() -> Column:
    return F.coalesce(F.sum("n"), F.lit(0)).cast("bigint")


# --- one-row counters ------------------------------------------------------

def operations_summary(t, cube: DataFrame | None = None) -> DataFrame:
    """One row of support-desk counters."""
    return _counted(t, cube).agg(
        _total().alias("total"),
        sum_if(F.col("status") == "New").alias("new"),
        sum_if(F.col("status") == "In Progress").alias("in_progress"),
        sum_if(_status(*WAITING)).alias("pending"),
        sum_if(F.col("status") == "Resolved").alias("resolved"),
        sum_if((F.col("priority") == "Urgent") & _live()).alias("urgent"),
    )


OPERATIONS_SUMMARY_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS total,
       CAST(COUNT_IF(status = 'New') AS BIGINT) AS new,
       CAST(COUNT_IF(status = 'In Progress') AS BIGINT) AS in_progress,
       CAST(COUNT_IF(status IN ('Pending','Waiting for User')) AS BIGINT) AS pending,
       CAST(COUNT_IF(status = 'Resolved') AS BIGINT) AS resolved,
       CAST(COUNT_IF(priority = 'Urgent' AND status NOT IN ('Closed','Cancelled')) AS BIGINT) AS urgent
FROM tickets
"""


def admin_summary(t, cube: DataFrame | None = None) -> DataFrame:
    """One row of administrator counters and the live share of tickets."""
    users = t["users"].agg(count_if(F.col("is_active")).alias("users"))
    depts = t["departments"].agg(F.count(F.lit(1)).alias("departments"))
    tickets = _counted(t, cube).agg(
        _total().alias("tickets"),
        sum_if(_live()).alias("open"),
        sum_if(_live() & (F.col("priority") == "Urgent")).alias("urgent"),
    )
    projects = t["projects"].agg(
        F.count(F.lit(1)).alias("projects"),
        count_if(F.col("status") == "Ongoing").alias("ongoing"),
    )
    out = _one_row(users, depts, tickets, projects)
    return out.withColumn("open_percent", rounded_percent(F.col("open"), F.col("tickets"))).select(
        "users", "departments", "tickets", "open", "urgent", "projects", "ongoing", "open_percent"
    )


ADMIN_SUMMARY_SQL = """
WITH u AS (SELECT CAST(COUNT_IF(is_active) AS BIGINT) AS users FROM users),
d AS (SELECT CAST(COUNT(*) AS BIGINT) AS departments FROM departments),
t AS (SELECT CAST(COUNT(*) AS BIGINT) AS tickets,
             CAST(COUNT_IF(status NOT IN ('Closed','Cancelled')) AS BIGINT) AS open,
             CAST(COUNT_IF(status NOT IN ('Closed','Cancelled') AND priority = 'Urgent') AS BIGINT) AS urgent
      FROM tickets),
p AS (SELECT CAST(COUNT(*) AS BIGINT) AS projects,
             CAST(COUNT_IF(status = 'Ongoing') AS BIGINT) AS ongoing FROM projects)
SELECT users, departments, tickets, open, urgent, projects, ongoing,
       CAST(CASE WHEN tickets = 0 THEN 0 ELSE FLOOR(CAST(open AS DOUBLE) / tickets * 100 + 0.5) END AS BIGINT) AS open_percent
FROM u, d, t, p
"""


def average_resolution_hours(t) -> DataFrame:
    """Mean creation-to-resolution time in hours, one decimal, over resolved tickets.

    Whole seconds are summed so the result does not depend on partitioning.
    """
    secs = _resolution_seconds()
    agg = t["tickets"].agg(F.sum(secs).alias("__secs"), F.count(secs).alias("tickets_counted"))
    return agg.select(
        F.coalesce(
            round_half_away(F.col("__secs").cast("double") / F.col("tickets_counted") / 3600.0, 1),
            F.lit(0.0),
        ).alias("avg_hours"),
        F.col("tickets_counted").cast("bigint"),
    )


AVERAGE_RESOLUTION_HOURS_SQL = """
SELECT COALESCE(ROUND(CAST(SUM(epoch(resolved_at) - epoch(created_at)) AS DOUBLE) / COUNT(*) / 3600.0, 1), 0.0) AS avg_hours,
       CAST(COUNT(*) AS BIGINT) AS tickets_counted
FROM tickets WHERE resolved_at IS NOT NULL AND created_at IS NOT NULL
"""


def project_summary(t, as_of: dt.datetime | str | None = None) -> DataFrame:
    """One row: total, ongoing, completed and delayed projects as of a date."""
    today = as_of_date(as_of)
    return t["projects"].agg(
        F.count(F.lit(1)).alias("total"),
        count_if(F.col("status") == "Ongoing").alias("ongoing"),
        count_if(F.col("status") == "Completed").alias("completed"),
        count_if((F.col("status") != "Completed") & F.col("target_date").isNotNull()
                 & (F.col("target_date") < today)).alias("delayed"),
    )


PROJECT_SUMMARY_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS total,
       CAST(COUNT_IF(status = 'Ongoing') AS BIGINT) AS ongoing,
       CAST(COUNT_IF(status = 'Completed') AS BIGINT) AS completed,
       CAST(COUNT_IF(status <> 'Completed' AND target_date IS NOT NULL
                     AND target_date < DATE '2027-01-01') AS BIGINT) AS delayed
FROM projects
"""


# --- counts per value --------------------------------------------------------

def tickets_by_status(t, cube: DataFrame | None = None) -> DataFrame:
    return _counted(t, cube).groupBy("status").agg(_total().alias("count"))


TICKETS_BY_STATUS_SQL = "SELECT status, CAST(COUNT(*) AS BIGINT) AS count FROM tickets GROUP BY status"


def tickets_by_priority(t, cube: DataFrame | None = None) -> DataFrame:
    return _counted(t, cube).groupBy("priority").agg(_total().alias("count"))


TICKETS_BY_PRIORITY_SQL = (
    "SELECT priority, CAST(COUNT(*) AS BIGINT) AS count FROM tickets GROUP BY priority"
)


def projects_by_status(t) -> DataFrame:
    return t["projects"].groupBy("status").agg(F.count(F.lit(1)).alias("count"))


PROJECTS_BY_STATUS_SQL = "SELECT status, CAST(COUNT(*) AS BIGINT) AS count FROM projects GROUP BY status"


def _counts_by_dimension_name(facts: DataFrame, key: str, dim: DataFrame) -> DataFrame:
    """Count facts (rows with a count ``n``) per dimension name, null when
    the key is absent or dangling.

    Facts are counted per key first; only the small per-key result meets the
    fixed-size dimension.  Grouping by the raw name comes before labelling.
    """
    per_key = facts.groupBy(F.col(key).alias("__key")).agg(_total().alias("__n"))
    names = F.broadcast(dim.select(F.col("id").alias("__key"), F.col("name").alias("__name")))
    return (
        per_key.join(names, "__key", "left")
        .groupBy("__name").agg(F.sum("__n").cast("bigint").alias("count"))
    )


def tickets_by_category(t, cube: DataFrame | None = None) -> DataFrame:
    grouped = _counts_by_dimension_name(_counted(t, cube), "category_id", t["ticket_categories"])
    return grouped.select(F.coalesce("__name", F.lit("Uncategorized")).alias("category"), "count")


TICKETS_BY_CATEGORY_SQL = """
SELECT COALESCE(c.name, 'Uncategorized') AS category, CAST(COUNT(*) AS BIGINT) AS count
FROM tickets tk LEFT JOIN ticket_categories c ON c.id = tk.category_id
GROUP BY c.name
"""


def tickets_by_department(t, cube: DataFrame | None = None) -> DataFrame:
    grouped = _counts_by_dimension_name(_counted(t, cube), "department_id", t["departments"])
    return grouped.select(F.coalesce("__name", F.lit("Unknown")).alias("department"), "count")


TICKETS_BY_DEPARTMENT_SQL = """
SELECT COALESCE(d.name, 'Unknown') AS department, CAST(COUNT(*) AS BIGINT) AS count
FROM tickets tk LEFT JOIN departments d ON d.id = tk.department_id
GROUP BY d.name
"""


def live_priority_breakdown(t, cube: DataFrame | None = None) -> DataFrame:
    """Live tickets for exactly Urgent, High, Medium and Low: always four rows."""
    spine = t["tickets"].sparkSession.createDataFrame(
        [(i + 1, p) for i, p in enumerate(PRIORITY_RANK)], "pos int, priority string"
    )
    counts = (
        _counted(t, cube).filter(_live() & F.col("priority").isin(*PRIORITY_RANK))
        .groupBy("priority").agg(_total().alias("count"))
    )
    return spine.join(F.broadcast(counts), "priority", "left").fillna(_zero("count")).select(
        "pos", "priority", "count"
    )


LIVE_PRIORITY_BREAKDOWN_SQL = """
WITH s(pos, priority) AS (VALUES (1, 'Urgent'), (2, 'High'), (3, 'Medium'), (4, 'Low'))
SELECT CAST(s.pos AS INTEGER) AS pos, s.priority,
       CAST(COUNT(tk.id) AS BIGINT) AS count
FROM s LEFT JOIN tickets tk ON tk.priority = s.priority AND tk.status NOT IN ('Closed','Cancelled')
GROUP BY s.pos, s.priority
"""


def department_workload(t, k: int = 8, cube: DataFrame | None = None) -> DataFrame:
    """Top k departments by live tickets; unknown departments count as Unassigned."""
    grouped = _counts_by_dimension_name(_counted(t, cube).filter(_live()), "department_id", t["departments"])
    labelled = grouped.select(F.coalesce("__name", F.lit("Unassigned")).alias("department"), "count")
    ranked = top_k(labelled, [F.col("count").desc(), F.col("department").asc()], k)
    return ranked.select(F.col("pos").cast("int"), "department", "count")


DEPARTMENT_WORKLOAD_SQL = """
WITH g AS (
  SELECT COALESCE(d.name, 'Unassigned') AS department, CAST(COUNT(*) AS BIGINT) AS count
  FROM tickets tk LEFT JOIN departments d ON d.id = tk.department_id
  WHERE tk.status NOT IN ('Closed','Cancelled')
  GROUP BY d.name)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY count DESC, department) AS INTEGER) AS pos, department, count
FROM g ORDER BY count DESC, department LIMIT 8
"""


def department_headcount(t) -> DataFrame:
    """Users per department, inactive included, empty departments at zero."""
    counts = t["users"].groupBy(F.col("department_id")).agg(F.count(F.lit(1)).alias("users"))
    depts = t["departments"].select(F.col("id").alias("department_id"), "name")
    out = depts.join(counts, "department_id", "left").fillna(_zero("users"))
    # The department list is a fixed-size dimension, so one window is enough.
    pos = F.row_number().over(Window.orderBy(F.col("name").asc(), F.col("department_id").asc()))
    return out.withColumn("pos", pos.cast("bigint")).select("department_id", "name", "pos", "users")


DEPARTMENT_HEADCOUNT_SQL = """
SELECT d.id AS department_id, d.name,
       CAST(ROW_NUMBER() OVER (ORDER BY d.name COLLATE "C", d.id) AS BIGINT) AS pos,
       CAST(COUNT(u.id) AS BIGINT) AS users
FROM departments d LEFT JOIN users u ON u.department_id = d.id
GROUP BY d.id, d.name
"""


# --- trend ---------------------------------------------------------------------

def ticket_trend(t, as_of: dt.datetime | str | None = None, days: int = 14) -> DataFrame:
    """Created and resolved tickets per day for ``days`` days ending on as_of's date.

    The raw timestamps are compared with the window's bounds, so the filter
    reaches the file scan before any date is derived.
    """
    last = as_of_date(as_of)
    first = F.date_sub(last, days - 1)
    lo = first.cast("timestamp_ntz")
    hi = F.date_add(last, 1).cast("timestamp_ntz")
    tk = t["tickets"]
    created = (
        tk.filter((F.col("created_at") >= lo) & (F.col("created_at") < hi))
        .groupBy(F.to_date("created_at").alias("day")).agg(F.count(F.lit(1)).alias("created"))
    )
    resolved = (
        tk.filter((F.col("resolved_at") >= lo) & (F.col("resolved_at") < hi))
        .groupBy(F.to_date("resolved_at").alias("day")).agg(F.count(F.lit(1)).alias("resolved"))
    )
    spine = tk.sparkSession.range(1).select(F.explode(F.sequence(first, last)).alias("day"))
    return (
        spine.join(created, "day", "left").join(resolved, "day", "left")
        .fillna(_zero("created", "resolved"))
        .select("day", F.date_format("day", "MM-dd").alias("label"), "created", "resolved")
    )


TICKET_TREND_SQL = """
WITH s AS (SELECT CAST(d AS DATE) AS day
           FROM generate_series(DATE '2026-12-19', DATE '2027-01-01', INTERVAL 1 DAY) g(d))
SELECT s.day, strftime(s.day, '%m-%d') AS label,
       CAST((SELECT COUNT(*) FROM tickets WHERE CAST(created_at AS DATE) = s.day) AS BIGINT) AS created,
       CAST((SELECT COUNT(*) FROM tickets WHERE CAST(resolved_at AS DATE) = s.day) AS BIGINT) AS resolved
FROM s
"""


# --- projects ------------------------------------------------------------------

def _task_counts(t) -> DataFrame:
    return t["project_tasks"].groupBy(F.col("project_id")).agg(
        F.count(F.lit(1)).alias("tasks_total"),
        count_if(F.col("status") == "Completed").alias("tasks_done"),
    )


def project_progress(t) -> DataFrame:
    """Task totals and percent complete recomputed from each project's tasks."""
    out = (
        t["projects"].select(F.col("id").alias("project_id"))
        .join(_task_counts(t), "project_id", "left").fillna(_zero("tasks_total", "tasks_done"))
    )
    return out.withColumn(
        "percent", rounded_percent(F.col("tasks_done"), F.col("tasks_total")).cast("int")
    )


PROJECT_PROGRESS_SQL = """
SELECT p.id AS project_id, CAST(COUNT(pt.id) AS BIGINT) AS tasks_total,
       CAST(COALESCE(COUNT_IF(pt.status = 'Completed'), 0) AS BIGINT) AS tasks_done,
       CAST(CASE WHEN COUNT(pt.id) = 0 THEN 0
            ELSE FLOOR(CAST(COUNT_IF(pt.status = 'Completed') AS DOUBLE) / COUNT(pt.id) * 100 + 0.5) END AS INTEGER) AS percent
FROM projects p LEFT JOIN project_tasks pt ON pt.project_id = p.id
GROUP BY p.id
"""


def stale_project_progress(t) -> DataFrame:
    """Projects whose stored progress differs from the recomputed percent."""
    stored = t["projects"].select(F.col("id").alias("project_id"), F.col("progress").alias("stored_progress"))
    out = stored.join(project_progress(t).select("project_id", "percent"), "project_id", "inner")
    return out.filter(F.col("stored_progress") != F.col("percent")).select(
        "project_id", "stored_progress", F.col("percent").alias("computed_percent"),
        (F.col("stored_progress") - F.col("percent")).cast("int").alias("difference"),
    )


STALE_PROJECT_PROGRESS_SQL = """
WITH pp AS (""" + PROJECT_PROGRESS_SQL + """)
SELECT p.id AS project_id, p.progress AS stored_progress, pp.percent AS computed_percent,
       CAST(p.progress - pp.percent AS INTEGER) AS difference
FROM projects p JOIN pp ON pp.project_id = p.id
WHERE p.progress <> pp.percent
"""
