"""Ordered lists: per-user top-k, dashboard queues and the pick lists.

Top-k lists limit before they enrich: the limit runs on the narrow fact
rows and only the kept rows meet the name lookups.  Per-group top-k uses a
``row_number() <= k`` window, which Spark runs as a partial limit on each
input partition before the shuffle, so a hot requester or recipient sends
at most k rows per partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskflow.functions.dates import as_of_literal, elapsed_days
from deskflow.functions.ordering import ordinal, pair_all, top_k, top_k_per_group
from deskflow.operators.filters import filter_projects, filter_tickets, search_tickets
from deskflow.operators.people import add_names_to_few, names, staff_users, viewer_profiles
from deskflow.operators.reports import count_if
from deskflow.operators.views import category_names, department_names, with_ticket_names
from deskflow.vocab import NOT_LIVE, PRIORITY_RANK, RESOLVED_OR_ENDED


def _rank(col: str, values: tuple[str, ...], other: int | None) -> Column:
    out = F.lit(other) if other is not None else F.lit(None).cast("int")
    for i, v in reversed(list(enumerate(values, start=1))):
        out = F.when(F.col(col) == v, F.lit(i)).otherwise(out)
    return out


def recent_tickets(t, k: int = 10) -> DataFrame:
    """Each requester's k most recently updated tickets, with category name."""
    tickets = t["tickets"].select(F.col("id").alias("ticket_id"), "requester_id", "ticket_number", "status",
                                  "updated_at", "category_id")
    top = top_k_per_group(tickets, ["requester_id"],
                          [F.col("updated_at").desc_nulls_last(), F.col("ticket_id").desc()], k)
    return top.join(category_names(t), "category_id", "left").select(
        "requester_id", F.col("pos").cast("int"), "ticket_id", "ticket_number", "status", "updated_at",
        "category_name",
    )


RECENT_TICKETS_SQL = """
SELECT requester_id, CAST(pos AS INTEGER) AS pos, ticket_id, ticket_number, status, updated_at, category_name
FROM (SELECT tk.requester_id, tk.id AS ticket_id, tk.ticket_number, tk.status, tk.updated_at,
             c.name AS category_name,
             ROW_NUMBER() OVER (PARTITION BY tk.requester_id ORDER BY tk.updated_at DESC NULLS LAST, tk.id DESC) AS pos
      FROM tickets tk LEFT JOIN ticket_categories c ON c.id = tk.category_id)
WHERE pos <= 10
"""


def notification_inbox(t, k: int = 60) -> DataFrame:
    """Each staff member's k newest notifications about existing tickets."""
    staff = staff_users(t).select(F.col("id").alias("user_id"))
    tickets = t["tickets"].select(F.col("id").alias("ticket_id"), "ticket_number", "title", "status",
                                  "assigned_to")
    notes = t["notifications"].join(staff, "user_id", "left_semi").join(tickets, "ticket_id", "left_semi")
    top = top_k_per_group(notes, ["user_id"], [F.col("created_at").desc(), F.col("id").desc()], k)
    out = top.join(tickets, "ticket_id").join(names(t, "assigned_to", "assignee_name"), "assigned_to", "left")
    return out.select("user_id", F.col("pos").cast("int"), F.col("id").alias("notification_id"), "ticket_id",
                      "ticket_number", "title", "status", "assignee_name", "is_read", "created_at")


NOTIFICATION_INBOX_SQL = """
SELECT user_id, CAST(pos AS INTEGER) AS pos, notification_id, ticket_id, ticket_number, title, status,
       assignee_name, is_read, created_at
FROM (SELECT n.user_id, n.id AS notification_id, n.ticket_id, tk.ticket_number, tk.title, tk.status,
             a.full_name AS assignee_name, n.is_read, n.created_at,
             ROW_NUMBER() OVER (PARTITION BY n.user_id ORDER BY n.created_at DESC, n.id DESC) AS pos
      FROM notifications n
      JOIN users u ON u.id = n.user_id JOIN roles r ON r.id = u.role_id AND r.name IN ('admin','it_staff')
      JOIN tickets tk ON tk.id = n.ticket_id
      LEFT JOIN users a ON a.id = tk.assigned_to)
WHERE pos <= 60
"""


def list_tickets(t, k: int = 500, mine: bool = False, status: str | None = None,
                 priority: str | None = None, category_id: int | None = None,
                 department_id: int | None = None, assigned_to: int | None = None,
                 text: str | None = None) -> DataFrame:
    """For every viewer, the k newest visible tickets after filters and search.

    Staff without ``mine`` all see the same list, so it is computed once as a
    distributed top-k, named once and paired with the staff viewers;
    requesters (and staff with ``mine``) meet only the k newest of their own.
    """
    matching = search_tickets(
        filter_tickets(t["tickets"], status, priority, category_id, department_id, assigned_to), text or ""
    ).select(F.col("id").alias("ticket_id"), "ticket_number", "title", "status", "priority", "category_id",
             "department_id", "requester_id", "assigned_to", "created_at")
    order = [F.col("created_at").desc_nulls_last(), F.col("ticket_id").desc()]
    cols = ["viewer_id", "pos", "ticket_id", "ticket_number", "title", "status", "priority", "category_name",
            "department_name", "requester_name", "assignee_name"]
    viewers = viewer_profiles(t)

    def newest_of(people: DataFrame, column: str) -> DataFrame:
        top = top_k_per_group(matching.filter(F.col(column).isNotNull()), [column], order, k)
        return with_ticket_names(t, people.join(top, F.col(column) == F.col("viewer_id"), "inner"))

    parts = [newest_of(viewers.filter(~F.col("is_staff")).select("viewer_id"), "requester_id")]
    staff = viewers.filter(F.col("is_staff")).select("viewer_id")
    if mine:
        parts.append(newest_of(staff, "assigned_to"))
    else:
        # One shared list of at most k rows: names are looked up once, then it is paired with the staff.
        shared = top_k(matching, order, k).join(category_names(t), "category_id", "left").join(
            department_names(t), "department_id", "left")
        shared = add_names_to_few(t, add_names_to_few(t, shared, "requester_id", "requester_name"),
                                  "assigned_to", "assignee_name")
        parts.append(pair_all(staff, shared.select(*cols[1:])))
    rows = parts[0].select(*cols).unionByName(parts[1].select(*cols))
    return rows.withColumn("pos", F.col("pos").cast("int"))


LIST_TICKETS_SQL = """
WITH v AS (SELECT u.id, r.name IN ('admin','it_staff') AS staff
           FROM users u JOIN roles r ON r.id = u.role_id WHERE u.is_active),
p AS (SELECT v.id AS viewer_id, tk.*,
             ROW_NUMBER() OVER (PARTITION BY v.id ORDER BY tk.created_at DESC NULLS LAST, tk.id DESC) AS pos
      FROM v JOIN tickets tk ON v.staff OR tk.requester_id = v.id)
SELECT p.viewer_id, CAST(p.pos AS INTEGER) AS pos, p.id AS ticket_id, p.ticket_number, p.title, p.status,
       p.priority, c.name AS category_name, d.name AS department_name, r.full_name AS requester_name,
       a.full_name AS assignee_name
FROM p LEFT JOIN ticket_categories c ON c.id = p.category_id
LEFT JOIN departments d ON d.id = p.department_id
LEFT JOIN users r ON r.id = p.requester_id LEFT JOIN users a ON a.id = p.assigned_to
WHERE p.pos <= 500
"""


def triage_queue(t, k: int = 15) -> DataFrame:
    """The k live tickets to handle first: by priority, then newest."""
    live = t["tickets"].filter(~F.col("status").isin(*NOT_LIVE)).withColumn(
        "__rank", _rank("priority", PRIORITY_RANK, None))
    top = top_k(live, [F.col("__rank").asc_nulls_first(), F.col("created_at").desc_nulls_last(),
                       F.col("id").desc()], k)
    out = add_names_to_few(t, add_names_to_few(t, top, "requester_id", "requester_name"),
                           "assigned_to", "assignee_name")
    return out.select(F.col("pos").cast("int"), F.col("id").alias("ticket_id"), "ticket_number", "title",
                      "priority", "status", "created_at", "requester_name", "assignee_name")


TRIAGE_QUEUE_SQL = """
WITH q AS (
  SELECT tk.*, CASE tk.priority WHEN 'Urgent' THEN 1 WHEN 'High' THEN 2 WHEN 'Medium' THEN 3
                                WHEN 'Low' THEN 4 END AS rk
  FROM tickets tk WHERE tk.status NOT IN ('Closed','Cancelled')
  ORDER BY rk ASC NULLS FIRST, created_at DESC NULLS LAST, id DESC LIMIT 15)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY rk ASC NULLS FIRST, q.created_at DESC NULLS LAST, q.id DESC) AS INTEGER) AS pos,
       q.id AS ticket_id, q.ticket_number, q.title, q.priority, q.status, q.created_at,
       r.full_name AS requester_name, a.full_name AS assignee_name
FROM q LEFT JOIN users r ON r.id = q.requester_id LEFT JOIN users a ON a.id = q.assigned_to
"""


def aging_tickets(t, as_of: dt.datetime | str | None = None, k: int = 50) -> DataFrame:
    """The k oldest unresolved tickets with whole days open and a week flag."""
    unresolved = t["tickets"].filter(~F.col("status").isin(*RESOLVED_OR_ENDED))
    top = top_k(unresolved, [F.col("created_at").asc_nulls_first(), F.col("id").asc()], k)
    out = add_names_to_few(t, add_names_to_few(t, top, "requester_id", "requester_name"),
                           "assigned_to", "assignee_name")
    age = elapsed_days(F.col("created_at"), as_of_literal(as_of))
    return out.select(F.col("pos").cast("int"), F.col("id").alias("ticket_id"), "ticket_number", "title",
                      "status", "requester_name", "assignee_name", age.alias("age_days"),
                      (age > 7).alias("is_aging"))


AGING_TICKETS_SQL = """
WITH q AS (SELECT * FROM tickets WHERE status NOT IN ('Resolved','Closed','Cancelled')
           ORDER BY created_at ASC NULLS FIRST, id LIMIT 50)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY q.created_at ASC NULLS FIRST, q.id) AS INTEGER) AS pos,
       q.id AS ticket_id, q.ticket_number, q.title, q.status,
       r.full_name AS requester_name, a.full_name AS assignee_name,
       CAST(trunc((epoch(TIMESTAMP '2027-01-01 00:00:00') - epoch(q.created_at)) / 86400) AS BIGINT) AS age_days,
       trunc((epoch(TIMESTAMP '2027-01-01 00:00:00') - epoch(q.created_at)) / 86400) > 7 AS is_aging
FROM q LEFT JOIN users r ON r.id = q.requester_id LEFT JOIN users a ON a.id = q.assigned_to
"""


def recent_activity(t, k: int = 12) -> DataFrame:
    """The k newest activity rows with actor name, ticket number and title."""
    top = top_k(t["ticket_activity_log"], [F.col("created_at").desc_nulls_last(), F.col("id").desc()], k)
    tickets = t["tickets"].select(F.col("id").alias("ticket_id"), "ticket_number", "title")
    with_actor = add_names_to_few(t, top, "user_id", "actor_name")
    out = tickets.join(F.broadcast(with_actor), "ticket_id", "right")
    return out.select(F.col("pos").cast("int"), F.col("id").alias("activity_id"), "action", "detail",
                      "created_at", "actor_name", "ticket_number", "title")


RECENT_ACTIVITY_SQL = """
WITH q AS (SELECT * FROM ticket_activity_log ORDER BY created_at DESC NULLS LAST, id DESC LIMIT 12)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY q.created_at DESC NULLS LAST, q.id DESC) AS INTEGER) AS pos,
       q.id AS activity_id, q.action, q.detail, q.created_at, u.full_name AS actor_name,
       tk.ticket_number, tk.title
FROM q LEFT JOIN users u ON u.id = q.user_id LEFT JOIN tickets tk ON tk.id = q.ticket_id
"""


def project_portfolio(t, status: str | None = None, text: str | None = None) -> DataFrame:
    """Filtered projects with names and task counts, Ongoing first."""
    projects = filter_projects(t["projects"], status, text)
    tasks = t["project_tasks"].groupBy(F.col("project_id").alias("id")).agg(
        F.count(F.lit(1)).alias("tasks_total"), count_if(F.col("status") == "Completed").alias("tasks_done"))
    out = (
        projects.join(department_names(t), "department_id", "left")
        .join(names(t, "owner_id", "owner_name"), "owner_id", "left")
        .join(tasks, "id", "left").fillna({"tasks_total": 0, "tasks_done": 0})
        .withColumn("__rank", _rank("status", ("Ongoing", "Planned", "On Hold", "Completed"), 5))
    )
    numbered = ordinal(out, [F.col("__rank").asc(), F.col("updated_at").desc_nulls_last(), F.col("id").desc()])
    return numbered.select("pos", F.col("id").alias("project_id"), "name", "status", "progress",
                           "department_name", "owner_name", "tasks_total", "tasks_done")


PROJECT_PORTFOLIO_SQL = """
WITH c AS (SELECT project_id, COUNT(*) AS n, COUNT_IF(status = 'Completed') AS done
           FROM project_tasks GROUP BY project_id)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY CASE p.status WHEN 'Ongoing' THEN 1 WHEN 'Planned' THEN 2
                     WHEN 'On Hold' THEN 3 WHEN 'Completed' THEN 4 ELSE 5 END,
                     p.updated_at DESC NULLS LAST, p.id DESC) AS BIGINT) AS pos,
       p.id AS project_id, p.name, p.status, p.progress, d.name AS department_name,
       o.full_name AS owner_name, CAST(COALESCE(c.n, 0) AS BIGINT) AS tasks_total,
       CAST(COALESCE(c.done, 0) AS BIGINT) AS tasks_done
FROM projects p LEFT JOIN departments d ON d.id = p.department_id
LEFT JOIN users o ON o.id = p.owner_id LEFT JOIN c ON c.project_id = p.id
"""


def task_board(t) -> DataFrame:
    """Every project's tasks in board order, with assignee names.

    Tasks cluster on a few projects, so positions come from the
    range-partitioned ``ordinal`` rather than one window per project.
    """
    tasks = t["project_tasks"].join(names(t, "assigned_to", "assignee_name"), "assigned_to", "left").withColumn(
        "__rank", _rank("status", ("In Progress", "Pending", "Completed"), 4))
    numbered = ordinal(tasks, [F.col("__rank").asc(), F.col("due_date").asc_nulls_last(), F.col("id").asc()],
                       partition_by=["project_id"])
    return numbered.select("project_id", "pos", F.col("id").alias("task_id"), "title", "status", "due_date",
                           "assignee_name")


TASK_BOARD_SQL = """
SELECT pt.project_id,
       CAST(ROW_NUMBER() OVER (PARTITION BY pt.project_id ORDER BY
            CASE pt.status WHEN 'In Progress' THEN 1 WHEN 'Pending' THEN 2 WHEN 'Completed' THEN 3 ELSE 4 END,
            pt.due_date ASC NULLS LAST, pt.id) AS BIGINT) AS pos,
       pt.id AS task_id, pt.title, pt.status, pt.due_date, u.full_name AS assignee_name
FROM project_tasks pt LEFT JOIN users u ON u.id = pt.assigned_to
"""


def dimension_listing(t) -> DataFrame:
    """The pick lists: active and all categories, departments, active users, roles."""
    cats = t["ticket_categories"]
    parts = [
        cats.filter(F.col("is_active")).select(F.lit("active_categories").alias("listing"), "id", "name",
                                                F.lit(0).alias("k1"), F.col("name").alias("k2")),
        cats.select(F.lit("all_categories").alias("listing"), "id", "name",
                    F.when(F.col("is_active"), 0).otherwise(1).alias("k1"), F.col("name").alias("k2")),
        t["departments"].select(F.lit("departments").alias("listing"), "id", "name", F.lit(0).alias("k1"),
                                F.col("name").alias("k2")),
        t["users"].filter(F.col("is_active")).select(F.lit("active_users").alias("listing"), "id",
                                                     F.col("full_name").alias("name"), F.lit(0).alias("k1"),
                                                     F.col("full_name").alias("k2")),
        t["roles"].select(F.lit("roles").alias("listing"), "id", "name", F.lit(0).alias("k1"),
                          F.lit("").alias("k2")),
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    numbered = ordinal(rows, [F.col("k1").asc(), F.col("k2").asc(), F.col("id").asc()], partition_by=["listing"])
    return numbered.select("listing", "pos", "id", "name")


DIMENSION_LISTING_SQL = """
WITH r AS (
  SELECT 'active_categories' AS listing, id, name, 0 AS k1, name AS k2 FROM ticket_categories WHERE is_active
  UNION ALL SELECT 'all_categories', id, name, CASE WHEN is_active THEN 0 ELSE 1 END, name FROM ticket_categories
  UNION ALL SELECT 'departments', id, name, 0, name FROM departments
  UNION ALL SELECT 'active_users', id, full_name, 0, full_name FROM users WHERE is_active
  UNION ALL SELECT 'roles', id, name, 0, '' FROM roles)
SELECT listing, CAST(ROW_NUMBER() OVER (PARTITION BY listing ORDER BY k1, k2 COLLATE "C", id) AS BIGINT) AS pos,
       id, name
FROM r
"""
