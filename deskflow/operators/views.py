"""Denormalised views: tickets, threads, timelines, dossiers, directories.

Names come from left joins on ids.  Categories, departments and roles are
fixed-size dimensions and are broadcast; users grow with the data, so joins
to users are left to the planner (adaptive execution turns them into
broadcasts only when the runtime size allows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskflow.functions.ordering import ordinal
from deskflow.operators.people import names, role_names, staff_users
from deskflow.schema import EXTRA_SCHEMAS


def category_names(t) -> DataFrame:
    return F.broadcast(t["ticket_categories"].select(F.col("id").alias("category_id"),
                                                     F.col("name").alias("category_name")))


def department_names(t) -> DataFrame:
    return F.broadcast(t["departments"].select(F.col("id").alias("department_id"),
                                               F.col("name").alias("department_name")))


def with_ticket_names(t, tickets: DataFrame, email: bool = False) -> DataFrame:
    """Add category, department, requester and assignee names to ``tickets``.

    ``tickets`` must carry ``category_id, department_id, requester_id,
    assigned_to``; no row is ever dropped.
    """
    extra = {"email": "requester_email"} if email else None
    return (
        tickets.join(category_names(t), "category_id", "left")
        .join(department_names(t), "department_id", "left")
        .join(names(t, "requester_id", "requester_name", extra), "requester_id", "left")
        .join(names(t, "assigned_to", "assignee_name"), "assigned_to", "left")
    )


def enrich_tickets(t) -> DataFrame:
    """Every ticket with category, department, requester and assignee names."""
    out = with_ticket_names(t, t["tickets"], email=True)
    return out.select("id", "ticket_number", "category_name", "department_name", "requester_name",
                      "requester_email", "assignee_name")


ENRICH_TICKETS_SQL = """
SELECT tk.id, tk.ticket_number, c.name AS category_name, d.name AS department_name,
       r.full_name AS requester_name, r.email AS requester_email, a.full_name AS assignee_name
FROM tickets tk
LEFT JOIN ticket_categories c ON c.id = tk.category_id
LEFT JOIN departments d ON d.id = tk.department_id
LEFT JOIN users r ON r.id = tk.requester_id
LEFT JOIN users a ON a.id = tk.assigned_to
"""


def _authored_comments(t) -> DataFrame:
    """Comments whose author and author's role exist, with name and role."""
    authors = t["users"].select(F.col("id").alias("user_id"), F.col("full_name").alias("author_name"),
                                "role_id").join(role_names(t), "role_id", "inner")
    return t["ticket_comments"].join(authors, "user_id", "inner").select(
        F.col("id").alias("comment_id"), "ticket_id", "author_name",
        F.col("role_name").alias("author_role"), "body", "is_internal", "created_at",
    )


def comment_threads(t) -> DataFrame:
    """Each ticket's comments oldest first, with author name and role."""
    rows = _authored_comments(t)
    numbered = ordinal(rows, [F.col("created_at").asc_nulls_first(), F.col("comment_id").asc()],
                       partition_by=["ticket_id"])
    return numbered.select("comment_id", "ticket_id", "pos", "author_name", "author_role", "body",
                           "is_internal", "created_at")


COMMENT_THREADS_SQL = """
SELECT c.id AS comment_id, c.ticket_id,
       CAST(ROW_NUMBER() OVER (PARTITION BY c.ticket_id ORDER BY c.created_at ASC NULLS FIRST, c.id) AS BIGINT) AS pos,
       u.full_name AS author_name, r.name AS author_role, c.body, c.is_internal, c.created_at
FROM ticket_comments c JOIN users u ON u.id = c.user_id JOIN roles r ON r.id = u.role_id
"""


def _activity_with_actor(t) -> DataFrame:
    actors = names(t, "user_id", "__actor")
    return t["ticket_activity_log"].join(actors, "user_id", "left").select(
        F.col("id").alias("activity_id"), "ticket_id",
        F.coalesce(F.col("__actor"), F.lit("System")).alias("actor_name"),
        "action", "detail", "created_at",
    )


def ticket_timelines(t) -> DataFrame:
    """Each ticket's activity newest first; unknown actors show as System."""
    numbered = ordinal(_activity_with_actor(t),
                       [F.col("created_at").desc_nulls_last(), F.col("activity_id").desc()],
                       partition_by=["ticket_id"])
    return numbered.select("activity_id", "ticket_id", "pos", "actor_name", "action", "detail", "created_at")


TICKET_TIMELINES_SQL = """
SELECT a.id AS activity_id, a.ticket_id,
       CAST(ROW_NUMBER() OVER (PARTITION BY a.ticket_id ORDER BY a.created_at DESC NULLS LAST, a.id DESC) AS BIGINT) AS pos,
       COALESCE(u.full_name, 'System') AS actor_name, a.action, a.detail, a.created_at
FROM ticket_activity_log a LEFT JOIN users u ON u.id = a.user_id
"""

COMMENT_ITEM = T.StructType([
    T.StructField("comment_id", T.LongType()), T.StructField("author_name", T.StringType()),
    T.StructField("body", T.StringType()), T.StructField("is_internal", T.BooleanType()),
    T.StructField("created_at", T.TimestampNTZType()),
])
ACTIVITY_ITEM = T.StructType([
    T.StructField("activity_id", T.LongType()), T.StructField("actor_name", T.StringType()),
    T.StructField("action", T.StringType()), T.StructField("detail", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])


def ticket_dossiers(t, audience: str = "staff", attachments: DataFrame | None = None) -> DataFrame:
    """One nested record per ticket: names, comment thread and activity, and
    with ``attachments`` (the attachment table) their list in id order.

    ``requester`` and ``print`` leave internal notes out; ``print`` also has
    no activity and no attachments.  Children are grouped per ticket before
    the join, so each ticket row meets exactly one array per child table.
    """
    if audience not in ("staff", "requester", "print"):
        raise ValueError(f"unknown audience {audience!r}")
    comments = _authored_comments(t)
    if audience != "staff":
        comments = comments.filter(~F.col("is_internal"))
    # Sorting on (created_at, comment_id) first puts null times first, then ids.
    thread = comments.groupBy("ticket_id").agg(
        F.sort_array(F.collect_list(F.struct(
            F.col("created_at").alias("k1"), F.col("comment_id").alias("k2"),
            F.struct("comment_id", "author_name", "body", "is_internal", "created_at").alias("v"),
        ))).alias("__c")
    ).select("ticket_id", F.col("__c.v").alias("comments"))
    tickets = with_ticket_names(t, t["tickets"]).select(
        F.col("id"), "ticket_number", "category_name", "department_name", "requester_name", "assignee_name"
    )
    out = tickets.join(thread.withColumnRenamed("ticket_id", "id"), "id", "left")
    empty_c = F.array().cast(T.ArrayType(COMMENT_ITEM))
    out = out.withColumn("comments", F.coalesce(F.col("comments"), empty_c))
    empty_a = F.array().cast(T.ArrayType(ACTIVITY_ITEM))
    if audience == "print":
        return out.withColumn("activity", empty_a)
    # Descending on (created_at, activity_id): newest first, null times last.
    acts = _activity_with_actor(t).groupBy("ticket_id").agg(
        F.sort_array(F.collect_list(F.struct(
            F.col("created_at").alias("k1"), F.col("activity_id").alias("k2"),
            F.struct("activity_id", "actor_name", "action", "detail", "created_at").alias("v"),
        )), asc=False).alias("__a")
    ).select(F.col("ticket_id").alias("id"), F.col("__a.v").alias("activity"))
    out = out.join(acts, "id", "left").withColumn("activity", F.coalesce(F.col("activity"), empty_a))
    if attachments is not None:
        item = F.struct(F.col("id").alias("attachment_id"), "original_name", "mime_type", "size_bytes", "created_at")
        files = attachments.groupBy(F.col("ticket_id").alias("__tid")).agg(
            F.sort_array(F.collect_list(item)).alias("attachments"))
        out = out.join(files, F.col("id") == F.col("__tid"), "left").drop("__tid")
        out = out.withColumn("attachments", F.coalesce(
            F.col("attachments"), F.array().cast(files.schema["attachments"].dataType)))
    return out


def user_directory(t) -> DataFrame:
    """Users with role and department names, active first, then by name."""
    users = t["users"].join(role_names(t), "role_id", "inner").join(department_names(t), "department_id", "left")
    numbered = ordinal(users, [F.col("is_active").desc(), F.col("full_name").asc(), F.col("id").asc()])
    return numbered.select("id", "pos", "username", "full_name", "email", "role_name", "department_name",
                           "is_active")


USER_DIRECTORY_SQL = """
SELECT u.id, CAST(ROW_NUMBER() OVER (ORDER BY u.is_active DESC, u.full_name COLLATE "C", u.id) AS BIGINT) AS pos,
       u.username, u.full_name, u.email, r.name AS role_name, d.name AS department_name, u.is_active
FROM users u JOIN roles r ON r.id = u.role_id LEFT JOIN departments d ON d.id = u.department_id
"""


def staff_directory(t) -> DataFrame:
    """Active staff by name: the assignee pick list."""
    staff = staff_users(t, active_only=True).select("id", "full_name")
    return ordinal(staff, [F.col("full_name").asc(), F.col("id").asc()]).select("id", "full_name", "pos")


STAFF_DIRECTORY_SQL = """
SELECT u.id, u.full_name, CAST(ROW_NUMBER() OVER (ORDER BY u.full_name COLLATE "C", u.id) AS BIGINT) AS pos
FROM users u JOIN roles r ON r.id = u.role_id
WHERE u.is_active AND r.name IN ('admin','it_staff')
"""

MEMBER_ITEM = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("full_name", T.StringType()),
    T.StructField("username", T.StringType()), T.StructField("role_in_project", T.StringType()),
])


def project_details(t) -> DataFrame:
    """Projects with department and owner names and their member list
    (sorted by user id, so the array is the same on every run)."""
    members = t["project_members"].join(
        t["users"].select(F.col("id").alias("user_id"), "full_name", "username"), "user_id", "inner"
    ).groupBy(F.col("project_id").alias("id")).agg(
        F.sort_array(F.collect_list(F.struct("user_id", "full_name", "username", "role_in_project"))).alias("members")
    )
    out = (
        t["projects"].join(department_names(t), "department_id", "left")
        .join(names(t, "owner_id", "owner_name"), "owner_id", "left")
        .join(members, "id", "left")
    )
    return out.select(
        "id", "name", "status", "progress", "department_name", "owner_name",
        F.coalesce(F.col("members"), F.array().cast(T.ArrayType(MEMBER_ITEM))).alias("members"),
    )


TASK_COMMENT_ITEM = T.StructType([
    T.StructField("comment_id", T.LongType()), T.StructField("author_name", T.StringType()),
    T.StructField("comment", T.StringType()), T.StructField("created_at", T.TimestampNTZType()),
])


def task_details(t, task_comments: DataFrame | None = None) -> DataFrame:
    """Tasks with project, owner and assignee names, and their comments oldest
    first; comments by unknown authors drop out."""
    tasks = t["project_tasks"]
    spark = tasks.sparkSession
    tc = task_comments if task_comments is not None else spark.createDataFrame(
        [], EXTRA_SCHEMAS["project_task_comments"])
    thread = tc.join(names(t, "user_id", "author_name"), "user_id").groupBy("task_id").agg(
        F.sort_array(F.collect_list(F.struct(
            F.col("created_at").alias("k1"), F.col("id").alias("k2"),
            F.struct(F.col("id").alias("comment_id"), "author_name", "comment", "created_at").alias("v"),
        ))).alias("__c")
    ).select(F.col("task_id").alias("id"), F.col("__c.v").alias("comments"))
    projects = t["projects"].select(F.col("id").alias("project_id"), F.col("name").alias("project_name"),
                                    "owner_id")
    out = (
        tasks.join(projects, "project_id", "left")
        .join(names(t, "owner_id", "owner_name"), "owner_id", "left")
        .join(names(t, "assigned_to", "assignee_name"), "assigned_to", "left")
        .join(thread, "id", "left")
        .withColumn("comments", F.coalesce(F.col("comments"), F.array().cast(T.ArrayType(TASK_COMMENT_ITEM))))
    )
    return out.select(
        F.col("id").alias("task_id"), "project_id", "project_name", "title", "status", "due_date",
        "owner_name", "assignee_name", F.size("comments").cast("bigint").alias("comment_count"), "comments",
    )


TICKET_DOSSIERS_SQL = """
WITH c AS (
  SELECT cm.ticket_id,
         list({'comment_id': cm.id, 'author_name': u.full_name, 'body': cm.body,
               'is_internal': cm.is_internal, 'created_at': cm.created_at}
              ORDER BY cm.created_at ASC NULLS FIRST, cm.id) AS comments
  FROM ticket_comments cm JOIN users u ON u.id = cm.user_id JOIN roles r ON r.id = u.role_id
  GROUP BY cm.ticket_id),
a AS (
  SELECT al.ticket_id,
         list({'activity_id': al.id, 'actor_name': COALESCE(u.full_name, 'System'), 'action': al.action,
               'detail': al.detail, 'created_at': al.created_at}
              ORDER BY al.created_at DESC NULLS LAST, al.id DESC) AS activity
  FROM ticket_activity_log al LEFT JOIN users u ON u.id = al.user_id
  GROUP BY al.ticket_id)
SELECT tk.id, tk.ticket_number, cat.name AS category_name, d.name AS department_name,
       rq.full_name AS requester_name, asg.full_name AS assignee_name,
       CASE WHEN c.comments IS NULL THEN [] ELSE c.comments END AS comments,
       CASE WHEN a.activity IS NULL THEN [] ELSE a.activity END AS activity
FROM tickets tk
LEFT JOIN ticket_categories cat ON cat.id = tk.category_id
LEFT JOIN departments d ON d.id = tk.department_id
LEFT JOIN users rq ON rq.id = tk.requester_id
LEFT JOIN users asg ON asg.id = tk.assigned_to
LEFT JOIN c ON c.ticket_id = tk.id
LEFT JOIN a ON a.ticket_id = tk.id
"""


PROJECT_DETAILS_SQL = """
WITH m AS (
  SELECT pm.project_id,
         list({'user_id': pm.user_id, 'full_name': u.full_name, 'username': u.username,
               'role_in_project': pm.role_in_project}
              ORDER BY pm.user_id NULLS FIRST, u.full_name NULLS FIRST, u.username NULLS FIRST,
                       pm.role_in_project NULLS FIRST) AS members
  FROM project_members pm JOIN users u ON u.id = pm.user_id
  GROUP BY pm.project_id)
SELECT p.id, p.name, p.status, p.progress, d.name AS department_name, o.full_name AS owner_name,
       CASE WHEN m.members IS NULL THEN [] ELSE m.members END AS members
FROM projects p LEFT JOIN departments d ON d.id = p.department_id
LEFT JOIN users o ON o.id = p.owner_id LEFT JOIN m ON m.project_id = p.id
"""


# With no task comment table every task has an empty comment list.
TASK_DETAILS_SQL = """
WITH c AS (
  SELECT tc.task_id, COUNT(*) AS n,
         list({'comment_id': tc.id, 'author_name': u.full_name, 'comment': tc.comment, 'created_at': tc.created_at}
              ORDER BY tc.created_at, tc.id) AS comments
  FROM project_task_comments tc JOIN users u ON u.id = tc.user_id GROUP BY tc.task_id)
SELECT pt.id AS task_id, pt.project_id, p.name AS project_name, pt.title, pt.status, pt.due_date,
       o.full_name AS owner_name, a.full_name AS assignee_name, CAST(COALESCE(c.n, 0) AS BIGINT) AS comment_count,
       CASE WHEN c.comments IS NULL THEN [] ELSE c.comments END AS comments
FROM project_tasks pt LEFT JOIN c ON c.task_id = pt.id LEFT JOIN projects p ON p.id = pt.project_id
LEFT JOIN users o ON o.id = p.owner_id LEFT JOIN users a ON a.id = pt.assigned_to
"""
