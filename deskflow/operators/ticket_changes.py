"""Applying the request log to tickets, comments and notifications.

Requests arrive as ``ticket_commands(seq, ts, actor_id, ip, kind,
ticket_id, payload)``; ``seq`` is the handling order and rows equal in
``seq`` are copies, so each job first keeps one row per ``seq``.  In a
payload a null field was absent and ``''`` was sent blank.

Jobs judged against the tickets as given (intake, claims, requester
updates, comments, notification reads) are joins and aggregates.  The full
replay, where each request depends on the state the earlier ones left, is
a fold per ticket: commands are hash-partitioned by ticket and sorted by
``seq``, and ``mapInPandas`` walks each partition's sorted stream once,
carrying only the current ticket's state, so memory stays bounded whatever
the size of a ticket's history.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskflow.functions.text import is_blank, js_trim
from deskflow.operators.numbering import assign_ticket_numbers, fan_out_notifications
from deskflow.operators.people import role_names
from deskflow.session import reliable_checkpoint
from deskflow.vocab import PRIORITIES, STAFF_ROLES


def distinct_commands(commands: DataFrame, *kinds: str) -> DataFrame:
    """One row per ``seq`` of the given kinds (copies of a request collapse)."""
    return commands.filter(F.col("kind").isin(*kinds)).dropDuplicates(["seq"])


def actors(t) -> DataFrame:
    """Every user as a possible actor: activity flag, role, staff flag, name."""
    return t["users"].join(role_names(t), "role_id", "left").select(
        F.col("id").alias("actor_id"),
        F.col("is_active").alias("actor_active"),
        F.col("role_name").alias("actor_role"),
        F.coalesce(F.col("role_name").isin(*STAFF_ROLES), F.lit(False)).alias("actor_is_staff"),
        F.col("full_name").alias("actor_name"),
        F.col("department_id").alias("actor_department_id"),
    )


def staff_commands(t, commands: DataFrame) -> DataFrame:
    """Requests whose actor holds a staff role."""
    staff = actors(t).filter(F.col("actor_is_staff")).select("actor_id")
    return commands.join(staff, "actor_id", "left_semi")


def _with_actor(commands: DataFrame, t) -> DataFrame:
    out = commands.join(actors(t), "actor_id", "left")
    return out.withColumn("actor_active", F.coalesce(F.col("actor_active"), F.lit(False))).withColumn(
        "actor_is_staff", F.coalesce(F.col("actor_is_staff"), F.lit(False)))


def _next_ids(existing: DataFrame, rows: DataFrame, key: str = "seq", id_col: str = "id") -> DataFrame:
    """Give ``rows`` new ids above every existing id: the existing maximum
    plus the row's unique, positive ``key`` (the request's ``seq``).

    Ids stay unique and deterministic, and the only global step is a
    one-row maximum; they are not gap-free, which nothing requires.
    """
    high = existing.agg(F.coalesce(F.max("id"), F.lit(0)).alias("__high")).withColumn("__one", F.lit(1))
    return rows.withColumn("__one", F.lit(1)).join(F.broadcast(high), "__one", "inner").withColumn(
        id_col, (F.col("__high") + F.col(key)).cast("bigint")).drop("__high", "__one")


def _payload(field: str) -> Column:
    return F.col(f"payload.{field}")


def _blank_to_null(col: Column) -> Column:
    return F.when(col.isNull() | (col == ""), F.lit(None)).otherwise(col)


# --- intake ------------------------------------------------------------------

@dataclass
class IntakeResult:
    """New tickets plus the rows their submission adds to other tables."""

    tickets: DataFrame          # one row per accepted submission (seq, id, number, fields)
    ticket_rows: DataFrame      # the same rows in the tickets table's schema
    rejects: DataFrame          # seq, actor_id, reason
    activity: DataFrame         # ticket_id, user_id, action, detail, created_at
    audit: DataFrame            # seq, user_id, action, detail, ip, created_at
    notifications: DataFrame    # user_id, ticket_id, message, is_read, created_at


def judged_submissions(t, commands: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The fields of accepted submit requests, and ``seq, actor_id, reason`` of the rejected ones.

    Rejected: actor not an active user, title or description absent or
    blank.  A whitespace-only title passes and is stored trimmed (empty).
    Priority outside the vocabulary becomes Medium; a blank department falls
    back to the requester's own.
    """
    subs = _with_actor(distinct_commands(commands, "submit"), t)
    title, desc = _payload("title"), _payload("description")
    reason = (
        F.when(~F.col("actor_active"), "unknown or inactive actor")
        .when(title.isNull() | (title == ""), "title required")
        .when(desc.isNull() | (desc == ""), "description required")
    )
    judged = subs.withColumn("reason", reason)
    rejects = judged.filter(F.col("reason").isNotNull()).select("seq", "actor_id", "reason")
    ok = judged.filter(F.col("reason").isNull())
    ok = ok.select(
        "seq", "ts", "ip", F.col("actor_id").alias("requester_id"),
        js_trim(title).alias("title"), js_trim(desc).alias("description"),
        _blank_to_null(_payload("category_id")).try_cast("bigint").alias("category_id"),
        F.coalesce(_blank_to_null(_payload("department_id")).try_cast("bigint"),
                   F.when(_blank_to_null(_payload("department_id")).isNull(), F.col("actor_department_id"))
                   ).alias("department_id"),
        F.when(_payload("priority").isin(*PRIORITIES), _payload("priority")).otherwise("Medium").alias("priority"),
        _blank_to_null(_payload("due_date")).try_cast("date").alias("due_date"),
    )
    return ok, rejects


def intake_tickets(t, commands: DataFrame, prefix: str = "TKT") -> IntakeResult:
    """Turn the accepted submit requests into numbered tickets."""
    ok, rejects = judged_submissions(t, commands)
    numbers = assign_ticket_numbers(t["tickets"], ok.select("seq", "ts"), prefix)
    with_ids = _next_ids(t["tickets"], ok)
    # All results below read this one copy.
    new = reliable_checkpoint(with_ids.join(numbers.select("seq", "ticket_number"), "seq", "inner").withColumn(
        "status", F.lit("New")).withColumn("created_at", F.col("ts")))
    view = new.select("seq", "id", "ticket_number", "title", "description", "category_id", "department_id",
                      "requester_id", "priority", "status", "due_date", "created_at")
    ticket_rows = new.select(
        "id", "ticket_number", "title", "description", "category_id", "department_id", "requester_id",
        F.lit(None).cast("bigint").alias("assigned_to"), "priority", "status", "due_date", "created_at",
        F.col("created_at").alias("updated_at"), F.lit(None).cast("timestamp_ntz").alias("resolved_at"),
        F.lit(None).cast("timestamp_ntz").alias("closed_at"), F.lit(None).cast("string").alias("resolution_notes"),
    )
    activity = new.select(
        F.col("id").alias("ticket_id"), F.col("requester_id").alias("user_id"), F.lit("created").alias("action"),
        F.concat(F.lit("Ticket "), F.col("ticket_number"), F.lit(" submitted")).alias("detail"),
        F.col("ts").alias("created_at"),
    )
    audit = new.select("seq", F.col("requester_id").alias("user_id"), F.lit("ticket_create").alias("action"),
                       F.col("ticket_number").alias("detail"), "ip", F.col("ts").alias("created_at"))
    notifications = fan_out_notifications(t, ticket_rows)
    return IntakeResult(view, ticket_rows, rejects, activity, audit, notifications)


# --- claims ------------------------------------------------------------------

@dataclass
class ClaimResult:
    claims: DataFrame        # seq, ticket_id, actor_id, outcome, assigned_to, status, updated_at
    tickets: DataFrame       # the tickets table with won claims applied
    activity: DataFrame
    notifications: DataFrame  # the notifications table with the winners' rows read


def claim_tickets(t, commands: DataFrame) -> ClaimResult:
    """First staff claim on an unassigned ticket wins; status is not checked."""
    claims = _with_actor(distinct_commands(commands, "claim"), t)
    tickets = t["tickets"].select(F.col("id").alias("ticket_id"), F.col("assigned_to").alias("__current"),
                                  F.lit(True).alias("__exists"))
    j = claims.join(tickets, "ticket_id", "left")
    valid = F.col("actor_active") & F.col("actor_is_staff") & F.col("__exists").isNotNull()
    j = j.withColumn("__valid", valid)
    winners = j.filter(F.col("__valid") & F.col("__current").isNull()).groupBy("ticket_id").agg(
        F.min("seq").alias("__win_seq"))
    j = j.join(winners, "ticket_id", "left")
    outcome = (F.when(~F.col("__valid"), "rejected")
               .when(F.col("seq") == F.col("__win_seq"), "won").otherwise("lost"))
    j = reliable_checkpoint(j.select("seq", "ticket_id", "actor_id", "ts", outcome.alias("outcome")))
    won = F.col("outcome") == "won"
    result = j.select(
        "seq", "ticket_id", "actor_id", "outcome",
        F.when(won, F.col("actor_id")).alias("assigned_to"),
        F.when(won, F.lit("In Progress")).alias("status"),
        F.when(won, F.col("ts")).alias("updated_at"),
    )
    wins = result.filter(F.col("outcome") == "won")
    w = wins.select(F.col("ticket_id").alias("id"), F.col("assigned_to").alias("__a"), F.col("updated_at").alias("__u"))
    new_tickets = t["tickets"].join(w, "id", "left").withColumn(
        "assigned_to", F.coalesce(F.col("__a"), F.col("assigned_to"))).withColumn(
        "status", F.when(F.col("__a").isNotNull(), F.lit("In Progress")).otherwise(F.col("status"))).withColumn(
        "updated_at", F.coalesce(F.col("__u"), F.col("updated_at"))).drop("__a", "__u")
    names = actors(t).select("actor_id", "actor_name")
    activity = wins.join(names, "actor_id", "left").select(
        "ticket_id", F.col("actor_id").alias("user_id"), F.lit("assigned").alias("action"),
        F.concat(F.lit("Self-assigned by "), F.coalesce(F.col("actor_name"), F.lit(""))).alias("detail"),
        F.col("updated_at").alias("created_at"),
    )
    marks = wins.select(F.col("actor_id").alias("user_id"), "ticket_id", F.lit(True).alias("__mark"))
    notes = t["notifications"].join(marks, ["user_id", "ticket_id"], "left").withColumn(
        "is_read", F.col("is_read") | F.coalesce(F.col("__mark"), F.lit(False))).drop("__mark")
    return ClaimResult(result, new_tickets, activity, notes)


CLAIM_TICKETS_SQL = """
WITH c AS (SELECT DISTINCT seq, ts, actor_id, ticket_id FROM ticket_commands WHERE kind = 'claim'),
s AS (SELECT u.id FROM users u JOIN roles r ON r.id = u.role_id
      WHERE u.is_active AND r.name IN ('admin','it_staff')),
j AS (SELECT c.*, (c.actor_id IN (SELECT id FROM s) AND tk.id IS NOT NULL) AS valid, tk.assigned_to AS cur
      FROM c LEFT JOIN tickets tk ON tk.id = c.ticket_id),
w AS (SELECT ticket_id, MIN(seq) AS ws FROM j WHERE valid AND cur IS NULL GROUP BY ticket_id),
o AS (SELECT j.*, CASE WHEN NOT j.valid THEN 'rejected' WHEN j.seq = w.ws THEN 'won' ELSE 'lost' END AS outcome
      FROM j LEFT JOIN w ON w.ticket_id = j.ticket_id)
SELECT seq, ticket_id, actor_id, outcome,
       CASE WHEN outcome = 'won' THEN actor_id END AS assigned_to,
       CASE WHEN outcome = 'won' THEN 'In Progress' END AS status,
       CASE WHEN outcome = 'won' THEN ts END AS updated_at
FROM o
"""


# --- requester updates ---------------------------------------------------------

@dataclass
class RequesterUpdateResult:
    changes: DataFrame    # ticket_id, status, closed_at, updated_at, last_seq
    rejects: DataFrame    # seq, ticket_id, actor_id, reason
    activity: DataFrame


def apply_requester_updates(t, commands: DataFrame) -> RequesterUpdateResult:
    """A requester may set their own ticket to Closed or Open from any status.

    Closing overwrites ``closed_at``; ``updated_at`` always moves.  Users
    whose role doesn't exist can't sign in, so they are refused.
    """
    ups = _with_actor(distinct_commands(commands, "update"), t).filter(
        F.col("actor_active") & ~F.col("actor_is_staff"))
    tickets = t["tickets"].select(F.col("id").alias("ticket_id"), "requester_id", "closed_at")
    j = ups.join(tickets, "ticket_id", "left")
    status = _payload("status")
    reason = (F.when(F.col("actor_role").isNull(), "unknown role")
              .when(F.col("requester_id").isNull(), "unknown ticket")
              .when(F.col("requester_id") != F.col("actor_id"), "not the requester")
              .when(~status.isin("Closed", "Open") | status.isNull(), "invalid status"))
    j = j.withColumn("reason", reason).withColumn("new_status", status)
    rejects = j.filter(F.col("reason").isNotNull()).select("seq", "ticket_id", "actor_id", "reason")
    ok = j.filter(F.col("reason").isNull())
    last = ok.groupBy("ticket_id").agg(
        F.max("seq").alias("last_seq"),
        F.max_by("new_status", "seq").alias("status"),
        F.max_by("ts", "seq").alias("updated_at"),
        F.max_by(F.when(F.col("new_status") == "Closed", F.col("ts")),
                 F.when(F.col("new_status") == "Closed", F.col("seq"))).alias("__closed"),
    )
    changes = last.join(tickets.select("ticket_id", "closed_at"), "ticket_id", "inner").select(
        "ticket_id", "status", F.coalesce(F.col("__closed"), F.col("closed_at")).alias("closed_at"),
        "updated_at", "last_seq")
    activity = ok.select("ticket_id", F.col("actor_id").alias("user_id"), F.lit("status_change").alias("action"),
                         F.concat(F.lit("Status -> "), F.col("new_status"), F.lit(" (by requester)")).alias("detail"),
                         F.col("ts").alias("created_at"))
    return RequesterUpdateResult(changes, rejects, activity)


APPLY_REQUESTER_UPDATES_SQL = """
WITH c AS (SELECT DISTINCT ON (seq) * FROM ticket_commands WHERE kind = 'update'),
a AS (SELECT u.id FROM users u JOIN roles r ON r.id = u.role_id
      WHERE u.is_active AND r.name NOT IN ('admin','it_staff')),
ok AS (SELECT c.seq, c.ts, c.ticket_id, c.payload.status AS st
       FROM c JOIN a ON a.id = c.actor_id JOIN tickets tk ON tk.id = c.ticket_id AND tk.requester_id = c.actor_id
       WHERE c.payload.status IN ('Closed','Open')),
g AS (SELECT ticket_id, MAX(seq) AS last_seq, arg_max(st, seq) AS status, arg_max(ts, seq) AS updated_at,
             MAX(CASE WHEN st = 'Closed' THEN seq END) AS cseq
      FROM ok GROUP BY ticket_id)
SELECT g.ticket_id, g.status,
       COALESCE((SELECT ts FROM ok WHERE ok.seq = g.cseq), tk.closed_at) AS closed_at,
       g.updated_at, g.last_seq
FROM g JOIN tickets tk ON tk.id = g.ticket_id
"""


# --- comments ------------------------------------------------------------------

@dataclass
class CommentResult:
    comments: DataFrame     # seq, ticket_id, user_id, body, is_internal, created_at
    comment_rows: DataFrame  # the same with new ids, in the comments table's schema
    ticket_updates: DataFrame  # ticket_id, updated_at
    activity: DataFrame


def append_comments(t, commands: DataFrame) -> CommentResult:
    """Comments from active authors who may see the ticket, with a non-blank body."""
    com = _with_actor(distinct_commands(commands, "comment"), t)
    tickets = t["tickets"].select(F.col("id").alias("ticket_id"), "requester_id")
    j = com.join(tickets, "ticket_id", "inner").filter(
        F.col("actor_active") & (F.col("actor_is_staff") | (F.col("requester_id") == F.col("actor_id")))
        & ~is_blank(_payload("body")))
    rows = reliable_checkpoint(j.select(
        "seq", "ticket_id", F.col("actor_id").alias("user_id"), js_trim(_payload("body")).alias("body"),
        (F.coalesce(_payload("is_internal") == "1", F.lit(False)) & F.col("actor_is_staff")).alias("is_internal"),
        F.col("ts").alias("created_at"),
    ))
    with_ids = _next_ids(t["ticket_comments"], rows)
    comment_rows = with_ids.select("id", "ticket_id", "user_id", "body", "is_internal", "created_at")
    ticket_updates = rows.groupBy("ticket_id").agg(F.max_by("created_at", "seq").alias("updated_at"))
    activity = rows.select("ticket_id", "user_id", F.lit("comment").alias("action"),
                           F.when(F.col("is_internal"), "Internal note added").otherwise("Comment added").alias("detail"),
                           "created_at")
    return CommentResult(rows, comment_rows, ticket_updates, activity)


APPEND_COMMENTS_SQL = """
WITH c AS (SELECT DISTINCT ON (seq) * FROM ticket_commands WHERE kind = 'comment'),
a AS (SELECT u.id, COALESCE(r.name IN ('admin','it_staff'), FALSE) AS staff
      FROM users u LEFT JOIN roles r ON r.id = u.role_id WHERE u.is_active),
b AS (SELECT c.*, a.staff,
             regexp_replace(c.payload.body, '^[\\t\\n\\x0B\\f\\r \\xA0\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\x{FEFF}]+|[\\t\\n\\x0B\\f\\r \\xA0\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\x{FEFF}]+$', '', 'g') AS tb
      FROM c JOIN a ON a.id = c.actor_id JOIN tickets tk ON tk.id = c.ticket_id
      WHERE a.staff OR tk.requester_id = c.actor_id)
SELECT seq, ticket_id, actor_id AS user_id, tb AS body,
       (COALESCE(payload.is_internal = '1', FALSE) AND staff) AS is_internal, ts AS created_at
FROM b WHERE tb IS NOT NULL AND tb <> ''
"""


# --- notification reads ----------------------------------------------------------

def _reads(t, commands: DataFrame, kind: str) -> DataFrame:
    known_users = t["users"].select(F.col("id").alias("user_id"))
    return commands.filter(F.col("kind") == kind).select(
        F.col("actor_id").alias("user_id"), "ticket_id", "ts").join(known_users, "user_id", "left_semi")


def last_inbox_openings(t, commands: DataFrame) -> DataFrame:
    """``user_id, opened``: when each known user last opened the inbox."""
    return _reads(t, commands, "inbox").groupBy("user_id").agg(F.max("ts").alias("opened"))


def mark_notifications_read(t, commands: DataFrame) -> DataFrame:
    """Apply inbox openings (all of a user's notifications) and ticket views
    (that ticket's) to notifications created at or before the read.

    Returns ``id, user_id, ticket_id, is_read, newly_read`` per notification.
    Reads by unknown users or of unknown tickets cover nothing.
    """
    known_tickets = t["tickets"].select(F.col("id").alias("ticket_id"))
    inbox = last_inbox_openings(t, commands)
    views = (_reads(t, commands, "view").join(known_tickets, "ticket_id", "left_semi")
             .groupBy("user_id", "ticket_id").agg(F.max("ts").alias("__view")))
    n = t["notifications"].join(inbox, "user_id", "left").join(views, ["user_id", "ticket_id"], "left")
    covered = (F.coalesce(F.col("created_at") <= F.col("opened"), F.lit(False))
               | F.coalesce(F.col("created_at") <= F.col("__view"), F.lit(False)))
    return n.select("id", "user_id", "ticket_id", (F.col("is_read") | covered).alias("is_read"),
                    (~F.col("is_read") & covered).alias("newly_read"))


MARK_NOTIFICATIONS_READ_SQL = """
WITH r AS (SELECT c.* FROM ticket_commands c WHERE c.kind IN ('inbox','view')
           AND c.actor_id IN (SELECT id FROM users)),
i AS (SELECT actor_id, MAX(ts) AS m FROM r WHERE kind = 'inbox' GROUP BY actor_id),
v AS (SELECT actor_id, ticket_id, MAX(ts) AS m FROM r WHERE kind = 'view'
      AND ticket_id IN (SELECT id FROM tickets) GROUP BY actor_id, ticket_id),
j AS (SELECT n.*, (COALESCE(n.created_at <= i.m, FALSE) OR COALESCE(n.created_at <= v.m, FALSE)) AS cov
      FROM notifications n LEFT JOIN i ON i.actor_id = n.user_id
      LEFT JOIN v ON v.actor_id = n.user_id AND v.ticket_id = n.ticket_id)
SELECT id, user_id, ticket_id, (is_read OR cov) AS is_read, (NOT is_read AND cov) AS newly_read FROM j
"""

# JavaScript's trim set as a DuckDB (RE2) character class, for the SQL checks.
SQL_TRIM = r"[\t\n\x0B\f\r \xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]"


INTAKE_TICKETS_SQL = """
WITH s AS (SELECT DISTINCT ON (seq) * FROM ticket_commands WHERE kind = 'submit'),
ok AS (SELECT s.*, u.department_id AS actor_department_id
       FROM s JOIN users u ON u.id = s.actor_id AND u.is_active
       WHERE COALESCE(s.payload.title, '') <> '' AND COALESCE(s.payload.description, '') <> ''),
y AS (SELECT seq, CAST(year(ts) AS INTEGER) AS year FROM ok),
b AS (SELECT yy.year, COUNT(tk.id) AS base FROM (SELECT DISTINCT year FROM y) yy
      LEFT JOIN tickets tk ON starts_with(translate(tk.ticket_number, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                                    'abcdefghijklmnopqrstuvwxyz'), 'tkt-' || CAST(yy.year AS VARCHAR) || '-')
      GROUP BY yy.year),
n AS (SELECT y.seq, y.year, b.base + ROW_NUMBER() OVER (PARTITION BY y.year ORDER BY y.seq) AS n
      FROM y JOIN b ON b.year = y.year),
hi AS (SELECT COALESCE(MAX(id), 0) AS h FROM tickets)
SELECT ok.seq, CAST(hi.h + ok.seq AS BIGINT) AS id,
       'TKT-' || CAST(n.year AS VARCHAR) || '-' || lpad(CAST(n.n AS VARCHAR), CAST(greatest(5, length(CAST(n.n AS VARCHAR))) AS INTEGER), '0') AS ticket_number,
       regexp_replace(ok.payload.title, '^{trim}+|{trim}+$', '', 'g') AS title,
       regexp_replace(ok.payload.description, '^{trim}+|{trim}+$', '', 'g') AS description,
       TRY_CAST(NULLIF(ok.payload.category_id, '') AS BIGINT) AS category_id,
       CASE WHEN COALESCE(ok.payload.department_id, '') = '' THEN ok.actor_department_id
            ELSE TRY_CAST(ok.payload.department_id AS BIGINT) END AS department_id,
       ok.actor_id AS requester_id,
       CASE WHEN ok.payload.priority IN ('Low','Medium','High','Urgent') THEN ok.payload.priority ELSE 'Medium' END AS priority,
       'New' AS status,
       TRY_CAST(NULLIF(ok.payload.due_date, '') AS DATE) AS due_date,
       ok.ts AS created_at
FROM ok JOIN n ON n.seq = ok.seq, hi
""".format(trim=SQL_TRIM)
