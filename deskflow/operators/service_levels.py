"""How well the desk serves its users over time: status history, first
responses, promised resolution times and the backlog.

Order statistics and neighbours within a group come from ``ordinal``, so a
ticket, month or priority with most of all rows is still spread over tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskflow.functions.dates import as_of_literal
from deskflow.functions.numbers import rounded_percent
from deskflow.functions.ordering import ordinal
from deskflow.operators.people import staff_users

ENDED = ("Resolved", "Closed", "Cancelled")


def _month(at: str) -> Column:
    return F.trunc(F.to_date(at), "MM")


def _seconds(start: str, end: str) -> Column:
    return F.timestamp_diff("SECOND", F.col(start), F.col(end))


# --- status history ------------------------------------------------------------

def _entered_status() -> Column:
    """The status that an activity row sets, null if none."""
    moved = F.regexp_extract("detail", r"(?s)^.*? -> (.*)\z", 1)
    return (F.when(F.col("action") == "created", "New").when(F.col("action") == "assigned", "In Progress")
            .when((F.col("action") == "status_change") & F.contains("detail", F.lit(" -> ")),
                  F.regexp_replace(moved, r" \(by requester\)\z", "")))


def ticket_status_history(activity: DataFrame) -> DataFrame:
    """One row for each stay of a ticket in a status, from the activity log:
    ``ticket_id, pos, status, entered_at, left_at, seconds``.

    Rows without a time or a status are skipped, and neighbouring rows with
    the same status are one stay.  The last stay is still open.
    """
    entries = activity.select("id", "ticket_id", "created_at", _entered_status().alias("status")).filter(
        "created_at IS NOT NULL AND status IS NOT NULL")
    order = [F.col("created_at"), F.col("id")]
    placed = ordinal(entries, order, ["ticket_id"], "place")
    before = placed.select("ticket_id", (F.col("place") + 1).alias("place"), F.col("status").alias("status_before"))
    begins = placed.join(before, ["ticket_id", "place"], "left").filter("status_before IS NULL OR status_before <> status")
    stays = ordinal(begins.select("id", "ticket_id", "created_at", "status"), order, ["ticket_id"])
    after = stays.select("ticket_id", (F.col("pos") - 1).alias("pos"), F.col("created_at").alias("left_at"))
    return stays.withColumnRenamed("created_at", "entered_at").join(after, ["ticket_id", "pos"], "left").select(
        "ticket_id", "pos", "status", "entered_at", "left_at", _seconds("entered_at", "left_at").alias("seconds"))


TICKET_STATUS_HISTORY_SQL = r"""
WITH e AS (
  SELECT id, ticket_id, created_at,
         CASE WHEN action = 'created' THEN 'New' WHEN action = 'assigned' THEN 'In Progress'
              WHEN action = 'status_change' AND contains(detail, ' -> ')
              THEN regexp_replace(substr(detail, strpos(detail, ' -> ') + 4), ' \(by requester\)$', '') END AS status
  FROM ticket_activity_log WHERE created_at IS NOT NULL),
b AS (SELECT *, lag(status) OVER (PARTITION BY ticket_id ORDER BY created_at, id) AS before FROM e WHERE status IS NOT NULL),
s AS (SELECT ticket_id, status, created_at AS entered_at,
             row_number() OVER (PARTITION BY ticket_id ORDER BY created_at, id) AS pos,
             lead(created_at) OVER (PARTITION BY ticket_id ORDER BY created_at, id) AS left_at
      FROM b WHERE before IS NULL OR before <> status)
SELECT ticket_id, pos, status, entered_at, left_at, date_diff('second', entered_at, left_at) AS seconds FROM s
"""


# --- first responses -------------------------------------------------------------

def first_response_times(t) -> DataFrame:
    """Per month and priority: tickets, how many staff answered, and the median
    and 90th percentile of the seconds until the first public reply.

    A reply counts if it came at or after the ticket and not from its own
    requester.  Percentiles are exact: the wait at that place in the order.
    """
    tickets = t["tickets"].filter("created_at IS NOT NULL").select(
        F.col("id").alias("ticket_id"), F.struct(_month("created_at").alias("month"), "priority").alias("group"), "created_at", "requester_id")
    replies = t["ticket_comments"].filter("NOT is_internal").join(
        staff_users(t).select(F.col("id").alias("user_id")), "user_id", "left_semi").select("ticket_id", "user_id", F.col("created_at").alias("at"))
    first = replies.join(tickets, "ticket_id").filter("at >= created_at AND user_id <> requester_id").groupBy("ticket_id").agg(
        F.first("group").alias("group"), F.min(_seconds("created_at", "at")).alias("wait"))
    placed = ordinal(first, [F.col("wait"), F.col("ticket_id")], ["group"])
    counts = tickets.groupBy("group").agg(F.count("*").alias("tickets")).join(
        placed.groupBy("group").agg(F.count("*").alias("answered")), "group", "left").fillna(0, ["answered"])
    places = {"median_seconds": F.floor((F.col("answered") + 1) / 2), "p90_seconds": F.floor((F.col("answered") * 9 + 9) / 10)}
    found = placed.join(F.broadcast(counts), "group").groupBy("group").agg(
        *[F.max(F.when(F.col("pos") == place, F.col("wait"))).alias(name) for name, place in places.items()])
    return counts.join(found, "group", "left").select("group.month", "group.priority", "tickets", "answered", *places)


FIRST_RESPONSE_TIMES_SQL = """
WITH s AS (SELECT u.id FROM users u JOIN roles r ON r.id = u.role_id WHERE r.name IN ('admin', 'it_staff')),
f AS (SELECT tk.id, MIN(date_diff('second', tk.created_at, c.created_at)) AS wait
      FROM tickets tk JOIN ticket_comments c ON c.ticket_id = tk.id JOIN s ON s.id = c.user_id
      WHERE NOT c.is_internal AND c.created_at >= tk.created_at AND c.user_id <> tk.requester_id GROUP BY tk.id),
g AS (SELECT CAST(date_trunc('month', tk.created_at) AS DATE) AS month, tk.priority, f.wait FROM tickets tk LEFT JOIN f ON f.id = tk.id
      WHERE tk.created_at IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY month, priority ORDER BY wait NULLS LAST) AS place,
             COUNT(wait) OVER (PARTITION BY month, priority) AS n FROM g)
SELECT month, priority, COUNT(*) AS tickets, COUNT(wait) AS answered,
       MAX(CASE WHEN place = CAST(floor((n + 1) / 2) AS BIGINT) THEN wait END) AS median_seconds,
       MAX(CASE WHEN place = CAST(floor((n * 9 + 9) / 10) AS BIGINT) THEN wait END) AS p90_seconds
FROM o GROUP BY month, priority
"""


# --- promised resolution times -------------------------------------------------------

def _with_department(t, rows: DataFrame) -> DataFrame:
    """Adds ``department``, the name for ``department_id``; the table of departments is small and fixed."""
    known = F.broadcast(t["departments"].select(F.col("id").alias("department_id"), F.col("name").alias("department")))
    return rows.join(known, "department_id", "left")


def sla_compliance(t, sla_hours: int = 48, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Per month of creation and department: tickets that ended within
    ``sla_hours`` (met), later or not yet though overdue (breached), and the
    others (undecided).  Reopened tickets count by their first resolution."""
    promised = F.col("created_at") + F.make_dt_interval(hours=F.lit(sla_hours))
    ended = F.coalesce("resolved_at", "closed_at")
    outcome = (F.when(ended <= promised, "met").when(ended.isNotNull(), "breached")
               .when(~F.coalesce(F.col("status").isin(*ENDED), F.lit(False)) & (as_of_literal(as_of) > promised), "breached").otherwise("undecided"))
    judged = t["tickets"].filter("created_at IS NOT NULL").select(_month("created_at").alias("month"), "department_id", outcome.alias("outcome"))
    counts = judged.groupBy("month", "department_id").agg(
        F.count("*").alias("tickets"), *[F.count_if(F.col("outcome") == o).alias(o) for o in ("met", "breached", "undecided")])
    return _with_department(t, counts).select(
        "month", "department_id", "department", "tickets", "met", "breached", "undecided",
        rounded_percent(F.col("met"), F.col("met") + F.col("breached")).alias("met_percent"))


SLA_COMPLIANCE_SQL = """
WITH j AS (
  SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, department_id,
         CASE WHEN COALESCE(resolved_at, closed_at) <= created_at + INTERVAL 48 HOUR THEN 'met'
              WHEN COALESCE(resolved_at, closed_at) IS NOT NULL THEN 'breached'
              WHEN COALESCE(status NOT IN ('Resolved', 'Closed', 'Cancelled'), TRUE)
                   AND TIMESTAMP '2027-01-01 00:00:00' > created_at + INTERVAL 48 HOUR THEN 'breached'
              ELSE 'undecided' END AS outcome
  FROM tickets WHERE created_at IS NOT NULL),
c AS (SELECT month, department_id, COUNT(*) AS tickets, COUNT(*) FILTER (WHERE outcome = 'met') AS met,
             COUNT(*) FILTER (WHERE outcome = 'breached') AS breached, COUNT(*) FILTER (WHERE outcome = 'undecided') AS undecided
      FROM j GROUP BY month, department_id)
SELECT c.month, c.department_id, d.name AS department, tickets, met, breached, undecided,
       CASE WHEN met + breached = 0 THEN 0
            ELSE CAST(floor(CAST(met AS DOUBLE) / (met + breached) * 100 + 0.5) AS BIGINT) END AS met_percent
FROM c LEFT JOIN departments d ON d.id = c.department_id
"""


# --- backlog ------------------------------------------------------------------------

def ticket_backlog(t, first_day: str = "2025-01-01", last_day: str = "2026-12-31") -> DataFrame:
    """Per day and department: tickets that came in, ended and were open at the
    day's end, those from before ``first_day`` included.

    Tickets become counts per day and department first; only these meet the
    calendar and its running sums.
    """
    day_before = F.date_sub(F.lit(first_day).cast("date"), 1)
    ended = F.coalesce("resolved_at", "closed_at", F.when(F.col("status").isin(*ENDED), F.col("updated_at")))
    moves = t["tickets"].filter("created_at IS NOT NULL").select("department_id", F.explode(F.array(
        F.struct(F.to_date("created_at").alias("day"), F.lit(1).alias("opened"), F.lit(0).alias("ended")),
        F.struct(F.to_date(F.greatest("created_at", ended)).alias("day"),
                 F.lit(0).alias("opened"), ended.isNotNull().cast("int").alias("ended")))).alias("move")).select("department_id", "move.*")
    counts = moves.groupBy("department_id", F.greatest("day", day_before).alias("day")).agg(
        F.sum("opened").alias("opened"), F.sum("ended").alias("ended"))
    days = counts.select("department_id").distinct().withColumn(
        "day", F.explode(F.sequence(day_before, F.lit(last_day).cast("date"))))
    joined = days.join(counts.withColumnsRenamed({"department_id": "__department", "day": "__day"}),
                       (F.col("day") == F.col("__day")) & F.col("department_id").eqNullSafe(F.col("__department")), "left").fillna(0, ["opened", "ended"])
    so_far = Window.partitionBy("department_id").orderBy("day")
    whole = joined.withColumn("backlog", F.sum(F.col("opened") - F.col("ended")).over(so_far)).filter(F.col("day") > day_before)
    return _with_department(t, whole).select("day", "department_id", "department", "opened", "ended", "backlog")


TICKET_BACKLOG_SQL = """
WITH k AS (
  SELECT department_id, CAST(created_at AS DATE) AS came,
         CAST(greatest(created_at, COALESCE(resolved_at, closed_at,
              CASE WHEN status IN ('Resolved', 'Closed', 'Cancelled') THEN updated_at END)) AS DATE) AS fin,
         COALESCE(resolved_at, closed_at, CASE WHEN status IN ('Resolved', 'Closed', 'Cancelled') THEN updated_at END) IS NOT NULL AS over
  FROM tickets WHERE created_at IS NOT NULL),
m AS (SELECT department_id, came AS day, 1 AS o, 0 AS e FROM k UNION ALL SELECT department_id, fin, 0, 1 FROM k WHERE over),
c AS (SELECT department_id, greatest(day, DATE '2024-12-31') AS day, SUM(o) AS o, SUM(e) AS e FROM m GROUP BY 1, 2),
s AS (SELECT d.department_id, CAST(r.day AS DATE) AS day FROM (SELECT DISTINCT department_id FROM k) d,
             (SELECT unnest(generate_series(TIMESTAMP '2024-12-31', TIMESTAMP '2026-12-31', INTERVAL 1 DAY)) AS day) r),
w AS (SELECT s.day, s.department_id, COALESCE(c.o, 0) AS o, COALESCE(c.e, 0) AS e,
             SUM(COALESCE(c.o, 0) - COALESCE(c.e, 0)) OVER (PARTITION BY s.department_id ORDER BY s.day) AS backlog
      FROM s LEFT JOIN c ON c.day = s.day AND c.department_id IS NOT DISTINCT FROM s.department_id)
SELECT w.day, w.department_id, d.name AS department, CAST(w.o AS BIGINT) AS opened, CAST(w.e AS BIGINT) AS ended, CAST(w.backlog AS BIGINT) AS backlog
FROM w LEFT JOIN departments d ON d.id = w.department_id WHERE w.day > DATE '2024-12-31'
"""
