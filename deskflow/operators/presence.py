"""Who used the application, and how many people at the same moment.

Sessions are followed within one user's day, and people are added up within one
day by its distinct moments, so neither a busy user nor the whole history is one
task's work.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LONGEST_SESSION = dt.timedelta(hours=8)


def _sessions(sign_ins: DataFrame) -> DataFrame:
    """``user_id, day, begins, ends`` of each login's session, cut at midnight."""
    seen = sign_ins.filter("succeeded AND user_id IS NOT NULL AND kind IN ('login', 'logout')").select(
        "user_id", "ts", F.to_date("ts").alias("day"), (F.col("kind") == "logout").alias("leaves"))
    # A session can end on the day after it began, so logouts also count among the day before.
    events = seen.unionByName(seen.filter("leaves").withColumn("day", F.date_sub("day", 1)))
    # Backwards in time, the last logout met is the next one; one of the same second comes after the login.
    later = Window.partitionBy("user_id", "day").orderBy(F.desc("ts"), "leaves").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    logout = F.last(F.when(F.col("leaves"), F.col("ts")), ignorenulls=True).over(later)
    sessions = events.withColumn("ends", F.least(logout, F.col("ts") + F.lit(LONGEST_SESSION))).filter("NOT leaves")
    tomorrow = F.date_add("day", 1)
    midnight = tomorrow.cast("timestamp_ntz")
    parts = F.array(F.struct("day", F.col("ts").alias("begins"), F.least("ends", midnight).alias("ends")),
                    F.struct(tomorrow.alias("day"), midnight.alias("begins"), F.col("ends").alias("ends")))
    return sessions.select("user_id", F.inline(parts)).filter("begins < ends")


def concurrent_users(sign_ins: DataFrame) -> DataFrame:
    """For each day with anybody signed in: ``day, users, peak, peak_at``.

    A session lasts from a login to the user's next later logout, at most eight
    hours, without its last moment.  Overlapping sessions of one user are one
    person.  ``peak_at`` is the first moment with the most people.
    """
    earlier = Window.partitionBy("user_id", "day").orderBy("begins", "ends").rowsBetween(Window.unboundedPreceding, -1)
    # What each session adds to the user's earlier ones of the day.
    added = _sessions(sign_ins).withColumn("covered", F.max("ends").over(earlier)).withColumn(
        "begins", F.greatest("begins", "covered")).filter("begins < ends")
    steps = F.array(F.struct(F.col("begins").alias("at"), F.lit(1).alias("change"), F.col("covered").isNull().cast("int").alias("arrived")),
                    F.struct(F.col("ends").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("arrived")))
    moments = added.select("day", F.inline(steps)).groupBy("day", "at").agg(F.sum("change").alias("change"), F.sum("arrived").alias("arrived"))
    present = moments.withColumn("present", F.sum("change").over(Window.partitionBy("day").orderBy("at")))
    return present.groupBy("day").agg(F.sum("arrived").alias("users"), F.max("present").alias("peak"),
                                      F.min_by("at", F.struct(-F.col("present"), "at")).alias("peak_at"))


CONCURRENT_USERS_SQL = """
WITH seen AS (SELECT * FROM sign_ins WHERE succeeded AND user_id IS NOT NULL),
sessions AS (
    SELECT i.id, i.user_id, i.ts AS begins, LEAST(i.ts + INTERVAL 8 HOUR, MIN(o.ts)) AS ends
    FROM seen i LEFT JOIN seen o ON o.user_id = i.user_id AND o.kind = 'logout' AND o.ts > i.ts AND o.ts <= i.ts + INTERVAL 8 HOUR
    WHERE i.kind = 'login' GROUP BY i.id, i.user_id, i.ts),
days AS (SELECT DISTINCT CAST(unnest([begins, ends - INTERVAL 1 SECOND]) AS DATE) AS day FROM sessions),
moments AS (
    SELECT DISTINCT d.day, GREATEST(s.begins, CAST(d.day AS TIMESTAMP)) AS moment
    FROM days d JOIN sessions s ON s.begins < d.day + INTERVAL 1 DAY AND s.ends > d.day),
present AS (
    SELECT m.day, m.moment, COUNT(DISTINCT s.user_id) AS n
    FROM moments m JOIN sessions s ON s.begins <= m.moment AND m.moment < s.ends GROUP BY m.day, m.moment),
visitors AS (
    SELECT d.day, COUNT(DISTINCT s.user_id) AS users
    FROM days d JOIN sessions s ON s.begins < d.day + INTERVAL 1 DAY AND s.ends > d.day GROUP BY d.day)
SELECT p.day, v.users, MAX(p.n) AS peak, ARG_MIN(p.moment, (-p.n, p.moment)) AS peak_at
FROM present p JOIN visitors v ON v.day = p.day GROUP BY p.day, v.users
"""
