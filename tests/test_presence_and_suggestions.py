"""People signed in at once and suggested resolutions, against their SQL and on made-up rows."""

import datetime as dt

import pytest

from deskflow.operators import presence, suggestions
from deskflow.plans import reports as jobs
from deskflow.schema import SCHEMAS
from tests.oracle import assert_matches_sql

CASES = [(jobs.concurrent_users, presence.CONCURRENT_USERS_SQL), (jobs.suggest_resolutions, suggestions.SUGGEST_RESOLUTIONS_SQL)]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=lambda c: getattr(c, "__name__", ""))
def test_job_matches_sql(spark, request, job, sql, folder):
    root = request.getfixturevalue(folder)
    assert assert_matches_sql(job(spark, root), root, sql) > 0


def test_sessions_of_made_up_sign_ins(spark):
    at = lambda day, hour, minute=0: dt.datetime(2026, 1, day, hour, minute)
    rows = [(1, at(1, 9), 1, "login", True), (2, at(1, 10), 1, "login", True), (3, at(1, 11), 1, "logout", True),      # one person twice
            (4, at(1, 11), 2, "login", True), (5, at(1, 11), 2, "logout", True),    # a logout of the same second ends nothing
            (6, at(1, 12), 3, "login", False), (7, at(1, 12), None, "login", True), (8, at(1, 12), 4, "change_password", True),
            (9, at(1, 20), 5, "login", True), (10, at(2, 1), 5, "logout", True), (11, at(2, 0), 6, "login", True),     # over midnight
            (12, at(3, 16), 7, "login", True)]    # ends at midnight after eight hours
    events = spark.createDataFrame(rows, "id long, ts timestamp_ntz, user_id long, kind string, succeeded boolean")
    got = sorted(tuple(r) for r in presence.concurrent_users(events).collect())
    assert got == [(dt.date(2026, 1, 1), 3, 1, at(1, 9)), (dt.date(2026, 1, 2), 2, 2, at(2, 0)), (dt.date(2026, 1, 3), 1, 1, at(3, 16))]
    assert presence.concurrent_users(events.limit(0)).isEmpty()


def test_suggestions_for_made_up_tickets(spark):
    ts = dt.datetime(2026, 1, 1)
    ticket = lambda i, title, status, resolved=None, notes=None: (
        i, f"T{i}", title, "d", None, None, 1, None, "Low", status, None, ts, ts, resolved, None, notes)
    rows = [ticket(1, "Printer, printer JAM on étage 2!", "Open"), ticket(2, "...", "New"), ticket(3, "unlike anything", "New"),
            ticket(10, "étage 2 on jam printer", "Resolved", ts, "same words"), ticket(11, "Printer jam", "Closed", None, "too few in common"),
            ticket(12, "printer jam on", "Closed", None, "three of five"), ticket(13, "printer on jam", "Resolved", ts, "later"),
            ticket(14, "jam on printer", "Closed", None, "newer"), ticket(15, "printer jam on étage 2", "Resolved", ts, " \n"),
            ticket(16, "printer jam on étage 2", "Cancelled", ts, "never solved"), ticket(17, "...", "Closed", ts, "no words")]
    got = suggestions.suggest_resolutions(spark.createDataFrame(rows, SCHEMAS["tickets"])).orderBy("ticket_id", "pos").collect()
    assert [(r.ticket_id, r.pos, r.solved_id, r.similarity) for r in got] == [(1, 1, 10, 1.0), (1, 2, 13, 0.6), (1, 3, 14, 0.6)]
