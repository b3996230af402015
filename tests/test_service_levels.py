"""Status history, first responses, promised times and backlog against their SQL."""

import datetime as dt

import pytest

from deskflow.operators import service_levels as s, views
from deskflow.plans import reports as jobs, views as view_jobs
from deskflow.schema import SCHEMAS
from tests.oracle import assert_matches_sql

CASES = [(jobs.ticket_status_history, s.TICKET_STATUS_HISTORY_SQL), (jobs.first_response_times, s.FIRST_RESPONSE_TIMES_SQL),
         (jobs.sla_compliance, s.SLA_COMPLIANCE_SQL), (jobs.ticket_backlog, s.TICKET_BACKLOG_SQL), (view_jobs.task_details, views.TASK_DETAILS_SQL)]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=lambda c: getattr(c, "__name__", ""))
def test_job_matches_sql(spark, request, job, sql, folder):
    root = request.getfixturevalue(folder)
    assert assert_matches_sql(job(spark, root), root, sql) > 0


def test_history_of_made_up_activity(spark):
    at = lambda minute: dt.datetime(2026, 1, 1, 9, minute)
    rows = [(1, "created", "Ticket TKT-1 submitted", 0), (5, "status_change", "New -> Open", 1), (4, "comment", "Comment added -> x", 1),
            (3, "status_change", "x -> Open", 2), (9, "status_change", "Status -> Closed (by requester)", 3), (8, "status_change", None, 4),
            (7, "status_change", "no arrow", 4), (6, "assigned", "Self-assigned by Ann", 3)]
    log = spark.createDataFrame([(i, 10, None, a, d, at(m)) for i, a, d, m in rows] + [(99, 10, None, "assigned", "no time", None)],
                                SCHEMAS["ticket_activity_log"])
    got = sorted((r.pos, r.status, r.entered_at, r.left_at, r.seconds) for r in s.ticket_status_history(log).collect())
    assert got == [(1, "New", at(0), at(1), 60), (2, "Open", at(1), at(3), 120), (3, "In Progress", at(3), at(3), 0), (4, "Closed", at(3), None, None)]
    assert s.ticket_status_history(log.limit(0)).isEmpty()
