import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from deskflow.operators import ticket_changes as tc
from deskflow.plans import changes as jobs
from deskflow.schema import SCHEMAS
from deskflow.tables import Tables, read_tables
from tests.oracle import assert_matches_sql

CASES = [
    ("claim_tickets", tc.CLAIM_TICKETS_SQL),
    ("apply_requester_updates", tc.APPLY_REQUESTER_UPDATES_SQL),
    ("append_comments", tc.APPEND_COMMENTS_SQL),
    ("mark_notifications_read", tc.MARK_NOTIFICATIONS_READ_SQL),
    ("intake_tickets", tc.INTAKE_TICKETS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_change_matches_sql(spark, request, folder, name, sql):
    root = request.getfixturevalue(folder)
    assert_matches_sql(getattr(jobs, name)(spark, root), root, sql)


def test_intake_numbers_ids_and_defaults(spark, sf01):
    t = read_tables(spark, sf01)
    res = tc.intake_tickets(t, t["ticket_commands"])
    rows = res.tickets.collect()
    high = t["tickets"].agg(F.max("id")).first()[0]
    assert rows and all(r.id > high for r in rows)
    assert len({r.id for r in rows}) == len(rows)
    assert all(r.status == "New" and r.priority in ("Low", "Medium", "High", "Urgent") for r in rows)
    assert all(r.title == r.title.strip() for r in rows)
    subs = t["ticket_commands"].filter("kind = 'submit'").select("seq").distinct().count()
    assert len(rows) + res.rejects.count() == subs
    assert res.activity.count() == len(rows)


def _refers_to_nothing(payload, ids):
    """Whether an id that the request sent names no row."""
    sent = {field: (payload[field] or "").strip() for field in ids}
    return any(payload[field] and not (sent[field].isdigit() and int(sent[field]) in ids[field]) for field in ids)


def _sequential_model(tickets, commands, users, staff_ids, categories=(), departments=()):
    """A plain-Python replay over all requests, one ticket at a time."""
    ids = {"assigned_to": set(users), "category_id": set(categories), "department_id": set(departments)}
    state = {r["id"]: dict(r) for r in tickets}
    activity = []
    seen = set()
    for c in sorted(commands, key=lambda c: c["seq"]):
        if c["seq"] in seen or c["kind"] not in ("claim", "update", "comment"):
            continue
        seen.add(c["seq"])
        tk, actor = state.get(c["ticket_id"]), users.get(c["actor_id"])
        if tk is None or actor is None or not actor["is_active"]:
            continue
        staff = c["actor_id"] in staff_ids
        if c["kind"] == "claim":
            if staff and tk["assigned_to"] is None:
                tk.update(assigned_to=c["actor_id"], status="In Progress", updated_at=c["ts"])
                activity.append((tk["id"], "assigned"))
        elif c["kind"] == "comment":
            body = (c["payload"]["body"] or "").strip()
            if body and (staff or tk["requester_id"] == c["actor_id"]):
                tk["updated_at"] = c["ts"]
                activity.append((tk["id"], "comment"))
        elif not staff:
            st = c["payload"]["status"]
            if tk["requester_id"] == c["actor_id"] and st in ("Closed", "Open"):
                tk.update(status=st, updated_at=c["ts"])
                if st == "Closed":
                    tk["closed_at"] = c["ts"]
                activity.append((tk["id"], "status_change"))
        elif not _refers_to_nothing(c["payload"], ids):
            st, pr = c["payload"]["status"], c["payload"]["priority"]
            statuses = ("New", "Open", "Pending", "In Progress", "Waiting for User", "Resolved", "Closed",
                        "Cancelled")
            if st and st in statuses and st != tk["status"]:
                notes = (c["payload"]["resolution_notes"] or "").strip()
                if st == "Resolved" and not notes:
                    continue
                if st == "Resolved":
                    tk["resolution_notes"] = notes
                    tk["resolved_at"] = tk["resolved_at"] or c["ts"]
                if st == "Closed":
                    tk["closed_at"] = tk["closed_at"] or c["ts"]
                tk.update(status=st, updated_at=c["ts"])
                activity.append((tk["id"], "status_change"))
            if pr in ("Low", "Medium", "High", "Urgent") and pr != tk["priority"]:
                tk.update(priority=pr, updated_at=c["ts"])
                activity.append((tk["id"], "priority_change"))
    return state, activity


# Made-up requests on made-up tickets for the replay test.
def _odd_fixture(spark):
    ts = dt.datetime(2026, 1, 1, 9, 0, 0)
    users = [(1, "admin1", "Ada Admin", None, 1, None, True, ts),
             (2, "req2", "Rita Requester", None, 3, None, True, ts),
             (3, "staff3", "Sam Staff", None, 2, None, True, ts),
             (4, "gone4", "Old Staff", None, 2, None, False, ts)]
    roles = [(1, "admin", None), (2, "it_staff", None), (3, "user", None)]
    tickets = [(10, "TKT-2026-00001", "A", "a", None, None, 2, None, "Low", "New", None, ts, ts, None, None, None),
               (11, "TKT-2026-00002", "B", "b", None, None, 2, 3, "High", "Resolved", None, ts, ts, ts, None, "done")]
    payload = lambda **kw: tuple(kw.get(f) for f in SCHEMAS["ticket_commands"]["payload"].dataType.names)
    at = lambda n: ts + dt.timedelta(minutes=n)
    cmds = [
        (1, at(1), 3, None, "claim", 10, payload()),
        (1, at(1), 3, None, "claim", 10, payload()),           # the same request logged twice
        (2, at(2), 1, None, "claim", 10, payload()),           # loses: already claimed
        (3, at(3), 3, None, "update", 10, payload(status="Resolved", resolution_notes="  ")),  # rejected
        (4, at(4), 3, None, "update", 10, payload(status="Resolved", resolution_notes=" fixed ")),
        (5, at(5), 2, None, "update", 10, payload(status="Open")),
        (6, at(6), 2, None, "comment", 10, payload(body="\u3000 thanks \n")),
        (7, at(7), 4, None, "claim", 11, payload()),            # inactive actor
        (8, at(8), 1, None, "update", 11, payload(status="Resolved")),  # already Resolved: no rejection
        (9, at(9), 2, None, "update", 99, payload(status="Closed")),    # unknown ticket
        (10, at(10), 1, None, "comment", 11, payload(body="internal", is_internal="1")),
        (11, at(0), 3, None, "update", 11, payload(priority="Urgent")),  # arrived early, handled last
    ]
    t = Tables(spark, frames={
        "users": spark.createDataFrame(users, SCHEMAS["users"]),
        "roles": spark.createDataFrame(roles, SCHEMAS["roles"]),
        "tickets": spark.createDataFrame(tickets, SCHEMAS["tickets"]),
        "ticket_commands": spark.createDataFrame(cmds, SCHEMAS["ticket_commands"]),
        "departments": spark.createDataFrame([(1, "IT", None, ts)], SCHEMAS["departments"]),
        "ticket_categories": spark.createDataFrame([(1, "Hardware", None, True)], SCHEMAS["ticket_categories"]),
    })
    return t


def _requests(spark, *rows):
    """Made-up requests ``(seq, actor, kind, ticket, payload fields)``, a minute apart."""
    fields = SCHEMAS["ticket_commands"]["payload"].dataType.names
    return spark.createDataFrame(
        [(seq, dt.datetime(2026, 1, 1, 9, seq), actor, "192.0.2.1", kind, ticket, tuple(sent.get(f) for f in fields))
         for seq, actor, kind, ticket, sent in rows], SCHEMAS["ticket_commands"])


@pytest.mark.parametrize("job, written", [
    ("intake_tickets", ["new/tickets", "new/ticket_activity_log", "new/audit_log", "new/notifications", "rejects"]),
    ("claim_tickets", ["tickets", "new/ticket_activity_log", "notifications"]),
    ("apply_requester_updates", ["tickets", "new/ticket_activity_log", "rejects"]),
    ("append_comments", ["tickets", "new/ticket_comments", "new/ticket_activity_log"]),
    ("mark_notifications_read", ["notifications"])])
def test_jobs_write_what_they_change(spark, sf001, tmp_path, job, written):
    from deskflow.plans import changes

    returned = getattr(changes, job)(spark, sf001, str(tmp_path / "out"))
    t = read_tables(spark, sf001)
    rows = {name: spark.read.parquet(str(tmp_path / "out" / name)) for name in written}
    for name in written:
        if name in SCHEMAS:  # a whole table, changed in place
            assert rows[name].columns == t[name].columns and rows[name].count() == t[name].count()
    if job == "claim_tickets":
        won = returned.filter("outcome = 'won'").select(F.col("ticket_id").alias("id"), F.col("actor_id").alias("assigned_to"))
        assert won.count() and won.exceptAll(rows["tickets"].select("id", "assigned_to")).count() == 0
    if job == "apply_requester_updates":
        want = returned.select(F.col("ticket_id").alias("id"), "status", "updated_at")
        assert want.exceptAll(rows["tickets"].select("id", "status", "updated_at")).count() == 0
    if job == "mark_notifications_read":
        assert returned.select("id", "is_read").exceptAll(rows["notifications"].select("id", "is_read")).count() == 0
    if job in ("intake_tickets", "append_comments"):
        assert rows[written[0] if job == "intake_tickets" else "new/ticket_comments"].count() == returned.count()


def test_audit_jobs_list_user_requests_and_sign_ins(spark, sf001):
    from deskflow.plans import changes

    t = read_tables(spark, sf001)
    log = changes.derive_audit_log(spark, sf001).collect()
    assert len({r.id for r in log}) == len(log) == len({(r.source, r.seq) for r in log})
    events = {r.id: r for r in t["sign_ins"].filter("succeeded").collect()}
    names = {r.id: r.username for r in t["users"].collect()}
    signed = [r for r in log if r.source == "sign_ins"]
    assert {r.seq for r in signed} == set(events)
    for r in signed:
        login = events[r.seq].kind == "login" and r.user_id in names
        assert (r.action, r.detail) == (events[r.seq].kind, f"User {names[r.user_id]} signed in" if login else None)
    assert {r.action for r in log if r.source == "project_commands"} <= {"user_create", "user_update", "user_deactivate"}
    assert any(r.source == "project_commands" for r in log)
    newest = sorted(sorted(log, key=lambda r: (r.source, -r.seq)), key=lambda r: r.created_at, reverse=True)[:500]
    trail = changes.audit_trail(spark, sf001).orderBy("pos").collect()
    assert [(r.source, r.source_id) for r in trail] == [(r.source, r.seq) for r in newest]


def test_requester_updates_on_made_up_rows(spark):
    # Made-up requests by requesters on made-up tickets.
    ts = dt.datetime(2026, 2, 1, 8, 0, 0)
    at = lambda n: ts + dt.timedelta(hours=n)
    users = [(1, "ada", "Ada", None, 1, None, True, ts), (2, "rik", "Rik", None, 3, None, True, ts),
             (3, "uno", "Uno", None, 3, None, True, ts), (4, "off", "Off", None, 3, None, False, ts)]
    roles = [(1, "admin", None), (3, "user", None)]
    closed_before = dt.datetime(2025, 12, 1, 0, 0, 0)
    tickets = [(10, "TKT-2026-00010", "a", "b", None, None, 2, None, "Low", "Resolved", None, ts, ts, ts, None, None),
               (11, "TKT-2026-00011", "a", "b", None, None, 2, None, "Low", "Closed", None, ts, ts, ts,
                closed_before, None),
               (12, "TKT-2026-00012", "a", "b", None, None, 3, None, "Low", "New", None, ts, ts, None, None, None)]
    payload = lambda **kw: tuple(kw.get(f) for f in SCHEMAS["ticket_commands"]["payload"].dataType.names)
    cmds = [
        (1, at(1), 2, None, "update", 10, payload(status="Closed")),
        (2, at(2), 2, None, "update", 10, payload(status="Open")),
        (3, at(3), 2, None, "update", 10, payload(status="Closed", priority="Urgent")),
        (4, at(4), 2, None, "update", 10, payload(status="Pending")),   # invalid for a requester
        (5, at(0), 2, None, "update", 11, payload(status="Open")),      # reopen keeps closed_at
        (6, at(5), 3, None, "update", 10, payload(status="Closed")),    # not the requester
        (7, at(6), 4, None, "update", 12, payload(status="Closed")),    # inactive actor: not a request
        (8, at(7), 1, None, "update", 12, payload(status="Closed")),    # staff: not a requester request
        (9, at(8), 3, None, "update", 99, payload(status="Closed")),    # unknown ticket
    ]
    t = Tables(spark, frames={
        "users": spark.createDataFrame(users, SCHEMAS["users"]),
        "roles": spark.createDataFrame(roles, SCHEMAS["roles"]),
        "tickets": spark.createDataFrame(tickets, SCHEMAS["tickets"]),
        "ticket_commands": spark.createDataFrame(cmds, SCHEMAS["ticket_commands"]),
    })
    res = tc.apply_requester_updates(t, t["ticket_commands"])
    got = {r.ticket_id: (r.status, r.closed_at, r.updated_at, r.last_seq) for r in res.changes.collect()}
    assert got == {10: ("Closed", at(3), at(3), 3), 11: ("Open", closed_before, at(0), 5)}
    assert {r.seq: r.reason for r in res.rejects.collect()} == {
        4: "invalid status", 6: "not the requester", 9: "unknown ticket"}
    details = sorted(r.detail for r in res.activity.collect())
    assert details == ["Status -> Closed (by requester)"] * 2 + ["Status -> Open (by requester)"] * 2
    # The SQL statement of the rule agrees on the same rows.
    import tempfile

    folder = tempfile.mkdtemp(prefix="deskflow-requester-")
    for name in ("users", "roles", "tickets", "ticket_commands"):
        t[name].write.parquet(f"{folder}/{name}.parquet")
    assert_matches_sql(res.changes, folder, tc.APPLY_REQUESTER_UPDATES_SQL)


def test_claims_on_made_up_rows(spark):
    # Made-up staff, tickets and claims.
    ts = dt.datetime(2026, 3, 1, 8, 0, 0)
    at = lambda n: ts + dt.timedelta(minutes=n)
    users = [(1, "ada", "Ada", None, 1, None, True, ts), (2, "sam", "Sam", None, 2, None, True, ts),
             (3, "uma", "Uma", None, 3, None, True, ts), (4, "old", "Old", None, 2, None, False, ts)]
    roles = [(1, "admin", None), (2, "it_staff", None), (3, "user", None)]
    row = lambda i, assignee, status: (i, f"TKT-2026-{i:05d}", "t", "d", None, None, 3, assignee, "Low", status,
                                       None, ts, ts, None, None, None)
    tickets = [row(20, None, "Closed"), row(21, 2, "Open"), row(22, 999, "New"), row(23, None, "New")]
    payload = tuple(None for _ in SCHEMAS["ticket_commands"]["payload"].dataType.names)
    cmds = [(1, at(1), 2, None, "claim", 20, payload), (1, at(1), 2, None, "claim", 20, payload),
            (2, at(2), 1, None, "claim", 20, payload), (3, at(3), 1, None, "claim", 21, payload),
            (4, at(4), 1, None, "claim", 22, payload), (5, at(5), 3, None, "claim", 23, payload),
            (6, at(6), 4, None, "claim", 23, payload), (7, at(7), 1, None, "claim", 98, payload),
            (8, at(8), 1, None, "claim", 23, payload)]
    notes = [(1, 1, 23, "n", False, ts), (2, 1, 20, "n", False, ts), (3, 2, 20, "n", False, ts)]
    t = Tables(spark, frames={
        "users": spark.createDataFrame(users, SCHEMAS["users"]),
        "roles": spark.createDataFrame(roles, SCHEMAS["roles"]),
        "tickets": spark.createDataFrame(tickets, SCHEMAS["tickets"]),
        "ticket_commands": spark.createDataFrame(cmds, SCHEMAS["ticket_commands"]),
        "notifications": spark.createDataFrame(notes, SCHEMAS["notifications"]),
    })
    res = tc.claim_tickets(t, t["ticket_commands"])
    got = {r.seq: (r.outcome, r.assigned_to, r.status) for r in res.claims.collect()}
    assert got == {1: ("won", 2, "In Progress"), 2: ("lost", None, None), 3: ("lost", None, None),
                   4: ("lost", None, None), 5: ("rejected", None, None), 6: ("rejected", None, None),
                   7: ("rejected", None, None), 8: ("won", 1, "In Progress")}
    read = {r.id: r.is_read for r in res.notifications.collect()}
    assert read == {1: True, 2: False, 3: True}
    assert sorted(r.detail for r in res.activity.collect()) == ["Self-assigned by Ada", "Self-assigned by Sam"]


def test_notification_reads_on_made_up_rows(spark):
    # Made-up notifications and read requests.
    ts = dt.datetime(2026, 4, 1, 12, 0, 0)
    at = lambda n: ts + dt.timedelta(hours=n)
    users = [(1, "ada", "Ada", None, 1, None, True, ts), (2, "sam", "Sam", None, 1, None, True, ts)]
    tickets = [(i, f"TKT-2026-{i:05d}", "t", "d", None, None, 1, None, "Low", "New", None, ts, ts, None, None, None)
               for i in (5, 6)]
    notes = [(1, 1, 5, "m", False, at(0)), (2, 1, 5, "m", False, at(5)), (3, 1, 6, "m", True, at(0)),
             (4, 2, 6, "m", False, at(0)), (5, 2, 5, "m", False, at(0)), (6, 3, 5, "m", False, at(0)),
             (7, 2, 7, "m", False, at(0))]
    payload = tuple(None for _ in SCHEMAS["ticket_commands"]["payload"].dataType.names)
    cmds = [(1, at(1), 1, None, "view", 5, payload),          # covers note 1 (earlier), not note 2 (later)
            (1, at(1), 1, None, "view", 5, payload),          # the same request logged twice
            (2, at(2), 2, None, "inbox", None, payload),      # covers notes 4, 5 and 7 of user 2
            (3, at(3), 3, None, "inbox", None, payload),      # user 3 is unknown: covers nothing
            (4, at(4), 1, None, "view", 99, payload)]         # unknown ticket: covers nothing
    t = Tables(spark, frames={
        "users": spark.createDataFrame(users, SCHEMAS["users"]),
        "tickets": spark.createDataFrame(tickets, SCHEMAS["tickets"]),
        "notifications": spark.createDataFrame(notes, SCHEMAS["notifications"]),
        "ticket_commands": spark.createDataFrame(cmds, SCHEMAS["ticket_commands"]),
    })
    got = {r.id: (r.is_read, r.newly_read) for r in tc.mark_notifications_read(t, t["ticket_commands"]).collect()}
    assert got == {1: (True, True), 2: (False, False), 3: (True, False), 4: (True, True), 5: (True, True),
                   6: (False, False), 7: (True, True)}


def test_comment_requests_on_made_up_rows(spark):
    # Made-up comment requests.
    ts = dt.datetime(2026, 5, 1, 9, 0, 0)
    users = [(1, "ada", "Ada", None, 1, None, True, ts), (2, "rik", "Rik", None, 3, None, True, ts),
             (3, "uno", "Uno", None, 3, None, True, ts), (4, "off", "Off", None, 1, None, False, ts)]
    roles = [(1, "admin", None), (3, "user", None)]
    tickets = [(8, "TKT-2026-00008", "t", "d", None, None, 2, None, "Low", "New", None, ts, ts, None, None, None)]
    names = SCHEMAS["ticket_commands"]["payload"].dataType.names
    payload = lambda **kw: tuple(kw.get(f) for f in names)
    cmds = [(1, ts, 1, None, "comment", 8, payload(body="  staff note ", is_internal="1")),
            (2, ts, 2, None, "comment", 8, payload(body="mine", is_internal="1")),   # not staff: public
            (3, ts, 3, None, "comment", 8, payload(body="not mine")),                # not visible
            (4, ts, 2, None, "comment", 8, payload(body=" \t　 ")),              # blank after trim
            (5, ts, 4, None, "comment", 8, payload(body="inactive")),
            (6, ts, 1, None, "comment", 77, payload(body="no ticket"))]
    t = Tables(spark, frames={
        "users": spark.createDataFrame(users, SCHEMAS["users"]),
        "roles": spark.createDataFrame(roles, SCHEMAS["roles"]),
        "tickets": spark.createDataFrame(tickets, SCHEMAS["tickets"]),
        "ticket_comments": spark.createDataFrame([], SCHEMAS["ticket_comments"]),
        "ticket_commands": spark.createDataFrame(cmds, SCHEMAS["ticket_commands"]),
    })
    res = tc.append_comments(t, t["ticket_commands"])
    got = {r.seq: (r.body, r.is_internal) for r in res.comments.collect()}
    assert got == {1: ("staff note", True), 2: ("mine", False)}
    assert sorted(r.detail for r in res.activity.collect()) == ["Comment added", "Internal note added"]
