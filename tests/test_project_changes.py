"""Project, task, member, user and dimension changes on small made-up tables,
checked against results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from deskflow.operators import project_changes as pc
from deskflow.schema import SCHEMAS
from deskflow.tables import Tables, read_tables

TS = dt.datetime(2026, 6, 1, 9, 0, 0)
D = dt.date(2026, 7, 1)


@pytest.fixture(scope="module")
def t(spark):
    # Made-up people: 1 admin, 2 staff (owner of project 10), 3 staff, 4 user, 5 inactive admin.
    users = [(1, "ada", "Ada Admin", "a@x", 1, 1, True, TS), (2, "sam", "Sam Staff", None, 2, 1, True, TS),
             (3, "tia", "Tia Tech", None, 2, None, True, TS), (4, "uma", "Uma User", None, 3, 2, True, TS),
             (5, "old", "Old Admin", None, 1, None, False, TS)]
    roles = [(1, "admin", None), (2, "it_staff", None), (3, "user", None)]
    depts = [(1, "IT", None, TS), (2, "Sales", None, TS), (3, "Empty", None, TS)]
    cats = [(1, "Hardware", None, True), (2, "Unused", None, False)]
    projects = [(10, "Alpha", "first", 1, 2, None, D, "Ongoing", "High", 35, "r", TS, TS),
                (11, "Beta", None, 2, 3, None, None, "Cancelled", "Low", 0, None, TS, TS)]
    tasks = [(100, 10, "T1", None, 3, "Pending", None, None, TS),
             (101, 10, "T2", None, None, "Completed", None, TS, TS),
             (102, 11, "T3", None, 3, "In Progress", None, None, TS)]
    members = [(1000, 10, 4, "Member"), (1001, 11, 3, None)]
    tickets = [(7, "TKT-2026-00001", "x", "y", 1, 1, 4, None, "Low", "New", None, TS, TS, None, None, None)]
    s = spark.createDataFrame
    return Tables(spark, frames={
        "users": s(users, SCHEMAS["users"]), "roles": s(roles, SCHEMAS["roles"]),
        "departments": s(depts, SCHEMAS["departments"]), "ticket_categories": s(cats, SCHEMAS["ticket_categories"]),
        "projects": s(projects, SCHEMAS["projects"]), "project_tasks": s(tasks, SCHEMAS["project_tasks"]),
        "project_members": s(members, SCHEMAS["project_members"]), "tickets": s(tickets, SCHEMAS["tickets"]),
    })


def test_create_projects(spark, t):
    cols = "seq long, ts timestamp_ntz, actor_id long, name string, description string, department_id string, " \
           "owner_id string, start_date string, target_date string, status string, priority string, " \
           "progress string, remarks string"
    req = spark.createDataFrame([
        (1, TS, 2, "  New one ", "", "", "", "2026-01-05", "", "Bogus", "urgent", "150%", ""),
        (2, TS, 4, "By a user", None, None, None, None, None, None, None, None, None),
        (3, TS, 3, "", None, None, None, None, None, None, None, None, None),
        (4, TS, 3, "Tia's", None, "2", "1", None, None, "On Hold", "Low", " 42abc", None),
    ], cols)
    res = pc.create_projects(t, req)
    rows = {r.seq: r for r in res.changed.collect()}
    assert set(rows) == {1, 4}
    a, b = rows[1], rows[4]
    assert (a.name, a.owner_id, a.status, a.priority, a.progress, a.description) == ("New one", 2, "Planned", "Medium", 100, None)
    assert (b.owner_id, b.department_id, b.status, b.progress) == (1, 2, "On Hold", 42)
    assert all(r.id > 11 for r in rows.values())
    assert {r.seq: r.reason for r in res.rejects.collect()} == {2: "not staff", 3: "name required"}


def test_update_projects(spark, t):
    cols = "seq long, ts timestamp_ntz, actor_id long, project_id long, name string, description string, " \
           "status string, priority string, start_date string, target_date string, remarks string, " \
           "owner_id string, department_id string"
    later = TS + dt.timedelta(days=1)
    req = spark.createDataFrame([
        (1, TS, 2, 10, "", None, "Archived", "High", "", "", None, "", ""),      # owner: keeps name/desc
        (2, later, 1, 10, "Alpha 2", "", "Completed", "nope", "2026-02-01", None, "ok", "3", None),
        (3, TS, 3, 10, "Hijack", None, None, None, None, None, None, None, None),  # not owner, not admin
    ], cols)
    res = pc.update_projects(t, req)
    row = res.changed.filter("id = 10").first()
    assert (row.name, row.description, row.status, row.priority) == ("Alpha 2", "", "Completed", "High")
    assert (row.start_date, row.target_date, row.remarks, row.owner_id) == (dt.date(2026, 2, 1), None, "ok", 3)
    assert row.progress == 50 and row.updated_at == later
    assert [r.seq for r in res.rejects.collect()] == [3]


def test_task_changes(spark, t):
    cols = "seq long, ts timestamp_ntz, actor_id long, kind string, project_id long, task_id long, title string, " \
           "description string, assigned_to string, due_date string, status string"
    req = spark.createDataFrame([
        (1, TS, 3, "status", 10, 100, None, None, None, None, "Completed"),       # assignee may move it
        (2, TS, 4, "status", 10, 101, None, None, None, None, "Pending"),          # not allowed
        (3, TS, 2, "edit", 10, 101, "", "", "", "", ""),                            # owner edit: blank status
        (4, TS, 2, "create", 10, None, " T4 ", None, "3", "", ""),
        (5, TS, 3, "delete", 11, 102, None, None, None, None, None),              # owner of 11 deletes
        (6, TS, 3, "status", 10, 100, None, None, None, None, "Done"),            # invalid status
    ], cols)
    res = pc.apply_task_changes(t, req)
    tasks = {r.id: r for r in res.tasks.collect()}
    assert tasks[100].status == "Completed" and tasks[100].completed_at == TS
    assert tasks[101].status == "Pending" and tasks[101].completed_at is None and tasks[101].title == "T2"
    assert 102 not in tasks
    new = [r for r in tasks.values() if r.id > 102]
    assert len(new) == 1 and new[0].title == "T4" and new[0].status == "Pending" and new[0].completed_at is None
    progress = {r.id: r.progress for r in res.projects.collect()}
    assert progress[10] == 33 and progress[11] == 0
    assert {r.seq for r in res.rejects.collect()} == {2, 6}


def test_member_changes(spark, t):
    cols = "seq long, ts timestamp_ntz, actor_id long, kind string, project_id long, member_id long, " \
           "user_id string, role_in_project string"
    req = spark.createDataFrame([
        (1, TS, 2, "add", 10, None, "4", "Lead"),        # exists: ignored
        (2, TS, 2, "add", 10, None, "3", "Reviewer"),    # first role wins
        (3, TS, 2, "add", 10, None, "3", "Observer"),
        (4, TS, 2, "remove", 10, 1000, None, None),
        (5, TS, 4, "add", 10, None, "1", None),          # a member is not an editor
    ], cols)
    res = pc.apply_member_changes(t, req)
    rows = {(r.project_id, r.user_id): r.role_in_project for r in res.table.collect()}
    assert rows == {(10, 3): "Reviewer", (11, 3): None}
    assert [r.seq for r in res.rejects.collect()] == [5]


def test_delete_projects_cascade_and_repeat(spark, t):
    req = spark.createDataFrame([(1, 1, 11), (2, 4, 10)], "seq long, actor_id long, project_id long")
    res = pc.delete_projects(t, req)
    counts = {r.table: (r.rows_before, r.rows_deleted, r.rows_after) for r in res.counts.collect()}
    assert counts == {"projects": (2, 1, 1), "project_tasks": (3, 1, 2), "project_members": (2, 1, 1)}
    again = pc.delete_projects(t.replace(projects=res.projects, project_tasks=res.project_tasks,
                                         project_members=res.project_members), req)
    assert all(r.rows_deleted == 0 for r in again.counts.collect())


def test_user_changes_and_audit(spark, t):
    cols = "seq long, ts timestamp_ntz, actor_id long, kind string, user_id long, username string, " \
           "full_name string, email string, role_id string, department_id string, is_active string"
    req = spark.createDataFrame([
        (1, TS, 1, "create", None, "ada", "Dup", None, "3", None, "1"),      # username taken
        (2, TS, 1, "create", None, "neo", "Neo", "", "3", "", "1"),
        (3, TS, 1, "create", None, "neo", "Neo again", None, "3", None, "1"),  # taken by seq 2
        (4, TS, 1, "update", 4, None, "", "", "", "", None),                  # keeps name, clears, deactivates
        (5, TS, 1, "delete", 1, None, None, None, None, None, None),           # not oneself
        (6, TS, 2, "delete", 3, None, None, None, None, None, None),           # not admin
    ], cols)
    res = pc.apply_user_changes(t, req)
    users = {r.username: r for r in res.table.collect()}
    assert users["uma"].full_name == "Uma User" and users["uma"].email is None
    assert users["uma"].department_id is None and users["uma"].is_active is False
    assert "neo" in users and users["neo"].id > 5 and users["ada"].is_active
    assert {r.seq for r in res.rejects.collect()} == {1, 3, 5, 6}
    audit = pc.user_change_audit(t, req, res)
    assert sorted((r.action, r.detail) for r in audit.collect()) == [("user_create", "neo"), ("user_update", "uma")]


def test_usernames_stay_unique(spark, t):
    cols = "seq long, ts timestamp_ntz, actor_id long, kind string, user_id long, username string, " \
           "full_name string, email string, role_id string, department_id string, is_active string"
    req = spark.createDataFrame([
        (1, TS, 1, "create", None, " ada ", "Ada again", None, "3", None, "1"),   # taken once trimmed
        (2, TS, 2, "create", None, "neo", "Not allowed", None, "3", None, "1"),   # not admin: claims nothing
        (3, TS, 1, "create", None, "neo", "No role", None, "9", None, "1"),       # unknown role: claims nothing
        (4, TS, 1, "create", None, "neo ", "Neo", None, "3", None, "1"),
        (5, TS, 1, "create", None, "neo", "Late", None, "3", None, "1"),
        (6, TS, 1, "update", 4, None, "Uma", None, "3", "77", "1"),               # unknown department
    ], cols)
    res = pc.apply_user_changes(t, req)
    assert {r.seq: r.reason for r in res.rejects.collect()} == {
        1: "username taken", 2: "not admin", 3: "unknown role", 5: "username taken", 6: "unknown department"}
    assert [r.full_name for r in res.table.filter("username = 'neo'").collect()] == ["Neo"]
    assert res.table.select("username").distinct().count() == res.table.count()


def test_dimension_rows_keep_their_own_name(spark, t):
    cols = "seq long, actor_id long, kind string, id long, name string, description string, is_active string"
    req = spark.createDataFrame([
        (1, 4, "create", None, "New", None, None),          # not admin: claims nothing
        (2, 1, "update", 1, "IT", "kept its name", None),
        (3, 1, "create", None, "New", None, None),
        (4, 1, "update", 2, "New", None, None),             # claimed by the request before
    ], cols)
    res = pc.apply_dimension_edits(t, "departments", req)
    assert {r.seq for r in res.rejects.collect()} == {1, 4}
    assert {r.name: r.description for r in res.table.collect()}["IT"] == "kept its name"


def test_jobs_apply_the_logged_requests(spark, sf001, tmp_path):
    from deskflow.plans import changes

    t = read_tables(spark, sf001)
    log = {r.seq: r for r in t["project_commands"].collect()}
    asked = lambda *kinds: {s for s, r in log.items() if r.kind in kinds}
    seqs = lambda df: {r.seq for r in df.collect()}
    run = lambda job: (getattr(changes, job)(spark, sf001, str(tmp_path / job)), lambda name: spark.read.parquet(str(tmp_path / job / name)))

    created, saved = run("create_projects")
    assert seqs(created) and seqs(created) | seqs(saved("rejects")) == asked("project_create")
    assert all(r.name == log[r.seq].payload.name.strip() for r in created.collect())
    assert saved("new/projects").count() == created.count()
    updated, saved = run("update_projects")
    accepted = asked("project_update") - seqs(saved("rejects"))
    assert {r.id for r in updated.collect()} == {log[s].project_id for s in accepted} != set()
    tasks, saved = run("apply_task_changes")
    refused = seqs(saved("rejects"))
    assert refused <= asked("task_create", "task_update", "task_status", "task_delete")
    gone = {log[s].task_id for s in asked("task_delete") - refused}
    assert tasks.count() == t["project_tasks"].count() + len(asked("task_create") - refused) - len(gone)
    comments, saved = run("append_task_comments")
    assert set() != seqs(comments) <= asked("task_comment") and saved("new/project_task_comments").count() == comments.count()
    assert all(r.comment == log[r.seq].payload.comment.strip() for r in comments.collect())
    members, saved = run("apply_member_changes")
    assert seqs(saved("rejects")) < asked("member_add", "member_remove") and saved("project_members").count() == members.count()
    users, saved = run("apply_user_changes")
    assert users.count() == t["users"].count() + len(asked("user_create") - seqs(saved("rejects")))


def test_task_comments_need_the_tasks_own_project(spark, t):
    req = spark.createDataFrame([(1, TS, 3, 10, 100, " ok "), (2, TS, 3, 11, 100, "wrong project"), (3, TS, 3, 10, 100, " ")],
                                "seq long, ts timestamp_ntz, actor_id long, project_id long, task_id long, comment string")
    assert [(r.seq, r.comment) for r in pc.append_task_comments(t, req).collect()] == [(1, "ok")]


def test_unknown_references_are_refused(spark, t):
    tasks = spark.createDataFrame([(1, TS, 1, "create", 10, None, "A", None, "77", None, None), (2, TS, 1, "create", 10, None, "B", None, "3", None, None)],
                                  "seq long, ts timestamp_ntz, actor_id long, kind string, project_id long, task_id long, title string,"
                                  " description string, assigned_to string, due_date string, status string")
    assert [(r.seq, r.reason) for r in pc.apply_task_changes(t, tasks).rejects.collect()] == [(1, "unknown assignee")]
    members = spark.createDataFrame([(1, TS, 1, "add", 10, None, "77", None), (2, TS, 1, "add", 10, None, "3", None)],
                                    "seq long, ts timestamp_ntz, actor_id long, kind string, project_id long, member_id long,"
                                    " user_id string, role_in_project string")
    assert [(r.seq, r.reason) for r in pc.apply_member_changes(t, members).rejects.collect()] == [(1, "unknown user")]


def test_dimension_edits(spark, t):
    cols = "seq long, actor_id long, kind string, id long, name string, description string, is_active string"
    req = spark.createDataFrame([
        (1, 1, "create", None, " Ops ", None, None),
        (2, 1, "create", None, "IT", None, None),          # taken
        (3, 1, "update", 3, "Support", "", None),
        (4, 2, "create", None, "Staff made", None, None),  # not admin
    ], cols)
    res = pc.apply_dimension_edits(t, "departments", req)
    names = sorted(r.name for r in res.table.collect())
    assert names == ["IT", "Ops", "Sales", "Support"]
    assert {r.seq for r in res.rejects.collect()} == {2, 4}


def test_dimension_deletes_refuse_referenced(spark, t):
    req = spark.createDataFrame([(1, 1, "departments", 1), (2, 1, "departments", 3),
                                 (3, 1, "ticket_categories", 1), (4, 1, "ticket_categories", 2)],
                                "seq long, actor_id long, table string, id long")
    res = pc.apply_dimension_changes(t, req)
    out = {(r.table, r.id): (r.outcome, r.refs) for r in res.outcomes.collect()}
    assert out == {("departments", 1): ("refused", 4), ("departments", 3): ("deleted", 0),
                   ("ticket_categories", 1): ("refused", 1), ("ticket_categories", 2): ("deleted", 0)}


def test_upsert_modes(spark):
    cur = spark.createDataFrame([("a", "1"), ("b", "2")], "key string, value string")
    ch = spark.createDataFrame([("a", "x", 1), ("c", None, 2), ("c", "z", 3), ("a", "y", 4)],
                               "key string, value string, seq long")
    last = {r.key: r.value for r in pc.upsert(cur, ch, ["key"], "replace").collect()}
    assert last == {"a": "y", "b": "2", "c": "z"}
    kept = {r.key: r.value for r in pc.upsert(cur, ch, ["key"], "ignore").collect()}
    assert kept == {"a": "1", "b": "2", "c": None}
