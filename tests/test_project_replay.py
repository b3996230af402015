"""The project replay against a model that handles one request after the other."""

import math

from deskflow.operators.project_replay import replay_project_commands
from deskflow.tables import read_tables
from deskflow.vocab import PROJECT_STATUSES, TASK_STATUSES


def one_by_one(t):
    """Final projects as the contract of each request kind has it."""
    rows = {name: t[name].collect() for name in ("users", "roles", "departments", "projects", "project_tasks", "project_members", "project_commands")}
    role = {r.id: r.name for r in rows["roles"]}
    users, departments = {u.id for u in rows["users"]}, {d.id for d in rows["departments"]}
    actors = {u.id: role[u.role_id] for u in rows["users"] if u.is_active and u.role_id in role}
    projects = {p.id: {"owner": p.owner_id, "status": p.status, "tasks": {}, "members": {}} for p in rows["projects"]}
    for task in rows["project_tasks"]:
        if task.project_id in projects:
            projects[task.project_id]["tasks"][task.id] = [task.status, task.assigned_to]
    for member in rows["project_members"]:
        if member.project_id in projects:
            projects[member.project_id]["members"][member.id] = member.user_id
    refused = set()
    for seq, c in sorted({c.seq: c for c in rows["project_commands"]}.items()):
        if not c.kind.startswith(("project_u", "project_d", "member", "task")) or c.kind == "task_comment":
            continue
        refused.add(seq)
        project, sent = projects.get(c.project_id), c.payload
        number = lambda text: int(text) if text else None
        if c.actor_id not in actors or project is None:
            continue
        admin, owner = actors[c.actor_id] == "admin", project["owner"] == c.actor_id
        task = project["tasks"].get(c.task_id)
        if not (admin or owner and c.kind != "project_delete" or c.kind == "task_status" and task and task[1] == c.actor_id):
            continue
        if c.kind == "project_delete":
            del projects[c.project_id]
        elif c.kind == "project_update":
            if number(sent.owner_id) not in users | {None} or number(sent.department_id) not in departments | {None}:
                continue
            project["owner"] = number(sent.owner_id) or project["owner"]
            project["status"] = sent.status if sent.status in PROJECT_STATUSES else project["status"]
        elif c.kind == "member_add":
            if number(sent.user_id) not in users:
                continue
            if number(sent.user_id) not in project["members"].values():
                project["members"][f"new {seq}"] = number(sent.user_id)
        elif c.kind == "member_remove":
            if c.member_id not in {m.id for m in rows["project_members"] if m.project_id == c.project_id}:
                continue
            project["members"].pop(c.member_id, None)
        elif c.kind in ("task_create", "task_update"):
            if number(sent.assigned_to) not in users | {None} or (not sent.title if c.kind == "task_create" else not task):
                continue
            project["tasks"][c.task_id if task else f"new {seq}"] = [sent.status or "Pending", number(sent.assigned_to)]
        elif c.kind == "task_status":
            if not task or sent.status not in TASK_STATUSES:
                continue
            task[0] = sent.status
        elif task:
            del project["tasks"][c.task_id]
        else:
            continue
        refused.discard(seq)
    final = set()
    for key, p in projects.items():
        done, n = sum(s == "Completed" for s, _ in p["tasks"].values()), len(p["tasks"])
        final.add((key, p["owner"], p["status"], len(p["members"]), n, done, math.floor(done / n * 100 + 0.5) if n else 0))
    return final, refused


def agrees(t):
    final, refused = one_by_one(t)
    done = replay_project_commands(t, t["project_commands"])
    assert {tuple(r) for r in done.summary.collect()} == final
    assert {r.seq for r in done.rejects.collect()} == refused
    assert {r.id for r in done.projects.collect()} == {f[0] for f in final}
    return done


def test_replay_equals_one_request_after_the_other(spark, sf01, odd):
    agrees(read_tables(spark, sf01))
    agrees(read_tables(spark, odd))


def test_owners_hand_projects_on(spark, sf01):
    """Made-up requests on one project: owners pass it on, order and repeats don't matter."""
    t = read_tables(spark, sf01)
    log, schema = t["project_commands"], t["project_commands"].schema
    project = t["projects"].first()
    people = [r.id for r in t["users"].filter("is_active").join(t["roles"].selectExpr("id AS role_id", "name"), "role_id").filter("name = 'user'").limit(6).collect()]
    empty = {f: None for f in schema["payload"].dataType.names}
    ts = log.first().ts
    rows = []
    chain = [project.owner_id, *people]
    for i in range(300):
        actor, kind = chain[i * 7 % len(chain)], ("project_update", "task_create", "project_update", "member_add")[i % 4]
        sent = {"project_update": {"owner_id": str(chain[(i * 5 + 1) % len(chain)]) if i % 3 else ""},
                "task_create": {"title": "made up", "assigned_to": str(people[i % 6])}, "member_add": {"user_id": str(people[i % 6])}}[kind]
        rows.append({**{f: None for f in schema.names}, "seq": i, "ts": ts, "actor_id": actor, "kind": kind, "project_id": project.id,
                     "payload": {**empty, **sent}})
    made = spark.createDataFrame([tuple(r[n] for n in schema.names) for r in rows[::-1] + rows[:50]], schema)
    agrees(t.replace(project_commands=made))
    assert agrees(t.replace(project_commands=made.limit(0))).rejects.isEmpty()
