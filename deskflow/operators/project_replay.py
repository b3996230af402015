"""Replaying all project, task and member requests in handling order.

Each request is judged by what the earlier ones left, but only three facts
that requests change matter to later ones: who owns a project, whom a task is
assigned to, and what was deleted.  So these are worked out first, as periods
between two requests, and every request then meets the period in which its
actor was owner or assignee by an equi-join on both ids.  Only owner changes
have to be walked through in order, with one owner in memory; a project with
most of all tasks or requests is spread like any other rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskflow.functions.numbers import rounded_percent
from deskflow.operators import project_changes as pc
from deskflow.operators.integrity import with_unknown_references
from deskflow.operators.people import viewer_profiles
from deskflow.operators.reports import count_if
from deskflow.session import reliable_checkpoint, run_on_executors
from deskflow.vocab import TASK_STATUSES

KINDS = ["project_update", "project_delete", "member_add", "member_remove", "task_create", "task_update", "task_status", "task_delete"]
SENT = ["name", "title", "description", "status", "priority", "owner_id", "department_id", "start_date", "target_date", "remarks",
        "assigned_to", "due_date", "user_id", "role_in_project"]
BEFORE_ALL = -1     # the place of what was there before the first request


def _accepted_owners(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The owner changes that take effect, from rows sorted by project and ``seq``:
    an administrator's always, another's if they own the project by then."""
    project = owner = None
    for batch in batches:
        taken = []
        for row in batch.itertuples(index=False):
            if row.project_id != project:
                project, owner = row.project_id, row.owner_id
            if row.is_admin or row.actor_id == owner:
                owner = row.new_owner
                taken.append((project, owner, row.seq))
        yield pd.DataFrame(taken, columns=["project_id", "holder", "since"]).astype("int64")


run_on_executors(__name__)


def _periods(changes: DataFrame, key: str) -> DataFrame:
    """``key, holder, since, until`` of changes ``key, holder, since``."""
    following = F.lead("since").over(Window.partitionBy(key).orderBy("since"))
    return changes.withColumn("until", F.coalesce(following, F.lit(2**63 - 1))).filter("holder IS NOT NULL")


def _held(requests: DataFrame, periods: DataFrame, key: str, name: str) -> DataFrame:
    """Adds ``name``: whether the actor held ``key`` when the request came."""
    p = periods.select(F.col(key).alias("__key"), "holder", "since", "until")
    on = (F.col(key) == F.col("__key")) & (F.col("actor_id") == F.col("holder")) & (F.col("seq") > F.col("since")) & (F.col("seq") <= F.col("until"))
    return requests.join(p, on, "left").withColumn(name, F.col("holder").isNotNull()).drop("__key", "holder", "since", "until")


@dataclass
class ProjectReplay:
    projects: DataFrame
    project_tasks: DataFrame
    project_members: DataFrame
    rejects: DataFrame      # seq, kind, project_id, actor_id, reason
    summary: DataFrame      # project_id, owner_id, status, members, tasks, tasks_done, progress


def _requests(t, log: DataFrame) -> DataFrame:
    """One row for each request, with what doesn't depend on other requests."""
    kind = F.col("kind")
    rows = log.filter(kind.isin(*KINDS)).dropDuplicates(["seq"]).select(
        "seq", "ts", "actor_id", "kind", "project_id", "task_id", "member_id", *[F.col("payload")[f].alias(f) for f in SENT])
    named = (F.when(kind == "project_update", F.col("owner_id")).when(kind.isin("task_create", "task_update"), F.col("assigned_to"))
             .when(kind == "member_add", F.col("user_id")))
    rows = with_unknown_references(rows, {
        "user": (named, t["users"]), "department": (F.when(kind == "project_update", F.col("department_id")), t["departments"])})
    actors = viewer_profiles(t).select(F.col("viewer_id").alias("actor_id"), "is_admin")
    given = t["projects"].select(F.col("id").alias("project_id"), F.col("owner_id").alias("given_owner"))
    rows = rows.join(actors, "actor_id", "left").join(given, "project_id", "left")
    gone = rows.filter((kind == "project_delete") & F.col("is_admin") & F.col("given_owner").isNotNull()).groupBy("project_id").agg(
        F.min("seq").alias("project_gone"))
    return reliable_checkpoint(rows.join(gone, "project_id", "left").withColumn("problem", F.coalesce(
        F.when(F.col("is_admin").isNull(), "unknown or inactive actor"),
        F.when(F.col("given_owner").isNull() | (F.col("seq") > F.col("project_gone")), "unknown project"), F.col("unknown_reference"))))


def _blank(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit("")) == ""


def _judged(t, rows: DataFrame) -> DataFrame:
    """Adds ``reason``: why a request has no effect, null if it has."""
    sound = F.col("problem").isNull()
    moves = rows.filter(sound & (F.col("kind") == "project_update") & ~_blank("owner_id")).select(
        "project_id", "seq", "actor_id", "is_admin", F.col("given_owner").alias("owner_id"), F.trim("owner_id").try_cast("long").alias("new_owner"))
    owners = moves.repartition("project_id").sortWithinPartitions("project_id", "seq").mapInPandas(
        _accepted_owners, "project_id long, holder long, since long")
    first = t["projects"].select(F.col("id").alias("project_id"), F.col("owner_id").alias("holder"), F.lit(BEFORE_ALL).cast("long").alias("since"))
    rows = _held(rows, _periods(first.unionByName(owners), "project_id"), "project_id", "owns")
    may = F.col("is_admin") | F.col("owns")

    tasks = t["project_tasks"].select(F.col("id").alias("task_id"), F.col("project_id").alias("home"), F.col("assigned_to").alias("given_assignee"))
    rows = rows.join(tasks, "task_id", "left").join(
        t["project_members"].select(F.col("id").alias("member_id"), F.col("project_id").alias("member_home")), "member_id", "left")
    rows = reliable_checkpoint(rows)
    settled = rows.filter(sound & may & (F.col("home") == F.col("project_id")))
    task_gone = settled.filter("kind = 'task_delete'").groupBy("task_id").agg(F.min("seq").alias("task_gone"))
    assigned = settled.filter("kind = 'task_update'").select("task_id", F.trim("assigned_to").try_cast("long").alias("holder"), F.col("seq").alias("since"))
    at_first = tasks.select("task_id", F.col("given_assignee").alias("holder"), F.lit(BEFORE_ALL).cast("long").alias("since"))
    rows = _held(rows.join(task_gone, "task_id", "left"), _periods(at_first.unionByName(assigned), "task_id"), "task_id", "assigned")

    kind = F.col("kind")
    no_task = F.col("home").isNull() | (F.col("home") != F.col("project_id")) | F.coalesce(F.col("seq") > F.col("task_gone"), F.lit(False))
    return rows.withColumn("reason", F.coalesce(
        "problem",
        F.when(kind.isin("task_update", "task_status", "task_delete") & no_task, "unknown task"),
        F.when((kind == "member_remove") & ~F.coalesce(F.col("member_home") == F.col("project_id"), F.lit(False)), "unknown member"),
        F.when(~(F.col("is_admin") | F.col("owns") & (kind != "project_delete") | F.col("assigned") & (kind == "task_status")), "not allowed"),
        F.when((kind == "task_create") & _blank("title"), "title required"),
        F.when((kind == "member_add") & _blank("user_id"), "user required"),
        F.when((kind == "task_status") & ~F.coalesce(F.col("status").isin(*TASK_STATUSES), F.lit(False)), "invalid status")))


def replay_project_commands(t, log: DataFrame) -> ProjectReplay:
    """Apply the requests of ``log`` about given projects, each ``seq`` once.

    Administrators may do everything, a project's owner all but delete it, a
    task's assignee set its status.  Requests with no effect are returned as
    ``rejects``; adding someone who is a member already, or removing a member
    again, changes nothing and is no reject.  Tasks and members that requests
    create get new ids, which no request of the same log can name.
    """
    judged = reliable_checkpoint(_judged(t, _requests(t, log)))
    ok = judged.filter("reason IS NULL")
    gone = ok.filter("kind = 'project_delete'").select(F.col("project_id").alias("__gone")).distinct()

    def of_kinds(kinds: dict[str, str]) -> DataFrame:
        return ok.filter(F.col("kind").isin(*kinds)).replace(kinds, subset=["kind"])

    def remaining(table: DataFrame, key: str) -> DataFrame:
        return table.join(gone, F.col(key) == F.col("__gone"), "left_anti")

    edited = pc.updated_projects(t, ok.filter("kind = 'project_update'"))
    projects = t["projects"].join(edited.select("id"), "id", "left_anti").unionByName(edited)
    tasks = remaining(pc.changed_tasks(t["project_tasks"], of_kinds(
        {"task_create": "create", "task_update": "edit", "task_status": "status", "task_delete": "delete"})), "project_id")
    members = remaining(pc.changed_members(t["project_members"], of_kinds({"member_add": "add", "member_remove": "remove"}))[0], "project_id")
    touched = ok.filter(F.col("kind").startswith("task") | (F.col("kind") == "project_update")).groupBy("project_id").agg(
        F.max_by("ts", "seq").alias("ts"))
    projects = remaining(pc.with_progress(projects, tasks, touched), "id").select(*t["projects"].columns)

    counts = tasks.groupBy("project_id").agg(F.count("*").alias("tasks"), count_if(F.col("status") == "Completed").alias("tasks_done"))
    people = members.groupBy("project_id").agg(F.count("*").alias("members"))
    whole = projects.select(F.col("id").alias("project_id"), "owner_id", "status").join(counts, "project_id", "left").join(
        people, "project_id", "left").fillna(0, ["tasks", "tasks_done", "members"])
    summary = whole.select("project_id", "owner_id", "status", "members", "tasks", "tasks_done",
                           rounded_percent(F.col("tasks_done"), F.col("tasks")).cast("long").alias("progress"))
    return ProjectReplay(projects, tasks, members, judged.filter("reason IS NOT NULL").select(
        "seq", "kind", "project_id", "actor_id", "reason"), summary)
