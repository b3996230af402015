"""Applying project, task, member, user and dimension requests.

Each operator takes the current tables and a request table (``seq``, ``ts``,
``actor_id`` and payload columns, all payload values text: null means
absent, ``''`` blank) and returns the new state plus what it rejected.
Permissions are judged against the tables as they stood before the batch.

Within a batch, several edits of one row are resolved per field: a field
that keeps its value when sent blank takes the last non-blank value, a field
that is cleared when blank takes the last edit's value.  That makes every
fold here an aggregate over ``seq`` (``max_by``), planned as partial plus
final aggregation, so a hot project does not pin one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskflow.functions.numbers import rounded_percent
from deskflow.functions.text import js_trim
from deskflow.operators.access import project_permissions
from deskflow.operators.integrity import with_unknown_references
from deskflow.operators.people import viewer_profiles
from deskflow.operators.reports import count_if
from deskflow.operators.ticket_changes import _next_ids
from deskflow.vocab import PRIORITIES, PROJECT_STATUSES, TASK_STATUSES


def _blank(c: Column) -> Column:
    return c.isNull() | (c == "")


def _or_null(c: Column) -> Column:
    return F.when(_blank(c), F.lit(None)).otherwise(c)


def _leading_int(c: Column) -> Column:
    """``parseInt(text, 10)``: the leading integer after optional whitespace, else null."""
    digits = F.regexp_extract(c, r"^[\s]*([+-]?\d+)", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def _last(value: Column, when: Column | None = None) -> Column:
    """The value of the latest (highest ``seq``) row where ``when`` holds."""
    if when is None:
        return F.max_by(value, F.col("seq"))
    return F.max_by(F.when(when, value), F.when(when, F.col("seq")))


def _first_claims(judged: DataFrame, name: str, claims: Column, refusal: str, owner: Column | None = None) -> DataFrame:
    """Refuse a valid request whose ``name`` an earlier valid one has claimed
    for another row.  Requests refused for other reasons claim nothing."""
    valid = claims & F.col("reason").isNull()
    who = F.coalesce(owner, -F.col("seq")) if owner is not None else F.col("seq")
    first = judged.filter(valid).groupBy(F.col(name).alias("__claimed")).agg(F.min_by(who, F.col("seq")).alias("__claimant"))
    return judged.join(first, F.col(name) == F.col("__claimed"), "left").withColumn("reason", F.when(
        valid & (who != F.col("__claimant")), refusal).otherwise(F.col("reason"))).drop("__claimed", "__claimant")


def _any(cond: Column) -> Column:
    return F.max(F.when(cond, F.lit(True))).isNotNull()


def _staff(t) -> DataFrame:
    return viewer_profiles(t).filter(F.col("is_staff")).select(F.col("viewer_id").alias("actor_id"), "is_admin")


@dataclass
class ChangeResult:
    table: DataFrame      # the whole table after the batch
    changed: DataFrame    # rows created or changed by the batch
    rejects: DataFrame    # seq, reason


# --- projects ------------------------------------------------------------------

def create_projects(t, requests: DataFrame) -> ChangeResult:
    """Staff create projects; the name is required and trimmed.

    Owner defaults to the actor, an unknown status to Planned and priority
    to Medium; progress is the leading integer clamped to 0..100, else 0.
    """
    req = with_unknown_references(requests.dropDuplicates(["seq"]), {
        "owner": (F.col("owner_id"), t["users"]), "department": (F.col("department_id"), t["departments"])})
    req = req.join(_staff(t), "actor_id", "left")
    reason = (F.when(F.col("is_admin").isNull(), "not staff")
              .when(_blank(F.col("name")), "name required").otherwise(F.col("unknown_reference")))
    judged = req.withColumn("reason", reason)
    ok = judged.filter(F.col("reason").isNull())
    progress = F.coalesce(_leading_int(F.coalesce(_or_null(F.col("progress")), F.lit("0"))), F.lit(0))
    rows = ok.select(
        "seq",
        js_trim(F.col("name")).alias("name"),
        _or_null(F.col("description")).alias("description"),
        _or_null(F.col("department_id")).try_cast("bigint").alias("department_id"),
        F.coalesce(_or_null(F.col("owner_id")).try_cast("bigint"), F.col("actor_id")).alias("owner_id"),
        _or_null(F.col("start_date")).try_cast("date").alias("start_date"),
        _or_null(F.col("target_date")).try_cast("date").alias("target_date"),
        F.when(F.col("status").isin(*PROJECT_STATUSES), F.col("status")).otherwise("Planned").alias("status"),
        F.when(F.col("priority").isin(*PRIORITIES), F.col("priority")).otherwise("Medium").alias("priority"),
        F.greatest(F.lit(0), F.least(F.lit(100), progress)).cast("int").alias("progress"),
        _or_null(F.col("remarks")).alias("remarks"),
        F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"),
    )
    created = _next_ids(t["projects"], rows)
    cols = t["projects"].columns
    return ChangeResult(t["projects"].unionByName(created.select(*cols)), created.select("seq", *cols),
                        judged.filter(F.col("reason").isNotNull()).select("seq", "reason"))


def _progress_refresh(tasks: DataFrame, touched: DataFrame) -> DataFrame:
    """Recomputed progress for ``touched(project_id, ts)`` projects."""
    counts = tasks.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("__n"), count_if(F.col("status") == "Completed").alias("__done"))
    return touched.join(counts, "project_id", "left").select(
        "project_id", "ts",
        rounded_percent(F.coalesce("__done", F.lit(0)), F.coalesce("__n", F.lit(0))).cast("int").alias("__progress"))


def update_projects(t, requests: DataFrame) -> ChangeResult:
    """Owners and admins edit projects, then progress is recomputed.

    Blank name, owner or department and an invalid status or priority keep
    the old value; blank dates and remarks clear it; the description is kept
    only when absent.
    """
    perms = project_permissions(t, requests.select("actor_id", "project_id").withColumnRenamed(
        "actor_id", "user_id").withColumn("task_id", F.lit(None).cast("bigint")))
    req = with_unknown_references(requests.dropDuplicates(["seq"]), {
        "owner": (F.col("owner_id"), t["users"]), "department": (F.col("department_id"), t["departments"])}).join(
        perms.select(F.col("user_id").alias("actor_id"), "project_id", "can_edit").distinct(),
        ["actor_id", "project_id"], "left")
    judged = req.withColumn("reason", F.when(~F.coalesce(F.col("can_edit"), F.lit(False)), "not allowed")
                            .otherwise(F.col("unknown_reference")))
    changed = updated_projects(t, judged.filter(F.col("reason").isNull()))
    table = t["projects"].join(changed.select("id"), "id", "left_anti").unionByName(changed)
    return ChangeResult(table, changed, judged.filter(F.col("reason").isNotNull()).select("seq", "reason"))


def updated_projects(t, accepted: DataFrame) -> DataFrame:
    """The projects that ``accepted`` edit requests name, as these leave them."""
    agg = accepted.groupBy("project_id").agg(
        _last(F.col("name"), ~_blank(F.col("name"))).alias("n_name"),
        _last(F.col("description"), F.col("description").isNotNull()).alias("n_description"),
        _any(F.col("description").isNotNull()).alias("has_description"),
        _last(F.col("status"), F.col("status").isin(*PROJECT_STATUSES)).alias("n_status"),
        _last(F.col("priority"), F.col("priority").isin(*PRIORITIES)).alias("n_priority"),
        _last(_or_null(F.col("start_date")).try_cast("date")).alias("n_start_date"),
        _last(_or_null(F.col("target_date")).try_cast("date")).alias("n_target_date"),
        _last(_or_null(F.col("remarks"))).alias("n_remarks"),
        _last(F.col("owner_id").try_cast("bigint"), ~_blank(F.col("owner_id"))).alias("n_owner_id"),
        _last(F.col("department_id").try_cast("bigint"), ~_blank(F.col("department_id"))).alias("n_department_id"),
        _last(F.col("ts")).alias("ts"),
    )
    refresh = _progress_refresh(t["project_tasks"], agg.select("project_id", "ts"))
    p = t["projects"].withColumnRenamed("id", "project_id")
    j = p.join(agg, "project_id", "inner").join(refresh.drop("ts"), "project_id", "inner")
    return j.select(
        F.col("project_id").alias("id"),
        F.coalesce("n_name", "name").alias("name"),
        F.when(F.col("has_description"), F.col("n_description")).otherwise(F.col("description")).alias("description"),
        F.coalesce("n_department_id", "department_id").alias("department_id"),
        F.coalesce("n_owner_id", "owner_id").alias("owner_id"),
        F.col("n_start_date").alias("start_date"), F.col("n_target_date").alias("target_date"),
        F.coalesce("n_status", "status").alias("status"), F.coalesce("n_priority", "priority").alias("priority"),
        F.col("__progress").alias("progress"), F.col("n_remarks").alias("remarks"),
        "created_at", F.col("ts").alias("updated_at"),
    )


# --- tasks -------------------------------------------------------------------

@dataclass
class TaskChangeResult:
    tasks: DataFrame
    projects: DataFrame
    rejects: DataFrame


def apply_task_changes(t, changes: DataFrame) -> TaskChangeResult:
    """Create, edit, set-status and delete tasks under the project permissions.

    ``changes(seq, ts, actor_id, kind, project_id, task_id, title,
    description, assigned_to, due_date, status)``.  Create, edit and delete
    need edit rights on the project; set-status needs the task-change right
    (editors and the task's assignee).  A blank status on create or edit is
    Pending; only set-status validates it.  Edit and set-status stamp
    ``completed_at`` when Completed and clear it otherwise.  Touched
    projects get their progress recomputed.
    """
    ch = with_unknown_references(changes.dropDuplicates(["seq"]), {"assignee": (F.col("assigned_to"), t["users"])})
    perms = project_permissions(t, ch.select(F.col("actor_id").alias("user_id"), "project_id", "task_id"))
    tasks = t["project_tasks"]
    task_home = tasks.select(F.col("id").alias("task_id"), F.col("project_id").alias("__home"))
    p = perms.select(F.col("user_id").alias("__u"), F.col("project_id").alias("__p"), F.col("task_id").alias("__t"),
                     "can_edit", "can_change_task")
    # A create names no task, so the task id is matched null-safely.
    on = ((F.col("actor_id") == F.col("__u")) & (F.col("project_id") == F.col("__p"))
          & F.col("task_id").eqNullSafe(F.col("__t")))
    j = ch.join(p, on, "left").drop("__u", "__p", "__t").join(task_home, "task_id", "left")
    needs_edit = F.col("kind").isin("create", "edit", "delete")
    reason = (
        F.when(~F.col("kind").isin("create", "edit", "status", "delete"), "unknown kind")
        .when(needs_edit & ~F.coalesce(F.col("can_edit"), F.lit(False)), "not allowed")
        .when((F.col("kind") == "status") & ~F.coalesce(F.col("can_change_task"), F.lit(False)), "not allowed")
        .when((F.col("kind") != "create") & (F.col("__home").isNull() | (F.col("__home") != F.col("project_id"))),
              "unknown task")
        .when((F.col("kind") == "create") & _blank(F.col("title")), "title required")
        .when((F.col("kind") == "status") & ~F.col("status").isin(*TASK_STATUSES), "invalid status")
        .when(F.col("kind").isin("create", "edit"), F.col("unknown_reference"))
    )
    judged = j.withColumn("reason", reason)
    ok = judged.filter(F.col("reason").isNull())
    new_tasks = changed_tasks(tasks, ok)
    touched = ok.groupBy("project_id").agg(_last(F.col("ts")).alias("ts"))
    return TaskChangeResult(new_tasks, with_progress(t["projects"], new_tasks, touched),
                            judged.filter(F.col("reason").isNotNull()).select("seq", "reason"))


def with_progress(projects: DataFrame, tasks: DataFrame, touched: DataFrame) -> DataFrame:
    """``projects`` with progress counted anew from ``tasks``, and ``ts`` as the
    time of change, where ``touched(project_id, ts)`` names them."""
    refresh = _progress_refresh(tasks, touched)
    return projects.join(refresh.withColumnRenamed("project_id", "id"), "id", "left").withColumn(
        "progress", F.coalesce("__progress", "progress")).withColumn(
        "updated_at", F.coalesce("ts", "updated_at")).drop("__progress", "ts")


def changed_tasks(tasks: DataFrame, accepted: DataFrame) -> DataFrame:
    """The whole task table after the ``accepted`` requests."""
    ok = accepted
    creates = ok.filter(F.col("kind") == "create").select(
        "seq", "project_id", js_trim(F.col("title")).alias("title"), _or_null(F.col("description")).alias("description"),
        _or_null(F.col("assigned_to")).try_cast("bigint").alias("assigned_to"),
        F.coalesce(_or_null(F.col("status")), F.lit("Pending")).alias("status"),
        _or_null(F.col("due_date")).try_cast("date").alias("due_date"),
        F.lit(None).cast("timestamp_ntz").alias("completed_at"), F.col("ts").alias("created_at"))
    created = _next_ids(tasks, creates).drop("seq")
    is_edit = F.col("kind") == "edit"
    sets_status = F.col("kind").isin("edit", "status")
    new_status = F.when(is_edit, F.coalesce(_or_null(F.col("status")), F.lit("Pending"))).otherwise(F.col("status"))
    per_task = ok.filter(F.col("kind") != "create").groupBy("task_id").agg(
        _any(F.col("kind") == "delete").alias("deleted"),
        _any(is_edit).alias("edited"),
        _last(F.col("title"), is_edit & ~_blank(F.col("title"))).alias("n_title"),
        _last(_or_null(F.col("description")), is_edit).alias("n_description"),
        _last(_or_null(F.col("assigned_to")).try_cast("bigint"), is_edit).alias("n_assigned_to"),
        _last(_or_null(F.col("due_date")).try_cast("date"), is_edit).alias("n_due_date"),
        _last(new_status, sets_status).alias("n_status"),
        _last(F.col("ts"), sets_status).alias("n_ts"),
        _any(sets_status).alias("status_set"),
    )
    cur = tasks.withColumnRenamed("id", "task_id").join(per_task, "task_id", "inner").filter(~F.col("deleted"))
    edited = cur.select(
        F.col("task_id").alias("id"), "project_id",
        F.coalesce("n_title", "title").alias("title"),
        F.when(F.col("edited"), F.col("n_description")).otherwise(F.col("description")).alias("description"),
        F.when(F.col("edited"), F.col("n_assigned_to")).otherwise(F.col("assigned_to")).alias("assigned_to"),
        F.when(F.col("status_set"), F.col("n_status")).otherwise(F.col("status")).alias("status"),
        F.when(F.col("edited"), F.col("n_due_date")).otherwise(F.col("due_date")).alias("due_date"),
        F.when(F.col("status_set"), F.when(F.col("n_status") == "Completed", F.col("n_ts")))
        .otherwise(F.col("completed_at")).alias("completed_at"),
        "created_at",
    )
    cols = tasks.columns
    return (tasks.join(per_task.select(F.col("task_id").alias("id")), "id", "left_anti")
            .unionByName(edited.select(*cols)).unionByName(created.select(*cols)))


def append_task_comments(t, comments: DataFrame) -> DataFrame:
    """Non-blank trimmed task comments by users who may change that task.

    ``comments(seq, ts, actor_id, project_id, task_id, comment)``; returns
    rows in the task-comment table's shape with new ids.
    """
    c = comments.dropDuplicates(["seq"])
    perms = project_permissions(t, c.select(F.col("actor_id").alias("user_id"), "project_id", "task_id"))
    ok = c.join(perms.withColumnRenamed("user_id", "actor_id").filter(F.col("can_change_task")),
                ["actor_id", "project_id", "task_id"], "left_semi").join(
        t["project_tasks"].select(F.col("id").alias("task_id"), "project_id"), ["task_id", "project_id"], "left_semi").filter(
        js_trim(F.col("comment")) != "")
    rows = ok.select("seq", "task_id", "project_id", F.col("actor_id").alias("user_id"),
                     js_trim(F.col("comment")).alias("comment"), F.col("ts").alias("created_at"))
    existing = c.sparkSession.createDataFrame([], "id bigint")
    return _next_ids(existing, rows).select(
        "id", "seq", "task_id", "project_id", "user_id", "comment", "created_at")


# --- members -----------------------------------------------------------------

def apply_member_changes(t, changes: DataFrame) -> ChangeResult:
    """Editors add members (insert-or-ignore on project and user, so the first
    role wins) and remove members by member id within the project.

    ``changes(seq, ts, actor_id, kind, project_id, member_id, user_id, role_in_project)``.
    """
    ch = with_unknown_references(changes.dropDuplicates(["seq"]), {"user": (F.col("user_id"), t["users"])})
    perms = project_permissions(t, ch.select(F.col("actor_id").alias("user_id"), "project_id")
                                .withColumn("task_id", F.lit(None).cast("bigint")))
    j = ch.join(perms.select(F.col("user_id").alias("actor_id"), "project_id", "can_edit").distinct(),
                ["actor_id", "project_id"], "left")
    reason = (F.when(~F.coalesce(F.col("can_edit"), F.lit(False)), "not allowed")
              .when((F.col("kind") == "add") & _blank(F.col("user_id")), "user required")
              .when(~F.col("kind").isin("add", "remove"), "unknown kind")
              .when(F.col("kind") == "add", F.col("unknown_reference")))
    judged = j.withColumn("reason", reason)
    table, added = changed_members(t["project_members"], judged.filter(F.col("reason").isNull()))
    return ChangeResult(table, added, judged.filter(F.col("reason").isNotNull()).select("seq", "reason"))


def changed_members(members: DataFrame, ok: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The whole member table after the accepted requests ``ok``, and the rows they added."""
    removes = ok.filter(F.col("kind") == "remove").select(F.col("member_id").alias("id"), "project_id", "seq")
    removed = members.join(removes, ["id", "project_id"], "inner").groupBy("id", "project_id", "user_id").agg(
        F.min("seq").alias("__removed_at"))
    kept = members.join(removed.select("id"), "id", "left_anti")
    adds = ok.filter(F.col("kind") == "add").select(
        "seq", "project_id", F.col("user_id").try_cast("bigint").alias("user_id"),
        _or_null(F.col("role_in_project")).alias("role_in_project"))
    # An add is ignored while the pair exists: before the existing row's removal, or after an earlier add.
    existing = members.select("project_id", "user_id", F.lit(True).alias("__exists")).dropDuplicates(
        ["project_id", "user_id"]).join(removed.select("project_id", "user_id", "__removed_at"),
                                        ["project_id", "user_id"], "left")
    cand = adds.join(existing, ["project_id", "user_id"], "left").filter(
        F.col("__exists").isNull() | (F.col("__removed_at").isNotNull() & (F.col("seq") > F.col("__removed_at"))))
    first = cand.groupBy("project_id", "user_id").agg(F.min_by("role_in_project", "seq").alias("role_in_project"),
                                                       F.min("seq").alias("seq"))
    added = _next_ids(members, first).select("id", "project_id", "user_id", "role_in_project")
    return kept.unionByName(added), added


# --- deletes -----------------------------------------------------------------

@dataclass
class DeleteResult:
    projects: DataFrame
    project_tasks: DataFrame
    project_members: DataFrame
    counts: DataFrame     # table, rows_before, rows_deleted, rows_after
    rejects: DataFrame


def delete_projects(t, requests: DataFrame) -> DeleteResult:
    """Admins delete projects; tasks and members of a deleted project go too.

    ``requests(seq, actor_id, project_id)``.  Task comments have no foreign
    key and stay.  Deleting an already deleted project removes nothing.
    """
    admins = viewer_profiles(t).filter(F.col("is_admin")).select(F.col("viewer_id").alias("actor_id"))
    req = requests.dropDuplicates(["seq"]).join(admins.withColumn("__admin", F.lit(True)), "actor_id", "left")
    judged = req.withColumn("reason", F.when(F.col("__admin").isNull(), "not admin"))
    doomed = judged.filter(F.col("reason").isNull()).select(F.col("project_id").alias("__pid")).distinct()
    out = {}
    counts = None
    for name, key in (("projects", "id"), ("project_tasks", "project_id"), ("project_members", "project_id")):
        df = t[name]
        kept = df.join(doomed, F.col(key) == F.col("__pid"), "left_anti")
        out[name] = kept
        gone = df.join(doomed, F.col(key) == F.col("__pid"), "left_semi")
        c = df.agg(F.count(F.lit(1)).alias("rows_before")).withColumn("__one", F.lit(1)).join(
            gone.agg(F.count(F.lit(1)).alias("rows_deleted")).withColumn("__one", F.lit(1)), "__one").select(
            F.lit(name).alias("table"), "rows_before", "rows_deleted",
            (F.col("rows_before") - F.col("rows_deleted")).alias("rows_after"))
        counts = c if counts is None else counts.unionByName(c)
    return DeleteResult(out["projects"], out["project_tasks"], out["project_members"], counts,
                        judged.filter(F.col("reason").isNotNull()).select("seq", "reason"))


@dataclass
class DimensionResult:
    departments: DataFrame
    ticket_categories: DataFrame
    outcomes: DataFrame   # table, id, name, outcome, refs


def apply_dimension_changes(t, deletes: DataFrame) -> DimensionResult:
    """Admins delete departments and categories unless a row still refers to them.

    ``deletes(seq, actor_id, table, id)``.  A department is referred to by
    users, tickets and projects, a category by tickets; the reference count
    is aggregated per id before it meets the (fixed-size) dimension.
    """
    admins = viewer_profiles(t).filter(F.col("is_admin")).select(F.col("viewer_id").alias("actor_id"))
    req = deletes.dropDuplicates(["seq"]).join(admins, "actor_id", "left_semi")
    dept_refs = (t["users"].select(F.col("department_id").alias("id"))
                 .unionByName(t["tickets"].select(F.col("department_id").alias("id")))
                 .unionByName(t["projects"].select(F.col("department_id").alias("id")))
                 .filter(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("refs")))
    cat_refs = (t["tickets"].select(F.col("category_id").alias("id")).filter(F.col("id").isNotNull())
                .groupBy("id").agg(F.count(F.lit(1)).alias("refs")))
    results = []
    tables = {}
    for name, refs in (("departments", dept_refs), ("ticket_categories", cat_refs)):
        dim = t[name]
        asked = req.filter(F.col("table") == name).select("id").distinct()
        j = dim.select("id", "name").join(asked, "id", "inner").join(refs, "id", "left").fillna({"refs": 0})
        res = j.select(F.lit(name).alias("table"), "id", "name",
                       F.when(F.col("refs") > 0, "refused").otherwise("deleted").alias("outcome"),
                       F.col("refs").cast("bigint").alias("refs"))
        results.append(res)
        tables[name] = dim.join(res.filter(F.col("outcome") == "deleted").select("id"), "id", "left_anti")
    return DimensionResult(tables["departments"], tables["ticket_categories"], results[0].unionByName(results[1]))


def apply_dimension_edits(t, table: str, changes: DataFrame) -> ChangeResult:
    """Admins create and rename departments or categories.

    ``changes(seq, actor_id, kind, id, name, description, is_active)``.
    Create needs a name (stored trimmed); update sets the name as sent, the
    description (blank clears it) and, for categories, the active flag
    (any non-blank value is true).  A name already used by another row, or
    claimed by an earlier request of the batch, is refused; names are
    compared exactly, as the unique index does.  New rows take ids above
    the existing ones.
    """
    if table not in ("departments", "ticket_categories"):
        raise ValueError(f"not a dimension table: {table}")
    dim = t[table]
    admins = viewer_profiles(t).filter(F.col("is_admin")).select(
        F.col("viewer_id").alias("actor_id"), F.lit(True).alias("__admin"))
    ch = changes.dropDuplicates(["seq"]).join(admins, "actor_id", "left")
    new_name = F.when(F.col("kind") == "create", js_trim(F.col("name"))).otherwise(F.col("name"))
    ch = ch.withColumn("__name", new_name)
    known = dim.select(F.col("id").alias("__known_id"))
    ch = ch.join(known, F.col("id") == F.col("__known_id"), "left")
    taken = dim.groupBy(F.col("name").alias("__name")).agg(
        F.count(F.lit(1)).alias("__holders"), F.min("id").alias("__holder"))
    ch = ch.join(taken, "__name", "left")
    reason = (
        F.when(F.col("__admin").isNull(), "not admin")
        .when(~F.col("kind").isin("create", "update"), "unknown kind")
        .when((F.col("kind") == "create") & _blank(F.col("name")), "name required")
        .when((F.col("kind") == "update") & F.col("__known_id").isNull(), "unknown id")
        .when(F.col("__name").isNull(), "name required")
        .when((F.col("__holders") > 1)
              | (F.col("__holder").isNotNull() & ~F.coalesce(F.col("__holder") == F.col("id"), F.lit(False))),
              "name taken")
    )
    judged = _first_claims(ch.withColumn("reason", reason), "__name", F.lit(True), "name taken", owner=F.col("id"))
    ok = judged.filter(F.col("reason").isNull())
    extra = {}
    if table == "ticket_categories":
        extra["is_active"] = ~_blank(F.col("is_active"))
    creates = ok.filter(F.col("kind") == "create").select(
        "seq", F.col("__name").alias("name"), _or_null(F.col("description")).alias("description"),
        *[F.lit(True).alias(k) for k in extra],
        *([F.lit(None).cast("timestamp_ntz").alias("created_at")] if "created_at" in dim.columns else []))
    created = _next_ids(dim, creates).drop("seq")
    last = ok.filter(F.col("kind") == "update").groupBy("id").agg(
        _last(F.col("__name")).alias("__n"), _last(_or_null(F.col("description"))).alias("__d"),
        *[_last(v).alias(f"__{k}") for k, v in extra.items()])
    updated = dim.join(last, "id", "inner").withColumn("name", F.col("__n")).withColumn("description", F.col("__d"))
    for k in extra:
        updated = updated.withColumn(k, F.col(f"__{k}"))
    updated = updated.select(*dim.columns)
    table_out = dim.join(last.select("id"), "id", "left_anti").unionByName(updated).unionByName(
        created.select(*dim.columns))
    return ChangeResult(table_out, updated.unionByName(created.select(*dim.columns)),
                        judged.filter(F.col("reason").isNotNull()).select("seq", "reason"))


# --- users ---------------------------------------------------------------------

def apply_user_changes(t, changes: DataFrame) -> ChangeResult:
    """Admins create, update and deactivate users.

    ``changes(seq, ts, actor_id, kind, user_id, username, full_name, email,
    role_id, department_id, is_active)``.  Create needs a username not yet
    taken (nor taken by an earlier create in the batch), a name and a role.
    Update keeps a blank name or role, clears a blank email or department,
    and deactivates when the active flag is absent.  Delete only
    deactivates and is refused on oneself.  Passwords are not handled.
    """
    ch = with_unknown_references(changes.dropDuplicates(["seq"]).withColumn("username", js_trim(F.col("username"))), {
        "role": (F.col("role_id"), t["roles"]), "department": (F.col("department_id"), t["departments"])})
    admins = viewer_profiles(t).filter(F.col("is_admin")).select(F.col("viewer_id").alias("actor_id"),
                                                                 F.lit(True).alias("__admin"))
    users = t["users"]
    taken = users.select(F.col("username").alias("__u"), F.lit(True).alias("__taken")).dropDuplicates(["__u"])
    j = ch.join(admins, "actor_id", "left").join(taken, F.col("username") == F.col("__u"), "left")
    exists = users.select(F.col("id").alias("user_id"), F.lit(True).alias("__known"))
    j = j.join(exists, "user_id", "left")
    reason = (
        F.when(F.col("__admin").isNull(), "not admin")
        .when((F.col("kind") == "create") & (_blank(F.col("username")) | _blank(F.col("full_name"))
                                             | _blank(F.col("role_id"))), "username, name and role required")
        .when((F.col("kind") == "create") & F.col("__taken").isNotNull(), "username taken")
        .when(F.col("kind").isin("update", "delete") & F.col("__known").isNull(), "unknown user")
        .when((F.col("kind") == "delete") & (F.col("user_id") == F.col("actor_id")), "cannot deactivate yourself")
        .when(~F.col("kind").isin("create", "update", "delete"), "unknown kind")
        .when(F.col("kind") != "delete", F.col("unknown_reference"))
    )
    judged = _first_claims(j.withColumn("reason", reason), "username", F.col("kind") == "create", "username taken")
    ok = judged.filter(F.col("reason").isNull())
    creates = ok.filter(F.col("kind") == "create").select(
        "seq", "username", js_trim(F.col("full_name")).alias("full_name"),
        _or_null(F.col("email")).alias("email"), F.col("role_id").try_cast("bigint").alias("role_id"),
        _or_null(F.col("department_id")).try_cast("bigint").alias("department_id"),
        F.lit(True).alias("is_active"), F.col("ts").alias("created_at"))
    created = _next_ids(users, creates)
    is_update = F.col("kind") == "update"
    per_user = ok.filter(F.col("kind").isin("update", "delete")).groupBy("user_id").agg(
        _last(F.col("full_name"), is_update & ~_blank(F.col("full_name"))).alias("n_full_name"),
        _last(F.col("role_id").try_cast("bigint"), is_update & ~_blank(F.col("role_id"))).alias("n_role_id"),
        _last(_or_null(F.col("email")), is_update).alias("n_email"),
        _last(_or_null(F.col("department_id")).try_cast("bigint"), is_update).alias("n_department_id"),
        _any(is_update).alias("updated"),
        _last(F.when(F.col("kind") == "delete", F.lit(False)).otherwise(F.coalesce(F.col("is_active") == "1", F.lit(False)))
              ).alias("n_active"),
    )
    cur = users.withColumnRenamed("id", "user_id").join(per_user, "user_id", "inner")
    changed = cur.select(
        F.col("user_id").alias("id"), "username", F.coalesce("n_full_name", "full_name").alias("full_name"),
        F.when(F.col("updated"), F.col("n_email")).otherwise(F.col("email")).alias("email"),
        F.coalesce("n_role_id", "role_id").alias("role_id"),
        F.when(F.col("updated"), F.col("n_department_id")).otherwise(F.col("department_id")).alias("department_id"),
        F.col("n_active").alias("is_active"), "created_at")
    cols = users.columns
    table = (users.join(per_user.select(F.col("user_id").alias("id")), "id", "left_anti")
             .unionByName(changed.select(*cols)).unionByName(created.select(*cols)))
    return ChangeResult(table, changed.select(*cols).unionByName(created.select(*cols)),
                        judged.filter(F.col("reason").isNotNull()).select("seq", "reason"))


def user_change_audit(t, changes: DataFrame, result: ChangeResult) -> DataFrame:
    """Audit rows for accepted user requests: ``user_create``, ``user_update``
    and ``user_deactivate``, each with the username (for a new user as sent) as detail."""
    accepted = changes.dropDuplicates(["seq"]).join(result.rejects.select("seq"), "seq", "left_anti")
    usernames = t["users"].select(F.col("id").alias("user_id"), F.col("username").alias("__uname"))
    j = accepted.join(usernames, "user_id", "left")
    action = (F.when(F.col("kind") == "create", "user_create").when(F.col("kind") == "update", "user_update")
              .otherwise("user_deactivate"))
    detail = F.when(F.col("kind") == "create", F.col("username")).otherwise(F.col("__uname"))
    ip = F.col("ip") if "ip" in changes.columns else F.lit(None).cast("string")
    return j.select("seq", F.col("actor_id").alias("user_id"), action.alias("action"), detail.alias("detail"),
                    ip.alias("ip"), F.col("ts").alias("created_at"))


# --- keyed merge -------------------------------------------------------------

def upsert(current: DataFrame, changes: DataFrame, keys: list[str], on_conflict: str = "replace",
           order_col: str = "seq") -> DataFrame:
    """Merge ``changes`` into ``current`` on ``keys``.

    ``replace``: the latest change per key wins (settings; a null value is
    stored as ``''``).  ``ignore``: insert-or-ignore, so rows already present
    and the earliest change per new key win (repeated seed loads).  The
    merge is one aggregation per key, with no driver-side work.
    """
    cols = current.columns
    cur = current.withColumn("__order", F.lit(None).cast("bigint")).withColumn("__rank", F.lit(0))
    new = changes.select(*cols, F.col(order_col).cast("bigint").alias("__order")).withColumn("__rank", F.lit(1))
    if on_conflict == "replace" and "value" in cols:
        new = new.withColumn("value", F.coalesce(F.col("value"), F.lit("")))
    both = cur.unionByName(new)
    payload = F.struct(*[F.col(c) for c in cols if c not in keys])
    order = F.struct(F.col("__rank"), F.coalesce(F.col("__order"), F.lit(0)))
    if on_conflict == "replace":
        picked = both.groupBy(*keys).agg(F.max_by(payload, order).alias("__v"))
    elif on_conflict == "ignore":
        ignore_order = F.struct(F.col("__rank"), F.coalesce(F.col("__order"), F.lit(0)))
        picked = both.groupBy(*keys).agg(F.min_by(payload, ignore_order).alias("__v"))
    else:
        raise ValueError(f"unknown on_conflict {on_conflict!r}")
    return picked.select(*keys, "__v.*").select(*cols)
