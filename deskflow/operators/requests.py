"""Logged requests (``project_commands``) in the columns that the change operators read."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _requests(log: DataFrame, kinds: Mapping[str, str], ids: Sequence[str], sent: Sequence[str]) -> DataFrame:
    """The requests of ``kinds`` (logged name to operator's name) with the
    ``ids`` they address and the payload fields ``sent``."""
    kind = F.coalesce(*[F.when(F.col("kind") == logged, F.lit(name)) for logged, name in kinds.items()])
    return log.filter(F.col("kind").isin(*kinds)).select(
        "seq", "ts", "actor_id", "ip", kind.alias("kind"), *ids, *[F.col("payload")[f].alias(f) for f in sent])


def user_changes(log: DataFrame) -> DataFrame:
    return _requests(log, {"user_create": "create", "user_update": "update", "user_deactivate": "delete"}, ["user_id"],
                     ["username", "full_name", "email", "role_id", "department_id", "is_active"])


def project_creates(log: DataFrame) -> DataFrame:
    return _requests(log, {"project_create": "create"}, [], [
        "name", "description", "department_id", "owner_id", "start_date", "target_date", "status", "priority", "progress", "remarks"])


def project_updates(log: DataFrame) -> DataFrame:
    return _requests(log, {"project_update": "update"}, ["project_id"], [
        "name", "description", "department_id", "owner_id", "start_date", "target_date", "status", "priority", "remarks"])


def task_changes(log: DataFrame) -> DataFrame:
    return _requests(log, {"task_create": "create", "task_update": "edit", "task_status": "status", "task_delete": "delete"},
                     ["project_id", "task_id"], ["title", "description", "assigned_to", "due_date", "status"])


def task_comments(log: DataFrame) -> DataFrame:
    return _requests(log, {"task_comment": "comment"}, ["project_id", "task_id"], ["comment"])


def member_changes(log: DataFrame) -> DataFrame:
    return _requests(log, {"member_add": "add", "member_remove": "remove"}, ["project_id", "member_id"], ["user_id", "role_in_project"])
