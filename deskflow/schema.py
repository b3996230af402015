"""Declared schemas and constraints of the helpdesk tables.

Ids are bigint, timestamps are local wall-clock ``timestamp_ntz`` with whole
seconds, dates are ``date``.  NOT NULL, UNIQUE and FOREIGN KEY declarations
are kept here so the loader and the integrity check share one definition.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, S, B, I = T.LongType(), T.StringType(), T.BooleanType(), T.IntegerType()
TS, D = T.TimestampNTZType(), T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PAYLOAD_FIELDS = (
    "title", "description", "status", "priority", "assigned_to", "due_date",
    "category_id", "department_id", "resolution_notes", "body", "is_internal",
)

REQUEST_FIELDS = (
    "name", "title", "description", "status", "priority", "owner_id", "department_id", "start_date",
    "target_date", "progress", "remarks", "assigned_to", "due_date", "comment", "user_id",
    "role_in_project", "username", "full_name", "email", "role_id", "is_active",
)

SCHEMAS: dict[str, T.StructType] = {
    "roles": _struct(("id", L), ("name", S), ("description", S)),
    "departments": _struct(("id", L), ("name", S), ("description", S), ("created_at", TS)),
    "ticket_categories": _struct(("id", L), ("name", S), ("description", S), ("is_active", B)),
    "users": _struct(
        ("id", L), ("username", S), ("full_name", S), ("email", S), ("role_id", L),
        ("department_id", L), ("is_active", B), ("created_at", TS),
    ),
    "tickets": _struct(
        ("id", L), ("ticket_number", S), ("title", S), ("description", S), ("category_id", L),
        ("department_id", L), ("requester_id", L), ("assigned_to", L), ("priority", S),
        ("status", S), ("due_date", D), ("created_at", TS), ("updated_at", TS),
        ("resolved_at", TS), ("closed_at", TS), ("resolution_notes", S),
    ),
    "ticket_comments": _struct(
        ("id", L), ("ticket_id", L), ("user_id", L), ("body", S), ("is_internal", B),
        ("created_at", TS),
    ),
    "ticket_activity_log": _struct(
        ("id", L), ("ticket_id", L), ("user_id", L), ("action", S), ("detail", S),
        ("created_at", TS),
    ),
    "notifications": _struct(
        ("id", L), ("user_id", L), ("ticket_id", L), ("message", S), ("is_read", B),
        ("created_at", TS),
    ),
    "projects": _struct(
        ("id", L), ("name", S), ("description", S), ("department_id", L), ("owner_id", L),
        ("start_date", D), ("target_date", D), ("status", S), ("priority", S),
        ("progress", I), ("remarks", S), ("created_at", TS), ("updated_at", TS),
    ),
    "project_tasks": _struct(
        ("id", L), ("project_id", L), ("title", S), ("description", S), ("assigned_to", L),
        ("status", S), ("due_date", D), ("completed_at", TS), ("created_at", TS),
    ),
    "project_members": _struct(
        ("id", L), ("project_id", L), ("user_id", L), ("role_in_project", S),
    ),
    "ticket_commands": _struct(
        ("seq", L), ("ts", TS), ("actor_id", L), ("ip", S), ("kind", S), ("ticket_id", L),
        ("payload", _struct(*[(f, S) for f in PAYLOAD_FIELDS])),
    ),
}

# Further logs, and tables the application writes, that snapshots and loads leave out.
EXTRA_SCHEMAS: dict[str, T.StructType] = {
    "project_commands": _struct(
        ("seq", L), ("ts", TS), ("actor_id", L), ("ip", S), ("kind", S), ("project_id", L), ("task_id", L),
        ("member_id", L), ("user_id", L), ("department_id", L), ("category_id", L),
        ("payload", _struct(*[(f, S) for f in REQUEST_FIELDS])),
    ),
    "sign_ins": _struct(("id", L), ("ts", TS), ("user_id", L), ("kind", S), ("ip", S), ("succeeded", B)),
    "settings": _struct(("key", S), ("value", S)),
    "audit_log": _struct(
        ("id", L), ("user_id", L), ("action", S), ("detail", S), ("ip", S), ("created_at", TS),
    ),
    "project_task_comments": _struct(
        ("id", L), ("task_id", L), ("project_id", L), ("user_id", L), ("comment", S),
        ("created_at", TS),
    ),
    "ticket_attachments": _struct(
        ("id", L), ("ticket_id", L), ("uploaded_by", L), ("original_name", S),
        ("stored_name", S), ("mime_type", S), ("size_bytes", L), ("created_at", TS),
    ),
}

# Columns the application declares NOT NULL (the key column first).
NOT_NULL: dict[str, tuple[str, ...]] = {
    "roles": ("id", "name"),
    "departments": ("id", "name"),
    "ticket_categories": ("id", "name", "is_active"),
    "users": ("id", "username", "full_name", "role_id", "is_active"),
    "tickets": ("id", "ticket_number", "title", "description", "requester_id", "priority", "status"),
    "ticket_comments": ("id", "ticket_id", "user_id", "body", "is_internal"),
    "ticket_activity_log": ("id", "ticket_id", "action"),
    "notifications": ("id", "user_id", "ticket_id", "message", "is_read", "created_at"),
    "projects": ("id", "name", "owner_id", "status", "priority", "progress"),
    "project_tasks": ("id", "project_id", "title", "status"),
    "project_members": ("id", "project_id", "user_id"),
    "ticket_commands": ("seq", "ts", "actor_id", "kind", "payload"),
}

# Declared UNIQUE column sets, besides the primary key ``id``.
UNIQUE: dict[str, tuple[tuple[str, ...], ...]] = {
    "roles": (("id",), ("name",)),
    "departments": (("id",), ("name",)),
    "ticket_categories": (("id",), ("name",)),
    "users": (("id",), ("username",)),
    "tickets": (("id",), ("ticket_number",)),
    "ticket_comments": (("id",),),
    "ticket_activity_log": (("id",),),
    "projects": (("id",),),
    "project_tasks": (("id",),),
    "project_members": (("id",), ("project_id", "user_id")),
}

# Declared foreign keys: table -> [(column, referenced table)], referencing ``id``.
FOREIGN_KEYS: dict[str, tuple[tuple[str, str], ...]] = {
    "users": (("role_id", "roles"), ("department_id", "departments")),
    "tickets": (
        ("category_id", "ticket_categories"), ("department_id", "departments"),
        ("requester_id", "users"), ("assigned_to", "users"),
    ),
    "ticket_comments": (("ticket_id", "tickets"), ("user_id", "users")),
    "ticket_activity_log": (("ticket_id", "tickets"), ("user_id", "users")),
    "projects": (("department_id", "departments"), ("owner_id", "users")),
    "project_tasks": (("project_id", "projects"), ("assigned_to", "users")),
    "project_members": (("project_id", "projects"), ("user_id", "users")),
}
