"""Who is who: staff membership and viewer profiles.

Staff are users whose role is named exactly ``admin`` or ``it_staff``. The
roles table is a fixed three-row dimension, so it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskflow.vocab import STAFF_ROLES


def role_names(t) -> DataFrame:
    return F.broadcast(t["roles"].select(F.col("id").alias("role_id"), F.col("name").alias("role_name")))


def staff_users(t, active_only: bool = False) -> DataFrame:
    """Users holding a staff role; with ``active_only`` only active ones."""
    staff_roles = F.broadcast(
        t["roles"].filter(F.col("name").isin(*STAFF_ROLES)).select(F.col("id").alias("role_id"))
    )
    users = t["users"]
    if active_only:
        users = users.filter(F.col("is_active"))
    return users.join(staff_roles, "role_id", "left_semi")


def viewer_profiles(t) -> DataFrame:
    """Active users with a known role: ``viewer_id, role_name, is_staff, is_admin``.

    Inactive users and users whose role does not exist see nothing, so they
    are not viewers at all.
    """
    return (
        t["users"].filter(F.col("is_active"))
        .join(role_names(t), "role_id", "inner")
        .select(
            F.col("id").alias("viewer_id"),
            "role_name",
            F.col("role_name").isin(*STAFF_ROLES).alias("is_staff"),
            (F.col("role_name") == "admin").alias("is_admin"),
        )
    )


def names(t, id_alias: str, name_alias: str, extra: dict[str, str] | None = None) -> DataFrame:
    """``users`` reduced to an id and a name column under the given aliases."""
    cols = [F.col("id").alias(id_alias), F.col("full_name").alias(name_alias)]
    for src, alias in (extra or {}).items():
        cols.append(F.col(src).alias(alias))
    return t["users"].select(*cols)


def add_names_to_few(t, few: DataFrame, id_col: str, name_alias: str,
                     extra: dict[str, str] | None = None) -> DataFrame:
    """Look up user names for a result already cut to a few rows (a top-k).

    The few rows are broadcast and the users stream past them (a right outer
    join built on the small side), so the users table is never shuffled for
    a handful of lookups.  Rows without a matching user keep null names.
    """
    return names(t, id_col, name_alias, extra).join(F.broadcast(few), id_col, "right")
