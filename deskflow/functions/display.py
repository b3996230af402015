"""Display columns the application's pages show, added to whole tables.

Times as ``YYYY-MM-DD HH:mm`` and dates as ``YYYY-MM-DD`` (empty for null),
relative ages ("3 days ago") against an explicit as-of time, badge classes
for statuses and priorities, placeholders for missing names, an author's
initial, a readable role label and attachment sizes in rounded KB.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskflow.functions.dates import as_of_literal, elapsed_seconds

# Badge class per ticket and project status; anything else is badge-muted.
STATUS_CLASS = {
    "New": "badge-info",
    "Open": "badge-info",
    "Pending": "badge-warning",
    "In Progress": "badge-primary",
    "Waiting for User": "badge-warning",
    "Resolved": "badge-success",
    "Closed": "badge-muted",
    "Cancelled": "badge-muted",
    "Planned": "badge-info",
    "Ongoing": "badge-primary",
    "On Hold": "badge-warning",
    "Completed": "badge-success",
}

# Badge class per priority; anything else is badge-muted.
PRIORITY_CLASS = {
    "Low": "badge-muted",
    "Medium": "badge-info",
    "High": "badge-warning",
    "Urgent": "badge-danger",
}


def _lookup(col: Column, table: dict[str, str], default: str) -> Column:
    out = F.lit(default)
    for k, v in reversed(list(table.items())):
        out = F.when(col == k, F.lit(v)).otherwise(out)
    return out


def format_time(col: Column) -> Column:
    return F.coalesce(F.date_format(col, "yyyy-MM-dd HH:mm"), F.lit(""))


def format_date(col: Column) -> Column:
    return F.coalesce(F.date_format(col, "yyyy-MM-dd"), F.lit(""))


def _round(x: Column) -> Column:
    """Round half up, as JavaScript's Math.round does for these magnitudes."""
    return F.floor(x + 0.5).cast("bigint")


def _months_between(a: Column, b: Column) -> Column:
    """Fractional months from ``b`` to ``a`` on the wall clock (no time zone):
    whole months when both fall on the same day of the month or both on a
    month's last day, otherwise the day and time difference over 31 days."""
    whole = (F.year(a) - F.year(b)) * 12 + (F.month(a) - F.month(b))
    secs = lambda c: F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)
    same_day = (F.dayofmonth(a) == F.dayofmonth(b)) | (
        (F.to_date(a) == F.last_day(a)) & (F.to_date(b) == F.last_day(b)))
    frac = ((F.dayofmonth(a) - F.dayofmonth(b)) + (secs(a) - secs(b)) / 86400.0) / 31.0
    return F.when(same_day, whole.cast("double")).otherwise(whole + frac)


def relative_age(ts: Column, as_of: dt.datetime | str | None = None) -> Column:
    """Relative time such as "a few seconds ago", "5 hours ago", "in 2 days".

    Each unit's rounded count is compared with the next band's limit: 44
    seconds, 89 seconds, 44 minutes, 89 minutes, 21 hours, 35 hours, 25
    days, 45 days, 10 months, 17 months, then years.  A count of 1 uses the
    singular wording.  Empty for null.
    """
    now = as_of_literal(as_of)
    secs = elapsed_seconds(ts, now).cast("double")
    a = F.abs(secs)
    s, m, h, d = _round(a), _round(a / 60), _round(a / 3600), _round(a / 86400)
    months = F.abs(_months_between(now, ts))
    mo, y = _round(months), _round(months / 12)

    def n(v: Column, unit: str, one: str) -> Column:
        return F.when(v <= 1, F.lit(one)).otherwise(F.concat(v.cast("string"), F.lit(" " + unit)))

    text = (
        F.when(s <= 44, "a few seconds").when(s <= 89, "a minute")
        .when(m <= 44, n(m, "minutes", "a minute")).when(m <= 89, "an hour")
        .when(h <= 21, n(h, "hours", "an hour")).when(h <= 35, "a day")
        .when(d <= 25, n(d, "days", "a day")).when(d <= 45, "a month")
        .when(mo <= 10, n(mo, "months", "a month")).when(mo <= 17, "a year")
        .otherwise(n(y, "years", "a year"))
    )
    worded = F.when(secs < 0, F.concat(F.lit("in "), text)).otherwise(F.concat(text, F.lit(" ago")))
    return F.when(ts.isNull(), F.lit("")).otherwise(worded)


@dataclass
class ReportSpec:
    """Which columns of a table get which display column."""

    times: tuple[str, ...] = ()
    dates: tuple[str, ...] = ()
    age: str | None = None
    status: str | None = None
    priority: str | None = None
    placeholders: dict[str, str] = field(default_factory=dict)
    initial: str | None = None
    role: str | None = None
    size_bytes: str | None = None


def with_report_columns(df: DataFrame, spec: ReportSpec, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Add ``<col>_text`` for times and dates, ``<age>_ago``, ``status_class``,
    ``priority_class``, ``<name>_shown``, ``<initial>_initial``,
    ``<role>_label`` and ``<size>_kb`` as the spec asks; all built-in
    expressions, evaluated in one projection."""
    cols: dict[str, Column] = {}
    for c in spec.times:
        cols[f"{c}_text"] = format_time(F.col(c))
    for c in spec.dates:
        cols[f"{c}_text"] = format_date(F.col(c))
    if spec.age:
        cols[f"{spec.age}_ago"] = relative_age(F.col(spec.age), as_of)
    if spec.status:
        cols["status_class"] = _lookup(F.col(spec.status), STATUS_CLASS, "badge-muted")
    if spec.priority:
        cols["priority_class"] = _lookup(F.col(spec.priority), PRIORITY_CLASS, "badge-muted")
    if spec.initial:
        cols[f"{spec.initial}_initial"] = F.upper(F.substring(F.col(spec.initial), 1, 1))
    if spec.role:
        cols[f"{spec.role}_label"] = F.regexp_replace(F.col(spec.role), "^([^_]*)_", "$1 ")
    if spec.size_bytes:
        cols[f"{spec.size_bytes}_kb"] = _round(F.col(spec.size_bytes).cast("double") / 1024)
    shown = {f"{c}_shown": F.when(F.col(c).isNull() | (F.col(c) == ""), F.lit(v)).otherwise(F.col(c))
             for c, v in spec.placeholders.items()}
    return df.withColumns(cols).withColumns(shown)


# The ticket page's columns: times, due date, age, badges and placeholders.
TICKET_PAGE = ReportSpec(
    times=("created_at", "updated_at", "resolved_at", "closed_at"), dates=("due_date",), age="created_at",
    status="status", priority="priority",
    placeholders={"category_name": "—", "department_name": "—", "assignee_name": "— Unassigned —",
                  "due_date_text": "—"},
)

# The comment thread's columns: author initial, role label and time.
COMMENT_THREAD = ReportSpec(times=("created_at",), age="created_at", initial="author_name", role="author_role")
