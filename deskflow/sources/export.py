"""Exporting tickets as one CSV file with readable names instead of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskflow.functions.ordering import ordinal
from deskflow.operators.views import with_ticket_names

EXPORT_COLUMNS = (
    "ticket_number", "title", "status", "priority", "category", "department", "requester", "assignee",
    "created_at", "updated_at", "resolved_at", "due_date",
)

# CSV dialect of the export: header first, doubled quotes, null as an empty
# field, the empty string as "" so it stays distinct from null, text written
# exactly (no whitespace trimming).
CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "lineSep": "\n",
}


def ticket_export_rows(t) -> DataFrame:
    """Every ticket, newest first (``pos``), with names and formatted times."""
    named = with_ticket_names(t, t["tickets"])
    fmt = "yyyy-MM-dd HH:mm:ss"
    rows = named.select(
        "id", "ticket_number", "title", "status", "priority",
        F.col("category_name").alias("category"), F.col("department_name").alias("department"),
        F.col("requester_name").alias("requester"), F.col("assignee_name").alias("assignee"),
        F.date_format("created_at", fmt).alias("created_at"), F.date_format("updated_at", fmt).alias("updated_at"),
        F.date_format("resolved_at", fmt).alias("resolved_at"), F.date_format("due_date", "yyyy-MM-dd").alias("due_date"),
        F.col("created_at").alias("__created"),
    )
    numbered = ordinal(rows, [F.col("__created").desc_nulls_last(), F.col("id").desc()])
    return numbered.select("pos", *EXPORT_COLUMNS)


def export_tickets_csv(t, path: str) -> DataFrame:
    """Write the export as a single CSV file under ``path`` and return its rows.

    A single file needs a single writer: the rows are sorted by position and
    gathered into one partition only for the final write.
    """
    rows = ticket_export_rows(t)
    rows.orderBy("pos").select(*EXPORT_COLUMNS).coalesce(1).write.options(**CSV_OPTIONS).mode(
        "errorifexists").csv(path)
    return rows


def read_export(spark, path: str) -> DataFrame:
    """Parse an export back: every field as text, in file order."""
    schema = ", ".join(f"{c} string" for c in EXPORT_COLUMNS)
    # An unquoted empty field is null and a quoted "" the empty string; the
    # parser reports the former as the null marker, so it must differ from "".
    options = dict(CSV_OPTIONS, emptyValue="", nullValue="\u0000", multiLine="true")
    return spark.read.schema(schema).options(**options).csv(path)


EXPORT_ROWS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY tk.created_at DESC NULLS LAST, tk.id DESC) AS BIGINT) AS pos,
       tk.ticket_number, tk.title, tk.status, tk.priority, c.name AS category, d.name AS department,
       r.full_name AS requester, a.full_name AS assignee,
       strftime(tk.created_at, '%Y-%m-%d %H:%M:%S') AS created_at,
       strftime(tk.updated_at, '%Y-%m-%d %H:%M:%S') AS updated_at,
       strftime(tk.resolved_at, '%Y-%m-%d %H:%M:%S') AS resolved_at,
       strftime(tk.due_date, '%Y-%m-%d') AS due_date
FROM tickets tk LEFT JOIN ticket_categories c ON c.id = tk.category_id
LEFT JOIN departments d ON d.id = tk.department_id
LEFT JOIN users r ON r.id = tk.requester_id LEFT JOIN users a ON a.id = tk.assigned_to
"""
