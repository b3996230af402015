"""Ticket attachments: accepting uploads and serving their bytes.

Uploaded files are read with Spark's ``binaryFile`` source and joined to an
upload manifest ``(upload_id, seq, ts, actor_id, ticket_id, path,
original_name, mime_type)``.  An upload holds at most five files of at most
10 MiB each, of the accepted types; one bad file fails its whole upload,
decided by a window over the upload's files.  Stored names are
``<millis>-<nonce>-<safe name>`` where the nonce is the file's new id
(deterministic, unlike a random number) and characters outside
``[a-zA-Z0-9._-]`` become ``_``.  Each manifest row (one file) has its own
``seq``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskflow.operators.people import viewer_profiles
from deskflow.operators.ticket_changes import _next_ids

# MIME types an upload may carry.
ALLOWED_TYPES = (
    "image/png", "image/jpeg", "image/gif", "image/webp",
    "application/pdf", "text/plain", "text/csv",
    "application/zip", "application/x-zip-compressed",
    "application/msword",
    "application/vnd.openxmlformats-officedocument.wordprocessingml.document",
    "application/vnd.ms-excel",
    "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet",
)
MAX_FILE_BYTES = 10 * 1024 * 1024
MAX_FILES = 5


def _visible(t, rows: DataFrame) -> DataFrame:
    """Rows whose ``actor_id`` may see ``ticket_id`` (staff any, others their own)."""
    viewers = viewer_profiles(t).select(F.col("viewer_id").alias("actor_id"), "is_staff")
    tickets = t["tickets"].select(F.col("id").alias("ticket_id"), "requester_id")
    return rows.join(viewers, "actor_id", "inner").join(tickets, "ticket_id", "inner").filter(
        F.col("is_staff") | (F.col("requester_id") == F.col("actor_id"))).drop("is_staff", "requester_id")


@dataclass
class IngestResult:
    attachments: DataFrame   # rows for the attachment table
    rejects: DataFrame       # upload_id, path, reason
    activity: DataFrame      # one "<n> file(s) uploaded" row per accepted later upload


def ingest_attachments(t, manifest: DataFrame, files: DataFrame, existing: DataFrame | None = None,
                       later: bool = True) -> IngestResult:
    """Accept or reject each upload as a whole and name the stored files.

    ``files`` is a ``binaryFile`` read (``path, length, content``).  With
    ``later`` the uploads go to existing tickets and need the uploader to see
    the ticket; each accepted one logs an attachment activity row.
    """
    f = manifest.join(files.select("path", F.col("length").alias("size_bytes")), "path", "left")
    per_upload = Window.partitionBy("upload_id")
    bad_file = (F.when(F.col("size_bytes").isNull(), "file missing")
                .when(~F.col("mime_type").isin(*ALLOWED_TYPES), F.concat(F.lit("type not allowed: "), F.col("mime_type")))
                .when(F.col("size_bytes") > MAX_FILE_BYTES, "file too large"))
    f = f.withColumn("__bad", bad_file).withColumn("__n", F.count(F.lit(1)).over(per_upload)).withColumn(
        "__any_bad", F.max(F.col("__bad").isNotNull()).over(per_upload))
    reason = (F.when(F.col("__n") > MAX_FILES, "too many files")
              .when(F.col("__any_bad"), F.coalesce(F.col("__bad"), F.lit("another file of the upload failed"))))
    judged = f.withColumn("reason", reason)
    ok = judged.filter(F.col("reason").isNull())
    if later:
        seen = _visible(t, ok.select("upload_id", "actor_id", "ticket_id").distinct()).select("upload_id")
        invisible = ok.join(seen, "upload_id", "left_anti").withColumn("reason", F.lit("ticket not visible"))
        ok = ok.join(seen, "upload_id", "left_semi")
        judged = judged.filter(F.col("reason").isNotNull()).unionByName(invisible)
    else:
        judged = judged.filter(F.col("reason").isNotNull())
    base = existing if existing is not None else ok.sparkSession.createDataFrame([], "id bigint")
    rows = _next_ids(base, ok)
    # Milliseconds since 1970 on the stored wall clock, whatever the session time zone.
    millis = F.timestamp_diff("MILLISECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("ts"))
    safe = F.regexp_replace(F.col("original_name"), "[^a-zA-Z0-9._-]", "_")
    attachments = rows.select(
        "id", "ticket_id", F.col("actor_id").alias("uploaded_by"), "original_name",
        F.concat_ws("-", millis.cast("string"), F.col("id").cast("string"), safe).alias("stored_name"),
        "mime_type", "size_bytes", F.col("ts").alias("created_at"), "path")
    activity = ok.groupBy("upload_id", "ticket_id", "actor_id", "ts").agg(F.count(F.lit(1)).alias("n")).select(
        "ticket_id", F.col("actor_id").alias("user_id"), F.lit("attachment").alias("action"),
        F.concat(F.col("n").cast("string"), F.lit(" file(s) uploaded")).alias("detail"), F.col("ts").alias("created_at"))
    if not later:
        activity = activity.limit(0)
    return IngestResult(attachments, judged.select("upload_id", "path", "reason"), activity)


def store_files(attachments: DataFrame, files: DataFrame, folder: str) -> DataFrame:
    """Write the accepted files' bytes to ``folder`` (a new one) under their
    stored names, and return them as read back: ``stored_name, content``.

    The store is one table: a folder of millions of single files is slow to
    list, and a table is written and read by many tasks at once.
    """
    attachments.select("stored_name", "path").join(files.select("path", "content"), "path", "inner").select(
        "stored_name", "content").write.parquet(folder)
    return attachments.sparkSession.read.parquet(folder)


def attachment_contents(t, attachments: DataFrame, requests: DataFrame, stored: DataFrame) -> DataFrame:
    """Bytes and original name per request ``(seq, actor_id, ticket_id,
    attachment_id)`` whose attachment belongs to that ticket and whose
    requester may see the ticket; ``stored`` holds the bytes by stored name."""
    allowed = _visible(t, requests)
    a = attachments.select(F.col("id").alias("attachment_id"), "ticket_id", "original_name", "stored_name")
    return allowed.join(a, ["attachment_id", "ticket_id"], "inner").join(
        stored.select("stored_name", "content"), "stored_name", "inner").select(
        "seq", "actor_id", "ticket_id", "attachment_id", "original_name", "content")
