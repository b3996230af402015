import os
import tempfile

from pyspark.sql import functions as F
from deskflow.plans import sources as jobs
from deskflow.schema import SCHEMAS
from deskflow.sources import export, loader
from deskflow.tables import Tables, read_tables
from tests.oracle import assert_matches_sql


def test_load_counts_match_sql(spark, sf01, odd):
    for root in (sf01, odd):
        assert_matches_sql(jobs.load_helpdesk_tables(spark, root), root, loader.LOAD_HELPDESK_TABLES_SQL)


def test_loading_kept_rows_again_rejects_nothing(spark, odd):
    out = tempfile.mkdtemp(prefix="deskflow-load-")
    first = loader.load_helpdesk_tables(spark, odd)
    loader.write_loaded(first, out)
    second = loader.load_helpdesk_tables(spark, out)
    assert second.counts.filter("rows_rejected > 0").count() == 0
    a = {r.table: r.rows_kept for r in first.counts.collect()}
    b = {r.table: r.rows_in for r in second.counts.collect()}
    assert a == b


def test_csv_text_is_rejected_when_unreadable(spark):
    # Made-up rows: one id is not a number and one title is missing.
    folder = tempfile.mkdtemp(prefix="deskflow-csv-")
    path = os.path.join(folder, "roles.csv")
    with open(path, "w") as f:
        f.write('id,name,description\n1,admin,"a, b"\nx,user,\n3,,none\n')
    res = loader.load_helpdesk_tables(spark, folder, fmt="csv", names=("roles",))
    c = res.counts.first()
    assert (c.rows_in, c.rows_kept, c.rows_rejected) == (3, 1, 2)
    reasons = sorted(r.reason for r in res.rejects["roles"].collect())
    assert reasons == ["not_null:name", "unreadable:id"]


def test_export_round_trips(spark, odd):
    t = read_tables(spark, odd)
    path = os.path.join(tempfile.mkdtemp(prefix="deskflow-export-"), "tickets")
    rows = export.export_tickets_csv(t, path)
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 1
    back = export.read_export(spark, path).collect()
    want = [tuple(r)[1:] for r in rows.orderBy("pos").collect()]
    assert [tuple(r) for r in back] == want
    assert len(want) == t["tickets"].count()


def test_ingest_rules(spark, sf001):
    import datetime as dt

    from deskflow.sources import attachments as att

    t = read_tables(spark, sf001)
    folder = tempfile.mkdtemp(prefix="deskflow-upload-")
    # Made-up uploaded files.
    for name, size in (("a.txt", 10), ("b.png", 20), ("big.pdf", 10 * 1024 * 1024 + 1), ("c.exe", 5)):
        with open(os.path.join(folder, name), "wb") as f:
            f.write(b"x" * size)
    for i in range(6):
        with open(os.path.join(folder, f"many{i}.txt"), "wb") as f:
            f.write(b"y")
    files = spark.read.format("binaryFile").load(folder)
    ticket = t["tickets"].select("id", "requester_id").orderBy("id").first()
    ts = dt.datetime(2026, 3, 1, 12, 0, 0)
    p = lambda n: "file:" + os.path.join(folder, n)
    rows = [(1, 1, ts, ticket.requester_id, ticket.id, p("a.txt"), "a report (1).txt", "text/plain"),
            (1, 2, ts, ticket.requester_id, ticket.id, p("b.png"), "b.png", "image/png"),
            (2, 3, ts, ticket.requester_id, ticket.id, p("big.pdf"), "big.pdf", "application/pdf"),
            (2, 4, ts, ticket.requester_id, ticket.id, p("a.txt"), "a.txt", "text/plain"),
            (3, 5, ts, ticket.requester_id, ticket.id, p("c.exe"), "c.exe", "application/x-msdownload")]
    rows += [(4, 10 + i, ts, ticket.requester_id, ticket.id, p(f"many{i}.txt"), f"m{i}.txt", "text/plain")
             for i in range(6)]
    manifest = spark.createDataFrame(rows, "upload_id long, seq long, ts timestamp_ntz, actor_id long, ticket_id long, "
                                           "path string, original_name string, mime_type string")
    res = att.ingest_attachments(t, manifest, files)
    stored = res.attachments.collect()
    assert sorted(r.original_name for r in stored) == ["a report (1).txt", "b.png"]
    assert any(r.stored_name.endswith("-a_report__1_.txt") for r in stored)
    rejected = {r.upload_id for r in res.rejects.collect()}
    assert rejected == {2, 3, 4}
    assert [r.detail for r in res.activity.collect()] == ["2 file(s) uploaded"]
    kept = att.store_files(res.attachments, files, os.path.join(folder, "stored"))
    assert {r.stored_name: len(r.content) for r in kept.collect()} == {r.stored_name: r.size_bytes for r in stored}
    # The requester may read both files; a user that does not exist may read none.
    requests = spark.createDataFrame(
        [(seq, actor, ticket.id, r.id) for seq, actor in ((1, ticket.requester_id), (2, -5)) for r in stored],
        "seq long, actor_id long, ticket_id long, attachment_id long")
    served = att.attachment_contents(t, res.attachments, requests, kept).collect()
    assert sorted((r.seq, r.original_name, len(r.content)) for r in served) == [(1, "a report (1).txt", 10), (1, "b.png", 20)]
