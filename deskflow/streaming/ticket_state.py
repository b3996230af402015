"""Live tickets, their activity and their counts from the request stream.

After every micro-batch they equal a replay of all requests received so far,
whatever order those arrived in.  A ticket whose new requests all come after
the last one applied continues from its stored row; one that receives an older
or a repeated request is replayed from its first state over its logged history.

The store has a folder for each part, and in it one for each batch:

- ``log``: the requests, split by ticket, so that late requests read few files;
- ``tickets``: rows as the batch left them;
- ``activity``: what the batch logged;
- ``counts``: by how much the batch changed each count;
- ``applied``: how far each ticket has come.  It is written last, so it marks the batch as complete.

A batch writes only the tickets that it touched.  Every ``FULL_EVERY``-th one,
from the first on, writes everything instead, and readers start from the last of
those.  A retried batch overwrites its own folders and never doubles rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskflow.operators.replay import replay_tickets
from deskflow.operators.ticket_changes import judged_submissions
from deskflow.schema import SCHEMAS
from deskflow.session import written_copy
from deskflow.streaming.feeds import _fs
from deskflow.tables import Tables

FULL_EVERY = 20
LOG_PARTS = 32
REQUEST = SCHEMAS["ticket_commands"].names
LOG_SCHEMA = T.StructType([*SCHEMAS["ticket_commands"].fields, T.StructField("batch", T.IntegerType()), T.StructField("part", T.IntegerType())])
TICKET = SCHEMAS["tickets"].names
ACTIVITY = ["ticket_id", "user_id", "action", "detail", "created_at", "seq"]
DIMENSIONS = {"status": "status", "priority": "priority", "category": "category_id", "department": "department_id",
              "assignee": "assigned_to", "requester": "requester_id"}
# Tickets that each count leaves out or takes in, by status.
COUNTS = {"tickets": "true", "live": "status NOT IN ('Closed', 'Cancelled')",
          "unresolved": "status NOT IN ('Closed', 'Cancelled', 'Resolved')", "done": "status IN ('Resolved', 'Closed')"}


def count_tickets(tickets: DataFrame) -> DataFrame:
    """``dimension, member`` and the ``COUNTS`` of its tickets; a ticket counts once in each
    dimension, and null is a member too."""
    members = F.array(*[F.struct(F.lit(name).alias("dimension"), F.col(column).cast("string").alias("member")) for name, column in DIMENSIONS.items()])
    return tickets.select(F.inline(members), "status").groupBy("dimension", "member").agg(
        *[F.count_if(F.expr(rule)).alias(name) for name, rule in COUNTS.items()])


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("dimension", "member").agg(*[F.sum(name).alias(name) for name in COUNTS])


def _negative(counts: DataFrame) -> DataFrame:
    return counts.select("dimension", "member", *[(-F.col(name)).alias(name) for name in COUNTS])


def _batches(spark: SparkSession, out: str, before: int | None = None) -> list[int]:
    """Complete batches that make up the state: the last full one and those after it."""
    fs, root = _fs(spark, f"{out}/applied")
    names = [status.getPath().getName() for status in fs.listStatus(root)] if fs.exists(root) else []
    ids = sorted(int(name.split("=")[1]) for name in names if name.startswith("batch=") and fs.exists(_fs(spark, f"{out}/applied/{name}/_SUCCESS")[1]))
    ids = [i for i in ids if before is None or i < before]
    full = max((i for i in ids if i % FULL_EVERY == 0), default=0)
    return [i for i in ids if i >= full]


def _read(spark: SparkSession, out: str, part: str, batches: list[int]) -> DataFrame:
    if not batches:
        raise FileNotFoundError(f"no ticket state under {out}")
    return spark.read.option("basePath", f"{out}/{part}").parquet(*[f"{out}/{part}/batch={i}" for i in batches])


def _latest_tickets(rows: DataFrame) -> DataFrame:
    return rows.groupBy("id").agg(F.max_by(F.struct(*TICKET), "batch").alias("last")).select("last.*")


def _valid_activity(activity: DataFrame, applied: DataFrame) -> DataFrame:
    """Activity logged since its ticket was last replayed from its first state."""
    restarts = applied.filter("from_start").groupBy("ticket_id").agg(F.max("batch").alias("since"))
    return activity.join(restarts, "ticket_id", "left").filter("since IS NULL OR batch >= since").select(*ACTIVITY)


def _log_part(key: str):
    return F.pmod(F.xxhash64(key), F.lit(LOG_PARTS)).cast("int")


def _history(log: DataFrame, fresh: DataFrame, touched: DataFrame) -> DataFrame:
    """New requests of tickets in order, and all requests of the others."""
    late = touched.filter("from_start").select("ticket_id")
    parts = [r.part for r in late.select(_log_part("ticket_id").alias("part")).distinct().collect()]  # at most LOG_PARTS
    return fresh.join(late, "ticket_id", "left_anti").select(*REQUEST).unionByName(
        log.filter(F.col("part").isin(parts)).join(late, "ticket_id", "left_semi").select(*REQUEST))


def _new_submissions(t: Tables, log: DataFrame, fresh: DataFrame, batch_id: int) -> DataFrame:
    """Tickets submitted in this batch for the first time."""
    asked = fresh.filter("kind = 'submit'")
    span = asked.agg(F.min("seq").alias("first"), F.max("seq").alias("last")).first()
    # Files of other stretches of the log are skipped by their smallest and largest ``seq``.
    known = log.filter((F.col("batch") < batch_id) & (F.col("kind") == "submit") & F.col("seq").between(span.first, span.last))
    accepted, _ = judged_submissions(t, asked.join(known, "seq", "left_anti").select(*REQUEST))
    return accepted.withColumns({"status": F.lit("New"), "assigned_to": F.lit(None).cast("long")})


def apply_batch(t: Tables, batch: DataFrame, batch_id: int, out: str) -> None:
    """Log the batch, bring the tickets that it touches up to date and store what changed."""
    spark = batch.sparkSession
    # Unlike a repartition, a rebalance cuts a large part into several tasks.
    batch.select(*REQUEST, _log_part("ticket_id").alias("part")).hint("rebalance", "part").write.mode("overwrite").partitionBy(
        "part").parquet(f"{out}/log/batch={batch_id}")
    log = spark.read.schema(LOG_SCHEMA).parquet(f"{out}/log").filter(F.col("batch") <= batch_id)
    fresh = log.filter(F.col("batch") == batch_id)

    earlier = _batches(spark, out, batch_id)
    if earlier:
        stored, applied = _read(spark, out, "tickets", earlier), _read(spark, out, "applied", earlier)
    else:
        stored = t["tickets"].withColumn("batch", F.lit(-1))
        applied = spark.createDataFrame([], "ticket_id long, last_seq long, from_start boolean, batch int")
    asked = fresh.filter("ticket_id IS NOT NULL AND kind IN ('claim', 'update', 'comment')").groupBy("ticket_id").agg(
        F.min("seq").alias("first"), F.max("seq").alias("last"))
    reached = applied.groupBy("ticket_id").agg(F.max("last_seq").alias("reached"))
    touched = written_copy(asked.join(reached, "ticket_id", "left").select(
        "ticket_id", F.greatest("last", "reached").alias("last_seq"), F.coalesce(F.col("first") <= F.col("reached"), F.lit(False)).alias("from_start")), "touched")

    ids = touched.select(F.col("ticket_id").alias("id"), "from_start")
    before = written_copy(_latest_tickets(stored.join(ids, "id", "left_semi")), "before")
    start = before.join(ids.filter("NOT from_start"), "id", "left_semi").unionByName(
        t["tickets"].join(ids.filter("from_start"), "id", "left_semi").select(*TICKET))
    done = replay_tickets(t.replace(tickets=start), _history(log, fresh, touched))
    after = written_copy(done.tickets.select(*TICKET), "after")
    submitted = _new_submissions(t, log, fresh, batch_id)
    changes = count_tickets(after.select(*DIMENSIONS.values()).unionByName(submitted.select(*DIMENSIONS.values()))).unionByName(
        _negative(count_tickets(before)))
    parts = {"tickets": after, "activity": done.activity.select(*ACTIVITY), "counts": changes, "applied": touched}

    if batch_id % FULL_EVERY == 0:
        parts["tickets"] = after.unionByName(_latest_tickets(stored).join(ids, "id", "left_anti"))
        if earlier:
            kept = _valid_activity(_read(spark, out, "activity", earlier), applied).join(touched.filter("from_start"), "ticket_id", "left_anti")
            parts["activity"] = parts["activity"].unionByName(kept)
            parts["counts"] = changes.unionByName(_read(spark, out, "counts", earlier).drop("batch"))
            parts["applied"] = touched.unionByName(reached.join(touched, "ticket_id", "left_anti").select(
                "ticket_id", F.col("reached").alias("last_seq"), F.lit(False).alias("from_start")))
        else:
            parts["counts"] = changes.unionByName(count_tickets(t["tickets"]))
    parts["counts"] = _summed(parts["counts"])
    for name, rows in parts.items():
        rows.write.mode("overwrite").parquet(f"{out}/{name}/batch={batch_id}")


def run_ticket_state(command_stream: DataFrame, t: Tables, out: str, checkpoint: str) -> None:
    q = (command_stream.writeStream.foreachBatch(lambda df, bid: apply_batch(t, df, bid, out))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def current_tickets(spark: SparkSession, out: str) -> DataFrame:
    return _latest_tickets(_read(spark, out, "tickets", _batches(spark, out)))


def current_activity(spark: SparkSession, out: str) -> DataFrame:
    """What the requests logged: ``ticket_id, user_id, action, detail, created_at, seq``."""
    batches = _batches(spark, out)
    return _valid_activity(_read(spark, out, "activity", batches), _read(spark, out, "applied", batches))


def current_counts(spark: SparkSession, out: str) -> DataFrame:
    """The counts of every member with a ticket, submitted tickets included."""
    return _summed(_read(spark, out, "counts", _batches(spark, out))).filter("tickets > 0")
