"""Numbering, top-k and pairing helpers that stay parallel under skew.

A ``row_number`` window over a whole group runs that group in one task. A
requester, project or ticket may own a third of all rows, so full orderings
use range partitioning instead: it splits a large group across many
partitions, and each row's position is its offset inside its partition plus
the sizes of the group's earlier partitions.  Top-k per group keeps the
window form, because Spark plans ``row_number() <= k`` as a partial limit
before the shuffle (``WindowGroupLimit``), so no task sees more than k rows of
a group from each input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskflow.session import reliable_checkpoint


_PID, _LOCAL = "__ord_pid", "__ord_local"
# Parts that one task of a product gets on average; more of them even out the tasks.
PARTS_PER_TASK = 8


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def ordinal(df: DataFrame, order: Sequence[Column], partition_by: Sequence[str] = (),
            name: str = "pos", partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row within ``partition_by``.

    ``order`` must be a total order (end it with a unique column).  Rows are
    range-partitioned on ``(partition_by, order)`` into an explicit number of
    partitions and sorted within each; a row's position is its offset in its
    partition plus the rows of its group in earlier partitions.  Range bounds
    come from sampling, which depends on upstream row order, so the tagged
    rows are checkpointed once and both the per-partition counts and the
    numbering read that one copy (also after a lost executor).
    """
    group = list(partition_by)
    keys = _cols(group) + list(order)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tagged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys).withColumn(
        _PID, F.spark_partition_id()).withColumn(
        _LOCAL, F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
    tagged = reliable_checkpoint(tagged)
    summary = tagged.groupBy(*group, _PID).agg(
        F.count(F.lit(1)).alias("__ord_n"), F.min(_LOCAL).alias("__ord_first")
    )
    before = Window.partitionBy(*group).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn(
        "__ord_offset", F.coalesce(F.sum("__ord_n").over(before), F.lit(0))
    ).drop("__ord_n")
    if not group:
        # One summary row per partition: a bounded, broadcastable table.
        summary = F.broadcast(summary)
    joined = tagged.join(summary, [*group, _PID], "inner")
    return joined.withColumn(
        name, (F.col("__ord_offset") + F.col(_LOCAL) - F.col("__ord_first") + 1).cast("bigint")
    ).drop(_PID, _LOCAL, "__ord_first", "__ord_offset")


def rank_by_unique_key(df: DataFrame, key: str, partition_by: Sequence[str] = (), name: str = "pos",
                       width: int = 1 << 16) -> DataFrame:
    """Add ``name``: the 1-based rank of each row by an integer ``key`` that
    is unique within ``partition_by`` (a request ``seq``, a row id).

    No sort of the whole group is needed: keys fall into buckets of
    ``width`` consecutive values, so a bucket holds at most ``width`` rows
    however skewed the groups are; rows are numbered inside their bucket and
    shifted by the counts of the group's earlier buckets (a running sum over
    the small table of bucket counts).  The result is a pure function of the
    data, so a retried task computes the same ranks.
    """
    group = list(partition_by)
    bucket = F.floor(F.col(key) / F.lit(width)).cast("bigint")
    keyed = df.withColumn("__rk_bucket", bucket)
    counts = keyed.groupBy(*group, "__rk_bucket").agg(F.count(F.lit(1)).alias("__rk_n"))
    before = Window.partitionBy(*group).orderBy("__rk_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__rk_offset", F.coalesce(F.sum("__rk_n").over(before), F.lit(0))).drop("__rk_n")
    inside = Window.partitionBy(*group, "__rk_bucket").orderBy(F.col(key).asc())
    ranked = keyed.withColumn("__rk_local", F.row_number().over(inside))
    return ranked.join(offsets, [*group, "__rk_bucket"], "inner").withColumn(
        name, (F.col("__rk_offset") + F.col("__rk_local")).cast("bigint")
    ).drop("__rk_bucket", "__rk_offset", "__rk_local")


def top_k_per_group(df: DataFrame, partition_by: Sequence[str], order: Sequence[Column],
                    k: int, name: str = "pos") -> DataFrame:
    """Keep each group's first ``k`` rows under ``order``, numbered 1..k."""
    w = Window.partitionBy(*partition_by).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "pos") -> DataFrame:
    """The first ``k`` rows overall, numbered 1..k.

    ``orderBy().limit()`` plans as a distributed top-k; the numbering window
    then runs over at most k rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def pair_all(rows: DataFrame, every: DataFrame, condition: Column | None = None) -> DataFrame:
    """Pair each row of ``rows`` with each row of ``every`` (the inherent
    product behind fan-out and "staff see everything"), keeping pairs where
    ``condition`` holds.  The two sides must not share column names.

    ``rows`` is the large side: each of its rows is shuffled once, into one of
    many parts, and ``every`` is copied for each part.  The parts go to a fixed
    number of tasks: the sides are small next to their product, so partitions
    sized by their input would leave all pairs to a few tasks.  A row meets all of
    ``every`` in one go, which keeps pairs of a row together when they are stored.
    """
    spark = rows.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)
    parts = PARTS_PER_TASK * tasks
    left = rows.withColumn("__pair_bucket", F.pmod(F.xxhash64(*rows.columns), F.lit(parts)).cast("int")).repartition(tasks, "__pair_bucket")
    right = every.withColumn("__pair_bucket", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    joined = left.join(right.hint("merge"), "__pair_bucket", "inner").drop("__pair_bucket")
    return joined.filter(condition) if condition is not None else joined
