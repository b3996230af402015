"""Mixing the sources of a corpus to target weights.

Every source gets a share of the corpus's words by its weight, but at most a
fixed multiple of its own words; what it can't use goes to the others.  A
source's repetition rate is its target over its size: each document is taken
``floor(rate)`` times, and once more with the fraction as probability, drawn
from a hash of its id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskflow.session import reliable_checkpoint

WORD = r"[^\x20\x09-\x0D]+"
# Source tables of at most so many rows are broadcast; larger ones are joined by shuffle.
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """``source, source_size, target`` for rows of ``source, size``.

    Sources take the weights in turn, by code point with null last.  Taken in
    order of how soon they fill up, the level that a source would see with
    all before it full is highest at the true level, so one maximum over the
    small source table replaces repeated sharing out.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.pmod(F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1, F.lit(len(weights)))
    weighted = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int")))
    limited = weighted.withColumn("most", F.col("source_size") * F.lit(float(most)))
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    full = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    levelled = limited.withColumn("level", (F.sum("source_size").over(everything) - full) / open_weight)
    level = F.max("level").over(everything)
    return levelled.select("source", "source_size", F.least("most", level * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0, seed: int = 7,
                text: str = "text", key: str = "doc_id", source: str = "source") -> DataFrame:
    """``docs`` with ``size`` (words), ``source_size``, ``target`` and
    ``copies``: how often the mix takes the document.

    A null text has size 0; a null source is a source of its own.  Rows with
    the same id get the same draw, and so do reruns; rows without an id draw
    by their text.  Columns of ``docs`` that carry one of the new names are
    replaced.
    """
    added = ("size", "source_size", "target", "copies")
    sized = docs.drop(*[c for c in added if c not in (text, key, source)]).withColumn("size", word_count(F.col(text)))
    targets = reliable_checkpoint(source_targets(
        sized.select(F.col(source).alias("source"), "size"), weights, most).withColumnRenamed("source", "__source"))
    if targets.count() <= BROADCAST_SOURCES:
        targets = F.broadcast(targets)
    joined = sized.join(targets, F.col(source).eqNullSafe(F.col("__source")), "left").drop("__source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    drawn = F.xxhash64(F.lit(seed), F.coalesce(F.col(key).cast("string"), F.col(text)))
    chance = F.shiftrightunsigned(drawn, 11) / F.lit(float(1 << 53))
    return joined.withColumn("copies", F.floor(rate) + F.when(chance < rate - F.floor(rate), 1).otherwise(0))


def take_copies(mixed: DataFrame) -> DataFrame:
    """Each document of a mix as often as the mix takes it."""
    return mixed.filter("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
