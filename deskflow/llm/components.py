"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskflow.session import reliable_checkpoint


def _towards_smallest(pairs: DataFrame) -> DataFrame:
    """Links every ``v`` of rows ``u, v`` with the smallest node known at its ``u``."""
    smallest = pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return pairs.join(smallest, "u")


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (two columns of node ids),
    with the smallest node of its component as root; roots have no row.

    Each turn links all larger neighbours of a node with its smallest
    neighbour, then all smaller ones, which leaves one star per component
    after a few turns (logarithmic in its width).  Minima are combined before
    the shuffle and joins can be split, so a node may hold most links.
    """
    a, b = links.columns
    edges = reliable_checkpoint(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter("u <> v").distinct())
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _towards_smallest(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _towards_smallest(large)
        small = small.select(F.col("v").alias("u"), F.col("m").alias("v")).union(small.select("u", "m")).filter("u <> v")
        edges = reliable_checkpoint(small.distinct())
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.hash("u", "v").cast("long"))).first()
        if state == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        seen = state
