"""Merkle manifest of a document table.

Every document is hashed into a leaf.  The leaves of a source, in ``doc_id``
order, are joined level by level into that source's root, and the sources'
roots into one root for the table, so one digest vouches for every byte and a
short list of siblings proves that a document belongs to it.

A level is a pivot: conditional aggregates spread the children of a node into
``fanout`` columns that each of them sees; hashing all columns gives the node,
leaving out a child's own column gives its siblings.  Levels are worked out in
blocks of ``fanout ** LEVELS`` leaves, all of them after one shuffle and one
sort; the blocks' digests are the leaves of the next turn.

Defined results: a null field differs from an empty one; rows without a source
form a source of their own, which comes first; rows without ``doc_id`` come
first in their source; rows that share a ``doc_id`` are ordered by leaf; an
empty table has an empty manifest; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskflow.functions.ordering import ordinal
from deskflow.session import reliable_checkpoint

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
LEVELS = 5
NO_SIBLINGS = "array<struct<before:string,after:string>>"


def leaf_digest(*columns: str) -> Column:
    """SHA-256 over the columns: each as its length in bytes, a colon and its value, ``-`` if null."""
    def field(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return F.sha2(F.concat(*map(field, columns)), 256)


def proof_text(siblings: Column) -> Column:
    """All sibling digests of a proof, from the leaf's level up, left to right."""
    return F.array_join(F.transform(siblings, lambda level: F.concat(level["before"], level["after"])), "")


def folded_root(leaf: Column, siblings: Column) -> Column:
    """The root that ``leaf`` and its siblings lead to."""
    return F.aggregate(siblings, leaf, lambda digest, level: F.sha2(F.concat(level["before"], digest, level["after"]), 256))


def _inside_blocks(nodes: DataFrame, fanout: int) -> DataFrame:
    """Adds ``block``, its digest ``top`` and each node's ``siblings`` below it to ``tree, pos, digest``.

    The windows' keys are prefixes of each other, so one sort serves them all.
    """
    inside = nodes.withColumn("block", F.floor(F.col("pos") / fanout**LEVELS).cast("long")).repartition("tree", "block").withColumns(
        {f"up{k}": F.floor(F.col("pos") / fanout**k).cast("long") for k in range(1, LEVELS)}).withColumn("top", F.col("digest"))
    keys = ["tree", "block", *[f"up{k}" for k in range(LEVELS - 1, 0, -1)]]
    levels = []
    for k in range(LEVELS):
        slot = F.floor(F.col("pos") / fanout**k) % fanout
        parent = Window.partitionBy(*keys[:len(keys) - k])
        inside = inside.withColumns({f"slot{j}": F.max(F.when(slot == j, F.col("top"))).over(parent) for j in range(fanout)})
        if k == 0:
            inside = inside.withColumn("last", F.max("pos").over(Window.partitionBy("tree", "block")))
        # A tree that is down to one node at this level has reached its root.
        grows = (F.col("block") > 0) | (F.col("last") >= fanout**k)
        beside = [F.concat_ws("", *[F.when(there, F.col(f"slot{j}")) for j, there in enumerate(side)])
                  for side in ([slot > j for j in range(fanout)], [slot < j for j in range(fanout)])]
        inside = inside.withColumns({
            f"level{k}": F.when(grows, F.struct(beside[0].alias("before"), beside[1].alias("after"))),
            "top": F.when(grows, F.sha2(F.concat_ws("", *[f"slot{j}" for j in range(fanout)]), 256)).otherwise(F.col("top"))})
        levels.append(f"level{k}")
    return inside.select(*nodes.columns, "block", "top", F.array_compact(F.array(*levels)).alias("siblings"))


def _climb(nodes: DataFrame, fanout: int, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``nodes`` with what ``finish`` adds to the trees' roots (``tree, pos, digest``),
    and with the siblings on the way there before its own."""
    inside = _inside_blocks(nodes, fanout)
    blocks = reliable_checkpoint(inside.filter(F.col("pos") % fanout**LEVELS == 0).select(
        "tree", F.col("block").alias("pos"), F.col("top").alias("digest")))
    above = finish(blocks) if blocks.filter("pos > 0").isEmpty() else _climb(blocks, fanout, finish)
    above = above.drop("digest").withColumnsRenamed({"pos": "block", "siblings": "above"})
    return inside.join(above, ["tree", "block"]).withColumn("siblings", F.concat("siblings", "above")).drop("block", "top", "above")


def _with_root(subroots: DataFrame, fanout: int) -> DataFrame:
    """Joins the sources' roots into the table's root."""
    def finish(top: DataFrame) -> DataFrame:
        return top.withColumn("root", F.col("digest")).withColumn("siblings", F.array().cast(NO_SIBLINGS))

    numbered = ordinal(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("source_key"), "digest"), [F.col("source_key")])
    rooted = _climb(numbered.withColumn("pos", F.col("pos") - 1), fanout, finish)
    return rooted.select(F.col("source_key").alias("tree"), F.lit(0).cast("long").alias("pos"), F.col("digest").alias("subroot"),
                         F.col("digest"), "root", "siblings")


def _prove(leaves: DataFrame, fanout: int) -> DataFrame:
    """Adds ``subroot``, ``root`` and ``siblings`` to ``doc_id, source_key, leaf`` and other columns."""
    stored = reliable_checkpoint(leaves)
    numbered = ordinal(stored, [F.col("doc_id").asc_nulls_first(), F.col("leaf")], ["source_key"])
    nodes = numbered.withColumn("pos", F.col("pos") - 1).withColumnsRenamed({"source_key": "tree", "leaf": "digest"})
    return _climb(nodes, fanout, lambda top: _with_root(top, fanout)).withColumnRenamed("digest", "leaf").drop("tree", "pos")


def _leaves(docs: DataFrame) -> DataFrame:
    source = F.coalesce(F.concat(F.lit("1"), F.col("source")), F.lit("0"))  # null sources first, then by their bytes
    return docs.select("doc_id", source.alias("source_key"), leaf_digest(*FIELDS).alias("leaf"))


def build_manifest(docs: DataFrame, fanout: int = 3) -> DataFrame:
    """``doc_id, leaf, subroot, root, siblings`` of every document."""
    return _prove(_leaves(docs), fanout).select("doc_id", "leaf", "subroot", "root", "siblings")


def verify_documents(docs: DataFrame, presented: DataFrame, fanout: int = 3) -> DataFrame:
    """The manifest of ``docs``, and for each ``presented`` document of the
    same ``doc_id`` the root that it leads to (``folded_root``) and whether
    that is the manifest's (``verified``).

    Documents that nobody presents have a null root and aren't verified.
    """
    shown = presented.select(F.col("doc_id").alias("shown_id"), leaf_digest(*FIELDS).alias("shown"))
    leaves = _leaves(docs).join(shown, F.col("doc_id").eqNullSafe(F.col("shown_id")), "left").drop("shown_id")
    proved = _prove(leaves, fanout).withColumn("folded_root", folded_root(F.col("shown"), F.col("siblings")))
    return proved.select("doc_id", "leaf", "subroot", "root", "siblings", "folded_root",
                         F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"))
