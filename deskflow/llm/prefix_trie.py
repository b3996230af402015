"""Conversations as a prefix trie, so that shared openings are stored and counted once.

Each distinct sequence of first turns is a node; the textless root stands for
all conversations.  A node's name is a digest of its turns that can be worked
out in parts (every turn is hashed with its position and the hashes are
XORed), so a very long conversation isn't one task's work.

Totals over subtrees come from parallel tree contraction.  Every round rakes
the leaves into their parents and compresses unary chains by splicing out
nodes between their neighbours; what a spliced node lies above is noted on the
link.  A trie of any depth is gone after a logarithmic number of rounds of
joins, and going back through them gives each spliced node its total.

Defined results: turns are ordered by ``turn`` with null first, ties by role
and text; null roles and texts count as empty; rows without ``conv_id`` belong
to no conversation and take no part; an empty table has no nodes; other
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskflow.functions.ordering import ordinal
from deskflow.session import run_on_executors, written_copy

RUN = 1024                     # turns whose digests one window adds up
ROOT = "0" * 30
TOTALS = ["leaves", "saved"]   # what is summed over subtrees


@dataclass
class Trie:
    nodes: DataFrame    # node, parent, conv_id (smallest member), depth, n_bytes (of the last text), n_convs, n_children
    ends: DataFrame     # conv_id, node: where each conversation ends


def _halves(digest: Column) -> list[Column]:
    """Two 60-bit numbers of a hexadecimal digest."""
    return [F.conv(F.substring(digest, start, 15), 16, 10).cast("long") for start in (1, 16)]


def _name(high: str, low: str) -> Column:
    return F.concat(*[F.lpad(F.lower(F.hex(half)), 15, "0") for half in (high, low)])


def _prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, node, parent, n_bytes``: the node each turn leads to."""
    role, text = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text")]
    spoken = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    rows = turns.filter("conv_id IS NOT NULL").select("conv_id", "turn", role.alias("role"), spoken.alias("spoken"),
                                                      F.octet_length(text).cast("long").alias("n_bytes"))
    placed = ordinal(rows, [F.col("turn").asc_nulls_first(), F.col("role"), F.col("spoken")], ["conv_id"], "depth")
    high, low = _halves(F.sha2(F.concat(F.col("depth").cast("string"), F.lit(":"), F.col("spoken")), 256))
    hashed = placed.select("conv_id", "depth", "n_bytes", high.alias("high"), low.alias("low"), F.floor(F.col("depth") / RUN).alias("run"))
    runs = hashed.groupBy("conv_id", "run").agg(F.bit_xor("high").alias("high_before"), F.bit_xor("low").alias("low_before"))
    earlier = Window.partitionBy("conv_id").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumns({c: F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)) for c in ("high_before", "low_before")})
    so_far = Window.partitionBy("conv_id", "run").orderBy("depth")
    sums = hashed.withColumns({f"{c}_sum": F.bit_xor(c).over(so_far) for c in ("high", "low")}).join(runs, ["conv_id", "run"])
    for c in ("high", "low"):
        sums = sums.withColumn(f"{c}_sum", F.col(f"{c}_sum").bitwiseXOR(F.col(f"{c}_before"))).withColumn(
            f"{c}_parent", F.col(f"{c}_sum").bitwiseXOR(F.col(c)))
    return sums.select("conv_id", "depth", _name("high_sum", "low_sum").alias("node"), _name("high_parent", "low_parent").alias("parent"), "n_bytes")


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of ``turns`` (``conv_id, turn, role, text``).  Conversations
    without a turn end at the root if ``conversations`` lists their ``conv_id``."""
    steps = written_copy(_prefixes(turns), "trie-turns")
    known = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    everyone = known.filter("conv_id IS NOT NULL").distinct()
    last = steps.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    ends = everyone.join(last, "conv_id", "left").select("conv_id", F.coalesce("node", F.lit(ROOT)).alias("node"))
    nodes = steps.groupBy("node").agg(F.first("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
                                      F.first("n_bytes").alias("n_bytes"), F.count("*").alias("n_convs"))
    root = everyone.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).filter("n_convs > 0").select(
        F.lit(ROOT).alias("node"), F.lit(None).cast("string").alias("parent"), "conv_id", F.lit(0).cast("long").alias("depth"),
        F.lit(0).cast("long").alias("n_bytes"), "n_convs")
    children = steps.select("node", "parent").distinct().groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.unionByName(root).join(children, "node", "left").fillna(0, ["n_children"])
    return Trie(written_copy(nodes, "trie-nodes"), ends)


def _contract(tree: DataFrame) -> DataFrame:
    """One round: every node of ``tree`` with its ``fate``: raked (its totals
    are final), spliced (``heir`` has the rest of them) or kept."""
    raked = F.col("kids") == 0
    gains = tree.groupBy(F.col("parent").alias("node")).agg(
        F.count_if(raked).alias("gone"), F.max(F.when(~raked, F.col("node"))).alias("heir"),
        *[F.sum(F.when(raked, F.col(c) + F.col(f"{c}_above"))).alias(f"{c}_gain") for c in TOTALS])
    left = tree.join(gains, "node", "left").withColumn("leaf", raked).withColumn("kids", F.col("kids") - F.coalesce("gone", F.lit(0)))
    left = left.withColumns({c: F.col(c) + F.coalesce(f"{c}_gain", F.lit(0)) for c in TOTALS}).select(*tree.columns, "leaf", "heir")
    left = written_copy(left, "trie-raked")  # read four times below
    # Of a chain, the nodes go whose depth has fewer factors of two than their neighbours': half of it at once.
    unary = left.filter("kids = 1 AND NOT leaf AND parent IS NOT NULL").select(
        "node", "heir", F.struct(F.col("depth").bitwiseAND(-F.col("depth")), F.xxhash64("node"), "node").alias("rank"))
    below = unary.select(F.col("node").alias("heir"), F.col("rank").alias("rank_below"))
    above = unary.select(F.col("heir").alias("node"), F.col("rank").alias("rank_above"))
    spliced = unary.join(below, "heir", "left").join(above, "node", "left").filter(
        "(rank_below IS NULL OR rank < rank_below) AND (rank_above IS NULL OR rank < rank_above)").select("node", F.lit(True).alias("spliced"))
    return left.join(spliced, "node", "left").withColumn(
        "fate", F.when(F.col("leaf"), "raked").when(F.col("spliced"), "spliced").otherwise("kept")).drop("leaf", "spliced")


def _after(judged: DataFrame, columns: list[str]) -> DataFrame:
    """The kept nodes, those below a spliced one linked to its parent."""
    spliced = judged.filter("fate = 'spliced'").select(F.col("heir").alias("node"), F.col("parent").alias("new_parent"), *[
        (F.col(c) + F.col(f"{c}_above")).alias(f"{c}_more") for c in TOTALS])
    kept = judged.filter("fate <> 'spliced'").select(*columns, "fate").join(spliced, "node", "left")
    return kept.withColumn("parent", F.coalesce("new_parent", "parent")).withColumns(
        {f"{c}_above": F.col(f"{c}_above") + F.coalesce(f"{c}_more", F.lit(0)) for c in TOTALS}).filter("fate = 'kept'").select(*columns)


def subtree_totals(nodes: DataFrame) -> DataFrame:
    """``node, n_leaves, saved_tokens`` of a trie's nodes: the childless nodes of
    each subtree, and the bytes that sharing saves in it (each node's last
    text once for every conversation but one)."""
    tree = nodes.select("node", "parent", "depth", F.col("n_children").alias("kids"), (F.col("n_children") == 0).cast("long").alias("leaves"),
                        ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved"), *[F.lit(0).cast("long").alias(f"{c}_above") for c in TOTALS])
    columns, rounds = tree.columns, []
    while not rounds or not rounds[-1].filter("fate <> 'raked'").isEmpty():
        rounds.append(written_copy(_contract(_after(rounds[-1], columns) if rounds else tree), "trie-round"))

    above = [f"{c}_above" for c in TOTALS]

    def expand(known: DataFrame, judged: DataFrame) -> DataFrame:
        """Totals of one round's nodes from those of the nodes that outlived it.
        A spliced node's heir took over what lies between the two and above."""
        source = judged.withColumn("source", F.when(F.col("fate") == "kept", F.col("node")).when(F.col("fate") == "spliced", F.col("heir")))
        later = known.select(F.col("node").alias("source"), *[F.col(c).alias(f"{c}_later") for c in [*TOTALS, *above]])
        return written_copy(source.join(later, "source", "left").select("node", *above, *[
            F.when(F.col("fate") == "raked", F.col(c)).when(F.col("fate") == "kept", F.col(f"{c}_later"))
            .otherwise(F.col(f"{c}_later") + F.col(f"{c}_above_later") - F.col(f"{c}_above")).alias(c) for c in TOTALS]), "trie-totals")

    totals = reduce(expand, reversed(rounds[:-1]), rounds[-1].select("node", *above, *TOTALS))
    return totals.select("node", F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"))


def _digest_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per node over its sorted conversations, never holding their list."""
    node, digest = None, None
    for batch in batches:
        done = []
        for name, conv_id in zip(batch["node"].to_pylist(), batch["conv_id"].to_pylist()):
            if name != node:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = name, hashlib.sha256(str(conv_id).encode())
            else:
                digest.update(f",{conv_id}".encode())
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in (zip(*done) if done else ([], []))], ["node", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def ends_digests(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256``: a digest of the ids of the conversations that end at each node, ascending and comma-joined."""
    return ends.select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(
        _digest_lists, "node string, ends_sha256 string")


run_on_executors(__name__)
