"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

Fingerprints within a few bits of each other are linked, and linked
fingerprints form a group.  The search is exact and split over shards:

* A pair that differs in at most ``d`` bits agrees wholly on one of ``d + 1``
  bands of the fingerprint, so each fingerprint joins one shard per band.
  Whole 64-bit distances to any vantage point crowd around 32, and almost
  every fingerprint would overlap every boundary there; bands avoid that.
* A shard above the size of a leaf is cut into rings by Hamming distance to
  its vantage point.  By the triangle inequality a pair lies in the same ring
  or in neighbouring ones, so only those are searched together.
* Within a leaf, a vantage-point tree prunes every branch that the triangle
  inequality rules out.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskflow.llm.components import connected_components
from deskflow.session import reliable_checkpoint

SHINGLE_WORDS = 3
MAX_BITS = 3
SHARD_LEAF = 2048
TREE_LEAF = 64


def fingerprint_bytes(text: bytes | None, shingle: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a UTF-8 text, as a signed integer: a bit is
    set if more than half of the text's shingle hashes have it."""
    words = (text or b"").lower().split()  # bytes: A-Z and ASCII white space only
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(shingle))) if len(words) > shingle else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(42)), np.uint64)
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 255):  # so many rows fit a sum of bytes
        bits = np.unpackbits(hashes[k:k + 255].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint8)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint_bytes(t, shingle) for t in texts], dtype="int64")

    return F.pandas_udf(of_texts, "bigint")(text.cast("binary"))


def tree_pairs(points: np.ndarray, queries: np.ndarray, bits: int,
               p: np.ndarray | None = None, q: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs of a query and a point (unsigned) within ``bits``
    of each other.

    Each call is a node of a vantage-point tree: points are parted at the
    median distance to the first one, and queries follow into a half only if
    their own distance leaves a partner there possible.
    """
    p = np.arange(len(points)) if p is None else p
    q = np.arange(len(queries)) if q is None else q
    if not len(p) or not len(q):
        return
    near = np.bitwise_count(points[p] ^ points[p[0]])
    middle = np.median(near)
    if len(p) <= TREE_LEAF or near.max() <= middle:
        step = max(1, (1 << 20) // len(p))
        for k in range(0, len(q), step):
            i, j = np.nonzero(np.bitwise_count(queries[q[k:k + step], None] ^ points[p]) <= bits)
            yield q[k + i], p[j]
        return
    reach = np.bitwise_count(queries[q] ^ points[p[0]]).astype(int)
    yield from tree_pairs(points, queries, bits, p[near <= middle], q[reach - bits <= middle])
    yield from tree_pairs(points, queries, bits, p[near > middle], q[reach + bits > middle])


def leaf_links(points: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join each group of a leaf to its first member: at most one
    per point, however many pairs the group has."""
    a, b = map(np.concatenate, zip(*tree_pairs(points, points, bits)))
    root = np.arange(len(points))
    while True:
        before = root.copy()
        np.minimum.at(root, a, root[b])
        root = root[root]
        if (root == before).all():
            linked = np.flatnonzero(root != np.arange(len(points)))
            return points[linked], points[root[linked]]


def fingerprint_links(prints: DataFrame, bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` that connect all pairs of distinct ``fingerprint`` values
    within ``bits`` of each other, directly or through others."""
    edge = [64 * k // (bits + 1) for k in range(bits + 2)]
    band = lambda k: F.shiftleft(F.shiftrightunsigned("fingerprint", edge[k]).bitwiseAND(
        F.lit((1 << edge[k + 1] - edge[k]) - 1)), 6) + k
    banded = prints.select("fingerprint", F.explode(F.array(*map(band, range(bits + 1)))).alias("shard"))
    shards = banded.groupBy("shard").agg(F.count("*").alias("n"), F.min("fingerprint").alias("vantage")).filter("n > 1")
    sized = banded.join(shards, "shard")
    ring = F.floor(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("vantage"))) / (bits + 1)).cast("int")
    # Slots part a large shard by ring and, within a ring, by hash; every
    # two slots in the same or neighbouring rings are searched as one leaf.
    slots = sized.withColumn("parts", F.ceil(F.col("n") / SHARD_LEAF).cast("int")).withColumn(
        "ring", F.when(F.col("parts") > 1, ring).otherwise(0)).withColumn(
        "slot", F.col("ring") * F.col("parts") + F.pmod(F.hash("fingerprint"), F.col("parts")))
    other = F.explode(F.when(F.col("parts") == 1, F.array("slot")).otherwise(F.sequence(
        F.greatest(F.lit(0), (F.col("ring") - 1) * F.col("parts")), (F.col("ring") + 2) * F.col("parts") - 1)))
    leaves = slots.withColumn("other", other).select(
        "shard", F.least("slot", "other").alias("first"), F.greatest("slot", "other").alias("second"), "fingerprint")
    leaf = ["shard", "first", "second"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = [batch.column(k).to_numpy() for k in range(3)] + [batch.column(3).to_numpy().view(np.uint64)]
            rest = rows if rest is None else [np.concatenate(x) for x in zip(rest, rows)]
            last = np.logical_or.reduce([x[1:] != x[:-1] for x in rest[:3]])
            cuts = np.flatnonzero(last) + 1
            if len(cuts):
                yield links(rest[3][:cuts[-1]], cuts)
                rest = [x[cuts[-1]:] for x in rest]
        if rest is not None:
            yield links(rest[3], np.array([len(rest[3])]))

    def links(points: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
        found = [leaf_links(points[s:e], bits) for s, e in zip([0, *ends[:-1]], ends) if e - s > 1]
        a, b = map(np.concatenate, zip(*found)) if found else (np.zeros(0, np.uint64),) * 2
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return leaves.repartition(*leaf).sortWithinPartitions(*leaf).mapInArrow(search, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, bits: int = MAX_BITS,
                    text: str = "text", key: str = "doc_id") -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links of at most
    ``bits`` differing bits.  Texts without words (null included) have the
    fingerprint zero and are linked like any other.  Rows without an id take
    part and get their group's id; it is null if no member has one.
    """
    prints = reliable_checkpoint(docs.select(F.col(key).alias("doc_id"), fingerprint(F.col(text), shingle).alias("fingerprint")))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), bits))
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(named, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, shingle: int = SHINGLE_WORDS, bits: int = MAX_BITS,
             text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` without near-duplicates: of each group the smallest id stays,
    of exactly repeated rows one.  Documents without an id all stay, unless
    they repeat."""
    copies = near_duplicates(docs, shingle, bits, text, key).filter("doc_id <> component_id").select(
        F.col("doc_id").alias("__copy")).distinct()
    left = docs.join(copies, F.col(key) == F.col("__copy"), "left_anti")
    same = "__row_hash"
    return left.withColumn(same, F.xxhash64(key, text)).withColumn(
        "__repeat", F.row_number().over(Window.partitionBy(key, same).orderBy(key))).filter("__repeat = 1").drop(same, "__repeat")
