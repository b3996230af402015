"""Nearest vectors by inner product, by counting collisions on projections.

Vectors are projected onto random directions, and each direction keeps them
sorted.  Around a query's own projection a window is opened in every
direction and widened step by step; vectors that fall into the windows of
enough directions are candidates, and their inner products are computed
exactly.  Rows are searched block by block, each block by every query, so
no index has to fit in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Least number of directions; they come in orthogonal sets, one for every coordinate.
DIRECTIONS = 64
# Part of the directions in which a candidate must collide with the query.
COLLISIONS = 0.85
# Candidates verified per wanted neighbour and, at least, as part of a block.
PER_NEIGHBOUR, PART = 15, 0.045
# The first window, as part of the range that holds half the projections, and
# the factor by which windows widen until a block yields enough candidates.
START, WIDEN = 1.3, 1.08
BLOCK_ROWS = 8192


class _Block:
    """One block of fewer than 65536 vectors with its sorted projections."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, lines: np.ndarray, longest: float):
        self.ids, self.vectors = ids, vectors
        # One more coordinate gives all vectors the same length, so that the
        # nearest in this space have the largest inner products.
        rest = np.sqrt(np.maximum(0, longest ** 2 - (vectors ** 2).sum(axis=1)))
        projected = (np.column_stack([vectors, rest]) @ lines.T).T
        order = np.argsort(projected, axis=1)
        self.sorted = np.take_along_axis(projected, order, axis=1)
        # Where each vector stands in each sorted array.
        self.places = np.empty(order.shape, np.uint16)
        np.put_along_axis(self.places, order, np.arange(len(ids), dtype=np.uint16)[None], axis=1)
        n = len(ids)
        self.start = max(1e-9, START * float(np.median(self.sorted[:, 3 * n // 4] - self.sorted[:, n // 4])))

    def nearest(self, query: np.ndarray, projected: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        n = len(self.ids)
        wanted, need = min(n, max(PER_NEIGHBOUR * k, int(PART * n))), int(COLLISIONS * len(self.places))
        reach = self.start
        while True:
            windows = np.array([np.searchsorted(values, (at - reach, at + reach)) for values, at in zip(self.sorted, projected)])
            first, size = windows[:, :1].astype(np.uint16), (windows[:, 1:] - windows[:, :1])
            # Unsigned differences wrap around, so one comparison tests both ends of a window.
            collisions = (self.places - first < size.astype(np.uint16)).sum(axis=0, dtype=np.uint16)
            found = np.flatnonzero(collisions >= need)
            if len(found) >= wanted or (size == n).all():
                break
            reach *= WIDEN
        found = found[self.ids[found] != own]
        # Summed row by row, so that equal vectors get equal scores anywhere.
        scores = (self.vectors[found] * query).sum(axis=1)
        best = np.lexsort((self.ids[found], -scores))[:k]
        return self.ids[found[best]], scores[best]


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, not zero, all parts finite."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(whole & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, directions: int = DIRECTIONS, seed: int = 5,
                    key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row of ``queries`` its ``k``
    rows of ``vectors`` with the largest inner product, ties to the smaller id.

    A query never finds its own id.  Null, zero and non-finite vectors, rows
    without an id and vectors whose length differs from the usual take no part.  Rows that
    repeat an id count once.
    """
    def clean(rows: DataFrame) -> DataFrame:
        return rows.filter(usable(F.col(vector)) & F.col(key).isNotNull()).select(
            F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("vector"))

    rows, asked = clean(vectors), clean(queries)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    facts = rows.agg(F.mode(F.size("vector"), deterministic=True), F.max(norm), F.count("*")).first()
    size, longest, n = facts
    if not n:
        size, longest = 1, 1.0
    rows, asked = rows.filter(F.size("vector") == size), asked.filter(F.size("vector") == size)
    generator = np.random.default_rng(seed)
    lines = np.concatenate([np.linalg.qr(generator.standard_normal((size + 1, size + 1)))[0] for _ in range(-(-directions // (size + 1)))])
    blocks = max(1, -(-n // BLOCK_ROWS))
    # A block's own rows come first in its stream, then every query.
    stored = rows.dropDuplicates(["id"]).select(
        F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("asks"), "id", "vector")
    asking = asked.dropDuplicates(["id"]).select(
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("asks"), "id", "vector")
    longest = float(longest or 1.0)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, index = None, [], None
        for batch in batches:
            number, asks, ids = (batch.column(c).to_numpy(zero_copy_only=False) for c in range(3))
            parts = batch.column(3).flatten().to_numpy().reshape(-1, size)
            cuts = np.flatnonzero((number[1:] != number[:-1]) | (asks[1:] != asks[:-1])) + 1
            for s, e in zip([0, *cuts], [*cuts, len(ids)]):
                if number[s] != current:
                    current, held, index = number[s], [], None
                if not asks[s]:
                    held.append((ids[s:e], parts[s:e]))
                    continue
                if index is None and held:
                    index = _Block(*map(np.concatenate, zip(*held)), lines, longest)
                if index:
                    yield answers(index, ids[s:e], parts[s:e])

    def answers(index: _Block, ids: np.ndarray, asked: np.ndarray) -> pa.RecordBatch:
        # A query's length changes no order, so it takes the common one.
        scaled = asked * (longest / np.linalg.norm(asked, axis=1, keepdims=True))
        found = [index.nearest(q, p, i, k) for i, q, p in zip(ids, asked, scaled @ lines[:, :size].T)]
        near, scores = map(np.concatenate, zip(*found))
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(ids, [len(x) for x, _ in found])), pa.array(near), pa.array(scores)],
            ["query_id", "vec_id", "score"])

    found = stored.union(asking).repartition("block").sortWithinPartitions("block", "asks").mapInArrow(
        search, "query_id bigint, vec_id bigint, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
