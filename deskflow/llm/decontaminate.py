"""Documents that contain passages of benchmark items.

Fixed masks over a few words ignore some of the positions, so a passage is
still found when words of it were replaced.  The masked hashes of every
document position are looked up among those of the benchmark; around each hit
the item is laid over the document at that offset, and its best-matching
stretch or the whole item decides.  Items too short for a mask are looked up
word for word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 1: the word counts; 0: any word may stand there.
MASKS = ("1110111", "11011011", "1101100101", "111111")
# A stretch counts from so many matching words, or this part of a shorter item.
MATCHED_WORDS = 13
MATCHED_PART = 0.7
# A replaced word costs a stretch as much as so many matching words gain it.
MISMATCH = 1
# The benchmark is searched in parts of at most so many words; each part is broadcast.
PART_WORDS = 2_000_000
# Items are grouped into so many units to form the parts.
UNITS = 4096

WORD = re.compile(r"\w+")
OVERLAPS = "array<struct<item_id:bigint,first_word:int,last_word:int,matched:int>>"


class _Index:
    """Masked hashes of a benchmark part, sorted, with the places they come from."""

    def __init__(self, items: list[tuple[int, str]], masks: tuple[str, ...]):
        self.words: dict[str, int] = {}
        self.ids = np.array([i for i, _ in items], np.int64)
        gap = [0] * max(map(len, masks))
        numbers, self.starts, self.lengths = [], [], []
        for _, text in items:
            found = [self.words.setdefault(w, len(self.words) + 1) for w in WORD.findall(text.lower())]
            self.starts.append(len(numbers))
            self.lengths.append(len(found))
            numbers += found + gap
        self.numbers = np.array(numbers, np.int64)
        self.item = np.repeat(np.arange(len(items)), np.array(self.lengths, int) + len(gap))
        self.factors = np.random.default_rng(1).integers(1, 1 << 63, max(map(len, masks)), np.uint64) | np.uint64(1)
        self.seeds = []
        for mask in masks:
            places = np.flatnonzero(np.frombuffer(mask.encode(), np.uint8) == ord("1"))
            at, hashes = self.masked(self.numbers, places, len(mask))
            order = np.argsort(hashes, kind="stable")
            self.seeds.append((places, len(mask), hashes[order], at[order]))
        starts, lengths = np.array(self.starts, int), np.array(self.lengths, int)
        for length in np.unique(lengths[(lengths > 0) & (lengths < min(map(len, masks)))]):
            places = np.arange(length)
            at, hashes = self.masked(self.numbers, places, length)
            whole = np.isin(at, starts[lengths == length])
            order = np.argsort(hashes[whole], kind="stable")
            self.seeds.append((places, int(length), hashes[whole][order], at[whole][order]))

    def masked(self, numbers: np.ndarray, places: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions whose counted words all occur in the benchmark, and their hashes."""
        n = max(0, len(numbers) - span + 1)
        known = numbers > 0
        at = np.flatnonzero(np.logical_and.reduce([known[p:p + n] for p in places]))
        hashes = np.zeros(len(at), np.uint64)
        for p in places:
            hashes = (hashes ^ (hashes >> np.uint64(29))) * self.factors[0] + numbers[at + p].astype(np.uint64) * self.factors[p]
        return at, hashes

    def overlaps(self, text: str) -> list[tuple[int, int, int, int]]:
        numbers = np.fromiter(map(self.words.get, WORD.findall(text.lower()), repeat(0)), np.int64)
        offsets = []
        for places, span, hashes, sources in self.seeds:
            at, own = self.masked(numbers, places, span)
            first, last = np.searchsorted(hashes, own), np.searchsorted(hashes, own, side="right")
            n = last - first
            if n.any():
                source = sources[np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())]
                offsets.append(np.stack([self.item[source], np.repeat(at, n) - source], axis=1))
        found = []
        for item, offset in np.unique(np.concatenate(offsets), axis=0) if offsets else ():
            start, length = self.starts[item], self.lengths[item]
            low, high = max(0, start + offset), min(len(numbers), start + length + offset)
            same = numbers[low:high] == self.numbers[low - offset:high - offset]
            score = np.concatenate([[0], np.cumsum(np.where(same, 1, -MISMATCH))])
            end = int(np.argmax(score - np.minimum.accumulate(score)))
            begin = int(np.argmin(score[:end + 1]))
            matched = int(same[begin:end].sum())
            if matched < MATCHED_PART * length <= same.sum():
                begin, end = int(same.argmax()), len(same) - int(same[::-1].argmax())
                matched = int(same.sum())
            if matched >= min(MATCHED_WORDS, MATCHED_PART * length):
                found.append((int(self.ids[item]), int(low) + begin, int(low) + end - 1, matched))
        return found


def benchmark_overlaps(text: Column, benchmark: DataFrame, item_text: str = "text", item_key: str = "item_id",
                       masks: tuple[str, ...] = MASKS) -> Column:
    """The stretches of ``text`` that overlap a benchmark item: item, first and
    last word (from 0) and matching words.

    Words are runs of letters, digits and ``_`` in lower case.  Items without
    words or without an id can show no overlap; those shorter than the shortest
    mask overlap wherever all their words stand in a row.  The benchmark's words are counted first; one that is too large for a single
    broadcast is searched part by part.
    """
    items = benchmark.filter(F.col(item_key).isNotNull() & F.col(item_text).isNotNull()).select(
        F.col(item_key).cast("bigint").alias("item_id"), F.col(item_text).alias("text"))
    unit = F.pmod(F.xxhash64("item_id", "text"), F.lit(UNITS)).cast("int")
    words = items.groupBy(unit.alias("unit")).agg(F.sum(F.regexp_count("text", F.lit(r"\w+"))).alias("n")).collect()
    parts: list[list[int]] = [[]]
    held = 0
    for u, n in sorted(words):
        if parts[-1] and held + n > PART_WORDS:
            parts.append([])
            held = 0
        parts[-1].append(u)
        held += n
    spark = benchmark.sparkSession
    found = []
    for units in parts:
        rows = items.filter(unit.isin(units)).distinct().collect() if units else []
        found.append(_search(text, spark.sparkContext.broadcast([tuple(r) for r in rows]), masks))
    return F.flatten(F.array(*found))


def _search(text: Column, part, masks: tuple[str, ...]) -> Column:
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = _Index(part.value, masks)
        for texts in batches:
            yield pd.Series([[dict(zip(("item_id", "first_word", "last_word", "matched"), o)) for o in index.overlaps(t)]
                             if t else [] for t in texts], dtype=object)

    return F.pandas_udf(search, OVERLAPS)(text)


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document and overlapping stretch; clean documents have none."""
    found = docs.select(F.col(key), benchmark_overlaps(F.col(text), benchmark).alias("overlaps"))
    return found.select(key, F.explode("overlaps").alias("o")).select(key, "o.*")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the documents that overlap the benchmark."""
    return docs.filter(F.size(benchmark_overlaps(F.col(text), benchmark)) == 0)
