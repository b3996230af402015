"""Removing long passages that an earlier text already holds.

A byte goes if it lies in a stretch of ``LENGTH`` bytes that also starts
earlier: in a document with a smaller id, or before it in its own.

The search keeps sorted arrays of suffixes.  Every batch of texts becomes one;
a new array joins a family of levels, equal-sized levels merge, and suffixes
that begin alike meet when their levels do: the later one is a match, the
earlier one stays.  The family is dealt over the cluster by how suffixes
begin, and batches report their own matches first, so a passage that most
documents hold reaches a task once per batch.

Not every suffix is kept.  Each stretch has one anchor, the ``GRAM`` bytes in
it whose hash is least, so neighbouring stretches share it and form a run; one
suffix stands for a run.  Where two different runs agree around their anchor,
some of their stretches may agree, and these are looked up one by one in a
second family.  That loses nothing.  Suffixes are ordered by 96 bits of
hashes of the bytes that matter, not by the bytes.

Defined results: null texts are empty; texts shorter than ``LENGTH`` stay
whole; rows with equal, missing or non-numeric ids are taken in the order of
``doc_id`` (null first) and text; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskflow.functions.ordering import ordinal
from deskflow.session import reliable_checkpoint, run_on_executors

LENGTH = 100
GRAM = 16
HALF = (LENGTH - GRAM) // 2    # a stretch reaches at least this far to one side of its anchor
BLOCK = 1 << 20                # bytes hashed at a time; positions in a block take 20 bits
HELD = 1 << 20                 # suffixes that a task gathers into one batch
PLACE = [("doc", "<i8"), ("start", "<u4")]
STRETCH = np.dtype([("more", "<u4"), ("text", "<u8"), *PLACE])
RUN = np.dtype([*STRETCH.descr, ("left", "<u4"), ("right", "<u4"), ("anchor", "u1"), ("last", "u1")])
SPAN = np.dtype([*PLACE, ("stop", "<u4")])
FOUND = "doc long, start long, stop long, unsure boolean"
POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _mixed(h: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over all bits."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    return h ^ (h >> np.uint64(31))


def _powers(base: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64, made once per task."""
    if base not in POWERS:
        POWERS[base] = tuple(np.cumprod(np.append(np.ones(1, np.uint64), np.full(BLOCK + LENGTH + 1, b, np.uint64)))
                             for b in (base, pow(base, -1, 1 << 64)))
    return POWERS[base]


def _hasher(data: np.ndarray, base: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes stretches ``[start, stop)`` of ``data`` by one running sum."""
    up, down = _powers(base)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(base))[data] * up[:len(data)], out=sums[1:])
    return lambda start, stop: _mixed((sums[stop] - sums[start]) * down[start])


BASE, SECOND = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values, span = np.minimum(values[:-step], values[step:]), span + step
    return values


def _bytes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a batch in one array, and where each begins and the last ends."""
    texts = batch["text"].cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), bounds


def _runs(data: np.ndarray, bounds: np.ndarray, docs: np.ndarray, low: int) -> np.ndarray:
    """The runs of the stretches that start in the block from ``low`` on."""
    piece = data[low:min(low + BLOCK + LENGTH - 1, bounds[-1])]
    count = len(piece) - LENGTH + 1
    if count <= 0:
        return np.zeros(0, RUN)
    hashed = _hasher(piece, BASE)
    places = np.arange(len(piece) - GRAM + 1)
    grams = hashed(places, places + GRAM)
    least = _least((grams & ~np.uint64(2 * BLOCK - 1)) | places.astype(np.uint64), LENGTH - GRAM + 1)
    anchors = (least & np.uint64(2 * BLOCK - 1)).astype(np.int64)
    breaks = np.concatenate([[0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, bounds - low, bounds - low - LENGTH + 1])
    first = np.unique(breaks[(breaks >= 0) & (breaks < count)])
    last = np.append(first[1:], count) - 1
    owner = np.searchsorted(bounds, first + low, "right") - 1
    inside = first + low + LENGTH <= bounds[owner + 1]
    first, last, owner = first[inside], last[inside], owner[inside]
    anchor = anchors[first]
    runs = np.zeros(len(first), RUN)
    runs["text"], runs["more"] = hashed(first, last + LENGTH), grams[anchor] >> np.uint64(32)
    runs["doc"], runs["start"] = docs[owner], first + low - bounds[owner]
    runs["anchor"], runs["last"] = anchor - first, last - first
    # What a stretch of this run must have in common with one of another run; the run's own hash where it has no such stretch.
    runs["left"] = np.where(first <= anchor - HALF, hashed(np.maximum(anchor - HALF, 0), anchor + GRAM), runs["text"]).astype(np.uint32)
    runs["right"] = np.where(last > anchor - HALF, hashed(anchor, np.minimum(anchor + GRAM + HALF, len(piece))), runs["text"]).astype(np.uint32)
    return runs


def _spans(found: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    """What matches cover, neighbours joined."""
    spans = np.zeros(len(found), SPAN)
    spans["doc"], spans["start"], spans["stop"] = found["doc"], found["start"], found["start"] + np.asarray(length).astype(np.uint32)
    return _joined(spans)


def _joined(spans: np.ndarray) -> np.ndarray:
    """``spans`` in order, with those that touch or overlap made one."""
    if not len(spans):
        return spans
    spans = spans[np.lexsort((spans["start"], spans["doc"]))]
    rank = np.cumsum(np.append(0, spans["doc"][1:] != spans["doc"][:-1])).astype(np.int64) << 32
    reach = np.maximum.accumulate(rank + spans["stop"])
    heads = np.flatnonzero(np.append(True, rank[1:] + spans["start"][1:] > reach[:-1]))
    joined = spans[heads]
    joined["stop"] = (reach - rank)[np.append(heads[1:], len(spans)) - 1]
    return joined


def _covered(found: np.ndarray) -> np.ndarray:
    return _spans(found, found["last"].astype(np.int64) + LENGTH if "last" in found.dtype.names else LENGTH)


class _Levels:
    """Sorted suffix arrays of falling size, each suffix of a kind held once."""

    def __init__(self):
        self.levels: list[np.ndarray] = []
        self.found: list[np.ndarray] = []

    def _meet(self, suffixes: np.ndarray) -> np.ndarray:
        """Sorts suffixes; of equal ones the earliest stays, the others are matches."""
        order = np.argsort(suffixes["text"], kind="stable")
        same = np.diff(suffixes["text"][order]) == 0
        if same.any():   # only suffixes that have an equal need the full order
            tied = np.append(same, False) | np.append(False, same)
            few = suffixes[order[tied]]
            order[tied] = order[tied][np.lexsort((few["start"], few["doc"], few["more"], few["text"]))]
        suffixes = suffixes[order]
        again = np.append(False, same & (suffixes["more"][1:] == suffixes["more"][:-1])) if len(suffixes) else np.zeros(0, bool)
        self.found.append(_covered(suffixes[again]))
        return suffixes[~again]

    def add(self, batch: np.ndarray) -> None:
        batch = self._meet(batch)
        while self.levels and len(self.levels[-1]) <= len(batch):
            batch = self._meet(np.concatenate([self.levels.pop(), batch]))
        self.levels.append(batch)

    def finish(self, kind: np.dtype) -> np.ndarray:
        """Merges what is left into one array."""
        while len(self.levels) > 1:
            self.levels.append(self._meet(np.concatenate([self.levels.pop(), self.levels.pop()])))
        return self.levels[0] if self.levels else np.zeros(0, kind)


def _packed(array: np.ndarray) -> bytes:
    """First bytes of all records, then all second bytes and so on: high bytes of ids and places
    and, in sorted arrays, of hashes are mostly equal, so this way the shuffle compresses them."""
    return array.view(np.uint8).reshape(len(array), array.itemsize).T.tobytes()


def _unpacked(data: pa.Buffer, kind: np.dtype) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(kind.itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _dealt(suffixes: list[np.ndarray], parts: int, kind: np.dtype) -> pa.RecordBatch:
    """A batch's suffix array cut into ``parts`` by how suffixes begin, with its own matches beside."""
    own = _Levels()
    array = own._meet(np.concatenate(suffixes) if suffixes else np.zeros(0, kind))
    part = array["more"] % parts
    array, edges = array[np.argsort(part, kind="stable")], np.append(0, np.cumsum(np.bincount(part, minlength=parts)))
    found = _joined(np.concatenate(own.found))
    shares = np.linspace(0, len(found), parts + 1).astype(int)
    return pa.RecordBatch.from_arrays([
        pa.array(np.arange(parts, dtype=np.int32)), pa.array([_packed(array[a:b]) for a, b in zip(edges, edges[1:])], pa.binary()),
        pa.array([found[a:b].tobytes() for a, b in zip(shares, shares[1:])], pa.binary())], ["part", "suffixes", "found"])


def _deal(batches: Iterator[np.ndarray], parts: int, kind: np.dtype) -> Iterator[pa.RecordBatch]:
    held: list[np.ndarray] = []
    for suffixes in batches:
        held.append(suffixes)
        if sum(map(len, held)) >= HELD:
            yield _dealt(held, parts, kind)
            held = []
    if held:
        yield _dealt(held, parts, kind)


def _found(spans: np.ndarray, unsure: bool) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(spans[c].astype(np.int64)) for c in ("doc", "start", "stop")]
                                      + [pa.array(np.full(len(spans), unsure))], ["doc", "start", "stop", "unsure"])


def _unsure(runs: np.ndarray) -> np.ndarray:
    """Where stretches start that another run may hold: different runs agree on one side of their anchor."""
    places = []
    for side in ("left", "right"):
        key = runs["more"].astype(np.uint64) << np.uint64(32) | runs[side]
        order = np.argsort(key, kind="stable")
        same = np.diff(key[order]) == 0
        some = runs[order[np.append(same, False) | np.append(False, same)]] if len(runs) else runs
        turn = np.clip(some["anchor"].astype(np.int64) - HALF + 1, 0, some["last"].astype(np.int64) + 1)
        spans = np.zeros(len(some), SPAN)
        spans["doc"], spans["start"] = some["doc"], some["start"] + (0 if side == "left" else turn)
        spans["stop"] = some["start"] + (turn if side == "left" else some["last"].astype(np.int64) + 1)
        places.append(spans[spans["start"] < spans["stop"]])
    return _joined(np.concatenate(places))


def _match(kind: np.dtype) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = _Levels()
        for batch in batches:
            for suffixes, found in zip(batch["suffixes"], batch["found"]):
                levels.add(_unpacked(suffixes.as_buffer(), kind))
                levels.found.append(np.frombuffer(found.as_buffer(), SPAN))
        rest = levels.finish(kind)
        if levels.found:
            yield _found(_joined(np.concatenate(levels.found)), False)
        if kind == RUN:
            yield _found(_unsure(rest), True)
    return match


def _family(texts: DataFrame, suffixes_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]], kind: np.dtype) -> DataFrame:
    """Matches (``doc, start, stop``) among the suffixes of all texts."""
    parts = 4 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _deal((suffixes for batch in batches for suffixes in suffixes_of(batch)), parts, kind)

    return texts.mapInArrow(deal, "part int, suffixes binary, found binary").repartition("part").mapInArrow(_match(kind), FOUND)


def _all_runs(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    data, bounds = _bytes(batch)
    for low in range(int(bounds[0]), int(bounds[-1]), BLOCK):
        yield _runs(data, bounds, batch["doc"].to_numpy(), low)


def _listed_stretches(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The stretches that start at the places listed with each text."""
    data, bounds = _bytes(batch)
    lists = batch["places"]
    row, places = pa.compute.list_parent_indices(lists).to_numpy(), pa.compute.list_flatten(lists)
    start, stop = [places.field(c).to_numpy() for c in ("start", "stop")]
    size = stop - start
    row = np.repeat(row, size)
    at = np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum()) + bounds[row]
    order = np.argsort(at, kind="stable")
    at, row, docs = at[order], row[order], batch["doc"].to_numpy()
    for low in range(int(bounds[0]), int(bounds[-1]), BLOCK):
        here = slice(*np.searchsorted(at, [low, low + BLOCK]))
        if here.start < here.stop:
            piece, begin = data[low:min(low + BLOCK + LENGTH - 1, bounds[-1])], at[here] - low
            found = np.zeros(len(begin), STRETCH)
            found["text"] = _hasher(piece, BASE)(begin, begin + LENGTH)
            found["more"] = _hasher(piece, SECOND)(begin, begin + LENGTH) >> np.uint64(32)
            found["doc"], found["start"] = docs[row[here]], at[here] - bounds[row[here]]
            yield found


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Takes the listed spans out of each text."""
    kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
    for batch in batches:
        kept, spans = [], []
        for text, listed in zip(batch["text"], batch["places"]):
            text = memoryview(text.as_buffer())
            marks = np.array([(0, *s.values()) for s in listed.as_py() or ()], np.int64).reshape(-1, 3)
            own = np.zeros(len(marks), SPAN)
            own["start"], own["stop"] = marks[:, 1], marks[:, 2]
            own = _joined(own)
            edges = [0, *np.column_stack([own["start"], own["stop"]]).ravel().tolist(), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            spans.append([{"start": a, "stop": b} for a, b in zip(edges[1:-1:2], edges[2:-1:2])])
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, kind), pa.array(kept, pa.binary())], ["doc_id", "removed", "kept"])


def _with_places(docs: DataFrame) -> DataFrame:
    """``doc, doc_id, text`` with a number that follows the order of the documents: the id itself where it can."""
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    numeric = dict(rows.dtypes)["doc_id"] in ("bigint", "int")
    if numeric and rows.groupBy("doc_id").count().filter("doc_id IS NULL OR count > 1").isEmpty():
        return rows.select(F.col("doc_id").cast("long").alias("doc"), "doc_id", "text")
    return ordinal(rows, [F.col("doc_id").asc_nulls_first(), F.col("text")], name="doc").select("doc", "doc_id", "text")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, removed, kept``: the spans of bytes that repeat earlier text,
    and the other bytes of every document in order."""
    # No number is null. Both joins below ask for the same columns and the same filter, so that one shuffle of the texts serves both.
    rows = _with_places(docs).filter("doc IS NOT NULL")
    matches = reliable_checkpoint(_family(rows.select("doc", "text"), _all_runs, RUN))

    def listed(places: DataFrame) -> DataFrame:
        return places.groupBy("doc").agg(F.collect_list(F.struct("start", "stop")).alias("places"))

    single = _family(rows.join(listed(matches.filter("unsure")), "doc"), _listed_stretches, STRETCH)
    removed = listed(matches.filter("NOT unsure").unionByName(single))
    return rows.join(removed, "doc", "left").mapInArrow(
        _cut, rows.select("doc_id").schema.simpleString()[7:-1].replace(":", " ", 1)
        + ", removed array<struct<start:bigint,stop:bigint>>, kept binary")


run_on_executors(__name__)
