"""Token ids in binary blocks with compressed document boundaries.

A dataset is a Parquet table of blocks.  Each block holds the ids of
consecutive documents as one array, and the documents' boundaries as an
Elias-Fano sequence: the low bits of every offset packed side by side, the
high bits in unary, about two bits and the low bits per document instead of
a 64-bit table.  ``select`` finds any offset from sampled positions of the
unary part without decoding the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskflow.llm.tokens import Encoder, share_vocabulary

BLOCK_IDS = 1 << 20
SAMPLE = 256

BLOCK_SCHEMA = """shard int, block int, ids_before bigint, n_docs int, n_ids bigint, width int, ids binary,
 keyed boolean, first_key bigint, key_low_bits int, key_low binary, key_high binary, low_bits int, low binary, high binary"""


class EliasFano:
    """A non-decreasing sequence of non-negative integers in near-minimal space."""

    def __init__(self, n: int, low_bits: int, low: bytes, high: bytes):
        self.n, self.low_bits = n, low_bits
        self.low, self.high = np.frombuffer(low, np.uint8), np.frombuffer(high, np.uint8)
        self._samples: np.ndarray | None = None

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        n = len(values)
        ratio = int(values[-1]) // n if n else 0
        low_bits = max(0, ratio.bit_length() - 1)
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = ((values[:, None] >> shifts) & np.uint64(1)).astype(np.uint8)
        upper = (values >> np.uint64(low_bits)).astype(np.int64)
        unary = np.zeros((int(upper[-1]) if n else 0) + n, np.uint8)
        unary[upper + np.arange(n)] = 1
        pack = lambda bits: np.packbits(bits, bitorder="little").tobytes()
        return cls(n, low_bits, pack(low.ravel()), pack(unary))

    def _low(self, first: int, last: int) -> np.ndarray:
        if not self.low_bits:
            return np.zeros(last - first, np.uint64)
        start, end = first * self.low_bits, last * self.low_bits
        bits = np.unpackbits(self.low[start // 8:-(-end // 8)], bitorder="little")[start % 8:][:end - start]
        powers = np.uint64(1) << np.arange(self.low_bits, dtype=np.uint64)
        return bits.reshape(-1, self.low_bits).astype(np.uint64) @ powers

    def select(self, i: int) -> int:
        """The ``i``-th value: jump to the nearest sampled one-bit, scan from there."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        if self._samples is None:
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.high), dtype=np.int64)])
            self._samples = np.searchsorted(before, np.arange(0, self.n, SAMPLE), side="right") - 1
            self._sampled_before = before[self._samples]
        k = i // SAMPLE
        byte, ones = int(self._samples[k]), int(self._sampled_before[k])
        while ones + int(self.high[byte]).bit_count() <= i:
            ones += int(self.high[byte]).bit_count()
            byte += 1
        bit = np.flatnonzero(np.unpackbits(self.high[byte:byte + 1], bitorder="little"))[i - ones]
        return ((byte * 8 + int(bit) - i) << self.low_bits) | int(self._low(i, i + 1)[0])

    def values(self) -> np.ndarray:
        """All values at once."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[:self.n]
        upper = (ones - np.arange(self.n)).astype(np.uint64)
        return (upper << np.uint64(self.low_bits)) | self._low(0, self.n)


def write_token_ids(docs: DataFrame, path: str, vocabulary: Broadcast | None = None, end_id: int = 0,
                    text: str = "text", key: str = "doc_id") -> None:
    """Encode every text, append ``end_id`` and write the blocks to ``path``
    in ascending key order (a new folder).

    A null text counts as empty; documents without a key come first, in
    blocks without key column; rows with the same key follow each other, by
    text.  A text is never split over blocks, so a block holds at least one
    document and otherwise about a million ids.
    """
    vocabulary = vocabulary or share_vocabulary(docs.sparkSession)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        encoder = Encoder(vocabulary.value)
        shard, number, before = TaskContext.get().partitionId(), 0, 0
        keys: list[int | None] = []
        ids: list[bytes] = []
        size = 0
        for batch in batches:
            for k, t in zip(batch.column(0).to_pylist(), batch.column(1)):
                if ids and (size >= 4 * BLOCK_IDS or (k is None) != (keys[0] is None)):
                    yield _block(shard, number, before, keys, ids)
                    number, before, keys, ids, size = number + 1, before + size // 4, [], [], 0
                keys.append(k)
                ids.append(encoder.ids(t.as_py() or "") + end_id.to_bytes(4, "little"))
                size += len(ids[-1])
        if ids:
            yield _block(shard, number, before, keys, ids)

    ordered = docs.select(F.col(key).cast("bigint"), F.col(text)).repartitionByRange(
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), F.col(key)).sortWithinPartitions(key, text)
    ordered.mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(path)


def _block(shard: int, number: int, before: int, keys: list, ids: list[bytes]) -> pa.RecordBatch:
    ends = EliasFano.encode(np.cumsum([len(x) // 4 for x in ids]))
    array = np.frombuffer(b"".join(ids), "<u4")
    width = 2 if int(array.max()) < 1 << 16 else 4
    keyed = keys[0] is not None
    named = EliasFano.encode(np.array([k - keys[0] for k in keys], np.uint64) if keyed else np.zeros(0, np.uint64))
    row = {
        "shard": shard, "block": number, "ids_before": before, "n_docs": len(ids), "n_ids": len(array),
        "width": width, "ids": array.astype(f"<u{width}").tobytes(), "keyed": keyed, "first_key": keys[0],
        "key_low_bits": named.low_bits, "key_low": named.low.tobytes(), "key_high": named.high.tobytes(),
        "low_bits": ends.low_bits, "low": ends.low.tobytes(), "high": ends.high.tobytes(),
    }
    types = {"bigint": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "boolean": pa.bool_()}
    fields = [pa.field(*(lambda name, kind: (name, types[kind]))(*column.split())) for column in BLOCK_SCHEMA.split(",")]
    return pa.RecordBatch.from_pylist([row], pa.schema(fields))


def read_token_ids(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """One row per stored document: key, ``start`` (ids of all documents
    before it), ``n_tokens`` with the end id, ``ids_crc32`` over its ids as
    little-endian 32-bit integers, and the ``ids`` themselves on request."""
    columns = "shard int, doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids array<int>" * with_ids

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                b = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                ends = EliasFano(b["n_docs"], b["low_bits"], b["low"], b["high"]).values().astype(np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                ids = np.frombuffer(b["ids"], f"<u{b['width']}").astype("<u4")
                keys = pa.nulls(b["n_docs"], pa.int64())
                if b["keyed"]:
                    offsets = EliasFano(b["n_docs"], b["key_low_bits"], b["key_low"], b["key_high"]).values()
                    keys = pa.array((offsets + np.uint64(b["first_key"] % (1 << 64))).view(np.int64))
                out = [pa.array(np.full(b["n_docs"], b["shard"], np.int32)), keys, pa.array(starts + b["ids_before"]),
                       pa.array(ends - starts), pa.array([zlib.crc32(ids[s:e]) for s, e in zip(starts, ends)], pa.int64())]
                if with_ids:
                    out.append(pa.ListArray.from_arrays(pa.array(np.append(starts, ends[-1]), pa.int32()), pa.array(ids.view(np.int32))))
                yield pa.RecordBatch.from_arrays(out, [c.split()[0] for c in columns.split(", ")])

    blocks = spark.read.parquet(path)
    # One row per write task: a small table, summed up to place each shard.
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("shard_ids"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("shard_ids").over(earlier), F.lit(0)).alias("shard_start"))
    found = blocks.mapInArrow(documents, columns)
    return found.join(F.broadcast(shards), "shard").withColumn(
        "start", F.col("start") + F.col("shard_start")).drop("shard", "shard_start")
