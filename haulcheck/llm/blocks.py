"""Shuffling many small numbers as packed numpy blocks instead of one row each.

A task packs the hashes bound for one bucket into one binary value, so Spark moves a few
rows per task and bucket. Buckets are ranges of the hash, one for each shuffle partition:
set ``spark.sql.shuffle.partitions`` so that a bucket fits a task's memory.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcheck.llm.words import mix

# The filter of repeated hashes takes 2**FILTER_BITS bits (16 MB), whatever the input. The
# fuller it gets, the more unique hashes pass it; exact steps after it sort them out.
FILTER_BITS = 27
# Leading bytes of a hash that tell whether it is repeated. The few hashes that agree in them by
# chance only pass the filter.
HASH_BYTES = 5
# A hash met this often by one task, or by half as many tasks, counts as common.
COMMON = 64


def bucket_count(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _filter_byte(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - FILTER_BITS + 3)).astype(np.int64)


def bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each hash; no byte of the filter belongs to two."""
    return (_filter_byte(hashes) * buckets) >> (FILTER_BITS - 3)


def split_sorted(hashes: np.ndarray, buckets: int) -> Iterator[tuple[int, int, int]]:
    """Bucket, start and end of each bucket's part of sorted ``hashes``."""
    owner = bucket_of(hashes, buckets)
    edges = np.searchsorted(owner, np.arange(buckets + 1))
    for b in np.flatnonzero(np.diff(edges)).tolist():
        yield b, int(edges[b]), int(edges[b + 1])


def by_bucket(packed: DataFrame, buckets: int) -> DataFrame:
    return packed.repartition(buckets, "bucket")


def thinned(hashes: np.ndarray) -> np.ndarray:
    """Sorted hashes, each once, twice or, if there are so many, :data:`COMMON` times."""
    hashes = np.sort(hashes)
    heads = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)])
    count = np.diff(np.append(heads, len(hashes)))
    return np.repeat(hashes[heads], np.where(count < COMMON, np.minimum(count, 2), COMMON))


def _pack(parts: Iterable[np.ndarray], buckets: int,
          flush: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Pack a task's hashes by bucket, thinned out."""
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part)
        if size >= flush:
            held = [thinned(np.concatenate(held))]
            size = len(held[0])
            if size >= flush // 2:
                yield _packed(held[0], buckets)
                held, size = [], 0
    if size:
        yield _packed(thinned(np.concatenate(held)), buckets)


def planes(values: np.ndarray, size: int) -> bytes:
    """The first ``size`` bytes of 64-bit numbers, all first bytes first, then all second ones.

    Of sorted numbers the first bytes hardly change, so compressed shuffles hold next to nothing for them.
    """
    return values.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :size].T.tobytes()


def from_planes(packed: bytes, size: int) -> np.ndarray:
    """The numbers that :func:`planes` packed, their other bytes zero."""
    parts = np.frombuffer(packed, np.uint8).reshape(size, -1)
    whole = np.zeros((parts.shape[1], 8), np.uint8)
    whole[:, :size] = parts.T
    return whole.view(">u8").ravel().astype(np.uint64)


def _packed(hashes: np.ndarray, buckets: int) -> pa.RecordBatch:
    rows = [(b, planes(hashes[i:j], HASH_BYTES)) for b, i, j in split_sorted(hashes, buckets)]
    return pa.RecordBatch.from_arrays(
        [pa.array([b for b, _ in rows], pa.int32()), pa.array([x for _, x in rows], pa.binary())],
        ["bucket", "hashes"])


def _by_own_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """All hashes of each bucket, sorted."""
    held: dict[int, list[bytes]] = {}
    for batch in batches:
        for b, x in zip(batch.column("bucket").to_pylist(), batch.column("hashes").to_pylist()):
            held.setdefault(b, []).append(x)
    while held:
        yield np.sort(np.concatenate([from_planes(x, HASH_BYTES) for x in held.popitem()[1]]))


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The tables' bytes that hashes set which occur more than once, and often."""
    for hashes in _by_own_bucket(batches):
        for table, count in enumerate((2, COMMON)):
            same = hashes[count - 1:] == hashes[:max(0, len(hashes) - count + 1)]
            yield from _table_part(hashes[count - 1:][same], table)


def _table_part(hashes: np.ndarray, table: int = 0) -> Iterator[pa.RecordBatch]:
    """The stretch of table number ``table`` that a bucket's sorted ``hashes`` set: its start and bytes."""
    if len(hashes):
        at = _filter_byte(hashes)
        part = np.zeros(int(at[-1] - at[0]) + 1, np.uint8)
        heads = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
        part[at[heads] - at[0]] = np.bitwise_or.reduceat(_bit(hashes), heads)
        yield pa.RecordBatch.from_arrays(
            [pa.array([table], pa.int32()), pa.array([int(at[0])], pa.int64()),
             pa.array([zlib.compress(part, 1)], pa.binary())], ["table", "at", "bits"])


_PARTS = "table int, at long, bits binary"


def _joined(parts: DataFrame, tables: int = 1) -> list[np.ndarray]:
    """The whole tables. Buckets share no byte of them, so their size bounds what is collected."""
    whole = [np.zeros(1 << (FILTER_BITS - 3), np.uint8) for _ in range(tables)]
    for table, at, bits in parts.collect():
        part = np.frombuffer(zlib.decompress(bits), np.uint8)
        whole[table][at:at + len(part)] = part
    return whole


def _bit(hashes: np.ndarray) -> np.ndarray:
    return np.left_shift(1, (hashes >> np.uint64(64 - FILTER_BITS)) & np.uint64(7),
                         dtype=np.uint64).astype(np.uint8)


def repeated_and_common(docs: DataFrame, text: str, hashes_of) -> tuple[np.ndarray, np.ndarray]:
    """Bit tables of the hashes that ``hashes_of`` makes more than once, and often, in all of ``docs``.

    ``hashes_of`` turns record batches into hash arrays. Every repeated or common hash passes
    :func:`passes` with its table; others may. Only the tables, of fixed size, reach the driver.
    """
    buckets = bucket_count(docs.sparkSession)
    packed = docs.select(F.col(text).alias("text")).mapInArrow(
        lambda batches: _pack(hashes_of(batches), buckets), "bucket int, hashes binary")
    repeated, common = _joined(by_bucket(packed, buckets).mapInArrow(_repeated, _PARTS), 2)
    return repeated, common


def repeated_filter(docs: DataFrame, text: str, hashes_of) -> np.ndarray:
    """The first table of :func:`repeated_and_common`."""
    return repeated_and_common(docs, text, hashes_of)[0]


def passes(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return (table[_filter_byte(hashes)] & _bit(hashes)) != 0


class _Compressed:
    """A bit table that takes little room while pickled; unpickled it is the plain table."""

    def __init__(self, table: np.ndarray):
        self.packed = zlib.compress(table, 1)

    def __reduce__(self):
        return _whole_table, (self.packed,)


def _whole_table(packed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed), np.uint8)


def shared(spark: SparkSession, table: np.ndarray) -> Broadcast:
    """Broadcast a bit table. Every machine keeps it on its disk, so it is compressed there."""
    return spark.sparkContext.broadcast(_Compressed(table))


def filter_of(ids: DataFrame) -> np.ndarray:
    """A bit table that the mixed hash of every id in the single long column passes."""
    buckets = bucket_count(ids.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _pack((mix(np.asarray(b.column(0)).view(np.uint64)) for b in batches), buckets)

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes in _by_own_bucket(batches):
            yield from _table_part(hashes)

    return _joined(by_bucket(ids.mapInArrow(pack, "bucket int, hashes binary"), buckets).mapInArrow(bits, _PARTS))[0]
