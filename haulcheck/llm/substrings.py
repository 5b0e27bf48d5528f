"""Remove passages that occur more than once, found by seed and extend.

Winnowing picks a few seeds (short word sequences) from each text so that equal passages
pick equal seeds. Texts with the same seed meet in one task. There a match grows from the
seed to both sides, a word at a time, for as long as the whole window of words stands in
another place too. What is left are the maximal repeated passages. Windows are compared by
hash, so a passage that a million documents share costs one entry per task rather than a
million squared.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulcheck.llm import blocks
from haulcheck.llm import words as W
from haulcheck.session import read_table

MIN_WORDS = 35
SEED_WORDS = 8

REMOVED = T.StructType([
    T.StructField("n_words", T.LongType(), False),
    T.StructField("removed", T.ArrayType(T.LongType(), False), False),
    T.StructField("kept", T.StringType(), False),
])

# A slice of text has fewer words than this many bits can number.
_PLACE_BITS = np.uint64(28)


def seeded_windows(words: W.Words, size: int, seed: int) -> tuple[np.ndarray, ...]:
    """Starts of all windows of ``size`` words, and the place and hash of each one's seed.

    The seed is the window's smallest by hash, the first of equal ones, so that windows
    with equal words have equal seeds. Its hash is mixed anew, as the smallest ones are all
    alike in their first bits, which choose the bucket.
    """
    starts = words.starts_of(size)
    seeds = W.rolling(words.hashes, seed)
    if not len(starts):
        return starts, starts, seeds[:0]
    width, have = size - seed + 1, 1
    place = np.arange(len(seeds), dtype=np.uint64)
    low = ((seeds >> _PLACE_BITS) << _PLACE_BITS) | place
    while have * 2 <= width:
        low = np.minimum(low[:-have], low[have:])
        have *= 2
    at = (np.minimum(low[starts], low[starts + width - have])
          & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    return starts, at, W.mix(seeds[at])


def _seeds(batches: Iterator[pa.RecordBatch], size: int, seed: int) -> Iterator[np.ndarray]:
    for batch in W.slices(batches, "text"):
        _, at, hashes = seeded_windows(W.split_words(batch.column("text"), W.SPACED), size, seed)
        new = np.ones(len(at), bool)
        new[1:] = at[1:] != at[:-1]
        yield hashes[new]


_WINDOW = np.dtype([("hash", "<u8"), ("start", "<u4"), ("text", "<u4")])
_SPAN = np.dtype([("start", "<u4"), ("end", "<u4"), ("text", "<u4")])
_KEY = 16
_PACKED = "bucket int, keys binary, spans binary, windows binary"


class _Windows:
    """Windows of a task or bucket: hash, text, first word and bucket."""

    def __init__(self) -> None:
        self.parts: list[tuple[np.ndarray, ...]] = []
        self.ids: dict[bytes, int] = {}

    def add(self, hashes: np.ndarray, texts: np.ndarray, starts: np.ndarray, keys: list[bytes],
            buckets: np.ndarray) -> None:
        ids = np.array([self.ids.setdefault(k, len(self.ids)) for k in keys], np.uint32)
        self.parts.append((hashes, ids[texts], starts.astype(np.uint32), buckets.astype(np.uint32)))

    def extended(self, size: int) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
        """Passages whose windows were met more than once, and one window of each kind.

        From a seed, a passage grows to both sides for as long as the window one word on was
        met elsewhere too. The windows are given up.
        """
        columns = [np.concatenate(x) for x in zip(*self.parts)]
        self.parts.clear()
        order = np.argsort(columns[0], kind="stable")
        for i, x in enumerate(columns):
            columns[i] = x[order]
        hashes, texts, starts, buckets = columns
        first = np.append(True, hashes[1:] != hashes[:-1])
        again = ~first
        again[:-1] |= ~first[1:]
        both = np.unique((texts[again].astype(np.uint64) << np.uint64(32)) | starts[again])
        owner, start = (x.astype(np.int64) for x in np.divmod(both, np.uint64(1 << 32)))
        return (joined_spans(owner, start, start + size),
                (hashes[first], texts[first], starts[first], buckets[first]))


def joined_spans(texts: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Spans, sorted by text and start, with those that overlap or touch made one."""
    if not len(texts):
        return np.zeros(0, _SPAN)
    # Each text's words lie behind those of the text before, so ends never reach into the next.
    base = texts.astype(np.int64) << 32
    reach = np.maximum.accumulate(base + ends)
    heads = np.flatnonzero(np.append(True, base[1:] + starts[1:] > reach[:-1]))
    spans = np.empty(len(heads), _SPAN)
    spans["text"], spans["start"] = texts[heads], starts[heads]
    spans["end"] = (reach[np.append(heads[1:], len(texts)) - 1] - base[heads]).astype(np.uint32)
    return spans


def _rows(names: list[bytes], found: np.ndarray, bucket: np.ndarray, column: str) -> Iterator[tuple]:
    """Records packed by bucket, with the keys of the texts that they name."""
    order = np.argsort(bucket, kind="stable")
    found, bucket = found[order], bucket[order]
    edges = np.append(np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])[:len(bucket)]), len(bucket))
    for i, j in zip(edges[:-1].tolist(), edges[1:].tolist()):
        used, local = np.unique(found["text"][i:j], return_inverse=True)
        part = found[i:j].copy()
        part["text"] = local
        yield {"bucket": int(bucket[i]), "keys": b"".join(names[k] for k in used.tolist()), column: part.tobytes()}


def _batch(rows: list[dict]) -> pa.RecordBatch:
    kinds = (pa.int32(), pa.binary(), pa.binary(), pa.binary())
    names = ("bucket", "keys", "spans", "windows")
    return pa.RecordBatch.from_arrays([pa.array([r.get(n) for r in rows], k) for n, k in zip(names, kinds)],
                                      list(names))


def _packed_spans(held: _Windows, spans: np.ndarray, buckets: int) -> Iterator[dict]:
    """Passages by the bucket of their text."""
    names = list(held.ids)
    heads = np.frombuffer(b"".join(names), ">u4").reshape(-1, _KEY // 4)[:, 0].astype(np.int64)
    return _rows(names, spans, (heads[spans["text"]] * buckets) >> 32, "spans")


def _packed(held: _Windows, size: int, buckets: int) -> pa.RecordBatch:
    """What the task can settle by itself, and packed windows for the other tasks' sake."""
    spans, (hashes, texts, starts, bucket) = held.extended(size)
    windows = np.empty(len(hashes), _WINDOW)
    windows["hash"], windows["start"], windows["text"] = hashes, starts, texts
    return _batch([*_packed_spans(held, spans, buckets),
                   *_rows(list(held.ids), windows, bucket, "windows")])


def _candidates(batches: Iterator[pa.RecordBatch], repeated: np.ndarray, common: np.ndarray, size: int,
                seed: int, buckets: int, flush: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Windows around seeds that repeat somewhere, dealt out by seed.

    The windows of a common seed are dealt out by their own hash, so that no task gets them all.
    """
    held, count = _Windows(), 0
    for batch in W.slices(batches, "text"):
        words = W.split_words(batch.column("text"), W.SPACED)
        starts, _, seeds = seeded_windows(words, size, seed)
        wanted = blocks.passes(repeated, seeds)
        starts, seeds = starts[wanted], seeds[wanted]
        if len(starts):
            texts = np.searchsorted(words.first, starts, side="right") - 1
            hashes = W.rolling(words.hashes, size)[starts]
            held.add(hashes, texts, starts - words.first[texts], batch.column("key").to_pylist(),
                     blocks.bucket_of(np.where(blocks.passes(common, seeds), hashes, seeds), buckets))
            count += len(starts)
        if count >= flush:
            yield _packed(held, size, buckets)
            held, count = _Windows(), 0
    if count:
        yield _packed(held, size, buckets)


def _keys(packed: bytes) -> list[bytes]:
    return [packed[i:i + _KEY] for i in range(0, len(packed), _KEY)]


def _compare(batches: Iterator[pa.RecordBatch], size: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Settle windows that several tasks met; pass on what was settled before."""
    held: dict[int, _Windows] = {}
    for batch in batches:
        done = batch.filter(batch.column("windows").is_null())
        if done.num_rows:
            yield done
        for b, keys, packed in zip(*(batch.column(c).to_pylist() for c in ("bucket", "keys", "windows"))):
            if packed:
                part = np.frombuffer(packed, _WINDOW)
                held.setdefault(b, _Windows()).add(part["hash"], part["text"], part["start"], _keys(keys),
                                                   part["hash"])
    while held:
        windows = held.popitem()[1]
        yield _batch([*_packed_spans(windows, windows.extended(size)[0], buckets)])


def _by_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each text, its passages joined."""
    held: dict[int, tuple[dict[bytes, int], list[np.ndarray]]] = {}
    for batch in batches:
        for b, keys, packed in zip(*(batch.column(c).to_pylist() for c in ("bucket", "keys", "spans"))):
            ids, parts = held.setdefault(b, ({}, []))
            part = np.frombuffer(packed, _SPAN).copy()
            part["text"] = np.array([ids.setdefault(k, len(ids)) for k in _keys(keys)], np.uint32)[part["text"]]
            parts.append(part)
    while held:
        ids, parts = held.popitem()[1]
        found = np.concatenate(parts)
        found = found[np.lexsort((found["start"], found["text"]))]
        spans = joined_spans(*(found[c].astype(np.int64) for c in ("text", "start", "end")))
        owners, counts = np.unique(spans["text"], return_counts=True)
        names = list(ids)
        yield pa.RecordBatch.from_arrays(
            [pa.array([names[i] for i in owners.tolist()], pa.binary()),
             W.lists(np.stack([spans["start"], spans["end"]], 1).ravel(), 2 * counts, pa.int64())], ["keys", "spans"])


def repeated_passages(docs: DataFrame, text: str = "text", size: int = MIN_WORDS,
                      seed: int = SEED_WORDS) -> DataFrame:
    """Repeated passages of ``size`` words or more: ``keys`` (the text's MD5) and ``spans``.

    ``spans`` lists word ranges as start, end, start, end. Each text with a repeated passage
    has one row, however many documents hold it.
    """
    spark = docs.sparkSession
    buckets = blocks.bucket_count(spark)
    tables = spark.sparkContext.broadcast(
        blocks.repeated_and_common(docs, text, lambda batches: _seeds(batches, size, seed)))
    windows = docs.where(F.col(text).isNotNull()).select(F.col(text).alias("text"), _key(text).alias("key")).mapInArrow(
        lambda batches: _candidates(batches, *tables.value, size, seed, buckets), _PACKED)
    spans = blocks.by_bucket(windows, buckets).mapInArrow(lambda batches: _compare(batches, size, buckets), _PACKED)
    return blocks.by_bucket(spans.select("bucket", "keys", "spans"), buckets).mapInArrow(
        _by_text, "keys binary, spans array<long>")


def _key(text: str) -> Column:
    return F.unhex(F.md5(text))


def _kept(batches: Iterator[pa.RecordBatch], text: str, found: str,
          out: str) -> Iterator[pa.RecordBatch]:
    for batch in W.slices(batches, text):
        counts, cut, kept = [], [], []
        for passage, parts in zip(batch.column(text).cast(pa.binary()).to_pylist(),
                                  batch.column(found).to_pylist()):
            words = (passage or b"").split()
            counts.append(len(words))
            spans = parts or []
            for i in range(len(spans) - 2, -1, -2):
                del words[spans[i]:spans[i + 1]]
            cut.append(spans)
            kept.append(b" ".join(words))
        yield W.with_struct(batch.drop_columns([found]), out, {
            "n_words": pa.array(counts, pa.int64()),
            "removed": pa.array(cut, pa.list_(pa.int64())),
            "kept": pa.array(kept, pa.binary()).cast(pa.string())})


def remove_repeats(docs: DataFrame, text: str = "text", size: int = MIN_WORDS,
                   seed: int = SEED_WORDS, out: str = "repeats") -> DataFrame:
    """``docs`` with a struct column ``out``, in place of any column of that name.

    It holds ``n_words``, ``removed`` (word ranges, as start, end, start, end) and ``kept``
    (the other words, joined by one space). Words are runs without ASCII white space. A
    passage that stands twice, be it in one text, is removed at every place. Null and
    empty texts have no words and an empty ``kept``.
    """
    docs = docs.drop(out)
    key, parts = (f"{name}_{uuid.uuid4().hex}" for name in ("key", "parts"))
    found = repeated_passages(docs, text, size, seed).toDF(key, parts)
    joined = docs.withColumn(key, _key(text)).join(found, key, "left").drop(key)
    schema = T.StructType([*docs.schema.fields, T.StructField(out, REMOVED)])
    return joined.mapInArrow(lambda batches: _kept(batches, text, parts, out), schema)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document stand in repeated passages, and a digest of the rest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = remove_repeats(docs)
    removed = F.aggregate(F.transform("repeats.removed", lambda x, i: F.when(i % 2 == 0, -x).otherwise(x)),
                          F.lit(0).cast("long"), lambda a, x: a + x)
    return found.select("doc_id", "repeats.n_words", removed.alias("n_removed"),
                        F.sha2("repeats.kept", 256).alias("kept_sha256"))
