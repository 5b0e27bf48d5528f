"""Score documents by cross-entropy difference between two matched n-gram models.

One model is counted on target documents, the other on the whole corpus. Both share one
vocabulary (every word of the corpus) and the same smoothing, so they differ in their counts alone. A
document's score is the mean over its words of target loss minus background loss: the
lower, the more it reads like the target.

Words are known by their whole 64-bit hash, and all words and pairs are counted exactly. The
most common words and their pairs fit tables of fixed size that every task gets. Every other
word goes to its own bucket, with the word before it and its text; a common word after another
one goes to the bucket of that. Buckets count and send back what they add to the texts' losses.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcheck.llm import blocks
from haulcheck.llm import words as W
from haulcheck.session import read_table

# So many of the most common words have a table of their pairs (16 MB), which spares the
# buckets the words and pairs that nearly every text holds.
COMMON = 1024
# Weight of the word model in a pair's probability, in observations.
BACKOFF = 20.0
# Up to this many target ids are broadcast (some 32 MB); beyond it texts are shuffled to them.
BROADCAST_IDS = 1_000_000

_CHUNKS = 64
_KEY = 16
# Marks of a posting, beside its text's number: the first word of a text has none before it,
# the last none after it.
_FIRST, _LAST = np.uint32(1), np.uint32(2)


class Model(NamedTuple):
    """Counts in the target texts and in all: of all words, common words and their pairs."""

    size: int
    totals: np.ndarray
    common: np.ndarray
    words: np.ndarray
    pairs: np.ndarray


def _places(common: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Where the sorted ``common`` hashes have each hash, or -1."""
    if not len(common):
        return np.full(len(hashes), -1)
    at = np.minimum(np.searchsorted(common, hashes), len(common) - 1)
    return np.where(common[at] == hashes, at, -1)


def _first_words(words: W.Words) -> np.ndarray:
    first = np.zeros(len(words.hashes), bool)
    first[words.first[:-1][words.counts() > 0]] = True
    return first


def _common_pairs(place: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where the table of common pairs has each word with the one before it, or -1."""
    before = np.roll(place, 1)
    return np.where(~first & (before >= 0) & (place >= 0), before * COMMON + place, -1)


def _summed(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each different hash once, in order, with the sums of its rows of ``counts``."""
    names, which = np.unique(hashes, return_inverse=True)
    return names, np.stack([np.bincount(which, counts[:, i], len(names)) for i in (0, 1)], 1).astype(np.int64)


_WORDS = "bucket int, hashes binary, counts binary"


def _word_counts(batches: Iterator[pa.RecordBatch], buckets: int, flush: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """A task's different words with their counts, by bucket."""
    def packed() -> pa.RecordBatch:
        rows = [(b, names[i:j].tobytes(), counts[i:j].tobytes()) for b, i, j in blocks.split_sorted(names, buckets)]
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(
            zip(*rows), (pa.int32(), pa.binary(), pa.binary()))], ["bucket", "hashes", "counts"])

    names, counts = np.zeros(0, np.uint64), np.zeros((0, 2), np.int64)
    held, size = [], 0
    for batch in W.slices(batches, "text"):
        words = W.split_words(batch.column("text"), W.SPACED_LOWER)
        target = np.repeat(np.asarray(batch.column("target").cast(pa.int8())), words.counts())
        held.append(_summed(words.hashes, np.stack([target, np.ones_like(target)], 1)))
        size += len(held[-1][0])
        if size >= flush:
            names, counts = _summed(*map(np.concatenate, zip((names, counts), *held)))
            held, size = [], 0
            if len(names) >= flush:
                yield packed()
                names, counts = names[:0], counts[:0]
    names, counts = _summed(*map(np.concatenate, zip((names, counts), *held)))
    if len(names):
        yield packed()


_TOP = "size long, totals binary, hashes binary, counts binary"


def _top_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each bucket: how many different words it has, their total counts, and the most common."""
    held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    for batch in batches:
        for b, names, counts in zip(*(c.to_pylist() for c in batch.columns)):
            held.setdefault(b, []).append((np.frombuffer(names, np.uint64), np.frombuffer(counts, np.int64).reshape(-1, 2)))
    while held:
        names, counts = _summed(*map(np.concatenate, zip(*held.popitem()[1])))
        top = np.argsort(counts[:, 1], kind="stable")[-COMMON:]
        values = len(names), counts.sum(0).tobytes(), names[top].tobytes(), counts[top].tobytes()
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in values], ["size", "totals", "hashes", "counts"])


def _count(batches: Iterator[pa.RecordBatch], size: int,
           slots_of: Callable[[W.Words], np.ndarray]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, size), np.uint32)
    for batch in W.slices(batches, "text"):
        words = W.split_words(batch.column("text"), W.SPACED_LOWER)
        slots = slots_of(words)
        target = np.repeat(np.asarray(batch.column("target").cast(pa.int8())), words.counts()) > 0
        for row, own in ((0, target & (slots >= 0)), (1, slots >= 0)):
            counts[row] += np.bincount(slots[own], minlength=size).astype(np.uint32)
    parts = [x.tobytes() for x in np.split(counts, _CHUNKS, axis=1)]
    yield pa.RecordBatch.from_arrays(
        [pa.array(range(_CHUNKS), pa.int32()), pa.array(parts, pa.binary())], ["chunk", "counts"])


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[int, np.ndarray] = {}
    for batch in batches:
        for chunk, part in zip(*(batch.column(c).to_pylist() for c in ("chunk", "counts"))):
            held[chunk] = held.get(chunk, 0) + np.frombuffer(part, np.uint32).astype(np.uint64)
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(held), pa.int32()), pa.array([x.tobytes() for x in held.values()], pa.binary())],
        ["chunk", "counts"])


def _counted(texts: DataFrame, size: int, slots_of: Callable[[W.Words], np.ndarray]) -> np.ndarray:
    """Counts by slot over every text; the driver gets ``size`` numbers twice, no more."""
    parts = texts.mapInArrow(lambda b: _count(b, size, slots_of), "chunk int, counts binary").repartition(
        _CHUNKS, "chunk").mapInArrow(_add, "chunk int, counts binary").collect()
    counts = np.zeros((2, size), np.uint64)
    width = size // _CHUNKS
    for chunk, part in parts:
        counts[:, chunk * width:(chunk + 1) * width] = np.frombuffer(part, np.uint64).reshape(2, width)
    return counts


def count_common(texts: DataFrame, buckets: int) -> Model:
    """The tables of fixed size, over every row of ``text, target``."""
    found = blocks.by_bucket(texts.mapInArrow(lambda b: _word_counts(b, buckets), _WORDS), buckets).mapInArrow(
        _top_words, _TOP).collect()
    hashes = np.frombuffer(b"".join(r.hashes for r in found), np.uint64)
    counts = np.frombuffer(b"".join(r.counts for r in found), np.int64).reshape(-1, 2)
    top = np.lexsort((hashes, counts[:, 1]))[-COMMON:]
    top = top[np.argsort(hashes[top])]
    common = hashes[top]
    totals = np.frombuffer(b"".join(r.totals for r in found), np.int64).reshape(-1, 2).sum(0)
    pairs = _counted(texts, COMMON ** 2, lambda w: _common_pairs(_places(common, w.hashes), _first_words(w)))
    return Model(sum(r["size"] for r in found), totals, common, counts[top].T.copy(), pairs)


def _alone(model: Model, i: int, words: np.ndarray) -> np.ndarray:
    """Share of words with these counts in model ``i``, in observations of a pair."""
    return BACKOFF * (words + 1.0) / (model.totals[i] + float(model.size))


_SUMS = "key binary, n_words long, copies long, target double, background double"


def _sums(keys: pa.Array, n_words: pa.Array, copies: np.ndarray, losses: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([keys, n_words, pa.array(copies, pa.int64()), *map(pa.array, losses)],
                                      ["key", "n_words", "copies", "target", "background"])


def _common_losses(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    """What common words after common ones, or first in a text, add to its losses."""
    for batch in W.slices(batches, "text"):
        words = W.split_words(batch.column("text"), W.SPACED_LOWER)
        place, first = _places(model.common, words.hashes), _first_words(words)
        pair = _common_pairs(place, first)
        own = (pair >= 0) | (first & (place >= 0))
        word, before, pair, text = place[own], np.roll(place, 1)[own], pair[own], words.text_of()[own]
        losses = []
        for i in (0, 1):
            # A pair's share of its history, backed off to the word's share of all.
            pairs, history = (np.where(pair >= 0, x, 0) for x in (model.pairs[i][pair], model.words[i][before]))
            each = np.log(history + BACKOFF) - np.log(pairs + _alone(model, i, model.words[i][word]))
            losses.append(np.bincount(text, each, batch.num_rows))
        yield _sums(batch.column("key"), pa.array(words.counts(), pa.int64()),
                    np.ones(batch.num_rows, np.int64), losses)


# A batch of texts is known by the MD5 of its keys, and a text by its number in it, so only
# one row a batch holds keys. Numbers go as differences where they ascend, and byte by byte,
# all first bytes before all second ones, as that compresses well.
_POSTINGS = "bucket int, batch binary, keys binary, texts binary, copies binary, names binary, postings binary"
_PARTS = "batch binary, keys binary, texts binary, losses binary"


def _postings(batches: Iterator[pa.RecordBatch], common: np.ndarray, buckets: int,
              flush: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """All other words, with the word before and the text; a task's copies of a text go once."""
    held: list[tuple[np.ndarray, ...]] = []
    copies: dict[bytes, list[int]] = {}
    for batch in W.slices(batches, "text"):
        new, first_text = [], len(copies)
        for i, (key, target) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("key", "target")))):
            if key not in copies:
                copies[key] = [0, 0]
                new.append(i)
            copies[key][0] += target
            copies[key][1] += 1
        if new:
            words = W.split_words(batch.column("text").take(pa.array(new)), W.SPACED_LOWER)
            rare, first = _places(common, words.hashes) < 0, _first_words(words)
            before = np.where(first, words.hashes, np.roll(words.hashes, 1))
            own = rare | (~first & np.roll(rare, 1))
            marks = first * _FIRST | np.roll(first, -1) * _LAST
            text = (words.text_of() + first_text).astype(np.uint32) << np.uint32(2) | marks
            held.append((words.hashes[own], before[own], rare[own], text[own]))
        if sum(len(x[0]) for x in held) >= flush:
            yield from _packed(held, copies, buckets)
            held, copies = [], {}
    if held:
        yield from _packed(held, copies, buckets)


def _planes(numbers: np.ndarray) -> bytes:
    return numbers.astype(np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes()


def _packed(held: list[tuple[np.ndarray, ...]], copies: dict[bytes, list[int]],
            buckets: int) -> Iterator[pa.RecordBatch]:
    word, before, rare, text = map(np.concatenate, zip(*held))
    keys = b"".join(copies)
    times, name = np.array(list(copies.values()), np.uint32), hashlib.md5(keys).digest()
    rows = [(name[0] % buckets, name, keys, None, None, None, None)]
    order = np.argsort(np.where(rare, word, before))
    word, before, text = word[order], before[order], text[order]
    for b, i, j in blocks.split_sorted(np.where(rare[order], word, before), buckets):
        names, which = np.unique(np.concatenate([word[i:j], before[i:j]]), return_inverse=True)
        texts, local = np.unique(text[i:j] >> np.uint32(2), return_inverse=True)
        texts = texts.astype(np.int64)
        marked = local.astype(np.uint32) << np.uint32(2) | text[i:j] & np.uint32(3)
        rows.append((b, name, None, np.diff(texts, prepend=0).astype(np.uint32).tobytes(), times[texts].tobytes(),
                     names.tobytes(), _planes(np.concatenate([which, marked]))))
    bucket, *rest = zip(*rows)
    yield pa.RecordBatch.from_arrays([pa.array(bucket, pa.int32()), *(pa.array(x, pa.binary()) for x in rest)],
                                     ["bucket", "batch", "keys", "texts", "copies", "names", "postings"])


def _rare_losses(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    """Count a bucket's words and pairs; what they add to the losses of each text in it. Keys are passed on."""
    held: dict[int, list[tuple[bytes, bytes, np.ndarray, np.ndarray, np.ndarray]]] = {}
    for batch in batches:
        for b, name, keys, texts, copies, names, postings in zip(*(c.to_pylist() for c in batch.columns)):
            if keys is not None:
                yield _part(name, keys, None, None)
            else:
                held.setdefault(b, []).append((name, texts, np.frombuffer(copies, np.uint32).reshape(-1, 2),
                                               np.frombuffer(names, np.uint64), np.frombuffer(postings, np.uint8)))
    while held:
        batch_names, texts, copies, names, parts = zip(*held.popitem()[1])
        starts = np.cumsum([0, *map(len, copies)])
        times = np.concatenate(copies).astype(float)
        vocabulary, at = np.unique(np.concatenate(names), return_inverse=True)
        at = np.split(at, np.cumsum([len(x) for x in names])[:-1])
        columns = []
        for part, own, start in zip(parts, at, starts):
            word, before, marked = np.ascontiguousarray(part.reshape(4, -1).T).view(np.uint32).reshape(3, -1)
            columns.append((own[word], own[before], (marked >> np.uint32(2)).astype(np.int64) + start,
                            marked & np.uint32(3)))
        word, before, text, marks = map(np.concatenate, zip(*columns))
        first, last = (marks & _FIRST) > 0, (marks & _LAST) > 0
        place = _places(model.common, vocabulary)
        rare = place < 0
        _, which = np.unique(before * len(vocabulary) + word, return_inverse=True)
        losses = np.empty((len(times), 2), np.float32)
        for i in (0, 1):
            # A rare word's own bucket has all its postings, so its count is whole there, and so is
            # what it adds as the history of the word after it.
            count = np.where(rare, np.bincount(word, times[text, i], len(vocabulary)), model.words[i][place])
            pairs = np.where(first, 0, np.bincount(which, times[text, i] * ~first)[which])
            history = np.log(count + BACKOFF)
            each = (np.where(first, np.log(BACKOFF), np.where(rare[before], 0, history[before]))
                    + np.where(rare[word] & ~last, history[word], 0)
                    - np.log(pairs + _alone(model, i, count[word])))
            losses[:, i] = np.bincount(text, each, len(times)) * times[:, 1]
        for name, own, i, j in zip(batch_names, texts, starts, starts[1:]):
            yield _part(name, None, own, losses[i:j].tobytes())


def _part(*values: bytes | None) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x], pa.binary()) for x in values],
                                      ["batch", "keys", "texts", "losses"])


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up what the buckets found for each batch of texts."""
    keys_of: dict[bytes, bytes] = {}
    parts: dict[bytes, list[tuple[np.ndarray, np.ndarray]]] = {}
    for batch in batches:
        for name, keys, texts, losses in zip(*(c.to_pylist() for c in batch.columns)):
            if keys is not None:
                keys_of[name] = keys
            else:
                parts.setdefault(name, []).append((np.cumsum(np.frombuffer(texts, np.uint32), dtype=np.int64),
                                                   np.frombuffer(losses, np.float32).reshape(-1, 2)))
    while parts:
        name, found = parts.popitem()
        keys = keys_of[name]
        total = np.zeros((len(keys) // _KEY, 2))
        for texts, losses in found:
            total[texts] += losses
        yield _sums(pa.array([keys[i:i + _KEY] for i in range(0, len(keys), _KEY)], pa.binary()),
                    pa.nulls(len(total), pa.int64()), np.zeros(len(total), np.int64), list(total.T.copy()))


def text_losses(texts: DataFrame) -> DataFrame:
    """``key``, ``n_words`` and both mean losses of each different text in ``key, text, target``."""
    spark = texts.sparkSession
    buckets = blocks.bucket_count(spark)
    model = spark.sparkContext.broadcast(count_common(texts.select("text", "target"), buckets))
    rare = blocks.by_bucket(texts.mapInArrow(lambda b: _postings(b, model.value.common, buckets), _POSTINGS),
                            buckets).mapInArrow(lambda b: _rare_losses(b, model.value), _PARTS).repartition(
        buckets, "batch").mapInArrow(_gathered, _SUMS)
    # Copies of a text add the same each, so sums are shared out among them.
    sums = texts.mapInArrow(lambda b: _common_losses(b, model.value), _SUMS).unionByName(rare).groupBy("key").agg(
        F.max("n_words").alias("n_words"), F.sum("copies").alias("copies"),
        F.sum("target").alias("target"), F.sum("background").alias("background"))
    n = F.nullif(F.col("n_words") * F.col("copies"), F.lit(0))
    return sums.select("key", "n_words", (F.col("target") / n).alias("target_loss"),
                       (F.col("background") / n).alias("background_loss"))


def score_documents(docs: DataFrame, target: str, text: str = "text", out: str = "losses") -> DataFrame:
    """``docs`` with a struct column ``out``, in place of any column of that name.

    ``target`` names the boolean column that marks target documents; null counts as false.
    ``out`` holds ``n_words``, the mean losses ``target_loss`` and ``background_loss`` in
    nats a word, and their difference ``score``. Texts without words have null losses. With
    no target documents, the target model knows nothing and gives all words one loss.
    Copies of a text have equal losses.
    """
    docs = docs.drop(out)
    own, key = (f"{name}_{uuid.uuid4().hex}" for name in ("own", "key"))
    address = F.unhex(F.md5(F.col(text)))
    found = text_losses(docs.where(F.col(text).isNotNull()).select(
        address.alias("key"), F.col(text).alias("text"), F.coalesce(target, F.lit(False)).alias("target")))
    losses = F.struct(F.coalesce("n_words", F.lit(0).cast("long")).alias("n_words"), "target_loss", "background_loss",
                      (F.col("target_loss") - F.col("background_loss")).alias("score"))
    return docs.withColumn(own, address).join(
        found.select(F.col("key").alias(key), losses.alias(out)), F.col(own) == F.col(key), "left").withColumn(
        out, F.coalesce(out, F.expr("named_struct('n_words', 0L, 'target_loss', CAST(null AS double), "
                                    "'background_loss', CAST(null AS double), 'score', CAST(null AS double))"))
    ).drop(own, key)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document against those labelled as good and not toxic."""
    good = (read_table(spark, tables_dir, "labels").where("quality = 1 and toxic = 0")
            .select("doc_id").distinct().withColumn("good", F.lit(True)))
    if good.count() <= BROADCAST_IDS:
        good = F.broadcast(good)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text").join(good, "doc_id", "left")
    return score_documents(docs, "good").select("doc_id", "losses.*")
