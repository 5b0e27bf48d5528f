"""Find benchmark passages in documents with a Wu-Manber multi-pattern search over words.

Patterns are windows of consecutive benchmark words. A shift table on blocks of two words
says how far the search may jump, so most words are never looked at. Where it allows no
jump, the window's last block selects the patterns to try, and a comparison word by word
confirms each occurrence. All strips of a slice of text advance together in numpy.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulcheck.llm import words as W
from haulcheck.session import read_table

WINDOW = 13
# A document counts as contaminated when at least one word in this many is hit.
SHARE = 20
# Benchmark text searched for in one pass. It bounds what is broadcast (some 30 MB); a
# larger benchmark is searched in several passes.
BLOCK_WORDS = 200_000

_STRIP = 512
_TABLE_BITS = 18

FOUND = T.StructType([
    T.StructField("n_words", T.LongType(), False),
    T.StructField("hits", T.ArrayType(T.LongType(), False), False),
    T.StructField("items", T.ArrayType(T.LongType(), False), False),
])
_HITS = pa.struct([("n_words", pa.int64()), ("hits", pa.list_(pa.int64())),
                   ("items", pa.list_(pa.int64()))])


class PatternGroup:
    """Patterns searched for together: a shift table and buckets by last block."""

    def __init__(self, patterns: dict[tuple[int, ...], set[int]]):
        rows = list(patterns)
        self.shortest = min(map(len, rows))
        self.block = min(2, self.shortest)
        self.lengths = np.array([len(r) for r in rows])
        self.words = np.zeros((len(rows), max(self.lengths)), np.uint64)
        for i, r in enumerate(rows):
            self.words[i, :len(r)] = r
        self.owners = [np.array(sorted(patterns[r]), np.int64) for r in rows]
        free = self.shortest - self.block + 1
        self.shift = np.full(1 << _TABLE_BITS, free, np.int64)
        for end in range(self.block - 1, self.shortest):
            at = self._slot(self._blocks(self.words, end))
            np.minimum.at(self.shift, at, self.shortest - 1 - end)
        last = self._blocks(self.words, self.shortest - 1)
        self.order = np.argsort(last, kind="stable")
        self.last = last[self.order]

    def _blocks(self, rows: np.ndarray, end: int) -> np.ndarray:
        if self.block == 1:
            return W.mix(rows[:, end])
        return W.mix(rows[:, end - 1] * np.uint64(31) + rows[:, end])

    def _blocks_at(self, hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if self.block == 1:
            return W.mix(hashes[ends])
        return W.mix(hashes[ends - 1] * np.uint64(31) + hashes[ends])

    @staticmethod
    def _slot(blocks: np.ndarray) -> np.ndarray:
        return (blocks >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)

    def search(self, words: W.Words) -> tuple[np.ndarray, np.ndarray]:
        """First word and pattern number of every occurrence."""
        begin, end = words.first[:-1] + self.shortest - 1, words.first[1:]
        strips = np.maximum(0, -(-(end - begin) // _STRIP))
        nth = np.arange(strips.sum()) - np.repeat(np.cumsum(strips) - strips, strips)
        at = np.repeat(begin, strips) + nth * _STRIP
        stop = np.minimum(at + _STRIP, np.repeat(end, strips))
        found = []
        while len(at):
            blocks = self._blocks_at(words.hashes, at)
            jump = self.shift[self._slot(blocks)]
            halt = jump == 0
            if halt.any():
                found.append((at[halt], blocks[halt]))
            at = at + np.maximum(jump, 1)
            on = at < stop
            at, stop = at[on], stop[on]
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return self._confirm(words, np.concatenate([x for x, _ in found]),
                             np.concatenate([x for _, x in found]))

    def _confirm(self, words: W.Words, ends: np.ndarray,
                 blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        low = np.searchsorted(self.last, blocks)
        many = np.searchsorted(self.last, blocks, side="right") - low
        nth = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        pattern = self.order[np.repeat(low, many) + nth]
        start = np.repeat(ends - self.shortest + 1, many)
        limit = words.first[np.searchsorted(words.first, start, side="right")]
        for j in range(self.words.shape[1]):
            length = self.lengths[pattern]
            same = (length <= j) | ((start + length <= limit) & (
                words.hashes[np.minimum(start + j, len(words.hashes) - 1)]
                == self.words[pattern, j]))
            pattern, start, limit = pattern[same], start[same], limit[same]
        return start, pattern


def pattern_groups(items: Iterable[tuple[int | None, str | None]],
                   window: int = WINDOW) -> list[PatternGroup]:
    """Patterns of benchmark items: whole windows, and apart from them shorter items."""
    full: dict[tuple[int, ...], set[int]] = {}
    short: dict[tuple[int, ...], set[int]] = {}
    for item, text in items:
        hashes = W.split_words(pa.array([text], pa.string()), W.ALNUM_LOWER).hashes.tolist()
        if not hashes:
            continue
        into = full if len(hashes) >= window else short
        for i in range(max(1, len(hashes) - window + 1)):
            owners = into.setdefault(tuple(hashes[i:i + window]), set())
            if item is not None:
                owners.add(item)
    return [PatternGroup(x) for x in (full, short) if x]


def _merged(rows: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Union of word ranges, sorted."""
    order = np.lexsort((start, rows))
    rows, start, end = rows[order], start[order], end[order]
    # Ranges of different texts don't meet: word numbers run on over all texts of a slice.
    reach = np.maximum.accumulate(end) if len(end) else end
    new = np.ones(len(rows), bool)
    new[1:] = (start[1:] > reach[:-1]) | (rows[1:] != rows[:-1])
    heads = np.flatnonzero(new)
    return rows[heads], start[heads], np.append(reach[heads[1:] - 1], reach[-1:])


def scan(batches: Iterator[pa.RecordBatch], text: str, out: str, groups: list[PatternGroup],
         others: str | None = None) -> Iterator[pa.RecordBatch]:
    """Add what ``groups`` find in each text, and what column ``others`` lists beside it."""
    for batch in W.slices(batches, text):
        words = W.split_words(batch.column(text), W.ALNUM_LOWER)
        rows, starts, ends, owners = [], [], [], [set() for _ in range(batch.num_rows)]
        if others:
            for i, parts in enumerate(batch.column(others).to_pylist()):
                for part in parts or ():
                    spans = np.array(part["hits"], np.int64).reshape(-1, 2) + words.first[i]
                    rows.append(np.full(len(spans), i))
                    starts.append(spans[:, 0])
                    ends.append(spans[:, 1])
                    owners[i].update(part["items"])
            batch = batch.drop_columns([others])
        for group in groups:
            start, pattern = group.search(words)
            row = np.searchsorted(words.first, start, side="right") - 1
            rows.append(row)
            starts.append(start)
            ends.append(start + group.lengths[pattern])
            for i, p in set(zip(row.tolist(), pattern.tolist())):
                owners[i].update(group.owners[p].tolist())
        none = [np.zeros(0, np.int64)]
        row, start, end = _merged(*(np.concatenate(x or none) for x in (rows, starts, ends)))
        spans = np.stack([start - words.first[row], end - words.first[row]], 1).ravel()
        counts = np.bincount(row, minlength=batch.num_rows)
        yield W.with_struct(batch, out, {
            "n_words": pa.array(words.counts(), pa.int64()),
            "hits": W.lists(spans, 2 * counts, pa.int64()),
            "items": pa.array([sorted(x) for x in owners], pa.list_(pa.int64())),
        })


def _blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[list[PatternGroup]]:
    """Pattern groups of the benchmark, ``BLOCK_WORDS`` words at a time; one list at least."""
    rows, size, made = [], 0, False
    for item, passage in benchmark.select(F.col(item_id).cast("long"), text).toLocalIterator():
        rows.append((item, passage))
        size += len((passage or "").split())
        if size >= BLOCK_WORDS:
            if groups := pattern_groups(rows):
                made = True
                yield groups
            rows, size = [], 0
    groups = pattern_groups(rows)
    if groups or not made:
        yield groups


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                  item_id: str = "item_id", item_text: str = "text",
                  out: str = "found") -> DataFrame:
    """``docs`` with a struct column ``out``, in place of any column of that name.

    It holds ``n_words``; ``hits``, the word ranges inside occurring windows as start, end,
    start, end and so on, merged and in order; and ``items``, the ids of items with an
    occurring window. Null and empty texts have no words and no hits. Items without words
    are never found; one without an id marks words but isn't listed. Repeated items or
    rows change nothing but their own row.
    """
    spark = docs.sparkSession
    docs = docs.drop(out)
    first, *more = [spark.sparkContext.broadcast(g) for g in _blocks(benchmark, item_id, item_text)]
    others = None
    if more:
        # What further parts of the benchmark find is joined by the text's MD5. Texts move for
        # that one join, however large the benchmark is.
        key, others = (f"{name}_{uuid.uuid4().hex}" for name in ("key", "others"))
        texts = docs.where(F.col(text).isNotNull()).select(F.unhex(F.md5(text)).alias("key"), F.col(text).alias("text"))
        found = reduce(DataFrame.unionByName, (_found(texts, groups) for groups in more))
        docs = docs.withColumn(key, F.unhex(F.md5(text))).join(found.groupBy(F.col("key").alias(key)).agg(
            F.collect_set(F.struct("hits", "items")).alias(others)), key, "left").drop(key)
    schema = T.StructType([*(f for f in docs.schema.fields if f.name != others), T.StructField(out, FOUND)])
    return docs.mapInArrow(lambda batches: scan(batches, text, out, first.value, others), schema)


def _found(texts: DataFrame, groups: Broadcast) -> DataFrame:
    """Hits and items of the texts in which ``groups`` find something."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in scan(batches, "text", "found", groups.value):
            hits, items = (batch.column("found").field(x) for x in ("hits", "items"))
            rows = pa.RecordBatch.from_arrays([batch.column("key"), hits, items], ["key", "hits", "items"])
            yield rows.filter(pc.greater(pc.list_value_length(hits), 0))

    return texts.mapInArrow(run, "key binary, hits array<long>, items array<long>")


def with_verdict(found: DataFrame, out: str = "found") -> DataFrame:
    """Add ``n_hit`` and ``contaminated`` to what :func:`find_passages` returned."""
    hits = F.col(f"{out}.hits")
    n_hit = F.aggregate(
        F.transform(hits, lambda x, i: F.when(i % 2 == 0, -x).otherwise(x)),
        F.lit(0).cast("long"), lambda a, x: a + x)
    return found.withColumn(out, F.col(out).withField("n_hit", n_hit)).withColumn(
        out, F.col(out).withField("contaminated", (F.col(f"{out}.n_hit") > 0)
                                  & (SHARE * F.col(f"{out}.n_hit") >= F.col(f"{out}.n_words"))))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many of its words come from benchmark items, and which."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = with_verdict(find_passages(docs, read_table(spark, tables_dir, "benchmark")))
    ids = F.array_join(F.array_sort(F.transform("found.items", lambda x: x.cast("string"))), ",")
    return found.select(
        "doc_id", "found.n_words", "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"), "found.contaminated")
