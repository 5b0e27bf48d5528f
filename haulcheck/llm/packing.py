"""Pack tokenised documents into sequences of fixed length by best-two-fit.

A sequence is filled greedily, largest document first. If a gap stays, its smallest
document gives way to two unpacked ones that together fill the widened gap better. The plan
needs only the number of pieces of each length, a table no longer than a sequence, so it
covers the whole corpus at once and equal sequences are planned in one step. Spark then
gives each piece the place that its length and its number among equals stand for.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulcheck.llm import words as W
from haulcheck.session import checkpoint_root, read_table

SEQUENCE_TOKENS = 2048
# Token put after each document.
SEPARATOR = 0

# How the vocabulary in byte_bpe_50k.tiktoken splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = {"<|endoftext|>": 50256}


def tokenizer_file() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=1)
def _encoding(ranks: bytes):
    import tiktoken
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("bytes", pat_str=SPLIT, special_tokens=END_OF_TEXT,
                             mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs})


@lru_cache(maxsize=1)
def _patient(definition: str):
    from tokenizers import Tokenizer
    return Tokenizer.from_str(definition)


def encoder(ranks: bytes, definition: str) -> Callable[[str], list[int]]:
    """A function from text to token ids.

    The fast library gives up on some hundred thousand white-space characters in a row; such
    texts go to the slower one, which has the same vocabulary in ``definition``.
    """
    fast = _encoding(ranks).encode

    def encode(text: str) -> list[int]:
        try:
            return fast(text, allowed_special="all")
        except ValueError:
            return _patient(definition).encode(text, add_special_tokens=False).ids

    return encode


def cut(tokens: int, size: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces: all full, but for the first."""
    head = tokens % size or min(tokens, size)
    return [(0, head), *((i, size) for i in range(head, tokens, size))]


def _pieces(batches: Iterator[pa.RecordBatch], encode: Callable[[str], list[int]],
            size: int) -> Iterator[pa.RecordBatch]:
    for batch in W.slices(batches, "text"):
        rows, nth, starts, lengths, sums = [], [], [], [], []
        for row, text in enumerate(batch.column("text").to_pylist()):
            ids = np.array([*encode(text or ""), SEPARATOR], "<u4")
            for piece, (start, length) in enumerate(cut(len(ids), size)):
                rows.append(row)
                nth.append(piece)
                starts.append(start)
                lengths.append(length)
                sums.append(zlib.crc32(ids[start:start + length].tobytes()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(pa.array(rows)), pa.array(nth, pa.int32()), pa.array(starts),
             pa.array(lengths), pa.array(sums)], ["id", "piece", "start", "length", "ids_crc32"])


class Slots(NamedTuple):
    """Runs of places for pieces of one length.

    Piece number ``rank[i] + n`` of length ``length[i]`` goes to sequence
    ``sequence[i] + n``, at ``offset[i]``.
    """

    length: np.ndarray
    rank: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


def _tighter_pair(left: np.ndarray, room: int, least: int) -> tuple[int, int] | None:
    """Two available lengths with the largest sum over ``least`` that ``room`` holds."""
    lengths = np.flatnonzero(left[:room])
    if not len(lengths):
        return None
    below = np.zeros(room + 1, np.int64)
    below[lengths] = lengths
    below = np.maximum.accumulate(below)
    other = below[room - lengths]
    alone = (other == lengths) & (left[lengths] < 2)
    other = np.where(alone, below[lengths - 1], other)
    sums = np.where(other > 0, lengths + other, 0)
    best = int(sums.argmax())
    return (int(lengths[best]), int(other[best])) if sums[best] > least else None


def plan(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> Slots:
    """Places for ``counts[length]`` pieces of each length."""
    left = np.zeros(size + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    done = np.zeros(size + 1, np.int64)
    slots: list[tuple[int, int, int, int]] = []
    sequence = 0
    while left.any():
        gap, free, members = size, left.copy(), Counter()
        while len(fitting := np.flatnonzero(free[:gap + 1])):
            length = int(fitting[-1])
            n = min(int(free[length]), gap // length)
            members[length] += n
            free[length] -= n
            gap -= n * length
        smallest = min(members)
        if gap and (pair := _tighter_pair(free, gap + smallest, smallest)):
            members[smallest] -= 1
            members.update(pair)
        members = +members
        times = min(int(left[length]) // n for length, n in members.items())
        offset = 0
        for length, n in members.items():
            for _ in range(n):
                slots.append((length, int(done[length]), sequence, offset))
                done[length] += times
                offset += length
            left[length] -= n * times
        sequence += times
    return Slots(*np.array(sorted(slots), np.int64).reshape(-1, 4).T)


def _ranked(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0, however many there are of one length."""
    parts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    base = salted.groupBy("length", "salt").count().select(
        "length", "salt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    nth = F.row_number().over(Window.partitionBy("length", "salt").orderBy("id", "piece", "ids_crc32"))
    return salted.withColumn("nth", nth).join(base, ["length", "salt"]).withColumn(
        "rank", F.col("base") + F.col("nth") - 1).drop("salt", "base", "nth")


def pack(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
         size: int = SEQUENCE_TOKENS, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document goes, other columns left out.

    Columns: ``id``; ``piece``, from 0; ``start``, the document's tokens before it;
    ``length``; ``ids_crc32``, the CRC-32 of its token ids as little-endian 32-bit numbers;
    ``sequence_id`` and ``offset``, its place. A document is its text's tokens and a
    separator, so null and empty texts take one token. Only longer documents than a
    sequence are cut; then the first piece takes what the full ones leave. Repeated rows
    are packed each. Texts of any length are read whole. ``tokenizer`` is the path of the
    vocabulary's ``.tiktoken`` file; its ``.json`` file lies beside it.
    """
    spark = docs.sparkSession
    path = tokenizer or tokenizer_file()
    with open(path, "rb") as ranks, open(f"{os.path.splitext(path)[0]}.json", encoding="utf-8") as definition:
        vocabulary = spark.sparkContext.broadcast((ranks.read(), definition.read()))
    checkpoint_root(spark)
    source = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    pieces = source.mapInArrow(
        lambda batches: _pieces(batches, encoder(*vocabulary.value), size),
        f"id {kind}, piece int, start long, length long, ids_crc32 long").checkpoint()
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = spark.sparkContext.broadcast(plan(counts, size))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        s = slots.value
        at = np.searchsorted((s.length << 44) | s.rank, (length.to_numpy() << 44) | rank.to_numpy(),
                             side="right") - 1
        return pd.DataFrame({"sequence_id": s.sequence[at] + rank.to_numpy() - s.rank[at],
                             "offset": s.offset[at]})

    return _ranked(pieces).withColumn("place", place("length", "rank")).select(
        "id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 2,048 tokens."""
    return pack(read_table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")
