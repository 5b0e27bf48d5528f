"""Fingerprint texts by the phrases a Lempel-Ziv compressor would store for them.

The compressor reads a text from the left and cuts it into phrases, each the shortest that
it hasn't met before. Texts that would help to compress one another share many phrases. A
fingerprint keeps the smallest hashes of a text's phrase set, and the overlap of two
fingerprints estimates that of the sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulcheck.llm import words as W

# Hashes in a fingerprint: an estimate of likeness is then off by 0.04, one standard deviation.
SIZE = 128
# Phrases held at once. Beyond that a text goes on with an empty dictionary, so that memory
# stays bounded; the phrases of all its dictionaries count.
DICTIONARY = 1 << 20

_FACTOR = np.uint64(0xD1342543DE82EF95)
_NONE = np.uint32(0xFFFFFFFF)


def phrases(text: bytes, limit: int = DICTIONARY) -> Iterator[np.ndarray]:
    """The phrases of the text, one array for each dictionary.

    A phrase is a number: its last byte, and 256 times the place (from 1) of the phrase that it
    extends by that byte. A last phrase that the dictionary already has adds nothing.
    """
    known: dict[int, int] = {}
    find, node, last = known.get, 0, 0
    for byte in text:
        key = node | byte
        node = find(key)
        if node is None:
            last += 256
            known[key], node = last, 0
            if last == limit * 256:
                yield np.fromiter(known, np.int64, len(known))
                known.clear()
                last = 0
    yield np.fromiter(known, np.int64, len(known))


def hash_phrases(parts: list[np.ndarray]) -> list[np.ndarray]:
    """One hash for each phrase of each dictionary, from the phrase's bytes alone."""
    sizes = [len(x) for x in parts]
    found, first = np.concatenate(parts), np.repeat(np.cumsum([0, *sizes[:-1]]), sizes)
    hashes = np.zeros(len(found), np.uint64)
    live = at = np.arange(len(found))
    while len(live):
        key = found[at]
        hashes[live] = (hashes[live] + (key & 255).astype(np.uint64) + np.uint64(1)) * _FACTOR
        longer = key > 255
        live = live[longer]
        at = (key[longer] >> 8) - 1 + first[live]
    return np.split(W.mix(hashes), np.cumsum(sizes[:-1]))


def signatures(texts: list[bytes], size: int = SIZE) -> list[bytes]:
    """For each text, the ``size`` smallest hashes of its phrase set, ascending, four bytes each."""
    least = [np.zeros(0, np.uint32)] * len(texts)

    def settle(rows: list[int], parts: list[np.ndarray]) -> None:
        for row, hashes in zip(rows, hash_phrases(parts)):
            short = np.minimum((hashes >> np.uint64(32)).astype(np.uint32), _NONE - np.uint32(1))
            short = np.sort(np.append(least[row], short))
            least[row] = short[np.append(True, short[1:] != short[:-1])[:len(short)]][:size]

    rows, parts, held = [], [], 0
    for row, text in enumerate(texts):
        for found in phrases(text):
            rows.append(row)
            parts.append(found)
            held += len(found)
            if held >= DICTIONARY:
                settle(rows, parts)
                rows, parts, held = [], [], 0
    if parts:
        settle(rows, parts)
    return [x.astype(">u4").tobytes() for x in least]


def add_fingerprints(docs: DataFrame, text: str = "text", out: str = "fingerprint",
                     size: int = SIZE) -> DataFrame:
    """``docs`` with a binary column ``out``, in place of any column of that name.

    Equal texts have equal fingerprints. Null and empty texts have an empty one. Texts are
    read whole.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches, text):
            made = signatures([x or b"" for x in batch.column(text).cast(pa.binary()).to_pylist()], size)
            at = [i for i, n in enumerate(batch.schema.names) if n.lower() != out.lower()]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in at), pa.array(made, pa.binary())],
                                             [*(batch.schema.names[i] for i in at), out])

    kept = [f for f in docs.schema.fields if f.name.lower() != out.lower()]
    return docs.mapInArrow(run, T.StructType([*kept, T.StructField(out, T.BinaryType(), False)]))


def _table(column: pd.Series, size: int) -> np.ndarray:
    packed = b"".join((x or b"").ljust(4 * size, b"\xff") for x in column)
    return np.frombuffer(packed, ">u4").reshape(-1, size).astype(np.uint32)


def overlap(a: pd.Series, b: pd.Series, size: int = SIZE) -> pd.Series:
    """Shared part of the phrase sets behind each pair of fingerprints, from 0 to 1."""
    both = np.sort(np.hstack([_table(a, size), _table(b, size)]), axis=1)
    again = np.zeros(both.shape, bool)
    again[:, 1:] = both[:, 1:] == both[:, :-1]
    # The smallest hashes of the union of both sets are among the two fingerprints.
    looked_at = (both != _NONE) & (np.cumsum(~again, axis=1) <= size)
    union = (looked_at & ~again).sum(axis=1)
    return pd.Series(np.where(union > 0, (looked_at & again).sum(axis=1) / np.maximum(union, 1), 1.0))


def likeness(a: str, b: str, size: int = SIZE) -> Column:
    """Likeness of two fingerprint columns, from 0 to 1; two empty ones are alike.

    A null fingerprint counts as empty.
    """
    @F.pandas_udf("double")
    def compare(x: pd.Series, y: pd.Series) -> pd.Series:
        return overlap(x, y, size)

    return compare(a, b)


def compare_versions(docs: DataFrame) -> DataFrame:
    """How alike each text is to an edited version of it and to another document.

    ``docs`` has ``doc_id``, ``text``, ``fingerprint``, ``edited`` and the other document's
    ``next_fingerprint``. Fingerprints are returned as base64.
    """
    both = add_fingerprints(docs.select(
        "doc_id", F.char_length("text").cast("long").alias("n_chars"), "fingerprint", "next_fingerprint", "edited"),
        "edited", "edited_fingerprint")
    return both.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        *(F.base64(c).alias(c) for c in ("fingerprint", "edited_fingerprint")),
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next_fingerprint").alias("near_next"))
