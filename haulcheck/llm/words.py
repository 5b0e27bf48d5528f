"""Vectorised splitting and hashing of words in Arrow text columns.

Words are found and hashed with a few numpy passes over the column's own UTF-8 buffer,
so a task reads text at tens of megabytes per second without making Python strings.
A word's hash depends on its bytes alone: every executor computes the same one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text handled at once: large enough for numpy, small enough for the CPU's caches.
SLICE_BYTES = 2 << 20

_M1, _M2, _M3 = (np.uint64(x) for x in
                 (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))
_STEP = 0xD1342543DE82EF95  # odd, so it has an inverse modulo 2**64
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [(1 << 64) - 1], dtype=np.uint64)


class WordRule(NamedTuple):
    """Which bytes belong to words, and what each byte is read as."""

    inside: np.ndarray
    mapped: np.ndarray | None


def _inside(separators: list[int]) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    table[separators] = False
    return table


def _lower() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


_SPACES = [0x20, *range(0x09, 0x0E)]
# Runs without ASCII white space, as they are and with A-Z in lower case.
SPACED = WordRule(_inside(_SPACES), None)
SPACED_LOWER = WordRule(_inside(_SPACES), _lower())
# Runs of ASCII letters, digits and all characters beyond ASCII, A-Z in lower case.
ALNUM_LOWER = WordRule(
    _inside([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]), _lower())


class Words(NamedTuple):
    """The words of several texts, one after the other.

    ``first[i]:first[i + 1]`` are the words of text ``i``; ``starts`` and ``ends`` are byte
    positions in ``data``.
    """

    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    data: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def starts_of(self, k: int) -> np.ndarray:
        """Indexes of words at which ``k`` consecutive words of one text begin."""
        room = np.repeat(self.first[1:], self.counts()) - np.arange(len(self.starts))
        return np.flatnonzero(room >= k)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * _M2
    h = (h ^ (h >> np.uint64(27))) * _M3
    return h ^ (h >> np.uint64(31))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the texts' offsets in them; null counts as empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)
    at = at[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def split_words(texts: pa.Array, rule: WordRule) -> Words:
    """Find and hash the words of ``texts``."""
    data, at = text_buffer(texts)
    if rule.mapped is not None:
        data = rule.mapped[data]
    size = len(data)
    if not size:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(len(texts) + 1, np.int64), none, none, np.zeros(0, np.uint64), data)
    inside = rule.inside[data]
    before = np.empty(size, bool)
    before[0], before[1:] = False, inside[:-1]
    before[at[:-1][at[:-1] < size]] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty(size, bool)
    after[-1], after[:-1] = False, inside[1:]
    after[at[1:] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(np.searchsorted(starts, at), starts, ends, _hash_spans(data, starts, ends), data)


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte spans, eight bytes a step."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    left = ends - starts
    h = left.astype(np.uint64) * _M1
    h = mix(h ^ (eight[starts] & _KEEP[np.minimum(left, 8)]))
    more = np.flatnonzero(left > 8)
    done = 8
    while len(more):
        chunk = eight[starts[more] + done] & _KEEP[np.minimum(left[more] - done, 8)]
        h[more] = mix((h[more] + _M1) ^ chunk)
        done += 8
        more = more[left[more] > done]
    return h


_powers: tuple[np.ndarray, np.ndarray] | None = None


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the rolling hash's factor and of its inverse."""
    global _powers
    if _powers is None or len(_powers[0]) < n:
        size = max(1 << 16, 1 << int(n - 1).bit_length())
        tables = []
        for base in (_STEP, pow(_STEP, -1, 1 << 64)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table, dtype=np.uint64))
        _powers = tables[0], tables[1]
    return _powers


def rolling(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of every ``k`` consecutive items, by the index of the first.

    Runs over the borders of texts too: pick from it with ``Words.starts_of(k)``.
    """
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    if k == 1:
        return mix(hashes + _M1)
    up, down = _power_tables(len(hashes))
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[:len(hashes)], out=total[1:])
    return mix((total[k:] - total[:-k]) * down[:n] + np.uint64(k))


def slices(batches: Iterator[pa.RecordBatch], text: str,
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into ones of about ``limit`` bytes of text; no text is cut."""
    for batch in batches:
        _, at = text_buffer(batch.column(text))
        row = 0
        while row < batch.num_rows:
            end = int(np.searchsorted(at, at[row] + limit, side="right")) - 1
            end = min(max(end, row + 1), batch.num_rows)
            yield batch.slice(row, end - row)
            row = end


def lists(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list column from concatenated values and each row's number of them."""
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def with_struct(batch: pa.RecordBatch, name: str, fields: dict[str, pa.Array]) -> pa.RecordBatch:
    """``batch`` with a struct column ``name`` at its end, in place of any column so named."""
    keep = [i for i, n in enumerate(batch.schema.names) if n.lower() != name.lower()]
    made = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.RecordBatch.from_arrays([*(batch.column(i) for i in keep), made],
                                      [*(batch.schema.names[i] for i in keep), name])
