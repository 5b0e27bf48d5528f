"""Rearrange texts so that a model learns to fill in a missing middle, and undo it.

A text is cut at two line ends into prefix, middle and suffix; the middle moves to the end
and a marker stands before each part. Whole batches are rearranged at once: the three parts
of a text each move by one distance, so adding up the changes of distance at the cuts gives
every byte of the batch its new place, and one scatter writes the output. Restoring finds
the markers, works out the same way where every byte came from, and gathers them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulcheck.llm import words as W
from haulcheck.session import read_table


class Markers(NamedTuple):
    """What stands before the prefix, the suffix and the middle."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


class Rates(NamedTuple):
    """How many texts in a hundred are rearranged, and how many of these with the suffix first."""

    rearranged: int = 100
    suffix_first: int = 50


PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
_FORMS = np.array([PLAIN, PREFIX_FIRST, SUFFIX_FIRST])

INFILL = T.StructType([
    T.StructField("n_lines", T.LongType(), False),
    T.StructField("form", T.StringType(), False),
    T.StructField("prefix_chars", T.LongType()),
    T.StructField("middle_chars", T.LongType()),
    T.StructField("output", T.StringType(), False),
])


def _check(markers: Markers) -> None:
    """Refuse markers that could be found astride a marker and the text beside it."""
    for a in markers:
        for b in markers:
            if not a or (a is not b and a in b) or any(a.endswith(b[:n]) for n in range(1, len(b)) if b[:n] != a):
                raise ValueError(f"markers {a!r} and {b!r} can't be told apart in every text")


def places(data: np.ndarray, marker: bytes) -> np.ndarray:
    """Where ``marker`` begins in ``data``."""
    at = np.flatnonzero(data[:max(0, len(data) - len(marker) + 1)] == marker[0])
    for i, byte in enumerate(marker[1:], 1):
        at = at[data[at + i] == byte]
    return at


def _holds(data: np.ndarray, at: np.ndarray, marker: bytes) -> np.ndarray:
    """For each text, whether ``marker`` stands in it."""
    found = places(data, marker)
    owner = np.searchsorted(at, found, side="right") - 1
    held = np.zeros(len(at) - 1, bool)
    held[owner[found + len(marker) <= at[owner + 1]]] = True
    return held


def _moves(size: int, starts: list[np.ndarray], shifts: list[np.ndarray]) -> np.ndarray:
    """How far each of ``size`` bytes moves, from where each part starts and its own distance.

    Parts are given text by text in the order of ``starts``; empty ones cancel out.
    """
    at, shift = (np.stack(x, 1).ravel() for x in (starts, shifts))
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, at, np.diff(shift, prepend=0))
    return np.cumsum(change[:-1])


def _strings(data: np.ndarray, at: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.large_string(), len(at) - 1, [
        None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(data)]).cast(pa.string())


def rearrange(texts: pa.Array, draws: np.ndarray, markers: Markers = Markers(),
              rates: Rates = Rates()) -> dict[str, pa.Array]:
    """The fields of :data:`INFILL` for each text; ``draws`` has four random numbers for each."""
    data, at = W.text_buffer(texts)
    begin, end = at[:-1], at[1:]
    signs = [m.encode() for m in markers]
    breaks = np.flatnonzero(data == 10)
    first = np.searchsorted(breaks, begin)
    full = np.searchsorted(breaks, end) - first
    open_ = np.zeros(len(begin), bool)
    some = end > begin
    open_[some] = data[end[some] - 1] != 10
    lines = full + open_

    def byte_of(cut: np.ndarray) -> np.ndarray:
        inner = (cut > 0) & (cut <= full)
        place = np.where(cut == 0, begin, end)
        place[inner] = breaks[(first + cut - 1)[inner]] + 1
        return place

    cuts = np.sort(draws[:, :2].astype(np.int64) % (lines + 1)[:, None], axis=1)
    one, two = byte_of(cuts[:, 0]), byte_of(cuts[:, 1])
    moved = some & (draws[:, 2] % 100 < rates.rearranged)
    for sign in signs:
        moved &= ~_holds(data, at, sign)
    last = moved & (draws[:, 3] % 100 < rates.suffix_first)

    added = np.where(moved, sum(map(len, signs)), 0)
    out_at = np.append(0, np.cumsum(end - begin + added))
    out = np.empty(int(out_at[-1]), np.uint8)
    p, s, m = map(len, signs)
    head = out_at[:-1] + np.where(last, s + end - two + p, p)
    tail = np.where(last, out_at[:-1] + s, head + one - begin + s)
    middle = np.where(last, head + one - begin, tail + end - two) + m
    stay = out_at[:-1] - begin
    shift = _moves(len(data), [begin, one, two], [
        np.where(moved, new - old, stay) for new, old in ((head, begin), (middle, one), (tail, two))])
    out[np.arange(len(data)) + shift] = data
    for sign, part in zip(signs, (head, tail, middle)):
        for i, byte in enumerate(sign):
            out[part[moved] - len(sign) + i] = byte

    chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    form = _FORMS[np.where(last, 2, moved.astype(int))]
    return {"n_lines": pa.array(lines), "form": pa.array(form.tolist(), pa.string()),
            "prefix_chars": pa.array(chars[one] - chars[begin], mask=~moved),
            "middle_chars": pa.array(chars[two] - chars[one], mask=~moved),
            "output": _strings(out, out_at)}


def restore(outputs: pa.Array, forms: pa.Array, markers: Markers = Markers()) -> pa.Array:
    """The texts that :func:`rearrange` made ``outputs`` from."""
    data, at = W.text_buffer(outputs)
    form = np.array(forms.to_pylist(), object)
    moved, last = np.isin(form, (PREFIX_FIRST, SUFFIX_FIRST)), form == SUFFIX_FIRST
    begin, end = at[:-1], at[1:]
    signs = [m.encode() for m in markers]
    size, parts = end - begin, []
    for sign in signs:
        found = places(data, sign)
        # A plain text may hold markers of its own; a rearranged one has each of them once.
        found = found[moved[np.searchsorted(at, found, side="right") - 1]]
        if len(found) != moved.sum():
            raise ValueError("an output has lost a marker or has one too many")
        part = begin.copy()
        part[moved] = found + len(sign)
        parts.append(part)
        size = size - np.where(moved, len(sign), 0)
    head, tail, middle = parts
    p, s, m = map(len, signs)
    # Behind each part stands the next one's marker, or the text ends.
    head_size = np.where(moved, np.where(last, middle - m, tail - s) - head, end - begin)
    tail_size = np.where(moved, np.where(last, head - p, middle - m) - tail, 0)
    text_at = np.append(0, np.cumsum(size))
    one = text_at[:-1] + head_size
    two = text_at[1:] - tail_size
    shift = _moves(int(text_at[-1]), [text_at[:-1], one, two], [
        head - text_at[:-1], np.where(moved, middle - one, head - text_at[:-1]),
        np.where(moved, tail - two, head - text_at[:-1])])
    return _strings(data[np.arange(int(text_at[-1])) + shift], text_at)


def fill_in_middle(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", seed: int = 7,
                   markers: Markers = Markers(), rates: Rates = Rates(), out: str = "infill") -> DataFrame:
    """``docs`` with a struct column ``out``, in place of any column of that name.

    It holds ``n_lines``; ``form``, which is ``psm`` (prefix, suffix, middle), ``spm`` (suffix,
    prefix, middle) or ``plain``; ``prefix_chars`` and ``middle_chars``, null in a plain text;
    and ``output``. Cuts and form are drawn from ``seed`` and the document's id, so they don't
    change from run to run and repeated rows get equal results; rows without an id draw alike.

    Empty and null texts, and texts that hold a marker, stay plain. Texts are never cut short.
    """
    _check(markers)
    draw = f"{out} draws"
    while draw in docs.columns:
        draw += "_"
    docs = docs.drop(out)
    schema = T.StructType([*docs.schema.fields, T.StructField(out, INFILL)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches, text):
            digests = b"".join(batch.column(draw).to_pylist())
            draws = np.frombuffer(digests, ">u4").reshape(batch.num_rows, -1).astype(np.int64)
            yield W.with_struct(batch.drop_columns([draw]), out,
                                rearrange(batch.column(text), draws, markers, rates))

    drawn = F.unhex(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256))
    return docs.withColumn(draw, drawn).mapInArrow(run, schema)


def restore_texts(docs: DataFrame, output: str = "output", form: str = "form",
                  markers: Markers = Markers(), out: str = "restored") -> DataFrame:
    """``docs`` with a string column ``out``: the text that ``output`` was made from.

    A null output counts as empty. An output whose form says that it was rearranged but which
    lacks a marker is an error.
    """
    docs = docs.drop(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches, output):
            yield batch.append_column(out, restore(batch.column(output), batch.column(form), markers))

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(out, T.StringType(), False)]))


def document_infills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document rearranged and restored: form, sizes of the parts, and digests of both texts."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    made = fill_in_middle(docs).select("doc_id", "infill.*")
    return restore_texts(made).select(
        "doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))
