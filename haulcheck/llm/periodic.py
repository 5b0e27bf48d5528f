"""Find stretches of text that repeat with a fixed period, and cut each to one period.

A square is two equal stretches side by side. Each run of period ``p`` ends in a square of
period ``p`` whose two halves go on differently, so in the suffix array the halves lie in
the same LCP interval of depth ``p`` but in different children of it. For each interval it
is enough to look at the suffixes of the smaller child: does the suffix ``p`` words before
or after lie in the other one? The squares found are rotated to the left for as long as the
words agree, which makes them whole runs. Intervals are ranges of an array; no tree is built.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulcheck.llm import words as W

MIN_WORDS = 6
MIN_REPEATS = 4

RUN = T.StructType([T.StructField(name, T.LongType(), False) for name in ("start", "length", "period")])
FOUND = T.StructType([
    T.StructField("n_words", T.LongType(), False),
    T.StructField("runs", T.ArrayType(RUN, False), False),
    T.StructField("collapsed", T.StringType(), False),
])

# Suffixes looked at in one step.
_CHUNK = 1 << 20


def recurring(hashes: np.ndarray, group: np.ndarray, repeats: int,
              least: int) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the words that may lie in runs, and a symbol for each.

    Every word of a run stands in it ``repeats`` times, so rarer words split a text into
    stretches that can be searched apart. Symbols of different stretches differ.
    """
    at = np.arange(len(hashes))
    for _ in range(3):
        symbols, count = np.unique(W.mix(hashes[at] ^ W.mix(group.astype(np.uint64) + np.uint64(1))),
                                   return_inverse=True, return_counts=True)[1:]
        often = count[symbols] >= repeats
        at, group, symbols = at[often], group[often], symbols[often]
        if not len(at):
            break
        new = np.append(True, (np.diff(at) != 1) | (np.diff(group) != 0))
        sizes = np.diff(np.append(np.flatnonzero(new), len(at)))
        long = np.repeat(sizes >= least, sizes)
        at, group, symbols = at[long], np.cumsum(new)[long], symbols[long]
    # Once more, as words of one text share symbols across its stretches.
    return at, np.unique(group.astype(np.int64) * (len(hashes) + 1) + symbols, return_inverse=True)[1]


def sort_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array and its inverse, by doubling the length compared of suffixes still tied."""
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    rank = np.zeros(n + 1, np.int64)  # the last one stands for the end of the text
    slots, key, step = np.arange(n), symbols[order], 1
    while True:
        new = np.append(True, key[1:] != key[:-1])
        heads = np.flatnonzero(new)
        sizes = np.diff(np.append(heads, len(key)))
        rank[order[slots]] = np.repeat(slots[heads], sizes) + 1
        slots = slots[np.repeat(sizes > 1, sizes)]
        if not len(slots):
            return order, rank[:n] - 1
        tied = order[slots]
        key = (rank[tied] << 32) | rank[np.minimum(tied + step, n)]
        by_key = np.argsort(key)
        order[slots], key = tied[by_key], key[by_key]
        step *= 2


def agreement(symbols: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols from each ``a`` on equal those from ``b`` on; ``a`` and ``b`` differ."""
    ended = np.append(symbols, -1)
    found = np.zeros(len(a), np.int64)
    live = np.arange(len(a))
    for step in range(32):
        live = live[ended[a[live] + step] == ended[b[live] + step]]
        if not len(live):
            return found
        found[live] += 1
    for i in live.tolist():
        x, y, size = int(a[i]) + 32, int(b[i]) + 32, 64
        while True:
            room = min(size, len(ended) - max(x, y))
            other = np.flatnonzero(ended[x:x + room] != ended[y:y + room])
            if len(other):
                found[i] = x + other[0] - a[i]
                break
            x, y, size = x + room, y + room, size * 2
    return found


def common_prefixes(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each place in the suffix array, the length shared with the suffix before it.

    Only where the symbols before both suffixes differ is the length counted; everywhere else
    it is one less than at the place before in the text.
    """
    n = len(symbols)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    here = np.arange(n)
    counted = (here == 0) | (before <= 0) | (symbols[here - 1] != symbols[before - 1])
    a = np.flatnonzero(counted & (before >= 0))
    shared = np.zeros(n, np.int64)
    shared[a] = agreement(symbols, a, before[a])
    last = np.maximum.accumulate(np.where(counted, here, 0))
    return (shared[last] - (here - last))[order]


def _children(depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the interval that each place of the suffix array splits begins and ends."""
    depths = depth.tolist()
    depths[0] = -1
    begin, end = array("q", bytes(8 * len(depths))), array("q", [len(depths)]) * len(depths)
    open_ = [0]
    for k in range(1, len(depths)):
        d = depths[k]
        while depths[open_[-1]] >= d:
            end[open_.pop()] = k
        begin[k] = open_[-1]
        open_.append(k)
    return np.frombuffer(begin, np.int64), np.frombuffer(end, np.int64)


def branching_squares(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of all squares that no longer hold when moved one symbol on."""
    order, rank = sort_suffixes(symbols)
    depth = common_prefixes(symbols, order)
    begin, end = _children(depth)
    split = np.flatnonzero(depth > 0)
    begin, end, depth = begin[split], end[split], depth[split]
    left = split - begin <= end - split
    small, size = np.where(left, begin, split), np.minimum(split - begin, end - split)
    low, high = np.where(left, split, begin), np.where(left, end, split)
    starts, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    total = np.append(0, np.cumsum(size))
    first = 0
    while first < len(split):
        last = max(first + 1, int(np.searchsorted(total, total[first] + _CHUNK, side="right")) - 1)
        node = np.repeat(np.arange(first, last), size[first:last])
        suffix = order[small[node] + np.arange(len(node)) - (total[node] - total[first])]
        for other in (suffix + depth[node], suffix - depth[node]):
            place = rank[np.clip(other, 0, len(rank) - 1)]
            hit = ((other >= 0) & (other < len(rank)) & (place >= low[node]) & (place < high[node]))
            starts.append(np.minimum(suffix, other)[hit])
            periods.append(depth[node[hit]])
        first = last
    return np.concatenate(starts), np.concatenate(periods)


def maximal_runs(symbols: np.ndarray, repeats: int, least: int) -> np.ndarray:
    """Rows of start, length and smallest period of all runs that are long enough."""
    if not len(symbols):
        return np.zeros((0, 3), np.int64)
    starts, periods = branching_squares(symbols)
    ends = starts + 2 * periods
    by_end = np.lexsort((periods, ends))
    ends, periods = ends[by_end], periods[by_end]
    backwards = symbols[::-1]
    found = [np.zeros((0, 3), np.int64)]
    while len(ends):
        # The smallest period of each end; its multiples within the run are the same run.
        heads = np.flatnonzero(np.append(True, ends[1:] != ends[:-1]))
        end, period = ends[heads], periods[heads]
        from_end = len(symbols) - end + 2 * period
        length = 2 * period + agreement(backwards, from_end, from_end - period)
        long = length >= np.maximum(least, repeats * period)
        found.append(np.stack([end - length, length, period], 1)[long])
        own = np.repeat(np.arange(len(heads)), np.diff(np.append(heads, len(ends))))
        rest = (periods % period[own] != 0) | (2 * periods > length[own])
        ends, periods = ends[rest], periods[rest]
    return np.concatenate(found)


def _search(batches: Iterator[pa.RecordBatch], text: str, repeats: int, least: int,
            out: str) -> Iterator[pa.RecordBatch]:
    for batch in W.slices(batches, text):
        words = W.split_words(batch.column(text), W.SPACED)
        at, symbols = recurring(words.hashes, words.text_of(), repeats, least)
        runs = maximal_runs(symbols, repeats, least)
        runs[:, 0] = at[runs[:, 0]]
        runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
        # +1 where a stretch to drop begins and -1 behind its end.
        change = np.zeros(len(words.starts) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        kept = np.cumsum(change[:-1]) == 0
        owner = np.searchsorted(words.first, runs[:, 0], side="right") - 1
        runs[:, 0] -= words.first[owner]
        counts = np.bincount(owner, minlength=batch.num_rows)
        collapsed = []
        for row, passage in enumerate(batch.column(text).cast(pa.binary()).to_pylist()):
            parts = (passage or b"").split()
            if counts[row]:
                mask = kept[words.first[row]:words.first[row + 1]]
                parts = [parts[i] for i in np.flatnonzero(mask).tolist()]
            collapsed.append(b" ".join(parts))
        rows = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in range(3)], RUN.names)
        offsets = pa.array(np.append(0, np.cumsum(counts)).astype(np.int32))
        yield W.with_struct(batch, out, {
            "n_words": pa.array(words.counts()), "runs": pa.ListArray.from_arrays(offsets, rows),
            "collapsed": pa.array(collapsed, pa.binary()).cast(pa.string())})


def collapse_runs(docs: DataFrame, text: str = "text", min_repeats: int = MIN_REPEATS,
                  min_words: int = MIN_WORDS, out: str = "periodic") -> DataFrame:
    """``docs`` with a struct column ``out``, in place of any column of that name.

    It holds ``n_words``, ``runs`` (``start``, ``length`` and smallest ``period`` in words, by
    start, then period) and ``collapsed`` (the words that no run repeats, joined by one space).
    A run is a stretch of ``min_words`` words or more, at least ``min_repeats`` periods long,
    that can't be made longer. Words are runs of characters other than ASCII white space.

    Null and empty texts have no words, no runs and an empty ``collapsed``. Each text is
    searched by itself and whole, in memory in proportion to its length, so repeated rows get
    equal results.
    """
    if min_repeats < 2:
        raise ValueError("a run has two periods at least")
    docs = docs.drop(out)
    schema = T.StructType([*docs.schema.fields, T.StructField(out, FOUND)])
    return docs.mapInArrow(lambda batches: _search(batches, text, min_repeats, min_words, out), schema)


def run_summary(docs: DataFrame) -> DataFrame:
    """The runs of each of ``docs`` (``doc_id``, ``text``): their number, the one that repeats most,
    and digests of all runs and of the collapsed text.

    Of runs that repeat equally often, the first and then the one of the shortest period counts.
    """
    found = collapse_runs(docs).select("doc_id", "periodic.*")
    most = F.aggregate("runs", F.element_at(F.slice("runs", 1, 1), 1), lambda best, r: F.when(
        r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("most", F.when(F.size("runs") > 0, most)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.*",
        F.floor(1000 * F.col("most.length") / F.col("most.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
