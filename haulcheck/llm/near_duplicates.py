"""Near duplicates by exact Jaccard similarity of word shingles: a grouped prefix join.

Each set is dealt into parts by hash, and each part's whole content is one token. Similar
sets differ in few parts, so with all tokens in one order for the whole corpus they share
one among the first few of each, their prefixes. Large parts come first: they hardly ever
agree by chance, as single shingles of a common passage do. Documents with equal prefix and
size form one group, so copies take part once; groups that share a prefix token and agree in
size are candidates. Only then are groups expanded and their members'
whole sets compared, many at a time as a matrix product. No pairs are ever written: each
step passes on stars, one link per document, whose connected components are the result.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulcheck.llm import blocks
from haulcheck.llm import words as W
from haulcheck.operators.graph import connected_components
from haulcheck.session import checkpoint_root, read_table, shuffles_released

SHINGLE_WORDS = 5
PERCENT = 80
# Sets compared in one task at most twice this many at a time; larger candidate groups are
# compared block by block in several tasks.
BLOCK_SETS = 1024
# So many of the largest candidate groups are compared with a pivot first, a set of this size
# at most; every task gets the pivots.
PIVOTS = 256
PIVOT_BYTES = 1 << 18

# Shingles that more sets than this share are compared as a dense matrix.
_DENSE = 16
# Pairs of sets counted at a time.
_PAIRS = 1 << 20

SIGNED = T.StructType([
    T.StructField("n_shingles", T.LongType(), False),
    T.StructField("own", T.BinaryType()),
])


class Rule(NamedTuple):
    """Shingle length in words and least similarity in percent."""

    words: int = SHINGLE_WORDS
    percent: int = PERCENT


def shingle_sets(texts: pa.Array, k: int) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted hashes; fewer than ``k`` words are one shingle."""
    words = W.split_words(texts, W.SPACED_LOWER)
    every = W.rolling(words.hashes, k)
    out = []
    for i, j in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if j - i >= k:
            own = np.sort(every[i:j - k + 1])
            new = np.ones(len(own), bool)
            new[1:] = own[1:] != own[:-1]
            out.append(own[new])
        else:
            out.append(W.rolling(words.hashes[i:j], max(1, j - i)))
    return out


def signature(shingles: np.ndarray) -> bytes | None:
    """Sixteen bytes that tell sets apart; null for an empty set."""
    if not len(shingles):
        return None
    halves = shingles.sum(dtype=np.uint64), (shingles * shingles).sum(dtype=np.uint64)
    return np.array(halves, np.uint64).tobytes()


@lru_cache(maxsize=1 << 16)
def _levels(percent: int, size: int) -> list[tuple[int, int, int]]:
    """Number, parts and prefix length of the two levels at which a set of ``size`` is compared.

    Level by level sizes grow by the least similarity, so of two similar sets the larger is
    at the smaller one's level or the next.
    """
    out, level, low = [], 0, 1
    while len(out) < 2:
        high = 100 * low // percent
        if high >= size:
            # Similar sets of a and b shingles differ in (100 - p) * (a + b) / (100 + p) at most.
            most = (100 - percent) * 2 * high // (100 + percent)
            partner = min(high, 100 * size // percent)
            own = (100 - percent) * (size + partner) // (100 + percent)
            out.append((level, (most + 1) * 5 // 4 + (most > 0), own + 1))
        level, low = level + 1, high + 1
    return out


def prefix(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The first tokens of a sorted set, those of large parts first, and its group's id."""
    total = np.zeros(len(shingles) + 1, np.uint64)
    np.cumsum(shingles, out=total[1:])
    tokens = []
    for level, parts, length in _levels(percent, len(shingles)):
        owner = ((shingles >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        at = np.searchsorted(owner, np.arange(parts + 1, dtype=np.uint64))
        content = W.mix(total[at[1:]] - total[at[:-1]] + W.mix(
            np.arange(parts, dtype=np.uint64) + np.uint64((level + 1) << 32)))
        small = (4095 - np.minimum(np.diff(at), 4095)).astype(np.uint64)
        rank = (small << np.uint64(52)) | (content >> np.uint64(12))
        tokens.append(W.mix(np.partition(rank, length - 1)[:length]))
    every = np.concatenate(tokens)
    return every, int((W.mix(every.sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles))) & _SHORT)[0])


def _prefixes(batches: Iterator[pa.RecordBatch],
              rule: Rule) -> Iterator[tuple[list[np.ndarray], list[np.ndarray], np.ndarray]]:
    """Sets, prefix tokens and group ids of a slice's texts that have words."""
    for batch in W.slices(batches, "text"):
        sets = [s for s in shingle_sets(batch.column("text"), rule.words) if len(s)]
        if sets:
            tokens, groups = zip(*(prefix(s, rule.percent) for s in sets))
            yield sets, list(tokens), np.array(groups, np.uint64)


_POSTING = np.dtype([("token", "<u8"), ("group", "<u8"), ("set", "<u8"), ("size", "<u8")])
# Six bytes of a hash tell tokens, groups and the sets of one group apart.
_SHORT = np.uint64(0xFFFFFFFFFFFF0000)
_WIDTHS = {"token": 6, "group": 6, "set": 6, "size": 4}


def _pack_postings(part: np.ndarray) -> bytes:
    return b"".join(blocks.planes(part[c] << np.uint64(32) if c == "size" else part[c], n)
                    for c, n in _WIDTHS.items())


def _unpack_postings(packed: bytes) -> np.ndarray:
    part = np.empty(len(packed) // sum(_WIDTHS.values()), _POSTING)
    at = 0
    for c, n in _WIDTHS.items():
        part[c] = blocks.from_planes(packed[at:at + n * len(part)], n)
        at += n * len(part)
    part["size"] >>= np.uint64(32)
    return part


def _postings(batches: Iterator[pa.RecordBatch], table: np.ndarray, rule: Rule,
              buckets: int) -> Iterator[pa.RecordBatch]:
    """Prefix tokens that other documents may have too, packed; equal entries once."""
    held = []
    for sets, tokens, groups in _prefixes(batches, rule):
        lengths = [len(t) for t in tokens]
        part = np.empty(sum(lengths), _POSTING)
        part["token"] = np.concatenate(tokens)
        part["group"] = np.repeat(groups, lengths)
        part["set"] = np.repeat([s.sum(dtype=np.uint64) & _SHORT for s in sets], lengths)
        part["size"] = np.repeat([len(s) for s in sets], lengths)
        held.append(part[blocks.passes(table, part["token"])])
    if held:
        part = _distinct(np.concatenate(held))
        rows = [(b, _pack_postings(part[i:j])) for b, i, j in blocks.split_sorted(part["token"], buckets)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([b for b, _ in rows], pa.int32()), pa.array([x for _, x in rows], pa.binary())],
            ["bucket", "postings"])


def _distinct(part: np.ndarray) -> np.ndarray:
    """Postings by token and size, without repeats."""
    part = part[np.lexsort((part["set"], part["group"], part["size"], part["token"]))]
    new = np.ones(len(part), bool)
    new[1:] = part[1:] != part[:-1]
    return part[new]


def _group_links(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Stars of groups that share a token, cut where sizes are too far apart.

    Each group ``a`` is linked with the smallest one, ``b``, that with itself; ``n`` is the
    number of different sets in ``a``. Stars take fewer rounds to join than chains.
    """
    held: dict[int, list[bytes]] = {}
    for batch in batches:
        for b, part in zip(*(batch.column(c).to_pylist() for c in ("bucket", "postings"))):
            held.setdefault(b, []).append(part)
    while held:
        part = _distinct(np.concatenate([_unpack_postings(x) for x in held.popitem()[1]]))
        same = part["token"][1:] == part["token"][:-1]
        near = same & (
            part["size"][:-1].astype(np.int64) * 100 >= part["size"][1:].astype(np.int64) * percent)
        # A group's sets have all its tokens, so they stand together under each of them.
        group = part["group"].view(np.int64)
        heads = np.flatnonzero(np.append(True, ~same | (group[1:] != group[:-1])))
        held_by = np.diff(np.append(heads, len(part)))
        # Runs of near sizes: all groups of one are linked with its smallest.
        starts = np.flatnonzero(np.append(True, ~near))
        lengths = np.diff(np.append(starts, len(part)))
        least = np.repeat(np.minimum.reduceat(group, starts), lengths)
        pairs = np.stack([group, least, np.repeat(held_by, held_by)], 1)
        pairs = np.unique(pairs[np.repeat(lengths > 1, lengths)], axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in pairs.T.copy()], ["a", "b", "n"])


def _members(batches: Iterator[pa.RecordBatch], table: np.ndarray,
             rule: Rule) -> Iterator[pa.RecordBatch]:
    """Whole sets of the groups that have a candidate; equal sets once a task."""
    seen: set[bytes] = set()
    for sets, _, groups in _prefixes(batches, rule):
        keep = []
        for i in np.flatnonzero(blocks.passes(table, W.mix(groups))).tolist():
            own = signature(sets[i])
            if own not in seen:
                seen.add(own)
                keep.append((int(groups[i].view(np.int64)), own, sets[i].tobytes()))
        if keep:
            group, own, packed = zip(*keep)
            yield pa.RecordBatch.from_arrays(
                [pa.array(group, pa.int64()), pa.array(own, pa.binary()), pa.array(packed, pa.binary())],
                ["group", "own", "shingles"])


def _ranges(counts: np.ndarray) -> np.ndarray:
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def similar_labels(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the smallest number of a set it is linked with over any links."""
    m = len(sets)
    sizes = np.array([len(s) for s in sets])
    tokens, owners = np.concatenate(sets), np.repeat(np.arange(m), sizes)
    order = np.argsort(tokens, kind="stable")
    tokens, owners = tokens[order], owners[order]
    heads = np.flatnonzero(np.append(True, tokens[1:] != tokens[:-1]))
    shared = np.diff(np.append(heads, len(tokens)))
    common = np.zeros(m * m, np.int32)
    few = (shared > 1) & (shared <= _DENSE)
    for n in np.unique(shared[few]).tolist():
        alike = heads[shared == n]
        for i in range(0, len(alike), _PAIRS // n ** 2):
            members = owners[alike[i:i + _PAIRS // n ** 2, None] + np.arange(n)]
            pairs = (members[:, :, None] * m + members[:, None, :]).ravel()
            common += np.bincount(pairs, minlength=m * m)
    common = common.reshape(m, m)
    many = np.flatnonzero(shared > _DENSE)
    for i in range(0, len(many), 1024):
        part = many[i:i + 1024]
        matrix = np.zeros((m, len(part)), np.float32)
        counts = shared[part]
        matrix[owners[np.repeat(heads[part], counts) + _ranges(counts)],
               np.repeat(np.arange(len(part)), counts)] = 1
        common += (matrix @ matrix.T).astype(np.int32)
    linked = np.empty((m, m), bool)
    for row, size, out in zip(common, sizes, linked):
        out[:] = 100 * row.astype(np.int64) >= percent * (size + sizes - row)
    np.fill_diagonal(linked, True)
    labels = np.arange(m, dtype=np.int32)
    while True:
        new = np.where(linked, labels[None, :], np.int32(m)).min(1)
        new = new[new]
        if (new == labels).all():
            return labels
        labels = new


def _verify(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Stars of linked sets for each run of rows with one ``task``."""
    names: list[bytes] = []
    sets: list[np.ndarray] = []
    current = None

    def links() -> Iterator[pa.RecordBatch]:
        if len(sets) > 1:
            labels = similar_labels(sets, percent)
            own = np.flatnonzero(labels != np.arange(len(labels)))
            if len(own):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([names[i] for i in own.tolist()], pa.binary()),
                     pa.array([names[i] for i in labels[own].tolist()], pa.binary())], ["a", "b"])

    for batch in batches:
        for task, own, packed in zip(*(batch.column(c).to_pylist()
                                       for c in ("task", "own", "shingles"))):
            if task != current:
                yield from links()
                names, sets, current = [], [], task
            # Copies follow each other: their rows are sorted by signature.
            if not names or own != names[-1]:
                names.append(own)
                sets.append(np.frombuffer(packed, np.uint64))
    yield from links()


def _places(pairs: DataFrame) -> DataFrame:
    """Each group's cluster of candidates, and in how many blocks its sets are compared.

    Only group ids and counts are joined here, no sets.
    """
    clusters = connected_components(pairs, "a", "b").unionByName(
        pairs.where("a = b").select(F.col("a").alias("node"), F.col("b").alias("root"))).groupBy(
        "node").agg(F.min("root").alias("cluster"))
    counts = pairs.groupBy(F.col("a").alias("node")).agg(F.max("n").alias("n"))
    placed = clusters.join(counts, "node")
    parts = placed.groupBy("cluster").agg(F.ceil(F.sum("n") / BLOCK_SETS).cast("int").alias("parts"))
    return placed.join(parts, "cluster").select("node", "cluster", "parts").checkpoint()


def _tasks(members: DataFrame) -> DataFrame:
    """Give each candidate cluster to one task, a large one to a task per pair of blocks."""
    block = F.pmod(F.xxhash64("own"), F.col("parts")).cast("int")
    return (members.withColumn("block", block)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .select(F.xxhash64("cluster", F.least("block", "other"), F.greatest("block", "other"))
                    .alias("task"), "own", "shingles"))


def _with_pivot(batches: Iterator[pa.RecordBatch], pivots: dict[int, tuple[bytes, np.ndarray]],
                percent: int) -> Iterator[pa.RecordBatch]:
    """Add the signature of the cluster's pivot to sets that are linked with it."""
    for batch in batches:
        linked = []
        for cluster, packed in zip(*(batch.column(c).to_pylist() for c in ("cluster", "shingles"))):
            own, (name, pivot) = np.frombuffer(packed, np.uint64), pivots[cluster]
            common = int((pivot[np.minimum(np.searchsorted(pivot, own), len(pivot) - 1)] == own).sum())
            linked.append(name if 100 * common >= percent * (len(own) + len(pivot) - common) else None)
        yield batch.append_column("pivot", pa.array(linked, pa.binary()))


def _around_pivots(members: DataFrame, percent: int) -> tuple[DataFrame, DataFrame, set[int], Broadcast]:
    """Links and tasks of large clusters, which clusters those are, and the pivots that both need.

    All sets of a cluster are compared with one of them, the pivot, first. Two sets linked with
    it need no comparison. So only the sets apart from it are compared, with all the others:
    variants of one page cost about as much as there are of them, not the square of that.
    """
    spark = members.sparkSession
    # A pivot for each of the largest clusters, of bounded size: 64 MB in all at most.
    pivots = {r.cluster: (bytes(r.own), np.frombuffer(r.shingles, np.uint64)) for r in members.where(
        F.octet_length("shingles") <= PIVOT_BYTES).groupBy("cluster").agg(
        F.min("own").alias("own"), F.min_by("shingles", "own").alias("shingles")).collect()}
    shared = spark.sparkContext.broadcast(pivots)
    marked = members.where(F.col("cluster").isin(*pivots)).select("cluster", "parts", "own", "shingles").mapInArrow(
        lambda b: _with_pivot(b, shared.value, percent),
        "cluster long, parts int, own binary, shingles binary, pivot binary")
    thin = marked.select("cluster", "own", "pivot").distinct().checkpoint()
    links = thin.where("pivot IS NOT NULL AND own <> pivot").select(F.col("own").alias("a"), F.col("pivot").alias("b"))
    apart = thin.where("pivot IS NULL").groupBy("cluster").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK_SETS).cast("int").alias("apart"))
    # One row for each pivot at most.
    block = lambda parts: F.pmod(F.xxhash64("own"), F.col(parts)).cast("int")
    cells = F.transform(F.sequence(F.lit(0), F.col("apart") - 1), lambda a: F.struct(
        a.alias("apart"), block("parts").alias("other")))
    own_cells = F.when(F.col("pivot").isNull(), F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda b: F.struct(
        block("apart").alias("apart"), b.alias("other")))).otherwise(F.array().cast("array<struct<apart:int,other:int>>"))
    tasks = marked.join(F.broadcast(apart), "cluster").withColumn(
        "cell", F.explode(F.array_distinct(F.concat(cells, own_cells)))).select(
        F.xxhash64("cluster", "cell.apart", "cell.other", F.lit("pivot")).alias("task"), "own", "shingles")
    return links, tasks, set(pivots), shared


def similar_sets(texts: DataFrame, rule: Rule) -> DataFrame:
    """Connected components of linked shingle sets: signatures as ``node`` and ``root``."""
    spark = texts.sparkSession
    buckets = blocks.bucket_count(spark)
    table = blocks.shared(spark, blocks.repeated_filter(texts, "text", lambda batches: (
        np.concatenate(tokens) for _, tokens, _ in _prefixes(batches, rule))))
    postings = texts.mapInArrow(
        lambda b: _postings(b, table.value, rule, buckets), "bucket int, postings binary")
    pairs = blocks.by_bucket(postings, buckets).mapInArrow(
        lambda b: _group_links(b, rule.percent), "a long, b long, n long").distinct().checkpoint()
    table.destroy()
    places = _places(pairs)
    held = []

    def members_of(places: DataFrame) -> DataFrame:
        active = blocks.shared(spark, blocks.filter_of(places.select("node")))
        held.append(active)
        return texts.mapInArrow(lambda b: _members(b, active.value, rule),
                                "group long, own binary, shingles binary").join(
            places, F.col("group") == F.col("node"))

    largest = [r.cluster for r in places.where("parts > 1").groupBy("cluster").agg(F.max("parts").alias("parts"))
               .orderBy(F.desc("parts"), "cluster").limit(PIVOTS).collect()]
    links, tasks = [], []
    if largest:
        found, cells, settled, pivots = _around_pivots(
            members_of(places.where(F.col("cluster").isin(*largest))), rule.percent)
        held.append(pivots)
        links.append(found)
        tasks.append(cells)
        places = places.where(~F.col("cluster").isin(*settled)) if settled else places
    tasks.append(_tasks(members_of(places)))
    # Whole sets are the bulk of the data: they move to their task and are written nowhere else.
    links.append(reduce(DataFrame.unionByName, tasks).repartition("task").sortWithinPartitions("task", "own")
                 .mapInArrow(lambda b: _verify(b, rule.percent), "a binary, b binary"))
    roots = connected_components(reduce(DataFrame.unionByName, links), "a", "b")
    # The components are read from a checkpoint, so no task needs these again.
    for variable in held:
        variable.destroy()
    return roots


def _signed(batches: Iterator[pa.RecordBatch], text: str, k: int, out: str) -> Iterator[pa.RecordBatch]:
    for batch in W.slices(batches, text):
        sets = shingle_sets(batch.column(text), k)
        yield W.with_struct(batch, out, {
            "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "own": pa.array([signature(s) for s in sets], pa.binary())})


def signed(docs: DataFrame, text: str, k: int, out: str) -> DataFrame:
    """``docs`` with a struct column ``out``: number of shingles and signature of their set."""
    docs = docs.drop(out)
    return docs.mapInArrow(lambda b: _signed(b, text, k, out),
                           T.StructType([*docs.schema.fields, T.StructField(out, SIGNED)]))


def _components(thin: DataFrame, docs: DataFrame, text: str, rule: Rule) -> DataFrame:
    """For each signature: its component's ``first``, the least id with the set it stands for."""
    with shuffles_released(docs.sparkSession):
        roots = similar_sets(docs.select(F.col(text).alias("text")), rule)
    known = (thin.where("own is not null").groupBy("own").agg(F.min("id").alias("least"))
             .join(roots, F.col("own") == F.col("node"), "left")
             .select("own", F.coalesce("root", "own").alias("root"),
                     F.struct(F.col("least").isNull(), "least", "own").alias("first")))
    return known.join(known.groupBy("root").agg(F.min("first").alias("first")).select(
        "root", F.col("first.least").alias("component"), F.col("first.own").alias("chosen")),
        "root").select("own", "component", "chosen")


def _thin(docs: DataFrame, doc_id: str, text: str, k: int) -> DataFrame:
    rows = signed(docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")), "text", k, "set")
    checkpoint_root(docs.sparkSession)
    return rows.select("id", "set.*").checkpoint()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    rule: Rule = Rule()) -> DataFrame:
    """``id``, ``n_shingles`` and ``component`` of every document, other columns left out.

    ``n_shingles`` is the number of distinct shingles, ``component`` the smallest id among
    the documents reachable over links. Two documents are linked when their shingle sets
    are similar enough. Texts that are null or without words have no shingles, are linked
    with nothing and have their own id as component. Repeated rows stay repeated; null ids
    count only where a component has no other.
    """
    thin = _thin(docs, doc_id, text, rule.words)
    labels = _components(thin, docs, text, rule).select("own", "component")
    return thin.join(labels, "own", "left").select(
        "id", "n_shingles", F.when(F.col("own").isNull(), F.col("id")).otherwise(
            F.col("component")).alias("component"))


def _rows_by_id(docs: DataFrame, doc_id: str, inside: list[Broadcast], outside: list[Broadcast]) -> DataFrame:
    """Rows whose id passes all tables of ``inside`` and none of ``outside``."""
    name = f"hash_{uuid.uuid4().hex}"

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = W.mix(np.asarray(batch.column(name)).view(np.uint64))
            keep = np.ones(len(hashes), bool)
            for tables, wanted in ((inside, True), (outside, False)):
                for table in tables:
                    keep &= blocks.passes(table.value, hashes) == wanted
            yield batch.filter(pa.array(keep)).drop_columns([name])

    return docs.withColumn(name, F.xxhash64(doc_id)).mapInArrow(select, docs.schema)


def without_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                            rule: Rule = Rule()) -> DataFrame:
    """Of each component of near duplicates the document with the smallest id, whole rows.

    Of rows with equal id and words one stays. Documents without words all stay.

    Whole rows are hardly ever shuffled: two bit tables tell which ids have a row that goes and
    which have one that stays. Only rows whose id passes both are looked up.
    """
    spark = docs.sparkSession
    thin = _thin(docs, doc_id, text, rule.words)
    components = _components(thin, docs, text, rule)
    with shuffles_released(spark):
        chosen = components.where("own = chosen").select(F.col("own").alias("kept"), "component").checkpoint()
    fate = thin.groupBy("id", "own").count().join(chosen, F.col("own") == F.col("kept"), "left").select(
        F.xxhash64("id").alias("id"), (F.col("own").isNull() | F.col("kept").isNotNull() & F.col("id").eqNullSafe(
            F.col("component"))).alias("stays"), (F.col("own").isNotNull() & (F.col("count") > 1)).alias("repeated"))
    goes = blocks.shared(spark, blocks.filter_of(fate.where("repeated OR NOT stays").select("id")))
    stays = blocks.shared(spark, blocks.filter_of(fate.where("stays").select("id")))
    tag, own, least = (f"{name}_{uuid.uuid4().hex}" for name in ("tag", "own", "least"))
    # Dealt anew, the few rows are signed in a stage of their own. Otherwise every task would hold
    # two Python processes at once.
    doubtful = _rows_by_id(docs, doc_id, [goes, stays], []).repartition(blocks.bucket_count(spark))
    rows = signed(doubtful, text, rule.words, tag).withColumn(tag, F.col(f"{tag}.own"))
    found = rows.join(chosen.select(F.col("kept").alias(own), F.col("component").alias(least)),
                      F.col(tag) == F.col(own), "left").where(
        F.col(tag).isNull() | F.col(own).isNotNull() & F.col(doc_id).eqNullSafe(F.col(least)))
    # Rows without words have no tag; their ids spread them.
    apart = F.when(F.col(tag).isNull(), F.col(doc_id))
    nth = F.row_number().over(Window.partitionBy(tag, apart).orderBy(F.col(text)))
    found = found.withColumn(least, nth).where(F.col(tag).isNull() | (F.col(least) == 1))
    return _rows_by_id(docs, doc_id, [], [goes]).unionByName(found.select(*docs.columns))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's near-duplicate component: 4-word shingles, similarity of 0.85 or more."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), rule=Rule(4, 85)).select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))
