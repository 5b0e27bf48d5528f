"""Iterative graph operators on DataFrames: connected components and transitive closure.

Both repeat joins and aggregations until nothing changes. The driver only compares a
count and a checksum per round; state between rounds is cut from its lineage with
``DataFrame.checkpoint()`` into the session's shared checkpoint folder, so a lost
executor recomputes one round, not the whole history.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulcheck.session import checkpoint_root, shuffles_released


def _stars(edges: DataFrame, a: Column, b: Column) -> DataFrame:
    """Links ``u``, ``v`` of every node with its component's smallest."""
    links = (edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .distinct().checkpoint())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.min("v").alias("m"))
        large = (links.select(F.col("v").alias("u"), F.col("u").alias("v")).join(smallest, "u")
                 .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(smallest, "u").select(
            F.explode(F.array(F.struct("u", F.col("m").alias("v")),
                              F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        links = small.select("e.*").where("u != v").distinct().checkpoint()
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return links
        before = state


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """``node`` and ``root``, its component's smallest node, for every node with a link.

    Star contraction: each round hangs a node's neighbours on the smallest of them, so the
    number of rounds grows with the logarithm of the longest chain. Edges have no
    direction; loops and edges with a null end link nothing.
    """
    checkpoint_root(edges.sparkSession)
    with shuffles_released(edges.sparkSession):
        links = _stars(edges, F.col(src), F.col(dst))
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)


def components_by_shared_value(pairs: DataFrame, node: str, value: str) -> DataFrame:
    """Connected components of nodes linked by sharing a value.

    ``pairs`` holds (node, value) rows, value possibly null (links nothing). Returns
    one row per node with ``group_id`` (smallest node of its component) and
    ``group_size``. Each node is linked with the smallest node of its value, so a value
    that many nodes share makes no pairs.
    """
    known = pairs.select(F.col(node).alias("n"), F.col(value).alias("v")).distinct()
    heads = known.where("v is not null").groupBy("v").agg(F.min("n").alias("head"))
    roots = connected_components(known.join(heads, "v"), "n", "head")
    labels = (known.select("n").distinct().join(roots, F.col("n") == F.col("node"), "left")
              .select("n", F.coalesce("root", "n").alias("label")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(
        F.col("n").alias(node), F.col("label").alias("group_id"), "group_size")


def transitive_closure(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Every (target, upstream, hops) where upstream reaches target along edges src -> dst.

    Breadth-first: round k finds pairs whose shortest path has k edges, so ``hops``
    is the fewest edges. Cycles end because known pairs are never extended again. Each
    round writes only its new pairs.
    """
    checkpoint_root(edges.sparkSession)
    e = edges.select(F.col(src).alias("s"), F.col(dst).alias("d")).where(
        F.col("s").isNotNull() & F.col("d").isNotNull()).distinct().checkpoint()
    rounds = [e.select(F.col("d").alias("target"), F.col("s").alias("upstream"),
                       F.lit(1).alias("hops"))]
    while True:
        known = reduce(DataFrame.unionByName, rounds)
        new = (rounds[-1].join(e, F.col("upstream") == F.col("d"))
               .select("target", F.col("s").alias("upstream"), F.lit(len(rounds) + 1).alias("hops"))
               .distinct().join(known, ["target", "upstream"], "left_anti").checkpoint())
        if new.isEmpty():
            return known
        rounds.append(new)
