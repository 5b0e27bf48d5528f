"""Summaries of the points that lie in each of many intervals, which may overlap.

A join of points with intervals makes a row for each pair, which grows with the product of
both. Here the points are summed up by blocks of time first. An interval takes whole blocks
as they are, large ones where they fit, and meets single points only at its two ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulcheck.functions.time import floor_div

# Microseconds in a block of each size: a minute, an hour, a day.
BLOCKS = (60_000_000, 3_600_000_000, 86_400_000_000)


def _blocks(size: int, larger: int | None) -> Column:
    """Blocks of ``size`` that lie whole in ``low`` to ``high`` (not included), but in no larger one that does."""
    first, last = -floor_div(-F.col("low"), size), floor_div(F.col("high"), size) - 1
    every = F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<bigint>"))
    if larger is None:
        return every
    ratio = larger // size
    inner_first, inner_last = -floor_div(-F.col("low"), larger) * ratio, floor_div(F.col("high"), larger) * ratio - 1
    around = F.concat(
        F.when(first <= inner_first - 1, F.sequence(first, inner_first - 1)).otherwise(F.array().cast("array<bigint>")),
        F.when(inner_last + 1 <= last, F.sequence(inner_last + 1, last)).otherwise(F.array().cast("array<bigint>")))
    return F.when(inner_first <= inner_last, around).otherwise(every)


def _sized(size: int, blocks: Column) -> Column:
    """An array of blocks as structs of ``size`` and ``block``."""
    return F.transform(blocks, lambda block: F.struct(F.lit(size).cast("long").alias("size"), block.alias("block")))


def _sums() -> list[Column]:
    return [F.count("value").alias("samples"), F.sum("value").alias("total"), F.max("value").alias("largest")]


def _added() -> list[Column]:
    return [F.sum("samples").alias("samples"), F.sum("total").alias("total"), F.max("largest").alias("largest")]


def summarize_points(intervals: DataFrame, points: DataFrame, key: str, by: list[str]) -> DataFrame:
    """``samples``, ``total`` and ``largest`` of the points in each interval, for each of ``by``.

    ``intervals`` has ``id``, ``key``, and ``low`` and ``high`` in microseconds, both included;
    ``points`` has ``key``, the columns ``by``, ``at`` in microseconds and ``value``. Rows are
    ``id``, ``key``, ``by`` and the sums. Intervals without a point have none.
    """
    spans = intervals.where("low <= high").select("id", key, "low", (F.col("high") + 1).alias("high"))
    size = BLOCKS[0]
    # Points are dealt out once, by key and smallest block. Both what sums them up and what meets
    # them one by one take the same rows and columns, so that they read the same shuffle.
    smallest = floor_div(F.col("at"), size)
    dealt = points.select(key, *by, "at", "value").where(F.col(key).isNotNull() & smallest.isNotNull()).repartition(
        key, smallest).withColumn("block", smallest)

    held = F.concat(*[_sized(b, F.array(floor_div(F.col("block"), b // size))) for b in BLOCKS])
    sums = dealt.groupBy(key, *by, "block").agg(*_sums()).select(
        key, *by, "samples", "total", "largest", F.inline(held)).groupBy(key, *by, "size", "block").agg(*_added())
    wanted = spans.select("id", key, F.inline(F.concat(*[
        _sized(b, _blocks(b, larger)) for b, larger in zip(BLOCKS, (*BLOCKS[1:], None))])))
    whole = wanted.join(sums, [key, "size", "block"]).select("id", key, *by, "samples", "total", "largest")

    # The blocks at both ends, or the one that holds the whole interval, are met point by point.
    low, high = floor_div(F.col("low"), size), floor_div(F.col("high") - 1, size)
    ends = F.array_distinct(F.filter(F.array(
        F.when(F.col("low") % size != 0, low), F.when(F.col("high") % size != 0, high)), lambda x: x.isNotNull()))
    edges = spans.select("id", key, "low", "high", F.explode(ends).alias("block"))
    single = edges.join(dealt, [key, "block"]).where("at >= low AND at < high").groupBy("id", key, *by).agg(*_sums())
    return whole.unionByName(single).groupBy("id", key, *by).agg(*_added())
