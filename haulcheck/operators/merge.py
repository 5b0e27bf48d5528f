"""Keyed merges: latest row per key and upserts of change records.

Both use one aggregation to pick a row per key: ``min`` over a struct whose leading
fields encode the ordering. Aggregates combine map-side, so a key holding a third of
all rows is reduced inside every task before the shuffle instead of being sorted in
one window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulcheck.operators.joins import anti_join_by_key

_LONG_MAX = 9_223_372_036_854_775_807


def _descending_time(c: Column) -> Column:
    """Sort key: later instants first, nulls last."""
    return F.coalesce(-F.unix_micros(c), F.lit(_LONG_MAX))


def latest_per_key(df: DataFrame, keys: list[str], updated: str) -> DataFrame:
    """One row per key: latest ``updated`` (nulls last), then the row sorting first.

    Exact repeats collapse to one row. The tie-break on full content uses Spark's
    ordering (ascending, nulls first, arrays element by element).
    """
    cols = df.columns
    order = F.struct(_descending_time(F.col(updated)).alias("__o"),
                     *[F.col(c) for c in cols])
    best = df.groupBy(*keys).agg(F.min(order).alias("__best"))
    return best.select(*[F.col("__best")[c].alias(c) for c in cols])


def deciding_rows(changes: DataFrame, key: str, order_by: list[str]) -> DataFrame:
    """The row with the greatest ``order_by`` values per key (the deciding change)."""
    cols = changes.columns
    pick = F.max_by(F.struct(*[F.col(c) for c in cols]),
                    F.struct(*[F.col(c) for c in order_by]))
    best = changes.groupBy(key).agg(pick.alias("__d"), F.count(F.lit(1)).alias("__n"))
    return best.select(*[F.col("__d")[c].alias(c) for c in cols], F.col("__n").alias("changes"))


def repeated_update_keys(changes: DataFrame, key: str) -> DataFrame:
    """Keys that occur more than once among the updates, with their counts."""
    return changes.groupBy(key).agg(F.count(F.lit(1)).alias("changes")).where("changes > 1")


def upsert(target: DataFrame, changes: DataFrame, key: str, set_columns: list[str],
           order_by: list[str]) -> DataFrame:
    """Update matching keys from their deciding change; insert changes for new keys.

    Every copy of a repeated target row is updated alike; target rows with a null or
    unmatched key are unchanged. A new key adds one row holding the key and the set
    columns, nulls elsewhere. Applying the same changes twice changes nothing.

    Plan: null-key target rows bypass the joins (they never match, and as one hash
    value they would pile into one task). Matched rows come from a left join of the
    target with one deciding row per key, so a skewed target key can be split by
    AQE; inserts are the deciding rows whose key the target lacks, found without
    shuffling the target's keys when the changes are small.
    """
    d = deciding_rows(changes, key, order_by).select(
        key, *[F.col(c).alias(f"__new_{c}") for c in set_columns])
    cols = target.columns
    keyed = target.where(F.col(key).isNotNull())
    keyless = target.where(F.col(key).isNull())
    present = F.col("__hit")
    updated = (keyed.join(d.withColumn("__hit", F.lit(True)), on=key, how="left")
               .select(*[F.when(present, F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c)
                         if c in set_columns else F.col(c) for c in cols]))
    inserts = anti_join_by_key(d, keyed, key).select(
        *[F.col(key) if c == key
          else F.col(f"__new_{c}").alias(c) if c in set_columns
          else F.lit(None).cast(target.schema[c].dataType).alias(c)
          for c in cols])
    return updated.unionByName(keyless).unionByName(inserts)
