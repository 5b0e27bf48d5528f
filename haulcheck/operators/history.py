"""Version history of keyed rows: what each key's values were, and from when until when."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulcheck.operators.sequence import with_previous

DAY_SECONDS = 86_400


def version_history(first: DataFrame, changes: DataFrame, key: str, changed_at: str,
                    columns: list[str]) -> DataFrame:
    """One row per version: ``key``, ``valid_from``, ``valid_to`` and ``columns``.

    ``first`` has one row per key with its values before any change; its versions have a null
    ``valid_from``. ``changes`` has one row per key and ``changed_at``, and sets all columns,
    nulls included. A version that equals the one before it is merged into it. The last
    version of a key has a null ``valid_to``. Neither side may have null keys.

    A change is compared with the one before it by windows over a key and day, joined by the
    last change of the day before, so a key with most of the changes is spread over many tasks.
    """
    values = [f"prev_{c}" for c in columns]
    compared = with_previous(changes.select(key, changed_at, *columns), key, changed_at, [changed_at],
                             [changed_at, *columns], DAY_SECONDS)
    later = compared.where(F.col(f"prev_{changed_at}").isNotNull())
    # A key's first change follows its row in ``first``, if it has one.
    earliest = compared.where(F.col(f"prev_{changed_at}").isNull()).select(key, changed_at, *columns).join(
        first.select(key, *(F.col(c).alias(p) for c, p in zip(columns, values)), F.lit(True).alias("known")),
        key, "left")
    kept = later.where(~_equal(columns, values)).select(key, changed_at, *columns).unionByName(
        earliest.where(F.col("known").isNull() | ~_equal(columns, values)).select(key, changed_at, *columns))

    # With time running backwards, the next version is the previous row.
    mirrored = kept.withColumn("mirrored", F.timestamp_micros(-F.unix_micros(changed_at)))
    ended = with_previous(mirrored, key, "mirrored", ["mirrored"], [changed_at], DAY_SECONDS).select(
        key, F.col(changed_at).alias("valid_from"), F.col(f"prev_{changed_at}").alias("valid_to"), *columns)
    starts = kept.groupBy(key).agg(F.min(changed_at).alias("valid_to"))
    began = first.join(starts, key, "left").select(
        key, F.lit(None).cast("timestamp").alias("valid_from"), "valid_to", *columns)
    return began.unionByName(ended)


def _equal(columns: list[str], others: list[str]) -> Column:
    same = F.lit(True)
    for a, b in zip(columns, others):
        same &= F.col(a).eqNullSafe(F.col(b))
    return same
