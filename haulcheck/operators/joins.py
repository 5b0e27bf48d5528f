"""Join shapes for a small table meeting a very large one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def anti_join_by_key(small: DataFrame, big: DataFrame, key: str) -> DataFrame:
    """Rows of ``small`` whose ``key`` matches no non-null ``key`` of ``big``.

    The big side is first narrowed to the keys that occur in the small side (a
    left-semi join Spark can run as a broadcast of the small side's keys when their
    measured size allows, streaming the big side without a shuffle), then the small
    side is anti-joined with those few matches. When the small side is not small,
    the plan degrades to the same sort-merge joins a direct anti join would use.
    """
    small_keys = small.select(key).where(F.col(key).isNotNull()).distinct()
    present = big.select(key).where(F.col(key).isNotNull()).join(small_keys, key, "left_semi")
    return small.join(present.distinct(), key, "left_anti")
