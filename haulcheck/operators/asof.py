"""As-of join: attach to each left row the right row of the same key with the latest
time at or before the left row's time.

Plan, built to avoid comparing every left row with every right row of its key:

1. The right side (a dimension such as inventory snapshots) becomes validity
   intervals ``[time, next time)`` per key with ``lead`` over the key.
2. Closed intervals are exploded into the time buckets they cover and equi-joined
   on ``(key, bucket)`` plus the interval condition, so a left row meets only the
   few intervals of its own bucket; AQE can split a skewed ``(key, bucket)``.
3. The open last interval of each key is a second left join on the key alone
   (one row per key), for left rows after the key's last right time.

Each left row matches at most one interval in total, so left rows keep their
multiplicity and no pairs are produced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulcheck.functions.time import floor_div

DAY_SECONDS = 86_400


def asof_join(left: DataFrame, right: DataFrame, left_key: str, left_time: str,
              right_key: str, right_time: str, payload: list[str],
              bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """``left`` plus ``payload`` columns of the as-of right row (null when none).

    ``right`` must hold at most one row per ``(right_key, right_time)``; callers pick
    that row first (for example the smallest id among ties).
    """
    step = bucket_seconds * 1_000_000
    w = Window.partitionBy(right_key).orderBy(right_time)
    r = right.select(
        F.col(right_key).alias("__rk"), F.col(right_time).alias("__rs"),
        F.lead(right_time).over(w).alias("__re"),
        *[F.col(c).alias(f"__p_{c}") for c in payload])

    def bucket_of(c):
        return floor_div(F.unix_micros(c), step)

    closed = (r.where(F.col("__re").isNotNull())
              .withColumn("__b", F.explode(F.sequence(
                  bucket_of(F.col("__rs")),
                  floor_div(F.unix_micros(F.col("__re")) - 1, step)))))
    open_ = r.where(F.col("__re").isNull()).select(
        F.col("__rk").alias("__ok"), F.col("__rs").alias("__os"),
        *[F.col(f"__p_{c}").alias(f"__o_{c}") for c in payload])
    lk, lt = F.col(left_key), F.col(left_time)
    with_bucket = left.withColumn("__lb", bucket_of(lt))
    step1 = with_bucket.join(
        closed,
        (lk == F.col("__rk")) & (F.col("__lb") == F.col("__b"))
        & (F.col("__rs") <= lt) & (lt < F.col("__re")),
        "left")
    step2 = step1.join(open_, (lk == F.col("__ok")) & (F.col("__os") <= lt), "left")
    hit_closed = F.col("__rk").isNotNull()
    return step2.select(
        *[F.col(c) for c in left.columns],
        *[F.when(hit_closed, F.col(f"__p_{c}")).otherwise(F.col(f"__o_{c}")).alias(c)
          for c in payload])
