"""Previous row within a key's time order, without putting a whole key in one task.

A plain ``lag`` over ``partitionBy(key)`` sends every row of a key to one task, so a
key holding a third of the rows makes one task do a third of the work. Here the
window runs per (key, time bucket); the first row of each bucket takes its previous
row from a small carry table: the last row of the key's latest earlier bucket, found
with a window over one row per (key, bucket).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulcheck.functions.time import floor_div

HOUR_SECONDS = 3_600


def with_previous(df: DataFrame, key: str, time_col: str, order: list[str], values: list[str],
                  bucket_seconds: int = HOUR_SECONDS) -> DataFrame:
    """``df`` plus ``prev_<c>`` for every ``c`` in ``values`` (null for a key's first row).

    Rows are ordered by ``order`` within a key; its first column must be ``time_col``.
    """
    if not order or order[0] != time_col:
        raise ValueError("the ordering must start with the time column")
    step = bucket_seconds * 1_000_000
    b = floor_div(F.unix_micros(F.col(time_col)), step)
    rows = df.withColumn("__b", b)
    w = Window.partitionBy(key, "__b").orderBy(*order)
    inner = rows.select("*", *[F.lag(c).over(w).alias(f"__in_{c}") for c in values],
                        F.row_number().over(w).alias("__pos"))
    last = rows.groupBy(key, "__b").agg(
        F.max_by(F.struct(*[F.col(c) for c in values]), F.struct(*order)).alias("__last"))
    wk = Window.partitionBy(key).orderBy("__b")
    carry = last.select(key, "__b", F.lag("__last").over(wk).alias("__carry"))
    joined = inner.join(carry, [key, "__b"], "left")
    first = F.col("__pos") == 1
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[F.when(first, F.col(f"__carry.{c}")).otherwise(F.col(f"__in_{c}")).alias(f"prev_{c}")
          for c in values])
