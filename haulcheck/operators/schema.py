"""Comparing the schemas of two copies of a table, and giving both one schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulcheck.functions.time import MICROS_PER_DAY

DRIFT = "array<struct<column_name:string,change:string,source_type:string,lake_type:string,lake_values:bigint>>"


def schema_drift(source: DataFrame, lake: DataFrame) -> DataFrame:
    """Columns that were ``added``, ``dropped`` or ``retyped`` in ``source`` since ``lake`` was written.

    ``lake_values`` counts the lake's non-null values in a column: what a plain replacement of
    the lake table would lose or convert. All columns are counted in one scan, which reads
    only those that differ. Position and nullability don't count as drift.
    """
    theirs, ours = ({f.name: f.dataType.simpleString() for f in df.schema} for df in (source, lake))
    rows = []
    for name in [*theirs, *(c for c in ours if c not in theirs)]:
        old, new = ours.get(name), theirs.get(name)
        if old != new:
            change = "added" if old is None else "dropped" if new is None else "retyped"
            values = F.lit(0) if old is None else F.count(F.col(f"`{name}`"))
            rows.append(F.struct(F.lit(name).alias("column_name"), F.lit(change).alias("change"),
                                 F.lit(new).cast("string").alias("source_type"),
                                 F.lit(old).cast("string").alias("lake_type"),
                                 values.cast("long").alias("lake_values")))
    found = F.array(*rows) if rows else F.array()
    return lake.agg(F.count(F.lit(1)).alias("rows"), found.cast(DRIFT).alias("found")).select(F.inline("found"))


def convert(column: Column, old: T.DataType, new: T.DataType) -> Column:
    """``column`` with the type ``new``; a date becomes midnight UTC, whatever the session's time zone."""
    if isinstance(old, T.DateType) and isinstance(new, T.TimestampType):
        return F.timestamp_micros(F.unix_date(column).cast("long") * MICROS_PER_DAY)
    return column if old == new else column.cast(new)


def merge_under_one_schema(source: DataFrame, lake: DataFrame, key: str) -> DataFrame:
    """One row for each key of either table, under the columns of both.

    Keys that the source has take all its columns from there, nulls included, and keep the
    lake's value in columns that only the lake has. Keys that only the lake has keep their
    values, converted to the source's types. ``key`` is unique and never null on either side.
    Loading the same source again changes nothing.
    """
    only_lake = [c for c in lake.columns if c not in source.columns]
    old = lake.select(F.struct("*").alias("old"), F.col(key).cast(source.schema[key].dataType).alias("old_key"))
    new = source.select(F.struct("*").alias("new"), F.col(key).alias("new_key"))
    both = new.join(old, F.col("new_key") == F.col("old_key"), "full_outer")
    kinds = {f.name: f.dataType for f in lake.schema}

    def value(field: T.StructField) -> Column:
        kept = (convert(F.col("old")[field.name], kinds[field.name], field.dataType) if field.name in kinds
                else F.lit(None).cast(field.dataType))
        return F.when(F.col("new_key").isNotNull(), F.col("new")[field.name]).otherwise(kept).alias(field.name)

    return both.select(*(value(f) for f in source.schema), *(F.col("old")[c].alias(c) for c in only_lake))
