"""Comparing two large lake tables again and again, at the cost of what has changed.

Both tables are dealt out to data folders by ranges of their key. Data folders never change,
so a range whose folders are those of the last comparison needs no reading: its differences
are the ones found then. Only the other ranges are compared. Each comparison leaves a report
of all keys that differ or did so last time, and a note of the versions it has seen.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcheck.jobs.sql import split_name
from haulcheck.operators.compare import compare_rows
from haulcheck.sinks.lake import write_lake_table
from haulcheck.sources.lake import LakeVersion, lake_path, lake_table_exists, lake_version, read_folders, read_lake_table

RUNS = "_runs"
_NULL_RANGE = "__HIVE_DEFAULT_PARTITION__"


def folders_by_range(version: LakeVersion | None, name: str) -> dict[str, tuple[str, ...]]:
    """The data folders of each key range."""
    found: dict[str, tuple[str, ...]] = {}
    for folder in version.folders if version else ():
        value = folder.rpartition(f"/{name}=")[2]
        found[value] = (*found.get(value, ()), folder)
    return found


def changed_ranges(before: LakeVersion | None, now: LakeVersion, name: str) -> set[str]:
    """Key ranges whose rows may differ between two versions of a table."""
    old, new = folders_by_range(before, name), folders_by_range(now, name)
    return {r for r in old.keys() | new.keys() if sorted(old.get(r, ())) != sorted(new.get(r, ()))}


def _rows(spark: SparkSession, path: str, version: LakeVersion, name: str, ranges: set[str]) -> DataFrame:
    wanted = tuple(f for r, folders in folders_by_range(version, name).items() if r in ranges for f in folders)
    return read_folders(spark, path, version, wanted).select(*version.schema.names)


def compare_again(spark: SparkSession, root: str, source: str, target: str, report: str, key: str,
                  key_range: Mapping[str, Column]) -> DataFrame:
    """Compare two lake tables by key and tell which differences are new, settled or still open.

    ``source``, ``target`` and ``report`` are names such as ``db.table`` under ``root``. Both
    tables were written with ``partition_by=key_range``, which has one name and a whole-number
    expression over ``key``; null keys are a range of their own and count as one key.

    Returns the report: ``key``, ``outcome_before`` and ``outcome_now`` of each key that isn't
    equal in one of the last two comparisons at least. ``outcome_before`` is null where neither
    table had the key, and throughout in the first comparison.
    """
    (name, expression), = key_range.items()
    places = [lake_path(root, *split_name(t)) for t in (source, target)]
    now = [lake_version(spark, p) for p in places]
    for table, version in zip((source, target), now):
        if version is None or version.partition_by != (name,):
            raise ValueError(f"{table} isn't dealt out by {name}; write it with partition_by first")
    database, table = split_name(report)
    before: list[LakeVersion | None] = [None, None]
    known = None
    if lake_table_exists(spark, root, database, table + RUNS):
        last = read_lake_table(spark, root, database, table + RUNS).orderBy(F.desc("report")).first()
        before = [lake_version(spark, p, n) for p, n in zip(places, (last.source, last.target))]
        known = read_lake_table(spark, root, database, table, last.report).where(
            "outcome_now <> 'equal'").select(F.col(key), "key_range", F.col("outcome_now").alias("outcome_before"))
    in_source, in_target = (changed_ranges(b, n, name) for b, n in zip(before, now))
    changed = in_source | in_target

    labels = compare_rows(*(_rows(spark, p, v, name, changed) for p, v in zip(places, now)), [key]).select(
        key, F.coalesce(expression.cast("string"), F.lit(_NULL_RANGE)).alias("key_range"),
        F.col("outcome").alias("outcome_now"), "source_rows", "target_rows")
    if known is None:
        found = labels.where("outcome_now <> 'equal'").withColumn("outcome_before", F.lit(None).cast("string"))
    else:
        moved = _in(changed)
        # A key without a difference then was equal, so in both tables, if it was there at all. A
        # table whose range hasn't changed tells by the rows it has now; only where both have
        # changed are the keys of then read.
        kept = (~_in(in_source) & (F.col("source_rows") > 0)) | (~_in(in_target) & (F.col("target_rows") > 0))
        both = in_source & in_target
        held = _rows(spark, places[0], before[0], name, both).select(key) if both else None
        found = known.where(~moved).withColumn("outcome_now", F.col("outcome_before")).unionByName(
            _compared(labels.withColumn("kept", kept), known.where(moved), held, key))
    path = write_lake_table(found.select(key, "key_range", "outcome_before", "outcome_now"), root, database, table)
    number = lake_version(spark, path).number
    # The note comes last: without it, the next comparison starts from the one before.
    write_lake_table(spark.createDataFrame([(number, now[0].number, now[1].number)], "report int, source int, target int"),
                     root, database, table + RUNS, "append")
    return read_lake_table(spark, root, database, table, number).select(key, "outcome_before", "outcome_now")


def _in(ranges: set[str]) -> Column:
    return F.col("key_range").isin(*ranges) if ranges else F.lit(False)


def _compared(labels: DataFrame, known: DataFrame, held: DataFrame | None, key: str) -> DataFrame:
    """Labels of then and now in ranges that changed.

    ``known`` has the differences of then. Other keys were equal then if ``kept`` is true in
    ``labels`` or ``held`` has them.
    """
    then = known.select(F.col(key).alias("then_key"), F.col("key_range").alias("then_range"), "outcome_before")
    both = labels.join(then, F.col(key).eqNullSafe(F.col("then_key"))
                       & (F.col("key_range") == F.col("then_range")), "full_outer").where(
        "outcome_before IS NOT NULL OR outcome_now <> 'equal'").select(
        F.when(F.col("key_range").isNotNull(), F.col(key)).otherwise(F.col("then_key")).alias(key),
        F.coalesce("key_range", "then_range").alias("key_range"),
        F.coalesce("outcome_before", F.when(F.col("kept"), "equal")).alias("outcome_before"), "outcome_now")
    if held is None:
        return both
    old = held.select(F.col(key).alias("old_key")).distinct().withColumn("old", F.lit("equal"))
    return both.join(old, F.col(key).eqNullSafe(F.col("old_key")), "left").select(
        key, "key_range", F.coalesce("outcome_before", "old").alias("outcome_before"), "outcome_now")
