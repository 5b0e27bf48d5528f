"""Loads that change part of a lake table and leave the rest as it is.

Each job publishes one new version of the table. Data folders without a row to replace are
taken over as they are, so a table dealt out by day costs no more than the days that change.
Every run has a ``running`` record from before any data and an outcome.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from haulcheck import fs
from haulcheck.jobs.audit import RunRecord, append_audit, begin_attempt, now_ms, read_audit
from haulcheck.jobs.ingest import target_name
from haulcheck.operators.schema import merge_under_one_schema
from haulcheck.session import checkpoint_root
from haulcheck.sinks import sink_count
from haulcheck.sinks.lake import replace_rows, restore_lake_version, write_lake_table
from haulcheck.sources.lake import read_lake_table
from haulcheck.specs import SinkSpec


def audited(spark: SparkSession, sink: SinkSpec, audit_path: str, run_id: str | None,
            load: Callable[[], dict]) -> RunRecord:
    """Run ``load`` between the two records of an attempt.

    ``load`` returns what else the success record holds. A failure is recorded, then raised.
    """
    run_id, start = run_id or uuid.uuid4().hex, now_ms()
    about = {"target": target_name(sink), "application_id": spark.sparkContext.applicationId}
    before = sink_count(spark, sink)
    begin_attempt(spark, audit_path, run_id, about["target"], before, start)
    try:
        found = load()
        record = RunRecord.build(run_id, "success", start, found.pop("message", "Load complete"),
                                 before_target_count=before, after_target_count=sink_count(spark, sink),
                                 **about, **found)
    except Exception as err:
        append_audit(spark, audit_path, RunRecord.build(run_id, "failed", start, f"{type(err).__name__}: {err}",
                                                        before_target_count=before, **about))
        raise
    append_audit(spark, audit_path, record)
    return record


def last_change_mark(spark: SparkSession, audit_path: str, sink: SinkSpec) -> dt.datetime | None:
    """The latest change time that successful loads of ``sink`` have read, if there were any."""
    if not fs.exists(spark, audit_path):
        return None
    return read_audit(spark, audit_path).where(
        (F.col("target") == target_name(sink)) & (F.col("job_status") == "success")).agg(
        F.max("change_mark")).first()[0]


def load_changes(spark: SparkSession, source: DataFrame, sink: SinkSpec, key: str, changed_at: Column,
                 audit_path: str, run_id: str | None = None, since: dt.datetime | None = None,
                 partition_by: tuple[str, ...] | Mapping[str, Column] = ()) -> RunRecord:
    """Load the rows changed at or after ``since`` in place of the lake's rows with their keys.

    Without ``since``, the load goes on from the latest change time that earlier ones read;
    rows of that very moment are read again, as some may have come after. The first load of
    all takes the whole source. Lake rows with other keys or none stay. ``key`` is unique in
    the source.
    """
    def load() -> dict:
        mark = since or last_change_mark(spark, audit_path, sink)
        checkpoint_root(spark)
        # Written down once: keys and rows must come from one reading of a source in use.
        read = Observation()
        due = (source if mark is None else source.where(changed_at >= F.lit(mark))).observe(
            read, F.count(F.lit(1)).alias("rows"), F.max(changed_at).alias("mark")).checkpoint()
        keys = due.select(key).distinct()
        replace_rows(spark, sink.root, sink.database, sink.table, lambda rows: (
            rows.join(keys, key, "left_semi"), rows.join(keys, key, "left_anti")), due, partition_by)
        return {"source_row_count": read.get["rows"], "change_mark": read.get["mark"] or mark}

    return audited(spark, sink, audit_path, run_id, load)


def reload_days(spark: SparkSession, source: DataFrame, sink: SinkSpec, day: Column, first: dt.date, last: dt.date,
                audit_path: str, run_id: str | None = None,
                partition_by: tuple[str, ...] | Mapping[str, Column] = ()) -> RunRecord:
    """Load the source's rows of some days in place of all the lake's rows of those days.

    Both ends of the range count. Rows without a day stay as they are.
    """
    if last < first:
        raise ValueError(f"the range ends on {last}, before it begins")
    wanted = F.coalesce(day.between(F.lit(first), F.lit(last)), F.lit(False))

    def load() -> dict:
        read = Observation()
        rows = source.where(wanted).observe(read, F.count(F.lit(1)).alias("rows"))
        replace_rows(spark, sink.root, sink.database, sink.table,
                     lambda held: (held.where(wanted), held.where(~wanted)), rows, partition_by)
        return {"source_row_count": read.get["rows"], "message": f"Reloaded {first} to {last}"}

    return audited(spark, sink, audit_path, run_id, load)


def load_under_new_schema(spark: SparkSession, source: DataFrame, sink: SinkSpec, key: str, audit_path: str,
                          run_id: str | None = None) -> RunRecord:
    """Merge the source into a lake table of an older schema; columns of both stay."""
    def load() -> dict:
        read = Observation()
        merged = merge_under_one_schema(source.observe(read, F.count(F.lit(1)).alias("rows")),
                                        read_lake_table(spark, sink.root, sink.database, sink.table), key)
        write_lake_table(merged, sink.root, sink.database, sink.table)
        return {"source_row_count": read.get["rows"]}

    return audited(spark, sink, audit_path, run_id, load)


def restore_version(spark: SparkSession, sink: SinkSpec, number: int, audit_path: str,
                    run_id: str | None = None) -> RunRecord:
    """Make an earlier version of the lake table its newest again; readers carry on meanwhile."""
    def load() -> dict:
        made = restore_lake_version(spark, sink.root, sink.database, sink.table, number)
        return {"message": f"Version {number} restored as version {made}"}

    return audited(spark, sink, audit_path, run_id, load)
