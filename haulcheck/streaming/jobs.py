"""Structured Streaming jobs over run records, change records, metric samples, bucket
listings and driver polls.

Every job reads new Parquet files from a folder as they land, keeps a checkpoint, and
resumes from it after a stop without losing or repeating input. Each ``start_*``
function returns the running ``StreamingQuery``; pass ``available_now=True`` to process
what is there and stop (scheduled runs), or leave it false for a continuous stream.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from haulcheck import fs
from haulcheck.operators import merge
from haulcheck.sinks.lake import write_lake_table
from haulcheck.plans.listing.reports import inventory
from haulcheck.plans.metrics.reports import alarms, period_windows
from haulcheck.plans.runs.reports import (FINAL_STATES, RUN_STATE_COLUMNS, deciding_records,
                                          shape_driver_status)
from haulcheck.streaming.tables import KeyedUpdateLog

LATENESS = "3 hours"


def file_stream(spark: SparkSession, source_dir: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _start(writer, checkpoint: str, available_now: bool, name: str) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


# --- run state ----------------------------------------------------------------------

def run_state_updates(records: DataFrame) -> DataFrame:
    """Per run: the deciding record so far and the rows received (a streaming aggregation
    with the same plan as the batch run-state report)."""
    return deciding_records(records).select(*RUN_STATE_COLUMNS)


def start_run_state(spark: SparkSession, source_dir: str, schema: StructType, state_dir: str,
                    checkpoint: str, available_now: bool = False,
                    max_files_per_trigger: int | None = None) -> StreamingQuery:
    log = KeyedUpdateLog(state_dir, ["runId"])
    updates = run_state_updates(file_stream(spark, source_dir, schema, max_files_per_trigger))
    writer = updates.writeStream.outputMode("update").foreachBatch(log.upsert)
    return _start(writer, checkpoint, available_now, "run_state")


def read_run_state(spark: SparkSession, state_dir: str) -> DataFrame:
    return KeyedUpdateLog(state_dir, ["runId"]).current(spark)


# --- change records merged into the lake copy ---------------------------------------

CHANGE_COLUMNS = ["change_id", "payment_id", "status", "amount", "payer_email", "changed_at"]
SET_COLUMNS = ["status", "amount", "payer_email"]


def start_cdc_merge(spark: SparkSession, source_dir: str, schema: StructType,
                    changes_dir: str, checkpoint: str, available_now: bool = False,
                    max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Merge change records as they arrive (merge on read).

    The streaming aggregation keeps each key's deciding change (latest changed_at,
    then largest change_id) in the state store, so an older change arriving late can
    never override a newer one from an earlier batch. Each micro-batch writes only the
    keys whose deciding change moved, so its cost follows the batch, not the target;
    :func:`read_merged` applies the deciding changes to the target when read, and
    :func:`compact_merged` materialises that into a new table.
    """
    log = KeyedUpdateLog(changes_dir, ["payment_id"])
    changes = file_stream(spark, source_dir, schema, max_files_per_trigger)
    deciding = changes.groupBy("payment_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in CHANGE_COLUMNS]),
                 F.struct("changed_at", "change_id")).alias("d"))
    updates = deciding.select(*[F.col(f"d.{c}").alias(c) for c in CHANGE_COLUMNS])
    writer = updates.writeStream.outputMode("update").foreachBatch(log.upsert)
    return _start(writer, checkpoint, available_now, "cdc_merge")


def read_merged(spark: SparkSession, changes_dir: str, target: DataFrame) -> DataFrame:
    """The target with every deciding change applied so far."""
    if not fs.exists(spark, changes_dir):
        return target
    deciding = KeyedUpdateLog(changes_dir, ["payment_id"]).current(spark)
    return merge.upsert(target, deciding, "payment_id", SET_COLUMNS,
                        order_by=["changed_at", "change_id"])


def compact_merged(spark: SparkSession, changes_dir: str, target: DataFrame, root: str,
                   database: str, table: str) -> str:
    """Write the merged table as a lake table (staged, then published)."""
    return write_lake_table(read_merged(spark, changes_dir, target), root, database, table)


# --- metric windows and alarms -----------------------------------------------------

def start_metric_windows(spark: SparkSession, source_dir: str, schema: StructType,
                         output_dir: str, checkpoint: str, available_now: bool = False,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Emit each period's average once, when the watermark (3 hours) closes it."""
    samples = file_stream(spark, source_dir, schema, max_files_per_trigger)
    out = period_windows(samples, LATENESS).select(
        "group_name", "metric", F.col("window.start").alias("period_start"), "samples",
        "avg_value")
    writer = out.writeStream.outputMode("append").format("parquet").option("path", output_dir)
    return _start(writer, checkpoint, available_now, "metric_windows")


def start_threshold_alarms(spark: SparkSession, source_dir: str, schema: StructType,
                           output_dir: str, checkpoint: str, available_now: bool = False,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    found = alarms(file_stream(spark, source_dir, schema, max_files_per_trigger), LATENESS)
    writer = found.writeStream.outputMode("append").format("parquet").option("path", output_dir)
    return _start(writer, checkpoint, available_now, "threshold_alarms")


# --- bucket listing ----------------------------------------------------------------

def start_new_files(spark: SparkSession, source_dir: str, schema: StructType, output_dir: str,
                    checkpoint: str, available_now: bool = False,
                    max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep an inventory of listed files, each (bucket, object_key) once across batches.

    De-duplication state holds every key seen; use the RocksDB state store provider
    so it lives on disk rather than in executor memory.
    """
    listing = file_stream(spark, source_dir, schema, max_files_per_trigger)
    files = inventory(listing)
    writer = files.writeStream.outputMode("append").format("parquet").option("path", output_dir)
    return _start(writer, checkpoint, available_now, "new_files")


# --- driver state ------------------------------------------------------------------

def start_driver_state(spark: SparkSession, source_dir: str, schema: StructType,
                       hosts: DataFrame, state_dir: str, checkpoint: str,
                       available_now: bool = False,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Latest poll per driver (ties: the state sorting last), shaped with the inventory."""
    log = KeyedUpdateLog(state_dir, ["driver_id"])
    polls = file_stream(spark, source_dir, schema, max_files_per_trigger)
    latest = polls.groupBy("driver_id").agg(F.max_by(
        F.struct("driverState", "workerHostPort", "polled_at"),
        F.struct("polled_at", "driverState")).alias("p")).select(
        "driver_id", "p.driverState", "p.workerHostPort", "p.polled_at")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        log.upsert(shape_driver_status(batch, hosts), batch_id)

    writer = latest.writeStream.outputMode("update").foreachBatch(upsert)
    return _start(writer, checkpoint, available_now, "driver_state")


def read_driver_state(spark: SparkSession, state_dir: str) -> DataFrame:
    return KeyedUpdateLog(state_dir, ["driver_id"]).current(spark)


# --- stuck-run alerts -----------------------------------------------------------------

ALERT_SCHEMA = "runId string, startTime long, running_since timestamp, alert_at timestamp"
# last_us is no longer filled; it stays so that streams resume from the checkpoints they have.
ALERT_STATE = ("startTime long, running_since timestamp, deadline_us long, last_us long, "
               "outcome boolean, alerted boolean")


def _ms_up(us: int) -> int:
    return -(-us // 1000)


def _alert_on_timeout(timeout_us: int):
    """Per run: alert once when no outcome arrived within ``timeout_us`` of its first
    running record. Of a settled run (outcome or alert) only that is kept, for good: its
    running record may be delivered again at any time."""
    def fn(key, batches, state: GroupState):
        run_id = key[0]
        if state.exists:
            start, since, deadline, _, outcome, alerted = state.get
        else:
            start, since, deadline, outcome, alerted = None, None, None, False, False
        out = []

        def alert():
            out.append((run_id, start, since, pd.Timestamp(deadline, unit="us", tz="UTC")))

        if state.hasTimedOut:
            if not outcome and not alerted:
                alert()
                alerted = True
        else:
            for pdf in batches:
                pdf = pdf.sort_values("received_at")
                for status, st, recv in zip(pdf["jobStatus"], pdf["startTime"], pdf["received_at"]):
                    recv_us = int(pd.Timestamp(recv).value // 1_000)
                    if status in FINAL_STATES:
                        if deadline is not None and recv_us > deadline and not outcome and not alerted:
                            alert()  # the outcome came after the deadline: the alert was due first
                            alerted = True
                        outcome = True
                    elif status == "running" and since is None:
                        since = pd.Timestamp(recv)
                        start = None if pd.isna(st) else int(st)
                        deadline = recv_us + timeout_us
        watermark = state.getCurrentWatermarkMs()
        if not outcome and not alerted and deadline is not None and _ms_up(deadline) <= watermark:
            alert()  # the watermark already passed the deadline
            alerted = True
        if outcome or alerted:
            state.update((None, None, None, None, outcome, alerted))
        elif deadline is not None:
            state.update((start, since, deadline, None, outcome, alerted))
            state.setTimeoutTimestamp(_ms_up(deadline))
        if out:
            yield pd.DataFrame(out, columns=["runId", "startTime", "running_since", "alert_at"])
    return fn


def stuck_run_alerts(records: DataFrame, timeout_seconds: int) -> DataFrame:
    """One alert per run still without an outcome ``timeout_seconds`` after it started
    running (event time = received_at); an outcome arriving later does not cancel it."""
    flat = records.select("runId", F.col("notebookData.jobStatus").alias("jobStatus"),
                          F.col("notebookData.startTime").alias("startTime"), "received_at")
    return (flat.withWatermark("received_at", LATENESS).groupBy("runId")
            .applyInPandasWithState(_alert_on_timeout(timeout_seconds * 1_000_000), ALERT_SCHEMA,
                                    ALERT_STATE, "append", GroupStateTimeout.EventTimeTimeout))


def start_stuck_run_alerts(spark: SparkSession, source_dir: str, schema: StructType,
                           output_dir: str, checkpoint: str, timeout_seconds: int = 3600,
                           available_now: bool = False,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    alerts = stuck_run_alerts(file_stream(spark, source_dir, schema, max_files_per_trigger),
                              timeout_seconds)
    writer = alerts.writeStream.outputMode("append").format("parquet").option("path", output_dir)
    return _start(writer, checkpoint, available_now, "stuck_run_alerts")
