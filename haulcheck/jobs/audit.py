"""Run records: what every job attempt did, appended to an audit table.

A record holds the source rows, the sink's rows before and after, the status
(``running``, ``success`` or ``failed``), a message scrubbed of secrets and cut to 500
characters, and epoch-millisecond start and end times.

An attempt that loads a table has two records: a ``running`` one from before any data is
written, and its outcome. A killed job leaves only the first. The next attempt at the same
target finds it and adds the missing outcome, so no attempt is lost.
"""

from __future__ import annotations

import datetime as dt
import time
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from haulcheck import fs
from haulcheck.functions.text import scrub_message_text

AUDIT_SCHEMA = ("run_id string, source_row_count bigint, before_target_count bigint, "
                "after_target_count bigint, rejected_row_count bigint, status_message string, "
                "job_status string, start_time bigint, end_time bigint, target string, "
                "application_id string, change_mark timestamp")


def now_ms() -> int:
    return round(time.time() * 1000)


@dataclass(frozen=True)
class RunRecord:
    run_id: str
    source_row_count: int | None
    before_target_count: int | None
    after_target_count: int | None
    rejected_row_count: int | None
    status_message: str | None
    job_status: str
    start_time: int
    end_time: int | None
    # The table loaded, the Spark application that did it, and the latest change time read.
    target: str | None = None
    application_id: str | None = None
    change_mark: dt.datetime | None = None

    @classmethod
    def build(cls, run_id: str, job_status: str, start_time: int, message: str | None,
              secrets: list[str] | None = None, **counts) -> "RunRecord":
        return cls(run_id=run_id,
                   source_row_count=counts.get("source_row_count"),
                   before_target_count=counts.get("before_target_count"),
                   after_target_count=counts.get("after_target_count"),
                   rejected_row_count=counts.get("rejected_row_count"),
                   status_message=scrub_message_text(message, secrets),
                   job_status=job_status, start_time=start_time,
                   end_time=max(now_ms(), start_time) if job_status != "running" else None,
                   target=counts.get("target"), application_id=counts.get("application_id"),
                   change_mark=counts.get("change_mark"))


def records_frame(spark: SparkSession, records: list[RunRecord]) -> DataFrame:
    return spark.createDataFrame([astuple(r) for r in records], AUDIT_SCHEMA)


def append_audit(spark: SparkSession, audit_path: str, record: RunRecord) -> None:
    """Append one record to the audit table (a Parquet folder)."""
    records_frame(spark, [record]).coalesce(1).write.mode("append").parquet(audit_path)


def read_attempts(spark: SparkSession, audit_path: str) -> DataFrame:
    """All records, those of attempts still running among them."""
    return spark.read.schema(AUDIT_SCHEMA).parquet(audit_path)


def read_audit(spark: SparkSession, audit_path: str) -> DataFrame:
    """Outcomes: one record for each attempt that has ended."""
    return read_attempts(spark, audit_path).where("job_status <> 'running'")


def unfinished_attempts(spark: SparkSession, audit_path: str, target: str) -> list[Row]:
    """``running`` records of attempts at ``target`` that have no outcome.

    There is one for each killed or live job, so the list is short.
    """
    if not fs.exists(spark, audit_path):
        return []
    attempts = read_attempts(spark, audit_path).where(F.col("target") == target)
    open_ = attempts.groupBy("run_id", "start_time").agg(
        F.max_by(F.struct("*"), F.col("job_status") == "running").alias("r"),
        F.count_if(F.col("job_status") != "running").alias("ended")).where("ended = 0")
    return [r.r for r in open_.orderBy("start_time", "run_id").collect()]


def begin_attempt(spark: SparkSession, audit_path: str, run_id: str, target: str, before: int,
                  start: int) -> None:
    """Record that an attempt at ``target`` begins; call it before any data is written.

    Earlier attempts at it that never reported an outcome are closed as failed. ``before`` is
    the target's row count now, which is also what they left behind.
    """
    records = [RunRecord.build(r.run_id, "failed", r.start_time, f"Stopped without an outcome; closed by {run_id}",
                               before_target_count=r.before_target_count, after_target_count=before, target=target,
                               application_id=r.application_id)
               for r in unfinished_attempts(spark, audit_path, target)]
    records.append(RunRecord.build(run_id, "running", start, None, before_target_count=before, target=target,
                                   application_id=spark.sparkContext.applicationId))
    records_frame(spark, records).coalesce(1).write.mode("append").parquet(audit_path)


def webhook_payload(records: DataFrame) -> DataFrame:
    """Run records in the webhook shape: runId plus a nested ``notebookData`` struct, as JSON."""
    nested = F.struct(
        F.col("source_row_count").alias("sourceRowCount"),
        F.col("before_target_count").alias("beforeTargetCount"),
        F.col("after_target_count").alias("afterTargetCount"),
        F.col("status_message").alias("statusMessage"),
        F.col("job_status").alias("jobStatus"),
        F.col("start_time").alias("startTime"), F.col("end_time").alias("endTime"))
    return records.select(F.to_json(F.struct(F.col("run_id").alias("runId"),
                                             nested.alias("notebookData"))).alias("payload"))
