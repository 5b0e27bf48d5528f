"""Ingest: copy a source table or query to a sink, counting in the same pass, and
record the run.

The source is read once: the write carries an ``Observation`` that counts the rows
flowing into it, so the count needs no second scan. The sink is counted before and
after (cheap for Parquet: footers only). A write skipped by ``ignore`` writes nothing,
so its source count comes from a separate count.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from haulcheck.jobs.audit import RunRecord, append_audit, begin_attempt, now_ms
from haulcheck.sinks import sink_count, sink_exists, write_sink
from haulcheck.sources import read_source
from haulcheck.specs import SinkSpec, SourceSpec


def _secrets(source: SourceSpec | None, sink: SinkSpec | None) -> list[str]:
    out = []
    for c in (source.connection if source else None, sink.connection if sink else None):
        if c is not None and c.password is not None:
            out.append(c.password.reveal())
    return out


def target_name(sink: SinkSpec) -> str:
    """What a sink is called in run records: the same for every attempt at the same table."""
    # An address may go on with a user and a password.
    place = sink.root or sink.host or re.split("[?;]", sink.connection.url or "")[0]
    return "/".join(x.rstrip("/") for x in (place, sink.database, sink.table) if x)


def counted_write(df: DataFrame, sink: SinkSpec) -> int:
    """Write ``df`` to the sink and return the rows written, observed during the write."""
    obs = Observation("rows_written")
    write_sink(df.observe(obs, F.count(F.lit(1)).alias("rows")), sink)
    return int(obs.get["rows"])


def write_with_counts(df: DataFrame, sink: SinkSpec) -> tuple[int, int]:
    """(rows read, rows written) for one write, in one pass where the write happens."""
    spark = df.sparkSession
    # A catalog sink is dropped and recreated whatever the mode.
    honours_mode = sink.kind != "catalog"
    if honours_mode and sink.mode == "ignore" and sink_exists(spark, sink):
        return df.count(), 0
    if honours_mode and sink.mode == "error" and sink_exists(spark, sink):
        raise FileExistsError(f"sink table already exists: {sink.table}")
    n = counted_write(df, sink)
    return n, n


def ingest(spark: SparkSession, source: SourceSpec, sink: SinkSpec, audit_path: str,
           run_id: str | None = None,
           transform: Callable[[DataFrame], DataFrame] | None = None) -> RunRecord:
    """Copy ``source`` to ``sink`` unchanged (or through ``transform``) and audit the run.

    Returns the success record. A ``running`` record is written before any data, and on
    failure a failed one, then the error is raised again.
    """
    run_id = run_id or uuid.uuid4().hex
    start = now_ms()
    secrets = _secrets(source, sink)
    about = {"target": target_name(sink), "application_id": spark.sparkContext.applicationId}
    before = None
    try:
        before = sink_count(spark, sink)
        begin_attempt(spark, audit_path, run_id, about["target"], before, start)
        df = read_source(spark, source)
        if transform is not None:
            df = transform(df)
        rows_read, _ = write_with_counts(df, sink)
        after = sink_count(spark, sink)
        record = RunRecord.build(run_id, "success", start, "Ingestion complete", secrets,
                                 source_row_count=rows_read, before_target_count=before,
                                 after_target_count=after, **about)
    except Exception as err:
        failed = RunRecord.build(run_id, "failed", start, f"{type(err).__name__}: {err}",
                                 secrets, before_target_count=before, **about)
        append_audit(spark, audit_path, failed)
        raise
    append_audit(spark, audit_path, record)
    return record
