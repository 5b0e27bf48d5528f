"""Merge change records into a lake table in place.

The merged table is written beside the target and then published as its newest version, so
a failed write leaves the target as it was, and the job may read the table it
replaces. Keys that repeat among the updates are reported beside the table (the
latest change per key still decides) and counted in the run record.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession

from haulcheck.jobs.audit import RunRecord, append_audit, now_ms
from haulcheck.jobs.ingest import counted_write
from haulcheck.operators import merge
from haulcheck.sinks import sink_count
from haulcheck.sinks.lake import replace_rows, write_lake_table
from haulcheck.sources.lake import read_lake_table
from haulcheck.session import checkpoint_root
from haulcheck.specs import SinkSpec

REPEATED_SUFFIX = "_repeated_update_keys"


def merge_into_lake(spark: SparkSession, changes: DataFrame, root: str, database: str,
                    table: str, key: str, set_columns: list[str], order_by: list[str],
                    audit_path: str, run_id: str,
                    partition_by: tuple[str, ...] | Mapping[str, Column] = ()) -> RunRecord:
    """Merge ``changes`` into the table, the latest per key; returns the run record.

    A table written with ``partition_by`` keeps its data folders without a changed key.
    """
    start = now_ms()
    before = None
    try:
        target = read_lake_table(spark, root, database, table)
        before = target.count()
        # Computed once: the report of repeated keys and both sides of the merge read it.
        checkpoint_root(spark)
        deciding = merge.deciding_rows(changes, key, order_by).checkpoint()
        repeated = deciding.where("changes > 1").select(key, "changes")
        write_lake_table(repeated, root, database, table + REPEATED_SUFFIX)
        n_repeated = read_lake_table(spark, root, database, table + REPEATED_SUFFIX).count()
        sink = SinkSpec(kind="lake", root=root, database=database, table=table)
        if partition_by:
            keys = deciding.select(key)
            replace_rows(
                spark, root, database, table,
                lambda rows: (rows.join(keys, key, "left_semi"), rows.join(keys, key, "left_anti")),
                lambda held: merge.upsert(held, deciding, key, set_columns, order_by), partition_by)
            written = sink_count(spark, sink)
        else:
            written = counted_write(merge.upsert(target, deciding, key, set_columns, order_by), sink)
    except Exception as err:
        append_audit(spark, audit_path, RunRecord.build(
            run_id, "failed", start, f"{type(err).__name__}: {err}", before_target_count=before))
        raise
    record = RunRecord.build(run_id, "success", start,
                             f"Merge complete; {n_repeated} keys repeat in the updates",
                             source_row_count=written, before_target_count=before,
                             after_target_count=written)
    append_audit(spark, audit_path, record)
    return record
