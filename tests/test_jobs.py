"""Load jobs against fresh folders: write modes, staged overwrite, counts, audit records."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from haulcheck import fs
from haulcheck.jobs import audit, ingest
from haulcheck.sinks import read_sink
from haulcheck.sinks.lake import write_lake_table
from haulcheck.sources.lake import read_lake_table
from haulcheck.specs import Connection, Secret, SinkSpec, SourceSpec


@pytest.fixture()
def run_dir():
    return tempfile.mkdtemp(prefix="run-")


def _rows(spark, n, offset=0):
    return spark.createDataFrame([(i + offset, f"v{i}") for i in range(n)], "id long, v string")


def test_staged_overwrite_replaces_and_keeps_input_readable(spark, run_dir):
    write_lake_table(_rows(spark, 5), run_dir, "db", "t")
    current = read_lake_table(spark, run_dir, "db", "t")
    # Overwrite the table with a plan that reads the same table.
    write_lake_table(current.withColumn("id", F.col("id") + 100), run_dir, "db", "t")
    assert sorted(r.id for r in read_lake_table(spark, run_dir, "db", "t").collect()) == [100, 101, 102, 103, 104]
    assert not [n for n in fs.list_names(spark, f"{run_dir}/db") if "retired" in n]


def test_failed_overwrite_leaves_old_table(spark, run_dir):
    write_lake_table(_rows(spark, 3), run_dir, "db", "t")
    bad = _rows(spark, 10).repartition(4).where(
        F.coalesce(F.when(F.spark_partition_id() == 2, F.raise_error(F.lit("stop"))).cast("boolean"),
                   F.lit(True)))
    with pytest.raises(Exception):
        write_lake_table(bad, run_dir, "db", "t")
    assert read_lake_table(spark, run_dir, "db", "t").count() == 3


@pytest.mark.parametrize("mode,expected", [("overwrite", 4), ("append", 7), ("ignore", 3)])
def test_modes_on_existing_table(spark, run_dir, mode, expected):
    write_lake_table(_rows(spark, 3), run_dir, "db", "t")
    sink = SinkSpec(kind="lake", root=run_dir, database="db", table="t", mode=mode)
    read, written = ingest.write_with_counts(_rows(spark, 4, 10), sink)
    assert read == 4 and written == (0 if mode == "ignore" else 4)
    assert read_sink(spark, sink).count() == expected


def test_error_mode_fails_and_leaves_sink(spark, run_dir):
    write_lake_table(_rows(spark, 3), run_dir, "db", "t")
    sink = SinkSpec(kind="lake", root=run_dir, database="db", table="t", mode="error")
    with pytest.raises(FileExistsError):
        ingest.write_with_counts(_rows(spark, 4), sink)
    assert read_sink(spark, sink).count() == 3


def test_ingest_records_success_with_counts(spark, run_dir):
    _rows(spark, 6).createOrReplaceTempView("ingest_src")
    write_lake_table(_rows(spark, 2), run_dir, "db", "t")
    src = SourceSpec(kind="databricks", relation="ingest_src")
    sink = SinkSpec(kind="lake", root=run_dir, database="db", table="t")
    rec = ingest.ingest(spark, src, sink, f"{run_dir}/audit", run_id="r1")
    assert (rec.source_row_count, rec.before_target_count, rec.after_target_count) == (6, 2, 6)
    assert rec.job_status == "success" and rec.start_time <= rec.end_time
    rows = audit.read_audit(spark, f"{run_dir}/audit").collect()
    assert [(r.run_id, r.job_status) for r in rows] == [("r1", "success")]


def test_ingest_records_failure_scrubbed_then_raises(spark, run_dir):
    # Invented credentials for the test.
    secret = "made-up-secret-value"
    src = SourceSpec(kind="databricks", relation="no_such_view_anywhere",
                     connection=Connection(password=Secret(secret)))
    sink = SinkSpec(kind="lake", root=run_dir, database="db", table="t")

    def fail(df):
        raise RuntimeError(f"login failed; url=jdbc:x;password={secret};user=u " + "x" * 600)

    with pytest.raises(Exception):
        ingest.ingest(spark, src, sink, f"{run_dir}/audit", run_id="r2", transform=fail)
    row = audit.read_audit(spark, f"{run_dir}/audit").collect()[0]
    assert row.job_status == "failed"
    assert secret not in row.status_message and len(row.status_message) <= 500


def test_webhook_payload_shape(spark):
    rec = audit.RunRecord.build("r3", "success", 1, "ok", source_row_count=1,
                                before_target_count=0, after_target_count=1)
    payload = audit.webhook_payload(audit.records_frame(spark, [rec])).first()[0]
    assert payload.startswith('{"runId":"r3","notebookData":{"sourceRowCount":1')


def test_catalog_table_can_replace_itself_and_survives_a_failed_write(spark):
    from haulcheck.sinks.catalog import replace_catalog_table
    _rows(spark, 6).write.mode("overwrite").saveAsTable("replaced_by_itself")
    replace_catalog_table(spark.table("replaced_by_itself").where("id < 4"), "replaced_by_itself")
    kept = spark.table("replaced_by_itself").count()
    assert 0 < kept < 6
    with pytest.raises(Exception):
        replace_catalog_table(_rows(spark, 3).selectExpr("raise_error('stop') AS x"), "replaced_by_itself")
    assert spark.table("replaced_by_itself").count() == kept
    spark.sql("DROP TABLE replaced_by_itself")


def test_cli_parses_request_flags():
    from haulcheck.jobs.cli import parser, sink_from_args, source_from_args
    a = parser().parse_args(["ingest", "--auditPath", "/a", "--inputSourceType", "postgresql",
                             "--inputUrl", "jdbc:postgresql://h/d", "--inputDbTable", "t",
                             "--inputQueryOrTableFlag", "table", "--targetSourceType", "s3",
                             "--targetRoot", "/lake", "--targetDatabase", "db",
                             "--targetDbTable", "t", "--targetWriteMode", "Append"])
    assert source_from_args(a).kind == "postgresql"
    sink = sink_from_args(a)
    assert (sink.kind, sink.mode, sink.num_partitions, sink.batch_size) == ("lake", "overwrite", 5, 50_000)


def test_catalog_sink_replaces_whatever_the_mode(spark, run_dir):
    from haulcheck.sinks.catalog import replace_catalog_table
    spark.sql(f"CREATE DATABASE IF NOT EXISTS replace_test LOCATION '{run_dir}/wh'")
    name = "replace_test.t"
    replace_catalog_table(_rows(spark, 3), name)
    other = spark.createDataFrame([("x", 1.5)], "label string, score double")
    replace_catalog_table(other, name)
    assert spark.table(name).columns == ["label", "score"] and spark.table(name).count() == 1
    _rows(spark, 2).createOrReplaceTempView("catalog_src")
    for mode in ("append", "ignore", "error", "overwrite"):
        sink = SinkSpec(kind="catalog", table=name, mode=mode)
        rec = ingest.ingest(spark, SourceSpec(kind="databricks", relation="catalog_src"), sink,
                            f"{run_dir}/audit")
        assert rec.after_target_count == 2 and spark.table(name).count() == 2


def test_merge_into_lake_replaces_in_place_and_survives_a_failed_write(spark, run_dir):
    import datetime as dt

    from haulcheck.jobs.merge import REPEATED_SUFFIX, merge_into_lake
    target = spark.createDataFrame([(1, "old"), (2, "old"), (None, "keyless")], "id long, status string")
    write_lake_table(target, run_dir, "db", "t")
    t0 = dt.datetime(2026, 3, 1)
    changes = spark.createDataFrame([(1, 1, "new", t0), (2, 1, "newer", t0 + dt.timedelta(1)),
                                     (3, 9, "added", t0)],
                                    "change_id long, id long, status string, changed_at timestamp")
    rec = merge_into_lake(spark, changes, run_dir, "db", "t", "id", ["status"],
                          ["changed_at", "change_id"], f"{run_dir}/audit", "m1")
    rows = sorted(((r.id, r.status) for r in read_lake_table(spark, run_dir, "db", "t").collect()), key=repr)
    assert rows == sorted([(1, "newer"), (2, "old"), (None, "keyless"), (9, "added")], key=repr)
    assert "1 keys repeat" in rec.status_message
    assert [r.id for r in read_lake_table(spark, run_dir, "db", f"t{REPEATED_SUFFIX}").collect()] == [1]
    bad = changes.where(F.coalesce(F.raise_error(F.lit("stop")).cast("boolean"), F.lit(True)))
    with pytest.raises(Exception):
        merge_into_lake(spark, bad, run_dir, "db", "t", "id", ["status"],
                        ["changed_at", "change_id"], f"{run_dir}/audit", "m2")
    assert read_lake_table(spark, run_dir, "db", "t").count() == 4
    statuses = {r.run_id: r.job_status for r in audit.read_audit(spark, f"{run_dir}/audit").collect()}
    assert statuses == {"m1": "success", "m2": "failed"}


def test_merge_into_a_table_in_folders_reads_the_rows_to_update_once(spark, run_dir, monkeypatch):
    from haulcheck.functions.time import floor_div
    from haulcheck.jobs.merge import merge_into_lake
    from haulcheck.operators import merge
    by = {"key_range": floor_div(F.col("id"), 10)}
    held = spark.createDataFrame([(1, "a", "x"), (1, "b", "y"), (2, None, "x"), (15, "a", "x"), (None, "a", "x"), (None, "a", "x")],
                                 "id long, status string, note string")
    changes = spark.createDataFrame([(1, "new", 1), (1, "newer", 2), (2, "new", 1), (3, "new", 1), (40, None, 1)],
                                    "id long, status string, at int")
    updated = []
    upsert = merge.upsert
    monkeypatch.setattr(merge, "upsert", lambda target, *a: (updated.append(target), upsert(target, *a))[1])
    for table, partition_by in (("whole", ()), ("folders", by)):
        write_lake_table(held, run_dir, "db", table, partition_by=partition_by)
        merge_into_lake(spark, changes, run_dir, "db", table, "id", ["status"], ["at"], f"{run_dir}/audit", table,
                        partition_by=partition_by)
    whole, folders = (sorted(map(str, read_lake_table(spark, run_dir, "db", t).collect())) for t in ("whole", "folders"))
    assert whole == folders and len(folders) == 8
    assert "FileScan" not in updated[-1]._jdf.queryExecution().executedPlan().toString()


def test_partitioned_lake_write_prunes_on_read(spark, run_dir):
    df = spark.range(20).select(F.col("id"), (F.col("id") % 4).alias("part"))
    write_lake_table(df, run_dir, "db", "parts", partition_by=("part",))
    back = read_lake_table(spark, run_dir, "db", "parts").where("part = 2")
    plan = back._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(part" in plan
    assert sorted(r.id for r in back.collect()) == [2, 6, 10, 14, 18]


def test_command_line_runs_an_sql_job(spark, run_dir):
    from haulcheck.jobs.cli import main
    _rows(spark, 3).createOrReplaceTempView("cli_src")
    code = main(["etl", "--auditPath", f"{run_dir}/audit", "--etlSqlQuery",
                 "SELECT id, v FROM cli_src WHERE id > 0", "--targetSourceType", "s3",
                 "--targetRoot", run_dir, "--targetDatabase", "db", "--targetDbTable", "cli_out",
                 "--submission_id", "submission_20260301000000", "--ansi", "false"])
    assert code == 0
    assert read_lake_table(spark, run_dir, "db", "cli_out").count() == 2
    rec = audit.read_audit(spark, f"{run_dir}/audit").first()
    assert (rec.run_id, rec.job_status, rec.source_row_count) == ("submission_20260301000000", "success", 2)


@pytest.mark.parametrize("mode", ["overwrite", "append", "ignore", "error"])
def test_modes_on_an_absent_table_and_empty_input(spark, run_dir, mode):
    sink = SinkSpec(kind="lake", root=run_dir, database="db", table=f"new_{mode}", mode=mode)
    read, written = ingest.write_with_counts(_rows(spark, 0), sink)
    assert (read, written) == (0, 0)
    back = read_sink(spark, sink)
    assert back.count() == 0 and back.columns == ["id", "v"]


def test_unknown_query_or_table_flag_is_rejected():
    from haulcheck.jobs.cli import parser, source_from_args
    a = parser().parse_args(["ingest", "--auditPath", "/a", "--inputSourceType", "postgresql",
                             "--inputDbTable", "t", "--inputQueryOrTableFlag", "view"])
    with pytest.raises(ValueError):
        source_from_args(a)


def test_secrets_with_separators_are_masked_whole():
    # Invented passwords.
    from haulcheck.functions.text import scrub_message_text
    assert scrub_message_text("url;password=ab;cd;x ab;cd", ["ab;cd", "ab"]) == "url;password=***;x ***"
