"""Streams over hand-built files: restarts, late rows, rows delivered twice."""

from __future__ import annotations

import datetime as dt
import tempfile

from haulcheck.sources.lake import read_lake_table
from haulcheck.streaming import jobs

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 2, 10, 0, tzinfo=UTC)
RECORD_SCHEMA = ("runId string, notebookData struct<sourceRowCount: bigint, beforeTargetCount: "
                 "bigint, afterTargetCount: bigint, statusMessage: string, jobStatus: string, "
                 "startTime: bigint, endTime: bigint>, received_at timestamp")
SAMPLE_SCHEMA = ("group_name string, InstanceId string, metric string, ts timestamp, value double, "
                 "received_at timestamp")


def _rec(run, status, start, end, at_minutes):
    return (run, (10, 0, None if end is None else 10, "m", status, start, end),
            T0 + dt.timedelta(minutes=at_minutes))


def _land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_run_state_survives_restart_and_late_finals(spark):
    base = tempfile.mkdtemp(prefix="run-")
    src, state, ckpt = f"{base}/in", f"{base}/state", f"{base}/ckpt"
    schema = spark.createDataFrame([], RECORD_SCHEMA).schema
    _land(spark, [_rec("a", "running", 1, None, 0), _rec("b", "running", 2, None, 1)], RECORD_SCHEMA, src)
    _land(spark, [_rec("a", "success", 1, 5, 3)], RECORD_SCHEMA, src)
    jobs.start_run_state(spark, src, schema, state, ckpt, available_now=True,
                         max_files_per_trigger=1).awaitTermination()
    # Second run after a stop: a repeated final for a, a late final and a later
    # running record for b (the final still decides).
    _land(spark, [_rec("a", "success", 1, 5, 3), _rec("b", "failed", 2, 9, 60),
                  _rec("b", "running", 2, None, 61)], RECORD_SCHEMA, src)
    jobs.start_run_state(spark, src, schema, state, ckpt, available_now=True,
                         max_files_per_trigger=1).awaitTermination()
    out = {r.runId: (r.jobStatus, r.endTime, r.records) for r in jobs.read_run_state(spark, state).collect()}
    assert out == {"a": ("success", 5, 3), "b": ("failed", 9, 3)}


def _sample(group, inst, minute, value, late_minutes=0):
    ts = T0 + dt.timedelta(minutes=minute)
    return (group, inst, "CPUUtilization", ts, value, ts + dt.timedelta(minutes=late_minutes))


def test_metric_windows_count_repeats_once_and_accept_late_rows(spark):
    base = tempfile.mkdtemp(prefix="run-")
    src, out, ckpt = f"{base}/in", f"{base}/out", f"{base}/ckpt"
    schema = spark.createDataFrame([], SAMPLE_SCHEMA).schema
    first = [_sample("g", "i1", 0, 90.0), _sample("g", "i2", 1, 70.0), _sample("g", "i1", 6, 85.0)]
    _land(spark, first, SAMPLE_SCHEMA, src)
    jobs.start_metric_windows(spark, src, schema, out, ckpt, available_now=True).awaitTermination()
    # Later: the first sample again (delivered twice), a row two hours late for the
    # first period, a NaN, and a marker far ahead so every real window closes.
    later = [_sample("g", "i1", 0, 90.0), _sample("g", "i3", 2, 80.0, late_minutes=120),
             _sample("g", "i2", 7, float("nan")), _sample("~", "x", 60 * 48, None)]
    _land(spark, later, SAMPLE_SCHEMA, src)
    jobs.start_metric_windows(spark, src, schema, out, ckpt, available_now=True).awaitTermination()
    rows = {(r.period_start.replace(tzinfo=None), r.samples, round(r.avg_value, 6))
            for r in spark.read.parquet(out).collect()}
    assert rows == {(dt.datetime(2026, 3, 2, 10, 0), 3, 80.0), (dt.datetime(2026, 3, 2, 10, 5), 1, 85.0)}


def test_metric_windows_keep_one_state_entry_for_each_window(spark):
    base = tempfile.mkdtemp(prefix="run-")
    schema = spark.createDataFrame([], SAMPLE_SCHEMA).schema
    _land(spark, [_sample("g", f"i{i}", i % 10, 50.0 + i) for i in range(40)], SAMPLE_SCHEMA, f"{base}/in")
    query = jobs.start_metric_windows(spark, f"{base}/in", schema, f"{base}/out", f"{base}/ckpt", available_now=True)
    query.awaitTermination()
    assert [s["numRowsTotal"] for s in query.recentProgress[0]["stateOperators"]] == [2]


def test_threshold_alarms_emit_once_for_adjacent_breaches(spark):
    base = tempfile.mkdtemp(prefix="run-")
    src, out, ckpt = f"{base}/in", f"{base}/out", f"{base}/ckpt"
    schema = spark.createDataFrame([], SAMPLE_SCHEMA).schema
    # Periods at 0, 5, 10 and 20 minutes: 0-5-10 breach (80 is exactly the threshold),
    # 15 is empty, so 20 raises nothing.
    rows = [_sample("g", "i", 0, 80.0), _sample("g", "i", 5, 95.0), _sample("g", "i", 10, 100.0),
            _sample("g", "i", 20, 99.0)]
    _land(spark, rows[:2], SAMPLE_SCHEMA, src)
    jobs.start_threshold_alarms(spark, src, schema, out, ckpt, available_now=True).awaitTermination()
    _land(spark, rows[2:] + [_sample("~", "x", 60 * 48, None)], SAMPLE_SCHEMA, src)
    jobs.start_threshold_alarms(spark, src, schema, out, ckpt, available_now=True).awaitTermination()
    got = sorted((r.period_start.replace(tzinfo=None), r.step) for r in spark.read.parquet(out).collect())
    assert got == [(dt.datetime(2026, 3, 2, 10, 5), 2), (dt.datetime(2026, 3, 2, 10, 10), 3)]


CHANGE_SCHEMA = ("change_id long, payment_id long, status string, amount decimal(18,2), "
                 "payer_email string, changed_at timestamp")


def test_cdc_merge_keeps_the_latest_change_whatever_the_arrival_order(spark):
    from decimal import Decimal
    base = tempfile.mkdtemp(prefix="run-")
    src, changes_dir, ckpt = f"{base}/in", f"{base}/changes", f"{base}/ckpt"
    target = spark.createDataFrame([(1, "pending", Decimal("1.00"), "a@x"), (1, "pending", Decimal("1.00"), "a@x"),
                                    (None, "keyless", None, None), (2, "pending", Decimal("2.00"), None)],
                                   "payment_id long, status string, amount decimal(18,2), payer_email string")
    schema = spark.createDataFrame([], CHANGE_SCHEMA).schema
    late = T0 + dt.timedelta(hours=1)
    _land(spark, [(10, 1, "captured", Decimal("1.50"), None, late)], CHANGE_SCHEMA, src)
    jobs.start_cdc_merge(spark, src, schema, changes_dir, ckpt, available_now=True).awaitTermination()
    # An older change for key 1 arrives after the newer one; key 3 is new.
    _land(spark, [(9, 1, "refunded", Decimal("9.99"), "old@x", T0), (11, 3, "", None, "", T0)],
          CHANGE_SCHEMA, src)
    jobs.start_cdc_merge(spark, src, schema, changes_dir, ckpt, available_now=True).awaitTermination()
    rows = sorted(((r.payment_id, r.status, r.amount, r.payer_email)
                   for r in jobs.read_merged(spark, changes_dir, target).collect()), key=repr)
    assert rows == sorted([(1, "captured", Decimal("1.50"), None), (1, "captured", Decimal("1.50"), None),
                           (None, "keyless", None, None), (2, "pending", Decimal("2.00"), None),
                           (3, "", None, "")], key=repr)


def test_stuck_run_alerts_fire_once_when_no_outcome_arrives_in_time(spark):
    base = tempfile.mkdtemp(prefix="run-")
    src, out, ckpt = f"{base}/in", f"{base}/out", f"{base}/ckpt"
    schema = spark.createDataFrame([], RECORD_SCHEMA).schema
    # a: outcome after 30 minutes (no alert); b: outcome after 90 minutes (alert);
    # c: never finishes (alert once the watermark passes its deadline);
    # d: a repeated running record and an early outcome (no alert).
    first = [_rec("a", "running", 1, None, 0), _rec("b", "running", 2, None, 0),
             _rec("c", "running", 3, None, 5), _rec("d", "running", 4, None, 0),
             _rec("d", "running", 4, None, 0)]
    _land(spark, first, RECORD_SCHEMA, src)
    jobs.start_stuck_run_alerts(spark, src, schema, out, ckpt, 3600, available_now=True).awaitTermination()
    later = [_rec("a", "success", 1, 9, 30), _rec("d", "failed", 4, 9, 10), _rec("b", "success", 2, 9, 90),
             _rec("zz-marker", "running", 0, None, 60 * 48)]
    _land(spark, later, RECORD_SCHEMA, src)
    jobs.start_stuck_run_alerts(spark, src, schema, out, ckpt, 3600, available_now=True).awaitTermination()
    rows = sorted((r.runId, r.startTime, r.alert_at.replace(tzinfo=None))
                  for r in spark.read.parquet(out).collect())
    assert rows == [("b", 2, dt.datetime(2026, 3, 2, 11, 0)), ("c", 3, dt.datetime(2026, 3, 2, 11, 5))]


def test_settled_runs_are_not_started_anew(spark):
    base = tempfile.mkdtemp(prefix="run-")
    src, out, ckpt = f"{base}/in", f"{base}/out", f"{base}/ckpt"
    schema = spark.createDataFrame([], RECORD_SCHEMA).schema
    day = 60 * 24
    # a: its running record comes again a day after its outcome; b: a day after its alert.
    for rows in ([_rec("a", "running", 1, None, 0), _rec("a", "success", 1, 9, 30), _rec("b", "running", 2, None, 0),
                  _rec("marker-1", "success", 0, None, day // 2)],
                 [_rec("marker-2", "success", 0, None, day)],
                 [_rec("a", "running", 1, None, day + 30), _rec("b", "running", 2, None, day + 60)],
                 [_rec("marker-3", "success", 0, None, 3 * day)]):
        _land(spark, rows, RECORD_SCHEMA, src)
        jobs.start_stuck_run_alerts(spark, src, schema, out, ckpt, 3600, available_now=True).awaitTermination()
    assert [r.runId for r in spark.read.parquet(out).collect()] == ["b"]


def test_update_log_compaction_keeps_the_current_table(spark):
    from haulcheck.streaming.tables import KeyedUpdateLog
    log = KeyedUpdateLog(tempfile.mkdtemp(prefix="run-") + "/state", ["k"])
    log.upsert(spark.createDataFrame([("a", 1), ("b", 1)], "k string, v int"), 0)
    log.upsert(spark.createDataFrame([("a", 2)], "k string, v int"), 1)
    assert log.compact(spark) == 1 and log.latest_snapshot(spark) == 1
    log.upsert(spark.createDataFrame([("b", 3), ("c", 3)], "k string, v int"), 2)
    assert sorted(map(tuple, log.current(spark).collect())) == [("a", 2), ("b", 3), ("c", 3)]
    plan = log.current(spark)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "batch_id" in plan
    assert log.compact(spark) == 2
    assert sorted(map(tuple, log.current(spark).collect())) == [("a", 2), ("b", 3), ("c", 3)]


def test_cdc_compaction_writes_the_merged_table(spark):
    from decimal import Decimal
    base = tempfile.mkdtemp(prefix="run-")
    src, changes_dir, ckpt = f"{base}/in", f"{base}/changes", f"{base}/ckpt"
    target = spark.createDataFrame([(1, "pending", Decimal("1.00"), "a@x")],
                                   "payment_id long, status string, amount decimal(18,2), payer_email string")
    schema = spark.createDataFrame([], CHANGE_SCHEMA).schema
    _land(spark, [(10, 1, "captured", Decimal("1.50"), None, T0), (11, 2, "new", None, None, T0)],
          CHANGE_SCHEMA, src)
    jobs.start_cdc_merge(spark, src, schema, changes_dir, ckpt, available_now=True).awaitTermination()
    jobs.compact_merged(spark, changes_dir, target, f"{base}/lake", "db", "payments")
    written = sorted(map(tuple, read_lake_table(spark, f"{base}/lake", "db", "payments").collect()), key=repr)
    merged = sorted(map(tuple, jobs.read_merged(spark, changes_dir, target).collect()), key=repr)
    assert written == merged and len(written) == 2


def test_compaction_leaves_out_a_batch_still_being_written(spark, tmp_path):
    from haulcheck.streaming.tables import KeyedUpdateLog
    log = KeyedUpdateLog(str(tmp_path / "log"), ["k"])
    for batch in (0, 1):
        log.upsert(spark.createDataFrame([(batch, batch)], "k int, v int"), batch)
    marker = next((tmp_path / "log").glob("*=1")) / "_SUCCESS"
    marker.unlink()
    assert log.compact(spark) == 0
    assert {r.k for r in log.current(spark).collect()} == {0}
    marker.touch()
    assert {r.k for r in log.current(spark).collect()} == {0, 1}
