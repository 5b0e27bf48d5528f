"""Lake tables under readers and other writers; loads that change part of a table."""

from __future__ import annotations

import datetime as dt
import threading

import pytest
from pyspark.sql import functions as F

from haulcheck import fs
from haulcheck.functions.time import utc_date
from haulcheck.jobs import audit, ingest, partial
from haulcheck.sinks import lake
from haulcheck.sinks.lake import write_lake_table
from haulcheck.sources.lake import lake_version, read_lake_table, version_file
from haulcheck.specs import SinkSpec, SourceSpec


def _rows(spark, n, value="v"):
    return spark.createDataFrame([(i, value) for i in range(n)], "id long, v string")


@pytest.fixture()
def sink(tmp_path):
    return SinkSpec(kind="lake", root=str(tmp_path), database="db", table="t")


def _read(spark, sink, version=None):
    return read_lake_table(spark, sink.root, sink.database, sink.table, version)


def test_readers_never_miss_the_table(spark, sink):
    write_lake_table(_rows(spark, 10, "0"), sink.root, "db", "t")
    begun = _read(spark, sink)
    stop, seen, errors = threading.Event(), [], []

    def read():
        while not stop.is_set():
            try:
                seen.append({(r.v, r.n) for r in _read(spark, sink).groupBy("v").agg(F.count("*").alias("n")).collect()})
            except Exception as err:
                errors.append(err)

    reader = threading.Thread(target=read)
    reader.start()
    for i in range(1, 8):
        write_lake_table(_rows(spark, 10 + i, str(i)), sink.root, "db", "t")
    stop.set()
    reader.join()
    assert not errors and len(seen) > 3
    assert all(s in [{(str(i), 10 + i)} for i in range(8)] for s in seen)
    assert begun.count() == 10 and {r.v for r in begun.collect()} == {"0"}


def test_a_version_file_cut_short_is_no_version(spark, sink):
    write_lake_table(_rows(spark, 3), sink.root, "db", "t")
    fs.create_text(spark, version_file(f"{sink.root}/db/t", 2), '{"folders": ["load=')
    assert _read(spark, sink).count() == 3
    write_lake_table(_rows(spark, 4), sink.root, "db", "t", "append")
    assert _read(spark, sink).count() == 7 and lake_version(spark, f"{sink.root}/db/t").number == 3


def test_appends_of_two_jobs_both_count(spark, sink):
    write_lake_table(_rows(spark, 1), sink.root, "db", "t")
    jobs = [threading.Thread(target=write_lake_table, args=(_rows(spark, n), sink.root, "db", "t", "append"))
            for n in (10, 100, 1000)]
    for job in jobs:
        job.start()
    for job in jobs:
        job.join()
    assert _read(spark, sink).count() == 1111


def test_a_plain_folder_becomes_a_table_with_versions(spark, sink):
    _rows(spark, 3).write.parquet(f"{sink.root}/db/t")
    write_lake_table(_rows(spark, 2), sink.root, "db", "t", "append")
    current = _read(spark, sink)
    assert current.count() == 5
    write_lake_table(current.where("id = 0"), sink.root, "db", "t")
    assert _read(spark, sink).count() == 2


def test_only_folders_with_rows_to_go_are_written_again(spark, sink):
    df = spark.range(30).select("id", (F.col("id") % 3).cast("string").alias("part"))
    by = {"dealt": F.concat(F.lit("p +%/"), "part")}
    write_lake_table(df, sink.root, "db", "t", partition_by=by)
    before = lake_version(spark, f"{sink.root}/db/t")
    split = lambda rows: (rows.where("id = 4"), rows.where("id <> 4"))
    new = spark.createDataFrame([(100, "7")], "id long, part string")
    lake.replace_rows(spark, sink.root, "db", "t", split, new, by)
    after = lake_version(spark, f"{sink.root}/db/t")
    assert len(set(before.folders) & set(after.folders)) == 2
    assert sorted(r.id for r in _read(spark, sink).collect()) == [*(i for i in range(30) if i != 4), 100]
    assert _read(spark, sink).columns == ["id", "part"]


def test_a_replacement_doesnt_undo_another_jobs_load(spark, sink):
    write_lake_table(_rows(spark, 5), sink.root, "db", "t")

    def split(rows):
        if _read(spark, sink).count() == 5:
            write_lake_table(_rows(spark, 6), sink.root, "db", "t", "append")
        return rows.where("id = 1"), rows.where("id <> 1")

    with pytest.raises(lake.ConcurrentWriteError):
        lake.replace_rows(spark, sink.root, "db", "t", split, _rows(spark, 1))
    assert _read(spark, sink).count() == 11


def test_a_killed_attempt_is_closed_by_the_next(spark, sink):
    write_lake_table(_rows(spark, 4), sink.root, "db", "t")
    path = f"{sink.root}/audit"
    other = SinkSpec(kind="lake", root=sink.root, database="db", table="other")
    _rows(spark, 6).createOrReplaceTempView("attempt_src")
    audit.begin_attempt(spark, path, "killed", ingest.target_name(sink), 4, 1000)
    audit.begin_attempt(spark, path, "elsewhere", ingest.target_name(other), 0, 1000)
    lake.stage_rows(_rows(spark, 9), f"{sink.root}/db/t", {})  # written, never published
    for run in ("next", "last"):
        ingest.ingest(spark, SourceSpec(kind="databricks", relation="attempt_src"), sink, path, run_id=run)
    rows = [(r.run_id, r.job_status, r.before_target_count, r.after_target_count)
            for r in audit.read_attempts(spark, path).orderBy("run_id", "start_time", "job_status").collect()]
    assert sorted(rows, key=repr) == sorted([
        ("killed", "running", 4, None), ("killed", "failed", 4, 4), ("elsewhere", "running", 0, None),
        ("next", "running", 4, None), ("next", "success", 4, 6), ("last", "running", 6, None),
        ("last", "success", 6, 6)], key=repr)
    assert audit.read_attempts(spark, path).where("run_id = 'next'").first().application_id


def _payments(spark, rows):
    return spark.createDataFrame([(i, v, dt.datetime(2026, 3, d) if d else None) for i, v, d in rows],
                                 "id long, v string, at timestamp")


def test_a_load_of_changes_goes_on_where_the_last_one_ended(spark, sink):
    by, path = {"day": utc_date(F.col("at"))}, f"{sink.root}/audit"
    load = lambda source, **more: partial.load_changes(spark, source, sink, "id", F.col("at"), path, partition_by=by, **more)
    write_lake_table(_payments(spark, [(1, "old", 1), (2, "old", 2), (2, "copy", 2), (None, "keyless", 3)]),
                     sink.root, "db", "t", partition_by=by)
    source = _payments(spark, [(1, "not due", 1), (2, "new", 5), (9, "added", 6)])
    first = load(source, since=dt.datetime(2026, 3, 4))
    want = [(None, "keyless"), (1, "old"), (2, "new"), (9, "added")]
    assert sorted([(r.id, r.v) for r in _read(spark, sink).collect()], key=repr) == sorted(want, key=repr)
    assert (first.source_row_count, first.change_mark) == (2, dt.datetime(2026, 3, 6))
    again = load(source.union(_payments(spark, [(7, "late", 5), (8, "next", 7)])))
    assert (again.source_row_count, again.change_mark) == (2, dt.datetime(2026, 3, 7))
    assert sorted([(r.id, r.v) for r in _read(spark, sink).collect()], key=repr) == sorted(
        [*want, (8, "next")], key=repr)
    assert load(source.limit(0)).change_mark == dt.datetime(2026, 3, 7)


def test_reloading_days_leaves_the_others(spark, sink):
    by, path = {"day": utc_date(F.col("at"))}, f"{sink.root}/audit"
    write_lake_table(_payments(spark, [(1, "a", 1), (2, "a", 2), (3, "a", 3), (4, "a", None)]),
                     sink.root, "db", "t", partition_by=by)
    source = _payments(spark, [(1, "b", 1), (5, "b", 2), (2, "b", 3), (6, "b", None)])
    held = lake_version(spark, f"{sink.root}/db/t").folders
    for _ in range(2):
        partial.reload_days(spark, source, sink, utc_date(F.col("at")), dt.date(2026, 3, 2), dt.date(2026, 3, 3),
                            path, partition_by=by)
        assert sorted((r.id, r.v) for r in _read(spark, sink).collect()) == [(1, "a"), (2, "b"), (4, "a"), (5, "b")]
    assert len(set(held) & set(lake_version(spark, f"{sink.root}/db/t").folders)) == 2
    with pytest.raises(Exception, match="stop"):
        partial.reload_days(spark, source.withColumn("v", F.raise_error(F.lit("stop")).cast("string")), sink,
                            utc_date(F.col("at")), dt.date(2026, 3, 1), dt.date(2026, 3, 3), path, partition_by=by)
    assert _read(spark, sink).count() == 4


def test_an_earlier_version_comes_back(spark, sink):
    write_lake_table(_rows(spark, 3, "good"), sink.root, "db", "t")
    write_lake_table(_rows(spark, 8, "bad"), sink.root, "db", "t")
    record = partial.restore_version(spark, sink, 1, f"{sink.root}/audit")
    assert (record.before_target_count, record.after_target_count) == (8, 3)
    assert [_read(spark, sink, v).count() for v in (None, 1, 2, 3)] == [3, 3, 8, 3]
