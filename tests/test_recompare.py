"""Comparing two lake tables again reads only key ranges that have changed."""

from __future__ import annotations

from pyspark.sql import functions as F

from haulcheck.functions.time import floor_div
from haulcheck.jobs import recompare
from haulcheck.sinks.lake import replace_rows, write_lake_table
from haulcheck.sources.lake import lake_version

def _by():
    return {"key_range": floor_div(F.col("id"), 10)}


def _write(spark, root, table, rows):
    write_lake_table(spark.createDataFrame(rows, "id long, v string"), root, "db", table, partition_by=_by())


def _compare(spark, root):
    return {r.id: (r.outcome_before, r.outcome_now) for r in recompare.compare_again(
        spark, root, "db.s", "db.t", "db.report", "id", _by()).collect()}


def test_differences_open_settle_and_stay(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    _write(spark, root, "s", [(i, "a") for i in range(40)] + [(None, "a")])
    _write(spark, root, "t", [(i, "b" if i in (5, 15) else "a") for i in range(39)] + [(-3, "a"), (None, "b")])
    first = {5: (None, "changed"), 15: (None, "changed"), 39: (None, "source_only"), -3: (None, "target_only"),
             None: (None, "changed")}
    assert _compare(spark, root) == first
    read = []
    rows = recompare._rows
    monkeypatch.setattr(recompare, "_rows", lambda *a: (read.append(a[-1]), rows(*a))[1])
    same = {k: (now, now) for k, (_, now) in first.items()}
    assert _compare(spark, root) == same and all(r == set() for r in read)

    # Of three ranges: one difference settles, one key breaks, two keys are new and one is gone.
    read.clear()
    new = spark.createDataFrame([(5, "a"), (6, "c"), (77, "x"), (-8, "y")], "id long, v string")
    gone = F.coalesce(F.col("id").isin(5, 6, -3), F.lit(False))
    replace_rows(spark, root, "db", "t", lambda held: (held.where(gone), held.where(~gone)), new, _by())
    assert _compare(spark, root) == {
        **{k: v for k, v in same.items() if k in (15, 39, None)}, 5: ("changed", "equal"), 6: ("equal", "changed"),
        77: (None, "target_only"), -8: (None, "target_only"), -3: ("target_only", None)}
    assert all(r == {"0", "7", "-1"} for r in read)
    assert lake_version(spark, f"{root}/db/report").number == 3
    again = _compare(spark, root)
    assert 5 not in again and -3 not in again and again[6] == ("changed", "changed")


def test_keys_of_then_are_read_only_where_both_tables_changed(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    _write(spark, root, "s", [(i, "a") for i in range(40)] + [(None, "a")])
    _write(spark, root, "t", [(i, "a") for i in range(39)] + [(None, "a")])
    assert _compare(spark, root) == {39: (None, "source_only")}
    read = []
    rows = recompare._rows
    monkeypatch.setattr(recompare, "_rows", lambda *a: (read.append((a[1].rpartition("/")[2], a[2].number, a[-1])), rows(*a))[1])

    def put(table, keys, new):
        gone = F.coalesce(F.col("id").isin(*keys), F.col("id").isNull() & F.lit(None in keys))
        replace_rows(spark, root, "db", table, lambda held: (held.where(gone), held.where(~gone)),
                     spark.createDataFrame(new, "id long, v string"), _by())

    # Ranges 0 and 2 change in both tables, range 1 in the source and that of null in the target.
    put("s", [1, 2, 11, 21], [(1, "b"), (11, "b"), (12, "a"), (21, "a"), (41, "a"), (-5, "a")])
    put("t", [3, 22, None], [(3, "b"), (29, "a"), (5, "a"), (None, "b"), (-5, "b")])
    assert _compare(spark, root) == {
        1: ("equal", "changed"), 2: ("equal", "target_only"), 3: ("equal", "changed"), 5: ("equal", "changed"),
        11: ("equal", "changed"), 12: ("equal", "changed"), 22: ("equal", "source_only"), 29: ("equal", "changed"),
        39: ("source_only", "source_only"), 41: (None, "source_only"), -5: (None, "changed"), None: ("equal", "changed")}
    everywhere = {"0", "1", "2", "4", "-1", "__HIVE_DEFAULT_PARTITION__"}
    assert read == [("s", 2, everywhere), ("t", 2, everywhere), ("s", 1, {"0", "2", "-1"})]
