"""Operators on small hand-built tables, odd rows included: null and repeated keys, NaN,
null against empty string, arrays, an empty side."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from pyspark.sql import functions as F
from hypothesis import strategies as st

from haulcheck.operators import asof, compare, graph, merge

SCHEMA = "k long, v string, x double, a array<string>"
S_ROWS = [(1, "a", 1.0, ["p"]), (2, "b", float("nan"), None), (2, "b", float("nan"), None),
          (None, "n", 0.0, []), (3, "", 1.0, ["q", "q"]), (4, "same", 2.0, ["z"])]
T_ROWS = [(1, "a", 1.0, ["p"]), (2, "b", float("nan"), None), (None, "n", 0.0, []),
          (3, None, 1.0, ["q", "q"]), (5, "new", 1.0, None), (4, "same", 2.0, ["z"])]


def _pair(spark):
    return spark.createDataFrame(S_ROWS, SCHEMA), spark.createDataFrame(T_ROWS, SCHEMA)


def test_compare_rows_labels(spark):
    s, t = _pair(spark)
    out = {r.k: (r.outcome, r.source_rows, r.target_rows)
           for r in compare.compare_rows(s, t, ["k"]).collect()}
    assert out == {1: ("equal", 1, 1), 2: ("changed", 2, 1), None: ("equal", 1, 1),
                   3: ("changed", 1, 1), 4: ("equal", 1, 1), 5: ("target_only", 0, 1)}
    swapped = {r.k: r.outcome for r in compare.compare_rows(t, s, ["k"]).collect()}
    assert swapped[5] == "source_only"


def test_compare_against_empty_side(spark):
    s, _ = _pair(spark)
    empty = s.limit(0)
    labels = {r.outcome for r in compare.compare_rows(s, empty, ["k"]).collect()}
    assert labels == {"source_only"}
    totals = {r.outcome: r.keys for r in compare.reconcile(s, empty, ["k"], "x").collect()}
    assert totals == {"equal": 0, "changed": 0, "source_only": 5, "target_only": 0}


def test_compare_cells_null_versus_empty(spark):
    s, t = _pair(spark)
    cells = [(r.k, r.column_name, r.source_value, r.target_value)
             for r in compare.compare_cells(s, t, ["k"]).collect()]
    assert cells == [(3, "v", "", None)]


def test_compare_cells_reorders_columns_by_name(spark):
    s, t = _pair(spark)
    assert compare.compare_cells(s, t.select("a", "x", "v", "k"), ["k"]).count() == 1


def test_keyless_law(spark):
    s, t = _pair(spark)
    rows = compare.compare_keyless(s, t).collect()
    assert sum(r.source_count - r.target_count for r in rows) == s.count() - t.count()


def test_bucket_checksums_flag_only_differing_buckets(spark):
    s, t = _pair(spark)
    out = {r.bucket: r.matches for r in compare.compare_bucket_checksums(s, t, "k", 4).collect()}
    assert out[-1] is True and out[0] is True  # null key; key 4
    assert out[1] is False and out[2] is False and out[3] is False


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.sampled_from(["a", "b", "", None])), max_size=8),
       st.lists(st.tuples(st.integers(0, 3), st.sampled_from(["a", "b", "", None])), max_size=8))
def test_compare_laws(spark, left, right):
    s = spark.createDataFrame(left, "k long, v string")
    t = spark.createDataFrame(right, "k long, v string")
    assert all(r.outcome == "equal" for r in compare.compare_rows(s, s, ["k"]).collect())
    ab = {r.k: (r.outcome, r.source_rows, r.target_rows) for r in compare.compare_rows(s, t, ["k"]).collect()}
    ba = {r.k: (r.outcome, r.source_rows, r.target_rows) for r in compare.compare_rows(t, s, ["k"]).collect()}
    flip = {"source_only": "target_only", "target_only": "source_only"}
    assert ab == {k: (flip.get(o, o), b, a) for k, (o, a, b) in ba.items()}
    ops = {r.operation: r.rows for r in compare.key_set_operations(s, t, "k").collect()}
    assert ops["union_all"] == len(left) + len(right)
    assert ops["except_all"] - ops["reverse_except_all"] == len(left) - len(right)


def test_upsert_is_idempotent_and_keeps_keyless_rows(spark):
    target = spark.createDataFrame([(1, "old", "x"), (1, "old", "x"), (None, "keep", "y"), (2, "b", "z")],
                                   "id long, status string, other string")
    t0 = dt.datetime(2026, 3, 1)
    changes = spark.createDataFrame(
        [(10, 1, "mid", t0), (11, 1, "late", t0 + dt.timedelta(1)), (12, 1, "tie", t0 + dt.timedelta(1)),
         (13, 3, None, t0)],
        "change_id long, id long, status string, changed_at timestamp")
    once = merge.upsert(target, changes, "id", ["status"], ["changed_at", "change_id"])
    rows = sorted(((r.id, r.status, r.other) for r in once.collect()), key=repr)
    assert rows == sorted([(1, "tie", "x"), (1, "tie", "x"), (None, "keep", "y"), (2, "b", "z"),
                           (3, None, None)], key=repr)
    twice = merge.upsert(once, changes, "id", ["status"], ["changed_at", "change_id"])
    assert sorted(map(tuple, twice.collect()), key=repr) == sorted(map(tuple, once.collect()), key=repr)
    assert [r.id for r in merge.repeated_update_keys(changes, "id").collect()] == [1]


def test_latest_per_key(spark):
    t0 = dt.datetime(2026, 3, 1)
    df = spark.createDataFrame([(1, t0, "b"), (1, t0 + dt.timedelta(1), "z"), (1, t0 + dt.timedelta(1), "a"),
                                (2, None, "n"), (2, t0, "m"), (3, None, "x"), (3, None, "x")],
                               "id long, updated timestamp, v string")
    out = {r.id: r.v for r in merge.latest_per_key(df, ["id"], "updated").collect()}
    assert out == {1: "a", 2: "m", 3: "x"}


def test_asof_join_edges(spark):
    t = dt.datetime(2026, 3, 1)
    left = spark.createDataFrame(
        [("h1", t), ("h1", t + dt.timedelta(hours=1)), ("h1", t + dt.timedelta(days=3)),
         ("h1", t - dt.timedelta(days=1)), ("h2", t), ("h1", t + dt.timedelta(hours=1))],
        "host string, at timestamp")
    right = spark.createDataFrame(
        [("h1", t, "i-a"), ("h1", t + dt.timedelta(days=2), "i-b"), ("h3", t, "i-c")],
        "addr string, seen timestamp, inst string")
    out = sorted(((r.host, r.at, r.inst) for r in
                  asof.asof_join(left, right, "host", "at", "addr", "seen", ["inst"]).collect()),
                 key=repr)
    assert out == sorted([("h1", t, "i-a"), ("h1", t + dt.timedelta(hours=1), "i-a"),
                          ("h1", t + dt.timedelta(hours=1), "i-a"),
                          ("h1", t + dt.timedelta(days=3), "i-b"),
                          ("h1", t - dt.timedelta(days=1), None), ("h2", t, None)], key=repr)


def test_components_and_closure(spark):
    pairs = spark.createDataFrame([("i1", "a"), ("i2", "a"), ("i2", "b"), ("i3", "b"), ("i4", "c"),
                                   ("i5", None)], "node string, value string")
    out = {r.node: (r.group_id, r.group_size)
           for r in graph.components_by_shared_value(pairs, "node", "value").collect()}
    assert out == {"i1": ("i1", 3), "i2": ("i1", 3), "i3": ("i1", 3), "i4": ("i4", 1), "i5": ("i5", 1)}
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("x", "y"), ("y", "y")],
                                  "src string, dst string")
    got = {(r.target, r.upstream): r.hops for r in graph.transitive_closure(edges, "src", "dst").collect()}
    assert got[("c", "a")] == 2 and got[("a", "a")] == 3 and got[("y", "x")] == 1
    assert got[("y", "y")] == 1 and ("x", "x") not in got


def test_totals_by_group_match_flag(spark):
    s, t = _pair(spark)
    out = {r.v: r.matches for r in compare.compare_totals_by(s, t, ["v"], "x").collect()}
    assert out["same"] is True and out["new"] is False


def test_fingerprint_method_agrees_with_exact(spark, odd):
    from haulcheck.session import read_table
    s = read_table(spark, odd, "source_payments")
    t = read_table(spark, odd, "lake_payments")
    exact = sorted(map(tuple, compare.compare_rows(s, t, ["payment_id"]).collect()), key=repr)
    quick = sorted(map(tuple, compare.compare_rows(s, t, ["payment_id"], method="fingerprint").collect()),
                   key=repr)
    assert exact == quick
    a = sorted(map(tuple, compare.reconcile(s, t, ["payment_id"], "amount").collect()))
    b = sorted(map(tuple, compare.reconcile(s, t, ["payment_id"], "amount", method="fingerprint").collect()))
    assert a == b


def test_previous_row_across_buckets_matches_a_plain_lag(spark):
    from pyspark.sql import Window

    from haulcheck.operators import sequence
    t0 = dt.datetime(2026, 3, 1)
    # One hot key over many hours with gaps, plus small keys and equal times.
    rows = [("hot", t0 + dt.timedelta(minutes=7 * i), f"s{i % 3}") for i in range(200) if i % 17 != 5]
    rows += [("k1", t0, "a"), ("k1", t0, "b"), ("k2", t0 + dt.timedelta(days=3), "x")]
    df = spark.createDataFrame(rows, "k string, at timestamp, s string")
    got = sequence.with_previous(df, "k", "at", ["at", "s"], ["s", "at"]).select(
        "k", "at", "s", "prev_s", "prev_at")
    w = Window.partitionBy("k").orderBy("at", "s")
    want = df.select("k", "at", "s", F.lag("s").over(w).alias("prev_s"), F.lag("at").over(w).alias("prev_at"))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_a_key_holding_a_third_of_the_rows(spark):
    # Key 0 holds a third of both tables; results are checked against plain Python.
    n = 30_000
    src = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id")).alias("k"),
        (F.col("id") % 7).cast("string").alias("v")).repartition(8)
    tgt = src.where("NOT (k = 0 AND v = '3')")
    out = {r.k: r for r in compare.compare_rows(src, tgt, ["k"]).collect()}
    hot = out[0]
    expected_src = n // 3 + (1 if n % 3 else 0)
    assert hot.outcome == "changed" and hot.source_rows == expected_src
    assert hot.target_rows == expected_src - sum(1 for i in range(0, n, 3) if i % 7 == 3)
    assert sum(1 for r in out.values() if r.outcome == "equal") == len(out) - 1
    latest = merge.latest_per_key(src.withColumn("at", F.lit(None).cast("timestamp")), ["k"], "at")
    assert latest.where("k = 0").first().v == "0"


def test_alarm_steps_at_the_band_edges(spark):
    from haulcheck.plans.metrics.reports import alarms
    t0 = dt.datetime(2026, 3, 1)
    # Memory threshold 70: excess 0, 10 and 20 exactly, then 9.999.
    values = [70.0, 80.0, 90.0, 79.999]
    rows = [("g", "i", "MemoryUtilization", t0 + dt.timedelta(minutes=5 * k), v, t0)
            for k, v in enumerate(values)]
    df = spark.createDataFrame(rows, "group_name string, InstanceId string, metric string, "
                                     "ts timestamp, value double, received_at timestamp")
    got = sorted((r.period_start, r.step) for r in alarms(df).collect())
    assert got == [(t0 + dt.timedelta(minutes=5), 2), (t0 + dt.timedelta(minutes=10), 3),
                   (t0 + dt.timedelta(minutes=15), 1)]


def test_comparisons_reject_a_missing_column(spark):
    import pytest
    s, t = _pair(spark)
    with pytest.raises(ValueError):
        compare.compare_rows(s, t.drop("v"), ["k"])


def test_driver_status_shaping(spark):
    from haulcheck.plans.runs.reports import shape_driver_status
    t0 = dt.datetime(2026, 3, 1)
    t1 = t0 + dt.timedelta(hours=1)
    polls = spark.createDataFrame(
        [("d1", "FINISHED", "10.0.0.1:7078", t1), ("d2", "finished", "10.0.0.2:1", t1),
         ("d3", "RUNNING", None, t1), ("d4", "FAILED", "10.0.0.9:1", t1),
         ("d5", "UNKNOWN", "10.0.0.3", t1), ("d5", "UNKNOWN", "10.0.0.3", t1)],
        "driver_id string, driverState string, workerHostPort string, polled_at timestamp")
    hosts = spark.createDataFrame(
        [("i-1", "10.0.0.1", "100.64.0.9", "running", "g", t0),
         ("i-1", "10.0.0.1", "100.64.0.1", "running", "g", t1),
         ("i-2", "10.0.0.1", "100.64.0.0", "stopped", "g", t1),
         ("i-3", "10.0.0.2", None, "running", "g", t1),
         ("i-4", "10.0.0.3", "100.64.0.5", "running", "g", t0),
         ("i-5", "10.0.0.3", "100.64.0.4", "stopped", "g", t1)],
        "InstanceId string, PrivateIpAddress string, PublicIpAddress string, state string, "
        "group_name string, observed_at timestamp")
    got = sorted((r.driver_id, r.state, r.worker_host, r.public_ip)
                 for r in shape_driver_status(polls, hosts).collect())
    assert got == sorted([("d1", "COMPLETED", "10.0.0.1", "100.64.0.1"),
                          ("d2", "finished", "10.0.0.2", None),
                          ("d3", "RUNNING", None, None),
                          ("d4", "FAILED", "10.0.0.9", None),
                          ("d5", "UNKNOWN", "10.0.0.3", None),
                          ("d5", "UNKNOWN", "10.0.0.3", None)], key=repr)


def test_file_inventory_names(spark):
    from haulcheck.plans.listing.reports import folder_stats, inventory
    t0 = dt.datetime(2026, 3, 1)
    rows = [("scripts/a.b.py", "b", 10), ("scripts/a.b.py", "b", 10), ("up/no_dot", "b", 5),
            ("up/ünï côdé.tar.gz", "b", 7), ("up/.hidden", "b", 3), ("up/_tmp", "b", 3),
            ("up/empty.txt", "b", 0), ("lake/db/t/part-0.parquet", "b", 200_000_000),
            ("lake/db/t/_SUCCESS", "b", 0), ("lake/db/u/part-0.parquet", "b", 5)]
    listing = spark.createDataFrame([(k, bk, sz, t0, "0" * 32) for k, bk, sz in rows],
                                    "object_key string, bucket string, size long, "
                                    "last_modified timestamp, etag string")
    inv = sorted((r.file_name, r.stem) for r in inventory(listing).collect())
    assert inv == sorted([("a.b.py", "a"), ("no_dot", "no_dot"), ("ünï côdé.tar.gz", "ünï côdé"),
                          ("part-0.parquet", "part-0"), ("part-0.parquet", "part-0")])
    stats = {r.folder: (r.files, r.bytes, r.small_files, r.has_success)
             for r in folder_stats(listing).collect()}
    assert stats == {"lake/db/t": (1, 200_000_000, 0, True), "lake/db/u": (1, 5, 1, False)}


def test_request_parsing_rules(spark, tmp_path):
    from haulcheck.plans.runs import reports as runs
    t0 = dt.datetime(2026, 3, 1)
    # Invented requests; the password values are made up for the test.
    reqs = [("s1", t0, {"inputSourceType": "postgresql", "inputNumPartitions": "8", "inputSpark": "Yes",
                        "inputPassword": "made-up-1"}),
            ("s2", t0, {"inputSourceType": "PostgreSQL", "targetWriteMode": "Append"}),
            ("s3", t0, {"inputSourceType": "mssql", "targetWriteMode": "append", "inputNumPartitions": "0"}),
            ("s4", t0, {"inputSourceType": "snowflake", "inputNumPartitions": "１２", "performETL": " on"}),
            ("s5", t0, {"inputSourceType": "redshift", "targetWriteMode": "ignore", "performETL": "off"}),
            ("s5", t0, {"inputSourceType": "redshift", "targetWriteMode": "ignore", "performETL": "off"})]
    df = spark.createDataFrame(reqs, "submission_id string, requested_at timestamp, "
                                     "notebook_params map<string,string>")
    path = str(tmp_path / "job_requests.parquet")
    df.write.parquet(path)
    parsed = {r.submission_id: r for r in runs.parse_job_requests(spark, str(tmp_path)).collect()}
    assert len(parsed) == 5
    assert (parsed["s1"].source_type, parsed["s1"].write_mode, parsed["s1"].num_partitions,
            parsed["s1"].input_spark, parsed["s1"].valid) == ("postgresql", "overwrite", 8, True, True)
    assert parsed["s2"].source_type is None and parsed["s2"].write_mode is None and not parsed["s2"].valid
    assert parsed["s3"].num_partitions is None and not parsed["s3"].valid
    assert parsed["s4"].num_partitions is None and parsed["s4"].perform_etl is None
    assert parsed["s5"].perform_etl is False and parsed["s5"].valid
    assert "made-up-1" not in str([tuple(r) for r in parsed.values()])
    reasons = {r.submission_id: r.reasons for r in runs.invalid_job_requests(spark, str(tmp_path)).collect()}
    assert set(reasons) == {"s2", "s3", "s4"}
    pairs = runs.job_param_pairs(spark, str(tmp_path)).where("param_key = 'inputPassword'").collect()
    assert [r.param_value for r in pairs] == ["***"]


def test_secret_scrubbing_rules(spark):
    from haulcheck.functions.text import scrub_message, scrub_message_text
    # Invented connection strings; the passwords are made up for the test.
    msgs = ["url=jdbc:x;user=u;password=abc123;encrypt=false",
            "login failed password=zz9 at line 3",
            "trailing PASSWORD=endsecret",
            "x" * 495 + " password=cutsecret",
            None]
    df = spark.createDataFrame([(m,) for m in msgs], "m string")
    out = [r[0] for r in df.select(scrub_message(F.col("m"))).collect()]
    assert out[0] == "url=jdbc:x;user=u;password=***;encrypt=false"
    assert out[1] == "login failed password=*** at line 3"
    assert out[2] == "trailing PASSWORD=***"
    assert len(out[3]) == 500 and "cutsecret" not in out[3]
    assert out[4] is None
    assert [scrub_message_text(m) for m in msgs] == out


def test_bucket_checksums_tell_null_from_empty_and_moved_nulls(spark):
    schema = "k long, a string, b string"
    s = spark.createDataFrame([(1, None, "x"), (2, "p", None)], schema)
    t = spark.createDataFrame([(1, "", "x"), (2, None, "p")], schema)
    out = {r.bucket: r.matches for r in compare.compare_bucket_checksums(s, t, "k", 8).collect()}
    assert out == {1: False, 2: False}
    same = {r.bucket: r.matches for r in compare.compare_bucket_checksums(s, s, "k", 8).collect()}
    assert same == {1: True, 2: True}


def test_reconciliation_covers_every_row(spark, odd):
    from haulcheck.session import read_table
    s = read_table(spark, odd, "source_payments")
    t = read_table(spark, odd, "lake_payments")
    rows = compare.reconcile(s, t, ["payment_id"], "amount").collect()
    assert {r.outcome for r in rows} == set(compare.OUTCOMES)
    assert sum(r.source_rows for r in rows) == s.count()
    assert sum(r.target_rows for r in rows) == t.count()


def test_columns_of_one_side_are_no_silent_difference(spark):
    s = spark.createDataFrame([(1, "a")], "id int, x string")
    t = spark.createDataFrame([(1, "a", "b")], "id int, x string, y string")
    for pair in ((s, t), (t, s)):
        with pytest.raises(ValueError, match="missing"):
            compare.compare_rows(*pair, ["id"])
    assert compare.compare_rows(s, t, ["id"], ["id", "x"]).first().outcome == "equal"


def test_totals_keep_all_decimals(spark):
    s = spark.createDataFrame([(1,)], "id int").selectExpr("id", "CAST(0.0049 AS decimal(10,4)) AS v")
    t = spark.createDataFrame([(1,)], "id int").selectExpr("id", "CAST(0.0001 AS decimal(10,4)) AS v")
    row = compare.compare_totals(s, t).where("column_name = 'v'").first()
    assert row.source_sum != row.target_sum


def test_checksums_see_nulls_in_arrays(spark):
    s = spark.createDataFrame([(1, ["a", None])], "id int, v array<string>")
    t = spark.createDataFrame([(1, ["a"])], "id int, v array<string>")
    assert not compare.compare_bucket_checksums(s, t, "id").first().matches


def test_a_long_chain_is_one_component(spark):
    from haulcheck.operators import graph
    chain = spark.range(1500).selectExpr("id AS a", "id + 1 AS b")
    roots = graph.connected_components(chain, "a", "b")
    assert roots.count() == 1501
    assert {r.root for r in roots.select("root").distinct().collect()} == {0}
