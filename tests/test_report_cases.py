"""Report rules that the given tables hardly touch, on small tables made up here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from haulcheck.functions import text
from haulcheck.operators import intervals, schema
from haulcheck.operators.history import version_history
from haulcheck.plans.payments import reports as payments


def test_only_whole_json_objects_count(spark, tmp_path):
    good = '{"channel": "web", "risk": 0.5, "attempt": 2}'
    bad = [good + " trailing", good + "}", good.replace('"', "'"), good[:-1], "5", '"text"', "[1]", "", None, good + good]
    rows = [(0, ["a", "a", None], good), (1, None, '{"channel": "x"}'), (2, [], " {} ")]
    rows += [(i, None, p) for i, p in enumerate(bad, 10)]
    spark.createDataFrame(rows, "payment_id long, tags array<string>, props string").write.parquet(
        str(tmp_path / "source_payments.parquet"))
    got = {(r.payment_id, r.tag): tuple(r)[2:] for r in payments.payment_props_parsed(spark, str(tmp_path)).collect()}
    nothing = (None, None, None)
    assert got == {(0, "a"): ("web", 0.5, 2), (0, None): ("web", 0.5, 2), (1, None): ("x", None, None), (2, None): nothing,
                   **{(i, None): nothing for i in range(10, 10 + len(bad))}}


def test_a_sample_doesnt_depend_on_file_splits(spark, tmp_path):
    spark.range(0, 60_000, 1, 3).select("id", F.repeat(F.lit("x"), 50).alias("pad")).write.option(
        "parquet.block.size", 1 << 16).parquet(str(tmp_path / "lake_payments.parquet"))
    key, samples = "spark.sql.files.maxPartitionBytes", []
    before = spark.conf.get(key)
    try:
        for size in ("128m", "64k"):
            spark.conf.set(key, size)
            samples.append({r.id for r in payments.spot_check_sample(spark, str(tmp_path)).collect()})
    finally:
        spark.conf.set(key, before)
    assert samples[0] == samples[1] and abs(len(samples[0]) - 600) < 4 * 600 ** 0.5
    other = {r.id for r in payments.spot_check_sample(spark, str(tmp_path), seed=1).collect()}
    assert len(other & samples[0]) < 60


def test_a_found_password_is_masked_everywhere(spark):
    # Invented passwords.
    message = "login hunter22x; url;password=hunter2;x PASSWORD=hunter22x y hunter2! " + "z" * 600
    want = "login ***; url;password=***;x PASSWORD=*** y ***! "
    row = spark.createDataFrame([(message,), (None,), ("password=; none",)], "m string").select(
        text.scrub_message(F.col("m"))).collect()
    assert row[0][0].startswith(want) and len(row[0][0]) == 500
    assert row[1][0] is None and row[2][0] == "password=***; none"
    assert text.scrub_message_text(message) == row[0][0]


def test_schemas_of_a_table_with_itself_and_swapped(spark):
    a = spark.createDataFrame([(1, "x", None)], "id int, `odd.name` string, n int")
    b = spark.createDataFrame([(1, 2.5, None), (2, None, None)], "id int, n double, extra array<int>")
    assert schema.schema_drift(a, a).count() == 0
    forth, back = schema.schema_drift(a, b).collect(), schema.schema_drift(b, a).collect()
    assert {tuple(r) for r in forth} == {("odd.name", "added", "string", None, 0), ("n", "retyped", "int", "double", 1),
                                         ("extra", "dropped", None, "array<int>", 0)}
    swap = {"added": "dropped", "dropped": "added", "retyped": "retyped"}
    assert {(r.column_name, swap[r.change], r.lake_type, r.source_type) for r in back} == {tuple(r)[:4] for r in forth}


def test_history_of_one_busy_key(spark):
    day = dt.datetime(2026, 3, 1)
    changes = [(1, day + dt.timedelta(hours=7 * i), "ab"[i // 3 % 2]) for i in range(40)] + [(2, day, None)]
    first = spark.createDataFrame([(1, "a"), (2, None), (3, "only")], "k int, v string")
    found = version_history(first, spark.createDataFrame(changes, "k int, at timestamp, v string").repartition(5),
                            "k", "at", ["v"]).collect()
    own = sorted((r for r in found if r.k == 1), key=lambda r: r.valid_from or dt.datetime.min)
    assert [r.v for r in own] == ["ab"[i % 2] for i in range(14)]
    assert [r.valid_to for r in own] == [day + dt.timedelta(hours=21 * i) for i in range(1, 14)] + [None]
    assert [(r.valid_from, r.valid_to, r.v) for r in found if r.k != 1] in (
        [(None, None, None), (None, None, "only")], [(None, None, "only"), (None, None, None)])


@pytest.mark.parametrize("scale", [1, 40_000_000, 3_000_000_000])
def test_points_in_overlapping_intervals(spark, scale):
    """From intervals within a minute to ones of many days, with ends on and off whole blocks."""
    import random
    rng = random.Random(scale)
    points = [(rng.choice("gh"), rng.choice("mn"), rng.randint(0, 100) * scale + rng.choice([0, 0, 1]), float(i))
              for i in range(400)]
    spans = [(i, "g", rng.randint(-5, 100) * scale, 0) for i in range(60)]
    spans = [(i, g, low, low + rng.randint(-1, 60) * scale) for i, g, low, _ in spans]
    want = {}
    for i, g, low, high in spans:
        for m in "mn":
            inside = [v for pg, pm, at, v in points if (pg, pm) == (g, m) and low <= at <= high]
            if inside:
                want[i, m] = (len(inside), sum(inside), max(inside))
    got = intervals.summarize_points(
        spark.createDataFrame(spans, "id int, g string, low long, high long"),
        spark.createDataFrame(points, "g string, m string, at long, value double"), "g", ["m"]).collect()
    assert {(r.id, r.m): (r.samples, r.total, r.largest) for r in got} == want and len(got) == len(want)


def test_points_and_intervals_with_nulls(spark):
    """No key, moment or end matches nothing; a point without a value is no sample; repeated points count each time."""
    minute = 60_000_000
    points = [("g", "m", minute, 1.0), ("g", "m", minute, 1.0), ("g", "m", 3 * minute + 1, None), ("g", None, minute, 5.0),
              (None, "m", minute, 7.0), ("g", "m", None, 9.0)]
    spans = [("whole", "g", 0, 4 * minute), ("end", "g", 3 * minute, 3 * minute + 1), ("no key", None, 0, 4 * minute),
             ("no end", "g", 0, None), (None, "g", 0, 2 * minute)]
    got = intervals.summarize_points(
        spark.createDataFrame(spans, "id string, g string, low long, high long"),
        spark.createDataFrame(points, "g string, m string, at long, value double"), "g", ["m"]).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [
        ("whole", "g", "m", 2, 2.0, 1.0), ("whole", "g", None, 1, 5.0, 5.0), ("end", "g", "m", 0, None, None),
        (None, "g", "m", 2, 2.0, 1.0), (None, "g", None, 1, 5.0, 5.0)]))
