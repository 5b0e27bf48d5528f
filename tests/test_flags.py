"""Text flags: the twelve spellings in any case, no trimming, null stays null."""

from __future__ import annotations

from pyspark.sql import functions as F

from haulcheck.functions import flags

TRUE = ["y", "yes", "t", "true", "on", "1"]
FALSE = ["n", "no", "f", "false", "off", "0"]


def _values(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, f string")


def test_spellings_in_any_case(spark):
    values = TRUE + [v.upper() for v in TRUE] + ["TrUe", "yEs"] + FALSE + [v.upper() for v in FALSE]
    out = _values(spark, values).select(flags.flag_to_boolean(F.col("f"))).collect()
    n_true = len(TRUE) * 2 + 2
    assert [r[0] for r in out] == [True] * n_true + [False] * (len(FALSE) * 2)


def test_invalid_values_are_quarantined(spark):
    df = _values(spark, [" yes ", "", "maybe", None, "on", "2"])
    clean, rejected = flags.normalize_booleans(df, ["f"])
    assert sorted(r.id for r in clean.collect()) == [3, 4]
    assert sorted(r.id for r in rejected.collect()) == [0, 1, 2, 5]
    bad = flags.invalid_flag_values(df, ["id"], ["f"]).orderBy("id").collect()
    assert [(r.id, r.column_name, r.raw_value) for r in bad] == [
        (0, "f", " yes "), (1, "f", ""), (2, "f", "maybe"), (5, "f", "2")]


def test_quarantine_rows_name_every_fault(spark):
    df = spark.createDataFrame([(1, "x", "y"), (2, "x", "x"), (3, "n", None)],
                               "id int, a string, b string")
    q = flags.quarantine_rows(df, ["a", "b"]).orderBy("id").collect()
    assert [(r.id, r.invalid_columns) for r in q] == [(1, ["a"]), (2, ["a", "b"])]
