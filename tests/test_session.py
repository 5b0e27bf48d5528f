"""Session helpers: the shared checkpoint folder comes from the session."""

from __future__ import annotations

import time

from haulcheck.operators.graph import connected_components
from haulcheck.session import RECOMMENDED_CONF, checkpoint_root, run_folder


def test_checkpoint_root_follows_the_session_setting(spark):
    root = checkpoint_root(spark)
    setting = spark.conf.get("spark.checkpoint.dir", None)
    if setting:
        assert root == setting.rstrip("/")
    assert spark.sparkContext.getCheckpointDir() is not None


def test_run_folders_are_fresh(spark):
    a, b = run_folder(spark, "x"), run_folder(spark, "x")
    assert a != b and a.startswith(checkpoint_root(spark))


def test_recommended_settings_keep_adaptive_execution_on():
    assert RECOMMENDED_CONF["spark.sql.adaptive.enabled"] == "true"
    assert RECOMMENDED_CONF["spark.sql.session.timeZone"] == "UTC"


def test_rounds_of_a_graph_leave_no_shuffle_files(spark):
    def shuffled() -> set[str]:
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in files.mkString("\n").split("\n") if "/shuffle_" in name}

    before = shuffled()
    roots = connected_components(spark.range(30).selectExpr("id AS a", "id + 1 AS b"), "a", "b")
    end = time.monotonic() + 20
    while shuffled() - before and time.monotonic() < end:  # files are removed in the background
        time.sleep(0.2)
    assert not shuffled() - before
    assert {(r.node, r.root) for r in roots.collect()} == {(i, 0) for i in range(31)}
    assert spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled") == "false"
