"""Session helpers: table loading, shared scratch locations and recommended settings.

Every job in this package runs on a SparkSession the caller owns. The helpers here
never change a setting the caller already made; they only fill gaps (for example a
checkpoint directory in a local test session).
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings a deployment should carry for these jobs. AQE re-plans joins at run time
# (broadcast only when the measured side is small, split skewed partitions, coalesce
# small shuffle outputs); the session time zone pins every text rendering of time;
# turning off Python call-site capture saves several round trips to the JVM for every
# column expression while a plan is built (error messages lose the Python line).
RECOMMENDED_CONF = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Commit only the changes of each micro-batch instead of a full state snapshot.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the session has none (a local test session), a fresh temporary folder is
    created and registered, so that ``DataFrame.checkpoint()`` and streaming
    checkpoints work. On a cluster the setting is always present and is used as is.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if conf_dir:
        if not current:
            sc.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    if current:
        # getCheckpointDir returns a per-application sub folder; its parent is ours.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="haulcheck-ckpt-")
    spark.conf.set("spark.checkpoint.dir", local)
    sc.setCheckpointDir(local)
    return local


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run's files."""
    return f"{checkpoint_root(spark)}/{purpose}/{uuid.uuid4().hex}"


_RELEASE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Queries built in this block remove their shuffle files as soon as they have run.

    Spark keeps these files until the driver happens to collect its garbage, so steps that run
    many queries one after the other would fill the disks. Made for queries that run once, as
    a second run would shuffle anew. A setting the caller made stays as it is.
    """
    if spark.conf.get(_RELEASE, None) is not None:
        yield
        return
    spark.conf.set(_RELEASE, "true")
    try:
        yield
    finally:
        spark.conf.unset(_RELEASE)
