"""Sinks for streaming jobs that keep one current row per key.

``KeyedUpdateLog``: each micro-batch writes the rows it changed to its own folder
``batch_id=<n>`` (replacing that folder if the batch is replayed after a failure, so a
replay is idempotent). The current table is the row of the latest batch per key,
resolved with one aggregation when read. The log grows with the number of changed
rows, not with the table, so each micro-batch costs what it changed.

``compact`` writes the current table as a snapshot in a new folder; reads then take the
latest snapshot plus the batches after it (pruned on ``batch_id``), so a long-running
stream is read in proportion to its state, not its history. Nothing is deleted: older
batch folders stay for the retention policy of the store to remove.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcheck import fs

BATCH = "batch_id"
SNAPSHOT = "upto"


class KeyedUpdateLog:
    """A table with one current row per key, kept as per-batch update folders."""

    def __init__(self, path: str, keys: list[str]):
        self.path = path.rstrip("/")
        self.keys = keys

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        """Record a micro-batch's changed rows (use as ``foreachBatch``); replays replace."""
        updates.write.mode("overwrite").parquet(f"{self.path}/{BATCH}={batch_id}")

    @property
    def snapshots(self) -> str:
        return f"{self.path}_snapshots"

    def _complete_snapshots(self, spark: SparkSession) -> dict[int, str]:
        out: dict[int, str] = {}
        for name in fs.list_names(spark, self.snapshots):
            if name.startswith(f"{SNAPSHOT}=") and fs.exists(spark, f"{self.snapshots}/{name}/_SUCCESS"):
                out[int(name.split("=", 1)[1].split("-", 1)[0])] = name
        return out

    def latest_snapshot(self, spark: SparkSession) -> int | None:
        done = self._complete_snapshots(spark)
        return max(done) if done else None

    def _batches(self, spark: SparkSession) -> list[int]:
        """Ids of all batches before the first whose write hasn't finished."""
        ids = sorted(int(name.split("=", 1)[1]) for name in fs.list_names(spark, self.path)
                     if name.startswith(f"{BATCH}="))
        done = [fs.exists(spark, f"{self.path}/{BATCH}={i}/_SUCCESS") for i in ids]
        return ids[:done.index(False)] if False in done else ids

    def _log(self, spark: SparkSession) -> DataFrame:
        folders = [f"{self.path}/{BATCH}={i}" for i in self._batches(spark)]
        return spark.read.option("basePath", self.path).parquet(*(folders or [self.path]))

    def _rows(self, spark: SparkSession) -> DataFrame:
        log = self._log(spark)
        done = self._complete_snapshots(spark)
        if not done:
            return log
        upto = max(done)
        snap = spark.read.parquet(f"{self.snapshots}/{done[upto]}").withColumn(
            BATCH, F.lit(upto).cast(log.schema[BATCH].dataType))
        return snap.unionByName(log.where(F.col(BATCH) > upto))

    def current(self, spark: SparkSession) -> DataFrame:
        """The current row of every key: its row from the latest batch that changed it."""
        rows = self._rows(spark)
        cols = [c for c in rows.columns if c != BATCH]
        best = rows.groupBy(*self.keys).agg(
            F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(BATCH)).alias("__r"))
        return best.select(*[F.col(f"__r.{c}").alias(c) for c in cols])

    def compact(self, spark: SparkSession) -> int | None:
        """Write the current table as a snapshot of every batch so far; returns its batch id.

        Each attempt writes a new folder, so an interrupted compaction never blocks the
        next; readers use only snapshots whose write finished.
        """
        upto = max(self._batches(spark), default=None)
        if upto is None or upto == self.latest_snapshot(spark):
            return upto
        folder = f"{self.snapshots}/{SNAPSHOT}={upto}-{uuid.uuid4().hex}"
        self.current(spark).write.mode("errorifexists").parquet(folder)
        return upto
