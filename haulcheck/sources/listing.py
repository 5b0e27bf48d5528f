"""File listings of a folder tree, as a DataFrame, without reading file contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_files(spark: SparkSession, path: str, pattern: str | None = None) -> DataFrame:
    """One row per file under ``path``: object_key (full path), size, last_modified.

    Uses the binary file source with only metadata columns selected, so file
    contents are never read. Like every Spark file source it skips files whose name
    starts with '_' or '.', and it skips empty files; listings that must see those
    come from the store's own inventory instead.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.load(path).select(F.col("path").alias("object_key"),
                                    F.col("length").alias("size"),
                                    F.col("modificationTime").alias("last_modified"))
