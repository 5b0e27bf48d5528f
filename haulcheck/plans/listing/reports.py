"""The integration bucket's object listing: file inventory and lake folder health.

A listing row repeated for the same (bucket, object_key) is a copy and counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcheck.functions import text
from haulcheck.session import read_table
from haulcheck.sources.listing import list_files

SMALL_FILE_BYTES = 134_217_728  # 128 MiB


def inventory(listing: DataFrame) -> DataFrame:
    """Files with their base name and stem, skipping empty and hidden files."""
    named = listing.select("bucket", "object_key", text.base_name(F.col("object_key")).alias("file_name"),
                           "size")
    kept = named.where((F.col("size") != 0) & ~F.col("file_name").startswith("_")
                       & ~F.col("file_name").startswith("."))
    return kept.dropDuplicates(["bucket", "object_key"]).select(
        "bucket", "object_key", "file_name", text.stem(F.col("file_name")).alias("stem"), "size")


def file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listed file once, with its base name cut at the first dot."""
    return inventory(read_table(spark, tables_dir, "object_listing"))


def folder_stats(listing: DataFrame) -> DataFrame:
    """Per lake folder holding data files: files, bytes, small files, success marker."""
    rows = listing.dropDuplicates(["bucket", "object_key"])
    key = F.col("object_key")
    data = rows.where(key.startswith("lake/") & key.endswith(".parquet")).select(
        text.parent_folder(key).alias("folder"), "size")
    stats = data.groupBy("folder").agg(
        F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes"),
        F.count_if(F.col("size") < SMALL_FILE_BYTES).alias("small_files"))
    markers = rows.where(key.endswith("/_SUCCESS")).select(
        text.parent_folder(key).alias("folder")).distinct().withColumn("has_success", F.lit(True))
    return stats.join(markers, "folder", "left").select(
        "folder", "files", "bytes", "small_files",
        F.coalesce(F.col("has_success"), F.lit(False)).alias("has_success"))


def lake_folder_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data files, bytes and small files per lake folder, for compaction planning."""
    return folder_stats(read_table(spark, tables_dir, "object_listing"))


def incomplete_lake_writes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake folders with data files but no success marker."""
    return lake_folder_stats(spark, tables_dir).where(~F.col("has_success")).select(
        "folder", "files", "bytes")


def lake_file_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Parquet files under a folder with name, stem and size, from metadata only."""
    files = list_files(spark, tables_dir, "*.parquet")
    name = text.base_name(F.col("object_key"))
    return files.select("object_key", name.alias("file_name"), text.stem(name).alias("stem"),
                        "size", "last_modified")
