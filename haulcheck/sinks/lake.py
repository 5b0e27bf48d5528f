"""Writing lake tables at ``<root>/<database>/<table>``.

Data is written to a new folder first, and a small version file then makes it the table's.
A failed or stopped write leaves the table as it was, and a job may read the table that it
replaces. Old versions stay readable; their folders are for the owner of the lake to remove.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulcheck import fs
from haulcheck.session import checkpoint_root
from haulcheck.sources.lake import (DATA, LakeVersion, lake_path, lake_table_exists, lake_version, read_folders,
                                    version_file, version_numbers)


class ConcurrentWriteError(RuntimeError):
    """Another job has published a version since this one read the table."""


def stage_rows(df: DataFrame, path: str, partition_by: Mapping[str, Column]) -> tuple[str, ...]:
    """Write ``df`` to new data folders of the table at ``path``, which no version names yet."""
    spark, load = df.sparkSession, f"load=x{uuid.uuid4().hex}"
    writer = df.withColumns(dict(partition_by)).write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    staged = f"{path}/{DATA}/{load}"
    try:
        writer.parquet(staged)
    except Exception:
        fs.delete_own(spark, staged)
        raise
    folders = [load]
    for name in partition_by:
        folders = [f"{f}/{child}" for f in folders for child in fs.list_names(spark, f"{path}/{DATA}/{f}")
                   if child.startswith(f"{name}=")]
    return tuple(folders)


def publish(spark: SparkSession, path: str, make: Callable[[LakeVersion | None], LakeVersion]) -> int:
    """Publish what ``make`` builds from the newest version; returns the new version's number.

    When another job publishes first, ``make`` is asked again with that job's version.
    """
    while True:
        numbers = version_numbers(spark, path)
        made = make(lake_version(spark, path))
        number = numbers[0] + 1 if numbers else 1
        if fs.create_text(spark, version_file(path, number), made.to_json()):
            return number


def _columns(partition_by: tuple[str, ...] | Mapping[str, Column]) -> dict[str, Column]:
    return dict(partition_by) if isinstance(partition_by, Mapping) else {c: F.col(c) for c in partition_by}


def _readable(schema: T.StructType) -> T.StructType:
    """The schema as Parquet gives it back: every column may be null."""
    return T.StructType([T.StructField(f.name, f.dataType, True, f.metadata) for f in schema])


def write_lake_table(df: DataFrame, root: str, database: str, table: str, mode: str = "overwrite",
                     partition_by: tuple[str, ...] | Mapping[str, Column] = ()) -> str:
    """Write ``df`` to the lake table in the given mode; returns the table's path.

    ``partition_by`` names columns of ``df``, or new ones with their expressions; those deal
    rows out to folders and aren't seen by readers. Rows appended to a plain Parquet folder
    are added to it as they are.
    """
    spark, path = df.sparkSession, lake_path(root, database, table)
    exists = mode != "overwrite" and lake_table_exists(spark, root, database, table)
    if exists and mode == "error":
        raise FileExistsError(f"lake table already exists: {path}")
    if exists and mode == "ignore":
        return path
    if exists and lake_version(spark, path) is None:
        df.write.mode("append").parquet(path)
        return path
    by = _columns(partition_by)
    folders, schema = stage_rows(df, path, by), _readable(df.schema)

    def make(newest: LakeVersion | None) -> LakeVersion:
        if mode != "append" or newest is None:
            return LakeVersion(0, folders, schema, tuple(by))
        if set(newest.schema.names) != set(schema.names):
            raise ValueError(f"appended rows have other columns than the lake table {path}")
        return LakeVersion(0, (*newest.folders, *folders), newest.schema,
                           newest.partition_by if newest.partition_by == tuple(by) else ())

    publish(spark, path, make)
    return path


def replace_rows(spark: SparkSession, root: str, database: str, table: str,
                 split: Callable[[DataFrame], tuple[DataFrame, DataFrame]],
                 new_rows: DataFrame | Callable[[DataFrame], DataFrame],
                 partition_by: tuple[str, ...] | Mapping[str, Column] = ()) -> int:
    """Publish the table with ``new_rows`` in place of the rows that ``split`` sets apart.

    ``split`` returns the rows to go and the rows to stay. Only data folders with rows to go
    are written again; all others are part of the new version as they are. A table dealt out
    otherwise than by ``partition_by`` is written again whole, once. Returns the version.

    ``new_rows`` may be a function that makes them from the rows to go. Those are then read once
    and written down, for their folders and for the function.

    Raises :class:`ConcurrentWriteError` if another job has published in the meantime.
    """
    path, by = lake_path(root, database, table), _columns(partition_by)
    old = lake_version(spark, path)
    going = None
    if old is None:
        touched, rows = set(), spark.read.parquet(path)
    else:
        touched = set(old.folders)
        if old.partition_by == tuple(by) and old.folders:
            file = f"file_{uuid.uuid4().hex}"
            located = read_folders(spark, path, old, old.folders).select("*", F.col("_metadata.file_path").alias(file))
            going = split(located)[0]
            if callable(new_rows):
                checkpoint_root(spark)
                going = going.checkpoint()
            touched = _folders_of(going, file)
        rows = read_folders(spark, path, old, tuple(f for f in old.folders if f in touched)).select(*old.schema.names)
    columns = rows.columns
    if callable(new_rows):
        new_rows = new_rows((split(rows)[0] if going is None else going).select(*columns))
    added = stage_rows(split(rows)[1].select(*columns).unionByName(new_rows.select(*columns)), path, by)

    def make(newest: LakeVersion | None) -> LakeVersion:
        if (newest and newest.number) != (old and old.number):
            raise ConcurrentWriteError(f"{path} has changed since this job read it; run the job again")
        left = tuple(f for f in old.folders if f not in touched) if old else ()
        return LakeVersion(0, (*left, *added), _readable(rows.schema), tuple(by))

    return publish(spark, path, make)


def _folders_of(rows: DataFrame, file: str) -> set[str]:
    """The data folders of the files that column ``file`` names, as version files list them."""
    folder = F.regexp_extract(file, f"/{DATA}/(load=.*)/[^/]+$", 1)
    return {r.folder for r in rows.select(F.url_decode(F.replace(folder, F.lit("+"), F.lit("%2B"))).alias("folder"))
            .distinct().collect()}


def restore_lake_version(spark: SparkSession, root: str, database: str, table: str, number: int) -> int:
    """Publish an earlier version anew, as the newest; no data is copied. Returns its number."""
    path = lake_path(root, database, table)
    earlier = lake_version(spark, path, number)
    return publish(spark, path, lambda newest: earlier)
