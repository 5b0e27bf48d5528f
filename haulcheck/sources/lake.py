"""The Parquet lake: tables at ``<root>/<database>/<table>``, published by pointer.

A table's folder holds data folders, which never change once written, and one small file
for each version, which lists the data folders that make it up. A write becomes visible
with its version file, whole and at once. Readers take the newest version, or the one they
ask for, and go on reading it whatever is published meanwhile.

A plain Parquet folder, as other tools write it, has no versions and is read as it is.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from haulcheck import fs

# Names with a leading underscore are hidden from Parquet readers, so no tool can take the
# data of several versions for one table.
VERSIONS = "_versions"
DATA = "_data"


@dataclass(frozen=True)
class LakeVersion:
    """What one version of a table consists of.

    ``folders`` lie under the table's data folder. ``schema`` has the columns readers see;
    ``partition_by`` may name others, which only deal rows out to folders.
    """

    number: int
    folders: tuple[str, ...]
    schema: T.StructType
    partition_by: tuple[str, ...] = ()

    def to_json(self) -> str:
        return json.dumps({"folders": self.folders, "schema": self.schema.jsonValue(),
                           "partition_by": self.partition_by})

    @classmethod
    def from_json(cls, number: int, text: str) -> "LakeVersion":
        found = json.loads(text)
        return cls(number, tuple(found["folders"]), T.StructType.fromJson(found["schema"]),
                   tuple(found["partition_by"]))


def lake_path(root: str, database: str, table: str | None = None) -> str:
    base = f"{root.rstrip('/')}/{database}"
    return base if table is None else f"{base}/{table}"


def version_file(path: str, number: int) -> str:
    return f"{path}/{VERSIONS}/{number:012d}.json"


def version_numbers(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the table's version files, newest first, whole or not."""
    names = fs.list_names(spark, f"{path}/{VERSIONS}")
    return sorted((int(n.removesuffix(".json")) for n in names if n[:12].isdigit() and n.endswith(".json")),
                  reverse=True)


def lake_version(spark: SparkSession, path: str, number: int | None = None) -> LakeVersion | None:
    """The given version of the table at ``path``, or its newest; None if it has no versions."""
    for n in version_numbers(spark, path) if number is None else [number]:
        try:
            return LakeVersion.from_json(n, fs.read_text(spark, version_file(path, n)))
        except ValueError:
            # A writer stopped within the file: the version was never published.
            if number is not None:
                raise
    return None


def lake_table_exists(spark: SparkSession, root: str, database: str, table: str) -> bool:
    """Whether the table can be read; a first write that never ended leaves no table."""
    path = lake_path(root, database, table)
    return lake_version(spark, path) is not None or any(
        not n.startswith(("_", ".")) for n in fs.list_names(spark, path))


def read_folders(spark: SparkSession, path: str, version: LakeVersion, folders: tuple[str, ...]) -> DataFrame:
    """Rows of some data folders, with the columns of ``version`` and Spark's file metadata."""
    if not folders:
        return spark.createDataFrame([], version.schema)
    return spark.read.schema(version.schema).option("basePath", f"{path}/{DATA}").parquet(
        *(f"{path}/{DATA}/{f}" for f in folders))


def read_lake_table(spark: SparkSession, root: str, database: str, table: str,
                    version: int | None = None) -> DataFrame:
    """Scan a lake table; filters and projections on the result reach the Parquet scan.

    ``version`` names an earlier version; the newest one is read without it.
    """
    path = lake_path(root, database, table)
    found = lake_version(spark, path, version)
    if found is None:
        return spark.read.parquet(path)
    return read_folders(spark, path, found, found.folders).select(*found.schema.names)
