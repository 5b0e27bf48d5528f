"""The session catalog as a source: a table by name, or SQL over catalog tables.

Nothing remote is contacted; names resolve in the caller's session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.read.table(name)


def read_catalog_query(spark: SparkSession, sql: str) -> DataFrame:
    return spark.sql(sql)
