"""Writers for every sink kind, chosen by the spec, and sink row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulcheck.sinks.catalog import replace_catalog_table
from haulcheck.sinks.jdbc import write_mssql, write_postgres
from haulcheck.sinks.lake import write_lake_table
from haulcheck.sources.lake import lake_table_exists, read_lake_table
from haulcheck.specs import SinkSpec


def sink_exists(spark: SparkSession, spec: SinkSpec) -> bool:
    if spec.kind == "lake":
        return lake_table_exists(spark, spec.root, spec.database, spec.table)
    if spec.kind == "catalog":
        return spark.catalog.tableExists(spec.table)
    return True


def read_sink(spark: SparkSession, spec: SinkSpec) -> DataFrame:
    if spec.kind == "lake":
        return read_lake_table(spark, spec.root, spec.database, spec.table)
    if spec.kind == "catalog":
        return spark.read.table(spec.table)
    from haulcheck.sinks.jdbc import _password, writer_options
    opts = writer_options(spec)
    opts.pop("batchsize", None)
    return spark.read.format("jdbc").options(**opts, **_password(spec)).load()


def sink_count(spark: SparkSession, spec: SinkSpec) -> int:
    """Rows in the sink; 0 when it does not exist yet (Parquet counts read only footers)."""
    if not sink_exists(spark, spec):
        return 0
    return read_sink(spark, spec).count()


def write_sink(df: DataFrame, spec: SinkSpec) -> None:
    if spec.kind == "lake":
        write_lake_table(df, spec.root, spec.database, spec.table, spec.mode, spec.partition_by)
    elif spec.kind == "catalog":
        replace_catalog_table(df, spec.table)
    elif spec.kind == "postgresql":
        write_postgres(df, spec)
    else:
        write_mssql(df, spec)
