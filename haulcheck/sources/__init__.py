"""Readers for every source kind, chosen by the spec."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulcheck.sources.catalog import read_catalog_query, read_catalog_table
from haulcheck.sources.jdbc import read_database
from haulcheck.sources.lake import read_lake_table
from haulcheck.specs import SourceSpec


def read_source(spark: SparkSession, spec: SourceSpec) -> DataFrame:
    """The source as a lazy DataFrame with the source's own schema."""
    if spec.kind == "databricks":
        return (read_catalog_query(spark, spec.relation) if spec.is_query
                else read_catalog_table(spark, spec.relation))
    if spec.kind == "lake":
        db, _, table = spec.relation.partition(".")
        return read_lake_table(spark, spec.root, db, table)
    return read_database(spark, spec)
