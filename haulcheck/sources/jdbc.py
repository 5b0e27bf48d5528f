"""Database and warehouse sources: PostgreSQL, SQL Server, Snowflake and Redshift.

All vendors share one reader. A vendor profile is data (format, driver class, option
names); :func:`reader_options` turns a spec into the format and options Spark's
reader receives, without touching the network, so the mapping is testable on its own.

Parallel reads: ``numPartitions`` alone gives one partition. With a split column and
bounds Spark issues one range query per partition; the bounds only set the stride,
the first and last ranges are open and null split values go to the first, so no row
is lost whatever the bounds. A query source is wrapped as a derived table so it can
be split the same way.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from haulcheck.specs import SourceSpec


@dataclass(frozen=True)
class VendorProfile:
    format: str
    driver: str | None
    supports_split: bool = True


# Reader profiles per source type; connectors other than JDBC must be on the classpath.
PROFILES = {
    "postgresql": VendorProfile("jdbc", "org.postgresql.Driver"),
    "mssql": VendorProfile("jdbc", "com.microsoft.sqlserver.jdbc.SQLServerDriver"),
    "snowflake": VendorProfile("net.snowflake.spark.snowflake", None, supports_split=False),
    "redshift": VendorProfile("io.github.spark_redshift_community.spark.redshift",
                              "com.amazon.redshift.jdbc42.Driver", supports_split=False),
}


def _relation_options(spec: SourceSpec) -> dict[str, str]:
    if not spec.is_query:
        return {"dbtable": spec.relation}
    if spec.partition_column:
        # The query option cannot be combined with a split column; a derived table can.
        return {"dbtable": f"({spec.relation}) AS split_source"}
    return {"query": spec.relation}


def reader_options(spec: SourceSpec) -> tuple[str, dict[str, str]]:
    """The reader format and options for a database or warehouse source.

    Unset values are left out (the reader rejects ``None``). The password is the
    only secret and is added last, by :func:`read_source`, never returned here.
    """
    profile = PROFILES[spec.kind]
    c = spec.connection
    opts: dict[str, str] = {}
    if spec.kind == "snowflake":
        opts.update({"sfURL": c.url, "sfUser": c.user, "sfDatabase": c.database,
                     "sfSchema": c.schema, "sfWarehouse": c.warehouse})
        opts.update({"query": spec.relation} if spec.is_query else {"dbtable": spec.relation})
        # Partition and fetch settings do not apply to this connector and are ignored.
        return profile.format, {k: v for k, v in opts.items() if v is not None}
    opts.update({"url": c.url, "user": c.user, "driver": profile.driver})
    if spec.kind == "redshift":
        opts.update({"tempdir": spec.tempdir, "forward_spark_s3_credentials": "true"})
        opts.update({"query": spec.relation} if spec.is_query else {"dbtable": spec.relation})
        return profile.format, {k: v for k, v in opts.items() if v is not None}
    if spec.kind == "mssql" and spec.is_query and spec.prepare_query and spec.prepare_query.strip():
        # A prefix such as a common table expression cannot sit inside the subquery
        # Spark wraps around "query"; SQL Server takes it as a separate prefix.
        opts["prepareQuery"] = spec.prepare_query
        opts["query"] = spec.relation
    else:
        opts.update(_relation_options(spec))
    if spec.kind == "mssql" and c.url and "encrypt=" not in c.url.lower():
        opts["encrypt"] = "true"
    if spec.fetch_size:
        opts["fetchsize"] = str(spec.fetch_size)
    if spec.num_partitions:
        opts["numPartitions"] = str(spec.num_partitions)
    if spec.partition_column:
        opts.update({"partitionColumn": spec.partition_column,
                     "lowerBound": str(spec.lower_bound), "upperBound": str(spec.upper_bound)})
    return profile.format, {k: v for k, v in opts.items() if v is not None}


def _password_option(spec: SourceSpec) -> dict[str, str]:
    pw = spec.connection.password
    if pw is None:
        return {}
    return {"sfPassword" if spec.kind == "snowflake" else "password": pw.reveal()}


def read_database(spark: SparkSession, spec: SourceSpec) -> DataFrame:
    """Read a database or warehouse table or query as the source's own schema."""
    fmt, opts = reader_options(spec)
    return spark.read.format(fmt).options(**opts, **_password_option(spec)).load()
