"""Database sinks: PostgreSQL and SQL Server.

The rows are spread round-robin over the requested number of writers and inserted in
batches. SQL Server uses the bulk-copy connector's options (reliability level, table
lock, schema check) when that connector is the chosen format, and plain JDBC
otherwise; its URL is built from host, port and database, with encryption on unless
the caller turns it off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from haulcheck.specs import SinkSpec

MSSQL_BULK_FORMAT = "com.microsoft.sqlserver.jdbc.spark"


def mssql_url(spec: SinkSpec) -> str:
    url = f"jdbc:sqlserver://{spec.host}:{spec.port};databaseName={spec.database}"
    return url + (";encrypt=true" if spec.encrypt else ";encrypt=false")


def writer_options(spec: SinkSpec, fmt: str = "jdbc") -> dict[str, str]:
    """Writer options for a database sink, the password excepted."""
    c = spec.connection
    if spec.kind == "mssql":
        opts = {"url": mssql_url(spec) if spec.host else c.url, "dbtable": spec.table,
                "user": c.user, "batchsize": str(spec.batch_size),
                "driver": "com.microsoft.sqlserver.jdbc.SQLServerDriver"}
        if fmt == MSSQL_BULK_FORMAT:
            opts.update({"reliabilityLevel": spec.reliability_level,
                         "tableLock": str(spec.table_lock).lower(),
                         "schemaCheckEnabled": str(spec.schema_check_enabled).lower()})
    else:
        opts = {"url": c.url, "dbtable": spec.table, "user": c.user,
                "batchsize": str(spec.batch_size), "driver": "org.postgresql.Driver"}
    return {k: v for k, v in opts.items() if v is not None}


def _password(spec: SinkSpec) -> dict[str, str]:
    pw = spec.connection.password
    return {} if pw is None else {"password": pw.reveal()}


def write_postgres(df: DataFrame, spec: SinkSpec) -> None:
    """Insert in the spec's save mode with ``num_partitions`` writers."""
    (df.repartition(spec.num_partitions).write.format("jdbc")
     .options(**writer_options(spec), **_password(spec)).mode(spec.mode).save())


def write_mssql(df: DataFrame, spec: SinkSpec, honour_mode: bool = True,
                fmt: str = "jdbc") -> None:
    """Write to SQL Server; with ``honour_mode=False`` the table is always replaced."""
    mode = spec.mode if honour_mode else "overwrite"
    (df.repartition(spec.num_partitions).write.format(fmt)
     .options(**writer_options(spec, fmt), **_password(spec)).mode(mode).save())
