"""Specs validate early; vendor profiles produce the right reader and writer options."""

from __future__ import annotations

import pytest

from haulcheck.sinks.jdbc import MSSQL_BULK_FORMAT, mssql_url, writer_options
from haulcheck.sources.jdbc import reader_options
from haulcheck.specs import Connection, Secret, SinkSpec, SourceSpec, write_mode_of

# Invented connection details for the tests.
CONN = Connection(url="jdbc:postgresql://db.example:5432/app", user="loader",
                  password=Secret("made-up-password"))


def test_secret_never_shows():
    spec = SourceSpec(kind="postgresql", relation="t", connection=CONN)
    assert "made-up-password" not in repr(spec)
    assert "made-up-password" not in str(CONN.password)


def test_table_and_query_relations():
    fmt, opts = reader_options(SourceSpec(kind="postgresql", relation="public.payments",
                                          connection=CONN, fetch_size=1000, num_partitions=8))
    assert fmt == "jdbc" and opts["dbtable"] == "public.payments"
    assert opts["fetchsize"] == "1000" and opts["numPartitions"] == "8"
    assert "password" not in opts and "query" not in opts
    _, q = reader_options(SourceSpec(kind="postgresql", relation="select 1", is_query=True,
                                     connection=CONN))
    assert q["query"] == "select 1" and "dbtable" not in q


def test_split_column_wraps_a_query():
    spec = SourceSpec(kind="postgresql", relation="select * from p where x > 1", is_query=True,
                      connection=CONN, partition_column="payment_id", lower_bound=0,
                      upper_bound=100, num_partitions=4)
    _, opts = reader_options(spec)
    assert opts["dbtable"] == "(select * from p where x > 1) AS split_source"
    assert (opts["partitionColumn"], opts["lowerBound"], opts["upperBound"]) == ("payment_id", "0", "100")
    assert "query" not in opts


def test_mssql_prefix_and_encryption():
    conn = Connection(url="jdbc:sqlserver://h:1433;databaseName=d", user="u")
    prefixed = SourceSpec(kind="mssql", relation="select * from big", is_query=True,
                          connection=conn, prepare_query="with big as (select 1 as x)")
    _, opts = reader_options(prefixed)
    assert opts["prepareQuery"].startswith("with big") and opts["query"] == "select * from big"
    assert opts["encrypt"] == "true"
    blank = SourceSpec(kind="mssql", relation="select 1", is_query=True, connection=conn,
                       prepare_query="   ")
    _, opts = reader_options(blank)
    assert "prepareQuery" not in opts and opts["query"] == "select 1"


def test_warehouse_profiles():
    sf = SourceSpec(kind="snowflake", relation="PAYMENTS", num_partitions=9, fetch_size=5,
                    connection=Connection(url="acct.example", user="u", database="DB",
                                          schema="PUBLIC", warehouse="WH"))
    fmt, opts = reader_options(sf)
    assert fmt == "net.snowflake.spark.snowflake"
    assert opts == {"sfURL": "acct.example", "sfUser": "u", "sfDatabase": "DB",
                    "sfSchema": "PUBLIC", "sfWarehouse": "WH", "dbtable": "PAYMENTS"}
    rs = SourceSpec(kind="redshift", relation="select 1", is_query=True, tempdir="s3a://stage/x",
                    connection=Connection(url="jdbc:redshift://h:5439/d", user="u"))
    fmt, opts = reader_options(rs)
    assert opts["tempdir"] == "s3a://stage/x" and opts["forward_spark_s3_credentials"] == "true"
    with pytest.raises(ValueError):
        SourceSpec(kind="redshift", relation="t")


def test_specs_reject_unknown_values():
    with pytest.raises(ValueError):
        SourceSpec(kind="oracle", relation="t")
    with pytest.raises(ValueError):
        SinkSpec(kind="lake", table="t", root="/x", database="d", mode="Overwrite")
    with pytest.raises(ValueError):
        SourceSpec(kind="postgresql", relation="t", partition_column="id")
    assert write_mode_of("append") == "append"
    assert write_mode_of("Append") == "overwrite" and write_mode_of(None) == "overwrite"


def test_sink_writer_options():
    ms = SinkSpec(kind="mssql", table="dbo.payments", host="sql.example", database="stage",
                  connection=Connection(user="u", password=Secret("made-up")))
    assert mssql_url(ms) == "jdbc:sqlserver://sql.example:1433;databaseName=stage;encrypt=true"
    opts = writer_options(ms, MSSQL_BULK_FORMAT)
    assert opts["batchsize"] == "50000" and opts["reliabilityLevel"] == "BEST_EFFORT"
    assert opts["tableLock"] == "true" and opts["schemaCheckEnabled"] == "false"
    assert "password" not in opts
    off = SinkSpec(kind="mssql", table="t", host="h", database="d", encrypt=False)
    assert mssql_url(off).endswith("encrypt=false")
    pg = SinkSpec(kind="postgresql", table="t", num_partitions=3, batch_size=10, connection=CONN)
    assert writer_options(pg)["batchsize"] == "10"
