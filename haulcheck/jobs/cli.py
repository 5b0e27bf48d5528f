"""Command line for one job per ``spark-submit``: ingest, compare or etl.

Flags keep the parameter names that job requests carry (``inputSourceType``,
``targetWriteMode``, ``etlSqlQuery`` ...). Passwords are read from environment
variables named by ``--inputPasswordEnv`` / ``--targetPasswordEnv``, never from flags,
so they do not appear in process listings or submission logs.
"""

from __future__ import annotations

import argparse
import os
import sys

from haulcheck.functions.flags import FALSE_SPELLINGS, TRUE_SPELLINGS
from haulcheck.specs import Connection, Secret, SinkSpec, SourceSpec, write_mode_of

SINK_KINDS_BY_FLAG = {"s3": "lake", "lake": "lake", "mssql": "mssql",
                      "postgresql": "postgresql", "catalog": "catalog", "databricks": "catalog"}


def text_bool(value: str | None, default: bool = False) -> bool:
    if value is None:
        return default
    low = value.lower()
    if low in TRUE_SPELLINGS:
        return True
    if low in FALSE_SPELLINGS:
        return False
    raise ValueError(f"not a text boolean: {value!r}")


def _secret(env_name: str | None) -> Secret | None:
    if env_name and os.environ.get(env_name):
        return Secret(os.environ[env_name])
    return None


def source_from_args(a: argparse.Namespace) -> SourceSpec:
    flag = (a.inputQueryOrTableFlag or "table").lower()
    if flag not in ("table", "query"):
        raise ValueError(f"inputQueryOrTableFlag must be table or query: {flag!r}")
    return SourceSpec(
        kind=a.inputSourceType, relation=a.inputDbTable, is_query=flag == "query",
        connection=Connection(url=a.inputUrl, user=a.inputUserName,
                              password=_secret(a.inputPasswordEnv), database=a.inputDatabase,
                              schema=a.inputSchema, warehouse=a.inputWarehouse),
        num_partitions=a.inputNumPartitions, fetch_size=a.inputFetchSize,
        prepare_query=a.inputPrepareQuery, partition_column=a.inputPartitionColumn,
        lower_bound=a.inputLowerBound, upper_bound=a.inputUpperBound, tempdir=a.inputTempDir,
        root=a.lakeRoot)


def sink_from_args(a: argparse.Namespace) -> SinkSpec:
    kind = SINK_KINDS_BY_FLAG.get(a.targetSourceType)
    if kind is None:
        raise ValueError(f"unknown targetSourceType: {a.targetSourceType!r}")
    return SinkSpec(
        kind=kind, table=a.targetDbTable, mode=write_mode_of(a.targetWriteMode),
        database=a.targetDatabase, root=a.targetRoot,
        connection=Connection(url=a.targetUrl, user=a.targetUserName,
                              password=_secret(a.targetPasswordEnv)),
        host=a.targetHost, port=a.targetPort, num_partitions=a.targetNumPartitions,
        batch_size=a.targetBatchSize, reliability_level=a.targetReliabilityLevel,
        schema_check_enabled=text_bool(a.targetSchemaCheckEnabled, False),
        table_lock=text_bool(a.targetTableLock, True),
        encrypt=text_bool(a.targetEncrypt, True))


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="haulcheck")
    p.add_argument("job", choices=["ingest", "compare", "etl"])
    p.add_argument("--submission_id")
    p.add_argument("--auditPath", required=True)
    p.add_argument("--lakeRoot")
    for name in ("inputSourceType", "inputUrl", "inputUserName", "inputDbTable",
                 "inputQueryOrTableFlag", "inputSchema", "inputWarehouse", "inputDatabase",
                 "inputPrepareQuery", "inputPartitionColumn", "inputTempDir",
                 "targetSourceType", "targetDbTable", "targetDatabase", "targetWriteMode",
                 "targetHost", "targetUrl", "targetUserName", "targetRoot",
                 "targetSchemaCheckEnabled", "targetTableLock", "targetEncrypt",
                 "etlSqlQuery", "inputSpark", "performETL", "src", "tgt", "ansi"):
        p.add_argument(f"--{name}")
    for name in ("inputNumPartitions", "inputFetchSize", "inputLowerBound", "inputUpperBound"):
        p.add_argument(f"--{name}", type=int)
    p.add_argument("--inputPasswordEnv", default="HAULCHECK_INPUT_PASSWORD")
    p.add_argument("--targetPasswordEnv", default="HAULCHECK_TARGET_PASSWORD")
    p.add_argument("--targetPort", type=int, default=1433)
    p.add_argument("--targetNumPartitions", type=int, default=5)
    p.add_argument("--targetBatchSize", type=int, default=50_000)
    p.add_argument("--targetReliabilityLevel", default="BEST_EFFORT")
    return p


def main(argv: list[str] | None = None) -> int:
    from pyspark.sql import SparkSession

    from haulcheck.jobs.ingest import ingest
    from haulcheck.jobs.sql import run_sql_job

    a = parser().parse_args(argv)
    sink = sink_from_args(a)
    ansi = None if a.ansi is None else text_bool(a.ansi)
    spark = SparkSession.builder.appName(f"haulcheck-{a.job}").getOrCreate()
    run_id = a.submission_id
    if a.job == "ingest":
        ingest(spark, source_from_args(a), sink, a.auditPath, run_id=run_id)
    elif a.job == "compare" and text_bool(a.inputSpark, True):
        if not (a.src and a.tgt and a.lakeRoot):
            raise ValueError("compare needs --src, --tgt and --lakeRoot")
        run_sql_job(spark, a.etlSqlQuery, sink, a.auditPath, run_id or "compare",
                    lake_pair=(a.lakeRoot, a.src, a.tgt), ansi=ansi)
    else:
        run_sql_job(spark, a.etlSqlQuery, sink, a.auditPath, run_id or "etl", ansi=ansi)
    return 0


if __name__ == "__main__":
    sys.exit(main())
