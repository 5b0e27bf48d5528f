"""Load jobs over the payments table: ingest to the lake, a catalog table or through a
transformation, count what was read and written, reconcile, and run caller SQL.

Each function runs its job against a fresh run folder under the session's shared
checkpoint root (lake at ``<run>/lake``, audit table at ``<run>/audit``) and returns
what the job left behind, read back from the sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcheck.functions import cipher, flags
from haulcheck.jobs import audit, ingest
from haulcheck.jobs.sql import etl_sql, sql_result_to_sink
from haulcheck.operators import compare
from haulcheck.sinks import read_sink, sink_count
from haulcheck.sinks.lake import write_lake_table
from haulcheck.sources.catalog import read_catalog_query, read_catalog_table
from haulcheck.session import read_table, run_folder
from haulcheck.specs import SinkSpec, SourceSpec

SOURCE_VIEW = "source_payments"
LAKE_DATABASE = "payments_lake"
LAKE_TABLE = "payments"
QUERY_SINCE = "2026-03-15T00:00:00Z"
FLAG_COLUMNS = ["is_refund", "is_flagged"]
PERSONAL_COLUMNS = ["payer_name", "payer_email"]


def register_source(spark: SparkSession, tables_dir: str, name: str = SOURCE_VIEW) -> str:
    """Make the payments table resolvable by name in the session catalog."""
    read_table(spark, tables_dir, "source_payments").createOrReplaceTempView(name)
    return name


def _run_paths(spark: SparkSession) -> tuple[str, str]:
    run = run_folder(spark, "runs")
    return f"{run}/lake", f"{run}/audit"


def _lake_sink(root: str, table: str = LAKE_TABLE, mode: str = "overwrite") -> SinkSpec:
    return SinkSpec(kind="lake", root=root, database=LAKE_DATABASE, table=table, mode=mode)


def ingest_table_to_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the payments table unchanged into the lake, replacing it; record the run."""
    src = SourceSpec(kind="databricks", relation=register_source(spark, tables_dir))
    root, audit_path = _run_paths(spark)
    sink = _lake_sink(root)
    ingest.ingest(spark, src, sink, audit_path, run_id="ingest_table_to_lake")
    return read_sink(spark, sink)


def webhook_run_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the payments table and return its run records in the webhook shape."""
    src = SourceSpec(kind="databricks", relation=register_source(spark, tables_dir))
    root, audit_path = _run_paths(spark)
    ingest.ingest(spark, src, _lake_sink(root), audit_path, run_id="webhook_run_payloads")
    return audit.webhook_payload(audit.read_audit(spark, audit_path))


def ingest_query_to_lake(spark: SparkSession, tables_dir: str,
                         since: str = QUERY_SINCE) -> DataFrame:
    """Land the result of a query evaluated by the source (payments since a time)."""
    view = register_source(spark, tables_dir)
    query = f"SELECT * FROM {view} WHERE created_at >= TIMESTAMP '{since}'"
    src = SourceSpec(kind="databricks", relation=query, is_query=True)
    root, audit_path = _run_paths(spark)
    sink = _lake_sink(root)
    ingest.ingest(spark, src, sink, audit_path, run_id="ingest_query_to_lake")
    return read_sink(spark, sink)


CATALOG_DATABASE = "payments_catalog"


def ingest_to_catalog_table(spark: SparkSession, tables_dir: str,
                            table: str = "payments_copy", mode: str = "append") -> DataFrame:
    """Load the payments table into a catalog table, replacing it whatever the mode.

    The managed table lives in its own catalog database whose folder is under this
    run's folder, so a table left by an earlier session cannot block the load.
    """
    src = SourceSpec(kind="databricks", relation=register_source(spark, tables_dir))
    run = run_folder(spark, "catalog")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {CATALOG_DATABASE} LOCATION '{run}/warehouse'")
    name = f"{CATALOG_DATABASE}.{table}"
    sink = SinkSpec(kind="catalog", table=name, mode=mode)
    ingest.ingest(spark, src, sink, f"{run}/audit", run_id="ingest_to_catalog_table")
    return read_catalog_table(spark, name)


def ingest_with_encryption(spark: SparkSession, tables_dir: str,
                           key: cipher.CipherKey) -> DataFrame:
    """Ingest with payer name and email encrypted on the way; plain text is never written."""
    src = SourceSpec(kind="databricks", relation=register_source(spark, tables_dir))
    root, audit_path = _run_paths(spark)
    sink = _lake_sink(root)
    ingest.ingest(spark, src, sink, audit_path, run_id="ingest_with_encryption",
                  transform=lambda df: cipher.encrypt_columns(df, PERSONAL_COLUMNS, key))
    return read_sink(spark, sink)


def ingest_with_flag_cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest with text flags as booleans; rows with invalid flags go to a quarantine table.

    The quarantine holds each rejected row with its raw values and the columns at
    fault. Both writes plan from the same source (two scans: Spark has no
    multi-output write); the run record carries both counts.
    """
    source = read_table(spark, tables_dir, "source_payments")
    root, audit_path = _run_paths(spark)
    start = audit.now_ms()
    clean, _ = flags.normalize_booleans(source, FLAG_COLUMNS)
    quarantine = flags.quarantine_rows(source, FLAG_COLUMNS)
    sink = _lake_sink(root)
    quarantine_sink = _lake_sink(root, f"{LAKE_TABLE}_quarantine")
    before = None
    try:
        before = sink_count(spark, sink)
        # Quarantine first: if its write fails, the lake still has its old rows.
        rejected_rows = ingest.counted_write(quarantine, quarantine_sink)
        written = ingest.counted_write(clean, sink)
        after = sink_count(spark, sink)
        record = audit.RunRecord.build(
            "ingest_with_flag_cleaning", "success", start,
            f"Ingestion complete; {rejected_rows} rows with invalid flags quarantined",
            source_row_count=written + rejected_rows, before_target_count=before,
            after_target_count=after, rejected_row_count=rejected_rows)
    except Exception as err:
        audit.append_audit(spark, audit_path, audit.RunRecord.build(
            "ingest_with_flag_cleaning", "failed", start, f"{type(err).__name__}: {err}",
            before_target_count=before))
        raise
    audit.append_audit(spark, audit_path, record)
    return read_sink(spark, sink)


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows read and rows written for one write of the payments table, in one pass."""
    root, _ = _run_paths(spark)
    sink = _lake_sink(root)
    rows_read, rows_written = ingest.write_with_counts(
        read_table(spark, tables_dir, "source_payments"), sink)
    return spark.createDataFrame([(rows_read, rows_written)], "rows_read long, rows_written long")


def reconcile_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile the lake copy with its source; write the report and a run record."""
    s = read_table(spark, tables_dir, "source_payments")
    t = read_table(spark, tables_dir, "lake_payments")
    root, audit_path = _run_paths(spark)
    start = audit.now_ms()
    sink = _lake_sink(root, "reconcile_report")
    report = compare.reconcile(s, t, ["payment_id"], "amount")
    before = sink_count(spark, sink)
    write_lake_table(report, root, LAKE_DATABASE, "reconcile_report")
    written = read_sink(spark, sink)
    totals = written.agg(F.sum("source_rows").alias("s"), F.sum("target_rows").alias("t"),
                         F.sum(F.when(F.col("outcome") != "equal", F.col("keys"))).alias("bad"),
                         F.count(F.lit(1)).alias("rows")).first()
    audit.append_audit(spark, audit_path, audit.RunRecord.build(
        "reconcile_ingest", "success", start,
        f"Reconciliation complete; {totals['bad'] or 0} keys differ; "
        f"{totals['s']} source rows, {totals['t']} target rows",
        source_row_count=totals["s"], before_target_count=before,
        after_target_count=totals["rows"]))
    return written


def payments_from_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payments table read back from the session catalog by name."""
    return read_catalog_table(spark, register_source(spark, tables_dir))


def payments_per_merchant_from_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments per merchant through SQL over the catalog table."""
    view = register_source(spark, tables_dir)
    return read_catalog_query(
        spark, f"SELECT merchant_id, count(*) AS payments FROM {view} GROUP BY merchant_id")


ETL_SQL = """
SELECT merchant_id, status, count(*) AS payments, CAST(sum(amount) AS DECIMAL(38,2)) AS amount
FROM {view}
GROUP BY merchant_id, status
"""


def etl_sql_to_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run caller SQL on the session unbound and write its result to a lake table."""
    view = register_source(spark, tables_dir)
    root, audit_path = _run_paths(spark)
    sink = _lake_sink(root, "merchant_status_totals")
    sql_result_to_sink(etl_sql(spark, ETL_SQL.format(view=view)), sink, audit_path,
                       "etl_sql_to_sink")
    return read_sink(spark, sink)
