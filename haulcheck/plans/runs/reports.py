"""Reports over the run bookkeeping: requests, ledger, webhook run records, driver polls
and the host inventory.

The deciding record of a run is its final record (``success`` or ``failed``) if one
arrived, else its latest other record; among several, the latest ``received_at``
wins, then the largest ``endTime``. It is picked with one ``max_by`` aggregation,
which combines map-side, so a run with many records never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulcheck.functions import flags, text
from haulcheck.functions.time import floor_div, utc_date_of_epoch_millis, whole_seconds_between
from haulcheck.operators import asof, graph, intervals, sequence, sketch
from haulcheck.session import read_table

FINAL_STATES = ("success", "failed")
SOURCE_TYPES = ("postgresql", "redshift", "snowflake", "mssql", "databricks")
WRITE_MODES = ("overwrite", "append", "ignore", "error")
RECORD_FIELDS = ("sourceRowCount", "beforeTargetCount", "afterTargetCount", "statusMessage",
                 "jobStatus", "startTime", "endTime")
RUN_STATE_COLUMNS = ("runId", "jobStatus", "startTime", "endTime", "sourceRowCount",
                     "afterTargetCount", "records")


# --- shared building blocks ------------------------------------------------------------

def flat_records(records: DataFrame) -> DataFrame:
    """Run records with the nested record fields as top-level columns."""
    return records.select("runId", *[F.col(f"notebookData.{f}").alias(f) for f in RECORD_FIELDS],
                          "received_at")


def deciding_records(records: DataFrame) -> DataFrame:
    """One row per runId: the deciding record's fields and ``records``, the rows received."""
    flat = flat_records(records)
    fields = [c for c in flat.columns if c != "runId"]
    priority = F.struct(F.col("jobStatus").isin(*FINAL_STATES).alias("final"),
                        F.col("received_at"), F.col("endTime"))
    best = flat.groupBy("runId").agg(
        F.max_by(F.struct(*[F.col(c) for c in fields]), priority).alias("__d"),
        F.count(F.lit(1)).alias("records"))
    return best.select("runId", *[F.col(f"__d.{c}").alias(c) for c in fields], "records")


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Requests with exact repeats collapsed (maps compared by their sorted entries)."""
    entries = F.array_sort(F.map_entries(F.col("notebook_params")))
    return (requests.withColumn("__e", entries)
            .dropDuplicates(["submission_id", "requested_at", "__e"]).drop("__e"))


def latest_request_params(requests: DataFrame) -> DataFrame:
    """Per submission_id, the parameter map of its latest request."""
    return requests.groupBy("submission_id").agg(
        F.max_by(F.col("notebook_params"), F.col("requested_at")).alias("params"))


def param(name: str, params: str = "params") -> Column:
    return F.element_at(F.col(params), F.lit(name))


def has_param(name: str, params: str = "params") -> Column:
    return F.coalesce(F.map_contains_key(F.col(params), F.lit(name)), F.lit(False))


def _source_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = latest_request_params(read_table(spark, tables_dir, "job_requests"))
    return latest.select(F.col("submission_id").alias("runId"),
                         param("inputSourceType").alias("source_type"))


# --- run records ------------------------------------------------------------------------

def run_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state per run (the batch form of the run-state stream)."""
    d = deciding_records(read_table(spark, tables_dir, "run_records"))
    return d.select(*RUN_STATE_COLUMNS)


def run_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per ledger entry with its source type and final status."""
    ledger = read_table(spark, tables_dir, "run_ledger")
    flat = flat_records(read_table(spark, tables_dir, "run_records")).where(
        F.col("jobStatus").isin(*FINAL_STATES))
    finals = flat.groupBy("runId").agg(F.max_by(
        F.struct("jobStatus", "endTime"), F.struct("received_at", "endTime")).alias("f"))
    st = _source_types(spark, tables_dir)
    return (ledger.join(st, ledger["id"] == st["runId"], "left").drop("runId")
            .join(finals, ledger["id"] == finals["runId"], "left")
            .select("id", "application_id", "driver_id", "source_type",
                    F.col("f.jobStatus").alias("final_status"), F.col("f.endTime").alias("end_time")))


def failed_runs_scrubbed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed runs with password values masked and messages cut to 500 characters."""
    d = deciding_records(read_table(spark, tables_dir, "run_records"))
    return d.where(F.col("jobStatus") == "failed").select(
        "runId", "startTime", "endTime", text.scrub_message(F.col("statusMessage")).alias("message"))


def stuck_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs with a running record and no outcome."""
    flat = flat_records(read_table(spark, tables_dir, "run_records"))
    g = flat.groupBy("runId").agg(
        F.count_if(F.col("jobStatus") == "running").alias("running"),
        F.count_if(F.col("jobStatus").isin(*FINAL_STATES)).alias("final"),
        F.min("startTime").alias("startTime"), F.max("received_at").alias("last_received"))
    return g.where((F.col("running") > 0) & (F.col("final") == 0)).select(
        "runId", "startTime", "last_received")


def orphan_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broken links between ledger, run records and driver polls."""
    ledger = read_table(spark, tables_dir, "run_ledger")
    run_ids = read_table(spark, tables_dir, "run_records").select(F.col("runId").alias("id"))
    drivers = read_table(spark, tables_dir, "driver_status").select("driver_id")

    def kind(df: DataFrame, name: str, ref: str) -> DataFrame:
        return df.select(F.lit(name).alias("kind"), F.col(ref).alias("ref"))

    no_record = kind(ledger.join(run_ids, "id", "left_anti"), "ledger_without_record", "id")
    no_ledger = kind(run_ids.join(ledger, "id", "left_anti"), "record_without_ledger", "id")
    no_driver = kind(ledger.where(F.col("driver_id").isNull()), "ledger_without_driver", "id")
    no_polls = kind(ledger.where(F.col("driver_id").isNotNull()).join(drivers, "driver_id",
                                                                       "left_anti"),
                    "driver_without_polls", "driver_id")
    return no_record.unionByName(no_ledger).unionByName(no_driver).unionByName(no_polls).distinct()


def run_outcomes_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs, successes, failures and run time per UTC day of start and source type."""
    d = deciding_records(read_table(spark, tables_dir, "run_records"))
    joined = d.join(_source_types(spark, tables_dir), "runId", "left")
    return joined.groupBy(utc_date_of_epoch_millis(F.col("startTime")).alias("day"),
                          "source_type").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("jobStatus") == "success").alias("succeeded"),
        F.count_if(F.col("jobStatus") == "failed").alias("failed"),
        F.sum(F.col("endTime") - F.col("startTime")).alias("run_ms"))


def approx_run_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median and 95th percentile run duration per source type."""
    d = deciding_records(read_table(spark, tables_dir, "run_records")).where(
        F.col("startTime").isNotNull() & F.col("endTime").isNotNull())
    joined = d.join(_source_types(spark, tables_dir), "runId", "left").select(
        "source_type", (F.col("endTime") - F.col("startTime")).alias("duration_ms"))
    q = F.percentile_approx("duration_ms", [0.5, 0.95], sketch.QUANTILE_ACCURACY)
    return joined.groupBy("source_type").agg(F.count(F.lit(1)).alias("runs"), q.alias("q")).select(
        "source_type", "runs", F.col("q")[0].cast("long").alias("p50_ms"),
        F.col("q")[1].cast("long").alias("p95_ms"))


def run_count_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful runs whose sink count does not follow from the source count and mode."""
    d = deciding_records(read_table(spark, tables_dir, "run_records")).where(
        F.col("jobStatus") == "success")
    latest = latest_request_params(read_table(spark, tables_dir, "job_requests")).select(
        F.col("submission_id").alias("runId"),
        F.when(has_param("targetWriteMode"), param("targetWriteMode"))
        .otherwise(F.lit("overwrite")).alias("write_mode"))
    j = d.join(latest, "runId").where(F.col("write_mode").isin("append", "overwrite"))
    expected = F.when(F.col("write_mode") == "append",
                      F.col("beforeTargetCount") + F.col("sourceRowCount")).otherwise(
        F.col("sourceRowCount"))
    return j.select("runId", "write_mode", "sourceRowCount", "beforeTargetCount",
                    "afterTargetCount", expected.alias("expected_after")).withColumn(
        "ok", F.col("afterTargetCount") == F.col("expected_after"))


# --- requests ---------------------------------------------------------------------------

def _typed_specs(requests: DataFrame) -> DataFrame:
    p = "notebook_params"
    source = param("inputSourceType", p)
    mode = param("targetWriteMode", p)
    parts = param("inputNumPartitions", p)
    num = F.when(parts.rlike(r"^[0-9]+\z"), F.expr(f"try_cast({p}['inputNumPartitions'] AS INT)"))
    num = F.when(num > 0, num)
    spark_flag = flags.flag_to_boolean(param("inputSpark", p))
    etl_flag = flags.flag_to_boolean(param("performETL", p))
    return requests.select(
        "submission_id", "requested_at",
        F.when(source.isin(*SOURCE_TYPES), source).alias("source_type"),
        F.when(~has_param("targetWriteMode", p), F.lit("overwrite"))
        .when(mode.isin(*WRITE_MODES), mode).alias("write_mode"),
        num.alias("num_partitions"),
        spark_flag.alias("input_spark"), etl_flag.alias("perform_etl"),
        has_param("inputNumPartitions", p).alias("__has_parts"),
        has_param("inputSpark", p).alias("__has_spark"),
        has_param("performETL", p).alias("__has_etl"))


def _reasons() -> Column:
    checks = [
        (F.col("source_type").isNull(), "unknown or missing inputSourceType"),
        (F.col("write_mode").isNull(), "unknown targetWriteMode"),
        (F.col("__has_parts") & F.col("num_partitions").isNull(), "inputNumPartitions is not a positive integer"),
        (F.col("__has_spark") & F.col("input_spark").isNull(), "inputSpark is not a text boolean"),
        (F.col("__has_etl") & F.col("perform_etl").isNull(), "performETL is not a text boolean"),
    ]
    return F.filter(F.array(*[F.when(c, F.lit(r)) for c, r in checks]), lambda x: x.isNotNull())


def parse_job_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ingest specs from submitted parameter maps, with a validity flag.

    Only the typed fields leave this function; the parameter map (and with it
    ``inputPassword``) does not.
    """
    typed = _typed_specs(distinct_requests(read_table(spark, tables_dir, "job_requests")))
    return typed.select("submission_id", "requested_at", "source_type", "write_mode",
                        "num_partitions", "input_spark", "perform_etl",
                        (F.size(_reasons()) == 0).alias("valid"))


def invalid_job_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of invalid requests: submission, time and every reason it failed."""
    typed = _typed_specs(distinct_requests(read_table(spark, tables_dir, "job_requests")))
    return typed.select("submission_id", "requested_at", _reasons().alias("reasons")).where(
        F.size("reasons") > 0)


def job_param_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct request and parameter; secret values masked."""
    r = distinct_requests(read_table(spark, tables_dir, "job_requests"))
    pairs = r.select("submission_id", "requested_at",
                     F.explode("notebook_params").alias("param_key", "v"))
    secret = F.lower(F.col("param_key")).contains("password") & F.col("v").isNotNull()
    return pairs.select("submission_id", "requested_at", "param_key",
                        F.when(secret, F.lit(text.MASK)).otherwise(F.col("v")).alias("param_value"))


def table_lineage_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every upstream table of each lake target through any chain of requests."""
    r = distinct_requests(read_table(spark, tables_dir, "job_requests"))
    p = "notebook_params"
    target = F.concat(param("targetDatabase", p), F.lit("."), param("targetDbTable", p))
    edges_from_input = r.where(param("inputQueryOrTableFlag", p) == "table").select(
        param("inputDbTable", p).alias("src"), target.alias("dst"))
    edges_from_pair = r.select(F.explode(F.array(param("src", p), param("tgt", p))).alias("src"),
                               target.alias("dst"))
    edges = edges_from_input.unionByName(edges_from_pair)
    return graph.transitive_closure(edges, "src", "dst")


# --- drivers and hosts ------------------------------------------------------------------

def host_public_addresses(hosts: DataFrame) -> DataFrame:
    """Per private address: the public address from its latest snapshot.

    Among rows at the latest ``observed_at``, the smallest non-null public address
    of a running instance, else null. One aggregation over a struct whose first
    fields rank the rows: later snapshot first, usable rows first, smaller address.
    """
    usable = (F.col("state") == "running") & F.col("PublicIpAddress").isNotNull()
    rank = F.struct((-F.unix_micros("observed_at")).alias("t"),
                    F.when(usable, 0).otherwise(1).alias("u"),
                    F.col("PublicIpAddress").alias("ip"))
    best = hosts.groupBy("PrivateIpAddress").agg(F.min(rank).alias("r"))
    return best.select(F.col("PrivateIpAddress").alias("__addr"),
                       F.when(F.col("r.u") == 0, F.col("r.ip")).alias("public_ip"))


def shape_driver_status(polls: DataFrame, hosts: DataFrame) -> DataFrame:
    """COMPLETED for FINISHED, worker host without port, public address of the worker."""
    shaped = polls.select(
        "driver_id",
        F.when(F.col("driverState") == "FINISHED", F.lit("COMPLETED"))
        .otherwise(F.col("driverState")).alias("state"),
        text.host_of(F.col("workerHostPort")).alias("worker_host"), "polled_at")
    pub = host_public_addresses(hosts)
    return shaped.join(pub, shaped["worker_host"] == pub["__addr"], "left").select(
        "driver_id", "state", "worker_host", "public_ip", "polled_at")


def enrich_run_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Driver polls shaped for display, with the worker's public address."""
    return shape_driver_status(read_table(spark, tables_dir, "driver_status"),
                               read_table(spark, tables_dir, "hosts"))


def driver_state_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each change of a driver's state, with the previous state and seconds since.

    The previous poll comes from a window per driver and hour plus a carry from the
    driver's previous hour, so even a driver with most of the polls is spread over
    many tasks.
    """
    polls = read_table(spark, tables_dir, "driver_status").select(
        "driver_id", "polled_at", "driverState").distinct()
    withprev = sequence.with_previous(polls, "driver_id", "polled_at",
                                      ["polled_at", "driverState"], ["driverState", "polled_at"])
    first_or_change = (F.col("prev_polled_at").isNull()
                       | ~F.col("driverState").eqNullSafe(F.col("prev_driverState")))
    return withprev.where(first_or_change).select(
        "driver_id", "polled_at", "driverState", F.col("prev_driverState").alias("prev_state"),
        whole_seconds_between(F.col("polled_at"), F.col("prev_polled_at")).alias("seconds_since"))


def polls_with_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each poll with a worker, and the host snapshot of that address at or before it."""
    polls = read_table(spark, tables_dir, "driver_status").where(
        F.col("workerHostPort").isNotNull()).select(
        "driver_id", "polled_at", text.host_of(F.col("workerHostPort")).alias("worker_host"))
    hosts = read_table(spark, tables_dir, "hosts")
    snaps = hosts.groupBy("PrivateIpAddress", "observed_at").agg(
        F.min(F.struct("InstanceId", "group_name")).alias("h")).select(
        "PrivateIpAddress", "observed_at", "h.*", F.col("observed_at").alias("snap_at"))
    return asof.asof_join(polls, snaps, "worker_host", "polled_at", "PrivateIpAddress",
                          "observed_at", ["InstanceId", "group_name", "snap_at"])


def driver_host_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which instance ran each driver at the time of each poll, by the address it had then."""
    return polls_with_hosts(spark, tables_dir).select(
        "driver_id", "polled_at", "worker_host", "InstanceId", F.col("snap_at").alias("observed_at"))


def run_group_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How busy the worker groups of each run were from its start to its end."""
    runs = deciding_records(read_table(spark, tables_dir, "run_records")).select("runId", "startTime", "endTime")
    drivers = read_table(spark, tables_dir, "run_ledger").select(F.col("id").alias("runId"), "driver_id")
    groups = polls_with_hosts(spark, tables_dir).where("group_name IS NOT NULL").select(
        "driver_id", "group_name").distinct()
    spans = runs.where("startTime IS NOT NULL AND endTime IS NOT NULL").join(drivers, "runId").join(
        groups, "driver_id").select(F.col("runId").alias("id"), "group_name",
                                    (F.col("startTime") * 1000).alias("low"), (F.col("endTime") * 1000).alias("high"))
    samples = read_table(spark, tables_dir, "metric_samples").distinct().where("value IS NOT NULL AND NOT isnan(value)")
    found = intervals.summarize_points(
        spans, samples.select("group_name", "metric", F.unix_micros("ts").alias("at"), "value"), "group_name", ["metric"])
    return found.select(F.col("id").alias("runId"), "group_name", "metric", "samples",
                        (F.col("total") / F.col("samples")).alias("avg_value"), F.col("largest").alias("max_value"))


DAY_MILLIS = 86_400_000


def run_concurrency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of time with the same number of active runs, where there is any.

    The running total is taken day by day, from one row a day with what went before.
    """
    runs = deciding_records(read_table(spark, tables_dir, "run_records")).where("endTime > startTime")
    moments = runs.select(F.explode(F.array(
        F.struct(F.col("startTime").alias("at"), F.lit(1).alias("step")),
        F.struct(F.col("endTime").alias("at"), F.lit(-1).alias("step")))).alias("m")).select("m.*")
    # Where as many runs end as start, the number stays the same and the stretch goes on.
    changes = moments.groupBy("at").agg(F.sum("step").alias("step")).where("step <> 0").withColumn(
        "day", floor_div(F.col("at"), DAY_MILLIS))
    days = Window.orderBy("day")
    before = changes.groupBy("day").agg(F.sum("step").alias("total"), F.min("at").alias("first")).select(
        "day", F.coalesce(F.sum("total").over(days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("base"),
        F.lead("first").over(days).alias("next_day"))
    within = Window.partitionBy("day").orderBy("at")
    counted = changes.select("day", "at", F.sum("step").over(within).alias("active"), F.lead("at").over(within).alias("next"))
    return counted.join(before, "day").select(
        F.col("at").alias("from_time"), F.coalesce("next", "next_day").alias("to_time"),
        (F.col("base") + F.col("active")).alias("active_runs")).where("active_runs > 0")


def lake_table_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each lake table that requests load last loaded well, and the failures since."""
    p = "notebook_params"
    asked = read_table(spark, tables_dir, "job_requests").where(param("targetSourceType", p) == "s3").select(
        param("targetDatabase", p).alias("database"), param("targetDbTable", p).alias("table_name"),
        F.col("submission_id").alias("runId")).where(
        "database IS NOT NULL AND table_name IS NOT NULL").distinct()
    outcomes = deciding_records(read_table(spark, tables_dir, "run_records")).select("runId", "jobStatus", "endTime")
    runs = asked.join(outcomes, "runId", "left")
    table = ["database", "table_name"]
    loaded = runs.groupBy(*table).agg(F.count("jobStatus").alias("runs"),
                                      F.max(F.when(F.col("jobStatus") == "success", F.col("endTime"))).alias("last_success"))
    failures = runs.where("jobStatus = 'failed'").join(loaded.select(*table, "last_success"), table).where(
        "last_success IS NULL OR endTime > last_success").groupBy(*table).agg(F.count(F.lit(1)).alias("failed_since"))
    return loaded.join(failures, table, "left").select(
        *table, "runs", "last_success", F.coalesce("failed_since", F.lit(0)).alias("failed_since"))


def address_reuse_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Instances grouped by private addresses they share, directly or through others."""
    hosts = read_table(spark, tables_dir, "hosts").select("InstanceId", "PrivateIpAddress")
    return graph.components_by_shared_value(hosts, "InstanceId", "PrivateIpAddress")
