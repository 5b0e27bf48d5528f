"""Worker utilisation: 300-second period averages, threshold alarms with scaling steps,
hourly summaries, percentiles and arrival delays.

Samples arrive late and sometimes twice; exactly repeated rows count once. In batches the
de-duplication groups whole rows (spreading even the busiest group over all tasks) before
the small per-period aggregation; in streams the rows of one group and period meet, so
the busiest group spreads over its periods.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcheck.functions.time import period_start, utc_date, whole_seconds_between
from haulcheck.operators import asof, sketch
from haulcheck.session import read_table

PERIOD_SECONDS = 300
# Alarm thresholds in percent per metric; other metrics raise no alarm.
THRESHOLDS = {"MemoryUtilization": 70.0, "CPUUtilization": 80.0}
LATE_SECONDS = 300


def usable(value: Column) -> Column:
    return value.isNotNull() & ~F.isnan(value)


def period_windows(samples: DataFrame, lateness: str | None = None) -> DataFrame:
    """Per group, metric and epoch-aligned 300-second window: usable samples and average.

    Exactly repeated rows count once. In a stream, ``lateness`` sets the watermark that closes
    windows. Its state has one entry per open window, which holds the window's different rows:
    far fewer entries to write than one for each row, and one state store instead of two.
    """
    v = F.col("value")
    keys = ["group_name", "metric", F.window("ts", f"{PERIOD_SECONDS} seconds").alias("window")]
    if lateness is None:
        return samples.dropDuplicates().groupBy(*keys).agg(
            F.count_if(usable(v)).alias("samples"), F.avg(F.when(usable(v), v)).alias("avg_value"))
    # Adding zero turns -0.0 into 0.0, as grouping does.
    rest = [F.col(c) for c in samples.columns if c not in ("group_name", "metric", "value")]
    row = F.struct((v + F.lit(0.0)).alias("value"), *rest)
    windows = samples.withWatermark("ts", lateness).groupBy(*keys).agg(
        F.collect_set(F.when(usable(v), row)).alias("rows"))
    total = F.aggregate("rows", F.lit(0.0), lambda sum_, r: sum_ + r["value"])
    return windows.select("group_name", "metric", "window", F.size("rows").cast("long").alias("samples"),
                          F.when(F.size("rows") > 0, total / F.size("rows")).alias("avg_value"))


def period_averages(samples: DataFrame) -> DataFrame:
    """Per group, metric and period: usable samples and their average."""
    return period_windows(samples).select(
        "group_name", "metric", F.col("window.start").alias("period_start"), "samples",
        "avg_value")


def threshold_of(metric: Column) -> Column:
    out = F.lit(None).cast("double")
    for name, limit in THRESHOLDS.items():
        out = F.when(metric == name, F.lit(limit)).otherwise(out)
    return out


def step_of(excess: Column) -> Column:
    """Scaling step for an excess over the threshold: [0,10) 1, [10,20) 2, 20 and up 3."""
    return (F.when(excess >= 20, F.lit(3)).when(excess >= 10, F.lit(2))
            .otherwise(F.lit(1))).cast("int")


def alarms(samples: DataFrame, lateness: str | None = None) -> DataFrame:
    """Alarms from two adjacent breached periods, as chained event-time windows.

    Periods come from :func:`period_windows`; a second window of two periods slides by
    one period, and a window holding two breached periods raises the alarm of the
    later one. A period without rows breaks the run, because its pair window then
    holds one period only. In a stream both windows run in append mode, so each alarm
    is emitted once.
    """
    periods = period_windows(samples.where(F.col("metric").isin(*THRESHOLDS)), lateness)
    thr = threshold_of(F.col("metric"))
    marked = periods.select("group_name", "metric", "window", "avg_value",
                            F.coalesce(F.col("avg_value") >= thr, F.lit(False)).alias("breach"))
    pair = F.window(F.window_time("window"), f"{2 * PERIOD_SECONDS} seconds",
                    f"{PERIOD_SECONDS} seconds")
    pairs = marked.groupBy("group_name", "metric", pair.alias("pair")).agg(
        F.count_if("breach").alias("breaches"),
        F.max_by("avg_value", F.col("window.start")).alias("avg_value"),
        F.max(F.col("window.start")).alias("period_start"))
    return pairs.where(F.col("breaches") == 2).select(
        "group_name", "metric", "period_start", "avg_value",
        step_of(F.col("avg_value") - threshold_of(F.col("metric"))).alias("step"))


def metric_period_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average utilisation per group, metric and 300-second period."""
    return period_averages(read_table(spark, tables_dir, "metric_samples"))


def threshold_alarms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alarms: two adjacent 300-second periods at or above the metric's threshold."""
    return alarms(read_table(spark, tables_dir, "metric_samples"))


def running_per_snapshot(hosts: DataFrame) -> DataFrame:
    """Per group and snapshot time: distinct running instances."""
    return hosts.groupBy("group_name", "observed_at").agg(
        F.count_distinct(F.when(F.col("state") == "running", F.col("InstanceId"))).alias("running"))


def alarms_with_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each alarm with its group's running instances at the latest snapshot before it."""
    found = threshold_alarms(spark, tables_dir)
    snaps = running_per_snapshot(read_table(spark, tables_dir, "hosts"))
    joined = asof.asof_join(found, snaps, "group_name", "period_start", "group_name",
                            "observed_at", ["running"])
    return joined.select("group_name", "metric", "period_start", "step",
                         F.col("running").cast("long"))


def late_metric_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group: rows, rows over 300 seconds late, and the largest delay."""
    s = read_table(spark, tables_dir, "metric_samples")
    delay = whole_seconds_between(F.col("received_at"), F.col("ts"))
    return s.select("group_name", delay.alias("d")).groupBy("group_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("d") > LATE_SECONDS).alias("late_rows"),
        F.max("d").alias("max_delay_s"))


def group_utilization_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly samples, average, peak and instance count per group and metric."""
    s = read_table(spark, tables_dir, "metric_samples").distinct().where(usable(F.col("value")))
    return s.groupBy("group_name", "metric", period_start(F.col("ts"), 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("samples"), F.avg("value").alias("avg_value"),
        F.max("value").alias("max_value"), F.count_distinct("InstanceId").alias("instances"))


def approx_group_p95(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated 95th percentile of utilisation per group, metric and UTC day."""
    s = read_table(spark, tables_dir, "metric_samples").where(usable(F.col("value")))
    return s.groupBy("group_name", "metric", utc_date(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.percentile_approx("value", 0.95, sketch.QUANTILE_ACCURACY).alias("p95"))
