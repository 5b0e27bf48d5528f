"""Physical plans: filters and projections reach the scans, no row-at-a-time Python,
comparisons never join the raw tables."""

from __future__ import annotations

import pytest

from haulcheck.plans.listing import reports as listing
from haulcheck.plans.metrics import reports as metrics
from haulcheck.plans.payments import reports as payments
from haulcheck.plans.runs import reports as runs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_and_projection_pushdown(spark, sf001):
    plan = plan_of(payments.large_refunds(spark, sf001))
    assert "EqualTo(status,refunded)" in plan and "LessThanOrEqual(amount,-1000.00)" in plan
    keys = plan_of(payments.compare_keys(spark, sf001))
    assert "ReadSchema: struct<payment_id:bigint>" in keys


def test_comparisons_aggregate_instead_of_joining(spark, sf001):
    for df in (payments.compare_rows(spark, sf001), payments.compare_keyless(spark, sf001),
               payments.compare_cells(spark, sf001), payments.compare_totals(spark, sf001)):
        plan = plan_of(df)
        assert "Join" not in plan
        assert "partial_" in plan  # map-side combine before the shuffle


@pytest.mark.parametrize("report", [
    payments.compare_rows, payments.contact_normalization, payments.payment_props_parsed,
    payments.normalize_booleans, payments.upsert_by_key, payments.dedupe_lake_payments,
    runs.run_history, runs.parse_job_requests, runs.enrich_run_status, runs.driver_host_asof,
    metrics.threshold_alarms, metrics.alarms_with_capacity, listing.file_inventory,
])
def test_no_python_in_the_plan(spark, sf001, report):
    plan = plan_of(report(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "MapInPandas" not in plan


def test_heavy_hitters_run_python_once_over_the_input(spark, sf001):
    # The per-task summaries are computed and checkpointed when the report is built;
    # the returned plan only merges the checkpointed summaries.
    plan = plan_of(payments.heavy_merchants(spark, sf001))
    assert "MapInPandas" not in plan and "ExistingRDD" in plan


def test_samples_are_read_once_for_all_sizes_of_block(spark, sf001):
    report = runs.run_group_utilization(spark, sf001)
    report.collect()
    final, _, _ = plan_of(report).partition("== Initial Plan ==")
    assert sum("FileScan" in line and "metric_samples" in line for line in final.splitlines()) == 1
