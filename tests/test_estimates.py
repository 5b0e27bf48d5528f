"""Estimates stay within their stated error bounds; samples are reproducible."""

from __future__ import annotations

import math

import duckdb
from haulcheck.plans.metrics import reports as metrics
from haulcheck.plans.payments import reports as payments
from haulcheck.plans.runs import reports as runs
from tests.oracle import duck


def test_distinct_payers_within_bounds(spark, sf001):
    got = {r.merchant_id: (r.source_payers, r.target_payers)
           for r in payments.approx_distinct_payers(spark, sf001).collect()}
    con = duck(sf001)
    exact = {}
    for side, table in ((0, "source_payments"), (1, "lake_payments")):
        for m, n in con.execute(f"""
                SELECT merchant_id, count(DISTINCT nullif(lower(trim(payer_email)), ''))
                FROM {table} GROUP BY merchant_id""").fetchall():
            exact.setdefault(m, [0, 0])[side] = n
    assert set(got) == set(exact)
    for m, (s, t) in exact.items():
        for est, true in zip(got[m], (s, t)):
            if true < 100:
                assert est == true
            else:
                assert abs(est - true) <= 0.05 * true


def _rank_ok(values: list, v, q: float) -> bool:
    n = len(values)
    lo = sum(1 for x in values if x < v)
    hi = sum(1 for x in values if x <= v)
    target = q * n
    return lo - 0.01 * n <= target <= hi + 0.01 * n


def test_amount_quantiles_rank_within_one_percent(spark, sf001):
    con = duck(sf001)
    groups = {}
    for code, amount in con.execute("""
            SELECT upper(regexp_replace(currency, '^[ \t\n\r\f]+|[ \t\n\r\f]+$', '', 'g')), amount
            FROM source_payments WHERE amount IS NOT NULL""").fetchall():
        groups.setdefault(code, []).append(amount)
    rows = payments.approx_amount_quantiles(spark, sf001).collect()
    assert {(r.currency_code, r.q) for r in rows} == {(c, q) for c in groups for q in (0.5, 0.9, 0.99)}
    for r in rows:
        assert _rank_ok(groups[r.currency_code], r.value, r.q)


def test_group_p95_rank_and_counts(spark, odd):
    con = duck(odd)
    groups = {}
    for g, m, d, v in con.execute("""
            SELECT group_name, metric, CAST(ts AS DATE), value FROM metric_samples
            WHERE value IS NOT NULL AND NOT isnan(value)""").fetchall():
        groups.setdefault((g, m, d), []).append(v)
    rows = metrics.approx_group_p95(spark, odd).collect()
    assert len(rows) == len(groups)
    for r in rows:
        vals = groups[(r.group_name, r.metric, r.day)]
        assert r.samples == len(vals) and _rank_ok(vals, r.p95, 0.95)


def test_run_durations_counts(spark, sf001):
    rows = runs.approx_run_durations(spark, sf001).collect()
    assert rows and all(r.p50_ms <= r.p95_ms for r in rows)


def test_heavy_merchants_bounds(spark, odd):
    rows = payments.heavy_merchants(spark, odd).collect()
    con = duckdb.connect()
    counts = dict(con.execute(
        f"SELECT merchant_id, count(*) FROM read_parquet('{odd}/lake_payments.parquet') GROUP BY 1").fetchall())
    n = sum(counts.values())
    got = {r.merchant_id: r.est_rows for r in rows}
    for m, c in counts.items():
        if c >= 0.02 * n:
            assert m in got and abs(got[m] - c) <= 0.005 * n
        if c < 0.005 * n:
            assert m not in got


def test_spot_check_sample_is_reproducible_and_fair(spark, sf001):
    a = payments.spot_check_sample(spark, sf001)
    b = payments.spot_check_sample(spark, sf001)
    key = ["payment_id", "merchant_id", "updated_at"]
    assert sorted(map(tuple, a.select(key).collect()), key=repr) == sorted(
        map(tuple, b.select(key).collect()), key=repr)
    per = {r.merchant_id: r["count"] for r in
           payments.read_table(spark, sf001, "lake_payments").groupBy("merchant_id").count().collect()}
    kept = {r.merchant_id: r["count"] for r in a.groupBy("merchant_id").count().collect()}
    for m, n in per.items():
        mean, sd = 0.01 * n, math.sqrt(n * 0.01 * 0.99)
        assert abs(kept.get(m, 0) - mean) <= 4 * sd + 1e-9


def test_column_profiles_within_bounds(spark, odd):
    rows = {r.column_name: r for r in payments.compare_column_profiles(spark, odd).collect()}
    con = duck(odd)
    for col in ("payment_id", "merchant_id", "payer_email", "amount", "created_at", "tags"):
        for side, table in (("source", "source_payments"), ("target", "lake_payments")):
            nulls, distinct = con.execute(
                f"SELECT count(*) FILTER (WHERE {col} IS NULL), count(DISTINCT {col}) FROM {table}").fetchone()
            r = rows[col]
            assert getattr(r, f"{side}_nulls") == nulls
            est = getattr(r, f"{side}_distinct")
            assert est == distinct if distinct < 100 else abs(est - distinct) <= 0.05 * distinct
    lo, hi = con.execute("SELECT min(amount), max(amount) FROM source_payments").fetchone()
    assert rows["amount"].source_min == str(lo) and rows["amount"].source_max == str(hi)
