"""Forecast against a direct matrix computation, approximate trend within its error bound,
and plan properties that keep work in the JVM and close to the scan."""

import numpy as np
from pyspark.sql import functions as F

from loanbook.functions.expressions import DPD_BUCKETS
from loanbook.operators import analytics, monitoring
from loanbook.plans.build import features, report, stage
from loanbook.sources.feeds import load_feeds


def test_roll_rate_forecast_matches_matrix_powers(spark, sf001):
    f = features(stage(load_feeds(spark, sf001)))
    rows = f.select("account_id", "snapshot_month", "balance_id", "prev_dpd_bucket", "dpd_bucket").collect()
    k = len(DPD_BUCKETS)
    idx = {b: i for i, b in enumerate(DPD_BUCKETS)}
    m = np.zeros((k, k))
    for r in rows:
        if r.prev_dpd_bucket is not None:
            m[idx[r.prev_dpd_bucket], idx[r.dpd_bucket]] += 1
    p = np.eye(k)
    for i in range(k):
        if m[i].sum():
            p[i] = m[i] / m[i].sum()
    latest = max(r.snapshot_month.replace(day=1) for r in rows)
    last = {}
    for r in rows:
        if r.snapshot_month.replace(day=1) == latest:
            key = (r.snapshot_month, r.balance_id)
            if r.account_id not in last or key > last[r.account_id][0]:
                last[r.account_id] = (key, r.dpd_bucket)
    d0 = np.zeros(k)
    for _, b in last.values():
        d0[idx[b]] += 1
    want = d0 @ np.linalg.matrix_power(p, 12)
    got = {r.dpd_bucket: r.projected_accounts for r in analytics.roll_rate_forecast(f).where("step = 12").collect()}
    assert np.allclose([got[b] for b in DPD_BUCKETS], want)
    totals = analytics.roll_rate_forecast(f).groupBy("step").agg(F.sum("projected_accounts").alias("t")).collect()
    assert np.allclose([t.t for t in totals], d0.sum())


def test_approximate_trend_within_five_percent(spark, sf001):
    b = stage(load_feeds(spark, sf001)).balances
    exact = {r.month: r for r in monitoring.delinquency_trend(b).collect()}
    approx = {r.month: r for r in monitoring.approx_delinquency_trend(b).collect()}
    assert approx.keys() == exact.keys()
    for month, e in exact.items():
        a = approx[month]
        for col in ("current_count", "dpd_30_count", "dpd_60_count", "dpd_90_count", "serious_delinq_count", "total_accounts"):
            assert abs(a[col] - e[col]) <= 0.05 * e[col], (month, col)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_has_no_python_and_prunes_columns(spark, sf001):
    r = report(stage(load_feeds(spark, sf001)))
    plan = plan_of(r)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "reference_note" not in plan  # the payment memo column is never read


def test_month_filter_reaches_the_scan(spark, sf001):
    b = stage(load_feeds(spark, sf001)).balances.where(F.col("snapshot_month") >= F.lit("2024-01-01").cast("date"))
    plan = b._jdf.queryExecution().executedPlan().toString()
    pushed = plan.split("PushedFilters: [", 1)[1]
    assert "GreaterThanOrEqual(snap" in pushed and "received_at" not in plan
