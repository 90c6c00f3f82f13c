"""Stored report: full build, incremental refresh, restatement and drift, on real Parquet."""

import datetime as dt
import re

from pyspark.sql import functions as F

from loanbook.config import UTC, RiskConfig
from loanbook.operators.features import account_monthly_features
from loanbook.operators.reporting import borrower_exposure_summary, credit_report
from loanbook.plans import report_store
from loanbook.plans.build import report, stage
from loanbook.sources.feeds import load_feeds, received_before
from tests.compare import rows_of_spark

CUTOFF = dt.datetime(2025, 2, 1, tzinfo=UTC)
VALUE_COLUMNS = [c for c in report_store.REPORT_COLUMNS if c not in ("_loaded_at", "_run_id")]


def values(df, where=None):
    if where is not None:
        df = df.where(where)
    return rows_of_spark(df.select(*VALUE_COLUMNS))


def test_full_build_is_partitioned_and_replaces(spark, sf001, scratch):
    feeds = load_feeds(spark, sf001)
    path = f"{scratch}/report"
    first_rows = report_store.full_build(stage(received_before(feeds, CUTOFF)), path).count()
    second = report_store.full_build(stage(feeds), path)
    assert second.columns == report_store.REPORT_COLUMNS
    assert second.count() == report(stage(feeds)).count() != first_rows
    assert "PartitionFilters: [isnotnull(snapshot_month_key" in second.where(
        F.col("snapshot_month_key") == 202501
    )._jdf.queryExecution().executedPlan().toString()


def test_refresh_without_target_is_full_build(spark, sf001, scratch):
    staged = stage(load_feeds(spark, sf001))
    refreshed = report_store.incremental_refresh(staged, f"{scratch}/report", f"{scratch}/tmp")
    assert values(refreshed) == values(report(staged))


def test_refresh_restates_horizon_and_keeps_older_months(spark, sf001, scratch):
    feeds = load_feeds(spark, sf001)
    path = f"{scratch}/report"
    stored = report_store.full_build(stage(received_before(feeds, CUTOFF)), path)
    old_values = values(stored, F.col("snapshot_month") < F.lit(dt.date(2024, 10, 1)))
    high = stored.agg(F.max("snapshot_month")).first()[0]
    horizon = report_store.shift_months(high, -3)

    refreshed = report_store.incremental_refresh(stage(feeds), path, f"{scratch}/tmp")
    full = report(stage(feeds))
    assert values(refreshed, F.col("snapshot_month") >= F.lit(horizon)) == values(
        full, F.col("snapshot_month") >= F.lit(horizon)
    )
    assert values(refreshed, F.col("snapshot_month") < F.lit(dt.date(2024, 10, 1))) == old_values
    # a second identical run changes nothing
    first_run = values(refreshed)
    again = report_store.incremental_refresh(stage(feeds), path, f"{scratch}/tmp")
    assert values(again) == first_run


def test_horizon_features_match_full_history_features(spark, sf001):
    staged = stage(load_feeds(spark, sf001))
    since = dt.date(2024, 10, 1)
    full = report(staged).where(F.col("snapshot_month") >= F.lit(since))
    assert values(report(staged, since=since)) == values(full)


def test_restate_range_overwrites_only_those_months(spark, sf001, scratch):
    feeds = load_feeds(spark, sf001)
    path = f"{scratch}/report"
    stored = report_store.full_build(stage(received_before(feeds, CUTOFF)), path)
    outside = ~F.col("snapshot_month_key").between(202407, 202412)
    before = values(stored, outside)
    out = report_store.restate_range(stage(feeds), path, dt.date(2024, 7, 1), dt.date(2024, 12, 1), f"{scratch}/tmp")
    assert values(out, outside) == before
    full = report(stage(feeds))
    assert values(out, ~outside) == values(full, ~outside)


def test_drift_lists_only_differences(spark, sf001):
    staged = stage(load_feeds(spark, sf001))
    full = report(staged)
    # account-months with two statements repeat their snapshot_id on both sides
    assert {r.side for r in report_store.drift(full, full).select("side").distinct().collect()} <= {"repeated"}
    changed = full.withColumn(
        "days_past_due", F.when(F.col("snapshot_month_key") == 202401, F.col("days_past_due") + 1).otherwise(F.col("days_past_due"))
    )
    d = report_store.drift(changed, full)
    both = d.where(F.col("side") == "both")
    assert both.count() > 0
    assert both.select(F.explode("differing_columns")).distinct().collect() == [("days_past_due",)]
    extra = report_store.drift(full.where(F.col("snapshot_month_key") != 202401), full)
    assert {r.side for r in extra.collect()} <= {"full_only", "repeated"}
    assert RiskConfig().restatement_months == 3


def test_report_from_feeds_equals_report_from_features(spark, odd):
    s = stage(load_feeds(spark, odd))
    via_features = credit_report(account_monthly_features(s.balances, s.payments, s.accounts), s.borrowers, s.bands)
    assert rows_of_spark(via_features) == rows_of_spark(report(s))


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_tasks_hold_a_small_part_of_a_large_feed(spark, sf0001):
    plan = plan_of(borrower_exposure_summary(report(stage(load_feeds(spark, sf0001)))))
    started = {int(n) for n in re.findall(r"Exchange hashpartitioning\(.*, (\d+)\), ENSURE", plan)}
    assert started and min(started) >= 400


def test_drift_moves_no_row_of_the_rebuilt_report(spark, sf0001, scratch):
    staged = stage(load_feeds(spark, sf0001))
    stored = report_store.full_build(staged, f"{scratch}/report")
    found = report_store.drift(stored, report(staged))
    assert "hashpartitioning(snapshot_id" not in plan_of(found) and "hashpartitioning(account_id#" in plan_of(found)
    assert {r.side for r in found.collect()} <= {"repeated"}
