"""Runnable jobs: each takes a Spark session and the folder holding the feeds.

The folder holds one Parquet table per feed (`raw_borrowers.parquet`,
`raw_accounts.parquet`, `raw_monthly_balances.parquet`,
`raw_payments.parquet`, `risk_bands.parquet`, `borrower_extracts.parquet`).
Jobs that store tables write them under a fresh folder below the session's
`spark.checkpoint.dir`. Parameters default to the portfolio's as-of date
2025-04-30 and a run time of midnight UTC that day, so results are
reproducible; pass a `RiskConfig` to change them.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.config import UTC, RiskConfig
from loanbook.operators import analytics, arrears, drift, history, monitoring, prediction, provisions, quality, reporting, staging
from loanbook.operators.features import monthly_payments
from loanbook.plans import loads, report_store
from loanbook.plans.build import StagedFeeds, features, report, stage
from loanbook.plans.history_runs import HistoryStore, history_from_extracts
from loanbook.plans.nightly import Warehouse, compare_tables
from loanbook.plans.summary_store import refresh_summary
from loanbook.session import configure, new_work_dir
from loanbook.sources.feeds import feed_path, load_extracts, load_feeds, read_feed, received_before
from loanbook.sources.tables import read_table, write_table
from loanbook.streaming import history as stream_history
from loanbook.streaming import payments as stream_payments
from loanbook.streaming import statements as stream_statements

DEFAULT_CFG = RiskConfig()


def job(fn: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Mark a runnable job: it first applies the session settings jobs rely on (UTC, AQE)."""

    @functools.wraps(fn)
    def run(spark: SparkSession, source_dir: str, *args, **kwargs) -> DataFrame:
        configure(spark)
        return fn(spark, source_dir, *args, **kwargs)

    return run
PAYMENT_CUTOFF = dt.datetime(2025, 3, 1, tzinfo=UTC)
STATEMENT_CUTOFF = dt.datetime(2025, 1, 1, tzinfo=UTC)
REPORT_CUTOFF = dt.datetime(2025, 2, 1, tzinfo=UTC)
RESTATE_FIRST = dt.date(2024, 7, 1)
RESTATE_LAST = dt.date(2024, 12, 1)
LEARN_UNTIL, SCORE_FROM, DECIDED_UNTIL = dt.date(2023, 10, 1), dt.date(2024, 5, 1), dt.date(2024, 10, 1)
REPORTING_MONTH = dt.date(2025, 4, 1)
HISTORY_AS_OF = dt.datetime(2025, 2, 15, tzinfo=UTC)


def _staged(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT_CFG) -> StagedFeeds:
    return stage(load_feeds(spark, source_dir), cfg)


def _stored_report(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT_CFG) -> DataFrame:
    """Build the report, store it, and read the stored table back."""
    path = f"{new_work_dir(spark, 'credit-report')}/credit_report"
    return report_store.full_build(_staged(spark, source_dir, cfg), path)


def _history(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT_CFG) -> DataFrame:
    root = f"{new_work_dir(spark, 'borrower-history')}/history"
    return history_from_extracts(spark, load_extracts(spark, source_dir), root, cfg)


# Staging


@job
def staged_borrowers(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT_CFG) -> DataFrame:
    """Borrower feed: rows without id dropped, codes re-cased, thin-file flagged."""
    return _staged(spark, source_dir, cfg).borrowers


@job
def staged_accounts(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT_CFG) -> DataFrame:
    """Account feed: typed, aged in calendar months and tiered by status."""
    return _staged(spark, source_dir, cfg).accounts


@job
def staged_monthly_balances(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT_CFG) -> DataFrame:
    """Statements: money typed, payment behaviour flagged, days-past-due bucketed."""
    return _staged(spark, source_dir, cfg).balances


@job
def staged_payments(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT_CFG) -> DataFrame:
    """Payment attempts: codes lower-cased, amounts typed, status and NSF flags."""
    return _staged(spark, source_dir, cfg).payments


@job
def ingest_raw_feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the five feeds with declared schemas; one row per table with its row count."""
    return loads.ingest_raw_feeds(spark, source_dir, new_work_dir(spark, "landed"))


@job
def quarantine_rejected_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the raw rows the report keeps and set the others aside with reasons; return those."""
    f = load_feeds(spark, source_dir)
    work = new_work_dir(spark, "quarantine")
    feeds = (f.borrowers, f.accounts, f.balances, f.payments)
    for table, kept in staging.accepted_rows(*feeds).items():
        write_table(kept, f"{work}/loaded/{table}")
    write_table(staging.quarantine_rejected_rows(*feeds), f"{work}/rejected")
    return read_table(spark, f"{work}/rejected").select("table_name", "row_key", "reason", "received_at")


@job
def recent_payments_window(
    spark: SparkSession, source_dir: str, lookback_days: int | None = None, cfg: RiskConfig = DEFAULT_CFG
) -> DataFrame:
    """Staged payments dated within the reporting look-back of the as-of date."""
    return staging.rolling_window_filter(_staged(spark, source_dir, cfg).payments, "payment_date", cfg, lookback_days)


@job
def incremental_payment_slice(
    spark: SparkSession, source_dir: str, cutoff: dt.datetime = PAYMENT_CUTOFF, buffer_days: int = 3
) -> DataFrame:
    """Payments an incremental load must reprocess against a target loaded at `cutoff`."""
    f = load_feeds(spark, source_dir)
    target = staging.clean_payments(f.payments.where(F.col("received_at") < F.lit(cutoff).cast("timestamp")))
    return loads.incremental_payment_slice(staging.clean_payments(f.payments), target, buffer_days)


# Features and report


@job
def account_monthly_features(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT_CFG) -> DataFrame:
    """One risk-feature row per statement."""
    return features(_staged(spark, source_dir, cfg))


@job
def monthly_payment_rollup(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT_CFG) -> DataFrame:
    """Per account and payment month: settled amount, returns, NSF, attempts, trailing NSF."""
    return monthly_payments(_staged(spark, source_dir, cfg).payments, cfg)


@job
def credit_report_full_build(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT_CFG) -> DataFrame:
    """Build the monthly credit report, store it partitioned by month, replacing any earlier one."""
    return _stored_report(spark, source_dir, cfg)


@job
def credit_report_incremental(
    spark: SparkSession, source_dir: str, stored_cutoff: dt.datetime = REPORT_CUTOFF, cfg: RiskConfig = DEFAULT_CFG
) -> DataFrame:
    """Refresh a stored report (as loaded at `stored_cutoff`) from the current feeds."""
    feeds = load_feeds(spark, source_dir)
    work = new_work_dir(spark, "report-refresh")
    path = f"{work}/credit_report"
    report_store.full_build(stage(received_before(feeds, stored_cutoff), cfg), path)
    return report_store.incremental_refresh(stage(feeds, cfg), path, f"{work}/scratch")


@job
def credit_report_restate_range(
    spark: SparkSession,
    source_dir: str,
    first: dt.date = RESTATE_FIRST,
    last: dt.date = RESTATE_LAST,
    stored_cutoff: dt.datetime = REPORT_CUTOFF,
    cfg: RiskConfig = DEFAULT_CFG,
) -> DataFrame:
    """Restate months first..last of a stored report (as loaded at `stored_cutoff`)."""
    feeds = load_feeds(spark, source_dir)
    work = new_work_dir(spark, "report-restate")
    path = f"{work}/credit_report"
    report_store.full_build(stage(received_before(feeds, stored_cutoff), cfg), path)
    return report_store.restate_range(stage(feeds, cfg), path, first, last, f"{work}/scratch")


@job
def incremental_drift_audit(
    spark: SparkSession, source_dir: str, stored_cutoff: dt.datetime = REPORT_CUTOFF, cfg: RiskConfig = DEFAULT_CFG
) -> DataFrame:
    """Account-months where a refreshed report differs from a full rebuild on the same data."""
    refreshed = credit_report_incremental(spark, source_dir, stored_cutoff, cfg)
    full = report(_staged(spark, source_dir, cfg))
    return report_store.drift(refreshed, full)


@job
def portfolio_risk_summary(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT_CFG) -> DataFrame:
    """Roll the stored report up by month, product and bucket; replace the summary table."""
    stored = _stored_report(spark, source_dir, cfg)
    path = f"{new_work_dir(spark, 'summary')}/portfolio_risk_summary"
    write_table(reporting.portfolio_risk_summary(stored), path)
    return read_table(spark, path).orderBy(F.col("snapshot_month").desc(), "product_type", "dpd_bucket")


@job
def stored_summary_refresh(
    spark: SparkSession, source_dir: str, stored_cutoff: dt.datetime = REPORT_CUTOFF, cfg: RiskConfig = DEFAULT_CFG
) -> DataFrame:
    """Refresh a stored report and then only those months of its stored summary that this rewrote."""
    feeds = load_feeds(spark, source_dir)
    work = new_work_dir(spark, "summary-refresh")
    report_path, path, scratch = f"{work}/credit_report", f"{work}/portfolio_risk_summary", f"{work}/scratch"
    report_store.full_build(stage(received_before(feeds, stored_cutoff), cfg), report_path)
    refresh_summary(spark, report_path, path, scratch)
    report_store.incremental_refresh(stage(feeds, cfg), report_path, scratch)
    return refresh_summary(spark, report_path, path, scratch)


@job
def vintage_curve(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT_CFG) -> DataFrame:
    """Charge-off rows, loss and balance per opening quarter and month on book, 0..24."""
    return reporting.vintage_curve(report(_staged(spark, source_dir, cfg)), cfg)


@job
def running_vintage_curve(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT_CFG) -> DataFrame:
    """Cumulative share of each opening-quarter cohort first charged off by each month on book."""
    return reporting.running_vintage_curve(report(_staged(spark, source_dir, cfg)), cfg)


@job
def borrower_exposure_summary(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT_CFG) -> DataFrame:
    """Per borrower and month: exposure across all the borrower's accounts."""
    return reporting.borrower_exposure_summary(report(_staged(spark, source_dir, cfg)), cfg)


@job
def province_delinquency_by_month(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT_CFG) -> DataFrame:
    """Per month and province: accounts, accounts past due and their share."""
    return reporting.province_delinquency_by_month(report(_staged(spark, source_dir, cfg)))


@job
def ecl_by_risk_label(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT_CFG) -> DataFrame:
    """Per month and risk label: balance, estimated loss and loss rate."""
    return reporting.ecl_by_risk_label(report(_staged(spark, source_dir, cfg)))


@job
def chargeoff_exposure_check(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT_CFG) -> DataFrame:
    """Charge-off report rows with zero or negative loss exposure."""
    return quality.check_chargeoff_exposure(report(_staged(spark, source_dir, cfg)))


@job
def payment_shortfall_check(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT_CFG) -> DataFrame:
    """Report rows with a negative payment shortfall."""
    return quality.check_shortfall(report(_staged(spark, source_dir, cfg)))


# Analytics


@job
def roll_rate_matrix(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT_CFG) -> DataFrame:
    """Per month, bucket-to-bucket transitions between consecutive statements and their rates."""
    return analytics.roll_rate_matrix(features(_staged(spark, source_dir, cfg)))


@job
def roll_rate_matrix_by_product(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT_CFG) -> DataFrame:
    """The roll matrix split by product type, for loss forecasts of a product."""
    return analytics.roll_rate_matrix(features(_staged(spark, source_dir, cfg)), by_product=True)


@job
def credit_band_score_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered credit bands checked against the borrowers' numeric scores."""
    scores = read_feed(spark, feed_path(source_dir, "borrower_scores"), "borrower_scores")
    return analytics.credit_band_score_check(load_extracts(spark, source_dir), scores, load_feeds(spark, source_dir).bands)


@job
def roll_rate_forecast(spark: SparkSession, source_dir: str, steps: int = 12, cfg: RiskConfig = DEFAULT_CFG) -> DataFrame:
    """Latest bucket mix projected forward by the pooled roll rates."""
    return analytics.roll_rate_forecast(features(_staged(spark, source_dir, cfg)), steps)


@job
def calendar_trailing_nsf(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT_CFG) -> DataFrame:
    """Calendar three-month NSF count per statement beside the payment-month count."""
    s = _staged(spark, source_dir, cfg)
    return analytics.calendar_trailing_nsf(features(s), s.payments, cfg)


@job
def payment_return_rates_by_method(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT_CFG) -> DataFrame:
    """Per payment month and method: attempts, returns, return rate."""
    return analytics.payment_return_rates(_staged(spark, source_dir, cfg).payments)


@job
def duplicate_statement_months(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT_CFG) -> DataFrame:
    """Account-months holding more than one statement."""
    return analytics.duplicate_statement_months(_staged(spark, source_dir, cfg).balances)


@job
def account_latest_position(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT_CFG) -> DataFrame:
    """Each account's latest statement position beside its account record."""
    s = _staged(spark, source_dir, cfg)
    return analytics.account_latest_position(s.accounts, s.balances)


@job
def statement_month_gaps(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT_CFG) -> DataFrame:
    """Months missing from each account's statement history."""
    return analytics.statement_month_gaps(_staged(spark, source_dir, cfg).balances)


@job
def unmatched_payment_months(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT_CFG) -> DataFrame:
    """Payment account-months that match no statement and never reach the report."""
    s = _staged(spark, source_dir, cfg)
    return analytics.unmatched_payment_months(monthly_payments(s.payments, cfg), s.balances, s.accounts)


@job
def late_payment_arrivals(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT_CFG) -> DataFrame:
    """Per payment month: late rows and rows beyond the restatement horizon."""
    return analytics.late_payment_arrivals(load_feeds(spark, source_dir).payments, cfg)


@job
def charge_off_prediction(
    spark: SparkSession,
    source_dir: str,
    learn_until: dt.date = LEARN_UNTIL,
    score_from: dt.date = SCORE_FROM,
    decided_until: dt.date = DECIDED_UNTIL,
    cfg: RiskConfig = DEFAULT_CFG,
) -> DataFrame:
    """Probability that an account charges off within six months, for each account and month from `score_from` on."""
    work = new_work_dir(spark, "charge-off-model")
    write_table(prediction.account_months(features(_staged(spark, source_dir, cfg)), decided_until), f"{work}/months")
    months = read_table(spark, f"{work}/months")
    learned = prediction.fit_charge_off_model(months, learn_until, f"{work}/model")
    return prediction.score_months(months.where(F.col("month") >= F.lit(score_from)), f"{work}/model" if learned else None)


# Provisions, bureau and audit


def _monthly_statements(spark: SparkSession, source_dir: str, cfg: RiskConfig) -> DataFrame:
    feeds = load_feeds(spark, source_dir)
    s = stage(feeds, cfg)
    return provisions.monthly_statements(staging.clean_balances(feeds.balances, cfg, keep_received_at=True), s.accounts, s.borrowers)


@job
def ifrs9_stage_movement(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT_CFG) -> DataFrame:
    """Per month, accounts and balances moving between impairment stages."""
    return provisions.stage_movement(_monthly_statements(spark, source_dir, cfg))


@job
def ifrs9_loss_allowance(
    spark: SparkSession, source_dir: str, month: dt.date = REPORTING_MONTH, cfg: RiskConfig = DEFAULT_CFG
) -> DataFrame:
    """Expected credit loss of each account reported in `month`; the total of each stage is written beside it."""
    work = new_work_dir(spark, "loss-allowance")
    allowance = provisions.loss_allowance(_monthly_statements(spark, source_dir, cfg), month, cfg.loss_given_charge_off)
    write_table(allowance, f"{work}/accounts")
    stored = read_table(spark, f"{work}/accounts", schema=allowance.schema)
    write_table(stored.groupBy("stage").agg(F.sum("expected_loss_cad").alias("allowance_cad")), f"{work}/by_stage")
    return stored


@job
def delinquency_episodes(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT_CFG) -> DataFrame:
    """Every run of past-due statements of every account and how it ended."""
    return provisions.delinquency_episodes(_monthly_statements(spark, source_dir, cfg))


@job
def bureau_tradeline_submission(
    spark: SparkSession, source_dir: str, month: dt.date = REPORTING_MONTH, cfg: RiskConfig = DEFAULT_CFG
) -> DataFrame:
    """The month's trade lines for the credit bureau, written as CSV; accounts set aside are written with the reason."""
    work = new_work_dir(spark, "bureau")
    accounts = _staged(spark, source_dir, cfg).accounts
    lines, set_aside = provisions.tradelines(_monthly_statements(spark, source_dir, cfg), accounts, month)
    write_table(lines, f"{work}/lines")
    stored = read_table(spark, f"{work}/lines", schema=lines.schema)
    stored.write.option("header", True).csv(f"{work}/submission")
    write_table(set_aside, f"{work}/set_aside")
    return stored


@job
def audit_restatement_extract(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT_CFG) -> DataFrame:
    """Account-months whose month-end figures changed after they were first reported."""
    balances = staging.clean_balances(load_feeds(spark, source_dir).balances, cfg, keep_received_at=True)
    return provisions.restatements(balances, cfg.restatement_months)


def _current_payments(spark: SparkSession, source_dir: str, cfg: RiskConfig) -> DataFrame:
    return analytics.latest_payment_versions(staging.clean_payments(load_feeds(spark, source_dir).payments, cfg, keep_received_at=True))


@job
def account_arrears_ledger(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT_CFG) -> DataFrame:
    """Every account's unpaid minimum payments carried forward by month, beside its delivered days past due."""
    return arrears.arrears_ledger(_monthly_statements(spark, source_dir, cfg), _current_payments(spark, source_dir, cfg))


@job
def charge_off_recoveries(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT_CFG) -> DataFrame:
    """What charged-off accounts still paid, per charge-off quarter and months since, and the loss that remains."""
    return arrears.charge_off_recoveries(_monthly_statements(spark, source_dir, cfg), _current_payments(spark, source_dir, cfg))


@job
def feature_drift_report(
    spark: SparkSession, source_dir: str, learn_until: dt.date = LEARN_UNTIL, cfg: RiskConfig = DEFAULT_CFG
) -> DataFrame:
    """How far each risk feature has moved from the months that the charge-off model learned from."""
    path = f"{new_work_dir(spark, 'feature-drift')}/features"
    wanted = features(_staged(spark, source_dir, cfg)).select("snapshot_month", *drift.NUMBERS, *drift.NAMES)
    write_table(wanted, path)
    return drift.feature_drift(read_table(spark, path, schema=wanted.schema), learn_until)


@job
def delinquency_change_drivers(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT_CFG) -> DataFrame:
    """Which products, provinces and risk labels moved the past-due rate over a year."""
    return drift.delinquency_drivers(report(_staged(spark, source_dir, cfg)))


# Dashboard datasets


@job
def dashboard_portfolio_by_month(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT_CFG) -> DataFrame:
    s = _staged(spark, source_dir, cfg)
    return monitoring.portfolio_by_month(s.balances, s.accounts, cfg)


@job
def dashboard_delinquency_trend(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT_CFG) -> DataFrame:
    return monitoring.delinquency_trend(_staged(spark, source_dir, cfg).balances, cfg)


@job
def dashboard_kpis(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT_CFG) -> DataFrame:
    s = _staged(spark, source_dir, cfg)
    return monitoring.portfolio_kpis(s.accounts, s.balances)


@job
def dashboard_nsf_trend(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT_CFG) -> DataFrame:
    return monitoring.nsf_trend(_staged(spark, source_dir, cfg).payments, cfg)


@job
def dashboard_province_breakdown(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT_CFG) -> DataFrame:
    s = _staged(spark, source_dir, cfg)
    return monitoring.province_breakdown(s.accounts, s.borrowers)


@job
def dashboard_document(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT_CFG) -> DataFrame:
    """The five dashboard datasets as one JSON document."""
    s = _staged(spark, source_dir, cfg)
    return monitoring.dashboard_document(
        monitoring.portfolio_kpis(s.accounts, s.balances),
        monitoring.delinquency_trend(s.balances, cfg),
        monitoring.portfolio_by_month(s.balances, s.accounts, cfg),
        monitoring.nsf_trend(s.payments, cfg),
        monitoring.province_breakdown(s.accounts, s.borrowers),
    )


@job
def latest_dpd_distribution(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT_CFG) -> DataFrame:
    return monitoring.latest_dpd_distribution(dashboard_delinquency_trend(spark, source_dir, cfg))


@job
def province_risk_tiers(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT_CFG) -> DataFrame:
    return monitoring.province_risk_tiers(dashboard_province_breakdown(spark, source_dir, cfg), cfg)


@job
def recent_trend_periods(spark: SparkSession, source_dir: str, n: int = 12, cfg: RiskConfig = DEFAULT_CFG) -> DataFrame:
    s = _staged(spark, source_dir, cfg)
    return monitoring.recent_trend_periods(
        monitoring.delinquency_trend(s.balances, cfg), monitoring.nsf_trend(s.payments, cfg), n
    )


@job
def delinquency_trend_custom_thresholds(
    spark: SparkSession, source_dir: str, t30: int = 30, t60: int = 60, t90: int = 90, tco: int = 180
) -> DataFrame:
    """The delinquency trend with overridden bucket bounds (they must strictly increase)."""
    cfg = DEFAULT_CFG.with_thresholds(t30, t60, t90, tco)
    return monitoring.delinquency_trend(_staged(spark, source_dir, cfg).balances, cfg)


@job
def approx_delinquency_trend(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT_CFG) -> DataFrame:
    return monitoring.approx_delinquency_trend(_staged(spark, source_dir, cfg).balances, cfg)


# Data quality


@job
def data_quality_report(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT_CFG) -> DataFrame:
    """All 32 checks over staged feeds, stored report, summary and bands; failing rows kept."""
    s = _staged(spark, source_dir, cfg)
    stored = _stored_report(spark, source_dir, cfg)
    work = new_work_dir(spark, "quality")
    write_table(reporting.portfolio_risk_summary(stored), f"{work}/summary")
    summary = read_table(spark, f"{work}/summary")
    inputs = quality.QualityInputs(s.borrowers, s.accounts, s.balances, s.payments, stored, summary, s.bands)
    write_table(quality.failing_rows(inputs), f"{work}/failing_rows")
    return quality.quality_report(inputs, read_table(spark, f"{work}/failing_rows"))


@job
def duplicate_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    f = load_feeds(spark, source_dir)
    return quality.duplicate_keys(
        {
            "raw_borrowers": (f.borrowers, "borrower_id"),
            "raw_accounts": (f.accounts, "account_id"),
            "raw_monthly_balances": (f.balances, "balance_id"),
            "raw_payments": (f.payments, "payment_id"),
        }
    )


@job
def null_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    f = load_feeds(spark, source_dir)
    return quality.null_counts(
        {
            "raw_borrowers": f.borrowers,
            "raw_accounts": f.accounts,
            "raw_monthly_balances": f.balances,
            "raw_payments": f.payments,
        }
    )


@job
def accepted_values_check(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT_CFG) -> DataFrame:
    s = _staged(spark, source_dir, cfg)
    return quality.accepted_value_violations(s.borrowers, s.accounts, s.payments)


@job
def orphan_key_check(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT_CFG) -> DataFrame:
    s = _staged(spark, source_dir, cfg)
    return quality.orphan_keys(s.borrowers, s.accounts, s.balances)


# Stored tables and merges


@job
def payment_batch_upsert(
    spark: SparkSession, source_dir: str, cutoff: dt.datetime = PAYMENT_CUTOFF, cfg: RiskConfig = DEFAULT_CFG
) -> DataFrame:
    """Store payments received before `cutoff`, then upsert the later batch on payment_id."""
    raw = load_feeds(spark, source_dir).payments
    return loads.payment_batch_upsert(spark, raw, f"{new_work_dir(spark, 'payments')}/payments", cutoff, cfg)


@job
def payment_status_upsert(
    spark: SparkSession, source_dir: str, cutoffs: tuple[dt.datetime, ...] = (STATEMENT_CUTOFF, PAYMENT_CUTOFF)
) -> DataFrame:
    """One current row per payment id, merging arrival batches with the latest version winning."""
    raw = load_feeds(spark, source_dir).payments
    return loads.payment_status_upsert(spark, raw, f"{new_work_dir(spark, 'payment-status')}/payments", list(cutoffs))


@job
def balance_schema_evolution(
    spark: SparkSession, source_dir: str, cutoff: dt.datetime = STATEMENT_CUTOFF, cfg: RiskConfig = DEFAULT_CFG
) -> DataFrame:
    """Append a statement batch with new and vanished columns to a stored statements table."""
    raw = load_feeds(spark, source_dir).balances
    return loads.balance_schema_evolution(spark, raw, f"{new_work_dir(spark, 'statements')}/statements", cutoff, cfg)


# Borrower history


@job
def borrower_credit_history(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT_CFG) -> DataFrame:
    """Row-versioned borrower history from the month-end extracts, one run per extract."""
    return _history(spark, source_dir, cfg)


@job
def borrower_history_deletes(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT_CFG) -> DataFrame:
    return history.history_deletes(_history(spark, source_dir, cfg))


@job
def borrower_history_current(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT_CFG) -> DataFrame:
    return history.history_current(_history(spark, source_dir, cfg))


@job
def borrower_history_as_of(
    spark: SparkSession, source_dir: str, at: dt.datetime = HISTORY_AS_OF, cfg: RiskConfig = DEFAULT_CFG
) -> DataFrame:
    return history.history_as_of(_history(spark, source_dir, cfg), at)


@job
def borrower_history_snapshot_runs(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT_CFG) -> DataFrame:
    """Per snapshot run: versions opened and closed, borrowers deleted, versions open after it."""
    root = f"{new_work_dir(spark, 'borrower-history')}/history"
    versions = history_from_extracts(spark, load_extracts(spark, source_dir), root, cfg)
    return history.snapshot_runs(versions, HistoryStore(spark, root).runs())


@job
def borrower_band_migration(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.band_migration(load_extracts(spark, source_dir))


@job
def point_in_time_credit_band(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT_CFG) -> DataFrame:
    """Each report row with the borrower's band as it stood at the statement month's end."""
    s = _staged(spark, source_dir, cfg)
    return history.point_in_time_band(report(s), _history(spark, source_dir, cfg), s.bands, s.balances)


# Orchestration and streams


@job
def nightly_build(
    spark: SparkSession, source_dir: str, warehouse: str | None = None, cfg: RiskConfig = DEFAULT_CFG
) -> DataFrame:
    """Run a night over the warehouse folder (a new one by default); returns the rows of each lasting table."""
    house = Warehouse(spark, warehouse or new_work_dir(spark, "warehouse"))
    house.run_night(load_feeds(spark, source_dir), load_extracts(spark, source_dir), cfg)
    sizes = [t.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, t in house.tables().items()]
    return functools.reduce(DataFrame.union, sizes)


@job
def nightly_warehouse_refresh(
    spark: SparkSession, source_dir: str, first_night_ends: dt.datetime = REPORT_CUTOFF, cfg: RiskConfig = DEFAULT_CFG
) -> DataFrame:
    """Two nights over one warehouse: what the second kept, changed and added in each lasting table.

    The first night sees what had arrived before `first_night_ends`, the second all.
    """
    work = new_work_dir(spark, "warehouse")
    house = Warehouse(spark, f"{work}/tables")
    feeds, extracts = load_feeds(spark, source_dir), load_extracts(spark, source_dir)
    day_before = (first_night_ends - dt.timedelta(days=1)).date()
    first = replace(cfg, as_of=day_before, run_ts=dt.datetime.combine(day_before, dt.time(), UTC))
    early = extracts.where(F.col("extract_ts") < F.lit(first_night_ends).cast("timestamp"))
    house.run_night(received_before(feeds, first_night_ends), early, first)
    before = {}
    for name, table in house.tables().items():  # the second night rewrites parts of them
        write_table(table, f"{work}/first_night/{name}")
        before[name] = read_table(spark, f"{work}/first_night/{name}", schema=table.schema)
    house.run_night(feeds, extracts, cfg)
    return compare_tables(before, house.tables())


@job
def streaming_payment_rollup(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT_CFG) -> DataFrame:
    return stream_payments.streaming_payment_rollup(
        spark, feed_path(source_dir, "raw_payments"), new_work_dir(spark, "stream-rollup"), cfg
    )


@job
def streaming_nsf_alerts(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT_CFG) -> DataFrame:
    return stream_payments.streaming_nsf_alerts(
        spark, feed_path(source_dir, "raw_payments"), new_work_dir(spark, "stream-nsf"), cfg
    )


@job
def streaming_delinquency_trend(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT_CFG) -> DataFrame:
    return stream_statements.streaming_delinquency_trend(
        spark, feed_path(source_dir, "raw_monthly_balances"), new_work_dir(spark, "stream-trend"), cfg
    )


@job
def streaming_borrower_history(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT_CFG) -> DataFrame:
    return stream_history.streaming_borrower_history(
        spark, feed_path(source_dir, "borrower_extracts"), new_work_dir(spark, "stream-history"), cfg
    )


@job
def streaming_report_refresh(spark: SparkSession, source_dir: str, cfg: RiskConfig = DEFAULT_CFG) -> DataFrame:
    names = ("raw_borrowers", "raw_accounts", "raw_monthly_balances", "raw_payments", "risk_bands")
    return stream_statements.streaming_report_refresh(
        spark, {n: feed_path(source_dir, n) for n in names}, new_work_dir(spark, "stream-report"), cfg
    )
