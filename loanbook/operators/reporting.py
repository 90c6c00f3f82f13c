"""The wide monthly credit report and the roll-ups read from it."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.config import RiskConfig
from loanbook.functions.expressions import (
    calendar_month_diff,
    dpd_bucket,
    rounded_ratio,
    safe_divide,
    surrogate_key,
)
from loanbook.operators.features import statement_and_payment_sides, with_payments_and_accounts

REPORT_COLUMNS = [
    "snapshot_id",
    "account_id",
    "borrower_id",
    "province_code",
    "product_type",
    "snapshot_month",
    "snapshot_month_key",
    "account_opened_at",
    "account_age_months",
    "account_status",
    "statement_balance_cad",
    "credit_limit_cad",
    "utilization_rate",
    "utilization_delta_mom",
    "days_past_due",
    "dpd_bucket",
    "prev_dpd_bucket",
    "roll_direction",
    "paid_at_least_minimum",
    "paid_in_full",
    "made_no_payment",
    "monthly_settled_amount",
    "monthly_return_count",
    "nsf_trailing_3m",
    "credit_score_risk_label",
    "is_thin_file",
    "is_high_nsf_risk",
    "payment_shortfall_cad",
    "estimated_loss_exposure_cad",
    "_loaded_at",
    "_run_id",
]


def loss_exposure(balance: str, bucket: str, cfg: RiskConfig) -> F.Column:
    """Balance x loss-given-charge-off, rounded half up to cents, in the charge-off bucket; else 0."""
    lgd = F.lit(Decimal(cfg.loss_given_charge_off))
    return (
        F.when(F.col(bucket) == "charge_off", F.round(F.col(balance) * lgd, 2))
        .otherwise(F.lit(0))
        .cast("decimal(38,2)")
    )


def payment_shortfall(minimum: str, settled: str) -> F.Column:
    """Larger of 0 and minimum minus settled payments; 0 when the minimum is NULL."""
    return F.greatest(F.lit(0).cast("decimal(38,2)"), F.col(minimum) - F.col(settled)).cast("decimal(38,2)")


def credit_report(
    features: DataFrame, borrowers: DataFrame, bands: DataFrame, cfg: RiskConfig = RiskConfig()
) -> DataFrame:
    """The wide monthly report: features joined to their borrower and risk label.

    Orphan borrowers drop. The band lookup is a five-row table, so the planner
    broadcasts it on its measured size; borrowers grow with the portfolio and
    are joined by whatever strategy adaptive execution picks.
    """
    return report_columns(features.join(borrower_labels(borrowers, bands), "borrower_id", "inner"), cfg)


def borrower_labels(borrowers: DataFrame, bands: DataFrame) -> DataFrame:
    """Borrower attributes the report carries, with the band's risk label (NULL when unmatched)."""
    b = borrowers.select("borrower_id", "province_code", "credit_score_band", "is_thin_file")
    labels = bands.select(F.col("band_name"), F.col("risk_label").alias("credit_score_risk_label"))
    return b.join(labels, b["credit_score_band"] == labels["band_name"], "left").select(
        "borrower_id", "province_code", "is_thin_file", "credit_score_risk_label"
    )


def credit_report_from_feeds(
    balances: DataFrame,
    payments: DataFrame,
    accounts: DataFrame,
    borrowers: DataFrame,
    bands: DataFrame,
    cfg: RiskConfig = RiskConfig(),
    since: dt.date | None = None,
) -> DataFrame:
    """The monthly report from staged feeds, with the fact table shuffled once.

    Borrowers and their risk labels are joined to the account dimension first
    (a join of two dimensions), so statements and payments, both partitioned
    on account_id by their windows, meet every attribute in joins on
    account_id; the statements are never reshuffled on borrower_id.
    Same rows as `credit_report(account_monthly_features(...), ...)`.
    """
    lagged, pay = statement_and_payment_sides(balances, payments, cfg, since)
    acct = accounts.select(
        "account_id", "borrower_id", "product_type", "opened_at", "account_age_months", "account_status"
    )
    dims = acct.join(borrower_labels(borrowers, bands), "borrower_id", "inner")
    extra = ["province_code", "is_thin_file", "credit_score_risk_label"]
    return report_columns(with_payments_and_accounts(lagged, pay, dims, extra), cfg)


def report_columns(j: DataFrame, cfg: RiskConfig) -> DataFrame:
    """The report's derived columns and column order over features joined to borrower labels."""
    derived = {
        "snapshot_id": surrogate_key("account_id", "snapshot_month"),
        "account_opened_at": F.col("opened_at"),
        "is_high_nsf_risk": F.col("nsf_trailing_3m") >= cfg.high_nsf_threshold,
        "payment_shortfall_cad": payment_shortfall("minimum_payment_cad", "monthly_settled_amount"),
        "estimated_loss_exposure_cad": loss_exposure("statement_balance_cad", "dpd_bucket", cfg),
        "_loaded_at": F.lit(cfg.run_ts).cast("timestamp"),
        "_run_id": F.lit(cfg.run_id),
    }
    return j.select(*[derived.get(c, F.col(c)).alias(c) for c in REPORT_COLUMNS])


def portfolio_risk_summary(report: DataFrame) -> DataFrame:
    """Per month, product and bucket: volumes, roll counts, payment shares, loss and portfolio rates.

    Bucket metrics and the month-and-product totals come out of one pass over
    the report with two grouping sets, then the two small results are joined.
    """
    r = report.where(F.col("product_type").isNotNull())
    keys = ["snapshot_month", "product_type", "dpd_bucket"]
    rows = F.count(F.lit(1))
    agg = r.groupingSets([keys, keys[:2]], *keys).agg(
        F.grouping_id().alias("__gid"),
        F.count_distinct("account_id").alias("account_count"),
        F.sum("statement_balance_cad").cast("decimal(38,2)").alias("total_balance_cad"),
        F.avg(F.col("utilization_rate").cast("double")).alias("avg_utilization_rate"),
        F.count_if(F.col("roll_direction") == "roll_worse").alias("accounts_rolled_worse"),
        F.count_if(F.col("roll_direction") == "roll_better").alias("accounts_rolled_better"),
        F.count_if(F.col("roll_direction") == "stable").alias("accounts_stable"),
        safe_divide(F.count_if("paid_at_least_minimum"), rows).alias("pct_paid_minimum"),
        safe_divide(F.count_if("paid_in_full"), rows).alias("pct_paid_full"),
        safe_divide(F.count_if("made_no_payment"), rows).alias("pct_no_payment"),
        safe_divide(F.sum("monthly_return_count"), rows).alias("avg_nsf_per_account"),
        F.count_if("is_high_nsf_risk").alias("high_nsf_risk_accounts"),
        F.sum("estimated_loss_exposure_cad").cast("decimal(38,2)").alias("total_estimated_loss_cad"),
        F.sum("payment_shortfall_cad").cast("decimal(38,2)").alias("total_payment_shortfall_cad"),
        F.count_if("is_thin_file").alias("thin_file_account_count"),
    )
    buckets = agg.where(F.col("__gid") == 0).drop("__gid")
    totals = agg.where(F.col("__gid") == 1).select(
        "snapshot_month",
        "product_type",
        F.col("account_count").alias("total_accounts"),
        F.col("total_balance_cad").alias("portfolio_total_balance_cad"),
    )
    out = buckets.join(totals, ["snapshot_month", "product_type"], "inner")
    return out.select(
        *keys,
        "account_count",
        "total_balance_cad",
        "avg_utilization_rate",
        "accounts_rolled_worse",
        "accounts_rolled_better",
        "accounts_stable",
        "pct_paid_minimum",
        "pct_paid_full",
        "pct_no_payment",
        "avg_nsf_per_account",
        "high_nsf_risk_accounts",
        "total_estimated_loss_cad",
        "total_payment_shortfall_cad",
        "thin_file_account_count",
        "total_accounts",
        "portfolio_total_balance_cad",
        safe_divide("account_count", "total_accounts").alias("pct_of_portfolio_by_count"),
        safe_divide("total_balance_cad", "portfolio_total_balance_cad").alias("pct_of_portfolio_by_balance"),
        safe_divide("accounts_rolled_worse", "account_count").alias("roll_worse_rate"),
        safe_divide("total_estimated_loss_cad", "total_balance_cad").alias("ecl_rate"),
    ).orderBy(F.col("snapshot_month").desc(), "product_type", "dpd_bucket")


def with_vintage(report: DataFrame, cfg: RiskConfig = RiskConfig()) -> DataFrame:
    """Report rows with opening quarter and months on book, kept for mob 0..max."""
    mob = calendar_month_diff("account_opened_at", "snapshot_month").cast("int")
    return (
        report.withColumn("vintage_quarter", F.trunc("account_opened_at", "quarter"))
        .withColumn("mob", mob)
        .where(F.col("mob").between(0, cfg.vintage_max_mob))
    )


def vintage_curve(report: DataFrame, cfg: RiskConfig = RiskConfig()) -> DataFrame:
    """Charge-off rows, their loss and cohort balance per opening quarter and months on book.

    Each row covers one month on book; nothing accumulates across months, and
    an account charged off in several months counts in each.
    """
    co = F.col("dpd_bucket") == "charge_off"
    loss = F.sum(F.when(co, F.col("estimated_loss_exposure_cad")).otherwise(F.lit(0))).cast("decimal(38,2)")
    balance = F.sum("statement_balance_cad").cast("decimal(38,2)")
    return (
        with_vintage(report, cfg)
        .groupBy("vintage_quarter", "mob")
        .agg(
            F.count_distinct("account_id").alias("accounts_in_cohort"),
            F.count_if(co).alias("charged_off_count"),
            loss.alias("cumulative_loss_cad"),
            balance.alias("cohort_balance_cad"),
        )
        .withColumn("cumulative_co_rate", safe_divide("cumulative_loss_cad", "cohort_balance_cad"))
        .orderBy("vintage_quarter", "mob")
    )


def running_vintage_curve(report: DataFrame, cfg: RiskConfig = RiskConfig()) -> DataFrame:
    """Share of each opening-quarter cohort first reaching charge-off by each month on book.

    Each account is reduced to its first charge-off month on book; a running
    sum over months on book then gives a curve that never falls. Months on
    book run from 0 to the largest seen in the quarter, gaps filled.
    """
    v = with_vintage(report, cfg)
    per_account = v.groupBy("vintage_quarter", "account_id").agg(
        F.min(F.when(F.col("dpd_bucket") == "charge_off", F.col("mob"))).alias("first_co_mob"),
        F.max("mob").alias("max_mob"),
    )
    cohort = per_account.groupBy("vintage_quarter").agg(
        F.count_distinct("account_id").alias("cohort_accounts"),
        F.max("max_mob").alias("max_mob"),
    )
    firsts = (
        per_account.where(F.col("first_co_mob").isNotNull())
        .groupBy("vintage_quarter", F.col("first_co_mob").alias("mob"))
        .agg(F.count_distinct("account_id").alias("new_charge_offs"))
    )
    grid = cohort.select(
        "vintage_quarter",
        "cohort_accounts",
        F.explode(F.sequence(F.lit(0), F.col("max_mob"))).alias("mob"),
    )
    running = Window.partitionBy("vintage_quarter").orderBy("mob").rowsBetween(Window.unboundedPreceding, 0)
    return (
        grid.join(firsts, ["vintage_quarter", "mob"], "left")
        .withColumn(
            "cumulative_charged_off",
            F.sum(F.coalesce(F.col("new_charge_offs"), F.lit(0))).over(running).cast("bigint"),
        )
        .select(
            "vintage_quarter",
            F.col("mob").cast("int").alias("mob"),
            "cohort_accounts",
            "cumulative_charged_off",
            safe_divide("cumulative_charged_off", "cohort_accounts").alias("cumulative_co_rate"),
        )
        .orderBy("vintage_quarter", "mob")
    )


def borrower_exposure_summary(report: DataFrame, cfg: RiskConfig = RiskConfig()) -> DataFrame:
    """Per borrower and month: accounts, balances, limits, worst delinquency and loss exposure."""
    return (
        report.groupBy("borrower_id", "snapshot_month")
        .agg(
            F.count_distinct("account_id").alias("account_count"),
            F.sum("statement_balance_cad").cast("decimal(38,2)").alias("total_balance_cad"),
            F.sum("credit_limit_cad").cast("decimal(38,2)").alias("total_limit_cad"),
            F.max("days_past_due").alias("max_days_past_due"),
            F.sum("estimated_loss_exposure_cad").cast("decimal(38,2)").alias("total_loss_exposure_cad"),
        )
        .select(
            "borrower_id",
            "snapshot_month",
            "account_count",
            "total_balance_cad",
            "total_limit_cad",
            "max_days_past_due",
            dpd_bucket("max_days_past_due", cfg).alias("worst_dpd_bucket"),
            "total_loss_exposure_cad",
        )
    )


def province_delinquency_by_month(report: DataFrame) -> DataFrame:
    """Per month and province: accounts, accounts past due and their share in percent."""
    past_due = ~F.col("dpd_bucket").isin("current", "unknown")
    return (
        report.groupBy("snapshot_month", "province_code", "account_id")
        .agg(F.max(past_due.cast("int")).alias("__past_due"))
        .groupBy("snapshot_month", "province_code")
        .agg(
            F.count(F.lit(1)).alias("account_count"),
            F.sum("__past_due").cast("bigint").alias("past_due_accounts"),
        )
        .withColumn("past_due_rate_pct", rounded_ratio("past_due_accounts", "account_count", 2, 100))
        .orderBy("snapshot_month", "province_code")
    )


def ecl_by_risk_label(report: DataFrame) -> DataFrame:
    """Per month and borrower risk label: accounts, balance, estimated loss and loss rate."""
    return (
        report.groupBy("snapshot_month", "credit_score_risk_label")
        .agg(
            F.count_distinct("account_id").alias("account_count"),
            F.sum("statement_balance_cad").cast("decimal(38,2)").alias("total_balance_cad"),
            F.sum("estimated_loss_exposure_cad").cast("decimal(38,2)").alias("total_loss_cad"),
        )
        .withColumn("ecl_rate", safe_divide("total_loss_cad", "total_balance_cad"))
        .orderBy("snapshot_month", "credit_score_risk_label")
    )
