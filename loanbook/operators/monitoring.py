"""Dashboard datasets: portfolio by month, delinquency and NSF trends, KPIs, provinces.

Distinct-account counts per band are computed by first reducing to one row
per month and account (with map-side partial aggregation), then summing
flags, instead of several COUNT(DISTINCT) that would make Spark expand every
input row once per distinct expression.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.config import RiskConfig
from loanbook.functions.expressions import rounded_ratio

# Trend columns and the staged buckets each one counts.
TREND_BANDS = {
    "current_count": ("current",),
    "dpd_30_count": ("dpd_1_30",),
    "dpd_60_count": ("dpd_31_60",),
    "dpd_90_count": ("dpd_61_90",),
    "serious_delinq_count": ("dpd_91_180", "charge_off"),
}

# Display labels of the latest-month distribution, in chart order.
DISTRIBUTION_LABELS = {
    "Current": "current_count",
    "DPD 1-30": "dpd_30_count",
    "DPD 31-60": "dpd_60_count",
    "DPD 61-90": "dpd_90_count",
    "90+ / C-O": "serious_delinq_count",
}

TREND_COLUMNS = ["month", *TREND_BANDS, "total_accounts", "delinquency_rate_pct"]


def month_text(c: Column | str) -> Column:
    return F.date_format(F.col(c) if isinstance(c, str) else c, "yyyy-MM")


def portfolio_by_month(balances: DataFrame, accounts: DataFrame, cfg: RiskConfig = RiskConfig()) -> DataFrame:
    """Per month (yyyy-MM), product and bucket since the dashboard start date.

    Loss is 85% of the charge-off balances, rounded after summing.
    """
    b = balances.where(F.col("snapshot_month") >= F.lit(cfg.portfolio_dashboard_since))
    j = b.join(accounts.select("account_id", "product_type"), "account_id", "inner")
    lgd = F.lit(Decimal(cfg.loss_given_charge_off))
    co_loss = F.when(F.col("dpd_bucket") == "charge_off", F.col("statement_balance_cad") * lgd).otherwise(F.lit(0))
    return (
        j.groupBy(F.trunc("snapshot_month", "month").alias("month"), "product_type", "dpd_bucket")
        .agg(
            F.count_distinct("account_id").alias("account_count"),
            F.round(F.sum("statement_balance_cad"), 2).cast("decimal(38,2)").alias("total_balance_cad"),
            F.sum("utilization_rate").alias("__util_sum"),
            F.count("utilization_rate").alias("__util_n"),
            F.count_if("made_no_payment").alias("no_payment_count"),
            F.count_if("paid_in_full").alias("paid_full_count"),
            F.round(F.sum(co_loss), 2).cast("decimal(38,2)").alias("estimated_loss_cad"),
        )
        .select(
            month_text("month").alias("month"),
            "product_type",
            "dpd_bucket",
            "account_count",
            "total_balance_cad",
            rounded_ratio("__util_sum", "__util_n", 1, 100, default=None).alias("avg_utilization_pct"),
            "no_payment_count",
            "paid_full_count",
            F.coalesce("estimated_loss_cad", F.lit(0).cast("decimal(38,2)")).alias("estimated_loss_cad"),
        )
        .orderBy("month", "product_type", "dpd_bucket")
    )


def delinquency_trend(balances: DataFrame, cfg: RiskConfig = RiskConfig()) -> DataFrame:
    """Per month since the trend start: distinct accounts per band and the % not current.

    'unknown' statements count in the total and the rate but in no band; an
    account with two statements in a month may count in two bands.
    """
    b = balances.where(F.col("snapshot_month") >= F.lit(cfg.trend_dashboard_since))
    bucket = F.col("dpd_bucket")
    flags = [F.max(bucket.isin(*labels).cast("int")).alias(name) for name, labels in TREND_BANDS.items()]
    per_account = b.groupBy(F.trunc("snapshot_month", "month").alias("month"), "account_id").agg(
        *flags, F.max((bucket != "current").cast("int")).alias("__not_current")
    )
    sums = [F.sum(name).cast("bigint").alias(name) for name in TREND_BANDS]
    return (
        per_account.groupBy("month")
        .agg(*sums, F.count(F.lit(1)).alias("total_accounts"), F.sum("__not_current").alias("__nc"))
        .withColumn("month", month_text("month"))
        .withColumn("delinquency_rate_pct", rounded_ratio("__nc", "total_accounts", 2, 100))
        .select(*TREND_COLUMNS)
        .orderBy("month")
    )


def approx_delinquency_trend(balances: DataFrame, cfg: RiskConfig = RiskConfig(), lg_k: int = 14) -> DataFrame:
    """The delinquency trend with sketch-based distinct counts: one pass, one small shuffle.

    Each count is an Apache DataSketches HLL sketch (2^lg_k buckets, about
    0.8% relative standard error at lg_k=14). Sketches hold exact coupon
    lists while a count is small and are mergeable binary values, so partial
    sketches combine map-side instead of shuffling one row per account and
    month, and stored sketches could be unioned across refreshes.
    """
    b = balances.where(F.col("snapshot_month") >= F.lit(cfg.trend_dashboard_since))
    bucket = F.col("dpd_bucket")
    acct = F.col("account_id")

    def distinct(c: Column) -> Column:
        return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)), F.lit(0)).cast("bigint")

    counts = [distinct(F.when(bucket.isin(*labels), acct)).alias(name) for name, labels in TREND_BANDS.items()]
    return (
        b.groupBy(month_text("snapshot_month").alias("month"))
        .agg(*counts, distinct(acct).alias("total_accounts"), distinct(F.when(bucket != "current", acct)).alias("__nc"))
        .withColumn("delinquency_rate_pct", rounded_ratio("__nc", "total_accounts", 2, 100))
        .select(*TREND_COLUMNS)
        .orderBy("month")
    )


def portfolio_kpis(accounts: DataFrame, balances: DataFrame) -> DataFrame:
    """One row of headline figures over all account rows and their statement averages.

    The portfolio balance is the sum of each account's lifetime mean balance.
    Charged-off accounts count in the delinquency rate but not among
    delinquent accounts. Repeated account rows count each time.
    """
    per_account = balances.groupBy("account_id").agg(
        F.avg("statement_balance_cad").alias("__mean_balance"),
        F.avg("utilization_rate").alias("__mean_util"),
    )
    a = accounts.join(per_account, "account_id", "left")
    status = F.col("account_status")
    rows = F.count(F.lit(1))
    return a.agg(
        F.count_distinct("account_id").alias("total_accounts"),
        F.count_distinct("borrower_id").alias("total_borrowers"),
        F.round(F.sum("__mean_balance"), 2).cast("double").alias("total_portfolio_balance"),
        rounded_ratio(F.sum("__mean_util"), F.count("__mean_util"), 1, 100, default=None).alias("avg_utilization_pct"),
        rounded_ratio(F.count_if("is_delinquent"), rows, 2, 100).alias("delinquency_rate_pct"),
        rounded_ratio(F.count_if("is_charged_off"), rows, 2, 100).alias("charge_off_rate_pct"),
        F.count_if(status == "current").alias("current_accounts"),
        F.count_if(status.like("delinquent%")).alias("delinquent_accounts"),
        F.count_if(status == "charged_off").alias("charged_off_accounts"),
    )


def nsf_trend(payments: DataFrame, cfg: RiskConfig = RiskConfig()) -> DataFrame:
    """Per payment month since the trend start: attempts, NSF returns and their % of all attempts."""
    since = F.lit(cfg.trend_dashboard_since)
    # the date's own bound follows from the month's, and reaches the scan
    p = payments.where((F.col("payment_month") >= since) & (F.col("payment_date") >= since))
    return (
        p.groupBy("payment_month")
        .agg(F.count(F.lit(1)).alias("total_payments"), F.count_if("is_nsf_return").alias("nsf_count"))
        .select(month_text("payment_month").alias("month"), "total_payments", "nsf_count")
        .withColumn("nsf_rate_pct", rounded_ratio("nsf_count", "total_payments", 3, 100))
        .orderBy("month")
    )


def province_breakdown(accounts: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Per borrower province: distinct accounts and % of joined rows delinquent."""
    j = accounts.select("account_id", "borrower_id", "is_delinquent").join(
        borrowers.select("borrower_id", "province_code"), "borrower_id", "inner"
    )
    return (
        j.groupBy("province_code")
        .agg(
            F.count_distinct("account_id").alias("account_count"),
            rounded_ratio(F.count_if("is_delinquent"), F.count(F.lit(1)), 2, 100).alias("delinquency_rate_pct"),
        )
        .orderBy(F.col("account_count").desc(), F.col("province_code").asc_nulls_last())
    )


def latest_dpd_distribution(trend: DataFrame) -> DataFrame:
    """The latest month's five band counts, each also as % of the largest band."""
    latest = trend.orderBy(F.col("month").desc()).limit(1)
    largest = F.greatest(*[F.col(c) for c in DISTRIBUTION_LABELS.values()])
    pairs = ", ".join(f"'{label}', {col}" for label, col in DISTRIBUTION_LABELS.items())
    return latest.withColumn("__max", largest).select(
        "month", "__max", F.expr(f"stack({len(DISTRIBUTION_LABELS)}, {pairs}) as (label, account_count)")
    ).select(
        "label",
        "month",
        F.col("account_count").cast("bigint").alias("account_count"),
        rounded_ratio("account_count", "__max", 1, 100).alias("pct_of_max"),
    )


def province_risk_tiers(breakdown: DataFrame, cfg: RiskConfig = RiskConfig()) -> DataFrame:
    """Red, amber or green per province by delinquency rate, and the rate as % of the worst."""
    worst = breakdown.agg(F.max("delinquency_rate_pct")).scalar()
    rate = F.col("delinquency_rate_pct")
    tier = F.when(rate >= cfg.province_red_pct, "red").when(rate >= cfg.province_amber_pct, "amber").otherwise("green")
    return breakdown.select(
        "province_code",
        "delinquency_rate_pct",
        tier.alias("tier"),
        rounded_ratio(rate, worst, 1, 100).alias("pct_of_max"),
    )


def last_periods(trend: DataFrame, n: int = 12) -> DataFrame:
    """The `n` latest rows of a monthly trend, oldest first, numbered 1..n.

    The top-n is taken first, so the numbering window runs over at most n rows.
    """
    kept = trend.orderBy(F.col("month").desc()).limit(n)
    return kept.withColumn("position", F.row_number().over(Window.orderBy("month")).cast("int"))


def recent_trend_periods(delinquency: DataFrame, nsf: DataFrame, n: int = 12) -> DataFrame:
    """The latest `n` months of the delinquency and NSF trends as one chart series table."""
    d = last_periods(delinquency, n).select(
        F.lit("delinquency").alias("series"),
        "month",
        "position",
        F.col("delinquency_rate_pct").alias("rate_pct"),
        F.col("total_accounts").alias("headline_count"),
    )
    s = last_periods(nsf, n).select(
        F.lit("nsf").alias("series"),
        "month",
        "position",
        F.col("nsf_rate_pct").alias("rate_pct"),
        F.col("nsf_count").alias("headline_count"),
    )
    return d.unionByName(s)


def dashboard_document(
    kpis: DataFrame, trend: DataFrame, portfolio: DataFrame, nsf: DataFrame, provinces: DataFrame
) -> DataFrame:
    """One-row JSON document holding the five dashboard datasets.

    Each dataset is a small aggregate (one row per month, product and bucket
    at most), packed into an ordered array of structs.
    """

    def packed(df: DataFrame, name: str, order: list[str]) -> DataFrame:
        s = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in df.columns if c not in order])
        return df.agg(F.array_sort(F.collect_list(s)).alias(name))

    parts = [
        kpis.select(F.struct(*kpis.columns).alias("kpis")),
        packed(trend, "delinquency_trend", ["month"]),
        packed(portfolio, "portfolio_summary", ["month", "product_type", "dpd_bucket"]),
        packed(nsf, "nsf_trend", ["month"]),
        packed(provinces, "province_breakdown", ["province_code"]),
    ]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    names = [p.columns[0] for p in parts]
    doc = stacked.agg(*[F.first(n, ignorenulls=True).alias(n) for n in names])
    return doc.select(F.to_json(F.struct(*names), {"ignoreNullFields": "false"}).alias("document"))
