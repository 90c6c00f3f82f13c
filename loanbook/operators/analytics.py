"""Portfolio analytics beyond the monthly report: roll rates, gaps, arrivals, lookups."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.config import RiskConfig
from loanbook.functions.expressions import DPD_BUCKETS, calendar_month_diff, safe_divide


def roll_rate_matrix(features: DataFrame, by_product: bool = False) -> DataFrame:
    """Bucket-to-bucket transitions per month between consecutive statements, with rates.

    With `by_product` they are split by product type, NULL being a product of
    its own. Transitions are counted first; the per-source totals are then a
    window over that small aggregate.
    """
    group = ["month", *(["product_type"] if by_product else []), "from_bucket"]
    t = (
        features.where(F.col("prev_dpd_bucket").isNotNull())
        .withColumns({"month": F.trunc("snapshot_month", "month"), "from_bucket": F.col("prev_dpd_bucket")})
        .groupBy(*group, F.col("dpd_bucket").alias("to_bucket"))
        .agg(F.count(F.lit(1)).alias("transitions"))
    )
    return (
        t.withColumn("from_total", F.sum("transitions").over(Window.partitionBy(*group)).cast("bigint"))
        .withColumn("transition_rate", safe_divide("transitions", "from_total"))
        .orderBy(*group, "to_bucket")
    )


def roll_rate_forecast(features: DataFrame, steps: int = 12) -> DataFrame:
    """Project the latest bucket mix forward by the pooled bucket-to-bucket roll rates.

    Spark reduces the whole feature table to two tiny aggregates: the 7 x 7
    transition counts (the bucket domain is fixed) and the latest month's
    per-bucket account counts. The Markov steps run on those few numbers.
    """
    spark = features.sparkSession
    idx = {b: i for i, b in enumerate(DPD_BUCKETS)}
    counts = (
        features.where(F.col("prev_dpd_bucket").isNotNull())
        .groupBy("prev_dpd_bucket", "dpd_bucket")
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    )
    k = len(DPD_BUCKETS)
    m = np.zeros((k, k))
    for row in counts:
        m[idx[row["prev_dpd_bucket"]], idx[row["dpd_bucket"]]] += row["n"]
    totals = m.sum(axis=1)
    p = np.eye(k)
    seen = totals > 0
    p[seen] = m[seen] / totals[seen, None]

    latest = features.agg(F.max(F.trunc("snapshot_month", "month"))).scalar()
    last_rows = (
        features.where(F.trunc("snapshot_month", "month") == latest)
        .groupBy("account_id")
        .agg(F.max(F.struct("snapshot_month", "balance_id", "dpd_bucket")).alias("r"))
        .groupBy(F.col("r.dpd_bucket").alias("dpd_bucket"))
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    )
    d = np.zeros(k)
    for row in last_rows:
        d[idx[row["dpd_bucket"]]] += row["n"]
    out = []
    for step in range(steps + 1):
        out.extend((step, b, float(d[i])) for b, i in idx.items())
        d = d @ p
    schema = T.StructType(
        [
            T.StructField("step", T.IntegerType()),
            T.StructField("dpd_bucket", T.StringType()),
            T.StructField("projected_accounts", T.DoubleType()),
        ]
    )
    return spark.createDataFrame(out, schema)


def calendar_trailing_nsf(features: DataFrame, payments: DataFrame, cfg: RiskConfig = RiskConfig()) -> DataFrame:
    """NSF returns in the statement's calendar month and the two before it, beside the
    payment-month count of the report.

    Each account-month NSF count is spread to the three statement months whose
    window contains it, summed, and joined to the statements on
    (account_id, month): an equi-join instead of a range join.
    """
    nsf = (
        payments.where(F.col("is_nsf_return") & F.col("account_id").isNotNull() & F.col("payment_month").isNotNull())
        .groupBy("account_id", "payment_month")
        .agg(F.count(F.lit(1)).alias("nsf_count"))
    )
    spread = calendar_nsf_counts(nsf).select(
        "account_id", F.col("payment_month").alias("__month"), F.col("nsf_3m").alias("nsf_calendar_3m")
    )
    f = features.select(
        "balance_id", "account_id", "snapshot_month", "nsf_trailing_3m", F.trunc("snapshot_month", "month").alias("__month")
    )
    return f.join(spread, ["account_id", "__month"], "left").select(
        "balance_id",
        "account_id",
        "snapshot_month",
        F.coalesce("nsf_calendar_3m", F.lit(0)).cast("bigint").alias("nsf_calendar_3m"),
        "nsf_trailing_3m",
        (F.coalesce("nsf_calendar_3m", F.lit(0)) >= cfg.high_nsf_threshold).alias("is_high_nsf_risk_calendar"),
        (F.col("nsf_trailing_3m") >= cfg.high_nsf_threshold).alias("is_high_nsf_risk"),
    )


def calendar_nsf_counts(nsf_counts: DataFrame, months: int = 3) -> DataFrame:
    """NSF returns over each calendar month and the months before it, per account.

    Input: (account_id, payment_month, nsf_count). Each count is spread to the
    `months` months whose window contains it and summed: a bounded explode
    and an aggregate in place of a range join.
    """
    offsets = F.array(*[F.lit(k) for k in range(months)])
    return (
        nsf_counts.select("account_id", "nsf_count", F.explode(offsets).alias("__k"), "payment_month")
        .select("account_id", "nsf_count", F.add_months("payment_month", F.col("__k")).alias("payment_month"))
        .groupBy("account_id", "payment_month")
        .agg(F.sum("nsf_count").cast("bigint").alias("nsf_3m"))
    )


def duplicate_statement_months(balances: DataFrame) -> DataFrame:
    """Account-months holding more than one statement, with what differs between them.

    Duplicated account-months are found first with a plain count; the
    distinct counts then run only over the statements of those months.
    """
    b = balances.withColumn("statement_month", F.trunc("snapshot_month", "month"))
    keys = ["account_id", "statement_month"]
    dups = b.groupBy(*keys).agg(F.count(F.lit(1)).alias("statement_rows")).where(F.col("statement_rows") >= 2)
    subset = b.join(dups.select(*keys), keys, "left_semi")
    detail = subset.groupBy(*keys).agg(
        F.count_distinct("balance_id").alias("distinct_balance_ids"),
        F.count_distinct("snapshot_month").alias("distinct_dates"),
        F.count_distinct("statement_balance_cad").alias("distinct_balances"),
    )
    return dups.join(detail, keys, "inner").select(
        *keys, "statement_rows", "distinct_balance_ids", "distinct_dates", "distinct_balances"
    )


def account_latest_position(accounts: DataFrame, balances: DataFrame) -> DataFrame:
    """Each account's latest statement beside its account record.

    Latest = greatest snapshot_month, then balance_id. Conflicting account
    rows resolve to the greatest value in byte order, NULL lowest.
    """
    a = (
        accounts.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.max("product_type").alias("product_type"), F.max("account_status").alias("account_status"))
    )
    latest = F.struct(
        "snapshot_month", "balance_id", "statement_balance_cad", "utilization_rate", "days_past_due", "dpd_bucket"
    )
    b = balances.groupBy("account_id").agg(F.max(latest).alias("r"), F.count(F.lit(1)).alias("statement_count"))
    return a.join(b, "account_id", "left").select(
        "account_id",
        "product_type",
        "account_status",
        F.col("r.snapshot_month").alias("last_snapshot_month"),
        F.col("r.statement_balance_cad").alias("statement_balance_cad"),
        F.col("r.utilization_rate").alias("utilization_rate"),
        F.col("r.days_past_due").alias("days_past_due"),
        F.col("r.dpd_bucket").alias("dpd_bucket"),
        F.coalesce("statement_count", F.lit(0)).cast("bigint").alias("statement_count"),
    )


def statement_month_gaps(balances: DataFrame) -> DataFrame:
    """Months with no statement strictly between each account's first and last statement month."""
    months = balances.select("account_id", F.trunc("snapshot_month", "month").alias("m")).distinct()
    w = Window.partitionBy("account_id").orderBy("m")
    pairs = months.select("account_id", "m", F.lag("m").over(w).alias("prev")).where(
        F.col("prev").isNotNull() & (F.add_months("prev", 1) < F.col("m"))
    )
    missing = pairs.select(
        "account_id",
        "prev",
        F.explode(F.sequence(F.add_months("prev", 1), F.add_months("m", -1), F.expr("interval 1 month"))).alias(
            "missing_month"
        ),
    )
    return missing.select(
        "account_id",
        "missing_month",
        calendar_month_diff("prev", "missing_month").cast("int").alias("months_since_previous"),
    )


def unmatched_payment_months(rollup: DataFrame, balances: DataFrame, accounts: DataFrame) -> DataFrame:
    """Payment roll-up rows whose account and month match no statement month."""
    r = rollup.where(F.col("account_id").isNotNull() & F.col("payment_month").isNotNull())
    stmt = balances.select("account_id", F.trunc("snapshot_month", "month").alias("payment_month"))
    unmatched = r.join(stmt, ["account_id", "payment_month"], "left_anti")
    known = accounts.select("account_id").where(F.col("account_id").isNotNull()).distinct().withColumn("__k", F.lit(True))
    return unmatched.join(known, "account_id", "left").select(
        "account_id",
        "payment_month",
        "settled_amount",
        "total_payment_attempts",
        F.coalesce("__k", F.lit(False)).alias("account_known"),
    )


def late_payment_arrivals(raw_payments: DataFrame, cfg: RiskConfig = RiskConfig()) -> DataFrame:
    """Per payment month: rows, rows arriving two or more months late, rows beyond the
    restatement horizon, and the longest delay in days."""
    p = raw_payments.where(F.col("payment_id").isNotNull() & F.col("payment_date").isNotNull())
    month = F.trunc("payment_date", "month")
    arrival = F.to_date("received_at")
    horizon = cfg.restatement_months + 2
    return (
        p.groupBy(month.alias("payment_month"))
        .agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if(arrival >= F.add_months(month, 2)).alias("late_rows"),
            F.count_if(arrival >= F.add_months(month, horizon)).alias("beyond_horizon_rows"),
            F.max(F.datediff(arrival, F.col("payment_date"))).cast("int").alias("max_delay_days"),
        )
        .orderBy("payment_month")
    )


def payment_return_rates(payments: DataFrame) -> DataFrame:
    """Per payment month and method: attempts, returned payments and the return rate."""
    return (
        payments.where(F.col("payment_month").isNotNull())
        .groupBy("payment_month", "payment_method")
        .agg(F.count(F.lit(1)).alias("attempts"), F.count_if("is_returned").alias("returned"))
        .withColumn("return_rate", safe_divide("returned", "attempts"))
        .orderBy("payment_month", "payment_method")
    )


def latest_payment_versions(payments: DataFrame) -> DataFrame:
    """One row per payment id: the version received last.

    Ties in received_at resolve to the greatest status, then account id, in
    byte order with NULL lowest. A max over a struct is a plain aggregate, so
    it combines map-side and works the same over any batch split.
    """
    cols = [c for c in payments.columns if c not in ("payment_id", "received_at", "payment_status", "account_id")]
    order = F.struct("received_at", "payment_status", "account_id", *cols)
    return (
        payments.where(F.col("payment_id").isNotNull())
        .groupBy("payment_id")
        .agg(F.max(order).alias("v"))
        .select("payment_id", "v.*")
    )


def credit_band_score_check(extracts: DataFrame, scores: DataFrame, bands: DataFrame) -> DataFrame:
    """Each delivered credit band beside the band that the borrower's latest score falls in.

    The score is the last one drawn up to the extract, the higher of two drawn
    at once. Outcomes: no_score, no_band (no range holds the score), agrees,
    differs.
    """
    delivered = extracts.select("extract_ts", "borrower_id", F.lower("credit_score_band").alias("delivered_band")).distinct()
    drawn = F.struct("scored_at", "credit_score")
    points = delivered.select("extract_ts", "borrower_id").distinct()
    known = scores.where(F.col("credit_score").isNotNull() & F.col("scored_at").isNotNull()).distinct()
    latest = (
        points.join(known, "borrower_id")
        .where(F.col("scored_at") <= F.col("extract_ts"))
        .groupBy("extract_ts", "borrower_id")
        .agg(F.max(drawn).alias("latest"))
        .select("extract_ts", "borrower_id", "latest.credit_score", "latest.scored_at")
    )
    ranges = bands.select("band_id", "band_name", "min_score", "max_score")
    found = latest.select("credit_score").distinct().join(ranges, F.col("credit_score").between(F.col("min_score"), F.col("max_score")))
    score_bands = found.groupBy("credit_score").agg(F.min_by("band_name", "band_id").alias("score_band"))
    outcome = (
        F.when(F.col("credit_score").isNull(), "no_score")
        .when(F.col("score_band").isNull(), "no_band")
        .when(F.col("delivered_band") == F.col("score_band"), "agrees")
        .otherwise("differs")
    )
    return (
        delivered.join(latest, ["extract_ts", "borrower_id"], "left")
        .join(score_bands, "credit_score", "left")
        .select("extract_ts", "borrower_id", "delivered_band", "credit_score", "scored_at", "score_band", outcome.alias("outcome"))
    )
