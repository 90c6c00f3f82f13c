"""Per-statement risk features.

Plan shape: payments are pre-aggregated to one row per account and payment
month (map-side partial aggregation, so an account carrying a large share
of all payments collapses to one row per month before any shuffle), then a
trailing window runs over that small roll-up. Statements get their lags from
one window keyed on `account_id`. Both sides end up hash-partitioned on
`account_id`, which the following joins reuse.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.config import RiskConfig

FEATURE_COLUMNS = [
    "balance_id",
    "account_id",
    "borrower_id",
    "snapshot_month",
    "snapshot_month_key",
    "product_type",
    "opened_at",
    "account_age_months",
    "account_status",
    "statement_balance_cad",
    "credit_limit_cad",
    "utilization_rate",
    "minimum_payment_cad",
    "days_past_due",
    "dpd_bucket",
    "prev_dpd_bucket",
    "prev_days_past_due",
    "roll_direction",
    "paid_at_least_minimum",
    "paid_in_full",
    "made_no_payment",
    "monthly_settled_amount",
    "monthly_return_count",
    "nsf_trailing_3m",
    "utilization_delta_mom",
]


def payment_totals(payments: DataFrame) -> DataFrame:
    """Per account and payment month: settled amount, returned and NSF counts, attempts.

    A plain aggregate, so it runs map-side first and also works as streaming state.
    """
    return payments.groupBy("account_id", "payment_month").agg(
        F.sum(F.when(F.col("is_settled"), F.col("payment_amount_cad")).otherwise(F.lit(0)))
        .cast("decimal(38,2)")
        .alias("settled_amount"),
        F.count_if(F.col("is_returned")).alias("return_count"),
        F.count_if(F.col("is_nsf_return")).alias("nsf_count"),
        F.count(F.lit(1)).alias("total_payment_attempts"),
    )


def trailing_nsf(totals: DataFrame, cfg: RiskConfig = RiskConfig()) -> DataFrame:
    """Add the NSF count over this and the account's two previous payment months.

    Months without payments are skipped, as rows are counted, not calendar
    months. A NULL month is kept apart from the ordered months and trails only
    itself: it sorts after them, so no frame reaches it, and its own count is
    used as is. The window is keyed on account_id alone, so the join to the
    statements can reuse its partitioning.
    """
    trailing = (
        Window.partitionBy("account_id")
        .orderBy(F.col("payment_month").asc_nulls_last())
        .rowsBetween(-(cfg.trailing_nsf_rows - 1), Window.currentRow)
    )
    running = F.sum("nsf_count").over(trailing)
    value = F.when(F.col("payment_month").isNull(), F.col("nsf_count")).otherwise(running)
    return totals.withColumn("nsf_trailing_3m", value.cast("bigint"))


def monthly_payments(payments: DataFrame, cfg: RiskConfig = RiskConfig()) -> DataFrame:
    """The monthly payment roll-up of staged payments with the trailing NSF count."""
    return trailing_nsf(payment_totals(payments), cfg)


# Statement order: month, then balance id; the remaining columns only break
# ties between rows that share both (a re-sent id with different content),
# so that lags never depend on how rows happen to be partitioned.
STATEMENT_ORDER = [
    "snapshot_month",
    "balance_id",
    "statement_balance_cad",
    "credit_limit_cad",
    "utilization_rate",
    "minimum_payment_cad",
    "amount_paid_cad",
    "days_past_due",
]
LAG_SOURCES = [*STATEMENT_ORDER, "dpd_bucket"]


def with_context_rows(balances: DataFrame, since: dt.date) -> DataFrame:
    """Statements dated on or after `since`, plus each account's last earlier statement.

    The earlier statement is found with a max over a struct, an aggregate that
    combines map-side, so only one row per account and partition is shuffled
    instead of the account's whole history. It is flagged `__context` and only
    feeds the lags of the first kept statement.
    """
    recent = balances.where(F.col("snapshot_month") >= F.lit(since)).withColumn("__context", F.lit(False))
    prior = (
        balances.where(F.col("snapshot_month") < F.lit(since))
        .groupBy("account_id")
        .agg(F.max(F.struct(*LAG_SOURCES)).alias("__p"))
        .select("account_id", *[F.col(f"__p.{c}").alias(c) for c in LAG_SOURCES], F.lit(True).alias("__context"))
    )
    return recent.unionByName(prior, allowMissingColumns=True)


def statement_lags(balances: DataFrame, since: dt.date | None = None) -> DataFrame:
    """Previous-statement delinquency, roll direction and utilization change.

    The previous statement is the previous row in (snapshot_month, balance_id)
    order, however many months back. Roll direction compares days past due,
    not buckets; the first statement is 'new_account'. With `since`, only
    statements from that date on are returned, their lags still reaching back
    into the account's earlier history.
    """
    if since is not None:
        lagged = statement_lags(with_context_rows(balances, since))
        return lagged.where(~F.col("__context")).drop("__context")
    w = Window.partitionBy("account_id").orderBy(*[F.col(c).asc_nulls_first() for c in STATEMENT_ORDER])
    prev_id = F.lag("balance_id").over(w)
    prev_dpd = F.lag("days_past_due").over(w)
    prev_util = F.lag("utilization_rate").over(w)
    dpd = F.col("days_past_due")
    roll = (
        F.when(prev_id.isNull(), F.lit("new_account"))
        .when(dpd > F.coalesce(prev_dpd, F.lit(0)), "roll_worse")
        .when(dpd < F.coalesce(prev_dpd, F.lit(0)), "roll_better")
        .otherwise("stable")
    )
    util = F.col("utilization_rate")
    return balances.select(
        "*",
        F.lag("dpd_bucket").over(w).alias("prev_dpd_bucket"),
        prev_dpd.alias("prev_days_past_due"),
        roll.alias("roll_direction"),
        (util - F.coalesce(prev_util, util)).cast("decimal(7,4)").alias("utilization_delta_mom"),
    )


def statement_and_payment_sides(
    balances: DataFrame, payments: DataFrame, cfg: RiskConfig, since: dt.date | None
) -> tuple[DataFrame, DataFrame]:
    """Lagged statements and the per-month payment roll-up, both keyed for the month join."""
    lagged = statement_lags(balances, since).withColumn("__month", F.trunc("snapshot_month", "month"))
    pay = monthly_payments(payments, cfg).where(F.col("payment_month").isNotNull())
    if since is not None:
        pay = pay.where(F.col("payment_month") >= F.trunc(F.lit(since), "month"))
    pay = pay.select(
        "account_id",
        F.col("payment_month").alias("__month"),
        "settled_amount",
        "return_count",
        "nsf_trailing_3m",
    )
    return lagged, pay


def account_monthly_features(
    balances: DataFrame,
    payments: DataFrame,
    accounts: DataFrame,
    cfg: RiskConfig = RiskConfig(),
    since: dt.date | None = None,
) -> DataFrame:
    """One feature row per staged statement with a matching staged account.

    Inputs are the staged statements, payments and accounts. Orphan statements
    drop; an account id repeated in the account feed repeats its statements.
    With `since`, only statements dated from then on are produced, with lags
    and trailing counts still computed over each account's whole history.
    """
    lagged, pay = statement_and_payment_sides(balances, payments, cfg, since)
    acct = accounts.select(
        "account_id", "borrower_id", "product_type", "opened_at", "account_age_months", "account_status"
    )
    return with_payments_and_accounts(lagged, pay, acct)


def with_payments_and_accounts(lagged: DataFrame, pay: DataFrame, acct: DataFrame, extra: list[str] = ()) -> DataFrame:
    """Join lagged statements to their month's payments and to the account dimension.

    Both fact inputs arrive hash-partitioned on account_id from their windows;
    the joins on (account_id, month) and account_id reuse that partitioning,
    so only the account dimension is shuffled here.
    """
    joined = lagged.join(pay, ["account_id", "__month"], "left").join(acct, "account_id", "inner")
    derived = {
        "monthly_settled_amount": F.coalesce(F.col("settled_amount"), F.lit(0)).cast("decimal(38,2)"),
        "monthly_return_count": F.coalesce(F.col("return_count"), F.lit(0)).cast("bigint"),
        "nsf_trailing_3m": F.coalesce(F.col("nsf_trailing_3m"), F.lit(0)).cast("bigint"),
    }
    return joined.select(*[derived.get(c, F.col(c)).alias(c) for c in FEATURE_COLUMNS], *extra)
