"""Staging: type, normalise and flag each raw feed.

Staging drops only rows that miss a key the later joins need; repeated rows,
corrections and unknown codes stay so that the quality checks can see them.
Codes are re-cased but never trimmed. Every staged table carries
`_loaded_at`, the run time of the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.config import RiskConfig
from loanbook.functions.expressions import (
    DELINQUENT_STATUSES,
    calendar_month_diff,
    delinquency_tier,
    dpd_bucket,
    money,
    to_decimal,
)


def _run_ts(cfg: RiskConfig) -> Column:
    return F.lit(cfg.run_ts).cast("timestamp").alias("_loaded_at")


def thin_file_flags(onboarded_at: Column, cfg: RiskConfig) -> tuple[Column, Column]:
    """Days from onboarding to as_of, and the thin-file flag (< 90 days; NULL date is false)."""
    days = F.datediff(F.lit(cfg.as_of), onboarded_at).cast("bigint")
    thin = F.coalesce(days < cfg.thin_file_days, F.lit(False))
    return days.alias("days_since_onboarding"), thin.alias("is_thin_file")


def clean_borrowers(raw: DataFrame, cfg: RiskConfig = RiskConfig()) -> DataFrame:
    """Borrowers with an id; province upper-cased, band lower-cased, thin-file flagged."""
    days, thin = thin_file_flags(F.col("onboarded_at").cast("date"), cfg)
    return raw.where(F.col("borrower_id").isNotNull()).select(
        F.col("borrower_id").cast("string").alias("borrower_id"),
        F.upper("province_code").alias("province_code"),
        F.col("onboarded_at").cast("date").alias("onboarded_at"),
        F.lower("credit_score_band").alias("credit_score_band"),
        F.col("is_active").cast("boolean").alias("is_active"),
        days,
        thin,
        _run_ts(cfg),
    )


def clean_accounts(raw: DataFrame, cfg: RiskConfig = RiskConfig()) -> DataFrame:
    """Accounts with account and borrower ids; typed, aged and tiered.

    `closed_at` arrives as text where '' means open. Account age counts the
    calendar-month boundaries from opening to closing, or to as_of while open.
    """
    status = F.lower("account_status")
    closed = F.nullif(F.col("closed_at").cast("string"), F.lit("")).cast("date")
    opened = F.col("opened_at").cast("date")
    age_end = F.coalesce(closed, F.lit(cfg.as_of))
    return raw.where(F.col("account_id").isNotNull() & F.col("borrower_id").isNotNull()).select(
        F.col("account_id"),
        F.col("borrower_id"),
        F.upper("product_type").alias("product_type"),
        opened.alias("opened_at"),
        closed.alias("closed_at"),
        money("credit_limit_cad").alias("credit_limit_cad"),
        status.alias("account_status"),
        F.col("cycle_due_day").cast("int").alias("cycle_due_day"),
        calendar_month_diff(opened, age_end).cast("bigint").alias("account_age_months"),
        delinquency_tier(status).alias("delinquency_bucket"),
        status.isin(*DELINQUENT_STATUSES).alias("is_delinquent"),
        (status == "charged_off").alias("is_charged_off"),
        _run_ts(cfg),
    )


def payment_behaviour_flags(paid: Column, minimum: Column, balance: Column) -> list[Column]:
    """Paid at least the minimum, paid in full, made no payment; NULL operands give NULL."""
    return [
        (paid >= minimum).alias("paid_at_least_minimum"),
        (paid >= balance).alias("paid_in_full"),
        (paid == 0).alias("made_no_payment"),
    ]


def clean_balances(
    raw: DataFrame, cfg: RiskConfig = RiskConfig(), keep_received_at: bool = False
) -> DataFrame:
    """Statements with balance id, account id and month; money typed, flagged and bucketed."""
    paid = money("amount_paid_cad")
    balance = money("statement_balance_cad")
    minimum = money("minimum_payment_cad")
    month = F.col("snapshot_month").cast("date")
    dpd = F.col("days_past_due").cast("int")
    keep = (
        F.col("balance_id").isNotNull()
        & F.col("account_id").isNotNull()
        & F.col("snapshot_month").isNotNull()
    )
    return raw.where(keep).select(
        F.col("balance_id"),
        F.col("account_id"),
        month.alias("snapshot_month"),
        balance.alias("statement_balance_cad"),
        money("credit_limit_cad").alias("credit_limit_cad"),
        to_decimal("utilization_rate", 6, 4).alias("utilization_rate"),
        minimum.alias("minimum_payment_cad"),
        paid.alias("amount_paid_cad"),
        dpd.alias("days_past_due"),
        *payment_behaviour_flags(paid, minimum, balance),
        dpd_bucket(dpd, cfg).alias("dpd_bucket"),
        (F.year(month) * 100 + F.month(month)).cast("int").alias("snapshot_month_key"),
        F.col("received_at") if keep_received_at else _run_ts(cfg),
    )


def payment_status_flags(status: Column, method: Column) -> list[Column]:
    """Settled, returned, pending; an NSF return is a returned EFT payment."""
    returned = status == "returned"
    return [
        (status == "settled").alias("is_settled"),
        returned.alias("is_returned"),
        (status == "pending").alias("is_pending"),
        (returned & (method == "eft")).alias("is_nsf_return"),
    ]


def clean_payments(
    raw: DataFrame, cfg: RiskConfig = RiskConfig(), keep_received_at: bool = False
) -> DataFrame:
    """Payment attempts with a payment id; methods and statuses lower-cased and flagged."""
    method = F.lower("payment_method")
    status = F.lower("payment_status")
    date = F.col("payment_date").cast("date")
    cols = [
        F.col("payment_id"),
        F.col("account_id"),
        date.alias("payment_date"),
        money("payment_amount_cad").alias("payment_amount_cad"),
        method.alias("payment_method"),
        status.alias("payment_status"),
        *payment_status_flags(status, method),
        F.trunc(date, "month").alias("payment_month"),
    ]
    cols.append(F.col("received_at") if keep_received_at else _run_ts(cfg))
    return raw.where(F.col("payment_id").isNotNull()).select(*cols)


def rolling_window_filter(
    df: DataFrame, date_col: str, cfg: RiskConfig = RiskConfig(), lookback_days: int | None = None
) -> DataFrame:
    """Rows dated on or after as_of minus the look-back (None or 0 means the default).

    There is no upper bound: rows dated after as_of stay.
    """
    n = cfg.lookback(lookback_days)
    return df.where(F.col(date_col) >= F.date_sub(F.lit(cfg.as_of), n))


def incremental_date_filter(
    df: DataFrame, date_col: str, high_water: object | None, buffer_days: int = 3
) -> DataFrame:
    """Rows dated no earlier than the target's latest date minus a buffer.

    `high_water` is the target's latest date (a driver-side scalar); None
    means there is no target yet, so every row is kept.
    """
    if high_water is None:
        return df
    return df.where(F.col(date_col) >= F.date_sub(F.lit(high_water), buffer_days))


def rejection_reasons(
    borrowers: DataFrame, accounts: DataFrame, balances: DataFrame, payments: DataFrame
) -> dict[str, tuple[DataFrame, str]]:
    """Each raw feed with `__reason`: the first reason staging or the report joins drop the row,
    NULL for rows that are kept; paired with the feed's key column.

    Parent keys are the distinct staged keys of the parent feed, joined with
    a left join so no raw row is multiplied.
    """
    staged_borrower_ids = borrowers.where(F.col("borrower_id").isNotNull()).select("borrower_id").distinct()
    staged_account_ids = (
        accounts.where(F.col("account_id").isNotNull() & F.col("borrower_id").isNotNull())
        .select("account_id")
        .distinct()
    )

    def with_reason(df: DataFrame, checks: list[tuple[str, Column]]) -> DataFrame:
        reason = F.lit(None).cast("string")
        for label, cond in reversed(checks):
            reason = F.when(cond, F.lit(label)).otherwise(reason)
        return df.withColumn("__reason", reason)

    def with_parent(df: DataFrame, child: str, parents: DataFrame, parent: str) -> DataFrame:
        flag = parents.select(F.col(parent).alias("__parent_key"), F.lit(True).alias("__has_parent"))
        return df.join(flag, df[child] == flag["__parent_key"], "left")

    orphan = F.col("__has_parent").isNull()
    b = with_reason(borrowers, [("null_borrower_id", F.col("borrower_id").isNull())])
    a = with_reason(
        with_parent(accounts, "borrower_id", staged_borrower_ids, "borrower_id"),
        [
            ("null_account_id", F.col("account_id").isNull()),
            ("null_borrower_id", F.col("borrower_id").isNull()),
            ("orphan_borrower", orphan),
        ],
    )
    m = with_reason(
        with_parent(balances, "account_id", staged_account_ids, "account_id"),
        [
            ("null_balance_id", F.col("balance_id").isNull()),
            ("null_account_id", F.col("account_id").isNull()),
            ("null_snapshot_month", F.col("snapshot_month").isNull()),
            ("orphan_account", orphan),
        ],
    )
    p = with_reason(
        with_parent(payments, "account_id", staged_account_ids, "account_id"),
        [
            ("null_payment_id", F.col("payment_id").isNull()),
            ("null_account_id", F.col("account_id").isNull()),
            ("orphan_account", orphan),
        ],
    )
    return {
        "raw_borrowers": (b, "borrower_id"),
        "raw_accounts": (a.drop("__parent_key", "__has_parent"), "account_id"),
        "raw_monthly_balances": (m.drop("__parent_key", "__has_parent"), "balance_id"),
        "raw_payments": (p.drop("__parent_key", "__has_parent"), "payment_id"),
    }


def quarantine_rejected_rows(
    borrowers: DataFrame, accounts: DataFrame, balances: DataFrame, payments: DataFrame
) -> DataFrame:
    """Raw rows that staging or the report joins discard, each with its first reason."""
    parts = []
    for table, (df, key) in rejection_reasons(borrowers, accounts, balances, payments).items():
        ts = F.col("received_at") if "received_at" in df.columns else F.lit(None).cast("timestamp")
        parts.append(
            df.where(F.col("__reason").isNotNull()).select(
                F.lit(table).alias("table_name"),
                F.col(key).cast("string").alias("row_key"),
                F.col("__reason").alias("reason"),
                ts.alias("received_at"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def accepted_rows(
    borrowers: DataFrame, accounts: DataFrame, balances: DataFrame, payments: DataFrame
) -> dict[str, DataFrame]:
    """The raw rows the load keeps, per feed, columns as delivered."""
    return {
        table: df.where(F.col("__reason").isNull()).drop("__reason")
        for table, (df, _) in rejection_reasons(borrowers, accounts, balances, payments).items()
    }
