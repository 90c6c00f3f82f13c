"""Loss provisioning, bureau reporting and audit over one statement per account and month.

Corrections and re-sent statements leave several rows for an account's month. Finance,
the credit bureau and auditors each need one figure: the last one received.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.expressions import DPD_BUCKETS

#: Impairment stages by the greatest days past due they hold; above the last is stage_3.
STAGES = (("stage_1", 30), ("stage_2", 90))
NO_STAGE = "none"
#: Months of payment history in a trade line, and the marks for an unknown and a missing statement.
HISTORY_MONTHS = 24
UNKNOWN_MARK, MISSING_MARK = "X", "-"


def impairment_stage(days_past_due: str = "days_past_due") -> Column:
    """stage_1 to 30 days past due, stage_2 to 90, stage_3 above; unstaged when negative or NULL."""
    days = F.col(days_past_due)
    stage = F.when(days.isNull() | (days < 0), "unstaged")
    for name, upto in STAGES:
        stage = stage.when(days <= upto, name)
    return stage.otherwise("stage_3")


def monthly_statements(balances: DataFrame, accounts: DataFrame, borrowers: DataFrame) -> DataFrame:
    """The statement that counts for each account and calendar month (`month`, its first day).

    It is the one received last, then the one with the greatest balance_id, days past due,
    balance and limit, NULL lowest. `balances` are staged statements with received_at.
    Accounts without a known borrower are left out.
    """
    known = accounts.join(borrowers, "borrower_id", "left_semi").select("account_id")
    order = ["received_at", "balance_id", "days_past_due", "statement_balance_cad", "credit_limit_cad", "minimum_payment_cad"]
    last = F.max(F.struct(*order, "dpd_bucket")).alias("last")
    return (
        balances.groupBy("account_id", F.trunc("snapshot_month", "month").alias("month"))
        .agg(last)
        .join(known, "account_id", "left_semi")
        .select("account_id", "month", "last.*")
    )


def stage_movement(statements: DataFrame) -> DataFrame:
    """Per month, accounts and balances moving between impairment stages, entering and leaving.

    Every statement closes its own month and opens the next one. An account without a
    statement in the month before comes from `none`; one without a statement in the
    month after goes there, unless no month follows at all.
    """
    own = Window.partitionBy("account_id").orderBy("month")
    balance = F.coalesce("statement_balance_cad", F.lit(0))
    rows = statements.select("account_id", "month", impairment_stage().alias("stage"), balance.alias("balance"))
    before, after = F.lag(F.struct("month", "stage", "balance")).over(own), F.lead("month").over(own)
    rows = rows.select("*", before.alias("before"), after.alias("after"))
    follows = F.add_months("month", -1) == F.col("before.month")
    arrival = F.struct(
        "month",
        F.when(follows, F.col("before.stage")).otherwise(NO_STAGE).alias("from_stage"),
        F.col("stage").alias("to_stage"),
        F.when(follows, F.col("before.balance")).otherwise(0).alias("opening"),
        F.col("balance").alias("closing"),
    )
    following = F.add_months("month", 1)
    leaving = F.struct(
        following.alias("month"),
        F.col("stage").alias("from_stage"),
        F.lit(NO_STAGE).alias("to_stage"),
        F.col("balance").alias("opening"),
        F.lit(0).cast("decimal(12,2)").alias("closing"),
    )
    leaves = F.col("after").isNull() | (F.col("after") > following)
    moves = rows.select(F.inline(F.array_compact(F.array(arrival, F.when(leaves, leaving)))))
    table = moves.groupBy("month", "from_stage", "to_stage").agg(
        F.count("*").alias("accounts"),
        F.sum("opening").cast("decimal(38,2)").alias("opening_balance_cad"),
        F.sum("closing").cast("decimal(38,2)").alias("closing_balance_cad"),
    )
    # the table has few rows: its last month is the last with a statement
    latest = F.max(F.when(F.col("to_stage") != NO_STAGE, F.col("month"))).over(Window.partitionBy())
    return table.withColumn("latest", latest).where("month <= latest").drop("latest")


def charge_off_shares(statements: DataFrame, month: dt.date) -> DataFrame:
    """Per bucket, the share of past statements whose account was charged off within the stage's horizon.

    Stage 1 looks 12 months ahead, the others 24, which stands for the remaining life. Only
    statements whose whole horizon has passed by `month` count.
    """
    ahead = F.min(F.when(F.col("dpd_bucket") == "charge_off", F.col("month"))).over(
        Window.partitionBy("account_id").orderBy("month").rowsBetween(1, Window.unboundedFollowing)
    )
    horizon = F.when(impairment_stage() == "stage_1", 12).otherwise(24)
    past = statements.where(F.col("month") <= F.lit(month)).select("dpd_bucket", "month", ahead.alias("charged_off"), horizon.alias("horizon"))
    past = past.where(F.add_months("month", F.col("horizon")) <= F.lit(month))
    within = F.coalesce(F.col("charged_off") <= F.add_months("month", F.col("horizon")), F.lit(False))
    return past.groupBy("dpd_bucket").agg((F.count_if(within) / F.count("*")).alias("share"))


def loss_allowance(statements: DataFrame, month: dt.date, loss_given_charge_off: str = "0.85") -> DataFrame:
    """Expected credit loss of each account with a statement in `month`.

    The probability is 1 for charged-off accounts, NULL for unstaged ones, else the
    share of past statements of the same bucket that ended in charge-off.
    """
    stage = impairment_stage()
    bucket = F.col("dpd_bucket")
    chance = F.when(bucket == "charge_off", 1.0).when(stage != "unstaged", F.col("share"))
    loss = F.col("statement_balance_cad").cast("double") * float(loss_given_charge_off) * chance
    own = statements.where(F.col("month") == F.lit(month)).join(F.broadcast(charge_off_shares(statements, month)), "dpd_bucket", "left")  # seven buckets
    return own.select(
        "account_id",
        stage.alias("stage"),
        "dpd_bucket",
        F.col("statement_balance_cad").alias("balance_cad"),
        chance.alias("charge_off_probability"),
        loss.alias("expected_loss_cad"),
    )


def past_due(days_past_due: str = "days_past_due") -> Column:
    return F.coalesce(F.col(days_past_due) > 0, F.lit(False))


def delinquency_episodes(statements: DataFrame) -> DataFrame:
    """Every unbroken run of past-due statements of every account, how deep it went and how it ended.

    Missing months don't break a run; any statement that isn't past due does.
    """
    own = Window.partitionBy("account_id").orderBy("month")
    rows = statements.select(
        "account_id",
        "month",
        "days_past_due",
        (F.col("dpd_bucket") == "charge_off").alias("charged_off"),
        past_due().alias("late"),
        F.count_if(~past_due()).over(own).alias("episode"),
        F.lead(F.struct("days_past_due")).over(own).alias("next"),
    )
    last = F.max_by("next", "month")
    found = rows.where("late").groupBy("account_id", "episode").agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.count("*").alias("statements"),
        F.max("days_past_due").alias("max_days_past_due"),
        F.when(F.bool_or("charged_off"), "charged_off")
        .when(last.isNull(), "open")
        .when(last["days_past_due"] == 0, "cured")
        .otherwise("unclear")
        .alias("outcome"),
    )
    before = F.lag("last_month").over(Window.partitionBy("account_id").orderBy("first_month"))
    since = F.months_between("first_month", before).cast("int")
    return found.withColumn("months_since_previous", since).drop("episode")


def tradelines(statements: DataFrame, accounts: DataFrame, month: dt.date) -> tuple[DataFrame, DataFrame]:
    """The bureau's trade lines of `month`, and the accounts that can't be submitted, with the reason.

    The payment history has a mark for each of 24 months, the latest first: 0 to 5 by
    delinquency bucket, X for an unknown one, - without a statement. The current
    delinquency began with the first past-due statement after the last other one.
    """
    upto = statements.where(F.col("month") <= F.lit(month))
    settled = F.max(F.when(~past_due(), F.col("month"))).over(Window.partitionBy("account_id")).alias("settled")
    code = F.lit(None).cast("int")
    for i, name in enumerate(DPD_BUCKETS):
        code = F.when(F.col("dpd_bucket") == name, i).otherwise(code)
    back = F.months_between(F.lit(month), "month").cast("int")
    rows = upto.select("*", settled, code.alias("code"), back.alias("back"))
    now = F.col("back") == 0
    running = past_due() & (F.col("settled").isNull() | (F.col("month") > F.col("settled")))
    lines = rows.groupBy("account_id").agg(
        *[F.max(F.when(now, F.col(c))).alias(c) for c in ("statement_balance_cad", "credit_limit_cad", "days_past_due")],
        F.min(F.when(running, F.col("month"))).alias("delinquent_since"),
        F.max("statement_balance_cad").alias("highest_balance_cad"),
        F.bool_or(now).alias("reported"),
        *[F.max(F.when(F.col("back") == i, F.col("code"))).alias(f"mark_{i}") for i in range(HISTORY_MONTHS)],
    )
    unknown = str(DPD_BUCKETS.index("unknown"))
    marks = [F.coalesce(F.translate(F.col(f"mark_{i}").cast("string"), unknown, UNKNOWN_MARK), F.lit(MISSING_MARK)) for i in range(HISTORY_MONTHS)]
    record = F.struct("borrower_id", "opened_at")
    owners = accounts.groupBy("account_id").agg(F.max(record).alias("record"), (F.min(record) != F.max(record)).alias("differs"))
    known = lines.where("reported").join(owners, "account_id")
    reason = F.when(F.col("differs"), "account records differ").when(F.col("record.opened_at").isNull(), "no opening date")
    known = known.withColumn("reason", reason)
    submitted = known.where("reason IS NULL").select(
        "account_id",
        "record.borrower_id",
        "record.opened_at",
        F.lit(month).alias("reporting_month"),
        "statement_balance_cad",
        "credit_limit_cad",
        "days_past_due",
        F.concat(*marks).alias("payment_history"),
        "delinquent_since",
        "highest_balance_cad",
    )
    return submitted, known.where("reason IS NOT NULL").select("account_id", "reason")


def restatements(balances: DataFrame, horizon_months: int = 3) -> DataFrame:
    """Account-months whose figures changed between two month-end closings after they were first reported.

    A closing is midnight UTC at the start of a month and shows what was received before.
    Each statement changes the first closing after its arrival, so only arrivals are
    compared, not the whole book at every closing. `reached_by_refresh` tells whether
    a refresh of the latest month and the `horizon_months` before it still restates the month.
    """
    closing = F.add_months(F.trunc(F.to_date("received_at"), "month"), 1)
    order = F.struct("received_at", "balance_id", "days_past_due", "statement_balance_cad", "dpd_bucket")
    shown = balances.groupBy("account_id", F.trunc("snapshot_month", "month").alias("statement_month"), closing.alias("closing_date")).agg(
        F.max(order).alias("new")
    )
    earlier = F.lag("new").over(Window.partitionBy("account_id", "statement_month").orderBy("closing_date"))
    latest = shown.groupBy("closing_date").agg(F.max("statement_month").alias("month"))
    so_far = Window.orderBy("closing_date").rowsBetween(Window.unboundedPreceding, -1)  # one row per closing
    latest = latest.select("closing_date", F.max("month").over(so_far).alias("latest_month"))
    same = F.col("old.statement_balance_cad").eqNullSafe(F.col("new.statement_balance_cad")) & (F.col("old.dpd_bucket") == F.col("new.dpd_bucket"))
    changed = shown.withColumn("old", earlier).where(F.col("old").isNotNull() & ~same).join(latest, "closing_date")
    return changed.select(
        "account_id",
        "statement_month",
        "closing_date",
        F.col("old.statement_balance_cad").alias("old_balance_cad"),
        F.col("new.statement_balance_cad").alias("new_balance_cad"),
        F.col("old.dpd_bucket").alias("old_dpd_bucket"),
        F.col("new.dpd_bucket").alias("new_dpd_bucket"),
        (F.col("statement_month") >= F.add_months("latest_month", -horizon_months)).alias("reached_by_refresh"),
    )
