"""What accounts owe against what they paid: a ledger of arrears, and recoveries after charge-off.

Both work on one statement per account and calendar month and on the latest
version of every payment. Payments are summed per account and month before they
meet the statements, so an account with many payments costs no more than its months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"


def settled_by_month(payments: DataFrame) -> DataFrame:
    """Settled amounts per account and payment month. Negative amounts subtract, NULL ones are skipped."""
    settled = F.coalesce(F.sum("payment_amount_cad"), F.lit(0)).cast(MONEY)
    return payments.where("is_settled").groupBy("account_id", F.col("payment_month").alias("month")).agg(settled.alias("settled_cad"))


def arrears_ledger(statements: DataFrame, payments: DataFrame) -> DataFrame:
    """Unpaid minimum payments carried forward, per account and month from its first to its last statement.

    Arrears never fall below zero, so a surplus pays old arrears but no later minimum. They
    equal the running sum of what was due and not paid, less the lowest that this
    sum has been (at most 0), which needs two running windows and no loop over months.
    `agrees` tells whether arrears and the delivered days past due point the same way.
    """
    own = Window.partitionBy("account_id").orderBy("month")
    so_far = own.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    following = F.coalesce(F.add_months(F.lead("month").over(own), -1), F.col("month"))
    rows = statements.select("account_id", "month", "minimum_payment_cad", "days_past_due", following.alias("until"))
    rows = rows.withColumn("each", F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))))
    stated = F.col("each") == F.col("month")
    rows = rows.select(
        "account_id",
        F.col("each").alias("month"),
        F.coalesce(F.when(stated, F.col("minimum_payment_cad")), F.lit(0)).cast("decimal(12,2)").alias("minimum_due_cad"),
        F.when(stated, F.col("days_past_due")).alias("days_past_due"),
    )
    rows = rows.join(settled_by_month(payments), ["account_id", "month"], "left")
    rows = rows.withColumn("settled_cad", F.coalesce("settled_cad", F.lit(0)).cast(MONEY))
    rows = rows.withColumn("unpaid", F.sum(F.col("minimum_due_cad") - F.col("settled_cad")).over(so_far))
    lowest = F.least(F.min("unpaid").over(so_far), F.lit(0))
    rows = rows.withColumns({"arrears_cad": (F.col("unpaid") - lowest).cast(MONEY), "number": F.row_number().over(own)})
    cleared = F.max(F.when(F.col("arrears_cad") == 0, F.col("number"))).over(so_far)
    days = F.col("days_past_due")
    return rows.select(
        "account_id",
        "month",
        "minimum_due_cad",
        "settled_cad",
        "arrears_cad",
        (F.col("number") - F.coalesce(cleared, F.lit(0))).alias("months_in_arrears"),
        "days_past_due",
        F.when(days >= 0, (F.col("arrears_cad") > 0) == (days > 0)).alias("agrees"),
    )


def charge_off_recoveries(statements: DataFrame, payments: DataFrame) -> DataFrame:
    """What charged-off accounts still paid, per quarter of charge-off and months since, and the loss left.

    A quarter has rows up to the number of months that all its accounts have been
    observed for. An account is charged off once, with its first such statement.
    """
    balance = F.coalesce("statement_balance_cad", F.lit(0)).cast("decimal(12,2)")
    first = F.min(F.when(F.col("dpd_bucket") == "charge_off", F.struct("month", balance.alias("balance"))))
    accounts = statements.groupBy("account_id").agg(first.alias("first"), F.max("month").alias("last_month"))
    accounts = accounts.withColumn("charge_off_quarter", F.trunc("first.month", "quarter"))

    # one row per quarter, and one for the accounts that were never charged off
    quarters = accounts.groupBy("charge_off_quarter").agg(
        F.count("*").alias("accounts"), F.sum("first.balance").cast(MONEY).alias("charged_off_balance_cad"), F.max("last_month").alias("last_month")
    )
    latest = F.max("last_month").over(Window.partitionBy())
    observed = F.months_between(latest, F.add_months("charge_off_quarter", 2)).cast("int")
    quarters = quarters.withColumn("observed", observed).where("charge_off_quarter IS NOT NULL AND observed >= 1")
    table = quarters.withColumn("months_since", F.explode(F.sequence(F.lit(1), F.col("observed"))))

    charged = accounts.where("charge_off_quarter IS NOT NULL").select("account_id", "charge_off_quarter", F.col("first.month").alias("charged_off"))
    since = F.months_between("month", "charged_off").cast("int").alias("months_since")
    paid = settled_by_month(payments).join(charged, "account_id").where("month > charged_off")
    paid = paid.groupBy("charge_off_quarter", since).agg(F.sum("settled_cad").alias("paid"))

    so_far = Window.partitionBy("charge_off_quarter").orderBy("months_since").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    recovered = F.coalesce(F.sum("paid").over(so_far), F.lit(0)).cast(MONEY)
    table = table.join(paid, ["charge_off_quarter", "months_since"], "left").withColumn("recovered_cad", recovered)
    owed = F.col("charged_off_balance_cad").cast("double")
    return table.select(
        "charge_off_quarter",
        "months_since",
        "accounts",
        "charged_off_balance_cad",
        "recovered_cad",
        F.when(owed != 0, 1 - F.col("recovered_cad").cast("double") / owed).alias("loss_rate"),
    )
