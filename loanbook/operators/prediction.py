"""Which accounts will charge off within six months, learned from their past statements.

Learning and scoring are split strictly by time: the model is fitted on months whose six
following months have passed before the first scored month, and a row's inputs come from
its own month and earlier ones. The account record's status and age are left out, as they
tell the state at the time of the run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.expressions import DPD_BUCKETS, safe_divide

HORIZON_MONTHS = 6
#: The charge-off rate assumed while there is no past month to learn from.
NO_HISTORY_PROBABILITY = 0.01
#: Rows of one month that choose the statement that counts, then the columns that inputs are made of.
ORDER = ["snapshot_month", "balance_id", "days_past_due"]
USED = [
    "dpd_bucket",
    "prev_days_past_due",
    "roll_direction",
    "utilization_rate",
    "utilization_delta_mom",
    "minimum_payment_cad",
    "monthly_settled_amount",
    "monthly_return_count",
    "nsf_trailing_3m",
    "made_no_payment",
    "product_type",
    "opened_at",
]


def account_months(features: DataFrame, decided_until: dt.date) -> DataFrame:
    """One row per account and month before its first charge-off, with model inputs and the outcome.

    `charged_off_within_6m` is NULL for months after `decided_until`.
    """
    month = F.trunc("snapshot_month", "month").alias("month")
    rows = features.groupBy("account_id", month).agg(F.max(F.struct(*ORDER, *USED)).alias("row")).select("account_id", "month", "row.*")
    charged = F.min(F.when(F.col("dpd_bucket") == "charge_off", F.col("month"))).over(Window.partitionBy("account_id"))
    before = Window.partitionBy("account_id").orderBy("month")
    rows = rows.withColumn("charged", charged).withColumn("worst_3m", F.max("days_past_due").over(before.rowsBetween(-3, 0)))
    within = F.coalesce(F.col("charged") <= F.add_months("month", HORIZON_MONTHS), F.lit(False))
    outcome = F.when(F.col("month") <= F.lit(decided_until), within).alias("charged_off_within_6m")
    rows = rows.where("charged IS NULL OR month < charged")

    def number(column: str, largest: float) -> Column:
        return F.greatest(F.lit(-largest), F.least(F.lit(largest), F.coalesce(F.col(column).cast("double"), F.lit(0.0))))

    def flag(condition: Column) -> Column:
        return F.coalesce(condition.cast("double"), F.lit(0.0))

    inputs = {f"is_{name}": flag(F.col("dpd_bucket") == name) for name in DPD_BUCKETS if name not in ("current", "charge_off")}
    inputs |= {
        "days_late": number("days_past_due", 180) / 30,
        "days_late_before": number("prev_days_past_due", 180) / 30,
        "worst_late": number("worst_3m", 180) / 30,
        "is_worse": flag(F.col("roll_direction") == "roll_worse"),
        "is_better": flag(F.col("roll_direction") == "roll_better"),
        "utilization": number("utilization_rate", 2),
        "utilization_change": number("utilization_delta_mom", 1),
        "paid_share": F.least(F.lit(3.0), F.coalesce(safe_divide("monthly_settled_amount", "minimum_payment_cad"), F.lit(0.0))),
        "returns": number("monthly_return_count", 5),
        "recent_nsf": number("nsf_trailing_3m", 5),
        "paid_nothing": flag(F.col("made_no_payment")),
        "is_credit_line": flag(F.col("product_type") == "CREDIT_LINE"),
        "is_prepaid": flag(F.col("product_type") == "PREPAID_SECURED"),
        "months_open": F.least(F.lit(5.0), F.coalesce(F.months_between("month", "opened_at") / 12, F.lit(0.0))),
    }
    return rows.select("account_id", "month", outcome, *[value.alias(name) for name, value in inputs.items()])


def fit_charge_off_model(months: DataFrame, learn_until: dt.date, path: str) -> bool:
    """Fit the model on months up to `learn_until` and store it at `path`; False if there are none."""
    known = months.where((F.col("month") <= F.lit(learn_until)) & F.col("charged_off_within_6m").isNotNull())
    known = known.withColumn("label", F.col("charged_off_within_6m").cast("double"))
    if known.isEmpty():
        return False
    inputs = [c for c in months.columns if c not in ("account_id", "month", "charged_off_within_6m")]
    steps = [VectorAssembler(inputCols=inputs, outputCol="inputs"), LogisticRegression(featuresCol="inputs", regParam=0.001)]
    Pipeline(stages=steps).fit(known).write().save(path)
    return True


def score_months(months: DataFrame, path: str | None) -> DataFrame:
    """The stored model's probability for each row."""
    if path is None:
        scored = months.withColumn("chance", F.lit(NO_HISTORY_PROBABILITY))
    else:
        scored = PipelineModel.load(path).transform(months).withColumn("chance", vector_to_array("probability")[1])
    return scored.select("account_id", "month", F.col("chance").alias("charge_off_probability"), "charged_off_within_6m")
