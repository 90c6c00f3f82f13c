"""What changed: features that moved away from a model's learning months, and segments that moved the past-due rate.

Rows are reduced to counts per month and bin or segment before anything is
compared, so all that follows runs on tables of a few thousand rows at any data size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NUMBERS = (
    "statement_balance_cad",
    "utilization_rate",
    "utilization_delta_mom",
    "days_past_due",
    "monthly_settled_amount",
    "monthly_return_count",
    "nsf_trailing_3m",
)
NAMES = ("product_type", "roll_direction")
VALUE = "decimal(38,4)"
#: A bin's share is raised to this, so that an empty bin has a finite logarithm.
LEAST_SHARE = 0.0001
SEGMENTS = ("product_type", "province_code", "credit_score_risk_label")


def decile_bounds(values: DataFrame) -> DataFrame:
    """The distinct 10% to 90% values of every `feature`, as an ascending array `bounds`.

    Each is the smallest `value` with at least that share of the values at or below it.
    Equal values are counted first. Running totals are taken over stretches of the
    value range and then within each stretch, so no task sorts all values of a feature.
    """
    stretch = (F.signum("value") * F.floor(F.sqrt(F.abs("value").cast("double")))).cast("long")  # no negative zero
    counts = values.where("value IS NOT NULL").groupBy("feature", "value").agg(F.count("*").alias("n")).withColumn("stretch", stretch)
    before = Window.partitionBy("feature").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    sizes = counts.groupBy("feature", "stretch").agg(F.sum("n").alias("size"))
    sizes = sizes.select(
        "feature", "stretch", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"), F.sum("size").over(Window.partitionBy("feature")).alias("all")
    )
    within = Window.partitionBy("feature", "stretch").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.join(sizes, ["feature", "stretch"]).withColumn("upto", F.col("before") + F.sum("n").over(within))
    reached = F.exists(
        F.sequence(F.lit(1), F.lit(9)),
        lambda k: (F.col("upto") * 10 >= k * F.col("all")) & ((F.col("upto") - F.col("n")) * 10 < k * F.col("all")),
    )
    return ranked.where(reached).groupBy("feature").agg(F.sort_array(F.collect_list("value")).alias("bounds"))  # nine at most


def feature_drift(features: DataFrame, learn_until: dt.date) -> DataFrame:
    """Population stability index of every feature in every month after `learn_until`.

    Numbers are binned by the deciles of the learning months, names by value; NULL is a
    bin of its own. Without learning months there is no result. `features` is read
    twice, so pass a stored table.
    """
    month = F.trunc("snapshot_month", "month")
    entries = [F.struct(F.lit(c).alias("feature"), F.col(c).cast(VALUE).alias("value"), F.lit(None).cast("string").alias("name")) for c in NUMBERS]
    entries += [F.struct(F.lit(c).alias("feature"), F.lit(None).cast(VALUE).alias("value"), F.col(c).alias("name")) for c in NAMES]
    # NULL stands for all learning months together
    later = F.when(month > F.trunc(F.lit(learn_until), "month"), month).alias("month")
    rows = features.select(later, F.inline(F.array(*entries)))
    bounds = F.broadcast(decile_bounds(rows.where("month IS NULL")))  # one row per number
    below = F.size(F.filter(F.coalesce("bounds", F.array().cast(f"array<{VALUE}>")), lambda b: b < F.col("value")))
    # names are marked, so that none is taken for the bin of NULL
    part = F.coalesce(F.concat(F.lit("="), "name"), F.when(F.col("value").isNotNull(), below.cast("string")), F.lit("")).alias("bin")
    counts = rows.join(bounds, "feature", "left").groupBy("feature", "month", part).agg(F.count("*").alias("n"))
    shares = counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("feature", "month")))

    # every month's bins beside the learned ones, of which each feature has a dozen
    learned = shares.where("month IS NULL").groupBy("feature").agg(F.map_from_entries(F.collect_list(F.struct("bin", "share"))).alias("learned"))
    now = shares.where("month IS NOT NULL").groupBy("feature", "month").agg(F.map_from_entries(F.collect_list(F.struct("bin", "share"))).alias("now"))

    def share(of: str, name: Column) -> Column:
        return F.coalesce(F.try_element_at(F.col(of), name), F.lit(0.0))

    def term(name: Column) -> Column:
        p, q = (F.greatest(share(of, name), F.lit(LEAST_SHARE)) for of in ("now", "learned"))
        return (p - q) * F.log(p / q)

    bins = F.array_sort(F.array_union(F.map_keys("now"), F.map_keys("learned")))
    index = F.aggregate(F.transform(bins, term), F.lit(0.0), lambda total, x: total + x)
    return now.join(learned, "feature").select("feature", "month", index.alias("stability_index"), share("now", F.lit("")).alias("null_share"))


def delinquency_drivers(report: DataFrame) -> DataFrame:
    """How each segment moved the past-due rate within a year, by its weight and by its own rate.

    A month is compared with the same month a year earlier where both have rows. Within
    a dimension the effects add up to the overall change. NULL is a segment.
    """
    late = F.count_if(~F.col("dpd_bucket").isin("current", "unknown")).alias("late")
    cube = report.groupBy(F.trunc("snapshot_month", "month").alias("at"), *SEGMENTS).agg(F.count("*").alias("rows"), late)
    parts = [F.struct(F.lit(c).alias("dimension"), F.col(c).alias("segment")) for c in SEGMENTS]
    cube = cube.select("at", "rows", "late", F.inline(F.array(*parts)))
    # every month is now for itself and then for the month a year later
    roles = F.array(*(F.struct(F.add_months("at", 12 * then).alias("month"), F.lit(then).alias("then")) for then in (0, 1)))
    cube = cube.select("dimension", "segment", "rows", "late", F.inline(roles))
    sums = [F.sum(F.when(F.col("then") == then, F.col(c))).alias(f"{c}_{then}") for c in ("rows", "late") for then in (0, 1)]
    table = cube.groupBy("month", "dimension", "segment").agg(*sums)

    whole = Window.partitionBy("month", "dimension")
    table = table.select("*", *(F.sum(f"{c}_{then}").over(whole).alias(f"all_{c}_{then}") for c in ("rows", "late") for then in (0, 1)))
    table = table.where("all_rows_0 > 0 AND all_rows_1 > 0")
    share = [F.coalesce(F.col(f"rows_{i}") / F.col(f"all_rows_{i}"), F.lit(0.0)) for i in (0, 1)]
    own = [F.col(f"late_{i}") / F.col(f"rows_{i}") for i in (0, 1)]
    rate = [F.coalesce(own[0], own[1]), F.coalesce(own[1], own[0])]
    overall = [F.col(f"all_late_{i}") / F.col(f"all_rows_{i}") for i in (0, 1)]
    return table.select(
        "month",
        "dimension",
        "segment",
        fraction((share[0] - share[1]) * ((rate[0] + rate[1]) - (overall[0] + overall[1])) / 2).alias("weight_effect"),
        fraction((rate[0] - rate[1]) * (share[0] + share[1]) / 2).alias("rate_effect"),
        fraction(overall[0] - overall[1]).alias("overall_change"),
    )


def fraction(x: Column) -> Column:
    """Six decimals, halves away from zero; the first rounding removes the error of binary fractions."""
    return F.round(F.round(x, 13), 6).cast("decimal(10,6)")
