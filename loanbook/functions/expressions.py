"""Column builders: bucketing, safe ratios, keys, rounding and month arithmetic.

Every helper returns a Catalyst expression, so it stays inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanbook.config import RiskConfig

# Days-past-due bucket labels, from best to worst, then the label for a
# missing or negative value.
DPD_BUCKETS = (
    "current",
    "dpd_1_30",
    "dpd_31_60",
    "dpd_61_90",
    "dpd_91_180",
    "charge_off",
    "unknown",
)

# Account status text and its delinquency tier; any other value is -99.
STATUS_TIERS = {
    "current": 0,
    "delinquent_30": 1,
    "delinquent_60": 2,
    "delinquent_90": 3,
    "charged_off": 4,
    "closed": -1,
}
DELINQUENT_STATUSES = ("delinquent_30", "delinquent_60", "delinquent_90", "charged_off")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dpd_bucket(days_past_due: Column | str, cfg: RiskConfig = RiskConfig()) -> Column:
    """Bucket label for days past due: 0 current, 1..t30, ..., above the charge-off bound."""
    d = _col(days_past_due)
    return (
        F.when(d.isNull() | (d < 0), F.lit("unknown"))
        .when(d == 0, "current")
        .when(d <= cfg.dpd_30, "dpd_1_30")
        .when(d <= cfg.dpd_60, "dpd_31_60")
        .when(d <= cfg.dpd_90, "dpd_61_90")
        .when(d <= cfg.charge_off, "dpd_91_180")
        .otherwise("charge_off")
    )


def delinquency_tier(status: Column | str) -> Column:
    """Integer tier of an account status: 0 current .. 4 charged off, -1 closed, else -99."""
    s = _col(status)
    expr = F.when(s.isNull(), F.lit(-99))
    for name, tier in STATUS_TIERS.items():
        expr = expr.when(s == name, F.lit(tier))
    return expr.otherwise(F.lit(-99)).cast("int")


def safe_divide(num: Column | str, den: Column | str, default: float = 0.0) -> Column:
    """num / den in double; `default` when den is 0 or NULL; NULL num stays NULL."""
    n, d = _col(num), _col(den)
    return F.when(d.isNull() | (d == 0), F.lit(default).cast("double")).otherwise(
        n.cast("double") / d.cast("double")
    )


def surrogate_key(a: Column | str, b: Column | str) -> Column:
    """Lower-case hex MD5 of a + '|' + b as text; NULL if either part is NULL."""
    return F.md5(F.concat(_col(a).cast("string"), F.lit("|"), _col(b).cast("string")))


def to_decimal(x: Column | str, precision: int, scale: int) -> Column:
    """Cast to decimal(precision, scale); values are rounded half up."""
    return _col(x).cast(f"decimal({precision},{scale})")


def money(x: Column | str) -> Column:
    """Canadian-dollar amount as decimal(12,2)."""
    return to_decimal(x, 12, 2)


def calendar_month_diff(start: Column | str, end: Column | str) -> Column:
    """Calendar-month boundaries crossed from start to end (31 Jan to 1 Feb is 1)."""
    s, e = _col(start), _col(end)
    return (F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))


def rounded_ratio(
    num: Column | str,
    den: Column | str,
    digits: int,
    multiplier: int = 1,
    default: float | None = 0.0,
) -> Column:
    """multiplier x num / den rounded half up to `digits`, computed in exact decimals.

    Counts and sums are divided as decimals (scale 14) so a true tie such as
    12.345 is never blurred by binary floating point before rounding. Returns
    double; `default` when the denominator is 0 or NULL.
    """
    n = (_col(num).cast("decimal(38,8)") * F.lit(multiplier).cast("decimal(10,0)")).cast("decimal(24,8)")
    d = _col(den).cast("decimal(24,8)")
    q = F.round(F.try_divide(n, d), digits)
    fallback = F.lit(None).cast("double") if default is None else F.lit(default).cast("double")
    return F.when(d.isNull() | (d == 0), fallback).otherwise(q.cast("double"))
