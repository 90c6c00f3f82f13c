"""Column expressions shared by the lending operators."""

from loanbook.functions.expressions import (
    DPD_BUCKETS,
    calendar_month_diff,
    delinquency_tier,
    dpd_bucket,
    money,
    safe_divide,
    surrogate_key,
    to_decimal,
)

__all__ = [
    "DPD_BUCKETS",
    "calendar_month_diff",
    "delinquency_tier",
    "dpd_bucket",
    "money",
    "safe_divide",
    "surrogate_key",
    "to_decimal",
]
