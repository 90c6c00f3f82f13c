"""Hand-computed cases for the column rules and small operators."""

import datetime as dt
from decimal import Decimal

import pytest

from loanbook.config import RiskConfig
from loanbook.functions.expressions import dpd_bucket, safe_divide, surrogate_key
from loanbook.operators import features, monitoring, reporting, staging
from loanbook.sources.feeds import FEED_SCHEMAS
from loanbook.sources.tables import merge_upsert

D = dt.date


def borrowers(spark, rows):
    return spark.createDataFrame(rows, FEED_SCHEMAS["raw_borrowers"])


def test_thin_file_boundary_and_null_date(spark):
    raw = borrowers(
        spark,
        [("B1", "on", D(2025, 1, 31), "Good", True), ("B2", " bc", D(2025, 1, 30), None, False), ("B3", None, None, "x", None)],
    )
    rows = {r.borrower_id: r for r in staging.clean_borrowers(raw).collect()}
    assert (rows["B1"].days_since_onboarding, rows["B1"].is_thin_file) == (89, True)
    assert (rows["B2"].days_since_onboarding, rows["B2"].is_thin_file) == (90, False)
    assert rows["B3"].days_since_onboarding is None and rows["B3"].is_thin_file is False
    assert rows["B1"].province_code == "ON" and rows["B2"].province_code == " BC"
    assert rows["B1"].credit_score_band == "good"


def test_staging_drops_rows_without_key(spark):
    raw = borrowers(spark, [(None, "ON", D(2024, 1, 1), "good", True), ("B1", "ON", D(2024, 1, 1), "good", True)] * 2)
    assert staging.clean_borrowers(raw).count() == 2


def test_account_age_counts_month_boundaries(spark):
    raw = spark.createDataFrame(
        [
            ("A1", "B1", "credit_line", D(2024, 1, 31), "2024-02-01", 500.0, "CURRENT", 1),
            ("A2", "B1", "CREDIT_LINE", D(2024, 1, 31), "", 500.0, "frozen", 1),
            ("A3", "B1", "CREDIT_LINE", None, None, 500.0, None, 1),
        ],
        FEED_SCHEMAS["raw_accounts"],
    )
    rows = {r.account_id: r for r in staging.clean_accounts(raw).collect()}
    assert rows["A1"].account_age_months == 1 and rows["A1"].closed_at == D(2024, 2, 1)
    assert rows["A2"].account_age_months == 15 and rows["A2"].closed_at is None
    assert rows["A3"].account_age_months is None
    assert (rows["A1"].delinquency_bucket, rows["A1"].is_delinquent) == (0, False)
    assert (rows["A2"].delinquency_bucket, rows["A2"].is_delinquent) == (-99, False)
    assert (rows["A3"].delinquency_bucket, rows["A3"].is_delinquent, rows["A3"].is_charged_off) == (-99, None, None)
    assert rows["A1"].product_type == "CREDIT_LINE"


@pytest.mark.parametrize(
    "days,bucket",
    [(-1, "unknown"), (None, "unknown"), (0, "current"), (1, "dpd_1_30"), (30, "dpd_1_30"), (31, "dpd_31_60"),
     (60, "dpd_31_60"), (61, "dpd_61_90"), (90, "dpd_61_90"), (91, "dpd_91_180"), (180, "dpd_91_180"),
     (181, "charge_off")],
)
def test_dpd_bucket_bounds(spark, days, bucket):
    df = spark.createDataFrame([(days,)], "d int")
    assert df.select(dpd_bucket("d")).first()[0] == bucket


def test_custom_thresholds_move_bounds_not_labels(spark):
    cfg = RiskConfig().with_thresholds(10, 20, 30, 40)
    df = spark.createDataFrame([(10,), (11,), (40,), (41,)], "d int")
    assert [r[0] for r in df.select(dpd_bucket("d", cfg)).collect()] == ["dpd_1_30", "dpd_31_60", "dpd_91_180", "charge_off"]
    with pytest.raises(ValueError):
        RiskConfig().with_thresholds(30, 30, 90, 180)


def test_payment_flags_on_zero_balance(spark):
    raw = spark.createDataFrame(
        [("M1", "A1", D(2024, 1, 1), 0.0, 500.0, 0.0, 25.0, 0.0, 0, dt.datetime(2024, 1, 2))],
        FEED_SCHEMAS["raw_monthly_balances"],
    )
    r = staging.clean_balances(raw).first()
    assert (r.paid_at_least_minimum, r.paid_in_full, r.made_no_payment) == (False, True, True)
    assert r.snapshot_month_key == 202401


def test_nsf_is_returned_eft_only(spark):
    raw = spark.createDataFrame(
        [
            ("P1", "A1", D(2024, 1, 5), 10.0, "EFT", "Returned", dt.datetime(2024, 1, 6), None),
            ("P2", "A1", D(2024, 1, 5), 10.0, "pad", "returned", dt.datetime(2024, 1, 6), None),
            ("P3", "A1", D(2024, 1, 5), 10.0, "eft ", "returned", dt.datetime(2024, 1, 6), None),
            ("P4", "A1", None, 10.0, None, "settled", dt.datetime(2024, 1, 6), None),
        ],
        FEED_SCHEMAS["raw_payments"],
    )
    rows = {r.payment_id: r for r in staging.clean_payments(raw).collect()}
    assert rows["P1"].is_nsf_return is True and rows["P2"].is_nsf_return is False
    assert rows["P3"].is_nsf_return is False
    assert rows["P4"].is_nsf_return is False and rows["P4"].payment_month is None


def test_surrogate_key_and_safe_divide(spark):
    df = spark.createDataFrame([("A1", D(2024, 1, 1)), ("A1", None)], "a string, d date")
    keys = [r[0] for r in df.select(surrogate_key("a", "d")).collect()]
    assert keys == ["89837ebeae0e0a0bb9656d99afd7f86b", None]
    q = spark.createDataFrame([(1, 0), (1, None), (None, 2), (1, 4)], "n int, d int")
    assert [r[0] for r in q.select(safe_divide("n", "d")).collect()] == [0.0, 0.0, None, 0.25]


def test_shortfall_and_loss_exposure(spark):
    df = spark.createDataFrame(
        [(Decimal("25.00"), Decimal("10.00"), Decimal("0.10"), "charge_off"),
         (Decimal("25.00"), Decimal("40.00"), Decimal("0.00"), "charge_off"),
         (None, Decimal("0.00"), Decimal("100.00"), "current")],
        "minimum_payment_cad decimal(12,2), monthly_settled_amount decimal(38,2), statement_balance_cad decimal(12,2), dpd_bucket string",
    )
    out = df.select(
        reporting.payment_shortfall("minimum_payment_cad", "monthly_settled_amount").alias("s"),
        reporting.loss_exposure("statement_balance_cad", "dpd_bucket", RiskConfig()).alias("l"),
    ).collect()
    assert [(float(r.s), float(r.l)) for r in out] == [(15.0, 0.09), (0.0, 0.0), (0.0, 0.0)]


def statements(spark, rows):
    raw = spark.createDataFrame(
        [(f"M{i}", "A1", m, 100.0, 1000.0, u, 25.0, 25.0, d, dt.datetime(2024, 1, 1)) for i, (m, d, u) in enumerate(rows)],
        FEED_SCHEMAS["raw_monthly_balances"],
    )
    return staging.clean_balances(raw)


def test_roll_direction_compares_days(spark):
    months = [D(2024, m, 1) for m in range(1, 8)]
    dpd = [0, 2, 3, 3, 1, None, 5]
    b = statements(spark, [(m, d, 0.2) for m, d in zip(months, dpd)])
    got = [r.roll_direction for r in features.statement_lags(b).orderBy("snapshot_month").collect()]
    assert got == ["new_account", "roll_worse", "roll_worse", "stable", "roll_better", "stable", "roll_worse"]


def test_utilization_delta(spark):
    months = [D(2024, m, 1) for m in range(1, 5)]
    b = statements(spark, [(m, 0, u) for m, u in zip(months, [0.2, 0.5, None, 0.4])])
    got = [r.utilization_delta_mom for r in features.statement_lags(b).orderBy("snapshot_month").collect()]
    assert [None if g is None else float(g) for g in got] == [0.0, 0.3, None, 0.0]


def test_trailing_nsf_counts_payment_months_not_calendar(spark):
    months = [D(2024, m, 1) for m in range(1, 8)]
    b = statements(spark, [(m, 0, 0.1) for m in months])
    pay = spark.createDataFrame(
        [("P1", "A1", D(2024, 1, 10), 10.0, "eft", "returned", dt.datetime(2024, 1, 11), None),
         ("P2", "A1", D(2024, 6, 10), 10.0, "eft", "returned", dt.datetime(2024, 6, 11), None)],
        FEED_SCHEMAS["raw_payments"],
    )
    acct = staging.clean_accounts(
        spark.createDataFrame([("A1", "B1", "CREDIT_LINE", D(2023, 12, 1), "", 1000.0, "current", 1)], FEED_SCHEMAS["raw_accounts"])
    )
    f = features.account_monthly_features(b, staging.clean_payments(pay), acct)
    got = [r.nsf_trailing_3m for r in f.orderBy("snapshot_month").collect()]
    assert got == [1, 0, 0, 0, 0, 2, 0]


def test_kpi_balance_is_sum_of_account_means(spark):
    acct = staging.clean_accounts(
        spark.createDataFrame(
            [("A1", "B1", "CREDIT_LINE", D(2023, 1, 1), "", 1000.0, "current", 1),
             ("A2", "B1", "CREDIT_LINE", D(2023, 1, 1), "", 1000.0, "delinquent_30", 1)],
            FEED_SCHEMAS["raw_accounts"],
        )
    )
    raw = spark.createDataFrame(
        [("M1", "A1", D(2024, 1, 1), 100.0, 1000.0, 0.1, 25.0, 25.0, 0, dt.datetime(2024, 1, 2)),
         ("M2", "A1", D(2024, 2, 1), 300.0, 1000.0, 0.3, 25.0, 25.0, 0, dt.datetime(2024, 2, 2))],
        FEED_SCHEMAS["raw_monthly_balances"],
    )
    k = monitoring.portfolio_kpis(acct, staging.clean_balances(raw)).first()
    assert (k.total_accounts, k.total_portfolio_balance, k.delinquent_accounts) == (2, 200.0, 1)
    assert k.delinquency_rate_pct == 50.0 and k.avg_utilization_pct == 20.0


def test_merge_upsert_replaces_matches_and_keeps_null_keys(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k int, v string")
    updates = spark.createDataFrame([(2, "B"), (3, "C")], "k int, v string")
    merged = merge_upsert(target, updates, ["k"])
    assert sorted(merged.collect(), key=repr) == sorted([(1, "a"), (2, "B"), (3, "C"), (None, "n")], key=repr)
    again = merge_upsert(merged, updates, ["k"])
    assert sorted(again.collect(), key=repr) == sorted(merged.collect(), key=repr)
