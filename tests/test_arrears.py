"""Arrears, recoveries, drift and change drivers on a few rows worked out by hand. All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest

from loanbook.operators import arrears, drift

STATEMENT = "account_id string, month date, minimum_payment_cad decimal(12,2), days_past_due int, statement_balance_cad decimal(12,2), dpd_bucket string"
PAYMENT = "account_id string, payment_month date, payment_amount_cad decimal(12,2), is_settled boolean"
FEATURES = "snapshot_month date, " + ", ".join(
    [*(f"{c} decimal(12,2)" for c in drift.NUMBERS), *(f"{c} string" for c in drift.NAMES)]
)


def first(year: int, month: int) -> dt.date:
    return dt.date(year, month, 1)


def money(x) -> Decimal:
    return Decimal(x).quantize(Decimal("0.01"))


def test_surplus_pays_old_arrears_but_no_later_minimum(spark):
    statements = spark.createDataFrame(
        [
            ("a", first(2024, 1), money(50), 0, None, "current"),
            ("a", first(2024, 2), money(50), 10, None, "dpd_1_30"),
            # no statement in March
            ("a", first(2024, 4), money(30), None, None, "unknown"),
            ("a", first(2024, 5), None, 5, None, "dpd_1_30"),
        ],
        STATEMENT,
    )
    payments = spark.createDataFrame(
        [
            ("a", first(2023, 12), money(500), True),  # before the first statement
            ("a", first(2024, 1), money(20), True),
            ("a", first(2024, 1), None, True),
            ("a", first(2024, 2), money(999), False),
            ("a", first(2024, 3), money(300), True),
            ("a", first(2024, 4), money(-5), True),
            ("a", None, money(7), True),
            (None, first(2024, 4), money(7), True),
        ],
        PAYMENT,
    )
    rows = arrears.arrears_ledger(statements, payments).orderBy("month").collect()
    found = [(r.month.month, r.minimum_due_cad, r.settled_cad, r.arrears_cad, r.months_in_arrears, r.days_past_due, r.agrees) for r in rows]
    assert found == [
        (1, 50, 20, 30, 1, 0, False),
        (2, 50, 0, 80, 2, 10, True),
        (3, 0, 300, 0, 0, None, None),
        (4, 30, -5, 35, 1, None, None),
        (5, 0, 0, 35, 2, 5, True),
    ]


def test_recoveries_end_with_the_last_month_all_accounts_were_observed(spark):
    statements = spark.createDataFrame(
        [
            ("a", first(2024, 1), None, 200, money(100), "charge_off"),
            ("a", first(2024, 2), None, 230, money(900), "charge_off"),
            ("b", first(2024, 3), None, 200, money(300), "charge_off"),
            ("c", first(2024, 4), None, 200, money(50), "charge_off"),  # too young for a row
            ("d", first(2024, 5), None, 0, money(10), "current"),
        ],
        STATEMENT,
    )
    payments = spark.createDataFrame(
        [
            ("a", first(2024, 1), money(70), True),  # not later than the charge-off
            ("a", first(2024, 2), money(40), True),
            ("b", first(2024, 5), money(60), True),
            ("b", first(2024, 6), money(1), True),  # not observed for account b's whole quarter
            ("d", first(2024, 5), money(10), True),
        ],
        PAYMENT,
    )
    rows = arrears.charge_off_recoveries(statements, payments).orderBy("months_since").collect()
    assert [(r.charge_off_quarter, r.months_since, r.accounts, r.charged_off_balance_cad, r.recovered_cad) for r in rows] == [
        (first(2024, 1), 1, 2, 400, 40),
        (first(2024, 1), 2, 2, 400, 100),
    ]
    assert [r.loss_rate for r in rows] == pytest.approx([0.9, 0.75])


def test_bounds_are_exact_deciles(spark):
    values = [-3, -2, -1, 0, 0, 0, 0.5, 4, 100, 5000]
    rows = [("x", money(v)) for v in values] + [("x", None), ("one", money(7)), ("none", None)]
    found = {r.feature: r.bounds for r in drift.decile_bounds(spark.createDataFrame(rows, "feature string, value decimal(12,2)")).collect()}
    assert found == {"x": [-3, -2, -1, 0, Decimal("0.50"), 4, 100], "one": [7]}


def test_drift_of_equal_and_moved_months(spark):
    def rows(month, products):
        return [(month, *[money(i)] * len(drift.NUMBERS), product, None) for i, product in enumerate(products)]

    table = rows(first(2023, 10), "AABB") + rows(first(2023, 11), "AABB") + rows(first(2023, 12), "AAAC")
    frame = spark.createDataFrame(table, FEATURES)
    found = {(r.feature, r.month.month): r for r in drift.feature_drift(frame, first(2023, 10)).collect()}
    assert len(found) == 2 * (len(drift.NUMBERS) + len(drift.NAMES))
    assert all(r.stability_index == pytest.approx(0) for (name, month), r in found.items() if month == 11 or name != "product_type")
    # A rose from a half to three quarters, B vanished and C is new
    assert found["product_type", 12].stability_index == pytest.approx(0.25 * 0.405465 + 0.4999 * 8.517193 + 0.2499 * 7.824046, abs=1e-5)
    assert {r.null_share for (name, _), r in found.items() if name == "roll_direction"} == {1.0}
    assert drift.feature_drift(frame.where("snapshot_month > '2023-10-31'"), first(2023, 10)).isEmpty()


def test_effects_add_up_to_the_change(spark):
    def rows(month, province, late, current):
        return [(month, "CARD", province, None, "dpd_1_30")] * late + [(month, "CARD", province, None, "current")] * current

    table = rows(first(2023, 5), "ON", 1, 3) + rows(first(2023, 5), "QC", 2, 2)
    table += rows(first(2024, 5), "ON", 1, 1) + rows(first(2024, 5), None, 3, 3) + rows(first(2024, 6), "ON", 1, 1)
    columns = "snapshot_month date, product_type string, province_code string, credit_score_risk_label string, dpd_bucket string"
    found = drift.delinquency_drivers(spark.createDataFrame(table, columns)).collect()
    assert {r.month for r in found} == {first(2024, 5)}
    effects = {(r.dimension, r.segment): (float(r.weight_effect), float(r.rate_effect)) for r in found}
    assert effects["product_type", "CARD"] == effects["credit_score_risk_label", None] == (0, 0.125)
    # ON: weight 1/2 to 1/4, rate 1/4 to 1/2; overall rates 3/8 and 1/2
    assert effects["province_code", "ON"] == (0.015625, 0.09375)
    for name in drift.SEGMENTS:
        assert sum(sum(e) for (dimension, _), e in effects.items() if dimension == name) == pytest.approx(0.125, abs=5e-6)
