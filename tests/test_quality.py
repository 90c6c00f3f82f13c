"""Each data check must catch a defect injected into otherwise clean tables."""

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loanbook.operators import quality
from loanbook.operators.reporting import portfolio_risk_summary
from loanbook.plans.build import report, stage
from loanbook.sources.feeds import load_feeds


@pytest.fixture(scope="module")
def clean(spark, sf001):
    s = stage(load_feeds(spark, sf001))
    r = report(s).where(F.col("dpd_bucket") != "charge_off").dropDuplicates(["snapshot_id"])
    b = s.borrowers.where(
        F.col("province_code").isin(*quality.PROVINCES) & F.col("credit_score_band").isin(*quality.CREDIT_BANDS)
        & F.col("is_active").isNotNull()
    ).dropDuplicates(["borrower_id"])
    a = s.accounts.where(F.col("delinquency_bucket") != -99).join(b.select("borrower_id"), "borrower_id", "left_semi")
    a = a.where(F.col("credit_limit_cad").isNotNull()).dropDuplicates(["account_id"])
    m = s.balances.join(a.select("account_id"), "account_id", "left_semi").dropDuplicates(["balance_id"])
    p = s.payments.where(F.col("payment_status").isin(*quality.PAYMENT_STATUSES)).dropDuplicates(["payment_id"])
    return quality.QualityInputs(b, a, m, p, r, portfolio_risk_summary(r), s.bands)


def failures(inputs):
    return {(r.check_name, r.table_name, r.column_name): r.failures for r in quality.quality_report(inputs).collect()}


def test_thirty_two_checks_all_pass_on_clean_tables(clean):
    got = failures(clean)
    assert len(got) == 32
    assert {k: v for k, v in got.items() if v} == {}


def test_injected_defects_are_caught(spark, clean):
    b = clean.borrowers
    dup = b.limit(1)
    bad_province = b.limit(1).withColumn("borrower_id", F.lit("BRWNEW")).withColumn("province_code", F.lit(" ON"))
    null_active = b.limit(1).withColumn("borrower_id", F.lit("BRWNULL")).withColumn("is_active", F.lit(None).cast("boolean"))
    orphan = clean.accounts.limit(1).withColumn("account_id", F.lit("ACCX")).withColumn("borrower_id", F.lit("BRWMISSING"))
    zero_co = clean.report.limit(1).withColumn("dpd_bucket", F.lit("charge_off")).withColumn(
        "estimated_loss_exposure_cad", F.lit(Decimal("0.00")).cast("decimal(38,2)")
    ).withColumn("snapshot_id", F.lit("s-zero"))
    negative = clean.report.limit(1).withColumn(
        "payment_shortfall_cad", F.lit(Decimal("-1.00")).cast("decimal(38,2)")
    ).withColumn("snapshot_id", F.lit("s-neg"))
    dirty = quality.QualityInputs(
        b.unionByName(dup).unionByName(bad_province).unionByName(null_active),
        clean.accounts.unionByName(orphan),
        clean.balances,
        clean.payments,
        clean.report.unionByName(zero_co).unionByName(negative),
        clean.summary,
        clean.bands,
    )
    got = {k: v for k, v in failures(dirty).items() if v}
    assert got == {
        ("unique", "staged_borrowers", "borrower_id"): 1,
        ("accepted_values", "staged_borrowers", "province_code"): 1,
        ("not_null", "staged_borrowers", "is_active"): 1,
        ("relationships", "staged_accounts", "borrower_id"): 1,
        ("chargeoff_exposure", "credit_report", "estimated_loss_exposure_cad"): 1,
        ("no_negative_shortfall", "credit_report", "payment_shortfall_cad"): 1,
    }
    kept = quality.failing_rows(dirty).collect()
    assert sorted((r.check_name, r.table_name, r.column_name) for r in kept) == sorted(got)
    assert [json.loads(r.row_json)["province_code"] for r in kept if r.check_name == "accepted_values"] == [" ON"]


def test_report_counts_stored_failing_rows(spark):
    rows = [
        ("accepted_values", "staged_borrowers", "province_code", '{"borrower_id":"1","province_code":" ON"}'),
        ("accepted_values", "staged_borrowers", "province_code", '{"borrower_id":"2","province_code":" ON"}'),
        ("accepted_values", "staged_borrowers", "province_code", '{"borrower_id":"3","province_code":""}'),
        ("not_null", "staged_borrowers", "province_code", '{"borrower_id":"4"}'),
        ("not_null", "staged_borrowers", "province_code", '{"borrower_id":"5"}'),
    ]
    failing = spark.createDataFrame(rows, "check_name string, table_name string, column_name string, row_json string")
    found = quality.quality_report(None, failing).collect()  # the tables are not searched again
    assert len(found) == 32 and sum(r.passed for r in found) == 30
    assert {(r.check_name, r.failures) for r in found if r.failures} == {("accepted_values", 2), ("not_null", 2)}
