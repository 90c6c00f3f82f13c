"""One warehouse over several nights: stops, repeats, changed months and the comparison of its states."""

import datetime as dt
from dataclasses import replace
from decimal import Decimal

import pytest

from loanbook import jobs
from loanbook.config import UTC, RiskConfig
from loanbook.operators.reporting import portfolio_risk_summary
from loanbook.plans import nightly, report_store
from loanbook.plans.build import stage
from loanbook.plans.summary_store import refresh_summary
from loanbook.sources.feeds import load_extracts, load_feeds, received_before
from loanbook.sources.tables import PartitionedTable
from tests.compare import rows_of_spark

CUTOFF = dt.datetime(2025, 2, 1, tzinfo=UTC)


def test_unchanged_rows_pair_one_to_one(spark):
    schema = "k string, x double, n int, _loaded_at string"
    before = spark.createDataFrame([("a", 1.0, 1, "1"), ("a", 1.0, 1, "1"), ("b", None, 2, "1"), (None, 0.5, None, "1"), ("c", 3.0, 3, "1")], schema)
    after = spark.createDataFrame([("a", 1.0 + 1e-12, 1, "2"), ("b", None, 2, "2"), (None, 0.5, None, "2"), ("c", 3.1, 3, "2"), ("d", 3.0, 3, "2")], schema)
    assert nightly.unchanged_rows(before, after).first()[0] == 3


def test_rows_without_floats_are_paired_without_a_join(spark):
    schema = "k string, n decimal(10,2), _loaded_at string"
    before = spark.createDataFrame([("a", Decimal(1), "1"), ("a", Decimal(1), "1"), (None, None, "1"), ("b", Decimal(2), "1")], schema)
    after = spark.createDataFrame([("a", Decimal(1), "2"), (None, None, "2"), (None, None, "2"), ("b", Decimal(3), "2")], schema)
    found = nightly.unchanged_rows(before, after)
    assert found.first()[0] == 2
    assert nightly.unchanged_rows(before.limit(0), after).first()[0] == 0
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_summary_follows_the_months_that_the_report_changed(spark, sf0001, scratch):
    feeds = load_feeds(spark, sf0001)
    report, summary = f"{scratch}/report", f"{scratch}/summary"
    report_store.full_build(stage(received_before(feeds, CUTOFF)), report)
    refresh_summary(spark, report, summary, scratch)
    refreshed = report_store.incremental_refresh(stage(feeds), report, scratch)
    found = refresh_summary(spark, report, summary, scratch)
    assert rows_of_spark(found) == rows_of_spark(portfolio_risk_summary(refreshed))
    rewritten = PartitionedTable(spark, report, report_store.PARTITION).changed_since(0)[1]
    assert "202410" in rewritten and "202312" not in rewritten

    # a bucket that empties is gone, and so is a month
    table = PartitionedTable(spark, report, report_store.PARTITION)
    table.replace(refreshed.where("snapshot_month_key = 202501 AND dpd_bucket = 'current'"), f"{scratch}/less", [202501, 202502])
    found = rows_of_spark(refresh_summary(spark, report, summary, scratch))
    assert found == rows_of_spark(portfolio_risk_summary(report_store.read_report(spark, report)))
    assert {r[2] for r in found if r[0] == "2025-01-01"} == {"current"} and not [r for r in found if r[0] == "2025-02-01"]
    assert rows_of_spark(refresh_summary(spark, report, summary, scratch)) == found


class Stop(Exception):
    """Raised in place of a step."""


@pytest.mark.parametrize("step", ["incremental_refresh", "quality_report"])
def test_a_stopped_night_goes_on_and_a_finished_one_stays(spark, sf0001, scratch, monkeypatch, step):
    feeds, extracts = load_feeds(spark, sf0001), load_extracts(spark, sf0001)
    house = nightly.Warehouse(spark, scratch)
    first = replace(RiskConfig(), as_of=dt.date(2025, 1, 31), run_ts=dt.datetime(2025, 1, 31, tzinfo=UTC))
    house.run_night(received_before(feeds, CUTOFF), extracts.where("extract_ts < '2025-02-01'"), first)

    def stop(*args):
        raise Stop

    with monkeypatch.context() as patched:
        patched.setattr(nightly, step, stop)
        with pytest.raises(Stop):
            house.run_night(feeds, extracts)
    house.run_night(feeds, extracts)
    once = {name: rows_of_spark(table) for name, table in house.tables().items()}
    if step == "incremental_refresh":
        house.run_night(feeds, extracts)
        assert {name: rows_of_spark(table) for name, table in house.tables().items()} == once
    straight = WHOLE.setdefault("warehouse", once)
    assert once == straight and len(once["data_quality_report"]) == 32


WHOLE: dict = {}


def test_two_nights_are_compared(spark, sf0001):
    rows = {r.table_name: r for r in jobs.nightly_warehouse_refresh(spark, sf0001).collect()}
    assert set(rows) == {"credit_report", "portfolio_risk_summary", "data_quality_report", "borrower_history"}
    assert all(0 < r.rows_unchanged <= r.rows_before <= r.rows_after for r in rows.values())
    assert rows["data_quality_report"].rows_after == 32
