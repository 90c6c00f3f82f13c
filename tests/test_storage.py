"""Stored tables on other file systems, stopped writes, CSV headers, and hand-computed dashboard rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.operators.monitoring import portfolio_by_month
from loanbook.plans import report_store
from loanbook.plans.build import report, stage
from loanbook.plans.loads import load_csv_feeds, payment_status_upsert, profile_columns
from loanbook.session import path_exists
from loanbook.sources import tables
from loanbook.sources.feeds import FEED_SCHEMAS, LENDING_FEEDS, load_csv_feed, load_feeds, received_before
from tests.compare import rows_of_spark


def test_tables_are_found_on_the_file_system_that_spark_uses(spark, scratch):
    spark.conf.set("fs.viewfs.mounttable.lake.link./data", f"file://{scratch}")
    spark.range(3).write.parquet("viewfs://lake/data/table")
    assert path_exists(spark, "viewfs://lake/data/table")
    assert path_exists(spark, f"{scratch}/table")
    assert not path_exists(spark, "viewfs://lake/data/other")


def test_a_first_write_that_was_stopped_counts_as_absent(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/table/_temporary/0")
    assert not path_exists(spark, f"{scratch}/table")


def test_a_payment_that_changes_month_is_stored_once(spark, scratch):
    def row(date, status, received):
        return ("PAY1", "ACC1", date, 10.0, "eft", status, received, None)

    rows = [
        row(dt.date(2025, 1, 31), "pending", dt.datetime(2025, 1, 31)),
        row(dt.date(2025, 2, 1), "settled", dt.datetime(2025, 2, 3)),
    ]
    raw = spark.createDataFrame(rows, FEED_SCHEMAS["raw_payments"])
    out = payment_status_upsert(spark, raw, f"{scratch}/payments", [dt.datetime(2025, 2, 1)]).collect()
    assert [(r.payment_id, r.payment_status) for r in out] == [("PAY1", "settled")]


def csv_file(folder, text, name="feed.csv"):
    with open(f"{folder}/{name}", "w", newline="") as file:
        file.write(text)
    return f"{folder}/{name}"


def test_csv_columns_match_by_name_and_text_survives(spark, scratch):
    kind = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("note", T.StringType()), T.StructField("at", T.DateType())])
    text = 'at,note,id\n2025-01-02," a ""b"", c\r\né\\",7\n,,\n,"",8\n'
    rows = load_csv_feed(spark, csv_file(scratch, text), kind).collect()
    assert [tuple(r) for r in rows] == [(7, ' a "b", c\r\né\\', dt.date(2025, 1, 2)), (None, None, None), (8, None, None)]


@pytest.mark.parametrize("text", ["id\n1\n", "id,note,at,more\n1,a,,\n", "id,note,when\n1,a,\n", "id,note,at\none,a,\n", "id,note,at\n1,a,soon\n"])
def test_csv_with_other_columns_or_unfit_values_fails(spark, scratch, text):
    kind = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("note", T.StringType()), T.StructField("at", T.DateType())])
    with pytest.raises(Exception, match="expected the columns|MALFORMED|FAILED_READ_FILE"):
        load_csv_feed(spark, csv_file(scratch, text), kind).collect()


def test_built_in_bands_stand_in_for_a_missing_file(spark, scratch):
    for name in LENDING_FEEDS:
        csv_file(scratch, ",".join(FEED_SCHEMAS[name].fieldNames()) + "\n", f"{name}.csv")
    profile = profile_columns(load_csv_feeds(spark, scratch)).where("table_name = 'risk_bands' OR column_name = 'closed_at'").collect()
    assert {(r.column_name, r.column_type, r.row_count, r.null_count, r.distinct_count) for r in profile} == {
        ("closed_at", "string", 0, 0, 0), ("band_id", "int", 5, 0, 5), ("band_name", "string", 5, 0, 5),
        ("min_score", "int", 5, 0, 5), ("max_score", "int", 5, 0, 5), ("risk_label", "string", 5, 0, 5),
    }
    csv_file(scratch, "risk_label,band_id,band_name,min_score,max_score\nhigh,1,poor,300,559\n", "risk_bands.csv")
    assert load_csv_feeds(spark, scratch)["risk_bands"].count() == 1


def test_portfolio_by_month_by_hand(spark):
    month = dt.date(2025, 3, 1)
    balances = spark.createDataFrame(
        [
            ("A", month, Decimal("100.00"), Decimal("0.5000"), "charge_off", True, False),
            ("B", month, Decimal("50.50"), Decimal("0.2000"), "charge_off", False, True),
            ("B", month, Decimal("10.00"), None, "current", False, True),
            ("X", month, Decimal("99.00"), None, "current", False, True),  # no such account
        ],
        "account_id string, snapshot_month date, statement_balance_cad decimal(12,2), utilization_rate decimal(8,4),"
        " dpd_bucket string, made_no_payment boolean, paid_in_full boolean",
    )
    accounts = spark.createDataFrame([("A", "credit_line"), ("B", "credit_line")], "account_id string, product_type string")
    charged, current = portfolio_by_month(balances, accounts).collect()
    assert (charged.month, charged.account_count, charged.total_balance_cad) == ("2025-03", 2, Decimal("150.50"))
    assert charged.estimated_loss_cad == Decimal("127.93")  # 85% of 150.50, half up
    assert (charged.no_payment_count, charged.paid_full_count, float(charged.avg_utilization_pct)) == (1, 1, 35.0)
    assert (current.account_count, current.estimated_loss_cad, current.avg_utilization_pct) == (1, Decimal("0.00"), None)


def stop_after(monkeypatch, name, part):
    """Make the table function `name` write only `part` of its rows once, then fail."""
    whole = getattr(tables, name)

    def stopped(df, *args, **kwargs):
        monkeypatch.setattr(tables, name, whole)
        whole(df.where(part), *args, **kwargs)
        raise InterruptedError

    monkeypatch.setattr(tables, name, stopped)


def test_a_refresh_stopped_between_partitions_is_completed(spark, sf0001, scratch, monkeypatch):
    feeds = load_feeds(spark, sf0001)
    earlier, now = stage(received_before(feeds, dt.datetime(2025, 2, 1))), stage(feeds)
    report_store.full_build(earlier, f"{scratch}/a")
    report_store.full_build(earlier, f"{scratch}/b")
    expected = report_store.incremental_refresh(now, f"{scratch}/a", f"{scratch}/tmp")
    stop_after(monkeypatch, "overwrite_partitions", "snapshot_month_key = 202504")
    with pytest.raises(InterruptedError):
        report_store.incremental_refresh(now, f"{scratch}/b", f"{scratch}/tmp")
    again = report_store.incremental_refresh(now, f"{scratch}/b", f"{scratch}/tmp")
    assert rows_of_spark(again) == rows_of_spark(expected)


def test_a_stopped_first_write_is_repeated_and_an_empty_report_built(spark, sf0001, scratch, monkeypatch):
    feeds = load_feeds(spark, sf0001)
    now = stage(feeds)
    empty = stage(feeds.restrict(keep_balances=F.lit(False)))
    tables.PartitionedTable(spark, f"{scratch}/r", "snapshot_month_key").replace_all(report(empty))
    stop_after(monkeypatch, "write_table", "snapshot_month_key < 202301")
    with pytest.raises(InterruptedError):
        report_store.incremental_refresh(now, f"{scratch}/r", f"{scratch}/tmp")
    assert rows_of_spark(report_store.incremental_refresh(now, f"{scratch}/r", f"{scratch}/tmp")) == rows_of_spark(
        report_store.ordered(report(now))
    )


def test_stopped_payment_merges_resume(spark, sf0001, scratch, monkeypatch):
    raw = load_feeds(spark, sf0001).payments
    cutoffs = [dt.datetime(2024, 6, 1), dt.datetime(2025, 1, 1)]
    expected = rows_of_spark(payment_status_upsert(spark, raw, f"{scratch}/a", cutoffs))
    for name in ("write_table", "overwrite_partitions"):
        stop_after(monkeypatch, name, "payment_month > '2024-02-01'")
        with pytest.raises(InterruptedError):
            payment_status_upsert(spark, raw, f"{scratch}/b", cutoffs)
    assert rows_of_spark(payment_status_upsert(spark, raw, f"{scratch}/b", cutoffs)) == expected
