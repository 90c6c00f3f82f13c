"""Landing, upserts, arrival batches and schema evolution on stored tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loanbook.config import UTC
from loanbook.operators.staging import clean_payments
from loanbook.plans import loads
from loanbook.sources.feeds import FEED_SCHEMAS, FeedSchemaError, load_feeds, read_feed
from tests.compare import rows_of_spark

CUT = dt.datetime(2025, 3, 1, tzinfo=UTC)


def test_ingest_lands_every_row_and_rejects_wrong_schema(spark, sf001, scratch):
    counts = {r.table_name: r.row_count for r in loads.ingest_raw_feeds(spark, sf001, f"{scratch}/landed").collect()}
    feeds = load_feeds(spark, sf001)
    assert counts["raw_payments"] == feeds.payments.count()
    landed = spark.read.schema(FEED_SCHEMAS["raw_accounts"]).parquet(f"{scratch}/landed/raw_accounts")
    assert rows_of_spark(landed) == rows_of_spark(feeds.accounts)
    wrong = f"{scratch}/wrong"
    feeds.accounts.withColumn("cycle_due_day", F.col("cycle_due_day").cast("string")).write.parquet(wrong)
    with pytest.raises(FeedSchemaError):
        read_feed(spark, wrong, "raw_accounts")


def test_payment_upsert_replaces_matches_and_is_idempotent(spark, sf001, scratch):
    raw = load_feeds(spark, sf001).payments
    out = loads.payment_batch_upsert(spark, raw, f"{scratch}/p", CUT)
    early, late = loads.split_by_arrival(raw, CUT)
    late_ids = {r.payment_id for r in late.select("payment_id").collect()} - {None}
    kept = clean_payments(early).where(~F.col("payment_id").isin(*late_ids) | F.col("payment_id").isNull())
    assert rows_of_spark(out) == rows_of_spark(kept.unionByName(clean_payments(late)))
    table = loads.VersionedTable(spark, f"{scratch}/p")
    again = loads.upsert_batch(table, clean_payments(late), ["payment_id"])
    assert rows_of_spark(again) == rows_of_spark(out)


def test_latest_payment_version_does_not_depend_on_batches(spark, sf001, scratch):
    raw = load_feeds(spark, sf001).payments
    one = loads.payment_status_upsert(spark, raw, f"{scratch}/a", [])
    three = loads.payment_status_upsert(
        spark, raw, f"{scratch}/b", [dt.datetime(2023, 1, 1, tzinfo=UTC), CUT]
    )
    assert rows_of_spark(one) == rows_of_spark(three)
    assert one.count() == one.select("payment_id").distinct().count()
    # resuming after the last committed batch changes nothing
    resumed = loads.payment_status_upsert(spark, raw, f"{scratch}/b", [dt.datetime(2023, 1, 1, tzinfo=UTC), CUT])
    assert rows_of_spark(resumed) == rows_of_spark(three)


def test_schema_evolution_keeps_old_and_new_columns(spark, sf001, scratch):
    raw = load_feeds(spark, sf001).balances
    out = loads.balance_schema_evolution(spark, raw, f"{scratch}/s", dt.datetime(2025, 1, 1, tzinfo=UTC))
    assert out.columns[-5:] == ["snapshot_month_key", "paid_at_least_minimum", "paid_in_full", "made_no_payment", "_loaded_at"]
    assert out.where(F.col("snapshot_month_key").isNull() & F.col("_loaded_at").isNull()).count() == 0
    assert out.count() == raw.where("balance_id is not null and account_id is not null and snapshot_month is not null").count()


def test_quarantine_and_loaded_rows_partition_each_feed(spark, odd):
    from loanbook.operators import staging

    f = load_feeds(spark, odd)
    feeds = (f.borrowers, f.accounts, f.balances, f.payments)
    rejected = staging.quarantine_rejected_rows(*feeds)
    kept = staging.accepted_rows(*feeds)
    by_table = {r.table_name: r["count"] for r in rejected.groupBy("table_name").count().collect()}
    for table, raw in zip(kept, feeds):
        assert kept[table].count() + by_table.get(table, 0) == raw.count()
        assert kept[table].columns == raw.columns
