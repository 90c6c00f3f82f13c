"""Streams over a feed split into files by arrival, with a stop and restart, equal batch results."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F
from loanbook.operators.monitoring import delinquency_trend
from loanbook.operators.staging import clean_balances, clean_payments
from loanbook.plans.build import report, stage
from loanbook.plans.history_runs import history_from_extracts
from loanbook.plans.report_store import ordered
from loanbook.sources.feeds import load_extracts, load_feeds
from loanbook.streaming import history as stream_history
from loanbook.streaming import statements as stream_statements
from tests.compare import rows_of_spark


def split_by_arrival(df, column, folder, parts):
    """Write `df` as `parts` files, oldest arrivals first; return the file paths."""
    ranked = df.withColumn("__part", F.ntile(parts).over(Window.orderBy(column)))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"part-{i:03d}")
        ranked.where(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def stage_files(paths, target):
    """Move whole written folders' parquet files into one stream source folder."""
    os.makedirs(target, exist_ok=True)
    for p in paths:
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                os.replace(os.path.join(p, name), os.path.join(target, f"{os.path.basename(p)}-{name}"))


def test_delinquency_trend_stream_with_restart(spark, sf001, scratch):
    raw = load_feeds(spark, sf001).balances
    parts = split_by_arrival(raw, "received_at", f"{scratch}/parts", 4)
    src, work = f"{scratch}/src", f"{scratch}/work"
    stage_files(parts[:3], src)
    stream_statements.streaming_delinquency_trend(spark, src, work, files_per_batch=2).collect()
    stage_files(parts[3:], src)
    got = stream_statements.streaming_delinquency_trend(spark, src, work, files_per_batch=2)
    assert rows_of_spark(got) == rows_of_spark(delinquency_trend(clean_balances(raw)))


def test_borrower_history_stream_equals_batch_and_rejects_old_extracts(spark, sf001, scratch):
    extracts = load_extracts(spark, sf001)
    expected = rows_of_spark(history_from_extracts(spark, extracts, f"{scratch}/batch"))
    parts = split_by_arrival(extracts, "extract_ts", f"{scratch}/parts", 9)
    src, work = f"{scratch}/src", f"{scratch}/work"
    stage_files(parts[:5], src)
    stream_history.streaming_borrower_history(spark, src, work, files_per_batch=2, end_of_stream=False).collect()
    stage_files(parts[5:], src)
    got = stream_history.streaming_borrower_history(spark, src, work, files_per_batch=2)
    assert rows_of_spark(got) == expected
    # a late file for an extract already applied is rejected and changes nothing
    old = extracts.where(F.col("extract_ts") == extracts.agg(F.min("extract_ts")).first()[0]).limit(50)
    late = split_by_arrival(old.withColumn("credit_score_band", F.lit("poor")), "borrower_id", f"{scratch}/late", 1)
    stage_files(late, src)
    again = stream_history.streaming_borrower_history(spark, src, work, files_per_batch=2)
    assert rows_of_spark(again) == expected


def test_report_refresh_does_not_depend_on_batches(spark, sf0001, scratch):
    feeds = load_feeds(spark, sf0001)
    files = split_by_arrival(feeds.balances, "received_at", f"{scratch}/parts", 3)
    stage_files([files[2], files[0], files[1]], f"{scratch}/balances")
    sources = {name: f"{sf0001}/{name}.parquet" for name in ("raw_borrowers", "raw_accounts", "raw_payments", "risk_bands")}
    sources["raw_monthly_balances"] = f"{scratch}/balances"
    many = stream_statements.streaming_report_refresh(spark, sources, f"{scratch}/many", files_per_batch=1)
    assert rows_of_spark(many) == rows_of_spark(ordered(report(stage(feeds))))
