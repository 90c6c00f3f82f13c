"""Statement-feed streams: the monthly delinquency trend and the report refresh."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.config import RiskConfig
from loanbook.functions.expressions import rounded_ratio
from loanbook.operators.monitoring import TREND_BANDS, TREND_COLUMNS, month_text
from loanbook.operators.staging import clean_balances
from loanbook.plans.build import stage
from loanbook.plans.report_store import incremental_refresh, read_report
from loanbook.sources.feeds import FEED_SCHEMAS, Feeds, read_feed_stream
from loanbook.session import path_exists
from loanbook.sources.tables import BatchLog, read_table, upsert_partitions, write_table
from loanbook.streaming.common import run_available

ACCOUNT_MONTH_KEYS = ["month", "account_id"]


def account_month_flags(staged: DataFrame, cfg: RiskConfig) -> DataFrame:
    """Per month and account: whether it had a statement in each band and any not current.

    Flags only ever turn on, so the running max is exact under late and
    corrected statements, and the trend is a plain sum of flags.
    """
    bucket = F.col("dpd_bucket")
    flags = [F.max(bucket.isin(*labels).cast("int")).alias(name) for name, labels in TREND_BANDS.items()]
    return (
        staged.where(F.col("snapshot_month") >= F.lit(cfg.trend_dashboard_since))
        .groupBy(month_text("snapshot_month").alias("month"), "account_id")
        .agg(*flags, F.max((bucket != "current").cast("int")).alias("not_current"))
    )


def trend_from_flags(flags: DataFrame) -> DataFrame:
    sums = [F.sum(name).cast("bigint").alias(name) for name in TREND_BANDS]
    return (
        flags.groupBy("month")
        .agg(*sums, F.count(F.lit(1)).alias("total_accounts"), F.sum("not_current").alias("__nc"))
        .withColumn("delinquency_rate_pct", rounded_ratio("__nc", "total_accounts", 2, 100))
        .select(*TREND_COLUMNS)
        .orderBy("month")
    )


def streaming_delinquency_trend(
    spark: SparkSession, source: str, work_dir: str, cfg: RiskConfig = RiskConfig(), files_per_batch: int | None = None
) -> DataFrame:
    """Keep the monthly delinquency trend current from the statement feed read as a stream.

    Exact distinct counts: the per-(month, account) flags are streaming state;
    each batch's updated flags replace their keys in a stored table, from which
    the trend is summed. A late statement only changes its own month.
    """
    store = f"{work_dir}/flags"
    log = BatchLog(spark, f"{work_dir}/applied_batches")
    staged = clean_balances(read_feed_stream(spark, source, "raw_monthly_balances", files_per_batch), cfg)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= log.last():
            return
        upsert_partitions(spark, store, batch, ACCOUNT_MONTH_KEYS, "month", f"{work_dir}/scratch/{batch_id}-{uuid.uuid4().hex[:8]}")
        log.record(batch_id)

    run_available(account_month_flags(staged, cfg), f"{work_dir}/checkpoint", on_batch)
    empty = account_month_flags(clean_balances(spark.createDataFrame([], FEED_SCHEMAS["raw_monthly_balances"]), cfg), cfg)
    flags = read_table(spark, store).select(*empty.columns) if path_exists(spark, store) else empty
    return trend_from_flags(flags)


def land_stream(spark: SparkSession, source: str, name: str, landing: str, checkpoint: str, files_per_batch: int | None) -> None:
    """Copy a feed stream into `landing`, one folder per batch id (a replay overwrites its own folder)."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, f"{landing}/batch={batch_id}")

    run_available(read_feed_stream(spark, source, name, files_per_batch), checkpoint, on_batch, "append")


def streaming_report_refresh(
    spark: SparkSession,
    sources: dict[str, str],
    work_dir: str,
    cfg: RiskConfig = RiskConfig(),
    files_per_batch: int | None = None,
) -> DataFrame:
    """Refresh the stored report once per statement micro-batch from the landed feeds.

    Payments are landed first; then every statement batch is landed and the
    stored report refreshed from all landed rows, from the earliest month on
    that new statements or payments fall in. So the report is the same however
    rows are dealt over batches. Payments that come without statements refresh it too.
    Borrowers, accounts and bands are dimension tables read as they stand.
    """
    pay_landing = f"{work_dir}/landed/raw_payments"
    bal_landing = f"{work_dir}/landed/raw_monthly_balances"
    report_path = f"{work_dir}/credit_report"
    land_stream(spark, sources["raw_payments"], "raw_payments", pay_landing, f"{work_dir}/cp_payments", files_per_batch)
    dims = {
        name: spark.read.schema(FEED_SCHEMAS[name]).parquet(sources[name])
        for name in ("raw_borrowers", "raw_accounts", "risk_bands")
    }

    reflected = BatchLog(spark, f"{work_dir}/reflected_payments")

    def refresh(statements_since: dt.date | None) -> None:
        numbered = T.StructType([*FEED_SCHEMAS["raw_payments"].fields, T.StructField("batch", T.LongType())])
        landed = spark.read.schema(numbered).parquet(pay_landing)
        new = landed.where(F.col("batch") > reflected.last()).agg(F.min("payment_date"), F.max("batch")).first()
        feeds = Feeds(
            borrowers=dims["raw_borrowers"],
            accounts=dims["raw_accounts"],
            balances=read_table(spark, bal_landing, schema=FEED_SCHEMAS["raw_monthly_balances"]),
            payments=read_table(spark, pay_landing, schema=FEED_SCHEMAS["raw_payments"]),
            bands=dims["risk_bands"],
        )
        since = min((d for d in (statements_since, new[0]) if d is not None), default=None)
        if statements_since is None and new[1] is None:
            return
        incremental_refresh(stage(feeds, cfg), report_path, f"{work_dir}/scratch", since)
        if new[1] is not None:
            reflected.record(new[1])

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, f"{bal_landing}/batch={batch_id}")
        refresh(batch.agg(F.min("snapshot_month")).first()[0])

    run_available(
        read_feed_stream(spark, sources["raw_monthly_balances"], "raw_monthly_balances", files_per_batch),
        f"{work_dir}/cp_balances",
        on_batch,
        "append",
    )
    refresh(None)
    return read_report(spark, report_path)
