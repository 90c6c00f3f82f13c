"""Landing and merging feed batches: ingest, payment upserts, statement schema evolution."""

from __future__ import annotations

import datetime as dt
import functools
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.config import RiskConfig
from loanbook.operators.analytics import latest_payment_versions
from loanbook.operators.staging import clean_balances, clean_payments, incremental_date_filter
from loanbook.sources.feeds import FEED_SCHEMAS, LENDING_FEEDS, feed_path, load_csv_feed, read_feed
from loanbook.sources.lookups import risk_bands
from loanbook.session import path_exists
from loanbook.sources.tables import (
    PartitionedTable,
    VersionedTable,
    append_new_columns,
    merge_upsert,
    read_table,
    write_table,
)

INGESTED_FEEDS = ("raw_borrowers", "raw_accounts", "raw_monthly_balances", "raw_payments", "risk_bands")


def ingest_raw_feeds(spark: SparkSession, source_dir: str, target_dir: str) -> DataFrame:
    """Land each feed, read with its declared schema, as its own table, content unchanged.

    Returns one row per table with the rows written, counted on the landed
    table. A feed whose columns differ from its declared schema fails the job.
    """
    counts = []
    for name in INGESTED_FEEDS:
        df = read_feed(spark, feed_path(source_dir, name), name)
        out = f"{target_dir.rstrip('/')}/{name}"
        write_table(df, out)
        landed = read_table(spark, out, schema=FEED_SCHEMAS[name])
        counts.append(landed.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count"))
    out_df = counts[0]
    for c in counts[1:]:
        out_df = out_df.unionByName(c)
    return out_df


def load_csv_feeds(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The lending feeds delivered as `<folder>/<name>.csv`, and the band lookup.

    Where no band file comes, the built-in bands are used.
    """
    feeds = {name: load_csv_feed(spark, f"{folder}/{name}.csv", FEED_SCHEMAS[name]) for name in LENDING_FEEDS}
    bands = f"{folder}/risk_bands.csv"
    delivered = path_exists(spark, bands)
    return feeds | {"risk_bands": load_csv_feed(spark, bands, FEED_SCHEMAS["risk_bands"]) if delivered else risk_bands(spark)}


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: its type, the table's rows, NULLs and distinct values."""
    parts = []
    for name, table in tables.items():
        columns = [
            F.struct(
                F.lit(column).alias("column_name"),
                F.lit(kind).alias("column_type"),
                F.count("*").alias("row_count"),
                F.count_if(F.col(column).isNull()).alias("null_count"),
                F.count_distinct(column).alias("distinct_count"),
            )
            for column, kind in table.dtypes
        ]
        parts.append(table.agg(F.array(*columns).alias("columns")).select(F.lit(name).alias("table_name"), F.inline("columns")))
    return functools.reduce(DataFrame.union, parts)


def split_by_arrival(raw: DataFrame, cutoff: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Rows received before the cut-off, and rows received at or after it."""
    ts = F.lit(cutoff).cast("timestamp")
    return raw.where(F.col("received_at") < ts), raw.where(F.col("received_at") >= ts)


def upsert_batch(table: VersionedTable, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Merge a batch into a stored table on `keys` and commit the result as a new state."""
    current = table.read()
    merged = updates if current is None else merge_upsert(current, updates, keys)
    return table.commit(merged)


def payment_batch_upsert(
    spark: SparkSession, raw_payments: DataFrame, root: str, cutoff: dt.datetime, cfg: RiskConfig = RiskConfig()
) -> DataFrame:
    """Store the payments received before `cutoff`, then upsert the later batch on payment_id."""
    before, after = split_by_arrival(raw_payments, cutoff)
    table = VersionedTable(spark, root)
    table.commit(clean_payments(before, cfg))
    return upsert_batch(table, clean_payments(after, cfg), ["payment_id"])


def merge_payment_versions(current: DataFrame | None, arrivals: DataFrame) -> DataFrame:
    """Keep one row per payment id: the latest received version across stored and arriving rows."""
    rows = arrivals if current is None else current.unionByName(arrivals)
    return latest_payment_versions(rows)


def merge_payment_batch(spark: SparkSession, store: str, batch: DataFrame, scratch: str) -> None:
    """Merge one arrival batch into the current-payments table, rewriting only touched months.

    The table is partitioned by payment month. Touched months are those of the
    batch plus any month still holding an older version of a batch payment
    (found with a semi-join on payment_id over two columns). Those partitions
    are resolved again to the latest version per payment and replaced; a month
    whose only payments moved away becomes empty. All other months are neither
    read nor written.
    """
    table = PartitionedTable(spark, store, "payment_month")
    if not table.ready():
        table.replace_all(merge_payment_versions(None, batch))
        return
    ids = batch.select("payment_id").distinct()
    moved = read_table(spark, store).select("payment_id", "payment_month").join(ids, "payment_id", "left_semi")
    held = [r[0] for r in moved.select("payment_month").distinct().collect()]
    months = {*held, *(r[0] for r in batch.select("payment_month").distinct().collect())}
    merged = merge_payment_versions(table.rows_in(list(months)).select(*batch.columns), batch)
    table.replace(merged, scratch, held)


def payment_status_upsert(
    spark: SparkSession, raw_payments: DataFrame, root: str, cutoffs: list[dt.datetime], cfg: RiskConfig = RiskConfig()
) -> DataFrame:
    """Merge payment arrivals batch by batch (split at `cutoffs`), latest received version winning.

    Committed batch numbers are logged; a rerun after a stop resumes after the
    last committed batch, and re-merging a half-applied batch gives the same
    table because the latest version simply competes with itself.
    """
    staged = clean_payments(raw_payments, cfg, keep_received_at=True)
    store, log = f"{root}/current", f"{root}/_batches"
    done = -1
    if path_exists(spark, log):
        done = spark.read.parquet(log).agg(F.max("batch_id")).first()[0]
    bounds = [None, *cutoffs, None]
    for batch_id, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        if batch_id <= done:
            continue
        batch = staged
        if lo is not None:
            batch = batch.where(F.col("received_at") >= F.lit(lo).cast("timestamp"))
        if hi is not None:
            batch = batch.where(F.col("received_at") < F.lit(hi).cast("timestamp"))
        merge_payment_batch(spark, store, batch, f"{root}/_scratch/{batch_id}-{uuid.uuid4().hex[:8]}")
        spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("append").parquet(log)
    return read_table(spark, store).select(*staged.columns)


def balance_schema_evolution(
    spark: SparkSession, raw_balances: DataFrame, root: str, cutoff: dt.datetime, cfg: RiskConfig = RiskConfig()
) -> DataFrame:
    """Append a statement batch that gained and lost columns to a stored statements table.

    The stored table holds the early rows without the payment flags and load
    time; the later batch carries those but lacks the month key. Appending
    writes new files beside the old ones; reading merges the file schemas, so
    old rows show NULL in new columns and new rows NULL in vanished ones.
    """
    before, after = split_by_arrival(raw_balances, cutoff)
    stored = clean_balances(before, cfg).drop("paid_at_least_minimum", "paid_in_full", "made_no_payment", "_loaded_at")
    batch = clean_balances(after, cfg).drop("snapshot_month_key")
    write_table(stored, root)
    write_table(batch, root, mode="append")
    merged = read_table(spark, root, merge_schema=True)
    return merged.select(*append_new_columns(stored.limit(0), batch.limit(0)).columns)


def incremental_payment_slice(
    staged_payments: DataFrame, target: DataFrame | None, buffer_days: int = 3
) -> DataFrame:
    """Staged payments an incremental load must reprocess, given the stored target.

    The target's latest payment date is read as one scalar; with no target
    (or an empty one) every row is kept.
    """
    high_water = None if target is None else target.agg(F.max("payment_date")).first()[0]
    if target is not None and high_water is None:
        return staged_payments
    return incremental_date_filter(
        staged_payments.where(F.col("payment_date").isNotNull()) if high_water is not None else staged_payments,
        "payment_date",
        high_water,
        buffer_days,
    )
