"""The stored monthly credit report: full build, incremental refresh, restatement, drift audit.

The report is a Parquet table partitioned by `snapshot_month_key` (yyyyMM).
A full build replaces it entirely. A refresh or restatement recomputes a
range of months from the current feeds, merges them on `snapshot_id` with the
stored rows of those months, stages the result in a fresh folder, and then
overwrites only those month partitions; older partitions are not read or
rewritten. Recomputed months get their lags and trailing counts from each
account's whole history. A refresh that was stopped is completed by the next one.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.operators.reporting import REPORT_COLUMNS
from loanbook.plans.build import StagedFeeds, report
from loanbook.session import visible_names
from loanbook.sources.tables import PartitionedTable, merge_upsert, read_table

PARTITION = "snapshot_month_key"


def month_key(d: dt.date) -> int:
    return d.year * 100 + d.month


def shift_months(d: dt.date, months: int) -> dt.date:
    """Calendar month shift that clamps the day, like add_months."""
    y, m = divmod(d.year * 12 + d.month - 1 + months, 12)
    m += 1
    last = [31, 29 if (y % 4 == 0 and (y % 100 != 0 or y % 400 == 0)) else 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31]
    return dt.date(y, m, min(d.day, last[m - 1]))


def ordered(df: DataFrame, columns: list[str] = REPORT_COLUMNS) -> DataFrame:
    """Report columns in their canonical order, then any extra columns."""
    extra = [c for c in df.columns if c not in columns]
    return df.select(*[c for c in columns if c in df.columns], *extra)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    return ordered(read_table(spark, path, merge_schema=True))


def full_build(staged: StagedFeeds, path: str) -> DataFrame:
    """Build the whole report and replace any stored report at `path`."""
    spark = staged.balances.sparkSession
    PartitionedTable(spark, path, PARTITION).replace_all(report(staged))
    return read_report(spark, path)


def stored_months(spark: SparkSession, path: str) -> list[int]:
    """The month keys of the stored partitions, latest first, from the folder names alone."""
    keys = [name.partition("=")[2] for name in visible_names(spark, path)]
    return sorted((int(key) for key in keys if key.isdigit()), reverse=True)


def _stored_high_water(spark: SparkSession, path: str) -> dt.date | None:
    """The stored report's latest statement date, or None when it has no dated rows.

    Only the latest month partition is scanned; earlier ones only where it is empty.
    """
    if not PartitionedTable(spark, path, PARTITION).ready():
        return None
    stored = read_table(spark, path)
    for key in stored_months(spark, path):
        latest = stored.where(F.col(PARTITION) == key).agg(F.max("snapshot_month")).first()[0]
        if latest is not None:
            return latest
    return None


def incremental_refresh(staged: StagedFeeds, path: str, scratch: str, since: dt.date | None = None) -> DataFrame:
    """Recompute the stored report's latest month and the three before it, merge on snapshot_id.

    `since` moves the horizon back to the month of earlier rows known to have
    arrived. With no stored report, or an empty one, this is a full build. Rows
    before the horizon keep their stored values even if the feeds changed.
    """
    spark = staged.balances.sparkSession
    high_water = _stored_high_water(spark, path)
    if high_water is None:
        return full_build(staged, path)
    horizon = shift_months(high_water, -staged.cfg.restatement_months)
    if since is not None:
        horizon = min(horizon, since.replace(day=1))
    touched = read_table(spark, path, merge_schema=True).where(F.col(PARTITION) >= month_key(horizon))
    merged = merge_upsert(touched, report(staged, since=horizon), ["snapshot_id"])
    PartitionedTable(spark, path, PARTITION).replace(merged, f"{scratch.rstrip('/')}/merge-{uuid.uuid4().hex[:12]}")
    return read_report(spark, path)


def restate_range(staged: StagedFeeds, path: str, first: dt.date, last: dt.date, scratch: str) -> DataFrame:
    """Replace the months first..last (by month) of the stored report with fresh values.

    Stored rows of those months are all replaced, also where no fresh row
    follows; other months stay as stored.
    """
    spark = staged.balances.sparkSession
    table = PartitionedTable(spark, path, PARTITION)
    table.ready()
    first_key, last_key = month_key(first), month_key(last)
    fresh = report(staged, since=first.replace(day=1)).where(
        (F.year("snapshot_month") * 100 + F.month("snapshot_month")).between(first_key, last_key)
    )
    held = [key for key in stored_months(spark, path) if first_key <= key <= last_key]
    table.replace(fresh, f"{scratch.rstrip('/')}/restate-{uuid.uuid4().hex[:12]}", held)
    return read_report(spark, path)


def drift(incremental: DataFrame, full: DataFrame, ignore: tuple[str, ...] = ("_loaded_at", "_run_id")) -> DataFrame:
    """Account-months where an incrementally refreshed report differs from a full rebuild.

    side: 'incremental_only', 'full_only', 'repeated' (a snapshot_id occurring
    more than once on a side), or 'both' with the differing columns listed. A
    snapshot_id stands for an account and a month, so rows meet by account: a report
    just built lies that way already and only the stored one is moved.
    """
    cols = sorted({*incremental.columns, *full.columns} - {"snapshot_id", "account_id", *ignore})
    keys = ["account_id", "snapshot_id"]

    def side(df: DataFrame, tag: str) -> DataFrame:
        fields = [F.col(c) if c in df.columns else F.lit(None).alias(c) for c in cols]
        return df.groupBy(*keys).agg(
            F.count(F.lit(1)).alias(f"{tag}_n"), F.first(F.struct(*fields)).alias(f"{tag}_r")
        )

    j = side(incremental.repartition("account_id"), "i").join(side(full, "f"), keys, "full")
    diffs = F.array_compact(
        F.array(*[F.when(~F.col(f"i_r.{c}").eqNullSafe(F.col(f"f_r.{c}")), F.lit(c)) for c in cols])
    )
    s = (
        F.when((F.col("i_n") > 1) | (F.col("f_n") > 1), "repeated")
        .when(F.col("f_n").isNull(), "incremental_only")
        .when(F.col("i_n").isNull(), "full_only")
        .otherwise("both")
    )
    out = j.select(
        "snapshot_id",
        F.coalesce(F.col("i_r.snapshot_month"), F.col("f_r.snapshot_month")).alias("snapshot_month"),
        s.alias("side"),
        F.when(s == "both", diffs).otherwise(F.array().cast("array<string>")).alias("differing_columns"),
    )
    return out.where((F.col("side") != "both") | (F.size("differing_columns") > 0))

