"""The stored portfolio summary, kept in step with the stored report month by month.

The report notes which month partitions each refresh rewrote. The summary remembers
the last of these changes it reflects, and rebuilds only the months changed since. A
month is replaced whole, so a bucket that has emptied disappears. A refresh that was
stopped is completed by the next one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.operators.reporting import portfolio_risk_summary
from loanbook.plans.report_store import PARTITION
from loanbook.sources.tables import NO_VALUE, BatchLog, PartitionedTable, read_table


def summary_by_month(report: DataFrame) -> DataFrame:
    key = (F.year("snapshot_month") * 100 + F.month("snapshot_month")).cast("int")
    return portfolio_risk_summary(report).withColumn(PARTITION, key)


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path).drop(PARTITION)


def refresh_summary(spark: SparkSession, report_path: str, path: str, scratch: str) -> DataFrame:
    """Rebuild the summary's months that the report at `report_path` changed since the last refresh."""
    report, summary = PartitionedTable(spark, report_path, PARTITION), PartitionedTable(spark, path, PARTITION)
    report.ready()
    reflected = BatchLog(spark, f"{path}_reflected")
    last, months = report.changed_since(reflected.last())
    if not summary.ready() or months is None:
        summary.replace_all(summary_by_month(read_table(spark, report_path)))
    elif months:
        values = [None if month == NO_VALUE else int(month) for month in months]
        summary.replace(summary_by_month(report.rows_in(values)), f"{scratch}/summary-{uuid.uuid4().hex[:12]}", values)
    if last > reflected.last():
        reflected.record(last)
    return read_summary(spark, path)
