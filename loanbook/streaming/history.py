"""Borrower history maintained from extracts arriving as a stream.

An extract is complete once a row with a later extract time arrives, or the
stream ends. Rows of incomplete extracts wait in a versioned pending table;
each complete extract is applied exactly once as a snapshot run. Rows for an
extract time at or before the last applied run are rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.config import RiskConfig
from loanbook.operators.history import empty_history
from loanbook.plans.history_runs import HistoryStore, apply_extract, extract_times, last_applied, rows_of_extract
from loanbook.sources.feeds import FEED_SCHEMAS, read_feed_stream
from loanbook.sources.tables import VersionedTable, to_micros
from loanbook.streaming.common import already_committed, run_available


def _apply_complete(
    history: HistoryStore, rows: DataFrame, cfg: RiskConfig, include_last: bool
) -> DataFrame:
    """Apply every complete extract in `rows`, oldest first; return the rows still pending."""
    previous = last_applied(history)
    if previous is not None:
        rows = rows.where(F.unix_micros("extract_ts") > F.lit(to_micros(previous)))
    times = extract_times(rows)
    ready = times if include_last else times[:-1]
    for ts in ready:
        apply_extract(history, rows_of_extract(rows, ts), ts, cfg)
    if not times or include_last:
        return rows.limit(0)
    return rows.where(F.unix_micros("extract_ts") == F.lit(to_micros(times[-1])))


def streaming_borrower_history(
    spark: SparkSession,
    source: str,
    work_dir: str,
    cfg: RiskConfig = RiskConfig(),
    files_per_batch: int | None = None,
    end_of_stream: bool = True,
) -> DataFrame:
    """Maintain the row-versioned borrower history from a stream of borrower extracts.

    Processes what has arrived, then stops. With `end_of_stream` the feed is
    known to be finished, so the last waiting extract is applied too; a
    plain stop keeps it waiting for more of its rows.
    """
    history = HistoryStore(spark, f"{work_dir}/history")
    pending = VersionedTable(spark, f"{work_dir}/pending")
    schema = FEED_SCHEMAS["borrower_extracts"]

    def waiting() -> DataFrame:
        rows = pending.read()
        return spark.createDataFrame([], schema) if rows is None else rows.select(*schema.fieldNames())

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if already_committed(pending, batch_id):
            return
        rest = _apply_complete(history, waiting().unionByName(batch), cfg, include_last=False)
        pending.commit(rest, batch_id=batch_id)

    run_available(read_feed_stream(spark, source, "borrower_extracts", files_per_batch), f"{work_dir}/checkpoint", on_batch, "append")
    if end_of_stream:
        head = pending.latest()
        rest = _apply_complete(history, waiting(), cfg, include_last=True)
        pending.commit(rest, batch_id=None if head is None else head["batch_id"])
    result = history.read()
    return result if result is not None else empty_history(spark)
