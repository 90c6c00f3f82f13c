"""Apply borrower extracts to the row-versioned history, one snapshot run per extract.

The history is stored as an append-only set of closed versions, one new
partition per run (`closed/closed_in=<run>`), plus the open versions of each
run in their own folder (`open/v=<run>`); a commit log names the latest run.
A run reads only the previous open versions, applies the extract with
`apply_snapshot`, appends the versions it closed and writes the new open
set, so closed history is never read or rewritten. State k is the closed
partitions up to k plus the open folder of k. Runs must move forward in
time: a run at or before the last applied one is rejected. Borrowers whose rows
differ within an extract are reported beside the history (`differing/run=<run>`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.config import RiskConfig
from loanbook.operators.history import (
    HISTORY_SCHEMA,
    HistoryRunError,
    apply_snapshot,
    empty_history,
    snapshot_source,
)
from loanbook.session import path_exists
from loanbook.sources.tables import LOG_SCHEMA, from_micros, read_table, to_micros, write_table


class HistoryStore:
    """Closed versions appended per run, open versions per run, and a commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_log"
        self.differing_path = f"{self.root}/differing"
        self._head: dict | None = None
        self._known = False

    def log(self) -> DataFrame | None:
        if not path_exists(self.spark, self.log_path):
            return None
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)

    def runs(self) -> DataFrame:
        """The time of every applied run, as `run_ts`."""
        log = self.log()
        log = self.spark.createDataFrame([], LOG_SCHEMA) if log is None else log
        return log.select(F.timestamp_micros("run_micros").alias("run_ts"))

    def differing(self) -> DataFrame | None:
        """Borrowers whose rows differed within an extract, with the row that counted and the number of the run."""
        return self.spark.read.parquet(self.differing_path) if path_exists(self.spark, self.differing_path) else None

    def latest(self) -> dict | None:
        if not self._known:
            log = self.log()
            rows = [] if log is None else log.orderBy(F.col("version").desc()).limit(1).collect()
            self._head = rows[0].asDict() if rows else None
            self._known = True
        return self._head

    def read_open(self) -> DataFrame | None:
        head = self.latest()
        return None if head is None else read_table(self.spark, head["path"], schema=HISTORY_SCHEMA)

    def read(self, schema: T.StructType | None = None) -> DataFrame | None:
        """The history as of the latest committed run."""
        head = self.latest()
        if head is None:
            return None
        closed_root = f"{self.root}/closed"
        closed = (
            self.spark.read.schema(CLOSED_SCHEMA)
            .parquet(closed_root)
            .where(F.col("closed_in") <= head["version"])
            .select(*HISTORY_SCHEMA.fieldNames())
            if path_exists(self.spark, closed_root)
            else None
        )
        open_rows = self.read_open()
        return open_rows if closed is None else closed.unionByName(open_rows)

    def commit(self, versions: DataFrame, run_ts: dt.datetime) -> DataFrame:
        """Store a run's output (the previous open versions after the run, plus new ones)."""
        head = self.latest()
        version = 0 if head is None else head["version"] + 1
        write_table(versions.where(F.col("valid_to").isNotNull()), f"{self.root}/closed/closed_in={version}")
        open_path = f"{self.root}/open/v={version}"
        write_table(versions.where(F.col("valid_to").isNull()), open_path)
        row = (version, open_path, dt.datetime.now(dt.timezone.utc), to_micros(run_ts), None)
        self.spark.createDataFrame([row], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)
        self._head = dict(zip(LOG_SCHEMA.fieldNames(), row))
        self._known = True
        return self.read()


CLOSED_SCHEMA = T.StructType([*HISTORY_SCHEMA.fields, T.StructField("closed_in", T.LongType())])


def last_applied(table: HistoryStore) -> dt.datetime | None:
    head = table.latest()
    if head is None or head["run_micros"] is None:
        return None
    return from_micros(head["run_micros"])


def apply_extract(
    table: HistoryStore, rows: DataFrame, run_ts: dt.datetime, cfg: RiskConfig = RiskConfig()
) -> DataFrame:
    """Apply one extract (rows of a single extract time) as a snapshot run at `run_ts`."""
    previous = last_applied(table)
    if previous is not None and to_micros(run_ts) <= to_micros(previous):
        raise HistoryRunError(f"run at {run_ts} is not after the last applied run at {previous}")
    source = snapshot_source(rows, run_ts, cfg)
    run = 0 if previous is None else table.latest()["version"] + 1
    write_table(source.where("differs").drop("differs"), f"{table.differing_path}/run={run}")
    open_rows = table.read_open()
    if open_rows is None:
        open_rows = empty_history(table.spark)
    return table.commit(apply_snapshot(open_rows, source, run_ts), run_ts=run_ts)


def extract_times(extracts: DataFrame) -> list[dt.datetime]:
    """The distinct extract times, oldest first (one per run, so few)."""
    rows = extracts.select(F.unix_micros("extract_ts").alias("us")).distinct().orderBy("us").collect()
    return [from_micros(r["us"]) for r in rows]


def rows_of_extract(extracts: DataFrame, ts: dt.datetime) -> DataFrame:
    """The rows of one extract; a plain equality on extract_ts, so it reaches the scan as a pushed filter."""
    return extracts.where(F.col("extract_ts") == F.lit(ts).cast("timestamp"))


def history_from_extracts(
    spark: SparkSession, extracts: DataFrame, root: str, cfg: RiskConfig = RiskConfig()
) -> DataFrame:
    """Replay every extract not yet applied, in time order, and return the history."""
    table = HistoryStore(spark, root)
    previous = last_applied(table)
    for ts in extract_times(extracts):
        if previous is not None and to_micros(ts) <= to_micros(previous):
            continue
        apply_extract(table, rows_of_extract(extracts, ts), ts, cfg)
    history = table.read()
    return history if history is not None else empty_history(spark)
