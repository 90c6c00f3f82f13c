"""Stored tables: full replacement, partition overwrite, upsert and additive evolution.

Tables are plain Parquet folders on shared storage. A merge is expressed as
a pure DataFrame function (`merge_upsert`) and the touched partitions are
then rewritten with dynamic partition overwrite, so untouched partitions are
never read back or rewritten.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.session import path_exists, visible_names


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] | None = None,
    mode: str = "overwrite",
) -> None:
    """Write `df` as Parquet, replacing all of what is there (or appending with mode='append').

    Partitioned writes go through a rebalance on the partition columns:
    adaptive execution then sizes the output tasks and splits a large
    partition value across several of them, so each task writes few files.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode).option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions present in `df`, a stored table partitioned alike; the others stay as they are.

    Its files are well sized and each holds one partition, so rows are not moved again.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def read_table(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    merge_schema: bool = False,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read a stored table; `merge_schema` unions the columns of all its files."""
    reader = spark.read.option("mergeSchema", str(merge_schema).lower())
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    return df.select(*columns) if columns else df


def publish(df: DataFrame, name: str, kind: str = "view", path: str | None = None) -> DataFrame:
    """Expose a result as a temporary view, or replace a stored table in full."""
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df
    if kind == "table":
        if path is None:
            raise ValueError("a table needs a path")
        write_table(df, path)
        return df.sparkSession.read.parquet(path)
    raise ValueError(f"unknown publication kind {kind!r}")


def merge_upsert(
    target: DataFrame, updates: DataFrame, keys: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Replace target rows whose key occurs in `updates`, insert the rest, delete nothing.

    NULL keys never match unless `null_safe` (for tables where a NULL key is
    a group of its own), so by default target rows with a NULL key are kept.
    Applying the same updates twice gives the same result as applying them
    once. Columns present on one side only are kept, NULL on the other side's rows.
    """
    if not null_safe:
        kept = target.join(updates.select(*keys), on=list(keys), how="left_anti")
    else:
        u = updates.select(*[F.col(k).alias(f"__u_{k}") for k in keys])
        cond = None
        for k in keys:
            c = target[k].eqNullSafe(u[f"__u_{k}"])
            cond = c if cond is None else cond & c
        kept = target.join(u, cond, "left_anti")
    return append_new_columns(kept, updates)


def append_new_columns(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Union by name: the target's columns in order, then the updates' new ones."""
    return target.unionByName(updates, allowMissingColumns=True)


def to_micros(ts: dt.datetime | None) -> int | None:
    """Microseconds since the epoch; a naive datetime is taken as UTC."""
    if ts is None:
        return None
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    delta = ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def from_micros(us: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=us)


LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("run_micros", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


class VersionedTable:
    """A table whose every state is written to a new folder, with a commit log.

    `commit` writes the new state under `<root>/v=<n>` and only then appends
    one row to `<root>/_log`. A job stopped before the log row leaves an
    unreferenced folder that readers ignore, so a rerun is safe, and readers
    never see a half-written state.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_log"
        self._head: dict | None = None
        self._known = False

    def log(self) -> DataFrame | None:
        if not path_exists(self.spark, self.log_path):
            return None
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)

    def latest(self) -> dict | None:
        """The last committed state; read from the log once, then tracked by `commit`."""
        if not self._known:
            log = self.log()
            rows = [] if log is None else log.orderBy(F.col("version").desc()).limit(1).collect()
            self._head = rows[0].asDict() if rows else None
            self._known = True
        return self._head

    def read(self, merge_schema: bool = False, schema: T.StructType | None = None) -> DataFrame | None:
        head = self.latest()
        if head is None:
            return None
        return read_table(self.spark, head["path"], merge_schema=merge_schema, schema=schema)

    def commit(
        self,
        df: DataFrame,
        partition_by: Sequence[str] | None = None,
        run_ts: dt.datetime | None = None,
        batch_id: int | None = None,
    ) -> DataFrame:
        head = self.latest()
        version = 0 if head is None else head["version"] + 1
        path = f"{self.root}/v={version}"
        write_table(df, path, partition_by)
        row = (version, path, dt.datetime.now(dt.timezone.utc), to_micros(run_ts), batch_id)
        self.spark.createDataFrame([row], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)
        self._head = dict(zip(LOG_SCHEMA.fieldNames(), row))
        self._known = True
        return read_table(self.spark, path, schema=df.schema)


NO_VALUE = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for a NULL partition value
CHANGE_SCHEMA = "change long, staged string, emptied array<string>, done boolean"


class PartitionedTable:
    """A stored table partitioned by one column, changed by replacing whole partitions.

    Spark swaps partitions one by one, so a stopped job leaves some old and some
    new. Each change is therefore first written in full to a folder of its own
    and noted in `<path>_changes`; the next job that opens the table completes
    it. A full write that was stopped leaves no table.
    """

    def __init__(self, spark: SparkSession, path: str, partition: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition = partition
        self.changes = f"{self.path}_changes"

    def _last_change(self) -> dict | None:
        if not path_exists(self.spark, self.changes):
            return None
        noted = self.spark.read.schema(CHANGE_SCHEMA).parquet(self.changes)
        return noted.orderBy(F.desc("change"), F.desc("done")).first().asDict()

    def _note(self, change: dict) -> None:
        row = self.spark.createDataFrame([change], CHANGE_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(self.changes)

    def _begin(self, staged: str | None, emptied: Sequence[str] = ()) -> dict:
        last = self._last_change()
        change = {"change": last["change"] + 1 if last else 0, "staged": staged, "emptied": list(emptied), "done": False}
        self._note(change)
        return change

    def _complete(self, change: dict) -> None:
        if path_exists(self.spark, change["staged"]):
            overwrite_partitions(read_table(self.spark, change["staged"], merge_schema=True), self.path, [self.partition])
        if change["emptied"]:
            schema = read_table(self.spark, self.path).drop(self.partition).schema
            for folder in change["emptied"]:
                self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{self.path}/{folder}")
        self._note(change | {"done": True})

    def ready(self) -> bool:
        """Complete a change that was stopped; whether there is a table with content."""
        last = self._last_change()
        if last and not last["done"]:
            if last["staged"] is None:
                return False
            self._complete(last)
        return path_exists(self.spark, self.path)

    def replace_all(self, rows: DataFrame) -> None:
        change = self._begin(None)
        write_table(rows, self.path, partition_by=[self.partition])
        self._note(change | {"done": True})

    def changed_since(self, seen: int) -> tuple[int, list[str] | None]:
        """The number of the last change, and the values of the partitions changed after change `seen`.

        None stands for the whole table; a NULL partition is given as its folder names it.
        """
        if not path_exists(self.spark, self.changes):
            return -1, None
        noted = self.spark.read.schema(CHANGE_SCHEMA).parquet(self.changes).where("done")
        last = noted.agg(F.max("change")).first()[0]
        folders: set[str] = set()
        for change in noted.where(F.col("change") > seen).collect():
            if change["staged"] is None:
                return last, None
            folders |= {*visible_names(self.spark, change["staged"]), *change["emptied"]}
        return last, sorted(name.partition("=")[2] for name in folders)

    def rows_in(self, values: Sequence) -> DataFrame:
        """The stored rows of the partitions with these values, NULL included."""
        known = [v for v in values if v is not None]
        touched = F.col(self.partition).isin(*known) if known else F.lit(False)
        if len(known) < len(values):
            touched = touched | F.col(self.partition).isNull()
        return read_table(self.spark, self.path, merge_schema=True).where(touched)

    def replace(self, rows: DataFrame, scratch: str, values: Sequence = ()) -> None:
        """Replace the partitions that `rows` fall in, staged in `scratch`, a fresh folder.

        Partitions listed in `values` for which there are no rows become empty.
        """
        write_table(rows, scratch, partition_by=[self.partition])
        emptied = set(values)
        if emptied and path_exists(self.spark, scratch):
            emptied -= {r[0] for r in read_table(self.spark, scratch).select(self.partition).distinct().collect()}
        self._complete(self._begin(scratch, [f"{self.partition}={NO_VALUE if v is None else v}" for v in emptied]))


def upsert_partitions(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    keys: Sequence[str],
    partition_col: str,
    scratch: str,
    null_safe: bool = False,
) -> None:
    """Upsert `updates` on `keys` into a table partitioned by `partition_col`.

    Only the partitions the updates fall in are read, merged and replaced
    (staged first in `scratch`, a fresh folder); the rest of the table is
    untouched. The partition column must be part of the key, so a key never
    moves between partitions.
    """
    if partition_col not in keys:
        raise ValueError("the partition column must be part of the key")
    table = PartitionedTable(spark, path, partition_col)
    if not table.ready():
        table.replace_all(updates)
        return
    values = [r[0] for r in updates.select(partition_col).distinct().collect()]
    stored = table.rows_in(values).select(*updates.columns)
    table.replace(merge_upsert(stored, updates, keys, null_safe), scratch)


class BatchLog:
    """Batch ids already applied to a sink, so a replayed micro-batch is skipped."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._last: int | None = None
        self._known = False

    def last(self) -> int:
        if not self._known:
            if path_exists(self.spark, self.path):
                self._last = self.spark.read.parquet(self.path).agg(F.max("batch_id")).first()[0]
            self._known = True
        return -1 if self._last is None else self._last

    def record(self, batch_id: int) -> None:
        self.spark.createDataFrame([(batch_id,)], "batch_id long").coalesce(1).write.mode("append").parquet(self.path)
        self._last = max(batch_id, self.last())
