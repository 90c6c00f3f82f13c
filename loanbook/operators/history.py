"""Row-versioned (SCD2) borrower history and the reads built on it.

A history row is one version of a borrower: the source values of the run
that opened it, `valid_from` = that run's time, and `valid_to` = the time of
the run that closed it (NULL while open). Only the credit band and the active
flag are tracked; they compare NULL-safely. Intervals are half-open and never
overlap for one borrower.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.config import RiskConfig
from loanbook.functions.expressions import surrogate_key
from loanbook.operators.staging import clean_borrowers

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("borrower_id", T.StringType()),
        T.StructField("province_code", T.StringType()),
        T.StructField("credit_score_band", T.StringType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("is_thin_file", T.BooleanType()),
        T.StructField("onboarded_at", T.DateType()),
        T.StructField("source_updated_at", T.TimestampType()),
        T.StructField("version_id", T.StringType()),
        T.StructField("valid_from", T.TimestampType()),
        T.StructField("valid_to", T.TimestampType()),
    ]
)
HISTORY_COLUMNS = [f.name for f in HISTORY_SCHEMA.fields]
SOURCE_COLUMNS = ["borrower_id", "province_code", "credit_score_band", "is_active", "is_thin_file", "onboarded_at"]
TRACKED = ("credit_score_band", "is_active")


class HistoryRunError(ValueError):
    """A snapshot run cannot be applied because it is not after the last one."""


def empty_history(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], HISTORY_SCHEMA)


def version_id(borrower_id: Column | str, valid_from: Column | str) -> Column:
    """MD5 of borrower id and the version's start as yyyy-MM-dd HH:mm:ss (session zone, UTC)."""
    start = F.col(valid_from) if isinstance(valid_from, str) else valid_from
    return surrogate_key(borrower_id, F.date_format(start, "yyyy-MM-dd HH:mm:ss"))


def snapshot_source(rows: DataFrame, run_ts: dt.datetime, cfg: RiskConfig = RiskConfig()) -> DataFrame:
    """One extract staged as the borrower feed, with as_of = the run's date, one row per borrower.

    Where a borrower's rows differ, the greatest by credit band, active flag, province
    and onboarding date counts (NULL lowest), and `differs` is true.
    """
    as_of = run_ts.astimezone(dt.timezone.utc).date()
    staged = clean_borrowers(rows, replace(cfg, as_of=as_of, run_ts=run_ts))
    row = F.struct("credit_score_band", "is_active", "province_code", "onboarded_at", "is_thin_file")
    found = staged.groupBy("borrower_id").agg(F.max(row).alias("row"), (F.min(row) != F.max(row)).alias("differs"))
    return found.select("borrower_id", "row.*", "differs").select(*SOURCE_COLUMNS, "differs")


def apply_snapshot(
    history: DataFrame, source: DataFrame, run_ts: dt.datetime, close_deleted: bool = True
) -> DataFrame:
    """Apply one snapshot run at `run_ts` to a history.

    New borrowers open a version; a change of a tracked column closes the open
    version at `run_ts` and opens another; borrowers missing from the source
    have their open version closed without successor (when `close_deleted`).
    Closed versions pass through untouched. Each joined row yields at most a
    closed old version and a new one, emitted through one explode.
    """
    t = F.lit(run_ts).cast("timestamp")
    closed = history.where(F.col("valid_to").isNotNull())
    open_rows = history.where(F.col("valid_to").isNull())
    o = open_rows.select(*[F.col(c).alias(f"o_{c}") for c in HISTORY_COLUMNS])
    s = source.select(*[F.col(c).alias(f"s_{c}") for c in SOURCE_COLUMNS])
    j = o.join(s, o["o_borrower_id"] == s["s_borrower_id"], "full")
    has_old = F.col("o_version_id").isNotNull()
    has_new = F.col("s_borrower_id").isNotNull()
    same = F.col("o_credit_score_band").eqNullSafe(F.col("s_credit_score_band")) & F.col("o_is_active").eqNullSafe(
        F.col("s_is_active")
    )
    old_end = F.when(has_new & same, F.lit(None).cast("timestamp")).otherwise(t)
    if not close_deleted:
        old_end = F.when(~has_new | same, F.lit(None).cast("timestamp")).otherwise(t)
    old = F.struct(*[F.col(f"o_{c}").alias(c) for c in HISTORY_COLUMNS[:-1]], old_end.alias("valid_to"))
    new = F.struct(
        *[F.col(f"s_{c}").alias(c) for c in SOURCE_COLUMNS],
        t.alias("source_updated_at"),
        version_id(F.col("s_borrower_id"), t).alias("version_id"),
        t.alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
    )
    emitted = j.select(
        F.explode(
            F.array(
                F.when(has_old, old),
                F.when(has_new & (~has_old | ~same), new),
            )
        ).alias("v")
    ).where(F.col("v").isNotNull())
    return closed.unionByName(emitted.select("v.*"))


def history_current(history: DataFrame) -> DataFrame:
    """The open version of every borrower present in the latest run."""
    return history.where(F.col("valid_to").isNull()).select(
        "borrower_id",
        "province_code",
        "credit_score_band",
        "is_active",
        "is_thin_file",
        "onboarded_at",
        "version_id",
        "valid_from",
    )


def history_as_of(history: DataFrame, at: dt.datetime) -> DataFrame:
    """The version of each borrower valid at instant `at` (half-open intervals)."""
    t = F.lit(at).cast("timestamp")
    return history.where(
        (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t))
    ).select(
        "borrower_id",
        "province_code",
        "credit_score_band",
        "is_active",
        "is_thin_file",
        "version_id",
        "valid_from",
        "valid_to",
    )


def history_deletes(history: DataFrame) -> DataFrame:
    """Versions closed because the borrower vanished, with the time it came back (if ever).

    A version closed by a tracked change has a successor starting exactly at
    its end; one closed by absence does not, and the borrower's next version,
    if any, starts at the run where it returned.
    """
    w = Window.partitionBy("borrower_id").orderBy("valid_from")
    nxt = F.lead("valid_from").over(w)
    return (
        history.select("borrower_id", "valid_from", "valid_to", nxt.alias("next_from"))
        .where(F.col("valid_to").isNotNull() & (F.col("next_from").isNull() | (F.col("next_from") != F.col("valid_to"))))
        .select("borrower_id", "valid_from", "valid_to", F.col("next_from").alias("returned_at"))
    )


def snapshot_runs(history: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run of `runs` (run_ts): versions it opened and closed, borrowers it found deleted, versions open after it.

    A version that ends without a successor at the same time belongs to a borrower
    who was absent from that run's extract.
    """
    following = F.lead("valid_from").over(Window.partitionBy("borrower_id").orderBy("valid_from"))
    ends = history.select("valid_from", "valid_to", (~following.eqNullSafe(F.col("valid_to"))).cast("long").alias("gone"))
    opened = F.struct(F.col("valid_from").alias("run_ts"), F.lit(1).alias("opened"), F.lit(0).alias("closed"), F.lit(0).cast("long").alias("gone"))
    closed = F.struct(F.col("valid_to").alias("run_ts"), F.lit(0).alias("opened"), F.lit(1).alias("closed"), F.col("gone"))
    events = ends.select(F.inline(F.array(opened, closed))).where("run_ts IS NOT NULL")
    counts = events.groupBy("run_ts").agg(*[F.sum(c).alias(c) for c in ("opened", "closed", "gone")])
    counts = runs.select("run_ts").distinct().join(counts, "run_ts", "left").na.fill(0)
    so_far = Window.orderBy("run_ts")  # one row per run
    return counts.select(
        "run_ts",
        F.col("opened").alias("versions_opened"),
        F.col("closed").alias("versions_closed"),
        F.col("gone").alias("borrowers_deleted"),
        F.sum(F.col("opened") - F.col("closed")).over(so_far).alias("open_versions"),
    )


def band_migration(extracts: DataFrame) -> DataFrame:
    """Borrowers moving from each band to each band between consecutive extracts.

    Extract times are few (one per run), so pairing each with the next is a
    window over the distinct times; the borrower rows then join on
    (borrower_id, next extract time).
    """
    rows = extracts.select(
        "extract_ts", "borrower_id", F.lower("credit_score_band").alias("band")
    ).distinct()
    times = rows.select("extract_ts").distinct()
    pairs = times.select(
        F.col("extract_ts").alias("from_extract_ts"),
        F.lead("extract_ts").over(Window.orderBy("extract_ts")).alias("to_extract_ts"),
    ).where(F.col("to_extract_ts").isNotNull())
    frm = rows.join(pairs, rows["extract_ts"] == pairs["from_extract_ts"]).select(
        "borrower_id", "from_extract_ts", "to_extract_ts", F.col("band").alias("from_band")
    )
    to = rows.select(
        "borrower_id", F.col("extract_ts").alias("to_extract_ts"), F.col("band").alias("to_band")
    )
    return (
        frm.join(to, ["borrower_id", "to_extract_ts"], "inner")
        .groupBy("from_extract_ts", "to_extract_ts", "from_band", "to_band")
        .agg(F.count_distinct("borrower_id").alias("borrowers"))
        .select("from_extract_ts", "to_extract_ts", "from_band", "to_band", "borrowers")
        .orderBy("from_extract_ts", "from_band", "to_band")
    )


def point_in_time_band(report: DataFrame, history: DataFrame, bands: DataFrame, months: DataFrame) -> DataFrame:
    """Each report row with the borrower's band as it stood at the end of the statement month.

    An as-of lookup turned into an equi-join: every version is paired with those of the
    statement months in `months` (snapshot_month) at whose end it was valid, then
    joined on (borrower_id, month). Versions never overlap, so each report row meets at
    most one. Months are few, and only those that occur are paired.
    """
    month = F.trunc("snapshot_month", "month")
    ends = months.select(month.alias("__month")).distinct().agg(F.array_sort(F.collect_set("__month")).alias("__months"))

    def covers(month: Column) -> Column:
        end = F.add_months(month, 1).cast("timestamp")
        return (F.col("valid_from") <= end) & (F.col("valid_to").isNull() | (F.col("valid_to") > end))

    covered = history.withColumn("__months", ends.scalar()).select(
        "borrower_id",
        F.col("credit_score_band").alias("band_at_month_end"),
        F.explode(F.filter("__months", covers)).alias("__month"),
    )
    r = report.select("snapshot_id", "account_id", "borrower_id", "snapshot_month", "credit_score_risk_label").withColumn("__month", month)
    labels = bands.select(F.col("band_name"), F.col("risk_label").alias("risk_label_at_month_end"))
    j = r.join(covered, ["borrower_id", "__month"], "left")
    j = j.join(labels, j["band_at_month_end"] == labels["band_name"], "left")
    return j.select(
        "snapshot_id",
        "account_id",
        "borrower_id",
        "snapshot_month",
        "band_at_month_end",
        "risk_label_at_month_end",
        "credit_score_risk_label",
    )
