"""Declared schemas of the raw lending feeds and their readers.

Feeds are read exactly as delivered: the declared schema fixes names and
types, and a file whose columns differ fails the read instead of silently
yielding NULL columns. Nothing is cleaned here; staging does that.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEED_SCHEMAS: dict[str, T.StructType] = {
    "raw_borrowers": T.StructType(
        [
            T.StructField("borrower_id", T.StringType()),
            T.StructField("province_code", T.StringType()),
            T.StructField("onboarded_at", T.DateType()),
            T.StructField("credit_score_band", T.StringType()),
            T.StructField("is_active", T.BooleanType()),
        ]
    ),
    "borrower_extracts": T.StructType(
        [
            T.StructField("extract_ts", T.TimestampType()),
            T.StructField("borrower_id", T.StringType()),
            T.StructField("province_code", T.StringType()),
            T.StructField("onboarded_at", T.DateType()),
            T.StructField("credit_score_band", T.StringType()),
            T.StructField("is_active", T.BooleanType()),
        ]
    ),
    "raw_accounts": T.StructType(
        [
            T.StructField("account_id", T.StringType()),
            T.StructField("borrower_id", T.StringType()),
            T.StructField("product_type", T.StringType()),
            T.StructField("opened_at", T.DateType()),
            T.StructField("closed_at", T.StringType()),
            T.StructField("credit_limit_cad", T.DoubleType()),
            T.StructField("account_status", T.StringType()),
            T.StructField("cycle_due_day", T.IntegerType()),
        ]
    ),
    "raw_monthly_balances": T.StructType(
        [
            T.StructField("balance_id", T.StringType()),
            T.StructField("account_id", T.StringType()),
            T.StructField("snapshot_month", T.DateType()),
            T.StructField("statement_balance_cad", T.DoubleType()),
            T.StructField("credit_limit_cad", T.DoubleType()),
            T.StructField("utilization_rate", T.DoubleType()),
            T.StructField("minimum_payment_cad", T.DoubleType()),
            T.StructField("amount_paid_cad", T.DoubleType()),
            T.StructField("days_past_due", T.IntegerType()),
            T.StructField("received_at", T.TimestampType()),
        ]
    ),
    "raw_payments": T.StructType(
        [
            T.StructField("payment_id", T.StringType()),
            T.StructField("account_id", T.StringType()),
            T.StructField("payment_date", T.DateType()),
            T.StructField("payment_amount_cad", T.DoubleType()),
            T.StructField("payment_method", T.StringType()),
            T.StructField("payment_status", T.StringType()),
            T.StructField("received_at", T.TimestampType()),
            T.StructField("reference_note", T.StringType()),
        ]
    ),
    "borrower_scores": T.StructType(
        [
            T.StructField("borrower_id", T.StringType()),
            T.StructField("scored_at", T.TimestampType()),
            T.StructField("credit_score", T.IntegerType()),
        ]
    ),
    "risk_bands": T.StructType(
        [
            T.StructField("band_id", T.IntegerType()),
            T.StructField("band_name", T.StringType()),
            T.StructField("min_score", T.IntegerType()),
            T.StructField("max_score", T.IntegerType()),
            T.StructField("risk_label", T.StringType()),
        ]
    ),
}

LENDING_FEEDS = ("raw_borrowers", "raw_accounts", "raw_monthly_balances", "raw_payments")


class FeedSchemaError(ValueError):
    """A delivered file does not carry the declared columns and types."""


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name.lower(), f.dataType.simpleString()) for f in schema.fields]


def read_feed(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one feed at `path` with its declared schema, failing on a mismatch."""
    declared = FEED_SCHEMAS[name]
    found = spark.read.format(fmt).load(path).schema
    if _shape(found) != _shape(declared):
        raise FeedSchemaError(
            f"{name} at {path}: expected {_shape(declared)}, found {_shape(found)}"
        )
    return spark.read.format(fmt).schema(declared).load(path)


CSV_OPTIONS = {"header": True, "multiLine": True, "escape": '"', "mode": "FAILFAST", "enforceSchema": False}


def load_csv_feed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Load a headered CSV feed; its columns are matched by name, whatever their order.

    A missing or unknown column fails the load at once, a value unfit for its type when
    it is read. Empty fields are NULL; other text survives exactly, with blanks, quotes,
    commas and line breaks. Several files need the same column order. As a value may
    hold line breaks, a file is read by one task: deliver large feeds as many files.
    """
    found = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path).columns
    if sorted(found) != sorted(schema.fieldNames()):
        raise FeedSchemaError(f"{path}: expected the columns {sorted(schema.fieldNames())}, found {sorted(found)}")
    in_file_order = T.StructType([schema[name] for name in found])
    rows = spark.read.options(**CSV_OPTIONS).schema(in_file_order).csv(path)
    text = {f.name for f in schema if f.dataType == T.StringType()}
    return rows.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if c in text else F.col(c) for c in schema.fieldNames()])


@dataclass(frozen=True)
class Feeds:
    """The four raw lending feeds plus the band lookup, as DataFrames."""

    borrowers: DataFrame
    accounts: DataFrame
    balances: DataFrame
    payments: DataFrame
    bands: DataFrame

    def restrict(self, keep_balances: Column | None = None, keep_payments: Column | None = None) -> "Feeds":
        return Feeds(
            self.borrowers,
            self.accounts,
            self.balances if keep_balances is None else self.balances.where(keep_balances),
            self.payments if keep_payments is None else self.payments.where(keep_payments),
            self.bands,
        )


def feed_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load_feeds(spark: SparkSession, base_dir: str) -> Feeds:
    """Read the lending feeds stored as `<base_dir>/<name>.parquet`."""
    def read(name: str) -> DataFrame:
        return read_feed(spark, feed_path(base_dir, name), name)

    return Feeds(
        borrowers=read("raw_borrowers"),
        accounts=read("raw_accounts"),
        balances=read("raw_monthly_balances"),
        payments=read("raw_payments"),
        bands=read("risk_bands"),
    )


def load_extracts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_feed(spark, feed_path(base_dir, "borrower_extracts"), "borrower_extracts")


def received_before(feeds: Feeds, cutoff: dt.datetime) -> Feeds:
    """The feeds as a load that ran at `cutoff` saw them.

    Tables with a `received_at` column keep the rows received before the
    cut-off; tables without one are used whole.
    """
    ts = F.lit(cutoff).cast("timestamp")
    return feeds.restrict(F.col("received_at") < ts, F.col("received_at") < ts)


def stream_path(path: str) -> str:
    """A path the file stream source accepts, whether it is a folder or a single file.

    The source takes a single file only as a pattern; the last character as a class of
    its own matches the same path.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_feed_stream(spark: SparkSession, path: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A feed read as a stream of new files, with its declared schema."""
    reader = spark.readStream.schema(FEED_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(path))
