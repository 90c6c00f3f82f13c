"""Data-quality checks.

Each check returns the violating rows (a check passes when it returns none).
`failing_rows` runs the whole suite, with one pass for all row-level checks of a
table; `quality_report` counts what it found, one row per check.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accepted code domains.
PROVINCES = ("ON", "BC", "AB", "QC", "MB", "SK", "NS", "NB", "NL", "PE", "NT", "YT", "NU")
CREDIT_BANDS = ("poor", "fair", "good", "very_good", "excellent")
DELINQUENCY_TIERS = (-99, -1, 0, 1, 2, 3, 4)
PAYMENT_STATUSES = ("settled", "returned", "pending")
RISK_LABELS = ("high", "medium_high", "medium", "low_medium", "low")


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of `col` that occur more than once, with their row counts."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where `col` is NULL."""
    return df.where(F.col(col).isNull())


def check_accepted_values(df: DataFrame, col: str, values: Sequence[object]) -> DataFrame:
    """Non-NULL values outside `values` (case-sensitive), with row counts."""
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values))
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def check_relationship(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL key has no equal parent key."""
    keys = parent.select(F.col(field).alias("__parent_key")).where(F.col("__parent_key").isNotNull())
    c = child.where(F.col(col).isNotNull())
    return c.join(keys, c[col] == keys["__parent_key"], "left_anti")


def check_chargeoff_exposure(report: DataFrame) -> DataFrame:
    """Charge-off rows whose estimated loss exposure is zero or negative; NULL passes."""
    return report.where(
        (F.col("dpd_bucket") == "charge_off") & (F.col("estimated_loss_exposure_cad") <= 0)
    ).select("snapshot_id", "account_id", "snapshot_month", "dpd_bucket", "estimated_loss_exposure_cad")


def check_shortfall(report: DataFrame) -> DataFrame:
    """Rows whose payment shortfall is negative; NULL passes."""
    return report.where(F.col("payment_shortfall_cad") < 0).select(
        "snapshot_id", "account_id", "snapshot_month", "payment_shortfall_cad"
    )


@dataclass(frozen=True)
class QualityInputs:
    borrowers: DataFrame
    accounts: DataFrame
    balances: DataFrame
    payments: DataFrame
    report: DataFrame
    summary: DataFrame
    bands: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "staged_borrowers": self.borrowers,
            "staged_accounts": self.accounts,
            "staged_monthly_balances": self.balances,
            "staged_payments": self.payments,
            "credit_report": self.report,
            "portfolio_risk_summary": self.summary,
            "risk_bands": self.bands,
        }


UNIQUE_CHECKS = [
    ("staged_borrowers", "borrower_id"),
    ("staged_accounts", "account_id"),
    ("staged_monthly_balances", "balance_id"),
    ("staged_payments", "payment_id"),
    ("credit_report", "snapshot_id"),
    ("risk_bands", "band_id"),
    ("risk_bands", "band_name"),
]
NOT_NULL_CHECKS = [
    ("staged_borrowers", "borrower_id"),
    ("staged_borrowers", "province_code"),
    ("staged_borrowers", "is_active"),
    ("staged_accounts", "account_id"),
    ("staged_accounts", "borrower_id"),
    ("staged_accounts", "credit_limit_cad"),
    ("staged_monthly_balances", "balance_id"),
    ("staged_monthly_balances", "account_id"),
    ("staged_payments", "payment_id"),
    ("credit_report", "snapshot_id"),
    ("credit_report", "snapshot_month"),
    ("credit_report", "account_id"),
    ("portfolio_risk_summary", "snapshot_month"),
    ("portfolio_risk_summary", "product_type"),
    ("risk_bands", "band_id"),
]
ACCEPTED_VALUE_CHECKS = [
    ("staged_borrowers", "province_code", PROVINCES),
    ("staged_borrowers", "credit_score_band", CREDIT_BANDS),
    ("risk_bands", "band_name", CREDIT_BANDS),
    ("staged_accounts", "delinquency_bucket", DELINQUENCY_TIERS),
    ("staged_payments", "payment_status", PAYMENT_STATUSES),
    ("risk_bands", "risk_label", RISK_LABELS),
]
RELATIONSHIP_CHECKS = [
    ("staged_accounts", "borrower_id", "staged_borrowers", "borrower_id"),
    ("staged_monthly_balances", "account_id", "staged_accounts", "account_id"),
]
REPORT_ROW_CHECKS = [
    ("chargeoff_exposure", "estimated_loss_exposure_cad", "dpd_bucket = 'charge_off' AND estimated_loss_exposure_cad <= 0"),
    ("no_negative_shortfall", "payment_shortfall_cad", "payment_shortfall_cad < 0"),
]


def all_checks() -> list[tuple[str, str, str]]:
    """Every check as (check_name, table_name, column_name)."""
    return [
        *[("unique", table, column) for table, column in UNIQUE_CHECKS],
        *[("not_null", table, column) for table, column in NOT_NULL_CHECKS],
        *[("accepted_values", table, column) for table, column, _ in ACCEPTED_VALUE_CHECKS],
        *[("relationships", table, column) for table, column, _, _ in RELATIONSHIP_CHECKS],
        *[(check, "credit_report", column) for check, column, _ in REPORT_ROW_CHECKS],
    ]


def quality_report(inputs: QualityInputs, failing: DataFrame | None = None) -> DataFrame:
    """All 32 checks: one row per check with its failure count and pass flag.

    Counts the rows of `failing_rows`; pass them as `failing` where they are stored, so
    that the tables are not searched again. Of unaccepted values each counts once.
    """
    found = failing_rows(inputs) if failing is None else failing
    columns = sorted({column for _, column, _ in ACCEPTED_VALUE_CHECKS})
    value = F.coalesce(*[F.when(F.col("column_name") == c, F.get_json_object("row_json", f"$.{c}")) for c in columns])
    accepted = F.col("check_name") == "accepted_values"
    keys = ["check_name", "table_name", "column_name"]
    counts = found.groupBy(*keys).agg(F.count("*").alias("rows"), F.count_distinct(F.when(accepted, value)).alias("values"))
    checks = found.sparkSession.createDataFrame(all_checks(), "check_name string, table_name string, column_name string")
    failures = F.coalesce(F.when(accepted, F.col("values")).otherwise(F.col("rows")), F.lit(0)).alias("failures")
    out = checks.join(counts, keys, "left").select(*keys, failures)
    return out.withColumn("passed", F.col("failures") == 0).orderBy(*keys)


def failing_rows(inputs: QualityInputs) -> DataFrame:
    """Every check's failing rows in one table: check, table, column and the row as JSON.

    Checks of single rows share one pass over their table, which tags each row with all
    the checks it fails. Repeated keys appear once, with their number of rows.
    """
    tables = inputs.tables()

    def noted(df: DataFrame, check: str, table: str, column: str) -> DataFrame:
        names = [F.lit(x).alias(name) for x, name in ((check, "check_name"), (table, "table_name"), (column, "column_name"))]
        return df.select(*names, F.to_json(F.struct(*df.columns)).alias("row_json"))

    parts = [noted(check_unique(tables[table], col), "unique", table, col) for table, col in UNIQUE_CHECKS]
    for child, col, parent, field in RELATIONSHIP_CHECKS:
        parts.append(noted(check_relationship(tables[child], col, tables[parent], field), "relationships", child, col))
    for table, df in tables.items():
        failures = [(F.col(c).isNull(), "not_null", c) for t, c in NOT_NULL_CHECKS if t == table]
        failures += [(~F.col(c).isin(*values), "accepted_values", c) for t, c, values in ACCEPTED_VALUE_CHECKS if t == table]
        if table == "credit_report":
            failures += [(F.expr(failed), check, column) for check, column, failed in REPORT_ROW_CHECKS]
        if failures:
            tags = [F.when(bad, F.struct(F.lit(check).alias("check_name"), F.lit(c).alias("column_name"))) for bad, check, c in failures]
            # few rows fail, so only these are tagged
            failed = df.where(functools.reduce(Column.__or__, [bad for bad, _, _ in failures]))
            tagged = failed.select(F.array_compact(F.array(*tags)).alias("failed"), F.struct(*df.columns).alias("row"))
            found = tagged.select(F.inline("failed"), F.to_json("row").alias("row_json"))
            parts.append(found.select("check_name", F.lit(table).alias("table_name"), "column_name", "row_json"))
    return functools.reduce(DataFrame.union, parts)


def duplicate_keys(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per table, non-NULL key values occurring two or more times, with their row counts."""
    parts = [
        check_unique(df, key).select(
            F.lit(name).alias("table_name"),
            F.col(key).cast("string").alias("key_value"),
            F.col("occurrences").cast("bigint").alias("occurrences"),
        )
        for name, (df, key) in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL rows of every column of every table, beside the table's row count."""
    parts = []
    for name, df in tables.items():
        rows = [
            F.struct(
                F.lit(c).alias("column_name"),
                F.count_if(F.col(c).isNull()).cast("bigint").alias("null_rows"),
            )
            for c in df.columns
        ]
        parts.append(
            df.agg(F.array(*rows).alias("r"), F.count(F.lit(1)).alias("total_rows")).select(
                F.lit(name).alias("table_name"), F.inline("r"), "total_rows"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", "null_rows", "total_rows")


def accepted_value_violations(borrowers: DataFrame, accounts: DataFrame, payments: DataFrame) -> DataFrame:
    """Staged code values outside their domains, as text exactly as staged, with counts."""
    checks = [
        ("staged_borrowers", borrowers, "province_code", PROVINCES),
        ("staged_borrowers", borrowers, "credit_score_band", CREDIT_BANDS),
        ("staged_accounts", accounts, "delinquency_bucket", DELINQUENCY_TIERS),
        ("staged_payments", payments, "payment_status", PAYMENT_STATUSES),
    ]
    parts = [
        check_accepted_values(df, col, values).select(
            F.lit(table).alias("table_name"),
            F.lit(col).alias("column_name"),
            F.col(col).cast("string").alias("value"),
            F.col("occurrences").cast("bigint"),
        )
        for table, df, col, values in checks
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_keys(borrowers: DataFrame, accounts: DataFrame, balances: DataFrame) -> DataFrame:
    """Child key values with no parent, per relationship, with the child rows bearing them."""
    rels = [
        ("accounts.borrower_id", accounts, "borrower_id", borrowers, "borrower_id"),
        ("monthly_balances.account_id", balances, "account_id", accounts, "account_id"),
    ]
    parts = [
        check_relationship(child, col, parent, field)
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("orphan_rows"))
        .select(F.lit(rel).alias("relationship"), F.col(col).alias("child_key"), "orphan_rows")
        for rel, child, col, parent, field in rels
    ]
    return parts[0].unionByName(parts[1])
