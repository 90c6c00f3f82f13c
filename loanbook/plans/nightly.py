"""The nightly build over one lasting warehouse.

A night lands the feeds as delivered, sets rejected rows aside, refreshes the stored
report, rebuilds the summary months that this changed, runs all checks, writes the
dashboard document and applies new borrower extracts to the history. Each finished
step is recorded under the night's run time and id: a night that was stopped goes on with the step
it was in, and repeating a finished night changes nothing.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.config import RiskConfig
from loanbook.operators import monitoring
from loanbook.operators.history import empty_history
from loanbook.operators.quality import QualityInputs, failing_rows, quality_report
from loanbook.operators.staging import quarantine_rejected_rows
from loanbook.plans.build import StagedFeeds, stage
from loanbook.plans.history_runs import HistoryStore, history_from_extracts
from loanbook.plans.report_store import incremental_refresh, read_report
from loanbook.plans.summary_store import read_summary, refresh_summary
from loanbook.session import path_exists
from loanbook.sources.feeds import FEED_SCHEMAS, Feeds
from loanbook.sources.tables import read_table, write_table

STEP_SCHEMA = "night string, step string"
NAMES = {"borrowers": "raw_borrowers", "accounts": "raw_accounts", "balances": "raw_monthly_balances", "payments": "raw_payments", "bands": "risk_bands"}
#: Columns that tell when a row was loaded, not what it says.
LOAD_COLUMNS = ("_loaded_at", "_run_id")
FLOAT_TOLERANCE = 1e-9


class Warehouse:
    """The stored tables below one folder, refreshed night by night."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def tables(self) -> dict[str, DataFrame]:
        """The tables that last, as they stand."""
        history = HistoryStore(self.spark, f"{self.root}/borrower_history").read()
        return {
            "credit_report": read_report(self.spark, f"{self.root}/credit_report"),
            "portfolio_risk_summary": read_summary(self.spark, f"{self.root}/portfolio_risk_summary"),
            "data_quality_report": read_table(self.spark, f"{self.root}/data_quality_report"),
            "borrower_history": empty_history(self.spark) if history is None else history,
        }

    def run_night(self, feeds: Feeds, extracts: DataFrame, cfg: RiskConfig = RiskConfig()) -> None:
        """Run the steps of this night that are not recorded as finished."""
        night = f"{cfg.run_ts:%Y%m%dT%H%M%S}-{cfg.run_id}"
        own = f"{self.root}/nights/{night}"
        steps: dict[str, Callable[[], object]] = {
            "land": lambda: self.land(feeds, own),
            "credit_report": lambda: incremental_refresh(self.landed(own, cfg), f"{self.root}/credit_report", f"{own}/scratch"),
            "portfolio_risk_summary": lambda: refresh_summary(
                self.spark, f"{self.root}/credit_report", f"{self.root}/portfolio_risk_summary", f"{own}/scratch"
            ),
            "data_quality_report": lambda: self.check(self.landed(own, cfg), own),
            "dashboard": lambda: write_table(dashboard(self.landed(own, cfg)), f"{own}/dashboard"),
            "borrower_history": lambda: history_from_extracts(self.spark, extracts, f"{self.root}/borrower_history", cfg),
        }
        log = f"{self.root}/_steps"
        noted = self.spark.read.schema(STEP_SCHEMA).parquet(log).where(F.col("night") == night).collect() if path_exists(self.spark, log) else []
        finished = {row["step"] for row in noted}
        for name, step in steps.items():
            if name not in finished:
                step()
                self.spark.createDataFrame([(night, name)], STEP_SCHEMA).coalesce(1).write.mode("append").parquet(log)

    def land(self, feeds: Feeds, own: str) -> None:
        for field, name in NAMES.items():
            write_table(getattr(feeds, field), f"{own}/feeds/{name}")
        f = feeds
        write_table(quarantine_rejected_rows(f.borrowers, f.accounts, f.balances, f.payments), f"{own}/quarantine")

    def landed(self, own: str, cfg: RiskConfig) -> StagedFeeds:
        read = {field: read_table(self.spark, f"{own}/feeds/{name}", schema=FEED_SCHEMAS[name]) for field, name in NAMES.items()}
        return stage(Feeds(**read), cfg)

    def check(self, staged: StagedFeeds, own: str) -> None:
        report = read_report(self.spark, f"{self.root}/credit_report")
        summary = read_summary(self.spark, f"{self.root}/portfolio_risk_summary")
        inputs = QualityInputs(staged.borrowers, staged.accounts, staged.balances, staged.payments, report, summary, staged.bands)
        write_table(failing_rows(inputs), f"{own}/failing_rows")
        write_table(quality_report(inputs, read_table(self.spark, f"{own}/failing_rows")), f"{self.root}/data_quality_report")


def dashboard(s: StagedFeeds) -> DataFrame:
    """The five dashboard datasets as one document."""
    return monitoring.dashboard_document(
        monitoring.portfolio_kpis(s.accounts, s.balances),
        monitoring.delinquency_trend(s.balances, s.cfg),
        monitoring.portfolio_by_month(s.balances, s.accounts, s.cfg),
        monitoring.nsf_trend(s.payments, s.cfg),
        monitoring.province_breakdown(s.accounts, s.borrowers),
    )


def unchanged_rows(before: DataFrame, after: DataFrame, ignored: Sequence[str] = LOAD_COLUMNS) -> DataFrame:
    """How many rows of `before` are in `after` too (`rows_unchanged`), repeated rows paired one to one.

    NULL equals NULL, and floats may differ by 1e-9. Equal rows are counted first. Only
    tables with floats are joined; others are counted together, which moves each row once.
    """
    kinds = {name: kind for name, kind in before.dtypes if name not in ignored}
    floats = [name for name, kind in kinds.items() if kind in ("float", "double")]
    exact = [name for name in kinds if name not in floats]
    if not floats:
        sides = [t.select(*kinds, F.lit(x).alias("__x"), F.lit(1 - x).alias("__y")) for t, x in ((before, 1), (after, 0))]
        rows = sides[0].union(sides[1]).groupBy(*kinds).agg(F.sum("__x").alias("__x"), F.sum("__y").alias("__y"))
        return rows.agg(F.coalesce(F.sum(F.least("__x", "__y")), F.lit(0)).alias("rows_unchanged"))

    def counted(table: DataFrame, side: str) -> DataFrame:
        named = table.select(*[F.col(c).alias(f"{side}_{c}") for c in kinds])
        return named.groupBy(*named.columns).agg(F.count("*").alias(f"{side}__rows"))

    x, y = counted(before, "x"), counted(after, "y")
    same = [F.col(f"x_{c}").eqNullSafe(F.col(f"y_{c}")) for c in exact]
    for c in floats:
        near = F.abs(F.col(f"x_{c}") - F.col(f"y_{c}")) <= FLOAT_TOLERANCE
        same.append(F.col(f"x_{c}").eqNullSafe(F.col(f"y_{c}")) | F.coalesce(near, F.lit(False)))
    pairs = x.join(y, functools.reduce(lambda a, b: a & b, same))
    return pairs.agg(F.coalesce(F.sum(F.least("x__rows", "y__rows")), F.lit(0)).alias("rows_unchanged"))


def compare_tables(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Per stored table its rows before and after a night, and those of the first that are still there."""
    parts = []
    for name, table in before.items():
        sizes = [t.agg(F.count("*").alias(f"rows_{side}")) for t, side in ((table, "before"), (after[name], "after"))]
        row = unchanged_rows(table, after[name])
        parts.append(row.select(F.lit(name).alias("table_name"), *[size.scalar().alias(size.columns[0]) for size in sizes], "rows_unchanged"))
    return functools.reduce(DataFrame.union, parts)
