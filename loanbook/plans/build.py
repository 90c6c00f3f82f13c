"""Stage the feeds once and build features and the report from them."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.config import RiskConfig
from loanbook.operators import staging
from loanbook.operators.features import account_monthly_features
from loanbook.operators.reporting import credit_report_from_feeds
from loanbook.sources.feeds import Feeds


@dataclass(frozen=True)
class StagedFeeds:
    borrowers: DataFrame
    accounts: DataFrame
    balances: DataFrame
    payments: DataFrame
    bands: DataFrame
    cfg: RiskConfig


def stage(feeds: Feeds, cfg: RiskConfig = RiskConfig()) -> StagedFeeds:
    """Staged views of the four feeds (lazy; nothing runs until an action)."""
    return StagedFeeds(
        borrowers=staging.clean_borrowers(feeds.borrowers, cfg),
        accounts=staging.clean_accounts(feeds.accounts, cfg),
        balances=staging.clean_balances(feeds.balances, cfg),
        payments=staging.clean_payments(feeds.payments, cfg),
        bands=feeds.bands,
        cfg=cfg,
    )


def features(staged: StagedFeeds, since: dt.date | None = None) -> DataFrame:
    return account_monthly_features(staged.balances, staged.payments, staged.accounts, staged.cfg, since)


def report(staged: StagedFeeds, since: dt.date | None = None, until: dt.date | None = None) -> DataFrame:
    """The monthly credit report; `since`/`until` restrict statement months, windows unaffected."""
    s = staged
    r = credit_report_from_feeds(s.balances, s.payments, s.accounts, s.borrowers, s.bands, s.cfg, since)
    if until is not None:
        r = r.where(F.col("snapshot_month") < F.lit(until))
    return r
