"""CSV feeds, publication, the dashboard document and the look-back filter."""

import datetime as dt
import json

from pyspark.sql import functions as F

from loanbook.config import RiskConfig
from loanbook.operators import monitoring, staging
from loanbook.plans.build import stage
from loanbook.sources.feeds import FEED_SCHEMAS, load_csv_feed, load_feeds
from loanbook.sources.tables import publish


def test_csv_feed_with_declared_schema(spark, sf001, scratch):
    bands = load_feeds(spark, sf001).bands
    bands.coalesce(1).write.option("header", True).csv(f"{scratch}/bands")
    declared = load_csv_feed(spark, f"{scratch}/bands", schema=FEED_SCHEMAS["risk_bands"])
    assert sorted(declared.collect()) == sorted(bands.collect())


def test_publish_as_view_and_table(spark, sf001, scratch):
    bands = load_feeds(spark, sf001).bands
    publish(bands, "published_bands")
    assert spark.table("published_bands").count() == 5
    assert publish(bands, "bands", kind="table", path=f"{scratch}/bands").count() == 5


def test_dashboard_document_holds_five_datasets(spark, sf001):
    s = stage(load_feeds(spark, sf001))
    doc = monitoring.dashboard_document(
        monitoring.portfolio_kpis(s.accounts, s.balances),
        monitoring.delinquency_trend(s.balances),
        monitoring.portfolio_by_month(s.balances, s.accounts),
        monitoring.nsf_trend(s.payments),
        monitoring.province_breakdown(s.accounts, s.borrowers),
    ).collect()
    assert len(doc) == 1
    parsed = json.loads(doc[0].document)
    assert set(parsed) == {"kpis", "delinquency_trend", "portfolio_summary", "nsf_trend", "province_breakdown"}
    assert len(parsed["delinquency_trend"]) == monitoring.delinquency_trend(s.balances).count()
    months = [r["month"] for r in parsed["delinquency_trend"]]
    assert months == sorted(months)


def test_lookback_zero_or_none_means_default(spark, sf001):
    p = stage(load_feeds(spark, sf001)).payments
    cfg = RiskConfig()
    default = staging.rolling_window_filter(p, "payment_date", cfg).count()
    assert staging.rolling_window_filter(p, "payment_date", cfg, 0).count() == default
    assert staging.rolling_window_filter(p, "payment_date", cfg, None).count() == default
    shorter = staging.rolling_window_filter(p, "payment_date", cfg, 30)
    assert shorter.count() < default
    assert shorter.agg(F.min("payment_date")).first()[0] >= dt.date(2025, 3, 31)


def test_built_in_bands_equal_the_delivered_table(spark, sf001):
    from loanbook.sources.lookups import risk_bands

    # the report reads only name -> label; delivered score ranges may differ
    def labels(df):
        return sorted((r.band_id, r.band_name, r.risk_label) for r in df.collect())

    assert labels(risk_bands(spark)) == labels(load_feeds(spark, sf001).bands)
