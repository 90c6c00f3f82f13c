"""The charge-off model: ranking and level on later months, and no look into the future."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loanbook import jobs
from loanbook.operators import prediction
from loanbook.plans.build import features, stage
from loanbook.sources.feeds import load_feeds


def test_ranking_and_level_on_later_months(spark, sf001):
    rows = jobs.charge_off_prediction(spark, sf001).collect()
    assert len({(r.account_id, r.month) for r in rows}) == len(rows)
    assert all(0 <= r.charge_off_probability <= 1 and r.month >= dt.date(2024, 5, 1) for r in rows)
    assert all((r.charged_off_within_6m is None) == (r.month > dt.date(2024, 10, 1)) for r in rows)
    known = [r for r in rows if r.charged_off_within_6m is not None]
    bad = [r.charge_off_probability for r in known if r.charged_off_within_6m]
    good = [r.charge_off_probability for r in known if not r.charged_off_within_6m]
    won = sum((b > g) + (b == g) / 2 for b in bad for g in good) / (len(bad) * len(good))
    level = (sum(bad) + sum(good)) / len(known) / (len(bad) / len(known))
    print("ranked right", round(won, 4), "level", round(level, 3), "charged off", len(bad), "of", len(known))
    assert len(bad) >= 20 and won >= 0.88 and 1 / 3 < level < 3


def test_later_data_cannot_change_a_score(spark, sf0001, scratch):
    feeds = load_feeds(spark, sf0001)
    upto = dt.date(2024, 6, 1)
    early = feeds.restrict(F.col("snapshot_month") < "2024-07-01", F.col("payment_date") < "2024-07-01")
    scores = []
    for n, known in enumerate((feeds, early)):
        months = prediction.account_months(features(stage(known)), dt.date(2024, 10, 1))
        assert prediction.fit_charge_off_model(months, dt.date(2023, 10, 1), f"{scratch}/{n}")
        found = prediction.score_months(months.where(F.col("month") == F.lit(upto)), f"{scratch}/{n}").collect()
        scores.append({r.account_id: r.charge_off_probability for r in found})
    assert scores[0] and scores[0] == pytest.approx(scores[1], rel=1e-6)


def test_months_without_history(spark, sf0001):
    found = jobs.charge_off_prediction(spark, sf0001, learn_until=dt.date(2000, 1, 1))
    assert found.where("charge_off_probability IS NULL").isEmpty() and not found.isEmpty()
