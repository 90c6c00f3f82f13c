"""Snapshot runs on small hand-made extracts, and the rules of the stored history."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loanbook.config import UTC
from loanbook.operators import history as h
from loanbook.plans.history_runs import HistoryStore, apply_extract, history_from_extracts
from loanbook.sources.feeds import FEED_SCHEMAS, load_extracts

T1 = dt.datetime(2025, 1, 31, 23, 30, tzinfo=UTC)
T2 = dt.datetime(2025, 2, 28, 23, 30, tzinfo=UTC)
T3 = dt.datetime(2025, 3, 31, 23, 30, tzinfo=UTC)


def extract(spark, ts, rows):
    return spark.createDataFrame(
        [(ts, b, p, dt.date(2022, 1, 1), band, act) for b, p, band, act in rows], FEED_SCHEMAS["borrower_extracts"]
    )


def run(spark, root, ts, rows):
    return apply_extract(HistoryStore(spark, root), extract(spark, ts, rows), ts)


def test_tracked_changes_open_versions_and_others_do_not(spark, scratch):
    root = f"{scratch}/h"
    run(spark, root, T1, [("B1", "ON", None, True), ("B2", "ON", None, True), ("B3", "ON", "good", True)])
    out = run(spark, root, T2, [("B1", "ON", "good", True), ("B2", "ON", None, True), ("B3", "BC", "Good", True)])
    versions = {b: sorted((r.valid_from, r.valid_to) for r in out.where(F.col("borrower_id") == b).collect()) for b in ("B1", "B2", "B3")}
    t1, t2 = T1.replace(tzinfo=None), T2.replace(tzinfo=None)
    assert versions["B1"] == [(t1, t2), (t2, None)]  # NULL -> good opens a version
    assert versions["B2"] == [(t1, None)]  # NULL -> NULL is no change
    assert versions["B3"] == [(t1, None)]  # province and case only: no change


def test_vanished_borrower_closes_and_returns(spark, scratch):
    root = f"{scratch}/h"
    run(spark, root, T1, [("B1", "ON", "good", True)])
    run(spark, root, T2, [])
    out = run(spark, root, T3, [("B1", "ON", "good", True)])
    rows = sorted((r.valid_from, r.valid_to) for r in out.collect())
    t1, t2, t3 = (t.replace(tzinfo=None) for t in (T1, T2, T3))
    assert rows == [(t1, t2), (t3, None)]
    deletes = h.history_deletes(out).collect()
    assert [(r.valid_to, r.returned_at) for r in deletes] == [(t2, t3)]


def test_run_must_move_forward(spark, scratch):
    root = f"{scratch}/h"
    run(spark, root, T2, [("B1", "ON", "good", True)])
    with pytest.raises(h.HistoryRunError):
        run(spark, root, T1, [("B1", "ON", "fair", True)])
    with pytest.raises(h.HistoryRunError):
        run(spark, root, T2, [("B1", "ON", "fair", True)])


def test_greatest_of_differing_rows_counts_and_is_reported(spark, scratch):
    rows = [("B1", "ON", "fair", True), ("B1", "BC", "good", None), ("B1", "AB", "good", False), ("B2", "ON", None, True), ("B2", "ON", None, True)]
    out = run(spark, scratch, T1, rows)
    assert sorted((r.borrower_id, r.province_code, r.credit_score_band, r.is_active) for r in out.collect()) == [
        ("B1", "AB", "good", False), ("B2", "ON", None, True)
    ]
    run(spark, scratch, T2, [("B1", "AB", "good", False), ("B2", "ON", "fair", True), ("B2", "PE", "fair", True)])
    reported = HistoryStore(spark, scratch).differing().collect()
    assert sorted((r.run, r.borrower_id, r.province_code) for r in reported) == [(0, "B1", "AB"), (1, "B2", "PE")]


def test_runs_balance_and_unchanged_ones_are_listed(spark, scratch):
    run(spark, scratch, T1, [("B1", "ON", "good", True), ("B2", "ON", "fair", True)])
    run(spark, scratch, T2, [("B1", "ON", "good", True), ("B2", "ON", "fair", True)])
    out = run(spark, scratch, T3, [("B1", "ON", "fair", True), ("B3", "ON", None, None)])
    runs = h.snapshot_runs(out, HistoryStore(spark, scratch).runs()).orderBy("run_ts").collect()
    t1, t2, t3 = (t.replace(tzinfo=None) for t in (T1, T2, T3))
    assert [tuple(r) for r in runs] == [(t1, 2, 0, 0, 2), (t2, 0, 0, 0, 2), (t3, 2, 2, 1, 2)]


def test_intervals_never_overlap_and_each_state_is_kept(spark, sf001, scratch):
    root = f"{scratch}/h"
    hist = history_from_extracts(spark, load_extracts(spark, sf001), root)
    rows = sorted(((r.borrower_id, r.valid_from, r.valid_to) for r in hist.collect()), key=lambda r: (r[0], r[1]))
    for (b1, f1, t1), (b2, f2, _) in zip(rows, rows[1:]):
        if b1 == b2:
            assert t1 is not None and t1 <= f2
    log = HistoryStore(spark, root).log().collect()
    assert len(log) == 6 and len({r.path for r in log}) == 6
    # replaying the same extracts applies nothing new
    again = history_from_extracts(spark, load_extracts(spark, sf001), root)
    assert again.count() == len(rows) and HistoryStore(spark, root).log().count() == 6


def test_as_of_and_point_in_time_lookup(spark, scratch):
    root = f"{scratch}/h"
    run(spark, root, T1, [("B1", "ON", "fair", True)])
    hist = run(spark, root, T2, [("B1", "ON", "good", True)])
    at = h.history_as_of(hist, dt.datetime(2025, 2, 15, tzinfo=UTC)).collect()
    assert [r.credit_score_band for r in at] == ["fair"]
    report = spark.createDataFrame(
        [("S1", "A1", "B1", dt.date(2025, 1, 1), "medium"), ("S2", "A1", "B1", dt.date(2025, 2, 15), "medium"),
         ("S3", "A1", "B1", dt.date(2025, 3, 1), "medium")],
        "snapshot_id string, account_id string, borrower_id string, snapshot_month date, credit_score_risk_label string",
    )
    bands = spark.createDataFrame([(2, "fair", 560, 659, "medium_high"), (3, "good", 660, 724, "medium")], FEED_SCHEMAS["risk_bands"])
    got = {r.snapshot_id: (r.band_at_month_end, r.risk_label_at_month_end) for r in h.point_in_time_band(report, hist, bands, report).collect()}
    assert got == {"S1": ("fair", "medium_high"), "S2": ("good", "medium"), "S3": ("good", "medium")}
