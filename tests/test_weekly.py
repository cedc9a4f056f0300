"""Week-by-week jobs against statements that compare every event with every snapshot."""

import pytest
from pyspark.sql import functions as F

from eventide.operators.snapshots import open_customers
from eventide.plans import weekly
from oracle import assert_same

CASES = ["weekly_training_set", "arrival_skew_report", "segment_flow_report", "score_open_customers"]
DAY = 86_400 * 1_000_000


@pytest.mark.parametrize("scale", ["sf001", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, request, name, scale):
    data_dir = request.getfixturevalue(scale)
    assert_same(getattr(weekly, name)(spark, data_dir), data_dir, getattr(weekly, f"{name}_SQL".upper()))


def _open(spark, rows, **options):
    events = spark.createDataFrame(rows, "customer_id string, event_id long, event_type string, ts_us long, known long")
    got = open_customers(events, "pay", ["see"], 7 * DAY, 7 * DAY, 3, **options)
    return {(r["customer_id"], r["snapshot_us"] // DAY): (r["count_see_86400s"], r["last_see_secs"], r["first_see_secs"])
            for r in got.collect()}


def test_an_event_counts_only_for_later_snapshots(spark):
    rows = [("a", 1, "see", 0, 0), ("a", 2, "see", 13 * DAY, 0), ("a", 2, "see", 13 * DAY, 0),
            ("a", 3, "see", 14 * DAY, 0), ("a", 4, "pay", 14 * DAY, 0),
            ("b", 5, "pay", 1 * DAY, 0), ("b", 6, "see", 0, 0), (None, 7, "see", 6 * DAY + 1, 0), ("c", 8, "other", 0, 0)]
    # a pays exactly at the second snapshot, so it is still open there; an event aged exactly a day is outside the window.
    assert _open(spark, rows) == {
        ("a", 7): (0, 7 * 86400, 7 * 86400), ("a", 14): (0, 86400, 14 * 86400),
        (None, 7): (1, 86399, 86399), (None, 14): (0, 8 * 86400 - 1, 8 * 86400 - 1),
        (None, 21): (0, 15 * 86400 - 1, 15 * 86400 - 1)}


def test_late_arrivals_are_used_from_their_arrival(spark):
    rows = [("a", 1, "see", 0, 8 * DAY), ("a", 2, "pay", 1 * DAY, 15 * DAY)]
    assert _open(spark, rows, known_us="known") == {("a", 14): (0, 14 * 86400, 14 * 86400)}


def test_no_events_no_rows(spark):
    assert _open(spark, []) == {}


def test_window_must_fit_between_snapshots(spark):
    with pytest.raises(ValueError):
        _open(spark, [], period_secs=8 * 86400)


def test_walk_forward_follows_from_written_scores(spark, sf001, tmp_path):
    report = weekly.walk_forward_evaluation(spark, sf001, str(tmp_path)).orderBy("snapshot_at").collect()
    assert len(report) == 10
    for before, after in zip(report, report[1:]):
        assert before["training_rows"] + before["evaluation_rows"] == after["training_rows"]
        assert before["training_positives"] + before["evaluation_positives"] == after["training_positives"]
    assert all(r["training_auc"] >= 0.5 for r in report)
    scores = spark.read.parquet(f"{tmp_path}/scores").where(F.col("snapshot_at") == report[-1]["snapshot_at"]).collect()
    good, bad = ([r["score"] for r in scores if r["label"] == y] for y in (1, 0))
    wins = sum((g > b) + (g == b) / 2 for g in good for b in bad)
    assert report[-1]["evaluation_auc"] == pytest.approx(wins / (len(good) * len(bad)))
