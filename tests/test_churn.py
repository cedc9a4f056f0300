import pytest

from eventide.plans import churn
from oracle import assert_same

CASES = [
    ("last_activity_anchor", churn.last_activity_anchor, churn.LAST_ACTIVITY_ANCHOR_SQL),
    ("churn_label", churn.churn_label, churn.CHURN_LABEL_SQL),
    ("churn_horizon_labels", churn.churn_horizon_labels, churn.CHURN_HORIZON_LABELS_SQL),
    ("churn_features", churn.churn_features, churn.CHURN_FEATURES_SQL),
    ("churn_counts_only", churn.churn_counts_only, churn.CHURN_COUNTS_ONLY_SQL),
    ("churn_day_counts", churn.churn_day_counts, churn.CHURN_DAY_COUNTS_SQL),
    ("churn_multi_period_counts", churn.churn_multi_period_counts, churn.CHURN_MULTI_PERIOD_COUNTS_SQL),
    ("churn_recency_tenure", churn.churn_recency_tenure, churn.CHURN_RECENCY_TENURE_SQL),
    ("last_property_values", churn.last_property_values, churn.LAST_PROPERTY_VALUES_SQL),
    ("excluded_events", churn.excluded_events, churn.EXCLUDED_EVENTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, name, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_horizon_labels_agree_with_the_seven_day_label(spark, sf001):
    from pyspark.sql import functions as F
    by_h = churn.churn_horizon_labels(spark, sf001)
    seven = by_h.where(F.col("horizon_days") == 7).select("customer_id", "target_event")
    assert seven.exceptAll(churn.churn_label(spark, sf001).select("customer_id", "target_event")).count() == 0
    # A longer horizon never churns more customers.
    counts = {r["horizon_days"]: r["n"] for r in by_h.groupBy("horizon_days").agg(
        F.sum("target_event").alias("n")).collect()}
    assert counts[7] >= counts[14] >= counts[28]
