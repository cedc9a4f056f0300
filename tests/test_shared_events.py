from pyspark.sql import functions as F

from eventide.plans import shared_events as jobs
from oracle import assert_same


def test_matches_sql(spark, sf001):
    assert_same(jobs.events_conversion_features(spark, sf001), sf001, jobs.EVENTS_CONVERSION_FEATURES_SQL)


def test_known_figures(spark, sf001):
    out = jobs.events_conversion_features(spark, sf001)
    assert out.where(F.col("target_event") == 1).count() == 67
    u0 = out.where(F.col("customer_id") == "0").first()
    assert (u0["target_event"], u0["count_view_all"], u0["count_view_86400s"],
            u0["last_view_secs"], u0["first_view_secs"]) == (0, 12, 0, 180325, 2551609)
