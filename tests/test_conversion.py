import pytest

from eventide.plans import conversion as conv
from oracle import assert_same

CASES = [
    ("conversion_label", conv.conversion_label, conv.CONVERSION_LABEL_SQL),
    ("conversion_features", conv.conversion_features, conv.CONVERSION_FEATURES_SQL),
    ("conversion_features_as_of", conv.conversion_features_as_of, conv.CONVERSION_FEATURES_AS_OF_SQL),
    ("conversion_features_long", conv.conversion_features_long, conv.CONVERSION_FEATURES_LONG_SQL),
    ("customer_timeline", conv.customer_timeline, conv.CUSTOMER_TIMELINE_SQL),
    ("history_before_target", conv.history_before_target, conv.HISTORY_BEFORE_TARGET_SQL),
    ("event_age", conv.event_age, conv.EVENT_AGE_SQL),
    ("event_recency", conv.event_recency, conv.EVENT_RECENCY_SQL),
    ("event_tenure", conv.event_tenure, conv.EVENT_TENURE_SQL),
    ("window_counts", conv.window_counts, conv.WINDOW_COUNTS_SQL),
    ("training_table_with_attributes", conv.training_table_with_attributes,
     conv.TRAINING_TABLE_WITH_ATTRIBUTES_SQL),
    ("allowed_events", conv.allowed_events, conv.ALLOWED_EVENTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, name, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_salted_path_matches_sql(spark, sf001):
    from eventide.operators import timeline as tl
    from eventide.sources.configs import job_config
    from eventide.sources.tracked import tenant_events
    from eventide.plans import churn
    cfg = job_config(spark, sf001, "conv-kelpie")
    ev = tenant_events(spark.read.parquet(f"{sf001}/tracked_events.parquet"), cfg.instance, cfg.company,
                       cfg.read_types, cfg.date_glob)
    salted = tl.conversion_features(ev, cfg.target_event, cfg.feature_types, cfg.periods, ["event_id"],
                                    rows_per_task=50)
    assert_same(salted, sf001, conv.CONVERSION_FEATURES_SQL)
    ccfg = job_config(spark, sf001, "churn-orbit")
    cev = tenant_events(spark.read.parquet(f"{sf001}/tracked_events.parquet"), ccfg.instance, ccfg.company,
                        ccfg.read_types, ccfg.date_glob, with_properties=True)
    csalted = tl.churn_features(cev, ["login", "session_start"], ccfg.as_of_us, ccfg.horizon_days, (3,),
                                ["event_id"], rows_per_task=50)
    assert_same(csalted, sf001, churn.CHURN_FEATURES_SQL)
