import pytest
from pyspark.sql import functions as F

from eventide.operators import cohorts
from eventide.plans import cohorts as jobs
from oracle import assert_same

CASES = [
    ("date_filter", jobs.date_filter, jobs.DATE_FILTER_SQL),
    ("event_filters", jobs.event_filters, jobs.EVENT_FILTERS_SQL),
    ("attribute_filter", jobs.attribute_filter, jobs.ATTRIBUTE_FILTER_SQL),
    ("funnel_filter", jobs.funnel_filter, jobs.FUNNEL_FILTER_SQL),
    ("funnel_step_counts", jobs.funnel_step_counts, jobs.FUNNEL_STEP_COUNTS_SQL),
    ("cohort_filter", jobs.cohort_filter, jobs.COHORT_FILTER_SQL),
    ("cohort_label", jobs.cohort_label, jobs.COHORT_LABEL_SQL),
    ("campaign_response_label", jobs.campaign_response_label, jobs.CAMPAIGN_RESPONSE_LABEL_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, name, job, sql):
    assert_same(job(spark, odd), odd, sql)


DAY = 86_400 * 1_000_000


def test_funnel_uses_latest_fitting_start(spark):
    rows = [("u", 1, "app_action", 1 * DAY), ("u", 2, "app_action", 40 * DAY), ("u", 3, "create_project", 50 * DAY),
            ("v", 4, "app_action", 1 * DAY), ("v", 5, "create_project", 50 * DAY),
            ("w", 6, "create_project", 1 * DAY), ("w", 7, "app_action", 2 * DAY),
            ("x", 8, "app_action", 0), ("x", 9, "create_project", 30 * DAY)]
    ev = spark.createDataFrame(rows, "customer_id string, event_id long, event_type string, ts_us long")
    done = {r["customer_id"]: (r["started_us"], r["completed_us"])
            for r in cohorts.funnel_completions(ev, ["app_action", "create_project"], 30 * DAY).collect()}
    # u: the second start fits; v: too late; w: wrong order; x: a gap of exactly 30 days passes.
    assert done == {"u": (40 * DAY, 50 * DAY), "x": (0, 30 * DAY)}


def test_step_counts_never_rise(spark, sf001):
    counts = [r["customers"] for r in jobs.funnel_step_counts(spark, sf001).orderBy("step").collect()]
    assert counts == sorted(counts, reverse=True)


def test_cohort_feature_table(spark, sf001):
    table = jobs.cohort_feature_table(spark, sf001)
    labels = jobs.cohort_label(spark, sf001)
    assert table.count() == labels.count()
    assert table.join(labels, "customer_id").where(F.col("label") != F.col("target_event")).count() == 0
    assert {"count_app_action_86400s", "last_app_action_secs"} <= set(table.columns)
    neg = table.where("last_app_action_secs < 0 OR first_app_action_secs < 0").count()
    assert neg == 0


def test_funnel_step_timing(spark):
    rows = [("u", 1, "a", 0), ("u", 2, "b", 2 * 3600 * 10**6), ("u", 3, "c", 3 * 3600 * 10**6),
            ("v", 4, "a", 0), ("v", 5, "b", 4 * 3600 * 10**6)]
    ev = spark.createDataFrame(rows, "customer_id string, event_id long, event_type string, ts_us long")
    got = {r["step"]: r for r in cohorts.funnel_step_gaps(ev, ["a", "b", "c"], None).collect()}
    assert got[2]["customers"] == 2 and got[3]["customers"] == 1
    assert got[2]["median_gap_secs"] in (7200.0, 14400.0) and got[2]["p90_gap_secs"] == 14400.0
    assert got[3]["median_gap_secs"] == 3600.0


def test_cohort_segment_report_laws(spark, sf001):
    rep = {r["node_id"]: r for r in jobs.cohort_segment_report(spark, sf001).collect()}
    labels = jobs.cohort_label(spark, sf001)
    assert rep[1]["n_pos"] + rep[1]["n_neg"] <= labels.count()
    for nid, r in rep.items():
        kids = [rep[c] for c in (2 * nid, 2 * nid + 1) if c in rep]
        if kids:
            assert r["n_pos"] == sum(k["n_pos"] for k in kids) and r["n_neg"] == sum(k["n_neg"] for k in kids)


def test_ranges_and_step_conditions_come_from_the_definition(spark):
    def at(text):
        return f"TIMESTAMP '{text}'"
    rows = [("on_time", 1, "campaign", at("2026-02-10 00:00:00"), "email"), ("on_time", 2, "payment", at("2026-03-12 00:00:00"), "EUR"),
            ("too_late", 3, "campaign", at("2026-02-10 00:00:00"), "email"), ("too_late", 4, "payment", at("2026-03-12 00:00:01"), "EUR"),
            ("dollars", 5, "campaign", at("2026-02-10 00:00:00"), "email"), ("dollars", 6, "payment", at("2026-02-11 00:00:00"), "USD"),
            ("in_march", 7, "campaign", at("2026-03-01 00:00:00"), "email"),
            ("in_january", 8, "campaign", at("2026-01-31 23:59:59"), "email")]
    # Made-up events; every one says 'delivered', and holds its last value under both names.
    ev = spark.sql(" UNION ALL ".join(
        f"SELECT '{c}' AS customer_id, {i}L AS event_id, '{t}' AS event_type, {ts} AS event_time, unix_micros({ts}) AS ts_us, "
        f"map('status', 'delivered', 'channel', '{v}', 'currency', '{v}') AS properties" for c, i, t, ts, v in rows))
    got = cohorts.labelled_cohort(jobs.CAMPAIGN_RESPONSE, ev.unionByName(ev)).collect()
    assert sorted(tuple(r) for r in got) == [("dollars", 0), ("on_time", 1), ("too_late", 0)]
