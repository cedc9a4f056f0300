import pytest
from pyspark.sql import functions as F

from eventide.plans import events as jobs
from eventide.sources import tracked
from oracle import assert_same, duck

CASES = [
    ("dedup_tracked_events", jobs.dedup_tracked_events, jobs.DEDUP_TRACKED_EVENTS_SQL),
    ("event_type_inventory", jobs.event_type_inventory, jobs.EVENT_TYPE_INVENTORY_SQL),
    ("property_value_profile", jobs.property_value_profile, jobs.PROPERTY_VALUE_PROFILE_SQL),
    ("weekly_retention", jobs.weekly_retention, jobs.WEEKLY_RETENTION_SQL),
    ("merge_customer_ids", jobs.merge_customer_ids, jobs.MERGE_CUSTOMER_IDS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, name, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_deliveries_sum_to_rows(spark, sf001):
    out = jobs.dedup_tracked_events(spark, sf001)
    total = spark.read.parquet(f"{sf001}/tracked_events.parquet").count()
    assert out.agg(F.sum("deliveries")).first()[0] == total


def test_approx_customers_within_five_percent(spark, sf001):
    got = {(r["instance"], r["company"], r["event_type"]): r for r in jobs.approx_customers_by_type(spark, sf001).collect()}
    con = duck(sf001)
    exact = con.sql("""SELECT instance, company, event_type, count(DISTINCT customer_id), count(*)
                       FROM tracked_events WHERE customer_id IS NOT NULL AND event_type IS NOT NULL
                       GROUP BY ALL""").fetchall()
    assert len(exact) == len(got)
    for inst, comp, typ, customers, events in exact:
        r = got[(inst, comp, typ)]
        assert r["events"] == events
        assert abs(r["customers_estimate"] - customers) <= 0.05 * customers


def test_merged_store_changes_only_ids(spark, sf001, tmp_path):
    ids = jobs.merge_customer_ids(spark, sf001, str(tmp_path))
    before = spark.read.parquet(f"{sf001}/tracked_events.parquet")
    after = spark.read.parquet(f"{tmp_path}/tracked_events")
    assert after.columns == before.columns and after.count() == before.count()
    changed = ids.where(F.col("customer_id") != F.col("merged_id")).count()
    assert changed > 0
    assert after.select("customer_id").distinct().join(ids.where("customer_id <> merged_id"), "customer_id").count() == 0
    rest = [c for c in before.columns if c not in ("customer_id", "properties")]
    assert before.select(rest).exceptAll(after.select(rest)).count() == 0


def test_tasks_grow_with_the_event_store(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(tracked, "_TASK_ROWS", 20, raising=False)
    rows = spark.range(600).selectExpr(
        "id % 300 as event_id", "'EU1' as instance", "'acme' as company", "'a' as customer_id", "'login' as event_type",
        "timestamp_seconds(id % 300) as event_time", "timestamp_seconds(id) as received_at", "map('k', 'v') as properties")
    once = tracked.first_deliveries(rows)
    assert once.rdd.getNumPartitions() >= 30
    assert once.where("deliveries = 2 and first_received_at = timestamp_seconds(event_id)").count() == 300


def test_deliveries_left_out_are_not_the_first(spark):
    rows = spark.createDataFrame([(1, "EU1", "acme", "a", "login", None, 5, None), (1, "EU1", "acme", "a", "login", None, 9, {"k": "v"})],
                                 "event_id long, instance string, company string, customer_id string, event_type string, "
                                 "event_time timestamp, received_at long, properties map<string,string>")
    got = tracked.first_deliveries(rows, F.col("properties").isNotNull()).first()
    assert (got["properties"], got["first_received_at"], got["deliveries"]) == ({"k": "v"}, 9, 1)
