"""Jobs over the whole event store: de-duplication and inventories that fix schemas
before wide feature jobs run."""

from __future__ import annotations

import datetime as _dt
import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.time import MICROS_PER_DAY, from_micros, micros, to_micros
from eventide.operators.cohorts import in_time_range
from eventide.operators.profiling import frequency_order
from eventide.operators.timeline import CHURN_CONTEXT_TYPES
from eventide.session import new_run_dir, read_table
from eventide.sources.tracked import first_deliveries

#: Relative standard deviation of the distinct-customer sketches (errors stay well
#: inside 5% at this setting).
CUSTOMER_SKETCH_RSD = 0.01
WEEK_US = 7 * MICROS_PER_DAY
#: The span of the event store, whole weeks from a Monday.
RETENTION_START_US = to_micros(_dt.datetime(2026, 1, 5, tzinfo=_dt.timezone.utc))
RETENTION_END_US = to_micros(_dt.datetime(2026, 3, 30, tzinfo=_dt.timezone.utc))


def dedup_tracked_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Collapse repeated deliveries to one row per event (the first arrival); written as Parquet."""
    path = out_dir or new_run_dir(spark, "dedup-events")
    first_deliveries(read_table(spark, data_dir, "tracked_events")).write.parquet(path)
    return spark.read.parquet(path)


def approx_customers_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched distinct customers and exact row counts per tenant and event type."""
    rows = read_table(spark, data_dir, "tracked_events") \
        .where(F.col("customer_id").isNotNull() & F.col("event_type").isNotNull())
    return rows.groupBy("instance", "company", "event_type").agg(
        F.approx_count_distinct("customer_id", CUSTOMER_SKETCH_RSD).cast("double").alias("customers_estimate"),
        F.count(F.lit(1)).alias("events"))


def event_type_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event type per tenant with distinct events and customers and the time range."""
    events = first_deliveries(read_table(spark, data_dir, "tracked_events").drop("properties")
                              .withColumn("properties", F.lit(None).cast("map<string,string>")))
    return events.groupBy("instance", "company", "event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("customer_id").alias("customers"),
        F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time"))


def property_value_profile(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Per event type and property: events carrying it and its most frequent values."""
    events = first_deliveries(read_table(spark, data_dir, "tracked_events"),
                              F.col("event_type").isNotNull() & F.col("properties").isNotNull())
    entries = events.select("event_type", F.explode("properties").alias("prop", "value"))
    counts = entries.groupBy("event_type", "prop", "value").agg(F.count(F.lit(1)).alias("n"))
    carrying = counts.groupBy("event_type", "prop").agg(F.sum("n").alias("events_with_prop"))
    ranked = counts.withColumn("rank", F.row_number().over(
        Window.partitionBy("event_type", "prop").orderBy(*frequency_order()))).where(F.col("rank") <= top)
    return ranked.join(carrying, ["event_type", "prop"]).select(
        "event_type", "prop", "events_with_prop", F.col("rank").cast("int").alias("rank"), "value", "n")


def weekly_retention(spark: SparkSession, data_dir: str, start_us: int = RETENTION_START_US,
                     end_us: int = RETENTION_END_US) -> DataFrame:
    """Per tenant and week in which customers became active, how many are active in each later week.

    A customer is reduced to the set of their active weeks in one aggregate, so
    a heavy customer costs no more than a light one after the map side.
    Campaigns and nightly jobs are not activity. Weeks without activity have a row.
    """
    rows = read_table(spark, data_dir, "tracked_events").where(
        F.col("customer_id").isNotNull() & F.col("event_type").isNotNull()
        & ~F.col("event_type").isin(list(CHURN_CONTEXT_TYPES)) & in_time_range("event_time", start_us, end_us))
    week = F.floor((micros("event_time") - F.lit(start_us)) / F.lit(WEEK_US)).cast("int")
    weeks = (rows.groupBy("instance", "company", "customer_id").agg(F.collect_set(week).alias("_weeks"))
             .withColumn("_first", F.array_min("_weeks")))
    tenant = ["instance", "company", "_first"]
    active = weeks.select(*tenant, F.explode("_weeks").alias("_week")) \
        .groupBy(*tenant, "_week").agg(F.count(F.lit(1)).alias("active"))
    size = active.where(F.col("_week") == F.col("_first")).select(*tenant, F.col("active").alias("customers"))
    last = (end_us - 1 - start_us) // WEEK_US
    grid = size.withColumn("_week", F.explode(F.sequence(F.col("_first"), F.lit(last))))
    count = F.coalesce("active", F.lit(0))
    return grid.join(active, [*tenant, "_week"], "left").select(
        "instance", "company", from_micros(F.lit(start_us) + F.col("_first") * F.lit(WEEK_US)).alias("first_week"),
        (F.col("_week") - F.col("_first")).cast("int").alias("week_no"), "customers", count.alias("active"),
        (count / F.col("customers")).alias("retention"))


def _spelling_key(customer_id: str = "customer_id") -> Column:
    """What all spellings of one id have in common: no outer spaces, a-z read as A-Z, nothing else changed."""
    return F.translate(F.trim(F.col(customer_id)), string.ascii_lowercase, string.ascii_uppercase)


def merge_customer_ids(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Find ids that mean one customer, and write the event store with one id per customer.

    Returns every id of a tenant with the spelling that all of them become: one
    with a profile if there is any, then the one with most events. The table
    under ``out_dir`` holds all event rows, only their ids changed.
    """
    out_dir = out_dir or new_run_dir(spark, "merged-customers")
    tracked = read_table(spark, data_dir, "tracked_events")
    key = ["instance", "company", "customer_id"]
    counted = (tracked.where(F.col("customer_id").isNotNull()).groupBy(*key, "event_id").agg(F.lit(0).alias("_p"))
               .groupBy(*key).agg(F.count("event_id").alias("events"), F.max("_p").alias("_profile")))
    profiled = read_table(spark, data_dir, "customer_profiles").where(F.col("customer_id").isNotNull()) \
        .select(*key, F.lit(0).cast("long").alias("events"), F.lit(1).alias("_profile"))
    ids = counted.unionByName(profiled).groupBy(*key).agg(
        F.sum("events").alias("events"), F.max("_profile").alias("_profile")).withColumn("_key", _spelling_key())
    group = ["instance", "company", "_key"]
    best = ids.groupBy(*group).agg(F.min(F.struct(-F.col("_profile"), -F.col("events"), "customer_id")).alias("_best"))
    ids.join(best, group).select(*key, F.col("_best.customer_id").alias("merged_id"), "events") \
        .write.parquet(f"{out_dir}/ids")
    merged = spark.read.parquet(f"{out_dir}/ids")
    # Few ids change, so events are joined to those alone; adaptive execution broadcasts
    # them when they are small, and splits a heavy customer's events when they are not.
    changed = merged.where(F.col("customer_id") != F.col("merged_id")).drop("events")
    renamed = tracked.join(changed, key, "left").withColumn("customer_id", F.coalesce("merged_id", "customer_id"))
    renamed.select(*tracked.columns).write.parquet(f"{out_dir}/tracked_events")
    return merged


# --------------------------------------------------------------------------- DuckDB statement of the results

_FIRST_DELIVERY_ORDER = ("received_at, instance NULLS FIRST, company NULLS FIRST, customer_id NULLS FIRST, "
                         "event_type NULLS FIRST, event_time NULLS FIRST")

DEDUP_TRACKED_EVENTS_SQL = f"""
SELECT event_id, instance, company, customer_id, event_type, event_time, properties,
       min(received_at) OVER (PARTITION BY event_id) AS first_received_at,
       count(*) OVER (PARTITION BY event_id) AS deliveries
FROM tracked_events
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY {_FIRST_DELIVERY_ORDER}) = 1
"""

EVENT_TYPE_INVENTORY_SQL = f"""
WITH ev AS (
  SELECT * FROM tracked_events
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY {_FIRST_DELIVERY_ORDER}) = 1
)
SELECT instance, company, event_type, count(*) AS events, count(DISTINCT customer_id) AS customers,
       min(event_time) AS first_time, max(event_time) AS last_time
FROM ev GROUP BY ALL
"""

PROPERTY_VALUE_PROFILE_SQL = f"""
WITH ev AS (
  SELECT * FROM tracked_events WHERE event_type IS NOT NULL AND properties IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY {_FIRST_DELIVERY_ORDER}) = 1
),
entries AS (SELECT event_type, unnest(map_keys(properties)) AS prop, unnest(map_values(properties)) AS value FROM ev),
counts AS (SELECT event_type, prop, value, count(*) AS n FROM entries GROUP BY ALL),
ranked AS (
  SELECT *, (sum(n) OVER (PARTITION BY event_type, prop))::BIGINT AS events_with_prop,
         row_number() OVER (PARTITION BY event_type, prop ORDER BY n DESC, value ASC NULLS LAST) AS rank
  FROM counts
)
SELECT event_type, prop, events_with_prop, rank::INTEGER AS rank, value, n FROM ranked WHERE rank <= 5
"""

WEEKLY_RETENTION_SQL = """
WITH w AS (
  SELECT DISTINCT instance, company, customer_id, date_diff('day', DATE '2026-01-05', event_time::DATE) // 7 AS week
  FROM tracked_events
  WHERE customer_id IS NOT NULL AND event_type NOT IN ('campaign', 'Nightly')
    AND event_time >= TIMESTAMPTZ '2026-01-05 00:00:00+00' AND event_time < TIMESTAMPTZ '2026-03-30 00:00:00+00'
),
f AS (SELECT *, min(week) OVER (PARTITION BY instance, company, customer_id) AS first FROM w),
size AS (SELECT instance, company, first, count(DISTINCT customer_id) AS customers FROM f GROUP BY ALL)
SELECT size.instance, size.company, TIMESTAMPTZ '2026-01-05 00:00:00+00' + to_days(7 * size.first::INTEGER) AS first_week,
       (g.week - size.first)::INTEGER AS week_no, customers, count(f.customer_id) AS active,
       count(f.customer_id) / customers AS retention
FROM size JOIN range(12) g(week) ON g.week >= size.first
LEFT JOIN f ON f.instance = size.instance AND f.company = size.company AND f.first = size.first AND f.week = g.week
GROUP BY size.instance, size.company, size.first, g.week, customers
"""

MERGE_CUSTOMER_IDS_SQL = """
WITH ids AS (
  SELECT instance, company, customer_id, count(DISTINCT event_id) AS events, 0 AS profile
  FROM tracked_events WHERE customer_id IS NOT NULL GROUP BY ALL
  UNION ALL SELECT instance, company, customer_id, 0, 1 FROM customer_profiles
),
one AS (SELECT instance, company, customer_id, sum(events)::BIGINT AS events, max(profile) AS profile FROM ids GROUP BY ALL)
SELECT instance, company, customer_id,
       first_value(customer_id) OVER (
         PARTITION BY instance, company, translate(trim(customer_id, ' '), 'abcdefghijklmnopqrstuvwxyz',
                                                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
         ORDER BY profile DESC, events DESC, customer_id) AS merged_id, events
FROM one
"""
