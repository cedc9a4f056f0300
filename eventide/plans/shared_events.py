"""Conversion features over the shared clickstream table ``events``.

There the target is not an event type but a condition: a ``purchase`` worth more
than 150. Every user does every type, so a type-only target would label
everyone a converter. ``user_id`` is the customer, ``event_id`` breaks ties and
``ts`` (a zone-less timestamp) is read as UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import timeline as tl
from eventide.session import read_table

EVENT_TYPES = ["click", "error", "purchase", "signup", "view"]
TARGET_VALUE = 150.0


def normalised_events(events: DataFrame) -> DataFrame:
    """``customer_id, event_id, event_type, ts_us, value`` from the clickstream rows."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).select(
        F.col("user_id").cast("string").alias("customer_id"), "event_id", "event_type",
        F.timestamp_diff("MICROSECOND", epoch, F.col("ts")).alias("ts_us"), "value")


def events_conversion_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: converted (a purchase over 150), the anchor, and per type the one-day and
    lifetime counts, recency and tenure before the anchor."""
    events = normalised_events(read_table(spark, data_dir, "events"))
    target = (F.col("event_type") == "purchase") & (F.col("value") > TARGET_VALUE)
    return tl.conversion_features(events, target, EVENT_TYPES, (86400, None), ["event_id"])


#: Users anchored at their first purchase over 150 (else their last event), with the
#: per-type features of the events up to the anchor, target events excluded.
EVENTS_CONVERSION_FEATURES_SQL = """
WITH ev AS (
  SELECT CAST(user_id AS VARCHAR) AS customer_id, event_id, event_type, epoch_us(ts) AS ts_us,
         coalesce(event_type = 'purchase' AND value > 150, false) AS is_target
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY ts_us, event_id) AS pos FROM ev),
anchor AS (
  SELECT customer_id, coalesce(min(pos) FILTER (WHERE is_target), max(pos)) AS anchor_pos,
         CAST(count(*) FILTER (WHERE is_target) > 0 AS INTEGER) AS target_event
  FROM ranked GROUP BY customer_id
),
kept AS (
  SELECT r.*, a.target_event, x.ts_us AS anchor_us, (x.ts_us - r.ts_us) // 1000000 AS secs
  FROM ranked r JOIN anchor a USING (customer_id)
  JOIN ranked x ON x.customer_id = a.customer_id AND x.pos = a.anchor_pos
  WHERE r.pos <= a.anchor_pos
)
SELECT customer_id, any_value(target_event) AS target_event,
       to_timestamp(0) + to_microseconds(any_value(anchor_us)) AS target_events_ts,
""" + ",\n".join(
    f"""       count(*) FILTER (WHERE event_type = '{t}' AND NOT is_target AND secs < 86400) AS count_{t}_86400s,
       count(*) FILTER (WHERE event_type = '{t}' AND NOT is_target) AS count_{t}_all,
       min(secs) FILTER (WHERE event_type = '{t}' AND NOT is_target) AS last_{t}_secs,
       max(secs) FILTER (WHERE event_type = '{t}' AND NOT is_target) AS first_{t}_secs"""
    for t in EVENT_TYPES) + """
FROM kept GROUP BY customer_id
"""
