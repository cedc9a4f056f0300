"""Conversion jobs over the typed event store.

Each job reads ``tracked_events`` (and ``job_configs`` for its parameters) from
a folder of Parquet tables and returns a DataFrame. The job of config
``conv-kelpie`` labels a customer 1 when they paid, anchors them at their first
payment (else at their last event) and describes what they did before it.

The ``*_SQL`` constants state the same results in DuckDB SQL over the tables
registered as views; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import MICROS_PER_DAY, MICROS_PER_SECOND
from eventide.operators import timeline as tl
from eventide.session import read_table
from eventide.sources.configs import JobConfig, job_config
from eventide.sources.tracked import ORDER_COLS, tenant_events

CONVERSION_CONFIG = "conv-kelpie"
LONG_FORM_CONFIG = "conv-brass"


def _config_events(spark: SparkSession, data_dir: str, cfg: JobConfig,
                   with_properties: bool = False) -> DataFrame:
    return tenant_events(read_table(spark, data_dir, "tracked_events"), cfg.instance,
                         cfg.company, cfg.read_types, cfg.date_glob, with_properties)


def _anchored(spark, data_dir, config_id=CONVERSION_CONFIG, as_of=False):
    cfg = job_config(spark, data_dir, config_id)
    events = _config_events(spark, data_dir, cfg)
    anchors = tl.conversion_anchors(events, cfg.target_event, ORDER_COLS,
                                    cfg.as_of_us if as_of else None)
    return cfg, events, anchors


def conversion_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: converted (did the target event) and the anchor time features are measured from."""
    _, _, anchors = _anchored(spark, data_dir)
    return anchors.select("customer_id", "target_event",
                          F.timestamp_micros("anchor_us").alias("target_events_ts"))


def customer_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event of the job with its 1-based position in its customer's time order."""
    cfg = job_config(spark, data_dir, CONVERSION_CONFIG)
    events = _config_events(spark, data_dir, cfg)
    return tl.customer_timeline(events, ORDER_COLS).select(
        "customer_id", "event_id", "event_type", "event_time", "pos")


def history_before_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's events up to and including their anchor; later events are cut."""
    _, events, anchors = _anchored(spark, data_dir)
    return tl.kept_history(events, anchors, ORDER_COLS).select(
        "customer_id", "event_id", "event_type", "event_time")


def event_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age before the anchor of every kept non-target event, in whole seconds, minutes and days."""
    cfg, events, anchors = _anchored(spark, data_dir)
    kept = tl.kept_history(events, anchors, ORDER_COLS) \
        .where(F.col("event_type") != cfg.target_event)
    age = F.col("age_us")
    return kept.select(
        "customer_id", "event_id", "event_type",
        F.floor(age / F.lit(MICROS_PER_SECOND)).cast("long").alias("secs"),
        F.floor(age / F.lit(60 * MICROS_PER_SECOND)).cast("long").alias("mins"),
        F.floor(age / F.lit(MICROS_PER_DAY)).cast("long").alias("days"))


def _type_stats(spark, data_dir):
    cfg, events, anchors = _anchored(spark, data_dir)
    kept = tl.kept_history(events, anchors, ORDER_COLS) \
        .where(F.col("event_type") != cfg.target_event)
    secs = tl.age_seconds()
    return kept.groupBy("customer_id", "event_type").agg(
        F.min(secs).alias("last_secs"), F.max(secs).alias("first_secs"))


def event_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer and feature type, the age in seconds of the newest kept event."""
    return _type_stats(spark, data_dir).select("customer_id", "event_type", "last_secs")


def event_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer and feature type, the age in seconds of the oldest kept event."""
    return _type_stats(spark, data_dir).select("customer_id", "event_type", "first_secs")


def window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer and feature type (every pair), kept events aged under one day, and in total."""
    cfg, events, anchors = _anchored(spark, data_dir)
    joined = tl.with_anchor(events, anchors, ORDER_COLS)
    is_feature = F.col("kept") & (F.col("event_type") != cfg.target_event)
    types = cfg.feature_types
    wide = tl.wide_features(joined, tl.conversion_feature_aggs(types, (86400, None), is_feature))
    stacked = F.inline(F.array(*[
        F.struct(F.lit(t).alias("event_type"),
                 F.col(f"`count_{t}_86400s`").alias("count_86400s"),
                 F.col(f"`count_{t}_all`").alias("count_all")) for t in types]))
    return wide.select("customer_id", stacked)


def conversion_features(spark: SparkSession, data_dir: str,
                        config_id: str = CONVERSION_CONFIG) -> DataFrame:
    """Flagship: one wide row per customer with label, anchor time, and per-type window
    counts, recency and tenure before the anchor."""
    cfg = job_config(spark, data_dir, config_id)
    events = _config_events(spark, data_dir, cfg)
    return tl.conversion_features(events, cfg.target_event, cfg.feature_types, cfg.periods,
                                  ORDER_COLS)


def conversion_features_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion features with non-converters anchored at the config's ``as_of``,
    which removes the label leak of anchoring them at their own last event."""
    cfg = job_config(spark, data_dir, CONVERSION_CONFIG)
    events = _config_events(spark, data_dir, cfg)
    return tl.conversion_features(events, cfg.target_event, cfg.feature_types, cfg.periods,
                                  ORDER_COLS, as_of_us=cfg.as_of_us)


def conversion_features_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form conversion features (customer, type, window) for a job with many windows
    and spaced type names."""
    cfg = job_config(spark, data_dir, LONG_FORM_CONFIG)
    events = _config_events(spark, data_dir, cfg)
    return tl.long_conversion_features(events, cfg.target_event, cfg.periods, ORDER_COLS)


def allowed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job and event of its allow-list (or target): whether the event yields features.

    One scan of the event store for all jobs: rows are joined to a broadcast
    table of (job, tenant, type) -- a few rows per job -- and each job's
    deliveries of one event collapse to the first.
    """
    from eventide.sources.configs import load_job_configs
    from eventide.sources.tracked import first_events
    configs = load_job_configs(spark, data_dir).values()
    wanted = spark.createDataFrame(
        [(c.config_id, c.instance, c.company, t, t != c.target_event) for c in configs for t in c.read_types],
        "config_id string, instance string, company string, event_type string, is_feature boolean")
    tracked = read_table(spark, data_dir, "tracked_events").where(F.col("customer_id").isNotNull())
    rows = tracked.join(F.broadcast(wanted), ["instance", "company", "event_type"])
    first = F.min(F.struct("received_at", "customer_id", "event_type", "event_time", "is_feature")).alias("_f")
    per_event = rows.groupBy("config_id", "event_id").agg(first)
    return per_event.select("config_id", "event_id", F.col("_f")["customer_id"].alias("customer_id"),
                            F.col("_f")["event_type"].alias("event_type"),
                            F.col("_f")["is_feature"].alias("is_feature"))


def training_table_with_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion features joined to the exact-id customer profile's plan and country."""
    feats = conversion_features(spark, data_dir)
    profiles = read_table(spark, data_dir, "customer_profiles").select("customer_id", "plan", "country")
    return feats.join(profiles, "customer_id", "left")


# --------------------------------------------------------------------------- DuckDB statement of the results

#: Distinct events of config conv-kelpie with their time in microseconds and
#: their position in each customer's (time, event id) order.
CONVERSION_EVENTS_SQL = """
ev AS (
  SELECT event_id, customer_id, event_type, event_time, epoch_us(event_time) AS ts_us
  FROM tracked_events
  WHERE instance = 'EU1' AND company = 'kelpie-labs' AND customer_id IS NOT NULL
    AND event_type IN ('session_start', 'page_view', 'app_action', 'payment')
    AND strftime(make_timestamp(epoch_us(event_time)), '%Y-%m-%d') LIKE '2026-0%'
  QUALIFY row_number() OVER (PARTITION BY event_id
                             ORDER BY received_at, customer_id, event_type, event_time) = 1
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY ts_us, event_id) AS pos FROM ev
),
anchor AS (
  SELECT customer_id,
         coalesce(min(pos) FILTER (WHERE event_type = 'payment'), max(pos)) AS anchor_pos,
         CAST(count(*) FILTER (WHERE event_type = 'payment') > 0 AS INTEGER) AS target_event
  FROM ranked GROUP BY customer_id
),
kept AS (
  SELECT r.*, a.target_event, x.ts_us AS anchor_us, (x.ts_us - r.ts_us) // 1000000 AS secs
  FROM ranked r JOIN anchor a USING (customer_id)
  JOIN ranked x ON x.customer_id = a.customer_id AND x.pos = a.anchor_pos
  WHERE r.pos <= a.anchor_pos
)
"""

CONVERSION_LABEL_SQL = "WITH " + CONVERSION_EVENTS_SQL + """
SELECT customer_id, any_value(target_event) AS target_event,
       to_timestamp(0) + to_microseconds(any_value(anchor_us)) AS target_events_ts
FROM kept GROUP BY customer_id
"""


def _conversion_feature_select(types, periods=(86400,)) -> str:
    cols = []
    for t in types:
        for p in periods:
            cols.append(f"count(*) FILTER (WHERE event_type = '{t}' AND secs < {p}) AS count_{t}_{p}s")
        cols.append(f"min(secs) FILTER (WHERE event_type = '{t}') AS last_{t}_secs")
        cols.append(f"max(secs) FILTER (WHERE event_type = '{t}') AS first_{t}_secs")
    return ",\n       ".join(cols)


CONVERSION_FEATURES_SQL = "WITH " + CONVERSION_EVENTS_SQL + f"""
SELECT customer_id, any_value(target_event) AS target_event,
       to_timestamp(0) + to_microseconds(any_value(anchor_us)) AS target_events_ts,
       {_conversion_feature_select(['session_start', 'page_view', 'app_action'])}
FROM kept GROUP BY customer_id
"""

CUSTOMER_TIMELINE_SQL = "WITH " + CONVERSION_EVENTS_SQL + """
SELECT customer_id, event_id, event_type, event_time, pos FROM ranked
"""

HISTORY_BEFORE_TARGET_SQL = "WITH " + CONVERSION_EVENTS_SQL + """
SELECT customer_id, event_id, event_type, event_time FROM kept
"""

EVENT_AGE_SQL = "WITH " + CONVERSION_EVENTS_SQL + """
SELECT customer_id, event_id, event_type, secs,
       (anchor_us - ts_us) // 60000000 AS mins, (anchor_us - ts_us) // 86400000000 AS days
FROM kept WHERE event_type <> 'payment'
"""

EVENT_RECENCY_SQL = "WITH " + CONVERSION_EVENTS_SQL + """
SELECT customer_id, event_type, min(secs) AS last_secs
FROM kept WHERE event_type <> 'payment' GROUP BY customer_id, event_type
"""

EVENT_TENURE_SQL = "WITH " + CONVERSION_EVENTS_SQL + """
SELECT customer_id, event_type, max(secs) AS first_secs
FROM kept WHERE event_type <> 'payment' GROUP BY customer_id, event_type
"""

WINDOW_COUNTS_SQL = "WITH " + CONVERSION_EVENTS_SQL + """,
pairs AS (SELECT DISTINCT customer_id, unnest(['session_start', 'page_view', 'app_action']) AS event_type FROM kept)
SELECT p.customer_id, p.event_type,
       count(k.event_id) FILTER (WHERE k.secs < 86400) AS count_86400s,
       count(k.event_id) AS count_all
FROM pairs p LEFT JOIN kept k ON k.customer_id = p.customer_id AND k.event_type = p.event_type
GROUP BY p.customer_id, p.event_type
"""

TRAINING_TABLE_WITH_ATTRIBUTES_SQL = "WITH " + CONVERSION_EVENTS_SQL + f""",
feats AS (
  SELECT customer_id, any_value(target_event) AS target_event,
         to_timestamp(0) + to_microseconds(any_value(anchor_us)) AS target_events_ts,
         {_conversion_feature_select(['session_start', 'page_view', 'app_action'])}
  FROM kept GROUP BY customer_id
)
SELECT f.*, p.plan, p.country FROM feats f LEFT JOIN customer_profiles p USING (customer_id)
"""

#: As-of variant: converters at their first payment, everyone else at as_of.
CONVERSION_FEATURES_AS_OF_SQL = """
WITH ev AS (
  SELECT event_id, customer_id, event_type, epoch_us(event_time) AS ts_us
  FROM tracked_events
  WHERE instance = 'EU1' AND company = 'kelpie-labs' AND customer_id IS NOT NULL
    AND event_type IN ('session_start', 'page_view', 'app_action', 'payment')
    AND strftime(make_timestamp(epoch_us(event_time)), '%Y-%m-%d') LIKE '2026-0%'
  QUALIFY row_number() OVER (PARTITION BY event_id
                             ORDER BY received_at, customer_id, event_type, event_time) = 1
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY ts_us, event_id) AS pos FROM ev
),
anchor AS (
  SELECT customer_id, min(pos) FILTER (WHERE event_type = 'payment') AS first_pay_pos,
         CAST(count(*) FILTER (WHERE event_type = 'payment') > 0 AS INTEGER) AS target_event
  FROM ranked GROUP BY customer_id
),
anchored AS (
  SELECT a.customer_id, a.target_event, a.first_pay_pos,
         coalesce(x.ts_us, epoch_us(TIMESTAMPTZ '2026-03-30 00:00:00+00')) AS anchor_us
  FROM anchor a LEFT JOIN ranked x ON x.customer_id = a.customer_id AND x.pos = a.first_pay_pos
),
kept AS (
  SELECT r.*, a.target_event, a.anchor_us, (a.anchor_us - r.ts_us) // 1000000 AS secs
  FROM ranked r JOIN anchored a USING (customer_id)
  WHERE (a.first_pay_pos IS NOT NULL AND r.pos <= a.first_pay_pos)
     OR (a.first_pay_pos IS NULL AND r.ts_us <= a.anchor_us)
)
SELECT a.customer_id, a.target_event,
       to_timestamp(0) + to_microseconds(a.anchor_us) AS target_events_ts,
""" + _conversion_feature_select(['session_start', 'page_view', 'app_action']).replace(
    "count(*) FILTER", "count(k.event_id) FILTER") + """
FROM anchored a LEFT JOIN kept k USING (customer_id)
GROUP BY a.customer_id, a.target_event, a.anchor_us
"""

#: Long form for config conv-brass: windows of an hour, a day and a week.
CONVERSION_FEATURES_LONG_SQL = """
WITH ev AS (
  SELECT event_id, customer_id, event_type, epoch_us(event_time) AS ts_us
  FROM tracked_events
  WHERE instance = 'US2' AND company = 'brasswing' AND customer_id IS NOT NULL
    AND event_type IN ('session_start', 'Store - click buy button', 'Store - buy', 'login')
    AND strftime(make_timestamp(epoch_us(event_time)), '%Y-%m-%d') LIKE '2026-%'
  QUALIFY row_number() OVER (PARTITION BY event_id
                             ORDER BY received_at, customer_id, event_type, event_time) = 1
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY ts_us, event_id) AS pos FROM ev
),
anchor AS (
  SELECT customer_id,
         coalesce(min(pos) FILTER (WHERE event_type = 'Store - buy'), max(pos)) AS anchor_pos,
         CAST(count(*) FILTER (WHERE event_type = 'Store - buy') > 0 AS INTEGER) AS target_event
  FROM ranked GROUP BY customer_id
),
kept AS (
  SELECT r.*, a.target_event, (x.ts_us - r.ts_us) // 1000000 AS secs
  FROM ranked r JOIN anchor a USING (customer_id)
  JOIN ranked x ON x.customer_id = a.customer_id AND x.pos = a.anchor_pos
  WHERE r.pos <= a.anchor_pos AND r.event_type <> 'Store - buy'
),
windows AS (SELECT *, unnest([3600, 86400, 604800]) AS period_secs FROM kept)
SELECT customer_id, any_value(target_event) AS target_event, event_type, period_secs,
       count(*) FILTER (WHERE secs < period_secs) AS count_in_period,
       min(secs) AS last_secs, max(secs) AS first_secs
FROM windows GROUP BY customer_id, event_type, period_secs
"""

ALLOWED_EVENTS_SQL = """
WITH cfg AS (SELECT config_id, instance, company, target_event, allowed_events FROM job_configs)
SELECT c.config_id, t.event_id, t.customer_id, t.event_type, t.event_type <> c.target_event AS is_feature
FROM tracked_events t JOIN cfg c ON t.instance = c.instance AND t.company = c.company
WHERE t.customer_id IS NOT NULL
  AND (list_contains(c.allowed_events, t.event_type) OR t.event_type = c.target_event)
QUALIFY row_number() OVER (PARTITION BY c.config_id, t.event_id
                           ORDER BY t.received_at, t.customer_id, t.event_type, t.event_time) = 1
"""
