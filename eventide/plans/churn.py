"""Churn jobs over the typed event store.

For config ``churn-orbit`` a customer's anchor is their latest delivered
campaign. Events at or before it are kept; campaigns and ``Nightly`` runs only
give context, the other kept events yield features measured in fractional days
before the anchor. A customer is churned (label 1) when the anchor is at least
the horizon (7 days) older than ``as_of``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import timeline as tl
from eventide.session import read_table
from eventide.sources.configs import JobConfig, job_config
from eventide.sources.tracked import ORDER_COLS, tenant_events

CHURN_CONFIG = "churn-orbit"


def churn_feature_types(cfg: JobConfig) -> list[str]:
    """The allow-listed types that yield churn features (all but the context types)."""
    return [t for t in cfg.allowed_events if t not in tl.CHURN_CONTEXT_TYPES]


def _anchored(spark: SparkSession, data_dir: str, config_id: str = CHURN_CONFIG,
              with_properties: bool = False):
    """Events of the job with an ``is_activity`` flag (read from the properties before
    de-duplication, so maps only travel when asked for) and the churn anchors."""
    cfg = job_config(spark, data_dir, config_id)
    events = tenant_events(read_table(spark, data_dir, "tracked_events"), cfg.instance,
                           cfg.company, cfg.read_types, cfg.date_glob, with_properties=with_properties,
                           extra={"is_activity": tl.is_delivered_campaign()})
    anchors = tl.churn_anchors(events, ORDER_COLS, cfg.as_of_us, cfg.horizon_days,
                               activity=F.col("is_activity"))
    return cfg, events, anchors


def _is_feature() -> F.Column:
    return F.col("kept") & ~F.col("event_type").isin(list(tl.CHURN_CONTEXT_TYPES))


def last_activity_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per anchored customer: the latest delivered campaign's time and id, and kept events."""
    _, events, anchors = _anchored(spark, data_dir)
    joined = tl.with_anchor(events, anchors, ORDER_COLS)
    return joined.groupBy("customer_id").agg(
        F.timestamp_micros(F.max("anchor_us")).alias("anchor_ts"),
        tl.unpack_order(F.max("anchor_key")).alias("anchor_event_id"),
        F.count(F.when(F.col("kept"), 1)).alias("kept_events"))


def churn_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per anchored customer: churned (1) or active (0), and the anchor time."""
    _, _, anchors = _anchored(spark, data_dir)
    return anchors.select("customer_id", "target_event",
                          F.timestamp_micros("anchor_us").alias("target_events_ts"))


def churn_horizon_labels(spark: SparkSession, data_dir: str, horizons=(7, 14, 28)) -> DataFrame:
    """Per anchored customer and horizon (days): churned (1) when the last delivered campaign
    is at least that many days before ``as_of``, else active (0). One anchor pass for all
    horizons, to see how sensitive the label is to the horizon."""
    cfg, _, anchors = _anchored(spark, data_dir)
    horizon = F.explode(F.array(*[F.lit(int(h)) for h in horizons])).alias("horizon_days")
    per = anchors.select("customer_id", "anchor_us", horizon)
    cutoff = F.lit(cfg.as_of_us) - F.col("horizon_days").cast("long") * F.lit(86_400 * 1_000_000)
    return per.select("customer_id", "horizon_days",
                      F.when(F.col("anchor_us") > cutoff, 0).otherwise(1).alias("target_event"),
                      F.timestamp_micros("anchor_us").alias("target_events_ts"))


def _wide(spark, data_dir, periods=None, recency=True):
    cfg, events, anchors = _anchored(spark, data_dir)
    types = churn_feature_types(cfg)
    periods = (3,) if periods is None else periods
    joined = tl.with_anchor(events, anchors, ORDER_COLS)
    return types, tl.wide_features(joined, tl.churn_feature_aggs(types, periods, _is_feature(), recency))


def churn_features(spark: SparkSession, data_dir: str, config_id: str = CHURN_CONFIG) -> DataFrame:
    """Flagship churn job: label, anchor time, three-day counts, recency and tenure in days."""
    cfg, events, _ = _anchored(spark, data_dir, config_id)
    return tl.churn_features(events, churn_feature_types(cfg), cfg.as_of_us, cfg.horizon_days,
                             (3,), ORDER_COLS, activity=F.col("is_activity"))


def churn_counts_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """The churn row without recency and tenure: label, anchor time and three-day counts."""
    cfg, events, _ = _anchored(spark, data_dir)
    return tl.churn_features(events, churn_feature_types(cfg), cfg.as_of_us, cfg.horizon_days,
                             (3,), ORDER_COLS, recency=False, activity=F.col("is_activity"))


def churn_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per anchored customer and feature type, kept feature events under three days old."""
    types, wide = _wide(spark, data_dir, recency=False)
    stacked = F.inline(F.array(*[
        F.struct(F.lit(t).alias("event_type"), F.col(f"`c3d_{t}`").alias("c3d")) for t in types]))
    return wide.select("customer_id", stacked)


def churn_multi_period_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per anchored customer, feature type and configured window (days), kept feature events inside it."""
    cfg = job_config(spark, data_dir, CHURN_CONFIG)
    periods = list(cfg.periods)
    types, wide = _wide(spark, data_dir, periods=periods, recency=False)
    stacked = F.inline(F.array(*[
        F.struct(F.lit(t).alias("event_type"), F.lit(int(p)).cast("long").alias("period_days"),
                 F.col(f"`c{p}d_{t}`").alias("n"))
        for t in types for p in periods]))
    return wide.select("customer_id", stacked)


def churn_recency_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per anchored customer and feature type with events: days from newest and oldest to the anchor."""
    _, events, anchors = _anchored(spark, data_dir)
    kept = tl.kept_history(events, anchors, ORDER_COLS) \
        .where(~F.col("event_type").isin(list(tl.CHURN_CONTEXT_TYPES)))
    days = tl.age_days()
    return kept.groupBy("customer_id", "event_type").agg(
        F.min(days).alias("d_last"), F.max(days).alias("d_first"))


def last_property_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per anchored customer, feature type and property name: the value on the newest kept
    feature event of that type carrying the name (null values count)."""
    _, events, anchors = _anchored(spark, data_dir, with_properties=True)
    kept = tl.kept_history(events, anchors, ORDER_COLS) \
        .where(~F.col("event_type").isin(list(tl.CHURN_CONTEXT_TYPES)))
    return tl.last_property_values(kept, ORDER_COLS)


def excluded_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per anchored customer: kept events, those that only give context, and those yielding features."""
    _, events, anchors = _anchored(spark, data_dir)
    joined = tl.with_anchor(events, anchors, ORDER_COLS)
    context = F.col("event_type").isin(list(tl.CHURN_CONTEXT_TYPES))
    return (joined.groupBy("customer_id").agg(
        F.count(F.when(F.col("kept"), 1)).alias("kept"),
        F.count(F.when(F.col("kept") & context, 1)).alias("excluded"))
        .withColumn("feature", F.col("kept") - F.col("excluded")))


# --------------------------------------------------------------------------- DuckDB statement of the results

#: Distinct events of config churn-orbit, each customer's anchor (latest campaign
#: with status exactly 'delivered') and the kept events with their age in days.
CHURN_EVENTS_SQL = """
ev AS (
  SELECT event_id, customer_id, event_type, event_time, epoch_us(event_time) AS ts_us, properties
  FROM tracked_events
  WHERE instance = 'EU1' AND company = 'orbit-tea' AND customer_id IS NOT NULL
    AND event_type IN ('login', 'session_start', 'campaign', 'Nightly')
    AND strftime(make_timestamp(epoch_us(event_time)), '%Y-%m-%d') LIKE '2026-%'
  QUALIFY row_number() OVER (PARTITION BY event_id
                             ORDER BY received_at, customer_id, event_type, event_time) = 1
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY ts_us, event_id) AS pos FROM ev
),
anchor AS (
  SELECT customer_id,
         max(pos) FILTER (WHERE event_type = 'campaign' AND properties['status'] = 'delivered') AS anchor_pos
  FROM ranked GROUP BY customer_id
  HAVING max(pos) FILTER (WHERE event_type = 'campaign' AND properties['status'] = 'delivered') IS NOT NULL
),
kept AS (
  SELECT r.*, x.ts_us AS anchor_us, x.event_id AS anchor_event_id,
         (x.ts_us - r.ts_us) / 86400000000.0::DOUBLE AS days,
         CASE WHEN x.ts_us > epoch_us(TIMESTAMPTZ '2026-03-23 00:00:00+00') THEN 0 ELSE 1 END AS target_event
  FROM ranked r JOIN anchor a USING (customer_id)
  JOIN ranked x ON x.customer_id = a.customer_id AND x.pos = a.anchor_pos
  WHERE r.pos <= a.anchor_pos
)
"""

LAST_ACTIVITY_ANCHOR_SQL = "WITH " + CHURN_EVENTS_SQL + """
SELECT customer_id, to_timestamp(0) + to_microseconds(any_value(anchor_us)) AS anchor_ts,
       any_value(anchor_event_id) AS anchor_event_id, count(*) AS kept_events
FROM kept GROUP BY customer_id
"""

CHURN_HORIZON_LABELS_SQL = "WITH " + CHURN_EVENTS_SQL + """,
anchors AS (SELECT DISTINCT customer_id, anchor_us FROM kept),
horizons AS (SELECT customer_id, anchor_us, unnest([7, 14, 28]) AS horizon_days FROM anchors)
SELECT customer_id, horizon_days::INTEGER AS horizon_days,
       CASE WHEN anchor_us > epoch_us(TIMESTAMPTZ '2026-03-30 00:00:00+00') - horizon_days * 86400000000
            THEN 0 ELSE 1 END AS target_event,
       to_timestamp(0) + to_microseconds(anchor_us) AS target_events_ts
FROM horizons
"""

CHURN_LABEL_SQL = "WITH " + CHURN_EVENTS_SQL + """
SELECT customer_id, any_value(target_event) AS target_event,
       to_timestamp(0) + to_microseconds(any_value(anchor_us)) AS target_events_ts
FROM kept GROUP BY customer_id
"""


def _churn_select(types, periods=(3,), recency=True) -> str:
    cols = []
    for t in types:
        for p in periods:
            cols.append(f"count(*) FILTER (WHERE event_type = '{t}' AND days < {p}) AS c{p}d_{t}")
        if recency:
            cols.append(f"min(days) FILTER (WHERE event_type = '{t}') AS dLast_{t}")
            cols.append(f"max(days) FILTER (WHERE event_type = '{t}') AS dFirst_{t}_days")
    return ",\n       ".join(cols)


CHURN_FEATURES_SQL = "WITH " + CHURN_EVENTS_SQL + f"""
SELECT customer_id, any_value(target_event) AS target_event,
       to_timestamp(0) + to_microseconds(any_value(anchor_us)) AS target_events_ts,
       {_churn_select(['login', 'session_start'])}
FROM kept GROUP BY customer_id
"""

CHURN_COUNTS_ONLY_SQL = "WITH " + CHURN_EVENTS_SQL + f"""
SELECT customer_id, any_value(target_event) AS target_event,
       to_timestamp(0) + to_microseconds(any_value(anchor_us)) AS target_events_ts,
       {_churn_select(['login', 'session_start'], recency=False)}
FROM kept GROUP BY customer_id
"""

CHURN_DAY_COUNTS_SQL = "WITH " + CHURN_EVENTS_SQL + """,
pairs AS (SELECT DISTINCT customer_id, unnest(['login', 'session_start']) AS event_type FROM kept)
SELECT p.customer_id, p.event_type, count(k.event_id) FILTER (WHERE k.days < 3) AS c3d
FROM pairs p LEFT JOIN kept k ON k.customer_id = p.customer_id AND k.event_type = p.event_type
GROUP BY p.customer_id, p.event_type
"""

CHURN_MULTI_PERIOD_COUNTS_SQL = "WITH " + CHURN_EVENTS_SQL + """,
pairs AS (SELECT DISTINCT customer_id, unnest(['login', 'session_start']) AS event_type FROM kept),
cells AS (SELECT *, unnest([1, 3, 7, 28]) AS period_days FROM pairs)
SELECT c.customer_id, c.event_type, c.period_days,
       count(k.event_id) FILTER (WHERE k.days < c.period_days) AS n
FROM cells c LEFT JOIN kept k ON k.customer_id = c.customer_id AND k.event_type = c.event_type
GROUP BY c.customer_id, c.event_type, c.period_days
"""

CHURN_RECENCY_TENURE_SQL = "WITH " + CHURN_EVENTS_SQL + """
SELECT customer_id, event_type, min(days) AS d_last, max(days) AS d_first
FROM kept WHERE event_type NOT IN ('campaign', 'Nightly') GROUP BY customer_id, event_type
"""

LAST_PROPERTY_VALUES_SQL = "WITH " + CHURN_EVENTS_SQL + """,
entries AS (
  SELECT customer_id, event_type, pos, unnest(map_keys(properties)) AS prop,
         unnest(map_values(properties)) AS value
  FROM kept WHERE event_type NOT IN ('campaign', 'Nightly') AND properties IS NOT NULL
)
SELECT customer_id, event_type, prop, arg_max(value, pos) AS value
FROM entries GROUP BY customer_id, event_type, prop
"""

EXCLUDED_EVENTS_SQL = "WITH " + CHURN_EVENTS_SQL + """
SELECT customer_id, count(*) AS kept,
       count(*) FILTER (WHERE event_type IN ('campaign', 'Nightly')) AS excluded,
       count(*) FILTER (WHERE event_type NOT IN ('campaign', 'Nightly')) AS feature
FROM kept GROUP BY customer_id
"""
