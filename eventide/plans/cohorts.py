"""Cohort jobs for the ``kelpie-labs`` tenant: time ranges, event conditions, funnels,
attribute filters, cohort membership and cohort-labelled training tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import micros, to_micros
from eventide.operators import cohorts, timeline as tl
from eventide.session import new_run_dir, read_table
from eventide.sources.configs import job_config
from eventide.sources.tracked import ORDER_COLS, tenant_events, tenant_rows

INSTANCE, COMPANY = "EU1", "kelpie-labs"
COHORT_CONFIG = "cohort-kelpie"
DAY_US = 86_400 * 1_000_000


def _events(spark, data_dir, with_properties=False):
    return tenant_events(read_table(spark, data_dir, "tracked_events"), INSTANCE, COMPANY,
                         with_properties=with_properties)


def _utc(y, m, d) -> int:
    return to_micros(_dt.datetime(y, m, d, tzinfo=_dt.timezone.utc))


def date_filter(spark: SparkSession, data_dir: str, start_us: int | None = None,
                end_us: int | None = None) -> DataFrame:
    """Events in a half-open time range (default February 2026)."""
    start_us = _utc(2026, 2, 1) if start_us is None else start_us
    end_us = _utc(2026, 3, 1) if end_us is None else end_us
    ev = _events(spark, data_dir)
    return ev.where(cohorts.in_time_range("event_time", start_us, end_us)) \
        .select("event_id", "customer_id", "event_type", "event_time")


def event_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature events by type, each type with its own property condition."""
    ev = _events(spark, data_dir, with_properties=True)
    cond = cohorts.event_filter({
        "app_action": None,
        "campaign": cohorts.property_equals("channel", "email"),
        "payment": cohorts.property_equals("currency", "EUR"),
    })
    return ev.where(cond).select("event_id", "customer_id", "event_type")


def attribute_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenant profiles whose plan exactly equals the cohort job's target plan."""
    cfg = job_config(spark, data_dir, COHORT_CONFIG)
    attr = [a["filter"] for g in cfg.target_filter["or_filters"] for a in g["and_filters"]
            if a["filter"]["type"] == "attribute"][0]
    prop, values = attr["attribute"]["property"], attr["constraint"]["operands"]
    profiles = read_table(spark, data_dir, "customer_profiles") \
        .where((F.col("instance") == cfg.instance) & (F.col("company") == cfg.company))
    return profiles.where(F.col(prop).isin(values)).select("customer_id", F.col(prop).alias("plan"))


def funnel_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who did app_action and then create_project within the job's 30 days."""
    cfg = job_config(spark, data_dir, COHORT_CONFIG)
    f = [a["filter"] for g in cfg.target_filter["or_filters"] for a in g["and_filters"]
         if a["filter"]["type"] == "funnel_steps"][0]
    steps = [s["type"] for s in f["steps"]]
    done = cohorts.funnel_completions(_events(spark, data_dir), steps,
                                      cohorts.duration_us(f["duration_filter"]))
    return done.select("customer_id", F.timestamp_micros("started_us").alias("started_at"),
                       F.timestamp_micros("completed_us").alias("completed_at"))


def funnel_step_counts(spark: SparkSession, data_dir: str,
                       steps=("session_start", "app_action", "create_project", "first_dashboard_created"),
                       within_days: int = 7) -> DataFrame:
    """Customers reaching each step of a product funnel, each step within a week of the last."""
    return cohorts.funnel_step_reach(_events(spark, data_dir), list(steps), within_days * DAY_US) \
        .select(F.col("step").cast("int").alias("step"), "event_type", "customers")


def funnel_step_timing(spark: SparkSession, data_dir: str,
                       steps=("session_start", "app_action", "create_project", "first_dashboard_created"),
                       within_days: int = 7) -> DataFrame:
    """For each step of the product funnel after the first, how long customers took from the
    step before (median and 90th percentile, in seconds) among those reaching it."""
    return cohorts.funnel_step_gaps(_events(spark, data_dir), list(steps), within_days * DAY_US) \
        .select(F.col("step").cast("int").alias("step"), "event_type", "customers",
                "median_gap_secs", "p90_gap_secs")


def cohort_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Membership of (did app_action AND NOT plan 'Free') OR (did first_dashboard_created)."""
    ev = _deliveries(spark, data_dir, INSTANCE, COMPANY)
    profiles = read_table(spark, data_dir, "customer_profiles")
    groups = [
        [cohorts.Term(F.col("event_type") == "app_action"),
         cohorts.Term(cohorts.attribute_in(profiles, "plan", ["Free"]), negate=True)],
        [cohorts.Term(F.col("event_type") == "first_dashboard_created")],
    ]
    return cohorts.evaluate_cohort(ev, groups)


def _deliveries(spark, data_dir, instance, company):
    """The tenant's events as delivered, some more than once."""
    return tenant_rows(read_table(spark, data_dir, "tracked_events"), instance, company) \
        .withColumn("ts_us", micros("event_time"))


def _cohort_membership(spark, data_dir, config_id=COHORT_CONFIG):
    cfg = job_config(spark, data_dir, config_id)
    definition = {"eligible_customer_filter": cfg.eligible_filter, "target_customer_filter": cfg.target_filter}
    return cfg, cohorts.labelled_cohort(definition, _deliveries(spark, data_dir, cfg.instance, cfg.company),
                                        read_table(spark, data_dir, "customer_profiles"))


def cohort_label(spark: SparkSession, data_dir: str, config_id: str = COHORT_CONFIG) -> DataFrame:
    """The job's eligible cohort labelled by membership of its target cohort."""
    return _cohort_membership(spark, data_dir, config_id)[1]


def _did(steps: list[dict], dates: dict | None = None, within_days: int | None = None) -> dict:
    """A cohort of the customers who passed one funnel."""
    limit = {"enabled": within_days is not None, "duration": {"count": within_days, "units": "days"}}
    return {"or_filters": [{"and_filters": [{"negate": False, "filter": {
        "type": "funnel_steps", "steps": steps, "duration_filter": limit, "date_filter": dates or {}}}]}]}


def _step(event_type: str, **properties: str) -> dict:
    return {"type": event_type, "filter": [
        {"property": name, "constraint": {"type": "string", "operator": "equals", "operands": [value]}}
        for name, value in properties.items()]}


#: Customers who got an e-mail in February, and whether they paid in euros within 30 days of one.
CAMPAIGN_RESPONSE = {
    "date_filter": {"from": "2026-02-01", "to": "2026-03-30"},
    "eligible_customer_filter": _did([_step("campaign", status="delivered", channel="email")],
                                     dates={"to": "2026-03-01"}),
    "target_customer_filter": _did([_step("campaign", status="delivered", channel="email"),
                                    _step("payment", currency="EUR")], within_days=30),
}


def campaign_response_label(spark: SparkSession, data_dir: str, definition: dict | None = None) -> DataFrame:
    """Customers whom a campaign reached, labelled by whether they paid afterwards.

    Date ranges, property conditions and the time limit all come from the cohort
    definition, :data:`CAMPAIGN_RESPONSE` by default.
    """
    return cohorts.labelled_cohort(definition or CAMPAIGN_RESPONSE, _deliveries(spark, data_dir, INSTANCE, COMPANY))


def cohort_feature_table(spark: SparkSession, data_dir: str, config_id: str = COHORT_CONFIG) -> DataFrame:
    """Training table of a cohort job: eligible customers, their label, and event features
    measured before an anchor -- the target funnel's completion for members, ``as_of``
    for the rest -- over the job's allowed event types and windows."""
    cfg, labelled = _cohort_membership(spark, data_dir, config_id)
    ev = tenant_events(read_table(spark, data_dir, "tracked_events"), cfg.instance, cfg.company)
    funnel = [a["filter"] for g in cfg.target_filter["or_filters"] for a in g["and_filters"]
              if a["filter"]["type"] == "funnel_steps"][0]
    steps = [s["type"] for s in funnel["steps"]]
    done = cohorts.funnel_completions(ev, steps, cohorts.duration_us(funnel["duration_filter"]))
    anchors = (labelled.join(done, "customer_id", "left")
               .select("customer_id", F.col("label").alias("target_event"),
                       F.when(F.col("label") == 1, F.col("completed_us"))
                       .otherwise(F.lit(cfg.as_of_us)).alias("anchor_us")))
    feats_ev = ev.join(anchors.select("customer_id"), "customer_id", "left_semi")
    counts = feats_ev.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_rows"))
    anchors = anchors.join(counts, "customer_id", "left") \
        .withColumn("n_rows", F.coalesce("n_rows", F.lit(0))) \
        .withColumn("anchor_key", F.lit(None).cast("decimal(38,0)"))
    joined = tl.with_anchor(feats_ev, anchors, ORDER_COLS)
    is_feature = F.col("kept") & F.col("event_type").isin(list(cfg.allowed_events))
    wide = tl.wide_features(joined, tl.conversion_feature_aggs(cfg.allowed_events, cfg.periods, is_feature))
    # Eligible customers always have events, but keep anyone the join might miss.
    out = anchors.select("customer_id", "target_event",
                         F.timestamp_micros("anchor_us").alias("target_events_ts")) \
        .join(wide.drop("target_event", "target_events_ts"), "customer_id", "left")
    count_cols = [c for c in out.columns if c.startswith("count_")]
    return out.na.fill(0, subset=count_cols)


def cohort_segment_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole cohort job: label, features, class-capped sample, split, tree and segment counts."""
    from eventide.plans.training import segment_tree_report
    out_dir = out_dir or new_run_dir(spark, "cohort-segments")
    cohort_feature_table(spark, data_dir).write.parquet(f"{out_dir}/features")
    table = spark.read.parquet(f"{out_dir}/features")
    names = [c for c in table.columns if c.startswith(("count_", "last_", "first_"))]
    return segment_tree_report(spark, table, F.col("target_event"), names, f"{out_dir}/tree") \
        .drop("prediction")


# --------------------------------------------------------------------------- DuckDB statement of the results

_KELPIE_EVENTS_SQL = """
ev AS (
  SELECT event_id, customer_id, event_type, event_time, epoch_us(event_time) AS ts_us, properties
  FROM tracked_events
  WHERE instance = 'EU1' AND company = 'kelpie-labs' AND customer_id IS NOT NULL AND event_type IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id
                             ORDER BY received_at, customer_id, event_type, event_time) = 1
)
"""

DATE_FILTER_SQL = "WITH " + _KELPIE_EVENTS_SQL + """
SELECT event_id, customer_id, event_type, event_time FROM ev
WHERE event_time >= TIMESTAMPTZ '2026-02-01 00:00:00+00' AND event_time < TIMESTAMPTZ '2026-03-01 00:00:00+00'
"""

EVENT_FILTERS_SQL = "WITH " + _KELPIE_EVENTS_SQL + """
SELECT event_id, customer_id, event_type FROM ev
WHERE event_type = 'app_action'
   OR (event_type = 'campaign' AND coalesce(properties['channel'] = 'email', false))
   OR (event_type = 'payment' AND coalesce(properties['currency'] = 'EUR', false))
"""

ATTRIBUTE_FILTER_SQL = """
SELECT customer_id, plan FROM customer_profiles
WHERE instance = 'EU1' AND company = 'kelpie-labs' AND plan = 'Free'
"""


def _funnel_sql(steps, within_days) -> str:
    """CTEs v1..vk: each step's valid ends, the start being the latest valid earlier end."""
    types = ", ".join(f"'{s}'" for s in steps)
    parts = [f"v1 AS (SELECT *, event_type = '{steps[0]}' AS valid, NULL::BIGINT AS start "
             f"FROM ev WHERE event_type IN ({types}))"]
    limit = "" if within_days is None else f" AND ts_us - start <= {within_days} * 86400000000"
    for i in range(2, len(steps) + 1):
        parts.append(f"""v{i} AS (
  SELECT * EXCLUDE (valid, start, s), event_type = '{steps[i - 1]}' AND s IS NOT NULL{limit.replace('start', 's')} AS valid,
         s AS start
  FROM (SELECT *, max(CASE WHEN valid THEN ts_us END) OVER (PARTITION BY customer_id ORDER BY ts_us, event_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS s FROM v{i - 1})
)""")
    return ",\n".join(parts)


FUNNEL_FILTER_SQL = "WITH " + _KELPIE_EVENTS_SQL + ",\n" + _funnel_sql(["app_action", "create_project"], 30) + """
SELECT customer_id, to_timestamp(0) + to_microseconds(arg_min(start, (ts_us, event_id))) AS started_at,
       to_timestamp(0) + to_microseconds(min(ts_us)) AS completed_at
FROM v2 WHERE valid GROUP BY customer_id
"""

_STEPS4 = ["session_start", "app_action", "create_project", "first_dashboard_created"]
FUNNEL_STEP_COUNTS_SQL = "WITH " + _KELPIE_EVENTS_SQL + ",\n" + _funnel_sql(_STEPS4, 7) + ",\n" + ",\n".join(
    f"r{i} AS (SELECT {i} AS step, '{t}' AS event_type, count(DISTINCT customer_id) FILTER (WHERE valid) AS customers "
    f"FROM v{i})" for i, t in enumerate(_STEPS4, start=1)) + "\n" + "\nUNION ALL\n".join(
    f"SELECT step::INTEGER AS step, event_type, customers FROM r{i}" for i in range(1, 5))

COHORT_FILTER_SQL = "WITH " + _KELPIE_EVENTS_SQL + """,
pop AS (SELECT DISTINCT customer_id FROM ev),
did_app AS (SELECT DISTINCT customer_id FROM ev WHERE event_type = 'app_action'),
did_dash AS (SELECT DISTINCT customer_id FROM ev WHERE event_type = 'first_dashboard_created'),
free AS (SELECT DISTINCT customer_id FROM customer_profiles WHERE plan = 'Free')
SELECT p.customer_id,
       (p.customer_id IN (SELECT customer_id FROM did_app) AND p.customer_id NOT IN (SELECT customer_id FROM free))
       OR p.customer_id IN (SELECT customer_id FROM did_dash) AS member
FROM pop p
"""

COHORT_LABEL_SQL = "WITH " + _KELPIE_EVENTS_SQL + ",\n" + _funnel_sql(["app_action", "create_project"], 30) + """,
eligible AS (SELECT DISTINCT customer_id FROM ev WHERE event_type = 'app_action'),
passed AS (SELECT DISTINCT customer_id FROM v2 WHERE valid),
free AS (SELECT DISTINCT customer_id FROM customer_profiles WHERE plan = 'Free')
SELECT e.customer_id,
       (e.customer_id IN (SELECT customer_id FROM passed) AND e.customer_id IN (SELECT customer_id FROM free))::INTEGER AS label
FROM eligible e
"""

#: Every pair of an e-mail and a later payment is tried.
CAMPAIGN_RESPONSE_LABEL_SQL = """
WITH ev AS (
  SELECT customer_id, event_type, event_time, event_id, properties FROM tracked_events
  WHERE instance = 'EU1' AND company = 'kelpie-labs' AND customer_id IS NOT NULL
    AND event_time >= TIMESTAMPTZ '2026-02-01 00:00:00+00' AND event_time < TIMESTAMPTZ '2026-03-30 00:00:00+00'
),
mail AS (SELECT * FROM ev WHERE event_type = 'campaign' AND properties['status'] = 'delivered'
                            AND properties['channel'] = 'email'),
pay AS (SELECT * FROM ev WHERE event_type = 'payment' AND properties['currency'] = 'EUR'),
target AS (SELECT DISTINCT customer_id FROM mail JOIN pay USING (customer_id)
           WHERE (pay.event_time, pay.event_id) > (mail.event_time, mail.event_id)
             AND epoch_us(pay.event_time) - epoch_us(mail.event_time) <= 30 * 86400000000)
SELECT DISTINCT customer_id, (customer_id IN (SELECT customer_id FROM target))::INTEGER AS label
FROM mail WHERE event_time < TIMESTAMPTZ '2026-03-01 00:00:00+00'
"""
