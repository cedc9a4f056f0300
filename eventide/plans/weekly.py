"""Week-by-week conversion jobs: training sets, evaluation, segment moves and scoring.

Every Monday the same question is asked of the ``conv-kelpie`` job's customers:
who has not paid yet, what is known of them, and do they pay within the next
seven days? Answers for past Mondays make a training set without leaks, since
a row only holds what happened before its snapshot.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import MICROS_PER_DAY, from_micros, micros, to_micros
from eventide.operators import metrics, models, trees
from eventide.operators import timeline as tl
from eventide.operators.snapshots import open_customers
from eventide.plans.segments import DEFAULT_TREE
from eventide.session import new_run_dir, read_table
from eventide.sources.configs import JobConfig, job_config
from eventide.sources.tracked import tenant_rows

CONFIG = "conv-kelpie"
WEEK_US = 7 * MICROS_PER_DAY
#: The first Monday with a week of events before it.
FIRST_SNAPSHOT_US = to_micros(_dt.datetime(2026, 1, 12, tzinfo=_dt.timezone.utc))


def _events(spark: SparkSession, data_dir: str, cfg: JobConfig) -> DataFrame:
    rows = tenant_rows(read_table(spark, data_dir, "tracked_events"), cfg.instance, cfg.company,
                       cfg.read_types, cfg.date_glob)
    return rows.select("event_id", "customer_id", "event_type", micros("event_time").alias("ts_us"),
                       micros("received_at").alias("received_us"))


def _snapshots(cfg: JobConfig) -> int:
    """Weekly snapshots whose outcome is known by the job's as-of time."""
    return (cfg.as_of_us - cfg.horizon_days * MICROS_PER_DAY - FIRST_SNAPSHOT_US) // WEEK_US + 1


def _feature_names(cfg: JobConfig) -> list[str]:
    return [name for t in cfg.feature_types
            for name in (f"count_{t}_{cfg.periods[0]}s", f"last_{t}_secs", f"first_{t}_secs")]


def training_rows(spark: SparkSession, data_dir: str, cfg: JobConfig) -> DataFrame:
    """``snapshot_at, customer_id, label`` and the features of every snapshot's open customers."""
    rows = open_customers(_events(spark, data_dir, cfg), cfg.target_event, cfg.feature_types,
                          FIRST_SNAPSHOT_US, WEEK_US, _snapshots(cfg), cfg.periods[0])
    pays = F.col("target_us") < F.col("snapshot_us") + F.lit(cfg.horizon_days * MICROS_PER_DAY)
    return rows.select(from_micros("snapshot_us").alias("snapshot_at"), "customer_id",
                       F.when(pays, 1).otherwise(0).cast("int").alias("label"), *_feature_names(cfg))


def weekly_training_set(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write, and return as written, one row per week and customer who has not paid by then:
    features from before that moment, and whether they pay within the next seven days."""
    path = out_dir or new_run_dir(spark, "weekly-training-set")
    training_rows(spark, data_dir, job_config(spark, data_dir, CONFIG)).write.parquet(path)
    return spark.read.parquet(path)


def walk_forward_evaluation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Judge the conversion model as production would have run it.

    For each week, a regression tree is fitted on all earlier weeks and scores
    that week's open customers. Models and the score of every evaluated row are
    written under ``out_dir``; the report gives row counts and the AUC on both
    sides. A week without rows on either side has no row.
    """
    cfg = job_config(spark, data_dir, CONFIG)
    out_dir = out_dir or new_run_dir(spark, "walk-forward")
    names = _feature_names(cfg)
    training_rows(spark, data_dir, cfg).write.parquet(f"{out_dir}/rows")
    rows = spark.read.parquet(f"{out_dir}/rows").withColumn("_at_us", micros("snapshot_at"))
    weeks = {r["_at_us"] for r in rows.select("_at_us").distinct().collect()}
    filled = rows.select("_at_us", "snapshot_at", "customer_id", "label",
                         *[trees.feature_value(c).alias(c) for c in names])
    judged = []
    for at_us in sorted(weeks)[1:]:
        model = models.fit_tree_regressor(filled.where(F.col("_at_us") < at_us), names)
        path = models.save_model(model, f"{out_dir}/models/{at_us}")
        tree = models.as_tree(models.tree_nodes_from_saved(spark, path, names))
        side = F.when(F.col("_at_us") < at_us, "training").otherwise("evaluation")
        judged.append(filled.where(F.col("_at_us") <= at_us).select(
            from_micros(F.lit(at_us)).alias("snapshot_at"), side.alias("split"), "customer_id", "label",
            trees.leaf_prediction(tree).alias("score")))
    if not judged:
        return spark.createDataFrame([], "snapshot_at timestamp, training_rows long, training_positives long, "
                                         "evaluation_rows long, evaluation_positives long, training_auc double, "
                                         "evaluation_auc double")
    scored = judged[0]
    for part in judged[1:]:
        scored = scored.unionByName(part)
    scored.where(F.col("split") == "evaluation").drop("split").write.parquet(f"{out_dir}/scores")
    quality = metrics.roc_auc(scored, ["snapshot_at", "split"])
    sides = {s: quality.where(F.col("split") == s).select(
        "snapshot_at", F.col("rows").alias(f"{s}_rows"), F.col("positives").alias(f"{s}_positives"),
        F.col("auc").alias(f"{s}_auc")) for s in ("training", "evaluation")}
    return sides["training"].join(sides["evaluation"], "snapshot_at").select(
        "snapshot_at", "training_rows", "training_positives", "evaluation_rows", "evaluation_positives",
        "training_auc", "evaluation_auc")


def segment_flow_report(spark: SparkSession, data_dir: str, tree_id: str = DEFAULT_TREE) -> DataFrame:
    """How open customers move between a stored tree's segments from one week to the next.

    ``next_node_id`` is 0 for customers who pay before the next snapshot. The
    last snapshot only serves as the goal of the moves of the one before it.
    """
    cfg = job_config(spark, data_dir, CONFIG)
    tree = trees.collect_tree(read_table(spark, data_dir, "decision_nodes").where(F.col("tree_id") == tree_id))
    n = _snapshots(cfg) + 1
    rows = open_customers(_events(spark, data_dir, cfg), cfg.target_event, cfg.feature_types,
                          FIRST_SNAPSHOT_US, WEEK_US, n, cfg.periods[0], total_types=["session_start"])
    # A customer who stays open has a row in the very next snapshot too.
    here = rows.select("customer_id", "snapshot_us", "target_us", trees.leaf_id(tree).alias("node_id"),
                       trees.leaf_prediction(tree).alias("prediction"))
    there = here.select("customer_id", (F.col("snapshot_us") - F.lit(WEEK_US)).alias("snapshot_us"),
                        F.col("node_id").alias("_next"))
    moves = (here.where(F.col("snapshot_us") < F.lit(FIRST_SNAPSHOT_US + (n - 1) * WEEK_US))
             .join(there, ["customer_id", "snapshot_us"], "left")
             .groupBy("snapshot_us", "node_id", F.coalesce("_next", F.lit(0)).alias("next_node_id"))
             .agg(F.first("prediction").alias("prediction"), F.count(F.lit(1)).alias("customers")))
    size = moves.groupBy("snapshot_us", "node_id").agg(F.sum("customers").alias("_size"))
    return moves.join(size, ["snapshot_us", "node_id"]).select(
        from_micros("snapshot_us").alias("snapshot_at"), "node_id", "next_node_id", "prediction", "customers",
        (F.col("customers") / F.col("_size")).alias("share"))


def arrival_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot, how features known at scoring time differ from those of all events.

    Both versions come from one scan: each event counts for the *final* version
    from when it happened, and for the *known* one from when it also had arrived.
    """
    cfg = job_config(spark, data_dir, CONFIG)
    versions = F.explode(F.array(
        F.struct(F.lit("final").alias("version"), F.col("ts_us").alias("known_us")),
        F.struct(F.lit("known").alias("version"), F.greatest("ts_us", "received_us").alias("known_us"))))
    events = _events(spark, data_dir, cfg).select("*", versions.alias("_v")).select(
        "event_id", "customer_id", "event_type", "ts_us", "_v.version", "_v.known_us")
    rows = open_customers(events, cfg.target_event, cfg.feature_types, FIRST_SNAPSHOT_US, WEEK_US,
                          _snapshots(cfg), cfg.periods[0], keys=["version", "customer_id"], known_us="known_us")
    features = F.struct(*_feature_names(cfg))
    pairs = rows.groupBy("snapshot_us", "customer_id").agg(
        *[F.max(F.when(F.col("version") == v, features)).alias(v) for v in ("final", "known")])
    has_final, has_known = F.col("final").isNotNull(), F.col("known").isNotNull()
    per = pairs.groupBy("snapshot_us").agg(
        F.count(F.when(has_final, 1)).alias("final_customers"),
        F.count(F.when(has_known, 1)).alias("known_customers"),
        F.count(F.when(has_final & ~has_known, 1)).alias("missing"),
        F.count(F.when(has_known & ~has_final, 1)).alias("paid"),
        F.count(F.when(has_final & has_known & ~F.col("final").eqNullSafe(F.col("known")), 1)).alias("changed"))
    weeks = spark.range(_snapshots(cfg)).select((F.lit(FIRST_SNAPSHOT_US) + F.col("id") * F.lit(WEEK_US))
                                                .alias("snapshot_us"))
    counts = ["final_customers", "known_customers", "missing", "paid", "changed"]
    return weeks.join(per, "snapshot_us", "left").select(
        from_micros("snapshot_us").alias("snapshot_at"), *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])


def score_open_customers(spark: SparkSession, data_dir: str, tree_id: str = DEFAULT_TREE,
                         out_dir: str | None = None) -> DataFrame:
    """Write, and return as written, the segment and predicted class of every customer who
    has not paid by the job's as-of time, from a stored tree.

    Customers are excluded by an event they lack, so payments are read along
    with the feature events and counted in the same aggregate.
    """
    cfg = job_config(spark, data_dir, CONFIG)
    tree = trees.collect_tree(read_table(spark, data_dir, "decision_nodes").where(F.col("tree_id") == tree_id))
    events = (_events(spark, data_dir, cfg).where(F.col("ts_us") <= F.lit(cfg.as_of_us))
              .select("event_id", "customer_id", "event_type", "ts_us").distinct()
              .withColumn("age_us", F.lit(cfg.as_of_us) - F.col("ts_us")))
    is_target = F.col("event_type") == cfg.target_event
    wide = events.groupBy("customer_id").agg(
        F.count(F.when(is_target, 1)).alias("_paid"),
        *tl.conversion_feature_aggs(cfg.feature_types, [cfg.periods[0], None], ~is_target))
    path = out_dir or new_run_dir(spark, "scored-customers")
    (wide.where(F.col("_paid") == 0)
     .select("customer_id", "count_app_action_86400s", "count_session_start_all", "last_page_view_secs",
             trees.leaf_id(tree).alias("node_id"), trees.leaf_prediction(tree).alias("prediction"))
     .write.parquet(path))
    return spark.read.parquet(path)


# --------------------------------------------------------------------------- DuckDB statements of the results

#: Distinct events of the job with their arrival, the weekly snapshots, and features by comparing
#: every event with every snapshot.
_SNAPSHOTS_SQL = """
ev AS (
  SELECT event_id, customer_id, event_type, epoch_us(event_time) AS ts, min(epoch_us(received_at)) AS arrived
  FROM tracked_events
  WHERE instance = 'EU1' AND company = 'kelpie-labs' AND customer_id IS NOT NULL
    AND event_type IN ('session_start', 'page_view', 'app_action', 'payment')
    AND strftime(event_time, '%Y-%m-%d') LIKE '2026-0%'
  GROUP BY ALL
),
snaps AS (
  SELECT epoch_us(TIMESTAMPTZ '2026-01-12 00:00:00+00') + i * 604800000000 AS s FROM range(12) r(i)
),
seen AS (
  SELECT s, customer_id, version, event_type, (s - ts) // 1000000 AS age
  FROM ev CROSS JOIN (SELECT unnest(['final', 'known']) AS version)
  JOIN snaps ON ts < s AND (version = 'final' OR arrived < s)
),
feats AS (
  SELECT s, customer_id, version,
         count(*) FILTER (event_type = 'session_start' AND age < 86400) AS count_session_start_86400s,
         min(age) FILTER (event_type = 'session_start') AS last_session_start_secs,
         max(age) FILTER (event_type = 'session_start') AS first_session_start_secs,
         count(*) FILTER (event_type = 'page_view' AND age < 86400) AS count_page_view_86400s,
         min(age) FILTER (event_type = 'page_view') AS last_page_view_secs,
         max(age) FILTER (event_type = 'page_view') AS first_page_view_secs,
         count(*) FILTER (event_type = 'app_action' AND age < 86400) AS count_app_action_86400s,
         min(age) FILTER (event_type = 'app_action') AS last_app_action_secs,
         max(age) FILTER (event_type = 'app_action') AS first_app_action_secs,
         count(*) FILTER (event_type = 'session_start') AS count_session_start_all
  FROM seen GROUP BY ALL
  HAVING count(*) FILTER (event_type = 'payment') = 0
)
"""

WEEKLY_TRAINING_SET_SQL = "WITH " + _SNAPSHOTS_SQL + """
SELECT make_timestamptz(s) AS snapshot_at, customer_id,
       EXISTS (SELECT 1 FROM ev WHERE ev.customer_id = feats.customer_id AND event_type = 'payment'
               AND ts >= s AND ts < s + 604800000000)::INT AS label,
       * EXCLUDE (s, customer_id, version, count_session_start_all)
FROM feats WHERE version = 'final' AND make_timestamptz(s) <= TIMESTAMPTZ '2026-03-23 00:00:00+00'
"""

ARRIVAL_SKEW_REPORT_SQL = "WITH " + _SNAPSHOTS_SQL + """,
f AS (SELECT s, customer_id, hash(feats) AS _unused,
             struct_pack(a := count_session_start_86400s, b := last_session_start_secs, c := first_session_start_secs,
                         d := count_page_view_86400s, e := last_page_view_secs, f := first_page_view_secs,
                         g := count_app_action_86400s, h := last_app_action_secs, i := first_app_action_secs)::VARCHAR
             AS x, version FROM feats),
p AS (SELECT s, customer_id, max(x) FILTER (version = 'final') AS final, max(x) FILTER (version = 'known') AS known
      FROM f GROUP BY ALL)
SELECT make_timestamptz(snaps.s) AS snapshot_at, count(final) AS final_customers, count(known) AS known_customers,
       count(*) FILTER (final IS NOT NULL AND known IS NULL) AS missing,
       count(*) FILTER (final IS NULL AND known IS NOT NULL) AS paid,
       count(*) FILTER (final <> known) AS changed
FROM snaps LEFT JOIN p ON p.s = snaps.s
WHERE make_timestamptz(snaps.s) <= TIMESTAMPTZ '2026-03-23 00:00:00+00' GROUP BY snaps.s
"""

#: Walks every row down the stored tree, one level per step.
_WALK_SQL = """
nodes AS (SELECT DISTINCT node_id, feature, threshold, prediction FROM decision_nodes WHERE tree_id = 'conv-tree-a'),
walk AS (
  SELECT s, customer_id, 1::BIGINT AS node_id, a, b, c FROM start
  UNION ALL
  SELECT s, customer_id,
         CASE WHEN CASE feature WHEN 'count_app_action_86400s' THEN a WHEN 'count_session_start_all' THEN b
                                WHEN 'last_page_view_secs' THEN coalesce(c, -1) END <= threshold
              THEN 2 * node_id ELSE 2 * node_id + 1 END, a, b, c
  FROM walk JOIN nodes USING (node_id) WHERE prediction IS NULL
),
leaves AS (SELECT s, customer_id, a, b, c, node_id, prediction FROM walk JOIN nodes USING (node_id)
           WHERE prediction IS NOT NULL)
"""

SEGMENT_FLOW_REPORT_SQL = "WITH RECURSIVE " + _SNAPSHOTS_SQL + """,
start AS (SELECT s, customer_id, count_app_action_86400s AS a, count_session_start_all AS b,
                 last_page_view_secs AS c FROM feats WHERE version = 'final'),
""" + _WALK_SQL + """,
moves AS (SELECT h.s, h.node_id, coalesce(t.node_id, 0) AS next_node_id, h.prediction, count(*) AS customers
          FROM leaves h LEFT JOIN leaves t ON t.customer_id = h.customer_id AND t.s = h.s + 604800000000
          WHERE h.s < (SELECT max(s) FROM snaps) GROUP BY ALL)
SELECT make_timestamptz(s) AS snapshot_at, node_id, next_node_id, prediction, customers,
       customers / sum(customers) OVER (PARTITION BY s, node_id) AS share FROM moves
"""

SCORE_OPEN_CUSTOMERS_SQL = "WITH RECURSIVE " + _SNAPSHOTS_SQL + """,
start AS (
  SELECT 0 AS s, customer_id,
         count(*) FILTER (event_type = 'app_action' AND (e - ts) // 1000000 < 86400) AS a,
         count(*) FILTER (event_type = 'session_start') AS b,
         min((e - ts) // 1000000) FILTER (event_type = 'page_view') AS c
  FROM ev, (SELECT epoch_us(TIMESTAMPTZ '2026-03-30 00:00:00+00') AS e) WHERE ts <= e
  GROUP BY customer_id HAVING count(*) FILTER (event_type = 'payment') = 0
),
""" + _WALK_SQL + """
SELECT customer_id, a AS count_app_action_86400s, b AS count_session_start_all, c AS last_page_view_secs,
       node_id, prediction FROM leaves
"""
