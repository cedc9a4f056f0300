"""Model quality reports over stored scores (``model_scores``), per model and split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import metrics
from eventide.session import read_table

GROUPS = ["model_id", "split"]


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve per model and split."""
    return metrics.roc_auc(read_table(spark, data_dir, "model_scores"), GROUPS) \
        .select(*GROUPS, "auc")


def lift_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lift curve points per model and split."""
    return metrics.lift_points(read_table(spark, data_dir, "model_scores"), GROUPS)


def model_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, positives, AUC and the lift curve per model and split."""
    return metrics.quality_report(read_table(spark, data_dir, "model_scores"), GROUPS)


# --------------------------------------------------------------------------- DuckDB statement of the results

_SCORE_COUNTS_SQL = """
s AS (
  SELECT model_id, split, score, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS pos,
         sum(CASE WHEN label = 1 THEN 0 ELSE 1 END) AS neg
  FROM model_scores WHERE score IS NOT NULL AND label IS NOT NULL GROUP BY ALL
),
auc AS (
  SELECT model_id, split, (sum(pos) + sum(neg))::BIGINT AS rows, sum(pos)::BIGINT AS positives,
         CASE WHEN sum(pos) > 0 AND sum(neg) > 0
              THEN sum(pos * (neg_below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
  FROM (SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_id, split ORDER BY score
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
        FROM s)
  GROUP BY model_id, split
),
pts AS (
  SELECT model_id, split,
         row_number() OVER w AS point,
         sum(pos + neg) OVER w AS rows_taken, sum(pos) OVER w AS pos_taken,
         sum(pos + neg) OVER (PARTITION BY model_id, split) AS n,
         sum(pos) OVER (PARTITION BY model_id, split) AS p
  FROM s WINDOW w AS (PARTITION BY model_id, split ORDER BY score DESC
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
lift AS (
  SELECT DISTINCT model_id, split, 0 AS point, 0.0::DOUBLE AS x, 0.0::DOUBLE AS y FROM s
  UNION ALL
  SELECT model_id, split, point, 100.0::DOUBLE * rows_taken / n,
         CASE WHEN p > 0 THEN (pos_taken / rows_taken) / (p / n) END
  FROM pts
)
"""

ROC_AUC_SQL = "WITH " + _SCORE_COUNTS_SQL + """
SELECT model_id, split, auc FROM auc
"""

LIFT_CURVE_SQL = "WITH " + _SCORE_COUNTS_SQL + """
SELECT model_id, split, point::INTEGER AS point, x, y FROM lift
"""

MODEL_QUALITY_REPORT_SQL = "WITH " + _SCORE_COUNTS_SQL + """
SELECT a.model_id, a.split, a.rows, a.positives, a.auc,
       list(l.x ORDER BY l.point) AS lift_x, list(l.y ORDER BY l.point) AS lift_y
FROM auc a JOIN lift l USING (model_id, split)
GROUP BY a.model_id, a.split, a.rows, a.positives, a.auc
"""
