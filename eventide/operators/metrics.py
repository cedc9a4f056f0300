"""Ranking quality of scored rows: ROC AUC and lift curves per group.

Both start from one row per group and distinct score with its positive and
negative counts (a partial aggregate), then use running sums over the scores
that are range-partitioned, so a group with millions of distinct scores is
still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.prefix import running_sum, running_sums


def score_counts(scored: DataFrame, groups: Sequence[str], score: str = "score",
                 label: str = "label") -> DataFrame:
    """``*groups, score, pos, neg`` for rows with a score and a label."""
    rows = scored.where(F.col(score).isNotNull() & F.col(label).isNotNull())
    is_pos = (F.col(label) == 1).cast("long")
    return rows.groupBy(*groups, F.col(score).alias("score")).agg(
        F.sum(is_pos).alias("pos"), F.sum(1 - is_pos).alias("neg"))


def roc_auc(scored: DataFrame, groups: Sequence[str], score: str = "score", label: str = "label") -> DataFrame:
    """``*groups, rows, positives, auc``: the share of (positive, negative) pairs ranked
    correctly, ties counting one half; null when a class is absent."""
    counts = score_counts(scored, groups, score, label)
    cum = running_sum(counts, groups, ["score"], "neg", "_neg_upto")
    # Negatives strictly below each score, plus half of those tied with it.
    part = F.col("pos") * (F.col("_neg_upto") - F.col("neg") + F.col("neg") / F.lit(2.0))
    per = cum.groupBy(*groups).agg(F.sum(part).alias("_wins"), F.sum("pos").alias("positives"),
                                   F.sum("neg").alias("_negatives"))
    auc = F.when((F.col("positives") > 0) & (F.col("_negatives") > 0),
                 F.col("_wins") / (F.col("positives").cast("double") * F.col("_negatives")))
    return per.select(*groups, (F.col("positives") + F.col("_negatives")).alias("rows"),
                      "positives", auc.alias("auc"))


def classifier_quality(scored: DataFrame, groups: Sequence[str], score: str = "score",
                       label: str = "label") -> DataFrame:
    """``*groups, rows, positives, error_rate, auc``: a score above one half predicts label 1."""
    wrong = (F.col(score) > 0.5) != (F.col(label) == 1)
    errors = scored.where(F.col(score).isNotNull() & F.col(label).isNotNull()).groupBy(*groups) \
        .agg(F.avg(wrong.cast("double")).alias("error_rate"))
    return roc_auc(scored, groups, score, label).join(errors, list(groups)) \
        .select(*groups, "rows", "positives", "error_rate", "auc")


def lift_points(scored: DataFrame, groups: Sequence[str], score: str = "score",
                label: str = "label") -> DataFrame:
    """``*groups, point, x, y``: point 0 is (0, 0); point k follows the k-th distinct score,
    highest first, with ``x`` the percent of rows taken and ``y`` their positive rate over
    the group's (null without positives)."""
    counts = score_counts(scored, groups, score, label).withColumn("_rows", F.col("pos") + F.col("neg"))
    cum = running_sums(counts.withColumn("_from_top", -F.col("score")), groups, ["_from_top"],
                       {"_rows_taken": "_rows", "_pos_taken": "pos", "point": None})
    totals = counts.groupBy(*groups).agg(F.sum("_rows").alias("_n"), F.sum("pos").alias("_p"))
    # One row per group; adaptive execution broadcasts it when the groups are few.
    pts = cum.join(totals, list(groups))
    base = F.col("_p") / F.col("_n")
    y = F.when(F.col("_p") > 0, (F.col("_pos_taken") / F.col("_rows_taken")) / base)
    points = pts.select(*groups, F.col("point").cast("int").alias("point"),
                        (F.lit(100.0) * F.col("_rows_taken") / F.col("_n")).alias("x"), y.alias("y"))
    origin = totals.select(*groups, F.lit(0).alias("point"), F.lit(0.0).alias("x"), F.lit(0.0).alias("y"))
    return origin.unionByName(points)


def quality_report(scored: DataFrame, groups: Sequence[str], score: str = "score",
                   label: str = "label") -> DataFrame:
    """``*groups, rows, positives, auc, lift_x, lift_y``: the lift curve as arrays in rising x.

    The arrays hold one point per distinct score of the group.
    """
    auc = roc_auc(scored, groups, score, label)
    pts = lift_points(scored, groups, score, label)
    curve = pts.groupBy(*groups).agg(F.array_sort(F.collect_list(F.struct("point", "x", "y"))).alias("_c"))
    return auc.join(curve, list(groups)).select(
        *groups, "rows", "positives", "auc",
        F.transform("_c", lambda p: p["x"]).alias("lift_x"),
        F.transform("_c", lambda p: p["y"]).alias("lift_y"))
