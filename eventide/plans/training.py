"""Training-table preparation, model fitting and segment-tree jobs.

The segment-tree jobs follow one recipe: label the rows, read missing values
as -1 for ages and 0 otherwise, keep each class with probability
``min(1, 10000 / class size)``, split the sample in halves, fit a depth-5 gini
tree on the training half, and report class counts of the training rows for
every node. The sample is written once and read back, so fitting and
reporting see exactly the same rows and the big input is scanned once.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators import metrics, models, sampling, trees
from eventide.session import new_run_dir, read_table

#: Columns that are never model inputs: the id, the label source, the label and the anchor time.
NON_FEATURES = ("customer_id", "target", "target_event", "target_events_ts")


def feature_column_names(df: DataFrame, exclude=NON_FEATURES) -> list[str]:
    """Numeric (non-boolean) columns other than id, label, label source and anchor time, in table order."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in exclude]


def _rows(spark, data_dir):
    return read_table(spark, data_dir, "training_rows")


def binary_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw conversion count and its 0/1 training label."""
    return _rows(spark, data_dir).select("customer_id", "target",
                                         sampling.binary_label().alias("target_event"))


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric columns with NULL replaced by 0; text columns dropped."""
    rows = _rows(spark, data_dir)
    numeric = [f.name for f in rows.schema.fields if isinstance(f.dataType, T.NumericType)]
    return rows.select("customer_id", *numeric).na.fill(0, subset=numeric)


def feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's input columns, numbered in the order of every feature vector."""
    names = feature_column_names(_rows(spark, data_dir))
    return spark.createDataFrame(list(enumerate(names)), "position int, column_name string")


def labeled_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One labelled feature array per customer, missing ages read as -1 and other gaps as 0."""
    rows = _rows(spark, data_dir)
    names = feature_column_names(rows)
    filled = rows.select("customer_id", sampling.binary_label().cast("double").alias("label"),
                         *sampling.fill_features(names))
    return filled.select("customer_id", "label", F.array(*[F.col(f"`{c}`") for c in names]).alias("features"))


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per training label."""
    labelled = _rows(spark, data_dir).select(sampling.binary_label().alias("label"))
    return sampling.class_counts(labelled)


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible class-capped sample of the training table."""
    labelled = _rows(spark, data_dir).select("customer_id", sampling.binary_label().alias("label"))
    return sampling.stratified_sample(labelled, "customer_id")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible 50/50 split of the training table into training and evaluation rows."""
    return _rows(spark, data_dir).select("customer_id", sampling.split_column("customer_id").alias("split"))


def _filled_labelled(rows: DataFrame, label_col, names: list[str]) -> DataFrame:
    return rows.select("customer_id", label_col.alias("label"), *sampling.fill_features(names))


def tree_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit a gini tree (depth 5, 32 bins, min gain 0.01) on every row and export its nodes."""
    rows = _rows(spark, data_dir)
    names = feature_column_names(rows)
    train = _filled_labelled(rows, sampling.binary_label(), names)
    model = models.fit_tree_classifier(train, names)
    path = models.save_model(model, f"{out_dir or new_run_dir(spark, 'tree-classifier')}/model")
    return models.nodes_frame(spark, models.tree_nodes_from_saved(spark, path, names))


def tree_regressor(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit a variance tree on the 0/1 label (depth 5, 10 bins, 100 rows per node); nodes with row counts."""
    rows = _rows(spark, data_dir)
    names = feature_column_names(rows)
    train = _filled_labelled(rows, sampling.binary_label(), names)
    model = models.fit_tree_regressor(train, names)
    path = models.save_model(model, f"{out_dir or new_run_dir(spark, 'tree-regressor')}/model")
    nodes = models.tree_nodes_from_saved(spark, path, names)
    per_leaf = (train.select(trees.leaf_id(models.as_tree(nodes)).alias("node_id"))
                .groupBy("node_id").agg(F.count(F.lit(1)).alias("rows")))
    per_node = trees.rollup_sums(per_leaf, ["rows"])
    return (models.nodes_frame(spark, nodes).join(per_node, "node_id", "left")
            .select("node_id", "parent_id", "feature", "threshold", "prediction",
                    F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression (5 iterations, regularisation 0.01): a weight per feature and the intercept."""
    rows = _rows(spark, data_dir)
    names = feature_column_names(rows)
    train = _filled_labelled(rows, sampling.binary_label(), names)
    return models.logistic_weights(spark, models.fit_logistic_regression(train, names), names)


def model_comparison(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the three candidate models on one half of the table and compare them on both halves.

    The models, and every row's score by each of them (its predicted rate of
    label 1), are written under ``out_dir``; the metrics are computed from the
    written scores.
    """
    out_dir = out_dir or new_run_dir(spark, "model-comparison")
    rows = _rows(spark, data_dir)
    names = feature_column_names(rows)
    _filled_labelled(rows, sampling.binary_label(), names).withColumn("split", sampling.split_column("customer_id")) \
        .write.parquet(f"{out_dir}/rows")
    rows = spark.read.parquet(f"{out_dir}/rows")
    train = rows.where(F.col("split") == "training")
    rate = vector_to_array("probability")[1]
    candidates = {"tree_classifier": (models.fit_tree_classifier, rate),
                  "tree_regressor": (models.fit_tree_regressor, F.col("prediction")),
                  "logistic_regression": (models.fit_logistic_regression, rate)}
    for name, (fit, score) in candidates.items():
        model = fit(train, names)
        models.save_model(model, f"{out_dir}/models/{name}")
        model.transform(models.assemble(rows, names)) \
            .select("customer_id", "split", "label", score.alias("score")).write.parquet(f"{out_dir}/scores/model={name}")
    scores = spark.read.parquet(f"{out_dir}/scores")
    return metrics.classifier_quality(scores, ["model", "split"])


def fit_segment_tree(spark: SparkSession, table: DataFrame, label_col, features: list[str],
                     out_dir: str, cap: int = sampling.DEFAULT_CLASS_CAP,
                     age_prefixes=("last_", "first_", "dLast_", "dFirst_")):
    """Sample, split and fit: returns ``(sample, nodes)``. The sample (with its ``split``)
    is written under ``out_dir`` and read back; the model is saved there too."""
    filled = table.select("customer_id", label_col.alias("label"),
                          *sampling.fill_features(features, age_prefixes=age_prefixes))
    sample = sampling.stratified_sample(filled, "customer_id", cap=cap) \
        .withColumn("split", sampling.split_column("customer_id"))
    sample.write.parquet(f"{out_dir}/sample")
    sample = spark.read.parquet(f"{out_dir}/sample")
    model = models.fit_tree_classifier(sample.where(F.col("split") == "training"), features)
    model_path = models.save_model(model, f"{out_dir}/model")
    return sample, models.tree_nodes_from_saved(spark, model_path, features)


def segment_tree_report(spark: SparkSession, table: DataFrame, label_col, features: list[str],
                        out_dir: str, cap: int = sampling.DEFAULT_CLASS_CAP,
                        age_prefixes=("last_", "first_", "dLast_", "dFirst_")) -> DataFrame:
    """Sample, split, fit and report: ``node_id, parent_id, feature, threshold, prediction,
    rule, n_pos, n_neg`` over the training half. Writes the sample, the model and the report
    under ``out_dir`` and returns the written report."""
    sample, nodes = fit_segment_tree(spark, table, label_col, features, out_dir, cap, age_prefixes)
    train = sample.where(F.col("split") == "training")
    node_df = models.nodes_frame(spark, nodes)
    leaf = trees.leaf_id(models.as_tree(nodes))
    counts = trees.rollup_counts(trees.leaf_counts(train, leaf, F.col("label")))
    report = (trees.node_report(node_df, counts)
              .join(trees.path_rules(node_df), "node_id")
              .select("node_id", "parent_id", "feature", "threshold", "prediction", "rule",
                      "n_pos", "n_neg"))
    report.write.parquet(f"{out_dir}/report")
    return spark.read.parquet(f"{out_dir}/report")


def train_segment_tree(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole modelling job on the training table: label, sample, split, fit, node report."""
    rows = _rows(spark, data_dir)
    names = [c for c in feature_column_names(rows)
             if c.startswith(("count_", "last_", "first_")) or c == "avg_payment_amount"]
    return segment_tree_report(spark, rows, sampling.binary_label(), names,
                               out_dir or new_run_dir(spark, "train-segment-tree"))


def conversion_segment_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """End to end: conversion features from events (written), then the segment-tree recipe."""
    from eventide.plans import conversion
    out_dir = out_dir or new_run_dir(spark, "conversion-segments")
    feats = conversion.conversion_features(spark, data_dir)
    feats.write.parquet(f"{out_dir}/features")
    table = spark.read.parquet(f"{out_dir}/features")
    names = [c for c in table.columns if c.startswith(("count_", "last_", "first_"))]
    report = segment_tree_report(spark, table, F.col("target_event"), names, f"{out_dir}/tree")
    return report.drop("prediction")


def churn_segment_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Churn features, then the segment-tree recipe on churned (1) versus active (0)."""
    from eventide.plans import churn
    out_dir = out_dir or new_run_dir(spark, "churn-segments")
    feats = churn.churn_features(spark, data_dir)
    feats.write.parquet(f"{out_dir}/features")
    table = spark.read.parquet(f"{out_dir}/features")
    names = [c for c in table.columns if c.startswith(("c3d_", "dLast_", "dFirst_"))]
    report = segment_tree_report(spark, table, F.col("target_event"), names, f"{out_dir}/tree",
                                 age_prefixes=tuple(names))
    return report.drop("prediction")


def segment_tree_quality(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quality of the segment tree on both halves: rows are scored with their leaf's
    positive rate among training rows, then ``split, rows, positives, auc, lift_x, lift_y``."""
    out_dir = out_dir or new_run_dir(spark, "segment-tree-quality")
    rows = _rows(spark, data_dir)
    names = [c for c in feature_column_names(rows)
             if c.startswith(("count_", "last_", "first_")) or c == "avg_payment_amount"]
    sample, nodes = fit_segment_tree(spark, rows, sampling.binary_label(), names, out_dir)
    leaf = trees.leaf_id(models.as_tree(nodes))
    scored = sample.withColumn("node_id", leaf)
    # One row per leaf of a tree of limited depth, so the rates are broadcast.
    rates = (scored.where(F.col("split") == "training").groupBy("node_id")
             .agg((F.sum("label") / F.count(F.lit(1))).alias("score")))
    scored = scored.join(F.broadcast(rates), "node_id", "left") \
        .withColumn("score", F.coalesce("score", F.lit(0.0)))
    return metrics.quality_report(scored, ["split"])


def segment_holdout_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Class counts of both halves for every node of the segment tree, one row per node and
    split: which segments hold up on rows the tree was not fitted on."""
    out_dir = out_dir or new_run_dir(spark, "segment-holdout")
    rows = _rows(spark, data_dir)
    names = [c for c in feature_column_names(rows)
             if c.startswith(("count_", "last_", "first_")) or c == "avg_payment_amount"]
    sample, nodes = fit_segment_tree(spark, rows, sampling.binary_label(), names, out_dir)
    node_df = models.nodes_frame(spark, nodes)
    leaf = trees.leaf_id(models.as_tree(nodes))
    per_leaf = sample.select("split", leaf.alias("node_id"), "label").groupBy("split", "node_id").agg(
        F.sum("label").cast("long").alias("n_pos"),
        (F.count(F.lit(1)) - F.sum("label")).cast("long").alias("n_neg"))
    counts = trees.rollup_counts(per_leaf, ["split"])
    # Every node appears once per half.
    grid = node_df.withColumn("split", F.explode(F.array(F.lit("training"), F.lit("evaluation")))) \
        .join(trees.path_rules(node_df), "node_id")
    return trees.node_report(grid, counts, ["split"]).select(
        "node_id", "parent_id", "feature", "threshold", "rule", "split", "n_pos", "n_neg")
