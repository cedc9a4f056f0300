"""Model fitting with ``pyspark.ml`` and export of fitted trees as heap-numbered node tables.

Training inputs are bounded by design (class-capped samples), and a tree of
depth ``d`` has fewer than ``2^(d+1)`` nodes, so fitted nodes are model-sized:
they are read back from the saved model and renumbered on the driver into the
node-table form :mod:`eventide.operators.trees` routes with.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.trees import Node

NODE_SCHEMA = "node_id long, parent_id long, feature string, threshold double, prediction double"


def assemble(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    """Add a dense feature vector of ``features`` (already NULL-free) in that order."""
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="error").transform(df)


def fit_tree_classifier(train: DataFrame, features: Sequence[str], label: str = "label",
                        max_depth: int = 5, max_bins: int = 32, min_info_gain: float = 0.01,
                        seed: int = 0):
    """A binary gini decision tree on continuous features."""
    clf = DecisionTreeClassifier(featuresCol="features", labelCol=label, impurity="gini",
                                 maxDepth=max_depth, maxBins=max_bins, minInfoGain=min_info_gain,
                                 seed=seed)
    return clf.fit(assemble(train, features).withColumn(label, F.col(label).cast("double")))


def fit_tree_regressor(train: DataFrame, features: Sequence[str], label: str = "label",
                       max_depth: int = 5, max_bins: int = 10, min_instances_per_node: int = 100,
                       seed: int = 0):
    """A variance regression tree: on a 0/1 label each leaf predicts its positive rate."""
    reg = DecisionTreeRegressor(featuresCol="features", labelCol=label, impurity="variance",
                                maxDepth=max_depth, maxBins=max_bins,
                                minInstancesPerNode=min_instances_per_node, seed=seed)
    return reg.fit(assemble(train, features).withColumn(label, F.col(label).cast("double")))


def fit_logistic_regression(train: DataFrame, features: Sequence[str], label: str = "label",
                            max_iter: int = 5, reg_param: float = 0.01):
    """A logistic regression on the labelled feature columns."""
    lr = LogisticRegression(featuresCol="features", labelCol=label, maxIter=max_iter, regParam=reg_param)
    return lr.fit(assemble(train, features).withColumn(label, F.col(label).cast("double")))


def logistic_weights(spark: SparkSession, model, features: Sequence[str]) -> DataFrame:
    """``feature, weight`` per input column, plus an ``intercept`` row."""
    weights = [float(w) for w in model.coefficients.toArray()]
    rows = [(f, w) for f, w in zip(features, weights)] + [("intercept", float(model.intercept))]
    return spark.createDataFrame(rows, "feature string, weight double")


def save_model(model, path: str) -> str:
    """Save a fitted model so it can be reloaded; returns the path."""
    model.write().save(path)
    return path


def tree_nodes_from_saved(spark: SparkSession, model_path: str, features: Sequence[str]) -> list[dict]:
    """Heap-numbered nodes of a saved single decision tree (root 1; ``2i`` goes left).

    Leaves carry ``prediction``; inner nodes carry ``feature`` and ``threshold``
    (continuous splits go left when ``value <= threshold``).
    """
    data = spark.read.parquet(f"{model_path}/data").select(
        "id", "prediction", "leftChild", "rightChild", "split").collect()
    by_id = {int(r["id"]): r for r in data}
    out = []
    stack = [(0, 1, None)]
    while stack:
        sid, heap, parent = stack.pop()
        r = by_id[sid]
        left, right = int(r["leftChild"]), int(r["rightChild"])
        if left < 0:
            out.append({"node_id": heap, "parent_id": parent, "feature": None, "threshold": None,
                        "prediction": float(r["prediction"])})
            continue
        split = r["split"]
        if split["numCategories"] != -1:
            raise ValueError("only continuous splits are exported")
        out.append({"node_id": heap, "parent_id": parent, "feature": features[int(split["featureIndex"])],
                    "threshold": float(split["leftCategoriesOrThreshold"][0]), "prediction": None})
        stack.append((left, 2 * heap, heap))
        stack.append((right, 2 * heap + 1, heap))
    return sorted(out, key=lambda n: n["node_id"])


def nodes_frame(spark: SparkSession, nodes: list[dict]) -> DataFrame:
    """A node list as a node-table DataFrame."""
    return spark.createDataFrame(
        [(n["node_id"], n["parent_id"], n["feature"], n["threshold"], n["prediction"]) for n in nodes],
        NODE_SCHEMA)


def as_tree(nodes: list[dict]) -> dict[int, Node]:
    """A node list in the form the router compiles."""
    return {n["node_id"]: Node(n["node_id"], n["feature"], n["threshold"], n["prediction"]) for n in nodes}
