"""Decision trees as flat, heap-numbered node tables, and routing rows through them.

A node table has one row per node: ``node_id`` (root 1, children ``2i`` for
``value <= threshold`` and ``2i + 1`` otherwise), ``parent_id``, ``feature``,
``threshold`` (null on leaves) and ``prediction`` (null on inner nodes). Heap
numbering makes ancestry arithmetic: the ancestors of node ``i`` are
``i >> k``, and its depth is ``floor(log2(i))``.

Routing compiles a tree into one expression, so scoring a
table is a single projection. Only trees, whose size doesn't follow from the
number of rows they route, are ever collected.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.format import edge_text

#: Trees with more nodes than this are walked through as lists; both ways reach the same leaves.
MAX_BRANCHES = 255
NODE_COLS = ["node_id", "parent_id", "feature", "threshold", "prediction"]


@dataclass(frozen=True)
class Node:
    node_id: int
    feature: str | None
    threshold: float | None
    prediction: float | None

    @property
    def is_leaf(self) -> bool:
        return self.prediction is not None or self.feature is None


def _by_id(rows: list) -> dict[int, Node]:
    return {int(r["node_id"]): Node(int(r["node_id"]), r["feature"], r["threshold"], r["prediction"]) for r in rows}


def collect_tree(nodes: DataFrame) -> dict[int, Node]:
    """The nodes of one tree, by id (rows repeated in the table are one node)."""
    return _by_id(nodes.select(*NODE_COLS).distinct().collect())


def collect_trees(nodes: DataFrame) -> dict[str, dict[int, Node]]:
    """Every tree of a node table with a ``tree_id`` column, read in one job."""
    trees = {}
    for r in nodes.select("tree_id", *NODE_COLS).distinct().collect():
        trees.setdefault(r["tree_id"], []).append(r)
    return {t: _by_id(trees[t]) for t in sorted(trees)}


def default_fill(feature: str) -> float:
    """Value a missing feature is read as: -1 for ages (0 means 'just now'), else 0."""
    return -1.0 if feature.startswith(("last_", "first_")) else 0.0


def feature_value(feature: str, fill: Callable[[str], float] = default_fill) -> Column:
    """A feature column as a double, missing values filled."""
    return F.coalesce(F.col(f"`{feature}`").cast("double"), F.lit(fill(feature)))


def _branches(tree: dict[int, Node], leaf_value: Callable[[Node], float | None], kind: str,
              fill: Callable[[str], float]) -> Column:
    """The value of the leaf a row reaches, as nested conditions."""
    def build(i: int) -> Column:
        node = tree.get(i)
        if node is None:
            return F.lit(None)
        if node.is_leaf:
            return F.lit(leaf_value(node)).cast(kind)
        return F.when(feature_value(node.feature, fill) <= F.lit(float(node.threshold)), build(2 * i)).otherwise(build(2 * i + 1))
    return build(1).cast(kind)


def _walk(tree: dict[int, Node], leaf_value: Callable[[Node], float | None], kind: str,
          fill: Callable[[str], float]) -> Column:
    """The same value, found by stepping through lists of nodes: large trees are too much code as conditions."""
    nodes = [tree[i] for i in sorted(tree)]
    place = {n.node_id: at for at, n in enumerate(nodes)}
    names = sorted({n.feature for n in nodes if not n.is_leaf})
    values = F.array(*[feature_value(name, fill) for name in names])
    number = {name: at for at, name in enumerate(names)}
    features = F.lit([None if n.is_leaf else number[n.feature] for n in nodes])
    thresholds = F.lit([None if n.is_leaf else float(n.threshold) for n in nodes])
    below, above = (F.lit([place.get(2 * n.node_id + side, -1) for n in nodes]) for side in (0, 1))

    def step(at: Column, _: Column) -> Column:
        feature = F.get(features, at)
        return (F.when(feature.isNull(), at)  # a leaf, or a missing node
                .when(F.get(values, feature) <= F.get(thresholds, at), F.get(below, at)).otherwise(F.get(above, at)))

    levels = F.lit(list(range(max(tree).bit_length())))
    reached = F.aggregate(levels, F.lit(place.get(1, -1)), step)
    return F.get(F.lit([leaf_value(n) if n.is_leaf else None for n in nodes]).cast(f"array<{kind}>"), reached)


def _route(tree: dict[int, Node], *how) -> Column:
    return (_branches if len(tree) <= MAX_BRANCHES else _walk)(tree, *how)


def leaf_id(tree: dict[int, Node], fill: Callable[[str], float] = default_fill) -> Column:
    """The id of the leaf a row reaches."""
    return _route(tree, lambda n: n.node_id, "long", fill)


def leaf_prediction(tree: dict[int, Node], fill: Callable[[str], float] = default_fill) -> Column:
    """The prediction of the leaf a row reaches."""
    return _route(tree, lambda n: n.prediction, "double", fill)


def leaf_counts(rows: DataFrame, leaf: Column, label: Column) -> DataFrame:
    """``node_id, n_pos, total, n_neg`` per leaf reached (a partial aggregate)."""
    return (rows.select(leaf.alias("node_id"), label.alias("_label"))
            .groupBy("node_id")
            .agg(F.sum("_label").cast("long").alias("n_pos"), F.count(F.lit(1)).alias("total"))
            .withColumn("n_neg", F.col("total") - F.col("n_pos")))


def ancestor_ids(node_col: str) -> Column:
    """A heap-numbered node and all its ancestors, ``[i, i >> 1, ..., 1]``."""
    return F.expr(f"transform(sequence(0, CAST(floor(log2({node_col})) AS INT)), "
                  f"k -> shiftright({node_col}, k))")


def rollup_sums(leaf_stats: DataFrame, value_cols: list[str], keys: list[str] | None = None) -> DataFrame:
    """Sums of ``value_cols`` for every ancestor from per-leaf values: a node's value is
    the sum over the leaves below it (ancestors of ``i`` are ``i >> k``)."""
    keys = keys or []
    up = leaf_stats.withColumn("node_id", F.explode(ancestor_ids("node_id")))
    return up.groupBy(*keys, "node_id").agg(*[F.sum(c).cast("long").alias(c) for c in value_cols])


def rollup_counts(leaf_stats: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Class counts ``n_pos, n_neg`` of every node from per-leaf counts."""
    return rollup_sums(leaf_stats, ["n_pos", "n_neg"], keys)


def node_report(nodes: DataFrame, counts: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Every node with its class counts; nodes no row reaches get zeros."""
    keys = keys or []
    return (nodes.join(counts, [*keys, "node_id"], "left")
            .withColumn("n_pos", F.coalesce("n_pos", F.lit(0)).cast("long"))
            .withColumn("n_neg", F.coalesce("n_neg", F.lit(0)).cast("long")))


def node_table(nodes: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Flat node export: adds ``depth``, ``is_leaf`` and ``rule``, the condition on the
    edge from the parent (empty at the root), using the parent's split."""
    keys = keys or []
    nodes = nodes.select(*keys, *NODE_COLS).distinct()
    parent = nodes.select(*keys, F.col("node_id").alias("parent_id"),
                          F.col("feature").alias("_pf"), F.col("threshold").alias("_pt"))
    left = F.col("node_id") % 2 == 0
    rule = F.when(F.col("parent_id").isNull(), F.lit("")) \
        .otherwise(edge_text(F.col("_pf"), F.col("_pt"), left))
    return (nodes.join(parent, [*keys, "parent_id"], "left")
            .select(*keys, "node_id", "parent_id",
                    F.floor(F.log2(F.col("node_id").cast("double"))).cast("int").alias("depth"),
                    "feature", "threshold", "prediction",
                    F.col("prediction").isNotNull().alias("is_leaf"),
                    rule.alias("rule")))


def path_rules(nodes: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """``node_id, rule`` for every node: the edge conditions from the root to it,
    root first, joined by `` AND ``."""
    keys = keys or []
    edges = node_table(nodes, keys).select(*keys, F.col("node_id").alias("_edge"), "depth",
                                           F.col("rule").alias("_edge_rule"))
    ancestors = nodes.select(*keys, "node_id").distinct().withColumn(
        "_edge", F.explode(ancestor_ids("node_id")))
    joined = ancestors.join(edges, [*keys, "_edge"]).where(F.col("depth") > 0)
    ordered = F.array_sort(F.collect_list(F.struct("depth", "_edge_rule")))
    per_node = joined.groupBy(*keys, "node_id").agg(ordered.alias("_path"))
    rules = per_node.select(*keys, "node_id",
                            F.array_join(F.transform("_path", lambda s: s["_edge_rule"]), " AND ")
                            .alias("rule"))
    all_nodes = nodes.select(*keys, "node_id").distinct()
    return all_nodes.join(rules, [*keys, "node_id"], "left") \
        .withColumn("rule", F.coalesce("rule", F.lit("")))
