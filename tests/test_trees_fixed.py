"""Routing and roll-up on a small fixed tree, including a leaf no row reaches."""

from pyspark.sql import functions as F

from eventide.operators import trees

NODES = [(1, None, "x", 0.0, None), (2, 1, None, None, 0.0), (3, 1, "y", 1633628.0, None),
         (6, 3, None, None, 1.0), (7, 3, None, None, 0.0)]
ROWS = [(0.0, 10.0, 0), (0.0, 2000000.0, 1), (0.0, 5.0, 0), (1.0, 1633628.0, 1), (2.0, 5.0, 1),
        (3.0, 9.0, 0), (1.0, 1633629.0, 0)]


def _setup(spark, rows):
    nodes = spark.createDataFrame(NODES, "node_id long, parent_id long, feature string, threshold double, "
                                         "prediction double")
    df = spark.createDataFrame(rows, "x double, y double, label int")
    return nodes, trees.collect_tree(nodes), df


def _report(spark, rows):
    nodes, tree, df = _setup(spark, rows)
    counts = trees.rollup_counts(trees.leaf_counts(df, trees.leaf_id(tree), F.col("label")))
    return {r["node_id"]: (r["n_pos"], r["n_neg"]) for r in trees.node_report(nodes, counts).collect()}


def test_class_counts_roll_up(spark):
    assert _report(spark, ROWS) == {1: (3, 4), 2: (1, 2), 3: (2, 2), 6: (2, 1), 7: (0, 1)}


def test_unreached_leaf_keeps_zeros(spark):
    assert _report(spark, ROWS[:-1])[7] == (0, 0)


def test_error_rate_and_rules(spark):
    nodes, tree, df = _setup(spark, ROWS)
    wrong = df.where(trees.leaf_prediction(tree) != F.col("label").cast("double")).count()
    assert wrong == 2
    rules = {r["node_id"]: r["rule"] for r in trees.path_rules(nodes).collect()}
    assert rules == {1: "", 2: "x<=0.0", 3: "x>0.0", 6: "x>0.0 AND y<=1633628.0", 7: "x>0.0 AND y>1633628.0"}


def test_a_deep_tree_routes_every_row(spark):
    depth, nodes = 9, []  # 1,023 nodes that split 0..511 in halves
    for i in range(1, 2 ** (depth + 1)):
        level = i.bit_length() - 1
        low, width = (i - 2 ** level) * 2 ** (depth - level), 2 ** (depth - level)
        leaf = level == depth
        nodes.append((i, i // 2 or None, None if leaf else "x", None if leaf else low + width / 2 - 1.0, float(low) if leaf else None))
    table = spark.createDataFrame(nodes, "node_id long, parent_id long, feature string, threshold double, prediction double")
    tree = trees.collect_trees(table.withColumn("tree_id", F.lit("deep")))["deep"]
    rows = spark.range(512).select(F.col("id").cast("double").alias("x"))
    assert rows.where(trees.leaf_prediction(tree) != F.col("x")).count() == 0


def test_both_ways_of_routing_agree(spark, monkeypatch):
    _, tree, df = _setup(spark, [*ROWS, (None, None, 0), (float("nan"), 1.0, 1)])
    del tree[7]
    short = df.select(trees.leaf_id(tree).alias("id"), trees.leaf_prediction(tree).alias("p")).collect()
    monkeypatch.setattr(trees, "MAX_BRANCHES", 0)
    assert df.select(trees.leaf_id(tree).alias("id"), trees.leaf_prediction(tree).alias("p")).collect() == short
