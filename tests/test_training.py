import math

import pytest
from pyspark.sql import functions as F

from eventide.operators import models, sampling, trees
from eventide.plans import training as jobs
from oracle import assert_same

BINARY_LABEL_SQL = """
SELECT customer_id, target, CASE WHEN target >= 1 THEN 1 ELSE 0 END::INTEGER AS target_event FROM training_rows
"""
CLASS_COUNTS_SQL = """
SELECT CASE WHEN target >= 1 THEN 1 ELSE 0 END::INTEGER AS label, count(*) AS n FROM training_rows GROUP BY 1
"""


def test_binary_label(spark, sf001):
    assert_same(jobs.binary_label(spark, sf001), sf001, BINARY_LABEL_SQL)


def test_class_counts(spark, sf001):
    assert_same(jobs.class_counts(spark, sf001), sf001, CLASS_COUNTS_SQL)


def test_fill_missing_has_no_nulls(spark, odd):
    out = jobs.fill_missing(spark, odd)
    assert "plan" not in out.columns and "avg_payment_amount" in out.columns
    nulls = out.select(*[F.sum(F.col(c).isNull().cast("int")).alias(c) for c in out.columns]).first()
    assert all(v == 0 for v in nulls.asDict().values())


def test_feature_columns_and_vectors(spark, sf001):
    cols = [r["column_name"] for r in jobs.feature_columns(spark, sf001).orderBy("position").collect()]
    assert len(cols) == 17 and cols[0] == "count_session_start_all" and cols[-1] == "avg_payment_amount"
    assert not set(cols) & {"customer_id", "target", "target_events_ts"}
    vec = jobs.labeled_vectors(spark, sf001)
    rows = spark.read.parquet(f"{sf001}/training_rows.parquet")
    one = vec.join(rows, "customer_id").where(F.col("last_login_secs").isNull()).first()
    assert len(one["features"]) == 17 and one["features"][cols.index("last_login_secs")] == -1.0


def test_sample_is_reproducible_and_capped(spark):
    # 30,000 negatives and 800 positives, made up for the test.
    df = spark.range(30800).select(F.col("id").cast("string").alias("customer_id"),
                                   (F.col("id") < 800).cast("int").alias("label"))
    a = sampling.stratified_sample(df, "customer_id")
    b = sampling.stratified_sample(df.repartition(7), "customer_id")
    assert sorted(a.collect()) == sorted(b.collect())
    counts = {r["label"]: r["count"] for r in a.groupBy("label").count().collect()}
    assert counts[1] == 800 and abs(counts[0] - 10000) <= 400


def test_split_is_balanced_and_independent_of_sample(spark):
    n = 20000
    df = spark.range(n).select(F.col("id").cast("string").alias("customer_id"))
    split = df.select("customer_id", sampling.split_column("customer_id").alias("split"))
    train = split.where("split = 'training'").count()
    assert abs(train - n / 2) <= 4 * math.sqrt(n) / 2
    kept = df.where(sampling.uniform("customer_id", sampling.SAMPLE_SALT) < 0.5)
    both = kept.join(split, "customer_id").where("split = 'training'").count()
    assert abs(both - n / 4) <= 4 * math.sqrt(n)


def test_tree_recovers_planted_rule(spark, tmp_path):
    df = spark.range(400).select(
        (F.col("id") % 4).cast("double").alias("a"), (F.col("id") % 50).cast("double").alias("b"))
    df = df.withColumn("label", ((F.col("a") > 0) & (F.col("b") <= 29)).cast("int"))
    model = models.fit_tree_classifier(df, ["a", "b"], max_bins=64)
    path = models.save_model(model, str(tmp_path / "m"))
    nodes = {n["node_id"]: n for n in models.tree_nodes_from_saved(spark, path, ["a", "b"])}
    assert (nodes[1]["feature"], nodes[1]["threshold"]) == ("b", 29.5)
    assert (nodes[2]["feature"], nodes[2]["threshold"]) == ("a", 0.5)
    leaf = trees.leaf_id(models.as_tree(list(nodes.values())))
    sizes = {r["node_id"]: r["total"] for r in trees.leaf_counts(df, leaf, F.col("label")).collect()}
    assert sorted(sizes.values()) == [60, 160, 180]
    # Routing with the exported nodes agrees with the model's own predictions.
    pred = trees.leaf_prediction(models.as_tree(list(nodes.values())))
    scored = model.transform(models.assemble(df, ["a", "b"])).withColumn("mine", pred)
    assert scored.where(F.col("mine") != F.col("prediction")).count() == 0


def test_train_segment_tree_laws(spark, sf001):
    rep = {r["node_id"]: r for r in jobs.train_segment_tree(spark, sf001).collect()}
    assert all(n < 64 for n in rep)
    for nid, r in rep.items():
        kids = [rep[c] for c in (2 * nid, 2 * nid + 1) if c in rep]
        if kids:
            assert len(kids) == 2
            assert r["n_pos"] == sum(k["n_pos"] for k in kids) and r["n_neg"] == sum(k["n_neg"] for k in kids)
    assert rep[1]["rule"] == ""
    deep = [r for r in rep.values() if r["node_id"] >= 4]
    assert all(" AND " in r["rule"] for r in deep)


def test_tree_regressor_laws(spark, sf001):
    rep = {r["node_id"]: r for r in jobs.tree_regressor(spark, sf001).collect()}
    rows = spark.read.parquet(f"{sf001}/training_rows.parquet").count()
    assert rep[1]["rows"] == rows
    for nid, r in rep.items():
        assert r["rows"] >= 100
        kids = [rep[c] for c in (2 * nid, 2 * nid + 1) if c in rep]
        if kids:
            assert r["rows"] == sum(k["rows"] for k in kids)


@pytest.mark.parametrize("job", [jobs.conversion_segment_report, jobs.churn_segment_report],
                         ids=["conversion", "churn"])
def test_end_to_end_segment_reports(spark, sf001, job):
    rep = {r["node_id"]: r for r in job(spark, sf001).collect()}
    assert list(next(iter(rep.values())).asDict()) == [
        "node_id", "parent_id", "feature", "threshold", "rule", "n_pos", "n_neg"]
    for nid, r in rep.items():
        kids = [rep[c] for c in (2 * nid, 2 * nid + 1) if c in rep]
        if kids:
            assert r["n_pos"] == sum(k["n_pos"] for k in kids) and r["n_neg"] == sum(k["n_neg"] for k in kids)
    assert rep[1]["n_pos"] + rep[1]["n_neg"] > 0


def test_segment_tree_quality(spark, sf001):
    out = {r["split"]: r for r in jobs.segment_tree_quality(spark, sf001).collect()}
    assert set(out) == {"training", "evaluation"}
    for r in out.values():
        assert 0.0 <= r["auc"] <= 1.0
        assert r["lift_x"][0] == 0.0 and r["lift_x"][-1] == pytest.approx(100.0)
        assert r["lift_y"][-1] == pytest.approx(1.0)
    assert out["training"]["auc"] > 0.5


def test_segment_holdout_report(spark, sf001):
    rep = jobs.segment_holdout_report(spark, sf001).collect()
    by = {(r["node_id"], r["split"]): r for r in rep}
    nodes = {r["node_id"] for r in rep}
    assert all((n, s) in by for n in nodes for s in ("training", "evaluation"))
    for (nid, split), r in by.items():
        kids = [by[(c, split)] for c in (2 * nid, 2 * nid + 1) if (c, split) in by]
        if kids:
            assert r["n_pos"] == sum(k["n_pos"] for k in kids) and r["n_neg"] == sum(k["n_neg"] for k in kids)
    assert by[(1, "evaluation")]["n_pos"] + by[(1, "evaluation")]["n_neg"] > 0


def test_tree_classifier_model_reloads(spark, sf001, tmp_path):
    from pyspark.ml.classification import DecisionTreeClassificationModel
    out = str(tmp_path / "tree")
    nodes = jobs.tree_classifier(spark, sf001, out_dir=out)
    model = DecisionTreeClassificationModel.load(f"{out}/model")
    assert model.numNodes == nodes.count()
    ids = {r["node_id"] for r in nodes.collect()}
    assert all(n < 64 for n in ids) and 1 in ids


def test_logistic_regression_finds_the_signs_of_its_weights(spark):
    # Made-up rows: "up" raises the chance of label 1, "down" lowers it, "none" does nothing.
    rows = [(float(i % 10), float(i * 7 % 10), float(i // 10 % 2), int((i % 10) - (i * 7 % 10) > 0)) for i in range(400)]
    df = spark.createDataFrame(rows, "up double, down double, none double, label int")
    names = ["up", "down", "none"]
    weights = {r["feature"]: r["weight"] for r in
               models.logistic_weights(spark, models.fit_logistic_regression(df, names), names).collect()}
    assert weights["up"] > 0.1 and weights["down"] < -0.1 and abs(weights["none"]) < 0.1
