import pytest

from eventide.operators import metrics
from eventide.plans import quality
from oracle import assert_same

CASES = [
    ("roc_auc", quality.roc_auc, quality.ROC_AUC_SQL),
    ("lift_curve", quality.lift_curve, quality.LIFT_CURVE_SQL),
    ("model_quality_report", quality.model_quality_report, quality.MODEL_QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, name, job, sql):
    assert_same(job(spark, odd), odd, sql)


SCORES = [(0.9, 1), (0.9, 1), (0.9, 0), (0.5, 1), (0.5, 0), (0.1, 0), (0.1, 0), (0.1, 0)]


def _scored(spark, rows):
    return spark.createDataFrame([("m", "training", s, l) for s, l in rows],
                                 "model_id string, split string, score double, label int")


def test_auc_with_ties(spark):
    auc = metrics.roc_auc(_scored(spark, SCORES), ["model_id", "split"]).first()["auc"]
    assert auc == pytest.approx(5 / 6)


def test_auc_is_rank_invariant(spark):
    squashed = [(s ** 3 + 7, l) for s, l in SCORES]
    a = metrics.roc_auc(_scored(spark, SCORES), ["model_id"]).first()["auc"]
    b = metrics.roc_auc(_scored(spark, squashed), ["model_id"]).first()["auc"]
    assert a == pytest.approx(b)


def test_lift_points(spark):
    pts = sorted((r["point"], r["x"], r["y"])
                 for r in metrics.lift_points(_scored(spark, SCORES), ["model_id", "split"]).collect())
    assert pts[0] == (0, 0.0, 0.0)
    assert [p[1] for p in pts[1:]] == pytest.approx([37.5, 62.5, 100.0])
    assert [p[2] for p in pts[1:]] == pytest.approx([16 / 9, 1.6, 1.0])


def test_missing_class_gives_null_auc(spark):
    auc = metrics.roc_auc(_scored(spark, [(0.3, 0), (0.4, 0)]), ["model_id"]).first()["auc"]
    assert auc is None
