"""Language identification: the network's slopes, its accuracy on held-out documents, and odd texts."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import language


def test_slopes_match_small_changes():
    rng = np.random.default_rng(1)
    p = {k: v.astype(float) for k, v in language.new_weights(3, rng).items()}
    x, live, order = language.as_matrix([b" tree", b"a", b" \xc3\xa9t\xc3\xa9s", b"zz"])
    wanted = np.array([0, 2, 1, 1])[order]
    _, slopes = language.slopes(x, live, wanted, p)
    for name, values in p.items():
        flat = slopes[name].ravel()
        for i in np.argsort(-np.abs(flat))[:3]:
            loss = []
            for step in (0.01, -0.01):
                moved = values.ravel().copy()
                moved[i] += step
                loss.append(language.slopes(x, live, wanted, p | {name: moved.reshape(values.shape)})[0])
            assert flat[i] == pytest.approx((loss[0] - loss[1]) / 0.02, rel=0.05, abs=1e-4), name


def test_words_hold_every_byte():
    texts = ["Ab c, d", None, "", "é" * 50, " x\n\ny "]
    words, n = language.sequences(language.pa.array(texts))
    joined = iter(words.to_pylist())
    assert [b"".join(next(joined) for _ in range(k)) for k in n] == [(t or "").lower().encode() for t in texts]
    assert max(map(len, words.to_pylist())) == language.LONGEST


def test_accuracy_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    got = language.document_languages(spark, sf001).join(docs.select("doc_id", "lang"), "doc_id").where("held_out and lang is not null")
    right, n = got.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 200 and right >= 0.97 * n


def test_odd_texts(spark):
    rows = [(i, t, lang, 1.0) for i, (t, lang) in enumerate([
        ("the tree and the house", "en"), ("der Baum und das Haus", "de"), ("the tree and the house", "en"), (None, "en"), ("", "de"),
        ("123 !?", None), ("der Baum " * 20_000, None), ("thethe" * 9000, None)])]
    docs = spark.createDataFrame([*rows, (None, "the house", None, 1.0)], "doc_id long, text string, lang string, score double")
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language.predict_language(docs, language.train(docs)).collect()}
    assert [got[i][0] for i in (0, 1, 2, 3, 4, 5, 6, None)] == ["en", "de", "en", "und", "und", "und", "de", "en"]
    assert all(0 <= s <= 1 for _, s in got.values()) and got[3][1] == 0


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "the tree", None)], "doc_id long, text string, lang string")
    assert [tuple(r) for r in language.predict_language(docs, language.train(docs)).collect()] == [(1, "und", 0.0)]
    assert language.predict_language(docs.limit(0), language.train(docs.limit(0))).count() == 0
