"""Toxic spans: the chain's probabilities against all taggings, where spans lie, and which labels are learned from."""

import itertools
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventide.llm import toxicity

BAD = ["nastyword", "vileterm", "cruelname"]  # made up


def plain(rng, n):
    return " ".join("".join(rng.choice(list("abcdefgh"), 4)) for _ in range(n))


@pytest.fixture(scope="module")
def model():
    rng = np.random.default_rng(4)
    texts = [plain(rng, 40) + (f" {BAD[i % 3]} you {BAD[(i + 1) % 3]}" if i % 4 == 0 else "") for i in range(400)]
    return toxicity.fit(pa.array(texts), np.array([i % 4 == 0 for i in range(400)], int))


@pytest.mark.parametrize("trans", [[[0.3, -1.0], [0.2, 1.5]], [[0.0, 2.0], [1.0, -3.0]]])
def test_probabilities_equal_those_over_all_taggings(trans):
    trans, rng = np.array(trans), np.random.default_rng(1)
    n_words = np.array([0, 3, 1, 0, 6, 2, 0])
    emission = rng.normal(size=n_words.sum())
    expected, expected_both = [], []
    for own in np.split(emission, np.cumsum(n_words)[:-1]):
        if len(own):
            tags = np.array(list(itertools.product((0, 1), repeat=len(own))))
            weight = np.exp(tags @ own + trans[tags[:, :-1], tags[:, 1:]].sum(axis=1))
            expected += (weight @ tags / weight.sum()).tolist()
            expected_both += [0.0, *(weight @ (tags[:, :-1] * tags[:, 1:]) / weight.sum())]
    p, both = toxicity.marginals(emission, n_words, trans)
    assert np.allclose(p, expected) and np.allclose(both, expected_both)


def test_a_long_text_is_one_chain():
    emission = np.zeros(3000)
    emission[0] = 20.0
    sticky = np.array([[9.0, 0.0], [0.0, 9.0]])  # tags hardly ever change, so the first word decides on later ones
    p, _ = toxicity.marginals(emission, np.array([1000, 2000]), sticky)
    stay = 1 / (1 + np.exp(-9.0))
    assert np.allclose(p[:1000], 0.5 + 0.5 * (2 * stay - 1) ** np.arange(1000), atol=1e-6)
    assert np.allclose(p[1000:], 0.5)


def test_a_word_weighs_what_its_features_weigh(model):
    words = ["a", "abc", "abcd", "É😀é", "İstanbul", *BAD, BAD[0][:5], "x" + BAD[1]]
    expected = []
    for w in words:
        features = ["=" + w, *("<" + w[:k] for k in (3, 4, 5, 6) if len(w) > k), ">" + w[-3:]]
        expected.append(model.bias + sum(model.weights.get(f, 0.0) for f in features))
    assert len(set(expected)) > 3 and np.allclose(model.emissions(pa.array(words, pa.large_string())), expected)


def test_scoring_remembers_no_words(model):
    """Memory is that of one slice of texts, however many different words came before."""
    def rows(k):
        return pa.RecordBatch.from_pydict({"text": pa.array([" ".join(f"w{k}x{i}" for i in range(10_000))])})

    class Table:
        schema = "text string"

        def mapInArrow(self, f, schema):
            return f

    kept = toxicity.without_toxic(Table(), model)

    def most(n):
        tracemalloc.start()
        assert sum(1 for _ in kept(rows(k) for k in range(n))) == n
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return peak

    most(1)
    assert most(12) < 1.5 * most(1)


def test_spans_are_the_tagged_words(spark, model):
    texts = ["", None, f"É😀, {BAD[0]}! you-{BAD[1].upper()}", "abc " * 5000 + BAD[2] + " you " + BAD[0], "İİ ǅ _ " + BAD[1]]
    rows = spark.createDataFrame([*enumerate(texts), (2, texts[2])], "doc_id long, text string").withColumn("score", F.lit("own"))
    found = toxicity.score_documents(rows, model).collect()
    assert len(found) == 6
    for r in found:
        text = texts[r["doc_id"]] or ""
        assert {text[a:b].lower() for a, b in r["spans"]} <= {*BAD, "you"} and len(r["spans"]) == len({a for a, _ in r["spans"]})
        assert sum(text[a:b].lower() in BAD for a, b in r["spans"]) == sum(text.lower().count(w) for w in BAD)
    assert toxicity.word_spans("one two one", [2]) == [[8, 11]]


def test_held_out_labels_are_never_learned(spark):
    rng = np.random.default_rng(6)
    out = [zlib.crc32(str(i).encode()) % 5 == 0 for i in range(400)]
    # Toxic texts of the two parts use different words.
    texts = [plain(rng, 20) + (f" {BAD[0 if out[i] else 1]}" if i % 3 == 0 else "") for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    marked = docs.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("out")).orderBy("doc_id").collect()
    assert [r["out"] for r in marked] == out
    weights = toxicity.train(docs, labels).weights
    assert "=" + BAD[1] in weights and "=" + BAD[0] not in weights


def test_empty_tables(spark, model):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert toxicity.score_documents(none, model).count() == 0
    untaught = toxicity.train(none, none.select("doc_id", F.lit(1).alias("toxic")))
    assert 0 <= toxicity.score_documents(spark.createDataFrame([(1, None)], none.schema), untaught).first()["score"] <= 1
