"""Ranked search against a plain Python statement of its rule."""

import collections
import math
import re

import numpy as np
import pytest

from eventide.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(docs, queries, found):
    bags = [(d, collections.Counter(terms(t))) for d, t in docs]
    bags = [(d, b) for d, b in bags if b]
    n_docs, total = len(bags), sum(sum(b.values()) for _, b in bags)
    held = collections.Counter(t for _, b in bags for t in b)
    out = []
    for item in sorted({i for i, _ in queries}):
        wanted = {t for i, text in queries if i == item for t in terms(text)}
        scored = []
        for d, b in bags:
            m = 50 + 50 * sum(b.values()) * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10 ** 9 * b[t] // (1000 * b[t] + 20 * m))
                        for t in wanted if t in b)
            if score > 0:
                scored.append((-score, d))
        out += [(item, rank, d, -s) for rank, (s, d) in enumerate(sorted(scored)[:found], start=1)]
    return out


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(11)
    words = ["Tree", "éclair", "x1", "under_score", "the", "The", "naïve", "B-52", "日本", "stone", "river", "Ω"]
    docs = [(i, " ".join(rng.choice(words, rng.integers(1, 40)))) for i in range(150)]
    docs += [(200 + i, "the river, the stone") for i in range(30)] + [(300, None), (301, ""), (302, " .,-_ "), (303, "tree " * 30_000)]
    queries = [(0, "the RIVER stone"), (0, "Tree"), (1, "日本 b"), (2, None), (3, ""), (4, "never seen"), (5, "score under x1 Ω")]
    return docs, queries


def run(spark, docs, queries, found):
    got = search.search(spark.createDataFrame([(d, t, "own") for d, t in docs], "doc_id long, text string, terms string").repartition(5),
                        spark.createDataFrame([(*q, 1) for q in queries], "item_id long, text string, rank int"), found=found)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    return sorted(tuple(r) for r in got.collect())


@pytest.mark.parametrize("found", [3, 50])
def test_best_documents(spark, rows, found):
    assert run(spark, *rows, found) == expected(*rows, found)


def test_blocks_of_queries_give_the_same_result(spark, rows, monkeypatch):
    monkeypatch.setattr(search, "PASS_PAIRS", 5)
    assert run(spark, *rows, 10) == expected(*rows, 10)


def test_empty_tables(spark, rows):
    assert run(spark, [], rows[1], 5) == [] and run(spark, rows[0], [], 5) == []
