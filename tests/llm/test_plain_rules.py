"""Source mixes, benchmark overlap and URL verdicts against plain Python statements of their rules, in every column."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import contamination, mixing, urls


def words(rng, n, kinds=30):
    return " ".join(f"w{i}" for i in rng.integers(0, kinds, n))


def expected_targets(sizes):
    """Words per source: shares by weight 1, 2, 3, at most three times a source; the rest is shared again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight, target, left = {s: i % 3 + 1 for i, s in enumerate(order)}, {}, float(sum(sizes.values()))
    while True:
        open_ = [s for s in order if s not in target]
        level = left / max(sum(weight[s] for s in open_), 1)
        over = [s for s in open_ if weight[s] * level > 3 * sizes[s]]
        if not over:
            return target | {s: weight[s] * level for s in open_}
        for s in over:
            target[s] = 3.0 * sizes[s]
            left -= target[s]


def test_source_mix(spark):
    rng = np.random.default_rng(2)
    share = {"b": 500, "a": 300, "Z": 40, "é": 7, "": 60, None: 90, "empty": 3}
    rows = [(s, None if s == "empty" else words(rng, int(rng.integers(0, 60)))) for s, n in share.items() for _ in range(n)]
    rows = [(i, s, t, "own") for i, (s, t) in enumerate(rows)]
    rows += [rows[0], (None, "b", "x\u00a0y\x0bz", "own"), (5000, "a", "long " * 20_000, "own")]
    size = {(r[0], r[1]): len(re.findall(r"[^\x20\x09-\x0D]+", r[2] or "")) for r in rows}
    total = {s: sum(len(re.findall(r"[^\x20\x09-\x0D]+", r[2] or "")) for r in rows if r[1] == s) for s in share}
    target = expected_targets(total)
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, target string")
    mixed = mixing.mix_sources(docs).join(docs.select("doc_id", "source").distinct(), "doc_id", "left").collect()
    taken = dict.fromkeys(share, 0)
    assert len(mixed) == len(rows)
    for r in mixed:
        source = r["source"] if r["doc_id"] is not None else "b"
        assert r["size"] == size[r["doc_id"], source] and r["source_size"] == total[source]
        assert r["target"] == pytest.approx(target[source]) and 0 <= r["copies"] <= 3
        taken[source] += r["copies"] * r["size"]
    longest = {s: max(v for (_, o), v in size.items() if o == s) for s in share}
    assert all(abs(taken[s] - target[s]) <= longest[s] for s in share)


def test_benchmark_overlap(spark):
    rng = np.random.default_rng(5)
    items = [(f"i{k}", words(rng, n, 400)) for k, n in enumerate([40, 13, 12, 3, 1, 60, 0])]
    items += [("null", None), ("i1", items[1][1]), (None, words(rng, 20, 400)), (10, "Ünï-Code 😀 x")]
    items = [(None if i is None else str(i), t) for i, t in items]
    texts = [None, "", "?!", words(rng, 5000, 400), items[0][1].upper(), items[1][1] + " " + items[1][1]]
    for _ in range(60):
        cut = (items[rng.integers(0, 6)][1]).split()
        at = rng.integers(0, max(len(cut) - 13, 0) + 1)
        texts.append(" ".join([words(rng, rng.integers(0, 300), 400), *cut[at:at + rng.integers(5, 30)], words(rng, 9, 400)]))
    texts += [texts[7], "é ünï;code,😀 X é"]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for i, t in items:
        w = split(t)
        for a in range(max(len(w) - 12, 1) if w else 0):
            windows.setdefault(tuple(w[a:a + 13]), set()).add(i)
    lengths = {len(w) for w in windows}
    expected = []
    for d, t in enumerate(texts):
        w, hit, found = split(t), set(), set()
        for n in lengths:
            for a in range(len(w) - n + 1):
                if tuple(w[a:a + n]) in windows:
                    hit |= set(range(a, a + n))
                    found |= windows[tuple(w[a:a + n])]
        expected.append((d, len(w), len(hit), sorted(found - {None}), bool(hit) and 20 * len(hit) >= len(w)))
    docs = spark.createDataFrame([(d, t, "own") for d, t in enumerate(texts)], "doc_id long, text string, n_hit string")
    found = contamination.find_benchmark(docs, spark.createDataFrame(items, "item_id string, text string"))
    got = found.select("doc_id", "n_words", "n_hit", "items", contamination.contaminated()).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == expected
    assert {e[4] for e in expected} == {True, False}


def test_url_verdicts(spark):
    rng = np.random.default_rng(9)
    pick = lambda *of: of[rng.integers(0, len(of))]
    made = [pick("http://", "https://", "", "x://y://") + pick("", "www.", "a.b.", "WWW.", "not") + pick("example.com", "shop.net", "net", "site.org", "Com")
            + pick("", "/", "/en/", "/es/", "/fr/p", "/EN/") + pick("", "1?a=/es/", "#x://", "é😀\n") for _ in range(400)]
    made += [None, "", "://", "http://" + "long." * 20_000 + "org/es/", made[0]]
    rules = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/"), ("block", "net", "/fr/")]
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(made)], "page_id long, url string, suffix string")
    got = urls.judge_urls(pages).orderBy("page_id").collect()
    assert len(got) == len(made)
    for r, url in zip(got, made):
        rest = (url or "").partition("://")[2]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fit = [x for x in rules if (host == x[1] or host.endswith("." + x[1])) and path.startswith(x[2])]
        best = max(fit, key=lambda x: len(x[1] + x[2]), default=None)
        assert (r["host"], r["path"], r["rule"]) == (host, path, best and best[1] + best[2])
        assert r["verdict"] == best[0] if best else r["verdict"] in ("allow", "block")
    assert urls.judge_urls(pages.limit(0)).count() == 0


def test_urls_without_a_rule_follow_what_the_rules_judged(spark):
    made = [f"http://s{i}.net/es/{'9' * 40}?a=1&b=2" if i % 2 else f"http://s{i}.com/p" for i in range(300)]
    asked = [f"http://t.org/x/{'9' * 40}?a=1&b=2", "http://t.org/p"]
    pages = spark.createDataFrame(list(enumerate(made + asked)), "page_id long, url string")
    got = urls.judge_urls(pages).where(F.col("page_id") >= 300).orderBy("page_id").collect()
    assert [(r["rule"], r["verdict"]) for r in got] == [(None, "block"), (None, "allow")]
