"""Token alignment against a plain Python statement that encodes whole texts and compares every pair of tokens."""

import collections
import hashlib
import os

import numpy as np
import pytest

from eventide.llm import alignment

TEXTS = ["Hello world, hello  worlds!\n\nNew line. \t tab", "naïve café 日本語 😀😀 ﬁne", "", None, " ", "   lead and trail  ", "a",
         "<|endoftext|> and </s> <0x41> are text here", "x y 　 z  q", "It's 12345 o'clock -- isn't it?", "é Å",
         "don't\r\nstop\x00\x01\x02 .", "Ünïcödé STRASSE ß ſ", "hello world " * 300, "▁odd ▁ piece", "0123 " + "q" * 5000]


def expected(folder, rows):
    pair = alignment.TokenPair(folder)
    raw_a, raw_b = pair.bytes_a.to_pylist(), pair.bytes_b.to_pylist()
    docs = []
    for _, text in rows:
        whole = b" " + (text or "").encode()
        a, b = pair.a.encode(" " + (text or ""), add_special_tokens=False).ids, pair.b.encode(text or "")
        if not text or b"".join(raw_a[i] for i in a) != whole or b"".join(raw_b[i] for i in b) != whole:
            docs.append(([], [], [], []))
            continue
        ends_a, ends_b = np.cumsum([len(raw_a[i]) for i in a]).tolist(), np.cumsum([len(raw_b[i]) for i in b]).tolist()
        links, j = [], 0
        for i, (start, end) in enumerate(zip([0, *ends_a], ends_a)):
            while ends_b[j] <= start:
                j += 1
            k = j
            while k < len(b) and ([0, *ends_b])[k] < end:
                links.append((a[i], b[k]))
                k += 1
        groups, done_a, done_b = [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            x, y = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append(",".join(map(str, a[done_a:x])) + "|" + ",".join(map(str, b[done_b:y])))
            done_a, done_b = x, y
        docs.append((a, b, groups, links))
    n = collections.Counter(link for *_, links in docs for link in set(links))
    best = collections.defaultdict(int)
    for (x, _), count in n.items():
        best[x] = max(best[x], count)
    return sorted(((d, len(a), len(b), len(g), len(li), sum(n[x] == best[x[0]] for x in li), sum(n[x] for x in li),
                    hashlib.sha256(";".join(g).encode()).hexdigest() if a else "")
                   for (d, _), (a, b, g, li) in zip(rows, docs)), key=repr), n


@pytest.mark.parametrize("looked_up", [alignment.LOOKED_UP, 0])
def test_alignment(spark, monkeypatch, looked_up):
    monkeypatch.setattr(alignment, "LOOKED_UP", looked_up)
    rows = [*enumerate(TEXTS), (3, "repeated id"), (None, "Hello world"), (1, TEXTS[1])]
    wanted, counts = expected(os.environ["TOKENIZER_DIR"], rows)
    docs, links = alignment.align(spark.createDataFrame([(*r, "own") for r in rows], "doc_id long, text string, codes string").repartition(3))
    assert sorted(map(tuple, docs.collect()), key=repr) == wanted
    assert {(r["a"], r["b"]): r["n"] for r in links.collect()} == counts


def test_empty_table(spark):
    docs, links = alignment.align(spark.createDataFrame([], "doc_id long, text string"))
    assert docs.count() == 0 and links.count() == 0
