"""Spans found, compared and replaced by SQL functions against plain Python, and the time that long texts take."""

import collections
import hashlib
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import private_data, secrets, spans

TEXTS = [None, "", "é", "token=abcdefgh1, PASSWD : 'x' api_key=\"Zz9/+=-_.\" secret = short", "a@b a@b.c@d.e x..y@z.co.uk @q.r 😀n@m.io",
         "AKIA" + "A1" * 8 + " AKIASHORT xAKIA" + "Z" * 20, "0f" * 16 + "g" + "0f" * 15 + " " + "ab12" * 20,
         "1.2.3.4.5.6.7.8 999.1.1.1 10.0.0.255, 1.2.3", "4111-1111 1111 1111 4111 1111 1111 1112 5 55", "+1 (202) 555-0100 +12 +49 30 1234567 8 ++1"]  # made up


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1])) % 10 == 0


def digits(value):
    return re.sub("[^0-9]", "", value)


SECRETS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 8),
    "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
    "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 32),
}
PRIVATE = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m[0])) <= 15),
}


@pytest.mark.parametrize("find, kinds, rules", [(secrets.find_secrets, secrets.KINDS, SECRETS), (private_data.find_private_data, private_data.KINDS, PRIVATE)])
def test_patterns_find_what_python_finds(spark, find, kinds, rules):
    rng = np.random.default_rng(4)
    parts = [p for t in TEXTS if t for p in re.findall(r"\S+|\s", t)]
    texts = TEXTS + ["".join(rng.choice(parts, 30)) for _ in range(60)]
    rows = [(i, t, "own", i) for i, t in enumerate(texts)]
    rows += [rows[3], (None, TEXTS[4], None, 0)]
    got = find(spark.createDataFrame(rows, "doc_id long, text string, spans string, found int")).collect()
    expected = collections.Counter(
        (i, tuple(sorted((kind, m.start(), m.end()) for kind, (pattern, valid) in rules.items() for m in re.finditer(pattern, t or "") if valid(m))))
        for i, t, *_ in rows)
    assert collections.Counter((r["doc_id"], tuple(sorted((kinds[s["kind"]], s["start"], s["end"]) for s in r["spans"] if kinds[s["kind"]] in rules)))
                               for r in got) == expected


def test_spans_apart_and_replaced(spark):
    rng = np.random.default_rng(5)
    kind = "array<struct<kind: int, start: int, end: int>>"
    made = lambda n: [(int(k), int(a), int(a + l)) for k, a, l in zip(rng.integers(0, 2, n), rng.integers(0, 900, n), rng.integers(1, 9, n))]
    text = "".join(rng.choice(list("abcé😀"), 1000))
    rows = [(i, made(a), made(b)) for i, (a, b) in enumerate([(0, 0), (5, 0), (0, 5), (30, 30), (250, 120), (101, 100)])]
    got = spark.createDataFrame(rows, f"id int, a {kind}, b {kind}").select(
        "id", spans.apart(F.col("a"), F.col("b")).alias("free"),
        spans.replaced(F.lit(text), F.col("a"), F.array(F.lit("<0>"), F.lit(""))).alias("out")).collect()
    for (_, a, b), r in zip(rows, sorted(got, key=lambda r: r["id"])):
        assert sorted(map(tuple, r["free"])) == sorted((s, e) for _, s, e in a if not any(s < y and x < e for _, x, y in b))
        at, out = 0, ""
        for s, e, k in sorted((s, e, k) for k, s, e in a):
            out += text[at:s] + (["<0>", ""][k] if s >= at else "")
            at = max(at, e)
        assert r["out"] == out + text[at:]


@pytest.mark.parametrize("text", ["a" * 1_000_000, "7" * 1_000_000, ", ".join(map(str, range(100_000))), "Zm9vYmFy9" * 100_000,
                                  " ".join(hashlib.md5(str(i).encode()).hexdigest() for i in range(5000))],
                         ids=["letters", "digits", "numbers", "key", "hashes"])
def test_long_texts_take_seconds(spark, text):
    table = spark.createDataFrame([(1, text)], "doc_id long, text string")
    start = time.monotonic()
    assert secrets.find_secrets(table).count() == private_data.find_private_data(table).count() == 1
    assert time.monotonic() - start < 90


def test_long_texts_that_name_an_entity_take_seconds(spark):
    """Each text of 10,000 different words is one context; the word that only these texts share is found in all of them."""
    letters = str.maketrans("0123456789", "abcdefghij")
    texts = [" ".join(f"{'xyzw'[d]}{i:05d}".translate(letters) for i in range(10_000)) + " quokka ann@example.org" for d in range(4)]  # made up
    rows = list(enumerate(texts + ["nothing of note"] * 40))
    start = time.monotonic()
    got = private_data.find_private_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert time.monotonic() - start < 60
    word = private_data.KINDS.index("term")
    assert {r["doc_id"]: [tuple(s) for s in r["spans"] if s["kind"] == word] for r in got} == {
        i: [(word, t.index("quokka"), t.index("quokka") + 6)] if i < 4 else [] for i, t in rows}
