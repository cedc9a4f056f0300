"""Find secrets in texts: assignments, access keys and hex digests by pattern, other keys by tests of randomness.

A candidate is a run of 20 or more key characters with letters and digits, and ``=`` only as padding at its end. Its encoding (hex, base 32, base 62 or
base 64) is inferred from its characters, and three tests ask whether it could be random in that encoding: chi-squared
uniformity of its characters, runs above and below the middle of the alphabet, and correlation of neighbours. Their
p-values are combined. Candidates whose randomness is rejected are ordinary text; since short ones are hard to reject
and there are many of them, rejections are controlled for false discoveries within each band of lengths, over the whole
corpus. The others are reported as ``random``.

All work is done with SQL functions. A null text is treated as an empty one; positions are code points, ends exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import documents
from eventide.llm.spans import apart, let, matches
from eventide.session import cut_lineage

ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = "AKIA[A-Z0-9]+"
HEX = "[0-9a-f]{32,}+"
CANDIDATE = "[A-Za-z0-9+/_-]{20,}+=*+"
KINDS = ("assign", "access", "hex", "random")

#: Encodings, narrowest first: the characters that a key in it may have, and its alphabet in order.
_UPPER, _LOWER, _DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
ENCODINGS = (
    ("^[0-9a-f]+$", _DIGITS + "abcdef"),
    ("^[0-9A-F]+$", _DIGITS + "ABCDEF"),
    ("^[A-Z2-7]+=*$", _UPPER + "234567"),
    ("^[A-Za-z0-9]+$", _UPPER + _LOWER + _DIGITS),
    ("^[A-Za-z0-9+/]+=*$", _UPPER + _LOWER + _DIGITS + "+/"),
    ("^[A-Za-z0-9_-]+=*$", _UPPER + _LOWER + _DIGITS + "-_"),
)
#: Lower ends of the length bands.
BANDS = (20, 24, 32, 48, 64, 128)
FALSE_DISCOVERIES = 0.05
_P_STEPS = 20


def _upper_tail(z: Column) -> Column:
    """P(Z > z) for a standard normal Z, to about 0.0002."""
    z = F.least(F.greatest(z, F.lit(-8.0)), F.lit(8.0))
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def randomness(key: Column) -> Column:
    """Combined p-value of the three tests; null if ``key`` fits no encoding or lacks letters or digits."""
    key = F.rtrim(key, F.lit("="))
    alphabet = F.coalesce(*[F.when(key.rlike(fits), F.lit(chars)) for fits, chars in ENCODINGS])
    total = lambda items, f: F.aggregate(items, F.lit(0.0), lambda s, i: s + f(i))

    def moments(x: Column) -> Column:
        return F.struct(*[x[c].alias(c) for c in ("v", "size", "kinds")], F.size(x["v"]).cast("double").alias("n"),
                        (total(x["v"], lambda a: a) / F.size(x["v"])).alias("mean"),
                        total(x["v"], lambda a: (a >= x["size"] / 2).cast("double")).alias("high"))

    def tests(x: Column) -> Column:
        v, size, n, mean, high = (x[c] for c in ("v", "size", "n", "mean", "high"))
        chi = total(x["kinds"], lambda c: c * c) * size / n - n
        uniform = _upper_tail((chi - (size - 1)) / F.sqrt(2 * (size - 1) * (1 - 1 / n)))
        pairs = F.arrays_zip(F.slice(v, F.lit(1), F.size(v) - 1).alias("a"), F.slice(v, F.lit(2), F.size(v) - 1).alias("b"))
        runs = 1 + total(pairs, lambda p: ((p["a"] >= size / 2) != (p["b"] >= size / 2)).cast("double"))
        due = 2 * high * (n - high) / n
        runs_z = F.coalesce(F.try_divide(runs - 1 - due, F.sqrt(F.abs(due * (due - 1) / (n - 1)))), F.lit(8.0))
        spread = total(v, lambda a: (a - mean) * (a - mean))
        serial = F.coalesce(F.try_divide(total(pairs, lambda p: (p["a"] - mean) * (p["b"] - mean)), spread), F.lit(1.0))
        both = lambda z: F.least(2 * _upper_tail(F.abs(z)), F.lit(1.0))
        half = -(F.log(uniform) + F.log(both(runs_z)) + F.log(both(serial * F.sqrt(n))))
        return let(half, lambda half: F.exp(-half) * (1 + half + half * half / 2))

    mixed = key.rlike("[0-9]") & key.rlike("[A-Za-z]") & (F.length(key) >= BANDS[0])

    def symbols(x: Column) -> Column:
        chars = F.filter(F.split(x["key"], ""), lambda c: c != "")
        count = lambda c: (F.length(x["key"]) - F.length(F.replace(x["key"], c, F.lit("")))).cast("double")
        return F.struct(F.transform(chars, lambda c: F.position(c, x["alphabet"]) - 1.0).alias("v"),
                        F.length(x["alphabet"]).cast("double").alias("size"), F.transform(F.array_distinct(chars), count).alias("kinds"))

    inputs = F.struct(key.alias("key"), alphabet.alias("alphabet"))
    return F.when(mixed & alphabet.isNotNull(), let(let(let(inputs, symbols), moments), tests))


def _band(length: Column) -> Column:
    return sum(((length >= low).cast("int") for low in BANDS[1:]), F.lit(0))


def rejection_levels(found: DataFrame) -> list[float]:
    """For each band, the largest -log p step at which randomness counts as rejected (Benjamini-Hochberg).

    Counts candidates by band and step of -log p; there are a few hundred such counts at any size of the corpus.
    """
    counts = (found.select(F.explode("candidates").alias("c")).where(F.col("c.p").isNotNull())
              .groupBy(_band(F.col("c.end") - F.col("c.start")).alias("band"), F.col("c.step").alias("step"))
              .agg(F.count("*").alias("n")).collect())
    levels = []
    for band in range(len(BANDS)):
        steps = sorted(((r["step"], r["n"]) for r in counts if r["band"] == band), reverse=True)
        total, seen, level = sum(n for _, n in steps), 0, float("inf")
        for step, n in steps:
            seen += n
            if 2.718281828459045 ** (-step / _P_STEPS) <= FALSE_DISCOVERIES * seen / total:
                level = float(step)
        levels.append(level)
    return levels


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (``start``, ``kind``, ``end``; ``kind`` indexes :data:`KINDS`) in order of start and kind."""
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.select("doc_id", matches(text, ASSIGN, 1).alias("assign"), matches(text, ACCESS).alias("access"),
                        matches(text, HEX, run="[0-9a-f]").alias("hex"),
                        matches(text, CANDIDATE, run="[A-Za-z0-9+/_-]").alias("candidates"))

    def spans(column: str, kind: int, least: int) -> Column:
        kept = F.filter(column, lambda m: F.length(m["value"]) >= least)
        return F.transform(kept, lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end")))

    def tested(m: Column) -> Column:
        return let(randomness(m["value"]), lambda p: F.struct(
            m["start"].alias("start"), m["end"].alias("end"), p.alias("p"),
            F.floor(-F.log(F.greatest(p, F.lit(1e-12))) * _P_STEPS).alias("step")))

    found = cut_lineage(found.select(
        "doc_id", F.concat(spans("assign", 0, 8), spans("access", 1, 16), spans("hex", 2, 32)).alias("base"),
        F.transform("candidates", tested).alias("candidates")))
    levels = F.array(*[F.lit(x) for x in rejection_levels(found)])
    likely = F.filter("candidates", lambda c: c["p"].isNotNull() & (c["step"] < F.element_at(levels, _band(c["end"] - c["start"]) + 1)))
    random = F.transform(apart(likely, F.col("base")), lambda c: F.struct(c["start"].alias("start"), F.lit(3).alias("kind"), c["end"].alias("end")))
    return found.select("doc_id", F.array_sort(F.concat("base", random)).alias("spans"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts and a checksum of those found by pattern, and all spans."""
    names = F.array(*[F.lit(k) for k in KINDS])
    joined = lambda items: F.array_join(F.transform(items, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return find_secrets(documents(spark, data_dir)).select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(joined(F.filter("spans", lambda s: s["kind"] < 3)), 256).alias("base_sha256"), joined("spans").alias("spans"))
