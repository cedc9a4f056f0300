"""Judge URLs: fixed rules first, gradient-boosted trees on lexical features for the rest.

The URLs that a rule judges are the labelled examples from which the trees learn. The features describe the URL's
text alone: its length, depth, share of digits, character entropy, parameters, host labels, and how often labelled
URLs of the same domain suffix were blocked.

A null URL, or one without ``://``, has an empty host and path, meets no rule and is judged by the trees.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import cut_lineage, read_table

#: Labelled URLs to learn from, chosen by a hash of the URL.
TRAINING_URLS = 20_000
FEATURES = ("length", "depth", "digits", "entropy", "parameters", "host_labels", "longest_label", "hyphens",
            "suffix_blocked", "suffix_seen")


@dataclass(frozen=True)
class Rule:
    """``verdict`` for ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    def fits(self) -> Column:
        host = F.col("host")
        return ((host == self.host) | host.endswith("." + self.host)) & F.col("path").startswith(self.path)


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL."""
    pattern = r"^(?s:.*?)://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, g), F.lit("")) for g in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def judged_by_rules(urls: DataFrame, rules=RULES) -> DataFrame:
    """Add ``rule`` and ``rule_verdict`` of the longest rule that fits ``host`` and ``path``; null where none does."""
    name = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host))):  # a later one goes before
        name = F.when(rule.fits(), rule.host + rule.path).otherwise(name)
        verdict = F.when(rule.fits(), rule.verdict).otherwise(verdict)
    return urls.withColumn("rule", name).withColumn("rule_verdict", verdict)


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("double")


def lexical_features(urls: DataFrame) -> DataFrame:
    """Add the features that a URL's own text gives, and ``suffix``, the last label of its host."""
    url = F.coalesce(F.col("url"), F.lit(""))
    size = F.greatest(F.length(url), F.lit(1)).cast("double")
    labels = F.split("host", r"\.")
    symbols = F.array_distinct(F.split(url, ""))
    share = lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / size
    bits = F.aggregate(F.filter(symbols, lambda c: c != ""), F.lit(0.0),
                       lambda total, c: total - share(c) * F.log2(share(c)))
    return urls.withColumns({
        "length": F.length(url).cast("double"), "depth": _count(F.col("path"), "/[^/]"),
        "digits": _count(url, "[0-9]") / size, "entropy": bits, "parameters": _count(url, "[?&][^=&#]+="),
        "host_labels": F.size(labels).cast("double"),
        "longest_label": F.array_max(F.transform(labels, F.length)).cast("double"),
        "hyphens": _count(F.col("host"), "-"), "suffix": F.element_at(labels, -1)})


def judge_urls(pages: DataFrame, rules=RULES, training_urls: int = TRAINING_URLS) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of each row of ``pages`` (``page_id``, ``url``).

    If the rules give no example, or examples of one verdict only, the rest is judged alike: that verdict, else allow.
    """
    host, path = url_parts(F.col("url"))
    urls = judged_by_rules(pages.select("page_id", "url", host.alias("host"), path.alias("path")), rules)
    urls = cut_lineage(lexical_features(urls))
    labelled = urls.where(F.col("rule").isNotNull())
    blocked = (F.col("rule_verdict") == "block").cast("double")
    suffixes = labelled.groupBy("suffix").agg(F.sum(blocked).alias("bad"), F.count("*").alias("n"))
    verdicts = {r[0] for r in labelled.select("rule_verdict").distinct().collect()}  # two at most
    if len(verdicts) < 2:
        judged = urls.withColumn("guess", F.lit(next(iter(verdicts), "allow")))
    else:
        known = (urls.join(suffixes, "suffix", "left")
                 .withColumn("suffix_seen", F.log1p(F.coalesce("n", F.lit(0))))
                 .withColumn("suffix_blocked", (F.coalesce("bad", F.lit(0.0)) + 1) / (F.coalesce("n", F.lit(0)) + 2)))
        vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(known)
        sample = (vectors.where(F.col("rule").isNotNull()).select("url", "features", blocked.alias("blocked"))
                  .orderBy(F.xxhash64("url"), "url").limit(training_urls))
        trees = GBTClassifier(labelCol="blocked", featuresCol="features", predictionCol="guessed", maxIter=15, maxDepth=4, seed=7)
        judged = (trees.fit(cut_lineage(sample.select("features", "blocked"))).transform(vectors)
                  .withColumn("guess", F.when(F.col("guessed") == 1, "block").otherwise("allow")))
    return judged.select("page_id", "host", "path", "rule", F.coalesce("rule_verdict", "guess").alias("verdict"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's URL."""
    return judge_urls(read_table(spark, data_dir, "pages"))
