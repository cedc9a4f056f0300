"""Find personal data, and words that give it away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by pattern. Each different value found is a
protected entity. A word reveals the entity when seeing the word tells most of what naming the entity would: the two
occur in the same documents so often, over the whole corpus, that their pointwise mutual information reaches
``DISCLOSURE`` of the entity's own information content. Such words are reported as ``term`` wherever they stand, also in
documents that don't name the entity, and :func:`sanitise` removes them; values found by pattern are generalised to
their kind.

A null text is treated as an empty one; positions are code points, ends exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import documents, with_size
from eventide.llm.spans import apart, matches, replaced
from eventide.session import cut_lineage

EMAIL = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?=[0-9](?:[\x20-]?[0-9]){15})[0-9]++(?:[\x20-][0-9]++)*+"  # skips shorter numbers
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
WORD = r"\p{L}{4,}+"
#: Characters that a match begins with as many of as there are.
RUNS = (r"[A-Za-z0-9._%+-]", "[0-9]", "[0-9]", None)
#: Characters that every match holds.
SIGNS = ("@", ".", "", "+")
KINDS = ("email", "ip", "card", "phone", "term")

#: Share of an entity's information content that a word may reveal, and in how many different contexts it must do so.
DISCLOSURE = 0.8
CONTEXTS = 3
#: Words in a row by which copies of a document are told from different contexts.
_SHINGLE = 5


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the checksum of a card number holds."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.coalesce(c.try_cast("int"), F.lit(0)) * (1 + i % 2))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + F.when(d > 9, d - 9).otherwise(d)) % 10 == 0


def _valid(kind: int, value: Column) -> Column:
    digits = _digits(value)
    if kind == 1:
        return F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("double"), F.lit(999.0)) <= 255)
    if kind == 2:
        return F.length(digits).between(16, 19) & _luhn(digits)
    if kind == 3:
        return F.length(digits).between(8, 15)
    return F.lit(True)


def pattern_spans(text: Column) -> Column:
    """Personal data found by pattern: an array of ``kind``, ``start``, ``end``, ``value``."""
    kinds = []
    for kind, (pattern, run, sign) in enumerate(zip((EMAIL, IP, CARD, PHONE), RUNS, SIGNS)):
        found = F.filter(matches(text, pattern, run=run, sign=sign), lambda m: _valid(kind, m["value"]))
        kinds.append(F.transform(found, lambda m: F.struct(
            F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), m["value"].alias("value"))))
    return F.concat(*kinds)


def _words(text: Column) -> Column:
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower)


def _places(text: Column, terms: Column) -> Column:
    """Spans of the words of ``text`` that are among ``terms``."""
    return F.filter(matches(text, WORD), lambda w: F.array_contains(terms, F.lower(w["value"])))


def revealing_terms(texts: DataFrame, found: DataFrame, disclosure: float, contexts: int) -> DataFrame:
    """Each ``term`` that reveals an entity; ``texts`` and ``found`` have a row for each document.

    Words within mentions are no evidence. Copies of a document count as one context: those with the same smallest hash
    of a few words in a row.
    """
    total = F.lit(float(max(found.count(), 2)))
    names = F.array_distinct(F.transform("found", lambda s: F.concat_ws(":", s["kind"], F.lower(s["value"]))))
    entities = with_size(found.select(F.explode(names).alias("entity")).groupBy("entity").agg(F.count("*").alias("n_entity"))
                         .where((F.col("n_entity") >= contexts) & (F.col("n_entity") < total)))
    naming = with_size(found.select("text_key", "found", F.explode(names).alias("entity")).join(entities, "entity")
                       .groupBy("text_key").agg(F.first("found").alias("found"), F.collect_set(F.struct("entity", "n_entity")).alias("entities")))
    terms = with_size(texts.select(F.explode(F.array_distinct(_words(F.col("text")))).alias("term"))
                      .groupBy("term").agg(F.count("*").alias("n_term")).where(F.col("n_term") >= contexts))
    outside = replaced(F.col("text"), F.col("found"), F.array(*[F.lit(" ")] * len(KINDS)))
    context = F.array_min(F.transform("words", lambda w, i: F.xxhash64(F.slice("words", i + 1, _SHINGLE))))
    least = disclosure * F.log(total / F.col("e.n_entity"))
    together = (texts.join(naming, "text_key").select("entities", _words(outside).alias("words"))
                .select("entities", "words", context.alias("context"))  # once for a document, not for each of its words
                .select("entities", "context", F.explode(F.array_distinct("words")).alias("term"))
                .join(terms, "term").select("term", "n_term", "context", F.explode("entities").alias("e"))
                .where(F.log(total / F.col("n_term")) >= least - 1e-9)  # else not even a word of every mention would do
                .groupBy("e", "term", "n_term", "context").agg(F.count("*").alias("n"))
                .groupBy("e", "term", "n_term").agg(F.sum("n").alias("n_both"), F.count("*").alias("n_contexts")))
    shared = F.log(F.col("n_both") * total / (F.col("e.n_entity") * F.col("n_term")))
    return together.where((F.col("n_contexts") >= contexts) & (shared >= least)).select("term").distinct()


def find_private_data(docs: DataFrame, disclosure: float = DISCLOSURE, contexts: int = CONTEXTS) -> DataFrame:
    """``doc_id`` and ``spans`` (``kind``, ``start``, ``end``; ``kind`` indexes :data:`KINDS`) in order of kind and start."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    found = cut_lineage(texts.select("doc_id", "text_key", pattern_spans(F.col("text")).alias("found")))
    terms = with_size(revealing_terms(texts, found, disclosure, contexts))
    holding = with_size(texts.select("text_key", F.explode(F.array_distinct(_words(F.col("text")))).alias("term"))
                        .join(terms, "term").groupBy("text_key").agg(F.collect_set("term").alias("terms")))
    places = with_size(texts.join(holding, "text_key").select("text_key", _places(F.col("text"), F.col("terms")).alias("places"))
                       .dropDuplicates(["text_key"]))
    base = F.transform("found", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    places_or_none = F.coalesce("places", F.expr("cast(array() as array<struct<start: int, end: int, value: string>>)"))
    terms = F.transform(apart(places_or_none, F.col("found")), lambda t: F.struct(
        F.lit(KINDS.index("term")).alias("kind"), t["start"].alias("start"), t["end"].alias("end")))
    return (found.join(places, "text_key", "left")
            .select("doc_id", F.array_sort(F.concat(base, terms)).alias("spans")))


def sanitise(text: Column, spans: Column) -> Column:
    """``text`` with each span generalised to its kind in brackets, and revealing terms removed."""
    return replaced(text, spans, F.array(*[F.lit(f"[{k}]") for k in KINDS[:-1]], F.lit("")))


def private_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a checksum of what patterns find, and all spans."""
    names = F.array(*[F.lit(k) for k in KINDS])
    joined = lambda items: F.array_join(F.transform(items, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return find_private_data(documents(spark, data_dir)).select(
        "doc_id", *[count(k).alias(f"n_{KINDS[k]}") for k in range(4)],
        F.sha2(joined(F.filter("spans", lambda s: s["kind"] < 4)), 256).alias("base_sha256"), joined("spans").alias("spans"))
