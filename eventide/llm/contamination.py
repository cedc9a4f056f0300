"""Find benchmark passages in documents by winnowing.

A benchmark window is a run of 13 words (a shorter item is one window). Each window is marked by the smallest hash among
its 7-word grams. Equal windows have equal marks, so every shared window is found among the windows whose marks both
sides have; overlapping windows mostly share a mark, which leaves few marks to compare. Documents that share a
mark are then read again, and only their windows with shared marks are compared word by word.

Windows of short items are marked by their own hash. Null texts have no words, and items without words no windows.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import documents, row_key, with_size
from eventide.session import cut_lineage, read_table

SPAN = 13
GRAM = 7
#: A-Z count as lower case; other ASCII signs than letters and digits part words.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: A document is contaminated when a word in this many, or more, lies in a benchmark window.
CONTAMINATED_ONE_IN = 20


def text_words(text: Column) -> Column:
    """Words of a text, in order; an empty array for null."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))


def _over_windows(items: Column, size: int, f) -> Column:
    """``f`` of each run of ``size`` neighbours in ``items``; empty if there are fewer."""
    starts = F.sequence(F.lit(1), F.size(items) - size + 1)
    return F.when(F.size(items) >= size, F.transform(starts, lambda i: f(F.slice(items, i, F.lit(size))))).otherwise(
        F.expr("cast(array() as array<bigint>)"))


def with_marks(df: DataFrame, spans: list[int]) -> DataFrame:
    """Add ``marks_<span>``: the mark of each window of ``span`` words in ``words``."""
    for span in spans:
        if span == SPAN:
            df = df.withColumn("grams", _over_windows(F.col("words"), GRAM, F.xxhash64))
            df = df.withColumn(f"marks_{span}", _over_windows(F.col("grams"), SPAN - GRAM + 1, F.array_min)).drop("grams")
        else:
            df = df.withColumn(f"marks_{span}", _over_windows(F.col("words"), span, F.xxhash64))
    return df


def _windows(df: DataFrame, spans: list[int], keep: list[str], only=None) -> DataFrame:
    """One row per window: the columns ``keep``, ``span``, ``mark``, ``start`` (from 1) and ``window``, its words.

    ``only``: a condition on a mark that windows must meet.
    """
    parts = []
    for span in spans:
        found = F.transform(f"marks_{span}", lambda mark, i: F.struct(
            F.lit(span).alias("span"), mark.alias("mark"), (i + 1).alias("start")))
        parts.append(F.filter(found, lambda w: only(w["mark"])) if only else found)
    return (df.select(*keep, "words", F.explode(F.concat(*parts)).alias("w"))
            .select(*keep, "w.*", F.array_join(F.slice("words", F.col("w.start"), F.col("w.span")), " ").alias("window")))


def find_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, the :func:`row_key` columns, ``n_words``, ``n_hit`` and ``items``.

    ``n_hit`` counts words inside any occurrence of a window of ``benchmark`` (``item_id``, ``text``); ``items`` lists
    the items with such windows, sorted as text. Items without an id count for ``n_hit`` only.
    """
    items = benchmark.select("item_id", text_words(F.col("text")).alias("words")).withColumn("n", F.size("words"))
    spans = sorted(r[0] for r in items.where("n > 0").select(F.least("n", F.lit(SPAN))).distinct().collect()) or [SPAN]
    items = cut_lineage(_windows(with_marks(items, spans).where(F.col("n") > 0).withColumn(
        "own", F.least("n", F.lit(SPAN))), spans, ["item_id", "own"]).where("span = own").drop("own", "start"))
    marks = with_size(items.select("mark").distinct())
    windows = with_size(items.select("span", "window").distinct())

    keys = ["doc_id", "id_key", "text_key"]
    texts = docs.select("doc_id", *row_key(), "text")
    marked = with_marks(texts.select(*keys, text_words(F.col("text")).alias("words")), spans)
    distinct = F.array_distinct(F.concat(*[F.col(f"marks_{s}") for s in spans]))
    seen = (marked.select("id_key", "text_key", F.size("words").cast("long").alias("n_words"), F.explode_outer(distinct).alias("mark"))
            .join(marks.withColumn("shared", F.col("mark")), "mark", "left")
            .groupBy("id_key", "text_key", "n_words").agg(F.collect_set("shared").alias("shared")))
    seen = cut_lineage(seen)

    suspects = with_size(seen.where(F.size("shared") > 0).select("id_key", "text_key", "shared"), 20_000)
    again = with_marks(texts.join(suspects, ["id_key", "text_key"]).dropDuplicates(["id_key", "text_key"])
                       .select("id_key", "text_key", "shared", text_words(F.col("text")).alias("words")), spans)
    hits = cut_lineage(_windows(again, spans, ["id_key", "text_key"], lambda m: F.array_contains("shared", m))
                       .join(windows, ["span", "window"]))
    inside = F.flatten(F.collect_list(F.sequence(F.col("start"), F.col("start") + F.col("span") - 1)))
    n_hit = hits.groupBy("id_key", "text_key").agg(F.size(F.array_distinct(inside)).cast("long").alias("n_hit"))
    found_in = (hits.select("id_key", "text_key", "span", "window").distinct()
                .join(items.where("item_id is not null").select("item_id", "span", "window").distinct(), ["span", "window"])
                .groupBy("id_key", "text_key").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items")))
    results = with_size(seen.drop("shared").join(n_hit, ["id_key", "text_key"], "left")
                        .join(found_in, ["id_key", "text_key"], "left"), 100_000)
    return docs.select("doc_id", *row_key()).join(results, ["id_key", "text_key"]).select(
        *keys, "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.expr("cast(array() as array<string>)")).alias("items"))


def contaminated() -> Column:
    """Whether a row of :func:`find_benchmark` is contaminated."""
    return (F.col("n_hit") > 0) & (CONTAMINATED_ONE_IN * F.col("n_hit") >= F.col("n_words"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs``, all columns, without contaminated documents."""
    bad = find_benchmark(docs, benchmark).where(contaminated()).select("id_key", "text_key").distinct()
    keyed = docs.select("*", *[k.alias(f"_{name}") for k, name in zip(row_key(), ("id_key", "text_key"))])
    bad = with_size(bad.toDF("_id_key", "_text_key"))
    return keyed.join(bad, ["_id_key", "_text_key"], "left_anti").select(*docs.columns)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document lies in benchmark passages, and in how many items' passages."""
    found = find_benchmark(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), contaminated().alias("contaminated"))
