"""Rank documents for queries by their words, scoring equal bags of words only once.

A document matters to a set of queries only through the words that occur in them. Reduced to those, many documents
become equal: copies, templates, and texts that differ in other words alone. Documents with the same counts of query
words and the same length class form a *class*; a class is scored once and its members share the score. They are
listed by ascending id, so no more than the wanted number of members of a class is ever kept.

A word's weight falls with the number of documents that hold it, and its count matters less and less, the more so in
long documents. All but the weights is integer arithmetic, so results don't depend on the order of additions.

Rows of queries with the same id are one query. Null and empty texts have no words: such a query finds nothing, and such
a document isn't found and doesn't count. Documents without an id come last among equals.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.common import documents, text_slices
from eventide.session import new_run_dir, read_table

FOUND = 50
#: Pairs of a query and a word that one pass over the documents serves; more queries take more passes.
PASS_PAIRS = 500_000
#: Bytes to the bytes of terms: ASCII letters in lower case, digits and all non-ASCII kept, the rest a space.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b) in string.ascii_lowercase + string.digits else 32
                    for b in range(256))
_LAST_ID = (1 << 63) - 1
_CELLS = 4_000_000


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of ``texts`` in a row, and the number of terms of each text."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = (data.to_pybytes() if data else b"")[ends[0]:ends[-1]].translate(_TERM_BYTES)
    spaced = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(ends - ends[0]), pa.py_buffer(raw))
    lists = pc.split_pattern(spaced, " ")
    n = np.diff(lists.offsets.to_numpy())
    terms, owner = lists.flatten(), np.repeat(np.arange(len(n)), n)
    there = pc.not_equal(terms, "")
    return terms.filter(there), np.bincount(owner[there.to_numpy(zero_copy_only=False)], minlength=len(n))


def _bags(vocabulary: pa.Array):
    """Each document's number of terms, and which terms of the vocabulary it holds how often."""
    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            terms, n = split_terms(rows["text"])
            coded = terms.dictionary_encode()
            number = pc.fill_null(pc.index_in(coded.dictionary, value_set=vocabulary), -1).to_numpy()
            number = number[coded.indices.to_numpy()] if len(terms) else np.zeros(0, np.int64)
            owner = np.repeat(np.arange(len(n)), n)[number >= 0]
            kinds, tf = np.unique(owner * len(vocabulary) + number[number >= 0], return_counts=True)
            ends = pa.array(np.searchsorted(kinds, np.arange(len(n) + 1) * len(vocabulary)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [rows["doc"], pa.array(n, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(kinds % max(len(vocabulary), 1), pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(tf, pa.int32()))], ["doc", "n", "terms", "tfs"])
            pa.default_memory_pool().release_unused()
    return bags


def _scores(first: np.ndarray, queries: np.ndarray, weight: np.ndarray, n_queries: int, k: int):
    """The best classes of a task for each query. ``queries[first[t]:first[t + 1]]`` hold term ``t``."""
    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros(0, np.int64)] * 4  # query, doc, class_key, score
        least = np.zeros(n_queries, np.int64)  # a score below this can't be among the best any more
        step = max(1, _CELLS // n_queries)
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                terms, size = part["terms"].flatten().to_numpy(), pc.list_value_length(part["terms"]).to_numpy()
                tf, m = part["tfs"].flatten().to_numpy().astype(np.int64), np.repeat(part["m"].to_numpy(), size)
                gain = weight[terms] * (1_000_000_000 * tf // (1000 * tf + 20 * m))
                row, n = np.repeat(np.arange(part.num_rows), size), np.diff(first)[terms]
                # Spread each gain over the queries with that term; a piece holds a bounded number of them.
                total = np.zeros(part.num_rows * n_queries)
                ends = np.cumsum(n)
                cuts = np.flatnonzero(np.diff(ends // _CELLS)) + 1
                for a, b in zip([0, *cuts], [*cuts, len(n)]):
                    if b > a:
                        c = n[a:b]
                        place = np.arange(c.sum()) - np.repeat(np.cumsum(c) - c, c) + np.repeat(first[terms[a:b]], c)
                        total += np.bincount(np.repeat(row[a:b], c) * n_queries + queries[place], np.repeat(gain[a:b], c), len(total))
                hits = np.flatnonzero((total > 0) & (total >= np.tile(least, part.num_rows)))
                doc, query = hits // n_queries, hits % n_queries
                found = [query, part["doc"].to_numpy()[doc], part["class_key"].to_numpy()[doc], total[hits].astype(np.int64)]
                query, doc, key, score = (np.concatenate(x) for x in zip(best, found))
                order = np.lexsort((doc, -score, query))
                place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
                best = [x[order[place < k]] for x in (query, doc, key, score)]
                full = place[place < k] == k - 1
                least[best[0][full]] = best[3][full]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in best], ["query", "class_doc", "class_key", "score"])
    return scores


def search(docs: DataFrame, queries: DataFrame, query_id: str = "item_id", found: int = FOUND) -> DataFrame:
    """The ``found`` best documents of each query: ``<query_id>, rank, doc_id, score``, all scores above 0.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` its id and ``text``. The words of a block of queries go to
    every task; blocks are of bounded size, so more queries take more passes.
    """
    spark = docs.sparkSession
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = F.explode(F.array_distinct(F.regexp_extract_all(lower, F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), F.lit(0))))
    pairs = queries.select(F.col(query_id).alias("id"), words.alias("term")).distinct()
    passes = max(1, -(-pairs.count() // PASS_PAIRS))
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST_ID)).alias("doc"), "text")
    out = None
    for i in range(passes):
        block = pairs.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == i).groupBy("id").agg(F.collect_list("term").alias("terms"))
        block = block.orderBy("id").collect()
        result = _search_block(spark, rows, [r["terms"] for r in block], found)
        ids = spark.createDataFrame([(n, r["id"]) for n, r in enumerate(block)], f"query long, {query_id} {dict(queries.dtypes)[query_id]}")
        result = result.join(F.broadcast(ids), "query").select(query_id, "rank", F.nullif("doc", F.lit(_LAST_ID)).alias("doc_id"), "score")
        out = result if out is None else out.unionByName(result)
    return out


def _search_block(spark: SparkSession, rows: DataFrame, queries: list[list[str]], found: int) -> DataFrame:
    out_dir = new_run_dir(spark, "search")
    vocabulary = sorted({t for q in queries for t in q})
    rows.mapInArrow(_bags(pa.array(vocabulary, pa.large_string())), "doc long, n long, terms array<int>, tfs array<int>") \
        .where("n > 0").write.parquet(f"{out_dir}/bags")
    bags = spark.read.parquet(f"{out_dir}/bags")
    n_docs, n_terms = bags.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for r in bags.select(F.explode("terms").alias("t")).groupBy("t").count().collect():  # at most one row per query word
        holding[r["t"]] = r["count"]
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)

    # Equal bags of one length class meet by their hash and are compared in full; the first members stand for all.
    m = F.expr(f"50 + (50 * n * {n_docs}L) div {max(n_terms, 1)}L").alias("m")
    same = Window.partitionBy("class_key", "m", "terms", "tfs").orderBy("doc")
    (bags.where(F.size("terms") > 0).select("doc", m, "terms", "tfs").withColumn("class_key", F.xxhash64("m", "terms", "tfs"))
     .withColumn("place", F.row_number().over(same)).withColumn("class_doc", F.first("doc").over(same.rowsBetween(Window.unboundedPreceding, 0)))
     .where(F.col("place") <= found)
     .select("doc", "class_doc", "class_key", "place", *[F.when(F.col("place") == 1, F.col(c)).alias(c) for c in ("m", "terms", "tfs")])
     .write.parquet(f"{out_dir}/classes"))
    members = spark.read.parquet(f"{out_dir}/classes")

    number = {t: i for i, t in enumerate(vocabulary)}
    held = np.array(sorted((number[t], q) for q, terms in enumerate(queries) for t in terms), np.int64).reshape(-1, 2)
    first = np.searchsorted(held[:, 0], np.arange(len(vocabulary) + 1))
    best = members.where("place = 1").select("doc", "class_key", "m", "terms", "tfs").mapInArrow(
        _scores(first, held[:, 1], weight, max(len(queries), 1), found), "query long, class_doc long, class_key long, score long")
    by_query = Window.partitionBy("query").orderBy(F.desc("score"), "class_doc")
    classes = best.withColumn("rank", F.row_number().over(by_query)).where(F.col("rank") <= found).drop("rank")
    ranked = Window.partitionBy("query").orderBy(F.desc("score"), "doc")
    return (members.select("doc", "class_doc", "class_key").join(classes, ["class_doc", "class_key"])
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= found).select("query", "rank", "doc", "score"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best documents for each benchmark text."""
    return search(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
