"""Group near copies: a MinHash LSH forest finds texts that may be alike, exact comparison decides.

Every text gets ``TREES`` labels of up to ``DEPTH`` minima of hashed five-word shingles. Texts with the same beginning of a
label lie under one node of that tree. The longer the common beginning, the fewer texts meet by chance, but the more
near copies are missed; so beginnings are shortened from the full depth until the wanted recall is reached.

Texts that meet in any tree, directly or through others, form a *neighbourhood*. Each text's set of shingles is sent
there once, and all texts of a neighbourhood are compared; large ones are cut into blocks, and each two blocks are compared
as matrices, which return a count and a group for each text, not a row for each pair. Groups are the connected
components of the links.

Equal texts are one node of that graph. A text of fewer than five words is one shingle. Texts without words, null ones
too, are not alike: each is a group of its own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import documents, small_batches, with_size
from eventide.llm.toxicity import split_words
from eventide.session import cut_lineage

SHINGLE = 5
SIMILARITY = 0.8
#: Trees, the full length of their labels, and the share of links to be found.
TREES, DEPTH, RECALL = 40, 10, 0.99
#: Texts, and shingles of all texts, in a block of a neighbourhood.
BLOCK, BLOCK_SHINGLES = 500, 1_000_000
_SLICE_ROWS = 100
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of ``texts`` in a row, and the number of shingles of each text."""
    words, n = split_words(texts)
    coded = words.dictionary_encode()
    kinds = np.array([zlib.crc32(w.encode()) | zlib.adler32(w.encode()) << 32 for w in coded.dictionary.to_pylist()], np.uint64)
    hashes = (kinds * _MIX)[coded.indices.to_numpy()] if len(words) else np.zeros(0, np.uint64)
    padded = np.concatenate([hashes, np.zeros(SHINGLE, np.uint64)])
    ends = np.repeat(np.cumsum(n), n)
    place = np.arange(len(hashes))
    out = np.zeros(len(hashes), np.uint64)
    for k in range(SHINGLE):  # words beyond the text's end count as 0, which only matters for texts under five words
        out = (out ^ (out >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + np.where(place + k < ends, padded[k:k + len(hashes)], 0)
    out = (out ^ (out >> np.uint64(32))) * _MIX
    starts = place - (ends - np.repeat(n, n))
    return out[starts < np.maximum(np.repeat(n, n) - SHINGLE + 1, 1)], np.where(n > 0, np.maximum(n - SHINGLE + 1, 1), 0)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Keys of a few texts with words, their different shingles in a row, and the place of each shingle's text."""
    for batch in batches:
        for at in range(0, batch.num_rows, _SLICE_ROWS):
            part = batch.slice(at, _SLICE_ROWS)
            hashes, n = shingles(part["text"])
            there = np.flatnonzero(n)
            if len(there):
                text = np.repeat(np.arange(len(there)), n[there])
                order = np.lexsort((hashes, text))
                hashes, text = hashes[order].view(np.int64), text[order]
                new = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])])
                yield part["text_key"].take(pa.array(there)), hashes[new], text[new]
        pa.default_memory_pool().release_unused()


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(values))


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for keys, hashes, text in _slices(batches):
        yield pa.RecordBatch.from_arrays([keys, _lists(hashes, np.bincount(text))], ["text_key", "shingles"])


def prefix_length(similarity: float, recall: float = RECALL) -> int:
    """The longest beginning of labels at which texts of ``similarity`` still meet in some tree with probability ``recall``."""
    return next((d for d in range(DEPTH, 1, -1) if 1 - (1 - similarity ** d) ** TREES >= recall), 1)


def _nodes(depth: int):
    """The node of each text in every tree, ``depth`` steps from the root, and its number of different shingles."""
    factors = np.random.default_rng(5).integers(1 << 62, size=(TREES, depth), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, hashes, text in _slices(batches):
            size = np.bincount(text)
            first = np.cumsum(size) - size
            mixed = hashes.view(np.uint64)
            out = np.zeros((len(size), TREES), np.uint64)
            for tree in range(TREES):
                node = np.full(len(size), tree, np.uint64)
                for factor in factors[tree]:
                    least = np.minimum.reduceat((mixed * factor) >> np.uint64(24), first)
                    node = (node ^ (node >> np.uint64(29)) ^ least) * _MIX
                out[:, tree] = node
            yield pa.RecordBatch.from_arrays([keys, pa.array(size), _lists(out.view(np.int64).ravel(), np.full(len(size), TREES))],
                                             ["text_key", "size", "nodes"])
    return nodes


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two of ``sets`` have in common."""
    out = np.zeros((len(sets), len(sets)), np.float32)
    row = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, value, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = n > 1
    row, value = row[shared[value]], (np.cumsum(shared) - 1)[value[shared[value]]]
    order = np.argsort(value, kind="stable")
    row, value = row[order], value[order]
    for low in range(0, int(shared.sum()), 4096):
        here = slice(*np.searchsorted(value, [low, low + 4096]))
        has = np.zeros((len(sets), 4096), np.float32)
        has[row[here], value[here] - low] = 1
        out += has @ has.T
    return out


def _compare_blocks(similarity: float):
    """Links within neighbourhoods, or between two blocks of one: ``text_key``, ``group`` and ``n_links`` of each linked text."""
    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("near").combine_chunks()
        near, keys, block = (table[c].to_numpy() for c in ("near", "text_key", "block"))
        sets = [x.values.to_numpy() for x in table["shingles"]]
        across = table["low"][0] != table["high"][0]
        found = [(np.zeros(0, np.int64),) * 3]
        cuts = np.flatnonzero(np.diff(near)) + 1
        for here in map(slice, [0, *cuts], [*cuts, len(near)]):
            size, both = np.array([len(x) for x in sets[here]], float), _overlaps(sets[here]).astype(float)
            linked = both >= similarity * (size[:, None] + size[None] - both)
            if across:
                linked &= block[here, None] != block[None, here]
            np.fill_diagonal(linked, False)
            group, before = keys[here], None
            while before is None or (group != before).any():
                before, group = group, np.minimum(group, np.where(linked, group[None], np.iinfo(np.int64).max).min(axis=1))
            n = linked.sum(axis=1)
            found.append((keys[here][n > 0], group[n > 0], n[n > 0]))
        return pa.table(dict(zip(("text_key", "group", "n_links"), map(np.concatenate, zip(*found)))))
    return compare


def similar_texts(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Links between different texts with a Jaccard similarity of ``similarity`` or more, each counted once for both.

    Rows have ``text_key``, ``group`` (a text key it is connected with, or its own) and ``n_links``; a text may have several.
    """
    texts = docs.where(F.col("text").isNotNull()).select(F.xxhash64("text").alias("text_key"), "text")
    with small_batches(docs.sparkSession):
        labels = cut_lineage(texts.mapInArrow(_nodes(prefix_length(similarity)), "text_key long, size long, nodes array<long>")
                             .dropDuplicates(["text_key"]))
    places = labels.select("text_key", F.explode("nodes").alias("node"))
    shared = places.groupBy("node").agg(F.min("text_key").alias("first"), F.count("*").alias("n")).where("n > 1").select("node", "first")
    meets = places.join(shared, "node").where("text_key <> first").select(F.col("text_key").alias("a"), F.col("first").alias("b"))
    near = components(meets).toDF("text_key", "near").join(labels.select("text_key", "size"), "text_key")

    # A neighbourhood is dealt into blocks by its number of texts and their length; small ones share a task.
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("size") / BLOCK_SHINGLES)).alias("blocks")
    sizes = cut_lineage(near.groupBy("near").agg(blocks, F.sum("size").alias("total")))
    tasks = 1 + (sizes.where("blocks = 1").agg(F.sum("total")).first()[0] or 0) // BLOCK_SHINGLES
    dealt = (near.join(sizes, "near").withColumn("block", F.pmod(F.xxhash64("text_key"), "blocks"))
             .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("text_key", "near", F.when(F.col("blocks") == 1, F.pmod("near", F.lit(tasks))).otherwise(F.col("near")).alias("task"),
                     F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"), "block"))
    wanted = with_size(near.select("text_key"))
    sets = texts.join(wanted, "text_key").dropDuplicates(["text_key"]).mapInArrow(_sets, "text_key long, shingles array<long>")
    with small_batches(docs.sparkSession):
        return cut_lineage(dealt.join(sets, "text_key").groupBy("task", "low", "high")
                           .applyInArrow(_compare_blocks(similarity), "text_key long, group long, n_links long"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``group`` (its smallest node) for the nodes of ``links`` (``a``, ``b``)."""
    edges = cut_lineage(links.select("a", "b").union(links.select("b", "a")).distinct())
    state = cut_lineage(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("group")))
    while True:
        near = edges.join(state.toDF("b", "near"), "b").groupBy(F.col("a").alias("node")).agg(F.min("near").alias("near"))
        jump = state.toDF("group", "further")
        moved = cut_lineage(state.join(near, "node").join(jump, "group").select(
            "node", F.least("group", "near", "further").alias("group"), F.col("group").alias("was")))
        if moved.where(F.col("group") != F.col("was")).isEmpty():
            return moved.select("node", "group")
        state = moved.select("node", "group")


def group_near_copies(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per text key: ``text_key``, ``group``, and ``n_links``, the number of different texts linked to it."""
    links = similar_texts(docs, similarity)
    counts = links.groupBy(F.col("text_key").alias("node")).agg(F.sum("n_links").alias("n_links"))
    return components(links.select(F.col("text_key").alias("a"), F.col("group").alias("b")).where("a <> b")).join(counts, "node").select(F.col("node").alias("text_key"), "group", "n_links")


def with_groups(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with ``_group`` (null for texts without words) and ``_n_links``."""
    groups = with_size(group_near_copies(docs, similarity))
    has_words = F.coalesce(F.col("text").rlike(r"[\p{L}\p{N}]"), F.lit(False))
    keyed = docs.withColumn("_text_key", F.when(has_words, F.xxhash64("text")))
    joined = keyed.join(groups.toDF("_text_key", "_group", "_n_links"), "_text_key", "left")
    return joined.select(*docs.columns, "_text_key", F.coalesce("_group", "_text_key").alias("_group"),
                         F.coalesce("_n_links", F.lit(0).cast("long")).alias("_n_links"))


def without_near_copies(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs``, all columns, with one document of each group: the one with the smallest ``doc_id``, nulls last."""
    grouped = with_groups(docs, similarity)
    order = F.struct(F.col("doc_id").isNull().alias("none"), F.col("doc_id").alias("id"), F.col("_text_key").alias("key"))
    kept = with_size(grouped.where("_group is not null").select("_group", order.alias("at")).groupBy("_group")
                     .agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1").select("_group", "first"))
    same = grouped.join(kept, "_group", "left").where(F.col("first").isNull() | (order == F.col("first")))
    single, repeated = same.where(F.col("first").isNull()), same.where(F.col("first").isNotNull())
    return single.select(*docs.columns).union(repeated.dropDuplicates(["_group"]).select(*docs.columns))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near copies, named by the group's smallest ``doc_id``, and its number of links."""
    grouped = cut_lineage(with_groups(documents(spark, data_dir)).select("doc_id", "_group", "_n_links"))
    names = grouped.groupBy("_group").agg(F.min("doc_id").alias("name"), F.count("*").alias("n_documents"))
    alone = F.col("_group").isNull()
    return grouped.join(names, "_group", "left").select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("name")).alias("class_id"), F.col("_n_links").alias("n_links"),
        F.when(alone, 1).otherwise(F.col("n_documents")).cast("long").alias("n_documents"))
