"""Approximate nearest neighbours with balanced posting lists.

A bounded sample of vectors is halved again and again into equally large groups; their means are the centroids. Every
vector goes to the list of its nearest centroid and, near a boundary, to those of further centroids that are almost as
near. A query reads the lists whose centroids are not much farther than its nearest one, and further ones until they
hold enough vectors. Centroids are kept in memory as a graph and found by walking it.

Equal vectors are indexed once, with the smallest ids that could be asked for, so that a vector that very many rows
share costs no more than another; this loses no neighbour. Very long lists are searched in several tasks.

Vectors that are null or zero, that hold null or non-finite components, or that differ in length from most, take no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.session import cut_lineage, read_table

#: Vectors that centroids are fitted on (chosen by hash); each group of the sample has about this many.
SAMPLE = 20_000
GROUP = 40
#: Lists that a vector may be in, and those that a query may read: how much farther a centroid may be than the nearest.
COPIES, COPY_RATIO = 4, 1.08
PROBES, PROBE_RATIO = 128, 1.4
_LINKS, _BEAM = 16, 128
_LIST_ROWS = 20_000


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of ``a`` and ``b``."""
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1)[None] - 2 * a @ b.T, 0)


def balanced_centroids(sample: np.ndarray, group: int = GROUP, seed: int = 7) -> np.ndarray:
    """Means of groups of at most ``group`` rows, made by cutting at medians."""
    rng, todo, means = np.random.default_rng(seed), [np.arange(len(sample))], []
    while todo:
        rows = todo.pop()
        points = sample[rows]
        if len(rows) <= group:
            means.append(points.mean(axis=0))
            continue
        axis = points[rng.integers(len(rows))] - points.mean(axis=0)
        for _ in range(4):  # towards the direction in which the group spreads most
            axis = (points - points.mean(axis=0)).T @ ((points - points.mean(axis=0)) @ axis)
            axis /= np.linalg.norm(axis) or 1.0
        order = np.argsort(points @ axis, kind="stable")
        todo += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
    return np.array(means)


class CentroidGraph:
    """Centroids, each linked to its nearest ones."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        near = [np.argsort(_distances(part, centroids), axis=1)[:, 1:_LINKS + 1]
                for part in np.array_split(centroids, len(centroids) // 1000 + 1)]
        self.links = np.concatenate(near)
        self.entries = np.arange(0, len(centroids), max(1, int(len(centroids) ** 0.5) // 2))

    def search(self, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` nearest centroids found for each vector, nearest first, and their distances."""
        ids = np.broadcast_to(self.entries, (len(vectors), len(self.entries)))
        beam, far = self._best(vectors, ids, max(k, _BEAM))
        while self.links.shape[1]:
            step = self.links[beam[:, :_LINKS]].reshape(len(vectors), -1)
            wider, near = self._best(vectors, np.concatenate([beam, step], axis=1), max(k, _BEAM))
            if wider.shape == beam.shape and (near >= far).all():
                break
            beam, far = wider, near
        return beam[:, :k], np.sqrt(far[:, :k])

    def _best(self, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        ids = np.sort(ids, axis=1)
        again = np.concatenate([np.zeros((len(ids), 1), bool), ids[:, 1:] == ids[:, :-1]], axis=1)
        d = np.maximum((self.centroids ** 2).sum(1)[ids] + (vectors ** 2).sum(1)[:, None]
                       - 2 * np.einsum("nkd,nd->nk", self.centroids[ids], vectors), 0)
        d[again] = np.inf
        order = np.argsort(d, axis=1, kind="stable")[:, :k]
        ids, d = np.take_along_axis(ids, order, 1), np.take_along_axis(d, order, 1)
        kept = max(1, int(np.isfinite(d).sum(axis=1).min()))
        return ids[:, :kept], d[:, :kept]


def _in_lists(graph: CentroidGraph, most: int, ratio: float, held: np.ndarray | None = None, least: int = 0):
    """Repeat rows for each list whose centroid is at most ``ratio`` times as far as the nearest.

    If these lists hold fewer than ``least`` vectors (``held`` by each), the next nearest lists are added until they do.
    """
    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                rows = batch.iloc[start:start + 500]
                vectors = np.array(rows["vector"].tolist(), float)
                ids, d = graph.search(vectors, most)
                near = d <= d[:, :1] * ratio
                row, place = np.nonzero(near)
                lists = ids[row, place]
                if held is not None and len(short := np.flatnonzero((held[ids] * near).sum(axis=1) < least)):
                    order = np.argsort(_distances(vectors[short], graph.centroids), axis=1, kind="stable")
                    more, place = np.nonzero(np.cumsum(held[order], axis=1) - held[order] < least)
                    row, lists = np.unique([np.append(row, short[more]), np.append(lists, order[more, place])], axis=1)
                yield rows.iloc[row].assign(list=lists, nearest=lists == ids[row, 0])
    return assign


def _search_lists(k: int):
    def nearest(key, queries: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(members):
            vectors, ids = np.array(members["vector"].tolist(), float), members["vec_ids"].tolist()
            for start in range(0, len(queries), 200):
                asked = queries.iloc[start:start + 200]
                points = np.array(asked["vector"].tolist(), float)
                rough = _distances(points, vectors)
                for q, point, row in zip(asked["vector_key"], points, rough):
                    best = np.argpartition(row, 2 * k)[:2 * k] if len(row) > 2 * k else np.arange(len(row))
                    exact = np.sqrt(((vectors[best] - point) ** 2).sum(axis=1))
                    order = np.argsort(exact, kind="stable")[:k + 1]
                    out += [(q, v, s) for b, s in zip(best[order], exact[order].tolist()) for v in ids[b]]
        return pd.DataFrame(out, columns=["vector_key", "vec_id", "score"])
    return nearest


def search(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for each row of ``queries``, itself left out.

    Both have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank``, ``vec_id``, ``score`` (Euclidean distance).
    """
    def usable(df: DataFrame) -> DataFrame:
        good = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
        key = F.concat_ws(":", F.xxhash64("embedding"), F.hash("embedding"))
        return df.where(F.col("vec_id").isNotNull() & good).select(
            "vec_id", F.col("embedding").cast("array<double>").alias("vector"), key.alias("vector_key"))

    # Of equal vectors the k + 1 smallest ids are enough: one may be the query's own.
    first = lambda ids: F.slice(F.array_sort(ids), 1, k + 1)
    kinds = (usable(vectors).groupBy("vector_key", F.pmod(F.xxhash64("vec_id"), F.lit(256)))
             .agg(F.first("vector").alias("vector"), first(F.collect_set("vec_id")).alias("vec_ids"))
             .groupBy("vector_key").agg(F.first("vector").alias("vector"), first(F.array_distinct(F.flatten(F.collect_list("vec_ids")))).alias("vec_ids")))
    kinds = cut_lineage(kinds)
    lengths = kinds.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    asked = usable(queries).where(F.size("vector") == (lengths["n"] if lengths else 0))
    kinds = kinds.where(F.size("vector") == (lengths["n"] if lengths else 0))
    sample = kinds.select("vector").orderBy("vector_key").limit(SAMPLE).toPandas()["vector"].tolist()
    graph = CentroidGraph(balanced_centroids(np.array(sample, float)) if sample else np.zeros((1, 1)))

    members = cut_lineage(kinds.mapInPandas(
        _in_lists(graph, COPIES, COPY_RATIO), "vector_key string, vector array<double>, vec_ids array<long>, list int, nearest boolean"))
    parts = members.groupBy("list").agg(F.ceil(F.count("*") / _LIST_ROWS).alias("parts"))
    held = np.zeros(len(graph.centroids), int)  # each vector counts in one list only
    for r in members.where("nearest").groupBy("list").count().collect():
        held[r["list"]] = r["count"]
    members = members.join(parts, "list").select(
        F.col("list").alias("list"), F.pmod(F.xxhash64("vector_key"), "parts").alias("part"), "vector", "vec_ids")
    probes = (asked.select("vector_key", "vector").dropDuplicates(["vector_key"])
              .mapInPandas(_in_lists(graph, PROBES, PROBE_RATIO, held, k + 1), "vector_key string, vector array<double>, list int, nearest boolean")
              .join(parts.toDF("list", "parts"), "list")
              .select(F.col("list").alias("list"), "vector_key", "vector",
                      F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")))
    found = (probes.groupBy("list", "part").cogroup(members.groupBy("list", "part"))
             .applyInPandas(_search_lists(k), "vector_key string, vec_id long, score double"))
    best = Window.partitionBy("vector_key").orderBy("score", "vec_id")
    found = found.distinct().withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return (asked.select(F.col("vec_id").alias("query_id"), "vector_key").distinct().join(found, "vector_key")
            .where(F.col("query_id") != F.col("vec_id")).withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth one, among all."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search(vectors, vectors.where(F.col("vec_id") % 100 == 0))
