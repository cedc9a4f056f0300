"""Mix sources to target weights by entropy balancing.

Every document gets a rate: how often the mix should repeat it. Among all rates between 0 and
``max_copies`` that give each source its target number of words, the mix takes those closest (in
relative entropy) to one copy per document. The solution tilts rates exponentially in a
document's size, with one multiplier per source; the multipliers solve a convex dual problem, here
by Newton steps over a histogram of document sizes. Rates are then rounded to whole copies.

Rows with a null text have size 0 and are never taken; a null source is a source of its own.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.common import documents, numbered, row_key, with_size
from eventide.session import cut_lineage

#: A run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1.0, 2.0, 3.0)
_STEPS = 60
_ROWS_PER_SALT = 50_000


def word_count(text) -> F.Column:
    """Words in ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)).cast("long"), F.lit(0).cast("long"))


def source_targets(sources: DataFrame, share: float = 1.0, weights=WEIGHTS, max_copies: int = 3) -> DataFrame:
    """Add ``target`` words to ``sources`` (``source``, ``source_size``).

    Sources in code-point order (null last) take the ``weights`` in turn and share ``share`` of all words.
    No target exceeds ``max_copies`` times its source; what is cut off goes to the others by weight.
    """
    ranked = numbered(sources, F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                        (F.col("row_no") % len(weights) + 1).cast("int"))
    ranked = cut_lineage(ranked.withColumn("weight", turn).withColumn("most", F.col("source_size") * float(max_copies))
                         .drop("row_no"))
    budget = (ranked.agg(F.sum("source_size")).first()[0] or 0) * share
    level, full = 0.0, -1
    while True:  # each pass adds the sources that the last level overfills; their number only grows
        over = F.col("weight") * level > F.col("most")
        row = ranked.agg(F.count_if(over), F.sum(F.when(over, F.col("most"))),
                         F.sum(F.when(~over, F.col("weight")))).first()
        if row[0] == full or not row[2]:
            break
        full, level = row[0], (budget - (row[1] or 0.0)) / row[2]
    return ranked.withColumn("target", F.least(F.col("weight") * level, F.col("most"))).drop("weight", "most")


def _rate(size, tilt, max_copies: int):
    """Copies per document: one at tilt 0, between 0 and ``max_copies`` for any tilt."""
    return max_copies / (1 + (max_copies - 1) * F.exp(-size * tilt))


def solve_tilts(sizes: DataFrame, targets: DataFrame, max_copies: int = 3, tolerance: float = 1e-6) -> DataFrame:
    """The multiplier (``tilt``) of each source in ``targets``.

    ``sizes`` is a histogram: ``source_key``, ``size``, ``n``. Newton steps that leave the interval known to
    hold the solution are replaced by its middle.
    """
    state = targets.select("source_key", "target", *[F.lit(v).alias(c) for c, v in
                                                     (("tilt", 0.0), ("low", -64.0), ("high", 64.0), ("miss", 1.0))])
    for _ in range(_STEPS):
        rate = _rate(F.col("size"), F.col("tilt"), max_copies)
        words = F.col("n") * F.col("size")
        moved = (sizes.join(state, "source_key")
                 .groupBy("source_key", "target", "tilt", "low", "high")
                 .agg(F.sum(words * rate).alias("got"),
                      F.sum(words * F.col("size") * rate * (1 - rate / max_copies)).alias("slope")))
        short = F.col("got") < F.col("target")
        moved = (moved.withColumn("low", F.when(short, F.col("tilt")).otherwise(F.col("low")))
                 .withColumn("high", F.when(short, F.col("high")).otherwise(F.col("tilt"))))
        step = F.col("tilt") + F.try_divide(F.col("target") - F.col("got"), F.col("slope"))
        inside = (step > F.col("low")) & (step < F.col("high"))
        miss = F.abs(F.col("got") - F.col("target")) / F.greatest(F.col("target"), F.lit(1.0))
        done = miss <= tolerance
        state = cut_lineage(moved.select(
            "source_key", "target", "low", "high", miss.alias("miss"),
            F.when(done, F.col("tilt")).when(inside, step)
            .otherwise((F.col("low") + F.col("high")) / 2).alias("tilt")))
        if (state.agg(F.max("miss")).first()[0] or 0.0) <= tolerance:
            break
    return state.select("source_key", "tilt")


def _round_copies(max_copies: int):
    """Whole copies for each size of one source, largest first, each size making up for what those before it missed.

    A source has at most as many rows here as there are different document sizes.
    """
    def rounded(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("size", ascending=False)
        due, taken, copies = 0.0, 0, []
        for size, n, rate in zip(rows["size"].tolist(), rows["n"].tolist(), rows["rate"].tolist()):
            due += size * n * rate
            k = min(max(round((due - taken) / size), 0), max_copies * n) if size else 0
            taken += k * size
            copies.append(k)
        return rows.assign(copies=copies)[["source_key", "size", "n", "copies"]]
    return rounded


def mix_sources(docs: DataFrame, share: float = 1.0, weights=WEIGHTS, max_copies: int = 3) -> DataFrame:
    """One row per document: ``doc_id``, its :func:`row_key`, ``size``, ``source_size``, ``target`` and ``copies``.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; other columns are ignored.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("null"))
    base = cut_lineage(docs.select("doc_id", *row_key(), "source", key.alias("source_key"),
                                   word_count(F.col("text")).alias("size")))
    sizes = cut_lineage(base.groupBy("source", "source_key", "size").agg(F.count("*").alias("n")))
    totals = sizes.groupBy("source", "source_key").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = cut_lineage(source_targets(totals, share, weights, max_copies))
    tilts = solve_tilts(sizes, targets, max_copies)
    rates = sizes.join(tilts, "source_key").select(
        "source_key", "size", "n", _rate(F.col("size"), F.col("tilt"), max_copies).alias("rate"))
    copies = cut_lineage(rates.groupBy("source_key").applyInPandas(
        _round_copies(max_copies), "source_key string, size long, n long, copies long"))

    # Documents of one size share their copies evenly; the remainder goes to the first in hash order. A size that
    # very many documents have is ranked in several parts, each starting after the counts of those before it.
    parts = F.ceil(F.col("n") / _ROWS_PER_SALT)
    split = (base.join(copies, ["source_key", "size"])
             .withColumn("mix_hash", F.xxhash64("doc_id"))
             .withColumn("part", F.pmod(F.col("mix_hash"), parts)))
    per_part = split.groupBy("source_key", "size", "part").agg(F.count("*").alias("part_n"))
    before = Window.partitionBy("source_key", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_part.withColumn("start", F.coalesce(F.sum("part_n").over(before), F.lit(0))).drop("part_n")
    place = F.row_number().over(Window.partitionBy("source_key", "size", "part").orderBy("mix_hash", "doc_id"))
    whole = F.expr("copies div n")
    return (split.withColumn("place", place).join(starts, ["source_key", "size", "part"])
            .withColumn("copies", whole + (F.col("start") + F.col("place") <= F.col("copies") % F.col("n")).cast("long"))
            .join(targets.select("source_key", "source_size", "target"), "source_key")
            .select("doc_id", "id_key", "text_key", "size", "source_size", "target", "copies"))


def repeated_documents(docs: DataFrame, share: float = 1.0, weights=WEIGHTS, max_copies: int = 3) -> DataFrame:
    """The mix itself: ``docs``, all columns, each row as often as the mix takes it."""
    copies = with_size(mix_sources(docs, share, weights, max_copies).groupBy("id_key", "text_key")
                       .agg(F.sum("copies").alias("_copies"), F.count("*").alias("_rows")).where("_copies > 0")
                       .withColumnsRenamed({"id_key": "_id_key", "text_key": "_text_key"}))
    keyed = docs.select("*", *[k.alias(f"_{name}") for k, name in zip(row_key(), ("id_key", "text_key"))])
    taken = keyed.join(copies, ["_id_key", "_text_key"])
    equal = taken.where("_rows > 1").dropDuplicates(["_id_key", "_text_key"])  # equal rows share their copies
    times = F.explode(F.array_repeat(F.lit(0), F.col("_copies").cast("int"))).alias("_time")
    return taken.where("_rows = 1").union(equal).select(*docs.columns, times).drop("_time")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes, repeats counted."""
    mixed = mix_sources(documents(spark, data_dir))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
