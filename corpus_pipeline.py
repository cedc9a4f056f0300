"""From raw documents to packed training tokens.

Each stage works on all that the stage before it kept: toxic documents go, one document of each group of near copies
stays, documents that hold benchmark passages go, sources are mixed to their target weights, and the rest is tokenised.
Results are written after each stage and read again, so that a lost executor costs one stage at most.

Null and empty texts are kept as documents without words: they are neither toxic, alike nor contaminated, the mix never
takes them since they have no size, and so they have no tokens. Of equal texts the smallest ``doc_id`` stays. An empty
table passes through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.llm import contamination, mixing, near_copies, tokens, toxicity
from eventide.llm.common import documents
from eventide.session import new_run_dir, read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model of the labelled ones doesn't find toxic."""
    return toxicity.without_toxic(docs, toxicity.train(docs, read_table(spark, data_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.without_near_copies(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than a twentieth lies in benchmark passages."""
    return contamination.without_benchmark(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.repeated_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token files; returns where each document's ids lie in them."""
    return tokens.tokenized_documents(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("token output", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        out_dir = new_run_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, data_dir).write.parquet(out_dir)
        docs = spark.read.parquet(out_dir)
    return docs
