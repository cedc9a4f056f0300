"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import cut_lineage, read_table

_ROW_BITS = 33


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a folder of Parquet tables."""
    return read_table(spark, data_dir, "documents")


def numbered(df: DataFrame, *order, out: str = "row_no") -> DataFrame:
    """Number all rows from 0 in ``order`` without bringing them into one task.

    Rows are range-partitioned, sorted and written once to the shared checkpoint folder, so
    that partition numbers are frozen; each partition then starts after the sizes of those before it.
    """
    ids = F.monotonically_increasing_id()
    placed = cut_lineage(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_id", ids))
    part = F.shiftright("_id", _ROW_BITS)
    sizes = {r["part"]: r["n"] for r in placed.groupBy(part.alias("part")).agg(F.count("*").alias("n")).collect()}
    starts, total = [], 0
    for p in sorted(sizes):
        starts.append((p, total))
        total += sizes[p]
    offsets = df.sparkSession.createDataFrame(starts or [(0, 0)], "_part long, _start long")
    seq = F.col("_id").bitwiseAND((1 << _ROW_BITS) - 1)
    return (placed.withColumn("_part", part).join(offsets, "_part")
            .withColumn(out, F.col("_start") + seq).drop("_id", "_part", "_start"))


def with_size(df: DataFrame, broadcast_rows: int = 500_000) -> DataFrame:
    """Materialise ``df``; mark it for broadcast if it has at most ``broadcast_rows`` (narrow) rows."""
    df = cut_lineage(df)
    return F.broadcast(df) if df.count() <= broadcast_rows else df


def row_key() -> list:
    """Columns that tell rows apart by ``doc_id`` and ``text``, nulls included; equal rows share them."""
    return [F.coalesce(F.col("doc_id").cast("string"), F.lit("null")).alias("id_key"),
            F.xxhash64(F.col("text").isNull(), "text").alias("text_key")]


@contextmanager
def small_batches(spark: SparkSession, size: str = "4m"):
    """Within this block, jobs hand rows to Python in Arrow batches of about ``size``.

    An executor holds a batch several times, in the JVM's direct memory and in the Python worker, for each running task.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name, None)
    spark.conf.set(name, size)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def text_slices(batches: Iterator[pa.RecordBatch], text_bytes: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces of about ``text_bytes`` of ``text``."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
        cuts = np.flatnonzero(np.diff(size // text_bytes)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
            if b > a:
                yield batch.slice(a, b - a)


def word_pieces(texts: pa.Array, spaces: bytes = b" ", marks: bytes = b"", table: bytes | None = None,
                accented: bool = False) -> tuple[pa.Array, np.ndarray]:
    """``texts`` cut before every one of ``spaces`` that follows a visible character, and the number of pieces of each.

    Common tokenizers never join what stands on both sides of such a cut, so a text's tokens are those of its pieces,
    of which a corpus has far fewer different ones. With ``marks``, there is also a cut before each of these
    that follows an ASCII letter or digit, and with ``accented`` also where it follows a letter from U+00C0 to U+00FF.
    ``table`` replaces bytes first, as in ``bytes.translate``. Empty texts have no pieces; nulls count as empty.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]] if data else np.zeros(0, np.uint8)
    ends = ends - ends[0]
    if table:
        raw = np.frombuffer(raw.tobytes().translate(table), np.uint8)
    kind = np.zeros(256, np.uint8)
    kind[0x21:0x7F] = 1
    kind[[c for c in range(128) if chr(c).isalnum()]] = 3
    before = np.concatenate([[0], kind[raw[:-1]]]) if len(raw) else np.zeros(0, np.uint8)
    # No two-byte character from U+00C0 on is white space.
    before[2:] |= (raw[1:-1] >= 0x80) & (raw[:-2] >= 0xC3) & (raw[:-2] < 0xE0)
    if accented:
        before[2:] |= np.uint8(3) * ((raw[:-2] == 0xC3) & (raw[1:-1] != 0x97) & (raw[1:-1] != 0xB7))  # not the signs for times and divided
    # A cut needs one of these bits before a space, both before a mark.
    needed = np.full(256, 4, np.uint8)
    needed[list(marks)] = 3
    needed[list(spaces)] = 1
    cut = before >= needed[raw]
    cut[ends[:-1][np.diff(ends) > 0]] = True
    starts = np.flatnonzero(cut)
    places = np.concatenate([starts, [len(raw)]])
    pieces = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(places), pa.py_buffer(np.ascontiguousarray(raw)))
    return pieces, np.diff(np.searchsorted(starts, ends))
