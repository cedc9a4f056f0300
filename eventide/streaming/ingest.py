"""Continuous ingestion of the raw JSON event log.

New log files are read as a stream; each line is validated. Valid events go to
a typed table partitioned by event type and UTC date (the session time zone
should be UTC), invalid lines to a
quarantine table with ``file_path, line_no, reason``. Each micro-batch writes
into folders of its own batch id and a fresh attempt id; readers keep one copy
per ``(file_path, line_no)``, so a batch replayed after a restart repeats no
line, and the checkpoint makes sure none is skipped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.sources.event_log import EVENT_COLS, classify_lines

#: Size of the files of a batch: enough to keep a cluster busy, so that a batch's fixed cost doesn't count.
BATCH_BYTES = 256 << 20


def _write_batch(root: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        attempt = "a" + uuid.uuid4().hex
        # Both tables are written from lines that were parsed once.
        classified = classify_lines(batch).withColumn("_batch_id", F.lit(batch_id).cast("long")).persist()
        # The partition columns are derived copies; the data keeps event_type itself,
        # since partition folder names cannot tell an empty type from a missing one.
        valid = (classified.where(F.col("reason").isNull()).select(*EVENT_COLS, "_batch_id")
                 .withColumn("type_part", F.col("event_type"))
                 .withColumn("event_date", F.to_date("ts")))
        # A folder's rows come together first, else every task would write a file to every folder.
        valid.hint("rebalance", "type_part", "event_date").write.partitionBy("type_part", "event_date") \
            .parquet(f"{root}/events/batch_id={batch_id}/attempt={attempt}")
        classified.where(F.col("reason").isNotNull()) \
            .select("file_path", "line_no", "reason", "line", "_batch_id") \
            .write.parquet(f"{root}/quarantine/batch_id={batch_id}/attempt={attempt}")
        classified.unpersist()
    return process


def start_ingest_stream(spark: SparkSession, source: str, schema, root: str, checkpoint: str,
                        max_bytes_per_trigger: int = BATCH_BYTES, available_now: bool = True) -> StreamingQuery:
    """Start ingesting Parquet files of ``file_path, line_no, line`` rows arriving in ``source``.

    A batch takes as many waiting files as ``max_bytes_per_trigger`` allows, at least one.
    """
    stream = (spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes_per_trigger)
              .parquet(source).select("file_path", "line_no", "line"))
    writer = (stream.writeStream.foreachBatch(_write_batch(root))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _one_copy(df: DataFrame, cols: list[str]) -> DataFrame:
    first = F.min(F.struct("_batch_id", *[F.col(c) for c in cols])).alias("_r")
    return df.groupBy("file_path", "line_no").agg(first).select(
        "file_path", "line_no", *[F.col("_r")[c].alias(c) for c in cols])


def ingested_events(spark: SparkSession, root: str) -> DataFrame:
    """The typed event table: one row per valid line."""
    events = spark.read.parquet(f"{root}/events").drop("type_part", "event_date", "batch_id", "attempt")
    # Maps are not orderable; keep them as sorted entry arrays while choosing one copy.
    events = events.withColumn("properties", F.array_sort(F.map_entries("properties")))
    out = _one_copy(events, ["customer_id", "event_type", "ts", "properties"])
    return out.withColumn("properties", F.map_from_entries("properties")).select(*EVENT_COLS)


def quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine table: one row per invalid line with the reason."""
    return _one_copy(spark.read.parquet(f"{root}/quarantine").drop("batch_id", "attempt"), ["reason", "line"])
