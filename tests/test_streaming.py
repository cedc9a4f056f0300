"""Streams fed with small files written by the test, stopped and restarted in between."""

import datetime as dt
import tempfile

import pytest
from eventide.sources.configs import JobConfig
from eventide.sources.tracked import TRACKED_EVENTS_SCHEMA
from eventide.streaming import ingest

T0 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def _t(hours):
    return T0 + dt.timedelta(hours=hours)


CFG = JobConfig("conv-test", "EU1", "acme", "payment", ("session_start", "page_view", "payment"),
                "2026-*", (86400,), int((T0 + dt.timedelta(days=60)).timestamp() * 1_000_000))
CHURN = JobConfig("churn-test", "EU1", "acme", "campaign", ("login", "campaign", "Nightly"),
                  "2026-*", (1, 3), int((T0 + dt.timedelta(days=20)).timestamp() * 1_000_000))

# Events made up for the test: (event_id, customer, type, event hours, arrival hours, properties).
ARRIVALS = [
    [(1, "a", "session_start", 0, 0, {}), (2, "a", "page_view", 5, 5, {}), (3, "b", "session_start", 1, 1, {}),
     (10, "c", "campaign", 2, 2, {"status": "delivered"}), (11, "c", "login", 1, 2, {})],
    [(4, "a", "payment", 30, 30, {}), (5, "a", "session_start", 40, 40, {}), (2, "a", "page_view", 5, 41, {}),
     (12, "c", "login", 30, 31, {})],
    # Late: an earlier payment moves a's anchor back; b converts; a newer campaign moves c's anchor on.
    [(6, "a", "payment", 3, 60, {}), (7, "b", "payment", 50, 61, {}), (8, "b", "page_view", 49, 62, {}),
     (13, "c", "campaign", 40, 63, {"status": "delivered"}), (14, "c", "campaign", 1, 64, {"status": "delivered"})],
]


def _rows(batch):
    return [(eid, "EU1", "acme", cust, typ, _t(h), _t(a), props) for eid, cust, typ, h, a, props in batch]


def _run(spark, start_fn, table_fn, cfg, compact_fn=None):
    work = tempfile.mkdtemp(prefix="eventide-stream-", dir="/tmp")
    for i, batch in enumerate(ARRIVALS):
        if compact_fn is not None and i == 2:
            compact_fn(spark, f"{work}/table", cfg)
        spark.createDataFrame(_rows(batch), TRACKED_EVENTS_SCHEMA).coalesce(1) \
            .write.parquet(f"{work}/src/arrival-{i}")
        # Each arrival is processed by a fresh start from the same checkpoint.
        q = start_fn(spark, f"{work}/src/*", f"{work}/table", f"{work}/ckpt", cfg)
        q.awaitTermination()
        q.stop()
    every = spark.createDataFrame([r for b in ARRIVALS for r in _rows(b)], TRACKED_EVENTS_SCHEMA)
    return table_fn(spark, f"{work}/table", cfg), every


def test_waiting_files_share_a_batch_and_folders_get_one_file(spark, tmp_path):
    line = '{"type":"add_event","data":{"customer_id":"a","type":"login","timestamp":1770000000}}'  # made up for the test
    rows = [(f"f{i}", 1, line) for i in range(12)]
    spark.createDataFrame(rows, "file_path string, line_no long, line string").repartition(4).write.parquet(f"{tmp_path}/src/a")
    q = ingest.start_ingest_stream(spark, f"{tmp_path}/src/*", "file_path string, line_no long, line string",
                                   f"{tmp_path}/out", f"{tmp_path}/ckpt")
    q.awaitTermination()
    q.stop()
    assert len(list(tmp_path.glob("out/events/**/*.parquet"))) == 1
    assert ingest.ingested_events(spark, f"{tmp_path}/out").count() == 12
