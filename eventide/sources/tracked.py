"""The typed event store (``tracked_events``) as the events timeline operators read.

Timeline operators take a normalised event frame::

    customer_id string, event_type string, ts_us long, <order columns>, [properties]

where the order columns break ties between events at the same instant
(``event_id`` here; ``file_path, line_no`` for the raw log).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.time import in_date_glob, micros

ORDER_COLS = ["event_id"]
#: Rows of the event store that one task sorts by event.
_TASK_ROWS = 250_000


TRACKED_EVENTS_SCHEMA = ("event_id long, instance string, company string, customer_id string, "
                         "event_type string, event_time timestamp, received_at timestamp, "
                         "properties map<string,string>")


def tenant_rows(tracked: DataFrame, instance: str, company: str,
                types: Iterable[str] | None = None, date_glob: str | None = None) -> DataFrame:
    """Rows of one tenant with a customer id, optionally limited to exact event types and a
    UTC date glob; deliveries are not yet collapsed."""
    cond = ((F.col("instance") == instance) & (F.col("company") == company)
            & F.col("customer_id").isNotNull())
    if types is not None:
        cond = cond & F.col("event_type").isin(list(types))
    else:
        cond = cond & F.col("event_type").isNotNull()
    if date_glob:
        cond = cond & in_date_glob(F.col("event_time"), date_glob)
    return tracked.where(cond)


def tenant_events(tracked: DataFrame, instance: str, company: str,
                  types: Iterable[str] | None = None, date_glob: str | None = None,
                  with_properties: bool = False, dedupe: bool = True,
                  extra: dict[str, Column] | None = None) -> DataFrame:
    """Events of one tenant, optionally limited to exact event types and a UTC date glob.

    Anonymous events (null ``customer_id``) are dropped. Types compare exactly,
    so ``'Payment'`` is not ``'payment'``. Repeated deliveries of one
    ``event_id`` become one event, the first to arrive.

    ``extra`` adds columns computed per row before de-duplication (for example a
    flag read from ``properties``), so only the value, not the source columns,
    travels through the shuffle.
    """
    return first_events(tenant_rows(tracked, instance, company, types, date_glob),
                        with_properties, dedupe, extra)


def first_events(rows: DataFrame, with_properties: bool = False, dedupe: bool = True,
                 extra: dict[str, Column] | None = None) -> DataFrame:
    """Rows in the timeline operators' form, one per ``event_id`` (the first delivery)."""
    extra = extra or {}
    if extra:
        rows = rows.select("*", *[c.alias(name) for name, c in extra.items()])
    cols = ["customer_id", "event_type", "event_time", *extra]
    if with_properties:
        cols.append("properties")
    events = rows
    if not dedupe:
        return events.select("event_id", *cols).withColumn("ts_us", micros("event_time"))
    # One row per event_id: the first delivery (earliest received_at, ties broken
    # by content). A single partial/final aggregate on event_id, so repeated
    # copies collapse map-side before the shuffle.
    fields = [F.col(c) for c in cols]
    if with_properties:
        fields[-1] = F.array_sort(F.map_entries("properties")).alias("properties")
    first = F.min(F.struct(F.col("received_at"), *fields)).alias("_first")
    events = events.groupBy("event_id").agg(first)
    out = [F.col("_first")[c].alias(c) for c in cols]
    if with_properties:
        out[-1] = F.map_from_entries(F.col("_first")["properties"]).alias("properties")
    return events.select("event_id", *out).withColumn("ts_us", micros("event_time"))


def first_deliveries(tracked: DataFrame, among: Column | None = None) -> DataFrame:
    """One row per ``event_id``: the first delivery's columns, ``first_received_at`` and
    ``deliveries`` (number of rows). With ``among``, only rows for which it holds are looked at.

    Whole rows are sorted by event for this, so they are dealt to a number of tasks
    that grows with the table, and a task's memory doesn't. The deliveries of one
    event meet in one task.
    """
    cols = ["instance", "company", "customer_id", "event_type", "event_time"]
    entries = F.array_sort(F.map_entries("properties")).alias("properties")
    first = F.min(F.struct("received_at", *cols, entries)).alias("_first")
    tasks = 8 + tracked.count() // _TASK_ROWS
    rows = tracked if among is None else tracked.where(among)
    per = rows.repartition(tasks, "event_id").groupBy("event_id").agg(first, F.count(F.lit(1)).alias("deliveries"))
    return per.select("event_id", *[F.col("_first")[c].alias(c) for c in cols],
                      F.map_from_entries(F.col("_first")["properties"]).alias("properties"),
                      F.col("_first")["received_at"].alias("first_received_at"), "deliveries")
