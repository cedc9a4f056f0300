"""Customer features at many regular points in time ("snapshots") from one scan of the events.

A training set that repeats a question every week ("who has not paid yet, and
will they?") needs every customer's features as they stood at each of those
moments. Joining events to all later snapshots would multiply the event table
by their number. Instead, each event is counted once, in the *slot* of the
first snapshot that can know of it. A slot's state per customer is a handful of
numbers (first and last time per type, events within the window), merged
forward from slot to slot: only these states, at most one per customer and
snapshot, are ever ordered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import MICROS_PER_SECOND


def _whole(value: Column, divisor: int) -> Column:
    """``value / divisor`` for longs, rounded down."""
    return ((value - F.pmod(value, F.lit(divisor))) / F.lit(divisor)).cast("long")


def open_customers(events: DataFrame, target_event: str, feature_types: Sequence[str], first_us: int,
                   step_us: int, snapshots: int, period_secs: int = 86400, total_types: Sequence[str] = (),
                   keys: Sequence[str] = ("customer_id",), known_us: str = "ts_us") -> DataFrame:
    """Each snapshot's open customers: those with a feature event but no target event before it.

    ``events`` holds ``*keys, event_id, event_type, ts_us``; the snapshots are
    ``first_us + i * step_us`` for ``i < snapshots``. The result has ``*keys,
    snapshot_us, target_us`` (the first target event of all, at or after the
    snapshot, or null) and per feature type ``count_<t>_<period>s``,
    ``last_<t>_secs`` and ``first_<t>_secs``, and ``count_<t>_all`` for
    ``total_types``. Events at or after a snapshot change nothing but ``target_us``.

    ``known_us`` names the time from which an event may be used, never earlier
    than ``ts_us`` (its arrival, say). Rows equal in keys, id, type and time
    are one event. For ``total_types`` they must also agree in ``known_us``.

    The period may not exceed the step, so that a window lies within one slot.
    A customer without a key value (null) is a customer like any other; events
    of other types than those named are ignored.
    """
    if period_secs * MICROS_PER_SECOND > step_us:
        raise ValueError("the counted period must not be longer than the time between snapshots")
    keys = list(keys)
    known, ts, kind = F.col(known_us), F.col("ts_us"), F.col("event_type")
    slot = F.greatest(F.lit(0), F.least(F.lit(snapshots), _whole(known - F.lit(first_us), step_us) + 1)).cast("int")
    rows = events.where(kind.isin([*feature_types, target_event])).withColumn("_slot", slot)
    age = F.lit(first_us) + F.col("_slot") * F.lit(step_us) - ts
    recent = (F.col("_slot") < snapshots) & (kind != target_event) & (age < F.lit(period_secs * MICROS_PER_SECOND))
    # Only counted events keep their identity; all others of a customer, slot
    # and type collapse into one row before the shuffle.
    counted = recent | kind.isin(list(total_types))
    once = (rows.withColumn("_recent", recent)
            .withColumn("_id", F.when(counted, F.col("event_id"))).withColumn("_at", F.when(counted, ts))
            .groupBy(*keys, "_slot", "event_type", "_recent", "_id", "_at")
            .agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"), F.min(known).alias("_known")))
    aggs = [F.min(F.when(kind == target_event, F.col("_first"))).alias("_target"),
            F.min(F.when(kind == target_event, F.col("_known"))).alias("_target_known")]
    for i, t in enumerate(feature_types):
        aggs += [F.count(F.when((kind == t) & F.col("_recent"), 1)).alias(f"_n{i}"),
                 F.min(F.when(kind == t, F.col("_first"))).alias(f"_first{i}"),
                 F.max(F.when(kind == t, F.col("_last"))).alias(f"_last{i}")]
    aggs += [F.count(F.when(kind == t, 1)).alias(f"_all{i}") for i, t in enumerate(total_types)]
    states = once.groupBy(*keys, "_slot").agg(*aggs)

    every = Window.partitionBy(*keys)
    upto = every.orderBy("_slot").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = states.select(
        *keys, "_slot", F.lead("_slot", 1, snapshots).over(every.orderBy("_slot")).alias("_next"),
        F.min("_target").over(every).alias("target_us"), F.min("_target_known").over(every).alias("_target_known"),
        *[F.col(f"_n{i}") for i in range(len(feature_types))],
        *[F.min(f"_first{i}").over(upto).alias(f"_first{i}") for i in range(len(feature_types))],
        *[F.max(f"_last{i}").over(upto).alias(f"_last{i}") for i in range(len(feature_types))],
        *[F.sum(f"_all{i}").over(upto).alias(f"_all{i}") for i in range(len(total_types))])
    # A state holds from its own snapshot until the customer's next one.
    held = merged.where(F.col("_slot") < snapshots).withColumn(
        "_i", F.explode(F.sequence(F.col("_slot"), F.col("_next") - 1)))
    held = held.withColumn("snapshot_us", F.lit(first_us) + F.col("_i") * F.lit(step_us))
    seen = F.coalesce(*[F.col(f"_first{i}") for i in range(len(feature_types))]).isNotNull()
    unpaid = F.col("_target_known").isNull() | (F.col("_target_known") >= F.col("snapshot_us"))
    out = []
    for i, t in enumerate(feature_types):
        out += [F.when(F.col("_i") == F.col("_slot"), F.col(f"_n{i}")).otherwise(0).cast("long")
                .alias(f"count_{t}_{period_secs}s"),
                _whole(F.col("snapshot_us") - F.col(f"_last{i}"), MICROS_PER_SECOND).alias(f"last_{t}_secs"),
                _whole(F.col("snapshot_us") - F.col(f"_first{i}"), MICROS_PER_SECOND).alias(f"first_{t}_secs")]
    out += [F.col(f"_all{i}").alias(f"count_{t}_all") for i, t in enumerate(total_types)]
    return held.where(seen & unpaid).select(*keys, "snapshot_us", "target_us", *out)
