"""Per-customer timelines: anchors, kept history, ages and feature aggregates.

Two anchor rules drive everything:

* **conversion** -- the customer's first target event; a customer without one
  is labelled 0 and anchored at their last event (or at a fixed ``as_of``);
* **churn** -- the customer's latest delivered campaign; customers without one
  have no row, and the label says whether that anchor is older than a horizon.

Events at or before the anchor in ``(ts, order columns)`` order are *kept*;
ages are measured back from the anchor. The plan never materialises a
timeline: anchors are one partial aggregate per customer, joined back to the
events (hot customers salted, see :mod:`eventide.operators.keyed_join`), and
every feature is a conditional aggregate over the joined rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.time import MICROS_PER_DAY, MICROS_PER_SECOND, from_micros
from eventide.operators.keyed_join import DEFAULT_ROWS_PER_TASK, join_per_key
from eventide.operators.prefix import running_aggs

#: Event types that only give churn context and never yield churn features.
CHURN_CONTEXT_TYPES = ("campaign", "Nightly")


_TWO_64 = Decimal(2 ** 64)
_TWO_63 = Decimal(2 ** 63)


def _key(order_cols: Sequence[str], packed: bool = False) -> Column:
    """The event order ``(ts_us, order columns)`` as one comparable value.

    With a single integral order column the pair is packed exactly into a
    decimal(38, 0), ``ts * 2^64 + (order + 2^63)``, whose min/max run as hash
    aggregates; otherwise it is a struct (sort-based aggregates).
    """
    if packed:
        return (F.col("ts_us").cast("decimal(38,0)") * F.lit(_TWO_64).cast("decimal(38,0)")
                + (F.col(order_cols[0]).cast("decimal(38,0)") + F.lit(_TWO_63).cast("decimal(38,0)"))
                ).cast("decimal(38,0)")
    return F.struct(F.col("ts_us"), *[F.col(c) for c in order_cols])


def unpack_order(key: Column) -> Column:
    """The integral order value (``event_id``) of a packed order key."""
    d38 = "decimal(38,0)"
    return (F.pmod(key, F.lit(_TWO_64).cast(d38)) - F.lit(_TWO_63).cast(d38)).cast("long")


def _packable(events: DataFrame, order_cols: Sequence[str]) -> bool:
    if len(order_cols) != 1:
        return False
    return events.schema[order_cols[0]].dataType.typeName() in ("long", "integer", "short", "byte")


# --------------------------------------------------------------------------- anchors

def target_condition(target) -> Column:
    """The target as a condition: an event type name, or any boolean Column."""
    return F.col("event_type") == target if isinstance(target, str) else target


def conversion_anchors(events: DataFrame, target_event, order_cols: Sequence[str],
                       as_of_us: int | None = None) -> DataFrame:
    """One row per customer: ``customer_id, target_event, anchor_us, anchor_key, n_rows``.

    ``target_event`` is a type name or a condition on the event row.
    ``anchor_key`` is the anchor event's ``(ts_us, order columns)``; it is null
    when a non-converter is anchored at ``as_of_us`` (then everything up to that
    instant is kept).
    """
    packed = _packable(events, order_cols)
    key = _key(order_cols, packed)
    is_target = F.coalesce(target_condition(target_event), F.lit(False))
    agg = events.groupBy("customer_id").agg(
        F.min(F.when(is_target, key)).alias("_first_target"),
        F.min(F.when(is_target, F.col("ts_us"))).alias("_first_target_us"),
        F.max(key).alias("_last"),
        F.max("ts_us").alias("_last_us"),
        F.count(F.lit(1)).alias("n_rows"))
    converted = F.col("_first_target").isNotNull()
    if as_of_us is None:
        anchor_key = F.coalesce(F.col("_first_target"), F.col("_last"))
        anchor_us = F.coalesce(F.col("_first_target_us"), F.col("_last_us"))
    else:
        anchor_key = F.col("_first_target")
        anchor_us = F.coalesce(F.col("_first_target_us"), F.lit(as_of_us))
    return agg.select(
        "customer_id",
        converted.cast("int").alias("target_event"),
        anchor_us.alias("anchor_us"),
        anchor_key.alias("anchor_key"),
        "n_rows")


def is_delivered_campaign(activity_type: str = "campaign", status: str = "delivered") -> Column:
    """An event that anchors churn: the activity type with ``properties['status']`` exactly ``status``."""
    return ((F.col("event_type") == activity_type)
            & F.coalesce(F.try_element_at(F.col("properties"), F.lit("status")) == status, F.lit(False)))


def churn_anchors(events: DataFrame, order_cols: Sequence[str], as_of_us: int,
                  horizon_days: int = 7, activity: Column | None = None) -> DataFrame:
    """One row per anchored customer: ``customer_id, target_event, anchor_us, anchor_key, n_rows``.

    The anchor is the latest activity event (a delivered campaign by default).
    ``target_event`` is 0 when the anchor is later than ``as_of - horizon``,
    else 1 (exactly the horizon counts as churned). The label never reads the
    clock.
    """
    activity = is_delivered_campaign() if activity is None else activity
    key = _key(order_cols, _packable(events, order_cols))
    agg = (events.groupBy("customer_id")
           .agg(F.max(F.when(activity, key)).alias("anchor_key"),
                F.max(F.when(activity, F.col("ts_us"))).alias("_anchor_us"),
                F.count(F.lit(1)).alias("n_rows"))
           .where(F.col("anchor_key").isNotNull()))
    horizon_us = horizon_days * MICROS_PER_DAY
    anchor_us = F.col("_anchor_us")
    return agg.select(
        "customer_id",
        F.when(anchor_us > F.lit(as_of_us - horizon_us), 0).otherwise(1).alias("target_event"),
        anchor_us.alias("anchor_us"),
        "anchor_key",
        "n_rows")


# --------------------------------------------------------------------------- history

def with_anchor(events: DataFrame, anchors: DataFrame, order_cols: Sequence[str],
                rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Join each event to its customer's anchor; add ``kept`` and ``age_us``.

    Customers absent from ``anchors`` lose their events (churn: no anchor).
    """
    joined = join_per_key(events, anchors, "customer_id", "n_rows", list(order_cols),
                          rows_per_task=rows_per_task)
    key = _key(order_cols, _packable(events, order_cols))
    kept = F.when(F.col("anchor_key").isNull(), F.col("ts_us") <= F.col("anchor_us")) \
        .otherwise(key <= F.col("anchor_key"))
    return (joined
            .withColumn("kept", kept)
            .withColumn("age_us", F.col("anchor_us") - F.col("ts_us")))


def age_seconds() -> Column:
    """Floored whole seconds of ``age_us`` (ages of kept events are never negative)."""
    return F.floor(F.col("age_us") / F.lit(MICROS_PER_SECOND)).cast("long")


def age_days() -> Column:
    """Unfloored days of ``age_us``."""
    return F.col("age_us") / F.lit(float(MICROS_PER_DAY))


def kept_history(events: DataFrame, anchors: DataFrame, order_cols: Sequence[str],
                 rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Only the kept events, each with its customer's anchor columns and ``age_us``."""
    return with_anchor(events, anchors, order_cols, rows_per_task).where("kept").drop("kept")


def customer_timeline(events: DataFrame, order_cols: Sequence[str],
                      num_ranges: int | None = None) -> DataFrame:
    """Add ``pos``: each event's 1-based position among its customer's events in time order.

    A running count over range-partitioned ``(customer_id, ts, order columns)``
    (see :mod:`eventide.operators.prefix`): one customer's events may span
    several tasks, however heavy the customer is.
    """
    out = running_aggs(events, ["customer_id"], ["ts_us", *order_cols], {"pos": ("sum", None)},
                       num_ranges=num_ranges)
    return out.withColumn("pos", F.col("pos").cast("long"))


# --------------------------------------------------------------------------- features

def _count_name(event_type: str, period) -> str:
    return f"count_{event_type}_all" if period is None else f"count_{event_type}_{period}s"


def conversion_feature_aggs(feature_types: Sequence[str], periods: Sequence,
                            is_feature: Column) -> list[Column]:
    """Per type: ``count_<t>_<p>s`` (age < p seconds; ``_all`` for period None),
    ``last_<t>_secs`` (min age) and ``first_<t>_secs`` (max age)."""
    secs = age_seconds()
    aggs = []
    for t in feature_types:
        m = is_feature & (F.col("event_type") == t)
        for p in periods:
            cond = m if p is None else m & (secs < F.lit(p))
            aggs.append(F.count(F.when(cond, 1)).alias(_count_name(t, p)))
        aggs.append(F.min(F.when(m, secs)).alias(f"last_{t}_secs"))
        aggs.append(F.max(F.when(m, secs)).alias(f"first_{t}_secs"))
    return aggs


def churn_feature_aggs(feature_types: Sequence[str], periods_days: Sequence,
                       is_feature: Column, recency: bool = True) -> list[Column]:
    """Per type: ``c<p>d_<t>`` (age < p days), and with ``recency`` ``dLast_<t>``
    (min days) and ``dFirst_<t>_days`` (max days)."""
    days = age_days()
    aggs = []
    for t in feature_types:
        m = is_feature & (F.col("event_type") == t)
        for p in periods_days:
            aggs.append(F.count(F.when(m & (days < F.lit(p)), 1)).alias(f"c{p}d_{t}"))
        if recency:
            aggs.append(F.min(F.when(m, days)).alias(f"dLast_{t}"))
            aggs.append(F.max(F.when(m, days)).alias(f"dFirst_{t}_days"))
    return aggs


def wide_features(joined: DataFrame, aggs: list[Column]) -> DataFrame:
    """One row per customer of ``with_anchor`` output: label, anchor time and ``aggs``.

    Customers whose every event is excluded keep their row (counts 0, ages null).
    """
    return (joined.groupBy("customer_id")
            .agg(F.max("target_event").alias("target_event"),
                 F.max("anchor_us").alias("_anchor_us"),
                 *aggs)
            .withColumn("target_events_ts", from_micros("_anchor_us"))
            .drop("_anchor_us"))


def conversion_features(events: DataFrame, target_event, feature_types: Sequence[str],
                        periods: Sequence = (86400,), order_cols: Sequence[str] = ("event_id",),
                        as_of_us: int | None = None,
                        rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Wide conversion features: ``customer_id, target_event, target_events_ts`` then,
    per feature type, the window counts, ``last_<t>_secs`` and ``first_<t>_secs``.
    Target events (a type name or a condition) give no features."""
    anchors = conversion_anchors(events, target_event, order_cols, as_of_us)
    joined = with_anchor(events, anchors, order_cols, rows_per_task)
    is_feature = F.col("kept") & ~F.coalesce(target_condition(target_event), F.lit(False))
    out = wide_features(joined, conversion_feature_aggs(feature_types, periods, is_feature))
    cols = ["customer_id", "target_event", "target_events_ts"]
    for t in feature_types:
        cols += [_count_name(t, p) for p in periods] + [f"last_{t}_secs", f"first_{t}_secs"]
    return out.select(*[F.col(f"`{c}`") for c in cols])


def churn_features(events: DataFrame, feature_types: Sequence[str], as_of_us: int,
                   horizon_days: int = 7, periods_days: Sequence = (3,),
                   order_cols: Sequence[str] = ("event_id",), recency: bool = True,
                   context_types: Sequence[str] = CHURN_CONTEXT_TYPES,
                   rows_per_task: int = DEFAULT_ROWS_PER_TASK, activity: Column | None = None) -> DataFrame:
    """Wide churn features: ``customer_id, target_event, target_events_ts`` then, per
    feature type, ``c<p>d_<t>`` and (with ``recency``) ``dLast_<t>``, ``dFirst_<t>_days``.
    ``activity`` marks anchoring events (default: delivered campaigns, read from
    ``properties``)."""
    anchors = churn_anchors(events, order_cols, as_of_us, horizon_days, activity)
    joined = with_anchor(events, anchors, order_cols, rows_per_task)
    is_feature = F.col("kept") & ~F.col("event_type").isin(list(context_types))
    out = wide_features(joined, churn_feature_aggs(feature_types, periods_days, is_feature, recency))
    cols = ["customer_id", "target_event", "target_events_ts"]
    for t in feature_types:
        cols += [f"c{p}d_{t}" for p in periods_days]
        if recency:
            cols += [f"dLast_{t}", f"dFirst_{t}_days"]
    return out.select(*[F.col(f"`{c}`") for c in cols])


def long_conversion_features(events: DataFrame, target_event: str, periods: Sequence[int],
                             order_cols: Sequence[str] = ("event_id",),
                             rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Conversion features in long form, one row per customer, feature type with a kept
    event, and period: ``customer_id, target_event, event_type, period_secs,
    count_in_period, last_secs, first_secs``. Suits many types and windows, and type
    names that are awkward as column names."""
    anchors = conversion_anchors(events, target_event, order_cols)
    kept = kept_history(events, anchors, order_cols, rows_per_task) \
        .where(F.col("event_type") != target_event)
    secs = age_seconds()
    per_type = kept.groupBy("customer_id", "event_type").agg(
        F.max("target_event").alias("target_event"),
        F.min(secs).alias("last_secs"),
        F.max(secs).alias("first_secs"),
        *[F.count(F.when(secs < F.lit(p), 1)).alias(f"_n{i}") for i, p in enumerate(periods)])
    stacked = F.inline(F.array(*[
        F.struct(F.lit(int(p)).cast("long").alias("period_secs"), F.col(f"_n{i}").alias("count_in_period"))
        for i, p in enumerate(periods)]))
    return per_type.select("customer_id", "target_event", "event_type", stacked,
                           "last_secs", "first_secs")


def last_property_values(kept: DataFrame, order_cols: Sequence[str] = ("event_id",)) -> DataFrame:
    """``customer_id, event_type, prop, value``: for each property name on a customer's kept
    events of a type, its value on the newest such event (null values count)."""
    entries = kept.where(F.col("properties").isNotNull()).select(
        "customer_id", "event_type", "ts_us", *order_cols, F.explode("properties").alias("prop", "value"))
    latest = F.max(F.struct("ts_us", *order_cols, "value")).alias("_latest")
    return (entries.groupBy("customer_id", "event_type", "prop").agg(latest)
            .select("customer_id", "event_type", "prop", F.col("_latest")["value"].alias("value")))
