"""Cohorts: time ranges, per-type event conditions, funnels and attribute filters.

A funnel of steps ``s1..sk`` within ``D`` passes for a customer when events
``e1 < ... < ek`` (in time, then id, order) of those types exist with every
gap at most ``D``. Step ``i`` is evaluated for every event of type ``si`` as
"the latest valid end of step ``i - 1`` strictly before me is at most ``D``
earlier": the latest start always fits best, so an early start that times out
never hides a later one that fits. Each step is one exclusive running max over
the customer's events, computed with range partitioning, so a heavy customer
is spread over many tasks.

A cohort definition is an OR of AND groups of (possibly negated) terms. "Did
this at all" terms are conditions on single events, all evaluated as flags of
one aggregate per customer; repeated deliveries can't change them, so events
need no de-duplication. Longer funnels and attributes are sets of customers,
joined to those flags.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.time import to_micros
from eventide.operators.prefix import running_aggs


def in_time_range(ts, start_us: int, end_us: int) -> Column:
    """``start <= ts < end`` (half-open)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return (ts >= F.timestamp_micros(F.lit(start_us))) & (ts < F.timestamp_micros(F.lit(end_us)))


def property_equals(name: str, value: str) -> Column:
    """``properties[name]`` exactly equals ``value``; a missing key or NULL map is false."""
    return F.coalesce(F.try_element_at(F.col("properties"), F.lit(name)) == F.lit(value), F.lit(False))


def event_filter(conditions: dict[str, Column | None]) -> Column:
    """OR over event types, each with its own condition (None: any event of the type)."""
    out = None
    for event_type, cond in conditions.items():
        term = F.col("event_type") == event_type
        if cond is not None:
            term = term & cond
        out = term if out is None else out | term
    return out


def is_step(step: str | Column) -> Column:
    """A funnel step as a condition on the event row: an event type, or any condition (null is false)."""
    return F.col("event_type") == step if isinstance(step, str) else F.coalesce(step, F.lit(False))


def funnel_progress(events: DataFrame, steps: Sequence[str | Column], within_us: int | None,
                    order_cols: Sequence[str] = ("event_id",), repeated: bool = False) -> DataFrame:
    """Events of the funnel's steps with ``valid_<i>`` per step (the event ends a
    passing funnel of the first ``i`` steps) and ``start_<i>``, the time of the
    latest valid end of step ``i - 1`` before it.

    With ``repeated``, ``events`` may hold an event several times.
    """
    flags = [F.coalesce(is_step(s), F.lit(False)).alias(f"_is_{i}") for i, s in enumerate(steps, start=1)]
    ev = events.select("customer_id", "ts_us", *order_cols, *flags) \
        .where(F.greatest("_is_1", *[f"_is_{i}" for i in range(1, len(steps) + 1)]))
    if repeated:
        ev = ev.distinct()
    ev = ev.withColumn("valid_1", F.col("_is_1"))
    for i in range(2, len(steps) + 1):
        prev_end = F.when(F.col(f"valid_{i - 1}"), F.col("ts_us"))
        ev = ev.withColumn("_prev_end", prev_end)
        # Every step reuses the first step's range partitioning.
        ev = running_aggs(ev, ["customer_id"], ["ts_us", *order_cols],
                          {f"start_{i}": ("max", "_prev_end")}, exclusive=True,
                          keep_ranges=True).drop("_prev_end")
        fits = F.col(f"start_{i}").isNotNull()
        if within_us is not None:
            fits = fits & (F.col("ts_us") - F.col(f"start_{i}") <= F.lit(within_us))
        ev = ev.withColumn(f"valid_{i}", F.col(f"_is_{i}") & fits)
    return ev.drop(*[c for c in ev.columns if c.startswith(("_eventide_range", "_is_"))])


def funnel_completions(events: DataFrame, steps: Sequence[str | Column], within_us: int | None,
                       order_cols: Sequence[str] = ("event_id",), repeated: bool = False) -> DataFrame:
    """Customers passing the whole funnel: ``customer_id, started_us, completed_us`` of the
    earliest completing event and the latest previous-step end before it."""
    k = len(steps)
    prog = funnel_progress(events, steps, within_us, order_cols, repeated).where(F.col(f"valid_{k}"))
    start = F.col("ts_us") if k == 1 else F.col(f"start_{k}")
    first = F.min(F.struct("ts_us", *order_cols, start.alias("_start"))).alias("_first")
    return prog.groupBy("customer_id").agg(first).select(
        "customer_id", F.col("_first")["_start"].alias("started_us"),
        F.col("_first")["ts_us"].alias("completed_us"))


def funnel_step_reach(events: DataFrame, steps: Sequence[str], within_us: int | None,
                      order_cols: Sequence[str] = ("event_id",)) -> DataFrame:
    """``step, event_type, customers``: customers passing the funnel of the first ``step`` steps."""
    prog = funnel_progress(events, steps, within_us, order_cols)
    flags = prog.groupBy("customer_id").agg(
        *[F.max(F.col(f"valid_{i}").cast("int")).alias(f"r{i}") for i in range(1, len(steps) + 1)])
    totals = flags.agg(*[F.coalesce(F.sum(f"r{i}"), F.lit(0)).cast("long").alias(f"r{i}")
                         for i in range(1, len(steps) + 1)])
    rows = F.inline(F.array(*[
        F.struct(F.lit(i).alias("step"), F.lit(t).alias("event_type"), F.col(f"r{i}").alias("customers"))
        for i, t in enumerate(steps, start=1)]))
    return totals.select(rows)


def funnel_step_gaps(events: DataFrame, steps: Sequence[str], within_us: int | None,
                     order_cols: Sequence[str] = ("event_id",), accuracy: int = 10_000) -> DataFrame:
    """``step, event_type, customers, median_gap_secs, p90_gap_secs`` for steps 2..k: for each
    customer's first passing event of the step, the time since the step before it
    (sketched quantiles, rank error ``1 / accuracy``)."""
    prog = funnel_progress(events, steps, within_us, order_cols)
    parts = []
    for i in range(2, len(steps) + 1):
        first = (prog.where(F.col(f"valid_{i}"))
                 .groupBy("customer_id")
                 .agg(F.min(F.struct("ts_us", *order_cols, F.col(f"start_{i}").alias("_s"))).alias("_f")))
        gap = (F.col("_f")["ts_us"] - F.col("_f")["_s"]) / F.lit(1_000_000.0)
        parts.append(first.agg(
            F.count(F.lit(1)).alias("customers"),
            F.percentile_approx(gap, 0.5, accuracy).alias("median_gap_secs"),
            F.percentile_approx(gap, 0.9, accuracy).alias("p90_gap_secs"))
            .select(F.lit(i).alias("step"), F.lit(steps[i - 1]).alias("event_type"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def did_funnel(events: DataFrame, steps: Sequence[str | Column], within_us: int | None = None,
               order_cols: Sequence[str] = ("event_id",), repeated: bool = False) -> DataFrame:
    """``customer_id`` of customers passing the funnel."""
    return funnel_completions(events, steps, within_us, order_cols, repeated).select("customer_id")


def attribute_in(profiles: DataFrame, attribute: str, values: Sequence[str]) -> DataFrame:
    """``customer_id`` of profiles whose attribute exactly equals one of ``values`` (NULL never)."""
    return profiles.where(F.col(attribute).isin(list(values))).select("customer_id").distinct()


@dataclass
class Term:
    """One condition of a cohort and whether the definition negates it.

    ``members`` is either a set of customers (``customer_id``) or a condition on
    event rows, met by the customers with at least one such event.
    """
    members: DataFrame | Column
    negate: bool = False


def evaluate_cohort(events: DataFrame, groups: Sequence[Sequence[Term]]) -> DataFrame:
    """``customer_id, member`` of every customer with events: OR over groups of AND over
    (possibly negated) terms. Events may be repeated."""
    terms = [t for group in groups for t in group]
    did = [F.max(is_step(t.members)).alias(f"_t{i}") for i, t in enumerate(terms) if isinstance(t.members, Column)]
    out = events.groupBy("customer_id").agg(*did) if did else events.select("customer_id").distinct()
    for i, t in enumerate(terms):
        if not isinstance(t.members, Column):
            members = t.members.select("customer_id").distinct().withColumn(f"_t{i}", F.lit(True))
            out = out.join(members, "customer_id", "left")
    n, member = 0, F.lit(False)
    for group in groups:
        every = F.lit(True)
        for term in group:
            has = F.coalesce(F.col(f"_t{n}"), F.lit(False))
            every, n = every & (~has if term.negate else has), n + 1
        member = member | every
    return out.select("customer_id", member.alias("member"))


_UNIT_SECONDS = {"seconds": 1, "minutes": 60, "hours": 3600, "days": 86400, "weeks": 7 * 86400}


def duration_us(duration_filter: dict | None) -> int | None:
    """Microseconds of an enabled ``{"enabled", "duration": {"count", "units"}}`` limit, else None."""
    if not duration_filter or not duration_filter.get("enabled"):
        return None
    d = duration_filter["duration"]
    return int(d["count"]) * _UNIT_SECONDS[d["units"]] * 1_000_000


def in_dates(date_filter: dict | None) -> Column:
    """Events within ``{"from", "to"}``, ISO dates or times in UTC; the end is excluded and
    a missing side is open."""
    out = F.lit(True)
    for side, holds in (("from", lambda ts, at: ts >= at), ("to", lambda ts, at: ts < at)):
        if (date_filter or {}).get(side):
            at = to_micros(_dt.datetime.fromisoformat(date_filter[side]))
            out = out & holds(F.col("event_time"), F.timestamp_micros(F.lit(at)))
    return out


def _equals(value: Column, constraint: dict) -> Column:
    if constraint.get("operator") != "equals":
        raise ValueError(f"unsupported operator {constraint.get('operator')!r}")
    return F.coalesce(value.isin(list(constraint["operands"])), F.lit(False))


def step_condition(step: dict) -> Column:
    """A funnel step ``{"type", "filter": [{"property", "constraint"}, ...]}`` as a condition on
    event rows. A missing property or a null map fails its constraint."""
    out = F.col("event_type") == step["type"]
    for f in step.get("filter") or []:
        out = out & _equals(F.try_element_at(F.col("properties"), F.lit(f["property"])), f["constraint"])
    return out


def definition_terms(definition: dict, events: DataFrame, profiles: DataFrame | None = None) -> list[list[Term]]:
    """Cohort terms of a definition (``or_filters`` of ``and_filters``), built from funnel
    filters (steps with property conditions, a date range, a time limit between steps) and
    attribute filters (string ``equals``). Events may be repeated."""
    groups = []
    for or_item in definition.get("or_filters", []):
        terms = []
        for and_item in or_item.get("and_filters", []):
            f = and_item["filter"]
            if f["type"] == "funnel_steps":
                steps = [step_condition(s) & in_dates(f.get("date_filter")) for s in f["steps"]]
                within = duration_us(f.get("duration_filter"))
                members = steps[0] if len(steps) == 1 else did_funnel(events, steps, within, repeated=True)
            elif f["type"] == "attribute":
                members = profiles.where(_equals(F.col(f["attribute"]["property"]), f["constraint"]))
            else:
                raise ValueError(f"unsupported cohort filter {f['type']!r}")
            terms.append(Term(members, bool(and_item.get("negate", False))))
        groups.append(terms)
    return groups


def labelled_cohort(definition: dict, events: DataFrame, profiles: DataFrame | None = None) -> DataFrame:
    """``customer_id, label``: the eligible cohort of a definition, 1 for members of its target cohort.

    The definition's own ``date_filter`` limits every event that either cohort looks at.
    """
    events = events.where(in_dates(definition.get("date_filter")))
    eligible = evaluate_cohort(events, definition_terms(definition["eligible_customer_filter"], events, profiles))
    target = evaluate_cohort(events, definition_terms(definition["target_customer_filter"], events, profiles))
    return (eligible.where("member").select("customer_id")
            .join(target, "customer_id")
            .select("customer_id", F.col("member").cast("int").alias("label")))
