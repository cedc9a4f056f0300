"""Operators against direct Python statements of their rules, on small random inputs."""

import math
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eventide.operators import cohorts
from eventide.operators import timeline as tl

# EVENTIDE_EXAMPLES raises the number of random cases for a thorough run.
SETTINGS = settings(max_examples=int(os.environ.get("EVENTIDE_EXAMPLES", "12")), deadline=None,
                    suppress_health_check=list(HealthCheck))


def greedy_bins(values):
    total = len(values)
    present = sorted(v for v in values if v is not None)
    counts = {}
    for v in present:
        counts[v] = counts.get(v, 0) + 1
    rules, run, lo, b = [], 0, -math.inf, 1
    for v in sorted(counts):
        run += counts[v]
        if 5 * run >= total:
            rules.append(("interval", lo, float(v), b))
            lo, run, b = float(v), 0, b + 1
    if present:
        rules.append(("interval", lo, math.inf, b))
    nulls = total - len(present)
    if nulls:
        rules.append(("null", None, None, -1 if 5 * nulls >= total else 1))
    return sorted(rules, key=repr)


def frequency_bins(values):
    total = len(values)
    counts = {}
    for v in values:
        counts[v] = counts.get(v, 0) + 1
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))[:10]
    own = [(v, n) for v, n in ranked if 20 * n >= total]
    rules = {("category", v): i for i, (v, _) in enumerate(own, start=1)}
    left = total - sum(n for _, n in own)
    rules[("others", None)] = 0 if 20 * left > total else len(own)
    return rules


def funnel_passes(events, steps, within):
    """Any chain e1 < ... < ek of the step types with every gap <= within."""
    events = sorted(events, key=lambda e: (e[1], e[0]))
    ends = [e for e in events if e[2] == steps[0]]
    for step in steps[1:]:
        ends = [e for e in events if e[2] == step
                and any((p[1], p[0]) < (e[1], e[0]) and e[1] - p[1] <= within for p in ends)]
    return bool(ends)


EVENT = st.tuples(st.sampled_from(["u", "v", "w"]), st.integers(0, 30), st.sampled_from(["a", "b", "c"]))


@SETTINGS
@given(st.lists(EVENT, min_size=1, max_size=30))
def test_funnel_matches_chain_search(spark, raw):
    rows = [(c, i, t, ts) for i, (c, ts, t) in enumerate(raw)]
    df = spark.createDataFrame(rows, "customer_id string, event_id long, event_type string, ts_us long")
    got = {r["customer_id"] for r in cohorts.did_funnel(df, ["a", "b", "c"], 5).collect()}
    want = {c for c in {r[0] for r in rows}
            if funnel_passes([(r[1], r[3], r[2]) for r in rows if r[0] == c], ["a", "b", "c"], 5)}
    assert got == want


def conversion_row(events):
    events = sorted(events, key=lambda e: (e[1], e[0]))
    pay = [i for i, e in enumerate(events) if e[2] == "pay"]
    cut = pay[0] if pay else len(events) - 1
    anchor = events[cut][1]
    kept = [e for e in events[:cut + 1] if e[2] != "pay"]
    out = {"target_event": 1 if pay else 0}
    for t in ("a", "b"):
        ages = [(anchor - e[1]) // 1_000_000 for e in kept if e[2] == t]
        out[f"count_{t}_10s"] = sum(1 for a in ages if a < 10)
        out[f"last_{t}_secs"] = min(ages) if ages else None
        out[f"first_{t}_secs"] = max(ages) if ages else None
    return out


CONV_EVENT = st.tuples(st.sampled_from(["u", "v", "w"]), st.integers(0, 40_000_000),
                       st.sampled_from(["a", "b", "pay"]))


@SETTINGS
@given(st.lists(CONV_EVENT, min_size=1, max_size=30), st.sampled_from([2_000_000, 1]))
def test_conversion_features_match_the_timeline(spark, raw, rows_per_task):
    rows = [(c, i, t, ts) for i, (c, ts, t) in enumerate(raw)]
    df = spark.createDataFrame(rows, "customer_id string, event_id long, event_type string, ts_us long")
    out = tl.conversion_features(df, "pay", ["a", "b"], (10,), rows_per_task=rows_per_task)
    got = {r["customer_id"]: {k: v for k, v in r.asDict().items() if k not in ("customer_id", "target_events_ts")}
           for r in out.collect()}
    want = {c: conversion_row([(r[1], r[3], r[2]) for r in rows if r[0] == c]) for c in {r[0] for r in rows}}
    assert got == want


DAY_US = 86_400 * 1_000_000


def churn_row(events, as_of, horizon_days=7):
    events = sorted(events, key=lambda e: (e[1], e[0]))
    acts = [i for i, e in enumerate(events) if e[2] == "campaign" and e[3] == "delivered"]
    if not acts:
        return None
    cut = acts[-1]
    anchor = events[cut][1]
    kept = [e for e in events[:cut + 1] if e[2] not in ("campaign", "Nightly")]
    days = [(anchor - e[1]) / DAY_US for e in kept if e[2] == "login"]
    return {"target_event": 0 if anchor > as_of - horizon_days * DAY_US else 1,
            "c3d_login": sum(1 for d in days if d < 3),
            "dLast_login": min(days) if days else None, "dFirst_login_days": max(days) if days else None}


CHURN_EVENT = st.tuples(st.sampled_from(["p", "q", "r"]), st.integers(0, 20 * 24),
                        st.sampled_from(["login", "campaign", "Nightly"]),
                        st.sampled_from(["delivered", "opened", "Delivered", None]))


@SETTINGS
@given(st.lists(CHURN_EVENT, min_size=1, max_size=30), st.sampled_from([2_000_000, 1]))
def test_churn_features_match_the_timeline(spark, raw, rows_per_task):
    rows = [(c, i, t, h * 3600 * 1_000_000, None if s is None else {"status": s}) for i, (c, h, t, s) in enumerate(raw)]
    df = spark.createDataFrame(rows, "customer_id string, event_id long, event_type string, ts_us long, "
                                     "properties map<string,string>")
    as_of = 20 * DAY_US
    out = tl.churn_features(df, ["login"], as_of, 7, (3,), rows_per_task=rows_per_task)
    got = {r["customer_id"]: {k: v for k, v in r.asDict().items() if k not in ("customer_id", "target_events_ts")}
           for r in out.collect()}
    want = {}
    for c in {r[0] for r in rows}:
        row = churn_row([(r[1], r[3], r[2], (r[4] or {}).get("status")) for r in rows if r[0] == c], as_of)
        if row is not None:
            want[c] = row
    assert set(got) == set(want)
    for c, w in want.items():
        for k, v in w.items():
            assert (got[c][k] is None and v is None) or abs(got[c][k] - v) < 1e-9, (c, k)


SCORED = st.lists(st.tuples(st.sampled_from(["m1", "m2"]), st.integers(0, 6), st.integers(0, 1)),
                  min_size=1, max_size=40)


@SETTINGS
@given(SCORED)
def test_auc_and_lift_match_pairs(spark, raw):
    from eventide.operators import metrics
    df = spark.createDataFrame([(m, s / 6.0, y) for m, s, y in raw], "model_id string, score double, label int")
    aucs = {r["model_id"]: r["auc"] for r in metrics.roc_auc(df, ["model_id"]).collect()}
    lifts = {}
    for r in metrics.lift_points(df, ["model_id"]).collect():
        lifts.setdefault(r["model_id"], []).append((r["point"], r["x"], r["y"]))
    for m in {r[0] for r in raw}:
        rows = [(s, y) for mm, s, y in raw if mm == m]
        pos = [s for s, y in rows if y == 1]
        neg = [s for s, y in rows if y == 0]
        if pos and neg:
            wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
            assert abs(aucs[m] - wins / (len(pos) * len(neg))) < 1e-9
        else:
            assert aucs[m] is None
        pts = sorted(lifts[m])
        assert pts[0] == (0, 0.0, 0.0)
        taken = 0
        for k, s in enumerate(sorted({s for s, _ in rows}, reverse=True), start=1):
            group = [y for ss, y in rows if ss >= s]
            taken = len(group)
            point, x, y = pts[k]
            assert point == k and abs(x - 100.0 * taken / len(rows)) < 1e-9
            if pos:
                assert abs(y - (sum(group) / taken) / (len(pos) / len(rows))) < 1e-9
            else:
                assert y is None


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 5)), min_size=1, max_size=40),
       st.integers(1, 9))
def test_timeline_positions_match_sorting(spark, raw, ranges):
    rows = [(c, i, "x", ts) for i, (c, ts) in enumerate(raw)]
    df = spark.createDataFrame(rows, "customer_id string, event_id long, event_type string, ts_us long")
    got = {r["event_id"]: r["pos"] for r in tl.customer_timeline(df, ["event_id"], num_ranges=ranges).collect()}
    want = {}
    for c in {r[0] for r in rows}:
        for pos, r in enumerate(sorted((r for r in rows if r[0] == c), key=lambda r: (r[3], r[1])), start=1):
            want[r[1]] = pos
    assert got == want
