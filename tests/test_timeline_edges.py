"""Boundary cases of the timeline operators on small hand-built timelines."""

import pytest
from pyspark.sql import functions as F

from eventide.operators import timeline as tl

US = 1_000_000
DAY = 86_400 * US


def _events(spark, rows, with_props=False):
    schema = "customer_id string, event_id long, event_type string, ts_us long"
    if with_props:
        schema += ", properties map<string,string>"
    return spark.createDataFrame(rows, schema)


CONVERSION_ROWS = [
    ("a", 1, "session_start", 0), ("a", 2, "session_start", 100000 * US),
    ("a", 3, "view", 150000 * US + US // 2), ("a", 4, "payment", 180000 * US),
    ("a", 5, "session_start", 190000 * US), ("a", 6, "payment", 200000 * US),
    ("b", 7, "session_start", 1000 * US), ("b", 8, "session_start", 87400 * US),
    ("c", 9, "payment", 500 * US),
    ("d", 10, "view", 700 * US), ("d", 11, "payment", 700 * US), ("d", 12, "session_start", 700 * US),
]


@pytest.mark.parametrize("rows_per_task", [2_000_000, 1])
def test_conversion_boundaries(spark, rows_per_task):
    ev = _events(spark, CONVERSION_ROWS)
    out = tl.conversion_features(ev, "payment", ["session_start", "view"], (86400, None),
                                 rows_per_task=rows_per_task)
    got = {r["customer_id"]: r.asDict() for r in out.collect()}
    a, b, c, d = got["a"], got["b"], got["c"], got["d"]
    # First target wins; floor after subtracting microseconds.
    assert a["target_event"] == 1
    assert (a["count_session_start_all"], a["count_session_start_86400s"],
            a["last_session_start_secs"], a["first_session_start_secs"]) == (2, 1, 80000, 180000)
    assert (a["count_view_all"], a["count_view_86400s"], a["last_view_secs"], a["first_view_secs"]) \
        == (1, 1, 29999, 29999)
    # Non-converter anchored at their last event; exactly one day old is outside the window.
    assert b["target_event"] == 0
    assert (b["count_session_start_all"], b["count_session_start_86400s"],
            b["last_session_start_secs"], b["first_session_start_secs"]) == (2, 1, 0, 86400)
    # A featureless converter keeps its row: counts 0, ages null.
    assert c["target_event"] == 1 and c["count_session_start_all"] == 0 and c["count_view_86400s"] == 0
    assert c["last_view_secs"] is None and c["first_session_start_secs"] is None
    # A tie at the anchor instant is broken by event id: the later session_start is cut.
    assert d["count_view_all"] == 1 and d["last_view_secs"] == 0
    assert d["count_session_start_all"] == 0


def test_later_events_change_nothing(spark):
    ev = _events(spark, CONVERSION_ROWS)
    extra = _events(spark, [("a", 100, "view", 250000 * US), ("c", 101, "view", 900 * US)])
    base = tl.conversion_features(ev, "payment", ["session_start", "view"])
    more = tl.conversion_features(ev.unionByName(extra), "payment", ["session_start", "view"])
    keep = F.col("customer_id").isin("a", "c")
    assert sorted(base.where(keep).collect()) == sorted(more.where(keep).collect())


def test_as_of_anchor(spark):
    ev = _events(spark, CONVERSION_ROWS)
    out = tl.conversion_features(ev, "payment", ["session_start"], (86400,),
                                 as_of_us=100000 * US)
    b = out.where("customer_id = 'b'").first()
    assert b["target_events_ts"].timestamp() == 100000
    assert (b["count_session_start_86400s"], b["last_session_start_secs"],
            b["first_session_start_secs"]) == (1, 100000 - 87400, 99000)


CHURN_ROWS = [
    ("p", 1, "login", 10 * DAY, {"device": "x"}), ("p", 2, "login", 12 * DAY, {}),
    ("p", 3, "Nightly", 14 * DAY, {}), ("p", 4, "login", 14 * DAY + DAY // 2, {"device": "y"}),
    ("p", 5, "campaign", 15 * DAY, {"status": "delivered"}), ("p", 6, "login", 16 * DAY, {"device": "z"}),
    ("p", 7, "campaign", 17 * DAY, {"status": "opened"}),
    ("q", 8, "login", 1 * DAY, None), ("q", 9, "campaign", 13 * DAY, {"status": "delivered"}),
    ("r", 10, "login", 5 * DAY, {}), ("r", 11, "campaign", 6 * DAY, {"status": "Delivered"}),
    ("s", 12, "campaign", 3 * DAY, None),
]


@pytest.mark.parametrize("rows_per_task", [2_000_000, 1])
def test_churn_boundaries(spark, rows_per_task):
    ev = _events(spark, CHURN_ROWS, with_props=True)
    out = tl.churn_features(ev, ["login"], as_of_us=20 * DAY, horizon_days=7,
                            rows_per_task=rows_per_task)
    got = {r["customer_id"]: r.asDict() for r in out.collect()}
    # r's status differs in case and s's map is null: neither is anchored.
    assert set(got) == {"p", "q"}
    p, q = got["p"], got["q"]
    assert p["target_event"] == 0 and p["c3d_login"] == 1
    assert p["dLast_login"] == pytest.approx(0.5) and p["dFirst_login_days"] == pytest.approx(5.0)
    # Exactly seven days before as_of counts as churned.
    assert q["target_event"] == 1 and q["c3d_login"] == 0
    assert q["dLast_login"] == pytest.approx(12.0) and q["dFirst_login_days"] == pytest.approx(12.0)


def test_customer_timeline_positions_survive_repartitioning(spark):
    ev = _events(spark, CONVERSION_ROWS)
    one = tl.customer_timeline(ev, ["event_id"], num_ranges=1)
    many = tl.customer_timeline(ev.repartition(5), ["event_id"], num_ranges=7)
    pick = lambda df: sorted((r["event_id"], r["pos"]) for r in df.collect())
    assert pick(one) == pick(many)
    assert dict(pick(one))[12] == 3 and dict(pick(one))[6] == 6


def test_last_property_value_is_the_newest_kept(spark):
    ev = _events(spark, CHURN_ROWS, with_props=True)
    anchors = tl.churn_anchors(ev, ["event_id"], as_of_us=20 * DAY)
    kept = tl.kept_history(ev, anchors, ["event_id"]).where(F.col("event_type") == "login")
    got = {(r["customer_id"], r["prop"]): r["value"] for r in tl.last_property_values(kept).collect()}
    # p's logins at days 10, 14.5 and 16 carry x, y and z; day 16 is after the anchor.
    assert got == {("p", "device"): "y"}


def test_every_heavy_key_is_salted_and_joins(spark):
    from eventide.operators.keyed_join import join_per_key
    rows = spark.createDataFrame([(k, i) for k in ("a", "b", "c") for i in range(30)], "k string, i long")
    per_key = rows.groupBy("k").count()
    # Every key is heavy.
    joined = join_per_key(rows, per_key, "k", "count", ["i"], rows_per_task=4)
    assert sorted((r["k"], r["i"]) for r in joined.collect()) == sorted((r["k"], r["i"]) for r in rows.collect())
