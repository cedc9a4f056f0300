"""Running aggregates over many rows and several ranges, compared in full with exact values."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventide.operators import cohorts, metrics, prefix
from eventide.operators.prefix import running_aggs
from eventide.operators.timeline import customer_timeline

ROWS = 2_000_000


@pytest.fixture(scope="module")
def events(spark, tmp_path_factory):
    """Made-up events: 40 customers, repeated times, columns that not every use needs."""
    path = str(tmp_path_factory.mktemp("events") / "events")
    h = lambda salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(1_000_000))
    (spark.range(0, ROWS, 1, 8).select(
        F.col("id").alias("event_id"), F.concat(F.lit("c"), h(1) % 40).alias("customer_id"),
        (h(2) * 1_000).alias("ts_us"), F.element_at(F.array(F.lit("a"), F.lit("b"), F.lit("c")), (h(3) % 3 + 1).cast("int"))
        .alias("event_type"), F.repeat(F.lit("x"), (h(4) % 20).cast("int")).alias("note")).write.parquet(path))
    return spark.read.parquet(path)


def test_timeline_positions_of_all_rows(events, tmp_path):
    out = str(tmp_path / "out")
    customer_timeline(events, ["event_id"], num_ranges=16).write.parquet(out)
    got = events.sparkSession.read.parquet(out).select("event_id", "customer_id", "ts_us", "pos").toPandas()
    assert len(got) == ROWS
    got = got.sort_values(["customer_id", "ts_us", "event_id"])
    assert (got["pos"].to_numpy() == got.groupby("customer_id").cumcount().to_numpy() + 1).all()


def test_auc_and_lift_of_many_scores(spark):
    scored = spark.range(0, ROWS, 1, 8).select(
        F.lit("m").alias("model"), (F.xxhash64("id", F.lit(5)) / F.lit(1e12)).alias("score"),
        (F.pmod(F.xxhash64("id", F.lit(6)), F.lit(10)) < 3).cast("int").alias("label"))
    rows = scored.toPandas().sort_values("score")
    rank = rows["score"].rank().to_numpy()
    pos = rows["label"].to_numpy() == 1
    n_pos, n_neg = int(pos.sum()), int((~pos).sum())
    exact = (rank[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)
    assert metrics.roc_auc(scored, ["model"]).first()["auc"] == pytest.approx(exact, abs=1e-12)
    lift = metrics.lift_points(scored, ["model"]).toPandas().sort_values("point")
    taken = rows[::-1].groupby("score", sort=False)["label"].agg(["sum", "count"]).cumsum()
    assert np.allclose(lift["x"].to_numpy()[1:], 100 * taken["count"] / ROWS)
    assert np.allclose(lift["y"].to_numpy()[1:], taken["sum"] / taken["count"] / (n_pos / ROWS))


def test_every_customer_reaches_the_first_funnel_step(events):
    reached = {r["step"]: r["customers"] for r in cohorts.funnel_step_reach(events, ["a", "b", "c"], None).collect()}
    assert reached == {1: 40, 2: 40, 3: 40}


def test_a_range_depends_on_values_only(events):
    summed = running_aggs(events, ["customer_id"], ["ts_us", "event_id"], {"n": ("sum", None), "t": ("max", "ts_us")},
                          exclusive=True, num_ranges=16)
    pdf = summed.select("customer_id", "event_id", "ts_us", "n", "t").toPandas().sort_values(["customer_id", "ts_us", "event_id"])
    place = pdf.groupby("customer_id").cumcount()
    assert len(pdf) == ROWS and (pdf["n"].fillna(0).to_numpy() == place.to_numpy()).all()
    before = pdf.groupby("customer_id")["ts_us"].shift()
    assert pd.Series(pdf["t"].to_numpy()).equals(pd.Series(before.to_numpy()))


def test_ranges_grow_with_the_rows(events, monkeypatch):
    monkeypatch.setattr(prefix, "ROWS_PER_RANGE", 5_000)
    summed = running_aggs(events, ["customer_id"], ["ts_us", "event_id"], {"n": ("sum", None)}, keep_ranges=True)
    pdf = summed.select("customer_id", "event_id", "ts_us", "n", prefix._RANGE).toPandas().sort_values(["customer_id", "ts_us", "event_id"])
    assert len(pdf) == ROWS and (pdf["n"].to_numpy() == pdf.groupby("customer_id").cumcount().to_numpy() + 1).all()
    ranges = pdf[prefix._RANGE]
    assert ranges.is_monotonic_increasing and 300 < ranges.nunique() < 600 and ranges.value_counts().max() < 5 * 5_000


def test_ranges_of_nulls_and_repeated_values(spark):
    rows = [(g, v) for g in (None, "", "a", "é") for v in (None, float("-inf"), 0.0, 1.5, float("nan"))] * 3
    df = spark.createDataFrame(rows, "g string, v double")
    place = prefix.range_number(df, ["g", "v"], num_ranges=60)
    placed = [r["r"] for r in df.select("g", "v", place.alias("r")).orderBy("g", "v").collect()]
    assert placed == sorted(placed) and len(set(placed)) == 20
    assert df.limit(0).select(prefix.range_number(df.limit(0), ["g", "v"])).collect() == []
