"""Hand-computed boundary cases and properties of the generic operators."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartwise.functions.scalar import composite_key
from chartwise.functions.time import elapsed_hours, hour_bucket
from chartwise.operators.joins import band_join, centres_near_all, expand_hours, interval_lookup, latest_before
from chartwise.operators.ordering import hashed_positions, running_totals
from chartwise.operators.quantiles import exact_medians, grouped_medians
from chartwise.operators.relational import first_per_key, key_violations, last_per_key
from chartwise.operators.timeseries import (
    densify_fill_one_step, fill_previous, resample_stats, rolling_stats,
)

H = dt.timedelta(hours=1)
T0 = dt.datetime(2150, 3, 1, 0, 0)


def test_resample_stats_mean_median_min_max(spark):
    rows = [(1, T0 + dt.timedelta(minutes=m), v) for m, v in
            [(1, 1.0), (10, 2.0), (20, 3.0), (30, 10.0), (40, None)]]
    df = spark.createDataFrame(rows, "k long, ts timestamp_ntz, v double")
    r = resample_stats(df, ["k"], "ts", ["v"]).first()
    assert (r["avg_v"], r["median_v"], r["min_v"], r["max_v"]) == (4.0, 2.5, 1.0, 10.0)
    assert r["hour_bucket"] == T0


def test_hour_bucket_and_elapsed_hours_are_zone_free(spark):
    df = spark.createDataFrame([(dt.datetime(2150, 3, 1, 1, 30), dt.datetime(2150, 3, 1, 3, 0))],
                               "a timestamp_ntz, b timestamp_ntz")
    r = df.select(hour_bucket("a").alias("h"), elapsed_hours("a", "b").alias("e")).first()
    assert r["h"] == dt.datetime(2150, 3, 1, 1, 0) and r["e"] == 1.5


def test_densify_fill_one_step(spark):
    df = spark.createDataFrame([(1, T0, 80.0), (1, T0 + 3 * H, 90.0), (2, T0, None),
                                (2, T0 + H, 5.0)], "k long, h timestamp_ntz, x double")
    out = {(r["k"], r["h"]): r["x"] for r in densify_fill_one_step(df, ["k"], "h", ["x"]).collect()}
    assert [out[(1, T0 + i * H)] for i in range(4)] == [80.0, 80.0, None, 90.0]
    assert len(out) == 6 and out[(2, T0)] is None and out[(2, T0 + H)] == 5.0


def test_fill_previous_limits(spark):
    df = spark.createDataFrame([(1, 0, 1.0), (1, 1, None), (1, 2, None)], "k long, t int, x double")
    one = [r["x"] for r in fill_previous(df, ["k"], "t", ["x"], 1).orderBy("t").collect()]
    unlimited = [r["x"] for r in fill_previous(df, ["k"], "t", ["x"], None).orderBy("t").collect()]
    assert one == [1.0, 1.0, None] and unlimited == [1.0, 1.0, 1.0]


def test_rolling_window_is_trailing_six_hours(spark):
    df = spark.createDataFrame([(1, T0, 10.0), (1, T0 + 5 * H, 20.0), (1, T0 + 6 * H, 30.0)],
                               "k long, h timestamp_ntz, x double")
    out = rolling_stats(df, ["k"], "h", 6, {"m": F.avg("x")}).orderBy("h").collect()
    assert [r["m"] for r in out] == [10.0, 15.0, 25.0]


def test_expand_hours_boundaries(spark):
    df = spark.createDataFrame([
        (1, dt.datetime(2150, 1, 1, 10, 50), dt.datetime(2150, 1, 1, 12, 10)),
        (2, dt.datetime(2150, 1, 1, 12, 50), dt.datetime(2150, 1, 1, 11, 10)),
        (3, dt.datetime(2150, 1, 1, 12, 50), None)], "k long, s timestamp_ntz, e timestamp_ntz")
    counts = {r["k"]: r["n"] for r in df.select("k", F.explode_outer(expand_hours("s", "e")).alias("h"))
              .groupBy("k").agg(F.count("h").alias("n")).collect()}
    assert counts == {1: 3, 2: 0, 3: 0}


def test_interval_lookup_is_half_open(spark):
    points = spark.createDataFrame([(1, T0 + H), (1, T0 + 2 * H)], "k long, t timestamp_ntz")
    spans = spark.createDataFrame([(1, T0, T0 + H, 5), (1, T0 + H, T0 + 2 * H, 7)],
                                  "k long, s timestamp_ntz, e timestamp_ntz, v int")
    out = {r["t"]: r["v"] for r in interval_lookup(points, spans, ["k"], "t", "s", "e").collect()}
    assert out == {T0 + H: 7, T0 + 2 * H: None}


def test_band_join_matches_brute_force(spark):
    rng = random.Random(7)
    left = [(rng.randint(1, 3), T0 + dt.timedelta(minutes=rng.randint(0, 6000))) for _ in range(60)]
    right = [(rng.randint(1, 3), T0 + dt.timedelta(minutes=rng.randint(0, 6000))) for _ in range(80)]
    right += [(1, left[0][1] + 24 * H), (1, left[0][1] - 24 * H)] if left[0][0] == 1 else []
    ldf = spark.createDataFrame(left, "k long, lt timestamp_ntz")
    rdf = spark.createDataFrame(right, "k long, rt timestamp_ntz")
    got = sorted(tuple(r) for r in band_join(ldf, rdf, ["k"], "lt", "rt", 24, 24).collect())
    want = sorted((lk, lt, rt) for lk, lt in left for rk, rt in right
                  if lk == rk and lt - 24 * H <= rt <= lt + 24 * H)
    assert got == want
    semi = sorted(tuple(r) for r in band_join(ldf, rdf, ["k"], "lt", "rt", 24, 24,
                                              how="left_semi").collect())
    assert semi == sorted(set((k, t) for k, t, _ in want))


def test_first_and_last_per_key(spark):
    df = spark.createDataFrame([(1, T0, 11), (1, T0, 10), (1, T0 + H, 12), (2, T0, 20)],
                               "s long, t timestamp_ntz, id long")
    first = {r["s"]: r["id"] for r in first_per_key(df, ["s"], ["t", "id"]).collect()}
    last = {r["s"]: r["id"] for r in last_per_key(df, ["s"], ["t", "id"]).collect()}
    assert first == {1: 10, 2: 20} and last == {1: 12, 2: 20}


def test_key_violations_and_composite_key(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (2, None)], "a long, b long")
    assert key_violations(df, ["a", "b"]).count() == 2
    keys = [r[0] for r in df.select(composite_key("a", "b")).collect()]
    assert keys == ["1_1", "1_1", None]


def test_exact_medians_match_numpy(spark):
    rng = np.random.default_rng(3)
    vals = np.concatenate([rng.normal(size=3001), np.full(500, 0.25)])
    rows = [(float(v), float(v) if i % 3 else None) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows + [(None, None)], "a double, b double")
    med = exact_medians(df, ["a", "b"], bins=8, final_candidates=50)
    assert med["a"] == pytest.approx(float(np.median(vals)), abs=0)
    b = [r[1] for r in rows if r[1] is not None]
    assert med["b"] == pytest.approx(float(np.median(b)), abs=0)
    assert exact_medians(df.where("a IS NULL"), ["a"]) == {"a": None}


def test_exact_medians_middle_ranks_in_two_heavy_values(spark):
    # even count, the two middle ranks are different repeated values
    halves = [(1.0,)] * 300 + [(2.0,)] * 300 + [(7.0,)] * 2 + [(-3.0,)] * 2
    df = spark.createDataFrame(halves, "a double")
    assert exact_medians(df, ["a"], bins=8, final_candidates=10) == {"a": 1.5}
    gap = spark.createDataFrame([(float(v),) for v in [0.0] * 40 + [1e9] * 40], "a double")
    assert exact_medians(gap, ["a"], bins=4, final_candidates=5) == {"a": 5e8}
    # a range a few subnormal steps wide cannot be split into bins
    tiny = spark.createDataFrame([(0.0,)] * 30 + [(5e-324,)] * 31 + [(1e-323,)] * 30, "a double")
    assert exact_medians(tiny, ["a"], bins=8, final_candidates=5) == {"a": 5e-324}


def test_running_totals_and_hashed_positions(spark):
    rng = random.Random(1)
    rows = [(float(rng.randint(0, 40)), rng.randint(0, 3)) for _ in range(400)]
    df = spark.createDataFrame(rows, "s double, v long")
    out = running_totals(df, "s", ["v"], descending=True, n_buckets=7).collect()
    for r in out:
        assert r["v_cum"] == sum(v for s, v in rows if s >= r["s"])
    pos = hashed_positions(df.withColumn("id", F.monotonically_increasing_id()), ["v"], 5,
                           ["id"])
    for g in pos.groupBy("v").agg(F.collect_list("position").alias("p")).collect():
        assert sorted(g["p"]) == list(range(len(g["p"])))


def _minutes(rng, n, most):
    return [dt.datetime(2150, 1, 1) + dt.timedelta(minutes=rng.randrange(most)) for _ in range(n)]


def test_interval_lookup_equals_brute_force(spark):
    """Spans from minutes to years, overlapping, empty and reversed; repeated points and points outside."""
    rng = random.Random(1)
    points = [(rng.randrange(3), t) for t in _minutes(rng, 400, 900000)] * 2
    spans = [(rng.randrange(3), t, t + dt.timedelta(minutes=rng.choice([-5, 0, 1, 59, 60, 961, 5000, 300000, 800000])), i)
             for i, t in enumerate(_minutes(rng, 60, 600000))]
    found = interval_lookup(spark.createDataFrame(points, "k int, t timestamp_ntz"),
                            spark.createDataFrame(spans, "k int, s timestamp_ntz, e timestamp_ntz, v int"), ["k"], "t", "s", "e")
    want = [(k, t, v) for k, t in points for v in [s[3] for s in spans if s[0] == k and s[1] <= t < s[2]] or [None]]
    assert Counter((r.k, r.t, r.v) for r in found.collect()) == Counter(want)


def test_sweep_equals_brute_force(spark):
    rng = random.Random(2)
    kinds = ["low", "drug", "lab", "other"]
    events = list({(rng.randrange(4), rng.choice(kinds), t) for t in _minutes(rng, 500, 150000)})
    table = spark.createDataFrame(events, "k int, kind string, t timestamp_ntz")
    day = dt.timedelta(hours=24)
    want = {e for e in events if e[1] == "low" and all(
        any(o[0] == e[0] and o[1] == kind and abs(o[2] - e[2]) <= day for o in events) for kind in ("drug", "lab"))}
    for block_hours in (24, 100, 1e6):
        found = centres_near_all(table, ["k"], "t", "kind", "low", ["drug", "lab"], 24, block_hours)
        assert sorted(map(tuple, found.collect())) == sorted(want)


def test_latest_value_is_carried_across_blocks(spark):
    rng = random.Random(3)
    points = [(rng.randrange(3), t, i) for i, t in enumerate(_minutes(rng, 300, 50000))]
    values = list({(k, t): (k, t, i) for i, (k, t) in enumerate([(rng.randrange(3), t) for t in _minutes(rng, 12, 50000)] + [p[:2] for p in points[:3]])}.values())
    found = latest_before(spark.createDataFrame(points, "k int, t timestamp_ntz, i int"),
                          spark.createDataFrame(values, "k int, at timestamp_ntz, v int"), ["k"], "t", "at", block_hours=10)
    want = {i: max(((at, v) for kk, at, v in values if kk == k and at <= t), default=None) for k, t, i in points}
    assert {r.i: r.latest and tuple(r.latest) for r in found.collect()} == want
    # No window over the points is dealt by the key alone.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if " Window [" in line or "+- Window [" in line]
    assert len(windows) == 2 and sum("_block" in line.split("], [")[1] for line in windows) == 1


@pytest.mark.parametrize("parts", [1, 7, 64])
def test_grouped_medians_equal_numpy(spark, parts):
    """Odd and even counts, repeats, infinite and missing values, a NULL key, one group with most rows."""
    rng = np.random.default_rng(6)
    groups = {"many": rng.normal(size=3001).tolist(), "even": rng.integers(0, 9, 400).astype(float).tolist(), "two": [1.0, 4.0], None: [7.0],
              "same": [2.5] * 50, "far": [-1e300, 1e300, float("inf")], "empty": [None, float("nan")]}
    rows = [(g, 1, v) for g, values in groups.items() for v in [*values, None, float("nan")]]
    found = grouped_medians(spark.createDataFrame(rows, "g string, n int, v double"), ["g", "n"], "v", parts=parts).collect()
    assert {r.g: r["median"] for r in found} == {g: np.median(v) for g, v in groups.items() if g != "empty"}
