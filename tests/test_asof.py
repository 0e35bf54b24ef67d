"""Nearest-in-time matching against brute force."""

import datetime as dt
import random

import pandas as pd
import pytest

from lotcast.operators.asof import latest_at_or_before, nearest_match

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def brute_nearest(probes, obs, tol):
    out = {}
    for pid, key, t in probes:
        cands = [(abs((o_t - t).total_seconds()), o_t, v) for k, o_t, v in obs if k == key and abs((o_t - t).total_seconds()) <= tol]
        if cands:
            best = min(cands)
            out[pid] = (best[1], best[2])
    return out


def run_nearest(spark, probes, obs, tol, bucket_s=3600):
    p = spark.createDataFrame(probes, "pid long, key string, target_time timestamp")
    o = spark.createDataFrame(obs, "key string, actual_time timestamp, actual double")
    rows = nearest_match(p, o, ["key"], "target_time", "actual_time", "actual", tolerance_s=tol, bucket_s=bucket_s).collect()
    return {r.pid: (r.actual_time, r.actual) for r in rows}


def test_fixture_cases(spark):
    # Observations at 8 and 12, tolerance 4: target 10 ties -> earlier (8), 16 -> 12 (inclusive), 17 -> none.
    obs = [("a", at(8), 0.8), ("a", at(12), 0.12)]
    probes = [(1, "a", at(10)), (2, "a", at(16)), (3, "a", at(17))]
    got = run_nearest(spark, probes, obs, 4)
    assert got == {1: (at(8), 0.8), 2: (at(12), 0.12)}


def test_target_matches_within_240s(spark):
    # Target 12:05; actual at 12:05 or 12:07 matches, at 12:15 does not.
    t = dt.datetime(2026, 3, 1, 12, 5)
    for minute, expect in ((5, True), (7, True), (15, False)):
        obs = [("Quay 4", dt.datetime(2026, 3, 1, 12, minute), 0.37)]
        got = run_nearest(spark, [(1, "Quay 4", t)], obs, 240)
        assert (1 in got) == expect


def test_equal_time_takes_smaller_value(spark):
    obs = [("a", at(100), 0.7), ("a", at(100), 0.3), ("a", at(100), 0.5)]
    got = run_nearest(spark, [(1, "a", at(100)), (2, "a", at(150))], obs, 240)
    assert got == {1: (at(100), 0.3), 2: (at(100), 0.3)}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_against_brute_force_across_bucket_edges(spark, seed):
    rnd = random.Random(seed)
    keys = ["a", "b", "c"]
    # Small buckets (600 s) with tolerance 240 s put many rows near bucket edges.
    obs = [(rnd.choice(keys), at(rnd.randint(0, 7200)), round(rnd.random(), 2)) for _ in range(150)]
    obs += obs[:10]  # repeated observations must not change anything
    probes = [(i, rnd.choice(keys), at(rnd.randint(-300, 7500))) for i in range(200)]
    got = run_nearest(spark, probes, obs, 240, bucket_s=600)
    assert got == brute_nearest(probes, obs, 240)


def test_no_limit(spark):
    obs = [("a", at(0), 1.0), ("a", at(10_000), 2.0)]
    got = run_nearest(spark, [(1, "a", at(4000)), (2, "a", at(9000)), (3, "b", at(5))], obs, None)
    assert got == {1: (at(0), 1.0), 2: (at(10_000), 2.0)}


def test_latest_at_or_before_against_brute_force(spark):
    rnd = random.Random(7)
    obs = [(rnd.choice("xy"), at(rnd.randint(0, 10 * 86400)), round(rnd.random(), 2)) for _ in range(80)]
    probes = [(i, rnd.choice("xyz"), at(rnd.randint(-86400, 12 * 86400))) for i in range(120)]
    p = spark.createDataFrame(probes, "pid long, key string, t timestamp")
    o = spark.createDataFrame(obs, "key string, ot timestamp, v double")
    rows = latest_at_or_before(p, o, ["key"], "t", "ot", "v", bucket_s=86400).collect()
    got = {r.pid: (r.ot, r.v) for r in rows if r.ot is not None}
    want = {}
    for pid, key, t in probes:
        c = [(ot, -v) for k, ot, v in obs if k == key and ot <= t]
        if c:
            ot, nv = max(c)
            want[pid] = (ot, -nv)
    assert got == want
    assert len(rows) == len(probes)


def test_matches_pandas_merge_asof_nearest(spark):
    rnd = random.Random(11)
    obs = sorted({(at(rnd.randint(0, 5000)), round(rnd.random(), 3)) for _ in range(60)})
    probes = [(i, at(rnd.randint(0, 5000))) for i in range(80)]
    got = run_nearest(spark, [(i, "a", t) for i, t in probes], [("a", t, v) for t, v in obs], 240)
    left = pd.DataFrame(probes, columns=["pid", "t"]).sort_values("t")
    right = pd.DataFrame(obs, columns=["t", "v"]).drop_duplicates("t").sort_values("t")
    merged = pd.merge_asof(left, right.assign(ot=right.t), on="t", direction="nearest", tolerance=pd.Timedelta(seconds=240))
    want = {int(r.pid): r.v for r in merged.itertuples() if not pd.isna(r.v)}
    assert {k: v[1] for k, v in got.items()} == want
