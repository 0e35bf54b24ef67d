"""Accuracy aggregates and report shapes."""

import datetime as dt

import pytest


from lotcast.functions.timecols import minutes_ahead
from lotcast.operators import reports
from lotcast.plans import evaluation
from lotcast.sources import schemas

PAIRS = (
    "forecast_id long, feed string, lot string, model_tier string, created_at timestamp, target_time timestamp, "
    "prediction double, confidence_low double, confidence_high double, actual_time timestamp, actual double, minutes_ahead int"
)
T = dt.datetime(2026, 3, 3, 12, 0)


def pairs(spark, rows):
    full = []
    for i, (tier, h, p, lo, hi, a) in enumerate(rows):
        lo = None if lo is None else float(lo)
        hi = None if hi is None else float(hi)
        full.append((i, "f", "L", tier, T, T + dt.timedelta(minutes=h), p, lo, hi, T, a, h))
    return spark.createDataFrame(full, PAIRS)


def test_overall_known_answer(spark):
    r = reports.accuracy_overall(pairs(spark, [("lgb", 5, 0.5, 0.4, 0.6, 0.4), ("lgb", 5, 0.7, None, 0.8, 0.6)])).first()
    assert r.n == 2
    assert r.mae == pytest.approx(0.1) and r.rmse == pytest.approx(0.1)
    assert r.r2 == pytest.approx(0.0)
    assert r.within_band_pct == pytest.approx(50.0)  # the null bound counts as outside


def test_overall_empty_and_constant(spark):
    empty = reports.accuracy_overall(pairs(spark, [])).first()
    assert empty.n == 0 and empty.mae is None and empty.r2 is None
    const = reports.accuracy_overall(pairs(spark, [("lgb", 5, 0.5, 0, 1, 0.3), ("lgb", 5, 0.6, 0, 1, 0.3)])).first()
    assert const.r2 is None


def test_compare_tiers_best_and_ties(spark):
    rows = [("lgb", 5, 0.55, 0, 1, 0.5), ("lgb_v3", 5, 0.52, 0, 1, 0.5), ("lgb", 10, 0.6, 0, 1, 0.5), ("lgb_24h", 10, 0.4, 0, 1, 0.5)]
    out = {r.minutes_ahead: r for r in reports.compare_tiers(reports.accuracy_by_horizon(pairs(spark, rows))).collect()}
    assert out[5].best_mae_tier == "lgb_v3" and out[5].label == "T+5"
    assert out[10].best_mae_tier == "lgb"  # equal MAE: alphabetically first
    assert out[5].lgb_24h_n is None


def test_early_horizons_keep_empty_cells(spark):
    out = reports.accuracy_early_horizons(pairs(spark, [("lgb", 5, 0.5, 0, 1, 0.4)])).collect()
    assert [(r.model_tier, r.minutes_ahead, r.n) for r in out] == [("lgb", 5, 1), ("lgb", 10, 0), ("lgb", 15, 0)]


def test_buckets_and_all_row(spark):
    rows = [("lgb", 5, 0.5, 0, 1, 0.4), ("lgb", 35, 0.5, 0, 1, 0.4), ("lgb", 0, 0.5, 0, 1, 0.4), ("lgb_24h", 400, 0.5, 0, 1, 0.4)]
    out = {(r.model_tier, r.bucket): r.n for r in reports.accuracy_by_horizon_bucket(pairs(spark, rows)).collect()}
    assert out == {("lgb", "T+5-30"): 1, ("lgb", "T+35-60"): 1, ("lgb", "all"): 3, ("lgb_24h", "T+365-720"): 1, ("lgb_24h", "all"): 1}


def test_unlisted_tiers_ignored_per_tier(spark):
    p = pairs(spark, [("other", 5, 0.5, 0, 1, 0.4), ("lgb", 5, 0.5, 0, 1, 0.4)])
    assert [r.model_tier for r in reports.accuracy_by_tier(p, T + dt.timedelta(hours=1)).collect()] == ["lgb"]
    assert reports.accuracy_overall(p).first().n == 2


def test_minutes_ahead_half_even(spark):
    rows = [
        (dt.datetime(2026, 1, 1, 12, 1, 0), dt.datetime(2026, 1, 1, 12, 16, 10), 15),
        (dt.datetime(2026, 1, 1, 12, 0, 0), dt.datetime(2026, 1, 1, 12, 7, 30), 10),  # 1.5 steps -> 2
        (dt.datetime(2026, 1, 1, 12, 0, 0), dt.datetime(2026, 1, 1, 12, 12, 30), 10),  # 2.5 steps -> 2
        (None, dt.datetime(2026, 1, 1, 12, 12, 30), None),
    ]
    df = spark.createDataFrame(rows, "c timestamp, t timestamp, want int")
    for r in df.select(minutes_ahead("t", "c").alias("m"), "want").collect():
        assert r.m == r.want


def test_quantiles_within_rank_error(spark):
    rows = [("lgb", 5, 0.5 + i / 1000.0, 0, 1, 0.5) for i in range(1000)]
    r = reports.error_quantiles_by_horizon(pairs(spark, rows)).first()
    assert r.n == 1000
    assert abs(r.p50 - 0.5) <= 0.011 and abs(r.p90 - 0.9) <= 0.011


def test_sample_errors_repeatable(spark):
    rows = [("lgb", 5, 0.5, 0, 1, 0.4)] * 30 + [("lgb_v3", 5, 0.5, 0, 1, 0.3)] * 3
    p = pairs(spark, rows)
    a = [tuple(r) for r in reports.sample_errors(p).collect()]
    b = [tuple(r) for r in reports.sample_errors(p.repartition(5)).collect()]
    assert a == b
    assert sum(1 for r in a if r[0] == "lgb") == 10 and sum(1 for r in a if r[0] == "lgb_v3") == 3
    assert all(r[-1] == pytest.approx(r[4] - r[5]) for r in a)


def test_levels_single_pass(spark):
    p = pairs(spark, [("lgb", 5, 0.5, 0, 1, 0.4), ("lgb", 10, 0.6, 0, 1, 0.4)])
    lv = {(r.level, r.minutes_ahead): r.n for r in reports.evaluation_levels(p).collect()}
    assert lv[("overall", None)] == 2 and lv[("tier", None)] == 2 and lv[("tier_lot", None)] == 2
    assert lv[("tier_horizon", 5)] == 1


def test_round_to_hour_half_even(spark):
    from lotcast.functions.timecols import round_to_hour_half_even

    df = spark.createDataFrame([(dt.datetime(2026, 3, 1, 14, 30),), (dt.datetime(2026, 3, 1, 15, 30),)], "t timestamp")
    got = [r[0].hour for r in df.select(round_to_hour_half_even("t")).collect()]
    assert got == [14, 16]


def test_floor_5min(spark):
    from lotcast.functions.timecols import floor_5min

    ts = [dt.datetime(2026, 3, 1, 14, 7, 32), dt.datetime(2026, 3, 1, 14, 5), dt.datetime(2026, 3, 1, 14, 0), dt.datetime(2026, 3, 1, 14, 9, 59)]
    df = spark.createDataFrame([(t,) for t in ts], "t timestamp")
    got = [r[0].minute for r in df.select(floor_5min("t")).collect()]
    assert got == [5, 5, 0, 5]



def test_persistence_error_shuffles_snapshots_once(spark):
    # Made-up readings every 5 minutes over midnight: 0.1 more each hour, one hour missing.
    start = dt.datetime(2026, 3, 1, 20, 0)
    times = [start + dt.timedelta(minutes=5 * i) for i in range(96) if i // 12 != 3]
    rows = [(i, "f", t, {"A": (t - start).seconds // 3600 / 10}, None, t) for i, t in enumerate(times)]
    out = evaluation.persistence_error(spark.createDataFrame(rows + rows[:9], schemas.LOT_SNAPSHOTS))
    plan = out._jdf.queryExecution().executedPlan().toString()
    known = {t: r[3]["A"] for t, r in zip(times, rows)}
    for r in out.collect():
        errors = [abs(known[t] - known[to]) for t in times if (to := t + dt.timedelta(minutes=r.minutes_ahead)) in known]
        assert (r.n, r.mae) == (len(errors), pytest.approx(sum(errors) / len(errors)))
    assert plan.count("Exchange hashpartitioning(feed") == 1 and plan.count("Exchange hashpartitioning") == 2


def test_only_observations_near_forecasts_are_matched(spark):
    at = dt.datetime(2026, 3, 1, 12, 0)
    log = spark.createDataFrame([(1, "f", at, at, "lgb", {"A": (0.5, 0.4, 0.6)})], schemas.FORECAST_LOG)
    seen = [(i, feed, at + dt.timedelta(seconds=s), {"A": 0.5}, None, at) for i, (feed, s) in enumerate([("f", -240), ("f", 241), ("g", 0), ("f", -9000)])]
    pairs = evaluation.match_forecasts(log, spark.createDataFrame(seen, schemas.LOT_SNAPSHOTS))
    assert [r.actual_time for r in pairs.collect()] == [at - dt.timedelta(seconds=240)]
    assert "BroadcastHashJoin [feed" in pairs._jdf.queryExecution().executedPlan().toString()
