"""Special-day effects against known answers on a made-up lot."""

import datetime as dt
import os

import pytest

from lotcast.plans import patterns
from lotcast.sources import schemas


def write(spark, base, name, rows):
    spark.createDataFrame(rows, schemas.TABLES[name]).coalesce(1).write.parquet(os.path.join(base, f"{name}.parquet"))


def test_context_effect(spark, tmp_dir):
    # Three Mondays at 10:05 and 10:35 local time; the last one is both a break and a game day.
    # 8 March starts daylight saving, so the same local hour is another UTC hour.
    readings = [(dt.datetime(2026, 3, 2, 15), 0.4), (dt.datetime(2026, 3, 9, 14), 0.6), (dt.datetime(2026, 3, 16, 14), 0.1)]
    rows = []
    for i, (hour, value) in enumerate(readings):
        for k, minute in enumerate((5, 35)):
            t = hour + dt.timedelta(minutes=minute)
            rows.append((2 * i + k, "f", t, {"A": value + 0.1 * k}, None, t))
    # A Tuesday of the break: no ordinary Tuesday to compare with, so it has no expected value.
    rows.append((99, "f", dt.datetime(2026, 3, 17, 14), {"A": 0.9}, None, dt.datetime(2026, 3, 17, 14)))
    write(spark, tmp_dir, "lot_snapshots", rows + rows[:1])
    days = [(dt.date(2026, 3, d), "", "", "spring_recess", "low", False) for d in (16, 17)]
    write(spark, tmp_dir, "academic_calendar", days)
    write(spark, tmp_dir, "sports_schedule", [("2026-03-16", "Monday", "Baseball", "home", "X", "", "", "low")])
    write(spark, tmp_dir, "campus_disruptions", [])
    write(spark, tmp_dir, "campus_events", [])
    got = {r.context: r for r in patterns.context_effect(spark, tmp_dir).collect()}
    assert set(got) == {"break", "home_game"}
    for r in got.values():
        assert (r.feed, r.lot, r.n, r.days) == ("f", "A", 1, 1)
        assert r.occupancy == pytest.approx(0.15) and r.expected == pytest.approx(0.55) and r.effect == pytest.approx(-0.4)


def test_retrain_check_moves_snapshots_once(spark, tmp_dir):
    # Made-up readings: 0.2 before training and 0.5 after it, at the same local weekday and hour.
    monday = dt.datetime(2026, 3, 9, 14)
    times = [monday, monday + dt.timedelta(minutes=5), monday + dt.timedelta(days=7)]
    rows = [(i, "f", t, {"A": 0.5 if i == 2 else 0.2}, None, t) for i, t in enumerate(times)]
    write(spark, tmp_dir, "lot_snapshots", rows + rows[:1])
    write(spark, tmp_dir, "model_bundles", [("lgb", monday + dt.timedelta(days=1), ["A"], [5], ["x"], None, None, None, None)])
    found = patterns.retrain_check(spark, tmp_dir)
    (r,) = found.collect()
    assert (r.n_before, r.n_after, r.cells) == (2, 1, 1) and r.bias == pytest.approx(0.3) and r["shift"] == pytest.approx(0.3)
    # One shuffle of snapshots, one of each lot's averages and one of the configured lots.
    plan = found._jdf.queryExecution().executedPlan().initialPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 3
