"""Queries over the newest snapshots and runs, against known answers on a made-up feed."""

import datetime as dt

import pytest

from lotcast.plans import evaluation, snapshots
from lotcast.sources import schemas

NOON = dt.datetime(2026, 3, 2, 12, 0)


def at(minutes, seconds=0):
    return NOON + dt.timedelta(minutes=minutes, seconds=seconds)


def write(spark, base, name, rows):
    spark.createDataFrame(rows, schemas.TABLES[name]).coalesce(1).write.mode("overwrite").parquet(f"{base}/{name}.parquet")


@pytest.fixture
def tables(spark, tmp_dir):
    write(spark, tmp_dir, "lot_snapshots", [
        (1, "f", at(-2), {"A": 0.3, "B": 0.8}, None, at(-2)),
        (2, "f", at(5), {"A": 0.6}, None, at(5)),
        (3, "g", at(-20), None, '{"A": "0.4"}', at(-20)),
        (4, "g", dt.datetime(1970, 1, 1), {"A": 0.9}, None, at(0)),
    ])
    write(spark, tmp_dir, "forecast_log", [
        (1, "f", at(0, 20), at(5), "lgb", {"A": (0.5, 0.4, 0.7)}),
        (2, "f", at(0, 20), at(90), "lgb", {"A": (0.5, 0.4, 0.7)}),
        (3, "f", None, at(5), "lgb", {"A": (0.1, 0.0, 0.2)}),
    ])
    write(spark, tmp_dir, "model_bundles", [("lgb", NOON, ["A", "B"], [5, 10], ["current_capacity"], None, None, None, None)])
    return tmp_dir


def test_current_occupancy_defaults_missing_lots(spark, tables):
    got = {(r.feed, r.lot): r.current for r in snapshots.current_occupancy(spark, tables, as_of=str(at(6))).collect()}
    assert got == {("f", "A"): 0.6, ("f", "B"): 0.0, ("g", "A"): 0.4}


def test_freshness_at_a_time(spark, tables):
    got = {r.feed: (r.age_minutes, r.stale) for r in snapshots.data_freshness(spark, tables, as_of=str(at(4))).collect()}
    assert got == {"f": (6.0, False), "g": (24.0, True)}


def test_horizon_grid_starts_at_the_floored_origin(spark, tables):
    got = {(r.lot, r.horizon_minutes, r.target_time) for r in snapshots.horizon_grid(spark, tables).collect()}
    assert got == {(lot, h, at(h)) for lot in "AB" for h in (5, 10)}


def test_skill_compares_with_the_last_reading(spark, tables):
    # Forecast 0.5 and last reading 0.3 against 0.6; the target without a reading and the run without a time don't count.
    (r,) = evaluation.skill_vs_persistence(spark, tables).collect()
    assert (r.model_tier, r.minutes_ahead, r.n) == ("lgb", 5, 1)
    assert (r.mae, r.persistence_mae, r.skill) == pytest.approx((0.1, 0.3, 2 / 3))


def test_daily_report_covers_the_day_before(spark, tables):
    # Both runs for 12:05 count, with errors of 0.1 and 0.5; only the band of the first holds the reading.
    rows = evaluation.daily_report(spark, tables, str(at(5))).collect()
    assert sorted((r.model_tier, r.feed or "", r.lot or "", r.n) for r in rows) == [("lgb", "", "", 2), ("lgb", "f", "A", 2)]
    assert all((r.mae, r.in_band) == pytest.approx((0.3, 50.0)) for r in rows)
    assert evaluation.daily_report(spark, tables, str(at(4))).count() == 0
