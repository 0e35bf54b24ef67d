"""Per-lot forecasts: routing to a lot's own models, and training data that ends before the runs."""

import datetime as dt

import pytest

from lotcast.plans import per_lot
from lotcast.sources import schemas

RUN = dt.datetime(2026, 3, 2, 12, 0)


def write(spark, base, name, rows):
    spark.createDataFrame(rows, schemas.TABLES[name]).coalesce(1).write.mode("overwrite").parquet(f"{base}/{name}.parquet")


def test_models_learn_from_readings_before_the_run(spark, tmp_dir):
    # Made-up occupancy: lot A stands at 0.2 until the run and at 0.9 after it; lot B is first read after the run.
    rows = []
    for i in range(-72, 36):
        t = RUN + dt.timedelta(minutes=5 * i)
        rows.append((i, "f", t, {"A": 0.2} if i <= 0 else {"A": 0.9, "B": 0.9}, None, t))
    write(spark, tmp_dir, "lot_snapshots", rows)
    write(spark, tmp_dir, "forecast_log", [(1, "f", RUN + dt.timedelta(seconds=20), RUN + dt.timedelta(minutes=5), "lgb", {"A": (0.2, 0.1, 0.3)})])
    write(spark, tmp_dir, "model_bundles", [("lgb", RUN, ["A", "B"], [5], ["current_capacity"], None, None, None, None)])
    for name in ("weather_payloads", "academic_calendar", "sports_schedule", "campus_disruptions", "campus_events"):
        write(spark, tmp_dir, name, [])
    got = {(r.lot, r.horizon_minutes): r for r in per_lot.forecast_per_lot(spark, tmp_dir).collect()}
    assert sorted(got) == [(lot, h) for lot in "AB" for h in (30, 60, 90, 120)]
    assert [got["A", h].model for h in (30, 60, 90, 120)] == ["30min", "60min", "baseline", "baseline"]
    assert [got["A", h].prediction for h in (30, 60, 90, 120)] == pytest.approx([0.2] * 4, abs=0.02)
    assert {(got["B", h].model, got["B", h].prediction) for h in (30, 60, 90, 120)} == {("baseline", None)}
