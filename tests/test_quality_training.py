"""Quality reports, the temporal split, band calibration and per-series ridge fits."""

import datetime as dt

import numpy as np
import pytest


from lotcast.operators.per_lot import fit_ridge, predict_linear
from lotcast.plans import quality
from lotcast.sources import schemas

T = dt.datetime(2026, 3, 6, 9, 0)


def write(spark, base, name, rows):
    spark.createDataFrame(rows, schemas.TABLES[name]).coalesce(1).write.mode("overwrite").parquet(f"{base}/{name}.parquet")


def test_snapshot_quality_counts(spark):
    rows = [
        (1, "f", T, {"A": 0.5, "B": None, "C": 1.2}, None, T + dt.timedelta(minutes=1)),
        (1, "f", T, {"A": 0.5, "B": None, "C": 1.2}, None, T + dt.timedelta(minutes=1)),  # re-delivered
        (2, "f", None, None, '{"A": -0.1}', T),
        (3, "f", dt.datetime(1970, 1, 1), {}, None, T),
        (4, "f", T, None, None, T + dt.timedelta(minutes=30)),
    ]
    r = quality.snapshot_quality(spark.createDataFrame(rows, schemas.LOT_SNAPSHOTS)).first()
    assert (r.rows, r.snapshots, r.redelivered) == (5, 4, 1)
    assert (r.null_time, r.old_time, r.json_payload, r.no_payload, r.empty_payload) == (1, 1, 1, 1, 1)
    assert r.late == 2  # the 1970 row and the row landed 30 minutes late
    assert (r.readings, r.null_readings, r.over_one, r.below_zero) == (4, 1, 1, 1)


def test_lot_key_audit(spark, tmp_dir):
    write(spark, tmp_dir, "lot_snapshots", [
        (1, "f", T, {"WEST ": 0.1, "north": 0.2, "NORTH": 0.3, "Other": 0.4}, None, T),
        (2, "f", T, None, '{"north": 0.5}', T),
    ])
    write(spark, tmp_dir, "model_bundles", [("lgb", T, ["NORTH", "WEST"], [5], ["current_capacity"], None, None, None, None)])
    got = {r.lot_key: (r.occurrences, r.configured, r.canonical) for r in quality.lot_key_audit(spark, tmp_dir).collect()}
    assert got == {"WEST ": (1, False, "WEST"), "north": (2, False, "NORTH"), "NORTH": (1, True, None), "Other": (1, False, None)}


def test_forecast_log_quality(spark, tmp_dir):
    b = lambda p, lo, hi: (p, lo, hi)
    tt = T + dt.timedelta(minutes=30)
    write(spark, tmp_dir, "forecast_log", [
        (1, "f", T, tt, "lgb", {"A": b(0.5, 0.6, 0.7), "B": b(0.5, None, 0.6)}),
        (1, "f", T, tt, "lgb", {"A": b(0.5, 0.6, 0.7), "B": b(0.5, None, 0.6)}),
        (2, "f", T + dt.timedelta(minutes=2), tt, "lgb", {"A": b(0.5, 0.6, 0.7), "B": b(0.5, None, 0.6)}),  # retry
        (3, "f", None, tt, "lgb", {}),
        (4, "f", T, tt, "lgb", None),
        (5, "f", T + dt.timedelta(minutes=3), tt, "lgb", None),  # retry that lost its data
        (6, "f", T + dt.timedelta(minutes=5), tt, "lgb", {"A": b(0.5, 0.4, 0.6)}),  # the next run
    ])
    r = quality.forecast_log_quality(spark, tmp_dir).first()
    assert (r.rows, r.distinct_ids, r.relanded, r.null_created, r.null_map, r.empty_map) == (7, 6, 1, 1, 2, 1)
    assert r.retried == 2
    assert (r.entries, r.crossed, r.null_bound) == (5, 2, 2)


def test_ridge_matches_numpy(spark):
    rng = np.random.default_rng(5)
    rows = []
    for key, coef in (("a", (1.0, 2.0, -1.0)), ("b", (0.5, -0.5, 3.0))):
        for _ in range(200):
            x1, x2 = rng.normal(), rng.normal()
            rows.append((key, float(x1), float(x2), coef[0] + coef[1] * x1 + coef[2] * x2 + float(rng.normal() * 0.01)))
    df = spark.createDataFrame(rows, "k string, x1 double, x2 double, y double").repartition(7)
    coefs = {r.k: r.coef for r in fit_ridge(df, ["k"], ["x1", "x2"], "y", ridge=0.0).collect()}
    for key in ("a", "b"):
        sub = [r for r in rows if r[0] == key]
        x = np.column_stack([np.ones(len(sub)), [r[1] for r in sub], [r[2] for r in sub]])
        want = np.linalg.lstsq(x, np.array([r[3] for r in sub]), rcond=None)[0]
        assert coefs[key] == pytest.approx(list(want), abs=1e-8)
    pred = predict_linear(df.where("k = 'a'").limit(1), fit_ridge(df, ["k"], ["x1", "x2"], "y", ridge=0.0), ["k"], ["x1", "x2"]).first()
    assert pred.prediction == pytest.approx(pred.y, abs=0.05)
