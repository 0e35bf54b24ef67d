"""Payload parsing, forecast flattening and nesting, finalizing and tier scoring."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lotcast.operators import scoring
from lotcast.sources import forecasts as fc
from lotcast.sources import schemas
from lotcast.sources import snapshots as snap

T = dt.datetime(2026, 3, 4, 12, 0)


def test_payload_from_map_or_json(spark):
    rows = [
        (1, "f", T, {"A": 0.5, "B": None}, None, T),
        (2, "f", T, None, '{"A": 0.25, "B": "0.75", "C": null, "D": true, "E": "x"}', T),
        (3, "f", T, None, "not json", T),
        (4, "f", T, {}, None, T),
        (5, "f", None, {"A": 0.1}, None, T),
        (5, "f", None, {"A": 0.1}, None, T),
        (6, "f", dt.datetime(1970, 1, 1), {"A": 0.1}, None, T),
    ]
    df = spark.createDataFrame(rows, schemas.LOT_SNAPSHOTS)
    obs = sorted((r.snapshot_id, r.lot, r.actual) for r in snap.observations(df).collect())
    assert obs == [(1, "A", 0.5), (2, "A", 0.25), (2, "B", 0.75)]
    scanned = {r.snapshot_id: r.data for r in snap.scan_snapshots(df).collect()}
    assert scanned[3] is None and scanned[4] == {} and scanned[2]["C"] is None and scanned[2]["D"] is None
    assert set(scanned) == {1, 2, 3, 4}


def _log(spark):
    band = lambda p, lo, hi: (p, lo, hi)
    rows = [
        (1, "f", T, T + dt.timedelta(minutes=5), "lgb", {"A": band(0.5, 0.4, 0.6), "B": band(0.2, None, 0.3)}),
        (1, "f", T, T + dt.timedelta(minutes=5), "lgb", {"A": band(0.5, 0.4, 0.6), "B": band(0.2, None, 0.3)}),
        (2, "f", T, T + dt.timedelta(minutes=10), "lgb", {"A": band(0.55, 0.6, 0.7)}),
        (3, "f", None, T + dt.timedelta(minutes=10), "lgb", {}),
        (4, "f", T, T + dt.timedelta(minutes=15), "lgb", None),
    ]
    return spark.createDataFrame(rows, schemas.FORECAST_LOG)


def test_flatten_and_nest_round_trip(spark):
    log = _log(spark)
    flat = fc.flatten_forecasts(log)
    assert flat.count() == 3
    nested = {r.target_time: r.data for r in fc.nest_forecasts(flat).collect()}
    orig = {r.target_time: r.data for r in log.where("forecast_id in (1, 2)").collect()}
    assert nested == orig


def test_query_forecasts_lot_filter(spark):
    rows = fc.query_forecasts(_log(spark), lot="A").collect()
    assert [r.forecast_id for r in rows] == [1, 2]
    assert fc.query_forecasts(_log(spark), lot="a").count() == 0


def test_finalize_modes(spark):
    df = spark.createDataFrame([(0.2, -0.1, 1.3, 0.4), (None, 0.123449, 0.5, 0.4)], "raw_pred double, raw_low double, raw_high double, current_capacity double")
    a = df.transform(lambda d: scoring.finalize_outputs(d, None)).collect()
    assert (a[0].prediction, a[0].confidence_low, a[0].confidence_high) == (0.2, 0.0, 1.0)
    assert a[1].prediction is None and a[1].confidence_low == pytest.approx(0.1234, abs=1e-4)
    r = scoring.finalize_outputs(df, "residual").collect()
    assert (r[0].prediction, r[0].confidence_low, r[0].confidence_high) == (0.6, 0.3, 1.0)
    with pytest.raises(ValueError):
        scoring.finalize_outputs(df, "quantile")


def test_residual_known_answer(spark):
    # Current 0.40 with residual outputs 0.10, -0.05, 0.20 gives 0.50 in [0.35, 0.60].
    df = spark.createDataFrame([(0.10, -0.05, 0.20, 0.40)], "raw_pred double, raw_low double, raw_high double, current_capacity double")
    r = scoring.finalize_outputs(df, "residual").first()
    assert (r.prediction, r.confidence_low, r.confidence_high) == (0.5, 0.35, 0.6)


def test_ensemble_band(spark):
    df = spark.createDataFrame([([0.2, 0.4],), ([0.9],), ([1.2, 1.0],)], "m array<double>")
    p, lo, hi = scoring.ensemble_band(F.col("m"))
    rows = df.select(p.alias("p"), lo.alias("lo"), hi.alias("hi")).collect()
    assert rows[0].p == pytest.approx(0.3) and rows[0].lo == pytest.approx(0.1) and rows[0].hi == pytest.approx(0.5)
    assert (rows[1].p, rows[1].lo, rows[1].hi) == pytest.approx((0.9, 0.9, 0.9))
    assert rows[2].p == 1.0 and rows[2].hi == 1.0 and rows[2].lo == pytest.approx(0.9)


def test_align_missing_and_deck(spark):
    df = spark.createDataFrame([("B", 0.3), ("Z", 0.1)], "lot string, current_capacity double")
    rows = scoring.align(df, ["current_capacity", "deck_id", "tgt_wind_speed"], ["A", "B"]).collect()
    assert rows[0].features == [0.3, 1.0, 0.0] and rows[0].deck_index == 1
    assert rows[1].deck_index is None and rows[1].features[1] is None


GRID = "feed string, origin timestamp, lot string, horizon_minutes int, target_time timestamp, current_capacity double, delta_15 double"


@pytest.mark.parametrize("mode", ["absolute", "residual"])
def test_user_model_equals_its_rule(spark, mode):
    class HalfTrend:
        """A made-up user model: reads places in the row, keeps no names."""

        def __init__(self, offset):
            self.offset = offset

        def predict(self, rows):
            return 0.5 * rows[:, 1] + rows[:, 0] / 1000 + self.offset

    rows = [(float(h), d, c) for h in (5, 60, 180) for d, c in ((0.1, 0.2), (-0.3, 0.9), (None, 0.5))] * 40
    df = spark.createDataFrame(rows, "horizon_minutes double, delta_15 double, current_capacity double").repartition(5)
    features, offsets = ["horizon_minutes", "delta_15"], (0.0, -0.05, 0.08)
    own = scoring.Bundle("lgb", *[scoring.PredictModel(spark, HalfTrend(o), features) for o in offsets], {"target_mode": mode})
    rule = scoring.Bundle("lgb", *[scoring.rule(f"0.5 * delta_15 + horizon_minutes / 1000 + {o}") for o in offsets], {"target_mode": mode})
    # Batches of another size change nothing.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = sorted(map(str, own.score(df).collect()))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == sorted(map(str, rule.score(df).collect()))
