"""Positional history features: lags, filled history, EMAs, short and strided lags."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lotcast.operators import history as hist
from lotcast.sources import schemas
from lotcast.sources import snapshots as snap

T0 = dt.datetime(2026, 3, 2, 8, 0)
SCHEMA = "feed string, lot string, snapshot_id long, created_at timestamp, value double"


def series(spark, values, feed="f", lot="L"):
    """Oldest-first values, one snapshot every 5 minutes."""
    rows = [(feed, lot, i, T0 + dt.timedelta(minutes=5 * i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMA)


def newest(df):
    return df.orderBy(F.col("snapshot_id").desc()).first()


def test_deltas_count_snapshots(spark):
    newest_first = [0.9, 0.65, 0.7, 0.5, 0.6, 0.55, 0.35]
    r = newest(hist.lag_state(series(spark, newest_first[::-1])))
    assert r.delta_5 == pytest.approx(0.25)
    assert r.delta_15 == pytest.approx(0.4)
    assert r.delta_30 == pytest.approx(0.55)


def test_short_history_falls_back(spark):
    r = newest(hist.lag_state(series(spark, [0.5, 0.6])))
    for c in ("delta_5", "delta_15", "delta_30", "delta_60", "delta_120"):
        assert getattr(r, c) == pytest.approx(0.1)


def test_missing_current_is_zero(spark):
    r = newest(hist.lag_state(series(spark, [0.4, None])))
    assert r.current_capacity == 0.0
    assert r.lag_5 == pytest.approx(0.4)


def test_long_lags_on_ramp(spark):
    ramp = [round(0.90 - 0.01 * i, 2) for i in range(25)][::-1]  # newest 0.90
    r = newest(hist.lag_state(series(spark, ramp)))
    got = [r.lag_5, r.lag_15, r.lag_30, r.lag_60, r.lag_90, r.lag_120]
    assert got == pytest.approx([0.89, 0.87, 0.84, 0.78, 0.72, 0.66])


def test_bounded_ema_on_ramp(spark):
    ramp = [round(0.90 - 0.01 * i, 2) for i in range(25)][::-1]
    r = newest(hist.bounded_ema(series(spark, ramp)))
    assert r.ema_30 == pytest.approx(0.875007778, abs=1e-9)
    assert r.ema_60 == pytest.approx(0.845998037, abs=1e-9)


def test_fill_history_fills_from_newer(spark):
    r = newest(hist.fill_history(series(spark, [0.1, None, None, 0.4, None])))
    # Newest null -> 0.0; older nulls take the next newer filled value.
    assert r.history == pytest.approx([0.1, 0.4, 0.4, 0.4, 0.0])


def test_fill_history_window_is_25(spark):
    r = newest(hist.fill_history(series(spark, [float(i) for i in range(40)])))
    assert len(r.history) == 25 and r.history[0] == 15.0


def test_short_lags_and_prefix(spark):
    r = newest(hist.short_lags(series(spark, [0.7, 0.9], lot="EAST 2/3")))
    assert (r.now, r.lag_5, r.lag_10, r.lag_15) == pytest.approx((0.9, 0.7, 0.7, 0.7))
    assert r.prefix == "EAST_2_3"


def test_strided_lags_drop_nulls(spark):
    vals = [0.1, None, None, 0.4, None, None, None, None, None, None]
    rows = {r.snapshot_id: r.lags for r in hist.strided_lags(series(spark, vals)).collect()}
    # Snapshot 9 looks at 9, 6, 3 and 0: null, null, 0.4, 0.1.
    assert rows[9] == pytest.approx([0.4, 0.1])
    # Snapshot 5 looks at 5 and 2 only (null, null): newest non-null so far is 0.4.
    assert rows[5] == pytest.approx([0.4])


def test_strided_lags_values(spark):
    vals = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]
    rows = {r.snapshot_id: r.lags for r in hist.strided_lags(series(spark, vals)).collect()}
    assert rows[9] == pytest.approx([1.0, 0.7, 0.4, 0.1])
    empty = [0.3, None, None, None]
    rows = {r.snapshot_id: r.lags for r in hist.strided_lags(series(spark, empty)).collect()}
    # 0 and 3 back are null at snapshot 3 except 3 back = 0.3.
    assert rows[3] == pytest.approx([0.3])
    assert rows[2] == pytest.approx([0.3])  # nothing at 0 back; falls back to newest non-null


def test_strided_default(spark):
    rows = {r.snapshot_id: r.lags for r in hist.strided_lags(series(spark, [None, None])).collect()}
    assert rows[1] == pytest.approx([0.5])


def test_blocks_equal_plain_windows(spark, monkeypatch):
    rnd = random.Random(3)
    rows = []
    for feed in ("f1", "f2"):
        for lot in ("A", "B"):
            for i in range(130):
                v = None if rnd.random() < 0.2 else round(rnd.random(), 3)
                rows.append((feed, lot, i + (0 if lot == "A" else 1000), T0 + dt.timedelta(minutes=5 * i + rnd.randint(0, 2) * 1440), v))
    df = spark.createDataFrame(rows, SCHEMA)
    original = hist.positioned

    def small_blocks(s, lookback, block_rows=50_000):
        return original(s, lookback, block_rows=40)

    monkeypatch.setattr(hist, "positioned", small_blocks)
    blocked = {(r.feed, r.snapshot_id): r for r in hist.lag_state(df).collect()}
    strided = {(r.feed, r.snapshot_id): r.lags for r in hist.strided_lags(df).collect()}
    monkeypatch.undo()
    w = Window.partitionBy("feed", "lot").orderBy("created_at", "snapshot_id")
    plain = df.withColumn("lag24", F.lag("value", 24).over(w)).withColumn("lag1", F.lag("value", 1).over(w))
    plain = plain.withColumn("last_nn", F.last("value", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    for r in plain.collect():
        b = blocked[(r.feed, r.snapshot_id)]
        if r.lag1 is not None:
            assert b.lag_5 == pytest.approx(r.lag1)
        if r.lag24 is not None:
            assert b.lag_120 == pytest.approx(r.lag24)
        lags = strided[(r.feed, r.snapshot_id)]
        assert len(lags) >= 1
        if r.value is not None:
            assert lags[0] == pytest.approx(r.value)
    assert len(blocked) == len(rows)


def test_later_rows_do_not_change_earlier(spark):
    base = [0.2, 0.3, None, 0.5, 0.6]
    a = {r.snapshot_id: r.asDict() for r in hist.lag_state(series(spark, base)).collect()}
    b = {r.snapshot_id: r.asDict() for r in hist.lag_state(series(spark, base + [0.9, 0.1])).collect()}
    for k, v in a.items():
        assert b[k] == v


def test_rows_with_all_lots_equal_a_series_per_lot(spark):
    # Made-up readings: two lots with gaps, one snapshot delivered twice, one without any reading.
    rnd = random.Random(5)
    rows = []
    for i in range(70):
        data = {lot: None if rnd.random() < 0.3 else round(rnd.random(), 3) for lot in "AB" if rnd.random() < 0.8}
        rows.append((i, "f", T0 + dt.timedelta(hours=i), data or None, None, T0))
    snapshots = spark.createDataFrame(rows + rows[7:8], schemas.LOT_SNAPSHOTS)
    bundles = spark.createDataFrame([("lgb", T0, ["B", "A"], [5], ["x"], None, None, None, None)], schemas.MODEL_BUNDLES)
    grid, dense = snap.snapshot_grid(snapshots, bundles), snap.dense_snapshots(snapshots, bundles)
    assert grid.count() == 71 and dense.count() == 140
    for operator, columns in ((hist.history_state, ["lag_120", "ema_60"]), (hist.fill_history, ["history"]), (hist.strided_lags, ["lags"])):
        by_key = [{(r.snapshot_id, r.lot): r[2:] for r in operator(x).select("snapshot_id", "lot", *columns).collect()} for x in (grid, dense)]
        assert len(by_key[0]) == 140 and by_key[0] == by_key[1]


def test_a_busy_day_is_cut_into_blocks(spark):
    values = [0.001 * i for i in range(280)]  # one day, every 5 minutes
    blocks = hist.positioned(series(spark, values), 3, block_rows=48).groupBy("_blk").count().collect()
    assert len(blocks) > 4 and max(r["count"] for r in blocks) <= 48 + 2 * 12


def test_chosen_snapshots_look_back_on_all(spark):
    rows = series(spark, [None, 0.4, *[None] * 12, 0.7, None])
    at = spark.createDataFrame([("f", 0, "x"), ("f", 13, "y"), ("f", 15, "z")], "feed string, snapshot_id long, run string")
    for operator in (hist.lag_state, hist.history_state, hist.strided_lags):
        found = operator(rows, at=at)
        want = operator(rows).join(at, ["feed", "snapshot_id"]).select(found.columns)
        assert sorted(map(str, found.collect())) == sorted(map(str, want.collect()))
        assert found.count() == 3
    assert [r.lags for r in hist.strided_lags(rows, at=at).orderBy("snapshot_id").collect()] == [[0.5], [0.4], [0.7]]


def test_windows_leave_lot_names_behind(spark):
    rows = [(i, "f", T0 + dt.timedelta(minutes=5 * i), ["A", "B"], [i / 10, None]) for i in range(3)]
    grid = spark.createDataFrame(rows, "snapshot_id long, feed string, created_at timestamp, lots array<string>, values array<double>")
    assert "lots" not in hist.positioned(grid, 3).columns
    found = {(r.snapshot_id, r.lot): (r.now, r.lag_5) for r in hist.short_lags(grid).collect()}
    assert found == {(i, lot): (i / 10, max(0, i - 1) / 10) if lot == "A" else (0.0, 0.0) for i in range(3) for lot in "AB"}


def test_copies_are_found_after_the_shuffle(spark):
    rows = [(1, {"A": 0.5}), (1, {"A": 0.5}), (2, None)]
    once = snap.once_per_id(spark.createDataFrame(rows, "snapshot_id long, p map<string,double>"), "snapshot_id")
    assert sorted(r.snapshot_id for r in once.collect()) == [1, 2]
    plan = once._jdf.queryExecution().sparkPlan().toString() + once._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan[plan.rindex("Exchange") :]  # no payload is sorted before it


def test_rows_far_from_chosen_snapshots_are_left_out(spark):
    rows = [("f", "L", i, T0 + dt.timedelta(hours=i), i / 300) for i in range(300)]
    at = spark.createDataFrame([("f", 150)], "feed string, snapshot_id long")
    marked = hist._marked(spark.createDataFrame(rows, SCHEMA), at)
    assert {r.snapshot_id for r in hist.positioned(marked, 3).collect()} >= {147, 148, 149, 150}
    assert hist.positioned(marked, 3).count() < 8
