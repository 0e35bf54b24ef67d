"""Jobs against expected-result SQL run by DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from lotcast.plans import context, evaluation, patterns, quality, snapshots

TABLES = ["lot_snapshots", "forecast_log", "sports_schedule", "campus_events", "academic_calendar", "campus_disruptions", "model_bundles"]

CASES = {
    "match_nearest": (evaluation.match_nearest, evaluation.MATCH_NEAREST_SQL),
    "accuracy_overall": (evaluation.accuracy_overall, evaluation.ACCURACY_OVERALL_SQL),
    "accuracy_by_lot": (evaluation.accuracy_by_lot, evaluation.ACCURACY_BY_LOT_SQL),
    "accuracy_by_horizon": (evaluation.accuracy_by_horizon, evaluation.ACCURACY_BY_HORIZON_SQL),
    "accuracy_early_horizons": (evaluation.accuracy_early_horizons, evaluation.ACCURACY_EARLY_HORIZONS_SQL),
    "persistence_error_by_horizon": (evaluation.persistence_error_by_horizon, evaluation.PERSISTENCE_ERROR_BY_HORIZON_SQL),
    "band_coverage_by_hour": (evaluation.band_coverage_by_hour, evaluation.BAND_COVERAGE_BY_HOUR_SQL),
    "shadow_vs_live": (evaluation.shadow_vs_live, evaluation.SHADOW_VS_LIVE_SQL),
    "retrain_check": (patterns.retrain_check, patterns.RETRAIN_CHECK_SQL),
    "explode_snapshots": (snapshots.explode_snapshots, snapshots.EXPLODE_SNAPSHOTS_SQL),
    "explode_forecasts": (snapshots.explode_forecasts, snapshots.EXPLODE_FORECASTS_SQL),
    "minutes_ahead": (snapshots.minutes_ahead, snapshots.MINUTES_AHEAD_SQL),
    "occupancy_profile": (snapshots.occupancy_profile, snapshots.OCCUPANCY_PROFILE_SQL),
    "sports_by_day": (context.sports_by_day, context.SPORTS_BY_DAY_SQL),
    "events_by_day": (context.events_by_day, context.EVENTS_BY_DAY_SQL),
    "semester_bounds": (context.semester_bounds, context.SEMESTER_BOUNDS_SQL),
    "time_features": (context.time_features, context.TIME_FEATURES_SQL),
    "enrich_sports": (context.enrich_sports, context.ENRICH_SPORTS_SQL),
    "enrich_events": (context.enrich_events, context.ENRICH_EVENTS_SQL),
    "dimension_coverage": (context.dimension_coverage, context.DIMENSION_COVERAGE_SQL),
    "forecast_run_coverage": (quality.forecast_run_coverage, quality.FORECAST_RUN_COVERAGE_SQL),
}


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def rows_equal(a, b):
    a = sorted((tuple(norm(v) for v in r) for r in a), key=key)
    b = sorted((tuple(norm(v) for v in r) for r in b), key=key)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert u == pytest.approx(v, rel=1e-9, abs=1e-9)
            else:
                assert u == v


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    return path


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, folder, name):
    job, sql = CASES[name]
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    want = con.sql(sql).fetchall()
    got = [tuple(r) for r in job(spark, folder).collect()]
    rows_equal(got, want)
