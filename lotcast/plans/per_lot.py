"""Per-lot forecasting: each series has its own models and feature lists.

Every (feed, lot) series gets a ridge model of occupancy on the baseline features
(time encodings, calendar, home games, disruptions, weather) of the time being
forecast, and for 30 and 60 minutes ahead a model that also reads the origin's
strided lags. Models learn only from readings before the first run they forecast. A
forecast row is routed to its series' model by a join on (series, model); a series
without earlier readings has no model and a null prediction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotcast.functions.numeric import clip01, round4
from lotcast.functions.timecols import floor_5min, time_encodings, utc_date
from lotcast.operators import context as ctx
from lotcast.operators import history as hist
from lotcast.operators.asof import nearest_match
from lotcast.operators.per_lot import fit_ridge, predict_linear
from lotcast.operators.weather_lookup import weather_at
from lotcast.plans.forecasting import newest_snapshot_at
from lotcast.session import use_utc
from lotcast.sources import snapshots as snap
from lotcast.sources import weather as wx
from lotcast.sources.tables import Tables

TIME_COLUMNS = ["hour", "minute", "day_of_week", "is_weekend", "hour_sin", "hour_cos", "dow_sin", "dow_cos",
                "minute_sin", "minute_cos"]
BASELINE_FEATURES = [*TIME_COLUMNS, *ctx.CALENDAR_COLUMNS, *ctx.SPORTS_COLUMNS, *ctx.DISRUPTION_COLUMNS,
                     "temperature_f", "humidity", "precipitation_in"]
PER_LOT_HORIZONS = [30, 60, 90, 120]


def with_baseline(df: DataFrame, time_col: str, t: Tables, hourly: DataFrame) -> DataFrame:
    """Add the unprefixed baseline features of ``time_col`` (a feed column is required)."""
    # Weather first: its join may shuffle the rows, which are still narrow.
    base = weather_at(df, time_col, hourly).drop("weather_hour")
    base = base.select("*", *time_encodings(time_col), utc_date(time_col).alias("_d"))
    return ctx.attach_context(base, "_d", t.academic_calendar, t.sports_schedule, t.campus_disruptions, t.campus_events,
                              parts=("calendar", "sports", "disruptions")).drop("_d")


LAG_FEATURES = ["slag_0", "slag_1", "slag_2", "slag_3"]
# Per-lot models that also read the strided lags, by the horizon they forecast.
LAG_MODELS = {30: "30min", 60: "60min"}


def padded_lags(c: str = "lags") -> list:
    """The strided lag list as four columns; a shorter list repeats its last value."""
    last = F.element_at(F.col(c), -1)
    return [F.coalesce(F.try_element_at(F.col(c), F.lit(i + 1)), last).alias(n) for i, n in enumerate(LAG_FEATURES)]


def forecast_per_lot(spark: SparkSession, base_dir: str, horizons=PER_LOT_HORIZONS) -> DataFrame:
    """Fit per (feed, lot) a lag-free baseline model and, for 30 and 60 minutes ahead,
    models that also read the strided lags of the origin, on all readings before the first
    logged lgb run of the feed; then forecast every such run's lots at 30, 60, 90 and 120
    minutes. A row goes to its series' lag model for its horizon when one was fitted, else
    to the baseline."""
    use_utc(spark)
    t = Tables(spark, base_dir)
    hourly = wx.weather_hourly_latest(t.weather_payloads)
    origins = (
        t.forecast_log.where((F.col("model_tier") == "lgb") & F.col("created_at").isNotNull())
        .select("feed", F.col("created_at").alias("origin")).distinct()
    )
    snapshots = snap.of_feeds(t.lot_snapshots, origins)
    lots = F.broadcast(snap.feed_lots(snapshots, t.model_bundles).select("feed", "lot"))
    known = origins.groupBy("feed").agg(F.min("origin").alias("first_run"))
    # What models learn from. One row per feed says where it ends.
    past = snapshots.join(F.broadcast(known), "feed").where(F.col("created_at") < F.col("first_run")).drop("first_run")
    obs = snap.observations(past).join(lots, ["feed", "lot"], "left_semi")
    train = with_baseline(obs.select("feed", "lot", F.col("actual_time").alias("t"), "actual"), "t", t, hourly)
    base_coefs = fit_ridge(train, ["feed", "lot"], BASELINE_FEATURES, "actual").withColumn("model", F.lit("baseline"))

    # Lag models: every snapshot is an origin; label = observation nearest origin + h.
    lagged = hist.strided_lags(snap.snapshot_grid(past, t.model_bundles)).select("feed", "lot", "created_at", *padded_lags())
    probes = lagged.withColumn("horizon_minutes", F.explode(F.array(*[F.lit(h) for h in LAG_MODELS]))).withColumn(
        "target_time", floor_5min("created_at") + F.make_dt_interval(F.lit(0), F.lit(0), F.col("horizon_minutes"))
    )
    obs_m = snap.observations(past, dedupe=False).select("feed", "lot", "actual_time", "actual")
    labelled = nearest_match(probes, obs_m, ["feed", "lot"], "target_time", "actual_time", "actual", tolerance_s=240)
    labelled = with_baseline(labelled, "target_time", t, hourly)
    model_name = F.create_map(*[x for h, m in LAG_MODELS.items() for x in (F.lit(h), F.lit(m))])[F.col("horizon_minutes")]
    lag_coefs = fit_ridge(labelled.withColumn("model", model_name), ["feed", "lot", "model"], BASELINE_FEATURES + LAG_FEATURES, "actual")

    grid = origins.join(lots, "feed").withColumn(
        "horizon_minutes", F.explode(F.array(*[F.lit(int(h)) for h in horizons]))
    ).withColumn("target_time", floor_5min("origin") + F.make_dt_interval(F.lit(0), F.lit(0), F.col("horizon_minutes")))
    at = newest_snapshot_at(origins, snapshots)
    series = snap.snapshot_grid(snapshots, t.model_bundles)
    origin_lags = at.join(hist.strided_lags(series).select("feed", "snapshot_id", "lot", "lags"), ["feed", "snapshot_id"]).select(
        "feed", "origin", "lot", *padded_lags()
    )
    targets = with_baseline(grid.select("feed", "target_time").distinct(), "target_time", t, hourly)
    rows = grid.join(targets, ["feed", "target_time"]).join(origin_lags, ["feed", "origin", "lot"], "left")
    wanted = F.create_map(*[x for h, m in LAG_MODELS.items() for x in (F.lit(h), F.lit(m))])[F.col("horizon_minutes")]
    rows = rows.withColumn("model", F.coalesce(wanted, F.lit("baseline")))
    fitted = lag_coefs.select("feed", "lot", "model").withColumn("_has", F.lit(True))
    rows = rows.join(fitted, ["feed", "lot", "model"], "left").withColumn(
        "model", F.when(F.col("_has") & F.col("slag_0").isNotNull(), F.col("model")).otherwise(F.lit("baseline"))
    ).drop("_has")
    # Baseline coefficients get zero weights for the lag columns, so all models share
    # one feature layout.
    padded = F.concat(F.col("coef"), F.array_repeat(F.lit(0.0), len(LAG_FEATURES)))
    coefs = base_coefs.select("feed", "lot", "model", padded.alias("coef")).unionByName(
        lag_coefs.select("feed", "lot", "model", "coef")
    )
    scored = predict_linear(rows, coefs, ["feed", "lot", "model"], BASELINE_FEATURES + LAG_FEATURES)
    return scored.select(
        "feed", "origin", "lot", "horizon_minutes", "target_time", "model",
        round4(clip01(F.col("prediction"))).alias("prediction"),
    )
