"""Forecast evaluation: match logged forecasts to observed occupancy and report accuracy.

Plan shape: the forecast log is flattened (one row per run, tier, target and lot), the
snapshots are exploded into observations, and one bucketed as-of match brings them
together. Both scans carry the caller's time range as pushed filters; observations
are padded by the match tolerance so forecasts at the edges of a range keep their
match. Reports aggregate the pairs with partial aggregation.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotcast.functions.metrics import accuracy_aggs
from lotcast.functions.timecols import minutes_ahead
from lotcast.operators import reports
from lotcast.operators.asof import latest_at_or_before, nearest_match
from lotcast.session import job_folder, use_utc, work_root
from lotcast.sources.forecasts import flatten_forecasts, target_range
from lotcast.sources.snapshots import observations, of_feeds, payload, valid_snapshots
from lotcast.sources.tables import Tables

log = logging.getLogger(__name__)

TOLERANCE_S = 240

PAIR_COLUMNS = [
    "forecast_id",
    "lot",
    "feed",
    "target_time",
    "model_tier",
    "prediction",
    "confidence_low",
    "confidence_high",
    "actual_time",
    "actual",
]


def _ts(value):
    return F.lit(value).cast("timestamp")


def match_forecasts(
    log_df: DataFrame,
    snapshots: DataFrame,
    start=None,
    end=None,
    tolerance_s: float = TOLERANCE_S,
    keep_unmatched: bool = False,
    require_prediction: bool = False,
    pad: bool = True,
) -> DataFrame:
    """Flat forecasts (target_time in [start, end]) with their nearest observation.

    Columns: the flat forecast columns plus actual_time, actual and minutes_ahead.
    ``pad=False`` reads observations only inside [start, end] instead of widening the
    range by the tolerance.
    """
    fc_log = log_df
    obs_src = snapshots
    fc_log = target_range(fc_log, start, end)
    if start is not None:
        lo = _ts(start) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(tolerance_s if pad else 0))
        obs_src = obs_src.where(F.col("created_at") >= lo)
    if end is not None:
        hi = _ts(end) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(tolerance_s if pad else 0))
        obs_src = obs_src.where(F.col("created_at") <= hi)
    # Observations outside a feed's target times can't match: one row per feed says where they lie.
    near = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(tolerance_s))
    spans = fc_log.groupBy("feed").agg((F.min("target_time") - near).alias("_from"), (F.max("target_time") + near).alias("_to"))
    obs_src = obs_src.join(F.broadcast(spans), "feed").where(F.col("created_at").between(F.col("_from"), F.col("_to")))
    flat = flatten_forecasts(fc_log, dedupe=False)
    if require_prediction:
        flat = flat.where(F.col("prediction").isNotNull())
    obs = observations(obs_src, dedupe=False).select("feed", "lot", "actual_time", "actual")
    matched = nearest_match(
        flat,
        obs,
        by=["feed", "lot"],
        probe_time="target_time",
        obs_time="actual_time",
        obs_value="actual",
        tolerance_s=tolerance_s,
        keep_unmatched=keep_unmatched,
        dedupe_probes_on=["forecast_id", "lot"],
    )
    return matched.withColumn("minutes_ahead", minutes_ahead("target_time", "created_at"))


STEP_US = 300_000_000


def grid_nearest(obs: DataFrame, tolerance_s: float = TOLERANCE_S) -> DataFrame:
    """Nearest observation to every 5-minute grid slot that has one within the tolerance.

    A probe on the grid is matched by an aggregation instead of a join: each
    observation is a candidate only for the (at most two) slots within the tolerance of
    it, and the best candidate per (feed, lot, slot) wins by (distance, earlier time,
    smaller value). ``slot`` counts 5-minute steps since the epoch.
    """
    tol = int(tolerance_s * 1_000_000)
    t = F.unix_micros("actual_time")
    lo = F.ceil((t - F.lit(tol)) / F.lit(STEP_US))
    hi = F.floor((t + F.lit(tol)) / F.lit(STEP_US))
    cand = obs.select("feed", "lot", "actual", t.alias("_t"), F.explode(F.sequence(lo, hi)).alias("slot"))
    dist = F.abs(F.col("_t") - F.col("slot") * F.lit(STEP_US))
    return cand.groupBy("feed", "lot", "slot").agg(
        F.min_by(F.col("actual"), F.struct(dist, F.col("_t"), F.col("actual"))).alias("actual")
    )


def persistence_error(snapshots: DataFrame, horizons=range(5, 181, 5), tolerance_s: float = TOLERANCE_S) -> DataFrame:
    """Error of the persistence forecast by horizon: every observation is an origin whose
    value is forecast for origin floor + h, matched to the nearest observation.

    Only whole snapshots are shuffled, once, by feed and day. A day also gets the first
    snapshots of the next day, up to the longest horizon, so all later steps find what they
    need in their own partition: the value nearest each 5-minute slot, one array of them per
    lot and day, and the origins, which read the value h minutes ahead by position. The
    per-horizon rows exist only inside the final partial aggregation.
    """
    steps = [int(h) // 5 for h in horizons]
    per_day = 288
    ahead_us, day_us, tol = max(steps) * STEP_US, per_day * STEP_US, int(tolerance_s * 1_000_000)
    t = F.unix_micros("created_at")
    days = F.sequence(F.floor((t - ahead_us) / F.lit(day_us)), F.floor((t + tol) / F.lit(day_us)))
    rows = valid_snapshots(snapshots).select("feed", F.explode(days).alias("day"), t.alias("t"), payload().alias("p")).repartition("feed", "day")
    series = ["feed", "day", "lot"]
    obs = rows.select("feed", "day", "t", F.explode("p").alias("lot", "actual")).where("actual IS NOT NULL")
    obs = obs.groupBy(*series, "t").agg(F.min("actual").alias("actual"))
    # Each observation may be nearest to the slots within the tolerance and is an origin of its own slot.
    own = F.floor(F.col("t") / F.lit(STEP_US))
    around = F.sequence(F.ceil((F.col("t") - tol) / F.lit(STEP_US)), F.floor((F.col("t") + tol) / F.lit(STEP_US)))
    cand = obs.select(*series, "actual", "t", own.alias("own"), F.explode(F.array_union(around, F.array(own))).alias("slot"))
    off = F.col("t") - F.col("slot") * STEP_US
    # The smallest distance wins, the earlier one on a tie.
    rank = F.when(F.abs(off) <= tol, F.abs(off) * 2 + (off > 0).cast("long"))
    slots = cand.groupBy(*series, "slot").agg(
        F.min_by("actual", rank).alias("a"), F.collect_list(F.when(F.col("slot") == F.col("own"), F.col("actual"))).alias("origins")
    )
    place = (F.col("slot") - F.col("day") * per_day).cast("int")
    cells = slots.groupBy(*series).agg(F.array_sort(F.collect_list(F.struct(place.alias("place"), "a", "origins"))).alias("cells"))

    def and_gap(cell, i):
        """The cell's value, and a null for each slot missing up to the next cell."""
        following = F.coalesce(F.get("cells", i + 1)["place"], cell["place"] + 1)
        return F.concat(F.array(cell["a"]), F.array_repeat(F.lit(None).cast("double"), following - cell["place"] - 1))

    cells = cells.select("cells", F.get("cells", F.lit(0))["place"].alias("first"), F.flatten(F.transform("cells", and_gap)).alias("values"))
    looked = cells.select("first", "values", F.inline("cells")).where(F.col("place").between(0, per_day - 1) & (F.size("origins") > 0))
    # The values of the next slots, in order, so the position says how far ahead each lies.
    looked = looked.select("origins", F.posexplode(F.slice("values", F.col("place") - F.col("first") + 2, max(steps))).alias("k", "actual"))
    looked = looked.where(F.col("actual").isNotNull() & (F.col("k") + 1).isin(steps))
    long = looked.select(((F.col("k") + 1) * 5).alias("minutes_ahead"), "actual", F.explode("origins").alias("prediction"))
    return (
        long.groupBy("minutes_ahead")
        .agg(*accuracy_aggs(band=False))
        .select("minutes_ahead", F.col("n").cast("long"), "mae", "rmse", "r2")
        .orderBy("minutes_ahead")
    )


def persistence_error_by_horizon(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return persistence_error(Tables(spark, base_dir).lot_snapshots)


def skill_vs_persistence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per listed tier and horizon label: MAE of the logged forecasts beside the MAE of
    repeating the newest reading at or before the run's insert time."""
    use_utc(spark)
    t = Tables(spark, base_dir)
    pairs = reports.listed(match_forecasts(t.forecast_log, t.lot_snapshots)).where(F.col("minutes_ahead").isNotNull())
    logged = reports.listed(flatten_forecasts(t.forecast_log, dedupe=False)).where(F.col("created_at").isNotNull())
    runs = logged.select("feed", "lot", "created_at").distinct()
    # A copy of a snapshot can't change which reading is the newest.
    obs = observations(of_feeds(t.lot_snapshots, t.forecast_log), dedupe=False)
    obs = obs.select("feed", "lot", "actual_time", F.col("actual").alias("persist"))
    last = latest_at_or_before(runs, obs, ["feed", "lot"], "created_at", "actual_time", "persist")
    joined = pairs.join(last.where(F.col("persist").isNotNull()).select("feed", "lot", "created_at", "persist"),
                        ["feed", "lot", "created_at"])
    out = joined.groupBy("model_tier", "minutes_ahead").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(F.col("prediction") - F.col("actual"))).alias("mae"),
        F.avg(F.abs(F.col("persist") - F.col("actual"))).alias("persistence_mae"),
    )
    skill = F.when(F.col("persistence_mae") != 0, F.lit(1.0) - F.col("mae") / F.col("persistence_mae"))
    return out.select("model_tier", "minutes_ahead", "n", "mae", "persistence_mae", skill.alias("skill")).orderBy(
        "minutes_ahead", "model_tier"
    )


def unmatched_count(matched_with_misses: DataFrame) -> int:
    """Number of forecasts that found no observation (an action)."""
    return matched_with_misses.where(F.col("actual_time").isNull()).count()


def _pairs(spark: SparkSession, base_dir: str, start=None, end=None, require_prediction=False) -> DataFrame:
    use_utc(spark)
    t = Tables(spark, base_dir)
    return match_forecasts(t.forecast_log, t.lot_snapshots, start, end, require_prediction=require_prediction)


def match_nearest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every logged forecast entry with the nearest observation of its feed and lot
    within 240 s. Unmatched forecasts are dropped; the run that computes the result counts
    them as ``unmatched`` in the observed metrics ``match_nearest``."""
    use_utc(spark)
    t = Tables(spark, base_dir)
    pairs = match_forecasts(t.forecast_log, t.lot_snapshots, keep_unmatched=True)
    counted = pairs.observe("match_nearest", F.count_if(F.col("actual_time").isNull()).alias("unmatched"))
    return counted.where(F.col("actual_time").isNotNull()).select(*PAIR_COLUMNS)


def accuracy_overall(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.accuracy_overall(_pairs(spark, base_dir))


def _max_target(spark: SparkSession, base_dir: str):
    """Newest target time of the log as a UTC text instant (a one-row aggregate)."""
    t = Tables(spark, base_dir)
    return t.forecast_log.agg(F.date_format(F.max("target_time"), "yyyy-MM-dd HH:mm:ss.SSSSSS")).first()[0]


def accuracy_by_tier(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """Per listed tier over [start, end]; ``end`` defaults to the newest target time."""
    use_utc(spark)
    if end is None:
        end = _max_target(spark, base_dir)
    return reports.accuracy_by_tier(_pairs(spark, base_dir, start, end), end)


def accuracy_by_lot(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.accuracy_by_lot(_pairs(spark, base_dir))


def accuracy_by_horizon(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.accuracy_by_horizon(_pairs(spark, base_dir))


def accuracy_early_horizons(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.accuracy_early_horizons(_pairs(spark, base_dir))


def compare_tiers(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.compare_tiers(reports.accuracy_by_horizon(_pairs(spark, base_dir)))


def accuracy_by_horizon_bucket(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.accuracy_by_horizon_bucket(_pairs(spark, base_dir))


def error_quantiles_by_horizon(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.error_quantiles_by_horizon(_pairs(spark, base_dir))


def band_coverage_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Band coverage and error per tier and local hour of the target time."""
    return reports.band_coverage_by_hour(_pairs(spark, base_dir))


def shadow_vs_live(spark: SparkSession, base_dir: str, live: str = "lgb", shadow: str = "lgb_v3") -> DataFrame:
    """Error of the live and the shadow tier where both forecast the same lot and target
    from the same run, per lot and (feed and lot null) over all of them."""
    use_utc(spark)
    t = Tables(spark, base_dir)
    runs = t.forecast_log.where(F.col("model_tier").isin(live, shadow) & F.col("created_at").isNotNull())
    return reports.shadow_vs_live(match_forecasts(runs, t.lot_snapshots, require_prediction=True), live, shadow)


def sample_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.sample_errors(_pairs(spark, base_dir))


def evaluate(
    spark: SparkSession,
    base_dir: str,
    start=None,
    end=None,
    horizon_csv: str | None = None,
) -> DataFrame:
    """Accuracy overall, per tier, per tier and lot, and per tier and horizon over
    forecasts with target_time in [start, end] (entries with a prediction only).

    The pairs are checkpointed in the shared folder because the report, the unmatched
    count and the optional horizon CSV all read them; the checkpoint also survives a lost
    executor. Nothing matched gives a typed empty result.
    """
    use_utc(spark)
    work_root(spark)
    t = Tables(spark, base_dir)
    allp = match_forecasts(
        t.forecast_log, t.lot_snapshots, start, end, keep_unmatched=True, require_prediction=True
    ).checkpoint(eager=True)
    missed = unmatched_count(allp)
    log.info("forecasts without an observation within %ss: %d", TOLERANCE_S, missed)
    pairs = allp.where(F.col("actual_time").isNotNull())
    levels = reports.evaluation_levels(pairs)
    if horizon_csv is not None:
        write_metrics_csv(levels.where(F.col("level") == "tier_horizon"), horizon_csv)
    return levels


def evaluate_forecasts(spark: SparkSession, base_dir: str, horizon_csv: str | None = None) -> DataFrame:
    """Accuracy at all levels; the rows per tier and horizon are also written as CSV, to a
    new folder unless one is given."""
    return evaluate(spark, base_dir, horizon_csv=horizon_csv or job_folder(spark, "horizon_accuracy"))


def write_metrics_csv(tier_horizon: DataFrame, path: str) -> DataFrame:
    """Write per-tier, per-horizon accuracy as CSV with one header line, overwriting the
    folder. The table is small (tiers x horizons), so it is written as one file."""
    out = tier_horizon.select(
        "model_tier", "minutes_ahead", "n", "mae", "rmse", "r2", "within_band_pct"
    ).orderBy("minutes_ahead", "model_tier")
    out.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
    return out


def export_metrics(spark: SparkSession, base_dir: str, path: str | None = None, start=None, end=None) -> DataFrame:
    """Write the tier_horizon accuracy rows as CSV and return what reading it back gives."""
    use_utc(spark)
    pairs = _pairs(spark, base_dir, start, end, require_prediction=True)
    levels = reports.evaluation_levels(pairs)
    path = path or job_folder(spark, "export_metrics")
    write_metrics_csv(levels.where(F.col("level") == "tier_horizon"), path)
    schema = "model_tier string, minutes_ahead int, n bigint, mae double, rmse double, r2 double, within_band_pct double"
    return spark.read.schema(schema).option("header", True).csv(path)


def daily_report(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Accuracy of forecasts with target_time in [as_of - 24 h, as_of], per tier and per
    tier, feed and lot; ``as_of`` defaults to the newest target time in the log."""
    use_utc(spark)
    if as_of is None:
        as_of = _max_target(spark, base_dir)
    if as_of is None:
        log.warning("no forecasts: nothing to report")
        return _empty_daily(spark)
    start = _ts(as_of) - F.expr("INTERVAL 24 HOURS")
    t = Tables(spark, base_dir)
    in_range = t.forecast_log.where((F.col("target_time") >= start) & (F.col("target_time") <= _ts(as_of)))
    if in_range.limit(1).count() == 0:
        log.warning("no forecasts with targets in the 24 hours before %s", as_of)
        return _empty_daily(spark)
    pairs = match_forecasts(t.forecast_log, t.lot_snapshots, start, as_of, require_prediction=True)
    return (
        pairs.groupingSets([["model_tier"], ["model_tier", "feed", "lot"]], "model_tier", "feed", "lot")
        .agg(*accuracy_aggs(band_name="in_band"))
        .orderBy(reports.tier_order(), F.col("feed").asc_nulls_first(), F.col("lot").asc_nulls_first())
    )


def _empty_daily(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [], "model_tier string, feed string, lot string, n bigint, mae double, rmse double, r2 double, in_band double"
    )


def daily_accuracy_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_report(spark, base_dir)


# SQL (DuckDB dialect, tables registered as views under their names) stating
# what the match and its reports return. Tests compare the jobs with it.
FLAT_FORECASTS_CTE = """
f_once AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY forecast_id ORDER BY forecast_id) AS rn FROM forecast_log)
  WHERE rn = 1),
f_entries AS (
  SELECT forecast_id, feed, created_at, target_time, model_tier, unnest(map_entries(data)) AS e FROM f_once),
flat AS (
  SELECT forecast_id, feed, created_at, target_time, model_tier, e.key AS lot,
         e.value.prediction AS prediction, e.value.confidence_low AS confidence_low,
         e.value.confidence_high AS confidence_high
  FROM f_entries)"""

OBSERVATIONS_CTE = """
s_once AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot_id ORDER BY snapshot_id) AS rn FROM lot_snapshots)
  WHERE rn = 1 AND created_at > TIMESTAMPTZ '2020-01-01 00:00:00+00'),
s_map AS (
  SELECT snapshot_id, feed, created_at, data, TRY_CAST(TRY_CAST(data_json AS JSON) AS MAP(VARCHAR, JSON)) AS j
  FROM s_once),
s_map_entries AS (
  SELECT snapshot_id, feed, created_at, unnest(map_entries(data)) AS e FROM s_map WHERE data IS NOT NULL),
s_json_entries AS (
  SELECT snapshot_id, feed, created_at, unnest(map_entries(j)) AS e FROM s_map WHERE data IS NULL),
obs AS (
  SELECT snapshot_id, feed, created_at AS actual_time, e.key AS lot, e.value AS actual
  FROM s_map_entries WHERE e.value IS NOT NULL
  UNION ALL
  SELECT snapshot_id, feed, created_at AS actual_time, e.key AS lot,
         TRY_CAST(json_extract_string(e.value, '$') AS DOUBLE) AS actual
  FROM s_json_entries WHERE TRY_CAST(json_extract_string(e.value, '$') AS DOUBLE) IS NOT NULL)"""

PAIRS_CTE = f"""{FLAT_FORECASTS_CTE},{OBSERVATIONS_CTE},
cand AS (
  SELECT flat.*, obs.actual_time, obs.actual,
         row_number() OVER (
           PARTITION BY flat.forecast_id, flat.lot
           ORDER BY abs(epoch_us(obs.actual_time) - epoch_us(flat.target_time)), obs.actual_time, obs.actual
         ) AS rk
  FROM flat JOIN obs
    ON flat.feed = obs.feed AND flat.lot = obs.lot
   AND obs.actual_time BETWEEN flat.target_time - INTERVAL 240 SECOND AND flat.target_time + INTERVAL 240 SECOND),
pairs AS (
  SELECT * EXCLUDE (rk),
         CAST(round_even((epoch_us(target_time) - epoch_us(created_at)) / 300000000.0, 0) AS INTEGER) * 5
           AS minutes_ahead
  FROM cand WHERE rk = 1)"""

MATCH_NEAREST_SQL = f"""WITH {PAIRS_CTE}
SELECT forecast_id, lot, feed, target_time, model_tier, prediction, confidence_low, confidence_high,
       actual_time, actual
FROM pairs"""

METRICS_SQL = """count(*) AS n,
       avg(abs(prediction - actual)) AS mae,
       sqrt(avg((prediction - actual) * (prediction - actual))) AS rmse,
       CASE WHEN var_pop(actual) > 0
            THEN 1 - sum((prediction - actual) * (prediction - actual)) / (var_pop(actual) * count(*)) END AS r2,
       100.0 * avg(CASE WHEN confidence_low <= actual AND actual <= confidence_high THEN 1.0 ELSE 0.0 END)
         AS within_band_pct"""

ACCURACY_OVERALL_SQL = f"""WITH {PAIRS_CTE}
SELECT {METRICS_SQL} FROM pairs"""

ACCURACY_BY_LOT_SQL = f"""WITH {PAIRS_CTE}
SELECT model_tier, feed, lot, {METRICS_SQL}
FROM pairs WHERE model_tier IN ('lgb', 'lgb_v3', 'lgb_24h')
GROUP BY model_tier, feed, lot"""

ACCURACY_BY_HORIZON_SQL = f"""WITH {PAIRS_CTE}
SELECT model_tier, minutes_ahead, {METRICS_SQL}
FROM pairs WHERE model_tier IN ('lgb', 'lgb_v3', 'lgb_24h') AND minutes_ahead IS NOT NULL
GROUP BY model_tier, minutes_ahead"""

ACCURACY_EARLY_HORIZONS_SQL = f"""WITH {PAIRS_CTE},
tiers AS (SELECT DISTINCT model_tier FROM pairs WHERE model_tier IN ('lgb', 'lgb_v3', 'lgb_24h')),
grid AS (SELECT model_tier, h AS minutes_ahead FROM tiers, (VALUES (5), (10), (15)) v(h))
SELECT g.model_tier, g.minutes_ahead, count(p.actual) AS n,
       avg(abs(p.prediction - p.actual)) AS mae,
       sqrt(avg((p.prediction - p.actual) * (p.prediction - p.actual))) AS rmse,
       CASE WHEN var_pop(p.actual) > 0
            THEN 1 - sum((p.prediction - p.actual) * (p.prediction - p.actual)) / (var_pop(p.actual) * count(p.actual)) END AS r2
FROM grid g LEFT JOIN pairs p ON p.model_tier = g.model_tier AND p.minutes_ahead = g.minutes_ahead
GROUP BY g.model_tier, g.minutes_ahead"""

PERSISTENCE_ERROR_BY_HORIZON_SQL = f"""WITH {OBSERVATIONS_CTE},
o AS (SELECT feed, lot, actual_time, min(actual) AS actual FROM obs GROUP BY ALL),
probes AS (
  SELECT o.feed, o.lot, o.actual_time AS origin_time, o.actual AS prediction, h.h AS minutes_ahead,
         to_timestamp(floor(epoch_us(o.actual_time) / 300000000) * 300) + to_minutes(CAST(h.h AS BIGINT)) AS target_time
  FROM o, (SELECT unnest(generate_series(5, 180, 5)) AS h) h),
cand AS (
  SELECT p.*, x.actual,
         row_number() OVER (PARTITION BY p.feed, p.lot, p.origin_time, p.minutes_ahead
                            ORDER BY abs(epoch_us(x.actual_time) - epoch_us(p.target_time)), x.actual_time, x.actual) AS rk
  FROM probes p JOIN o x ON p.feed = x.feed AND p.lot = x.lot
   AND x.actual_time BETWEEN p.target_time - INTERVAL 240 SECOND AND p.target_time + INTERVAL 240 SECOND)
SELECT minutes_ahead, count(*) AS n, avg(abs(prediction - actual)) AS mae,
       sqrt(avg((prediction - actual) * (prediction - actual))) AS rmse,
       CASE WHEN var_pop(actual) > 0
            THEN 1 - sum((prediction - actual) * (prediction - actual)) / (var_pop(actual) * count(*)) END AS r2
FROM cand WHERE rk = 1 GROUP BY minutes_ahead"""

BAND_COVERAGE_BY_HOUR_SQL = f"""WITH {PAIRS_CTE}
SELECT model_tier, CAST(hour(timezone('America/New_York', target_time)) AS INTEGER) AS local_hour, count(*) AS n,
       avg(abs(prediction - actual)) AS mae, avg(confidence_high - confidence_low) AS mean_band_width,
       100.0 * avg(CASE WHEN confidence_low <= actual AND actual <= confidence_high THEN 1.0 ELSE 0.0 END)
         AS within_band_pct
FROM pairs WHERE model_tier IN ('lgb', 'lgb_v3', 'lgb_24h')
GROUP BY ALL"""

SHADOW_VS_LIVE_SQL = f"""WITH {PAIRS_CTE},
runs AS (
  SELECT *, floor(epoch_us(created_at) / 300000000) AS run FROM pairs
  WHERE prediction IS NOT NULL AND created_at IS NOT NULL AND model_tier IN ('lgb', 'lgb_v3')),
kept AS (
  SELECT * FROM runs QUALIFY row_number() OVER (
    PARTITION BY model_tier, feed, lot, run, target_time ORDER BY created_at DESC, forecast_id DESC) = 1),
both_tiers AS (
  SELECT l.feed, l.lot, CAST(timezone('UTC', l.target_time) AS DATE) AS day,
         abs(l.prediction - l.actual) AS le, abs(s.prediction - s.actual) AS se
  FROM kept l JOIN kept s USING (feed, lot, run, target_time)
  WHERE l.model_tier = 'lgb' AND s.model_tier = 'lgb_v3'),
days AS (
  SELECT grouping(feed) AS total, feed, lot, day, count(*) AS n, sum(le) AS le, sum(se) AS se
  FROM both_tiers GROUP BY GROUPING SETS ((feed, lot, day), (day)))
SELECT feed, lot, sum(n)::BIGINT, sum(le) / sum(n), sum(se) / sum(n), count(*),
       count(*) FILTER (le / n - se / n > 0.000001)
FROM days GROUP BY total, feed, lot"""
