"""Jobs that read, reshape and summarise snapshots and the forecast log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotcast.functions.timecols import floor_5min, is_valid_time, minutes_ahead as horizon_label
from lotcast.session import use_utc
from lotcast.sources import forecasts as fc
from lotcast.sources import snapshots as snap
from lotcast.sources.tables import Tables

# Features whose presence in any model means 30 snapshots of history are needed.
LONG_HISTORY_FEATURES = ["lag_60", "lag_90", "lag_120", "ema_30", "ema_60", "delta_60", "delta_120"]

LOCAL_TZ = "America/New_York"


def _ts(v):
    return F.lit(v).cast("timestamp")


def _newest_valid(t: Tables) -> str:
    """Newest valid scrape time as UTC text (a one-row aggregate): the default as-of."""
    return (
        t.lot_snapshots.where(is_valid_time("created_at"))
        .agg(F.date_format(F.max("created_at"), "yyyy-MM-dd HH:mm:ss.SSSSSS"))
        .first()[0]
    )


def scan_snapshots(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    use_utc(spark)
    return snap.scan_snapshots(Tables(spark, base_dir).lot_snapshots, start, end)


def explode_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return snap.observations(Tables(spark, base_dir).lot_snapshots)


def explode_forecasts(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return fc.flatten_forecasts(Tables(spark, base_dir).forecast_log)


def nest_forecasts(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return fc.nest_forecasts(fc.flatten_forecasts(Tables(spark, base_dir).forecast_log))


def query_forecasts(spark: SparkSession, base_dir: str, start=None, end=None, lot: str | None = None) -> DataFrame:
    use_utc(spark)
    return fc.query_forecasts(Tables(spark, base_dir).forecast_log, start, end, lot)


def minutes_ahead(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    log = snap.once_per_id(Tables(spark, base_dir).forecast_log, "forecast_id")
    return log.select("forecast_id", "model_tier", horizon_label("target_time", "created_at").alias("minutes_ahead"))


def history_rows_needed(bundles: DataFrame) -> DataFrame:
    """One row, ``n``: 30 when any bundle is residual or names a long-history feature,
    else 20."""
    long_feat = F.arrays_overlap("features", F.array(*[F.lit(f) for f in LONG_HISTORY_FEATURES]))
    needs = F.max(F.coalesce((F.col("target_mode") == "residual") | long_feat, F.lit(False)).cast("int"))
    return bundles.agg(F.when(needs == 1, 30).otherwise(20).alias("n"))


def recent_snapshots(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Per feed, the n newest valid snapshots at or before as_of (rank 1 = newest).

    A top-n per feed: Spark applies the row_number limit inside each partition before
    the shuffle (window group limit), so only n rows per feed and partition move."""
    use_utc(spark)
    t = Tables(spark, base_dir)
    as_of = as_of or _newest_valid(t)
    n = history_rows_needed(t.model_bundles).first()["n"]
    return recent(t.lot_snapshots, as_of, n)


# Look-back windows tried in turn when picking the newest snapshots of each feed.
LOOKBACK_DAYS = (1, 7, 31)


def _top_n(df: DataFrame, n: int) -> DataFrame:
    w = Window.partitionBy("feed").orderBy(F.col("created_at").desc(), F.col("snapshot_id").desc())
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def recent(snapshots: DataFrame, as_of, n: int, lookback_days=LOOKBACK_DAYS) -> DataFrame:
    """Per feed, the n newest valid snapshots at or before as_of (rank 1 = newest), once
    per snapshot_id.

    A live run must not scan the whole history to find a few rows per feed, so windows
    of growing look-back are tried in turn: a time filter that prunes Parquet row groups
    and partitions, a top-n per feed, and only feeds still short of n rows go on to the
    next, wider window. The last step has no bound, so the result is exact; it runs only
    when some feed lacks n rows in the widest window. The feed list is a small
    projection kept for the steps.
    """
    base = snapshots.where(is_valid_time("created_at") & (F.col("created_at") <= _ts(as_of))).select(
        "feed", "snapshot_id", "created_at"
    )
    feeds = base.select("feed").distinct().persist()
    parts, done = [], None
    for days in (*lookback_days, None):
        cand = base
        if days is not None:
            cand = cand.where(F.col("created_at") >= _ts(as_of) - F.make_dt_interval(F.lit(int(days))))
        if done is not None:
            cand = cand.join(done, "feed", "left_anti")
        top = _top_n(snap.once_per_id(cand, "snapshot_id"), n)
        if days is None:
            parts.append(top)
            break
        full = top.groupBy("feed").agg(F.max("rank").alias("_r")).where(F.col("_r") >= n).select("feed")
        parts.append(top.join(full, "feed", "left_semi"))
        done = full if done is None else done.unionByName(full)
        if feeds.join(done, "feed", "left_anti").limit(1).count() == 0:
            break
    feeds.unpersist()
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def recent_rows(snapshots: DataFrame, picked: DataFrame) -> DataFrame:
    """The full snapshot rows of ``picked`` (feed, snapshot_id, created_at). The scan is
    bounded below by the oldest picked time (a scalar from a one-row aggregate), so it
    prunes like the selection did."""
    oldest = picked.agg(F.date_format(F.min("created_at"), "yyyy-MM-dd HH:mm:ss.SSSSSS")).first()[0]
    rows = snapshots if oldest is None else snapshots.where(F.col("created_at") >= _ts(oldest))
    return snap.once_per_id(rows.join(picked.select("snapshot_id"), "snapshot_id", "left_semi"), "snapshot_id")


def current_occupancy(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Each configured lot's value in each feed's newest snapshot at or before as_of;
    0.0 when the key is absent, null, or the payload is null or empty."""
    use_utc(spark)
    t = Tables(spark, base_dir)
    as_of = as_of or _newest_valid(t)
    newest = recent_rows(t.lot_snapshots, recent(t.lot_snapshots, as_of, 1)).select("feed", snap.payload().alias("p"))
    lots = snap.feed_lots(t.lot_snapshots, t.model_bundles).select("feed", "lot")
    return newest.join(lots, "feed").select(
        "feed", "lot", F.coalesce(F.try_element_at("p", F.col("lot")), F.lit(0.0)).alias("current")
    )


def freshness(snapshots: DataFrame, as_of) -> DataFrame:
    newest = recent(snapshots, as_of, 1).select("feed", F.col("created_at").alias("newest_created_at"))
    age = (F.unix_micros(_ts(as_of)) - F.unix_micros("newest_created_at")) / F.lit(60_000_000.0)
    return newest.select("feed", "newest_created_at", age.alias("age_minutes"), (age > 15).alias("stale"))


def data_freshness(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Age of each feed's newest valid snapshot at as_of; stale when over 15 minutes."""
    use_utc(spark)
    t = Tables(spark, base_dir)
    return freshness(t.lot_snapshots, as_of or _newest_valid(t))


def occupancy_profile(spark: SparkSession, base_dir: str, tz: str = LOCAL_TZ) -> DataFrame:
    """n, mean and max occupancy per feed, lot, local weekday and local hour."""
    use_utc(spark)
    obs = snap.observations(Tables(spark, base_dir).lot_snapshots)
    local = F.from_utc_timestamp("actual_time", tz)
    return obs.groupBy(
        "feed", "lot", F.weekday(local).cast("int").alias("day_of_week"), F.hour(local).cast("int").alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("n"), F.avg("actual").alias("mean_occupancy"), F.max("actual").alias("max_occupancy")
    )


def horizon_grid(spark: SparkSession, base_dir: str, tier: str = "lgb") -> DataFrame:
    """Each logged run origin of the tier x the bundle's lots seen in the feed x its
    horizons, with target_time = origin floored to 5 minutes + horizon."""
    use_utc(spark)
    t = Tables(spark, base_dir)
    origins = (
        t.forecast_log.where((F.col("model_tier") == tier) & F.col("created_at").isNotNull())
        .select("feed", F.col("created_at").alias("origin"))
        .distinct()
    )
    return grid(origins, snap.feed_lots(t.lot_snapshots, t.model_bundles, tier), t.model_bundles, tier)


def grid(origins: DataFrame, feed_lots: DataFrame, bundles: DataFrame, tier: str) -> DataFrame:
    """(feed, origin) x lots of the feed x the tier's horizons. The horizon list comes from
    one bundle row, so it is broadcast; the expansion itself is a local explode."""
    horizons = bundles.where(F.col("model_tier") == tier).select("horizons")
    g = origins.join(feed_lots.select("feed", "lot"), "feed").crossJoin(F.broadcast(horizons))
    return g.select(
        "feed",
        "origin",
        floor_5min("origin").alias("origin_floor"),
        "lot",
        F.explode("horizons").alias("horizon_minutes"),
    ).select(
        "feed",
        "origin",
        "origin_floor",
        "lot",
        "horizon_minutes",
        (F.col("origin_floor") + F.make_dt_interval(F.lit(0), F.lit(0), F.col("horizon_minutes"))).alias("target_time"),
    )


# Expected results as SQL (DuckDB dialect, tables registered as views under their names).
def _sql():
    from lotcast.plans.evaluation import FLAT_FORECASTS_CTE, OBSERVATIONS_CTE

    return FLAT_FORECASTS_CTE, OBSERVATIONS_CTE


EXPLODE_SNAPSHOTS_SQL = f"""WITH {_sql()[1]}
SELECT snapshot_id, feed, actual_time, lot, actual FROM obs"""

EXPLODE_FORECASTS_SQL = f"""WITH {_sql()[0]}
SELECT forecast_id, feed, created_at, target_time, model_tier, lot, prediction, confidence_low, confidence_high
FROM flat"""

MINUTES_AHEAD_SQL = """SELECT DISTINCT forecast_id, model_tier,
       CAST(round_even((epoch_us(target_time) - epoch_us(created_at)) / 300000000.0, 0) AS INTEGER) * 5 AS minutes_ahead
FROM forecast_log"""

OCCUPANCY_PROFILE_SQL = f"""WITH {_sql()[1]},
loc AS (SELECT feed, lot, actual, timezone('America/New_York', actual_time) AS lt FROM obs)
SELECT feed, lot, CAST(isodow(lt) - 1 AS INTEGER) AS day_of_week, CAST(hour(lt) AS INTEGER) AS hour,
       count(*) AS n, avg(actual) AS mean_occupancy, max(actual) AS max_occupancy
FROM loc GROUP BY ALL"""
