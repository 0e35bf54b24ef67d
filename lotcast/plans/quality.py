"""Validation reports over the landed snapshots and the forecast log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotcast.functions.timecols import VALID_SINCE, floor_5min
from lotcast.session import job_folder, use_utc
from lotcast.sources import snapshots as snap
from lotcast.sources.tables import Tables

LATE_LANDING_S = 600


def _count(cond) -> F.Column:
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("long")


def snapshot_quality(snapshots: DataFrame) -> DataFrame:
    """Per feed: rows, distinct snapshots, re-deliveries, bad times, payload forms, late
    landings and reading counts. Copies collapse in one aggregate on snapshot_id (with
    map-side combine); the payload tests are array functions, so nothing is exploded."""
    once = snapshots.groupBy("snapshot_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.any_value(F.struct("feed", "created_at", "data", "data_json", "ingested_at")).alias("r"),
    ).select("snapshot_id", "copies", "r.*")
    p = snap.payload()
    vals = F.map_values(p)
    old = F.col("created_at") <= F.lit(VALID_SINCE).cast("timestamp")
    late = (F.unix_micros("ingested_at") - F.unix_micros("created_at")) > F.lit(LATE_LANDING_S * 1_000_000)
    return once.groupBy("feed").agg(
        F.sum("copies").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("snapshots"),
        (F.sum("copies") - F.count(F.lit(1))).cast("long").alias("redelivered"),
        _count(F.col("created_at").isNull()).alias("null_time"),
        _count(old).alias("old_time"),
        _count(F.col("data").isNull() & F.col("data_json").isNotNull()).alias("json_payload"),
        _count(F.col("data").isNull() & F.col("data_json").isNull()).alias("no_payload"),
        _count(F.col("data").isNotNull() & (F.size("data") == 0)).alias("empty_payload"),
        _count(F.col("created_at").isNotNull() & late).alias("late"),
        F.sum(F.greatest(F.lit(0), F.size(vals))).cast("long").alias("readings"),
        F.sum(F.greatest(F.lit(0), F.size(F.filter(vals, lambda v: v.isNull())))).cast("long").alias("null_readings"),
        F.sum(F.greatest(F.lit(0), F.size(F.filter(vals, lambda v: v > 1)))).cast("long").alias("over_one"),
        F.sum(F.greatest(F.lit(0), F.size(F.filter(vals, lambda v: v < 0)))).cast("long").alias("below_zero"),
    )


def snapshot_quality_report(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """The per-feed report, written as a Parquet table and read back."""
    use_utc(spark)
    report = snapshot_quality(Tables(spark, base_dir).lot_snapshots)
    out_path = out_path or job_folder(spark, "snapshot_quality")
    report.write.mode("overwrite").parquet(out_path)
    return spark.read.schema(report.schema).parquet(out_path)


def lot_key_audit(spark: SparkSession, base_dir: str, tier: str = "lgb") -> DataFrame:
    """Per feed and payload key: snapshots holding it, whether it is a configured lot,
    and the configured lot it most likely means (equal after trimming white space and
    upper-casing both sides)."""
    use_utc(spark)
    t = Tables(spark, base_dir)
    keys = snap.once_per_id(t.lot_snapshots.select("snapshot_id", "feed", snap.payload().alias("p")), "snapshot_id").select(
        "feed", F.explode(F.map_keys("p")).alias("lot_key")
    )
    counted = keys.groupBy("feed", "lot_key").agg(F.count(F.lit(1)).alias("occurrences"))

    def norm(c):
        return F.upper(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))

    lots = snap.configured_lots(t.model_bundles, tier).select("lot")
    exact = lots.select(F.col("lot").alias("_exact"))
    canon = lots.groupBy(norm(F.col("lot")).alias("_norm")).agg(F.min("lot").alias("_canon"))
    out = (
        counted.join(F.broadcast(exact), counted["lot_key"] == exact["_exact"], "left")
        .join(F.broadcast(canon), norm(counted["lot_key"]) == canon["_norm"], "left")
    )
    configured = F.col("_exact").isNotNull()
    return out.select(
        "feed",
        "lot_key",
        F.col("occurrences").cast("long"),
        configured.alias("configured"),
        F.when(~configured, F.col("_canon")).alias("canonical"),
    )


def forecast_log_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tier: rows, distinct ids, re-landed copies, missing insert times, null and empty
    maps, retried runs, map entries, crossed bands and missing bounds."""
    use_utc(spark)
    log = Tables(spark, base_dir).forecast_log
    once = log.groupBy("forecast_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.any_value(F.struct("feed", "created_at", "target_time", "model_tier", "data")).alias("r"),
    ).select("forecast_id", "copies", "r.*")
    # A run is its 5-minute origin; a retry writes the same run again later.
    run = Window.partitionBy("model_tier", "feed", "target_time", "_run")
    once = once.withColumn("_run", floor_5min("created_at")).withColumn("_first", F.min("created_at").over(run))
    retried = F.col("created_at") > F.col("_first")
    vals = F.map_values("data")

    def crossed(v):
        return F.coalesce(v["confidence_low"] > v["prediction"], F.lit(False)) | F.coalesce(
            v["prediction"] > v["confidence_high"], F.lit(False)
        )

    return once.groupBy("model_tier").agg(
        F.sum("copies").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_ids"),
        (F.sum("copies") - F.count(F.lit(1))).cast("long").alias("relanded"),
        _count(F.col("created_at").isNull()).alias("null_created"),
        _count(F.col("data").isNull()).alias("null_map"),
        _count(F.col("data").isNotNull() & (F.size("data") == 0)).alias("empty_map"),
        _count(retried).alias("retried"),
        F.sum(F.greatest(F.lit(0), F.size(vals))).cast("long").alias("entries"),
        F.sum(F.greatest(F.lit(0), F.size(F.filter(vals, crossed)), F.lit(0))).cast("long").alias("crossed"),
        F.sum(
            F.greatest(F.lit(0), F.size(F.filter(vals, lambda v: v["confidence_low"].isNull() | v["confidence_high"].isNull())), F.lit(0))
        ).cast("long").alias("null_bound"),
    )


# A run written more than this many seconds after its slot rounds to another horizon.
LATE_RUN_S = 150


def forecast_run_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed, tier and UTC day: runs, distinct slots, runs written over 150 s after
    their slot, and empty slots between the day's first and last slot."""
    use_utc(spark)
    log = Tables(spark, base_dir).forecast_log
    runs = log.where(F.col("created_at").isNotNull()).select("feed", "model_tier", "created_at").distinct()
    step = F.when(F.col("model_tier") == "lgb_24h", 3600).otherwise(300).cast("long")
    slot_s = F.floor(F.unix_micros("created_at") / (step * F.lit(1_000_000))) * step
    runs = runs.withColumn("_step", step).withColumn("_slot", slot_s)
    late = (F.unix_micros("created_at") - F.col("_slot") * F.lit(1_000_000)) > F.lit(LATE_RUN_S * 1_000_000)
    agg = runs.groupBy("feed", "model_tier", F.to_date("created_at").alias("run_date")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_distinct("_slot").alias("slots"),
        F.count_if(late).alias("late_runs"),
        F.min("_slot").alias("_lo"),
        F.max("_slot").alias("_hi"),
        F.first("_step").alias("_step"),
    )
    missing = ((F.col("_hi") - F.col("_lo")) / F.col("_step") + 1 - F.col("slots")).cast("long")
    return agg.select(
        "feed", "model_tier", "run_date",
        F.col("runs").cast("long"), F.col("slots").cast("long"), F.col("late_runs").cast("long"),
        missing.alias("missing_slots"),
    )




# Expected results as SQL (DuckDB dialect, tables registered as views under their names).
FORECAST_RUN_COVERAGE_SQL = """WITH runs AS (
  SELECT DISTINCT feed, model_tier, created_at FROM forecast_log WHERE created_at IS NOT NULL),
s AS (
  SELECT *, CASE WHEN model_tier = 'lgb_24h' THEN 3600 ELSE 300 END AS step,
         floor(epoch_us(created_at) / (CASE WHEN model_tier = 'lgb_24h' THEN 3600 ELSE 300 END * CAST(1000000 AS BIGINT)))
           * CASE WHEN model_tier = 'lgb_24h' THEN 3600 ELSE 300 END AS slot
  FROM runs)
SELECT feed, model_tier, CAST(timezone('UTC', created_at) AS DATE) AS run_date, count(*) AS runs,
       count(DISTINCT slot) AS slots,
       count(*) FILTER (WHERE epoch_us(created_at) - slot * 1000000 > 150000000) AS late_runs,
       CAST((max(slot) - min(slot)) / max(step) + 1 - count(DISTINCT slot) AS BIGINT) AS missing_slots
FROM s GROUP BY ALL"""
