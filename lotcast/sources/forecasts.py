"""The forecast log: flattening, nesting and filtered reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotcast.sources.snapshots import once_per_id

FLAT_COLUMNS = [
    "forecast_id",
    "feed",
    "created_at",
    "target_time",
    "model_tier",
    "lot",
    "prediction",
    "confidence_low",
    "confidence_high",
]


def flatten_forecasts(log: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per forecast_id and map entry with the seven forecast fields.

    A null or empty map gives no rows, nulls inside a band stay null, and retried runs
    (new ids) stay separate rows. Re-landed copies of one forecast_id are dropped.
    """
    df = once_per_id(log, "forecast_id") if dedupe else log
    return df.select(
        "forecast_id",
        "feed",
        "created_at",
        "target_time",
        "model_tier",
        F.explode("data").alias("lot", "v"),
    ).select(
        *FLAT_COLUMNS[:6],
        F.col("v.prediction").alias("prediction"),
        F.col("v.confidence_low").alias("confidence_low"),
        F.col("v.confidence_high").alias("confidence_high"),
    )


def nest_forecasts(flat: DataFrame) -> DataFrame:
    """Inverse of flattening: one row per feed, created_at, target_time and model_tier.

    ``data`` maps lot -> (prediction, confidence_low, confidence_high). When a lot occurs
    twice in a group the entry with the larger forecast_id wins; a null created_at forms
    its own group. One shuffle on the group key.
    """
    keys = ["feed", "created_at", "target_time", "model_tier"]
    per_lot = flat.groupBy(*keys, "lot").agg(
        F.max_by(
            F.struct("prediction", "confidence_low", "confidence_high"),
            F.struct(F.col("forecast_id")),
        ).alias("v")
    )
    return per_lot.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("lot", "v"))).alias("data"))


def target_range(log: DataFrame, start=None, end=None) -> DataFrame:
    """Inclusive target_time bounds as plain comparisons (pushed to the scan). On a table
    partitioned by target_date (as the append sink writes it) the matching date bounds
    are added too, so whole partitions are skipped."""
    df = log
    if start is not None:
        df = df.where(F.col("target_time") >= F.lit(start).cast("timestamp"))
        if "target_date" in log.columns:
            df = df.where(F.col("target_date") >= F.to_date(F.lit(start).cast("timestamp")))
    if end is not None:
        df = df.where(F.col("target_time") <= F.lit(end).cast("timestamp"))
        if "target_date" in log.columns:
            df = df.where(F.col("target_date") <= F.to_date(F.lit(end).cast("timestamp")))
    return df


def query_forecasts(log: DataFrame, start=None, end=None, lot: str | None = None) -> DataFrame:
    """Flat forecasts with optional inclusive target_time bounds and an exact lot filter,
    ordered by target_time. Every run is returned, retries and older runs included.

    The time bounds are applied before flattening so they reach the scan; the lot filter
    is exact (case-sensitive, no trimming).
    """
    df = target_range(log, start, end)
    if lot is not None:
        df = df.where(F.try_element_at("data", F.lit(lot)).isNotNull() | F.map_contains_key("data", F.lit(lot)))
    flat = flatten_forecasts(df)
    if lot is not None:
        flat = flat.where(F.col("lot") == F.lit(lot))
    return flat.orderBy("target_time")
