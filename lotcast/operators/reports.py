"""Accuracy reports over matched forecast/observation pairs.

Pairs come from ``lotcast.plans.evaluation.matched_pairs``: flat forecasts with
created_at, the matched actual_time and actual, and minutes_ahead. Every report is
one aggregation whose partial aggregates are combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotcast.functions.metrics import accuracy_aggs, error, in_band
from lotcast.functions.timecols import floor_5min

# Report tiers in report order.
REPORT_TIERS = ["lgb", "lgb_v3", "lgb_24h"]

# Horizon ranges of the model documents: upper edges in minutes, ranges closed above.
BUCKET_EDGES = {
    "lgb": [30, 60, 120, 180],
    "lgb_v3": [30, 60, 120, 180],
    "lgb_24h": [30, 60, 180, 360, 720, 1440],
}

METRIC_COLUMNS = ["n", "mae", "rmse", "r2", "within_band_pct"]


def tier_order(tiers=REPORT_TIERS):
    return F.array_position(F.array(*[F.lit(t) for t in tiers]), F.col("model_tier"))


def listed(pairs: DataFrame, tiers=REPORT_TIERS) -> DataFrame:
    return pairs.where(F.col("model_tier").isin(list(tiers)))


def accuracy_overall(pairs: DataFrame) -> DataFrame:
    """One row over all pairs; with no pairs n = 0 and null metrics."""
    return pairs.agg(*accuracy_aggs()).select(
        F.col("n").cast("long").alias("n"), "mae", "rmse", "r2", "within_band_pct"
    )


def accuracy_by_tier(pairs: DataFrame, end, tiers=REPORT_TIERS) -> DataFrame:
    """Per listed tier, plus mae_1h over pairs with target_time >= end - 1 hour."""
    recent = F.col("target_time") >= (F.lit(end).cast("timestamp") - F.expr("INTERVAL 1 HOUR"))
    return (
        listed(pairs, tiers)
        .groupBy("model_tier")
        .agg(*accuracy_aggs(), F.avg(F.when(recent, F.abs(error()))).alias("mae_1h"))
        .select("model_tier", "n", "mae", "mae_1h", "rmse", "r2", "within_band_pct")
        .orderBy(tier_order(tiers))
    )


def accuracy_by_lot(pairs: DataFrame, tiers=REPORT_TIERS) -> DataFrame:
    return (
        listed(pairs, tiers)
        .groupBy("model_tier", "feed", "lot")
        .agg(*accuracy_aggs())
        .orderBy(tier_order(tiers), "feed", "lot")
    )


def accuracy_by_horizon(pairs: DataFrame, tiers=REPORT_TIERS) -> DataFrame:
    return (
        listed(pairs, tiers)
        .where(F.col("minutes_ahead").isNotNull())
        .groupBy("model_tier", "minutes_ahead")
        .agg(*accuracy_aggs())
        .orderBy("minutes_ahead", "model_tier")
    )


def accuracy_early_horizons(pairs: DataFrame, tiers=REPORT_TIERS, horizons=(5, 10, 15)) -> DataFrame:
    """n, mae, rmse, r2 at the first horizons for each tier with pairs; empty cells kept.

    The pairs are aggregated once, later horizons as one further cell that shows their tier
    to be present; the few cells of a tier are then laid out on its horizons.
    """
    early = F.when(F.col("minutes_ahead").isin(list(horizons)), F.col("minutes_ahead"))
    cells = listed(pairs, tiers).groupBy("model_tier", early.alias("h")).agg(*accuracy_aggs(band=False))
    by_tier = cells.groupBy("model_tier").agg(F.collect_list(F.struct("h", "n", "mae", "rmse", "r2")).alias("cells"))
    grid = by_tier.select("model_tier", "cells", F.explode(F.array(*[F.lit(h) for h in horizons])).alias("minutes_ahead"))
    cell = F.get(F.filter("cells", lambda c: c["h"] == F.col("minutes_ahead")), F.lit(0))
    return (
        grid.withColumn("cell", cell)
        .select(
            "model_tier",
            "minutes_ahead",
            F.coalesce("cell.n", F.lit(0)).cast("long").alias("n"),
            "cell.mae",
            "cell.rmse",
            "cell.r2",
        )
        .orderBy(tier_order(tiers), "minutes_ahead")
    )


def compare_tiers(by_horizon: DataFrame, tiers=REPORT_TIERS) -> DataFrame:
    """One row per horizon label with n, mae, rmse per tier side by side, and the tier
    with the lowest MAE (ties to the alphabetically first name, an em dash if none)."""
    wide = by_horizon.groupBy("minutes_ahead").pivot("model_tier", list(tiers)).agg(
        F.first("n").alias("n"), F.first("mae").alias("mae"), F.first("rmse").alias("rmse")
    )
    cols = []
    for t in tiers:
        for m in ("n", "mae", "rmse"):
            cols.append(F.col(f"`{t}_{m}`").alias(f"{t}_{m}"))
    candidates = F.array(
        *[F.when(F.col(f"{t}_mae").isNotNull(), F.struct(F.col(f"{t}_mae").alias("mae"), F.lit(t).alias("tier"))) for t in tiers]
    )
    best = F.array_min(F.array_compact(candidates))
    return (
        wide.select("minutes_ahead", *cols)
        .withColumn("label", F.concat(F.lit("T+"), F.col("minutes_ahead").cast("string")))
        .withColumn("best_mae_tier", F.coalesce(best["tier"], F.lit("—")))
        .select("minutes_ahead", "label", *[f"{t}_{m}" for t in tiers for m in ("n", "mae", "rmse")], "best_mae_tier")
        .orderBy("minutes_ahead")
    )


def bucket_label(edges_by_tier=BUCKET_EDGES):
    """'T+lo-hi' for the tier's range holding minutes_ahead, null outside every range."""
    expr = None
    for tier, edges in edges_by_tier.items():
        lo = 5
        for hi in edges:
            cond = (F.col("model_tier") == tier) & F.col("minutes_ahead").between(lo, hi)
            label = F.lit(f"T+{lo}-{hi}")
            expr = F.when(cond, label) if expr is None else expr.when(cond, label)
            lo = hi + 5
    return expr


def accuracy_by_horizon_bucket(pairs: DataFrame, tiers=REPORT_TIERS, edges_by_tier=BUCKET_EDGES) -> DataFrame:
    """Per tier and horizon range plus an 'all' row per tier, in one pass via grouping sets."""
    p = listed(pairs, tiers).where(F.col("minutes_ahead").isNotNull()).withColumn("bucket", bucket_label(edges_by_tier))
    rows = (
        p.groupingSets([["model_tier", "bucket"], ["model_tier"]], "model_tier", "bucket")
        .agg(*accuracy_aggs(), F.grouping_id().alias("_g"))
    )
    return (
        rows.where((F.col("_g") == 1) | F.col("bucket").isNotNull())
        .select(
            "model_tier",
            F.when(F.col("_g") == 1, F.lit("all")).otherwise(F.col("bucket")).alias("bucket"),
            *METRIC_COLUMNS,
        )
        .orderBy(tier_order(tiers), "bucket")
    )


def error_quantiles_by_horizon(pairs: DataFrame, tiers=REPORT_TIERS, accuracy: int = 10000) -> DataFrame:
    """n and approximate p50, p90, p99 of |error| per tier and horizon label.

    percentile_approx keeps a bounded sketch per group (relative rank error 1/accuracy),
    so a hot group never has to be collected into one array.
    """
    qs = F.percentile_approx(F.abs(error()), [0.5, 0.9, 0.99], accuracy)
    return (
        listed(pairs, tiers)
        .where(F.col("minutes_ahead").isNotNull())
        .groupBy("model_tier", "minutes_ahead")
        .agg(F.count(F.lit(1)).alias("n"), qs.alias("q"))
        .select(
            "model_tier",
            "minutes_ahead",
            "n",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
        .orderBy("minutes_ahead", "model_tier")
    )


def shadow_vs_live(pairs: DataFrame, live: str, shadow: str) -> DataFrame:
    """Compare two tiers on the pairs they share: same feed, lot, target time and run (insert
    time floored to 5 minutes; the latest try of a retried run counts).

    Both tiers' pairs meet in one aggregation by run, so no join is needed. Rows per feed and
    lot, and one over all with both null.
    """
    latest = F.struct("created_at", "forecast_id")
    error = F.abs(F.col("prediction") - F.col("actual"))
    shared = (
        pairs.groupBy("feed", "lot", "target_time", floor_5min("created_at").alias("run"))
        .agg(*[F.max_by(error, F.when(F.col("model_tier") == tier, latest)).alias(name) for tier, name in ((live, "live"), (shadow, "shadow"))])
        .where(F.col("live").isNotNull() & F.col("shadow").isNotNull())
        .withColumn("day", F.to_date("target_time"))
    )
    by_day = shared.groupingSets([["feed", "lot", "day"], ["day"]], "feed", "lot", "day").agg(
        F.grouping_id().alias("level"), F.count(F.lit(1)).alias("k"), F.sum("live").alias("live"), F.sum("shadow").alias("shadow")
    )
    better = (F.col("live") - F.col("shadow")) / F.col("k") > 0.000001
    return by_day.groupBy("level", "feed", "lot").agg(
        F.sum("k").alias("n"),
        (F.sum("live") / F.sum("k")).alias("live_mae"),
        (F.sum("shadow") / F.sum("k")).alias("shadow_mae"),
        F.count(F.lit(1)).alias("days"),
        F.count_if(better).alias("days_shadow_better"),
    ).drop("level")


def sample_errors(pairs: DataFrame, tiers=REPORT_TIERS, n: int = 10, seed: int = 42) -> DataFrame:
    """Up to n pairs per tier, chosen by a seeded hash of the pair key (repeatable).

    A top-n per tier: Spark plans row_number <= n as a per-partition group limit
    before the shuffle, so each tier ships at most n rows per partition.
    """
    h = F.xxhash64(F.lit(seed), "forecast_id", "lot")
    w = Window.partitionBy("model_tier").orderBy(h, "forecast_id", "lot")
    return (
        listed(pairs, tiers)
        .withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") <= n)
        .select(
            "model_tier",
            "forecast_id",
            "lot",
            "target_time",
            "prediction",
            "actual",
            error().alias("error"),
        )
        .orderBy(tier_order(tiers), "target_time", "forecast_id", "lot")
    )


def evaluation_levels(pairs: DataFrame, band_name: str = "within_band_pct") -> DataFrame:
    """overall, tier, tier_lot and tier_horizon accuracy in one grouping-sets pass."""
    g = pairs.groupingSets(
        [[], ["model_tier"], ["model_tier", "feed", "lot"], ["model_tier", "minutes_ahead"]],
        "model_tier",
        "feed",
        "lot",
        "minutes_ahead",
    ).agg(*accuracy_aggs(band_name=band_name), F.grouping_id().alias("_g"))
    # grouping_id bits (model_tier, feed, lot, minutes_ahead), 1 = aggregated away.
    level = (
        F.when(F.col("_g") == 15, "overall")
        .when(F.col("_g") == 7, "tier")
        .when(F.col("_g") == 1, "tier_lot")
        .when(F.col("_g") == 6, "tier_horizon")
    )
    # A pair without created_at has no horizon label and forms no tier_horizon row.
    keep = (F.col("_g") != 6) | F.col("minutes_ahead").isNotNull()
    return g.where(keep).select(
        level.alias("level"), "model_tier", "feed", "lot", "minutes_ahead", "n", "mae", "rmse", "r2", band_name
    )


def band_coverage_by_hour(pairs: DataFrame, tz: str = "America/New_York", tiers=REPORT_TIERS) -> DataFrame:
    """Per listed tier and local hour of the target time: n, mae, mean band width and the
    share of actuals inside the band. Shows whether bands are calibrated across the
    daily cycle (rush hours versus nights), which overall coverage hides."""
    local_hour = F.hour(F.from_utc_timestamp("target_time", tz)).cast("int")
    width = F.col("confidence_high") - F.col("confidence_low")
    return (
        listed(pairs, tiers)
        .groupBy("model_tier", local_hour.alias("local_hour"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(F.abs(error())).alias("mae"),
            F.avg(width).alias("mean_band_width"),
            (F.avg(in_band()) * 100.0).alias("within_band_pct"),
        )
        .orderBy(tier_order(tiers), "local_hour")
    )
