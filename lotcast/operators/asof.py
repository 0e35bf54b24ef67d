"""Nearest-in-time (as-of) match between two keyed time series.

Spark has no public as-of join, and a join on key plus a time range is quadratic
within a key. This operator is linear: both sides are cut into time buckets per key,
observations within one tolerance of a bucket edge are copied into the neighbouring
bucket, the two sides are unioned, and two running windows per (key, bucket) find
the latest observation at or before and the earliest at or after each probe time.
Buckets keep groups small and spread even a single hot key over many tasks; the
only shuffle is the one that brings a (key, bucket) group together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_MICROS = 1_000_000


def nearest_match(
    probes: DataFrame,
    observations: DataFrame,
    by: Sequence[str],
    probe_time: str,
    obs_time: str,
    obs_value: str,
    tolerance_s: float | None = 240,
    bucket_s: int = 3600,
    keep_unmatched: bool = False,
    dedupe_probes_on: Sequence[str] | None = None,
    obs_carry: Sequence[str] = (),
) -> DataFrame:
    """Attach to every probe row the observation of the same key nearest in time.

    Candidates are observations with equal ``by`` columns and
    |obs_time - probe_time| <= tolerance (inclusive). The nearest wins; on equal
    distance the earlier one; on equal time the smaller ``obs_value``. One observation
    may serve many probes. Probes without a candidate are dropped unless
    ``keep_unmatched``, in which case their observation columns are null.

    ``tolerance_s=None`` means no distance limit; then every probe of a key finds the
    nearest observation of that key anywhere, and bucketing is not used, so it is meant
    for small observation sides (such as hourly weather per feed).

    ``dedupe_probes_on`` drops re-landed probe copies after the match, inside the
    partitioning the match already has, instead of a separate shuffle beforehand.

    ``obs_carry`` names further observation columns returned with the match.

    Output: the probe columns, then ``obs_time``, ``obs_value`` and ``obs_carry`` of the
    match.
    """
    by = list(by)
    probe_cols = probes.columns
    clash = {obs_time, obs_value, *obs_carry} & set(probe_cols)
    if clash:
        raise ValueError(f"probe side already has columns {sorted(clash)}")

    t_probe = F.unix_micros(F.col(probe_time))
    t_obs = F.unix_micros(F.col(obs_time))
    obs_struct = F.struct(
        t_obs.alias("t"),
        F.col(obs_time).alias("time"),
        F.col(obs_value).alias("value"),
        *[F.col(c).alias("c_" + c) for c in obs_carry],
    )

    if tolerance_s is None:
        bucket_probe = F.lit(0).cast("long")
        bucket_obs = F.array(F.lit(0).cast("long"))
    else:
        tol = int(round(tolerance_s * _MICROS))
        width = int(bucket_s) * _MICROS
        if width < 2 * tol:
            raise ValueError("bucket_s must be at least twice the tolerance")
        bucket_probe = F.floor(t_probe / F.lit(width))
        bucket_obs = F.array_distinct(
            F.array(
                F.floor((t_obs - F.lit(tol)) / F.lit(width)),
                F.floor(t_obs / F.lit(width)),
                F.floor((t_obs + F.lit(tol)) / F.lit(width)),
            )
        )

    left = probes.where(F.col(probe_time).isNotNull()).select(
        *[F.col(c) for c in by],
        bucket_probe.alias("_b"),
        t_probe.alias("_t"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast("double").alias("_v"),
        F.struct(*[F.col(c) for c in probe_cols]).alias("_row"),
        F.lit(None).cast(observations.select(obs_struct.alias("o")).schema["o"].dataType).alias("_obs"),
    )
    right = observations.where(F.col(obs_time).isNotNull()).select(
        *[F.col(c) for c in by],
        F.explode(bucket_obs).alias("_b"),
        t_obs.alias("_t"),
        F.lit(0).alias("_kind"),
        F.col(obs_value).cast("double").alias("_v"),
        F.lit(None).cast(left.schema["_row"].dataType).alias("_row"),
        obs_struct.alias("_obs"),
    )
    both = left.unionByName(right)

    part = [*by, "_b"]
    # Observations sort before probes at equal time; among observations at one time the
    # smallest value comes last, so last(ignorenulls) picks it.
    up = Window.partitionBy(*part).orderBy(F.col("_t").asc(), F.col("_kind").asc(), F.col("_v").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    down = Window.partitionBy(*part).orderBy(F.col("_t").desc(), F.col("_kind").asc(), F.col("_v").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    scanned = both.withColumn("_prev", F.last("_obs", ignorenulls=True).over(up)).withColumn(
        "_next", F.last("_obs", ignorenulls=True).over(down)
    )
    hits = scanned.where(F.col("_kind") == 1)

    d_prev = F.col("_t") - F.col("_prev.t")
    d_next = F.col("_next.t") - F.col("_t")
    if tolerance_s is None:
        prev_ok = F.col("_prev").isNotNull()
        next_ok = F.col("_next").isNotNull()
    else:
        prev_ok = F.col("_prev").isNotNull() & (d_prev <= F.lit(tol))
        next_ok = F.col("_next").isNotNull() & (d_next <= F.lit(tol))
    take_prev = prev_ok & (~next_ok | (d_prev <= d_next))
    chosen = F.when(take_prev, F.col("_prev")).when(next_ok, F.col("_next"))
    hits = hits.withColumn("_m", chosen)
    if not keep_unmatched:
        hits = hits.where(F.col("_m").isNotNull())
    if dedupe_probes_on:
        # Copies of one probe share key and bucket, so the partitioning on (by, _b)
        # already holds them together: this dedupe adds no shuffle.
        extra = [c for c in dedupe_probes_on if c not in by]
        for c in extra:
            hits = hits.withColumn("_d_" + c, F.col("_row." + c))
        hits = hits.dropDuplicates([*by, "_b", *["_d_" + c for c in extra]])
    return hits.select(
        *[F.col("_row." + c).alias(c) for c in probe_cols],
        F.col("_m.time").alias(obs_time),
        F.col("_m.value").alias(obs_value),
        *[F.col("_m.c_" + c).alias(c) for c in obs_carry],
    )


def latest_at_or_before(
    probes: DataFrame,
    observations: DataFrame,
    by: Sequence[str],
    probe_time: str,
    obs_time: str,
    obs_value: str,
    bucket_s: int = 86400,
    obs_carry: Sequence[str] = (),
) -> DataFrame:
    """Attach to every probe the observation of the same key with the largest
    obs_time <= probe_time (the smaller obs_value on equal time), at any distance.

    Probes and observations meet per (key, time bucket) in one running window. A probe
    whose bucket holds no earlier observation takes the last observation of the nearest
    earlier non-empty bucket, found on a small per-(key, bucket) table, so no group
    ever spans a whole series. Unmatched probes keep null observation columns.
    """
    by = list(by)
    probe_cols = probes.columns
    width = int(bucket_s) * _MICROS
    t_probe = F.unix_micros(F.col(probe_time))
    t_obs = F.unix_micros(F.col(obs_time))
    obs_struct = F.struct(
        t_obs.alias("t"),
        (-F.col(obs_value).cast("double")).alias("neg_v"),
        F.col(obs_time).alias("time"),
        F.col(obs_value).alias("value"),
        *[F.col(c).alias("c_" + c) for c in obs_carry],
    )
    obs_type = observations.select(obs_struct.alias("o")).schema["o"].dataType
    left = probes.where(F.col(probe_time).isNotNull()).select(
        *[F.col(c) for c in by],
        F.floor(t_probe / F.lit(width)).alias("_b"),
        t_probe.alias("_t"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast("double").alias("_v"),
        F.struct(*[F.col(c) for c in probe_cols]).alias("_row"),
        F.lit(None).cast(obs_type).alias("_obs"),
    )
    right = observations.where(F.col(obs_time).isNotNull()).select(
        *[F.col(c) for c in by],
        F.floor(t_obs / F.lit(width)).alias("_b"),
        t_obs.alias("_t"),
        F.lit(0).alias("_kind"),
        F.col(obs_value).cast("double").alias("_v"),
        F.lit(None).cast(left.schema["_row"].dataType).alias("_row"),
        obs_struct.alias("_obs"),
    )
    both = left.unionByName(right)
    up = Window.partitionBy(*by, "_b").orderBy(F.col("_t").asc(), F.col("_kind").asc(), F.col("_v").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    scanned = both.withColumn("_prev", F.last("_obs", ignorenulls=True).over(up))
    hits = scanned.where(F.col("_kind") == 1).select(*by, "_b", "_row", "_prev")
    # Last observation of each (key, bucket), carried forward to later buckets.
    per_bucket = observations.where(F.col(obs_time).isNotNull()).groupBy(
        *[F.col(c) for c in by], F.floor(t_obs / F.lit(width)).alias("_ob")
    ).agg(F.max(obs_struct).alias("_last"))
    # max over (t, -value) picks the latest time, then the smaller value.
    joined = _carry_join(hits, per_bucket, by)
    chosen = F.coalesce(F.col("_prev"), F.col("_last"))
    return joined.select(
        *[F.col("_row." + c).alias(c) for c in probe_cols],
        chosen["time"].alias(obs_time),
        chosen["value"].alias(obs_value),
        *[chosen["c_" + c].alias(c) for c in obs_carry],
    )


def _carry_join(hits: DataFrame, carry: DataFrame, by: list[str]) -> DataFrame:
    """Join each probe bucket to the last earlier non-empty observation bucket.

    Probe buckets are few per key (bounded by the span), so the distinct probe buckets
    are matched to the carry rows with the same running-window trick, then joined back
    on (key, bucket) as an equi-join.
    """
    pb = hits.select(*by, "_b").distinct()
    u = pb.select(*by, F.col("_b").alias("_k"), F.lit(1).alias("_kind"), F.lit(None).cast(carry.schema["_last"].dataType).alias("_last")).unionByName(
        carry.select(*by, F.col("_ob").alias("_k"), F.lit(0).alias("_kind"), "_last")
    )
    w = Window.partitionBy(*by).orderBy(F.col("_k").asc(), F.col("_kind").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # At equal bucket the probe sorts first, so only strictly earlier buckets count.
    found = u.withColumn("_c", F.last("_last", ignorenulls=True).over(w)).where(F.col("_kind") == 1).select(
        *by, F.col("_k").alias("_b"), F.col("_c").alias("_last")
    )
    return hits.join(found, [*by, "_b"], "left")
