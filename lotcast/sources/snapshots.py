"""Lot snapshots: payload parsing, range scans and the long observation form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotcast.functions.timecols import is_valid_time


def payload() -> Column:
    """The snapshot payload as MAP<STRING, DOUBLE>.

    ``data`` when it landed as a map, else ``data_json`` read as a JSON object: quoted
    numbers become numbers, JSON null stays null and any other value becomes null. Text
    that is not a JSON object gives a null map. Keys are kept exactly as written.
    """
    parsed = F.from_json(F.col("data_json"), "map<string,string>")
    as_numbers = F.transform_values(parsed, lambda _k, v: v.try_cast("double"))
    return F.coalesce(F.col("data"), as_numbers)


def once_per_id(df: DataFrame, key: str) -> DataFrame:
    """Drop re-delivered copies. Copies are identical rows, so any survivor is correct.

    Rows are shuffled by ``key`` first. Otherwise each task would also sort all payloads of its
    input to find copies there, where few lie together."""
    return df.repartition(key).dropDuplicates([key])


def of_feeds(df: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows of ``df`` whose feed occurs in ``wanted``. The feeds are few, so they are sent to
    the rows and no row is shuffled for it."""
    return df.join(F.broadcast(wanted.select("feed").distinct()), "feed", "left_semi")


def valid_snapshots(snapshots: DataFrame) -> DataFrame:
    """Snapshots with a usable scrape time (set and after 2020-01-01)."""
    return snapshots.where(is_valid_time("created_at"))


def scan_snapshots(snapshots: DataFrame, start=None, end=None) -> DataFrame:
    """Snapshots whose created_at lies in the closed range [start, end], once per id.

    The bounds are plain comparisons on created_at so they reach the Parquet scan as
    pushed filters; an absent bound does not filter.
    """
    df = valid_snapshots(snapshots)
    if start is not None:
        df = df.where(F.col("created_at") >= F.lit(start).cast("timestamp"))
    if end is not None:
        df = df.where(F.col("created_at") <= F.lit(end).cast("timestamp"))
    df = df.select("snapshot_id", "feed", "created_at", payload().alias("data"))
    return once_per_id(df, "snapshot_id")


def observations(snapshots: DataFrame, dedupe: bool = True) -> DataFrame:
    """Long observations: one row per snapshot and payload entry with a non-null reading.

    Columns snapshot_id, feed, actual_time, lot, actual. Null or empty payloads give no
    rows; keys are exact (case and spaces matter); readings above 1 are kept.

    ``dedupe=False`` keeps re-delivered copies, for consumers where an identical copy
    cannot change the result (the nearest-observation match); that saves a shuffle on
    snapshot_id.
    """
    df = valid_snapshots(snapshots).select("snapshot_id", "feed", "created_at", payload().alias("p"))
    if dedupe:
        df = once_per_id(df, "snapshot_id")
    return (
        df.select("snapshot_id", "feed", F.col("created_at").alias("actual_time"), F.explode("p").alias("lot", "actual"))
        .where(F.col("actual").isNotNull())
    )


def configured_lots(bundles: DataFrame, tier: str = "lgb") -> DataFrame:
    """The lot keys of one model bundle, with their 0-based category position."""
    return bundles.where(F.col("model_tier") == tier).select(F.posexplode("lots").alias("deck_index", "lot"))


def feed_lots(snapshots: DataFrame, bundles: DataFrame, tier: str = "lgb") -> DataFrame:
    """(feed, lot, deck_index) for each configured lot that occurs as a key in some
    snapshot of the feed. Keys match exactly, so variant spellings are not configured
    lots. The configured list comes from one bundle row, so broadcasting it is bounded;
    the (feed, lot) result grows with the number of feeds, so its consumers leave the
    join strategy to adaptive execution, which broadcasts it after measuring it."""
    keys = (
        snapshots.select("feed", F.explode(F.map_keys(payload())).alias("lot"))
        .distinct()
    )
    return keys.join(F.broadcast(configured_lots(bundles, tier)), "lot").select("feed", "lot", "deck_index")


def lot_lists(snapshots: DataFrame, bundles: DataFrame, tier: str = "lgb") -> DataFrame:
    """``lots`` of each feed, sorted: one row per feed, so snapshots need no shuffle to meet them."""
    return feed_lots(snapshots, bundles, tier).groupBy("feed").agg(F.array_sort(F.collect_set("lot")).alias("lots"))


def snapshot_grid(snapshots: DataFrame, bundles: DataFrame, tier: str = "lgb", with_listed: bool = False) -> DataFrame:
    """One row per landed snapshot with a place for every configured lot of its feed: ``lots``
    and their ``values``, null when the exact key is absent, its value null or the payload
    null. ``with_listed`` adds whether the payload has each key. Re-delivered copies are kept.
    """
    rows = valid_snapshots(snapshots).select("snapshot_id", "feed", "created_at", payload().alias("p"))
    rows = rows.join(F.broadcast(lot_lists(snapshots, bundles, tier)), "feed")
    has = F.transform("lots", lambda lot: F.coalesce(F.map_contains_key("p", lot), F.lit(False)))
    return rows.select(
        "snapshot_id", "feed", "created_at", "lots", F.transform("lots", lambda lot: F.try_element_at("p", lot)).alias("values"),
        *([has.alias("listed")] if with_listed else []),
    )


def dense_snapshots(snapshots: DataFrame, bundles: DataFrame, tier: str = "lgb") -> DataFrame:
    """Snapshot x configured lot grid that keeps a position for every lot of the feed, so that
    lags count snapshots rather than readings: ``snapshot_grid`` with a row per lot."""
    # The names of the lots are larger than the readings, so they are left out of the shuffle.
    rows = once_per_id(snapshot_grid(snapshots, bundles, tier).drop("lots"), "snapshot_id")
    rows = rows.join(F.broadcast(lot_lists(snapshots, bundles, tier)), "feed")
    return rows.select("snapshot_id", "feed", "created_at", F.inline(F.arrays_zip("lots", "values"))).withColumnsRenamed(
        {"lots": "lot", "values": "value"}
    )
