"""How occupancy patterns move: on special days, and since the models were trained."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotcast.operators import context as ctx
from lotcast.plans.evaluation import OBSERVATIONS_CTE
from lotcast.plans.snapshots import LOCAL_TZ
from lotcast.session import use_utc
from lotcast.sources import snapshots as snap
from lotcast.sources.tables import Tables


def special_days() -> dict[str, Column]:
    """Name of each kind of special day and its condition on a daily context row."""
    return {
        "break": F.col("is_break") == 1,
        "finals": F.col("is_finals") == 1,
        "commencement": F.col("is_commencement") == 1,
        "holiday": F.col("is_holiday") == 1,
        "home_game": F.col("home_game_count") > 0,
        "disruption": F.col("condition_level") > 0,
        "big_event": F.col("event_high_count") > 0,
    }


def context_effect(spark: SparkSession, base_dir: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Occupancy on each kind of special day beside that of ordinary days, per feed and lot.

    Readings are averaged per local date and hour. An hour's expected value is the mean of
    the same lot's hours on ordinary dates of the same weekday; a date with several kinds
    counts in each. The window that compares them holds one row per week of history.
    """
    use_utc(spark)
    t = Tables(spark, base_dir)
    local = F.from_utc_timestamp("actual_time", tz)
    hourly = (
        snap.observations(t.lot_snapshots)
        .groupBy("feed", "lot", F.to_date(local).alias("date"), F.hour(local).alias("hour"))
        .agg(F.avg("actual").alias("value"))
    )
    days = ctx.attach_context(hourly, "date", t.academic_calendar, t.sports_schedule, t.campus_disruptions, t.campus_events)
    kinds = F.array_compact(F.array(*[F.when(held, F.lit(name)) for name, held in special_days().items()]))
    same_hour = Window.partitionBy("feed", "lot", F.weekday("date"), "hour")
    compared = days.withColumn("kinds", kinds).withColumn(
        "expected", F.avg(F.when(F.size("kinds") == 0, F.col("value"))).over(same_hour)
    )
    return (
        compared.where(F.col("expected").isNotNull())
        .select("feed", "lot", "date", "value", "expected", F.explode("kinds").alias("context"))
        .groupBy("context", "feed", "lot", "date")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("value"), F.sum("expected").alias("expected"))
        .groupBy("context", "feed", "lot")
        .agg(
            F.sum("n").alias("n"),
            F.count(F.lit(1)).alias("days"),
            (F.sum("value") / F.sum("n")).alias("occupancy"),
            (F.sum("expected") / F.sum("n")).alias("expected"),
        )
        .withColumn("effect", F.col("occupancy") - F.col("expected"))
    )


def retrain_check(spark: SparkSession, base_dir: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Change of each lot's weekly pattern since each tier's model was trained.

    Cells are local weekdays and hours. ``bias`` is the mean change over the cells seen
    both before and after training and ``shift`` the mean size of the change; a lot with
    ``n_before = 0`` is new to the model.

    Snapshots are brought together by the cell they fall into. Re-delivered copies meet there
    too, so that one shuffle serves to drop them and to average the cells.
    """
    use_utc(spark)
    t = Tables(spark, base_dir)
    # One row per tier and configured lot: a configuration table, so it is broadcast.
    models = t.model_bundles.select("model_tier", "trained_at", F.explode("lots").alias("lot")).distinct()
    local = F.from_utc_timestamp("created_at", tz)
    cell = ["feed", "weekday", "hour"]
    rows = snap.valid_snapshots(t.lot_snapshots).withColumns({"weekday": F.weekday(local), "hour": F.hour(local)})
    once = rows.repartition(*cell).dropDuplicates([*cell, "snapshot_id"])
    before = F.coalesce(F.col("created_at") < F.col("trained_at"), F.lit(False))
    old, new = F.when(before, F.col("actual")), F.when(~before, F.col("actual"))
    cells = (
        once.select(*cell, "created_at", F.explode(snap.payload()).alias("lot", "actual"))
        .where(F.col("actual").isNotNull())
        .join(F.broadcast(models), "lot")
        .groupBy("model_tier", *cell, "lot")
        .agg(
            F.count(old).alias("n_before"),
            F.count(new).alias("n_after"),
            (F.avg(new) - F.avg(old)).alias("change"),
        )
    )
    return cells.groupBy("model_tier", "feed", "lot").agg(
        F.sum("n_before").alias("n_before"),
        F.sum("n_after").alias("n_after"),
        F.count("change").alias("cells"),
        F.avg("change").alias("bias"),
        F.avg(F.abs("change")).alias("shift"),
    )


# Expected result as SQL (DuckDB dialect, tables registered as views under their names).
RETRAIN_CHECK_SQL = f"""WITH {OBSERVATIONS_CTE},
models AS (SELECT DISTINCT model_tier, trained_at, unnest(lots) AS lot FROM model_bundles),
seen AS (
  SELECT model_tier, feed, lot, actual, coalesce(actual_time < trained_at, false) AS old,
         timezone('America/New_York', actual_time) AS lt
  FROM obs JOIN models USING (lot)),
cells AS (
  SELECT model_tier, feed, lot, count(*) FILTER (old) AS b, count(*) FILTER (NOT old) AS a,
         avg(actual) FILTER (NOT old) - avg(actual) FILTER (old) AS change
  FROM seen GROUP BY model_tier, feed, lot, isodow(lt), hour(lt))
SELECT model_tier, feed, lot, sum(b)::BIGINT, sum(a)::BIGINT, count(change), avg(change), avg(abs(change))
FROM cells GROUP BY model_tier, feed, lot"""
