"""Date-keyed context: academic calendar, home games, campus disruptions and events.

Each dimension is rolled up to at most one row per date before it meets a fact
table. A per-date table is bounded by the number of calendar days it spans (a few
hundred rows per year), which is the proven bound that makes broadcasting it safe; the
fact side is then joined without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Category -> flag of the academic calendar (exact, case-sensitive matches).
CALENDAR_FLAGS = {
    "is_break": "spring_recess",
    "is_finals": "finals",
    "is_commencement": "commencement",
    "is_holiday": "university_closed",
}

# Substrings of the sport name that set a home-game flag (case-sensitive).
SPORT_FLAGS = {
    "has_basketball": "Basketball",
    "has_baseball": "Baseball",
    "has_softball": "Softball",
    "has_lacrosse": "Lacrosse",
}

# Campus condition code -> level.
CONDITION_LEVELS = {"C1": 1, "C2->Normal": 1, "C2": 2, "C1->C2": 2}

# Parking impact text -> level; anything else is 0.
IMPACT_LEVELS = {"none": 0, "low": 1, "medium": 2, "high": 3}

CALENDAR_COLUMNS = ["is_class_day", *CALENDAR_FLAGS]
SPORTS_COLUMNS = ["home_game_count", *SPORT_FLAGS, "high_impact_game"]
DISRUPTION_COLUMNS = ["condition_level", "is_remote", "is_cancelled"]
EVENT_COLUMNS = ["event_max_impact", "event_high_count"]
CONTEXT_COLUMNS = CALENDAR_COLUMNS + SPORTS_COLUMNS + DISRUPTION_COLUMNS + EVENT_COLUMNS


def with_file_position(df: DataFrame) -> DataFrame:
    """Add the row's position in its file (file path, row index) for last-row-wins rules."""
    return df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_pos"))


def _last_in_file_order(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Per key, the row that comes last in file order."""
    return (
        df.groupBy(key)
        .agg(F.max_by(F.struct(*cols), F.struct("_file", "_pos")).alias("r"))
        .select(key, *[F.col("r." + c).alias(c) for c in cols])
    )


def _literal_map(mapping: dict) -> Column:
    items = []
    for k, v in mapping.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def calendar_by_day(calendar: DataFrame) -> DataFrame:
    """One row per listed date (the later row in file order): listed is_class_day as 0/1
    (0 when null) and the four category flags."""
    last = _last_in_file_order(with_file_position(calendar).where(F.col("date").isNotNull()), "date", ["category", "is_class_day"])
    return last.select(
        "date",
        F.coalesce(F.col("is_class_day").cast("int"), F.lit(0)).alias("listed_class_day"),
        *[(F.col("category") == F.lit(cat)).cast("int").alias(name) for name, cat in CALENDAR_FLAGS.items()],
        F.lit(1).alias("_listed"),
    )


def sports_by_day(sports: DataFrame) -> DataFrame:
    """Home games per date text: count (repeated rows count each time), sport flags by
    case-sensitive substring and a high-impact flag. Away and unknown rows are ignored."""
    home = sports.where((F.col("home_away") == "home") & F.col("date").isNotNull())
    return home.groupBy("date").agg(
        F.count(F.lit(1)).alias("home_game_count"),
        *[F.max(F.coalesce(F.col("sport").contains(s), F.lit(False)).cast("int")).alias(n) for n, s in SPORT_FLAGS.items()],
        F.max(F.coalesce(F.col("parking_impact") == "high", F.lit(False)).cast("int")).alias("high_impact_game"),
    )


def disruptions_by_day(disruptions: DataFrame) -> DataFrame:
    """Per date (the later row in file order): condition level and remote / cancelled flags
    (case-sensitive substrings of ``classes``; null gives 0)."""
    last = _last_in_file_order(with_file_position(disruptions).where(F.col("date").isNotNull()), "date", ["condition", "classes"])
    return last.select(
        "date",
        F.coalesce(F.try_element_at(_literal_map(CONDITION_LEVELS), F.col("condition")), F.lit(0)).alias("condition_level"),
        F.coalesce(F.col("classes").contains("remote").cast("int"), F.lit(0)).alias("is_remote"),
        F.coalesce(F.col("classes").contains("cancelled").cast("int"), F.lit(0)).alias("is_cancelled"),
    )


def impact_level(c: Column) -> Column:
    return F.coalesce(F.try_element_at(_literal_map(IMPACT_LEVELS), c), F.lit(0))


def events_by_day(events: DataFrame) -> DataFrame:
    """Per date value: highest parking impact level and number of level-3 events."""
    lv = impact_level(F.col("parking_impact"))
    return events.groupBy("date").agg(
        F.max(lv).cast("int").alias("event_max_impact"),
        F.count_if(lv == 3).alias("event_high_count"),
    )


def semester_bounds(calendar: DataFrame) -> DataFrame:
    """One row: first semester_start date, first finals date, total_weeks = 16."""
    return calendar.agg(
        F.min(F.when(F.col("category") == "semester_start", F.col("date"))).alias("first_class_date"),
        F.min(F.when(F.col("category") == "finals", F.col("date"))).alias("finals_start_date"),
        F.lit(16).alias("total_weeks"),
    )


def attach_context(facts: DataFrame, date_col: str, calendar: DataFrame, sports: DataFrame,
                   disruptions: DataFrame, events: DataFrame, parts=("calendar", "sports", "disruptions", "events"),
                   prefix: str = "") -> DataFrame:
    """Left-join the per-date rollups to ``facts`` on the UTC date in ``date_col``.

    Each rollup has at most one row per date, so the fact row count never changes; the
    rollups are broadcast (bounded by the number of days). Misses give 0. On Saturday
    and Sunday is_class_day is 0; an unlisted weekday is a class day. The added columns
    come from one projection, which keeps the plan shallow.
    """
    d = F.col(date_col)
    dtext = F.date_format(d, "yyyy-MM-dd")
    out = facts
    added = []

    def zero(name, cast="int"):
        return F.coalesce(F.col(name), F.lit(0)).cast(cast)

    if "calendar" in parts:
        cal = calendar_by_day(calendar).toDF("_cd", "_listed_class_day", *[f"_c_{n}" for n in CALENDAR_FLAGS], "_listed")
        out = out.join(F.broadcast(cal), d == F.col("_cd"), "left")
        weekend = F.weekday(d) >= 5
        class_day = F.when(weekend, 0).when(F.col("_listed").isNull(), 1).otherwise(F.col("_listed_class_day"))
        added.append(class_day.cast("int").alias(prefix + "is_class_day"))
        added += [zero(f"_c_{n}").alias(prefix + n) for n in CALENDAR_FLAGS]
    if "sports" in parts:
        sp = sports_by_day(sports)
        sp = sp.toDF("_sd", *[f"_s_{c}" for c in sp.columns[1:]])
        out = out.join(F.broadcast(sp), dtext == F.col("_sd"), "left")
        added.append(zero("_s_home_game_count", "long").alias(prefix + "home_game_count"))
        added += [zero(f"_s_{n}").alias(prefix + n) for n in [*SPORT_FLAGS, "high_impact_game"]]
    if "disruptions" in parts:
        ds = disruptions_by_day(disruptions)
        ds = ds.toDF("_dd", *[f"_d_{c}" for c in ds.columns[1:]])
        out = out.join(F.broadcast(ds), d == F.col("_dd"), "left")
        added += [zero(f"_d_{n}").alias(prefix + n) for n in DISRUPTION_COLUMNS]
    if "events" in parts:
        ev = events_by_day(events)
        ev = ev.toDF("_ed", *[f"_e_{c}" for c in ev.columns[1:]])
        out = out.join(F.broadcast(ev), dtext == F.col("_ed"), "left")
        added.append(zero("_e_event_max_impact").alias(prefix + "event_max_impact"))
        added.append(zero("_e_event_high_count", "long").alias(prefix + "event_high_count"))
    return out.select(*[F.col(c) for c in facts.columns], *added)


def date_range(spark, d0, d1) -> DataFrame:
    """One row per date from d0 to d1 inclusive."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(d0).cast("date"), F.lit(d1).cast("date"), F.expr("INTERVAL 1 DAY"))).alias("date")
    )


def daily_context(dates: DataFrame, calendar, sports, disruptions, events) -> DataFrame:
    """Calendar, home-game, disruption and event features for each row of ``dates``."""
    out = attach_context(dates, "date", calendar, sports, disruptions, events)
    return out.select("date", *CONTEXT_COLUMNS)


def semester_week(date_col: Column, is_class_day: Column, is_finals: Column, is_break: Column,
                  first_class_date: Column, finals_start_date: Column, total_weeks: Column):
    """(class_week, weeks_until_finals) of a date.

    class_week = floor(days since the first class day / 7) + 1 clamped to [0, total_weeks],
    and 0 unless the date is a class, finals or break day. weeks_until_finals = days to
    the first finals day / 7 clamped to [0, 20].
    """
    days = F.datediff(date_col, first_class_date)
    week = F.floor(days / F.lit(7.0)) + 1
    week = F.least(F.greatest(week, F.lit(0)), total_weeks)
    active = (is_class_day == 1) | (is_finals == 1) | (is_break == 1)
    class_week = F.when(active, week).otherwise(F.lit(0)).cast("int")
    until = F.datediff(finals_start_date, date_col) / F.lit(7.0)
    until = F.least(F.greatest(until, F.lit(0.0)), F.lit(20.0))
    return class_week, until
