"""Jobs that build date-keyed context, weather and time features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotcast.functions.timecols import is_valid_time, time_encodings, utc_date
from lotcast.operators import context as ctx
from lotcast.operators.weather_lookup import weather_at
from lotcast.session import job_folder, use_utc
from lotcast.sources import weather as wx
from lotcast.sources.tables import Tables


def _targets(t: Tables) -> DataFrame:
    """Distinct forecast target times with their UTC date."""
    return t.forecast_log.select("target_time").distinct().withColumn("_d", utc_date("target_time"))


def enrich_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    t = Tables(spark, base_dir)
    out = ctx.attach_context(_targets(t), "_d", t.academic_calendar, t.sports_schedule, t.campus_disruptions, t.campus_events, parts=("calendar",))
    return out.select("target_time", *ctx.CALENDAR_COLUMNS)


def enrich_sports(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    t = Tables(spark, base_dir)
    out = ctx.attach_context(_targets(t), "_d", t.academic_calendar, t.sports_schedule, t.campus_disruptions, t.campus_events, parts=("sports",))
    return out.select("target_time", *ctx.SPORTS_COLUMNS)


def enrich_disruptions(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    t = Tables(spark, base_dir)
    out = ctx.attach_context(_targets(t), "_d", t.academic_calendar, t.sports_schedule, t.campus_disruptions, t.campus_events, parts=("disruptions",))
    return out.select("target_time", *ctx.DISRUPTION_COLUMNS)


def enrich_events(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    t = Tables(spark, base_dir)
    out = ctx.attach_context(_targets(t), "_d", t.academic_calendar, t.sports_schedule, t.campus_disruptions, t.campus_events, parts=("events",))
    return out.select("target_time", *ctx.EVENT_COLUMNS)


def weather_hourly_latest(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Merge the landed payloads into the stored hourly weather (a new table unless its
    folder is given) and return it."""
    use_utc(spark)
    return wx.store_hourly(Tables(spark, base_dir).weather_payloads, table or job_folder(spark, "weather_by_hour"))


def enrich_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    t = Tables(spark, base_dir)
    times = t.forecast_log.select("feed", "target_time").distinct()
    return weather_at(times, "target_time", wx.weather_hourly_latest(t.weather_payloads))


def ingest_weather(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Hourly rows of every landed payload, written as Parquet and read back."""
    use_utc(spark)
    rows = wx.ingest_weather(Tables(spark, base_dir).weather_payloads)
    out_path = out_path or job_folder(spark, "weather_hourly")
    rows.write.mode("append").parquet(out_path)
    return spark.read.schema(rows.schema).parquet(out_path)


def sports_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return ctx.sports_by_day(Tables(spark, base_dir).sports_schedule)


def events_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return ctx.events_by_day(Tables(spark, base_dir).campus_events)


def semester_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    return ctx.semester_bounds(Tables(spark, base_dir).academic_calendar)


def _span_dates(t: Tables) -> DataFrame:
    """One row per UTC date of the whole-day span of the valid snapshots: from the first
    scrape's midnight to the midnight that closes the last scrape's day."""
    day = F.lit(86_400_000_000)
    end = F.timestamp_seconds(F.ceil(F.unix_micros(F.max("created_at")) / day) * 86400)
    s = t.lot_snapshots.where(is_valid_time("created_at")).agg(
        F.min(utc_date("created_at")).alias("d0"), utc_date(end).alias("d1")
    )
    return s.select(F.explode(F.sequence("d0", "d1", F.expr("INTERVAL 1 DAY"))).alias("date"))


def daily_context(spark: SparkSession, base_dir: str, d0=None, d1=None) -> DataFrame:
    """Context features for each date from d0 to d1 (default: the snapshot span)."""
    use_utc(spark)
    t = Tables(spark, base_dir)
    dates = ctx.date_range(spark, d0, d1) if d0 is not None else _span_dates(t)
    return ctx.daily_context(dates, t.academic_calendar, t.sports_schedule, t.campus_disruptions, t.campus_events)


def time_features(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    targets = Tables(spark, base_dir).forecast_log.select("target_time").distinct()
    return targets.select("target_time", *time_encodings("target_time"))


def semester_features(spark: SparkSession, base_dir: str, tier: str = "lgb_v3", d0="2026-01-05", d1="2026-05-05") -> DataFrame:
    """Semester week and weeks until finals per date from d0 to d1 (default: the spring
    2026 term), with the tier's configured term bounds, else the calendar's."""
    use_utc(spark)
    t = Tables(spark, base_dir)
    dates = ctx.date_range(spark, d0, d1)
    day = ctx.attach_context(dates, "date", t.academic_calendar, t.sports_schedule, t.campus_disruptions, t.campus_events, parts=("calendar",))
    bounds = _term_bounds(t, tier)
    joined = day.crossJoin(F.broadcast(bounds))
    week, until = ctx.semester_week(
        F.col("date"), F.col("is_class_day"), F.col("is_finals"), F.col("is_break"),
        F.col("first_class_date"), F.col("finals_start_date"), F.col("total_weeks"),
    )
    return joined.select("date", week.alias("class_week"), until.alias("weeks_until_finals"))


def _term_bounds(t: Tables, tier: str) -> DataFrame:
    """One row: the bundle's term bounds where set, else the calendar's (16 weeks)."""
    cal = ctx.semester_bounds(t.academic_calendar)
    b = t.model_bundles.where(F.col("model_tier") == tier).select(
        F.col("first_class_date").alias("b_first"), F.col("finals_start_date").alias("b_finals"), F.col("total_weeks").alias("b_weeks")
    )
    return cal.join(b, how="left").select(
        F.coalesce("b_first", "first_class_date").alias("first_class_date"),
        F.coalesce("b_finals", "finals_start_date").alias("finals_start_date"),
        F.coalesce("b_weeks", "total_weeks").alias("total_weeks"),
    )


DIMENSIONS = ["academic_calendar", "sports_schedule", "campus_disruptions", "campus_events"]


def _dimension_dates(t: Tables):
    """(name, frame with a ``d`` DATE-or-text column and an ``in_scope`` flag) per dimension."""
    sports = t.sports_schedule
    return [
        ("academic_calendar", t.academic_calendar.select(F.col("date").alias("d"), F.lit(True).alias("in_scope"))),
        ("sports_schedule", sports.select(F.col("date").alias("d"), (F.col("home_away") == "home").alias("in_scope"))),
        ("campus_disruptions", t.campus_disruptions.select(F.col("date").alias("d"), F.lit(True).alias("in_scope"))),
        ("campus_events", t.campus_events.select(F.col("date").alias("d"), F.lit(True).alias("in_scope"))),
    ]


def dimension_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """First date, last date and distinct dates per dimension (sports: home rows only)."""
    use_utc(spark)
    parts = []
    for name, df in _dimension_dates(Tables(spark, base_dir)):
        d = F.col("d").cast("string")
        scoped = df.where(F.col("in_scope") & F.col("d").isNotNull())
        parts.append(
            scoped.agg(
                F.min(d).alias("lo"), F.max(d).alias("hi"), F.count_distinct(d).alias("entries")
            ).select(
                F.lit(name).alias("dimension"),
                F.try_to_date(F.col("lo"), "yyyy-MM-dd").alias("first_date"),
                F.try_to_date(F.col("hi"), "yyyy-MM-dd").alias("last_date"),
                F.col("entries").cast("long").alias("entries"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _valid_date(c) -> F.Column:
    """A DATE, or YYYY-MM-DD text (after trimming) naming a real calendar date."""
    s = F.trim(c.cast("string"))
    return F.when(s.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(s, "yyyy-MM-dd"))


def load_dimensions(spark: SparkSession, base_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Read the four dimensions with declared schemas, quarantine rows without a valid
    date (written with their file position) and report per-dimension counts."""
    use_utc(spark)
    t = Tables(spark, base_dir)
    frames = {
        "academic_calendar": t.academic_calendar.withColumn("in_scope", F.lit(True)),
        "sports_schedule": t.sports_schedule.withColumn("in_scope", F.col("home_away") == "home"),
        "campus_disruptions": t.campus_disruptions.withColumn("in_scope", F.lit(True)),
        "campus_events": t.campus_events.withColumn("in_scope", F.lit(True)),
    }
    quarantine_path = quarantine_path or job_folder(spark, "dimension_quarantine")
    parts = []
    for name, df in frames.items():
        pos = ctx.with_file_position(df).withColumn("_date", _valid_date(F.col("date")))
        bad = pos.where(F.col("_date").isNull())
        bad.select(F.lit(name).alias("dimension"), "_file", "_pos", F.to_json(F.struct(*df.columns)).alias("row")).write.mode(
            "append"
        ).parquet(quarantine_path)
        good = F.col("_date").isNotNull() & F.col("in_scope")
        parts.append(
            pos.agg(
                F.count(F.lit(1)).alias("rows_read"),
                F.count_if(F.col("_date").isNull()).alias("rows_bad"),
                F.count_distinct(F.when(good, F.col("_date"))).alias("distinct_dates"),
                F.min(F.when(good, F.col("_date"))).alias("first_date"),
                F.max(F.when(good, F.col("_date"))).alias("last_date"),
            ).select(F.lit(name).alias("dimension"), "*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "dimension",
        F.col("rows_read").cast("long"),
        F.col("rows_bad").cast("long"),
        F.col("distinct_dates").cast("long"),
        "first_date",
        "last_date",
    )


def baseline_features(spark: SparkSession, base_dir: str, feed: str | None = None, t0=None, t1=None) -> DataFrame:
    """Unprefixed time, calendar, sports, disruption and weather features for one feed
    every 30 minutes from t0 to t1 (defaults: the first feed with weather, over the
    hours its weather covers)."""
    use_utc(spark)
    t = Tables(spark, base_dir)
    hourly = wx.weather_hourly_latest(t.weather_payloads)
    if feed is None:
        feed = t.weather_payloads.agg(F.min("feed")).first()[0]
    if t0 is None or t1 is None:
        span = hourly.where(F.col("feed") == feed).agg(F.min("hour_utc").alias("t0"), F.max("hour_utc").alias("t1"))
    else:
        span = spark.range(1).select(F.lit(t0).cast("timestamp").alias("t0"), F.lit(t1).cast("timestamp").alias("t1"))
    times = span.select(F.explode(F.sequence("t0", "t1", F.expr("INTERVAL 30 MINUTES"))).alias("t")).select(
        F.lit(feed).alias("feed"), "t"
    )
    base = times.select("feed", "t", *time_encodings("t"), utc_date("t").alias("_d"))
    withctx = ctx.attach_context(base, "_d", t.academic_calendar, t.sports_schedule, t.campus_disruptions, t.campus_events,
                                 parts=("calendar", "sports", "disruptions"))
    out = weather_at(withctx, "t", hourly.where(F.col("feed") == feed))
    cols = ["hour", "minute", "day_of_week", "is_weekend", "hour_sin", "hour_cos", "dow_sin", "dow_cos", "minute_sin", "minute_cos"]
    return out.select("t", *cols, *ctx.CALENDAR_COLUMNS, *ctx.SPORTS_COLUMNS, *ctx.DISRUPTION_COLUMNS,
                      "temperature_f", "humidity", "precipitation_in")


# Expected results as SQL (DuckDB dialect, tables registered as views under their names).
SPORTS_BY_DAY_SQL = """SELECT date, count(*) AS home_game_count,
       max(CASE WHEN sport LIKE '%Basketball%' THEN 1 ELSE 0 END) AS has_basketball,
       max(CASE WHEN sport LIKE '%Baseball%' THEN 1 ELSE 0 END) AS has_baseball,
       max(CASE WHEN sport LIKE '%Softball%' THEN 1 ELSE 0 END) AS has_softball,
       max(CASE WHEN sport LIKE '%Lacrosse%' THEN 1 ELSE 0 END) AS has_lacrosse,
       max(CASE WHEN parking_impact = 'high' THEN 1 ELSE 0 END) AS high_impact_game
FROM sports_schedule WHERE home_away = 'home' AND date IS NOT NULL GROUP BY date"""

EVENT_LEVEL_SQL = """CASE parking_impact WHEN 'none' THEN 0 WHEN 'low' THEN 1 WHEN 'medium' THEN 2
                           WHEN 'high' THEN 3 ELSE 0 END"""

EVENTS_BY_DAY_SQL = f"""SELECT date, CAST(max({EVENT_LEVEL_SQL}) AS INTEGER) AS event_max_impact,
       count(*) FILTER (WHERE {EVENT_LEVEL_SQL} = 3) AS event_high_count
FROM campus_events GROUP BY date"""

SEMESTER_BOUNDS_SQL = """SELECT min(date) FILTER (WHERE category = 'semester_start') AS first_class_date,
       min(date) FILTER (WHERE category = 'finals') AS finals_start_date, 16 AS total_weeks
FROM academic_calendar"""

TIME_FEATURES_SQL = """WITH t AS (SELECT DISTINCT target_time, timezone('UTC', target_time) AS u FROM forecast_log)
SELECT target_time, CAST(hour(u) AS INTEGER) AS hour, CAST(minute(u) AS INTEGER) AS minute,
       CAST(isodow(u) - 1 AS INTEGER) AS day_of_week, CASE WHEN isodow(u) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       sin(2 * pi() * hour(u) / 24) AS hour_sin, cos(2 * pi() * hour(u) / 24) AS hour_cos,
       sin(2 * pi() * (isodow(u) - 1) / 7) AS dow_sin, cos(2 * pi() * (isodow(u) - 1) / 7) AS dow_cos,
       sin(2 * pi() * minute(u) / 60) AS minute_sin, cos(2 * pi() * minute(u) / 60) AS minute_cos
FROM t"""

ENRICH_SPORTS_SQL = f"""WITH t AS (SELECT DISTINCT target_time, strftime(timezone('UTC', target_time), '%Y-%m-%d') AS d FROM forecast_log),
s AS ({SPORTS_BY_DAY_SQL})
SELECT t.target_time, coalesce(s.home_game_count, 0) AS home_game_count, coalesce(s.has_basketball, 0) AS has_basketball,
       coalesce(s.has_baseball, 0) AS has_baseball, coalesce(s.has_softball, 0) AS has_softball,
       coalesce(s.has_lacrosse, 0) AS has_lacrosse, coalesce(s.high_impact_game, 0) AS high_impact_game
FROM t LEFT JOIN s ON s.date = t.d"""

ENRICH_EVENTS_SQL = f"""WITH t AS (SELECT DISTINCT target_time, strftime(timezone('UTC', target_time), '%Y-%m-%d') AS d FROM forecast_log),
e AS ({EVENTS_BY_DAY_SQL})
SELECT t.target_time, coalesce(e.event_max_impact, 0) AS event_max_impact, coalesce(e.event_high_count, 0) AS event_high_count
FROM t LEFT JOIN e ON e.date = t.d"""

DIMENSION_COVERAGE_SQL = """SELECT 'academic_calendar' AS dimension, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT date) AS entries FROM academic_calendar WHERE date IS NOT NULL
UNION ALL
SELECT 'sports_schedule', TRY_CAST(min(date) AS DATE), TRY_CAST(max(date) AS DATE), count(DISTINCT date)
FROM sports_schedule WHERE home_away = 'home' AND date IS NOT NULL
UNION ALL
SELECT 'campus_disruptions', min(date), max(date), count(DISTINCT date) FROM campus_disruptions WHERE date IS NOT NULL
UNION ALL
SELECT 'campus_events', TRY_CAST(min(date) AS DATE), TRY_CAST(max(date) AS DATE), count(DISTINCT date)
FROM campus_events WHERE date IS NOT NULL"""
