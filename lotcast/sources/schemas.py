"""Declared schemas of the landed tables. Readers never infer types."""

from __future__ import annotations

from pyspark.sql import types as T

BAND = T.StructType(
    [
        T.StructField("prediction", T.DoubleType()),
        T.StructField("confidence_low", T.DoubleType()),
        T.StructField("confidence_high", T.DoubleType()),
    ]
)
FORECAST_MAP = T.MapType(T.StringType(), BAND)
READING_MAP = T.MapType(T.StringType(), T.DoubleType())

LOT_SNAPSHOTS = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("data", READING_MAP),
        T.StructField("data_json", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

FORECAST_LOG = T.StructType(
    [
        T.StructField("forecast_id", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("target_time", T.TimestampType()),
        T.StructField("model_tier", T.StringType()),
        T.StructField("data", FORECAST_MAP),
    ]
)

WEATHER_PAYLOADS = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("utc_offset_seconds", T.IntegerType()),
        T.StructField(
            "hourly",
            T.StructType(
                [
                    T.StructField("time", T.ArrayType(T.StringType())),
                    T.StructField("temperature_2m", T.ArrayType(T.DoubleType())),
                    T.StructField("relative_humidity_2m", T.ArrayType(T.DoubleType())),
                    T.StructField("precipitation", T.ArrayType(T.DoubleType())),
                ]
            ),
        ),
    ]
)

SCHEDULE_PAGES = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("text", T.StringType()),
    ]
)

SPORTS_SCHEDULE = T.StructType(
    [
        T.StructField(name, T.StringType())
        for name in (
            "date",
            "day_of_week",
            "sport",
            "home_away",
            "opponent",
            "time",
            "location",
            "parking_impact",
        )
    ]
)
SCHEDULE_COLUMNS = [f.name for f in SPORTS_SCHEDULE.fields]

ACADEMIC_CALENDAR = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("day_of_week", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("parking_impact", T.StringType()),
        T.StructField("is_class_day", T.BooleanType()),
    ]
)

CAMPUS_DISRUPTIONS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("day_of_week", T.StringType()),
        T.StructField("condition", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("classes", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)

CAMPUS_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("venue", T.StringType()),
        T.StructField("parking_impact", T.StringType()),
    ]
)

MODEL_BUNDLES = T.StructType(
    [
        T.StructField("model_tier", T.StringType()),
        T.StructField("trained_at", T.TimestampType()),
        T.StructField("lots", T.ArrayType(T.StringType())),
        T.StructField("horizons", T.ArrayType(T.IntegerType())),
        T.StructField("features", T.ArrayType(T.StringType())),
        T.StructField("target_mode", T.StringType()),
        T.StructField("first_class_date", T.DateType()),
        T.StructField("finals_start_date", T.DateType()),
        T.StructField("total_weeks", T.IntegerType()),
    ]
)

CALENDAR_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("site", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("text", T.StringType()),
    ]
)

TABLES = {
    "calendar_files": CALENDAR_FILES,
    "lot_snapshots": LOT_SNAPSHOTS,
    "forecast_log": FORECAST_LOG,
    "weather_payloads": WEATHER_PAYLOADS,
    "schedule_pages": SCHEDULE_PAGES,
    "sports_schedule": SPORTS_SCHEDULE,
    "academic_calendar": ACADEMIC_CALENDAR,
    "campus_disruptions": CAMPUS_DISRUPTIONS,
    "campus_events": CAMPUS_EVENTS,
    "model_bundles": MODEL_BUNDLES,
}

# Flat (long) forms used inside the jobs.
