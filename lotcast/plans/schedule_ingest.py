"""Schedule ingest: scraped athletics pages -> new games appended to the schedule."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from lotcast.operators import schedule as sch
from lotcast.session import has_files, job_folder, use_utc
from lotcast.sources.schemas import SCHEDULE_COLUMNS, SPORTS_SCHEDULE
from lotcast.sources.tables import Tables

log = logging.getLogger(__name__)


def _pages(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return Tables(spark, base_dir).schedule_pages


def classify_schedule_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return sch.classify_lines(_pages(spark, base_dir))


def extract_event_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    return sch.event_fields(sch.classify_lines(_pages(spark, base_dir)))


def assemble_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return sch.assemble(sch.classify_lines(_pages(spark, base_dir)))


def scraped_events(pages: DataFrame) -> DataFrame:
    return sch.venue_impact(sch.assemble(sch.classify_lines(pages)))


def classify_venue_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    return scraped_events(_pages(spark, base_dir)).select("doc_id", "line_no", "home_away", "parking_impact")


def dedupe_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return sch.dedupe(scraped_events(_pages(spark, base_dir)))


def new_events(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return sch.new_events(sch.dedupe(scraped_events(_pages(spark, base_dir))), t.sports_schedule)


def ingest_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    unique = sch.dedupe(scraped_events(_pages(spark, base_dir)))
    return sch.summary(unique, sch.new_events(unique, t.sports_schedule))


# Nulls, empty strings and outer blanks come back as they were written.
CSV_OPTIONS = {"header": True, "nullValue": "\\N", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}


def read_schedule(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SPORTS_SCHEDULE).options(**CSV_OPTIONS).csv(path)


def ingest(spark: SparkSession, pages: DataFrame, schedule_path: str, seed: DataFrame | None = None) -> dict:
    """Append the new games of ``pages`` to the CSV schedule at ``schedule_path``.

    A new target is first seeded with ``seed`` (the stored schedule), written with a
    header. The summary is computed and materialized before anything is appended, since
    a lazy plan re-run after the append would see its own output. Append only: earlier
    rows are never rewritten, and a repeated ingest finds nothing new.
    """
    exists = has_files(spark, schedule_path, ".csv")
    if not exists:
        if seed is None:
            seed = spark.createDataFrame([], SPORTS_SCHEDULE)
        seed.select(*SCHEDULE_COLUMNS).write.mode("append").options(**CSV_OPTIONS).csv(schedule_path)
    stored = read_schedule(spark, schedule_path)
    unique = sch.dedupe(scraped_events(pages))
    new = sch.new_events(unique, stored)
    staged = job_folder(spark, "schedule_new_rows")
    new.select(*SCHEDULE_COLUMNS).write.mode("overwrite").parquet(staged)
    new_rows = spark.read.parquet(staged)
    counts = sch.summary(unique, new_rows).first().asDict()
    log.info("schedule ingest: %s", counts)
    if counts["new_events"] > 0:
        new_rows.select(*SCHEDULE_COLUMNS).write.mode("append").options(**CSV_OPTIONS).csv(schedule_path)
    return counts


def append_schedule(spark: SparkSession, base_dir: str, schedule_path: str | None = None) -> DataFrame:
    """Seed a schedule folder with the stored schedule, ingest the scraped pages into it,
    and return the whole stored schedule after that first ingest."""
    t = Tables(spark, base_dir)
    schedule_path = schedule_path or job_folder(spark, "sports_schedule")
    ingest(spark, _pages(spark, base_dir), schedule_path, seed=t.sports_schedule)
    return read_schedule(spark, schedule_path)


def ingest_schedule(spark: SparkSession, base_dir: str, schedule_path: str | None = None) -> DataFrame:
    """Whole ingest; returns the summary of the run as one row."""
    t = Tables(spark, base_dir)
    schedule_path = schedule_path or job_folder(spark, "sports_schedule")
    counts = ingest(spark, _pages(spark, base_dir), schedule_path, seed=t.sports_schedule)
    return spark.createDataFrame([counts], "unique_events bigint, already_known bigint, new_events bigint, new_home bigint, new_away bigint")
