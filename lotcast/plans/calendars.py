"""History of the hand-kept calendars from every CSV version that a campus landed.

A backtest or a training run needs each calendar as it stood at the time. Versions are
compared record by record: a record is valid from the first version that holds it until the
next version that doesn't.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotcast.session import job_folder, use_utc
from lotcast.sources.csv_text import records
from lotcast.sources.tables import Tables


def calendar_records(files: DataFrame) -> DataFrame:
    """One row per landed file and record below its header.

    ``record`` holds the fields in alphabetical order of their column names. ``reason`` says why
    a record is broken: another number of fields than the header, or no valid date. A file
    without any record gives no row, one with a header alone gives a row without a record.
    """
    parsed = files.select("site", "name", "file_id", "landed_at", records(F.col("text")).alias("lines")).where(F.size("lines") > 0)
    head = F.element_at("lines", 1)
    rows = parsed.select("site", "name", "file_id", "landed_at", head.alias("head"), F.explode_outer(F.slice("lines", 2, F.size("lines"))).alias("fields"))
    named = F.transform(F.array_sort(F.zip_with("head", "fields", lambda a, b: F.struct(a.alias("name"), b.alias("field")))), lambda x: x["field"])
    written = F.get("fields", F.array_position("head", F.lit("date")).cast("int") - 1)
    date = F.when(written.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(written, "yyyy-MM-dd"))
    reason = F.when(F.size("fields") != F.size("head"), "number of fields").when(date.isNull(), "date")
    whole = F.col("fields").isNotNull()
    return rows.select("site", "name", "file_id", "landed_at", "fields", named.alias("record"), date.alias("date"), F.when(whole, reason).alias("reason"))


def record_history(rows: DataFrame) -> DataFrame:
    """One row per calendar, record and unbroken run of versions that hold it.

    ``first_file`` and ``valid_from`` are those of the run's first version; ``valid_to`` is when
    the version after the run landed, null if there is none. Repeats within a version count
    once. Versions follow each other by ``landed_at``, then ``file_id``.
    """
    calendar = ["site", "name"]
    ordered = Window.partitionBy(*calendar).orderBy("landed_at", "file_id")
    versions = rows.select(*calendar, "file_id", "landed_at").distinct()
    versions = versions.select("*", F.row_number().over(ordered).alias("version"), F.lead("landed_at").over(ordered).alias("next_landed"))
    held = rows.where(F.col("record").isNotNull() & F.col("reason").isNull()).select(*calendar, "file_id", "record", "date").distinct()
    held = held.join(versions, [*calendar, "file_id"])
    # Within an unbroken run, version and place among the record's versions grow together.
    place = F.row_number().over(Window.partitionBy(*calendar, "record").orderBy("version"))
    runs = held.withColumn("run", F.col("version") - place).groupBy(*calendar, "record", "date", "run")
    return runs.agg(
        F.min_by("file_id", "version").alias("first_file"), F.min_by("landed_at", "version").alias("valid_from"), F.max_by("next_landed", "version").alias("valid_to")
    ).select(*calendar, "record", "date", "first_file", "valid_from", "valid_to")


def calendar_history(spark: SparkSession, base_dir: str, quarantine: str | None = None) -> DataFrame:
    """History of all landed calendars; broken records are written to ``quarantine`` with their
    file and the reason."""
    use_utc(spark)
    rows = calendar_records(Tables(spark, base_dir).calendar_files)
    broken = rows.where(F.col("reason").isNotNull()).select("site", "name", "file_id", "fields", "reason")
    broken.write.mode("overwrite").parquet(quarantine or job_folder(spark, "calendar-quarantine"))
    return record_history(rows)
