"""Cut the lineage of intermediate tables and read the corpus tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotcast.session import job_folder, use_utc, work_root
from lotcast.sources.tables import table_path


def staged(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so that it is computed once and
    outlives lost executors."""
    work_root(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as compressed Parquet under the shared folder and read back, for
    wide tables that are read several times or by column."""
    path = job_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``df`` with its rows' places, from 0, in the given order over the whole table.

    Each task sorts and counts one range of the order; only the counts of the ranges meet in
    one place. The result is staged."""
    rows = staged(df.orderBy(*order).withColumn(name, F.monotonically_increasing_id()))
    part = F.shiftright(name, 33)  # Spark puts the task's number above 33 bits of row number
    ranges = rows.groupBy(part.alias("_range")).agg(F.count("*").alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    ranges = ranges.select("_range", F.coalesce(before, F.lit(0)).alias("_before"))
    placed = rows.withColumn("_range", part).join(F.broadcast(ranges), "_range")
    return placed.withColumn(name, F.col("_before") + F.col(name).bitwiseAND((1 << 33) - 1)).drop("_range", "_before")


def small(df: DataFrame, most: int) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``most`` rows, else as it is."""
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df


def corpus_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A corpus table such as ``documents`` or ``pages`` of a folder of tables."""
    return use_utc(spark).read.parquet(table_path(base_dir, name))


def text_of(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone, null texts empty."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
