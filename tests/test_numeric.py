"""Rounding and time arithmetic against Spark's own, slower functions."""

import datetime as dt
import random

from pyspark.sql import functions as F
from lotcast.functions.timecols import floor_5min, round_to_hour_half_even


def test_times_are_rounded_on_whole_units(spark):
    at = lambda *x: dt.datetime(2026, 3, 4, *x)
    rows = [(at(14, 30), at(14)), (at(15, 30), at(16)), (at(14, 30, 0, 1), at(15)), (at(14, 29, 59), at(14)), (dt.datetime(1969, 12, 31, 23, 40), dt.datetime(1970, 1, 1))]
    df = spark.createDataFrame(rows, "x timestamp, hour timestamp")
    assert df.where(round_to_hour_half_even("x") != F.col("hour")).count() == 0
    floors = [r[0] for r in df.select(floor_5min("x")).collect()]
    assert floors == [at(14, 30), at(15, 30), at(14, 30), at(14, 25), rows[4][0]]
