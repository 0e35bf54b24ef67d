"""Time arithmetic on TIMESTAMP columns (session zone UTC)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Snapshots before this instant are clock glitches (the 1970 epoch) or test rows.
VALID_SINCE = "2020-01-01 00:00:00"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_time(c) -> Column:
    """True when the instant is set and strictly after 2020-01-01 UTC."""
    return col(c) > F.lit(VALID_SINCE).cast("timestamp")


def floor_to(c, seconds: int) -> Column:
    """Floor an instant to a multiple of ``seconds`` since the epoch."""
    micros = F.unix_micros(col(c))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * 1_000_000)))


def floor_5min(c) -> Column:
    return floor_to(c, 300)


def add_minutes(c, minutes) -> Column:
    return col(c) + F.make_dt_interval(F.lit(0), F.lit(0), col(minutes) if not isinstance(minutes, int) else F.lit(minutes))


def seconds_between(later, earlier) -> Column:
    """(later - earlier) in seconds as a double, microsecond exact."""
    return (F.unix_micros(col(later)) - F.unix_micros(col(earlier))) / F.lit(1_000_000.0)


def minutes_ahead(target, created) -> Column:
    """Horizon label: (target - created) in minutes / 5, rounded half to even, times 5.

    Null when either side is null. A run written more than 2.5 minutes after its floored
    origin is labelled one step short; that is intended.
    """
    steps = F.bround((F.unix_micros(col(target)) - F.unix_micros(col(created))) / F.lit(300_000_000.0), 0)
    return (steps.cast("int") * F.lit(5)).cast("int")


def round_to_hour_half_even(c) -> Column:
    """Round an instant to the whole hour, halves to even (14:30 -> 14:00, 15:30 -> 16:00)."""
    hour = 3_600_000_000
    micros = F.unix_micros(col(c))
    rest = F.pmod(micros, F.lit(hour))  # integers only: this runs on every forecast row
    below = micros - rest
    odd = F.pmod(below, F.lit(2 * hour)) > 0
    up = (rest * 2 > hour) | ((rest * 2 == hour) & odd)
    return F.timestamp_micros(F.when(up, below + hour).otherwise(below))


def utc_date(c) -> Column:
    """Calendar date of an instant in UTC (the session zone is pinned to UTC)."""
    return F.to_date(col(c))


def weekday_monday0(c) -> Column:
    """Day of week with Monday = 0 and Sunday = 6."""
    return F.weekday(col(c))


def cyclic(value: Column, period: float):
    angle = value.cast("double") * F.lit(2.0 * math.pi / period)
    return F.sin(angle), F.cos(angle)


def time_encodings(c, prefix: str = "") -> list[Column]:
    """hour, minute, day_of_week, is_weekend and their sine and cosine encodings."""
    ts = col(c)
    hour = F.hour(ts).cast("int")
    minute = F.minute(ts).cast("int")
    dow = weekday_monday0(ts).cast("int")
    hs, hc = cyclic(hour, 24.0)
    ds, dc = cyclic(dow, 7.0)
    ms, mc = cyclic(minute, 60.0)
    named = [
        ("hour", hour),
        ("minute", minute),
        ("day_of_week", dow),
        ("is_weekend", (dow >= 5).cast("int")),
        ("hour_sin", hs),
        ("hour_cos", hc),
        ("dow_sin", ds),
        ("dow_cos", dc),
        ("minute_sin", ms),
        ("minute_cos", mc),
    ]
    return [e.alias(prefix + n) for n, e in named]
