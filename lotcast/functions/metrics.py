"""Accuracy aggregates over matched forecast/observation pairs.

With e = prediction - actual: n, mae = mean |e|, rmse = sqrt(mean e^2),
r2 = 1 - sum e^2 / sum (actual - mean actual)^2 (NULL when the divisor is 0) and the
share of pairs whose actual lies inside the band (a NULL bound counts as outside).
All are algebraic aggregates, so Spark computes them with a partial aggregate before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def error() -> Column:
    return F.col("prediction") - F.col("actual")


def in_band() -> Column:
    inside = (F.col("confidence_low") <= F.col("actual")) & (F.col("actual") <= F.col("confidence_high"))
    return F.when(inside, 1.0).otherwise(0.0)


def r2_expr() -> Column:
    sse = F.sum(error() * error())
    sst = F.var_pop("actual") * F.count(F.lit(1))
    return F.when(sst > 0, F.lit(1.0) - sse / sst)


def accuracy_aggs(band: bool = True, band_name: str = "within_band_pct", r2: bool = True) -> list[Column]:
    e = error()
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
    ]
    if r2:
        aggs.append(r2_expr().alias("r2"))
    if band:
        aggs.append((F.avg(in_band()) * 100.0).alias(band_name))
    return aggs
