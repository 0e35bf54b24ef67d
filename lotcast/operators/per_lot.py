"""Per-series linear models fitted from sufficient statistics.

Each partition folds its rows into X'X and X'y per series key with NumPy
(``mapInPandas``), Spark sums every matrix element over the partitions, and a tiny
per-key solve gives ridge coefficients. Neither a series nor its partial matrices are
ever gathered into one task, however many rows and partitions there are. Scoring is a
dot product in JVM expressions against the coefficients joined by key.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_ridge(df: DataFrame, keys: Sequence[str], features: Sequence[str], label: str, ridge: float = 1e-3) -> DataFrame:
    """Ridge regression of ``label`` on ``features`` (plus intercept) per key.

    Returns one row per key with ``coef`` (intercept first) and ``n``.
    """
    keys = list(keys)
    feats = list(features)
    d = len(feats) + 1
    rows = df.select(*[F.col(k).cast("string").alias(k) for k in keys], *[F.col(c).cast("double") for c in feats],
                     F.col(label).cast("double").alias("_y")).where(F.col("_y").isNotNull())

    def partials(it: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: dict = {}
        for pdf in it:
            if pdf.empty:
                continue
            x = np.column_stack([np.ones(len(pdf)), pdf[feats].fillna(0.0).to_numpy(dtype=float)])
            y = pdf["_y"].to_numpy(dtype=float)
            for key, idx in pdf.groupby(keys, sort=False).indices.items():
                key = key if isinstance(key, tuple) else (key,)
                xs, ys = x[idx], y[idx]
                # Columns of the sum: X'X, then X'y.
                acc[key] = acc.get(key, 0.0) + xs.T @ np.column_stack([xs, ys])
        if acc:
            yield pd.DataFrame([dict(zip(keys, k), sums=v.ravel().tolist()) for k, v in acc.items()])

    key_fields = [f"{k} string" for k in keys]
    stats = rows.mapInPandas(partials, ", ".join([*key_fields, "sums array<double>"]))
    elements = stats.select(*keys, F.posexplode("sums").alias("place", "v")).groupBy(*keys, "place").agg(F.sum("v").alias("v"))
    # d * (d + 1) elements per key, whatever the number of rows.
    summed = elements.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("place", "v")))["v"].alias("sums"))

    def solve(it: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reg = ridge * np.eye(d)
        reg[0, 0] = 0.0
        for pdf in it:
            sums = [np.asarray(s, dtype=float).reshape(d, d + 1) for s in pdf["sums"]]
            coefs = [np.linalg.lstsq(s[:, :d] + reg, s[:, d], rcond=None)[0].tolist() for s in sums]
            # The intercept's own element of X'X counts the rows.
            yield pdf[keys].assign(n=[round(s[0, 0]) for s in sums], coef=coefs)

    return summed.mapInPandas(solve, ", ".join([*key_fields, "n long", "coef array<double>"]))


def predict_linear(df: DataFrame, coefs: DataFrame, keys: Sequence[str], features: Sequence[str], out: str = "prediction") -> DataFrame:
    """Dot product of each row's features (intercept first) with its key's coefficients."""
    x = F.array(F.lit(1.0), *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in features])
    joined = df.join(coefs.select(*keys, "coef"), list(keys), "left")
    dot = F.aggregate(F.zip_with(x, F.col("coef"), lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v)
    return joined.withColumn(out, dot).drop("coef")
