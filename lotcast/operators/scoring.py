"""Scoring: model bundles, the forecast grid, feature alignment and output finalizing.

A model is any Spark ML ``Transformer`` that reads feature columns and writes a
``prediction`` column: a fitted ``PipelineModel`` (assembler + trees) or a
``SQLTransformer`` holding an arithmetic rule; ``PredictModel`` makes one of a Python object. A bundle is three of them (point, lower,
upper) plus the configuration row that fixes lots, horizons, feature order and target
mode. Bundles persist with Spark ML's own writer, so scoring after a reload runs in
the JVM with no Python per row.
"""

from __future__ import annotations

import functools
import json
import logging
import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import takewhile

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotcast.functions.numeric import clip01, finalize

log = logging.getLogger(__name__)

TARGET_MODES = ("absolute", "residual")
OUTPUTS = {"point": "prediction", "lower": "confidence_low", "upper": "confidence_high"}


def check_mode(mode: str | None) -> str:
    """Null means absolute; anything but absolute or residual is rejected."""
    mode = mode or "absolute"
    if mode not in TARGET_MODES:
        raise ValueError(f"unknown target mode {mode!r}")
    return mode


def finalize_outputs(df: DataFrame, mode: str | None, current: str = "current_capacity",
                     raw=("raw_pred", "raw_low", "raw_high")) -> DataFrame:
    """Stored form of raw model outputs: in residual mode add the current value, then clip
    each output to [0, 1] separately and round to 4 decimals. Bands are not reordered and
    a null raw value stays null."""
    mode = check_mode(mode)
    out = df
    for src, dst in zip(raw, OUTPUTS.values()):
        x = F.col(src)
        if mode == "residual":
            x = x + F.col(current)
        out = out.withColumn(dst, finalize(x))
    return out.drop(*raw)


def rule(expression: str) -> SQLTransformer:
    """A persistable arithmetic model: ``prediction = expression`` over feature columns."""
    return SQLTransformer(statement=f"SELECT *, CAST({expression} AS DOUBLE) AS prediction FROM __THIS__")


class PredictModel:
    """Any Python object with ``predict(rows of numbers)`` as a model of a bundle.

    The object gets a two-dimensional array with the named features in order and returns one
    number per row. It travels to each executor once and scores Arrow batches of any size;
    a null feature is NaN. The caller keeps the object: saving a bundle covers Spark ML
    models only.
    """

    def __init__(self, spark: SparkSession, model, features: list[str]):
        self.features = features
        # Pickled here, so that classes of a notebook or script reach the executors too.
        self._shared = spark.sparkContext.broadcast(cloudpickle.dumps(model))

    def transform(self, df: DataFrame) -> DataFrame:
        shared = self._shared

        def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
            model = cloudpickle.loads(shared.value)
            for rows in batches:
                values = np.asarray(model.predict(rows.to_numpy(float)), float).reshape(-1) if len(rows) else np.zeros(0)
                if len(values) != len(rows):
                    raise ValueError(f"the model returned {len(values)} values for {len(rows)} rows")
                yield pd.Series(values)

        inputs = F.struct(*[F.col(name).cast("double").alias(f"f{i}") for i, name in enumerate(self.features)])
        return df.withColumn("prediction", F.pandas_udf(predict, "double")(inputs))


@dataclass
class Bundle:
    """Point, lower and upper models with their configuration."""

    tier: str
    point: Transformer | PredictModel
    lower: Transformer | PredictModel
    upper: Transformer | PredictModel
    config: dict = field(default_factory=dict)

    @property
    def mode(self) -> str:
        return check_mode(self.config.get("target_mode"))

    def raw(self, features: DataFrame) -> DataFrame:
        """Apply the three models; raw_pred, raw_low, raw_high are added. First stages that all
        three share, such as the trees that bands are built on, run once."""
        models = [list(m.stages) if isinstance(m, PipelineModel) else [m] for m in (self.point, self.lower, self.upper)]
        shared = [s[0] for s in takewhile(lambda s: len({getattr(x, "uid", id(x)) for x in s}) == 1, zip(*models))]
        out = functools.reduce(lambda df, stage: stage.transform(df), shared, features)
        begun = bool(shared) and "prediction" in out.columns
        if begun:
            out = out.withColumnRenamed("prediction", "_begun")
        names = ["raw_pred", "raw_low", "raw_high"]
        for stages, name in zip(models, names):
            cols = out.columns
            start = out.withColumn("prediction", F.col("_begun")) if begun else out
            scored = functools.reduce(lambda df, stage: stage.transform(df), stages[len(shared) :], start)
            out = scored.select(*cols, F.col("prediction").cast("double").alias(name))
        return out.select(*features.columns, *names)

    def score(self, features: DataFrame) -> DataFrame:
        return finalize_outputs(self.raw(features), self.mode)

    def save(self, spark: SparkSession, path: str) -> None:
        for part in ("point", "lower", "upper"):
            model = getattr(self, part)
            if not isinstance(model, PipelineModel):
                model = PipelineModel(stages=[model])
            model.write().overwrite().save(os.path.join(path, part))
        conf = dict(self.config, model_tier=self.tier)
        spark.createDataFrame([(json.dumps(conf, default=str),)], "config string").coalesce(1).write.mode(
            "overwrite"
        ).text(os.path.join(path, "config"))

    @staticmethod
    def load(spark: SparkSession, path: str) -> "Bundle":
        conf = json.loads(spark.read.text(os.path.join(path, "config")).first()[0])
        check_mode(conf.get("target_mode"))
        parts = {p: PipelineModel.load(os.path.join(path, p)) for p in ("point", "lower", "upper")}
        return Bundle(conf["model_tier"], parts["point"], parts["lower"], parts["upper"], conf)


def bundle_config(bundles: DataFrame, tier: str) -> dict:
    """The configuration row of one tier (a single small row of a config table)."""
    rows = bundles.where(F.col("model_tier") == tier).limit(1).collect()
    if not rows:
        raise LookupError(f"no model bundle for tier {tier!r}")
    r = rows[0].asDict()
    return {k: (v.isoformat() if hasattr(v, "isoformat") else v) for k, v in r.items()}


def load_bundles(spark: SparkSession, root: str, required=(), optional=()) -> dict[str, Bundle]:
    """Load stored bundles by tier; a required one that can't be loaded fails, an optional
    one is logged and skipped."""
    out = {}
    for tier in [*required, *optional]:
        path = os.path.join(root, tier)
        try:
            out[tier] = Bundle.load(spark, path)
        except Exception as exc:
            if tier in required:
                raise
            log.warning("optional bundle %s skipped: %s", tier, exc)
    return out


def align(df: DataFrame, features: list[str], lots: list[str], lot_col: str = "lot") -> DataFrame:
    """``features``: one double per configured name in order; a name the table lacks is
    0.0; ``deck_id`` is the lot's 0-based position in ``lots`` (null if not listed).
    ``deck_index`` repeats that position."""
    pos = F.array_position(F.array(*[F.lit(x) for x in lots]), F.col(lot_col)) - 1
    deck = F.when(pos >= 0, pos).cast("int")
    cols = set(df.columns)
    items = []
    for name in features:
        if name == "deck_id":
            items.append(deck.cast("double"))
        elif name in cols:
            items.append(F.col(name).cast("double"))
        else:
            items.append(F.lit(0.0))
    return df.withColumn("deck_index", deck).withColumn("features", F.array(*items))


def ensemble_band(members: Column) -> tuple[Column, Column, Column]:
    """(prediction, low, high) from member predictions: mean and population sd;
    low = max(0, mean - 2 sd), high = min(1, mean + 2 sd), prediction = clip(mean)."""
    n = F.size(members)
    mean = F.aggregate(members, F.lit(0.0), lambda a, x: a + x) / n
    var = F.aggregate(members, F.lit(0.0), lambda a, x: a + (x - mean) * (x - mean)) / n
    sd = F.sqrt(var)
    return clip01(mean), F.greatest(F.lit(0.0), mean - 2 * sd), F.least(F.lit(1.0), mean + 2 * sd)


def recursive_steps(rows: DataFrame, lags: str, steps: list[tuple[int, "callable"]]) -> DataFrame:
    """Chain multi-step forecasts: each step's clipped model value is pushed onto the
    front of the lag list ``lags`` feeding the next step. Returns one row per row and step:
    the columns of ``rows`` without ``lags``, then step_minutes and prediction.

    Every step is a projection of its own, so a step reads the value of the one before
    instead of repeating its expression."""
    keep = [c for c in rows.columns if c != lags]
    for step, model in steps:
        rows = rows.withColumn(f"_step_{step}", clip01(model(F.col(lags))))
        rows = rows.withColumn(lags, F.concat(F.array(f"_step_{step}"), F.col(lags)))
    outs = [F.struct(F.lit(step).alias("step_minutes"), F.col(f"_step_{step}").alias("prediction")) for step, _ in steps]
    return rows.select(*keep, F.inline(F.array(*outs)))


def mean_of_first(n: int):
    """Stand-in 30-minute model: mean of the first min(n, length) lag values."""

    def model(lags: Column) -> Column:
        head = F.slice(lags, 1, n)
        return F.aggregate(head, F.lit(0.0), lambda a, x: a + x) / F.size(head)

    return model


def damped_first(scale: float, offset: float):
    """Stand-in 60-minute model: scale x first lag + offset."""

    def model(lags: Column) -> Column:
        return F.lit(scale) * F.element_at(lags, 1) + F.lit(offset)

    return model
