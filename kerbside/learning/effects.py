"""Additive models that score a row by summing one learned effect per factor.

The intercept is fitted first. Each factor is then fitted in sequence to the remaining residuals with a single
grouped aggregation. Effects are shrunk toward zero, so rare levels contribute little and unseen levels
nothing. Effects are stored in DataFrames, so factor cardinality is not limited.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass
from typing import ClassVar, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    isnull,
    least,
    lit,
    log,
    xxhash64,
)

from kerbside.operators.salting import SkewSafeLookup
from kerbside.sources.files import Folder

# The columns whose combined values define a factor level.
Factor = tuple[str, ...]

EFFECTS_SCHEMA = "level bigint, effect double"
_BASE_FILE = "base.txt"

# Round effects so that scores do not depend on the floating-point summation order across tasks.
EFFECT_DIGITS = 6


def robust_mean(residual: Column, limit: float, prior_rows: float) -> Column:
    """Average the residuals, clipping outliers to +/- ``limit`` and smoothing with ``prior_rows`` extra zeros."""
    return F.sum(greatest(least(residual, lit(limit)), lit(-limit))) / (
        count("*") + prior_rows
    )


def log_rate_ratio(
    is_event: Column, log_probability: Column, prior_events: float
) -> Column:
    """Return the log ratio of observed to expected events, smoothed by adding ``prior_events`` to both."""
    return log(
        (count_if(is_event) + prior_events)
        / (F.sum(exp(log_probability)) + prior_events)
    )


@dataclass(frozen=True)
class EffectsModel(ABC):
    """Additive model with an intercept ``base`` (``PRIOR`` without training data) and one effects table per factor."""

    PRIOR: ClassVar[float]
    FACTORS: ClassVar[tuple[Factor, ...]]

    base: float
    effects: Mapping[Factor, SkewSafeLookup]

    @staticmethod
    @abstractmethod
    def effect(score: Column) -> Column:
        """Return an aggregate that estimates a level's effect from its training rows and their current ``score``."""

    @abstractmethod
    def predict(self, df: DataFrame) -> DataFrame:
        """Add the model's prediction to ``df``, which must contain the factor columns."""

    @classmethod
    def fit(cls, train_df: DataFrame) -> Self:
        """Fit the model on ``train_df``, which should be checkpointed because it is scanned once per factor."""
        global_effect, level_effect = (
            F.round(cls.effect(score), EFFECT_DIGITS)
            for score in (lit(cls.PRIOR), col("score"))
        )
        model = cls(cls.PRIOR + (train_df.agg(global_effect).first()[0] or 0.0), {})
        for factor in cls.FACTORS:
            effects = (
                model.score(train_df)
                .groupBy(_hash_factor_level(factor).alias("level"))
                .agg(level_effect.alias("effect"))
            )
            model = cls(
                model.base,
                {**model.effects, factor: SkewSafeLookup.of(effects, "level")},
            )
        return model

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load a model written by :meth:`save`."""
        base = float(Folder(spark, model_dir).read_text(_BASE_FILE))
        reader = spark.read.schema(EFFECTS_SCHEMA)
        return cls(
            base,
            {
                factor: SkewSafeLookup.of(
                    reader.parquet(_factor_path(model_dir, factor)), "level"
                )
                for factor in cls.FACTORS
            },
        )

    def save(self, model_dir: str) -> None:
        """Write one Parquet table per factor, then the intercept. ``model_dir`` must not already contain a model."""
        for factor, effects in self.effects.items():
            effects.table.write.parquet(_factor_path(model_dir, factor))
        Folder(SparkSession.active(), model_dir).write_once(_BASE_FILE, repr(self.base))

    def score(self, df: DataFrame) -> DataFrame:
        """Add a non-null ``score`` column."""
        scored = df.withColumn("score", lit(self.base))
        for factor, effects in self.effects.items():
            scored = (
                effects.join(scored.withColumn("level", _hash_factor_level(factor)))
                .withColumn("score", col("score") + coalesce("effect", lit(0.0)))
                .drop("level", "effect")
            )
        return scored


def _hash_factor_level(factor: Factor) -> Column:
    # xxhash64 skips nulls, so include null indicators to keep (null, 1) and (1, null) from colliding.
    return xxhash64(*factor, *map(isnull, factor))


def _factor_path(model_dir: str, factor: Factor) -> str:
    return f"{model_dir}/by-{'-'.join(factor)}"
