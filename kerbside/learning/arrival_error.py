"""Predict the arrival error (actual minus expected arrival) as a point estimate and a prediction interval.

Errors grow with the forecast horizon, so the target is normalized to seconds of error per minute of horizon. In
addition to the line, the model uses the recent drift rate of predictions, which generalizes to unseen traffic.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from kerbside.analytics.visits import (
    VISIT_GAP_SECONDS,
    build_visit_slots,
    with_visit_bounds,
)
from kerbside.functions.clock import exact_seconds, seconds, seconds_between
from kerbside.learning.effects import EffectsModel, robust_mean
from kerbside.learning.features import bucketize, is_timetabled
from kerbside.operators.quantiles import group_distributions, quantile
from kerbside.session import checkpoint_dataframe, prepare_lookup

# Slip is the drift rate (seconds of added delay per elapsed second), bucketed in steps of 1/20.
SLIP_BANDS = 20

# Minimum time a visit must be tracked before its own drift rate is meaningful.
MIN_FOLLOWED_SECONDS = 45

# Cap on the forecast horizon; errors stop growing beyond it.
MAX_MINUTES = 30

# Interval width is proportional to this floor plus the absolute predicted error.
SPREAD_FLOOR_SECONDS = 10


def build_prediction_features(
    log: DataFrame, only: DataFrame | None = None
) -> DataFrame:
    """Build point-in-time features for every prediction with a horizon of at least one minute.

    Features use only rows fetched at or before the prediction. ``only`` restricts the output to a subset of the log.
    The label ``error_seconds`` becomes available at ``settled_at`` and is null unless the vehicle reached the station.
    """
    slots = checkpoint_dataframe(build_visit_slots(log))
    predictions = with_visit_bounds(
        (log if only is None else only).where(col("timetostation") >= 1), slots
    )
    tracked_seconds = seconds_between("opening.timestamp_fetch", "timestamp_fetch")
    visit_drift_rate = seconds_between("opening.expectedarrival", "expectedarrival") / (
        tracked_seconds + 60
    )
    return predictions.join(
        prepare_lookup(_recent_line_slip(slots)), ["linename", "slot"], "left"
    ).select(
        "log_id",
        "linename",
        "timetostation",
        is_timetabled().alias("timetabled"),
        bucketize(col("timetostation"), 1, 12).alias("minutes"),
        bucketize(
            when(
                tracked_seconds >= MIN_FOLLOWED_SECONDS, visit_drift_rate * SLIP_BANDS
            ),
            -4,
            8,
        ).alias("own_slip"),
        bucketize(tracked_seconds / 120, 0, 2).alias("followed_for"),
        "line_slip",
        "error_seconds",
        col("closing.timestamp_fetch").alias("settled_at"),
    )


def labelled_predictions(log: DataFrame) -> DataFrame:
    """Return the prediction feature rows that have a non-null label."""
    return build_prediction_features(log).dropna(subset=["error_seconds"])


def _recent_line_slip(slots: DataFrame) -> DataFrame:
    """For each line and slot, compute the line's bucketed drift rate over the previous slot."""
    elapsed = exact_seconds("first.timestamp_fetch", "last.timestamp_fetch")
    clipped_drift = greatest(
        least(exact_seconds("first.expectedarrival", "last.expectedarrival"), elapsed),
        -elapsed,
    )
    drift_rate = F.sum(clipped_drift) / (F.sum(elapsed) + VISIT_GAP_SECONDS)
    next_slot = (col("slot") + seconds(VISIT_GAP_SECONDS)).alias("slot")
    return slots.groupBy("linename", next_slot).agg(
        bucketize(drift_rate * SLIP_BANDS, -2, 6).alias("line_slip")
    )


def _capped_horizon_minutes() -> Column:
    return least("timetostation", lit(MAX_MINUTES)) + 1


class ArrivalErrorModel(EffectsModel):
    """Estimates the expected error of an arrival prediction. Trained on :func:`labelled_predictions`."""

    PRIOR = 0.0
    FACTORS = (
        ("timetabled", "minutes"),
        ("timetabled", "own_slip", "followed_for"),
        ("timetabled", "line_slip"),
        ("timetabled", "linename"),
    )

    @staticmethod
    def effect(score: Column) -> Column:
        return robust_mean(
            col("error_seconds") / _capped_horizon_minutes() - score,
            limit=30,
            prior_rows=200,
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_seconds`` to :func:`build_prediction_features` output; 0 if the training set was empty."""
        return (
            self.score(df)
            .withColumn("predicted_seconds", col("score") * _capped_horizon_minutes())
            .drop("score")
        )


def _error_scale() -> Column:
    return SPREAD_FLOOR_SECONDS + F.abs("predicted_seconds")


@dataclass(frozen=True)
class ErrorIntervalModel:
    """Estimates the 10th and 90th percentiles of the arrival error. Larger corrections get wider intervals."""

    correction: ArrivalErrorModel
    margins: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame) -> Self:
        """Fit the model on the output of :func:`labelled_predictions`."""
        correction = ArrivalErrorModel.fit(train_df)
        scaled_residual = F.round(
            (col("error_seconds") - col("predicted_seconds")) / _error_scale(), 2
        )
        distributions = group_distributions(
            correction.predict(train_df).withColumn("miss", scaled_residual),
            ["timetabled"],
            "miss",
        )
        margins = distributions.agg(
            quantile("miss", 10).alias("low"), quantile("miss", 90).alias("high")
        )
        return cls(correction, prepare_lookup(margins))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load a model written by :meth:`save`."""
        return cls(
            ArrivalErrorModel.load(spark, model_dir),
            prepare_lookup(spark.read.parquet(f"{model_dir}/margins")),
        )

    def save(self, model_dir: str) -> None:
        """Save the correction model and margins to ``model_dir``, which must not already contain a model."""
        self.correction.save(model_dir)
        self.margins.write.parquet(f"{model_dir}/margins")

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_seconds``, ``low_seconds`` and ``high_seconds``."""
        bounds = {
            f"{side}_seconds": col("predicted_seconds")
            + coalesce(side, lit(0.0)) * _error_scale()
            for side in ("low", "high")
        }
        with_margins = self.correction.predict(df).join(
            self.margins, "timetabled", "left"
        )
        return with_margins.withColumns(bounds).drop("low", "high")
