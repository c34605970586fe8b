"""Queries that train models on history before a cutoff and return predictions alongside actuals for later data."""

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession

from kerbside.analytics.service import LINK_KEY
from kerbside.learning import board_ranges
from kerbside.learning.arrival_error import (
    ArrivalErrorModel,
    ErrorIntervalModel,
    labelled_predictions,
)
from kerbside.learning.features import split_train_test_by_time
from kerbside.learning.link_times import LinkTimeModel, labelled_runs
from kerbside.learning.vanish_risk import VanishRiskModel, labelled_announcements
from kerbside.plans.moments import MORNING_PEAK, TRAINED_AT
from kerbside.sources.capture import prediction_log


def learn_arrival_correction(
    spark: SparkSession, capture: str, as_of: datetime = TRAINED_AT
) -> DataFrame:
    """Return each vehicle's predicted and actual delay relative to the feed's expected arrival time."""
    train_df, test_df = split_train_test_by_time(
        labelled_predictions(prediction_log(spark, capture).read()), as_of
    )
    scored_df = ArrivalErrorModel.fit(train_df).predict(test_df)
    return scored_df.select(
        "log_id", "linename", "timetostation", "error_seconds", "predicted_seconds"
    )


def learn_arrival_range(
    spark: SparkSession, capture: str, as_of: datetime = TRAINED_AT
) -> DataFrame:
    """Estimate an 80% prediction interval for the error of each arrival prediction."""
    train_df, test_df = split_train_test_by_time(
        labelled_predictions(prediction_log(spark, capture).read()), as_of
    )
    return (
        ErrorIntervalModel.fit(train_df)
        .predict(test_df)
        .select("log_id", "error_seconds", "low_seconds", "high_seconds")
    )


def learn_vanish_risk(
    spark: SparkSession, capture: str, as_of: datetime = TRAINED_AT
) -> DataFrame:
    """Predict the risk that each newly announced vehicle drops out of the feed before arriving."""
    train_df, test_df = split_train_test_by_time(
        labelled_announcements(prediction_log(spark, capture).read()), as_of
    )
    return (
        VanishRiskModel.fit(train_df)
        .predict(test_df)
        .select("visit_id", "linename", "vanished", "risk")
    )


def learn_link_times(
    spark: SparkSession, capture: str, as_of: datetime = TRAINED_AT
) -> DataFrame:
    """Return the predicted and actual travel time for each run between consecutive stations."""
    train_df, test_df = split_train_test_by_time(
        labelled_runs(prediction_log(spark, capture).read()), as_of
    )
    return (
        LinkTimeModel.fit(train_df)
        .predict(test_df)
        .select("visit_id", *LINK_KEY, "run_seconds", "predicted_seconds")
    )


def board_with_ranges(
    spark: SparkSession, capture: str, as_of: datetime = MORNING_PEAK
) -> DataFrame:
    """Build the board for all lines with likely, earliest and latest arrivals from a model trained on prior days."""
    log_df = prediction_log(spark, capture).read()
    train_df, _ = split_train_test_by_time(
        labelled_predictions(log_df), datetime.combine(as_of, time.min)
    )
    return board_ranges.board_with_ranges(
        log_df, as_of, ErrorIntervalModel.fit(train_df)
    )
