"""Predict the probability that a newly announced vehicle drops out of the feed before it arrives."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, least, length, lit, lower, trim, upper, when

from kerbside.analytics.visits import build_visit_slots, aggregate_visits, with_vanished
from kerbside.learning.effects import EffectsModel, log_rate_ratio
from kerbside.learning.features import bucketize, is_timetabled
from kerbside.model import TEXT_FIELDS

DEFAULT_RISK = 0.5


def add_announcement_features(df: DataFrame) -> DataFrame:
    """Add features to announcements (the first prediction of a visit), using only each row's own columns."""
    return df.withColumns(
        {
            "timetabled": is_timetabled(),
            "vehicle_style": _classify_name_style("vehicleid"),
            "station_style": _classify_name_style("stationname"),
            "minutes": bucketize(col("timetostation"), 0, 14),
        }
    )


def _classify_name_style(column: str) -> Column:
    """Classify a name's formatting. Unusual formatting is typically a feed error that the next poll doesn't repeat."""
    name = col(column)
    max_length = next(
        field.max_length for field in TEXT_FIELDS if field.column == column
    )
    return (
        when(length(name) >= max_length, "long")
        .when((name != trim(name)) | name.contains("  "), "spaced")
        .when(name == upper(name), "upper")
        .when(name == lower(name), "lower")
        .otherwise("mixed")
    )


def labelled_announcements(log: DataFrame) -> DataFrame:
    """Return the first row of each reached or ``vanished`` visit, with features and its label as of ``settled_at``."""
    closed_visits = with_vanished(aggregate_visits(build_visit_slots(log)), log).where(
        col("reached") | col("vanished")
    )
    labels = closed_visits.select(
        "visit_id", "vanished", col("last_fetch").alias("settled_at")
    )
    return add_announcement_features(
        log.withColumnRenamed("log_id", "visit_id").join(labels, "visit_id")
    )


class VanishRiskModel(EffectsModel):
    """Multiplicative model of the probability that a visit vanishes, trained on :func:`labelled_announcements`."""

    PRIOR = math.log(DEFAULT_RISK)
    FACTORS = (
        ("timetabled",),
        ("timetabled", "vehicle_style", "station_style"),
        ("timetabled", "minutes"),
    )

    @staticmethod
    def effect(score: Column) -> Column:
        return log_rate_ratio(col("vanished"), score, prior_events=5)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``risk``, a probability in [0, 1], to the output of :func:`add_announcement_features`."""
        return (
            self.score(df)
            .withColumn("risk", least(exp("score"), lit(1.0)))
            .drop("score")
        )
