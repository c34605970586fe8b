"""Predict the travel time between consecutive stations."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, sort_array

from kerbside.analytics.service import LINK_KEY, runs
from kerbside.analytics.visits import arrivals
from kerbside.learning.effects import EffectsModel, robust_mean
from kerbside.learning.features import local_hour

DEFAULT_RUN_SECONDS = 90


def add_run_features(df: DataFrame) -> DataFrame:
    """Add ``hour`` (the local hour of ``departure``) and ``road`` (the undirected link key) to each run."""
    return df.withColumns(
        {"hour": local_hour("departure"), "road": sort_array(array(*LINK_KEY))}
    )


def labelled_runs(log: DataFrame) -> DataFrame:
    """Return historical runs with features. The label ``run_seconds`` becomes available at ``settled_at``."""
    return add_run_features(runs(arrivals(log))).withColumn(
        "settled_at", col("arrival")
    )


class LinkTimeModel(EffectsModel):
    """Multiplicative travel time model, trained on :func:`labelled_runs`.

    The undirected road is fitted before the link, so an unseen direction falls back to the reverse direction's time.
    """

    PRIOR = math.log(DEFAULT_RUN_SECONDS)
    FACTORS = (("road",), ("hour",), LINK_KEY, ("linename",))

    @staticmethod
    def effect(score: Column) -> Column:
        return robust_mean(F.log("run_seconds") - score, limit=1.5, prior_rows=2)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_seconds``, which is always positive, to the output of :func:`add_run_features`."""
        return (
            self.score(df).withColumn("predicted_seconds", exp("score")).drop("score")
        )
