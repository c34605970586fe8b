"""Queries for network topology and journeys from the main interchange."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from kerbside.analytics import network, routes, service, visits
from kerbside.plans.moments import NOON
from kerbside.sources.capture import prediction_log


def network_components(spark: SparkSession, capture: str) -> DataFrame:
    """Find the connected components of the station graph."""
    return network.find_connected_components(prediction_log(spark, capture).read())


def fastest_journeys(spark: SparkSession, capture: str) -> DataFrame:
    """Compute the shortest typical in-vehicle travel time from the main interchange to each station."""
    log_df = prediction_log(spark, capture).read()
    return network.fastest_journeys(log_df, network.find_main_interchange(log_df))


def fewest_rides(spark: SparkSession, capture: str) -> DataFrame:
    """Compute the minimum number of lines needed to reach each station from the main interchange."""
    log_df = prediction_log(spark, capture).read()
    return network.compute_min_rides(log_df, network.find_main_interchange(log_df))


def earliest_arrivals(
    spark: SparkSession, capture: str, as_of: datetime = NOON
) -> DataFrame:
    """Compute the earliest arrival at each station when departing from the main interchange at ``as_of``."""
    log_df = prediction_log(spark, capture).read()
    return network.compute_earliest_arrivals(
        service.runs(visits.arrivals(log_df)),
        network.find_main_interchange(log_df),
        as_of,
    )


def route_stop_order(spark: SparkSession, capture: str) -> DataFrame:
    """Infer the stop sequence for each line and destination from the predictions."""
    return routes.route_stop_order(prediction_log(spark, capture).read())
