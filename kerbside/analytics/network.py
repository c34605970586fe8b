"""Connectivity and shortest-path analysis of the station graph inferred from predictions."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_distinct,
    desc,
    floor,
    inline,
    lit,
    struct,
)

from kerbside.analytics.visits import filter_valid_sightings
from kerbside.functions.clock import (
    epoch_micros,
    exact_seconds,
    from_epoch_micros,
    time_literal,
)
from kerbside.operators.graph import connected_components, shortest_paths
from kerbside.operators.ordered import OrderedGroups, previous
from kerbside.operators.quantiles import group_distributions, quantile
from kerbside.operators.salting import SkewSafeLookup
from kerbside.session import checkpoint_dataframe

# Grouping key and sort order of a route fragment: one vehicle's predictions in a single response.
FRAGMENT_KEY = ("timestamp_fetch", "linename", "vehicleid")
STOP_ORDER = ("expectedarrival", "stationname", "log_id")


def extract_station_links(log: DataFrame) -> DataFrame:
    """Return each consecutive ``source``/``target`` pair in a route fragment, with travel time in whole ``seconds``.

    Duplicate rows sort next to each other and produce no link, so the input needs no deduplication.
    """
    fragments = OrderedGroups.of(filter_valid_sightings(log), FRAGMENT_KEY, STOP_ORDER)
    stops = fragments.scan(before=previous("stationname", "expectedarrival")).rows
    return stops.where(col("before.stationname") != col("stationname")).select(
        "linename",
        col("before.stationname").alias("source"),
        col("stationname").alias("target"),
        floor(exact_seconds("before.expectedarrival", "expectedarrival"))
        .cast("long")
        .alias("seconds"),
    )


def get_served_stations(log: DataFrame) -> DataFrame:
    """Return the distinct non-null (line, station) pairs."""
    return log.select("linename", "stationname").dropna().distinct()


def find_main_interchange(log: DataFrame) -> str | None:
    """Return the station served by the most lines, breaking ties by code point, or None if there are no stations."""
    line_counts = (
        log.dropna(subset=["stationname"])
        .groupBy("stationname")
        .agg(count_distinct("linename").alias("lines"))
    )
    top_station = line_counts.orderBy(desc("lines"), "stationname").first()
    return top_station.stationname if top_station else None


def find_connected_components(log: DataFrame) -> DataFrame:
    """Label each station with its connected component's name (the minimum station name) and size."""
    stations = (
        filter_valid_sightings(log).select(col("stationname").alias("node")).distinct()
    )
    members = checkpoint_dataframe(
        connected_components(
            stations, extract_station_links(log).select("source", "target").distinct()
        )
    )
    components = members.groupBy("component").agg(
        F.min("node").alias("name"), count("*").alias("component_size")
    )
    return (
        SkewSafeLookup.of(components, "component")
        .join(members)
        .select(
            col("node").alias("stationname"),
            col("name").alias("component"),
            "component_size",
        )
    )


def fastest_journeys(log: DataFrame, origin: str | None) -> DataFrame:
    """Compute the shortest travel time from ``origin`` to each reachable station, using median link times."""
    links = group_distributions(
        extract_station_links(log), ["source", "target"], "seconds"
    ).agg(quantile("seconds", 50).alias("cost"))
    distances = shortest_paths(
        links, _create_start_node(log.sparkSession, origin, lit(0))
    )
    return _format_origin_result(
        distances, origin, col("label").alias("journey_seconds")
    )


def compute_min_rides(log: DataFrame, origin: str | None) -> DataFrame:
    """Compute the minimum number of rides from ``origin`` to each served station, or null if unreachable.

    Uses a bipartite station-line graph in which boarding costs one ride, avoiding a self-join of each line's stations.
    """
    line_stations = checkpoint_dataframe(get_served_stations(log))
    station_node = concat(lit("station "), "stationname")
    line_node = concat(lit("line "), "linename")
    board_edge = struct(
        station_node.alias("source"), line_node.alias("target"), lit(1).alias("cost")
    )
    alight_edge = struct(
        line_node.alias("source"), station_node.alias("target"), lit(0).alias("cost")
    )
    start = _create_start_node(
        log.sparkSession, None if origin is None else f"station {origin}", lit(0)
    )
    distances = shortest_paths(
        line_stations.select(inline(array(board_edge, alight_edge))), start
    )
    stations = (
        line_stations.select("stationname")
        .distinct()
        .join(distances, station_node == col("node"), "left")
    )
    rides = col("label").cast("int").alias("rides")
    return _format_origin_result(
        stations.withColumn("node", col("stationname")), origin, rides
    )


def compute_earliest_arrivals(
    runs: DataFrame, origin: str | None, start_time: datetime
) -> DataFrame:
    """Compute the earliest arrival at each station via ``runs``, leaving ``origin`` at or after ``start_time``."""
    edges = runs.where(col("departure") >= time_literal(start_time)).select(
        col("from_station").alias("source"),
        col("to_station").alias("target"),
        epoch_micros("departure").alias("departs"),
        (epoch_micros("arrival") - epoch_micros("departure")).alias("cost"),
    )
    start = _create_start_node(
        runs.sparkSession, origin, epoch_micros(time_literal(start_time))
    )
    arrival_times = shortest_paths(edges, start)
    return _format_origin_result(
        arrival_times, origin, from_epoch_micros(col("label")).alias("earliest_arrival")
    )


def _create_start_node(
    spark: SparkSession, node: str | None, label: Column
) -> DataFrame:
    start = struct(lit(node).cast("string").alias("node"), label.alias("label"))
    return spark.tvf.inline(array(start)).dropna()


def _format_origin_result(
    nodes: DataFrame, origin: str | None, metric: Column
) -> DataFrame:
    return nodes.select(
        col("node").alias("stationname"),
        lit(origin).cast("string").alias("origin"),
        metric,
    )
