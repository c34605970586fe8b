"""Tests for reconstructing routes from partial stop sequences."""

from collections import defaultdict

from pyspark.sql.functions import col

from kerbside.analytics.routes import route_stop_order
from kerbside.analytics.service import vehicle_trips
from kerbside.analytics.visits import arrivals
from kerbside.functions.clock import time_literal
from kerbside.plans.moments import TRAINED_AT
from kerbside.sources.capture import prediction_log
from tests.rows import at, history, make_prediction


def make_route_fragments(
    stations: str, destination: str, vehicles: int = 1
) -> list[dict]:
    """Build predictions for vehicles travelling along ``stations`` (one letter each), up to three stops per fetch."""
    return [
        make_prediction(
            vehicleid=f"{stations} {vehicle}",
            stationname=stations[stop],
            destinationname=destination,
            timestamp_fetch=at(60 * current_stop),
            expectedarrival=at(60 * stop),
        )
        for vehicle in range(vehicles)
        for current_stop in range(len(stations))
        for stop in range(current_stop, min(current_stop + 3, len(stations)))
    ]


def group_stops_by_segment(log_df) -> dict[tuple, list[str]]:
    segments = defaultdict(list)
    for row in route_stop_order(log_df).orderBy("stop_order").collect():
        stops = segments[row.linename, row.destinationname, row.segment]
        stops.append(row.stationname)
        assert row.stop_order == len(stops)
    return segments


def test_route_inference_handles_duplicates_outliers_repeated_stops_gaps_and_cycles(
    spark,
):
    rows = [
        *make_route_fragments("ABCDEF", "out", vehicles=12) * 2,
        *make_route_fragments("ABxDF", "out"),
        *make_route_fragments("FEDCBA", "back"),
        *make_route_fragments("ABCDBE", "twice past B"),
        *make_route_fragments("ABCD", "with a gap", vehicles=2),
        *make_route_fragments("XYZ", "with a gap"),
        *make_route_fragments("BCABCAB", "ring"),
        make_prediction(stationname=None),
        make_prediction(destinationname=None),
    ]
    routes = {
        key[1:]: "".join(stops)
        for key, stops in group_stops_by_segment(history(spark, rows)).items()
    }
    assert routes.pop(("ring", 1)) in {"ABCA", "BCAB", "CABC"}
    assert routes == {
        ("out", 1): "ABCDEF",
        ("back", 1): "FEDCBA",
        ("twice past B", 1): "ABCDBE",
        ("with a gap", 1): "ABCD",
        ("with a gap", 2): "XYZ",
    }


def test_route_inference_handles_long_routes_and_hub_stations(spark):
    long_route = "".join(map(chr, range(0x4E00, 0x4E00 + 300)))
    hub_routes = {
        f"spoke {i}": f"{long_route[i]}H{long_route[-i]}" for i in range(1, 100)
    }
    rows = [
        row
        for name, stations in {"far": long_route, **hub_routes}.items()
        for row in make_route_fragments(stations, name)
    ]
    routes = {
        key[1]: "".join(stops)
        for key, stops in group_stops_by_segment(history(spark, rows)).items()
    }
    assert routes == {"far": long_route, **hub_routes}


def test_inferred_routes_predict_next_stop_of_held_out_trips(spark, large_capture):
    log_df = prediction_log(spark, large_capture).read()
    is_training = col("arrived_at") < time_literal(TRAINED_AT)
    next_stops = defaultdict(set)
    for (line, destination, _), stops in group_stops_by_segment(
        log_df.where(is_training)
    ).items():
        for stop, next_stop in zip(stops, stops[1:], strict=False):
            next_stops[line, destination, stop].add(next_stop)
    hits = [
        next_stop in next_stops[trip.linename, trip.destinationname, stop]
        for trip in vehicle_trips(arrivals(log_df.where(~is_training))).collect()
        for stop, next_stop in zip(trip.stations, trip.stations[1:], strict=False)
        if (trip.linename, trip.destinationname, stop) in next_stops
    ]
    print(f"{sum(hits)} of {len(hits)} next stops")
    assert len(hits) > 1000 and sum(hits) > 0.9 * len(hits)
