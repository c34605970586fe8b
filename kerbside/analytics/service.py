"""Passenger-facing service metrics: headways, travel times, trips and transfers.

All metrics are derived from the arrivals inferred by :func:`kerbside.analytics.visits.arrivals`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    greatest,
    hour,
    inline,
    least,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)

from kerbside.functions.clock import seconds, seconds_between, to_local
from kerbside.operators.ordered import OrderedGroups, first_after, last_before, previous
from kerbside.operators.quantiles import group_distributions, quantile
from kerbside.operators.salting import SkewSafeLookup
from kerbside.session import checkpoint_dataframe

# Maximum gap between arrivals per station and per vehicle, respectively. Longer gaps are treated as polling breaks.
MAX_HEADWAY_SECONDS = 1800
MAX_RUN_SECONDS = 600

# Two vehicles are bunched if they arrive within this many seconds of each other at this many stations or more.
BUNCHED_SECONDS = 120
BUNCHED_STATIONS = 3

# Inclusive bounds on the wait for a valid transfer to another line.
MIN_TRANSFER_SECONDS = 60
MAX_TRANSFER_SECONDS = 1800

ARRIVAL_ORDER = ("arrival", "visit_id")
VEHICLE_KEY = ("linename", "vehicleid")
LINK_KEY = ("from_station", "to_station")


def _with_previous_arrival(
    arrivals: DataFrame, keys: Sequence[str], max_gap_seconds: int
) -> DataFrame:
    """Add the prior arrival per ``keys`` as the struct ``previous``, keeping rows within ``max_gap_seconds`` of it."""
    ordered = OrderedGroups.of(arrivals, keys, ARRIVAL_ORDER, save=True)
    with_previous = ordered.scan(
        previous=previous("arrival", "vehicleid", "stationname")
    ).rows
    return with_previous.where(
        col("arrival") <= col("previous.arrival") + seconds(max_gap_seconds)
    )


def headways(arrivals: DataFrame) -> DataFrame:
    """Compute the time between consecutive arrivals with the same line, station and destination."""
    stop_key = ("linename", "stationname", "destinationname")
    return _with_previous_arrival(
        arrivals.dropna(subset=stop_key), stop_key, MAX_HEADWAY_SECONDS
    ).select(
        "visit_id",
        *stop_key,
        "vehicleid",
        col("previous.vehicleid").alias("previous_vehicleid"),
        "arrival",
        seconds_between("previous.arrival", "arrival").alias("headway_seconds"),
    )


def mean_wait() -> Column:
    """Return an aggregate expression over headways for the mean wait of a passenger arriving at a random time.

    Longer headways affect more passengers, so irregular service raises the wait above half the mean headway.
    """
    headway = col("headway_seconds")
    return try_divide(F.sum(headway * headway), 2 * F.sum(headway))


def compute_waiting_times(headways: DataFrame) -> DataFrame:
    """Compute headway statistics and the mean wait per line and local hour."""
    headway = col("headway_seconds")
    return headways.groupBy(
        "linename", hour(to_local("arrival")).alias("local_hour")
    ).agg(
        count("*").alias("gaps"),
        avg(headway).alias("mean_headway"),
        F.max(headway).alias("max_headway"),
        mean_wait().alias("mean_wait"),
    )


def find_bunched_vehicles(headways: DataFrame) -> DataFrame:
    """Find unordered pairs of vehicles that were bunched at several stations on the same local day."""
    vehicle = col("vehicleid")
    previous_vehicle = col("previous_vehicleid")
    return (
        headways.where(
            (col("headway_seconds") <= BUNCHED_SECONDS) & (vehicle != previous_vehicle)
        )
        .groupBy(
            "linename",
            to_local("arrival").cast("date").alias("service_date"),
            least(vehicle, previous_vehicle).alias("vehicle_a"),
            greatest(vehicle, previous_vehicle).alias("vehicle_b"),
        )
        .agg(
            count_distinct("stationname").alias("stations"),
            F.min("arrival").alias("first_arrival"),
            F.max("arrival").alias("last_arrival"),
            F.min("headway_seconds").alias("min_headway"),
        )
        .where(col("stations") >= BUNCHED_STATIONS)
    )


def runs(arrivals: DataFrame) -> DataFrame:
    """Return one row per vehicle run between consecutive stations, keyed by the visit that ends it."""
    candidate_runs = _with_previous_arrival(
        arrivals.drop("destinationname"), VEHICLE_KEY, MAX_RUN_SECONDS
    ).select(
        "visit_id",
        *VEHICLE_KEY,
        col("previous.stationname").alias("from_station"),
        col("stationname").alias("to_station"),
        col("previous.arrival").alias("departure"),
        "arrival",
        seconds_between("previous.arrival", "arrival").alias("run_seconds"),
    )
    return candidate_runs.where(
        (col("from_station") != col("to_station")) & (col("departure") < col("arrival"))
    )


def link_travel_times(runs: DataFrame) -> DataFrame:
    """Compute the median and 90th percentile travel time for each link, across all lines."""
    return group_distributions(runs, LINK_KEY, "run_seconds", "linename").agg(
        F.sum("count").alias("runs"),
        count_distinct("linename").alias("line_count"),
        quantile("run_seconds", 50).alias("median_seconds"),
        quantile("run_seconds", 90).alias("p90_seconds"),
    )


def find_slow_runs(runs: DataFrame, factor: float = 2) -> DataFrame:
    """Return the runs that took more than ``factor`` times their link's median travel time."""
    runs = checkpoint_dataframe(runs.drop("departure"))
    medians = group_distributions(runs, LINK_KEY, "run_seconds").agg(
        quantile("run_seconds", 50).alias("median_seconds")
    )
    slow_runs = (
        SkewSafeLookup.of(medians, *LINK_KEY)
        .join(runs)
        .where(col("run_seconds") > factor * col("median_seconds"))
    )
    return slow_runs.select(*runs.columns, "median_seconds")


def _order_vehicle_arrivals(arrivals: DataFrame) -> tuple[OrderedGroups, Column]:
    """Return arrivals with a destination, ordered per vehicle, and a trip-start flag (time gap or new destination)."""
    is_same_trip = (col("before.destinationname") == col("destinationname")) & (
        col("arrival") <= col("before.arrival") + seconds(MAX_RUN_SECONDS)
    )
    ordered = OrderedGroups.of(
        arrivals.dropna(subset=["destinationname"]),
        VEHICLE_KEY,
        ARRIVAL_ORDER,
        save=True,
    )
    return ordered.scan(
        before=previous("destinationname", "arrival")
    ), ~is_same_trip.eqNullSafe(True)


def find_trip_starts(arrivals: DataFrame) -> DataFrame:
    """Return the first arrival of each trip."""
    ordered, is_trip_start = _order_vehicle_arrivals(arrivals)
    return ordered.rows.where(is_trip_start).drop("before")


def vehicle_trips(arrivals: DataFrame) -> DataFrame:
    """Sessionize arrivals into vehicle trips with ordered stations. A destination change or time gap ends a trip."""
    ordered, is_trip_start = _order_vehicle_arrivals(arrivals)
    start_visit_id = when(is_trip_start, col("visit_id"))
    stops = ordered.scan(earlier_opening_id=last_before(start_visit_id)).rows
    trip_id = coalesce(start_visit_id, "earlier_opening_id").alias("trip_id")
    return stops.groupBy(trip_id, *VEHICLE_KEY, "destinationname").agg(
        F.min("arrival").alias("started_at"),
        F.max("arrival").alias("ended_at"),
        sort_array(collect_list(struct(*ARRIVAL_ORDER, "stationname")))[
            "stationname"
        ].alias("stations"),
    )


def transfer_waits(arrivals: DataFrame) -> DataFrame:
    """Find the earliest valid transfer to another line, if any, for each arrival.

    Vehicle and passenger-ready events share one timeline per station to avoid a self-join. Each passenger
    is matched to the next vehicle, skipping any consecutive vehicles on the passenger's own line.
    """
    is_vehicle = col("is_vehicle")
    line = col("linename")
    events = array(
        struct(col("arrival").alias("at"), lit(True).alias("is_vehicle")),
        struct(
            (col("arrival") + seconds(MIN_TRANSFER_SECONDS)).alias("at"),
            lit(False).alias("is_vehicle"),
        ),
    )
    timeline = arrivals.select(
        "visit_id", "stationname", "linename", "arrival", inline(events)
    )
    next_if_other_line = when(col("next.linename") != line, col("next"))
    with_next_vehicle = (
        OrderedGroups.of(
            timeline, ["stationname"], ["at", "is_vehicle", "visit_id"], save=True
        )
        .scan(
            next=first_after(
                when(is_vehicle, struct("visit_id", "linename", "arrival"))
            )
        )
        .scan(after_streak=first_after(when(is_vehicle, next_if_other_line)))
        .rows
    )
    candidate = coalesce(next_if_other_line, "after_streak")
    connection = when(
        candidate["arrival"] <= col("arrival") + seconds(MAX_TRANSFER_SECONDS),
        candidate,
    )
    return with_next_vehicle.where(~is_vehicle).select(
        "visit_id",
        "stationname",
        "linename",
        "arrival",
        connection["visit_id"].alias("next_visit_id"),
        connection["linename"].alias("next_linename"),
        seconds_between("arrival", connection["arrival"]).alias("wait_seconds"),
    )
