"""Views of the arrivals table other than the live board."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    lit,
    sort_array,
    struct,
    when,
)

from kerbside.feed.board import convert_to_local_time, get_latest_per_approach
from kerbside.feed.expiry import is_expired, is_live
from kerbside.functions.clock import Reading, exact_seconds, time_literal, to_local
from kerbside.model import APPROACH_KEY, LOCAL_ZONE, PREDICTION_COLUMNS
from kerbside.operators.ordered import OrderedGroups, sum_after
from kerbside.operators.picks import top_n_per_key

SIGN_SLOTS = 3


def _get_upcoming_predictions(stored_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return the latest live prediction per approach, unless its expected arrival is before ``as_of``."""
    complete_df = stored_df.dropna(
        subset=[*APPROACH_KEY, "timestamp_fetch", "expectedarrival"]
    )
    latest_df = get_latest_per_approach(
        complete_df.where(is_live(as_of, "UTC")), ["row_id"]
    )
    return latest_df.where(col("expectedarrival") >= time_literal(as_of))


def build_station_signs(
    stored_df: DataFrame, as_of: datetime, num_slots: int = SIGN_SLOTS
) -> DataFrame:
    """Return the next ``num_slots`` vehicles at each station, across all lines and with no horizon limit."""
    next_arrivals_df = top_n_per_key(
        _get_upcoming_predictions(stored_df, as_of),
        ["stationname"],
        ["expectedarrival", "row_id"],
        num_slots,
        "slot",
    )
    wait_minutes = floor(
        exact_seconds(time_literal(as_of), "expectedarrival") / 60
    ).cast("long")
    display_columns = [
        "stationname",
        "slot",
        "linename",
        "vehicleid",
        "destinationname",
        "expectedarrival",
    ]
    return next_arrivals_df.select(*display_columns, wait_minutes.alias("wait_minutes"))


def get_upcoming_stops(stored_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return each vehicle's next station and all its upcoming stations, ordered by expected arrival."""
    stop = struct("expectedarrival", "row_id", "stationname", "destinationname")
    upcoming_stops = col("ahead")
    return (
        _get_upcoming_predictions(stored_df, as_of)
        .groupBy("linename", "vehicleid")
        .agg(sort_array(collect_list(stop)).alias("ahead"))
        .select(
            "linename",
            "vehicleid",
            upcoming_stops[0]["stationname"].alias("next_station"),
            upcoming_stops[0]["expectedarrival"].alias("next_arrival"),
            upcoming_stops[0]["destinationname"].alias("destinationname"),
            upcoming_stops["stationname"].alias("stations_ahead"),
        )
    )


def rank_by_recency(stored_df: DataFrame) -> DataFrame:
    """Convert all rows to local time and rank them as the board does: fetch time descending, nulls first."""
    local_time_df = convert_to_local_time(stored_df).withColumn(
        "is_undated", col("timestamp_fetch").isNull()
    )
    oldest_first = OrderedGroups.of(
        local_time_df, [], ["is_undated", "timestamp_fetch", "row_id"]
    )
    ranked_df = oldest_first.scan(newer_rows=sum_after(lit(1))).rows
    return ranked_df.select(
        "row_id", (col("newer_rows") + 1).alias("sort_position"), *PREDICTION_COLUMNS
    )


def audit_clock_changes(stored_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return the rows whose expiry state (live, expired or edge) differs between local wall-clock time and UTC."""

    def get_expiry_state(time_zone: str) -> Column:
        return (
            when(is_live(as_of, time_zone), "live")
            .when(is_expired(as_of, time_zone), "expired")
            .otherwise("edge")
        )

    clock_reading = Reading.at(as_of)
    states_df = stored_df.where(
        col("timetolive").between(
            time_literal(clock_reading.first), time_literal(clock_reading.last)
        )
    ).select(
        "row_id",
        "linename",
        "timetolive",
        to_local("timetolive").alias("timetolive_local"),
        get_expiry_state(LOCAL_ZONE).alias("wall_state"),
        get_expiry_state("UTC").alias("instant_state"),
    )
    return states_df.where(col("wall_state") != col("instant_state"))
