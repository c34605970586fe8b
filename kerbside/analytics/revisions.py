"""Change history of the predicted arrival time and destination within a visit."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    lit,
    nullif,
    struct,
    when,
)

from kerbside.analytics.visits import (
    SIGHTING_ORDER,
    is_same_visit,
    filter_valid_sightings,
)
from kerbside.functions.clock import seconds_between
from kerbside.model import APPROACH_KEY
from kerbside.operators.ordered import (
    OrderedGroups,
    following,
    group_sum,
    last_before,
    previous,
    sum_before,
)


def prediction_versions(log: DataFrame) -> DataFrame:
    """Collapse a visit's consecutive rows with the same expected arrival into versions with validity intervals."""
    fetched_at = col("timestamp_fetch")
    expected_arrival = col("expectedarrival")
    is_visit_start = ~is_same_visit(col("before.timestamp_fetch"), fetched_at)
    is_version_start = is_visit_start | (
        col("before.expectedarrival") != expected_arrival
    )
    start_marker = when(is_visit_start, struct("log_id", "versions_before"))
    next_version = following(
        fetched_at, "rows_before", is_visit_start.alias("opens_visit")
    )
    versions = (
        OrderedGroups.of(filter_valid_sightings(log), APPROACH_KEY, SIGHTING_ORDER)
        .scan(
            before=previous(fetched_at, expected_arrival),
            rows_before=sum_before(lit(1)),
            all_rows=group_sum(lit(1)),
        )
        .where(is_version_start)
        .scan(next=next_version, versions_before=sum_before(lit(1)))
        .scan(earlier_opening=last_before(start_marker))
        .rows
    )
    visit_start = coalesce(start_marker, "earlier_opening")
    return versions.select(
        visit_start["log_id"].alias("visit_id"),
        (col("versions_before") - visit_start["versions_before"] + 1)
        .cast("int")
        .alias("version_no"),
        *APPROACH_KEY,
        expected_arrival,
        fetched_at.alias("valid_from"),
        when(~col("next.opens_visit"), col("next.timestamp_fetch")).alias("valid_to"),
        (coalesce("next.rows_before", "all_rows") - col("rows_before")).alias(
            "predictions"
        ),
        when(
            ~is_visit_start, seconds_between("before.expectedarrival", expected_arrival)
        ).alias("shift_seconds"),
    )


def destination_changes(log: DataFrame) -> DataFrame:
    """Return each en-route change of a vehicle's destination, with the number of stations that reported it.

    Rows without a destination count towards visit continuity but are otherwise ignored.
    """
    is_visit_start = ~is_same_visit(
        col("before.timestamp_fetch"), col("timestamp_fetch")
    )
    destination = nullif("destinationname", lit(""))
    # Reset the forward fill at each visit start, even with no destination, so the previous visit's value cannot leak.
    fill_value = when(
        is_visit_start | destination.isNotNull(),
        struct(destination.alias("destination")),
    )
    rows = (
        OrderedGroups.of(filter_valid_sightings(log), APPROACH_KEY, SIGHTING_ORDER)
        .scan(before=previous("timestamp_fetch"))
        .scan(old=last_before(fill_value))
        .rows
    )
    return (
        rows.where(~is_visit_start & (destination != col("old.destination")))
        .groupBy(
            "linename",
            "vehicleid",
            col("timestamp_fetch").alias("changed_at"),
            col("old.destination").alias("old_destination"),
            destination.alias("new_destination"),
        )
        .agg(count_distinct("stationname").alias("stations"))
    )
