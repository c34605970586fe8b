"""Tests for insert deduplication and TTL eviction in the arrivals table."""

from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql.functions import desc

from kerbside.feed.admission import (
    select_inserts_with_expiry,
    keep_first_writes,
    select_new_rows,
)
from kerbside.model import LOCAL_ZONE, UNIQUE_KEY
from kerbside.sources.capture import prediction_log
from tests import awkward
from tests.compare import assert_same_rows, collect_rows, collect_sorted_values
from tests.rows import at, history, make_prediction


def test_first_write_wins_over_newer_row_from_another_line(spark):
    history_df = history(
        spark,
        [
            make_prediction(),
            make_prediction(timestamp_fetch=at(30), linename="8"),
            make_prediction(vehicleid="v1"),
        ],
    )
    deduplicated_df = keep_first_writes(history_df.orderBy(desc("log_id")), ["log_id"])
    assert collect_sorted_values(deduplicated_df, "log_id") == [1, 3]
    assert_same_rows(
        collect_rows(keep_first_writes(deduplicated_df, ["log_id"])),
        collect_rows(deduplicated_df),
    )


def test_null_keys_never_conflict_but_empty_strings_do(spark):
    rows = [
        *(make_prediction(**{column: None}) for column in UNIQUE_KEY),
        make_prediction(vehicleid=""),
    ]
    assert collect_sorted_values(
        keep_first_writes(history(spark, rows * 2), ["log_id"]), "log_id"
    ) == [1, 2, 3, 4, 5, 6, 7]


def test_skips_incoming_rows_with_existing_keys(spark):
    existing_df = history(
        spark, [make_prediction(log_id=8), make_prediction(log_id=9, vehicleid=None)]
    )
    incoming_df = history(
        spark,
        [
            make_prediction(),
            make_prediction(vehicleid=None),
            *[make_prediction(vehicleid="V2")] * 2,
        ],
    )
    assert collect_sorted_values(
        select_new_rows(incoming_df, existing_df, ["log_id"]), "log_id"
    ) == [2, 3]


def test_key_can_be_reinserted_at_exact_eviction_time(spark):
    history_df = history(
        spark,
        [
            make_prediction(arrived_at=at(seconds))
            for seconds in (0, 299.999999, 300, 301, 600)
        ],
    )
    inserted_df = select_inserts_with_expiry(history_df, ["log_id"]).select(
        "log_id", "swept_at"
    )
    assert_same_rows(
        collect_rows(inserted_df), [(1, at(300)), (3, at(600)), (5, at(900))]
    )


def test_recurring_key_is_reinserted_after_each_eviction(spark, tiny_blocks):
    rows = [
        make_prediction(arrived_at=at(100 * step), timetolive=at(100 * step + 400))
        for step in range(150)
    ]
    assert collect_sorted_values(
        select_inserts_with_expiry(history(spark, rows), ["log_id"]), "log_id"
    ) == list(range(1, 151, 6))


def test_row_with_null_ttl_is_never_evicted(spark):
    history_df = history(
        spark, [make_prediction(timetolive=None), make_prediction(arrived_at=at(10**7))]
    )
    assert collect_rows(
        select_inserts_with_expiry(history_df, ["log_id"]).select("log_id", "swept_at")
    ) == [(1, None)]


def find_eviction_time(row: dict) -> datetime | None:
    def to_local_time(utc_time: datetime) -> datetime:
        return (
            utc_time.replace(tzinfo=UTC)
            .astimezone(ZoneInfo(LOCAL_ZONE))
            .replace(tzinfo=None)
        )

    if row["timetolive"] is None:
        return None
    eviction_time = max(
        row["arrived_at"], row["timetolive"] - timedelta(hours=2)
    ).replace(minute=0, second=0, microsecond=0)
    while eviction_time <= row["arrived_at"] or to_local_time(
        eviction_time
    ) <= to_local_time(row["timetolive"]):
        eviction_time += timedelta(seconds=300)
    return eviction_time


def test_inserts_match_row_by_row_reference_implementation(spark, awkward_capture):
    eviction_times, expected = {}, []
    for row in awkward.tables()["prediction_log"]:
        key = tuple(row[column] for column in UNIQUE_KEY)
        if (
            None in key
            or key not in eviction_times
            or (eviction_times[key] or datetime.max) <= row["arrived_at"]
        ):
            eviction_times[key] = find_eviction_time(row)
            expected.append((row["log_id"], eviction_times[key]))
    inserted_df = select_inserts_with_expiry(
        prediction_log(spark, awkward_capture).read(), ["log_id"]
    )
    assert_same_rows(collect_rows(inserted_df.select("log_id", "swept_at")), expected)
