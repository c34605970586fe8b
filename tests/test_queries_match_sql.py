"""Compare every catalog query that can be expressed in SQL with its DuckDB reference result."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from kerbside.plans.catalog import discover_queries
from tests.compare import assert_matches_sql

QUERIES = discover_queries()


def get_reference_sql(name: str) -> str | None:
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]

# Queries that use a different code path when a group is too large for one task.
SPLITTING_QUERIES = [
    "destination_changes",
    "fastest_journeys",
    "feed_outages",
    "frozen_feeds",
    "headways",
    "ignored_updates",
    "link_travel_times",
    "network_components",
    "poll_health",
    "prediction_accuracy",
    "prediction_versions",
    "store_with_sweeps",
    "stream_countdown_check",
    "stream_delay_alerts",
    "stream_due_alerts",
    "transfer_waits",
    "vehicle_trips",
]


def test_only_approximate_and_inference_queries_lack_reference_sql():
    without_sql = {
        name
        for name in QUERIES
        if name not in QUERIES_WITH_SQL and "approx" not in name and "learn" not in name
    }
    assert without_sql == {"route_stop_order", "board_with_ranges"}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases(spark, awkward_capture, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward_capture), awkward_capture, get_reference_sql(name)
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_capture(spark, capture, name):
    assert_matches_sql(QUERIES[name](spark, capture), capture, get_reference_sql(name))


@pytest.mark.parametrize("name", SPLITTING_QUERIES)
def test_matches_sql_when_skewed_groups_are_split(
    spark, awkward_capture, tiny_blocks, name
):
    assert_matches_sql(
        QUERIES[name](spark, awkward_capture), awkward_capture, get_reference_sql(name)
    )
