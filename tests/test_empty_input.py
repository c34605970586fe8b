"""Tests that jobs and analyses that compute statistics, write output or iterate can handle empty input."""

import pytest

from kerbside.plans import (
    boards,
    health,
    ingest,
    models,
    monitors,
    network,
    service,
    store,
)
from tests import awkward


@pytest.mark.parametrize(
    "query",
    [
        boards.board_export,
        boards.feed_to_board,
        boards.recent_first,
        boards.stale_board_rows,
        health.approx_distinct_keys,
        health.coverage_rollup,
        ingest.backfill_from_responses,
        ingest.polls_to_store,
        ingest.stream_route_by_line,
        models.learn_link_times,
        monitors.store_with_sweeps,
        monitors.stream_countdown_check,
        monitors.stream_line_activity,
        network.earliest_arrivals,
        network.fewest_rides,
        network.network_components,
        network.route_stop_order,
        service.daily_line_report,
        service.slow_runs,
        store.archive_expired,
        store.replay_rejects,
        store.upsert_freshest,
    ],
)
def test_empty_input_returns_empty_result(spark, tmp_path, query):
    awkward.write_capture(tmp_path, {})
    assert query(spark, str(tmp_path)).isEmpty()
