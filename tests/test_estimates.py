"""Tests that compare sketch-based estimates with exact results."""

import math
from collections import Counter

from kerbside.plans import health, monitors
from tests.compare import collect_rows, collect_sql_rows


def assert_counts_close(
    estimated: list[tuple], exact: list[tuple], abs_tolerance: int
) -> None:
    """Assert that rows match, allowing the last column to differ by the larger of 5% and ``abs_tolerance``."""
    estimated_counts, exact_counts = (
        {row[:-1]: row[-1] for row in rows} for rows in (estimated, exact)
    )
    assert (
        len(estimated) == len(exact) and estimated_counts.keys() == exact_counts.keys()
    )
    assert all(
        abs(estimated_counts[group] - count) <= max(0.05 * count, abs_tolerance)
        for group, count in exact_counts.items()
    )


def test_approx_distinct_keys_within_tolerance(spark, large_capture):
    exact_sql = """
        SELECT ['line_day', 'line', 'day', 'all'][grouping(linename, day) + 1], linename, day, count(*),
            count(DISTINCT (vehicleid, stationname, expectedarrival))
        FROM (SELECT *, arrived_at::DATE AS day FROM prediction_log)
        WHERE vehicleid IS NOT NULL AND stationname IS NOT NULL AND expectedarrival IS NOT NULL
        GROUP BY CUBE (linename, day)"""
    assert_counts_close(
        collect_rows(health.approx_distinct_keys(spark, large_capture)),
        collect_sql_rows(large_capture, exact_sql),
        3,
    )


def test_approx_fleet_size_within_tolerance(spark, large_capture):
    exact_sql = """
        SELECT time_bucket(INTERVAL 15 MINUTE, timestamp_fetch), count(*), count(DISTINCT vehicleid)
        FROM prediction_log WHERE vehicleid != '' AND timestamp_fetch IS NOT NULL GROUP BY 1"""
    assert_counts_close(
        collect_rows(monitors.stream_approx_fleet(spark, large_capture)),
        collect_sql_rows(large_capture, exact_sql),
        2,
    )


def test_approx_lag_quantiles_within_rank_tolerance(spark, large_capture):
    sorted_lags_sql = """
        SELECT linename, list_sort(list((epoch_us(arrived_at) - epoch_us(timestamp_fetch)) / 1e6))
        FROM prediction_log WHERE timestamp_fetch IS NOT NULL GROUP BY linename"""
    lags_by_line = dict(collect_sql_rows(large_capture, sorted_lags_sql))
    for line, count, *estimates in collect_rows(
        health.approx_lag_quantiles(spark, large_capture)
    ):
        lags = lags_by_line.pop(line)
        assert count == len(lags)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            min_rank = math.floor((quantile - 0.002) * count)
            max_rank = math.ceil((quantile + 0.002) * count)
            assert (
                lags[max(min_rank, 1) - 1] <= estimate <= lags[min(max_rank, count) - 1]
            )
    assert not lags_by_line


def test_approx_busiest_stations_within_tolerance(spark, large_capture):
    exact_sql = "SELECT arrived_at::DATE, stationname, count(*) FROM prediction_log WHERE stationname NOT NULL GROUP BY ALL"
    exact_counts, daily_totals = {}, Counter()
    for day, station, row_count in collect_sql_rows(large_capture, exact_sql):
        exact_counts[day, station] = row_count
        daily_totals[day] += row_count
    for day, station, day_total, estimate in collect_rows(
        health.approx_busiest_stations(spark, large_capture)
    ):
        row_count = exact_counts.pop((day, station))
        assert day_total == daily_totals[day] and row_count >= 0.003 * day_total
        assert abs(estimate - row_count) <= math.ceil(0.001 * day_total)
    assert all(
        row_count < 0.005 * daily_totals[day]
        for (day, _), row_count in exact_counts.items()
    )
