"""Check that streaming jobs match single-batch results with incremental input, crashes and restarts."""

import json
from collections.abc import Callable
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import inline

from kerbside.feed.cleaning import unusable_messages
from kerbside.feed.validation import decode
from kerbside.model import PREDICTION_COLUMNS
from kerbside.plans import boards_sql, ingest_sql, monitors, monitors_sql, store_sql
from kerbside.plans.moments import SNAPSHOT_AT, NOON
from kerbside.sources import capture as captured
from kerbside.sources.arrivals import open_arrivals_table, rows_from_stored, seed
from kerbside.sources.logs import MESSAGE_SCHEMA, ParquetLog
from kerbside.streaming.activity import FleetSize, LineActivity, VehicleSessions
from kerbside.streaming.alerts import DelayAlerts, DueAlerts, SilentLines
from kerbside.streaming.countdown import CountdownCheck
from kerbside.streaming.end_to_end import FeedToBoard
from kerbside.streaming.history import open_history_log, start_recording
from kerbside.streaming.run import StreamRun
from kerbside.streaming.store import open_reject_log, start_storing
from kerbside.streaming.tables import Admissions, DistinctPredictions, LatestPredictions
from tests import awkward, crashes
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    collect_sql_rows,
    collect_sorted_values,
)
from tests.rows import as_json, at, write_parquet_atomically, message, make_prediction

ORDER_DEPENDENT_MONITORS = {
    Admissions: monitors_sql.STORE_WITH_SWEEPS,
    DueAlerts: monitors_sql.STREAM_DUE_ALERTS,
    DelayAlerts: monitors_sql.STREAM_DELAY_ALERTS,
    SilentLines: monitors_sql.STREAM_SILENT_LINES,
}
ORDER_INDEPENDENT_MONITORS = {
    DistinctPredictions: monitors_sql.STREAM_DROP_REDELIVERIES,
    LatestPredictions: monitors_sql.STREAM_LATEST_PREDICTION,
    LineActivity: monitors_sql.STREAM_LINE_ACTIVITY,
    VehicleSessions: monitors_sql.STREAM_VEHICLE_SESSIONS,
    CountdownCheck: monitors_sql.STREAM_COUNTDOWN_CHECK,
}


def run_with_crashes(
    job: Callable[[], object],
    base_dir: Path,
    table: str,
    batches: list[list[dict]] | None = None,
) -> None:
    """Write ``table`` as three batches and an empty file, running ``job`` after each; crash and retry the last two."""
    first, second, third = batches or awkward.split_into_batches(table)
    for rows, crash in (
        (first, None),
        ([], None),
        (second, crashes.after_write(1)),
        (third, crashes.after_batch()),
    ):
        write_parquet_atomically(
            base_dir / f"{table}.parquet", rows, awkward.SCHEMAS[table]
        )
        if crash:
            with crash:
                job()
        job()


def run_incrementally(job: Callable[[], object], base_dir: Path, table: str) -> None:
    """Write ``table`` as three batches, running ``job`` after each."""
    for rows in awkward.split_into_batches(table):
        write_parquet_atomically(
            base_dir / f"{table}.parquet", rows, awkward.SCHEMAS[table]
        )
        job()


def run_monitor_with_crashes(
    spark, monitor_cls, base_dir: Path, batches: list[list[dict]] | None = None
):
    def run_job() -> None:
        predictions_df = captured.prediction_log(spark, str(base_dir)).stream()
        monitor_cls(spark, f"{base_dir}/result").start(
            predictions_df, StreamRun.draining(str(base_dir))
        ).awaitTermination()

    run_with_crashes(run_job, base_dir, "prediction_log", batches)
    return monitor_cls(spark, f"{base_dir}/result").read()


def make_out_of_order_batches() -> list[list[dict]]:
    return [awkward.tables()["prediction_log"][start::3] for start in (2, 0, 1)]


@pytest.mark.parametrize("kind", ORDER_DEPENDENT_MONITORS)
def test_monitor_recovers_from_crashes_with_ordered_input(
    spark, awkward_capture, tmp_path, kind
):
    assert_matches_sql(
        run_monitor_with_crashes(spark, kind, tmp_path),
        awkward_capture,
        ORDER_DEPENDENT_MONITORS[kind],
    )


@pytest.mark.parametrize("kind", ORDER_INDEPENDENT_MONITORS)
def test_monitor_recovers_from_crashes_with_out_of_order_input(
    spark, awkward_capture, tmp_path, monkeypatch, kind
):
    monkeypatch.setattr("kerbside.sources.snapshots.MAX_FOLDERS_PER_DAY", 2)
    assert_matches_sql(
        run_monitor_with_crashes(spark, kind, tmp_path, make_out_of_order_batches()),
        awkward_capture,
        ORDER_INDEPENDENT_MONITORS[kind],
    )


def test_fleet_estimate_does_not_double_count_after_restarts(
    spark, awkward_capture, tmp_path
):
    single_batch_df = monitors.stream_approx_fleet(spark, awkward_capture)
    assert_same_rows(
        collect_rows(
            run_monitor_with_crashes(
                spark, FleetSize, tmp_path, make_out_of_order_batches()
            )
        ),
        collect_rows(single_batch_df),
    )


def test_silent_line_alert_opens_after_timeout_and_closes_when_data_resumes(
    spark, tmp_path
):
    monitor = SilentLines(spark, f"{tmp_path}/result")

    def process_events(*events: tuple[str, int]) -> list[tuple]:
        rows = [
            make_prediction(log_id=second, linename=line, arrived_at=at(second))
            for line, second in events
        ]
        write_parquet_atomically(
            tmp_path / "prediction_log.parquet", rows, captured.HISTORY_SCHEMA
        )
        predictions_df = captured.prediction_log(spark, str(tmp_path)).stream()
        monitor.start(
            predictions_df, StreamRun.draining(str(tmp_path))
        ).awaitTermination()
        return collect_rows(monitor.read())

    assert process_events(("8", 0), ("25", 90)) == []
    assert process_events(("25", 91)) == [("8", at(0), None)]
    assert process_events(("8", 120)) == [("8", at(0), at(120))]


def test_history_stream_recovers_from_crashes(spark, awkward_capture, tmp_path):
    history = open_history_log(spark, f"{tmp_path}/prediction_log.parquet")
    clean_log = captured.clean_messages(spark, str(tmp_path))
    run = StreamRun.draining(str(tmp_path))
    run_with_crashes(
        lambda: start_recording(clean_log, history, run).awaitTermination(),
        tmp_path,
        "clean_messages",
    )
    actual = collect_rows(
        captured.prediction_log(spark, str(tmp_path)).read().orderBy("log_id")
    )
    expected = collect_sql_rows(
        awkward_capture, f"{ingest_sql.RECORD_HISTORY} ORDER BY log_id"
    )
    assert actual == expected


def test_store_stream_recovers_from_crashes(spark, awkward_capture, tmp_path):
    table = open_arrivals_table(spark, f"{tmp_path}/arrivals")
    quarantine = open_reject_log(spark, f"{tmp_path}/rejects")
    clean_log = captured.clean_messages(spark, str(tmp_path))
    run = StreamRun.draining(str(tmp_path))

    def run_job() -> None:
        seed(
            table,
            rows_from_stored(captured.stored_arrivals(spark, awkward_capture).read()),
        )
        start_storing(clean_log, table, quarantine, run).awaitTermination()

    run_with_crashes(run_job, tmp_path, "clean_messages")
    stored_df = table.read().select("origin", "source_id", *PREDICTION_COLUMNS)
    assert_matches_sql(stored_df, awkward_capture, store_sql.STORE_STREAM)
    errors_df = quarantine.read().select("msg_offset", inline("faults"))
    assert_matches_sql(errors_df, awkward_capture, store_sql.STORE_REJECTS)


def test_store_stream_keeps_initial_start_time_across_restarts(
    spark, awkward_capture, tmp_path
):
    table = open_arrivals_table(spark, f"{tmp_path}/arrivals")
    quarantine = open_reject_log(spark, f"{tmp_path}/rejects")
    clean_log = captured.clean_messages(spark, str(tmp_path))
    run = StreamRun.draining(str(tmp_path))
    start_times = iter([SNAPSHOT_AT, None, NOON + timedelta(days=999)])

    def run_job() -> None:
        start_storing(
            clean_log, table, quarantine, run, next(start_times)
        ).awaitTermination()

    seed(
        table, rows_from_stored(captured.stored_arrivals(spark, awkward_capture).read())
    )
    run_incrementally(run_job, tmp_path, "clean_messages")
    stored_df = table.read().select("origin", "source_id", *PREDICTION_COLUMNS)
    assert_matches_sql(stored_df, awkward_capture, store_sql.STORE_FROM_LATEST)
    assert collect_sorted_values(quarantine.read(), "arrived_at")[0] >= SNAPSHOT_AT


def test_restarted_pipeline_matches_uninterrupted_run(spark, awkward_capture, tmp_path):
    restarted_job = FeedToBoard(
        spark, captured.raw_messages(spark, str(tmp_path)), f"{tmp_path}/rough"
    )
    run_with_crashes(
        lambda: restarted_job.board_at(SNAPSHOT_AT), tmp_path, "raw_messages"
    )
    assert_matches_sql(
        restarted_job.board_at(SNAPSHOT_AT), awkward_capture, boards_sql.FEED_TO_BOARD
    )

    full_log = captured.raw_messages(spark, awkward_capture)
    end_time = awkward.tables()["raw_messages"][-1]["arrived_at"]
    baseline_job = FeedToBoard(spark, full_log, f"{tmp_path}/smooth")
    for job in (restarted_job, baseline_job):
        job.board_at(end_time)
    assert_same_rows(
        collect_rows(restarted_job.table.read()),
        collect_rows(baseline_job.table.read()),
    )
    assert_same_rows(
        collect_rows(restarted_job.overlong_rows.read()),
        collect_rows(baseline_job.overlong_rows.read()),
    )
    assert_same_rows(
        collect_rows(restarted_job.unusable_messages.read()),
        collect_rows(unusable_messages(full_log.read())),
    )


def test_querying_board_past_end_of_log_does_not_expire_keys_early(spark, tmp_path):
    job = FeedToBoard(
        spark, captured.raw_messages(spark, str(tmp_path)), f"{tmp_path}/feed"
    )
    for offset, expires_at in enumerate((at(150), at(900))):
        payload = [as_json(make_prediction(timetolive=expires_at))]
        write_parquet_atomically(
            tmp_path / "raw_messages.parquet",
            [message(offset, payload, at(30 * offset))],
            MESSAGE_SCHEMA,
        )
        assert job.board_at(at(600)).isEmpty()
