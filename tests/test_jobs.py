"""Tests for batch and periodic jobs on the arrivals table: idempotency, crash recovery and scheduling."""

import pytest

from kerbside.feed.validation import decode
from kerbside.jobs import periodic
from kerbside.jobs.backfill import Backfill
from kerbside.jobs.daily_report import DailyReport
from kerbside.jobs.maintenance import (
    archive_expired,
    get_latest_per_key,
    upsert_latest,
    read_archive,
    sweep,
)
from kerbside.jobs.recovery import open_replay_outcomes, replay_rejects
from kerbside.model import PREDICTION_COLUMNS
from kerbside.plans import ingest_sql, store_sql
from kerbside.plans.moments import NOON
from kerbside.sources.arrivals import open_arrivals_table, rows_from_stored, seed
from kerbside.sources.batch_log import Batch
from kerbside.sources.capture import clean_messages, poll_responses, stored_arrivals
from kerbside.sources.snapshots import SnapshotTable
from kerbside.streaming.store import open_reject_log, store_batch
from tests import crashes
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    collect_sorted_values,
)
from tests.rows import as_json, at, history, messages, make_prediction, stored


@pytest.fixture
def table(spark, tmp_path) -> SnapshotTable:
    """Arrivals table where rows 1 and 2 expire before noon on different days, row 3 just after, and row 4 never."""
    expiry_times = (at(-86_400), at(-1), at(150), None)
    rows = [
        make_prediction(vehicleid=f"V{i}", timetolive=expiry)
        for i, expiry in enumerate(expiry_times, 1)
    ]
    arrivals = open_arrivals_table(spark, f"{tmp_path}/arrivals")
    seed(arrivals, rows_from_stored(stored(spark, rows)))
    return arrivals


def test_repeated_sweep_writes_no_new_snapshot(table):
    sweep(table, NOON)
    first_snapshot = table.snapshot()
    sweep(table, NOON)
    assert table.snapshot() == first_snapshot
    assert collect_sorted_values(table.read(), "source_id") == [3, 4]


def test_archive_recovers_from_crashes_without_data_loss_or_duplicates(
    spark, table, tmp_path, monkeypatch
):
    archive_path = f"{tmp_path}/archive"
    for published_count in (0, 1):
        with crashes.at_rename(published_count + 1):
            archive_expired(table, archive_path, NOON)
        assert read_archive(spark, archive_path).count() == published_count
    assert list(tmp_path.glob("archive/_draft-*/*/*.parquet"))
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match=crashes.CRASH_MESSAGE
    ):
        patch.setattr("kerbside.sources.files.Folder.write_once", crashes.crash)
        archive_expired(table, archive_path, NOON)
    assert collect_sorted_values(table.read(), "source_id") == [1, 2, 3, 4]
    for _ in range(2):
        archive_expired(table, archive_path, at(151))
        assert collect_sorted_values(table.read(), "source_id") == [4]
        assert collect_sorted_values(
            read_archive(spark, archive_path), "source_id"
        ) == [1, 2, 3]
    assert sorted(path.name for path in tmp_path.glob("archive/*=*")) == [
        f"expiry_date=2024-10-{d}" for d in (24, 25)
    ]


def test_upserting_overlapping_batches_matches_single_upsert(
    spark, awkward_capture, tmp_path
):
    table = open_arrivals_table(spark, f"{tmp_path}/arrivals")
    quarantine = open_reject_log(spark, f"{tmp_path}/rejects")
    seed(
        table,
        get_latest_per_key(
            rows_from_stored(stored_arrivals(spark, awkward_capture).read())
        ),
    )
    for batch_filter in ("msg_offset >= 300", "msg_offset < 600"):
        upsert_latest(
            clean_messages(spark, awkward_capture).read().where(batch_filter),
            table,
            quarantine,
        )
    merged_df = table.read().select("origin", "source_id", *PREDICTION_COLUMNS)
    assert_matches_sql(merged_df, awkward_capture, store_sql.UPSERT_FRESHEST)
    rejected_sql = f"SELECT DISTINCT msg_offset FROM ({store_sql.STORE_REJECTS})"
    assert_matches_sql(
        quarantine.read().select("msg_offset"), awkward_capture, rejected_sql
    )


def test_reject_replay_is_idempotent_across_crashes_and_reruns(spark, tmp_path):
    table = open_arrivals_table(spark, f"{tmp_path}/arrivals")
    quarantine = open_reject_log(spark, f"{tmp_path}/rejects")
    outcomes = open_replay_outcomes(spark, f"{tmp_path}/outcomes")
    too_long = "x" * 151
    payloads = [
        as_json(make_prediction(towards=too_long)),
        as_json(make_prediction(vehicleid="v" * 50 + "1")),
        as_json(make_prediction(vehicleid="v" * 50 + "2")),
        as_json(make_prediction(vehicleid=None, towards=too_long)),
        as_json(make_prediction(towards=too_long), timeToStation="due"),
        as_json(make_prediction()),
    ]
    store_batch(decode(messages(spark, payloads)), Batch("store", 0), table, quarantine)
    with crashes.after_write(1):
        replay_rejects(quarantine, table, outcomes)
    for _ in range(2):
        replay_rejects(quarantine, table, outcomes)
        assert collect_sorted_values(table.read(), "source_id") == [1, 3, 5]
        actual = [
            outcome
            for (outcome,) in collect_rows(
                outcomes.read().orderBy("msg_offset").select("outcome")
            )
        ]
        assert actual == [
            "duplicate",
            "inserted",
            "duplicate",
            "inserted",
            "unrepairable",
        ]
    assert quarantine.read().count() == 5


def test_late_data_updates_and_deletes_daily_report_rows(spark, tmp_path):
    def make_row(
        vehicle: str, fetch_offset: int, eta_offset: int, days_late: int = 0
    ) -> dict:
        times = {
            "timestamp_fetch": at(11 * 3600 + fetch_offset),
            "expectedarrival": at(11 * 3600 + eta_offset),
        }
        return make_prediction(
            vehicleid=vehicle, arrived_at=at(86_400 * days_late), **times
        )

    # Offsets are seconds from local midnight. The late row merges the first two visits into one ending the next day.
    log_df = history(
        spark,
        [
            make_row("A", -200, 220),
            make_row("A", 200, 230),
            make_row("B", 800, 830),
            make_row("A", 0, 200, 1),
        ],
    )
    report = DailyReport(spark, str(tmp_path))
    friday = NOON.date()
    saturday = at(86_400).date()
    report.load(log_df, friday)
    expected = [
        ("25", friday, 1, 1, 0, 0, 0, None, None),
        ("25", saturday, 2, 2, 2, 0, 2, 300.0, 0.0),
    ]
    assert_same_rows(collect_rows(report.table.read()), expected)
    with crashes.after_write(2):
        report.load(log_df, saturday)
    for day in (friday, saturday):
        report.load(log_df, day)
        assert collect_rows(report.table.read()) == [
            ("25", saturday, 2, 2, 2, 0, 2, 300.0, 10.0)
        ]


def test_backfill_overwrites_previous_run(spark, awkward_capture, tmp_path):
    backfill = Backfill(spark, str(tmp_path))
    responses_df = poll_responses(spark, awkward_capture).read()
    backfill.run(responses_df.where("poll_id > 100"))
    backfill.run(responses_df)
    assert_matches_sql(
        backfill.read(), awkward_capture, ingest_sql.BACKFILL_FROM_RESPONSES
    )
    assert set(collect_sorted_values(backfill.overlong_rows.read(), "towards")) == {
        "x" * 151
    }


@pytest.fixture
def events(monkeypatch) -> list:
    """Freeze the clock at noon and mock ``sleep`` to record its duration and interrupt the second call."""
    recorded = []

    def fake_sleep(seconds: int) -> None:
        if seconds in recorded:
            raise KeyboardInterrupt
        recorded.append(seconds)

    monkeypatch.setattr(periodic, "sleep", fake_sleep)
    monkeypatch.setattr(periodic, "utc_now", lambda: NOON)
    return recorded


def test_sweep_loop_sleeps_before_each_sweep(table, events, monkeypatch):
    monkeypatch.setattr(
        periodic, "sweep", lambda _table, as_of, _clock: events.append(as_of)
    )
    with pytest.raises(KeyboardInterrupt):
        periodic.run_sweep_loop(table)
    assert events == [300, NOON]


def test_refresh_loop_renders_board_before_sleeping(table, events):
    with pytest.raises(KeyboardInterrupt):
        periodic.run_refresh_loop(
            table,
            lambda board_df, _as_of: events.append(
                collect_sorted_values(board_df, "vehicleid")
            ),
        )
    assert events == [["V3"], 15, ["V3"]]


def test_scheduler_tolerates_one_failure_but_raises_after_max_consecutive_failures():
    results = []

    def divide(divisor: int) -> None:
        results.append(1 / divisor)

    periodic.run_on_schedule(divide, [0, 1])
    with pytest.raises(ZeroDivisionError):
        periodic.run_on_schedule(divide, [*[0] * periodic.MAX_FAILURES_IN_A_ROW, 2])
    assert results == [1]
