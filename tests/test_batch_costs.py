"""Tests that micro-batch cost depends on batch size, not on how much data the job has already stored."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from kerbside.sources import capture as captured
from kerbside.sources.arrivals import open_arrivals_table
from kerbside.sources.logs import MESSAGE_SCHEMA, ParquetLog
from kerbside.streaming import alerts, countdown
from kerbside.streaming.activity import LineActivity
from kerbside.streaming.end_to_end import FeedToBoard
from kerbside.streaming.monitor import Monitor
from kerbside.streaming.run import StreamRun
from kerbside.streaming.store import open_reject_log, start_storing
from kerbside.streaming.tables import Admissions
from tests.rows import as_json, at, write_parquet_atomically, message, make_prediction


@contextmanager
def rows_moved(spark: SparkSession) -> Iterator[dict[str, int]]:
    """Count the rows shuffled and written by stages in the ``with`` block. The yielded dict is populated on exit."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = {"shuffled": 0, "written": 0}
    first_job_id = jvm_context.dagScheduler().numTotalJobs()
    yield metrics
    jvm_context.listenerBus().waitUntilEmpty()
    status_store = jvm_context.statusStore()
    job_ids = range(first_job_id, jvm_context.dagScheduler().numTotalJobs())
    stages = []
    for stage in {
        stage_id
        for job in map(spark.sparkContext.statusTracker().getJobInfo, job_ids)
        for stage_id in job.stageIds
    }:
        # Long-running sessions evict skipped stages immediately. The task count below verifies no executed stage is missing.
        with suppress(Py4JJavaError):
            stages.append(status_store.lastStageAttempt(stage))
    assert sum(stage.numCompleteTasks() for stage in stages) == sum(
        status_store.job(job_id).numCompletedTasks() for job_id in job_ids
    )
    for stage in stages:
        metrics["shuffled"] += stage.shuffleWriteRecords()
        metrics["written"] += stage.outputRecords()


def store(spark, folder: Path, rows: list[dict]) -> None:
    write_parquet_atomically(
        folder / "log",
        [message(row["log_id"], as_json(row), row["arrived_at"]) for row in rows],
        MESSAGE_SCHEMA,
    )
    table = open_arrivals_table(spark, f"{folder}/arrivals")
    quarantine = open_reject_log(spark, f"{folder}/rejects")
    clean_log = ParquetLog(spark, f"{folder}/log")
    start_storing(
        clean_log, table, quarantine, StreamRun.draining(str(folder))
    ).awaitTermination()


def feed(spark, folder: Path, rows: list[dict]) -> None:
    write_parquet_atomically(
        folder / "log",
        [message(rows[0]["log_id"], list(map(as_json, rows)), rows[0]["arrived_at"])],
        MESSAGE_SCHEMA,
    )
    FeedToBoard(spark, ParquetLog(spark, f"{folder}/log"), str(folder)).board_at(at(60))


def make_streaming_job(monitor_cls: type[Monitor]) -> Callable:
    def run_job(spark, folder: Path, rows: list[dict]):
        write_parquet_atomically(
            folder / "prediction_log.parquet", rows, captured.HISTORY_SCHEMA
        )
        predictions_df = captured.prediction_log(spark, str(folder)).stream()
        query = monitor_cls(spark, f"{folder}/result").start(
            predictions_df, StreamRun.draining(str(folder))
        )
        query.awaitTermination()
        return query

    return run_job


@pytest.mark.parametrize("job", [store, feed, make_streaming_job(Admissions)])
def test_shuffle_and_write_counts_are_independent_of_table_size(spark, tmp_path, job):
    batch_rows = [
        make_prediction(log_id=10**6 + n, vehicleid=f"V{n}", arrived_at=at(30))
        for n in range(-5, 5)
    ]
    run_metrics = []
    for table_size in (50, 5000):
        job(
            spark,
            tmp_path / str(table_size),
            [make_prediction(log_id=n, vehicleid=f"V{n}") for n in range(table_size)],
        )
        with rows_moved(spark) as metrics:
            job(spark, tmp_path / str(table_size), batch_rows)
        run_metrics.append(metrics)
    assert (
        run_metrics[0] == run_metrics[1]
        and run_metrics[1]["written"] == 5
        and run_metrics[1]["shuffled"] < 100
    )


@pytest.mark.parametrize(
    ("module", "kind", "pushed"),
    [
        (
            alerts,
            alerts.DelayAlerts,
            "GreaterThanOrEqual(timestamp_fetch,2024-10-26T12:05)",
        ),
        (
            countdown,
            countdown.CountdownCheck,
            "GreaterThanOrEqual(at,2024-10-26T11:55)",
        ),
    ],
)
def test_monitor_state_scan_uses_predicate_pushdown_and_file_pruning(
    spark, tmp_path, monkeypatch, capsys, module, kind, pushed
):
    def make_batch(*fetch_seconds: int) -> list[dict]:
        return [
            make_prediction(log_id=s + n, timestamp_fetch=at(s), timetostation=n)
            for s in fetch_seconds
            for n in (0, 4)
        ]

    state_scans, original_among = [], module.among
    make_streaming_job(kind)(spark, tmp_path, make_batch(0, 86_400))
    monkeypatch.setattr(
        module,
        "among",
        lambda state_df, *args: state_scans.append(state_df)
        or original_among(state_df, *args),
    )
    make_streaming_job(kind)(spark, tmp_path, make_batch(87_000))
    assert state_scans
    for state_df in state_scans:
        state_df.explain("formatted")
        assert pushed in capsys.readouterr().out
        assert all("2024-10-26" in file for file in state_df.inputFiles())


def test_window_aggregation_uses_rocksdb_state_store(spark, tmp_path):
    (state_operator,) = make_streaming_job(LineActivity)(
        spark, tmp_path, [make_prediction(log_id=1)]
    ).lastProgress.stateOperators
    assert any(name.startswith("rocksdb") for name in state_operator.customMetrics)
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
