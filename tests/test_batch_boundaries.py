"""Tests that chained jobs produce the same results regardless of the number of files per micro-batch."""

from pathlib import Path

import pytest

from kerbside.model import PREDICTION_COLUMNS
from kerbside.plans import store_sql
from kerbside.sources import capture as captured
from kerbside.sources.arrivals import open_arrivals_table, rows_from_stored, seed
from kerbside.sources.logs import MESSAGE_SCHEMA, ParquetLog, from_kafka_records
from kerbside.streaming.alerts import DelayAlerts, DueAlerts
from kerbside.streaming.run import StreamRun
from kerbside.streaming.store import open_reject_log, start_storing
from tests import awkward
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.rows import (
    as_json,
    at,
    create_df,
    write_parquet_atomically,
    message,
    make_prediction,
)


def test_store_job_handles_out_of_order_log_files(spark, awkward_capture, tmp_path):
    for start in (2, 0, 1):
        write_parquet_atomically(
            tmp_path / "log",
            awkward.tables()["clean_messages"][start::3],
            MESSAGE_SCHEMA,
        )
    table = open_arrivals_table(spark, f"{tmp_path}/arrivals")
    quarantine = open_reject_log(spark, f"{tmp_path}/rejects")
    seed(
        table, rows_from_stored(captured.stored_arrivals(spark, awkward_capture).read())
    )
    clean_log = ParquetLog(spark, f"{tmp_path}/log", files_per_batch=1)
    start_storing(
        clean_log, table, quarantine, StreamRun.draining(str(tmp_path))
    ).awaitTermination()
    stored_df = table.read().select("origin", "source_id", *PREDICTION_COLUMNS)
    assert_matches_sql(stored_df, awkward_capture, store_sql.STORE_STREAM)


def test_earliest_record_wins_across_kafka_partitions(spark, tmp_path):
    def make_record(
        partition: int, offset: int, seconds: int, vehicle_id: str
    ) -> tuple:
        return (
            partition,
            offset,
            at(seconds),
            message(0, as_json(make_prediction(vehicleid=vehicle_id)))["payload"],
        )

    table = open_arrivals_table(spark, f"{tmp_path}/arrivals")
    quarantine = open_reject_log(spark, f"{tmp_path}/rejects")
    for records in (
        [
            make_record(0, 5, 2, "V1"),
            make_record(1, 900, 1, "V1"),
            make_record(2, 3, 7, "V2"),
            make_record(2, 4, 8, "v" * 51),
        ],
        [make_record(1, 901, 7, "V2"), make_record(1, 902, 7, "V2")],
    ):
        kafka_df = create_df(
            spark,
            records,
            "partition int, offset bigint, timestamp timestamp, value binary",
        )
        from_kafka_records(kafka_df).write.mode("append").parquet(f"{tmp_path}/log")
        run = StreamRun.draining(str(tmp_path))
        start_storing(
            ParquetLog(spark, f"{tmp_path}/log"), table, quarantine, run
        ).awaitTermination()
    stored_df = table.read().select("vehicleid", "log_partition", "source_id")
    assert_same_rows(collect_rows(stored_df), [("V1", 1, 900), ("V2", 1, 901)])
    assert collect_rows(quarantine.read().select("log_partition", "msg_offset")) == [
        (2, 4)
    ]


def test_out_of_order_batch_fails_ordered_job_unless_allowed(spark, tmp_path):
    monitor = DueAlerts(spark, f"{tmp_path}/alerts")

    def run_monitor(**run_options: bool) -> None:
        run = StreamRun(f"{tmp_path}/checkpoint", drain=True, **run_options)
        monitor.start(
            captured.prediction_log(spark, str(tmp_path)).stream(), run
        ).awaitTermination()

    write_parquet_atomically(
        tmp_path / "prediction_log.parquet",
        [make_prediction(log_id=2, arrived_at=at(1))],
        captured.HISTORY_SCHEMA,
    )
    run_monitor()
    write_parquet_atomically(
        tmp_path / "prediction_log.parquet",
        [make_prediction(log_id=1, vehicleid="V2")],
        captured.HISTORY_SCHEMA,
    )
    with pytest.raises(Exception, match="OutOfOrderError"):
        run_monitor()
    assert monitor.read().count() == 1
    run_monitor(allow_disorder=True)
    assert monitor.read().count() == 2
