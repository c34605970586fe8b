"""Tests for snapshot tables, message logs and file sources."""

from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame
from kerbside.sources import snapshots
from kerbside.sources.batch_log import Batch, BatchLog
from kerbside.sources.files import Folder
from kerbside.sources.logs import (
    KafkaLog,
    ParquetLog,
    from_kafka_records,
    open_log,
    to_kafka_records,
)
from kerbside.sources.parquet import ParquetSource
from kerbside.sources.snapshots import TableLayout, SnapshotTable
from kerbside.streaming.run import StreamRun
from tests.compare import collect_rows, collect_sorted_values
from tests.rows import create_df, write_parquet_atomically

LAYOUT = TableLayout("id int, at timestamp_ntz", day_of="at")


@pytest.fixture
def table(spark, tmp_path) -> SnapshotTable:
    return SnapshotTable(spark, str(tmp_path), LAYOUT)


def create_dated_df(spark, day_by_id: dict[int, int | None]) -> DataFrame:
    return create_df(
        spark,
        [(id_, day and datetime(2024, 1, day)) for id_, day in day_by_id.items()],
        LAYOUT.schema,
    )


@pytest.mark.parametrize("has_links", [True, False])
def test_write_once_does_not_overwrite_existing_file(
    spark, tmp_path, monkeypatch, has_links
):
    if not has_links:
        monkeypatch.setattr("os.link", Mock(side_effect=PermissionError))
    folder = Folder(spark, str(tmp_path))
    assert [folder.write_once("name", text) for text in ("first", "second")] == [
        True,
        False,
    ]
    assert folder.read_text("name") == "first"
    assert not folder.has_match("*.draft")


def test_rewrite_affects_only_target_partitions_and_preserves_snapshot_isolation(
    spark, table
):
    assert table.read().isEmpty()
    table.append(create_dated_df(spark, {1: 1, 2: 1, 3: 2, 4: None}))
    before_df = table.read()
    unaffected_folders = table.snapshot().folders_of(["2024-01-02", "none"])
    table.rewrite(
        lambda df: df.where("id = 2"),
        table.days_of(create_dated_df(spark, {8: 1, 9: 20})),
    )
    assert collect_sorted_values(table.read(), "id") == [2, 3, 4]
    assert collect_sorted_values(before_df, "id") == [1, 2, 3, 4]
    assert table.snapshot().folders_of(["2024-01-02", "none"]) == unaffected_folders


def test_failed_rewrite_leaves_table_unchanged(spark, table):
    table.append(create_dated_df(spark, {1: 1, 2: 2}))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.rewrite(lambda df: df.where("1 / (id - 2) != 0"))
    assert collect_sorted_values(table.read(), "id") == [1, 2]


def test_batch_append_is_idempotent(spark, table, tmp_path):
    for target in (table, BatchLog(spark, f"{tmp_path}/log", LAYOUT.schema)):
        for id_, batch in enumerate(
            [Batch("a", 0), Batch("a", 0), Batch("a", 1), Batch("b", 0)]
        ):
            target.append(create_dated_df(spark, {id_: 1}), batch)
        assert collect_sorted_values(target.read(), "id") == [0, 2, 3]


def test_concurrent_writes_do_not_lose_updates(spark, table, tmp_path):
    table.append(create_dated_df(spark, {1: 1, 2: 1, 3: 1}))
    other_writer = SnapshotTable(spark, str(tmp_path), LAYOUT)
    concurrent_writes = [
        lambda: other_writer.append(create_dated_df(spark, {4: 1})),
        lambda: other_writer.rewrite(lambda df: df.where("id != 2")),
    ]

    def delete_with_concurrent_write(df: DataFrame) -> DataFrame:
        concurrent_writes.pop()()
        return df.where("id != 1")

    table.rewrite(delete_with_concurrent_write)
    assert collect_sorted_values(table.read(), "id") == [3, 4]


def test_compaction_merges_folders_and_deletes_only_those_from_current_run(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(snapshots, "MAX_FOLDERS_PER_DAY", 2)
    monkeypatch.setattr(snapshots, "GRACE_SECONDS", 0)
    SnapshotTable(spark, str(tmp_path), LAYOUT).append(create_dated_df(spark, {1: 1}))
    (previous_run_folder,) = (tmp_path / "data").iterdir()
    for id_ in (2, 3):
        table.append(create_dated_df(spark, {id_: 1}))
        table.compact()
    assert collect_sorted_values(table.read(), "id") == [1, 2, 3]
    assert len(table.snapshot().folders) == 1
    assert table.replaced_folders(0) == [f"{previous_run_folder}/day=2024-01-01"]


def test_only_replaced_folders_past_grace_period_are_listed_for_deletion(
    spark, table, tmp_path
):
    table.append(create_dated_df(spark, {1: 1, 2: 1, 3: 2}))
    (replaced_folder,) = tmp_path.glob("data/*/day=2024-01-01")
    table.rewrite(lambda df: df.where("id = 2"), ["2024-01-01"])
    write_parquet_atomically(
        tmp_path / "data/0-being-written/day=2024-01-01", [], LAYOUT.schema
    )
    assert (table.replaced_folders(3600), table.replaced_folders(0)) == (
        [],
        [str(replaced_folder)],
    )
    assert not any(str(replaced_folder) in file for file in table.read().inputFiles())


def test_compaction_skips_compacted_folders_until_threshold_is_exceeded(
    spark, table, monkeypatch
):
    monkeypatch.setattr(snapshots, "MAX_FOLDERS_PER_DAY", 2)
    folder_counts = []
    for id_ in range(9):
        table.append(create_dated_df(spark, {id_: 1}))
        table.compact()
        folder_counts.append(len(table.snapshot().folders))
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1]
    assert collect_sorted_values(table.read(), "id") == list(range(9))


def test_partition_column_is_read_from_path(spark, tmp_path):
    write_parquet_atomically(tmp_path / "linename=025", [(1,)], "poll_id bigint")
    assert collect_rows(
        ParquetSource(spark, str(tmp_path), "poll_id bigint, linename string").read()
    ) == [(1, "025")]


def test_open_log_resolves_uri_to_parquet_or_kafka_log(spark):
    assert open_log(spark, "hdfs:///feed/raw") == ParquetLog(spark, "hdfs:///feed/raw")
    assert open_log(spark, "kafka://a:9092,b:9092/raw") == KafkaLog(
        spark, "a:9092,b:9092", "raw"
    )
    with pytest.raises(ValueError, match="topic"):
        open_log(spark, "kafka://a:9092")


def test_kafka_reads_from_earliest_offset_or_starting_timestamp(spark):
    log = open_log(spark, "kafka://a:9092/raw?maxOffsetsPerTrigger=500")
    assert log.read_options()["maxOffsetsPerTrigger"] == "500"
    assert log.read_options()["startingOffsets"] == "earliest"
    assert (
        log.read_options(datetime(1970, 1, 1, 0, 0, 2))["startingTimestamp"] == "2000"
    )


def test_converts_between_kafka_records_and_messages(spark):
    arrived_at = datetime(2025, 3, 30, 1, 30)
    records = [
        (partition, 5, arrived_at.replace(tzinfo=UTC), b"[]") for partition in (0, 1)
    ]
    messages_df = from_kafka_records(
        create_df(
            spark,
            records,
            "partition int, offset bigint, timestamp timestamp, value binary",
        )
    )
    assert collect_rows(messages_df.select("log_partition", "msg_offset")) == [
        (0, 5),
        (1, 5),
    ]
    assert collect_sorted_values(messages_df, "arrived_at") == [arrived_at] * 2
    assert (
        collect_rows(to_kafka_records(messages_df, "clean")) == [("clean", b"[]")] * 2
    )
    routed_df = messages_df.selectExpr("payload", "'line_8' AS topic")
    assert (
        collect_sorted_values(to_kafka_records(routed_df, "clean"), "topic")
        == ["clean.line_8"] * 2
    )


def test_trigger_uses_job_interval_unless_overridden():
    assert StreamRun("checkpoint").trigger(30) == {"processingTime": "30 seconds"}
    assert StreamRun("checkpoint", every_seconds=0).trigger(30) == {
        "processingTime": "0 seconds"
    }
    assert StreamRun("checkpoint", drain=True).trigger(30) == {"availableNow": True}


def test_batch_ids_are_scoped_to_checkpoint(spark, tmp_path):
    for id_ in (1, 2):
        write_parquet_atomically(tmp_path / "input", [(id_,)], "id int")
    source = ParquetSource(spark, f"{tmp_path}/input", "id int", files_per_batch=1)
    batches = []
    for checkpoint in ("first", "first", "second"):
        run = StreamRun.draining(f"{tmp_path}/{checkpoint}")
        run.for_each_batch(
            source.stream(), lambda _df, batch: batches.append(batch)
        ).awaitTermination()
    assert [batch.number for batch in batches] == [0, 1, 0, 1]
    assert len(set(batches)) == 4
