"""Tests for input partition sizing: how much source data each task reads."""

from pathlib import Path
from random import Random

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, spark_partition_id

from kerbside.session import cached, configured
from kerbside.sources.capture import HISTORY_SCHEMA, prediction_log
from kerbside.sources.logs import MESSAGE_SCHEMA, ParquetLog
from kerbside.streaming.end_to_end import FeedToBoard
from kerbside.streaming.run import StreamRun
from tests.compare import collect_sorted_values
from tests.rows import as_json, at, write_parquet_atomically, message, make_prediction

# Simulate a source large enough that Spark does not split it further just to use every core.
MIN_ONE_PARTITION_CONF = {"spark.sql.files.minPartitionNum": "1"}


def generate_incompressible_text(seed: int) -> str:
    """Generate 3 MB of synthetic text that compresses poorly."""
    return Random(seed).randbytes(1_500_000).hex()


def count_rows_per_partition(df: DataFrame) -> list[int]:
    return collect_sorted_values(
        df.groupBy(spark_partition_id()).agg(count("*").alias("rows")), "rows"
    )


def get_cached_bytes(spark: SparkSession) -> dict[int, int]:
    jvm_context = spark.sparkContext._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    return {
        rdd.id(): rdd.memSize() + rdd.diskSize()
        for rdd in jvm_context.getRDDStorageInfo()
    }


@pytest.fixture
def bulky_capture(tmp_path: Path) -> str:
    for n in range(6):
        write_parquet_atomically(
            tmp_path / "prediction_log.parquet",
            [make_prediction(log_id=n, towards=generate_incompressible_text(n))],
            HISTORY_SCHEMA,
        )
    return str(tmp_path)


@pytest.mark.parametrize(
    ("own_limit", "expected"), [("128MB", [2] * 3), ("4m", [1] * 6)]
)
def test_batch_read_caps_partition_size_and_preserves_session_conf(
    spark, bulky_capture, own_limit, expected
):
    with configured(
        spark, MIN_ONE_PARTITION_CONF | {"spark.sql.files.maxPartitionBytes": own_limit}
    ):
        original_conf = spark.conf.getAll
        assert (
            count_rows_per_partition(prediction_log(spark, bulky_capture).read())
            == expected
        )
        assert spark.conf.getAll == original_conf


def test_repeated_read_preserves_cache_and_leaves_no_temp_views(spark, bulky_capture):
    with cached(prediction_log(spark, bulky_capture).read()) as cached_df:
        prediction_log(spark, bulky_capture).read()
        assert cached_df.storageLevel.useMemory
    assert spark.sql("SHOW VIEWS IN global_temp LIKE 'scan_*'").isEmpty()


def test_streaming_read_caps_partition_size(spark, bulky_capture):
    partition_sizes = []
    run = StreamRun.draining(bulky_capture)
    with configured(spark, MIN_ONE_PARTITION_CONF):
        stream_df = prediction_log(spark, bulky_capture).stream()
        run.for_each_batch(
            stream_df,
            lambda batch_df, _: partition_sizes.append(
                count_rows_per_partition(batch_df)
            ),
        ).awaitTermination()
    assert partition_sizes == [[2] * 3]


def test_raw_message_backlog_is_cached_in_small_partitions(
    spark, tmp_path, monkeypatch
):
    for n in range(6):
        write_parquet_atomically(
            tmp_path / "log",
            [message(n, [{"towards": generate_incompressible_text(n)}], at(n))],
            MESSAGE_SCHEMA,
        )
    partition_sizes = []
    monkeypatch.setattr(
        FeedToBoard,
        "_take",
        lambda _, messages_df, *args: partition_sizes.append(
            count_rows_per_partition(messages_df)
        ),
    )
    with configured(spark, MIN_ONE_PARTITION_CONF):
        FeedToBoard(
            spark, ParquetLog(spark, f"{tmp_path}/log"), str(tmp_path)
        ).board_at(at(60))
    assert partition_sizes == [[2] * 3]


def test_raw_message_row_group_is_not_cached_uncompressed(spark, tmp_path, monkeypatch):
    # Each message has 1 MB of synthetic padding that compresses to almost nothing on disk.
    padded_records = [
        as_json(make_prediction(vehicleid=f"V{n}"), remark="x" * 10**6)
        for n in range(20)
    ]
    write_parquet_atomically(
        tmp_path / "log",
        [message(n, [record]) for n, record in enumerate(padded_records)],
        MESSAGE_SCHEMA,
    )
    job = FeedToBoard(spark, ParquetLog(spark, f"{tmp_path}/log"), str(tmp_path))
    already_cached = get_cached_bytes(spark)
    original_rewrite = job.table.rewrite
    cache_sizes = []

    def measure_and_rewrite(*args) -> None:
        cache_sizes.append(
            sum(
                size
                for rdd_id, size in get_cached_bytes(spark).items()
                if rdd_id not in already_cached
            )
        )
        original_rewrite(*args)

    monkeypatch.setattr(job.table, "rewrite", measure_and_rewrite)
    assert sorted(collect_sorted_values(job.board_at(at(60)), "vehicleid")) == sorted(
        f"V{n}" for n in range(20)
    )
    assert len(cache_sizes) == 1 and 0 < cache_sizes[0] < 10**6
