"""Tests for query plan properties that matter at scale: predicate pushdown, shuffles, broadcasts and skew."""

import re
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, least, lit, spark_partition_id

from kerbside.feed.admission import has_complete_key
from kerbside.feed.cleaning import clean, to_clean_messages, unusable_messages
from kerbside.feed.validation import get_valid_predictions, decode
from kerbside.operators.salting import salted_join
from kerbside.plans import boards, store
from kerbside.session import configured, prepare_lookup, new_scratch_path
from kerbside.sources.capture import clean_messages, raw_messages
from tests.compare import collect_sorted_values


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Simulate large tables by disabling automatic broadcast joins and AQE partition coalescing."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, conf):
        yield


def operators(plan: str) -> list[str]:
    """Return the operator names in a physical plan, from the scan upward."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_all_board_filters_are_pushed_down(spark, capture, plan_of):
    (pushed_filters,) = re.findall(
        "PushedFilters: (.*)", plan_of(boards.live_board(spark, capture))
    )
    for predicate in (
        "In(linename",
        "LessThan(timetostation,5)",
        "GreaterThan(timetolive",
        "Or(LessThan(timetolive",
    ):
        assert predicate in pushed_filters


@pytest.mark.parametrize("query", [boards.live_board, store.admit_first])
def test_deduplicates_map_side_before_single_shuffle(spark, capture, plan_of, query):
    plan_nodes = [
        name
        for name in operators(plan_of(query(spark, capture)))
        if name in ("WindowGroupLimit", "Exchange")
    ]
    assert plan_nodes == ["WindowGroupLimit", "Exchange", "WindowGroupLimit"]


def test_payloads_are_parsed_once_in_jvm_without_shuffle(spark, capture, plan_of):
    raw_df = raw_messages(spark, capture).read()
    cleaned_df = clean_messages(spark, capture).read()
    keyed_dfs = [
        df.where(has_complete_key())
        for df in (clean(raw_df), get_valid_predictions(decode(cleaned_df)))
    ]
    for df in (to_clean_messages(clean(raw_df)), unusable_messages(raw_df), *keyed_dfs):
        plan = plan_of(df)
        # One primary parse, plus two in the fallback that only runs for payloads that fail the first.
        assert plan.count("from_json(") == 1 + 2 * plan.count("zip_with(") == 3
        assert not any(
            "Exchange" in name or "Python" in name for name in operators(plan)
        )


def test_lookup_is_broadcast_only_if_measured_size_is_within_threshold(
    spark, plan_of, as_if_large
):
    df = spark.range(1000)
    lookup_df = spark.range(100)
    assert "BroadcastHashJoin" in plan_of(df.join(prepare_lookup(lookup_df), "id"))
    assert "Broadcast" not in plan_of(
        df.join(prepare_lookup(lookup_df, broadcast_bytes=100), "id")
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, as_if_large, tiny_blocks):
    skewed_df = spark.range(10_000).withColumn("key", least("id", lit(100)))
    joined_df = salted_join(
        skewed_df, skewed_df.groupBy("key").count(), ["key"], "id", "count"
    )
    partition_sizes = collect_sorted_values(
        joined_df.groupBy(spark_partition_id()).agg(count("*").alias("rows")), "rows"
    )
    assert sum(partition_sizes) == 10_000 and max(partition_sizes) < 2_000


def test_scratch_path_is_under_session_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "purpose")
