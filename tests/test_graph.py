"""Tests that compare the graph operators with plain Python results on long chains and high-degree nodes."""

import math
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    every,
    expr,
    sort_array,
    spark_partition_id,
    when,
)

from kerbside.operators.graph import (
    EDGES_PER_SALT_BUCKET,
    chain_positions,
    connected_components,
    shortest_paths,
)
from kerbside.operators.salting import ROWS_PER_PART, SkewSafeLookup
from kerbside.session import (
    BROADCAST_BYTES,
    UNKNOWN_SIZE_BYTES,
    checkpoint_dataframe,
    estimate_size_bytes,
)
from tests.compare import assert_same_rows, collect_rows
from tests.rows import create_df


@pytest.mark.parametrize("is_timed", [False, True])
def test_shortest_paths_match_bellman_ford(spark, is_timed):
    rng = Random(1)
    endpoints = [
        (rng.choice([0, *rng.sample(range(40), 3)]), rng.randrange(40))
        for _ in range(120)
    ]
    edges = [
        (source, target, rng.randrange(60), rng.choice([0, 1, 5, 20]))
        for source, target in endpoints
    ]
    distances = {0: 10}
    for _ in edges:
        for source, target, departure_time, cost in edges:
            if source in distances and (
                not is_timed or distances[source] <= departure_time
            ):
                distances[target] = min(
                    distances.get(target, math.inf),
                    (departure_time if is_timed else distances[source]) + cost,
                )
    edges_df = create_df(
        spark, edges, "source int, target int, departs bigint, cost int"
    )
    origins_df = create_df(spark, [(0, 10)], "node int, label int")
    assert_same_rows(
        collect_rows(
            shortest_paths(
                edges_df if is_timed else edges_df.drop("departs"), origins_df
            )
        ),
        list(distances.items()),
    )


def test_shortest_paths_prefer_long_low_cost_chain_over_direct_edge_to_hub(spark):
    hub = 40
    leaves = range(100, 100 + 5 * EDGES_PER_SALT_BUCKET)
    edges = [
        (0, hub, 1000),
        *((node, node + 1, 1) for node in range(hub)),
        *((hub, leaf, leaf) for leaf in leaves),
    ]
    edges_df = create_df(spark, edges, "source int, target int, cost int")
    origins_df = create_df(spark, [(0, 0)], "node int, label int")
    expected = [
        *((node, node) for node in range(hub + 1)),
        *((leaf, hub + leaf) for leaf in leaves),
    ]
    assert_same_rows(collect_rows(shortest_paths(edges_df, origins_df)), expected)


def test_connected_components_handle_long_chains_and_hubs(spark):
    chain = [f"chain {n:03}" for n in range(300)]
    star = [f"star {n}" for n in range(400)]
    isolated_nodes = ["a", "b"]
    edges = [*pairwise(chain), *((leaf, star[200]) for leaf in star), ("a", "a")]
    nodes_df = create_df(
        spark, [(name,) for name in (*chain, *star, *isolated_nodes)], "node string"
    )
    components_df = connected_components(
        nodes_df, create_df(spark, edges, "source string, target string")
    )
    components = [
        nodes
        for _, nodes in components_df.groupBy("component")
        .agg(sort_array(collect_list("node")))
        .collect()
    ]
    assert sorted(components) == sorted([chain, sorted(star), ["a"], ["b"]])


def test_size_estimates_stay_bounded_across_iterative_joins(spark):
    df = spark.range(3)
    for _ in range(8):
        df = checkpoint_dataframe(df.join(df, "id"))
        assert estimate_size_bytes(df) <= UNKNOWN_SIZE_BYTES
    assert_same_rows(collect_rows(df), [(0,), (1,), (2,)])


def test_lookup_too_large_to_broadcast_spreads_hot_key_across_partitions(spark):
    hot_key_row_count = 8 * ROWS_PER_PART
    lookup = SkewSafeLookup.of(
        spark.range(600_000).selectExpr("id AS follower", "-id AS leader"), "follower"
    )
    assert lookup.size > BROADCAST_BYTES
    join_key = when(col("id") < hot_key_row_count, 7).when(
        col("id") % 2 == 0, col("id")
    )
    joined_df = lookup.join(
        spark.range(700_000).select(join_key.alias("source")), "source"
    )
    is_correct = col("leader").eqNullSafe(when(col("source") < 600_000, -col("source")))
    partition_stats = (
        joined_df.withColumn("task", spark_partition_id())
        .groupBy("task")
        .agg(
            count("*").alias("rows"),
            expr("count_if(source = 7) AS hub"),
            every(is_correct).alias("right"),
        )
        .collect()
    )
    assert sum(stats.rows for stats in partition_stats) == 700_000 and all(
        stats.right for stats in partition_stats
    )
    assert max(stats.hub for stats in partition_stats) < hot_key_row_count


def test_chains_start_at_head_and_cycles_at_lowest_rank(spark):
    chain = list(range(70))
    cycle = list(range(100, 108))
    nodes = [
        (node, -node if node in (30, 103) else 0) for node in (*chain, *cycle, 200, 300)
    ]
    edges = [*pairwise(chain), *pairwise([*cycle, 100]), (300, 300)]
    positions_df = chain_positions(
        create_df(spark, nodes, "node int, rank int"),
        create_df(spark, edges, "source int, target int"),
    )
    expected = [
        *((node, 0, node) for node in chain),
        *((node, 103, (node - 103) % 8) for node in cycle),
    ]
    assert_same_rows(
        collect_rows(positions_df), [*expected, (200, 200, 0), (300, 300, 0)]
    )
