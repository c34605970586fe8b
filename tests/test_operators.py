"""The general operators against plain Python, with groups left whole and with groups split."""

import math
from collections import defaultdict
from random import Random

import pytest
from pyspark.sql.functions import col, count, every, lit, spark_partition_id, when

from kerbside.operators import ordered
from kerbside.operators.chains import select_chain_rows
from kerbside.operators.envelope import upper_envelope
from kerbside.operators.picks import null_safe_anti_join, top_n_per_key
from kerbside.operators.quantiles import group_distributions, quantile, weighted_sum
from tests.compare import assert_same_rows, collect_rows
from tests.rows import create_df


@pytest.fixture(params=["whole", "split"])
def random(request: pytest.FixtureRequest) -> Random:
    """A source of test rows; a test that uses it runs once with ordinary and once with tiny blocks."""
    if request.param == "split":
        request.getfixturevalue("tiny_blocks")
    return Random(request.param)


def generate_skewed_key(random: Random) -> str | None:
    return random.choice(
        ["hot", "hot", "hot", None, None, f"key {random.randrange(20)}"]
    )


def group_by_key(rows: list[tuple]) -> dict[object, list[tuple]]:
    groups = defaultdict(list)
    for key, *rest in rows:
        groups[key].append(tuple(rest))
    return groups


def compute_expected_scan(values: list[int | None], index: int) -> tuple:
    parts = values[:index], values[index + 1 :], values
    earlier, later, known = (
        [value for value in part if value is not None] for part in parts
    )
    return (
        values[index - 1] if index else None,
        values[index + 1] if index + 1 < len(values) else None,
        next(iter(earlier), None),
        next(reversed(earlier), None),
        next(iter(later), None),
        max(earlier, default=None),
        sum(earlier),
        sum(later),
        sum(known) if known else None,
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_scans_equal_plain_windows(spark, random, keys):
    def sparse_value(position: int) -> int | None:
        return (
            None
            if 200 < position < 400 or random.random() < 0.3
            else random.randrange(-50, 50)
        )

    rows = [
        (
            generate_skewed_key(random) if keys else "all",
            position,
            sparse_value(position),
        )
        for position in range(600)
    ]
    value = col("value")
    kinds = (
        ordered.first_before,
        ordered.last_before,
        ordered.first_after,
        ordered.max_before,
    )
    scans = {
        kind.__name__: kind(value)
        for kind in (*kinds, ordered.sum_before, ordered.sum_after, ordered.group_sum)
    }
    shuffled = create_df(
        spark, random.sample(rows, len(rows)), "key string, position int, value int"
    )
    groups = ordered.OrderedGroups.of(shuffled, keys, ["position"])
    scanned = groups.scan(
        previous=ordered.previous(value), following=ordered.following(value), **scans
    ).rows
    expected = [
        (position, *compute_expected_scan([value for _, value in group], index))
        for group in group_by_key(rows).values()
        for index, (position, _) in enumerate(group)
    ]
    assert_same_rows(
        collect_rows(
            scanned.select("position", "previous.value", "following.value", *scans)
        ),
        expected,
    )


def test_a_key_with_a_third_of_the_rows_is_spread_over_several_tasks(spark):
    rows = spark.range(900_000).select(
        "id", when(col("id") % 3 == 0, -1).otherwise(col("id") % 999).alias("key")
    )
    numbered = (
        ordered.OrderedGroups.of(rows, ["key"], ["id"])
        .scan(before=ordered.sum_before(lit(1)))
        .rows
    )
    hot = numbered.withColumn("task", spark_partition_id()).where("key = -1")
    tasks = (
        hot.groupBy("task")
        .agg(count("*").alias("rows"), every(col("before") * 3 == col("id")))
        .collect()
    )
    assert all(is_numbered_right for _, _, is_numbered_right in tasks)
    assert (
        sum(task.rows for task in tasks) == 300_000 > max(task.rows for task in tasks)
    )


def test_quantiles_are_the_values_at_their_ranks(spark, random):
    rows = [
        (generate_skewed_key(random), random.choice([None, 7.0, random.uniform(-9, 9)]))
        for _ in range(900)
    ]
    rows += [("only nulls", None), *(("twenty", float(value)) for value in range(20))]
    percents = (1, 50, 95, 100)
    groups = group_distributions(
        create_df(spark, rows, "key string, value double"), ["key"], "value"
    )
    found = groups.agg(
        weighted_sum(lit(1)), *(quantile("value", percent) for percent in percents)
    )
    expected = []
    for key, group in group_by_key(rows).items():
        values = sorted(value for (value,) in group if value is not None) or [None]
        expected.append(
            (
                key,
                len(group),
                *(values[math.ceil(p * len(values) / 100) - 1] for p in percents),
            )
        )
    assert_same_rows(collect_rows(found), expected)


def test_chains_skip_ahead_until_the_key_is_free(spark, random):
    rows = [
        (
            generate_skewed_key(random) or "warm",
            time,
            time + random.choice([1, 2, 10, 30]),
        )
        for time in range(400)
    ]
    rows += [("blocked", time, None if time == 30 else time + 1) for time in range(60)]
    free_at, expected = {}, []
    for key, time, frees in rows:
        if free_at.get(key, time) is not None and free_at.get(key, time) <= time:
            free_at[key] = frees
            expected.append((key, time, frees))
    picked = select_chain_rows(
        create_df(spark, rows, "key string, time int, frees int"),
        ["key"],
        "time",
        "frees",
    )
    assert_same_rows(collect_rows(picked), expected)


def test_the_envelope_holds_intervals_of_any_length(spark):
    random, rows = Random(1), []
    for top in random.sample(range(400), 400):
        start = random.choice([-70_000, 0, 65_500, 115_000_000]) + random.randrange(600)
        rows.append(
            (
                generate_skewed_key(random),
                start,
                start + random.choice([-1, 0, 1, 5, 20, 256, 700, 70_000, 2**33]),
                top,
            )
        )
    expected = []
    for key, intervals in group_by_key(rows).items():
        since, on_top = None, None
        for point in sorted(
            {point for start, end, _ in intervals for point in (start, end)}
        ):
            top = max(
                (top for start, end, top in intervals if start <= point < end),
                default=None,
            )
            if top != on_top:
                expected += [] if on_top is None else [(key, since, point, on_top)]
                since, on_top = point, top
    envelope = upper_envelope(
        create_df(spark, rows, "key string, start bigint, end bigint, top int"), ["key"]
    )
    assert_same_rows(collect_rows(envelope), expected)


def test_picks_treat_null_like_any_value(spark):
    rows = create_df(
        spark, [(None, 3), (None, 1), (None, 2), ("a", None)], "key string, value int"
    )
    top_two = top_n_per_key(rows, ["key"], ["value"], 2, "rank")
    assert_same_rows(
        collect_rows(top_two), [(None, 1, 1), (None, 2, 2), ("a", None, 1)]
    )
    assert collect_rows(null_safe_anti_join(rows, top_two, ["key", "value"])) == [
        (None, 3)
    ]
