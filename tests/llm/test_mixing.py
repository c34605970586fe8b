"""Test source mixing against a sequential earliest-deadline-first reference scheduler."""

import math
from collections import Counter
from fractions import Fraction
from random import Random

import pytest

from kerbside.llm.mixing import (
    MIX_COLUMNS,
    WEIGHT_PARTS,
    Mixture,
    mix_sources,
    select_mixed_documents,
)
from kerbside.session import configured
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import with_conflicting_columns
from tests.rows import create_df

SCHEMA = "doc_id bigint, source string"


def sources(spark, sizes: dict[str | None, int]):
    return create_df(spark, enumerate(Counter(sizes).elements()), SCHEMA)


def schedule_earliest_deadline_first(shares: dict, block_counts: dict) -> list:
    """Return the source assigned to each slot, stopping when the selected source has no blocks left."""
    weights = {
        source: Fraction(share, sum(shares.values()))
        for source, share in shares.items()
    }
    consumed, schedule = Counter(), []
    while True:
        released = [
            source
            for source in shares
            if math.floor(consumed[source] / weights[source]) <= len(schedule)
        ]
        source = min(
            released,
            key=lambda source: math.ceil((consumed[source] + 1) / weights[source]),
        )
        if consumed[source] == block_counts[source]:
            return schedule
        consumed[source] += 1
        schedule.append(source)


@pytest.mark.parametrize(
    "shares",
    [{"a": 11, "b": 7, "c": 3, None: 2}, {"a": 9, **dict.fromkeys("bcdefghij", 1)}],
)
def test_slots_meet_deadlines_and_sources_stay_within_one_block_of_target(
    spark, shares
):
    docs = sources(spark, {source: 30 * share + 9 for source, share in shares.items()})
    rows = (
        mix_sources(docs, Mixture(shares), block_size=3).orderBy("position").collect()
    )
    mixed_rows = [row for row in rows if row.in_mix]
    assert len(rows) == docs.count() and [row.position for row in mixed_rows] == list(
        range(len(mixed_rows))
    )
    expected = schedule_earliest_deadline_first(
        shares, {source: 10 * share + 3 for source, share in shares.items()}
    )
    assert [row.source for row in mixed_rows] == [
        source for source in expected for _ in range(3)
    ]
    assert all(row.release <= row.slot < row.deadline for row in rows)
    consumed, period = Counter(), sum(shares.values())
    for count, row in enumerate(mixed_rows, 1):
        consumed[row.source] += 1
        assert all(
            abs(consumed[source] - Fraction(count * share, period)) < 3
            for source, share in shares.items()
        )


@pytest.mark.parametrize("seed", range(2))
def test_schedule_built_in_short_segments_matches_reference(spark, monkeypatch, seed):
    monkeypatch.setattr("kerbside.llm.mixing.STRETCH_SLOTS", 1)
    random = Random(seed)
    shares = {
        source: random.randint(1, random.choice([3, 40, 2000]))
        for source in "abcdefghijklm"
    }
    mixed_rows = select_mixed_documents(
        sources(spark, shares), Mixture(shares), block_size=1
    ).collect()
    assert [row.source for row in mixed_rows] == schedule_earliest_deadline_first(
        shares, shares
    )


@pytest.mark.parametrize("seed", range(2))
def test_schedule_with_equal_shares_matches_reference(spark, monkeypatch, seed):
    monkeypatch.setattr("kerbside.llm.mixing.STRETCH_SLOTS", 1)
    random = Random(seed)
    shares = {
        f"site {n:03}": random.choice([1, 1, 2, 2, 3, 4, 6, 12, 25]) for n in range(150)
    }
    mixed_rows = select_mixed_documents(
        sources(spark, shares), Mixture(shares), block_size=1
    ).collect()
    assert [row.source for row in mixed_rows] == schedule_earliest_deadline_first(
        shares, shares
    )


def test_many_sources_keep_individual_weights_and_stay_within_one_block_of_target(
    spark,
):
    sizes = {"large": 2000, **{f"site {n}": 2 for n in range(5000)}}
    docs = sources(spark, sizes)
    period = sum(sizes.values())
    consumed = Counter()
    rows = (
        mix_sources(docs, Mixture.tempered(docs, 1, block_size=1), block_size=1)
        .orderBy("position")
        .collect()
    )
    assert [row.position for row in rows if row.in_mix] == list(range(period))
    for row in rows:
        weight = Fraction(sizes[row.source], period)
        assert (row.weight, row.block) == (float(weight), consumed[row.source])
        assert row.position * weight - 1 < row.block < (row.position + 1) * weight
        consumed[row.source] += 1


def test_small_sources_keep_all_documents_in_skewed_corpus(spark):
    docs = sources(spark, {"large": 40_000, "rare": 3, "small": 800})
    counts_df = (
        select_mixed_documents(docs, Mixture.tempered(docs)).groupBy("source").count()
    )
    block_counts = {"large": 10_000, "rare": 1, "small": 200}
    targets = {
        **block_counts,
        "large": math.ceil(100 * 10_201 / (100 + 1 + math.sqrt(200))),
    }
    expected_large_count = 4 * schedule_earliest_deadline_first(
        targets, block_counts
    ).count("large")
    assert dict(collect_rows(counts_df)) == {
        "large": expected_large_count,
        "rare": 3,
        "small": 800,
    }


def test_sources_smaller_than_one_block_do_not_end_mix_early(spark):
    docs = sources(spark, {"large": 2000, **{f"site {n}": 1 for n in range(5000)}})
    assert (
        select_mixed_documents(docs, Mixture.tempered(docs, exponent=1)).count() == 7000
    )


def test_token_weighted_mix_stays_within_one_block_plus_one_document_of_target(spark):
    random = Random(0)
    shares = {"books": 1, "posts": 3}
    doc_sizes = [("books", random.randint(200, 900)) for _ in range(60)]
    doc_sizes += [("posts", random.randint(1, 40)) for _ in range(3000)]
    docs = create_df(
        spark,
        [(doc_id, *row) for doc_id, row in enumerate(doc_sizes)],
        f"{SCHEMA}, n_tokens bigint",
    )
    consumed = Counter()
    for row in select_mixed_documents(
        docs, Mixture(shares), block_size=256, size="n_tokens"
    ).collect():
        consumed[row.source] += row.n_tokens
        assert all(
            abs(consumed[source] - consumed.total() * share / 4) < 256 + 900
            for source, share in shares.items()
        )
    assert consumed["posts"] == sum(
        n_tokens for source, n_tokens in doc_sizes if source == "posts"
    )


def test_null_and_nonpositive_sizes_count_as_one_even_if_size_column_is_overwritten(
    spark,
):
    docs = create_df(
        spark,
        [(1, "a", None), (1, "a", 0), (1, "a", -5), (1, "a", 7), (1, "a", 7)],
        f"{SCHEMA}, Weight int",
    )
    mixture = Mixture.tempered(docs, block_size=1, size="weight")
    mixed_df = mix_sources(docs, mixture, block_size=1, size="weight")
    assert mixture == Mixture({"a": 17}) and mixed_df.columns == [
        "doc_id",
        "source",
        *MIX_COLUMNS,
    ]
    assert sorted(row.position for row in mixed_df.where("in_mix").collect()) == [
        0,
        1,
        2,
        3,
        10,
    ]


def test_order_depends_on_seed_but_not_on_partitioning(spark):
    docs = sources(spark, {"a": 40, "b": 20})
    mixture = Mixture.of_weights({"a": 0.5, "b": 0.25})
    baseline, reseeded = (
        collect_rows(select_mixed_documents(docs, mixture, seed=seed))
        for seed in (0, 1)
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            collect_rows(select_mixed_documents(docs.repartition(5), mixture))
            == baseline
            != reseeded
        )
    assert_same_rows(baseline, collect_rows(docs))


def test_handles_unweighted_sources_null_ids_duplicates_and_conflicting_columns(
    spark, capsys
):
    docs = create_df(
        spark, [(1, "a"), (1, "a"), (None, "a"), (2, "unnamed"), (3, "zero")], SCHEMA
    )
    mixed_df = mix_sources(
        with_conflicting_columns(docs, "slot", "lane", "row", "stream"),
        Mixture({"a": 1, "zero": 0}),
    )
    assert mixed_df.columns == [
        "doc_id",
        "source",
        "lane",
        "row",
        "stream",
        "odd.name",
        *MIX_COLUMNS,
    ]
    expected = [
        *(("a", 1.0, position, True) for position in range(3)),
        ("unnamed", 0, None, False),
        ("zero", 0, None, False),
    ]
    assert_same_rows(
        collect_rows(mixed_df.select("source", "weight", "position", "in_mix")),
        expected,
    )
    mixed_df.explain()
    assert not any(
        keyword in capsys.readouterr().out for keyword in ("Python", "Arrow", "Pandas")
    )


def test_empty_weighted_source_ends_mix_at_its_first_slot(spark):
    assert (
        select_mixed_documents(
            sources(spark, {"a": 9}), Mixture({"a": 1, "b": 1}), block_size=2
        ).count()
        == 2
    )


def test_tempering_downsamples_hot_source_and_preserves_small_sources(spark):
    assert Mixture.tempered(
        sources(spark, {"hot": 900, None: 100}), block_size=1
    ) == Mixture({"hot": 750, None: 100})
    mixture = Mixture.tempered(
        sources(spark, {"hot": 3000, **{f"site {n}": 1 for n in range(6000)}}),
        1,
        block_size=1,
    )
    assert mixture == Mixture({"hot": 3000, **{f"site {n}": 1 for n in range(6000)}})


def test_weights_reduce_to_smallest_integer_shares():
    assert Mixture.of_weights({"a": 0.6, "b": 0.3}, others=0.1) == Mixture(
        {"a": 6, "b": 3}, 1
    )
    with pytest.raises(ValueError, match="round the weights"):
        Mixture.of_weights({"a": WEIGHT_PARTS, "b": 1})
    with pytest.raises(ValueError, match="round the weights"):
        Mixture.of_weights({"a": 1, "b": 0.00001})


def test_empty_input_returns_no_rows(spark):
    assert (
        mix_sources(sources(spark, {}), Mixture.tempered(sources(spark, {}))).collect()
        == []
    )
