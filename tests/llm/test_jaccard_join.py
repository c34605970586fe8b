"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from kerbside.llm import jaccard_join as join
from kerbside.llm import set_cliques, set_trie
from tests.compare import assert_same_rows, collect_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.rows import create_df


def make_numbered_words(count: int, start: int = 0) -> str:
    return " ".join(f"w{number}" for number in range(start, start + count))


@pytest.fixture
def sent(monkeypatch) -> list[int]:
    """Record the number of sets that each join sends to tiles."""
    counts, map_groups = [], join.map_groups_in_turn

    def map_groups_spy(tiles, *args):
        counts.append(tiles.count())
        return map_groups(tiles, *args)

    monkeypatch.setattr(join, "map_groups_in_turn", map_groups_spy)
    return counts


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(4, 5), Fraction(1)])
def test_trie_traversal_matches_brute_force(threshold):
    random = Random(0)
    indexed, probes = (
        [set(random.sample(range(12), random.randint(1, 12))) for _ in range(n)]
        for n in (90, 60)
    )
    candidate_mask = np.random.default_rng(0).random((90, 60)) < 0.9
    expected = np.array(
        [
            [len(left & right) >= threshold * len(left | right) for right in probes]
            for left in indexed
        ]
    )
    arrays = (
        [np.array(sorted(elements)) for elements in side] for side in (indexed, probes)
    )
    assert (
        set_trie.find_similar_pairs(*arrays, threshold, candidate_mask)
        == (expected & candidate_mask)
    ).all() and expected.any()


def test_trie_counts_shared_prefix_once_and_prunes_subtrees_that_cannot_match(
    monkeypatch,
):
    counted_elements = []
    count_among = set_trie._ProbeBitmapIndex.count_among

    def count_among_spy(bitmap_index, elements, probes):
        counted_elements.extend(elements)
        return count_among(bitmap_index, elements, probes)

    monkeypatch.setattr(set_trie._ProbeBitmapIndex, "count_among", count_among_spy)
    similar_sets = [np.append(np.arange(100), 100 + number) for number in range(50)]
    undersized_sets = [np.arange(200, 210)] * 2
    matches = set_trie.find_similar_pairs(
        [*similar_sets, *undersized_sets],
        [np.arange(100)],
        Fraction(4, 5),
        np.ones((52, 1), bool),
    )
    assert matches.sum() == 50 and len(counted_elements) == 100


def test_clusters_chains_boilerplate_and_edge_cases_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(join, "BLOCK_WEIGHT", 30_000)
    random = Random(0)
    base_text, boilerplate, long_text, *chain = (
        generate_text(random, size) for size in (120, 70, 20_000, 99)
    )
    for _ in range(15):
        chain.append(replace_random_words(random, chain[-1], 1))
    originals = [generate_text(random, random.randrange(5, 150)) for _ in range(40)]
    texts = [
        *(
            replace_random_words(random, base_text, random.randrange(4))
            for _ in range(120)
        ),
        *(
            f"{boilerplate} {generate_text(random, random.randrange(1, 40))}"
            for _ in range(60)
        ),
        *(
            *originals,
            *(
                replace_random_words(random, text, random.randrange(4))
                for text in originals
            ),
        ),
        *(
            *chain,
            long_text,
            replace_random_words(random, long_text, 300),
            *EDGE_CASE_TEXTS * 2,
            "A b",
            "a\nB",
            "É",
            "é",
            "b a",
        ),
        *(make_numbered_words(count) for count in (83, 84, 104, 129, 130)),
    ]
    random.shuffle(texts)
    rows = [
        *enumerate(texts, -50),
        (None, base_text),
        (-50, texts[0]),
        (-50, "same id, other text"),
        (-49, base_text),
    ]
    docs = with_conflicting_columns(
        create_df(spark, rows, SCHEMA).repartition(3),
        "node",
        "digest",
        "n_links",
        "component_id",
    )
    assert_same_rows(
        collect_rows(join.jaccard_join(docs)), brute_force.jaccard_join(rows)
    )


def test_custom_threshold_and_shingle_size_on_small_vocabulary_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr("kerbside.operators.salting.BROADCAST_BYTES", -1)
    random = Random(1)
    rows = list(
        enumerate(
            " ".join(random.choices("abcde", k=random.randrange(25)))
            for _ in range(300)
        )
    )
    result_df = join.jaccard_join(
        create_df(spark, rows, SCHEMA), threshold=0.6, words=2
    )
    assert_same_rows(
        collect_rows(result_df), brute_force.jaccard_join(rows, Fraction(3, 5), 2)
    )


def test_templated_pages_are_compared_with_template_but_not_each_other(spark, sent):
    template = make_numbered_words(100)
    pages = [
        f"{template} {make_numbered_words(16, 100 * page)}" for page in range(1, 3001)
    ]
    # Two pages can each have at most twelve unique words and still meet the threshold.
    similar_pages = [
        f"{template} {make_numbered_words(12, -100 * page)}" for page in (1, 2)
    ]
    result_df = join.jaccard_join(documents(spark, [template, *similar_pages, *pages]))
    counts = collect_rows(result_df.groupBy("component_id", "n_links").count())
    assert_same_rows(counts, [(0, 3002, 1), (0, 2, 2), (0, 1, 3000)])
    assert sent[0] < 3050


def test_short_texts_and_templated_pages_link_to_their_extended_copies(spark):
    short_texts = [
        make_numbered_words(count, 100 * pair)
        for pair in range(1, 201)
        for count in (9, 10)
    ]
    template = make_numbered_words(68)
    pages = [
        f"{template} {make_numbered_words(count, -100 * pair)}"
        for pair in range(1, 151)
        for count in (16, 36)
    ]
    rows = list(enumerate([*short_texts, *pages]))
    assert_same_rows(
        collect_rows(join.jaccard_join(create_df(spark, rows, SCHEMA))),
        brute_force.jaccard_join(rows),
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5)])
def test_min_pairwise_similarity_of_sets_near_centre_equals_threshold(threshold):
    subsets = (np.flatnonzero(bits >> np.arange(13) & 1) for bits in range(2**13))
    clique = [
        set(elements)
        for elements in subsets
        if set_cliques.is_near_centre(elements, np.arange(10), threshold)
    ]
    assert (
        min(
            Fraction(len(left & right), len(left | right))
            for left, right in combinations(clique, 2)
        )
        == threshold
    )


def test_large_near_duplicate_cluster_is_fully_linked_without_pairwise_comparison(
    spark, sent
):
    random = Random(2)
    original = make_numbered_words(150).split()
    edit_positions = (random.randrange(150) for _ in range(6000))
    near_duplicates = [
        " ".join([*original[:pos], f"own{number}", *original[pos + 1 :]])
        for number, pos in enumerate(edit_positions)
    ]
    result_df = join.jaccard_join(
        documents(spark, [*near_duplicates, *near_duplicates[:10]])
    )
    assert collect_rows(result_df.groupBy("component_id", "n_links").count()) == [
        (0, 6009, 6010)
    ]
    assert sent[0] < 6000


def test_overlapping_cliques_and_their_neighbours_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(join, "MIN_BLOCK_SETS", 8)
    random = Random(3)
    base_text = generate_text(random, 160)
    originals = [
        base_text,
        replace_random_words(random, base_text, 2),
        replace_random_words(random, base_text, 4),
        generate_text(random, 130),
    ]
    texts = [
        f"{replace_random_words(random, original, random.choice([0, 1, 1, 2, 3, 5]))} {generate_text(random, random.choice([0, 0, 3, 24]))}"
        for original in originals * 90
    ]
    rows = list(enumerate(texts))
    assert_same_rows(
        collect_rows(join.jaccard_join(create_df(spark, rows, SCHEMA))),
        brute_force.jaccard_join(rows),
    )


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    text = make_numbered_words(50)
    rows = [
        (1, text),
        (1, text),
        (2, f"{text} more"),
        (3, make_numbered_words(50, 20)),
        (4, None),
        (5, None),
        (None, text),
    ]
    deduped_df = join.drop_near_duplicates(
        with_conflicting_columns(create_df(spark, rows, SCHEMA), "id").select(
            "id", "text", "doc_id"
        )
    )
    assert_same_rows(
        collect_rows(deduped_df),
        [("extra", text, doc_id) for doc_id, text in (rows[0], *rows[3:])],
    )


def test_empty_input_returns_no_rows(spark):
    assert join.jaccard_join(documents(spark, [])).collect() == []
