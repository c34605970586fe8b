"""Test near-duplicate embedding detection against a brute-force pairwise comparison."""

import math

import numpy as np

from kerbside.llm import embedding_dedup
from kerbside.llm.embedding_dedup import link_embeddings, estimate_required_passes
from tests.compare import assert_same_rows, collect_rows
from tests.llm.brute_force import find_connected_components
from tests.llm.corpora import with_conflicting_columns
from tests.rows import create_df

SCHEMA = "vec_id bigint, embedding array<double>"


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def generate_vectors_at_cosine(
    random: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    noise = random.normal(size=vectors.shape)
    orthogonal = unit(noise - vectors * (noise * vectors).sum(axis=1, keepdims=True))
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def build_expected_rows(adjacency: np.ndarray) -> list[tuple]:
    components = find_connected_components(
        range(len(adjacency)), lambda i, j: adjacency[i, j]
    )
    return [
        (vec_id, n_links, component_id, vec_id == component_id)
        for vec_id, (n_links, component_id) in enumerate(components)
    ]


def test_high_recall_at_threshold_with_no_false_positives(spark):
    random = np.random.default_rng(0)
    above, below = unit(random.normal(size=(2, 2000, 64)))
    vectors = np.concatenate(
        [
            above,
            generate_vectors_at_cosine(random, above, 0.9001),
            below,
            generate_vectors_at_cosine(random, below, 0.8999),
        ]
    )
    df = create_df(
        spark, enumerate(vectors.tolist()), "vec_id bigint, embedding array<float>"
    )
    linked_rows = collect_rows(
        link_embeddings(df)
        .where("n_links > 0")
        .select("vec_id", "n_links", "component_id")
    )
    assert all(
        vec_id < 4000 and (n_links, component_id) == (1, vec_id % 2000)
        for vec_id, n_links, component_id in linked_rows
    )
    assert len(linked_rows) >= 0.99 * 4000


def test_cluster_chain_and_duplicates_match_brute_force(spark):
    random = np.random.default_rng(1)
    cluster = generate_vectors_at_cosine(
        random, np.repeat(unit(random.normal(size=(1, 32))), 300, axis=0), 0.95
    )
    chain = np.pad(
        [[math.cos(step * 0.4), math.sin(step * 0.4)] for step in range(12)],
        [(0, 0), (0, 30)],
    )
    vectors = random.permutation(
        np.concatenate([cluster, chain, chain[:3], unit(random.normal(size=(500, 32)))])
    )
    result_df = link_embeddings(create_df(spark, enumerate(vectors.tolist()), SCHEMA))
    assert_same_rows(
        collect_rows(result_df), build_expected_rows(vectors @ vectors.T >= 0.9)
    )


def test_near_duplicate_cluster_larger_than_window_keeps_all_links(spark):
    random = np.random.default_rng(3)
    cluster = generate_vectors_at_cosine(
        random, np.repeat(unit(random.normal(size=(1, 64))), 3000, axis=0), 0.995
    )
    vectors = np.concatenate([cluster, unit(random.normal(size=(6000, 64)))])
    result_df = link_embeddings(
        create_df(spark, enumerate(vectors.tolist()), SCHEMA), window=32, passes=4
    )
    assert collect_rows(
        result_df.where("n_links > 0").groupBy("n_links", "component_id").count()
    ) == [(2999, 0, 3000)]


def test_links_are_union_of_window_matches_across_passes(spark):
    vectors = unit(np.random.default_rng(2).normal(size=(400, 16)))
    candidate_mask = np.zeros((400, 400), bool)
    for planes in embedding_dedup._generate_hyperplanes(16, 3, 0):
        ranks = (
            np.packbits(vectors @ planes > 0, axis=1)
            .view(">i8")
            .ravel()
            .argsort()
            .argsort()
        )
        candidate_mask |= np.abs(ranks[:, None] - ranks) <= 4
    result_df = link_embeddings(
        create_df(spark, enumerate(vectors.tolist()), SCHEMA),
        threshold=0.5,
        window=4,
        passes=3,
    )
    assert_same_rows(
        collect_rows(result_df),
        build_expected_rows(candidate_mask & (vectors @ vectors.T >= 0.5)),
    )


def test_invalid_vectors_have_no_links_and_duplicate_rows_are_linked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    valid_rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, 1e299]),
        (22, [1e-320, 0.0]),
        (23, [1.0, 0.0, 0.0]),
    ]
    df = create_df(
        spark, [*enumerate(invalid_vectors), *valid_rows, (None, [1.0, 0.0])], SCHEMA
    )
    expected = [
        *((vec_id, 0, vec_id, True) for vec_id in (*range(12), 23, None)),
        *((vec_id, 3, 20, vec_id == 20) for vec_id in (20, 20, 21, 22)),
    ]
    assert_same_rows(
        collect_rows(
            link_embeddings(with_conflicting_columns(df, "kept", "node", "rank"))
        ),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert link_embeddings(create_df(spark, [], SCHEMA)).collect() == []


def test_required_passes_increase_with_vector_count():
    assert (
        estimate_required_passes(0)
        == estimate_required_passes(10_000)
        < estimate_required_passes(10**7)
        < estimate_required_passes(10**10)
        < 400
    )
