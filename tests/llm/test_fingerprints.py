"""Test Order MinHash against a brute-force k-mer ranking for each part, and check its sensitivity to edits."""

from collections import Counter
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql.functions import lit

from kerbside.llm import fingerprints
from kerbside.llm.fingerprints import (
    KMER_CHARS,
    PART_BITS,
    PARTS,
    add_fingerprints,
    fingerprint_similarity,
    hash_kmer_occurrences,
)
from kerbside.llm.words import mix64
from tests.compare import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.rows import create_df


def compute_similarities(spark, original: str, candidates: list[str]) -> list[float]:
    pairs_df = create_df(spark, enumerate(candidates), SCHEMA).withColumn(
        "original", lit(original)
    )
    fingerprints_df = add_fingerprints(pairs_df, {"text": "one", "original": "other"})
    return [
        value
        for (value,) in collect_rows(
            fingerprints_df.select(fingerprint_similarity("one", "other"))
        )
    ]


@pytest.mark.parametrize("size", [3, 40, 3000])
def test_each_part_selects_its_lowest_ranked_kmers(size):
    kmers = hash_kmer_occurrences(generate_text(Random(size), size).encode())
    for part, selected in enumerate(fingerprints._select_min_kmers(kmers).tolist()):
        hashes = zip(
            kmers.tolist(),
            mix64(kmers ^ fingerprints._SEEDS[part]).tolist(),
            strict=True,
        )
        ranks = [
            (
                (0, base_hash)
                if base_hash >> (64 - PART_BITS) == part
                else (1, seeded_hash)
            )
            for base_hash, seeded_hash in hashes
        ]
        assert sorted(ranks[index] for index in selected) == sorted(ranks)[:2]


def test_kmer_hash_is_unique_per_text_and_occurrence_number():
    occurrences = set()
    for text in ("abracadabra" * 9, "é" * 30 + "abracadabra" * 3 + "é" * 30):
        kmer_counts = Counter()
        for start, kmer_hash in enumerate(
            hash_kmer_occurrences(text.encode()).tolist()
        ):
            kmer = text[start : start + KMER_CHARS]
            kmer_counts[kmer] += 1
            occurrences.add((kmer, kmer_counts[kmer], kmer_hash))
    assert (
        len(occurrences)
        == len({entry[:2] for entry in occurrences})
        == len({entry[2] for entry in occurrences})
    )


def test_similarity_decreases_with_edit_count(spark):
    random = Random(0)
    text = generate_text(random, 1000)
    variants = [
        replace_random_words(random, text, edits) for edits in (0, 20, 100, 400)
    ]
    scores = compute_similarities(spark, text, [*variants, generate_text(random, 1000)])
    assert (
        scores[0] == 1
        and scores[-1] < 0.05
        and all(previous > current for previous, current in pairwise(scores))
    )


def test_similarity_is_sensitive_to_kmer_order_and_repetition(spark):
    first = generate_text(Random(1), 500)
    second = generate_text(Random(2), 500)
    swapped, tripled = compute_similarities(
        spark, first + second, [second + first, (first + second) * 3]
    )
    assert 0.3 < swapped < 0.7 and tripled < 0.25


def test_equal_texts_have_equal_fingerprints_and_null_is_treated_as_empty(spark):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, "\x00", "\x00\x00", generate_text(Random(0), 50_000)]
        ),
        (None, "one"),
        (3, "one"),
    ]
    docs = with_conflicting_columns(create_df(spark, rows, SCHEMA), "fingerprint")
    actual = collect_rows(add_fingerprints(docs).select("text", "fingerprint"))
    distinct = {(text or "", fingerprint) for text, fingerprint in actual}
    assert len(actual) == len(rows) and {
        len(fingerprint) for _, fingerprint in actual
    } == {8 * PARTS}
    assert (
        len(distinct)
        == len({text for text, _ in distinct})
        == len({fingerprint for _, fingerprint in distinct})
    )


def test_empty_input_returns_no_rows(spark):
    assert add_fingerprints(documents(spark, [])).collect() == []
