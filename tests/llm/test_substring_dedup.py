"""Test substring deduplication against a brute-force count of every sliding window."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from kerbside.llm import substring_dedup
from kerbside.llm.substring_dedup import remove_repeats
from kerbside.llm.words import TokenizedTexts
from tests.compare import assert_same_rows, collect_rows
from tests.llm.brute_force import remove_repeated_windows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.rows import create_df


def assert_dedup_matches_brute_force(spark, rows: list[tuple], window: int) -> None:
    docs = with_conflicting_columns(
        create_df(spark, rows, SCHEMA).repartition(3),
        "spans",
        "key",
        "row",
        "n_words",
        "text_hash",
    )
    result_df = remove_repeats(docs, window)
    assert result_df.columns == [*docs.drop("n_words").columns, "n_words", "n_removed"]
    actual = [
        (row.doc_id, (row.text or "").encode().split(), row.n_words, row.n_removed)
        for row in result_df.collect()
    ]
    word_counts = [len((text or "").encode().split()) for _, text in rows]
    expected = zip(
        rows,
        remove_repeated_windows([text for _, text in rows], window),
        word_counts,
        strict=True,
    )
    assert_same_rows(
        actual,
        [
            (doc_id, words, n_words, n_words - len(words))
            for (doc_id, _), words, n_words in expected
        ],
    )


def test_shared_passages_duplicates_internal_repeats_and_edge_cases_match_brute_force(
    spark,
):
    random = Random(0)
    shared_passage = generate_text(random, 60)
    base_text = generate_text(random, 150)
    long_text = generate_text(random, 20_000)
    partial_window = generate_text(random, 34)
    full_window = generate_text(random, 35)
    texts = [
        *(
            f"{generate_text(random, random.randrange(50))} {shared_passage} {generate_text(random, random.randrange(50))}"
            for _ in range(80)
        ),
        *(
            replace_random_words(random, base_text, random.randrange(4))
            for _ in range(60)
        ),
        *(
            f"{delimiter} {passage} {delimiter}"
            for delimiter in "ab"
            for passage in (partial_window, full_window)
        ),
        *(
            full_window.upper(),
            full_window.replace(" ", " \t"),
            long_text,
            long_text[5000:9000],
            "la " * 3000,
            "tick tock " * 18,
        ),
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        *enumerate(texts),
        (None, base_text),
        (None, generate_text(random, 50)),
        (0, generate_text(random, 50)),
    ]
    assert_dedup_matches_brute_force(
        spark, [*rows, *[(-1, generate_text(random, 40))] * 2], 35
    )


@pytest.mark.parametrize(
    ("window", "alphabet"), [(14, "01"), (3, "abcdefghijklmnopqrst")]
)
def test_custom_window_sizes_on_small_vocabulary_match_brute_force(
    spark, window, alphabet
):
    random = Random(1)
    texts = [
        " ".join(random.choices(alphabet, k=random.randrange(80))) for _ in range(70)
    ]
    assert_dedup_matches_brute_force(spark, list(enumerate(texts)), window)


def test_preserves_null_text_and_whitespace_of_remaining_words(spark):
    docs = documents(
        spark, ["first\n\nline  a b c\tlast\n", "a b c", " untouched\ttext ", None]
    )
    actual = collect_rows(
        remove_repeats(docs, 3).orderBy("doc_id").select("text", "n_removed")
    )
    assert actual == [
        ("first\n\nline  last", 3),
        ("", 3),
        (" untouched\ttext ", 0),
        (None, 0),
    ]


def test_distinguishes_windows_with_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        TokenizedTexts,
        "run_hashes",
        lambda _words, starts, _length: np.zeros(len(starts), np.uint64),
    )
    assert substring_dedup._find_repeated_windows(
        TokenizedTexts([b"a b c", b"d a b"]), 2
    ).tolist() == [0, 4]


def test_passage_shared_by_all_documents_does_not_skew_buckets(spark, monkeypatch):
    buckets = []
    map_groups = substring_dedup.map_groups_in_turn

    def map_groups_spy(runs, *args):
        buckets.extend(collect_rows(runs.select("bucket")))
        return map_groups(runs, *args)

    monkeypatch.setattr(substring_dedup, "map_groups_in_turn", map_groups_spy)
    random = Random(2)
    shared_passage = generate_text(random, 50)
    substring_dedup.find_repeated_spans(
        documents(
            spark,
            [f"{generate_text(random, 20)} {shared_passage}" for _ in range(1500)],
        )
    )
    bucket_sizes = Counter(buckets).values()
    assert max(bucket_sizes) < 1.5 * sum(bucket_sizes) / len(bucket_sizes)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
