"""Test the shared operator helpers for word tokenization, hashing, batching and n-gram ordering."""

from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbside.llm import gram_order
from kerbside.llm.tasks import split_by_size
from kerbside.llm.words import PUNCTUATION_SPLIT_TABLE, HashIndex, TokenizedTexts
from tests.llm.corpora import documents, generate_text

TEXTS = st.lists(st.text("ab \n\t\x00\x1cé", max_size=90).map(str.encode), max_size=5)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_splits_on_ascii_whitespace_and_hashes_whole_words(texts):
    words = TokenizedTexts(texts)
    indices = np.arange(len(words.starts))
    expected = [word for text in texts for word in text.split()]
    assert words.passages(indices, indices + 1) == expected
    assert words.counts.tolist() == [len(text.split()) for text in texts]
    assert (
        len(set(zip(expected, words.hashes, strict=True)))
        == len(set(expected))
        == len(set(words.hashes))
    )


def test_long_word_hash_depends_on_every_byte():
    variants = [
        b"a" * pos + b"b" + b"a" * (length - pos)
        for length in (7, 20, 31, 70)
        for pos in range(length)
    ]
    assert len(set(TokenizedTexts(variants).hashes)) == len(variants)


def test_run_hashes_depend_on_word_order_but_not_position():
    words = TokenizedTexts([b"a b c", b"x a\n\nb  c", b"c b a"])
    first, second, reversed_ = words.run_hashes(np.array([0, 4, 7]), 3)
    assert first == second != reversed_


def test_punctuation_can_be_split_into_separate_tokens():
    words = TokenizedTexts([b"so!! it's"], PUNCTUATION_SPLIT_TABLE)
    assert words.passages(np.arange(5), np.arange(1, 6)) == [
        b"so",
        b"!!",
        b"it",
        b"'",
        b"s",
    ]


def test_hash_index_finds_exactly_the_indexed_hashes():
    hashes = np.random.default_rng(0).integers(2**64, size=5000, dtype=np.uint64)
    query_positions, index_positions = HashIndex(hashes[::10]).find(hashes)
    assert query_positions.tolist() == list(
        range(0, 5000, 10)
    ) and index_positions.tolist() == list(range(500))
    assert len(HashIndex(hashes[:0]).find(hashes)[0]) == 0


@given(st.lists(st.integers(0, 40)))
@settings(deadline=None, database=None)
def test_split_by_size_covers_all_items_in_bounded_batches(sizes):
    spans = split_by_size(np.array(sizes, int), 10)
    assert [item for start, end in spans for item in range(start, end)] == list(
        range(len(sizes))
    )
    assert all(end - start == 1 or sum(sizes[start:end]) <= 20 for start, end in spans)


def test_ngram_order_indexes_only_most_frequent_ngrams_and_ranks_them_last(
    spark, monkeypatch
):
    def hash_unigrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        words = TokenizedTexts(texts)
        return words.hashes, words.counts

    monkeypatch.setattr(gram_order, "MAX_COMMON", 2)
    texts = [
        f"{'most ' * 9}{'more ' * 4}some {generate_text(Random(seed), 2)}"
        for seed in range(40)
    ]
    order = gram_order.build_ngram_order(documents(spark, texts), hash_unigrams).value
    most_rank, more_rank, some_rank = order.ranks(
        TokenizedTexts([b"most more some"]).hashes
    )
    assert most_rank > more_rank >= 0 > some_rank
