"""Test prefix token counts against encoding each prefix separately with the tokenizer."""

from functools import cache
from random import Random

import pytest
from tokenizers import Tokenizer, models

from kerbside.llm import tokens
from kerbside.llm.prefix_bpe import PrefixCounter
from kerbside.llm.prefix_spaced import SpacedPrefixCounter
from kerbside.llm.token_counts import (
    max_prefix_length,
    count_tokens,
    prefix_token_count,
    truncate_to_token_budget,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.rows import create_df

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"

# Fragments for building malformed fuzz inputs: contractions, special tokens, and characters changed by normalisation.
FRAGMENTS = (
    *(
        "a",
        "B",
        "the",
        "l",
        "e",
        "é",
        "ß",
        "Σ",
        "中",
        "\U0001f600",
        "1",
        "!",
        ".",
        ",",
        "=",
        "</w>",
        "\x00",
    ),
    *(
        "'",
        "'s",
        "'re",
        "'ll",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|",
        " ",
        "\n",
        "\xa0",
        "\x1c",
        "\x85",
    ),
    *("́", "̖", "̸", "̈́", "ͅ", "İ", "Å", "क़", "ᄀ", "ᅡ", "ᆨ"),
)


@cache
def tokenizer(name: str = WORD_BPE) -> Tokenizer:
    return Tokenizer.from_file(tokens.get_tokenizer_path(name))


def encoded_length(text: str, name: str = WORD_BPE) -> int:
    return len(tokenizer(name).encode(text, add_special_tokens=False))


def count_prefix_tokens(text: str, name: str = WORD_BPE) -> list[int]:
    return [encoded_length(text[:end], name) for end in range(len(text) + 1)]


def test_prefix_counts_match_tokenizer_with_small_cache(monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 50)
    random = Random(0)
    counter = PrefixCounter(tokenizer())
    fuzz_texts = [
        "".join(random.choices(FRAGMENTS, k=random.randrange(8))) for _ in range(4000)
    ]
    texts = [
        generate_text(random, 120),
        "a" * 70 + "ab" * 40,
        "internationalisation's Über-größe",
        *fuzz_texts,
    ]
    for text, counts in zip(
        texts, counter.counts([text.encode() for text in texts]), strict=True
    ):
        assert counts.tolist() == count_prefix_tokens(text), ascii(text)


def test_prefix_counts_match_whitespace_preserving_tokenizer():
    random = Random(1)
    counter = SpacedPrefixCounter(tokenizer(BYTE_BPE))
    fragments = (*FRAGMENTS, "  ", "\n\n", "\t", "\u180e", "\u2028", "\u3000", "\u200b")
    fuzz_texts = [
        "".join(random.choices(fragments, k=random.randrange(8))) for _ in range(4000)
    ]
    texts = [
        generate_text(random, 120),
        "a" * 70 + "\n" * 41 + "ab" * 40,
        "<|endoftext|>" * 30,
        *fuzz_texts,
    ]
    for text, counts in zip(
        texts, counter.counts([text.encode() for text in texts]), strict=True
    ):
        assert counts.tolist() == count_prefix_tokens(text, BYTE_BPE), ascii(text)


@pytest.mark.parametrize("unit", ["é", "caféthe", "각", "İ", "≠", "̖́"])
def test_prefix_counts_match_tokenizer_on_long_runs_changed_by_normalisation(unit):
    # These runs are synthetic test data.
    text = f"a {unit * (1024 // len(unit))} b"
    assert PrefixCounter(tokenizer()).counts([text.encode()])[
        0
    ].tolist() == count_prefix_tokens(text)


def test_prefix_counts_match_tokenizer_on_contractions_with_combining_marks():
    text = "we'ré I'vệs it'ś"
    assert PrefixCounter(tokenizer()).counts([text.encode()])[
        0
    ].tolist() == count_prefix_tokens(text)


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_counts_tokens_for_edge_cases_long_texts_duplicates_and_null_ids(spark, name):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(Random(0), 30_000)]),
        (None, "no id"),
        (3, "one"),
    ]
    docs = with_conflicting_columns(
        create_df(spark, rows, SCHEMA), "N_TOKENS", "prefix_tokens"
    )
    counts_df = count_tokens(docs, tokens.get_tokenizer_path(name))
    assert counts_df.columns == [
        "doc_id",
        "text",
        "odd.name",
        "n_tokens",
        "prefix_tokens",
    ]
    actual = [
        (row.doc_id, row.n_tokens, len(row.prefix_tokens))
        for row in counts_df.collect()
    ]
    assert actual == [
        (doc_id, encoded_length(text or "", name), len(text or "") + 1)
        for doc_id, text in rows
    ]


@pytest.mark.parametrize("budget", [0, 1, 20])
def test_token_budget_lookups_use_stored_prefix_counts(spark, budget):
    texts = [
        None,
        "",
        "international trade",
        *(generate_text(Random(seed), 15) for seed in range(10)),
    ]
    counts_df = count_tokens(
        documents(spark, texts), tokens.get_tokenizer_path(WORD_BPE)
    )
    result_df = counts_df.select(
        "text",
        max_prefix_length(budget),
        truncate_to_token_budget(budget),
        prefix_token_count(30),
    )
    for text, prefix_length, truncated, n_prefix_tokens in result_df.collect():
        assert prefix_length == max(
            end
            for end, count in enumerate(count_prefix_tokens(text or ""))
            if count <= budget
        )
        assert truncated == (
            text and text[:prefix_length]
        ) and n_prefix_tokens == encoded_length((text or "")[:30])


def test_empty_input_returns_no_rows_and_unsupported_tokenizer_raises(spark, tmp_path):
    assert (
        count_tokens(
            documents(spark, []), tokens.get_tokenizer_path(WORD_BPE)
        ).collect()
        == []
    )
    Tokenizer(models.WordLevel({"?": 0}, unk_token="?")).save(
        f"{tmp_path}/whole_words.json"
    )
    with pytest.raises(ValueError, match="byte-level BPE"):
        count_tokens(documents(spark, []), f"{tmp_path}/whole_words.json")
