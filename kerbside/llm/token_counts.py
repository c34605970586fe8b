"""Token counts for every prefix of a text, and expressions that query them without re-encoding."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    get,
    greatest,
    left,
    lit,
    reverse,
    transform,
    when,
)
from tokenizers import Tokenizer

from kerbside.llm.prefix_bpe import PrefixCounter
from kerbside.llm.prefix_spaced import SpacedPrefixCounter, keeps_white_space
from kerbside.llm.tasks import add_columns_from_texts, to_list_array
from kerbside.llm.tokens import broadcast_file, load_tokenizer, supports_word_caching
from kerbside.llm.worker_memory import kept_for_stage


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens`` and ``prefix_tokens``, whose element i is the token count of the first i code points.

    The tokenizer must be a byte-level BPE with either end-of-word suffixes (CLIP) or leading spaces (GPT-2).
    Each count matches encoding that prefix on its own, without special tokens.
    Counts are not monotonic, since a partial word can need more tokens than the full word.

    Null and empty texts have zero tokens and prefix counts of [0]. All rows and other columns are preserved.
    """
    tokenizer_broadcast = broadcast_file(docs.sparkSession, tokenizer_path)
    counter_class = _get_counter_class(load_tokenizer(tokenizer_broadcast.value))

    def count_batch(texts: list[bytes]) -> Sequence:
        counts = _load_counter(counter_class, tokenizer_broadcast.value).counts(texts)
        return [int(row[-1]) for row in counts], to_list_array(
            np.concatenate(counts), [len(row) for row in counts]
        )

    return add_columns_from_texts(
        docs, count_batch, "n_tokens bigint, prefix_tokens array<int>"
    )


def prefix_token_count(n_chars: Column | int) -> Column:
    """Return the token count of the first ``n_chars`` code points, using :func:`count_tokens` output."""
    return coalesce(
        get("prefix_tokens", greatest(lit(n_chars), lit(0)).cast("int")), "n_tokens"
    )


def max_prefix_length(budget: Column | int) -> Column:
    """Return the longest prefix length in code points within ``budget`` tokens, using :func:`count_tokens` output."""
    size = array_size("prefix_tokens")
    fits_reversed = reverse(
        transform("prefix_tokens", lambda count: count <= greatest(lit(budget), lit(0)))
    )
    return size - when(col("n_tokens") <= budget, 1).otherwise(
        array_position(fits_reversed, True)
    )


def truncate_to_token_budget(budget: Column | int) -> Column:
    """Truncate ``text`` to its longest prefix within ``budget`` tokens, using :func:`count_tokens` output."""
    return left("text", max_prefix_length(budget).cast("int"))


def _get_counter_class(
    tokenizer: Tokenizer,
) -> type[PrefixCounter | SpacedPrefixCounter]:
    if supports_word_caching(tokenizer):
        return PrefixCounter
    if keeps_white_space(tokenizer):
        return SpacedPrefixCounter
    raise ValueError(
        "Prefix counts need a byte-level BPE, with word ends or in the style of GPT-2."
    )


@kept_for_stage
def _load_counter(kind: type, definition: str) -> PrefixCounter | SpacedPrefixCounter:
    return kind(load_tokenizer(definition))
