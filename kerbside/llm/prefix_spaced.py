"""Prefix counts for byte-level BPEs in the style of GPT-2, which keep case and put a blank in front of a word."""

import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer, models, pre_tokenizers

from kerbside.llm.prefix_bpe import PieceCounter, delta_encode, from_steps
from kerbside.llm.tokens import CACHED_WORD_BYTES, CACHED_WORDS

# Splitting at the start of a whitespace run is safe because no piece (pre-token) spans that boundary.
_WORD_BOUNDARY = re.compile(r"(?<=\S)(?=[ \t-\r])")
# Exclude the four separator control characters that Python treats as whitespace but the tokenizer does not.
_SPACE_RUN = re.compile(r"[^\S\x1c-\x1f]{2,}")
_LONG_CONTRACTIONS = ("'re", "'ve", "'ll")


def keeps_white_space(tokenizer: Tokenizer) -> bool:
    """Whether this is a plain byte-level BPE that splits like GPT-2 and rewrites nothing."""
    model = tokenizer.model
    pre_tokenizer = tokenizer.pre_tokenizer
    if not isinstance(model, models.BPE) or not isinstance(
        pre_tokenizer, pre_tokenizers.ByteLevel
    ):
        return False
    bpe_options = (
        model.dropout,
        model.end_of_word_suffix,
        model.continuing_subword_prefix,
        model.ignore_merges,
    )
    has_plain_special_tokens = not any(
        token.lstrip
        or token.rstrip
        or token.single_word
        or re.search(r"\s", token.content)
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    uses_gpt2_split = pre_tokenizer.use_regex and not pre_tokenizer.add_prefix_space
    return (
        tokenizer.normalizer is None
        and uses_gpt2_split
        and has_plain_special_tokens
        and not any(bpe_options)
    )


class SpacedPrefixCounter:
    """Computes prefix token counts for tokenizers that pass :func:`keeps_white_space`. Words include leading spaces."""

    def __init__(self, tokenizer: Tokenizer):
        self._pieces = PieceCounter(tokenizer)
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        special_tokens = sorted(
            (token.content for token in tokenizer.get_added_tokens_decoder().values()),
            key=len,
        )
        self._special = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )
        self._known_steps = lru_cache(CACHED_WORDS)(self._steps)

    def counts(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return, for each text, the token counts of its first 0, 1, 2, ... code points, up to its full length."""
        return [self._text_counts(text.decode(errors="replace")) for text in texts]

    def _text_counts(self, text: str) -> np.ndarray:
        words = _WORD_BOUNDARY.split(text)
        deltas = [
            (
                self._known_steps(word)
                if len(word) <= CACHED_WORD_BYTES
                else self._steps(word)
            )
            for word in words
        ]
        return from_steps(b"".join([delta_encode([0]), *deltas]))

    def _steps(self, word: str) -> bytes:
        return delta_encode(self._word_counts(word)[1:])

    def _word_counts(self, word: str) -> list[int]:
        """Count the tokens in each prefix, including the empty one. Partial special tokens count as ordinary text."""
        counts, pos = [0], 0
        for match in self._special.finditer(word):
            counts[pos:] = [
                counts[pos] + count
                for count in self._word_counts(word[pos : match.end() - 1])
            ]
            counts.append(counts[match.start()] + 1)
            pos = match.end()
        counts[pos:] = [
            counts[pos] + count for count in self._ordinary_counts(word[pos:])
        ]
        return counts

    def _ordinary_counts(self, text: str) -> list[int]:
        """Count prefix tokens using the full text's splits, correcting for partial contractions and whitespace runs."""
        counts = [0]
        for symbols, (start, end) in self._split(text):
            counts += [
                counts[start] + count
                for count in self._pieces.by_char(text[start:end], symbols)
            ]
            if symbols in _LONG_CONTRACTIONS:
                counts[start + 2] = counts[start] + 2
        for match in _SPACE_RUN.finditer(text):
            (start, end), [(symbols, _)] = match.span(), self._split(match[0])
            counts[start + 1 : end + 1] = [
                counts[start] + count
                for count in self._pieces.by_char(match[0], symbols)
            ]
        return counts
