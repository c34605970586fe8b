"""Compute the BPE token count of every prefix of a text using dynamic programming.

A token sequence is the BPE encoding of its text if and only if every adjacent pair, encoded in isolation, yields the
same two tokens. The encoding of a prefix therefore ends in the unique token that is both a suffix of it and compatible
with the last token of the preceding prefix, and its count is one more than that prefix's. Tokenizers with an
end-of-word suffix need two states per position: mid-word and end-of-word.
"""

import re
import unicodedata
from array import array
from bisect import bisect_left
from collections.abc import Callable, Iterable
from functools import lru_cache
from itertools import accumulate, pairwise
from sys import intern

import numpy as np
from tokenizers import Tokenizer

from kerbside.llm.tokens import WordCache

# Maximum length of a contraction that is pre-tokenized as its own piece, such as 'll.
_CONTRACTION_CHARS = 3

# Words with the same leading symbols (stem) share the cached DP table entries for that stem.
_STEM_SYMBOLS = 6
_CACHED_STEMS = 30_000
_CACHED_PAIRS = 150_000

# DP table entry for a prefix: (last mid-word token, mid-word token count, end-of-word token count).
_Prefix = tuple[str, int, int]


class PieceCounter:
    """Computes prefix token counts for one piece (pre-token), a span of text that BPE encodes independently."""

    def __init__(self, tokenizer: Tokenizer):
        self._model = tokenizer.model
        vocabulary = tokenizer.get_vocab(with_added_tokens=False)
        self._word_end = self._model.end_of_word_suffix or ""
        self._inner = {
            token for token in vocabulary if token.removesuffix(self._word_end) == token
        }
        self._final = {
            token.removesuffix(self._word_end)
            for token in vocabulary
            if token.endswith(self._word_end)
        }
        self._longest = max(map(len, vocabulary))
        self._may_follow = lru_cache(_CACHED_PAIRS)(self._stay_apart)
        self._stem_table = lru_cache(_CACHED_STEMS)(self._table)

    def by_byte(self, symbols: str) -> list[int]:
        """Return the token count of each non-empty prefix of a piece. ``symbols`` holds one symbol per byte."""
        return [count for _, _, count in self._table(symbols)[1:]]

    def by_char(self, piece: str, symbols: str) -> list[int]:
        """Return the token count of each non-empty prefix of ``piece`` that ends on a code point boundary."""
        counts = self.by_byte(symbols)
        return [
            counts[n_bytes - 1]
            for n_bytes in accumulate(map(len, map(str.encode, piece)))
        ]

    def with_endings(self, symbols: str) -> Callable[[int, str], int]:
        """Return a function that counts the tokens in ``symbols[:prefix_len] + suffix``."""
        table = self._table(symbols)

        def count_with_suffix(prefix_len: int, suffix: str) -> int:
            start = max(prefix_len - self._longest, 0)
            return self._extended(
                table[start : prefix_len + 1], symbols[start:prefix_len] + suffix
            )[-1][2]

        return count_with_suffix

    def _table(self, symbols: str) -> list[_Prefix]:
        """Build the DP table for a piece, with one entry per prefix, including the empty prefix."""
        table = (
            list(self._stem_table(symbols[:_STEM_SYMBOLS]))
            if len(symbols) > _STEM_SYMBOLS
            else [("", 0, 0)]
        )
        return self._extended(table, symbols)

    def _extended(self, table: list[_Prefix], symbols: str) -> list[_Prefix]:
        for end in range(len(table), len(symbols) + 1):
            inner_start, final_start = self._last_starts(symbols, end, table)
            table.append(
                (
                    intern(symbols[inner_start:end]),
                    table[inner_start][1] + 1,
                    table[final_start][1] + 1,
                )
            )
        return table

    def _last_starts(
        self, symbols: str, end: int, table: list[_Prefix]
    ) -> tuple[int, int]:
        """Return the start offset of the last token of ``symbols[:end]`` for the mid-word and end-of-word cases."""
        inner_start = final_start = None
        for start in range(end - 1, -1, -1):
            token = symbols[start:end]
            prev_token = table[start][0]
            if (
                inner_start is None
                and token in self._inner
                and self._may_follow(prev_token, token, False)
            ):
                inner_start = start
            if (
                final_start is None
                and token in self._final
                and self._may_follow(prev_token, token, True)
            ):
                final_start = start
            if inner_start is not None and final_start is not None:
                return inner_start, final_start
        raise ValueError("The tokenizer has no token for some byte.")

    def _stay_apart(self, prev_token: str, token: str, is_final: bool) -> bool:
        """Check whether a token pair re-encodes to itself. ``prev_token`` is empty at the start of a piece."""
        # A raw space is not a byte-level symbol, so the model drops it and ``token`` gets no end-of-word suffix.
        encoded = self._model.tokenize(prev_token + token + " " * (not is_final))
        return [part.value for part in encoded] == [
            *filter(None, [prev_token]),
            token + self._word_end * is_final,
        ]


class PrefixCounter:
    """Counts tokens as a byte-level BPE ``tokenizer`` with word ends does. Each distinct word is worked out once."""

    def __init__(self, tokenizer: Tokenizer):
        self._model = tokenizer.model
        self._pieces = PieceCounter(tokenizer)
        self._normalize = tokenizer.normalizer.normalize_str
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        special_tokens = sorted(
            (token.content for token in tokenizer.get_added_tokens_decoder().values()),
            key=len,
        )
        self._special = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )
        self._known = WordCache(lambda word: delta_encode(self._word_counts(word)))

    def counts(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return, for each text, the token counts of its first 0, 1, 2, ... code points, up to its full length."""
        return list(
            map(
                from_steps,
                self._known.joined(
                    [b" " + text for text in texts], for_space=delta_encode([0])
                ),
            )
        )

    def _word_counts(self, word: str) -> list[int]:
        """Return the token count of each non-empty prefix of ``word``, which must contain no ASCII whitespace."""
        if word.isascii() and word.isalpha():
            return self._pieces.by_byte(word.lower())
        counts, pos = [0], 0
        for match in self._special.finditer(word):
            # An incomplete special token is tokenized as ordinary text.
            counts[pos:] = [
                counts[pos] + count
                for count in self._ordinary_counts(word[pos : match.end() - 1])
            ]
            counts.append(counts[match.start()] + 1)
            pos = match.end()
        counts[pos:] = [
            counts[pos] + count for count in self._ordinary_counts(word[pos:])
        ]
        return counts[1:]

    def _ordinary_counts(self, text: str) -> list[int]:
        """Return the token count of each prefix of a text without special tokens, including the empty prefix."""
        normalized = self._normalize(text)
        is_one_to_one = len(normalized) == len(text) and normalized == "".join(
            map(str.lower, text)
        )
        return (
            self._normal_counts(normalized)
            if is_one_to_one
            else self._rewritten_counts(text)
        )

    def _normal_counts(self, normalized: str) -> list[int]:
        """Return the token count of each prefix of an already normalized text, including the empty prefix."""
        counts = [0]
        for symbols, (start, end) in self._split(normalized):
            piece, base_count = normalized[start:end], counts[-1]
            counts += [base_count] * (start + 1 - len(counts))
            if (
                piece[0] == "'"
                and piece[1:].isalpha()
                and len(piece) <= _CONTRACTION_CHARS
            ):
                # A partial contraction is pre-tokenized differently from a complete one.
                counts += [
                    base_count + self._encoded_count(prefix)
                    for prefix in accumulate(piece)
                ]
            else:
                counts += [
                    base_count + count for count in self._pieces.by_char(piece, symbols)
                ]
        return counts + counts[-1:] * (len(normalized) + 1 - len(counts))

    def _rewritten_counts(self, text: str) -> list[int]:
        """Compute prefix token counts on the normalized text and map them back to the code points of ``text``.

        A prefix that ends inside a cluster may normalize to a different suffix, such as a letter without its accent.
        In that case, its last piece is recounted with that suffix.
        """
        clusters = self._clusters(text)
        norm_clusters = list(map(self._normalize, clusters))
        norm_text = "".join(norm_clusters)
        norm_counts = self._normal_counts(norm_text)
        pieces = self._split(norm_text)
        starts = [start for _, (start, _) in pieces]
        offsets = [0, *accumulate(map(len, map(str.encode, norm_text)))]
        get_counter = lru_cache(1)(
            lambda piece_idx: self._pieces.with_endings(pieces[piece_idx][0])
        )

        def count_with_suffix(prefix_len: int, suffix: str) -> int:
            if norm_text.startswith(suffix, prefix_len):
                return norm_counts[prefix_len + len(suffix)]
            piece_idx = bisect_left(starts, prefix_len) - 1
            if piece_idx < 0 or pieces[piece_idx][1][1] < prefix_len:
                return norm_counts[prefix_len] + self._encoded_count(suffix)
            start = starts[piece_idx]
            if prefix_len - start < _CONTRACTION_CHARS + len(suffix):
                # The suffix may complete a contraction that starts in the previous piece.
                start -= piece_idx > 0 and pieces[piece_idx - 1] == (
                    "'",
                    (start - 1, start),
                )
                return norm_counts[start] + self._encoded_count(
                    norm_text[start:prefix_len] + suffix
                )
            # The first characters of a long piece are enough to determine how much of the suffix extends it.
            (first_piece, _), *other_pieces = self._split(
                norm_text[start : start + _CONTRACTION_CHARS] + suffix
            )
            extension = first_piece[
                offsets[start + _CONTRACTION_CHARS] - offsets[start] :
            ]
            n_other = sum(
                len(self._model.tokenize(symbols)) for symbols, _ in other_pieces
            )
            return (
                norm_counts[start]
                + get_counter(piece_idx)(
                    offsets[prefix_len] - offsets[start], extension
                )
                + n_other
            )

        counts = [0]
        for cluster, prefix_len in zip(
            clusters, accumulate(map(len, norm_clusters[:-1]), initial=0), strict=True
        ):
            counts += [
                count_with_suffix(prefix_len, self._normalize(fragment))
                for fragment in accumulate(cluster)
            ]
        return counts

    def _clusters(self, text: str) -> list[str]:
        """Split ``text`` into minimal spans that normalize independently, such as a letter and its combining marks."""
        boundaries = [0]
        for pos in range(1, len(text)):
            if not unicodedata.combining(unicodedata.normalize("NFD", text[pos])[0]):
                span, char = text[boundaries[-1] : pos], text[pos]
                if (
                    self._normalize(span + char).strip()
                    == (self._normalize(span) + self._normalize(char)).strip()
                ):
                    boundaries.append(pos)
        return [text[start:end] for start, end in pairwise([*boundaries, len(text)])]

    def _encoded_count(self, normalized: str) -> int:
        return sum(
            len(self._model.tokenize(symbols)) for symbols, _ in self._split(normalized)
        )


def delta_encode(counts: Iterable[int]) -> bytes:
    """Encode cumulative counts as packed int32 deltas, so the results for adjacent words can be concatenated."""
    return bytes(
        array("i", [current - previous for previous, current in pairwise([0, *counts])])
    )


def from_steps(steps: bytes) -> np.ndarray:
    """Decode the packed int32 deltas in ``steps`` into cumulative counts."""
    return np.cumsum(np.frombuffer(steps, np.int32), dtype=np.int32)
