"""Vectorised tokenisation of text batches, with token and n-gram hashing."""

import string
from functools import cached_property

import numpy as np
import xxhash

# Translation tables from byte to character class. A token is a run of bytes of one class; class 0 is the delimiter.
WHITESPACE_SPLIT_TABLE = bytes(
    0 if chr(byte) in string.whitespace else 1 for byte in range(256)
)
PUNCTUATION_SPLIT_TABLE = bytes(
    2 if chr(byte) in string.punctuation else WHITESPACE_SPLIT_TABLE[byte]
    for byte in range(256)
)

# An odd multiplier with well-distributed bits, and the two multipliers of the MurmurHash3 finaliser.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)

_BYTE_MASKS = np.array([2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)
_SHORT_WORD_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective MurmurHash3 finaliser to unsigned 64-bit values."""
    mixed = values ^ (values >> 33)
    for multiplier in _MIX_MULTIPLIERS:
        mixed *= multiplier
        mixed ^= mixed >> 33
    return mixed


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


class TokenizedTexts:
    """The tokens of a batch of texts, indexed consecutively across the batch.

    Token i is ``data[starts[i]:ends[i]]``. Text t has ``counts[t]`` tokens, starting at token index ``firsts[t]``.
    """

    def __init__(self, texts: list[bytes], split_table: bytes = WHITESPACE_SPLIT_TABLE):
        # Pad with trailing spaces so that an eight-byte read from any token stays in bounds.
        self.data = b" ".join([b"", *texts, b" " * 7])
        char_classes = np.frombuffer(self.data.translate(split_table), np.uint8)
        boundaries = np.flatnonzero(char_classes[1:] != char_classes[:-1]) + 1
        start_indices = np.flatnonzero(char_classes[boundaries] > 0)
        self.starts = boundaries[start_indices]
        self.ends = boundaries[start_indices + 1]
        text_bounds = np.searchsorted(
            self.starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
        )
        self.firsts = text_bounds[:-1]
        self.counts = np.diff(text_bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each token, covering all of its bytes."""
        lengths = self.ends - self.starts
        hashes = mix64(
            self.leading_bytes(8) + lengths.view(np.uint64) * GOLDEN_RATIO_64
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            hashes[pending] = mix64(
                hashes[pending]
                ^ self._read(self.starts[pending] + offset, lengths[pending] - offset)
            )
            pending = pending[lengths[pending] > offset + 8]
        hashes[pending] = [
            xxhash.xxh3_64_intdigest(token)
            for token in self.passages(pending, pending + 1)
        ]
        return hashes

    def leading_bytes(self, num_bytes: int) -> np.ndarray:
        """Pack up to ``num_bytes`` leading bytes (at most eight) of each token into an integer."""
        return self._read(self.starts, np.minimum(self.ends - self.starts, num_bytes))

    def passages(self, start_tokens: np.ndarray, end_tokens: np.ndarray) -> list[bytes]:
        """Return the text of each token range from ``start_tokens`` (inclusive) to ``end_tokens`` (exclusive)."""
        spans = zip(
            self.starts[start_tokens].tolist(),
            self.ends[end_tokens - 1].tolist(),
            strict=True,
        )
        return [self.data[start:end] for start, end in spans]

    def run_hashes(
        self, start_tokens: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Return a 64-bit hash of each n-gram of ``lengths`` tokens from ``start_tokens``, ignoring delimiters."""
        prefix_sums, inverse_powers = self._polynomial
        return mix64(
            (prefix_sums[start_tokens + lengths] - prefix_sums[start_tokens])
            * inverse_powers[start_tokens]
        )

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every n-gram of ``length`` tokens within a text, and the n-gram count per text."""
        counts = np.maximum(self.counts - length + 1, 0)
        return expand_ranges(self.firsts, counts), counts

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        """Prefix sums for the polynomial rolling hash, and the modular inverses of its powers."""
        bases = GOLDEN_RATIO_64, np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))
        powers, inverse_powers = (
            np.cumprod(np.full(len(self.starts), base)) for base in bases
        )
        return (
            np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.hashes * powers)]),
            inverse_powers,
        )

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        strided_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return strided_view[starts] & _BYTE_MASKS[np.minimum(lengths, 8)]


class HashIndex:
    """A lookup index over distinct 64-bit hashes, with a prefilter that is fast when most lookups miss."""

    def __init__(self, hashes: np.ndarray):
        self._order = np.argsort(hashes)
        self._sorted = hashes[self._order]
        self._shift = 60 - len(hashes).bit_length()
        self._is_used = np.zeros(1 << (64 - self._shift), bool)
        self._is_used[hashes >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the matches in ``hashes`` and in the array the index was built from."""
        candidates = np.flatnonzero(
            self._is_used[(hashes >> self._shift).view(np.int64)]
        )
        sorted_positions = np.minimum(
            np.searchsorted(self._sorted, hashes[candidates]), len(self._sorted) - 1
        )
        is_match = self._sorted[sorted_positions] == hashes[candidates]
        return candidates[is_match], self._order[sorted_positions[is_match]]


def find_duplicate_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return the distinct hashes that occur more than once."""
    sorted_hashes = np.sort(hashes)
    return np.unique(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]])
