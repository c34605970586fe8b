"""Order MinHash fingerprints, whose similarity decreases as the edit distance between texts grows.

A text's k-mers (substrings of k code points) are numbered by occurrence so that repeats are distinct. Each part of
a fingerprint applies a random permutation to the k-mers, selects the lowest-ranked few, restores their text order
and hashes the tuple. Two texts match in a part only if they select the same k-mers in the same
order, so unlike plain MinHash this distinguishes a reordered text from its original.
"""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, lit, sequence, substring

from kerbside.llm.tasks import add_columns_from_texts
from kerbside.llm.words import GOLDEN_RATIO_64, mix64

KMER_CHARS = 8
TUPLE_KMERS = 2
PART_BITS = 7
PARTS = 2**PART_BITS

_PART_DIGITS = 8
_SEEDS = mix64(np.arange(1, PARTS + 1, dtype=np.uint64) * GOLDEN_RATIO_64)


def add_fingerprints(
    docs: DataFrame, columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Add a ``fingerprint`` of each full ``text``, or use ``columns`` to map other input columns to output names.

    A fingerprint has ``PARTS`` parts of eight hex digits each. Equal texts have equal fingerprints, and null text
    is treated as empty. A text shorter than k is a single k-mer. All rows and other columns are preserved.
    """
    columns = columns or {"text": "fingerprint"}

    def compute_fingerprints(*text_columns: list[bytes]) -> list[list[str]]:
        fingerprint_by_text = {
            text: fingerprint(text) for text in set().union(*text_columns)
        }
        return [
            [fingerprint_by_text[text] for text in column] for column in text_columns
        ]

    return add_columns_from_texts(
        docs,
        compute_fingerprints,
        ", ".join(f"`{name}` string" for name in columns.values()),
        list(columns),
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching parts in two fingerprints: 1 for equal texts, about 0 for unrelated ones."""
    starts = sequence(lit(1), lit(PARTS * _PART_DIGITS), lit(_PART_DIGITS))
    binary_cols = [
        (col(column) if isinstance(column, str) else column).cast("binary")
        for column in (left, right)
    ]

    def part_matches(start: Column) -> Column:
        return substring(binary_cols[0], start, _PART_DIGITS) == substring(
            binary_cols[1], start, _PART_DIGITS
        )

    return array_size(F.filter(starts, part_matches)) / PARTS


def fingerprint(text: bytes) -> str:
    """Compute the fingerprint of a UTF-8 encoded text."""
    kmers = hash_kmer_occurrences(text)
    tuple_hashes = _SEEDS
    for positions in np.sort(_select_min_kmers(kmers), axis=1).T:
        tuple_hashes = mix64(tuple_hashes * GOLDEN_RATIO_64 + kmers[positions])
    return tuple_hashes.astype(">u4").tobytes().hex()


def hash_kmer_occurrences(text: bytes) -> np.ndarray:
    """Hash each k-mer together with its occurrence number, returning the hashes in text order."""
    code_points = np.frombuffer(
        text.decode(errors="replace").encode("utf-32-le"), np.uint32
    ).astype(np.uint64)
    n_kmers = max(len(code_points) - KMER_CHARS + 1, 1)
    hashes = np.ones(n_kmers, np.uint64)
    for offset in range(min(KMER_CHARS, len(code_points))):
        hashes += code_points[offset : offset + n_kmers]
        hashes *= GOLDEN_RATIO_64
    # Pack the position into the low bits so that a single sort groups equal k-mers in text order.
    positions = np.arange(n_kmers, dtype=np.uint64)
    position_bits = n_kmers.bit_length()
    sorted_keys = np.sort(hashes >> position_bits << position_bits | positions)
    repeat_indices = (
        np.flatnonzero((sorted_keys[1:] ^ sorted_keys[:-1]) >> position_bits == 0) + 1
    )
    first_repeat = np.maximum.accumulate(
        np.where(np.diff(repeat_indices, prepend=-1) > 1, repeat_indices, 0)
    )
    hashes[sorted_keys[repeat_indices] & np.uint64(2**position_bits - 1)] += mix64(
        (repeat_indices - first_repeat + 1).view(np.uint64)
    )
    return mix64(hashes)


def _select_min_kmers(kmers: np.ndarray) -> np.ndarray:
    """Return the positions of the ``TUPLE_KMERS`` lowest-ranked k-mers for each part.

    Each part first ranks the k-mers whose hash prefix equals its index, by that hash, then all others by a
    part-specific hash. Each ranking is still uniformly random, but one pass covers all parts unless the text is short.
    """
    if len(kmers) <= TUPLE_KMERS:
        return np.tile(np.arange(len(kmers)), (PARTS, 1))
    part_ids = (kmers >> (64 - PART_BITS)).view(np.int64)
    hash_suffixes = (kmers << PART_BITS >> 1).view(np.int64)
    selected = np.full((PARTS, TUPLE_KMERS), -1)
    sentinel = np.iinfo(np.int64).max
    for tuple_idx in range(TUPLE_KMERS):
        min_hashes = np.full(PARTS, sentinel - 1)
        np.minimum.at(min_hashes, part_ids, hash_suffixes)
        min_positions = np.flatnonzero(hash_suffixes == min_hashes[part_ids])
        selected[part_ids[min_positions], tuple_idx], hash_suffixes[min_positions] = (
            min_positions,
            sentinel,
        )
    unfilled_parts = np.flatnonzero(selected[:, -1] < 0)
    if len(unfilled_parts):
        ranks = np.where(
            part_ids == unfilled_parts[:, None],
            0,
            mix64(kmers ^ _SEEDS[unfilled_parts, None]) | 1,
        )
        selected[unfilled_parts] = np.argpartition(ranks, TUPLE_KMERS - 1, axis=1)[
            :, :TUPLE_KMERS
        ]
    return selected
