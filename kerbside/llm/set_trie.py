"""Set similarity join of two bounded blocks, using a single traversal of a trie built from the first block."""

from collections.abc import Sequence
from fractions import Fraction
from itertools import groupby

import numpy as np

_BATCH_ELEMENTS = 4096


def find_similar_pairs(
    indexed: Sequence[np.ndarray],
    probes: Sequence[np.ndarray],
    threshold: Fraction,
    candidates: np.ndarray,
) -> np.ndarray:
    """Filter ``candidates``, a boolean ``indexed`` by ``probes`` matrix, to pairs that meet the Jaccard ``threshold``.

    Sets are ascending arrays of ranks, and each indexed set is a path from the root of a compressed trie.
    All probes traverse the trie together, tracking their overlap with the current path, so shared prefixes are
    processed once. A probe is pruned from a subtree when its maximum possible overlap, bounded by its own remaining
    elements and the longest remaining path, is too low for the smallest set in that subtree. Subtrees with no active
    probes are skipped.
    """
    sizes, probe_sizes = (
        np.array([len(elements) for elements in side]) for side in (indexed, probes)
    )
    paths, probe_index = _index_shared_elements(indexed, probes)
    lengths = np.array([len(path) for path in paths])

    def meets_threshold(
        overlap: np.ndarray, size: int, probe_ids: np.ndarray
    ) -> np.ndarray:
        return (
            overlap * threshold.denominator
            >= (size + probe_sizes[probe_ids] - overlap) * threshold.numerator
        )

    matches = np.zeros_like(candidates)
    sorted_set_ids = sorted(
        range(len(paths)), key=lambda set_id: paths[set_id].astype(">u4").tobytes()
    )
    stack = [
        (sorted_set_ids, 0, np.arange(len(probes)), np.zeros(len(probes), np.int64))
    ]
    while stack:
        set_ids, depth, probe_ids, overlap = stack.pop()
        edge = _common_prefix(paths[set_ids[0]][depth:], paths[set_ids[-1]][depth:])
        max_gain = np.minimum(
            lengths[set_ids].max() - depth,
            probe_index.count_from(edge[0] if len(edge) else 0, probe_ids),
        )
        active = (
            meets_threshold(overlap + max_gain, sizes[set_ids].min(), probe_ids)
            & candidates[set_ids].any(axis=0)[probe_ids]
        )
        if not active.any():
            continue
        probe_ids, depth = probe_ids[active], depth + len(edge)
        overlap = overlap[active] + probe_index.count_among(edge, probe_ids)
        for next_element, branch in groupby(
            set_ids, key=lambda set_id, i=depth: paths[set_id][i : i + 1].tolist()
        ):
            if next_element:
                stack.append((list(branch), depth, probe_ids, overlap))
                continue
            for set_id in branch:
                matches[set_id, probe_ids] = meets_threshold(
                    overlap, sizes[set_id], probe_ids
                )
    return matches & candidates


class _ProbeBitmapIndex:
    """Bitmap index from each element to the probes that contain it, with one bit per (element, probe) pair."""

    def __init__(self, probes: Sequence[np.ndarray], n_elements: int):
        self._elements = n_elements
        self._bits = np.zeros((n_elements, (len(probes) + 7) // 8), np.uint8)
        for probe_id, probe in enumerate(probes):
            self._bits[probe, probe_id // 8] |= 128 >> probe_id % 8
        self._entries = np.concatenate(
            [probe + probe_id * n_elements for probe_id, probe in enumerate(probes)]
        )
        self._ends = np.cumsum([len(probe) for probe in probes])

    def count_among(self, elements: np.ndarray, probe_ids: np.ndarray) -> np.ndarray:
        """Count how many of ``elements`` each probe in ``probe_ids`` contains."""
        counts = np.zeros(len(probe_ids), np.int64)
        for start in range(0, len(elements), _BATCH_ELEMENTS):
            bits = np.unpackbits(
                self._bits[elements[start : start + _BATCH_ELEMENTS]], axis=1
            )
            counts += bits.sum(axis=0, dtype=np.uint16)[probe_ids]
        return counts

    def count_from(self, min_element: int, probe_ids: np.ndarray) -> np.ndarray:
        """Count the elements greater than or equal to ``min_element`` for each probe in ``probe_ids``."""
        return self._ends[probe_ids] - np.searchsorted(
            self._entries, probe_ids * self._elements + min_element
        )


def _index_shared_elements(
    indexed: Sequence[np.ndarray], probes: Sequence[np.ndarray]
) -> tuple[list[np.ndarray], _ProbeBitmapIndex]:
    """Map shared elements to dense, order-preserving ids and return the trie paths and the probe index.

    Elements that occur in only one set are dropped: they contribute no overlap and would cause extra branching.
    """
    sets = indexed if indexed is probes else [*indexed, *probes]
    _, inverse, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    dense_ids = np.where(counts > 1, np.cumsum(counts > 1) - 1, -1)[inverse]
    encoded_sets = [
        ids[ids >= 0]
        for ids in np.split(
            dense_ids, np.cumsum([len(elements) for elements in sets])[:-1]
        )
    ]
    return encoded_sets[: len(indexed)], _ProbeBitmapIndex(
        encoded_sets[-len(probes) :], int((counts > 1).sum())
    )


def _common_prefix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return left[: mismatches[0] if len(mismatches) else length]
