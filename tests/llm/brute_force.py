"""Brute-force reference implementations of the deduplication operators."""

from collections import Counter
from collections.abc import Callable, Sequence
from fractions import Fraction


def find_connected_components(
    ids: Sequence[int | None], are_linked: Callable[[int, int], bool]
) -> list[tuple[int, int | None]]:
    """Return each row's degree and the minimum ID in its connected component, comparing all pairs of rows."""
    nodes = [row for row, id_ in enumerate(ids) if id_ is not None]
    neighbours = {
        row: [other for other in nodes if other != row and are_linked(row, other)]
        for row in nodes
    }
    component_ids = {}
    for root in sorted(nodes, key=ids.__getitem__):
        stack = [root]
        while stack:
            if (row := stack.pop()) not in component_ids:
                component_ids[row] = ids[root]
                stack += neighbours[row]
    return [
        (len(neighbours.get(row, ())), component_ids.get(row))
        for row in range(len(ids))
    ]


def shingles(text: str | None, length: int) -> set[tuple[bytes, ...]]:
    """Return the distinct shingles of ``length`` words. A shorter, non-empty text yields a single shingle."""
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + length])
        for start in range(max(len(words) - length + 1, 1))
        if words
    }


def jaccard_join(
    rows: list[tuple], threshold: Fraction = Fraction(4, 5), length: int = 5
) -> list[tuple]:
    """Return ``doc_id``, ``n_shingles``, ``n_links`` and ``component_id`` for each (doc_id, text) row."""
    shingle_sets = [shingles(text, length) for _, text in rows]

    def are_linked(left: int, right: int) -> bool:
        overlap = len(shingle_sets[left] & shingle_sets[right])
        return overlap > 0 and overlap >= threshold * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        )

    components = find_connected_components([doc_id for doc_id, _ in rows], are_linked)
    return [
        (doc_id, len(shingle_set), *links)
        for (doc_id, _), shingle_set, links in zip(
            rows, shingle_sets, components, strict=True
        )
    ]


def remove_repeated_windows(
    texts: Sequence[str | None], window: int
) -> list[list[bytes]]:
    """Return the words of each text that are not covered by a repeated n-gram of ``window`` words."""
    words_by_doc = [(text or "").encode().split() for text in texts]
    ngrams_by_doc = [
        [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in words_by_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    deduplicated = []
    for words, ngrams in zip(words_by_doc, ngrams_by_doc, strict=True):
        covered = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        deduplicated.append(
            [word for index, word in enumerate(words) if index not in covered]
        )
    return deduplicated
