"""Word vectors trained by random indexing in a single pass over the corpus, with per-document pooling.

Every term has a fixed sparse *index vector* with a few +1 and -1 entries derived from its hash. A term's word
vector is the sum of the index vectors of its context terms, so terms that occur in similar contexts get similar
vectors. Terms are hashed into a fixed-size table, which bounds the model size regardless of the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kerbside.llm.tasks import Batches, map_groups, map_partitions, iter_text_slices
from kerbside.llm.training import split_terms

TABLE_BITS = 16
DIMENSIONS = 64
INDEX_ENTRIES = 3
CONTEXT_TERMS = 2

# Feature weights, scaled so that each pooled vector contributes as much as one scalar feature.
POOLED_WEIGHTS = np.array(
    [DIMENSIONS**-0.5] * 2 * DIMENSIONS + [1] * (CONTEXT_TERMS + 2)
)

# Number of shards per table, and number of tasks per group in the first aggregation stage.
_PARTS, _TEAM_TASKS = 64, 512
_PART_SCHEMA = "part int, team int, sums binary"
_TERMS_AT_ONCE = 4096


@dataclass(frozen=True)
class WordVectors:
    """Unit-length word vectors indexed by term hash. Unseen terms have zero vectors."""

    table: np.ndarray

    @classmethod
    def learn(cls, docs: DataFrame) -> WordVectors:
        """Train on every text in ``docs``. Sums are integers, so the result is independent of partitioning."""
        shards_df = map_partitions(
            docs.select(col("text").cast("string")), _compute_context_sums, _PART_SCHEMA
        )
        for keys in (["part", "team"], ["part"]):
            shards_df = map_groups(shards_df, keys, _merge_partial_sums, _PART_SCHEMA)
        sums = np.zeros((2**TABLE_BITS, DIMENSIONS))
        for shard_id, _, compressed in shards_df.collect():
            sums.reshape(_PARTS, -1)[shard_id] = _decompress_array(compressed)
        vectors = _l2_normalize(sums)
        is_seen = sums.any(axis=1)
        # Subtract the mean: every term co-occurs with the most frequent terms, so that component is uninformative.
        vectors[is_seen] -= vectors.sum(axis=0) / max(is_seen.sum(), 1)
        return cls(_l2_normalize(vectors).astype(np.float32))

    def pool(self, texts: list[bytes]) -> np.ndarray:
        """Return one feature vector per text, pooled over all its terms.

        The features are the mean and standard deviation of the word vectors, the similarity of nearby terms, the
        norm of the mean, and the log term count.
        """
        terms = split_terms(texts)
        return np.array(
            [
                self._pooled(rows)
                for rows in np.split(
                    _hash_to_row_indices(terms.hashes), terms.firsts[1:]
                )
            ]
        )

    def _pooled(self, rows: np.ndarray) -> np.ndarray:
        sums, squares, similarity = (
            np.zeros(DIMENSIONS),
            np.zeros(DIMENSIONS),
            np.zeros(CONTEXT_TERMS),
        )
        for start in range(0, len(rows), _TERMS_AT_ONCE):
            chunk_with_context = self.table.take(
                rows[start : start + _TERMS_AT_ONCE + CONTEXT_TERMS], axis=0
            )
            chunk = chunk_with_context[:_TERMS_AT_ONCE]
            sums += np.einsum("td->d", chunk)
            squares += np.einsum("td,td->d", chunk, chunk)
            for distance in range(1, CONTEXT_TERMS + 1):
                shifted = chunk_with_context[distance : distance + _TERMS_AT_ONCE]
                similarity[distance - 1] += np.einsum(
                    "td,td->", chunk[: len(shifted)], shifted
                )
        mean, squares, similarity = (
            total / max(len(rows), 1) for total in (sums, squares, similarity)
        )
        std = np.sqrt(np.maximum(squares - mean**2, 0))
        return np.concatenate(
            [mean, std, similarity, [np.sqrt(mean @ mean), np.log1p(len(rows))]],
            dtype=np.float32,
        )


def _hash_to_row_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - TABLE_BITS)).view(np.int64)


def _compute_context_sums(batches: Batches) -> Iterator[Sequence]:
    """Sum the context index vectors for one partition and yield the table as compressed shards."""
    sums = np.zeros(2**TABLE_BITS * DIMENSIONS, np.int64)
    for _, texts in iter_text_slices(batches):
        terms = split_terms(texts)
        offsets, doc_indices = _hash_to_row_indices(
            terms.hashes
        ) * DIMENSIONS, np.repeat(np.arange(len(texts)), terms.counts)
        same_doc_masks = [
            doc_indices[distance:] == doc_indices[:-distance]
            for distance in range(1, CONTEXT_TERMS + 1)
        ]
        for entry in range(INDEX_ENTRIES):
            bits = (terms.hashes >> (12 * entry)).view(np.int64)
            signs = (bits & 1) * 2 - 1
            dimensions = (bits >> 1) & (DIMENSIONS - 1)
            for distance, is_same_doc in enumerate(same_doc_masks, 1):
                np.add.at(
                    sums,
                    offsets[:-distance] + dimensions[distance:],
                    signs[distance:] * is_same_doc,
                )
                np.add.at(
                    sums,
                    offsets[distance:] + dimensions[:-distance],
                    signs[:-distance] * is_same_doc,
                )
    task_group = TaskContext.get().partitionId() // _TEAM_TASKS
    for shard_id, values in enumerate(sums.reshape(_PARTS, -1)):
        if values.any():
            yield [shard_id], [task_group], [zstandard.compress(values, 1)]


def _merge_partial_sums(batches: Batches) -> Iterator[Sequence]:
    shard_id, total = 0, 0
    for batch in batches:
        shard_id = batch["part"][0].as_py()
        total = sum(map(_decompress_array, batch["sums"].to_pylist()), total)
    yield [shard_id], [0], [zstandard.compress(total, 1)]


def _decompress_array(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), np.int64)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
