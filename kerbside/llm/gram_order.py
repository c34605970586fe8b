"""A global n-gram ordering that ranks common n-grams last.

Joining or partitioning on a text's lowest-ranked n-grams then avoids hot keys caused by boilerplate. The ordering
only affects load balancing: results are the same regardless of which n-grams are classified as common.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from kerbside.llm.tasks import Batches, map_partitions, iter_text_slices
from kerbside.llm.words import HashIndex, find_duplicate_hashes
from kerbside.session import checkpoint_with_total

# An n-gram is common at MIN_COUNT or more occurrences. MAX_COMMON entries take 40 MB on an executor.
MIN_COUNT = 32
MAX_COMMON = 1_000_000

# Maps a list of texts to all their n-gram hashes and the n-gram count per text.
NgramExtractor = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]


class NgramOrder:
    """Ranks n-grams: rare ones get negative ranks by hash, common ones non-negative ranks by ascending frequency.

    ``holders[rank]`` is the hash of a representative text containing that common n-gram. N-grams from the same
    passage usually share a representative.
    """

    def __init__(self, common_hashes: np.ndarray, representatives: np.ndarray):
        self._common = HashIndex(common_hashes)
        self.holders = representatives

    def ranks(self, hashes: np.ndarray) -> np.ndarray:
        """Return the signed 64-bit rank of each hash."""
        ranks = ~(hashes >> 1).view(np.int64)
        positions, common_ranks = self._common.find(hashes)
        ranks[positions] = common_ranks
        return ranks


def build_ngram_order(
    docs: DataFrame, extract_ngrams: NgramExtractor
) -> Broadcast[NgramOrder]:
    """Scan all of ``docs`` for common n-grams and broadcast the resulting ordering.

    Only n-grams that repeat within a slice are counted, so the long tail of rare ones is never shuffled.
    """

    def count_repeated_ngrams(batches: Batches) -> Iterator[Sequence]:
        for _, texts in iter_text_slices(batches):
            hashes, counts = extract_ngrams(texts)
            duplicates = find_duplicate_hashes(hashes)
            positions, ngram_indices = HashIndex(duplicates).find(hashes)
            text_hashes = np.array(
                [xxhash.xxh3_64_intdigest(text) for text in texts], np.uint64
            ).view(np.int64)
            representatives = np.full(len(duplicates), np.iinfo(np.int64).max)
            np.minimum.at(
                representatives,
                ngram_indices,
                np.repeat(text_hashes, counts)[positions],
            )
            yield duplicates.view(np.int64), np.bincount(
                ngram_indices, minlength=len(duplicates)
            ), representatives

    ngram_counts = (
        map_partitions(
            docs.select("text"),
            count_repeated_ngrams,
            "gram bigint, count bigint, holder bigint",
        )
        .groupBy("gram")
        .agg(F.sum("count").alias("count"), F.min("holder").alias("holder"))
        .where(col("count") >= MIN_COUNT)
    )
    common_ngrams = (
        _keep_most_common(ngram_counts)
        .toArrow()
        .sort_by([("count", "ascending"), ("gram", "ascending")])
    )
    order = NgramOrder(
        common_ngrams["gram"].to_numpy().view(np.uint64),
        common_ngrams["holder"].to_numpy(),
    )
    return docs.sparkSession.sparkContext.broadcast(order)


def _keep_most_common(ngram_counts: DataFrame) -> DataFrame:
    """Double the minimum count threshold until at most ``MAX_COMMON`` rows remain."""
    min_count = MIN_COUNT
    while True:
        ngram_counts, n_rows = checkpoint_with_total(
            ngram_counts.where(col("count") >= min_count), lit(1)
        )
        if n_rows <= MAX_COMMON:
            return ngram_counts
        min_count *= 2
