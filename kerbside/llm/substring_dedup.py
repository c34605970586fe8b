"""Exact substring deduplication using super-k-mer partitioning.

A window's *minimiser* is its lowest-ranked short n-gram in a global ordering. It depends only on the window's
words, so identical windows have the same minimiser, and adjacent windows usually do too. Each run of windows
sharing a minimiser, a *super-k-mer*, is shuffled as one compressed string to that minimiser's bucket, where
sorting finds exact duplicates. Each word is shuffled about three times rather than once per window.

Frequent n-grams rank last, so boilerplate does not skew a bucket with its surrounding text. Identical
super-k-mers are deduplicated both before the shuffle and while a bucket is read.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    min_by,
    octet_length,
    pmod,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from kerbside.llm.gram_order import NgramOrder, build_ngram_order
from kerbside.llm.tasks import (
    Batches,
    split_by_size,
    map_groups_in_turn,
    map_partitions,
    iter_text_slices,
)
from kerbside.llm.words import HashIndex, TokenizedTexts, find_duplicate_hashes
from kerbside.session import prepare_lookup, get_shuffle_partitions

WINDOW_WORDS = 35
MINIMISER_WORDS = 5

# Target amount of input text per bucket.
BUCKET_BYTES = 1024 * 1024
# Longer runs are split, so that highly repetitive text produces identical strings.
MAX_RUN_WINDOWS = 64
# Limits for training the compression dictionary. The dictionary does not affect results.
DICTIONARY_EXCERPTS = 4_000
EXCERPT_BYTES = 400
DICTIONARY_BYTES = 64 * 1024

_WINDOWS_AT_ONCE = 100_000
_FORMAT = zstandard.FORMAT_ZSTD1_MAGICLESS
_PLACE_SCHEMA = "doc_id bigint, text_hash bigint, start int, windows int"
_ADDED_SCHEMA = "n_words bigint, n_removed bigint"


class _SuperKmer(NamedTuple):
    """The string and position of a run of ``windows`` consecutive windows, beginning at word offset ``start``.

    A run without a string is a known duplicate. A run with zero ``windows`` only marks its string as seen.
    """

    bucket: int
    string: bytes | None
    doc_id: int | None = None
    text_hash: int = 0
    start: int = 0
    windows: int = 0


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove all words in repeated windows from ``text``, and add ``n_words`` and ``n_removed``.

    A window is ``window`` consecutive words. It is repeated if the same words occur at any other position in the
    input, including in the same text. Every occurrence is removed. Remaining words keep their trailing whitespace.

    Null texts and texts shorter than a window are unchanged. IDs may be null or non-unique, and duplicate rows
    count as repeats of each other. All rows and other columns are preserved; empty input gives empty output.
    """
    added_schema = StructType.fromDDL(_ADDED_SCHEMA)
    docs = docs.drop(*added_schema.names).withColumn("text", col("text").cast("string"))
    spans_df = find_repeated_spans(docs, window).select(
        struct("doc_id", "text_hash").alias("key"), "spans"
    )
    # Nest the input columns in a struct to avoid name collisions in the join.
    keyed_df = docs.select(
        struct(*_document_key()).alias("key"), struct("*").alias("row")
    )
    joined_df = keyed_df.join(prepare_lookup(spans_df), "key", "left").select(
        "row.*", col("spans").alias("its spans")
    )
    text_index = docs.columns.index("text")

    def remove_batch_spans(batches: Batches) -> Iterator[Sequence]:
        for batch, texts in iter_text_slices(batches):
            *columns, spans = batch.columns
            cleaned_texts, n_words, n_removed = _remove_spans(texts, spans.to_pylist())
            is_null = columns[text_index].is_null().to_numpy(zero_copy_only=False)
            columns[text_index] = pa.array(
                cleaned_texts, pa.binary(), mask=is_null
            ).view(pa.string())
            yield *columns, n_words, n_removed

    return map_partitions(
        joined_df, remove_batch_spans, StructType([*docs.schema, *added_schema])
    )


def find_repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return the word ``spans`` (start, end) in repeated windows, for each ``doc_id`` and ``text_hash`` with any.

    Spans are sorted and never overlap or touch. ``text_hash`` is ``xxhash64(text)`` and disambiguates duplicate IDs.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    docs = docs.withColumn("text", col("text").cast("string")).select(
        *_document_key(), "text"
    )
    total_bytes, dictionary = _compute_size_and_dictionary(docs)
    n_buckets = max(
        math.ceil(total_bytes / BUCKET_BYTES),
        2 * get_shuffle_partitions(docs.sparkSession),
    )
    ngram_order = build_ngram_order(
        docs, partial(_hash_ngrams, length=min(MINIMISER_WORDS, window))
    )
    counter = _WindowCounter(ngram_order, dictionary, window, n_buckets)
    # Map-side deduplication depends on row order, so sort to keep task retries deterministic.
    sorted_df = docs.sortWithinPartitions("text_hash", "doc_id")
    runs_df = map_partitions(
        sorted_df, counter.send, f"bucket bigint, string binary, {_PLACE_SCHEMA}"
    )
    return _merge_spans(
        map_groups_in_turn(
            runs_df, ["bucket"], col("bucket"), counter.receive, _PLACE_SCHEMA
        ),
        window,
    )


def _document_key() -> tuple[Column, Column]:
    return col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias(
        "text_hash"
    )


def _hash_ngrams(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedTexts(texts)
    starts, counts = words.windows(length)
    return words.run_hashes(starts, length), counts


def _compute_size_and_dictionary(docs: DataFrame) -> tuple[int, bytes]:
    """Return the total text size in bytes and a Zstandard dictionary trained on excerpts (empty if too few)."""
    excerpt = substring(col("text").cast("binary"), 1, EXCERPT_BYTES)
    groups = (
        docs.dropna(subset=["text"])
        .select(
            "text_hash", octet_length("text").alias("size"), excerpt.alias("excerpt")
        )
        .groupBy(pmod("text_hash", lit(DICTIONARY_EXCERPTS)))
        .agg(
            F.sum("size").alias("size"), min_by("excerpt", "text_hash").alias("excerpt")
        )
        .collect()
    )
    total_bytes = sum(row.size for row in groups)
    excerpts = [b" ".join(row.excerpt.split()) for row in groups]
    try:
        return (
            total_bytes,
            zstandard.train_dictionary(DICTIONARY_BYTES, excerpts).as_bytes(),
        )
    except zstandard.ZstdError:
        return total_bytes, b""


@dataclass(frozen=True)
class _WindowCounter:
    """Map and reduce sides of the super-k-mer shuffle."""

    order: Broadcast[NgramOrder]
    dictionary: bytes
    window: int
    buckets: int

    def send(self, batches: Batches) -> Iterator[Sequence]:
        """Yield the documents' compressed super-k-mers."""
        params = zstandard.ZstdCompressionParameters.from_level(
            3, format=_FORMAT, write_dict_id=False
        )
        dictionary = zstandard.ZstdCompressionDict(self.dictionary)
        compress = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=params
        ).compress
        for batch, texts in iter_text_slices(batches):
            distinct, repeated = _deduplicate_runs(self._runs(batch, texts))
            # Known duplicates need no further comparison, so distribute them round-robin across buckets.
            indexed_runs = enumerate(
                repeated,
                batch["text_hash"][0].as_py() + (batch["doc_id"][0].as_py() or 0),
            )
            runs = distinct + [
                _SuperKmer(index % self.buckets, None, *run[2:])
                for index, run in indexed_runs
            ]
            if runs:
                buckets, strings, *positions = zip(*runs, strict=True)
                yield buckets, [
                    string and compress(string) for string in strings
                ], *positions

    def receive(self, batches: Batches) -> Iterator[Sequence]:
        """Yield the positions of the repeated windows in one bucket."""
        distinct = []
        for batch in batches:
            batch_runs = list(
                map(
                    _SuperKmer,
                    *(batch[name].to_pylist() for name in _SuperKmer._fields),
                )
            )
            distinct, repeated = _deduplicate_runs(distinct + batch_runs)
            yield from _emit_run_positions(repeated)
        dictionary = zstandard.ZstdCompressionDict(self.dictionary)
        decompress = zstandard.ZstdDecompressor(
            dict_data=dictionary, format=_FORMAT
        ).decompress
        words = TokenizedTexts([decompress(run.string) for run in distinct])
        starts = _find_repeated_windows(words, self.window)
        boundaries = np.flatnonzero(
            (np.diff(starts, prepend=-2) > 1) | np.isin(starts, words.firsts)
        )
        run_indices = (
            np.searchsorted(words.firsts, starts[boundaries], side="right") - 1
        )
        offsets = starts[boundaries] - words.firsts[run_indices]
        lengths = np.diff(boundaries, append=len(starts))
        yield from _emit_run_positions(
            [
                distinct[index]._replace(
                    start=distinct[index].start + offset, windows=length
                )
                for index, offset, length in zip(
                    run_indices.tolist(),
                    offsets.tolist(),
                    lengths.tolist(),
                    strict=True,
                )
                if distinct[index].windows
            ]
        )

    def _runs(self, rows: pa.RecordBatch, texts: list[bytes]) -> list[_SuperKmer]:
        words = TokenizedTexts([b" ".join(text.split()) for text in texts])
        starts, counts = words.windows(self.window)
        if not len(starts):
            return []
        minimisers = self._minimisers(words, starts)
        doc_indices = np.repeat(np.arange(len(texts)), counts)
        is_new_run = np.concatenate(
            [
                [True],
                (minimisers[1:] != minimisers[:-1])
                | (doc_indices[1:] != doc_indices[:-1]),
            ]
        )
        offset_in_run = starts - np.maximum.accumulate(np.where(is_new_run, starts, 0))
        boundaries = np.flatnonzero(offset_in_run % MAX_RUN_WINDOWS == 0)
        run_starts = starts[boundaries]
        run_docs = doc_indices[boundaries]
        n_windows = np.diff(boundaries, append=len(starts))
        columns = (
            (minimisers[boundaries] % self.buckets).tolist(),
            words.passages(run_starts, run_starts + n_windows + self.window - 1),
            *(
                np.array(rows[name].to_pylist(), object)[run_docs].tolist()
                for name in ("doc_id", "text_hash")
            ),
            (run_starts - words.firsts[run_docs]).tolist(),
            n_windows.tolist(),
        )
        return list(map(_SuperKmer, *columns))

    def _minimisers(self, words: TokenizedTexts, starts: np.ndarray) -> np.ndarray:
        """Return each window's minimiser, falling back to much longer n-grams if all its short ones are frequent."""

        def min_rank(length: int) -> np.ndarray:
            hashes = words.run_hashes(np.arange(len(words.starts) - length + 1), length)
            return _sliding_minimum(
                self.order.value.ranks(hashes), self.window - length + 1
            )[starts]

        ranks = min_rank(min(MINIMISER_WORDS, self.window))
        return (
            np.where(ranks < 0, ranks, min_rank(math.ceil(self.window * 2 / 3)))
            if ranks.max() >= 0
            else ranks
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _deduplicate_runs(
    runs: list[_SuperKmer],
) -> tuple[list[_SuperKmer], list[_SuperKmer]]:
    """Return one run per distinct string, and the runs that are duplicated in full."""
    counts = Counter(run.string for run in runs)
    distinct = {}
    repeated = []
    for run in runs:
        if run.string and counts[run.string] == 1:
            distinct[run.string] = run
            continue
        if run.string:
            distinct[run.string] = _SuperKmer(run.bucket, run.string)
        if run.windows:
            repeated.append(run)
    return list(distinct.values()), repeated


def _emit_run_positions(runs: list[_SuperKmer]) -> Iterator[Sequence]:
    if runs:
        yield list(zip(*runs, strict=True))[2:]


def _find_repeated_windows(words: TokenizedTexts, window: int) -> np.ndarray:
    """Return the starting word index of each repeated window, verifying hash matches by exact comparison."""
    starts, _ = words.windows(window)
    hashes = words.run_hashes(starts, window)
    positions, hash_groups = HashIndex(find_duplicate_hashes(hashes)).find(hashes)
    repeated = []
    for low, high in split_by_size(np.bincount(hash_groups), _WINDOWS_AT_ONCE):
        candidates = starts[positions[(low <= hash_groups) & (hash_groups < high)]]
        _, inverse, counts = np.unique(
            np.array(words.passages(candidates, candidates + window), object),
            return_inverse=True,
            return_counts=True,
        )
        repeated.append(candidates[counts[inverse] > 1])
    return np.sort(np.concatenate([starts[:0], *repeated]))


def _merge_spans(positions_df: DataFrame, window: int) -> DataFrame:
    """Merge each document's overlapping and adjacent runs into spans, using a single shuffle."""
    doc_keys = ("doc_id", "text_hash")
    window_spec = Window.partitionBy(*doc_keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        positions_df.withColumn("end", col("start") + col("windows") + (window - 1))
        .withColumn(
            "opens",
            when(prev_max_end.isNull() | (prev_max_end < col("start")), col("start")),
        )
        .withColumn(
            "start",
            F.max("opens").over(window_spec.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy(*doc_keys, "start")
        .agg(F.max("end").alias("end"))
        .groupBy(*doc_keys)
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def _remove_spans(
    texts: list[bytes], spans: list[list[dict] | None]
) -> tuple[list[bytes], np.ndarray, list[int]]:
    """Return the texts with their spans removed, plus the original and removed word counts."""
    words = TokenizedTexts(texts)
    cleaned_texts = []
    n_removed = []
    for text, first, count, text_spans in zip(
        texts, words.firsts.tolist(), words.counts.tolist(), spans, strict=True
    ):
        bounds = [
            bound for span in text_spans or () for bound in (span["start"], span["end"])
        ]
        n_removed.append(sum(bounds[1::2]) - sum(bounds[::2]))
        if bounds:
            starts = np.append(
                words.starts[first : first + count], words.ends[first + count - 1]
            )
            retained_ranges = starts[[0, *bounds, count]].reshape(-1, 2).tolist()
            text = b"".join(
                words.data[start:end] for start, end in retained_ranges
            ).rstrip()
        cleaned_texts.append(text)
    return cleaned_texts, words.counts, n_removed
