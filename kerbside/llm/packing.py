"""Pack documents into training sequences using best-fit decreasing bin packing.

Only documents longer than a sequence are split, into full sequences plus a remainder. Remainders and shorter
documents are buffered in pools and assigned, longest first, to the open sequence with the tightest fit.
A pool is a bounded, contiguous range of one partition, so no shuffle is needed and the input order, such as a
source mix, is preserved except within a pool. Sequences follow that order, so write them before shuffling them.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain, count
from typing import NamedTuple

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, spark_partition_id, substring

from kerbside.llm.tasks import (
    Batches,
    to_column_batches,
    map_partitions,
    iter_text_slices,
)
from kerbside.llm.tokens import (
    WordCache,
    broadcast_file,
    load_tokenizer,
    supports_word_caching,
)
from kerbside.llm.worker_memory import kept_for_stage

SEQUENCE_TOKENS = 2048
POOL_TOKENS = 8 * 1024 * 1024
ID_BYTES = 4

_BATCH_TOKENS = 1024 * 1024
_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, ids binary, "
    "pieces array<struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    *,
    length: int = SEQUENCE_TOKENS,
    pad_id: int = 0,
    pool_tokens: int = POOL_TOKENS,
) -> DataFrame:
    """Return one row per packed sequence: ``sequence_id``, ``n_tokens`` (excluding padding), ``ids`` and ``pieces``.

    Each document is tokenized and terminated with ``eos_id``. ``ids`` holds little-endian uint32 token ids, padded
    to ``length`` with ``pad_id`` unless the token count is a power of two. Each piece records its ``doc_id``, its
    ``start`` and ``length`` within the document, the document's total ``doc_tokens``, and its ``offset`` in the
    sequence. Sequence ids are unique but not consecutive.

    A null or empty text is encoded as just ``eos_id``. All rows are packed, including duplicates and rows with null
    ids, and equal-length pieces are placed in input order. Other columns are ignored, and empty input produces
    empty output.
    """
    if length < 1:
        raise ValueError("A sequence needs room for at least one token.")
    packer = _Packer(
        broadcast_file(docs.sparkSession, tokenizer_path),
        eos_id,
        pad_id,
        length,
        pool_tokens,
    )
    df = docs.select(
        col("doc_id").cast("long"),
        col("text").cast("string"),
        spark_partition_id().alias("part"),
    )
    return map_partitions(df, packer.run, _SCHEMA)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed ``sequences`` into one row per piece, with its ``sequence_id`` and its slice of ``ids``."""
    first_byte = col("offset") * ID_BYTES + 1
    n_bytes = col("length") * ID_BYTES
    pieces = sequences.select("sequence_id", inline("pieces"), "ids")
    return pieces.withColumn(
        "ids", substring("ids", first_byte.cast("int"), n_bytes.cast("int"))
    )


class OpenWindows:
    """A segment tree that indexes open context windows (bins) by remaining capacity.

    Leaf r stores r if some window has exactly that much free space, otherwise 0. Each internal node stores the
    maximum of its subtree.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._by_room: dict[int, list[int]] = {}

    def add(self, window: int, remaining: int) -> None:
        """Register ``window`` with its ``remaining`` capacity."""
        self._by_room.setdefault(remaining, []).append(window)
        self._set_leaf(remaining, remaining)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit window for ``size`` and return it with its remaining capacity, or None if none fits."""
        if self._most_room[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < size)
        remaining = node - self._leaves
        window = self._by_room[remaining].pop()
        if not self._by_room[remaining]:
            self._set_leaf(remaining, 0)
        return window, remaining

    def _set_leaf(self, index: int, value: int) -> None:
        node = self._leaves + index
        while node and self._most_room[node] != value:
            self._most_room[node] = value
            value = max(value, self._most_room[node ^ 1])
            node = node // 2


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items into windows and return each window's item indices. Sizes must be between 1 and ``capacity``."""
    windows, open_windows = [], OpenWindows(capacity)
    for idx in sorted(range(len(sizes)), key=lambda idx: -sizes[idx]):
        window, remaining = open_windows.take_tightest(sizes[idx]) or (
            len(windows),
            capacity,
        )
        if window == len(windows):
            windows.append([])
        windows[window].append(idx)
        open_windows.add(window, remaining - sizes[idx])
    return windows


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


@dataclass(frozen=True)
class _Packer:
    tokenizer: Broadcast[str]
    end_id: int
    pad_id: int
    length: int
    pool_tokens: int

    def run(self, batches: Batches) -> Iterator[Sequence]:
        """Pack one partition and yield its sequences as column batches."""
        if first := next(batches, None):
            rows = map(
                self._row,
                count(first["part"][0].as_py() << 32),
                self._sequences(chain([first], batches)),
            )
            yield from to_column_batches(rows, _BATCH_TOKENS // self.length + 1)

    def _pieces(self, batches: Batches) -> Iterator[_Piece]:
        encode = _build_encoder(self.tokenizer.value)
        eos_bytes = _pack_ids([self.end_id])
        for batch, texts in iter_text_slices(batches):
            for doc_id, tokens in zip(
                batch["doc_id"].to_pylist(), encode(texts), strict=True
            ):
                ids = tokens + eos_bytes
                n_tokens = len(ids) // ID_BYTES
                for start in range(0, n_tokens, self.length):
                    length = min(self.length, n_tokens - start)
                    yield _Piece(
                        doc_id,
                        start,
                        length,
                        n_tokens,
                        ids[start * ID_BYTES : (start + length) * ID_BYTES],
                    )

    def _sequences(self, batches: Batches) -> Iterator[list[_Piece]]:
        pool, buffered_tokens = [], 0
        for piece in self._pieces(batches):
            if piece.length == self.length:
                yield [piece]
                continue
            pool.append(piece)
            buffered_tokens += piece.length
            if buffered_tokens >= self.pool_tokens:
                yield from self._fitted(pool)
                pool, buffered_tokens = [], 0
        yield from self._fitted(pool)

    def _fitted(self, pool: list[_Piece]) -> Iterator[list[_Piece]]:
        for indices in best_fit_decreasing(
            [piece.length for piece in pool], self.length
        ):
            yield [pool[idx] for idx in indices]

    def _row(self, sequence_id: int, pieces: list[_Piece]) -> tuple:
        *offsets, n_tokens = accumulate((piece.length for piece in pieces), initial=0)
        padding = 0 if n_tokens.bit_count() == 1 else self.length - n_tokens
        ids = (
            b"".join(piece.ids for piece in pieces) + _pack_ids([self.pad_id]) * padding
        )
        return (
            sequence_id,
            n_tokens,
            ids,
            [
                (*piece[:-1], offset)
                for piece, offset in zip(pieces, offsets, strict=True)
            ],
        )


def _pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@kept_for_stage
def _build_encoder(definition: str) -> Callable[[list[bytes]], list[bytes]]:
    """Build an encoder from UTF-8 texts to packed token ids, with per-word caching if the tokenizer supports it."""
    tokenizer = load_tokenizer(definition)
    model = tokenizer.model

    def encode(text: str) -> bytes:
        return _pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)

    def encode_word(word: str) -> bytes:
        is_ascii_alpha = word.isascii() and word.isalpha()
        return (
            _pack_ids([token.id for token in model.tokenize(word)])
            if is_ascii_alpha
            else encode(word)
        )

    if not supports_word_caching(tokenizer):
        return lambda texts: [encode(text.decode(errors="replace")) for text in texts]
    return WordCache(encode_word).joined
