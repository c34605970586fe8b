"""Test sequence packing against a naive best-fit reference, and check that token IDs survive a round trip."""

import math
from collections import defaultdict
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from kerbside.llm.packing import best_fit_decreasing, pack_documents, explode_pieces
from kerbside.llm.tokens import get_tokenizer_path
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.rows import create_df

WORD_BPE = "word_bpe_49k.json"


@pytest.mark.parametrize("capacity", [1, 7, 64, 2048])
def test_segment_tree_best_fit_matches_linear_scan(capacity):
    random, bin_loads = Random(capacity), []
    sizes = [random.randint(1, capacity) for _ in range(300)]
    for size in sorted(sizes, reverse=True):
        best_load = max(
            (load for load in bin_loads if load + size <= capacity), default=0
        )
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + size)
    bins = best_fit_decreasing(sizes, capacity)
    assert sorted(
        sum(sizes[item] for item in bin_items) for bin_items in bins
    ) == sorted(bin_loads)
    assert sorted(item for bin_items in bins for item in bin_items) == list(range(300))


@pytest.mark.parametrize("name", [WORD_BPE, "byte_bpe_50k.json"])
def test_packs_every_token_exactly_once_with_low_padding_overhead(spark, name):
    random, path = Random(0), get_tokenizer_path(name)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(random, 5000),
        *(generate_text(random, random.randrange(90)) for _ in range(900)),
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "ids", "start", "sequence_id"
    )
    sequences = (
        pack_documents(docs, path, 1, length=256, pad_id=7, pool_tokens=30_000)
        .coalesce(1)
        .collect()
    )

    pieces_by_doc = defaultdict(list)
    for sequence in sequences:
        ids, offset = np.frombuffer(sequence.ids, "<u4").tolist(), 0
        for piece in sequence.pieces:
            assert piece.offset == offset and piece.length == min(
                256, piece.doc_tokens - piece.start
            )
            offset += piece.length
            pieces_by_doc[piece.doc_id].append(
                (piece.start, ids[piece.offset : offset])
            )
        assert sequence.n_tokens == offset and ids[offset:] == [7] * (
            0 if offset.bit_count() == 1 else 256 - offset
        )
    expected = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    for doc_id, encoding in enumerate(expected):
        assert [token for _, ids in sorted(pieces_by_doc[doc_id]) for token in ids] == [
            *encoding.ids,
            1,
        ]
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert len(sequences) <= 1.04 * math.ceil(
        sum(sequence.n_tokens for sequence in sequences) / 256
    )


def test_packs_duplicate_rows_and_null_ids(spark):
    docs = create_df(
        spark, [(1, None), (1, None), (None, ""), (2, "")], SCHEMA
    ).coalesce(1)
    sequences = pack_documents(docs, get_tokenizer_path(WORD_BPE), 9)
    assert collect_rows(sequences.selectExpr("n_tokens", "length(ids)")) == [(4, 16)]
    expected = [
        (doc_id, offset, b"\x09\0\0\0") for offset, doc_id in enumerate([1, 1, None, 2])
    ]
    assert_same_rows(
        collect_rows(explode_pieces(sequences).select("doc_id", "offset", "ids")),
        expected,
    )


def test_empty_input_returns_no_sequences(spark):
    assert (
        pack_documents(documents(spark, []), get_tokenizer_path(WORD_BPE), 1).collect()
        == []
    )
