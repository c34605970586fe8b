"""Test the predefined corpus queries on full tables."""

import struct
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, col
from tokenizers import Tokenizer

from kerbside.llm import queries, queries_sql
from kerbside.llm.tokens import get_tokenizer_path
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def texts(capture) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(f"{capture}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def token_ids(texts) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.TOKENIZER))
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    return {
        doc_id: encoding.ids for doc_id, encoding in zip(texts, encodings, strict=True)
    }


def test_near_duplicate_documents(spark, capture):
    assert_matches_sql(
        queries.find_near_duplicate_documents(spark, capture),
        capture,
        queries_sql.NEAR_DUPLICATE_DOCUMENTS,
    )


def test_repeated_passages(spark, capture):
    assert_matches_sql(
        queries.find_repeated_passages(spark, capture),
        capture,
        queries_sql.REPEATED_PASSAGES,
    )


def test_token_counts(spark, capture, texts, token_ids):
    expected = [
        (doc_id, len(texts[doc_id].encode()), len(ids), len(ids) > 2048)
        for doc_id, ids in token_ids.items()
    ]
    assert_same_rows(
        collect_rows(
            queries.get_token_counts(spark, capture).drop("chars_within_limit")
        ),
        expected,
    )


def test_packed_pieces(spark, capture, token_ids):
    pieces = collect_rows(queries.get_packed_pieces(spark, capture))
    expected = []
    for doc_id, ids in token_ids.items():
        for start in range(0, len(ids) + 1, 2048):
            chunk = [*ids, 1][start : start + 2048]
            expected.append(
                (
                    doc_id,
                    start,
                    len(chunk),
                    zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk)),
                    len(ids) + 1,
                )
            )
    assert_same_rows([piece[:5] for piece in pieces], expected)
    assert sum(piece[2] for piece in pieces) > 0.99 * 2048 * len(
        {piece[5] for piece in pieces}
    )


@pytest.mark.parametrize(
    ("query", "labelling", "least"),
    [
        (queries.quality_scores, queries.QUALITY, 0.98),
        (queries.toxicity_scores, queries.TOXICITY, 0.9),
    ],
)
def test_held_out_recall_meets_threshold_for_both_classes(
    spark, large_capture, query, labelling, least
):
    scored_df = query(spark, large_capture).join(
        queries.read_table(spark, large_capture, "labels"), "doc_id"
    )
    is_correct = (col("predicted") == col(labelling.column)).cast("int")
    recalls = dict(
        scored_df.where("held_out")
        .groupBy(labelling.column)
        .agg(avg(is_correct))
        .collect()
    )
    assert (
        min(recalls[0], recalls[1]) >= least and max(recalls.values()) >= 0.99
    ), recalls


@pytest.mark.parametrize("labelling", [queries.QUALITY, queries.TOXICITY])
def test_training_labels_exclude_held_out_fold(spark, capture, labelling):
    ids = [
        doc_id for doc_id, _ in collect_rows(labelling.training_labels(spark, capture))
    ]
    folds = {zlib.crc32(str(doc_id).encode()) % labelling.folds for doc_id in ids}
    assert folds == set(range(labelling.folds)) - {labelling.held_out}


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (queries.source_mix, "documents"),
        (queries.near_duplicate_embeddings, "embeddings"),
    ],
)
def test_returns_one_row_per_input_row(spark, capture, query, table):
    ids = [row[:1] for row in collect_rows(queries.read_table(spark, capture, table))]
    assert_same_rows([row[:1] for row in collect_rows(query(spark, capture))], ids)
