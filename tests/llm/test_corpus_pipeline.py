"""Test each pipeline stage on a synthetic corpus that includes a targeted case for every stage."""

from collections import Counter
from random import Random

import corpus_pipeline
from tests.compare import collect_rows
from tests.llm.corpora import replace_random_words, generate_text, words
from tests.rows import write_parquet_atomically

DOCUMENTS_SCHEMA = "source string, doc_id bigint, text string, n_chars bigint, score string, n_words string, slot string"
LABELS_SCHEMA = "doc_id bigint, quality int"


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    random = Random(0)
    passage = generate_text(random, 60)
    clean = {
        doc_id: generate_text(random, random.randrange(100, 200))
        for doc_id in range(200)
    }
    low_quality = {
        doc_id: " ### ".join(words(random, 80)) for doc_id in range(200, 260)
    }
    duplicates = {300: clean[0], 301: replace_random_words(random, clean[1], 1)}
    with_passage = {
        400: f"{generate_text(random, 90)} {passage}",
        401: f"{passage} {generate_text(random, 90)}",
        402: passage,
    }
    edge_cases = {
        500: generate_text(random, 5000),
        **dict.fromkeys(range(501, 510)),
        510: "",
    }
    texts = clean | low_quality | duplicates | with_passage | edge_cases
    rows = [
        (
            ("hot", "hot", "small", None)[doc_id % 4],
            doc_id,
            text,
            len(text or ""),
            "x",
            "y",
            "z",
        )
        for doc_id, text in texts.items()
    ]
    write_parquet_atomically(
        tmp_path / "documents.parquet",
        [*rows, rows[2], (None, None, generate_text(random, 99), *[None] * 4)],
        DOCUMENTS_SCHEMA,
    )
    write_parquet_atomically(
        tmp_path / "labels.parquet",
        [(doc_id, int(doc_id not in low_quality)) for doc_id in texts],
        LABELS_SCHEMA,
    )

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    results = []
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        results.append(docs.collect())
    filtered_ids, deduped_ids, trimmed_ids, mixed_ids, packed_ids = (
        [row.doc_id for row in result] for result in results
    )

    assert Counter(filtered_ids) == Counter([*(texts.keys() - low_quality), 2, None])
    assert Counter(deduped_ids) == Counter(set(filtered_ids) - duplicates.keys())
    assert Counter(trimmed_ids) == Counter(set(deduped_ids) - {402})
    for row in results[2]:
        if row.doc_id is not None:
            assert row.text == (
                texts[row.doc_id] and texts[row.doc_id].replace(passage, "").strip()
            )
            assert row[3:] == (len(row.text or ""), "x", "y", "z")
    # The hot source has 28 of the 56 blocks; square-root weighting downsamples it to 24 blocks of four documents.
    counts_before, counts_after = (
        Counter(row.source for row in result) for result in results[2:4]
    )
    assert set(mixed_ids) < set(trimmed_ids) and counts_after == {
        **counts_before,
        "hot": 24 * 4,
    }
    assert set(packed_ids) == set(mixed_ids)


def test_empty_tables_return_no_pieces(spark, tmp_path):
    write_parquet_atomically(tmp_path / "documents.parquet", [], DOCUMENTS_SCHEMA)
    write_parquet_atomically(tmp_path / "labels.parquet", [], LABELS_SCHEMA)
    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
