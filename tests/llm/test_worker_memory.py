"""Test which cached state a Python worker retains between tasks."""

from kerbside.llm.packing import pack_documents
from kerbside.llm.tasks import map_partitions
from kerbside.llm.tokens import load_tokenizer, get_tokenizer_path
from tests.compare import collect_sorted_values


def test_tokenizer_is_cached_within_stage_and_evicted_afterwards(spark):
    def report_cache_size(batches):
        for _ in batches:
            yield [[load_tokenizer.cache_info().currsize]]

    def check_cache_hit(batches):
        for _ in batches:
            load_tokenizer('{"model": {"type": "BPE", "vocab": {}, "merges": []}}')
            yield [[load_tokenizer.cache_info().hits > 0]]

    n_tasks = 4 * spark.sparkContext.defaultParallelism
    docs = spark.range(0, n_tasks, 1, n_tasks).selectExpr(
        "id AS doc_id", "'a few words' AS text"
    )
    assert any(
        collect_sorted_values(
            map_partitions(docs, check_cache_hit, "reused boolean"), "reused"
        )
    )
    assert (
        pack_documents(docs, get_tokenizer_path("word_bpe_49k.json"), 1).count()
        == n_tasks
    )
    assert (
        collect_sorted_values(
            map_partitions(docs, report_cache_size, "held int"), "held"
        )
        == [0] * n_tasks
    )
