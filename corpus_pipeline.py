"""Pipeline that filters, deduplicates, mixes and packs raw documents into training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Every stage except the
last preserves the input columns. An empty input produces an empty output at every stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from kerbside.llm.jaccard_join import drop_near_duplicates
from kerbside.llm.mixing import Mixture, select_mixed_documents
from kerbside.llm.packing import pack_documents, explode_pieces
from kerbside.llm.quality import train_quality
from kerbside.llm.queries import END_OF_DOCUMENT, QUALITY, TOKENIZER, read_table
from kerbside.llm.substring_dedup import remove_repeats
from kerbside.llm.tokens import get_tokenizer_path
from kerbside.llm.training import score_texts
from kerbside.session import build_session, new_scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality classifier's threshold. Null text is scored as an empty string."""
    model = train_quality(docs, QUALITY.training_labels(spark, sf_dir))
    return _unpack_columns(
        score_texts(_pack_columns(docs), model).where(col("score") >= QUALITY.threshold)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, by lowest ``doc_id``. Rows with no words or no ID are not clustered."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages and update ``n_chars``. Drop documents that have all their words removed."""
    deduped = remove_repeats(_pack_columns(docs)).where(
        (col("n_removed") == 0) | (col("n_removed") < col("n_words"))
    )
    if "n_chars" in docs.columns:
        n_chars = when(col("n_removed") > 0, length("text")).otherwise(
            col("rest.n_chars")
        )
        deduped = deduped.withColumn("rest", col("rest").withField("n_chars", n_chars))
    return _unpack_columns(deduped)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Interleave sources (including null), weighted by the square root of their size. Drop excess documents."""
    return select_mixed_documents(docs, Mixture.tempered(docs))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids``, ``sequence_id`` and ``offset`` in that sequence."""
    return explode_pieces(
        pack_documents(docs, get_tokenizer_path(TOKENIZER), END_OF_DOCUMENT)
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_target_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each output as Parquet to the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a struct to avoid name collisions, with an empty placeholder for ``text``."""
    return docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("rest")
    )


def _unpack_columns(df: DataFrame) -> DataFrame:
    return df.select(col("rest").withField("text", col("text")).alias("row")).select(
        "row.*"
    )


def main() -> None:
    """Run the pipeline from the command line, or through ``spark-submit``."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("out", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.out)


if __name__ == "__main__":
    main()
