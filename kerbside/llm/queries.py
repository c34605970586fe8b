"""Queries that run the operators with production settings on a folder of Parquet tables.

The tables are ``documents`` (doc_id, text, source, ...), ``labels`` (doc_id, quality, toxic) and ``embeddings``
(vec_id, embedding), each stored as ``<table>.parquet``. Texts and token ids are reported as digests.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    trim,
)

from kerbside.llm.embedding_dedup import link_embeddings
from kerbside.llm.jaccard_join import jaccard_join
from kerbside.llm.mixing import Mixture, mix_sources
from kerbside.llm.packing import SEQUENCE_TOKENS, pack_documents, explode_pieces
from kerbside.llm.quality import train_quality
from kerbside.llm.substring_dedup import remove_repeats
from kerbside.llm.token_counts import max_prefix_length, count_tokens
from kerbside.llm.tokens import get_tokenizer_path
from kerbside.llm.toxicity import train_toxicity
from kerbside.llm.training import score_texts

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


@dataclass(frozen=True)
class LabelConfig:
    """Classifier settings: label ``column``, number of ``folds``, ``held_out`` fold and decision ``threshold``."""

    column: str
    folds: int
    held_out: int
    threshold: float

    def training_labels(self, spark: SparkSession, folder: str) -> DataFrame:
        """Return ``doc_id`` and ``label`` for all rows outside the held-out fold."""
        labels = read_table(spark, folder, "labels")
        return labels.where(~self._is_held_out()).select(
            "doc_id", col(self.column).alias("label")
        )

    def report(self, scored_docs: DataFrame) -> DataFrame:
        """Return each document's held-out flag, score and predicted label."""
        predicted = (col("score") >= self.threshold).cast("int")
        return scored_docs.select(
            "doc_id",
            self._is_held_out().alias("held_out"),
            "score",
            predicted.alias("predicted"),
        )

    def _is_held_out(self) -> Column:
        return crc32(col("doc_id").cast("string")) % self.folds == self.held_out


QUALITY = LabelConfig("quality", folds=5, held_out=0, threshold=0.3)
TOXICITY = LabelConfig("toxic", folds=3, held_out=1, threshold=0.7)


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def get_packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences, with a checksum of its token ids."""
    sequences = pack_documents(
        _read_texts(spark, folder), get_tokenizer_path(TOKENIZER), END_OF_DOCUMENT
    )
    checksum = crc32("ids").alias("ids_crc32")
    return explode_pieces(sequences).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def find_near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.8 on five-word shingles."""
    return jaccard_join(_read_texts(spark, folder)).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def get_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, whether it exceeds one sequence, and how many code points fit."""
    return count_tokens(
        _read_texts(spark, folder), get_tokenizer_path(TOKENIZER)
    ).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit"),
        max_prefix_length(SEQUENCE_TOKENS).alias("chars_within_limit"),
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate embeddings using a cosine similarity threshold of 0.9."""
    return link_embeddings(read_table(spark, folder, "embeddings"))


def find_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 35-word windows and return each document's word counts and a digest of the remaining words."""
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    digest = sha2(coalesce(normalized_text, lit("")), 256).alias("kept_sha256")
    return remove_repeats(_read_texts(spark, folder)).select(
        "doc_id", "n_words", "n_removed", digest
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's position in a stream that weights each source by the square root of its size."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source")
    return mix_sources(docs, Mixture.tempered(docs))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train the quality classifier and return each document's probability of being high quality."""
    docs = _read_texts(spark, folder)
    return QUALITY.report(
        score_texts(docs, train_quality(docs, QUALITY.training_labels(spark, folder)))
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train the toxicity classifier and return each document's probability of being toxic."""
    docs = _read_texts(spark, folder)
    return TOXICITY.report(
        score_texts(docs, train_toxicity(docs, TOXICITY.training_labels(spark, folder)))
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")
