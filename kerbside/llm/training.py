"""Shared text classifier utilities: tokenization, bounded sampling of labelled documents, and calibration."""

from collections.abc import Sequence
from typing import Protocol

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from kerbside.llm.tasks import add_columns_from_texts
from kerbside.llm.words import PUNCTUATION_SPLIT_TABLE, TokenizedTexts

# Maximum number of labelled documents used to train a model.
MAX_EXAMPLES = 20_000
# Every nth example of each class is held out for calibration.
CALIBRATION_STRIDE = 5

_TEMPERATURES = np.geomspace(0.05, 20, 241)


class TextModel(Protocol):
    """A trained, fixed-size text classifier."""

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Return the probability of the positive class for each text."""


def score_texts(docs: DataFrame, model: TextModel) -> DataFrame:
    """Add a ``score`` column by applying ``model`` to each full text. Null texts are treated as empty.

    The score depends only on the text. All rows and other columns are preserved, and no shuffle is needed.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: list[bytes]) -> Sequence:
        return [model_broadcast.value.probabilities(texts)]

    return add_columns_from_texts(docs, score_batch, "score double")


def split_terms(texts: list[bytes]) -> TokenizedTexts:
    """Tokenize ``texts`` into lowercase words, treating each run of punctuation as a separate term."""
    lowered = [
        (
            text.lower()
            if text.isascii()
            else text.decode(errors="replace").casefold().encode()
        )
        for text in texts
    ]
    return TokenizedTexts(lowered, PUNCTUATION_SPLIT_TABLE)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample the ``label`` and ``text`` of up to ``max_examples`` documents with the lowest ID hash (``draw``).

    Null IDs and labels are ignored. Duplicate IDs are resolved by taking the maximum label and the maximum text.
    """
    sampled_labels_df = (
        labels.dropna(subset=["label"])
        .join(docs.select("doc_id"), "doc_id", "semi")
        .groupBy("doc_id")
        .agg(
            (F.max("label").cast("int") > 0).alias("label"),
            xxhash64("doc_id").alias("draw"),
        )
        .orderBy("draw")
        .limit(max_examples)
    )
    joined_df = docs.select("doc_id", col("text").cast("string")).join(
        broadcast(sampled_labels_df), "doc_id"
    )
    return joined_df.groupBy("draw", "label").agg(F.max("text").alias("text"))


def calibration_split(labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return training and calibration indices, stratified by label."""
    rank_in_class = np.where(labels, np.cumsum(labels), np.cumsum(~labels))
    is_holdout = rank_in_class % CALIBRATION_STRIDE == 0
    return np.flatnonzero(~is_holdout), np.flatnonzero(is_holdout)


def prior_logit(labels: np.ndarray) -> float:
    """Return the log odds of the positive class, with add-one (Laplace) smoothing."""
    return float(np.log((labels.sum() + 1) / ((~labels).sum() + 1)))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature for ``logits`` that minimises log loss, or 1 if either class is missing.

    Labels are smoothed as in Platt scaling, to avoid overconfidence on perfectly separable data.
    """
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    if not n_positive or not n_negative:
        return 1.0
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    scaled_logits = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[
            np.argmin(
                (np.logaddexp(0, scaled_logits) - targets * scaled_logits).sum(axis=1)
            )
        ]
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))
