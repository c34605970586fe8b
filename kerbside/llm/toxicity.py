"""Toxicity classification using a factorization machine over hashed terms.

Each term has a linear weight and a short vector of latent factors. Every pair of terms in a text adds the dot
product of their vectors to the logit. This captures interactions that a linear model cannot, such as an insult
that is toxic only alongside the mention of a group, while the cost stays linear in the number of terms.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kerbside.llm.tasks import add_columns_from_texts, to_list_array
from kerbside.llm.training import (
    MAX_EXAMPLES,
    calibration_split,
    fit_temperature,
    sample_labelled_docs,
    prior_logit,
    sigmoid,
    split_terms,
)
from kerbside.llm.words import mix64, expand_ranges
from kerbside.session import checkpoint_dataframe

TABLE_BITS = 20
FACTORS = 4
# Longer words also emit a prefix of this many bytes as a stem feature shared by their inflected forms.
STEM_BYTES = 5
# Cap on distinct terms summed over all examples. Fewer than ``max_examples`` are used if it would be exceeded.
MAX_EXAMPLE_TERMS = 8_000_000

STEPS, BATCH_SIZE = 1_000, 32
WEIGHT_RATE = 3_000.0
FACTOR_RATE = 2.0
BIAS_RATE = 1.0
# For stability, cap each weight's learning rate times its term's mean squared value, and clip each factor update.
MAX_CURVATURE, MAX_FACTOR_STEP = 1.0, 0.1
# The z-score of term-label association at which a weight gets half its full learning rate.
TELLING_Z = 5.0
# Minimum document frequency for a term to get latent factors, and their initial standard deviation.
FACTOR_EXAMPLES, FACTOR_SCALE = 20, 0.05


@dataclass(frozen=True)
class SparseTermMatrix:
    """Sparse document-term matrix, where row t has ``counts[t]`` consecutive hashed ``terms`` and their ``values``."""

    terms: np.ndarray
    values: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> SparseTermMatrix:
        """Vectorize ``texts``, using the square root of relative term frequency to normalize for length."""
        words = split_terms(texts)
        doc_indices = np.repeat(np.arange(len(texts)), words.counts)
        has_stem = words.ends - words.starts > STEM_BYTES
        hashes = np.concatenate(
            [words.hashes, mix64(words.leading_bytes(STEM_BYTES)[has_stem])]
        )
        keys = np.concatenate([doc_indices, doc_indices[has_stem]]) << TABLE_BITS | (
            hashes >> (64 - TABLE_BITS)
        ).view(np.int64)
        keys, term_counts = np.unique(keys, return_counts=True)
        doc_indices = keys >> TABLE_BITS
        terms = (keys & (2**TABLE_BITS - 1)).astype(np.int32)
        values = np.sqrt(term_counts / words.counts[doc_indices]).astype(np.float32)
        return cls(terms, values, np.bincount(doc_indices, minlength=len(texts)))

    def take(self, rows: np.ndarray) -> SparseTermMatrix:
        """Select rows by index."""
        entries = expand_ranges(
            (np.cumsum(self.counts) - self.counts)[rows], self.counts[rows]
        )
        return SparseTermMatrix(
            self.terms[entries], self.values[entries], self.counts[rows]
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, one per stored entry, by row."""
        sums = np.zeros((len(self.counts), *values.shape[1:]), values.dtype)
        is_nonempty = self.counts > 0
        sums[is_nonempty] = np.add.reduceat(
            values, (np.cumsum(self.counts) - self.counts)[is_nonempty]
        )
        return sums


@dataclass(frozen=True)
class FactorizationMachine:
    """Predicts the probability that a text is toxic. The model is 21 MB regardless of the training data."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(
        cls,
        rows: SparseTermMatrix,
        labels: np.ndarray,
        factors: int = FACTORS,
        seed: int = 0,
    ) -> Self:
        """Train on all examples, calibrating the temperature on a separate model's holdout predictions.

        The model predicts the class prior unless both classes are present.
        """
        train_indices, holdout_indices = calibration_split(labels)
        holdout_logits = cls._trained(
            rows, labels, train_indices, factors, seed
        ).logits(rows.take(holdout_indices))
        model = cls._trained(rows, labels, np.arange(len(labels)), factors, seed)
        return replace(
            model, temperature=fit_temperature(holdout_logits, labels[holdout_indices])
        )

    @classmethod
    def _trained(
        cls,
        rows: SparseTermMatrix,
        labels: np.ndarray,
        train_indices: np.ndarray,
        factors: int,
        seed: int,
    ) -> Self:
        """Minimise log loss on the rows at ``train_indices`` using mini-batch gradient descent.

        Terms more strongly associated with one class get higher learning rates, so that on small datasets the
        model learns discriminative terms instead of overfitting to rare words.
        """
        size = 2**TABLE_BITS
        rng = np.random.default_rng(seed)
        bias = np.array([prior_logit(labels[train_indices])])
        model = cls(
            bias, np.zeros(size, np.float32), np.zeros((size, factors), np.float32)
        )
        if labels.all() or not labels.any():
            return model
        weight_rates, factor_rates = _compute_learning_rates(
            rows, labels, train_indices
        )
        model.factors[factor_rates > 0] = rng.normal(
            0, FACTOR_SCALE, ((factor_rates > 0).sum(), factors)
        )
        for step in range(STEPS):
            batch_indices = rng.choice(train_indices, BATCH_SIZE)
            lr_scale = min(1.0, 2 - 2 * step / STEPS)
            model._descend(
                rows.take(batch_indices),
                labels[batch_indices],
                lr_scale,
                weight_rates,
                factor_rates,
            )
        return model

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Return the calibrated probability of the positive class for each text."""
        return sigmoid(self.logits(SparseTermMatrix.of(texts)) / self.temperature)

    def logits(self, rows: SparseTermMatrix) -> np.ndarray:
        """Return the uncalibrated logit of each row."""
        return self._forward(rows)[0]

    def _forward(
        self, rows: SparseTermMatrix
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the forward pass, computing pairwise interactions as (squared sum - sum of squares) / 2."""
        scaled_factors = self.factors.take(rows.terms, axis=0) * rows.values[:, None]
        factor_sums = rows.sums(scaled_factors)
        term_scores = (
            self.weights[rows.terms] * rows.values
            - np.einsum("tf,tf->t", scaled_factors, scaled_factors) / 2
        )
        return (
            self.bias
            + rows.sums(term_scores)
            + np.einsum("rf,rf->r", factor_sums, factor_sums) / 2,
            scaled_factors,
            factor_sums,
        )

    def _descend(
        self,
        rows: SparseTermMatrix,
        labels: np.ndarray,
        lr_scale: float,
        weight_rates: np.ndarray,
        factor_rates: np.ndarray,
    ) -> None:
        logits, scaled_factors, factor_sums = self._forward(rows)
        errors = (lr_scale * (labels - sigmoid(logits)) / len(labels)).astype(
            np.float32
        )
        steps = np.repeat(errors, rows.counts) * rows.values
        factor_steps = (
            np.repeat(factor_sums, rows.counts, axis=0) - scaled_factors
        ).T * (factor_rates[rows.terms] * steps)
        self.bias[0] += BIAS_RATE * errors.sum()
        np.add.at(self.weights, rows.terms, weight_rates[rows.terms] * steps)
        for column, updates in zip(self.factors.T, factor_steps, strict=True):
            np.add.at(
                column, rows.terms, updates.clip(-MAX_FACTOR_STEP, MAX_FACTOR_STEP)
            )


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> FactorizationMachine:
    """Train on the full text of up to ``max_examples`` documents in ``labels`` (doc_id, label).

    Null texts are treated as empty, and null labels are ignored. Unless both classes are present, the model
    predicts the smoothed positive rate for every text, which is 0.5 if there are no labels.
    """

    def extract_features(texts: list[bytes]) -> list:
        matrix = SparseTermMatrix.of(texts)
        return [
            to_list_array(matrix.terms, matrix.counts),
            to_list_array(matrix.values, matrix.counts),
            matrix.counts,
        ]

    schema = "terms array<int>, values array<float>, count bigint"
    examples_df = checkpoint_dataframe(
        add_columns_from_texts(
            sample_labelled_docs(docs, labels, max_examples), extract_features, schema
        ).drop("text")
    )
    sizes = examples_df.select("draw", "count").toArrow().sort_by("draw")
    excess_keys = sizes["draw"].to_numpy()[
        np.cumsum(sizes["count"].to_numpy()) > MAX_EXAMPLE_TERMS
    ]
    table = (
        (
            examples_df.where(col("draw") < int(excess_keys[0]))
            if len(excess_keys)
            else examples_df
        )
        .toArrow()
        .sort_by("draw")
    )
    terms, values = (
        table[name].combine_chunks().flatten().to_numpy()
        for name in ("terms", "values")
    )
    return FactorizationMachine.fit(
        SparseTermMatrix(terms, values, table["count"].to_numpy()),
        table["label"].to_numpy(),
    )


def _compute_learning_rates(
    rows: SparseTermMatrix, labels: np.ndarray, train_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each term's weight and factor learning rates from the training examples that contain it."""
    size = 2**TABLE_BITS
    positive_rate = labels[train_indices].mean()
    doc_freq, toxic_freq, sum_squares = np.zeros((3, size))
    for chunk_indices in np.array_split(train_indices, 16):
        chunk = rows.take(chunk_indices)
        doc_freq += np.bincount(chunk.terms, minlength=size)
        toxic_freq += np.bincount(
            chunk.terms, np.repeat(labels[chunk_indices], chunk.counts), size
        )
        sum_squares += np.bincount(chunk.terms, chunk.values**2, size)
    association = (
        (toxic_freq - doc_freq * positive_rate)
        / np.sqrt(doc_freq * positive_rate * (1 - positive_rate) + 0.1)
        / TELLING_Z
    ) ** 8
    weight_rates = (
        association
        / (1 + association)
        / (1 / WEIGHT_RATE + sum_squares / len(train_indices) / MAX_CURVATURE)
    )
    return np.float32(weight_rates), np.float32(
        FACTOR_RATE * (doc_freq >= FACTOR_EXAMPLES)
    )
