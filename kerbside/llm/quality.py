"""Text quality classifier: a two-layer network over pooled random-indexing vectors, with temperature scaling."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from kerbside.llm.tasks import add_columns_from_texts
from kerbside.llm.training import (
    MAX_EXAMPLES,
    calibration_split,
    fit_temperature,
    sample_labelled_docs,
    prior_logit,
    sigmoid,
)
from kerbside.llm.word_vectors import POOLED_WEIGHTS, WordVectors

HIDDEN_UNITS = 48
# Input features are clipped to this many standard deviations from the mean.
MAX_DEVIATIONS = 4
STEPS, BATCH_SIZE = 4_000, 64
LEARNING_RATE, WEIGHT_PENALTY = 0.005, 0.0001


@dataclass(frozen=True)
class QualityNetwork:
    """An MLP over standardized pooled vectors, with one ReLU hidden layer and a single output logit."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, seed: int = 0
    ) -> QualityNetwork:
        """Minimize L2-regularized log loss with Adam. If either class is missing, the network predicts the prior."""
        rng = np.random.default_rng(seed)
        n_features = features.shape[1]
        n_samples = max(len(features), 1)
        mean = features.sum(axis=0) / n_samples
        scale = np.sqrt(((features - mean) ** 2).sum(axis=0) / n_samples) + 1e-3
        hidden_weights = rng.normal(0, n_features**-0.5, (n_features, HIDDEN_UNITS))
        params = [
            hidden_weights,
            np.zeros(HIDDEN_UNITS),
            np.zeros(HIDDEN_UNITS),
            np.array([prior_logit(labels)]),
        ]
        network = cls(mean, scale, *params)
        if labels.all() or not labels.any():
            return network
        first_moments, second_moments = (
            [np.zeros_like(param) for param in params] for _ in range(2)
        )
        for step in range(1, STEPS + 1):
            batch_idx = rng.integers(len(labels), size=BATCH_SIZE)
            step_size = (
                LEARNING_RATE
                * (1 - step / STEPS)
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            gradients = network._gradients(features[batch_idx], labels[batch_idx])
            for param, gradient, m, v in zip(
                params, gradients, first_moments, second_moments, strict=True
            ):
                m += 0.1 * (gradient - m)
                v += 0.001 * (gradient**2 - v)
                param -= step_size * m / (np.sqrt(v) + 1e-8)
        return network

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class logit for each row."""
        return self._layers(features)[2]

    def _layers(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scaled = ((features - self.centre) / self.scale).clip(
            -MAX_DEVIATIONS, MAX_DEVIATIONS
        ) * POOLED_WEIGHTS
        # Use einsum instead of matmul so that a row's result does not depend on the other rows in the batch.
        hidden = np.maximum(
            np.einsum("ri,ih->rh", scaled, self.hidden_weights) + self.hidden_bias, 0
        )
        return (
            scaled,
            hidden,
            np.einsum("rh,h->r", hidden, self.output_weights) + self.output_bias,
        )

    def _gradients(self, features: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        scaled, hidden, logits = self._layers(features)
        logit_grads = (sigmoid(logits) - labels) / len(labels)
        hidden_grads = np.outer(logit_grads, self.output_weights) * (hidden > 0)
        return [
            scaled.T @ hidden_grads + WEIGHT_PENALTY * self.hidden_weights,
            hidden_grads.sum(axis=0),
            logit_grads @ hidden + WEIGHT_PENALTY * self.output_weights,
            logit_grads.sum(keepdims=True),
        ]


@dataclass(frozen=True)
class QualityModel:
    """Predicts the probability that a text is high quality. The model is 17 MB regardless of the training data."""

    vectors: WordVectors
    network: QualityNetwork
    temperature: float
    prior: float

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Return each text's calibrated positive-class probability. Texts with no words use the ``prior`` logit."""
        pooled = self.vectors.pool(texts)
        return sigmoid(
            np.where(
                pooled.any(axis=1),
                self.network.logits(pooled) / self.temperature,
                self.prior,
            )
        )


def train_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Train word vectors on all ``docs`` and the network on up to ``max_examples`` rows of ``labels`` (doc_id, label).

    Null labels are ignored. Texts that are null or have no words are scored with the smoothed positive rate (0.5 if
    there are no labels). If either class is missing, every text gets that score.
    """
    vectors = WordVectors.learn(docs)
    vectors_bc = docs.sparkSession.sparkContext.broadcast(vectors)
    sample = sample_labelled_docs(docs, labels, max_examples)
    examples = add_columns_from_texts(
        sample,
        lambda texts: [list(vectors_bc.value.pool(texts))],
        "pooled array<float>",
    )
    table = examples.drop("text").toArrow().sort_by("draw")
    features = (
        table["pooled"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(POOLED_WEIGHTS))
        .astype(float)
    )
    targets = table["label"].to_numpy()
    train_rows, calibration_rows = calibration_split(targets)
    calibration_network = QualityNetwork.fit(features[train_rows], targets[train_rows])
    temperature = fit_temperature(
        calibration_network.logits(features[calibration_rows]),
        targets[calibration_rows],
    )
    return QualityModel(
        vectors,
        QualityNetwork.fit(features, targets),
        temperature,
        prior_logit(targets),
    )
