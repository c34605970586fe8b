"""Test the quality and toxicity classifiers on held-out texts. The junk text, insults and groups are synthetic."""

from random import Random

import numpy as np
import pytest

from kerbside.llm import toxicity, word_vectors
from kerbside.llm.quality import train_quality
from kerbside.llm.toxicity import FactorizationMachine, SparseTermMatrix, train_toxicity
from kerbside.llm.training import (
    fit_temperature,
    sample_labelled_docs,
    score_texts,
    sigmoid,
)
from kerbside.llm.word_vectors import DIMENSIONS, WordVectors
from tests.compare import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.rows import create_df

LABELS_SCHEMA = "doc_id bigint, label int"


def good_or_junk(random: Random, is_good: bool) -> str:
    count = random.randrange(30, 200)
    junk = [
        " | ".join(words(random, count)),
        "!! ".join(words(random, count)),
        f"{words(random, 1)[0]} " * count,
    ]
    return generate_text(random, count) if is_good else random.choice(junk)


def rude_or_civil(random: Random, is_rude: bool) -> str:
    insults = random.choices(["blockhead", "Nitwit!", "dolt"], k=6 if is_rude else 0)
    return " ".join(random.sample([*words(random, 90), *insults], 90))


TRAINERS = [(train_quality, good_or_junk), (train_toxicity, rude_or_civil)]


@pytest.mark.parametrize(("train", "write"), TRAINERS)
def test_classifies_held_out_texts_and_scores_edge_case_rows(spark, train, write):
    random = Random(0)
    true_labels = [random.random() < 0.5 for _ in range(600)]
    rows = [
        *enumerate(
            [
                *(write(random, label) for label in true_labels),
                *EDGE_CASE_TEXTS,
                generate_text(random, 30_000),
            ]
        ),
        (None, ""),
    ]
    docs = with_conflicting_columns(
        create_df(spark, [*rows, rows[0]], SCHEMA).repartition(3),
        "score",
        "label",
        "draw",
    )
    labels = create_df(
        spark,
        [
            *enumerate(map(int, true_labels[:400])),
            (0, None),
            (600, 0),
            (None, 1),
            (9999, 1),
        ],
        LABELS_SCHEMA,
    )
    scored = score_texts(docs, train(docs, labels)).collect()
    scores = {row.doc_id: row.score for row in scored}
    assert len(scored) == len(rows) + 1 and all(
        0 < row.score < 1 and row.score == scores[row.doc_id] for row in scored
    )
    assert (
        sum((scores[doc_id] > 0.5) == true_labels[doc_id] for doc_id in range(400, 600))
        >= 196
    )
    assert scores[600] == scores[601] == scores[None]


@pytest.mark.parametrize("train", [train_quality, train_toxicity])
def test_falls_back_to_prior_when_a_class_is_missing(spark, train):
    docs = documents(spark, ["some text", None])
    empty_docs = documents(spark, [])
    labels = create_df(spark, [(0, 1), (1, 1)], LABELS_SCHEMA)
    untrained_model = train(empty_docs, labels)
    assert score_texts(empty_docs, untrained_model).collect() == []
    assert untrained_model.probabilities([b"", b"text"]) == pytest.approx(0.5)
    assert train(docs, labels).probabilities([b"", b"text"]) == pytest.approx(0.75)


def test_training_sample_is_capped_by_example_and_term_count(spark, monkeypatch):
    docs = documents(spark, ["a b c"] * 50)
    labels = create_df(spark, [(doc_id, 1) for doc_id in range(500)], LABELS_SCHEMA)
    assert len(collect_rows(sample_labelled_docs(docs, labels, 20))) == 20
    monkeypatch.setattr(toxicity, "MAX_EXAMPLE_TERMS", 25)
    assert train_toxicity(docs, labels).probabilities([b""]) == pytest.approx(
        (8 + 1) / (8 + 2)
    )


def test_factors_learn_interactions_that_linear_weights_cannot():
    random = Random(1)
    pairs = [
        (random.choice(["filthy", "lovely"]), random.choice(["elves", "weather"]))
        for _ in range(1500)
    ]
    texts = [" ".join([*words(random, 15), *pair]).encode() for pair in pairs]
    # Each of the four words is equally likely in both classes; only their interaction predicts the label.
    labels = np.array(
        [pair in {("filthy", "elves"), ("lovely", "weather")} for pair in pairs]
    )

    def compute_accuracy(n_factors: int) -> float:
        model = FactorizationMachine.fit(
            SparseTermMatrix.of(texts[:1200]), labels[:1200], n_factors
        )
        return ((model.probabilities(texts[1200:]) > 0.5) == labels[1200:]).mean()

    assert (
        compute_accuracy(n_factors=0) < 0.7
        and compute_accuracy(toxicity.FACTORS) > 0.97
    )


def test_fast_pairwise_interaction_sum_matches_naive_sum():
    rng = np.random.default_rng(0)
    size = 2**toxicity.TABLE_BITS
    model = FactorizationMachine(
        np.array([0.5]), rng.normal(size=size), rng.normal(size=(size, 3))
    )
    features = SparseTermMatrix.of([b"one two two three lengthier"])
    scaled = model.factors[features.terms] * features.values[:, None]
    expected = (
        0.5
        + model.weights[features.terms] @ features.values
        + np.triu(scaled @ scaled.T, 1).sum()
    )
    assert model.logits(features) == pytest.approx(expected)


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    assert fit_temperature(
        3 * logits, rng.random(20_000) < sigmoid(logits)
    ) == pytest.approx(3, rel=0.08)


def test_words_in_same_context_get_similar_vectors_regardless_of_partitioning(
    spark, monkeypatch
):
    texts = [f"the small {pet} eats fish" for pet in ("cat", "dog")] * 20 + [
        "a red bus stops here"
    ] * 20
    vectors = WordVectors.learn(documents(spark, texts))
    cat, dog, bus = vectors.pool([b"cat", b"DOG", b"bus"])[:, :DIMENSIONS]
    assert cat @ dog > 0.99 and cat @ bus < 0.5
    assert (
        WordVectors.learn(documents(spark, texts).coalesce(1)).table == vectors.table
    ).all()
    unchunked = vectors.pool([" ".join(texts).encode()])
    monkeypatch.setattr(word_vectors, "_TERMS_AT_ONCE", 7)
    assert vectors.pool([" ".join(texts).encode()]) == pytest.approx(
        unchunked, abs=1e-3
    )
