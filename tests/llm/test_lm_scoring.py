from collections import Counter
from math import log10
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import (
    make_documents,
    prose,
    with_conflicting_columns,
    with_edge_case_rows,
    tokenize,
)
from travel_mart.llm import gru
from travel_mart.llm.gru import END, Gru
from travel_mart.llm.lm_scoring import score_texts, train_language_model


@pytest.fixture
def network():
    model = Gru.untrained(np.array([5, 3, 9, 8, 7, 4, 3, 2, 1, 1]), hidden=4, classes=3)
    model.weights = model.weights + np.random.default_rng(1).normal(
        0, 0.5, len(model.weights)
    )
    return model


def test_unigram_counts_are_exact_for_common_and_rare_words(spark):
    rows = with_edge_case_rows(prose(seed, 5 + 40 * seed) for seed in range(12))
    train_rows = rows[3:]
    model = train_language_model(
        make_documents(spark, train_rows), vocabulary=5, common_words=20
    )
    scored = score_texts(
        with_conflicting_columns(make_documents(spark, rows)), model
    ).collect()

    counts = Counter(
        token for _, text in train_rows for token in [*tokenize(text, lower=True), None]
    )
    assert (model.tokens, model.types, len(scored)) == (
        counts.total(),
        len(counts),
        len(rows),
    )
    for row in scored:
        token_counts = [
            counts[token]
            for token in [*tokenize(dict(rows)[row.doc_id], lower=True), None]
        ]
        expected = sum(
            log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.unigram_score == pytest.approx(expected) and -np.inf < row.score < 0


def test_model_generalizes_word_order_to_held_out_documents(spark):
    def make_sequence(seed):
        return [f"n{(seed + step) % 12}" for step in range(150)]

    model = train_language_model(
        make_documents(spark, [(n, " ".join(make_sequence(n))) for n in range(200)])
    )
    held_out = [
        (1, " ".join(make_sequence(5)[:99])),
        (2, " ".join(Random(0).sample(make_sequence(5), 99))),
    ]
    ordered, shuffled = sorted(
        score_texts(make_documents(spark, held_out), model).collect()
    )
    assert (
        ordered.score > ordered.unigram_score / 4
        and shuffled.score < shuffled.unigram_score
    )


def test_model_trained_on_empty_corpus_can_score(spark):
    model = train_language_model(make_documents(spark, []))
    (row,) = score_texts(make_documents(spark, [(1, "two words")]), model).collect()
    assert row[:4] == (1, 3, 0, 0.0) and row.score == pytest.approx(3 * log10(0.5))
    assert score_texts(make_documents(spark, []), model).collect() == []


def test_backpropagation_matches_finite_differences(network):
    rng = np.random.default_rng(2)
    window = (
        rng.integers(0, 10, (6, 3)),
        rng.integers(0, 10, (6, 3)),
        rng.random((4, 3)),
    )
    loss, gradient, _ = network.loss_and_gradient(*window)
    for index in range(len(gradient)):
        network.weights[index] += 1e-6
        numerical_gradient = (network.loss_and_gradient(*window)[0] - loss) / 1e-6
        network.weights[index] -= 1e-6
        assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-5)


def test_next_token_probabilities_sum_to_one(network):
    prev_token = np.array([[4]])
    state = np.full((4, 1), 0.3)
    losses = [
        network.loss_and_gradient(prev_token, np.array([[t]]), state)[0]
        for t in range(10)
    ]
    assert np.exp(-np.array(losses)).sum() == pytest.approx(1)


def test_windowed_batch_scores_match_full_sequence_scores(network, monkeypatch):
    monkeypatch.setattr(gru, "MAX_LANES", 2)
    texts = [
        np.r_[np.random.default_rng(n).integers(2, 10, n), END]
        for n in (0, 150, 7, 33, 70)
    ]
    scores = network.log_likelihoods(
        np.concatenate(texts), np.array(list(map(len, texts)))
    )
    for text, score in zip(texts, scores):
        targets = text[:, None]
        loss, _, _ = network.loss_and_gradient(
            np.roll(targets, 1), targets, np.zeros((4, 1))
        )
        assert score == pytest.approx(-loss * len(text))
