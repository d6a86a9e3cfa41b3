from __future__ import annotations

import math
from dataclasses import replace
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm.pseudo_likelihood import MaskedLanguageModel, Vocabulary
from starloom.llm.window_network import NetworkShape, WindowNetwork
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, documents_from_texts
from tests.support import values

SMALL_SHAPE = NetworkShape(base=3, digits=2, reach=2, embedding=2, hidden=4)


@pytest.fixture
def network() -> WindowNetwork:
    untrained = WindowNetwork.untrained(SMALL_SHAPE, np.arange(9))
    return replace(
        untrained, weights=np.random.default_rng(0).normal(size=len(untrained.weights))
    )


def make_counting_sequence(rng: Random, length: int) -> list[str]:
    """Generate consecutively numbered words (modulo 60) from a random start."""
    start = rng.randrange(60)
    return [f"w{(start + n) % 60}" for n in range(length)]


@pytest.fixture(scope="module")
def model(spark) -> MaskedLanguageModel:
    rng = Random(1)
    texts = [
        None,
        "",
        *(" ".join(make_counting_sequence(rng, 100)) for _ in range(3000)),
    ]
    return MaskedLanguageModel.train(
        documents_from_texts(spark, texts).repartition(2), NetworkShape(base=4)
    )


def test_contexts_mask_target_token_and_respect_document_boundaries():
    contexts = SMALL_SHAPE.contexts(np.array([0, 1, 2, 3]), np.array([0, 3, 3, 4]))
    assert contexts.tolist() == [[9, 9, 1, 2], [9, 0, 2, 9], [0, 1, 9, 9], [9, 9, 9, 9]]


def test_probabilities_sum_to_one_and_use_bidirectional_context(network):
    def predict(context: list[int]) -> np.ndarray:
        return np.exp(network.log_probabilities(np.array([context] * 9), np.arange(9)))

    assert predict([1, 2, 3, 4]).sum() == pytest.approx(1)
    for changed_context in ([5, 2, 3, 4], [1, 2, 3, 5]):
        assert predict(changed_context) != pytest.approx(predict([1, 2, 3, 4]))


def test_gradient_matches_finite_differences(network):
    targets = np.random.default_rng(1).integers(9, size=30)
    contexts = SMALL_SHAPE.contexts(targets, np.array([0, 12, 30]))

    def loss(step: np.ndarray) -> float:
        perturbed = replace(network, weights=network.weights + step)
        return -perturbed.log_probabilities(contexts, targets).sum()

    expected = [
        (loss(step) - loss(-step)) / 2e-6
        for step in 1e-6 * np.eye(len(network.weights))
    ]
    assert network.gradient(contexts, targets) == pytest.approx(expected, abs=1e-4)


def test_vocabulary_counts_all_words_and_weights_shared_tokens_by_frequency(spark):
    texts = [f"w{n} " * n for n in range(1, 41)]
    vocabulary = Vocabulary.of(
        documents_from_texts(spark, texts), size=16, listed_words=30
    )
    assert len(vocabulary.words) == 30 and vocabulary.counts.sum() == sum(range(41)) + 2
    tokens, log_shares, _ = vocabulary.encode(pa.array([f"W{n}" for n in range(1, 41)]))
    implied_counts = vocabulary.counts[tokens] * np.exp(log_shares)
    assert (
        implied_counts[10:] == pytest.approx(range(11, 41))
        and implied_counts[:10].max() <= 10
    )
    assert not log_shares[-14:].any()


@pytest.mark.parametrize("listed_words", [0, 20, 60])
def test_scores_are_independent_of_word_list_size(spark, at_scale, listed_words):
    rows = list(enumerate([*(f"w{n} " * n for n in range(1, 41)), *EDGE_CASE_TEXTS]))
    rows += [(None, "w2 W2 w3"), (1, "w2 W2 w3"), (1, "w2 W2 w3"), (1, "w4 w40")]
    corpus = documents(spark, rows)
    docs = documents(spark, [*rows, (99, "never seen w5")])

    def train_and_score(**options) -> list[float]:
        scored = MaskedLanguageModel.train(
            corpus, SMALL_SHAPE, steps_per_epoch=1, **options
        ).score(docs)
        assert scored.columns == [*docs.columns, "n_words", "log_likelihood"]
        return [row[-1] for row in values(scored, "doc_id", "text", "log_likelihood")]

    assert train_and_score(listed_words=listed_words) == pytest.approx(
        train_and_score()
    )


def test_held_out_text_has_lower_perplexity_than_shuffled_text(spark, model):
    rng = Random(2)
    words = make_counting_sequence(rng, 200)
    texts = [" ".join(words).upper(), " ".join(rng.sample(words, len(words)))]
    scored = model.score(documents_from_texts(spark, texts))
    (_, ordered_perplexity), (_, shuffled_perplexity) = values(
        scored, "doc_id", "perplexity"
    )
    assert ordered_perplexity < 3 and shuffled_perplexity > 60


def test_edge_case_rows_are_scored_independently_without_truncation(spark, model):
    long_text = " ".join(make_counting_sequence(Random(3), 300_000))
    rows = [
        (None, "w1 w2"),
        (1, None),
        (2, " \n"),
        (3, "w1 w2"),
        (3, "w1 w2"),
        (4, long_text),
    ]
    scored = model.score(documents(spark, [*rows, (5, "never seen")]))
    actual = values(scored, "doc_id", "n_words", "log_likelihood", "perplexity")
    assert [row[1] for row in actual] == [2, 0, 0, 2, 2, 300_000, 2]
    assert actual[1][2:] == actual[2][2:] == (0.0, None)
    assert actual[0][2] == pytest.approx(actual[3][2], rel=1e-4)
    assert -math.inf < actual[-1][2] < 0
