"""A small neural network that predicts a masked token from its left and right context.

Context tokens are embedded and passed through one tanh layer. The token id is predicted digit by
digit, using a few small softmaxes instead of one over the vocabulary. The biases are corpus log
frequencies conditioned on the preceding digits; the network learns a residual from the context.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

from starloom.llm.arrays import offsets_to_parent_indices

BATCH_TOKENS = 1024


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions: ``digits`` base-``base`` digits per id, ``reach`` context tokens per side."""

    base: int = 16
    digits: int = 3
    reach: int = 2
    embedding: int = 16
    hidden: int = 32

    @property
    def tokens(self) -> int:
        """The vocabulary size, also used as the padding id at document boundaries."""
        return self.base**self.digits

    @property
    def layers(self) -> list[tuple[int, int]]:
        return [
            (self.tokens + 1, self.embedding),
            (self.hidden, 2 * self.reach * self.embedding),
            (self.digits * self.base, self.hidden),
        ]

    def unpack(self, flat: np.ndarray) -> list[np.ndarray]:
        """Split a flat weight or gradient vector into per-layer matrix views."""
        parts = np.split(
            flat, np.cumsum([math.prod(layer) for layer in self.layers])[:-1]
        )
        return [part.reshape(layer) for part, layer in zip(parts, self.layers)]

    def contexts(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each token's context window, padded so it never crosses a document boundary."""
        positions = np.arange(len(tokens)) + self.reach * (
            offsets_to_parent_indices(offsets) + 1
        )
        padded = np.full(len(tokens) + self.reach * len(offsets), self.tokens, np.int32)
        padded[positions] = tokens
        shifts = [shift for shift in range(-self.reach, self.reach + 1) if shift]
        return np.column_stack([padded[positions + shift] for shift in shifts])


@dataclass(frozen=True)
class WindowNetwork:
    """Model with flat ``weights`` and per-digit ``biases``, indexed by value and preceding digits."""

    shape: NetworkShape
    weights: np.ndarray
    biases: list[np.ndarray]

    @classmethod
    def untrained(
        cls, shape: NetworkShape, counts: np.ndarray, seed: int = 0
    ) -> WindowNetwork:
        """Initialize a network that predicts the smoothed unigram distribution of ``counts``."""
        weights = np.zeros(sum(map(math.prod, shape.layers)), np.float32)
        (embeddings, hidden_weights, _), rng = shape.unpack(
            weights
        ), np.random.default_rng(seed)
        embeddings[:] = rng.normal(0, 0.1, embeddings.shape)
        hidden_weights[:] = rng.normal(
            0, hidden_weights.shape[1] ** -0.5, hidden_weights.shape
        )
        biases = []
        for digit_index in range(shape.digits):
            digit_counts = (
                (counts + 0.5)
                .reshape(-1, shape.base, shape.base**digit_index)
                .sum(axis=0)
            )
            biases.append(
                np.log(digit_counts / digit_counts.sum(axis=0)).astype(np.float32)
            )
        return cls(shape, weights, biases)

    def _forward(self, contexts: np.ndarray, targets: np.ndarray) -> tuple:
        """Run the forward pass. One activation column per token keeps softmax sums contiguous."""
        embeddings, hidden_weights, output_weights = self.shape.unpack(self.weights)
        inputs = embeddings.take(contexts, axis=0).reshape(len(targets), -1)
        hidden = np.tanh(hidden_weights @ inputs.T)
        base = self.shape.base
        digit_indices = np.arange(self.shape.digits)[:, None]
        logits = (output_weights @ hidden).reshape(len(digit_indices), base, -1)
        for digit_index, bias in enumerate(self.biases):
            logits[digit_index] += (
                bias.take(targets % base**digit_index, axis=1) if digit_index else bias
            )
        logits -= logits.max(axis=1, keepdims=True)
        target_indices = (
            digit_indices,
            targets // base**digit_indices % base,
            np.arange(len(targets)),
        )
        target_logits = logits[target_indices]
        probs = np.exp(logits, out=logits)
        totals = probs.sum(axis=1, keepdims=True)
        probs *= 1 / totals
        return (
            (target_logits - np.log(totals[:, 0])).sum(axis=0),
            inputs,
            hidden,
            probs,
            target_indices,
        )

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        log_probs = np.empty(len(targets))
        for start in range(0, len(targets), BATCH_TOKENS):
            batch = slice(start, start + BATCH_TOKENS)
            log_probs[batch] = self._forward(contexts[batch], targets[batch])[0]
        return log_probs

    def gradient(self, contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the gradient of the summed negative log-likelihood with respect to the weights."""
        _, inputs, hidden, errors, target_indices = self._forward(contexts, targets)
        _, hidden_weights, output_weights = self.shape.unpack(self.weights)
        grads = np.zeros_like(self.weights)
        _, hidden_grads, output_grads = self.shape.unpack(grads)
        errors[target_indices] -= 1
        errors = errors.reshape(-1, len(targets))
        output_grads[:] = errors @ hidden.T
        hidden_errors = (output_weights.T @ errors) * (1 - hidden * hidden)
        hidden_grads[:] = hidden_errors @ inputs
        embedding_indices = contexts.reshape(-1, 1) * self.shape.embedding + np.arange(
            self.shape.embedding
        )
        np.add.at(
            grads, embedding_indices.ravel(), (hidden_errors.T @ hidden_weights).ravel()
        )
        return grads


class Trainer:
    """Trains a private copy of a network with Adagrad."""

    def __init__(self, network: WindowNetwork, learning_rate: float):
        self.network = replace(network, weights=network.weights.copy())
        self.tokens_seen = 0
        self._learning_rate = learning_rate
        self._squares = np.ones_like(network.weights)
        self._random = np.random.default_rng(0)

    def learn(self, contexts: np.ndarray, targets: np.ndarray) -> None:
        """Train for one epoch over the given tokens, in shuffled mini-batches."""
        order = self._random.permutation(len(targets))
        weights = self.network.weights
        for start in range(0, len(order), BATCH_TOKENS):
            batch = order[start : start + BATCH_TOKENS]
            grads = self.network.gradient(contexts.take(batch, axis=0), targets[batch])
            self._squares += grads * grads
            weights -= self._learning_rate * grads / np.sqrt(self._squares)
        self.tokens_seen += len(order)
