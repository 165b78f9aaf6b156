"""A linear-chain conditional random field with two labels.

The score of a labelling y of a sequence is the sum of ``y_t * field_t`` over its items and of
``coupling * y_t * y_(t+1)`` over neighbours, where an item's field is linear in its features.
With two labels, forward and backward messages are single log-odds.
"""

from __future__ import annotations

import numpy as np


def pass_on(odds, coupling: float):
    """The message that an item with log-odds ``odds`` sends to its neighbour."""
    return np.logaddexp(0, odds + coupling) - np.logaddexp(0, odds)


def _messages(fields: np.ndarray, lengths: np.ndarray, coupling: float) -> tuple[np.ndarray, np.ndarray]:
    """Forward log-odds (own field included) and backward messages of sequences laid end to end.

    All sequences take each step together; those that have ended drop out, longest first in order.
    """
    order = np.argsort(-lengths, kind="stable")
    starts, sizes = (np.cumsum(lengths) - lengths)[order], lengths[order]
    forward, backward = fields.copy(), np.zeros(len(fields))
    steps = [starts[:np.searchsorted(-sizes, -t)] + t for t in range(1, int(sizes[0]) if len(sizes) else 0)]
    for at in steps:
        forward[at] += pass_on(forward[at - 1], coupling)
    for at in reversed(steps):
        backward[at - 1] = pass_on(fields[at] + backward[at], coupling)
    return forward, backward


def sigmoid(x):
    return 0.5 * (1 + np.tanh(0.5 * np.asarray(x, float)))


class ChainModel:
    """Feature ``weights`` (the last is the constant) and the neighbours' ``coupling``."""

    def __init__(self, weights: np.ndarray, coupling: float):
        self.weights, self.coupling = weights, coupling

    def fields(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights[:-1] + self.weights[-1]

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each item of sequences laid end to end."""
        forward, backward = _messages(self.fields(features), lengths, self.coupling)
        return sigmoid(forward + backward)


def fit_chain(features: np.ndarray, labels: np.ndarray, lengths: np.ndarray, steps: int = 150,
              penalty: float = 1e-3) -> ChainModel:
    """Maximise the penalised likelihood of labelled sequences by Adam on standardised features."""
    mean, spread = features.mean(axis=0), features.std(axis=0) + 1e-9
    x = np.column_stack([(features - mean) / spread, np.ones(len(features))])
    inner = np.ones(len(x), bool)
    inner[np.cumsum(lengths)[lengths > 0] - 1] = False
    left = np.flatnonzero(inner)
    both = float((labels[left] * labels[left + 1]).sum())
    theta, first, second = np.zeros(x.shape[1] + 1), 0.0, 0.0
    for step in range(1, steps + 1):
        fields, coupling = x @ theta[:-1], theta[-1]
        forward, backward = _messages(fields, lengths, coupling)
        f, b = forward[left], fields[left + 1] + backward[left + 1]
        pair = f + b + coupling
        expected = np.exp(pair - np.logaddexp(np.logaddexp(0, f), np.logaddexp(b, pair))).sum()
        slope = np.append(x.T @ (labels - sigmoid(forward + backward)), both - expected) / len(x) - penalty * theta
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        theta = theta + 0.1 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    weights = theta[:-2] / spread
    return ChainModel(np.append(weights, theta[-2] - weights @ mean), float(theta[-1]))


def fit_logistic(x: np.ndarray, y: np.ndarray, steps: int = 30, penalty: float = 1e-2) -> np.ndarray:
    """Weights of a logistic regression (the last is the constant), by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ w)
        curve = x.T @ (x * (p * (1 - p) + 1e-6)[:, None]) + penalty * np.eye(len(w))
        w = w + np.clip(np.linalg.solve(curve, x.T @ (y - p) - penalty * w), -5, 5)
    return w
