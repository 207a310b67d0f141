"""Linear-chain conditional random fields over many short chains at once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def marginals(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains that stand one after the other in ``scores``.

    ``scores`` has a row per item and a column per label, ``lengths`` the positive number of items
    of each chain, ``transitions`` the score of a label (row) before another (column). Returns the
    probability of each label for each item, and the expected number of each transition. All chains
    advance together, so the work is a few array operations per position.
    """
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = (np.cumsum(lengths) - lengths)[order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1), side="right") if len(lengths) else []
    emit = np.exp(scores - scores.max(1, keepdims=True))
    step = np.exp(transitions - transitions.max())
    forward, expected = emit / emit.sum(1, keepdims=True), np.zeros_like(step)
    for t, m in enumerate(active[1:], 1):
        at = starts[:m] + t
        now = forward[at - 1] @ step * emit[at]
        forward[at] = now / now.sum(1, keepdims=True)
    backward = np.ones_like(forward)
    for t in range(len(active) - 1, 0, -1):
        at = starts[: active[t]] + t
        ahead = backward[at] * emit[at]
        ahead /= ahead.sum(1, keepdims=True)
        before = forward[at - 1]
        backward[at - 1] = ahead @ step.T
        weight = 1 / (before * backward[at - 1]).sum(1)
        expected += (before * weight[:, None]).T @ ahead * step
    found = forward * backward
    return found / found.sum(1, keepdims=True), expected


def train(
    parameters: list[np.ndarray], score: Callable[[], np.ndarray], spread: Callable[[np.ndarray], list[np.ndarray]],
    labels: np.ndarray, lengths: np.ndarray, classes: int, steps: int, rate: float, decay: float = 1e-5,
) -> np.ndarray:
    """Fit ``parameters`` in place by adaptive gradient steps on the likelihood of ``labels``; returns the transitions.

    ``score`` gives the items' scores under the present parameters, ``spread`` turns a gradient on
    the scores into one on each parameter.
    """
    transitions = np.zeros((classes, classes))
    gold = np.eye(classes)[labels]
    inner = np.ones(len(labels), bool)
    inner[np.cumsum(lengths)[:-1]] = False
    inner[0] = False
    pairs = np.zeros_like(transitions)
    np.add.at(pairs, (labels[:-1][inner[1:]], labels[1:][inner[1:]]), 1)
    everything = [*parameters, transitions]
    seen = [np.full(p.shape, 1e-8) for p in everything]
    for _ in range(steps):
        found, expected = marginals(score(), lengths, transitions)
        for p, total, g in zip(everything, seen, [*spread((gold - found) / len(labels)), (pairs - expected) / len(labels)], strict=True):
            g = g - decay * p
            total += g * g
            p += rate * g / np.sqrt(total)
    return transitions
