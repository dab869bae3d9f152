"""A linear-chain conditional random field in numpy: training on a small table, Viterbi over padded batches."""

from __future__ import annotations

import numpy as np


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def fit(features: list[np.ndarray], tags: list[np.ndarray], n_features: int, n_tags: int, rounds: int = 80,
        ridge: float = 0.02, rate: float = 0.15) -> tuple[np.ndarray, np.ndarray]:
    """Emission weights (feature, tag) and transition weights (tag, next tag) by Adam on the penalised likelihood.

    Each sequence is an array (token, slot) of feature numbers; number
    ``n_features`` fills unused slots.
    """
    n, longest = len(features), max(map(len, features))
    x = np.zeros((n, longest, n_features + 1))
    gold, real = np.zeros((n, longest), dtype=np.int64), np.zeros((n, longest), dtype=bool)
    for i, (f, t) in enumerate(zip(features, tags, strict=True)):
        np.add.at(x[i], (np.arange(len(f))[:, None], f), 1)
        gold[i, : len(t)], real[i, : len(t)] = t, True
    x = x[:, :, :-1][real]
    want = np.zeros((n_tags, n_tags))
    both = real[:, 1:]
    np.add.at(want, (gold[:, :-1][both], gold[:, 1:][both]), 1)
    chosen = np.eye(n_tags)[gold[real]]
    weights, steps = np.zeros((n_features, n_tags)), np.zeros((n_tags, n_tags))
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in (weights, steps)]
    for k in range(1, rounds + 1):
        score = np.zeros((n, longest, n_tags))
        score[real] = x @ weights
        ahead, back = score.copy(), np.zeros_like(score)
        for t in range(1, longest):
            on = real[:, t, None]
            ahead[:, t] = np.where(on, score[:, t] + _log_sum(ahead[:, t - 1, :, None] + steps, 1), ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            on = real[:, t + 1, None]
            back[:, t] = np.where(on, _log_sum(steps + (score[:, t + 1] + back[:, t + 1])[:, None, :], 2), 0)
        total = _log_sum(ahead[:, -1], 1)[:, None, None]
        likely = np.exp(ahead + back - total)[real]
        pairs = np.exp(ahead[:, :-1, :, None] + steps + (score[:, 1:] + back[:, 1:])[:, :, None, :] - total[..., None])
        slopes = (x.T @ (chosen - likely) / n - ridge / n * weights, (want - pairs[both].sum(0)) / n - ridge / n * steps)
        for w, slope, (first, second) in zip((weights, steps), slopes, moments, strict=True):
            first += 0.1 * (slope - first)
            second += 0.01 * (slope**2 - second)
            w += rate * (first / (1 - 0.9**k)) / (np.sqrt(second / (1 - 0.99**k)) + 1e-8)
    return weights, steps


def viterbi(features: list[np.ndarray], weights: np.ndarray, steps: np.ndarray, cells: int = 500_000) -> list[np.ndarray]:
    """The best tag sequence of each sequence, many at a time: similar lengths together, at most ``cells`` tokens with padding."""
    padded = np.vstack([weights, np.zeros(weights.shape[1])])
    out: list[np.ndarray] = [np.empty(0, dtype=np.int64)] * len(features)
    order = sorted((i for i in range(len(features)) if len(features[i])), key=lambda i: len(features[i]))
    while order:
        longest = len(features[order[-1]])
        group = order[-max(1, cells // longest) :]
        del order[-len(group) :]
        lengths = np.array([len(features[i]) for i in group])
        score = np.zeros((len(group), longest, weights.shape[1]))
        for row, i in enumerate(group):
            score[row, : lengths[row]] = padded[features[i]].sum(1)
        came = np.zeros((len(group), longest, weights.shape[1]), dtype=np.int8)
        best = score[:, 0]
        for t in range(1, longest):
            options = best[:, :, None] + steps
            on = (t < lengths)[:, None]
            came[:, t] = np.where(on, options.argmax(1), np.arange(weights.shape[1]))
            best = np.where(on, options.max(1) + score[:, t], best)
        tags = np.zeros((len(group), longest), dtype=np.int64)
        tags[:, -1] = best.argmax(1)
        for t in range(longest - 1, 0, -1):
            tags[:, t - 1] = came[np.arange(len(group)), t, tags[:, t]]
        for row, i in enumerate(group):
            out[i] = tags[row, : lengths[row]]
    return out
