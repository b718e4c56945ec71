"""A linear-chain conditional random field over tokens with categorical features, in NumPy.

Labels are 0 (outside), 1 (begin) and 2 (inside). Before the first and after
the last token of a sequence the label counts as outside.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LABELS = 3


@dataclass
class ChainField:
    """Weights of each feature for each label, and of each label after another."""

    features: np.ndarray
    steps: np.ndarray


def scores(field: ChainField, features: np.ndarray) -> np.ndarray:
    """Each token's score for each label; ``features`` has one column per kind of feature."""
    return sum(field.features[column] for column in features.T)


def _logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + np.squeeze(top, axis)


def train(features: np.ndarray, labels: np.ndarray, size: int, rounds: int = 150, rate: float = 0.3,
          decay: float = 1e-3) -> ChainField:
    """Fit by gradient ascent on the likelihood of equally long sequences.

    ``features`` is (sequences, tokens, kinds) with numbers below ``size``, ``labels`` (sequences, tokens).
    """
    count, length, _ = features.shape
    field = ChainField(np.zeros((size, LABELS)), np.zeros((LABELS, LABELS)))
    if not count:
        field.features[:, 1:] = -10.0
        return field
    squares = [np.full_like(field.features, 1e-6), np.full_like(field.steps, 1e-6)]
    truth = np.eye(LABELS)[labels]
    padded = np.pad(labels, ((0, 0), (1, 1)))
    true_steps = np.zeros((LABELS, LABELS))
    np.add.at(true_steps, (padded[:, :-1], padded[:, 1:]), 1)
    for _ in range(rounds):
        own = field.features[features].sum(axis=2)
        forward, backward = np.empty_like(own), np.empty_like(own)
        forward[:, 0] = own[:, 0] + field.steps[0]
        backward[:, -1] = field.steps[:, 0]
        for t in range(1, length):
            forward[:, t] = own[:, t] + _logsum(forward[:, t - 1][:, :, None] + field.steps, 1)
            s = length - 1 - t
            backward[:, s] = _logsum(field.steps + (own[:, s + 1] + backward[:, s + 1])[:, None, :], 2)
        total = _logsum(forward[:, -1] + field.steps[:, 0], 1)
        chance = np.exp(forward + backward - total[:, None, None])
        pairs = np.exp(forward[:, :-1, :, None] + field.steps + (own + backward)[:, 1:, None, :] - total[:, None, None, None])
        expected = pairs.sum(axis=(0, 1))
        expected[0] += chance[:, 0].sum(axis=0)
        expected[:, 0] += chance[:, -1].sum(axis=0)
        slope = np.zeros_like(field.features)
        for kind in range(features.shape[2]):
            np.add.at(slope, features[:, :, kind], truth - chance)
        for weights, change, seen in ((field.features, slope, squares[0]), (field.steps, true_steps - expected, squares[1])):
            change = change - decay * count * weights
            seen += change ** 2
            weights += rate * change / np.sqrt(seen)
    return field


def decode(field: ChainField, features: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The best labels of all tokens by Viterbi; sequence ``i`` is ``first[i]:first[i + 1]``.

    A token whose score for outside leads by more than any change of
    transitions could win back is outside in the best sequence. Only the runs
    between such tokens are decoded, all runs side by side.
    """
    own = scores(field, features)
    labels = np.zeros(len(own), np.int8)
    open_ = own[:, 0] - own[:, 1:].max(axis=1) <= 2 * np.ptp(field.steps)
    starts = open_.copy()
    starts[1:] &= ~open_[:-1]
    heads = first[:-1][first[:-1] < len(own)]
    starts[heads] = open_[heads]
    starts = np.flatnonzero(starts)
    if not len(starts):
        return labels
    rank = np.cumsum(open_)
    ends = np.append(starts[1:], len(own))
    lengths = rank[ends - 1] - rank[starts] + 1
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    best = own[starts] + field.steps[0]
    back = []
    for t in range(1, lengths[0]):
        live = int(np.searchsorted(-lengths, -t, side="left"))
        paths = best[:live][:, :, None] + field.steps
        back.append(paths.argmax(axis=1).astype(np.int8))
        best[:live] = own[starts[:live] + t] + paths.max(axis=1)
    now = (best + field.steps[:, 0]).argmax(axis=1)
    labels[starts + lengths - 1] = now
    for t in range(lengths[0] - 1, 0, -1):
        live = len(back[t - 1])
        now[:live] = back[t - 1][np.arange(live), now[:live]]
        labels[starts[:live] + t - 1] = now[:live]
    return labels
