"""Gradient boosting for small binary problems: trees that answer in a few steps."""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np

TREES, DEPTH, RATE = 60, 3, 0.3
LEAST = 4.0  # weight of the rows below each side of a split


@dataclass
class BoostedTrees:
    """Trees are nested tuples (column, cut, below or equal, above) that end in a value."""

    base: float = 0.0
    trees: list = field(default_factory=list)

    def score(self, row) -> float:
        """The chance that ``row`` belongs to class 1."""
        total = self.base
        for tree in self.trees:
            while isinstance(tree, tuple):
                column, cut, low, high = tree
                tree = low if row[column] <= cut else high
            total += tree
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, total))))


def _grow(rows: np.ndarray, slope: np.ndarray, weight: np.ndarray, depth: int):
    """One tree on the logistic loss: the split that gains most at each node."""
    leaf = RATE * float(slope.sum() / (weight.sum() + 1))
    if not depth:
        return leaf
    best, gain_of = None, lambda s, w: s * s / (w + 1)
    whole = gain_of(slope.sum(), weight.sum())
    for column in range(rows.shape[1]):
        order = np.argsort(rows[:, column], kind="stable")
        values, s, w = rows[order, column], slope[order].cumsum(), weight[order].cumsum()
        gains = gain_of(s, w) + gain_of(s[-1] - s, w[-1] - w) - whole
        ends = np.flatnonzero(values[1:] > values[:-1])  # a value lies on one side as a whole
        ends = ends[(w[ends] >= LEAST / 4) & (w[-1] - w[ends] >= LEAST / 4)]
        if len(ends) and (best is None or gains[ends].max() > best[0]):
            at = ends[gains[ends].argmax()]
            best = float(gains[at]), column, float(values[at])
    if best is None or best[0] < 1e-6:
        return leaf
    _, column, cut = best
    low = rows[:, column] <= cut
    return (
        column, cut,
        _grow(rows[low], slope[low], weight[low], depth - 1),
        _grow(rows[~low], slope[~low], weight[~low], depth - 1),
    )


def _answers(tree, rows: np.ndarray) -> np.ndarray:
    if not isinstance(tree, tuple):
        return np.full(len(rows), tree)
    column, cut, low, high = tree
    return np.where(rows[:, column] <= cut, _answers(low, rows), _answers(high, rows))


def fit_trees(rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
    """Boosted trees for 0/1 ``labels``. With one class or no rows, that class for all."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model = BoostedTrees(math.log(share / (1 - share)))
    if not 0 < labels.sum() < len(labels):
        return model
    total = np.full(len(labels), model.base)
    for _ in range(TREES):
        chance = 1 / (1 + np.exp(-total))
        tree = _grow(rows, labels - chance, chance * (1 - chance), DEPTH)
        total += _answers(tree, rows)
        model.trees.append(tree)
    return model
