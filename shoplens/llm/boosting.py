"""A small gradient-boosted classifier of shallow trees for a few thousand rows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from .labelled import sigmoid


@dataclass(frozen=True)
class BoostedTrees:
    """Each tree asks ``depth`` questions (feature, limit), the same ones for all rows of a level."""

    start: float
    trees: tuple[tuple[tuple[tuple[int, float], ...], np.ndarray], ...]

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, rounds: int = 40, depth: int = 3,
            rate: float = 0.3, ridge: float = 1.0) -> BoostedTrees:
        """Newton boosting of the logistic loss; limits are quantiles of the features."""
        share = (y.sum() + 1) / (len(y) + 2)
        start = float(np.log(share / (1 - share)))
        limits = [(f, v) for f in range(x.shape[1])
                  for v in np.unique(np.quantile(x[:, f], np.linspace(0, 1, 17)[:-1]))]
        answers = np.array([x[:, f] > v for f, v in limits])
        total, trees = np.full(len(x), start), []
        for _ in range(rounds):
            p = sigmoid(total)
            gradient, weight = y - p, p * (1 - p)
            leaf, questions = np.zeros(len(x), np.int64), []
            for level in range(depth):
                gains = []
                for answer in answers:
                    at = leaf * 2 + answer
                    g = np.bincount(at, gradient, 2 << level)
                    h = np.bincount(at, weight, 2 << level)
                    gains.append((g * g / (h + ridge)).sum())
                best = int(np.argmax(gains))
                questions.append(limits[best])
                leaf = leaf * 2 + answers[best]
            g, h = (np.bincount(leaf, v, 1 << depth) for v in (gradient, weight))
            values = rate * g / (h + ridge)
            trees.append((tuple(questions), values))
            total += values[leaf]
        return cls(start, tuple(trees))

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        total = np.full(len(x), self.start)
        for questions, values in self.trees:
            leaf = np.zeros(len(x), np.int64)
            for feature, limit in questions:
                leaf = leaf * 2 + (x[:, feature] > limit)
            total += values[leaf]
        return sigmoid(total)
