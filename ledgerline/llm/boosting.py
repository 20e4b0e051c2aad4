"""A small gradient-boosted tree classifier with isotonic calibration, in numpy.

It is fitted on a bounded sample in one process; the fitted arrays are small and
travel with the tasks that score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DEPTH = 3
#: Largest change of the log-odds in a round, before the learning rate; rare classes would overshoot.
STEP = 10.0


@dataclass
class Trees:
    """Complete binary trees in heap order: a split per inner node, a value per leaf."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float

    def raw(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of each row."""
        out = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            at = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                at = 2 * at + 1 + (x[rows, feature[at]] > threshold[at])
            out += value[at - (2**DEPTH - 1)]
        return out


def fit_trees(x: np.ndarray, y: np.ndarray, weight: np.ndarray, rounds: int = 60, rate: float = 0.15,
              leaf_weight: float = 1.0) -> Trees:
    """Second-order boosting of the weighted logistic loss over quantile cuts of each feature."""
    cuts = [np.unique(np.quantile(f, np.linspace(0, 1, 34)[1:-1])) for f in x.T]
    binned = np.stack([np.searchsorted(c, f, "left") for c, f in zip(cuts, x.T)], 1)
    share = np.clip(np.average(y, weights=weight), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    score, inner = np.full(len(y), base), 2**DEPTH - 1
    features, thresholds, values = [], [], []
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-score))
        g, h = weight * (p - y), weight * p * (1 - p)
        at = np.zeros(len(y), np.int64)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        for node in range(inner):
            rows = np.flatnonzero(at == node)
            best = 1e-6
            total = g[rows].sum() ** 2 / (h[rows].sum() + leaf_weight)
            for f, c in enumerate(cuts):
                gl = np.cumsum(np.bincount(binned[rows, f], g[rows], len(c) + 1))
                hl = np.cumsum(np.bincount(binned[rows, f], h[rows], len(c) + 1))
                gain = gl**2 / (hl + leaf_weight) + (gl[-1] - gl) ** 2 / (hl[-1] - hl + leaf_weight) - total
                cut = int(np.argmax(gain[:-1])) if len(c) else 0
                if len(c) and gain[cut] > best:
                    best, feature[node], threshold[node] = gain[cut], f, c[cut]
            at[rows] = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
        leaf = at - inner
        step = np.bincount(leaf, g, inner + 1) / (np.bincount(leaf, h, inner + 1) + leaf_weight)
        value = -rate * np.clip(step, -STEP, STEP)
        score += value[leaf]
        features.append(feature)
        thresholds.append(threshold)
        values.append(value)
    return Trees(np.array(features), np.array(thresholds), np.array(values), base)


def fit_isotonic(score: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising weighted step means of the labels over the scores, as points to interpolate between."""
    order = np.argsort(score, kind="stable")
    blocks: list[list[float]] = []  # weighted sum of labels, weight, weighted sum of scores
    for s, label, w in zip(score[order], y[order], weight[order]):
        blocks.append([float(w * label), float(w), float(w * s)])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return np.array([b[2] / b[1] for b in blocks]), np.array([(b[0] + 0.01) / (b[1] + 0.02) for b in blocks])
