"""Gradient-boosted trees for binary classification, and isotonic calibration of their scores."""

from dataclasses import dataclass

import numpy as np

from shelfcast.llm.training import prior_log_odds, sigmoid

_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, stored as one array row per tree. Node ``n`` has children ``2n + 1`` and ``2n + 2``."""

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        trees: int,
        depth: int,
        rate: float,
        rising: bool = False,
    ) -> "BoostedTrees":
        """Fit by Newton boosting on the logistic loss, trying each midpoint between adjacent feature values as a split.

        ``rising`` constrains each split to be monotonic: higher feature values must favour the positive class.
        """
        n_internal = 2**depth - 1
        prior = prior_log_odds(labels)
        if len(set(labels)) < 2:
            return cls(
                prior,
                np.zeros((0, n_internal), int),
                np.zeros((0, n_internal)),
                np.zeros((0, n_internal + 1)),
            )
        splitter = _Splitter(rows, rising)
        log_odds = np.full(len(rows), prior)
        fitted_trees = []
        for _ in range(trees):
            probs = sigmoid(log_odds)
            residuals = labels - probs
            hessians = probs * (1 - probs)
            node, level_splits = np.zeros(len(rows), int), []
            for level in range(depth):
                level_splits.append(
                    splitter.best_splits(node, 2**level, residuals, hessians)
                )
                feature, threshold = level_splits[-1]
                node = 2 * node + (
                    rows[np.arange(len(rows)), feature[node]] > threshold[node]
                )
            leaves = (
                rate
                * np.bincount(node, residuals, n_internal + 1)
                / (np.bincount(node, hessians, n_internal + 1) + _L2_PENALTY)
            )
            log_odds += leaves[node]
            fitted_trees.append((*map(np.concatenate, zip(*level_splits)), leaves))
        return cls(prior, *map(np.array, zip(*fitted_trees)))

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        logits = np.full(len(rows), self.prior)
        row_offsets = np.arange(len(rows)) * rows.shape[1]
        values = rows.ravel()
        n_internal = self.features.shape[1]
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            node = np.zeros(len(rows), int)
            for _ in range(n_internal.bit_length()):
                node = (
                    2 * node
                    + 1
                    + (values[row_offsets + features[node]] > thresholds[node])
                )
            logits += leaves[node - n_internal]
        return logits


class _Splitter:
    """Exact histogram-based split finder, with one bin per distinct value of each feature."""

    def __init__(self, rows: np.ndarray, rising: bool):
        self._rising = rising
        unique_values, bins = zip(
            *(np.unique(column, return_inverse=True) for column in rows.T)
        )
        n_bins = list(map(len, unique_values))
        bin_offsets = np.cumsum([0, *n_bins[:-1]])
        self._bins = np.stack(bins, axis=1) + bin_offsets
        self._feature = np.repeat(np.arange(len(n_bins)), n_bins)
        self._threshold = np.concatenate(
            [np.append((vals[:-1] + vals[1:]) / 2, np.inf) for vals in unique_values]
        )

    def best_splits(
        self,
        node: np.ndarray,
        n_nodes: int,
        residuals: np.ndarray,
        hessians: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature and threshold with the highest gain for each node."""
        flat_bins = (self._bins + node[:, None] * len(self._feature)).ravel()

        def sum_left_right(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            histogram = np.bincount(
                flat_bins,
                np.repeat(values, self._bins.shape[1]),
                n_nodes * len(self._feature),
            )
            total = np.bincount(node, values, n_nodes)[:, None]
            left = histogram.reshape(n_nodes, -1).cumsum(axis=1) - total * self._feature
            return left, total - left

        (left_resid, right_resid), (left_hess, right_hess) = sum_left_right(
            residuals
        ), sum_left_right(hessians)
        left_step = left_resid / (left_hess + _L2_PENALTY)
        right_step = right_resid / (right_hess + _L2_PENALTY)
        gain = left_resid * left_step + right_resid * right_step
        if self._rising:
            gain[(right_step < left_step) & np.isfinite(self._threshold)] = -1
        best_bin = gain.round(9).argmax(axis=1)
        return self._feature[best_bin], self._threshold[best_bin]


@dataclass(frozen=True)
class Isotonic:
    """Isotonic regression from scores to probabilities, linearly interpolated between steps and clipped beyond them."""

    scores: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> "Isotonic":
        """Fit using the pool adjacent violators algorithm (PAVA). With no labels, every score maps to 0.5."""
        if not len(scores):
            return cls(np.zeros(1), np.full(1, 0.5))
        unique_scores, score_idx = np.unique(scores, return_inverse=True)
        pools = []
        for score, n_positive, count in zip(
            unique_scores, np.bincount(score_idx, labels), np.bincount(score_idx)
        ):
            min_score = score
            while pools and pools[-1][2] * count >= n_positive * pools[-1][3]:
                min_score, _, prev_positive, prev_count = pools.pop()
                n_positive = n_positive + prev_positive
                count = count + prev_count
            pools.append((min_score, score, n_positive, count))
        pools = np.array(pools)
        return cls(pools[:, :2].ravel(), np.repeat(pools[:, 2] / pools[:, 3], 2))

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.chances)
