"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for ensemble size and regularisation."""

    trees: int = 150
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.1
    # Fraction of features sampled per tree, so that no score depends on a single feature. At least
    # ``depth`` features are sampled.
    feature_share: float = 0.15
    # L2 penalty added to each leaf's Hessian sum; shrinks leaves with few samples towards zero.
    leaf_penalty: float = 1.0
    # Minimum gain required to split, measured as twice the reduction in log loss.
    min_gain: float = 0.01


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per row of each array.

    Node ``n`` routes values above its threshold to ``2n + 2`` and all others to ``2n + 1``. A node
    that does not split has an infinite threshold.
    """

    training_rows: int
    prior_log_odds: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict each row's probability of label 1, traversing all trees one level at a time."""
        num_trees, num_internal = self.features.shape
        trees = np.arange(num_trees)
        nodes = np.zeros((len(rows), num_trees), np.intp)
        for _ in range(num_internal.bit_length()):
            values = np.take_along_axis(rows, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _logistic(
            self.prior_log_odds + self.leaves[trees, nodes - num_internal].sum(axis=1)
        )


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    settings: BoostingSettings = BoostingSettings(),
) -> BoostedTrees:
    """Fit trees by Newton boosting on log loss. With no training rows, the model predicts 0.5."""
    prior = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    num_internal = 2**settings.depth - 1
    features = np.zeros((settings.trees, num_internal), np.intp)
    thresholds = np.full((settings.trees, num_internal), np.inf)
    leaves = np.zeros((settings.trees, num_internal + 1))
    if len(rows):
        edges = np.array([_bin_edges(column, settings.bins) for column in rows.T])
        binned = np.array(
            [np.searchsorted(upper, column) for upper, column in zip(edges, rows.T)]
        )
        log_odds = np.full(len(rows), prior)
        rng = np.random.default_rng(0)
        num_sampled = max(
            math.ceil(settings.feature_share * len(edges)), settings.depth
        )
        for tree in range(settings.trees):
            probs = _logistic(log_odds)
            residuals = labels - probs
            hessians = probs * (1 - probs)
            sampled = rng.permutation(len(edges))[:num_sampled]
            split_features, split_bins, leaf_ids = _grow_tree(
                binned[sampled], residuals, hessians, settings
            )
            features[tree] = sampled[split_features]
            residual_sum = np.bincount(leaf_ids, residuals, num_internal + 1)
            hessian_sum = (
                np.bincount(leaf_ids, hessians, num_internal + 1)
                + settings.leaf_penalty
            )
            leaves[tree] = settings.learning_rate * residual_sum / hessian_sum
            thresholds[tree] = edges[features[tree], split_bins]
            log_odds += leaves[tree, leaf_ids]
    return BoostedTrees(len(rows), prior, features, thresholds, leaves)


def _bin_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Return upper bin edges, each at the midpoint of the widest gap between adjacent quantiles.

    An edge on the quantile itself would split a few rows off the cluster next to a gap.
    """
    values = np.append(np.unique(column), np.inf)
    quantiles = np.quantile(column, np.arange(num_bins + 1) / num_bins, method="lower")
    gaps = np.diff(values)
    quantile_idx = np.searchsorted(values, quantiles)
    widest = [
        first + gaps[first : last + 1].argmax()
        for first, last in pairwise(quantile_idx)
    ]
    return values[widest] + gaps[widest] / 2


def _grow_tree(
    binned: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    settings: BoostingSettings,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow one tree; return each node's split feature and last left bin, and each row's leaf."""
    row_idx = np.arange(binned.shape[1])
    node_ids = np.zeros_like(row_idx)
    features, split_bins = [], []
    for level in range(settings.depth):
        bin_idx = node_ids * settings.bins + binned
        residual_sum = _cumulative_histograms(
            bin_idx, residuals, 2**level, settings.bins
        )
        hessian_sum = _cumulative_histograms(bin_idx, hessians, 2**level, settings.bins)
        left = residual_sum**2 / (hessian_sum + settings.leaf_penalty)
        right = (residual_sum[..., -1:] - residual_sum) ** 2 / (
            hessian_sum[..., -1:] - hessian_sum + settings.leaf_penalty
        )
        gains = (left + right - left[..., -1:]).reshape(2**level, -1)
        feature, split_bin = np.divmod(gains.argmax(axis=1), settings.bins)
        split_bin[gains.max(axis=1) < settings.min_gain] = settings.bins - 1
        node_ids = 2 * node_ids + (
            binned[feature[node_ids], row_idx] > split_bin[node_ids]
        )
        features.append(feature)
        split_bins.append(split_bin)
    return np.concatenate(features), np.concatenate(split_bins), node_ids


def _cumulative_histograms(
    bin_idx: np.ndarray, weights: np.ndarray, num_nodes: int, num_bins: int
) -> np.ndarray:
    """Return inclusive cumulative sums of ``weights`` over bins, indexed by node, feature and bin."""
    histograms = [
        np.bincount(column, weights, num_nodes * num_bins) for column in bin_idx
    ]
    return (
        np.reshape(histograms, (-1, num_nodes, num_bins)).swapaxes(0, 1).cumsum(axis=2)
    )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
