"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    bins: int = 128
    l2: float = 1.0
    min_leaf_rows: int = 2


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, one per array row, in level order: node i has children 2i + 1 and 2i + 2.

    A sample goes right if its `feature` value exceeds `threshold`, which is infinite for nodes that do not split.
    """

    prior: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf_value: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities. Traversal is level by level, vectorized over samples and trees."""
        num_trees, num_internal_nodes = self.feature.shape
        tree = np.arange(num_trees)
        node = np.zeros((len(samples), num_trees), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.feature[tree, node], axis=1)
            node = 2 * node + 1 + (values > self.threshold[tree, node])
        return _sigmoid(
            self.prior + self.leaf_value[tree, node - num_internal_nodes].sum(axis=1)
        )


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute upper bin edges at midpoints between adjacent values: half at quantiles, half in the widest gaps.

    The gap edges allow wide-margin splits around rare, well-separated groups of samples.
    """
    edges = np.full(num_bins, np.inf)
    distinct, counts = np.unique(values, return_counts=True)
    if len(distinct) > 1:
        quantiles = np.searchsorted(
            np.cumsum(counts),
            np.arange(1, num_bins // 2) * len(values) / (num_bins // 2),
        )
        widest_gaps = np.argsort(-np.diff(distinct), kind="stable")[: num_bins // 2]
        split_indices = np.union1d(
            np.minimum(quantiles, len(distinct) - 2), widest_gaps
        )
        edges[: len(split_indices)] = (
            distinct[split_indices] + distinct[split_indices + 1]
        ) / 2
    return edges


def _find_best_splits(
    histograms: np.ndarray, params: BoostingParams
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split feature and last left-side bin, given gradient, Hessian and count histograms."""
    left = histograms.cumsum(axis=-1)
    parent = left[..., -1:]
    right = parent - left
    left_score, right_score, parent_score = (
        sums[0] ** 2 / (sums[1] + params.l2) for sums in (left, right, parent)
    )
    is_valid = np.minimum(left[2], right[2]) >= params.min_leaf_rows
    gains = np.where(is_valid, left_score + right_score - parent_score, 0).reshape(
        len(is_valid), -1
    )
    feature, split_bin = np.divmod(gains.argmax(axis=1), params.bins)
    return feature, np.where(gains.max(axis=1) > 1e-9, split_bin, params.bins - 1)


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams
) -> Forest:
    """Fit the ensemble by minimizing logistic loss with Newton steps. A model fit on no samples always predicts 0.5."""
    edges = np.array([_bin_edges(column, params.bins) for column in samples.T])
    binned = np.array(
        [
            np.searchsorted(col_edges, column)
            for col_edges, column in zip(edges, samples.T, strict=True)
        ]
    )
    num_leaves = 1 << params.depth
    forest = Forest(
        prior=float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))),
        feature=np.zeros((params.trees, num_leaves - 1), np.intp),
        threshold=np.zeros((params.trees, num_leaves - 1)),
        leaf_value=np.zeros((params.trees, num_leaves)),
    )
    log_odds = np.full(len(samples), forest.prior)
    sample_indices = np.arange(len(samples))
    for tree in range(params.trees):
        predicted = _sigmoid(log_odds)
        gradient, hessian = labels - predicted, predicted * (1 - predicted)
        node = np.zeros(len(samples), np.intp)
        for num_nodes in (1 << level for level in range(params.depth)):
            flat_bins, size = node * params.bins + binned, num_nodes * params.bins
            sums = [
                [np.bincount(bins, weights, size) for bins in flat_bins]
                for weights in (gradient, hessian, None)
            ]
            feature, split_bin = _find_best_splits(
                np.reshape(sums, (3, len(edges), num_nodes, -1)).swapaxes(1, 2), params
            )
            forest.feature[tree, num_nodes - 1 : 2 * num_nodes - 1] = feature
            forest.threshold[tree, num_nodes - 1 : 2 * num_nodes - 1] = edges[
                feature, split_bin
            ]
            node = 2 * node + (binned[feature[node], sample_indices] > split_bin[node])
        step = np.bincount(node, gradient, num_leaves) / (
            np.bincount(node, hessian, num_leaves) + params.l2
        )
        forest.leaf_value[tree] = params.learning_rate * step
        log_odds += forest.leaf_value[tree, node]
    return forest
