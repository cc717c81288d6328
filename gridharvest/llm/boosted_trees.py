"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np

from gridharvest.llm.logistic import sigmoid


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. `ridge` is the L2 penalty on leaf values, and `leaf_rows` is the minimum number of rows per leaf."""

    trees: int = 60
    depth: int = 4
    bins: int = 128
    rate: float = 0.2
    ridge: float = 1.0
    leaf_rows: int = 2


@dataclass(frozen=True)
class Forest:
    """Complete binary trees in heap order, one per array row. Node i branches to 2i + 2 if its feature exceeds its
    threshold, and to 2i + 1 otherwise. A node that doesn't split has an infinite threshold.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's probability of class 1. Traversal is vectorized over all rows and trees, one level at a time."""
        tree_indices = np.arange(len(self.leaves))
        n_splits = self.features.shape[1]
        nodes = np.zeros((len(rows), len(tree_indices)), np.int64)
        for _ in range(n_splits.bit_length()):
            values = np.take_along_axis(
                rows, self.features[tree_indices, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_indices, nodes])
        return sigmoid(
            self.bias + self.leaves[tree_indices, nodes - n_splits].sum(axis=1)
        )


def fit_boosted_trees(
    rows: np.ndarray, labels: np.ndarray, params: BoostingParams
) -> Forest:
    """Fit a forest by minimising log loss with Newton steps. With no training rows, the model always predicts 0.5."""
    quantiles = np.linspace(0, 1, params.bins + 1)[1:-1]
    bin_edges = (
        np.quantile(rows, quantiles, axis=0).T
        if len(rows)
        else np.zeros((rows.shape[1], len(quantiles)))
    )
    binned = np.array(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, rows.T)]
    )
    n_splits = (1 << params.depth) - 1
    forest = Forest(
        bias=float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))),
        features=np.zeros((params.trees, n_splits), np.int64),
        thresholds=np.zeros((params.trees, n_splits)),
        leaves=np.zeros((params.trees, n_splits + 1)),
    )
    log_odds = np.full(len(labels), forest.bias)
    for tree in range(params.trees):
        predicted = sigmoid(log_odds)
        gradients, hessians = predicted - labels, predicted * (1 - predicted)
        node_indices = np.zeros(len(labels), np.int64)
        for n_nodes in (1 << level for level in range(params.depth)):
            features, split_bins, gains = _find_best_splits(
                binned, node_indices, n_nodes, gradients, hessians, params
            )
            thresholds = np.where(gains > 1e-9, bin_edges[features, split_bins], np.inf)
            forest.features[tree, n_nodes - 1 : 2 * n_nodes - 1] = features
            forest.thresholds[tree, n_nodes - 1 : 2 * n_nodes - 1] = thresholds
            node_indices = 2 * node_indices + (
                rows[np.arange(len(rows)), features[node_indices]]
                > thresholds[node_indices]
            )
        gradient_sums, hessian_sums = (
            np.bincount(node_indices, weights, n_splits + 1)
            for weights in (gradients, hessians)
        )
        forest.leaves[tree] = (
            -params.rate * gradient_sums / (hessian_sums + params.ridge)
        )
        log_odds += forest.leaves[tree, node_indices]
    return forest


def _find_best_splits(
    binned: np.ndarray,
    node_indices: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the best feature, the last bin that goes left, and the gain for each of a level's `n_nodes` nodes."""
    flat_bins = binned + node_indices * params.bins
    histogram_size = n_nodes * params.bins
    histograms = [
        [
            np.bincount(feature_bins, weights, histogram_size)
            for feature_bins in flat_bins
        ]
        for weights in (gradients, hessians, None)
    ]
    cumulative = (
        np.array(histograms, float).reshape(3, len(binned), n_nodes, -1).cumsum(axis=-1)
    )
    left = cumulative[..., :-1]
    total = cumulative[..., -1:]

    def leaf_score(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + params.ridge)

    is_valid_split = np.minimum(left[2], total[2] - left[2]) >= params.leaf_rows
    gains = (
        (
            (leaf_score(left) + leaf_score(total - left) - leaf_score(total))
            * is_valid_split
        )
        .swapaxes(0, 1)
        .reshape(n_nodes, -1)
    )
    return *np.divmod(gains.argmax(axis=1), params.bins - 1), gains.max(axis=1)
