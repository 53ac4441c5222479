"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters. `feature_share` is the fraction of features sampled per tree; `l2` regularises leaf values."""

    n_trees: int = 60
    depth: int = 4
    bins: int = 255
    learning_rate: float = 0.2
    l2: float = 1.0
    min_leaf_rows: int = 2
    feature_share: float = 0.5
    seed: int = 42


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class TreeEnsemble:
    """Complete binary trees, one per array row, in heap order: node `i` has children `2i + 1` and `2i + 2`.

    A sample goes right if its feature value exceeds the threshold, which is infinite for nodes that don't split.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probability(self, samples: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities, traversing all trees for all samples one level at a time."""
        n_trees, n_splits = self.features.shape
        tree_ids = np.arange(n_trees)
        node_ids = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_splits.bit_length()):
            values = np.take_along_axis(
                samples, self.features[tree_ids, node_ids], axis=1
            )
            node_ids = 2 * node_ids + 1 + (values > self.thresholds[tree_ids, node_ids])
        return sigmoid(
            self.base + self.leaves[tree_ids, node_ids - n_splits].sum(axis=1)
        )


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return the upper edges of quantile bins, midway between adjacent values and padded with infinity."""
    unique_values = np.unique(values)
    edges = (unique_values[:-1] + unique_values[1:]) / 2
    if len(edges) >= n_bins:
        indices = np.searchsorted(
            edges, np.quantile(values, np.arange(1, n_bins) / n_bins)
        )
        edges = edges[np.unique(np.minimum(indices, len(edges) - 1))]
    return np.pad(edges, (0, n_bins - len(edges)), constant_values=np.inf)


def _find_best_splits(
    binned: np.ndarray,
    node_ids: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split for each node in a level: the feature (a row of `binned`) and the last bin that goes left."""
    histogram_indices = node_ids * config.bins + binned

    def compute_child_sums(weights: np.ndarray | None) -> np.ndarray:
        histograms = np.array(
            [
                np.bincount(row, weights, n_nodes * config.bins)
                for row in histogram_indices
            ]
        )
        left_sums = (
            histograms.reshape(len(histogram_indices), n_nodes, -1)
            .swapaxes(0, 1)
            .cumsum(axis=2)
        )
        return np.array([left_sums, left_sums[:, :, -1:] - left_sums])

    score = (
        compute_child_sums(residuals) ** 2 / (compute_child_sums(hessians) + config.l2)
    ).sum(axis=0)
    gain = np.where(
        compute_child_sums(None).min(axis=0) >= config.min_leaf_rows,
        score - score[:, :, -1:],
        0,
    ).reshape(n_nodes, -1)
    return np.divmod(
        np.where(gain.max(axis=1) > 1e-9, gain.argmax(axis=1), config.bins - 1),
        config.bins,
    )


def fit_trees(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> TreeEnsemble:
    """Fit an ensemble by minimising logistic loss with Newton steps. With no training samples, it predicts 0.5."""
    n_samples, n_features = samples.shape
    bin_edges = np.array(
        [_compute_bin_edges(column, config.bins) for column in samples.T]
    )
    binned = np.array(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)]
    )
    n_leaves = 2**config.depth
    model = TreeEnsemble(
        base=float(np.log((labels.sum() + 1) / (n_samples - labels.sum() + 1))),
        features=np.zeros((config.n_trees, n_leaves - 1), np.intp),
        thresholds=np.zeros((config.n_trees, n_leaves - 1)),
        leaves=np.zeros((config.n_trees, n_leaves)),
    )
    rng = np.random.default_rng(config.seed)
    logits = np.full(n_samples, model.base)
    for features, thresholds, leaves in zip(
        model.features, model.thresholds, model.leaves
    ):
        probabilities = sigmoid(logits)
        residuals = labels - probabilities
        hessians = probabilities * (1 - probabilities)
        feature_subset = rng.permutation(n_features)[
            : max(1, round(config.feature_share * n_features))
        ]
        node_ids = np.zeros(n_samples, np.intp)
        for n_nodes in 2 ** np.arange(config.depth):
            best_idx, split_bins = _find_best_splits(
                binned[feature_subset], node_ids, n_nodes, residuals, hessians, config
            )
            level = slice(n_nodes - 1, 2 * n_nodes - 1)
            features[level], thresholds[level] = (
                feature_subset[best_idx],
                bin_edges[feature_subset[best_idx], split_bins],
            )
            node_ids = 2 * node_ids + (
                binned[features[level][node_ids], np.arange(n_samples)]
                > split_bins[node_ids]
            )
        newton_steps = np.bincount(node_ids, residuals, n_leaves) / (
            np.bincount(node_ids, hessians, n_leaves) + config.l2
        )
        leaves[:] = config.learning_rate * newton_steps
        logits += leaves[node_ids]
    return model
