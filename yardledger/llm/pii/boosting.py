"""Gradient-boosted trees trained on a bounded sample, stored as arrays for vectorised inference."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BINS = 32
_L2 = 1.0
# Split finding skips rows whose residual is within this tolerance, which saves most of the work.
_CONVERGENCE_TOLERANCE = 1e-3


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per array row. Node ``n`` has children ``2n`` and ``2n + 1``."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class for each sample."""
        first_leaf = self.leaves.shape[1]
        tree_indices = np.arange(len(self.leaves))
        nodes = np.ones((len(samples), len(tree_indices)), np.intp)
        for _ in range(first_leaf.bit_length() - 1):
            values = np.take_along_axis(
                samples, self.features[tree_indices, nodes], axis=1
            )
            nodes = 2 * nodes + (values > self.thresholds[tree_indices, nodes])
        return self.leaves[tree_indices, nodes - first_leaf].sum(axis=1)


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.4,
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss, with histogram-based split finding."""
    edges = np.stack([_bin_edges(column) for column in samples.T])
    bins = np.stack([np.searchsorted(*pair) for pair in zip(edges, samples.T)])
    shape = (n_trees, 1 << depth)
    model = BoostedTrees(np.zeros(shape, np.intp), np.zeros(shape), np.zeros(shape))
    margins = np.zeros(len(samples))
    sample_indices = np.arange(len(samples))
    for tree in range(n_trees):
        probs = sigmoid(margins)
        residuals, hessians = labels - probs, probs * (1 - probs)
        nodes = np.zeros(len(samples), np.intp)
        active = np.flatnonzero(np.abs(residuals) > _CONVERGENCE_TOLERANCE)
        active_bins = bins.take(active, axis=1)
        for n_nodes in 1 << np.arange(depth):
            features, split_bins = _splits(
                active_bins, nodes[active], n_nodes, residuals[active], hessians[active]
            )
            model.features[tree, n_nodes : 2 * n_nodes] = features
            model.thresholds[tree, n_nodes : 2 * n_nodes] = edges[features, split_bins]
            nodes = 2 * nodes + (
                bins[features[nodes], sample_indices] > split_bins[nodes]
            )
        resid_sum, hess_sum = (
            np.bincount(nodes, values, 1 << depth) for values in (residuals, hessians)
        )
        model.leaves[tree] = learning_rate * resid_sum / (hess_sum + _L2)
        margins += model.leaves[tree, nodes]
    return model


def fit_calibration(
    margins: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit isotonic regression, returning ascending margins and positive rates for interpolation."""
    blocks: list[np.ndarray] = []
    for i in np.argsort(margins):
        block = np.array([1.0, margins[i], labels[i]])
        while blocks and blocks[-1][2] / blocks[-1][0] > block[2] / block[0]:
            block += blocks.pop()
        blocks.append(block)
    sizes, margin_sums, positives = np.array(blocks).T
    return margin_sums / sizes, positives / sizes


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _bin_edges(column: np.ndarray) -> np.ndarray:
    quantiles = np.quantile(
        np.unique(column), np.linspace(0, 1, _BINS - 1), method="nearest"
    )
    return np.append(quantiles, np.inf)


def _splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""
    node_bins = bins + nodes * _BINS

    def compute_left_sums(values: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(row, values, n_nodes * _BINS).reshape(n_nodes, _BINS)
            for row in node_bins
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    left_resid = compute_left_sums(residuals)
    left_hess = compute_left_sums(hessians)
    right_resid = left_resid[..., -1:] - left_resid
    right_hess = left_hess[..., -1:] - left_hess
    gains = left_resid**2 / (left_hess + _L2) + right_resid**2 / (right_hess + _L2)
    return np.divmod(gains.reshape(n_nodes, -1).argmax(axis=1), _BINS)
