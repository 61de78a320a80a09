"""Isolation forest (Liu, Ting and Zhou, 2008): outliers take fewer random splits to isolate.

As in the authors' 2010 variant, a row far outside a node's training range is isolated at that node.
"""

from typing import NamedTuple

import numpy as np


class IsolationForest(NamedTuple):
    """A fitted isolation forest, stored as arrays with one row per tree.

    The root is node 1, and node ``i`` has children ``2i`` and ``2i + 1``. ``splits`` holds each
    node's split threshold and the lower and upper bounds of its accepted range.
    """

    features: np.ndarray
    splits: np.ndarray
    path_lengths: np.ndarray
    usual_path: float

    def anomaly(self, rows: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1: 0.5 at the expected path length, higher if shorter."""
        n_trees, n_leaves = self.path_lengths.shape
        row_indices = np.arange(len(rows))
        total_length = np.zeros(len(rows))
        for features, splits, path_lengths in zip(
            self.features, self.splits, self.path_lengths
        ):
            node = np.ones(len(rows), np.intp)
            isolation_depth = np.full(len(rows), np.inf)
            for depth in range(1, n_leaves.bit_length()):
                value, (threshold, lower, upper) = (
                    rows[row_indices, features[node]],
                    splits[node].T,
                )
                isolation_depth[
                    ((value < lower) | (value > upper)) & (isolation_depth > depth)
                ] = depth
                node = 2 * node + (value > threshold)
            total_length += np.minimum(path_lengths[node - n_leaves], isolation_depth)
        return 2 ** -(total_length / n_trees / self.usual_path)


def expected_path_length(n_rows: int) -> float:
    """Return the mean length of an unsuccessful search in a binary search tree of ``n_rows``."""
    return 2 * (1 / np.arange(2, n_rows + 1)).sum()


def fit_isolation_forest(
    rows: np.ndarray, n_trees: int, rows_per_tree: int, seed: int
) -> IsolationForest:
    """Fit each tree on its own subsample, splitting on random features at random thresholds."""
    rng = np.random.default_rng(seed)
    sample_size = min(rows_per_tree, len(rows))
    n_leaves = 1 << max(sample_size - 1, 1).bit_length()
    features = np.zeros((n_trees, n_leaves), np.intp)
    path_lengths = np.zeros((n_trees, n_leaves))
    splits = np.tile([np.inf, -np.inf, np.inf], (n_trees, n_leaves, 1))

    def build_subtree(tree: int, node: int, node_rows: np.ndarray, depth: int) -> None:
        if node >= n_leaves:
            path_lengths[tree, node - n_leaves] = depth + expected_path_length(
                len(node_rows)
            )
        elif len(
            candidate_features := np.flatnonzero(
                (node_rows != node_rows[:1]).any(axis=0)
            )
        ):
            features[tree, node] = candidate_features[
                rng.integers(len(candidate_features))
            ]
            values = node_rows[:, features[tree, node]]
            low, high = values.min(), values.max()
            threshold = rng.uniform(low, high)
            splits[tree, node] = threshold, 2 * low - high, 2 * high - low
            build_subtree(tree, 2 * node, node_rows[values <= threshold], depth + 1)
            build_subtree(tree, 2 * node + 1, node_rows[values > threshold], depth + 1)
        else:
            build_subtree(tree, 2 * node, node_rows, depth)

    for tree in range(n_trees):
        build_subtree(tree, 1, rows[rng.permutation(len(rows))[:sample_size]], 0)
    return IsolationForest(
        features, splits, path_lengths, max(expected_path_length(sample_size), 1)
    )
