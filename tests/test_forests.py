"""Tests for random forests: exact splits, holdout accuracy, reproducibility and restarts."""

import inspect
from dataclasses import replace

import numpy as np
import pytest
from wattahead.models.trees import ForestSize, fit_forest


def reference_tree_predictions(x, y, weights, max_depth, min_leaf):
    """Return in-bag predictions from a tree fitted by exhaustive split search."""

    def weighted_sse(mask):
        return (
            weights[mask] @ (y[mask] - np.average(y[mask], weights=weights[mask])) ** 2
        )

    splits = [
        column <= threshold for column in x.T for threshold in np.unique(column)[:-1]
    ]
    splits = [mask for mask in splits if min(mask.sum(), (~mask).sum()) >= min_leaf]
    predictions = np.full(len(y), np.average(y, weights=weights))
    if splits and max_depth != 0:
        left_mask = min(
            splits, key=lambda mask: weighted_sse(mask) + weighted_sse(~mask)
        )
        for mask in (left_mask, ~left_mask):
            remaining_depth = None if max_depth is None else max_depth - 1
            predictions[mask] = reference_tree_predictions(
                x[mask], y[mask], weights[mask], remaining_depth, min_leaf
            )
    return predictions


@pytest.mark.parametrize("max_depth, min_leaf", [(None, 1), (3, 1), (None, 6)])
def test_trees_choose_best_split_at_every_node(max_depth, min_leaf):
    rng = np.random.default_rng(4)
    x = np.column_stack([rng.normal(size=80), rng.integers(3, size=80), np.ones(80)])
    y = x[:, 0] ** 2 + x[:, 1] + rng.normal(size=80)
    outputs = fit_forest(x, y, ForestSize(3, max_depth, min_leaf, seed=9)).outputs(x)
    bootstrap_rng = np.random.default_rng(9)
    for tree_predictions in outputs:
        weights = np.bincount(bootstrap_rng.integers(80, size=80), minlength=80)
        in_bag = weights > 0
        expected = reference_tree_predictions(
            x[in_bag], y[in_bag], weights[in_bag], max_depth, min_leaf
        )
        np.testing.assert_allclose(tree_predictions[in_bag], expected)


def test_splits_are_numerically_stable_with_large_price_spikes():
    rng = np.random.default_rng(7)
    x = rng.normal(size=(120, 3)).round(1)
    y = 100 + 1e-5 * (x[:, 0] + rng.normal(size=120)) + 1e4 * (x[:, 1] > 1) * x[:, 2]
    outputs = fit_forest(x, y, ForestSize(3, max_depth=5, min_leaf=3, seed=9)).outputs(
        x
    )
    bootstrap_rng = np.random.default_rng(9)
    for tree_predictions in outputs:
        weights = np.bincount(bootstrap_rng.integers(120, size=120), minlength=120)
        in_bag = weights > 0
        expected = reference_tree_predictions(
            x[in_bag], y[in_bag], weights[in_bag], 5, 3
        )
        np.testing.assert_allclose(
            tree_predictions[in_bag], expected, rtol=0, atol=1e-9
        )


def test_trees_trained_in_batches_fit_their_own_bootstrap_samples():
    x, y = np.random.default_rng(8).normal(size=(2, 6000, 1))
    outputs = fit_forest(x, y[:, 0], ForestSize(5, seed=9)).outputs(x)
    bootstrap_rng = np.random.default_rng(9)
    for tree_predictions in outputs:
        sample_indices = bootstrap_rng.integers(6000, size=6000)
        np.testing.assert_array_equal(
            tree_predictions[sample_indices], y[sample_indices, 0]
        )


def test_rows_with_identical_features_share_a_leaf():
    forest = fit_forest(np.ones((30, 2)), np.arange(30.0), ForestSize(4))
    assert len(forest.value) == 4 and (forest.feature == -1).all()
