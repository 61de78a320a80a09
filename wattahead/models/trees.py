"""Grow and walk the regression trees of one forest, as run inside a task."""

import zlib
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np

# Trees see values at this precision. The last bits of a mean depend on the order of its sum, and
# must not decide a split.
DECIMALS = 9
# About how many (tree, row) pairs are worked on at once.
_WORKING_SET = 16_384

# Nodes are stored as bytes. As lists, writing and shuffling them costs more than growing them.
FOREST_COLUMNS = (
    "roots array<int>, feature binary, value binary, left binary, leaf binary"
)
_NODE_TYPES = {"feature": "<i2", "value": "<f8", "left": "<i4"}


@dataclass(frozen=True)
class ForestSize:
    """How many bootstrapped trees to grow, and how far. Every split considers every feature."""

    n_trees: int = 1000
    max_depth: int | None = None
    min_leaf: int = 1
    seed: int = 42
    # The most trees that are grown and stored together.
    grove_trees: int = 50


class Forest(NamedTuple):
    """All trees' nodes in flat arrays.

    A split sends a row to ``left`` if its ``feature`` is at most ``value``, else to ``right``.
    A leaf has feature -1 and predicts ``value``.
    """

    roots: np.ndarray
    feature: np.ndarray
    value: np.ndarray
    left: np.ndarray
    right: np.ndarray

    def stored(self) -> dict:
        """The ``FOREST_COLUMNS`` of a grown forest, without loss.

        Nodes go level by level, so a split's place among the splits tells its children, and
        ``left`` stays null. Trees share most leaf values: ``value`` has the thresholds and then
        each leaf value once, and ``leaf`` says which of those a leaf has.
        """
        levels = [self.roots]
        while len(parents := levels[-1][self.feature[levels[-1]] >= 0]):
            levels.append(
                np.column_stack([self.left[parents], self.right[parents]]).ravel()
            )
        order = np.concatenate(levels)
        feature = self.feature[order]
        value = self.value[order]
        distinct, leaf = np.unique(value[feature < 0], return_inverse=True)
        return {
            "roots": np.arange(len(self.roots)),
            "feature": zlib.compress(
                feature.astype(_NODE_TYPES["feature"]).tobytes(), 1
            ),
            "value": np.r_[value[feature >= 0], distinct]
            .astype(_NODE_TYPES["value"])
            .tobytes(),
            "left": None,
            "leaf": leaf.astype(_index_type(len(distinct))).tobytes(),
        }

    @classmethod
    def from_stored(cls, row: Mapping) -> "Forest":
        """The reverse of ``stored``. A row with ``left`` spells out every node instead."""
        roots = np.array(row["roots"])
        if row["left"] is not None:
            feature, value, left = (
                np.frombuffer(row[n], kind) for n, kind in _NODE_TYPES.items()
            )
            return cls(roots, feature, value, left, left + (feature >= 0))
        feature = np.frombuffer(zlib.decompress(row["feature"]), _NODE_TYPES["feature"])
        splits = feature >= 0
        values = np.frombuffer(row["value"], _NODE_TYPES["value"])
        value = np.empty(len(feature))
        value[splits], distinct = np.split(values, [splits.sum()])
        value[~splits] = distinct[
            np.frombuffer(row["leaf"], _index_type(len(distinct)))
        ]
        left = splits * (len(roots) + 2 * (splits.cumsum() - 1))
        return cls(roots, feature, value, left, left + splits)

    def outputs(self, inputs: np.ndarray) -> np.ndarray:
        """Every tree's prediction for every row, shaped ``(tree, row)``."""
        node = np.repeat(self.roots, len(inputs))
        walking = np.flatnonzero(self.feature[node] >= 0)
        while len(walking):
            at = node[walking]
            goes_left = (
                inputs[walking % len(inputs), self.feature[at]] <= self.value[at]
            )
            node[walking] = at = np.where(goes_left, self.left[at], self.right[at])
            walking = walking[self.feature[at] >= 0]
        return self.value[node].reshape(len(self.roots), len(inputs))


def fit_forest(inputs: np.ndarray, labels: np.ndarray, size: ForestSize) -> Forest:
    """Breiman's forest with exact least-squares splits."""
    rng = np.random.default_rng(size.seed)
    n = len(labels)
    roots, parts, n_nodes = [], [], 0
    while len(roots) < size.n_trees:
        n_trees = min(max(_WORKING_SET // n, 1), size.n_trees - len(roots))
        samples = [rng.integers(n, size=n) for _ in range(n_trees)]
        draws = np.array([np.bincount(sample, minlength=n) for sample in samples])
        feature, value, left = _fit_trees(inputs, labels, draws, size)
        parts.append((feature, value, (feature >= 0) * (left + n_nodes)))
        roots += range(n_nodes, n_nodes + n_trees)
        n_nodes += len(feature)
    feature, value, left = map(np.concatenate, zip(*parts))
    return Forest(np.array(roots), feature, value, left, left + (feature >= 0))


def _index_type(n_values: int) -> str:
    return "<u2" if n_values <= 1 << 16 else "<u4"


def _fit_trees(
    inputs: np.ndarray, labels: np.ndarray, draws: np.ndarray, size: ForestSize
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ``feature``, ``value`` and ``left`` of several trees, grown a depth at a time.

    An entry is a row drawn into a tree. Each line of ``order`` lists the entries of the nodes that
    can still split, within a node by one feature, so that running sums score all splits at once.
    """
    n_nodes, n = draws.shape
    weight = draws.ravel()
    y = np.tile(labels, n_nodes)
    order, ranks = _sorted_entries(inputs, draws)
    feature, value, left = (
        np.full(2 * order.shape[1], blank) for blank in (-1, 0.0, 0)
    )
    nodes = np.arange(n_nodes)
    sizes = np.count_nonzero(draws, axis=1)
    entries = order[0]
    side = np.empty(len(y), np.int8)
    residual = np.zeros(len(y))
    for depth in count():
        starts = sizes.cumsum() - sizes
        own_weight = weight[entries]
        own_y = y[entries]
        total = np.add.reduceat(own_weight, starts)
        lowest = np.minimum.reduceat(own_y, starts)
        excess = own_y - lowest.repeat(sizes)
        mean = np.add.reduceat(own_weight * excess, starts) / total
        value[nodes], spread = lowest + mean, np.maximum.reduceat(excess, starts)
        is_open = (spread > 0) & (sizes >= 2 * size.min_leaf)
        if depth == size.max_depth or not is_open.any():
            return feature[:n_nodes], value[:n_nodes], left[:n_nodes]
        scale = total * np.where(is_open, spread, np.inf)
        residual[entries] = (
            own_weight * (excess - mean.repeat(sizes)) / scale.repeat(sizes)
        )

        # Siblings are still mixed in ``order``. Taking even nodes before odd ones parts them.
        sides = np.where(is_open, nodes & 1, -1)
        side[entries] = sides.repeat(sizes)
        kept = _stable_partition_indices(sides[None])[0]
        moved = _stable_partition_indices(side.take(order))
        nodes = nodes[kept]
        sizes = sizes[kept]
        total = total[kept]
        order, ranks = order.take(moved), ranks.take(moved)

        gains = _compute_split_gains(order, ranks, residual, weight, total)
        splits, line, n_left = _find_best_splits(gains, sizes, size.min_leaf)
        firsts = line * order.shape[1] + (sizes.cumsum() - sizes)[splits]
        nodes, sizes = nodes[splits], sizes[splits]
        below, above = (
            inputs[order.take(firsts + n_left + step) % n, line] for step in (-1, 0)
        )
        children = n_nodes + np.arange(2 * len(nodes))
        feature[nodes], value[nodes], left[nodes] = (
            line,
            (below + above) / 2,
            children[::2],
        )
        entries = order.take(firsts.repeat(sizes) + _positions_within_runs(sizes))
        nodes = children
        sizes = np.column_stack([n_left, sizes - n_left]).ravel()
        n_nodes += len(children)


def _sorted_entries(
    inputs: np.ndarray, draws: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each feature: the entries by tree and value, and ranks that equal values share."""
    n_trees, n = draws.shape
    rows = np.argsort(inputs.T, axis=1)
    values = np.take_along_axis(inputs.T, rows, axis=1)
    ranks = (values != np.roll(values, 1, axis=1)).cumsum(
        axis=1, dtype=np.min_scalar_type(n)
    )
    order = rows[:, None] + n * np.arange(n_trees)[:, None]
    drawn = np.flatnonzero((draws > 0).take(order)).reshape(len(rows), -1)
    return order.take(drawn), np.tile(ranks, n_trees).take(drawn)


def _stable_partition_indices(sides: np.ndarray) -> np.ndarray:
    """The flat positions of each line's zeros and then of its ones, of which all have as many."""
    found = [np.flatnonzero(sides == side).reshape(len(sides), -1) for side in (0, 1)]
    return np.concatenate(found, axis=1)


def _positions_within_runs(sizes: np.ndarray) -> np.ndarray:
    """Count from 0 within each of some consecutive runs."""
    return np.arange(sizes.sum()) - (sizes.cumsum() - sizes).repeat(sizes)


def _compute_split_gains(
    order: np.ndarray,
    ranks: np.ndarray,
    residual: np.ndarray,
    weight: np.ndarray,
    total: np.ndarray,
) -> np.ndarray:
    """Score the cut after each entry by the root of the squared error that it saves, up to scale.

    One integer holds an entry's residual above its weight, so that one running sum adds up both,
    whatever their order. Residuals cancel in each node, which restarts their sum.
    """
    bits = int(total.sum()).bit_length()
    entries = order[0]
    packed = np.empty(len(weight), np.int64)
    steps = np.rint(residual[entries].cumsum() * 2.0 ** (62 - bits)).astype(np.int64)
    packed[entries] = np.diff(steps, prepend=0) << bits | weight[entries]
    on_left = _positions_within_runs(total)
    balance = np.maximum(on_left * (total.repeat(total) - on_left), 1)
    factors = np.append((on_left > 0) / np.sqrt(balance), 0)

    sums = packed.take(order)
    sums.cumsum(axis=1, out=sums)
    weights = sums & (1 << bits) - 1
    weights.ravel()[np.flatnonzero(ranks.ravel()[:-1] == ranks.ravel()[1:])] = 0
    gains = factors.take(weights)
    gains *= sums
    return np.abs(gains, out=gains)


def _find_best_splits(
    gains: np.ndarray, sizes: np.ndarray, min_leaf: int
) -> tuple[np.ndarray, ...]:
    """Return which nodes split, and for those the feature and the entries that go left."""
    starts = sizes.cumsum() - sizes
    n_left = _positions_within_runs(sizes) + 1
    best_here = gains.max(axis=0) * (
        np.minimum(n_left, sizes.repeat(sizes) - n_left) >= min_leaf
    )
    best = np.maximum.reduceat(best_here, starts)
    ties = np.flatnonzero(best_here == best.repeat(sizes))
    cuts = ties[np.searchsorted(ties, starts[best > 0])]
    return best > 0, gains[:, cuts].argmax(axis=0), n_left[cuts]
