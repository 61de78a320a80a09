"""Brute-force reference implementations for validating the distributed models."""

import math
from datetime import timedelta
from itertools import product
from typing import NamedTuple

import numpy as np
import pandas as pd

from tests.support import run_sql
from wattahead.domain import FEATURES, NETWORK_INPUTS, REGIONS, TARGETS
from wattahead.plans.features_sql import FEATURE_TABLE

_BACKTEST_KEY = ["market_id", "region", "horizon", "ts", "target_ts"]


class Market(NamedTuple):
    """One market's feature table, sorted by timestamp."""

    ts: list
    features: np.ndarray
    inputs: np.ndarray
    prices: np.ndarray

    def part(self, name: str) -> range:
        n = len(self.ts)
        train_end = math.floor(0.9 * (n - 2))
        fit_end = math.floor(0.95 * (n - 2))
        splits = {
            "fit": (0, fit_end),
            "train": (0, train_end),
            "validation": (train_end + 1, fit_end),
            "test": (fit_end + 1, n - 2),
        }
        return range(*splits[name])


def load_markets(data_dir: str) -> dict[int, Market]:
    """Compute the feature table with DuckDB and group it by market id."""
    table = run_sql(data_dir, FEATURE_TABLE).to_pandas().sort_values("ts")
    return {
        market_id: Market(
            list(group.ts),
            *[
                group[list(c)].to_numpy(float)
                for c in (FEATURES, NETWORK_INPUTS, TARGETS)
            ],
        )
        for market_id, group in table.groupby("market_id")
    }


def pair_start_indices(split: range, horizon: int) -> np.ndarray:
    """Return the indices in a split whose target, ``horizon`` rows ahead, is in the same split."""
    return np.array([i for i in split if i + horizon in split], dtype=int)


def pooled_pairs(
    markets: dict[int, Market], input_attr: str, split: str, horizon: int
) -> tuple:
    """Stack one split's inputs and targets across all markets."""
    market_indices = [
        (market, pair_start_indices(market.part(split), horizon))
        for market in markets.values()
    ]
    x = np.vstack([getattr(market, input_attr)[i] for market, i in market_indices])
    return x, np.vstack([market.prices[i + horizon] for market, i in market_indices])


def expected_backtest_rows(
    markets: dict[int, Market], regions, horizons, train_split: str
) -> pd.DataFrame:
    """Build the expected backtest rows: each fitted model's test pairs plus the latest row."""
    rows = []
    for (market_id, market), region, horizon in product(
        markets.items(), regions, horizons
    ):
        prices = market.prices[:, REGIONS.index(region)]
        labels = prices[pair_start_indices(market.part(train_split), horizon) + horizon]
        test_indices = pair_start_indices(market.part("test"), horizon)
        targets = [
            (market.ts[i], market.ts[i + horizon], prices[i + horizon])
            for i in test_indices
        ]
        targets.append(
            (market.ts[-1], market.ts[-1] + timedelta(hours=horizon), np.nan)
        )
        if len(labels):
            label_stats = labels.mean(), labels.min(), labels.max()
            rows += [
                (market_id, region, horizon, *target, *label_stats)
                for target in targets
            ]
    return pd.DataFrame(
        rows, columns=[*_BACKTEST_KEY, "label", "baseline", "lowest", "highest"]
    )


def assert_backtest_rows(result: pd.DataFrame, expected: pd.DataFrame) -> pd.DataFrame:
    """Check a backtest's keys, labels and baselines, and return it joined to the expected rows."""
    joined = result.merge(expected, on=_BACKTEST_KEY, validate="one_to_one")
    assert len(joined) == len(result) == len(expected)
    for name in ("label", "baseline"):
        np.testing.assert_allclose(joined[f"{name}_x"], joined[f"{name}_y"], atol=1e-9)
    assert np.isfinite(joined.prediction).all()
    return joined


def correlations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return each column's Pearson correlation with ``y``, or NaN where it is undefined."""
    std_product = np.where(
        (x.std(axis=0) < 1e-9) | (y.std() < 1e-9), np.nan, x.std(axis=0) * y.std()
    )
    return (x - x.mean(axis=0)).T @ (y - y.mean()) / len(y) / std_product


def select_top_features(
    x: np.ndarray, y: np.ndarray, count: int, names=FEATURES
) -> list[int]:
    """Return the indices of the ``count`` features with the highest correlation with ``y``."""
    scores = np.nan_to_num(correlations(x, y).round(9), nan=-9)
    return sorted(range(len(names)), key=lambda j: (-scores[j], names[j]))[:count]


def least_squares(x: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the intercept and the minimum-norm least-squares coefficients."""
    coefficients = np.linalg.lstsq(x - x.mean(axis=0), y - y.mean(), rcond=1e-10)[0]
    return y.mean() - x.mean(axis=0) @ coefficients, coefficients


def fit_linear_model(
    table: pd.DataFrame, region: str, horizon: int, names=FEATURES, same_time=False
):
    """Fit one market's linear model and return the training pair count and a predict function."""
    table = table.sort_values("ts")
    x = table[list(names)].to_numpy(float)
    y = table[f"price_{region.lower()}"].to_numpy(float)
    train_indices = pair_start_indices(range(math.floor(0.95 * (len(x) - 2))), horizon)
    ranking_indices = (
        np.arange(horizon, len(x) - horizon) if same_time else train_indices
    )
    if not len(train_indices) or not len(ranking_indices):
        return 0, lambda rows: [None] * len(rows)
    selected = select_top_features(
        x[ranking_indices], y[ranking_indices + horizon * (not same_time)], 19, names
    )
    intercept, coefficients = least_squares(
        x[train_indices][:, selected], y[train_indices + horizon]
    )
    selected_names = [names[j] for j in selected]
    return (
        len(train_indices),
        lambda rows: intercept + rows[selected_names].to_numpy(float) @ coefficients,
    )


def features_as_of(data_dir: str, market_id: int, received_filter: str) -> pd.DataFrame:
    """Compute a market's feature table from readings whose ``received_at`` matches the filter."""
    ctes = ", ".join(
        f"{feed} AS (FROM '{data_dir}/{feed}.parquet' WHERE received_at {received_filter})"
        for feed in ("market_readings", "weather_readings")
    )
    sql = (
        f"WITH {ctes} FROM ({FEATURE_TABLE}) WHERE market_id = {market_id} ORDER BY ts"
    )
    return run_sql(data_dir, sql).to_pandas()


def filled(series: pd.Series) -> pd.Series:
    """Fill gaps in a time series by polynomial interpolation of the nearest observations."""
    hours = ((series.index - series.index[0]) / timedelta(hours=1)).to_numpy()
    values = series.to_numpy(float, copy=True)
    observed = np.flatnonzero(series.notna())
    for gap in np.flatnonzero(series.isna()):
        before = observed[observed < gap][-2:]
        after = observed[observed > gap][:2]
        if len(before):
            neighbors = (
                [*before, *after]
                if len(before) == len(after)
                else [before[-1], *after[:1]]
            )
            values[gap] = np.polyfit(
                hours[neighbors] - hours[gap], values[neighbors], len(neighbors) - 1
            )[-1]
    return pd.Series(values, series.index)


class InvalidModelError(Exception):
    """Raised when a saved model, or the path evaluated through it, is malformed."""


def _validate_numbers(values, length: int | None = None) -> list[float]:
    if values is None or any(v is None or not math.isfinite(v) for v in values):
        raise InvalidModelError
    if length not in (None, len(values)):
        raise InvalidModelError
    return values


def _affine(weights, bias: float, values: list[float]) -> float:
    return bias + sum(
        w * v for w, v in zip(_validate_numbers(weights, len(values)), values)
    )


def _layer_units(layer: dict) -> list[tuple]:
    if not layer["weights"]:
        raise InvalidModelError
    biases = _validate_numbers(layer["bias"], len(layer["weights"]))
    return list(zip(map(_validate_numbers, layer["weights"]), biases))


def _left_pad_or_truncate(values: list[float], length: int) -> list[float]:
    return ([0] * length + values)[-length:]


def _leaky_relu(layer: dict, value: float) -> float:
    return value * (_validate_numbers([layer["slope"]])[0] ** (value < 0))


def linear_value(model: dict, x: list[float]) -> float:
    return _affine(model["coefficients"], *_validate_numbers([model["intercept"]]), x)


def predict_tree(tree: list[dict] | None, x: list[float], i: int = 0) -> float:
    if i >= len(tree or ()) or tree[i] is None:
        raise InvalidModelError
    if tree[i]["feature"] is None:
        return _validate_numbers([tree[i]["leaf"]])[0]
    if tree[i]["feature"] not in range(len(x)):
        raise InvalidModelError
    go_left = x[tree[i]["feature"]] <= _validate_numbers([tree[i]["threshold"]])[0]
    return predict_tree(tree, x, 2 * i + (1 if go_left else 2))


def predict_feedforward(model: dict, x: list[float]) -> float:
    activations = [[value] for value in x]
    for layer in model["layers"] or [None]:
        kind = layer and layer["kind"]
        if kind == "pool" and len(activations) > 1:
            activations = [
                list(map(max, a, b))
                for a, b in zip(activations[::2], activations[1::2])
            ]
        elif kind == "dense":
            activations = [
                [
                    _leaky_relu(layer, _affine(w, b, sum(activations, [])))
                    for w, b in _layer_units(layer)
                ]
            ]
        elif kind == "conv" and all(
            len(w) % len(activations[0]) == 0 for w, _ in _layer_units(layer)
        ):
            prefixes = [sum(activations[: p + 1], []) for p in range(len(activations))]
            activations = [
                [
                    _leaky_relu(
                        layer, _affine(w, b, _left_pad_or_truncate(prefix, len(w)))
                    )
                    for w, b in _layer_units(layer)
                ]
                for prefix in prefixes
            ]
        else:
            raise InvalidModelError
    return _validate_numbers(sum(activations, []), 1)[0]


def gru_value(model: dict, x: list[float]) -> float:
    if [layer["kind"] for layer in model["layers"] or ()] != ["gru", "dense"]:
        raise InvalidModelError
    gru_layer, output_layer = model["layers"]
    units = _layer_units(gru_layer)
    hidden_size, remainder = divmod(len(units), 3)
    if remainder or len(_layer_units(output_layer)) != 1:
        raise InvalidModelError
    h = np.zeros(hidden_size)
    for value in x:
        gate_logits = np.array(
            [_affine(w, b, [value, *h]) for w, b in units[: 2 * hidden_size]]
        )
        z, r = np.split(1 / (1 + np.exp(-gate_logits.clip(-700, 700))), 2)
        candidate = [
            _leaky_relu(gru_layer, _affine(w, b, [value, *(r * h)]))
            for w, b in units[2 * hidden_size :]
        ]
        h = z * h + (1 - z) * candidate
    return _leaky_relu(output_layer, _affine(*_layer_units(output_layer)[0], list(h)))


def predict_saved_model(model: dict, row: np.ndarray) -> tuple | None:
    """Return the prediction and any bounds for one feature row, or None if the model is skipped."""
    if not set(model["feature_names"]) <= set(FEATURES):
        return None
    x = [row[FEATURES.index(name)] for name in model["feature_names"]]
    name = model["model_name"]
    try:
        if name == "forest" and model["trees"]:
            outputs = [predict_tree(tree, x) for tree in model["trees"]]
            return np.mean(outputs), *np.percentile(outputs, [2.5, 97.5])
        if name in ("dense", "conv", "conv_single"):
            return (predict_feedforward(model, x),)
        if name in ("linear", "gru"):
            return ((linear_value if name == "linear" else gru_value)(model, x),)
    except InvalidModelError:
        return (None, None, None) if name == "forest" else None
    return None
