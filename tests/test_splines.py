"""Tests that compare spline gap filling with dense-matrix reference solutions."""

import sys

import numpy as np
import pytest

from tests.support import assert_tables_equal, at, to_pandas, run_sql, values
from wattahead.domain import MEASURED_FEATURES, TARGETS
from wattahead.operators.splines import (
    _banded_solver,
    fill_by_smoothing,
    fill_by_spline,
)
from wattahead.plans import features, series
from wattahead.plans.features_sql import FEATURE_SNAPSHOT
from wattahead.plans.series_sql import WEATHER_GRID


def make_grid_df(spark, readings):
    records = [
        (1, at(i), None if v is None else float(v)) for i, v in enumerate(readings)
    ]
    return spark.createDataFrame(records, "id int, ts timestamp_ntz, reading double")


def evaluate_hermite(t, knots, y, slopes):
    i = np.clip(np.searchsorted(knots, t) - 1, 0, len(knots) - 2)
    h, u = np.diff(knots)[i], t - knots[i]
    secant = np.diff(y)[i] / h
    quadratic_coef = 3 * secant - 2 * slopes[i] - slopes[i + 1]
    cubic_coef = slopes[i] + slopes[i + 1] - 2 * secant
    return y[i] + slopes[i] * u + quadratic_coef * u**2 / h + cubic_coef * u**3 / h**2


def spline_slopes(knots, y, natural=False):
    """Solve for the slopes that make the second derivative continuous."""
    n = len(knots)
    h = np.diff(knots)
    secant = np.diff(y) / np.diff(knots)
    matrix, rhs = np.zeros((n, n)), np.zeros(n)
    for i in range(1, n - 1):
        matrix[i, i - 1 : i + 2] = h[i], 2 * (h[i - 1] + h[i]), h[i - 1]
        rhs[i] = 3 * (h[i] * secant[i - 1] + h[i - 1] * secant[i])
    if natural:
        matrix[0, :2], matrix[-1, -2:], rhs[[0, -1]] = (
            (2, 1),
            (1, 2),
            3 * secant[[0, -1]],
        )
    for row, i in () if natural else ((0, 0), (-1, n - 3)):
        a, b = 1 / h[i] ** 2, 1 / h[i + 1] ** 2
        matrix[row, i : i + 3], rhs[row] = (a, a - b, -b), 2 * (
            a * secant[i] - b * secant[i + 1]
        )
    return np.linalg.solve(matrix, rhs)


def reference_smoothing_spline(knots, y):
    """Return smoothed knot values, bisecting on the penalty for a mean squared residual of 1."""
    h = np.diff(knots)
    inner = np.arange(len(knots) - 2)
    q = np.zeros((len(knots), len(inner)))
    q[inner, inner], q[inner + 2, inner] = 1 / h[:-1], 1 / h[1:]
    q[inner + 1, inner] = -1 / h[:-1] - 1 / h[1:]
    t = (
        np.diag((h[:-1] + h[1:]) / 3)
        + np.diag(h[1:-1] / 6, 1)
        + np.diag(h[1:-1] / 6, -1)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(q @ np.linalg.solve(t, q.T))
    low, high = -9, 9
    for _ in range(60):
        mid = (low + high) / 2
        fitted = eigenvectors @ (
            eigenvectors.T @ y / (1 + 10**mid * eigenvalues.clip(0))
        )
        low, high = (low, mid) if np.mean((fitted - y) ** 2) > 1 else (mid, high)
    return fitted


def test_spline_fill_recovers_cubic_polynomial(spark):
    filled = fill_by_spline(
        make_grid_df(spark, [None, 1, None, 27, 64, None, 216, None, None]), ["id"]
    )
    assert values(filled, "reading") == pytest.approx(
        [None, *[i**3 for i in range(1, 9)]]
    )
    assert [i for i, flag in enumerate(values(filled, "is_filled")) if flag] == [
        2,
        5,
        7,
        8,
    ]


def test_series_with_three_observations_is_not_filled(spark):
    df = make_grid_df(spark, [1, None, 2, 3, None])
    assert_tables_equal(fill_by_spline(df, ["id"]).drop("is_filled"), df)
    assert_tables_equal(fill_by_smoothing(df, ["id"], ["reading"]), df)


def test_overlapping_blocks_match_full_series_spline(spark):
    rng = np.random.default_rng(3)
    readings = [None if rng.random() < 0.3 else rng.normal() for _ in range(900)]
    df = make_grid_df(spark, readings + [None] * 9)
    assert_tables_equal(
        fill_by_spline(df, ["id"], 50), fill_by_spline(df, ["id"]), tolerance=1e-12
    )


def test_weather_spline_fill_matches_dense_solution(spark, data_dir):
    sort_cols = ["dataset_id", "signal_name", "ts"]
    result = to_pandas(series.fill_gaps_spline(spark, data_dir)).sort_values(sort_cols)
    unfilled = run_sql(data_dir, WEATHER_GRID).to_pandas().sort_values(sort_cols)
    expected = []
    for _, group in unfilled.groupby(sort_cols[:2]):
        y = group.reading.to_numpy().copy()
        knots = np.flatnonzero(~np.isnan(y))
        gaps = np.flatnonzero(np.isnan(y))
        if len(knots) >= 4:
            gaps = gaps[gaps > knots[0]]
            y[gaps] = evaluate_hermite(
                gaps, knots, y[knots], spline_slopes(knots, y[knots])
            )
        expected += list(y)
    np.testing.assert_allclose(result.reading, expected, rtol=1e-9, atol=1e-7)
    assert list(result.is_filled) == list(unfilled.reading.isna() & ~np.isnan(expected))


def test_smoothing_fill_matches_dense_solution(spark, odd_dir):
    keys = ["market_id", "ts"]
    result = (
        to_pandas(features.fill_gaps_smoothing(spark, odd_dir))
        .set_index(keys)
        .sort_index()
    )
    unfilled = (
        run_sql(odd_dir, FEATURE_SNAPSHOT).to_pandas().set_index(keys).sort_index()
    )
    np.testing.assert_allclose(result[list(TARGETS)], unfilled[list(TARGETS)])
    for market_id, group in unfilled.groupby("market_id"):
        for name in MEASURED_FEATURES:
            y = group[name].to_numpy().copy()
            knots = np.flatnonzero(~np.isnan(y))
            gaps = np.flatnonzero(np.isnan(y))
            if len(knots) >= 4:
                gaps = gaps[gaps > knots[0]]
                fitted = reference_smoothing_spline(knots, y[knots])
                slopes = spline_slopes(knots, fitted, natural=True)
                clipped = gaps.clip(0, knots[-1])
                y[gaps] = evaluate_hermite(clipped, knots, fitted, slopes) + slopes[
                    -1
                ] * (gaps - clipped)
            np.testing.assert_allclose(
                result.loc[market_id][name], y, atol=1e-3, err_msg=name
            )


@pytest.mark.parametrize("n", [2, 3, 4, 5, 6, 7, 13, 1500])
def test_banded_solver_is_correct_and_vectorized(n):
    off_diag1, off_diag2, rhs = np.random.default_rng(n).uniform(-1, 1, (3, n, 1))
    off_diag1[-1:] = off_diag2[-2:] = 0
    upper = np.diag(off_diag1[:-1, 0], 1) + np.diag(off_diag2[:-2, 0], 2)
    trace_events, original_tracer = [], sys.gettrace()

    def record_event(*_):
        trace_events.append(None)
        return record_event

    sys.settrace(record_event)
    try:
        solution = _banded_solver(np.full((n, 1), 5.0), off_diag1, off_diag2)(rhs)
    finally:
        sys.settrace(original_tracer)
    np.testing.assert_allclose(
        (5 * np.eye(n) + upper + upper.T) @ solution, rhs, atol=1e-12
    )
    assert len(trace_events) < 5000
