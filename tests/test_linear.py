"""Tests comparing per-market and pooled least squares with NumPy on the same training pairs."""

from dataclasses import replace
from datetime import timedelta

import numpy as np
import pytest

from tests import brute_force
from tests.support import at, values
from wattahead.domain import FEATURES, HORIZONS, NETWORK_INPUTS, REGIONS
from wattahead.operators.timeline import Timeline
from wattahead.plans import forecasting
from wattahead.plans.features import feature_table


def approx_or_none(expected):
    return None if expected is None else pytest.approx(expected, rel=1e-8, abs=1e-7)


@pytest.fixture(scope="module")
def markets(data_dir):
    return brute_force.load_markets(data_dir)


@pytest.fixture(scope="module")
def odd_timeline(spark, odd_dir):
    return Timeline.of(
        feature_table(spark, odd_dir), horizons=(1, 3, 24)
    ).materialized()


def reference_linear_fit(market, region, horizon, train, test):
    """Return the selected features, forecast, test MSE and mean-label baseline's test MSE."""
    x = market.features
    y = np.roll(market.prices[:, REGIONS.index(region)], -horizon)
    selected = brute_force.select_top_features(x[train], y[train], 19)
    intercept, coefficients = brute_force.least_squares(x[train][:, selected], y[train])
    y_pred = intercept + x[:, selected] @ coefficients
    errors = [
        np.mean((p - y[test]) ** 2)
        for p in (y_pred[test], y[train].mean())
        if len(test)
    ]
    return (
        ",".join(FEATURES[j] for j in selected),
        y_pred[-1],
        *(errors or [None, None]),
    )


def test_linear_forecast(spark, data_dir, markets):
    result = forecasting.linear_forecast(spark, data_dir).collect()
    assert len({row[:3] for row in result}) == len(result) == len(markets) * 4 * 24
    for row in result:
        market = markets[row.market_id]
        train, test = (
            brute_force.pair_start_indices(market.part(split), row.horizon)
            for split in ("fit", "test")
        )
        assert (row.n_train, row.n_test) == (len(train), len(test))
        assert row.origin_ts == market.ts[-1]
        assert row.forecast_ts == market.ts[-1] + timedelta(hours=row.horizon)
        feature_names = prediction = mse = None
        if len(train):
            feature_names, prediction, mse, _ = reference_linear_fit(
                market, row.region, row.horizon, train, test
            )
        assert row.features == feature_names
        assert (row.prediction, row.test_mse) == (
            approx_or_none(prediction),
            approx_or_none(mse),
        )


def test_rolling_origin_validation(spark, data_dir, markets):
    expected = {}
    for market_id, market in markets.items():
        for fold in range(1, 6):
            start, stop = ((fold + k) * len(market.ts) // 10 for k in (4, 5))
            for horizon in HORIZONS:
                train = brute_force.pair_start_indices(range(start - 24), horizon)
                test = brute_force.pair_start_indices(range(start, stop), horizon)
                for region in REGIONS if len(train) and len(test) else ():
                    errors = reference_linear_fit(market, region, horizon, train, test)[
                        2:
                    ]
                    fold_metrics = len(train), len(test), *errors
                    expected[market_id, region, horizon, fold] = approx_or_none(
                        fold_metrics
                    )
    result = forecasting.rolling_origin_validation(spark, data_dir).collect()
    assert {row[:4]: row[4:] for row in result} == expected
