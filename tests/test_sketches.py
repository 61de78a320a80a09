"""Tests that approximate aggregates stay within their documented error bounds."""

import math

import numpy as np

from tests.support import run_sql
from wattahead.plans import accuracy, audits, prices
from wattahead.plans.shared_sql import HAS_PRICE, PAIRS


def assert_near_rank(
    sorted_values: list[float], estimate: float, quantile: float
) -> None:
    ranks = 1 + np.flatnonzero(np.abs(np.array(sorted_values) - estimate) < 1e-7)
    assert (
        np.abs(ranks - quantile * len(sorted_values)).min()
        <= 0.001 * len(sorted_values) + 1
    )


def query_exact_values(data_dir: str, sql: str) -> dict:
    records = [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]
    return {row[:-1]: row[-1] for row in records}


def test_price_quantiles(spark, data_dir):
    sorted_prices = query_exact_values(
        data_dir,
        f"""SELECT dataset_id, list_sort(list(price))
            FROM market_readings WHERE {HAS_PRICE} GROUP BY 1""",
    )
    result = prices.approx_price_quantiles(spark, data_dir).collect()
    assert len(result) == 7 * len(sorted_prices)
    for row in result:
        assert row.n_prices == len(sorted_prices[row[:1]])
        assert_near_rank(sorted_prices[row[:1]], row.price_estimate, row.percent / 100)


def test_error_bands(spark, data_dir):
    sorted_errors = query_exact_values(
        data_dir,
        f"SELECT model_name, region, horizon, list_sort(list(error)) FROM {PAIRS} GROUP BY ALL",
    )
    result = accuracy.approx_error_bands(spark, data_dir).collect()
    assert len(result) == len(sorted_errors)
    for row in result:
        assert row.n_pairs == len(sorted_errors[row[:3]])
        for estimate, quantile in zip(row[4:], (0.025, 0.5, 0.975), strict=True):
            assert_near_rank(sorted_errors[row[:3]], estimate, quantile)


def test_timestamp_counts(spark, data_dir):
    times_by_dataset = query_exact_values(
        data_dir,
        """SELECT dataset_id, list(ts)
           FROM (FROM market_readings UNION ALL BY NAME FROM weather_readings) GROUP BY 1""",
    )
    result = audits.approx_timestamp_counts(spark, data_dir).collect()
    assert len(result) == len(times_by_dataset)
    for row in result:
        times = times_by_dataset[row[:1]]
        assert (row.n_rows, row.first_ts, row.last_ts) == (
            len(times),
            min(times),
            max(times),
        )
        assert (
            abs(row.timestamps_estimate - len(set(times))) <= 0.05 * len(set(times)) + 2
        )
        assert row.n_requests == math.ceil(row.timestamps_estimate / 9999)
