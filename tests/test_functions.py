"""Tests for column expressions using hand-picked inputs."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from wattahead.domain import FEATURES, NETWORK_INPUTS, TARGETS
from wattahead.functions import metrics
from wattahead.functions.names import region_of, series_name
from wattahead.functions.numbers import finite, parse_number
from wattahead.functions.times import iso_text, parse_timestamp


def assert_column_function(
    spark, column_fn, cases: dict, data_type: str = "string"
) -> None:
    df = spark.createDataFrame([(value,) for value in cases], f"x {data_type}")
    assert [row[0] for row in df.select(column_fn(F.col("x"))).collect()] == list(
        cases.values()
    )


def test_feature_names():
    assert (len(set(FEATURES)), len(set(NETWORK_INPUTS))) == (83, 36)
    assert set(NETWORK_INPUTS) <= set(FEATURES) and not set(TARGETS) & set(FEATURES)


def test_parse_number_accepts_only_finite_ascii_decimals(spark):
    valid = {" 1e2 ": 100, "+7.": 7, ".5": 0.5, "-3E-1": -0.3}
    invalid = [
        "x",
        "NaN",
        "Infinity",
        "1d",
        "1f",
        "0x1p3",
        "1e999",
        "٣",
        "1\n",
        "\t1",
        ".",
        "",
    ]
    assert_column_function(spark, parse_number, valid | dict.fromkeys([*invalid, None]))


def test_nan_and_infinities_become_null(spark):
    cases = {0.0: 0, -1.5: -1.5} | dict.fromkeys([math.nan, math.inf, -math.inf, None])
    assert_column_function(spark, finite, cases, "double")


def test_parse_timestamp_is_day_first_and_returns_null_for_invalid_input(spark):
    valid = {
        "9/11/2019 11:00": datetime(2019, 11, 9, 11),
        "01/02/2020 3:04:05": datetime(2020, 2, 1, 3, 4, 5),
        "2019-11-10 02:30:00": datetime(2019, 11, 10, 2, 30),
    }
    invalid = [
        "bad",
        "10/25/2019 1:00",
        "29/2/2019 1:00",
        "1/1/2019 24:00",
        "1/1/2019 1:00:60",
        "",
    ]
    assert_column_function(spark, parse_timestamp, valid | dict.fromkeys(invalid))


def test_iso_text_includes_fractional_seconds_only_when_nonzero(spark):
    cases = {
        datetime(2019, 11, 9, 11): "2019-11-09T11:00:00",
        datetime(2019, 11, 9, 11, 0, 1, 250_000): "2019-11-09T11:00:01.25",
    }
    assert_column_function(spark, iso_text, cases, "timestamp_ntz")


def test_series_labels(spark):
    assert_column_function(
        spark, region_of, {"price_SA": "SA", "weather_N_T": "N_T", "price": None}
    )
    labels = dict(
        linear="SA_linModel-inferred", forest="SA_RFRModel-inferred", gru="prices_SA"
    )
    assert_column_function(spark, lambda model: series_name(model, F.lit("SA")), labels)


def test_error_metrics_use_per_row_errors(spark):
    df = spark.createDataFrame(
        [(12.0, 10.0), (18.0, 20.0), (33.0, 30.0)], "p double, y double"
    )
    error = F.col("p") - F.col("y")
    metrics_df = df.agg(
        metrics.mse(error),
        metrics.mae(error),
        metrics.mape(error, F.col("y")),
        metrics.rmse(error),
    )
    assert metrics_df.first() == pytest.approx(
        (17 / 3, 7 / 3, 40 / 3, math.sqrt(17 / 3))
    )


def test_mape_skips_zero_actuals(spark):
    df = spark.createDataFrame(
        [(5.0, 0.0), (1.0, -10.0)], "error double, actual double"
    )
    assert df.agg(metrics.mape(F.col("error"), F.col("actual"))).first()[0] == 10


def test_correlation_uses_complete_pairs_and_is_null_for_constant_column(spark):
    df = spark.createDataFrame(
        [(1, 2), (2, 5), (3, 4), (None, 9), (7, None)], "x int, y int"
    )
    x, y = F.col("x"), F.col("y")
    actual = df.agg(
        metrics.correlation(x, y), metrics.correlation(x, F.lit(0.1))
    ).first()
    assert tuple(actual) == (pytest.approx(0.654654, abs=1e-6), None)
