"""Tests that task counts scale with price and forecast rows, even with large partition sizes set."""

import re

import pytest
from pyspark.sql import functions as F

from tests import odd_tables
from tests.support import assert_tables_equal, at, rows
from wattahead.plans import accuracy, series
from wattahead.sources import tables

TASK_ROWS = 96
HORIZONS = range(1, 25)
MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"


@pytest.fixture
def session(spark, monkeypatch):
    monkeypatch.setattr(tables, "TASK_ROWS", TASK_ROWS)
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.shuffle.partitions", "2")
    new_session.conf.set("spark.sql.files.maxPartitionBytes", "1g")
    new_session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1g")
    return new_session


@pytest.fixture(params=[2, 4])
def n_markets(spark, request) -> int:
    return request.param * spark.sparkContext.defaultParallelism


def write_markets(directory, n_markets: int, n_runs: int = 1) -> str:
    """Write test tables with ``TASK_ROWS`` readings per market and ``TASK_ROWS`` forecasts per run.

    Every reading and forecast is duplicated. Hourly prices average 50. The linear model's error
    is 2 and the forest model's error equals the horizon.
    """
    markets = range(n_markets)
    readings = [
        (market, at(hour + offset), "Actual", price, 1.0, at(hour + 1))
        for market in markets
        for hour in HORIZONS
        for offset, price in ((0, 40.0), (0.5, 60.0))
    ]
    forecasts = [
        (
            market * n_runs + run,
            market,
            at(1),
            model,
            "SA",
            at(0),
            horizon,
            50.0 + error,
        )
        for market in markets
        for run in range(n_runs)
        for horizon in HORIZONS
        for model, error in (("linear", 2), ("forest", horizon))
    ]
    return odd_tables.write(
        directory,
        datasets=[
            (market, market, "electricity", "SA", "SA", None, 0, [])
            for market in markets
        ],
        market_readings=2 * readings,
        forecast_log=2 * forecasts,
    )


def max_partition_rows(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def time_or_run_shuffle_task_counts(df, capsys) -> list[int]:
    """Execute ``df`` and return the sorted partition counts of shuffles keyed on time or run ID.

    Asserts that each shuffle has an explicit partition count, so AQE cannot coalesce it.
    """
    df.collect()
    df.explain()
    plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    shuffles = re.findall(
        r"Exchange hashp.*(?:ts|_bucket|run_id)#.* (\d+)\), (\w+)", plan
    )
    assert {origin for _, origin in shuffles} == {"REPARTITION_BY_NUM"}
    return sorted(int(count) for count, _ in shuffles)


@pytest.mark.parametrize(
    "job", [series.regional_prices, series.dataset_prices, accuracy.join_actuals]
)
def test_partitions_do_not_exceed_task_row_limit(session, tmp_path, n_markets, job):
    assert (
        max_partition_rows(job(session, write_markets(tmp_path, n_markets)))
        <= TASK_ROWS
    )


def test_best_model_task_count_scales_with_markets(
    session, tmp_path, n_markets, capsys
):
    best_models = accuracy.best_model(session, write_markets(tmp_path, n_markets))
    assert time_or_run_shuffle_task_counts(best_models, capsys) == [n_markets] * 3
    expected = ("SA", 2, "linear", 4.0, "forest", pytest.approx(4900 / 24))
    assert rows(best_models) == [(market, *expected) for market in range(n_markets)]


def test_horizon_summary_task_count_scales_with_forecast_log(
    session, tmp_path, n_markets, capsys
):
    summary = accuracy.horizon_summary(
        session, write_markets(tmp_path, n_markets, n_runs=3)
    )
    assert (
        time_or_run_shuffle_task_counts(summary, capsys)
        == [n_markets] + [3 * n_markets] * 3
    )
    expected = [("forest", 24, pytest.approx(4900 / 24), 24), ("linear", 24, 4.0, 1)]
    actual = rows(
        summary, "market_id", "model_name", "n_horizons", "mean_mse", "worst_horizon"
    )
    assert actual == [
        (market, *model) for market in range(n_markets) for model in expected
    ]


def test_metrics_deduplicate_forecasts_per_run_without_sort(
    session, tmp_path, n_markets, capsys
):
    metrics = accuracy.metrics_by_target(
        session, write_markets(tmp_path, n_markets, n_runs=2)
    )
    assert (
        time_or_run_shuffle_task_counts(metrics, capsys)
        == [n_markets] + [2 * n_markets] * 3
    )
    metrics.explain()
    assert not re.search("Sort|RoundRobin", capsys.readouterr().out)
    assert rows(metrics, "market_id", "model_name", "horizon", "n_pairs", "mae") == [
        (market, model, horizon, 2, horizon if model == "forest" else 2)
        for market in range(n_markets)
        for model in ("forest", "linear")
        for horizon in HORIZONS
    ]


def test_scan_partitions_scale_with_forecast_log(
    session, tmp_path, n_markets, monkeypatch
):
    monkeypatch.setattr(tables, "SCAN_ROWS", TASK_ROWS)
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    input_dir = write_markets(tmp_path, n_markets, n_runs=2)
    assert accuracy.metrics_by_target(
        session, input_dir
    ).count() == n_markets * 2 * len(HORIZONS)
    forecasts = tables.read_table(session, input_dir, "forecast_log")
    assert forecasts.rdd.getNumPartitions() >= 2 * n_markets


def test_min_partitions_is_unchanged_for_small_tables_or_explicit_config(
    session, tmp_path, n_markets, monkeypatch
):
    input_dir = write_markets(tmp_path, n_markets)
    accuracy.metrics_by_target(session, input_dir)
    assert session.conf.get(MIN_PARTITIONS_CONF, None) is None
    monkeypatch.setattr(tables, "SCAN_ROWS", TASK_ROWS)
    session.conf.set(MIN_PARTITIONS_CONF, "3")
    accuracy.metrics_by_target(session, input_dir)
    assert session.conf.get(MIN_PARTITIONS_CONF) == "3"


@pytest.mark.parametrize(
    "job",
    [
        series.dataset_prices,
        series.regional_prices,
        accuracy.read_forecasts,
        accuracy.join_actuals,
        accuracy.metrics_by_target,
        accuracy.selection_replay,
        accuracy.skill_against_feed,
    ],
)
def test_repartitioning_preserves_results_on_dirty_data(
    spark, data_dir, monkeypatch, job
):
    baseline = job(spark, data_dir)
    monkeypatch.setattr(tables, "TASK_ROWS", 1000)
    for name in ("market_readings", "forecast_log"):
        assert tables.estimate_partition_count(spark, data_dir, name)
    assert_tables_equal(job(spark, data_dir), baseline)
