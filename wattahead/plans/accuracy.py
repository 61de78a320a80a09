"""Accuracy metrics and model selection for logged forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattahead.domain import (
    ACTUAL,
    MODEL_SELECTION_REGION,
    FORECAST,
    MARKET_SIGNALS,
    OUTLOOK_SIGNALS,
)
from wattahead.functions import metrics
from wattahead.operators import evaluation, selection
from wattahead.operators.clean import filter_period_type, separate_periods, to_long
from wattahead.operators.evaluation import MODEL_SERIES
from wattahead.operators.features import MARKET_KEY, MARKET_REGION_KEY
from wattahead.operators.resample import resample_mean
from wattahead.plans.series import DATASET_KEY, regional_prices
from wattahead.sources.tables import estimate_partition_count, read_feed, read_table


def join_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each logged prediction to the actual price."""
    return _load_forecast_pairs(spark, data_dir).select(
        *("run_id", "model_name", "region", "horizon", "market_id"),
        *("forecast_ts", "prediction", "actual", "error"),
    )


def metrics_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MSE, RMSE, MAE and MAPE for each market, model, region and horizon in the log."""
    pairs = _load_forecast_pairs(spark, data_dir, keep_unpaired=True)
    return evaluation.error_metrics(pairs, [*MODEL_SERIES, "horizon"])


def horizon_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's mean MSE across horizons, its square root, and the worst horizon."""
    return evaluation.horizon_summary(metrics_by_target(spark, data_dir), MODEL_SERIES)


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best model and the runner-up for each market and region."""
    scores = horizon_summary(spark, data_dir).withColumnRenamed("mean_mse", "score")
    return selection.best_models(scores, MARKET_REGION_KEY)


def selection_replay(
    spark: SparkSession, data_dir: str, deciding_region: str = MODEL_SELECTION_REGION
) -> DataFrame:
    """Replay model selection for each past run and flag changes in the selected model."""
    runs = (
        read_table(spark, data_dir, "forecast_log")
        .select(*MARKET_KEY, "run_at")
        .distinct()
    )
    pairs = _load_forecast_pairs(spark, data_dir).filter(
        F.col("region") == deciding_region
    )
    return selection.replay_selection(runs, pairs)


def skill_against_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each model against the market operator's price forecast over the same hours."""
    readings = filter_period_type(
        read_feed(spark, data_dir, "market_readings"), ACTUAL, FORECAST
    )
    partitions = estimate_partition_count(spark, data_dir, "market_readings")
    readings_by_period = separate_periods(readings)
    signals = ["price", "price_forecast"]
    prices = resample_mean(
        readings_by_period, MARKET_REGION_KEY, signals, partitions=partitions
    )
    pairs = _join_log_to_actuals(spark, data_dir, prices, partitions)
    return evaluation.skill_against(pairs, "price_forecast", MODEL_SERIES)


def spike_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's errors by price regime (spike, negative, normal) across all markets."""
    return evaluation.errors_by_regime(
        _load_forecast_pairs(spark, data_dir), ["model_name", "region"]
    )


def trend_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the directional accuracy of forecasts, regardless of error magnitude."""
    return evaluation.trend_accuracy(
        _load_forecast_pairs(spark, data_dir), MODEL_SERIES
    )


def approx_error_bands(
    spark: SparkSession, data_dir: str, percent: float = 95
) -> DataFrame:
    """Estimate historical error bands per model, region and horizon across all markets."""
    group_keys = ["model_name", "region", "horizon"]
    return evaluation.error_bands(
        _load_forecast_pairs(spark, data_dir), group_keys, percent
    )


def feed_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for the feed's own forecasts against its actuals, by hour of day."""
    readings = filter_period_type(
        read_table(spark, data_dir, "market_readings"), ACTUAL, FORECAST
    )
    hourly = resample_mean(
        separate_periods(readings), DATASET_KEY, MARKET_SIGNALS + OUTLOOK_SIGNALS
    )
    error_exprs = {
        s: F.col(forecast_col) - F.col(s)
        for s, forecast_col in zip(MARKET_SIGNALS, OUTLOOK_SIGNALS)
    }
    error = F.col("reading")
    return (
        to_long(hourly.withColumns(error_exprs), DATASET_KEY, MARKET_SIGNALS)
        .filter(error.isNotNull())
        .groupBy(*DATASET_KEY, "signal_name", F.hour("ts").alias("hour"))
        .agg(
            F.count("*").alias("n_hours"),
            F.avg(error).alias("bias"),
            metrics.mae(error).alias("mae"),
            metrics.rmse(error).alias("rmse"),
        )
    )


def read_forecasts(
    spark: SparkSession, data_dir: str, partitions: int | None = None
) -> DataFrame:
    """Read the deduplicated forecast log, with the target hour of each prediction.

    Deduplication runs in ``partitions`` tasks, estimated by default from the log's row count.
    """
    if partitions is None:
        partitions = estimate_partition_count(spark, data_dir, "forecast_log")
    return evaluation.logged_forecasts(
        read_table(spark, data_dir, "forecast_log"), partitions
    )


def _load_forecast_pairs(
    spark: SparkSession, data_dir: str, keep_unpaired: bool = False
) -> DataFrame:
    partitions = estimate_partition_count(spark, data_dir, "market_readings")
    prices = regional_prices(spark, data_dir, partitions)
    return _join_log_to_actuals(spark, data_dir, prices, partitions, keep_unpaired)


def _join_log_to_actuals(
    spark: SparkSession,
    data_dir: str,
    prices: DataFrame,
    price_partitions: int,
    keep_unpaired: bool = False,
) -> DataFrame:
    log_partitions = estimate_partition_count(spark, data_dir, "forecast_log")
    forecasts = read_forecasts(spark, data_dir, log_partitions)
    # Reuse the price aggregation's partitioning to avoid a shuffle, unless the log needs more tasks.
    partitions = max(price_partitions, log_partitions)
    return evaluation.join_actuals(forecasts, prices, keep_unpaired, partitions)
