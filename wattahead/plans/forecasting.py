"""Backtest and forecast with one model per market, region and horizon.

Each job accepts the keyword arguments of ``Run`` and writes its models, forecast and test
errors to the run directory. Models are full size unless overridden by ``sizes``.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattahead.domain import (
    FOREST_FEATURE_COUNT,
    LINEAR_FEATURE_COUNT,
    MODEL_NAMES,
    NETWORK_INPUTS,
)
from wattahead.functions import metrics
from wattahead.models.forests import backtest_forests, fit_forests
from wattahead.models.linear import fit_linear, linear_prediction
from wattahead.models.networks import backtest_networks, fit_networks
from wattahead.models.sizes import FULL, ModelSizes
from wattahead.models.training import Network
from wattahead.operators.correlation import feature_lists, top_correlated
from wattahead.operators.features import MARKET_KEY
from wattahead.operators.splits import RollingOrigin
from wattahead.operators.timeline import Timeline
from wattahead.plans.features import feature_table
from wattahead.plans.runs import Run
from wattahead.session import materialize, run_concurrently

MODEL_KEY = ("market_id", "region", "horizon")
_BAND_COLUMNS = ("lower_bound", "upper_bound", "label_min", "label_max")


class ForecastResult(NamedTuple):
    """A model family's detailed output, plus a per-model summary of forecast and test error."""

    detail: DataFrame
    summary: DataFrame


def linear_forecast(spark: SparkSession, data_dir: str, **run) -> DataFrame:
    """Fit least-squares models on the 19 most correlated features.

    Return the forecasts, selected features and test errors.
    """
    return run_linear(Run(spark, data_dir, **run)).detail


def linear_forecast_same_time(spark: SparkSession, data_dir: str, **run) -> DataFrame:
    """Run the linear forecast on all period types, selecting features by same-hour correlation."""
    return linear_forecast(spark, data_dir, period_type=None, same_time=True, **run)


def forest_forecast(
    spark: SparkSession, data_dir: str, sizes: ModelSizes = FULL, **run
) -> DataFrame:
    """Backtest and forecast with random forests on the 21 most correlated features."""
    return run_forests(Run(spark, data_dir, **run), sizes).detail


def forest_band_coverage(
    spark: SparkSession,
    data_dir: str,
    sizes: ModelSizes = FULL,
    percent: float = 95,
    **run,
) -> DataFrame:
    """Return each forest's forecast with a tree-based prediction interval and its test coverage."""
    current_run = Run(spark, data_dir, **run)
    backtest_df = backtest_forests(
        current_run.timeline,
        sizes.forest,
        load_or_fit_forests(current_run, sizes),
        percent,
    )
    label = F.col("label")
    lower = F.col("lower_bound")
    upper = F.col("upper_bound")
    forecast = F.struct("ts", "target_ts", "prediction", *_BAND_COLUMNS, "n_trees")
    bands = backtest_df.groupBy(*MODEL_KEY).agg(
        F.max(F.when(label.isNull(), forecast)).alias("last"),
        F.count(label).alias("n_test"),
        F.count_if(label.between(lower, upper)).alias("n_covered"),
        F.avg(F.when(label.isNotNull(), upper - lower)).alias("mean_width"),
    )
    bands = bands.selectExpr(
        *MODEL_KEY,
        *("last.ts AS origin_ts", "last.target_ts AS forecast_ts", "last.prediction"),
        *[f"last.{name}" for name in _BAND_COLUMNS],
        *("n_test", "n_covered", "mean_width", "last.n_trees"),
    )
    return current_run.save(
        bands, f"{current_run.folder('forest', sizes.forest)}/bands-{percent}"
    )


def dense_forecast(
    spark: SparkSession, data_dir: str, sizes: ModelSizes = FULL, **settings
) -> DataFrame:
    """Forecast using fully connected networks with a shared trunk and one head per region."""
    return network_forecast(spark, data_dir, "dense", sizes, **settings)


def conv_forecast(
    spark: SparkSession, data_dir: str, sizes: ModelSizes = FULL, **settings
) -> DataFrame:
    """Forecast using causal convolutional networks with one head per region."""
    return network_forecast(spark, data_dir, "conv", sizes, **settings)


def conv_single_forecast(
    spark: SparkSession, data_dir: str, sizes: ModelSizes = FULL, **settings
) -> DataFrame:
    """Forecast only the model selection region, using deeper causal convolutional networks."""
    return network_forecast(spark, data_dir, "conv_single", sizes, **settings)


def gru_forecast(
    spark: SparkSession, data_dir: str, sizes: ModelSizes = FULL, **settings
) -> DataFrame:
    """Forecast only the model selection region, using gated recurrent (GRU) networks."""
    return network_forecast(spark, data_dir, "gru", sizes, **settings)


def network_forecast(
    spark: SparkSession,
    data_dir: str,
    name: str,
    sizes: ModelSizes = FULL,
    warm_start: bool = False,
    **run,
) -> DataFrame:
    """Return test predictions and forecasts for the architecture ``sizes.networks[name]``."""
    return run_networks(Run(spark, data_dir, **run), name, sizes, warm_start).detail


def rolling_origin_validation(
    spark: SparkSession, data_dir: str, scheme: RollingOrigin = RollingOrigin()
) -> DataFrame:
    """Cross-validate the linear forecaster, repeating feature selection in each fold."""
    timeline = Timeline.of(feature_table(spark, data_dir)).materialized()
    selected_features = feature_lists(
        top_correlated(timeline, LINEAR_FEATURE_COUNT, scheme.folds), MARKET_KEY
    )
    fold_results = fit_linear(timeline, selected_features, scheme.folds).filter(
        F.col("n_test") > 0
    )
    return fold_results.select(
        *MODEL_KEY, "fold", "n_train", "n_test", "test_mse", "baseline_mse"
    )


def network_preset_comparison(
    spark: SparkSession, data_dir: str, sizes: ModelSizes = FULL, **run
) -> DataFrame:
    """Backtest all network presets, in use or not, in every market; rank per region and horizon.

    ``skill`` is the fractional reduction in MSE relative to predicting the mean training price.
    """
    current_run = Run(spark, data_dir, **run)

    def backtest(name: str) -> DataFrame:
        return _run_network_backtest(current_run, name, sizes, False).withColumn(
            "design", F.lit(name)
        )

    backtest_dfs = run_concurrently(spark, backtest, list(sizes.networks))
    error = F.col("prediction") - F.col("label")
    rank_window = Window.partitionBy("region", "horizon")
    return (
        reduce(DataFrame.union, backtest_dfs)
        .filter(F.col("label").isNotNull())
        .withColumn("in_use", F.col("design").isin(*MODEL_NAMES))
        .groupBy("design", "in_use", "region", "horizon", "epochs", "n_weights")
        .agg(
            F.count("*").alias("n_test"),
            metrics.mse(error).alias("test_mse"),
            metrics.mae(error).alias("test_mae"),
            metrics.mse(F.col("baseline") - F.col("label")).alias("baseline_mse"),
        )
        .withColumn("skill", 1 - F.try_divide("test_mse", "baseline_mse"))
        .withColumn(
            "design_rank",
            F.row_number().over(rank_window.orderBy("test_mse", "design")),
        )
    )


def load_or_fit_linear_models(run: Run) -> DataFrame:
    """Load the run's linear models, fitting and saving them first if needed."""
    models = fit_linear(run.timeline, _select_features(run, LINEAR_FEATURE_COUNT))
    return run.save(models, f"{run.folder('linear')}/models")


def load_or_fit_forests(run: Run, sizes: ModelSizes) -> DataFrame:
    """Fit and save the run's incomplete forests, and return the tree groups of all its forests."""
    folder = run.folder("forest", sizes.forest)
    batch_size = sizes.horizons_per_batch
    selected_features = run.save(
        _select_features(run, FOREST_FEATURE_COUNT), f"{folder}/features"
    )
    path = f"{folder}/models"
    return fit_forests(
        run.timeline, selected_features, sizes.forest, path, batch_size, sizes.bundles
    )


def load_or_fit_networks(
    run: Run, name: str, sizes: ModelSizes, warm_start: bool = False
) -> DataFrame:
    """Return the run's networks for one architecture, training and saving any incomplete ones."""
    architecture = sizes.networks[name]
    batch_size = sizes.horizons_per_batch
    timeline = run.timeline.select(NETWORK_INPUTS, architecture.regions)
    path = f"{run.folder(name, architecture, warm_start)}/models"
    return fit_networks(
        timeline, architecture, path, batch_size, warm_start, sizes.bundles
    )


def forecast_linear(timeline: Timeline, models: DataFrame) -> DataFrame:
    """Apply linear models to the latest row of each series.

    A model with no training samples yields a row with a null prediction.
    """
    join_keys = [*timeline.keys, "region", "horizon"]
    return (
        _forecast_origins(timeline)
        .join(models, join_keys, "left")
        .withColumn("prediction", linear_prediction(timeline.feature_names))
        .select(
            *join_keys,
            "origin_ts",
            "forecast_ts",
            F.zeroifnull("n_train").alias("n_train"),
            F.zeroifnull("n_test").alias("n_test"),
            F.array_join("feature_names", ",").alias("features"),
            "prediction",
            "test_mse",
        )
    )


def run_linear(run: Run) -> ForecastResult:
    """Fit, save and apply the run's linear models."""
    forecasts = materialize(
        forecast_linear(run.timeline, load_or_fit_linear_models(run))
    )
    return ForecastResult(forecasts, _save_report(run, run.folder("linear"), forecasts))


def run_forests(run: Run, sizes: ModelSizes) -> ForecastResult:
    """Fit, save and apply the run's random forests."""
    backtest_df = backtest_forests(
        run.timeline, sizes.forest, load_or_fit_forests(run, sizes)
    )
    return _build_forecast_result(
        run,
        run.folder("forest", sizes.forest),
        run.timeline,
        backtest_df.drop(*_BAND_COLUMNS),
    )


def run_networks(
    run: Run, name: str, sizes: ModelSizes, warm_start: bool = False
) -> ForecastResult:
    """Train, save and apply the run's networks for one architecture."""
    architecture = sizes.networks[name]
    backtest_df = _run_network_backtest(run, name, sizes, warm_start)
    timeline = run.timeline.select(NETWORK_INPUTS, architecture.regions)
    return _build_forecast_result(
        run, run.folder(name, architecture, warm_start), timeline, backtest_df
    )


def _run_network_backtest(
    run: Run, name: str, sizes: ModelSizes, warm_start: bool
) -> DataFrame:
    architecture = sizes.networks[name]
    networks = load_or_fit_networks(run, name, sizes, warm_start)
    timeline = run.timeline.select(NETWORK_INPUTS, architecture.regions)
    n_weights = Network(architecture, len(NETWORK_INPUTS)).weights.size
    return backtest_networks(timeline, architecture, networks).withColumns(
        {
            "epochs": F.lit(architecture.epochs),
            "n_weights": F.lit(n_weights).cast("long"),
        }
    )


def _select_features(run: Run, count: int) -> DataFrame:
    return feature_lists(
        top_correlated(run.timeline, count, same_time=run.same_time), MARKET_KEY
    )


def _forecast_origins(timeline: Timeline) -> DataFrame:
    """Return one row per series, region and horizon, even if its model cannot be fitted."""
    return (
        timeline.origins()
        .withColumn("region", F.explode(F.lit(list(timeline.regions))))
        .withColumnsRenamed({"ts": "origin_ts", "label_ts": "forecast_ts"})
        .drop("split_name", "label")
    )


def _build_forecast_result(
    run: Run, folder: str, timeline: Timeline, backtest_df: DataFrame
) -> ForecastResult:
    predictions = run.save(backtest_df, f"{folder}/predictions")
    prediction = F.col("prediction")
    label = F.col("label")
    per_model = predictions.groupBy(*MODEL_KEY).agg(
        F.count(label).alias("n_test"),
        F.max(F.when(label.isNull(), prediction)).alias("prediction"),
        metrics.mse(prediction - label).alias("test_mse"),
    )
    summary = (
        _forecast_origins(timeline)
        .join(per_model, list(MODEL_KEY), "left")
        .fillna(0, ["n_test"])
    )
    return ForecastResult(predictions, _save_report(run, folder, summary))


def _save_report(run: Run, folder: str, summary: DataFrame) -> DataFrame:
    columns = [
        *MODEL_KEY,
        "origin_ts",
        "forecast_ts",
        "n_test",
        "prediction",
        "test_mse",
    ]
    saved_df = run.save(summary.select(*columns), f"{folder}/forecast")
    run.save(saved_df.select(*MODEL_KEY, "n_test", "test_mse"), f"{folder}/errors")
    return saved_df
