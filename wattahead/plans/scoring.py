"""Jobs that store saved models and run batch inference without retraining.

Scoring jobs write any skipped models, with the reason, to ``<out_dir>/skipped``.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattahead.domain import MODEL_NAMES
from wattahead.functions.arrays import length
from wattahead.models.saved import apply_linear, apply_nonlinear, needs_bundles
from wattahead.models.vetting import FEEDFORWARD_MODELS, validate_models
from wattahead.operators.features import MARKET_KEY, assemble_feature_vectors
from wattahead.operators.windows import latest_row
from wattahead.plans.features import feature_table
from wattahead.plans.runs import get_latest_arrival_time, run_folder
from wattahead.session import materialize, output_dir
from wattahead.sources.batches import save_version
from wattahead.sources.model_store import MODEL_SLOT, ModelStore, current_models
from wattahead.sources.tables import read_table

_SCORED_COLUMNS = ("model_id", "ts", "market_id", "region", "forecast_ts", "prediction")


def model_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all saved models to a versioned store, then reload and summarize the current ones."""
    store = ModelStore(spark, output_dir(spark, out_dir))
    store.save(read_table(spark, data_dir, "saved_models"))
    version_counts = (
        store.versions.read().groupBy(*MODEL_SLOT).agg(F.count("*").alias("n_versions"))
    )
    size_cols = {
        f"n_{name}": length(F.col(name)) for name in ("coefficients", "trees", "layers")
    }
    features = F.array_join("feature_names", ",")
    summary = store.current().withColumns({"features": features, **size_cols})
    detail_cols = ["features", "intercept", *size_cols]
    return (
        summary.select(*MODEL_SLOT, "model_id", "saved_at", *detail_cols)
        .join(version_counts, list(MODEL_SLOT))
        .select(*MODEL_SLOT, "model_id", "saved_at", "n_versions", *detail_cols)
    )


def score_saved_linear(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply every saved linear model to its market's full history."""
    models, features = _load_scoring_inputs(spark, data_dir, out_dir, ["linear"])
    return apply_linear(models, features, needs_bundles(models)).select(
        *_SCORED_COLUMNS
    )


def forest_intervals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, percent: float = 95
) -> DataFrame:
    """Apply every saved random forest to its market's full history.

    Interval bounds are derived from the spread of the per-tree predictions.
    """
    scored = apply_nonlinear(
        *_load_scoring_inputs(spark, data_dir, out_dir, ["forest"]), percent
    )
    return scored.select(*_SCORED_COLUMNS, "lower_bound", "upper_bound")


def score_saved_networks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply every saved dense and convolutional network to its market's full history."""
    return apply_nonlinear(
        *_load_scoring_inputs(spark, data_dir, out_dir, FEEDFORWARD_MODELS)
    ).select(*_SCORED_COLUMNS)


def score_saved_gru(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply every saved GRU network to its market's full history."""
    return apply_nonlinear(
        *_load_scoring_inputs(spark, data_dir, out_dir, ["gru"])
    ).select(*_SCORED_COLUMNS)


def forecast_from_saved_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_at: datetime | None = None,
) -> DataFrame:
    """Apply each current model to its market's latest complete hour and save the run's forecasts.

    A model that cannot be applied produces no forecast; there is no fallback to an older version.
    """
    run_at = run_at or get_latest_arrival_time(spark, data_dir)
    base_dir = f"{run_folder(output_dir(spark, out_dir), run_at)}/saved_models"
    models = current_models(read_table(spark, data_dir, "saved_models"))
    validated = materialize(validate_models(models, MODEL_NAMES))
    valid_models = validated.filter(F.col("reason").isNull())
    is_linear = F.col("model_name") == "linear"
    latest_features = materialize(
        latest_row(assemble_feature_vectors(feature_table(spark, data_dir)), MARKET_KEY)
    )
    scored = apply_linear(valid_models.filter(is_linear), latest_features).unionByName(
        apply_nonlinear(valid_models.filter(~is_linear), latest_features),
        allowMissingColumns=True,
    )
    forecasts = save_version(
        scored.filter(F.col("prediction").isNotNull()).selectExpr(
            *MODEL_SLOT, "model_id", "ts AS origin_ts", "forecast_ts", "prediction"
        ),
        f"{base_dir}/forecast",
    )
    skipped_models = validated.join(forecasts, "model_id", "left_anti").fillna(
        "broken_node", ["reason"]
    )
    _save_skipped_models(skipped_models, base_dir)
    return forecasts


def _load_scoring_inputs(
    spark: SparkSession, data_dir: str, out_dir: str | None, model_names: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return valid models of the given types and the features to score, recording skipped models."""
    models = read_table(spark, data_dir, "saved_models")
    selected = models.filter(F.col("model_name").isin(*model_names))
    validated = materialize(validate_models(selected, model_names))
    _save_skipped_models(
        validated.filter(F.col("reason").isNotNull()), output_dir(spark, out_dir)
    )
    return validated.filter(F.col("reason").isNull()), assemble_feature_vectors(
        feature_table(spark, data_dir)
    )


def _save_skipped_models(models: DataFrame, base_dir: str) -> None:
    save_version(
        models.select("model_id", *MODEL_SLOT, "reason"), f"{base_dir}/skipped"
    )
