"""Full-batch gradient descent for a linear model pooled over all series.

The squared-error gradient depends on the training pairs only through their triangular factor, so
a single distributed pass is enough for all epochs.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattahead.functions.metrics import EPSILON
from wattahead.models.designs import StepDecay
from wattahead.models.linear import all_features, pair_factors, stacked_factor
from wattahead.operators.timeline import Timeline

_MODEL_SCHEMA = """
    input_mean array<double>, input_std array<double>, intercept double, weights array<double>,
    history array<struct<
        epoch: int, learning_rate: double, train_mse: double, validation_mse: double>>"""


def fit_gradient_descent(
    timeline: Timeline,
    epochs: int = 45,
    learning_rate: float = 0.1,
    decay: StepDecay = StepDecay(),
) -> DataFrame:
    """Fit one model per region and horizon on standardised inputs, recording per-epoch losses."""
    rates = [decay.rate(learning_rate, epoch) for epoch in range(epochs)]
    n_features = len(timeline.feature_names)

    @F.pandas_udf(_MODEL_SCHEMA)
    def fit_models(train: pd.Series, validation: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            _run_gradient_descent(
                stacked_factor(a, n_features), stacked_factor(b, n_features), rates
            )
            for a, b in zip(train, validation)
        )

    return (
        pair_factors(
            timeline, all_features(timeline), timeline.split.tuning, pooled=True
        )
        .where(F.col("n_train") > 0)
        .withColumn("model", fit_models("train", "test"))
        .select("region", "horizon", "feature_names", "model.*")
    )


def _run_gradient_descent(
    train: np.ndarray, validation: np.ndarray, rates: list[float]
) -> dict:
    # A factor's top-left entry is sqrt(sample count), so dividing by it turns sums into means.
    mean = train[0, 1:-1] / train[0, 0]
    std = np.linalg.norm(train[1:, 1:-1] / train[0, 0], axis=0)
    scale = np.where(std < EPSILON, np.inf, std)

    def standardise(factor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ones, inputs, prices = np.split(factor / factor[:1, :1], [1, -1], axis=1)
        return np.hstack([ones, (inputs - ones * mean) / scale]), prices[:, 0]

    (x, y), (x_val, y_val) = standardise(train), standardise(validation)
    weights, history = np.zeros(x.shape[1]), []
    for epoch, rate in enumerate(rates):
        weights -= rate * x.T @ (x @ weights - y)
        history.append(
            {
                "epoch": epoch,
                "learning_rate": rate,
                "train_mse": np.sum((x @ weights - y) ** 2),
                "validation_mse": (
                    np.sum((x_val @ weights - y_val) ** 2) if len(y_val) else None
                ),
            }
        )
    return {
        "input_mean": mean,
        "input_std": std,
        "intercept": weights[0],
        "weights": weights[1:],
        "history": history,
    }
