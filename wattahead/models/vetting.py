"""Validate that saved models can be used for inference, based only on their parameters."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattahead.domain import FEATURES
from wattahead.functions.arrays import has_nulls, length, indices_in
from wattahead.functions.numbers import is_finite

FEEDFORWARD_MODELS = ("dense", "conv", "conv_single")


def validate_models(
    models_df: DataFrame,
    model_names: Sequence[str],
    feature_names: Sequence[str] = FEATURES,
) -> DataFrame:
    """Add ``positions`` (each input's feature index) and a skip ``reason`` (null if valid).

    Models that are not listed in ``model_names`` are skipped as unknown.
    """
    validators = {
        "linear": _linear_skip_reason,
        "forest": _forest_skip_reason,
        "gru": _gru_skip_reason,
    }
    validators |= dict.fromkeys(FEEDFORWARD_MODELS, _feedforward_skip_reason)
    name = F.col("model_name")
    reason = F.when(~name.isin(*model_names), "unknown_model")
    reason = reason.when(has_nulls(F.col("positions")), "unknown_feature")
    for validator in dict.fromkeys(validators[model] for model in model_names):
        reason = reason.when(
            name.isin(*[m for m in validators if validators[m] is validator]),
            validator(),
        )
    positions = indices_in(F.col("feature_names"), feature_names)
    return models_df.withColumn("positions", positions).withColumn("reason", reason)


def _linear_skip_reason() -> Column:
    coefficients = F.col("coefficients")
    return F.when(
        ~is_finite(F.col("intercept")) | ~_all_finite(coefficients), "bad_number"
    ).when(length(coefficients) != length(F.col("feature_names")), "shape_mismatch")


def _forest_skip_reason() -> Column:
    return F.when(length(F.col("trees")) == 0, "no_trees")


def _feedforward_skip_reason() -> Column:
    def make_shape(positions: Column, channels: Column) -> Column:
        return F.struct(positions.alias("positions"), channels.alias("channels"))

    def infer_output_shape(input_shape: Column, layer: Column) -> Column:
        """Return a layer's output shape, or null if it or an earlier layer is incompatible."""
        positions = input_shape["positions"]
        channels = input_shape["channels"]
        kind, weights = layer["kind"], layer["weights"]
        has_valid_kernels = F.forall(
            weights,
            lambda kernel: (length(kernel) > 0)
            & (F.try_mod(length(kernel), channels) == 0),
        )
        return (
            F.when(
                (kind == "pool") & (positions > 1),
                make_shape(F.shiftright(positions, 1), channels),
            )
            .when(
                (kind == "conv") & has_valid_kernels,
                make_shape(positions, length(weights)),
            )
            .when(
                (kind == "dense") & _has_fan_in(layer, positions * channels),
                make_shape(F.lit(1), length(weights)),
            )
        )

    output_shape = F.aggregate(
        "layers",
        make_shape(length(F.col("feature_names")), F.lit(1)),
        infer_output_shape,
    )
    has_known_layers = F.forall(
        "layers", lambda layer: layer["kind"].isin("dense", "conv", "pool")
    )
    return _network_skip_reason(
        has_known_layers, output_shape == make_shape(F.lit(1), F.lit(1))
    )


def _gru_skip_reason() -> Column:
    gru_layer = F.get("layers", 0)
    output_layer = F.get("layers", 1)
    n_units = length(gru_layer["weights"]) / 3
    has_valid_fan_in = _has_fan_in(gru_layer, n_units + 1) & _has_fan_in(
        output_layer, n_units
    )
    has_known_layers = F.col("layers.kind") == F.lit(["gru", "dense"])
    return _network_skip_reason(
        has_known_layers, has_valid_fan_in & (length(output_layer["weights"]) == 1)
    )


def _network_skip_reason(has_known_layers: Column, has_valid_shapes: Column) -> Column:
    trainable_layers = F.filter("layers", lambda layer: layer["kind"] != "pool")
    has_finite_params = F.forall(
        trainable_layers,
        lambda layer: is_finite(layer["slope"])
        & _all_finite(layer["bias"])
        & _all_finite(F.flatten(layer["weights"])),
    )
    has_bias_per_unit = F.forall(
        trainable_layers,
        lambda layer: F.nullifzero(length(layer["weights"])) == length(layer["bias"]),
    )
    return (
        F.when(length(F.col("layers")) == 0, "no_layers")
        .when(_is_false_or_null(has_known_layers), "unknown_layer")
        .when(_is_false_or_null(has_finite_params), "bad_number")
        .when(_is_false_or_null(has_bias_per_unit & has_valid_shapes), "shape_mismatch")
    )


def _has_fan_in(layer: Column, fan_in: Column) -> Column:
    return F.forall(layer["weights"], lambda unit: length(unit) == fan_in)


def _all_finite(values: Column) -> Column:
    return F.coalesce(F.forall(values, is_finite), F.lit(False))


def _is_false_or_null(condition: Column) -> Column:
    return ~condition.eqNullSafe(True)
