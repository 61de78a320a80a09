"""Quantiles of groups that are too large to fit in one task's memory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattahead.operators.joins import skew_join_summary

# The relative rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def sketch_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Return the percentile ``estimate`` and exact count ``n_values`` per group and ``percent``."""
    fractions = [percent / 100 for percent in percents]
    percentiles_df = df.groupBy(*keys).agg(
        F.count(value_col).alias("n_values"),
        F.lit(list(percents)).alias("percent"),
        F.percentile_approx(value_col, fractions, SKETCH_ACCURACY).alias("estimate"),
    )
    return percentiles_df.select(
        *keys, "n_values", F.inline(F.arrays_zip("percent", "estimate"))
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, accuracy: int = SKETCH_ACCURACY
) -> DataFrame:
    """Compute each group's exact ``median`` in two passes over ``df``.

    Spark's built-in median collects a whole group in one task's memory. Here, approximate
    percentiles bound the median, values outside the bounds are clamped and reduced to two counts
    before the shuffle, and only the few distinct values within the bounds are sorted.
    """
    margin = 3 / accuracy
    non_null_df = df.select(*keys, value_col).dropna(subset=[value_col])
    value = F.col(value_col)
    bounds_df = non_null_df.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.percentile_approx(value, [0.5 - margin, 0.5 + margin], accuracy).alias(
            "bracket"
        ),
    )
    # Don't clamp small groups: the margin can be less than one row, and they are cheap to keep.
    clamped = F.when(
        F.col("n") > accuracy,
        F.least(F.greatest(value, F.col("bracket")[0]), F.col("bracket")[1]),
    ).otherwise(value)
    cumulative_count = F.sum("count").over(Window.partitionBy(*keys).orderBy(value))
    lower_median = F.min(F.when(2 * F.col("reached") >= F.col("n"), value))
    upper_median = F.min(F.when(2 * F.col("reached") > F.col("n"), value))
    return (
        skew_join_summary(non_null_df, bounds_df, keys)
        .groupBy(*keys, "n", clamped.alias(value_col))
        .count()
        .withColumn("reached", cumulative_count)
        .groupBy(*keys)
        .agg(((lower_median + upper_median) / 2).alias("median"))
    )
