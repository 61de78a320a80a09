"""Data quality profiles of the raw feeds, for review before modelling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattahead.domain import LATE_AFTER, RESPONSE_ROW_CAP
from wattahead.functions.names import column
from wattahead.operators.clean import coerce_numeric


def is_late(received_at: Column) -> Column:
    """Return whether a reading arrived more than ``LATE_AFTER`` after its ``ts``."""
    return received_at > F.col("ts") + F.lit(LATE_AFTER)


def profile_signals(
    readings_df: DataFrame, keys: Sequence[str], signals: Sequence[str]
) -> DataFrame:
    """Profile missing values, duplicate timestamps, late arrivals and stuck sensors per signal."""
    # Pre-aggregate by timestamp to count distinct timestamps without building a set per series.
    per_timestamp_df = (
        coerce_numeric(readings_df, signals)
        .groupBy(*keys, "ts")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_late(F.col("received_at"))).alias("n_late"),
            *[F.count(column(s)).alias(f"known_{i}") for i, s in enumerate(signals)],
            *[F.min(column(s)).alias(f"min_{i}") for i, s in enumerate(signals)],
            *[F.max(column(s)).alias(f"max_{i}") for i, s in enumerate(signals)],
        )
    )
    signal_stats = [
        F.struct(
            F.lit(signal).alias("signal_name"),
            F.sum(f"known_{i}").alias("n_known"),
            F.min(f"min_{i}").alias("min_value"),
            F.max(f"max_{i}").alias("max_value"),
        )
        for i, signal in enumerate(signals)
    ]
    per_series_df = per_timestamp_df.groupBy(*keys).agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_timestamps"),
        F.sum("n_late").alias("n_late"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.array(*signal_stats).alias("signals"),
    )
    return per_series_df.select("*", F.inline("signals")).select(
        *keys,
        *("signal_name", "n_rows", "n_timestamps", "n_late", "first_ts", "last_ts"),
        (F.col("n_rows") - F.col("n_known")).alias("n_missing"),
        "min_value",
        "max_value",
        ((F.col("n_known") >= 2) & (F.col("min_value") == F.col("max_value"))).alias(
            "is_stuck"
        ),
    )


def plan_requests(
    readings_df: DataFrame,
    keys: Sequence[str],
    row_cap: int = RESPONSE_ROW_CAP,
    relative_error: float = 0.0125,
) -> DataFrame:
    """Estimate distinct timestamps per series and the requests needed to stay under ``row_cap``."""
    approx_count = F.greatest(F.approx_count_distinct("ts", relative_error), F.lit(1))
    return (
        readings_df.groupBy(*keys)
        .agg(
            F.count("*").alias("n_rows"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            approx_count.alias("timestamps_estimate"),
        )
        .withColumn("n_requests", F.ceil(F.col("timestamps_estimate") / (row_cap - 1)))
    )
