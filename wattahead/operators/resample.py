"""Resample irregular, possibly duplicated readings to means on a regular time grid."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattahead.functions.names import column, quoted
from wattahead.functions.times import HOUR, bucket_start, timestamp_ntz_lit
from wattahead.operators.clean import coerce_numeric, filter_time_range
from wattahead.operators.windows import series_window
from wattahead.session import materialize

_STEPS_PER_CHUNK = 1024


def average_per_time(
    readings_df: DataFrame, keys: Sequence[str], signals: Sequence[str]
) -> DataFrame:
    """Average each signal's finite values per series and timestamp. ``n_rows`` counts readings."""
    return (
        coerce_numeric(readings_df, signals)
        .groupBy(*keys, "ts")
        .agg(F.count("*").alias("n_rows"), *_means(signals))
    )


def resample_mean(
    readings_df: DataFrame,
    keys: Sequence[str],
    signals: Sequence[str],
    step: timedelta = HOUR,
    by_bucket: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Return the means per series and non-empty time bucket, labelled by the bucket's start.

    Values are averaged per timestamp first, so duplicate timestamps get no extra weight. Both
    aggregations combine map-side and include the time in their grouping key, so neither a
    high-volume series nor a large number of duplicates causes skew.

    With ``by_bucket``, both aggregations share one shuffle by series and bucket. This shuffles far
    less data when duplicates are rare and still distributes a high-volume series, but each bucket
    is processed by a single task. ``partitions`` enables the same shuffle with a fixed number of
    partitions, which Spark never coalesces. A task holds one entry per timestamp, so its memory
    use depends on the number of distinct timestamps in its partition.
    """
    bucket = bucket_start(F.col("ts"), step)
    if by_bucket or partitions:
        bucket_keys = [*keys, "_bucket"]
        narrow_df = readings_df.select(
            *keys, "ts", *map(column, signals), bucket.alias("_bucket")
        )
        shuffled_df = (
            narrow_df.repartition(partitions, *bucket_keys)
            if partitions
            else narrow_df.repartition(*bucket_keys)
        )
        per_timestamp_df = average_per_time(shuffled_df, bucket_keys, signals)
    else:
        per_timestamp_df = average_per_time(readings_df, keys, signals).withColumn(
            "_bucket", bucket
        )
    return per_timestamp_df.groupBy(*keys, F.col("_bucket").alias("ts")).agg(
        *_means(signals), F.sum("n_rows").alias("n_rows")
    )


def resample_as_of(
    readings_df: DataFrame,
    keys: Sequence[str],
    signals: Sequence[str],
    cutoffs_df: DataFrame,
    cutoff_col: str,
) -> DataFrame:
    """Compute point-in-time hourly means, using only the readings received by each cutoff.

    ``cutoffs_df`` contains a subset of ``keys`` and the timestamp column ``cutoff_col``. To avoid
    replicating all raw readings per cutoff, hours that were complete by the cutoff reuse their
    final mean, and only the few partially received hours are re-aggregated.
    """
    cutoff = F.col(cutoff_col)
    join_keys = [key for key in keys if key in cutoffs_df.columns]
    first_received = F.col("first_received_at")
    last_received = F.col("last_received_at")
    arrival_aggs = [
        F.min(first_received).alias("first_received_at"),
        F.max(last_received).alias("last_received_at"),
    ]
    hourly_df = (
        coerce_numeric(readings_df, signals)
        .selectExpr(
            "*", "received_at AS first_received_at", "received_at AS last_received_at"
        )
        .groupBy(*keys, "ts")
        .agg(*_means(signals), *arrival_aggs)
        .withColumn("ts", bucket_start(F.col("ts")))
        .groupBy(*keys, "ts")
        .agg(*_means(signals), *arrival_aggs)
    )
    available_df = (
        materialize(hourly_df)
        .join(cutoffs_df, join_keys)
        .filter(first_received <= cutoff)
    )
    partial_hours_df = available_df.filter(last_received > cutoff).select(
        *keys, cutoff_col, F.col("ts").alias("_hour")
    )
    matched_df = readings_df.withColumn("_hour", bucket_start(F.col("ts"))).join(
        partial_hours_df, [*keys, "_hour"]
    )
    partial_means_df = resample_mean(
        matched_df.filter(F.col("received_at") <= cutoff), [*keys, cutoff_col], signals
    )
    output_cols = [*keys, cutoff_col, "ts", *map(column, signals)]
    return (
        available_df.filter(last_received <= cutoff)
        .select(*output_cols)
        .union(partial_means_df.select(*output_cols))
    )


def non_null_hourly_means(
    readings_df: DataFrame,
    keys: Sequence[str],
    signal: str,
    partitions: int | None = None,
) -> DataFrame:
    """Return one signal's non-null hourly means, computed in ``partitions`` tasks if given."""
    non_null_df = coerce_numeric(readings_df, [signal]).filter(
        column(signal).isNotNull()
    )
    return resample_mean(non_null_df, keys, [signal], partitions=partitions).drop(
        "n_rows"
    )


def explode_time_range(
    df: DataFrame, output_col: str, start: Column, end: Column, step: timedelta = HOUR
) -> DataFrame:
    """Explode each row into one per timestamp from ``start`` to ``end``, stored in ``output_col``.

    Long ranges are split into chunks first, so that an outlier date cannot create a huge array.
    """
    chunk_duration = step * _STEPS_PER_CHUNK
    chunk_start = F.col(output_col)
    df = df.withColumn(
        output_col, F.explode(F.sequence(start, end, F.lit(chunk_duration)))
    )
    chunk_end = F.least(end, chunk_start + F.lit(chunk_duration - step))
    return df.withColumn(
        output_col, F.explode(F.sequence(chunk_start, chunk_end, F.lit(step)))
    )


def densify(df: DataFrame, keys: Sequence[str], step: timedelta = HOUR) -> DataFrame:
    """Add a row of nulls for every empty bucket between a series' first and last timestamps.

    Each row generates the empty buckets that follow it. This avoids a join and leaves the data
    partitioned by series for the window functions that usually come next.
    """
    ts, interval = F.col("ts"), F.lit(step)
    gap_end = F.coalesce(F.lead(ts).over(series_window(keys)) - interval, ts)
    exploded_df = explode_time_range(
        df.withColumn("_until", gap_end), "_bucket", ts, F.col("_until"), step
    )
    value_cols = [quoted(name) for name in df.columns if name not in (*keys, "ts")]
    return exploded_df.selectExpr(
        *map(quoted, keys),
        "_bucket AS ts",
        *[
            f"if(_bucket = ts, {value_col}, NULL) AS {value_col}"
            for value_col in value_cols
        ],
    )


def resample(
    readings_df: DataFrame,
    keys: Sequence[str],
    signals: Sequence[str],
    step: timedelta = HOUR,
) -> DataFrame:
    """Return bucket means on a dense grid. Empty buckets have null signals and ``n_rows = 0``."""
    grid_df = densify(resample_mean(readings_df, keys, signals, step), keys, step)
    return grid_df.withColumn("n_rows", F.coalesce("n_rows", F.lit(0)))


def resample_between(
    readings_df: DataFrame,
    keys: Sequence[str],
    signal: str,
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Return each series' dense grid of hourly means from ``start`` to ``end``, inclusive.

    Only readings in those hours are averaged. The rest are used only to find where each series
    starts and ends, which determines whether an empty hour inside the range gets a row.
    """
    non_null_df = coerce_numeric(readings_df, [signal]).filter(
        column(signal).isNotNull()
    )
    in_range_df = non_null_df.filter(
        (F.col("ts") >= timestamp_ntz_lit(start))
        & (F.col("ts") < timestamp_ntz_lit(end + HOUR))
    )
    bounds_df = non_null_df.groupBy(*keys).agg(
        F.greatest(F.min("ts"), timestamp_ntz_lit(start)).alias("_first"),
        F.least(F.max("ts"), timestamp_ntz_lit(end)).alias("_last"),
    )
    bounds_df = bounds_df.filter("_first <= _last").withColumn(
        "_first", bucket_start(F.col("_first"))
    )
    grid_df = explode_time_range(
        bounds_df, "ts", F.col("_first"), F.col("_last")
    ).select(*keys, "ts")
    means_df = non_null_hourly_means(in_range_df, keys, signal)
    return filter_time_range(grid_df, start, end).join(means_df, [*keys, "ts"], "left")


def _means(signals: Sequence[str]) -> list[Column]:
    return [F.expr(f"avg({signal}) AS {signal}") for signal in map(quoted, signals)]
