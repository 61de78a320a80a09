"""Window operators over time series ordered by timestamp."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wattahead.functions.names import column, diff_name, quoted


def series_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ascending timestamp."""
    return Window.partitionBy(*keys).orderBy("ts")


def series_window_sql(keys: Sequence[str]) -> str:
    """Return the SQL equivalent of ``series_window``."""
    partition_clause = f"PARTITION BY {', '.join(map(quoted, keys))} " if keys else ""
    return f"{partition_clause}ORDER BY ts"


def difference(value: Column, keys: Sequence[str], period: int = 1) -> Column:
    """Subtract the value ``period`` rows earlier. A negative period uses a later row."""
    return value - F.lag(value, period).over(series_window(keys))


def add_differences(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], period: int = 1
) -> DataFrame:
    """Add a lagged difference column, ``d_<name>``, for each of ``columns``."""
    window = series_window_sql(keys)
    diff_exprs = [
        f"{quoted(c)} - lag({quoted(c)}, {period:d}) OVER ({window}) AS {quoted(diff_name(c))}"
        for c in columns
    ]
    return df.selectExpr("*", *diff_exprs)


def shifted(
    value: Column, keys: Sequence[str], steps: int, fill: float | None = None
) -> Column:
    """Return the value ``steps`` rows ahead. ``fill`` applies only past the end of the series."""
    return F.lead(value, steps, fill).over(series_window(keys))


def shift_columns(
    df: DataFrame,
    keys: Sequence[str],
    steps: int,
    columns: Sequence[str] | None = None,
    fill: float | None = None,
) -> DataFrame:
    """Replace ``columns`` (default: all except ``keys`` and ``ts``) with their lead values."""
    if columns is None:
        columns = [name for name in df.columns if name not in (*keys, "ts")]
    return df.withColumns(
        {name: shifted(column(name), keys, steps, fill) for name in columns}
    )


def number_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a zero-based row index (``row_no``) and a row count (``n_rows``) per series."""
    full_window = series_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.select(
        "*",
        (F.row_number().over(series_window(keys)) - 1).cast("long").alias("row_no"),
        F.count("*").over(full_window).alias("n_rows"),
    )


def compute_running_totals(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Replace ``columns`` with their cumulative sums per series, including the current timestamp.

    Intended for series that have not been resampled and so can be arbitrarily long. Sums are
    computed per day and offset by the total of earlier days, so no window holds more than one
    day of rows.
    """
    df, day_keys = _with_day(df), [*keys, "_day"]
    prior_days_window = (
        Window.partitionBy(*keys)
        .orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        df.groupBy(*day_keys)
        .agg(*[F.sum(name).alias(name) for name in columns])
        .select(
            *day_keys,
            *[
                F.sum(name).over(prior_days_window).alias(f"_{name}")
                for name in columns
            ],
        )
    )
    totals = {
        name: F.zeroifnull(f"_{name}")
        + F.zeroifnull(F.sum(name).over(series_window(day_keys)))
        for name in columns
    }
    return (
        df.join(offsets, day_keys).withColumns(totals).select(*df.drop("_day").columns)
    )


def add_previous_value(
    df: DataFrame, keys: Sequence[str], column_name: str
) -> DataFrame:
    """Add a column's one-row lag as ``previous``, partitioning by day to bound the window size."""
    df, day_keys = _with_day(df), [*keys, "_day"]
    prior_day_value = F.lag(F.max_by(column_name, "ts")).over(
        Window.partitionBy(*keys).orderBy("_day")
    )
    prior_day_df = df.groupBy(*day_keys).agg(prior_day_value.alias("_carried"))
    is_first_of_day = F.row_number().over(series_window(day_keys)) == 1
    previous = F.when(is_first_of_day, F.col("_carried")).otherwise(
        F.lag(column_name).over(series_window(day_keys))
    )
    return (
        df.join(prior_day_df, day_keys)
        .withColumn("previous", previous)
        .drop("_day", "_carried")
    )


def keep_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the latest row according to ``order``.

    Spark also applies the limit before the shuffle, so a hot key shuffles only one row per task.
    """
    window = Window.partitionBy(*keys).orderBy(*[F.col(name).desc() for name in order])
    return (
        df.withColumn("_age", F.row_number().over(window))
        .filter("_age = 1")
        .drop("_age")
    )


def latest_row(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest row of each series."""
    return keep_latest_per_key(df, keys, ["ts"])


def _with_day(df: DataFrame) -> DataFrame:
    # Map null timestamps to a sentinel date that sorts first, so joins on _day keep those rows.
    return df.withColumn("_day", F.expr("coalesce(date(ts), DATE '0001-01-01')"))
