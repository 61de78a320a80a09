"""Build the model training table from raw electricity and weather feeds."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattahead.domain import (
    ACTUAL,
    ANCHOR_REGION,
    FEATURES,
    FORECAST,
    MARKET_SIGNALS,
    MEASURED_FEATURES,
    OUTLOOK_SIGNALS,
    REGIONS,
    SIGNALS,
    TARGETS,
    WEATHER_SIGNALS,
)
from wattahead.functions.arrays import to_double_array
from wattahead.functions.names import quoted
from wattahead.operators.calendar import add_calendar_features
from wattahead.operators.clean import (
    drop_incomplete,
    filter_period_type,
    separate_periods,
)
from wattahead.operators.gaps import fill_columns
from wattahead.operators.joins import skew_join_summary
from wattahead.operators.regions import join_regions
from wattahead.operators.resample import resample_as_of, resample_mean
from wattahead.operators.windows import add_differences, series_window_sql

MARKET_KEY = ("market_id",)
MARKET_REGION_KEY = ("market_id", "region")

# Indicator column that is averaged like a signal. It is non-null for any hour with a row in the
# target feed, even if all of that row's values are null.
REPORTED = "reported"
FEED_SIGNALS = (*SIGNALS, REPORTED)
_POWER_SIGNALS = (*MARKET_SIGNALS, *OUTLOOK_SIGNALS, REPORTED)

Filler = Callable[[DataFrame, Sequence[str], Sequence[str]], DataFrame]


def hourly_feeds(
    market_df: DataFrame, weather_df: DataFrame, period_type: str | None = ACTUAL
) -> DataFrame:
    """Union the hourly means of the electricity and weather readings per market and region.

    Prices come from ``period_type`` rows, or from all rows (including forecasts) if it is None.
    The feeds are aggregated separately so that raw rows are shuffled with only their own signals.
    """
    feeds = (_prepare_electricity_feed(market_df, period_type), _POWER_SIGNALS), (
        weather_df,
        WEATHER_SIGNALS,
    )
    hourly_dfs = [
        resample_mean(df, MARKET_REGION_KEY, signals, by_bucket=True)
        for df, signals in feeds
    ]
    return hourly_dfs[0].unionByName(hourly_dfs[1], allowMissingColumns=True)


def hourly_feeds_as_of(
    market_df: DataFrame, weather_df: DataFrame, cutoffs_df: DataFrame, cutoff_col: str
) -> DataFrame:
    """Compute ``hourly_feeds`` as of each market's ``cutoff_col`` timestamps in ``cutoffs_df``."""
    electricity_df = _prepare_electricity_feed(market_df, ACTUAL)
    return resample_as_of(
        electricity_df, MARKET_REGION_KEY, _POWER_SIGNALS, cutoffs_df, cutoff_col
    ).unionByName(
        resample_as_of(
            weather_df, MARKET_REGION_KEY, WEATHER_SIGNALS, cutoffs_df, cutoff_col
        ),
        allowMissingColumns=True,
    )


def union_feeds(
    market_df: DataFrame, weather_df: DataFrame, period_type: str | None = ACTUAL
) -> DataFrame:
    """Union both raw feeds (batch or streaming). Hourly means of the result join the feeds."""
    union_df = _prepare_electricity_feed(market_df, period_type).unionByName(
        weather_df, allowMissingColumns=True
    )
    return union_df.select(*MARKET_REGION_KEY, "ts", *FEED_SIGNALS, "received_at")


def build_snapshot_from_hourly(
    hourly_df: DataFrame,
    regions: Sequence[str] = REGIONS,
    anchor: str = ANCHOR_REGION,
    keys: Sequence[str] = MARKET_KEY,
) -> DataFrame:
    """Pivot the feeds' hourly means into a wide table of features and targets, gaps unfilled."""
    wide_df = join_regions(
        hourly_df, keys, SIGNALS, regions, anchor, F.col(REPORTED).isNotNull()
    )
    return add_calendar_features(
        add_differences(wide_df, keys, _value_columns(wide_df, keys))
    )


def build_snapshot(
    market_df: DataFrame,
    weather_df: DataFrame,
    period_type: str | None = ACTUAL,
    regions: Sequence[str] = REGIONS,
    anchor: str = ANCHOR_REGION,
) -> DataFrame:
    """Build the table of features and targets, without filling gaps.

    There is one row per market and hour in the anchor region's price feed. Each row holds every
    region's ten signals, their differences from the previous row and the calendar features.
    """
    return build_snapshot_from_hourly(
        hourly_feeds(market_df, weather_df, period_type), regions, anchor
    )


def join_feeds(
    market_df: DataFrame,
    weather_df: DataFrame,
    period_type: str | None = ACTUAL,
    regions: Sequence[str] = REGIONS,
    anchor: str = ANCHOR_REGION,
) -> DataFrame:
    """Build the ``build_snapshot`` columns, first aligning each feed to its own anchor timeline.

    Prices, weather and forecasts are pivoted and differenced separately, then left-joined to the
    prices. As a result, every region's weather ends when the anchor region's does, and a feed that
    starts before the prices has a non-null difference in the first row.
    """
    prices_df = (
        market_df if period_type is None else filter_period_type(market_df, period_type)
    )
    forecast_df = separate_periods(filter_period_type(market_df, FORECAST))

    def build_feed_features(
        readings_df: DataFrame, signals: Sequence[str]
    ) -> DataFrame:
        hourly_df = resample_mean(readings_df, MARKET_REGION_KEY, signals)
        wide_df = join_regions(hourly_df, MARKET_KEY, signals, regions, anchor)
        return add_differences(wide_df, MARKET_KEY, _value_columns(wide_df))

    feed_dfs = [
        build_feed_features(prices_df, MARKET_SIGNALS),
        build_feed_features(weather_df, WEATHER_SIGNALS),
        build_feed_features(forecast_df, OUTLOOK_SIGNALS),
    ]
    joined_df = reduce(
        lambda left, right: left.join(right, [*MARKET_KEY, "ts"], "left"), feed_dfs
    )
    return add_calendar_features(joined_df)


def fill_and_drop_incomplete(
    snapshot_df: DataFrame,
    fill_fn: Filler = fill_columns,
    feature_cols: Sequence[str] = MEASURED_FEATURES,
    target_cols: Sequence[str] = TARGETS,
    keys: Sequence[str] = MARKET_KEY,
) -> DataFrame:
    """Fill gaps in the features, then drop the hours with any null feature or target.

    Targets are never filled, and each difference column is filled as an independent series.
    Features and targets stay in the same row throughout, so they cannot become misaligned.
    """
    return drop_incomplete(
        fill_fn(snapshot_df, keys, feature_cols), [*feature_cols, *target_cols]
    )


def split_targets(
    df: DataFrame, keys: Sequence[str], target_cols: Sequence[str] = TARGETS
) -> tuple[DataFrame, DataFrame]:
    """Split a wide table into feature and target DataFrames, each with ``ts`` as first column."""
    feature_cols = [
        name for name in df.columns if name not in ("ts", *keys, *target_cols)
    ]
    return (
        df.selectExpr("ts", *map(quoted, [*keys, *feature_cols])),
        df.selectExpr("ts", *map(quoted, [*keys, *target_cols])),
    )


def align_tables(
    features_df: DataFrame, targets_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Filter separate feature and target tables to the keys and timestamps present in both."""
    join_keys = [*keys, "ts"]
    common_keys_df = features_df.select(*join_keys).intersect(
        targets_df.select(*join_keys)
    )
    return (
        skew_join_summary(features_df, common_keys_df, join_keys, "left_semi"),
        skew_join_summary(targets_df, common_keys_df, join_keys, "left_semi"),
    )


def assemble_feature_vectors(df: DataFrame) -> DataFrame:
    """Return each row's market, hour and ``features`` array, in the order of ``FEATURES``."""
    return df.select(*MARKET_KEY, "ts", to_double_array(FEATURES).alias("features"))


def explain_dropped_hours(
    snapshot_df: DataFrame,
    feature_cols: Sequence[str] = MEASURED_FEATURES,
    target_cols: Sequence[str] = TARGETS,
) -> DataFrame:
    """Return each snapshot hour that ``fill_and_drop_incomplete`` drops, with the reason.

    A feature stays null exactly until its first observation, so there is no need to run the fill.
    """
    running_counts = [
        F.expr(f"count({quoted(name)}) OVER ({series_window_sql(MARKET_KEY)})")
        for name in feature_cols
    ]
    missing_names = F.filter(
        F.lit(list(feature_cols)), lambda _, i: F.col("seen")[i] == 0
    )
    counts_df = snapshot_df.select(
        *MARKET_KEY,
        "ts",
        to_double_array(target_cols).alias("targets"),
        F.array(*running_counts).alias("seen"),
    ).select(
        *MARKET_KEY,
        "ts",
        (len(target_cols) - F.array_size(F.array_compact("targets"))).alias(
            "missing_targets"
        ),
        F.array_size(missing_names).alias("missing_features"),
        F.array_min(missing_names).alias("first_missing_feature"),
    )
    has_null_targets = F.col("missing_targets") > 0
    has_null_features = F.col("missing_features") > 0
    reason = (
        F.when(~has_null_targets, "no_features")
        .when(~has_null_features, "no_targets")
        .otherwise("both")
    )
    return counts_df.filter(has_null_targets | has_null_features).withColumn(
        "reason", reason
    )


def _prepare_electricity_feed(
    market_df: DataFrame, period_type: str | None
) -> DataFrame:
    reported = F.lit(1.0)
    if period_type is not None:
        market_df = filter_period_type(market_df, period_type, FORECAST)
        reported = F.when(F.col("period_type") == period_type, reported)
    return separate_periods(market_df, period_type).withColumn(REPORTED, reported)


def _value_columns(wide_df: DataFrame, keys: Sequence[str] = MARKET_KEY) -> list[str]:
    return [name for name in wide_df.columns if name not in (*keys, "ts")]
