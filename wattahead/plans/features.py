"""Jobs that build the feature table, derive views from it and select features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattahead.domain import (
    ACTUAL,
    CALENDAR_FIELDS,
    FEATURES,
    FOREST_FEATURE_COUNT,
    LINEAR_FEATURE_COUNT,
    MEASURED_FEATURES,
    MEASURES,
    NETWORK_INPUTS,
    TARGETS,
)
from wattahead.functions.arrays import to_named_array
from wattahead.operators import correlation, features, windows
from wattahead.operators.features import MARKET_KEY, MARKET_REGION_KEY
from wattahead.operators.regions import split_regions
from wattahead.operators.splines import fill_by_smoothing
from wattahead.operators.timeline import Timeline
from wattahead.session import materialize, output_dir
from wattahead.sources.batches import save_version
from wattahead.sources.snapshots import write_snapshot
from wattahead.sources.tables import read_feed


def snapshot(
    spark: SparkSession, data_dir: str, period_type: str | None = ACTUAL
) -> DataFrame:
    """Return each market's hourly targets and features before gap filling."""
    wide_df = features.build_snapshot(*read_feeds(spark, data_dir), period_type)
    return wide_df.selectExpr(*MARKET_KEY, "ts", *TARGETS, *FEATURES)


def feature_snapshot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the unfilled features and targets to CSV and return the data read back from it."""
    return write_snapshot(
        materialize(snapshot(spark, data_dir)), output_dir(spark, out_dir)
    )


def feature_table(
    spark: SparkSession, data_dir: str, period_type: str | None = ACTUAL
) -> DataFrame:
    """Build the shared training table: 4 prices and 83 features per market and complete hour."""
    return features.fill_and_drop_incomplete(snapshot(spark, data_dir, period_type))


def join_feeds(
    spark: SparkSession, data_dir: str, period_type: str | None = None
) -> DataFrame:
    """Join the feeds without filling gaps, aligning each to its own anchor's timestamps.

    Prices include all period types by default.
    """
    wide_df = features.join_feeds(*read_feeds(spark, data_dir), period_type)
    return wide_df.selectExpr(*MARKET_KEY, "ts", *TARGETS, *FEATURES)


def fill_gaps_smoothing(
    spark: SparkSession, data_dir: str, tolerance: float = 1.0
) -> DataFrame:
    """Fill gaps in the snapshot using a smoothing spline fitted to each feature's history."""
    snapshot_df = materialize(snapshot(spark, data_dir))
    return fill_by_smoothing(snapshot_df, MARKET_KEY, MEASURED_FEATURES, tolerance)


def check_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each snapshot hour that was dropped from the feature table, with the reason."""
    return features.explain_dropped_hours(snapshot(spark, data_dir))


def latest_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's latest complete hour, which is the input to every new forecast."""
    return windows.latest_row(feature_table(spark, data_dir), MARKET_KEY)


def region_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the feature table by region, with each one's target, features and calendar fields."""
    shared_columns = [*MARKET_KEY, "ts", *CALENDAR_FIELDS]
    regional_df = split_regions(
        feature_table(spark, data_dir), shared_columns, MEASURES
    )
    return regional_df.select(*MARKET_REGION_KEY, "ts", *MEASURES, *CALENDAR_FIELDS)


def network_inputs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the network inputs as one vector per hour, with the feature order in column metadata."""
    inputs = to_named_array("inputs", NETWORK_INPUTS)
    vectors = feature_table(spark, data_dir).select(*MARKET_KEY, "ts", inputs, *TARGETS)
    return save_version(vectors, f"{output_dir(spark, out_dir)}/network_inputs")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of each market's unfilled features and targets."""
    return correlation.correlation_matrix(
        snapshot(spark, data_dir), MARKET_KEY, TARGETS + FEATURES
    )


def top_correlated(
    spark: SparkSession, data_dir: str, same_time: bool = False
) -> DataFrame:
    """Select forest features per market, region and horizon, flagging those linear models use."""
    timeline = Timeline.of(feature_table(spark, data_dir))
    ranked = correlation.top_correlated(
        timeline, FOREST_FEATURE_COUNT, same_time=same_time
    )
    in_linear = F.col("feature_rank") <= LINEAR_FEATURE_COUNT
    return ranked.drop("fold").withColumn("in_linear", in_linear)


def top_correlated_same_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select features by their correlation with the price in the same hour."""
    return top_correlated(spark, data_dir, same_time=True)


def read_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the electricity and weather feeds, with each reading tagged by market and region."""
    return (
        read_feed(spark, data_dir, "market_readings"),
        read_feed(spark, data_dir, "weather_readings"),
    )
