"""Data quality checks for the catalog, stored API responses and raw feeds."""

from pyspark.sql import DataFrame, SparkSession

from wattahead.domain import MARKET_SIGNALS, RESPONSE_ROW_CAP, WEATHER_SIGNALS
from wattahead.operators.quality import plan_requests, profile_signals
from wattahead.plans.series import DATASET_KEY
from wattahead.sources import responses, uploads
from wattahead.sources.tables import read_table


def list_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each dataset's signals, showing mismatches between the catalog and API responses."""
    return responses.list_signals(
        read_table(spark, data_dir, "datasets"),
        read_table(spark, data_dir, "api_responses"),
    )


def check_row_cap(
    spark: SparkSession, data_dir: str, row_cap: int = RESPONSE_ROW_CAP
) -> DataFrame:
    """Identify failed or truncated responses and the time ranges to refetch."""
    return responses.audit_responses(
        read_table(spark, data_dir, "api_responses"), row_cap
    )


def check_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the pending appends, listing each column that is not a registered signal."""
    return uploads.check_signals(
        read_table(spark, data_dir, "upload_requests"),
        read_table(spark, data_dir, "datasets"),
    )


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw signals for missing values, duplicate timestamps, late data and stuck sensors."""
    market = read_table(spark, data_dir, "market_readings")
    weather = read_table(spark, data_dir, "weather_readings")
    return profile_signals(market, DATASET_KEY, MARKET_SIGNALS).unionByName(
        profile_signals(weather, DATASET_KEY, WEATHER_SIGNALS)
    )


def approx_timestamp_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each dataset's distinct timestamp count and the requests needed to backfill it."""
    market, weather = (
        read_table(spark, data_dir, table).select(*DATASET_KEY, "ts")
        for table in ("market_readings", "weather_readings")
    )
    return plan_requests(market.union(weather), DATASET_KEY)
