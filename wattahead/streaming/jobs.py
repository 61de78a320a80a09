"""Streaming jobs that update a live table from the stored feeds and return its contents.

Rerunning a job with the same ``out_dir`` resumes from its checkpoint and processes any new data.
To run continuously, call ``feeds.start`` with a trigger interval and the table's ``apply`` method.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattahead.domain import MARKET_SIGNALS, WEATHER_SIGNALS
from wattahead.operators.features import (
    FEED_SIGNALS,
    MARKET_REGION_KEY,
    REPORTED,
    union_feeds,
)
from wattahead.session import output_dir
from wattahead.sources.tables import (
    join_dataset_locations,
    read_dataset_locations,
    read_table,
)
from wattahead.streaming import tables
from wattahead.streaming.feeds import process_available_batches, stream_table
from wattahead.streaming.state import HourlyMeans


def stream_ingest_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate market readings, count deliveries, quarantine invalid rows and flag late ones."""
    out_dir = output_dir(spark, out_dir)
    sink = tables.CleanReadings(spark, out_dir)
    process_available_batches(
        stream_table(spark, data_dir, "market_readings", out_dir), sink.apply, out_dir
    )
    return sink.table.read().drop("day", "month")


def stream_hourly_means(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute hourly weather means, updating them when late data arrives."""
    out_dir = output_dir(spark, out_dir)
    sink = HourlyMeans(spark, out_dir, "dataset_id bigint", WEATHER_SIGNALS)
    process_available_batches(
        stream_table(spark, data_dir, "weather_readings", out_dir), sink.apply, out_dir
    )
    return sink.table.read().drop("first_received_at", "day", "month")


def stream_join_feeds(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join each region's hourly actual prices with its price forecasts and weather."""
    out_dir = output_dir(spark, out_dir)
    sink = HourlyMeans(spark, out_dir, tables.REGION_KEYS, FEED_SIGNALS, arrivals=False)
    process_available_batches(
        _stream_combined_feeds(spark, data_dir, out_dir), sink.apply, out_dir
    )
    joined = sink.table.read().filter(F.col(REPORTED).isNotNull())
    return joined.select(
        *MARKET_REGION_KEY, "ts", *MARKET_SIGNALS, "price_forecast", *WEATHER_SIGNALS
    )


def stream_price_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute hourly prices and their changes. A late reading updates its own hour and the next."""
    out_dir = output_dir(spark, out_dir)
    sink = tables.PriceChanges(spark, out_dir)
    process_available_batches(
        stream_table(spark, data_dir, "market_readings", out_dir), sink.apply, out_dir
    )
    return sink.table.read()


def stream_forecast_errors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute daily error metrics per model as logged forecasts and actual prices arrive."""
    out_dir = output_dir(spark, out_dir)
    sink = tables.DailyErrors(spark, out_dir)
    forecasts_and_readings = stream_table(
        spark, data_dir, "forecast_log", out_dir
    ).unionByName(
        _stream_feed_with_locations(spark, data_dir, "market_readings", out_dir),
        allowMissingColumns=True,
    )
    process_available_batches(forecasts_and_readings, sink.apply, out_dir)
    return sink.table.read()


def stream_latest_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the serving table with the latest prediction for every forecast hour."""
    out_dir = output_dir(spark, out_dir)
    sink = tables.LatestForecasts(spark, out_dir)
    process_available_batches(
        stream_table(spark, data_dir, "forecast_log", out_dir), sink.apply, out_dir
    )
    return sink.table.read()


def stream_live_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh each market's forecast from its current linear models as readings arrive."""
    out_dir = output_dir(spark, out_dir)
    sink = tables.LiveForecasts(read_table(spark, data_dir, "saved_models"), out_dir)
    process_available_batches(
        _stream_combined_feeds(spark, data_dir, out_dir), sink.apply, out_dir
    )
    return sink.table.read()


def _stream_feed_with_locations(
    spark: SparkSession, data_dir: str, table: str, out_dir: str
) -> DataFrame:
    return join_dataset_locations(
        stream_table(spark, data_dir, table, out_dir),
        read_dataset_locations(spark, data_dir),
    )


def _stream_combined_feeds(
    spark: SparkSession, data_dir: str, out_dir: str
) -> DataFrame:
    return union_feeds(
        _stream_feed_with_locations(spark, data_dir, "market_readings", out_dir),
        _stream_feed_with_locations(spark, data_dir, "weather_readings", out_dir),
    )
