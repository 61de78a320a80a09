"""Jobs on individual time series: scanning, resampling, shifting, gap filling and splitting."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattahead.domain import ACTUAL, FORECAST, MARKET_SIGNALS, SIGNALS, WEATHER_SIGNALS
from wattahead.functions.times import HOUR
from wattahead.operators import calendar, gaps, regions, splits
from wattahead.operators.clean import (
    coerce_numeric,
    filter_period_type,
    separate_periods,
    to_long,
)
from wattahead.operators.features import MARKET_KEY, MARKET_REGION_KEY
from wattahead.operators.resample import (
    average_per_time,
    non_null_hourly_means,
    resample,
    resample_between,
    resample_mean,
)
from wattahead.operators.splines import fill_by_spline
from wattahead.operators.windows import difference, number_rows, shifted
from wattahead.sources.tables import (
    estimate_partition_count,
    read_feed,
    read_table,
    scan_readings,
)

DATASET_KEY = ("dataset_id",)
DATASET_SIGNAL_KEY = ("dataset_id", "signal_name")


def scan_series(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = datetime(2019, 11, 9, 11),
    end: datetime | None = datetime(2020, 1, 7),
    period_filter: str = FORECAST,
    dataset_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Return each electricity signal's mean per dataset and timestamp in ``[start, end)``.

    Each signal is averaged twice: over all rows, and over only those matching ``period_filter``.
    """
    readings = read_table(spark, data_dir, "market_readings")
    requested = scan_readings(readings, start, end, dataset_ids)
    by_period = separate_periods(requested, main=None, other=period_filter)
    filtered_cols = [name for name in by_period.columns if name not in readings.columns]
    return average_per_time(by_period, DATASET_KEY, [*MARKET_SIGNALS, *filtered_cols])


def scan_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both feeds into long-format numeric readings, tagged with market, region and feed."""

    def scan_feed(
        table: str, feed: str, signals: Sequence[str], *extra_keys: str
    ) -> DataFrame:
        readings = read_feed(spark, data_dir, table).withColumn("feed", F.lit(feed))
        key_cols = [*MARKET_REGION_KEY, "feed", *DATASET_KEY, *extra_keys]
        return to_long(coerce_numeric(readings, signals), key_cols, signals)

    electricity = scan_feed(
        "market_readings", "electricity", MARKET_SIGNALS, "period_type"
    )
    weather = scan_feed("weather_readings", "weather", WEATHER_SIGNALS)
    return electricity.unionByName(weather, allowMissingColumns=True)


def resample_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample electricity actuals and forecasts separately to a dense hourly grid per dataset."""
    readings = filter_period_type(
        read_table(spark, data_dir, "market_readings"), ACTUAL, FORECAST
    )
    return resample(readings, [*DATASET_KEY, "period_type"], MARKET_SIGNALS)


def join_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each region's hourly price and generation onto the anchor region's timestamps.

    The hourly means include all period types.
    """
    readings = read_feed(spark, data_dir, "market_readings")
    hourly = resample_mean(readings, MARKET_REGION_KEY, MARKET_SIGNALS)
    return regions.join_regions(hourly, MARKET_KEY, MARKET_SIGNALS)


def differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Difference each hourly weather value against the previous hour, previous day and next hour."""
    lags = {"d_prev": 1, "d_day": 24, "d_next": -1}
    return weather_grid(spark, data_dir).withColumns(
        {
            name: difference(F.col("reading"), DATASET_SIGNAL_KEY, lag)
            for name, lag in lags.items()
        }
    )


def time_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a 1-hour lead of the price and a zero-padded 24-hour lead of each electricity signal."""
    readings = filter_period_type(
        read_table(spark, data_dir, "market_readings"), ACTUAL
    )
    lead_cols = {
        f"{s}_ahead": shifted(F.col(s), DATASET_KEY, 24, fill=0.0)
        for s in MARKET_SIGNALS
    }
    return (
        resample(readings, DATASET_KEY, MARKET_SIGNALS)
        .drop("n_rows")
        .withColumns(
            {"price_next": shifted(F.col("price"), DATASET_KEY, 1), **lead_cols}
        )
    )


def fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in each hourly weather series using local cubic interpolation."""
    return gaps.fill_gaps(weather_grid(spark, data_dir), DATASET_SIGNAL_KEY)


def fill_gaps_spline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in each hourly weather series using a spline fitted to the entire series."""
    return fill_by_spline(weather_grid(spark, data_dir), DATASET_SIGNAL_KEY)


def gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive missing hours in each weather series.

    Leading gaps and gaps that span the entire series cannot be filled.
    """
    return gaps.find_gap_runs(weather_grid(spark, data_dir), DATASET_SIGNAL_KEY)


def calendar_features(
    spark: SparkSession, data_dir: str, drop: bool = True
) -> DataFrame:
    """Extract calendar features from the order dates, which cover leap days and quarter ends."""
    orders = read_table(spark, data_dir, "orders")
    return calendar.add_calendar_features(orders, "o_orderdate", drop)


def holiday_flags(
    spark: SparkSession,
    data_dir: str,
    country: str = "AU",
    states: Sequence[str] = calendar.AUSTRALIAN_STATES,
) -> DataFrame:
    """Add a public holiday flag per state to each dataset's hourly prices."""
    holidays = read_table(spark, data_dir, "public_holidays")
    return calendar.add_holiday_flags(
        dataset_prices(spark, data_dir), holidays, country, states
    )


def compare_series(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2019, 11, 10),
    end: datetime = datetime(2019, 11, 25),
    signals: Sequence[str] = ("price", "temperature"),
) -> DataFrame:
    """Return hourly values and first differences of ``signals`` per region within a time range.

    Accepts any electricity, outlook or weather signals. Defaults to price and temperature.
    """
    if not signals or not set(signals) <= set(SIGNALS):
        raise ValueError(f"The signals must be among {SIGNALS}, not {list(signals)}")
    electricity = separate_periods(read_feed(spark, data_dir, "market_readings"))
    weather = read_feed(spark, data_dir, "weather_readings")

    def resample_signal(signal: str) -> DataFrame:
        feed = weather if signal in WEATHER_SIGNALS else electricity
        grid = resample_between(feed, MARKET_REGION_KEY, signal, start, end)
        return grid.select(*MARKET_REGION_KEY, F.lit(signal), "ts", signal)

    key_cols = [*MARKET_REGION_KEY, "series_name"]
    hourly = reduce(DataFrame.union, map(resample_signal, signals)).toDF(
        *key_cols, "ts", "reading"
    )
    return hourly.withColumn("difference", difference(F.col("reading"), key_cols))


def chrono_split(
    spark: SparkSession, data_dir: str, split: splits.Split = splits.Split()
) -> DataFrame:
    """Assign each hourly price to a chronological split.

    ``network_split`` includes a validation set; ``linear_split`` is for models that use none.
    """
    return number_rows(dataset_prices(spark, data_dir), DATASET_KEY).withColumns(
        {"network_split": split.label(), "linear_split": split.label(validation=False)}
    )


def horizon_pairs(
    spark: SparkSession, data_dir: str, by_clock: bool = False
) -> DataFrame:
    """Pair each hourly price with the prices 1 to 24 rows later in the same split."""
    prices = number_rows(dataset_prices(spark, data_dir), DATASET_KEY)
    with_split = prices.withColumn("split_name", splits.Split().label())
    pairs = splits.build_horizon_pairs(
        with_split, DATASET_KEY, "price", step=HOUR if by_clock else None
    )
    return pairs.select(
        *DATASET_KEY, "horizon", "ts", "split_name", "price", "label_ts", "label"
    )


def horizon_pairs_by_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each hourly price with those exactly 1 to 24 hours later, so gaps never shift labels."""
    return horizon_pairs(spark, data_dir, by_clock=True)


def weather_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each dataset's weather signals to a dense hourly grid, in long format."""
    grid = resample(
        read_table(spark, data_dir, "weather_readings"), DATASET_KEY, WEATHER_SIGNALS
    )
    return to_long(grid, DATASET_KEY, WEATHER_SIGNALS).select(
        *DATASET_SIGNAL_KEY, "ts", "reading"
    )


def dataset_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly mean actual price per dataset, omitting hours with no price."""
    readings = read_table(spark, data_dir, "market_readings")
    partitions = estimate_partition_count(spark, data_dir, "market_readings")
    return non_null_hourly_means(
        filter_period_type(readings, ACTUAL), DATASET_KEY, "price", partitions
    )


def regional_prices(
    spark: SparkSession, data_dir: str, partitions: int | None = None
) -> DataFrame:
    """Return the hourly mean actual price per market and region, omitting hours with no price.

    ``partitions`` sets the aggregation's partition count, estimated from the feed's row count by
    default.
    """
    readings = read_feed(spark, data_dir, "market_readings")
    if partitions is None:
        partitions = estimate_partition_count(spark, data_dir, "market_readings")
    return non_null_hourly_means(
        filter_period_type(readings, ACTUAL), MARKET_REGION_KEY, "price", partitions
    )
