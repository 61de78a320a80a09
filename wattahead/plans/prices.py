"""Price analysis jobs: weather correlation, calendar profiles, spikes and quantiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wattahead.domain import ACTUAL, SPIKE_PRICE, WEATHER_SIGNALS
from wattahead.operators.calendar import add_day_type
from wattahead.operators.clean import coerce_numeric, filter_period_type
from wattahead.operators.correlation import lead_correlation
from wattahead.operators.features import MARKET_REGION_KEY, union_feeds
from wattahead.operators.quantiles import sketch_percentiles
from wattahead.operators.resample import resample_mean
from wattahead.operators.spikes import profile_prices, find_spike_episodes
from wattahead.plans.series import DATASET_KEY, regional_prices
from wattahead.session import materialize
from wattahead.sources.tables import read_feed, read_table


def weather_lead_correlation(
    spark: SparkSession, data_dir: str, max_lead: int = 24
) -> DataFrame:
    """Correlate each weather signal with its region's price 0 to ``max_lead`` hours later."""
    actuals = filter_period_type(read_feed(spark, data_dir, "market_readings"), ACTUAL)
    feeds = union_feeds(actuals, read_feed(spark, data_dir, "weather_readings"))
    hourly = resample_mean(feeds, MARKET_REGION_KEY, ["price", *WEATHER_SIGNALS])
    return lead_correlation(
        hourly, MARKET_REGION_KEY, WEATHER_SIGNALS, "price", max_lead
    )


def calendar_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate price and spike statistics by region, day type and hour across all markets."""
    holidays = read_table(spark, data_dir, "public_holidays")
    prices = add_day_type(regional_prices(spark, data_dir), holidays)
    labelled = materialize(
        prices.selectExpr("region", "day_type", "hour(ts) AS hour", "price")
    )
    return profile_prices(labelled, ["region", "day_type", "hour"])


def price_spikes(
    spark: SparkSession, data_dir: str, spike_price: float = SPIKE_PRICE
) -> DataFrame:
    """Find all price spike episodes, for use as model test cases."""
    return find_spike_episodes(regional_prices(spark, data_dir), spike_price)


def approx_price_quantiles(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Approximate the percentiles of raw actual prices per dataset, for setting spike thresholds."""
    actuals = filter_period_type(read_table(spark, data_dir, "market_readings"), ACTUAL)
    prices = coerce_numeric(actuals, ["price"]).dropna(subset=["price"])
    return sketch_percentiles(prices, DATASET_KEY, "price", percents).selectExpr(
        *DATASET_KEY, "percent", "n_values AS n_prices", "estimate AS price_estimate"
    )
