"""Classify and summarise hourly prices by regime: spike, negative or normal."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattahead.domain import SPIKE_PRICE
from wattahead.functions.numbers import round_for_comparison
from wattahead.operators.features import MARKET_KEY, MARKET_REGION_KEY
from wattahead.operators.gaps import consecutive_run_id
from wattahead.operators.quantiles import exact_median


def classify_price_regime(price: Column, spike_price: float = SPIKE_PRICE) -> Column:
    """Classify a price as ``spike``, ``negative`` or ``normal``."""
    price = round_for_comparison(price)
    return (
        F.when(price > spike_price, "spike")
        .when(price < 0, "negative")
        .otherwise("normal")
    )


def find_spike_episodes(
    prices_df: DataFrame, spike_price: float = SPIKE_PRICE
) -> DataFrame:
    """Return one row per run of consecutive spike hours, counting other regions that also spiked."""
    hour_window = Window.partitionBy(*MARKET_KEY, "ts")
    spiking_regions = F.array_distinct(F.flatten(F.collect_set("spiking_regions")))
    peak_sort_key = F.struct(
        (-round_for_comparison(F.col("price"))).alias("height"), "ts"
    )
    return (
        prices_df.filter(classify_price_regime(F.col("price"), spike_price) == "spike")
        .repartition(*MARKET_KEY)
        .withColumn("spiking_regions", F.collect_set("region").over(hour_window))
        .withColumn("episode", consecutive_run_id(MARKET_REGION_KEY))
        .groupBy(*MARKET_REGION_KEY, "episode")
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.count("*").alias("n_hours"),
            F.avg("price").alias("mean_price"),
            F.max("price").alias("peak_price"),
            F.min(peak_sort_key)["ts"].alias("peak_ts"),
            (F.array_size(spiking_regions) - 1).alias("n_other_regions"),
        )
        .drop("episode")
    )


def profile_prices(
    prices_df: DataFrame, keys: list[str], spike_price: float = SPIKE_PRICE
) -> DataFrame:
    """Compute each group's mean, exact median and max price, and count spike and negative hours."""
    regime = classify_price_regime(F.col("price"), spike_price)
    stats_df = prices_df.groupBy(*keys).agg(
        F.count("*").alias("n_hours"),
        F.avg("price").alias("mean_price"),
        F.max("price").alias("max_price"),
        F.count_if(regime == "spike").alias("n_spikes"),
        F.count_if(regime == "negative").alias("n_negative"),
    )
    return stats_df.join(exact_median(prices_df, keys, "price"), keys).select(
        *keys,
        "n_hours",
        "mean_price",
        F.col("median").alias("median_price"),
        *("max_price", "n_spikes", "n_negative"),
    )
