"""Live tables. Each processes a named micro-batch in ``apply`` and exposes results as ``table``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattahead.domain import (
    ACTUAL,
    FORECAST,
    MARKET_SIGNALS,
    MEASURED_FEATURES,
    REGIONS,
    SIGNALS,
    TARGETS,
)
from wattahead.functions import metrics
from wattahead.functions.numbers import is_finite
from wattahead.functions.times import add_time_steps
from wattahead.models.saved import apply_linear
from wattahead.models.vetting import validate_models
from wattahead.operators.clean import (
    coerce_numeric,
    drop_incomplete,
    filter_period_type,
)
from wattahead.operators.evaluation import MODEL_SERIES, join_actuals
from wattahead.operators.features import (
    FEED_SIGNALS,
    MARKET_KEY,
    MARKET_REGION_KEY,
    fill_and_drop_incomplete,
    assemble_feature_vectors,
    build_snapshot_from_hourly,
)
from wattahead.operators.joins import broadcast_if_small
from wattahead.operators.quality import is_late
from wattahead.operators.resample import explode_time_range
from wattahead.operators.windows import series_window, difference, latest_row
from wattahead.session import materialize
from wattahead.sources.batches import BatchTable, KeyedTable
from wattahead.sources.model_store import current_models
from wattahead.sources.tables import SCHEMAS
from wattahead.streaming.state import (
    DATE_COLUMNS,
    ForecastHistory,
    HourlyMeans,
    ReadingSums,
    filter_matching_rows,
    build_daily_layout,
    add_date_columns,
    collect_distinct_days,
)

REGION_KEYS = "market_id bigint, region string"
_REGION_BIT_MULTIPLIERS = {
    region: 1 << i * len(SIGNALS) for i, region in enumerate(REGIONS)
}


class CleanReadings:
    """Deduplicated electricity readings with delivery counts. Invalid rows are quarantined."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.quarantine = BatchTable(
            spark, f"{path}/quarantine", f"{SCHEMAS['market_readings']}, reason string"
        )
        self.table = KeyedTable(
            spark,
            f"{path}/clean",
            "dataset_id bigint, ts timestamp_ntz, period_type string, price double, "
            "scheduled_generation double, n_deliveries bigint, first_received_at timestamp_ntz, "
            f"is_late boolean, {DATE_COLUMNS}",
            key=["dataset_id", "ts", "period_type", *MARKET_SIGNALS],
            **build_daily_layout("dataset_id", "ts"),
        )

    def apply(self, readings: DataFrame, batch_name: str) -> None:
        """Quarantine invalid rows and upsert valid ones with updated delivery counts."""
        is_known_period = F.coalesce(
            F.col("period_type").isin(ACTUAL, FORECAST), F.lit(False)
        )
        reason = F.when(~is_known_period, "unknown_period_type").when(
            F.coalesce(*MARKET_SIGNALS).isNull(), "no_values"
        )
        validated = coerce_numeric(readings, MARKET_SIGNALS).withColumn(
            "reason", reason
        )
        self.quarantine.write(validated.filter(F.col("reason").isNotNull()), batch_name)

        key = self.table.key
        new_rows = validated.filter(F.col("reason").isNull()).selectExpr(
            *key,
            "0L AS n_deliveries",
            "received_at AS first_received_at",
            "date(ts) AS day",
        )
        # A reading's delivery count only increases and its first arrival time only decreases, so a
        # single aggregation can both find its latest stored version and add the new deliveries.
        existing_rows = filter_matching_rows(
            self.table.history(),
            new_rows.select("dataset_id", "day"),
            collect_distinct_days(new_rows),
        )
        merged = (
            new_rows.union(existing_rows.select(*new_rows.columns))
            .groupBy(*key)
            .agg(
                F.count_if(F.col("n_deliveries") == 0).alias("n_new"),
                F.max("n_deliveries").alias("n_stored"),
                F.min("first_received_at").alias("first_received_at"),
            )
            .filter("n_new > 0")
            .withColumn("n_deliveries", F.col("n_stored") + F.col("n_new"))
            .withColumn("is_late", is_late(F.col("first_received_at")))
        )
        self.table.write(add_date_columns(merged), batch_name)


class PriceChanges:
    """Hourly prices and price changes per dataset, on a time grid that can extend at either end."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._sums = ReadingSums(spark, f"{path}/sums", "dataset_id bigint", ["price"])
        self._spans = KeyedTable(
            spark,
            f"{path}/spans",
            "dataset_id bigint, first timestamp_ntz, last timestamp_ntz",
            key=["dataset_id"],
            compact_by=["dataset_id"],
        )
        self.table = KeyedTable(
            spark,
            f"{path}/changes",
            "dataset_id bigint, ts timestamp_ntz, price double, d_price double",
            key=["dataset_id", "ts"],
            compact_by=["dataset_id", "ts"],
        )

    def apply(self, readings: DataFrame, batch_name: str) -> None:
        """Upsert each affected hour, the hour after it and any empty hours added to the grid."""
        dataset_key, ts = ["dataset_id"], F.col("ts")
        affected_hours = self._sums.add(_filter_actual_prices(readings), batch_name)
        old_spans = self._spans.read(
            lambda df: filter_matching_rows(df, affected_hours.select(*dataset_key))
        )
        spans = (
            affected_hours.groupBy(*dataset_key)
            .agg(F.collect_set(ts).alias("hours"))
            .join(
                old_spans.toDF(*dataset_key, "old_first", "old_last"),
                dataset_key,
                "left",
            )
            .withColumn("first", F.least(F.array_min("hours"), "old_first"))
            .withColumn("last", F.greatest(F.array_max("hours"), "old_last"))
        )
        first_ts, last_ts = F.col("first"), F.col("last")
        stale_spans = F.concat(
            F.transform(
                "hours",
                lambda hour: _build_span(
                    hour, F.least(add_time_steps(hour, 1), last_ts)
                ),
            ),
            F.array(
                _build_span(
                    first_ts, add_time_steps(F.coalesce("old_first", last_ts), -1)
                ),
                _build_span(
                    add_time_steps(F.coalesce("old_last", last_ts), 1), last_ts
                ),
            ),
        )
        exploded_spans = spans.select(*dataset_key, F.inline(stale_spans)).filter(
            "opening <= closing"
        )
        hours = explode_time_range(
            exploded_spans, "ts", F.col("opening"), F.col("closing")
        )
        stale_hours = materialize(hours.select(*dataset_key, "ts").distinct())
        # Computing a price change also requires the previous hour.
        required_hours = stale_hours.withColumn(
            "ts", F.explode(F.array(ts, add_time_steps(ts, -1)))
        )
        prices = self._sums.hourly_means(
            required_hours,
            collect_distinct_days(required_hours.selectExpr("date(ts) AS day")),
        )
        is_consecutive = F.lag(ts).over(series_window(dataset_key)) == add_time_steps(
            ts, -1
        )
        changes = (
            stale_hours.withColumn("stale", F.lit(True))
            .join(prices, [*dataset_key, "ts"], "full")
            .withColumn(
                "d_price",
                F.when(is_consecutive, difference(F.col("price"), dataset_key)),
            )
            .filter("stale")
        )
        # Write the spans last so that a replayed batch still reads the previous batch's spans.
        self.table.write(changes, batch_name)
        self._spans.write(spans, batch_name)


class LatestForecasts:
    """The latest prediction for each market, model, region and forecast hour."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._history = ForecastHistory(spark, f"{path}/history")
        self.table = KeyedTable(
            spark,
            f"{path}/latest",
            "market_id bigint, model_name string, region string, forecast_ts timestamp_ntz, "
            "run_id bigint, run_at timestamp_ntz, origin_ts timestamp_ntz, horizon int, "
            "prediction double, n_versions bigint",
            key=[*MODEL_SERIES, "forecast_ts"],
            compact_by=[*MODEL_SERIES, "forecast_ts"],
        )

    def apply(self, forecast_log: DataFrame, batch_name: str) -> None:
        """Upsert the latest prediction across all versions for each forecast hour in the batch."""
        new_forecasts = self._history.add(forecast_log, batch_name)
        key = self.table.key
        latest_version = F.max(
            F.struct("origin_ts", "run_at", "run_id", "horizon", "prediction")
        )
        latest_forecasts = (
            self._history.matching(
                new_forecasts.select(*key), collect_distinct_days(new_forecasts)
            )
            .groupBy(*key)
            .agg(
                latest_version.alias("newest"),
                F.count_distinct("run_id").alias("n_versions"),
            )
        )
        self.table.write(latest_forecasts.select("*", "newest.*"), batch_name)


class DailyErrors:
    """Daily error metrics per model. Forecasts and actuals can arrive in either order."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._forecasts = ForecastHistory(spark, f"{path}/history")
        self._sums = ReadingSums(spark, f"{path}/sums", REGION_KEYS, ["price"])
        self.table = KeyedTable(
            spark,
            f"{path}/errors",
            "market_id bigint, model_name string, region string, forecast_date date, "
            "n_pairs bigint, mse double, mae double",
            key=[*MODEL_SERIES, "forecast_date"],
            compact_by=[*MODEL_SERIES, "forecast_date"],
        )

    def apply(self, forecasts_and_readings: DataFrame, batch_name: str) -> None:
        """Recompute the error metrics for the days affected by a batch.

        The input is a union of logged forecasts and readings joined to their market and region.
        """
        region_day_key = [*MARKET_REGION_KEY, "day"]
        new_forecasts = self._forecasts.add(
            forecasts_and_readings.filter(F.col("run_id").isNotNull()), batch_name
        )
        new_price_keys = self._sums.add(
            _filter_actual_prices(forecasts_and_readings), batch_name
        )
        affected_keys = new_forecasts.select(*region_day_key).union(
            new_price_keys.select(*region_day_key)
        )
        days = collect_distinct_days(affected_keys)
        error = F.col("error")
        pairs = join_actuals(
            self._forecasts.matching(affected_keys, days),
            self._sums.hourly_means(affected_keys, days),
        )
        errors = pairs.groupBy(*MODEL_SERIES, F.col("day").alias("forecast_date")).agg(
            F.count("*").alias("n_pairs"),
            metrics.mse(error).alias("mse"),
            metrics.mae(error).alias("mae"),
        )
        self.table.write(errors, batch_name)


class LiveForecasts:
    """Each market's forecast from its current linear models and its latest complete hour."""

    def __init__(self, saved_models: DataFrame, path: str) -> None:
        spark = saved_models.sparkSession
        linear_models = saved_models.filter(F.col("model_name") == "linear").drop(
            "trees", "layers"
        )
        validated = validate_models(current_models(linear_models), ["linear"])
        self._models = materialize(validated.filter(F.col("reason").isNull()))
        self._hourly = HourlyMeans(
            spark, path, REGION_KEYS, FEED_SIGNALS, arrivals=False
        )
        self._starts = KeyedTable(
            spark,
            f"{path}/starts",
            "market_id bigint, first_ts timestamp_ntz, seen bigint, needed_from timestamp_ntz",
            key=MARKET_KEY,
            compact_by=MARKET_KEY,
        )
        self.table = KeyedTable(
            spark,
            f"{path}/forecasts",
            "market_id bigint, region string, horizon int, model_id bigint, "
            "origin_ts timestamp_ntz, forecast_ts timestamp_ntz, prediction double",
            key=[*MARKET_REGION_KEY, "horizon"],
            compact_by=[*MARKET_REGION_KEY, "horizon"],
        )

    def apply(self, feeds: DataFrame, batch_name: str) -> None:
        """Merge a batch of unioned feeds into the hourly means and forecast affected markets."""
        self._hourly.apply(feeds, batch_name)
        market_state = materialize(
            self._progress(self._hourly.table.read_batch(batch_name))
        )
        snapshot = materialize(
            build_snapshot_from_hourly(self._needed_hours(market_state))
        )
        latest_features = latest_row(
            assemble_feature_vectors(fill_and_drop_incomplete(snapshot)), MARKET_KEY
        )
        forecasts = apply_linear(self._models, latest_features).withColumnRenamed(
            "ts", "origin_ts"
        )
        self.table.write(forecasts, batch_name)

        # Gap filling looks back at most two fully observed rows, and the first needs only its
        # previous hour. Readings are never deleted, so later batches can skip anything earlier.
        complete_rows = drop_incomplete(snapshot, MEASURED_FEATURES + TARGETS)
        start_ts = add_time_steps(
            F.lag("ts").over(series_window(MARKET_KEY)), -1
        ).alias("start")
        lookback_starts = latest_row(
            complete_rows.select(*MARKET_KEY, "ts", start_ts), MARKET_KEY
        )
        updated_state = market_state.join(lookback_starts, list(MARKET_KEY), "left")
        self._starts.write(
            updated_state.withColumn("needed_from", F.nvl("start", "needed_from")),
            batch_name,
        )

    def _progress(self, hourly_means: DataFrame) -> DataFrame:
        """Return the updated state of the markets in ``hourly_means``.

        ``seen`` is a bitmask of observed values, with one bit per region and signal.
        """
        signal_mask = sum(
            F.col(name).isNotNull().cast("long") * 2**i
            for i, name in enumerate(SIGNALS)
        )
        region_multipliers = F.create_map(
            *[F.lit(x) for pair in _REGION_BIT_MULTIPLIERS.items() for x in pair]
        )
        updates = hourly_means.select(
            *MARKET_KEY,
            F.col("ts").alias("first_ts"),
            signal_mask * region_multipliers[F.col("region")],
        )
        previous_state = self._starts.read(
            lambda df: filter_matching_rows(df, hourly_means.select(*MARKET_KEY))
        )
        return (
            previous_state.union(updates.withColumn("needed_from", F.lit(None)))
            .groupBy(*MARKET_KEY)
            .agg(
                F.min("first_ts").alias("first_ts"),
                F.bit_or("seen").alias("seen"),
                F.max("needed_from").alias("needed_from"),
            )
        )

    def _needed_hours(self, market_state: DataFrame) -> DataFrame:
        """Read each market's hourly means starting at ``needed_from``, or ``first_ts`` if unset.

        Markets with a signal that has never been observed have no complete hours and are skipped.
        """
        lookback_starts = market_state.filter(
            F.bit_count("seen") == len(REGIONS) * len(SIGNALS)
        ).select(*MARKET_KEY, F.coalesce("needed_from", "first_ts").alias("start"))
        first_month_expr = F.trunc(F.min("start").cast("date"), "month")
        first_month, n_markets = lookback_starts.agg(
            first_month_expr, F.count("*")
        ).first()
        lookback_starts = broadcast_if_small(lookback_starts, n_markets)

        def filter_to_lookback(df: DataFrame) -> DataFrame:
            recent_rows = df.filter(F.col("month") >= first_month)
            # Shuffle by market once for both version deduplication and feature computation.
            return (
                recent_rows.join(lookback_starts, list(MARKET_KEY))
                .filter("ts >= start")
                .repartition(*MARKET_KEY)
            )

        return self._hourly.table.read(filter_to_lookback)


def _filter_actual_prices(readings: DataFrame) -> DataFrame:
    return filter_period_type(readings, ACTUAL).filter(is_finite(F.col("price")))


def _build_span(start_ts: Column, end_ts: Column) -> Column:
    return F.struct(start_ts.alias("opening"), end_ts.alias("closing"))
