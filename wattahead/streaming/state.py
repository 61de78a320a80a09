"""Persistent state tables for incremental processing."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattahead.functions.times import bucket_start
from wattahead.operators.clean import coerce_numeric
from wattahead.operators.evaluation import with_forecast_time
from wattahead.operators.joins import broadcast_if_small, skew_join_summary
from wattahead.sources.batches import BatchTable, KeyedTable
from wattahead.sources.tables import SCHEMAS

# State is partitioned by month and sorted by day to enable partition pruning and data skipping.
DATE_COLUMNS = "day date, month date"
# Arrival timestamp columns and the aggregate function that merges each one.
_ARRIVAL_TIME_AGGREGATIONS = {"first_received_at": "min", "last_received_at": "max"}
# For batches of up to this many rows, state is filtered to the affected hours before the shuffle.
_SMALL_BATCH_ROWS = 50_000


def build_daily_layout(*keys: str) -> dict:
    """Return layout options for a table with ``DATE_COLUMNS``, compacted by day, then ``keys``."""
    return {"partition_by": ("month",), "compact_by": ("month", "day", *keys)}


def add_date_columns(df: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Add ``DATE_COLUMNS`` and sort each partition by month and day to match the storage order."""
    day = F.col(ts_col).cast("date")
    return df.withColumns(
        {"day": day, "month": F.trunc(day, "month")}
    ).sortWithinPartitions("month", "day")


def collect_distinct_days(df: DataFrame) -> set[date]:
    """Collect the distinct values of the ``day`` column to the driver."""
    return set(df.agg(F.collect_set("day")).first()[0])


def filter_by_days(df: DataFrame, days: Collection[date]) -> DataFrame:
    """Filter a state table to ``days`` with predicates that let the scan skip other days."""

    def build_in_predicate(col_name: str, dates: Collection[date]) -> str:
        literals = ", ".join(f"DATE '{value}'" for value in sorted(dates))
        return f"{col_name} IN ({literals or 'NULL'})"

    months = {day.replace(day=1) for day in days}
    return df.filter(build_in_predicate("month", months)).filter(
        build_in_predicate("day", days)
    )


def filter_matching_rows(
    df: DataFrame, lookup_keys: DataFrame, days: Collection[date] | None = None
) -> DataFrame:
    """Semi-join ``df`` to ``lookup_keys``, optionally restricting the scan to ``days``."""
    if days is not None:
        df = filter_by_days(df, days)
    return skew_join_summary(
        df, lookup_keys.distinct(), lookup_keys.columns, "left_semi"
    )


class ReadingSums:
    """Partial sums and counts of every signal per series and reading timestamp.

    Hourly means weight timestamps equally, and values for one timestamp can arrive in several
    batches, so partial aggregates are merged on read. Timestamps rarely repeat within a batch, so
    each reading is stored as its own partial aggregate, which avoids a shuffle.

    If ``arrivals`` is true, the means also include the first and last arrival timestamps.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key_schema: str,
        signals: Sequence[str],
        arrivals: bool = True,
    ) -> None:
        self.keys = StructType.fromDDL(key_schema).names
        self.arrivals = _ARRIVAL_TIME_AGGREGATIONS if arrivals else {}
        self._signals = signals
        self.table = BatchTable(
            spark,
            path,
            f"{key_schema}, ts timestamp_ntz, reading_ts timestamp_ntz, n_rows bigint, "
            + "".join(f"{name} timestamp_ntz, " for name in self.arrivals)
            + "".join(f"sum_{s} double, count_{s} bigint, " for s in signals)
            + DATE_COLUMNS,
            **build_daily_layout(*self.keys, "ts"),
        )

    def add(self, readings: DataFrame, batch_name: str) -> DataFrame:
        """Append a batch and return the ``keys``, hourly ``ts`` and ``day`` of its rows."""
        partials = add_date_columns(coerce_numeric(readings, self._signals)).selectExpr(
            *self.keys,
            *("day", "month", "ts AS reading_ts", "1L AS n_rows"),
            *[f"received_at AS {name}" for name in self.arrivals],
            *[f"{s} AS sum_{s}" for s in self._signals],
            *[f"nvl2({s}, 1L, 0L) AS count_{s}" for s in self._signals],
        )
        self.table.write(
            partials.withColumn("ts", bucket_start(F.col("reading_ts"))), batch_name
        )
        return self.table.read_batch(batch_name).select(*self.keys, "ts", "day")

    def hourly_means(self, lookup_keys: DataFrame, days: Collection[date]) -> DataFrame:
        """Compute means across all batches for the hours on ``days`` that match ``lookup_keys``."""
        return self._means(filter_matching_rows(self.table.read(), lookup_keys, days))

    def means_touched_by(self, batch_name: str) -> DataFrame:
        """Recompute means across all batches for the hours affected by the latest batch.

        Partial aggregates for the batch's days are shuffled once, by series and hour, and both
        aggregations reuse that partitioning. A skewed series is spread across tasks, but each of
        its hours is processed by a single task.
        """
        hour_key = [*self.keys, "ts"]
        new_rows = self.table.read_batch(batch_name)
        days, n_new_rows = new_rows.agg(F.collect_set("day"), F.count("*")).first()
        partials = filter_by_days(self.table.history(), days).withColumn(
            "is_new", self.table.since(batch_name)
        )
        if n_new_rows <= _SMALL_BATCH_ROWS:
            partials = partials.join(
                broadcast_if_small(new_rows.select(*hour_key), n_new_rows),
                hour_key,
                "left_semi",
            )
        # Encode each timestamp as an offset from its hour, which compresses far better.
        partials = partials.withColumn("reading_ts", F.col("reading_ts") - F.col("ts"))
        means = self._means(partials.repartition(*hour_key), is_new="bool_or")
        return means.filter("is_new").drop("is_new")

    def _means(self, partials: DataFrame, **agg_funcs: str) -> DataFrame:
        agg_funcs = {"n_rows": "sum", **self.arrivals, **agg_funcs}
        metadata_aggs = [
            F.expr(f"{func}({name}) AS {name}") for name, func in agg_funcs.items()
        ]
        timestamp_means = [
            F.expr(f"try_divide(sum(sum_{s}), sum(count_{s})) AS {s}")
            for s in self._signals
        ]
        return (
            partials.groupBy(*self.keys, "ts", "reading_ts")
            .agg(*timestamp_means, *metadata_aggs)
            .groupBy(*self.keys, "ts")
            .agg(*[F.expr(f"avg({s}) AS {s}") for s in self._signals], *metadata_aggs)
        )


class HourlyMeans:
    """A table of hourly means per series. Each batch upserts the hours it affects."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key_schema: str,
        signals: Sequence[str],
        arrivals: bool = True,
    ) -> None:
        self.sums = ReadingSums(spark, f"{path}/sums", key_schema, signals, arrivals)
        self.table = KeyedTable(
            spark,
            f"{path}/hourly",
            f"{key_schema}, ts timestamp_ntz, "
            + "".join(f"{signal} double, " for signal in signals)
            + "n_rows bigint, "
            + "".join(f"{name} timestamp_ntz, " for name in self.sums.arrivals)
            + DATE_COLUMNS,
            key=[*self.sums.keys, "ts"],
            unique_batches=True,
            **build_daily_layout(*self.sums.keys),
        )

    def apply(self, readings: DataFrame, batch_name: str) -> None:
        """Merge one batch of readings. The final write to ``table`` commits the batch."""
        self.sums.add(readings, batch_name)
        self.table.write(
            add_date_columns(self.sums.means_touched_by(batch_name)), batch_name
        )


class ForecastHistory:
    """All finite predictions logged so far, stored by forecast target date."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"{SCHEMAS['forecast_log']}, forecast_ts timestamp_ntz, {DATE_COLUMNS}"
        self.table = BatchTable(
            spark, path, schema, **build_daily_layout("market_id", "forecast_ts")
        )

    def add(self, forecast_log: DataFrame, batch_name: str) -> DataFrame:
        """Append a batch of the forecast log and return the rows written."""
        valid_forecasts = with_forecast_time(forecast_log).filter(
            F.col("prediction").isNotNull()
        )
        self.table.write(
            add_date_columns(valid_forecasts.distinct(), "forecast_ts"), batch_name
        )
        return self.table.read_batch(batch_name)

    def matching(self, lookup_keys: DataFrame, days: Collection[date]) -> DataFrame:
        """Return the distinct predictions for ``days`` that match ``lookup_keys``."""
        return filter_matching_rows(self.table.read(), lookup_keys, days).distinct()
