"""Jobs that ingest API responses, CSV exports and late-arriving data into tables."""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattahead.domain import ACTUAL, FORECAST, MARKET_SIGNALS, WEATHER_SIGNALS
from wattahead.functions.metrics import is_zero
from wattahead.functions.names import region_of
from wattahead.operators.clean import filter_period_type, to_long
from wattahead.operators.features import MARKET_KEY, MARKET_REGION_KEY, align_tables
from wattahead.operators.resample import non_null_hourly_means, resample_mean
from wattahead.operators.windows import keep_latest_per_key
from wattahead.session import materialize, output_dir
from wattahead.sources import region_csv, responses, snapshots
from wattahead.sources.batches import BatchTable, KeyedTable, save_version
from wattahead.sources.tables import (
    join_dataset_locations,
    read_feed,
    read_dataset_locations,
    read_table,
)
from wattahead.streaming.state import HourlyMeans

# Weather history sources, highest priority first.
WEATHER_SOURCES = ("readings", "responses", "csv")
_WEEK = timedelta(days=7)


def ingest_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode stored API responses into a readings table, keeping the latest fetch per key."""
    store = responses.ResponseStore(spark, output_dir(spark, out_dir))
    store.load(read_table(spark, data_dir, "api_responses"))
    return store.readings.read().drop("fetched_at")


def ingest_region_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write regional CSV exports to the landing zone and load each file once into a typed table."""
    landing_zone = region_csv.CsvLandingZone(spark, output_dir(spark, out_dir))
    landing_zone.deliver(read_table(spark, data_dir, "csv_files"))
    landing_zone.load()
    return landing_zone.readings()


def stitch_snapshots(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild each market's features and targets from saved snapshots with differing schemas."""
    out_dir = output_dir(spark, out_dir)
    files = read_table(spark, data_dir, "snapshot_files")
    lines = materialize(snapshots.parse_snapshots(files))
    save_version(lines.filter(F.col("reason").isNotNull()), f"{out_dir}/quarantine")
    # Range partitioning keeps each history sorted across files without one task writing all of it.
    sort_cols = ("kind", "market_id", "ts")
    ordered = (
        snapshots.union_snapshots(files, lines)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    return save_version(ordered, f"{out_dir}/stitched", partition_by=["kind"])


def align_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot history usable for training: hours with both features and targets."""
    files = read_table(spark, data_dir, "snapshot_files")
    history = materialize(
        snapshots.union_snapshots(files, materialize(snapshots.parse_snapshots(files)))
    )
    features, targets = align_tables(
        *[history.filter(F.col("kind") == kind) for kind in snapshots.KINDS], MARKET_KEY
    )
    aligned = features.union(targets).drop("ts_rank")
    return aligned.withColumn("region", region_of(F.col("column_name")))


def refresh_hourly_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    until: date = date.max,
) -> DataFrame:
    """Merge weekly loads into the hourly electricity table, updating earlier hours with late data.

    Each row is loaded once. Rows added to an already loaded week are applied as an additional
    batch for that week. Weeks that end after ``until`` are deferred to a later run.
    """
    out_dir = output_dir(spark, out_dir)
    hourly = HourlyMeans(
        spark, out_dir, "dataset_id bigint, period_type string", MARKET_SIGNALS
    )
    readings = filter_period_type(
        read_table(spark, data_dir, "market_readings"), ACTUAL, FORECAST
    )
    load_week = F.col("load")
    eligible = readings.withColumn("load", _week_start(F.col("received_at"))).filter(
        load_week <= until - _WEEK
    )
    # Partition staged rows by load week so that no load scans the whole feed.
    staging_table = BatchTable(
        spark, f"{out_dir}/loads", eligible.schema, partition_by=["load"]
    )

    def apply_latest_batch() -> None:
        for batch_name in staging_table.names()[-1:]:
            batch = staging_table.read_batch(batch_name)
            for week_start in sorted(batch.agg(F.collect_set(load_week)).first()[0]):
                if not hourly.table.has(f"{week_start}.{batch_name}"):
                    hourly.apply(
                        batch.filter(load_week == week_start),
                        f"{week_start}.{batch_name}",
                    )

    apply_latest_batch()
    if (pending := _find_unstaged_rows(eligible, staging_table)) is not None:
        staging_table.write(pending, str(len(staging_table.names())))
        apply_latest_batch()
    return hourly.table.read().select(
        *hourly.table.key,
        *MARKET_SIGNALS,
        "n_rows",
        _week_start(F.col("first_received_at")).alias("first_load"),
        _week_start(F.col("last_received_at")).alias("last_load"),
    )


def backfill_weather_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the hourly weather history, using the highest-priority source for each reading."""
    key_cols = [*MARKET_REGION_KEY, "signal_name", "ts"]
    source = F.col("source_name")

    def means_by_source(signal: str) -> Column:
        means = [
            F.max(F.when(source == name, F.col(signal))) for name in WEATHER_SOURCES
        ]
        return F.array(*means).alias(signal)

    # Combine sources before unpivoting the signals to keep the grouping key cardinality low.
    hourly = (
        _hourly_weather_by_source(spark, data_dir)
        .groupBy(*MARKET_REGION_KEY, "ts")
        .agg(*map(means_by_source, WEATHER_SIGNALS))
    )
    candidates = [F.col("reading")[i] for i in range(len(WEATHER_SOURCES))]
    source_names = [
        F.when(value.isNotNull(), name)
        for value, name in zip(candidates, WEATHER_SOURCES)
    ]
    merged = (
        to_long(hourly, MARKET_REGION_KEY, WEATHER_SIGNALS)
        .select(
            *key_cols,
            F.coalesce(*candidates).alias("reading"),
            F.coalesce(*source_names).alias("source_name"),
            sum(value.isNotNull().cast("int") for value in candidates).alias(
                "n_sources"
            ),
        )
        .filter("n_sources > 0")
    )
    path = f"{output_dir(spark, out_dir)}/history"
    history = KeyedTable(spark, path, merged.schema, key_cols, unique_batches=True)
    existing = history.read()
    unchanged = [
        merged[name] == existing[name]
        for name in (*key_cols, "source_name", "n_sources")
    ]
    unchanged.append(is_zero(merged["reading"] - existing["reading"]))
    history.write(merged.join(existing, unchanged, "left_anti"))
    return history.read()


def _hourly_weather_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    def resample_hourly(df: DataFrame) -> DataFrame:
        return resample_mean(df, MARKET_REGION_KEY, WEATHER_SIGNALS).drop("n_rows")

    def pivot_signal(signal: str) -> Column:
        return F.when(F.col("signal_name") == signal, F.col("reading")).alias(signal)

    decoded = responses.decode_responses(
        read_table(spark, data_dir, "api_responses")
    ).filter(
        (F.col("period_type") == responses.ALL_PERIODS)
        & F.col("signal_name").isin(*responses.WEATHER_SIGNAL_ALIASES)
    )
    api_readings = join_dataset_locations(
        keep_latest_per_key(decoded, responses.READING_KEY, responses.FETCH_ORDER),
        read_dataset_locations(spark, data_dir),
    ).replace(responses.WEATHER_SIGNAL_ALIASES, subset=["signal_name"])
    csv_exports = read_table(spark, data_dir, "csv_files").filter(
        F.col("file_name").startswith("weather-")
    )
    sources = (
        resample_hourly(read_feed(spark, data_dir, "weather_readings")),
        non_null_hourly_means(
            api_readings, [*MARKET_REGION_KEY, "signal_name"], "reading"
        ).select(*MARKET_REGION_KEY, "ts", *map(pivot_signal, WEATHER_SIGNALS)),
        resample_hourly(
            region_csv.filter_valid_lines(region_csv.parse_files(csv_exports))
        ),
    )
    tagged = [
        df.withColumn("source_name", F.lit(name))
        for name, df in zip(WEATHER_SOURCES, sources)
    ]
    return reduce(DataFrame.unionByName, tagged)


def _find_unstaged_rows(
    incoming: DataFrame, staging_table: BatchTable
) -> DataFrame | None:
    """Return the rows not yet staged, if any. Only weeks whose row count grew are compared."""
    if not staging_table.names():
        return incoming
    staged = staging_table.read()
    count_deltas = incoming.selectExpr("load", "1 AS change").union(
        staged.selectExpr("load", "-1")
    )
    increases = (
        count_deltas.groupBy("load")
        .agg(F.sum("change").alias("change"))
        .filter("change > 0")
    )
    changed_weeks = [row.load for row in increases.collect()]
    week_filter = F.col("load").isin(changed_weeks)
    return (
        incoming.filter(week_filter).exceptAll(staged.filter(week_filter))
        if changed_weeks
        else None
    )


def _week_start(ts: Column) -> Column:
    return F.trunc(ts.cast("date"), "week")
