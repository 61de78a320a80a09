"""Tests that streaming results are independent of arrival order, batching and query restarts."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import assert_tables_equal, at, rows, run_sql, stop_at_write
from wattahead.domain import WEATHER_SIGNALS
from wattahead.operators.features import union_feeds
from wattahead.plans import ingestion, ingestion_sql
from wattahead.sources.tables import (
    SCHEMAS,
    join_dataset_locations,
    read_feed,
    read_table,
)
from wattahead.streaming import feeds, jobs, jobs_sql, tables
from wattahead.streaming.state import HourlyMeans


@pytest.mark.parametrize(
    "job, sql, table",
    [
        (jobs.stream_ingest_readings, jobs_sql.STREAM_INGEST_READINGS, "clean"),
        (jobs.stream_hourly_means, jobs_sql.STREAM_HOURLY_MEANS, "hourly"),
        (jobs.stream_join_feeds, jobs_sql.STREAM_JOIN_FEEDS, "hourly"),
        (jobs.stream_price_changes, jobs_sql.STREAM_PRICE_CHANGES, "changes"),
        (jobs.stream_forecast_errors, jobs_sql.STREAM_FORECAST_ERRORS, "errors"),
        (jobs.stream_latest_forecast, jobs_sql.STREAM_LATEST_FORECAST, "latest"),
        (jobs.stream_live_forecast, jobs_sql.STREAM_LIVE_FORECAST, "forecasts"),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_restarted_stream_writes_exactly_once(spark, odd_dir, out_dir, job, sql, table):
    for after_write in (False, True):
        with stop_at_write(table, "stream-1", after_write):
            job(spark, odd_dir, out_dir)
    assert_tables_equal(job(spark, odd_dir, out_dir), run_sql(odd_dir, sql))
    assert len(list(Path(out_dir, table).glob("*/_SUCCESS"))) == 3


@pytest.mark.parametrize(
    "job, sql, single_file",
    [
        (ingestion.refresh_hourly_table, ingestion_sql.REFRESH_HOURLY_TABLE, False),
        (jobs.stream_ingest_readings, jobs_sql.STREAM_INGEST_READINGS, False),
        (jobs.stream_hourly_means, jobs_sql.STREAM_HOURLY_MEANS, False),
        (jobs.stream_hourly_means, jobs_sql.STREAM_HOURLY_MEANS, True),
        (jobs.stream_join_feeds, jobs_sql.STREAM_JOIN_FEEDS, False),
        (jobs.stream_price_changes, jobs_sql.STREAM_PRICE_CHANGES, False),
        (jobs.stream_forecast_errors, jobs_sql.STREAM_FORECAST_ERRORS, False),
        (jobs.stream_latest_forecast, jobs_sql.STREAM_LATEST_FORECAST, False),
        (jobs.stream_live_forecast, jobs_sql.STREAM_LIVE_FORECAST, False),
    ],
    ids=lambda value: getattr(value, "__name__", "single_file" * (value is True)),
)
def test_rerun_ingests_newly_arrived_rows(
    spark, odd_dir, tmp_path, job, sql, single_file
):
    def write_inputs(part: int) -> None:
        for path in Path(odd_dir).iterdir():
            table = pq.read_table(path)
            target = tmp_path / path.name
            # Interleave the two parts so the second updates weeks and hours already stored.
            first_part_mask = np.arange(len(table)) % 3 > 0
            if path.stem not in feeds.ARRIVAL_TIME_COLUMNS:
                pq.write_table(table, target)
            elif single_file:
                pq.write_table(table if part else table.filter(first_part_mask), target)
            else:
                target.mkdir(exist_ok=True)
                pq.write_table(
                    table.filter(first_part_mask != part), target / f"{part}.parquet"
                )

    for part in (0, 1):
        write_inputs(part)
        result = job(spark, str(tmp_path), f"{tmp_path}/out")
    assert_tables_equal(result, run_sql(odd_dir, sql))


@pytest.mark.parametrize(
    "live_table, source, sql",
    [
        (tables.CleanReadings, "market_readings", jobs_sql.STREAM_INGEST_READINGS),
        (tables.PriceChanges, "market_readings", jobs_sql.STREAM_PRICE_CHANGES),
        (tables.LatestForecasts, "forecast_log", jobs_sql.STREAM_LATEST_FORECAST),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_order_and_compaction_do_not_affect_result(
    spark, odd_dir, out_dir, live_table, source, sql
):
    sink = live_table(spark, out_dir)
    for component in vars(sink).values():
        object.__setattr__(getattr(component, "table", component), "compact_after", 2)
    batches = read_table(spark, odd_dir, source).randomSplit(
        [0.01, 0.69, 0.29, 0.01], seed=5
    )
    for batch_id, batch in enumerate([*batches, batches[0].limit(0)]):
        sink.apply(batch, str(batch_id))
    assert_tables_equal(sink.table.read().drop("day", "month"), run_sql(odd_dir, sql))
    assert any(Path(sink.table.path).glob("*compacted*/_SUCCESS"))


@pytest.mark.parametrize("order", [1, -1])
def test_forecasts_and_actuals_join_in_either_arrival_order(
    spark, odd_dir, out_dir, order
):
    readings, datasets, forecasts = (
        read_table(spark, odd_dir, name)
        for name in ("market_readings", "datasets", "forecast_log")
    )
    events = forecasts.unionByName(
        join_dataset_locations(readings, datasets), allowMissingColumns=True
    )
    sink = tables.DailyErrors(spark, out_dir)
    batch_filters = ["run_id IS NOT NULL", "minute(ts) = 0", "minute(ts) > 0"]
    for batch_id, batch_filter in enumerate(batch_filters[::order]):
        sink.apply(events.filter(batch_filter), str(batch_id))
    assert_tables_equal(
        sink.table.read(), run_sql(odd_dir, jobs_sql.STREAM_FORECAST_ERRORS)
    )


def test_late_reading_updates_only_its_hour_and_the_next(spark, out_dir):
    def apply_batch(name, *prices):
        records = [
            (1, at(hour), "Actual", float(price), None, at(99))
            for hour, price in prices
        ]
        sink.apply(spark.createDataFrame(records, SCHEMAS["market_readings"]), name)
        return rows(sink.table.read_batch(name), "ts", "price", "d_price")

    sink = tables.PriceChanges(spark, out_dir)
    apply_batch("on-time", *[(hour, hour) for hour in range(20, 30)])
    assert apply_batch("late", (23, 43)) == [(at(23), 33, 11), (at(24), 24, -9)]
    assert apply_batch("earlier", (18, 1)) == [(at(18), 1, None), (at(19), None, None)]
    assert apply_batch("later", (31, 1)) == [(at(30), None, None), (at(31), 1, None)]


def test_live_forecasts_need_only_recent_hours_despite_late_data(
    spark, sample_dir, out_dir
):
    readings = union_feeds(
        read_feed(spark, sample_dir, "market_readings"),
        read_feed(spark, sample_dir, "weather_readings"),
    )
    sink = tables.LiveForecasts(read_table(spark, sample_dir, "saved_models"), out_dir)
    for batch_id, batch in enumerate(
        readings.randomSplit([0.995, 0.004, 0.001], seed=5)
    ):
        sink.apply(batch, str(batch_id))
    assert_tables_equal(
        sink.table.read(), run_sql(sample_dir, jobs_sql.STREAM_LIVE_FORECAST)
    )
    assert (
        spark.read.parquet(f"{out_dir}/starts")
        .agg(F.max("needed_from"))
        .first()[0]
        .year
        == 2020
    )


def test_every_row_is_counted_or_quarantined(spark, odd_dir, out_dir):
    clean_df = jobs.stream_ingest_readings(spark, odd_dir, out_dir)
    quarantine_df = tables.CleanReadings(spark, out_dir).quarantine.read()
    assert {row.reason for row in quarantine_df.collect()} == {
        "unknown_period_type",
        "no_values",
    }
    n_rows = read_table(spark, odd_dir, "market_readings").count()
    assert (
        clean_df.agg(F.sum("n_deliveries")).first()[0] + quarantine_df.count() == n_rows
    )


def test_running_query_processes_new_files(spark, odd_dir, out_dir, tmp_path):
    landing_dir = str(tmp_path / "landing")
    weather = read_table(spark, odd_dir, "weather_readings")
    first_batch, second_batch = weather.randomSplit([1.0, 1.0], seed=5)
    first_batch.write.parquet(landing_dir)
    hourly = HourlyMeans(spark, out_dir, "dataset_id bigint", WEATHER_SIGNALS)
    stream = feeds.read_stream(spark, landing_dir, "weather_readings")
    query = feeds.start(stream, hourly.apply, out_dir, every="200 milliseconds")
    try:
        query.processAllAvailable()
        hourly.sums.table.compact(["month", "day"])
        second_batch.write.mode("append").parquet(landing_dir)
        query.processAllAvailable()
    finally:
        query.stop()
    expected = run_sql(odd_dir, jobs_sql.STREAM_HOURLY_MEANS)
    assert_tables_equal(hourly.table.read().select(expected.column_names), expected)
