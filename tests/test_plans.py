"""Tests for the physical plan properties that jobs need to scale to large data."""

import re
from datetime import date
from pathlib import Path

import pytest

from tests.support import assert_tables_equal, at
from wattahead.operators.joins import skew_join_summary
from wattahead.plans import accuracy, audits, features, prices, scoring, series
from wattahead.sources.tables import join_dataset_locations, read_table
from wattahead.streaming.state import ReadingSums


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def no_small_tables(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_scan_pushes_down_filters_and_prunes_columns(spark, odd_dir, plan_of):
    scan = series.scan_series(spark, odd_dir, at(0), at(5), dataset_ids=[1, 2])
    plan = plan_of(scan, "formatted")
    filters, schema = re.findall(r"(?:PushedFilters|ReadSchema): .*", plan)
    assert all(
        f in filters for f in ("GreaterThanOrEqual(ts", "LessThan(ts", "In(dataset_id")
    )
    assert "received_at" not in schema


def test_features_scan_each_feed_once_and_shuffle_by_market_once(
    spark, odd_dir, plan_of
):
    df = features.feature_table(spark, odd_dir)
    plan = plan_of(df)
    details = plan_of(df, "formatted")
    assert [
        details.count(f"{feed}_readings.parquet") for feed in ("market", "weather")
    ] == [1, 1]
    assert "description" not in details
    assert (
        len(re.findall(r"Exchange hashpartitioning\(market_id#\d+L, \d+\)", plan)) == 1
    )
    assert not re.search("Python|Arrow|Pandas", plan)


@pytest.mark.parametrize(
    "job",
    [
        series.fill_gaps,
        series.holiday_flags,
        series.horizon_pairs,
        audits.check_signals,
        audits.feed_quality_report,
        features.correlation_matrix,
        features.top_correlated,
        prices.calendar_price_profile,
        prices.weather_lead_correlation,
        accuracy.best_model,
        accuracy.selection_replay,
        scoring.score_saved_linear,
    ],
)
def test_no_broadcast_cartesian_or_single_partition(
    spark, odd_dir, plan_of, no_small_tables, job
):
    assert not re.search(
        "Broadcast|Cartesian|SinglePartition", plan_of(job(spark, odd_dir))
    )


def test_catalog_and_aggregate_joins_split_skewed_partitions(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "100k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    readings = session.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS dataset_id", "md5(string(id)) AS note"
    )
    catalog = session.range(1000).selectExpr(
        "id dataset_id", "id market_id", "'SA' region"
    )
    counts = readings.groupBy("dataset_id").count()
    for joined in (
        join_dataset_locations(readings, catalog),
        skew_join_summary(readings, counts, ["dataset_id"]),
    ):
        result = joined.selectExpr("count(*)", "max(note)")
        assert result.collect()[0][0] == 90_000
        assert "skew=true" in plan_of(result)


def test_resample_partially_aggregates_before_shuffle_on_timestamp(
    spark, odd_dir, plan_of
):
    lines = plan_of(series.resample_hourly(spark, odd_dir)).splitlines()
    first_shuffle = max(i for i, line in enumerate(lines) if "Exchange" in line)
    assert " ts#" in lines[first_shuffle] and "partial_avg" in lines[first_shuffle + 1]


def test_state_scan_is_pruned_to_requested_days(spark, odd_dir, out_dir, plan_of):
    sums = ReadingSums(spark, out_dir, "dataset_id bigint", ["price"])
    affected_keys = sums.add(read_table(spark, odd_dir, "market_readings"), "all")
    plan = plan_of(
        sums.hourly_means(affected_keys.drop("day"), [date(2020, 1, 2)]), "formatted"
    )
    assert re.search(r"PartitionFilters: .*month#\d+ = 2020-01-01", plan)
    assert re.search(r"PushedFilters: .*EqualTo\(day,2020-01-02\)", plan)


def test_scan_prunes_day_partitions_to_time_range(spark, odd_dir, tmp_path, plan_of):
    readings = read_table(spark, odd_dir, "market_readings").selectExpr(
        "*", "date(ts) AS day"
    )
    readings.write.partitionBy("day").parquet(f"{tmp_path}/market_readings.parquet")
    scan = series.scan_series(spark, str(tmp_path), at(0), at(5))
    assert re.search(
        r"PartitionFilters: .*day#\d+ <= 2019-11-11", plan_of(scan, "formatted")
    )
    assert_tables_equal(scan, series.scan_series(spark, odd_dir, at(0), at(5)))


def test_compare_series_pushes_down_time_range(spark, odd_dir, plan_of):
    plan = plan_of(series.compare_series(spark, odd_dir), "formatted")
    assert (
        len(re.findall(r"PushedFilters: .*GreaterThanOrEqual\(ts.*LessThan\(ts", plan))
        == 2
    )


def test_smoothing_udf_receives_only_bundled_columns_with_gaps(spark, odd_dir, plan_of):
    plan = plan_of(features.fill_gaps_smoothing(spark, odd_dir))
    assert re.search(
        r"(?s)FlatMapGroupsInArrow \[market_id#\d+L, bundle#.*LeftSemi", plan
    )


def test_features_shuffle_each_feed_once_before_hourly_aggregation(
    spark, odd_dir, plan_of
):
    assert (
        plan_of(features.snapshot(spark, odd_dir)).count("Exchange hashpartitioning")
        == 3
    )
