"""Tests that ingestion quarantines invalid input and is idempotent and resumable."""

from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import assert_tables_equal, rows, run_sql
from wattahead.domain import NETWORK_INPUTS, TARGETS
from wattahead.plans import features, ingestion, ingestion_sql
from wattahead.sources import region_csv
from wattahead.sources.responses import ResponseStore
from wattahead.sources.tables import read_table


def count_quarantine_reasons(quarantine_df) -> Counter:
    return Counter(row.reason for row in quarantine_df.collect())


def test_response_loads_are_idempotent_and_order_independent(spark, odd_dir, out_dir):
    responses_df = read_table(spark, odd_dir, "api_responses")
    store = ResponseStore(spark, out_dir)
    for condition in ("> 3", "IN (2, 3, 9)", "<= 3", "= 1"):
        store.load(responses_df.filter(f"response_id {condition}"))
    expected = run_sql(odd_dir, ingestion_sql.INGEST_RESPONSES)
    assert_tables_equal(store.readings.read().drop("fetched_at"), expected)
    assert count_quarantine_reasons(store.quarantine.read()) == {
        "failed": 3,
        "ragged": 3,
        "capped": 2,
    }
    paths_before = sorted(Path(out_dir).rglob("*"))
    store.load(responses_df)
    assert sorted(Path(out_dir).rglob("*")) == paths_before


def test_csv_files_are_loaded_exactly_once(spark, odd_dir, out_dir):
    files_df = read_table(spark, odd_dir, "csv_files")
    landing_zone = region_csv.CsvLandingZone(spark, out_dir)
    landing_zone.deliver(files_df.filter("file_id < 1"))
    landing_zone.load()
    landing_zone.deliver(files_df.filter("file_id < 3"))
    for _ in range(2):
        result_df = ingestion.ingest_region_csv(spark, odd_dir, out_dir)
        assert_tables_equal(
            result_df, run_sql(odd_dir, ingestion_sql.INGEST_REGION_CSV)
        )
    partitions = {file.parent.name for file in Path(out_dir, "inbox").rglob("part-*")}
    assert partitions == {"feed=electricity", "feed=weather"}
    assert spark.read.parquet(f"{out_dir}/files").count() == files_df.count()
    assert count_quarantine_reasons(landing_zone.quarantine()) == {
        "unknown_file": 4,
        "field_count": 3,
        "invalid_time": 3,
    }


def test_file_names_are_validated_and_preserved_in_quarantine(spark, out_dir):
    # The file names and malformed lines are synthetic test data.
    long_name = f"electricity-{'A' * 300}.csv"
    invalid_names = [f"electricity-{'A' * 184}.csv.bak", "électricity-SA.csv", "a/b=c"]
    body = 'h\r\n9/11/2019 11:00,"1, 2\r\n9/11/2019 11:00,1,2,\nnever,,2\n\n9/11/2019 12:00,3\r4,'
    files = [
        (file_id, 1, name, body)
        for file_id, name in enumerate([long_name, *invalid_names])
    ]
    landing_zone = region_csv.CsvLandingZone(spark, out_dir)
    landing_zone.deliver(
        spark.createDataFrame(files, ["file_id", "market_id", "file_name", "body"])
    )
    landing_zone.load()
    assert rows(
        landing_zone.readings(), "ts", "region", "price", "scheduled_generation"
    ) == [
        (datetime(2019, 11, 9, 11), "A" * 300, None, 2),
        (datetime(2019, 11, 9, 12), "A" * 300, None, None),
    ]
    assert rows(
        landing_zone.quarantine(), "file_id", "line_no", "file_name", "line", "reason"
    ) == [
        (0, 3, long_name, "9/11/2019 11:00,1,2,", "field_count"),
        (0, 4, long_name, "never,,2", "invalid_time"),
        (0, 5, long_name, "", "field_count"),
        *[
            (file_id, None, name, None, "unknown_file")
            for file_id, name in enumerate(invalid_names, 1)
        ],
    ]


def test_reads_csv_files_from_directory(spark, tmp_path):
    (tmp_path / "electricity-SA.csv").write_text(
        "any,header\n9/11/2019 11:00,80.5,1200\n"
    )
    parsed_df = region_csv.parse_files(region_csv.read_folder(spark, str(tmp_path)))
    assert rows(
        region_csv.filter_valid_lines(parsed_df),
        "feed",
        "region",
        "ts",
        "price",
        "pressure",
    ) == [("electricity", "SA", datetime(2019, 11, 9, 11), 80.5, None)]


def test_merged_snapshots_are_written_in_timestamp_order(spark, odd_dir, out_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ingestion.stitch_snapshots(session, odd_dir, out_dir)
    quarantine_df = spark.read.parquet(f"{out_dir}/quarantine")
    assert count_quarantine_reasons(quarantine_df) == {
        "field_count": 1,
        "invalid_time": 2,
    }
    files = list(Path(out_dir, "stitched").rglob("part-*"))
    assert {file.parent.name for file in files} == {"kind=features", "kind=targets"}
    written_keys = [
        (file.parent.name, row["market_id"], row["ts"])
        for file in sorted(files)
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert len(files) > 2 and written_keys == sorted(written_keys)


def test_weekly_loads_are_resumable_and_idempotent(spark, odd_dir, out_dir):
    def list_batches():
        return sorted(
            path.parent.name for path in Path(out_dir, "hourly").glob("*/_SUCCESS")
        )

    partial_df = ingestion.refresh_hourly_table(
        spark, odd_dir, out_dir, until=date(2019, 11, 20)
    )
    assert max(row.last_load for row in partial_df.collect()) == date(2019, 11, 11)
    initial = list_batches()
    ingestion.refresh_hourly_table(spark, odd_dir, out_dir)
    final = list_batches()
    result_df = ingestion.refresh_hourly_table(spark, odd_dir, out_dir)
    assert (
        list_batches() == final
        and final[: len(initial)] == initial
        and len(final) > len(initial)
    )
    assert_tables_equal(result_df, run_sql(odd_dir, ingestion_sql.REFRESH_HOURLY_TABLE))


def test_repeated_backfill_writes_no_new_rows(spark, odd_dir, out_dir):
    initial_df = ingestion.backfill_weather_history(spark, odd_dir, out_dir)
    assert {row.source_name for row in initial_df.collect()} == set(
        ingestion.WEATHER_SOURCES
    )
    assert_tables_equal(
        ingestion.backfill_weather_history(spark, odd_dir, out_dir),
        initial_df,
        tolerance=0,
    )
    assert spark.read.parquet(f"{out_dir}/history").count() == initial_df.count()


def test_snapshot_csv_has_timestamp_as_first_column(spark, odd_dir, out_dir):
    features.feature_snapshot(spark, odd_dir, out_dir)
    header = (
        next(Path(out_dir, "targets").rglob("part-*.csv")).read_text().splitlines()[0]
    )
    assert header.split(",") == ["ts", "market_id", *TARGETS]


def test_saved_vectors_store_input_names_in_column_metadata(spark, odd_dir, out_dir):
    features.network_inputs(spark, odd_dir, out_dir)
    saved_df = spark.read.parquet(f"{out_dir}/network_inputs")
    assert saved_df.schema["inputs"].metadata["names"] == list(NETWORK_INPUTS)
