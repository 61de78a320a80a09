"""Tests that write, training and streaming jobs handle empty input tables."""

import pytest

from wattahead.plans import ingestion, publishing, scoring
from wattahead.streaming import jobs


@pytest.mark.parametrize(
    "job",
    [
        ingestion.ingest_region_csv,
        ingestion.stitch_snapshots,
        ingestion.refresh_hourly_table,
        publishing.encode_records,
        publishing.write_forecasts,
        scoring.forecast_from_saved_models,
        jobs.stream_price_changes,
    ],
)
def test_empty_input_produces_empty_output(spark, empty_dir, out_dir, job):
    for _ in range(2):
        assert job(spark, empty_dir, out_dir=out_dir).collect() == []
