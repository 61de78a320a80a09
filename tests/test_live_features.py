"""Tests that building live features shuffles the stored hourly rows only once."""

from tests.support import at
from wattahead.operators.features import FEED_SIGNALS, build_snapshot_from_hourly
from wattahead.sources.tables import read_table
from wattahead.streaming.tables import LiveForecasts


def test_version_resolution_and_features_share_one_shuffle(
    spark, empty_dir, out_dir, capsys
):
    live_forecasts = LiveForecasts(
        read_table(spark, empty_dir, "saved_models"), out_dir
    )
    feeds_df = spark.range(1).selectExpr(
        *("1L AS market_id", "'NSW' AS region"),
        *[f"TIMESTAMP_NTZ '{at(0)}' AS {name}" for name in ("ts", "received_at")],
        *[f"1d AS {signal}" for signal in FEED_SIGNALS],
    )
    for batch_id in ("first", "again"):
        live_forecasts._hourly.apply(feeds_df, batch_id)
    markets_df = feeds_df.selectExpr(
        "market_id", "ts AS first_ts", "ts AS needed_from", f"{2**40 - 1} AS seen"
    )
    hourly_df = live_forecasts._needed_hours(markets_df)
    build_snapshot_from_hourly(hourly_df).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    assert [row.n_rows for row in hourly_df.collect()] == [2]
