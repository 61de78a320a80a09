"""Tests that the market lookup uses a broadcast join to avoid shuffling readings."""

import pytest

from wattahead.operators import joins
from wattahead.sources.tables import read_feed


@pytest.mark.parametrize(
    "threshold, most, shuffled",
    [("10k", 30, False), ("10k", 29, True), ("-1", 30, True)],
)
def test_large_catalog_is_broadcast_when_few_datasets_have_market_and_region(
    spark, tmp_path, capsys, monkeypatch, threshold, most, shuffled
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", most)
    ids_df = session.range(0, 30_000, 1, 1).toDF("dataset_id")
    ids_df.write.parquet(f"{tmp_path}/market_readings.parquet")
    catalog_df = ids_df.selectExpr(
        "*", "if(dataset_id < 30, 1L, NULL) AS market_id", "'SA' AS region"
    )
    catalog_df.write.parquet(f"{tmp_path}/datasets.parquet")
    feed_df = read_feed(session, str(tmp_path), "market_readings")
    feed_df.explain()
    assert ("hashpartitioning" in capsys.readouterr().out) == shuffled
    assert feed_df.count() == 30
