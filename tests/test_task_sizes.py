"""Tests that partition count scales with input size while partition size stays fixed."""

from wattahead.plans import accuracy
from wattahead.session import TASK_BYTES, size_tasks
from wattahead.sources import tables

MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"
INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def test_partition_count_scales_with_feed_size(spark, odd_dir, monkeypatch):
    session = spark.newSession()
    tables.read_table(session, odd_dir, "market_readings")
    assert (
        session.conf.get(MAX_PARTITION_BYTES_CONF, None)
        is session.conf.get(INITIAL_PARTITIONS_CONF, None)
        is None
    )
    for n_splits in (100, 600):
        monkeypatch.setattr(
            tables, "_stored_bytes", lambda *_, n=n_splits: n * TASK_BYTES
        )
        tables.read_table(session, odd_dir, "market_readings")
        assert int(session.conf.get(INITIAL_PARTITIONS_CONF)) == 4 * n_splits
        assert int(session.conf.get(MAX_PARTITION_BYTES_CONF)) == TASK_BYTES


def test_size_tasks_preserves_explicit_session_config(spark):
    session = spark.newSession()
    for setting in (MAX_PARTITION_BYTES_CONF, INITIAL_PARTITIONS_CONF):
        session.conf.set(setting, "7000")
    size_tasks(session, 9000 * TASK_BYTES)
    assert (
        session.conf.get(MAX_PARTITION_BYTES_CONF)
        == session.conf.get(INITIAL_PARTITIONS_CONF)
        == "7000"
    )


def test_partition_count_scales_with_forecast_log_when_feed_is_small(
    spark, odd_dir, monkeypatch
):
    def fake_stored_bytes(_, path):
        return 100 * TASK_BYTES if path.endswith("forecast_log.parquet") else 1

    session = spark.newSession()
    monkeypatch.setattr(tables, "_stored_bytes", fake_stored_bytes)
    accuracy.best_model(session, odd_dir)
    assert int(session.conf.get(INITIAL_PARTITIONS_CONF)) == 1600
    assert int(session.conf.get(MAX_PARTITION_BYTES_CONF)) == TASK_BYTES
