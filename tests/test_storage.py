"""Tests for output tables and for resolving the output and shared directories."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.support import rows
from wattahead.session import (
    OUTPUT_DIR_SETTING,
    SHARED_DIR_SETTING,
    output_dir,
    shared_dir,
)
from wattahead.sources.batches import (
    BatchTable,
    KeyedTable,
    save_version,
    save_if_absent,
)

SCHEMA = "k int, version int, v string"


def test_named_batch_write_is_idempotent(spark, out_dir):
    table = BatchTable(spark, out_dir, SCHEMA)
    assert rows(table.read()) == [] and table.read().columns == ["k", "version", "v"]
    for name, value in (("b", "first"), ("a", "second"), ("b", "again")):
        table.write(spark.createDataFrame([(1, 1, value)], SCHEMA), name)
    assert table.names() == ["b", "a"]
    assert rows(table.read(), "v") == [("first",), ("second",)]
    with pytest.raises(ValueError, match="folder name"):
        table.write(table.read(), "../elsewhere")


def test_uncommitted_batches_are_ignored(spark, out_dir):
    table = BatchTable(spark, out_dir, SCHEMA)
    df = spark.createDataFrame([(1, 1, "x")], SCHEMA)
    no_marker_writer = df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    no_marker_writer.parquet(f"{out_dir}/batch=000000000-00000000-a")
    with pytest.raises(Exception, match="executor lost"):
        table.write(
            df.withColumn("v", F.raise_error("executor lost").cast("string")), "a"
        )
    assert table.names() == []
    table.write(df, "a")
    assert rows(table.read()) == [(1, 1, "x")]


def test_upserts_resolve_by_precedence_then_write_order_across_compaction(
    spark, out_dir
):
    table = KeyedTable(spark, out_dir, SCHEMA, ["k"], ["version"])
    table.write(
        spark.createDataFrame([(1, 2, "kept"), (2, 1, "replaced")], SCHEMA), "a"
    )
    table.write(spark.createDataFrame([(1, 1, "stale"), (2, 1, "later")], SCHEMA), "b")
    table.compact(["k"])
    assert rows(table.read(), "k", "v") == [(1, "kept"), (2, "later")]
    assert table.history().count() == 2
    table.write(spark.createDataFrame([(2, 1, "replayed")], SCHEMA), "a")
    table.write(spark.createDataFrame([(1, 2, "newest")], SCHEMA), "c")
    assert rows(table.read(), "k", "v") == [(1, "newest"), (2, "later")]


def test_auto_compaction_bounds_directories_scanned(spark, out_dir):
    table = BatchTable(spark, out_dir, "id bigint", compact_by=["id"], compact_after=8)
    dir_counts = []
    for i in range(30):
        table.write(spark.range(i, i + 1, 1, 1), str(i))
        dir_counts.append(
            len({Path(file).parent for file in table.read().inputFiles()})
        )
    table.write(spark.range(99), "3")
    assert max(dir_counts) == 9 and rows(table.read()) == [(i,) for i in range(30)]
    assert rows(table.read_batch("29")) == [(29,)] and len(table.names()) == 30


def test_save_if_absent_keeps_first_and_save_version_returns_latest(spark, out_dir):
    assert [
        save_if_absent(spark.range(n), f"{out_dir}/once").count() for n in (1, 2)
    ] == [1, 1]
    assert [
        save_version(spark.range(n), f"{out_dir}/each").count() for n in (1, 2)
    ] == [1, 2]


def test_output_dir_defaults_to_session_config():
    session = Mock(conf={SHARED_DIR_SETTING: "hdfs://cluster/shared/"})
    first = output_dir(session, None)
    second = output_dir(session, None)
    assert first.startswith("hdfs://cluster/shared/wattahead-") and first != second
    assert output_dir(session, Path("/named")) == "/named"
    session.conf[OUTPUT_DIR_SETTING] = "hdfs://cluster/results"
    assert output_dir(session, None).startswith("hdfs://cluster/results/wattahead-")


def test_shared_dir_raises_on_cluster_when_not_configured():
    session = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match=SHARED_DIR_SETTING):
        shared_dir(session)
