"""Tests for the clean readings upsert."""

from tests.support import at, rows
from wattahead.sources.batches import KeyedTable
from wattahead.sources.tables import SCHEMAS
from wattahead.streaming.tables import CleanReadings


def test_upsert_rewrites_only_incoming_readings_without_window(
    spark, out_dir, monkeypatch, capsys
):
    original_write = KeyedTable.write
    sink = CleanReadings(spark, out_dir)
    monkeypatch.setattr(
        KeyedTable, "write", lambda *args: args[1].explain() or original_write(*args)
    )
    for batch_id, prices in enumerate([(5.0, 6.0), (5.0, 5.0), (5.0,)]):
        readings = [
            (1, at(0), "Actual", price, None, at(3 - batch_id)) for price in prices
        ]
        sink.apply(
            spark.createDataFrame(readings, SCHEMAS["market_readings"]), str(batch_id)
        )
    assert "Window" not in capsys.readouterr().out
    assert sink.table.read_batch("2").count() == 1
    actual = rows(
        sink.table.read(), "price", "n_deliveries", "first_received_at", "is_late"
    )
    assert actual == [(5.0, 4, at(1), False), (6.0, 1, at(3), True)]
