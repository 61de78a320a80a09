"""Tests that keyed table reads skip unnecessary sorts when keys are unique within each batch."""

from tests.support import rows
from wattahead.sources.batches import KeyedTable


def test_read_skips_sort_for_one_batch_and_sorts_once_for_multiple(
    spark, out_dir, capsys
):
    table = KeyedTable(spark, out_dir, "id bigint, v int", ["id"], unique_batches=True)
    for n_sorts, expected in enumerate([[(0, 0), (1, 0)], [(0, 0), (1, 1), (2, 1)]]):
        table.write(
            spark.range(n_sorts, n_sorts + 2).selectExpr("id", f"{n_sorts} AS v")
        )
        table.read().explain()
        assert capsys.readouterr().out.count("Sort [") == n_sorts
        assert rows(table.read()) == expected
