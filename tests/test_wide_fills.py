"""Tests for filling gaps in multiple columns at once."""

import numpy as np
import pytest

from tests.support import assert_tables_equal, at, values
from wattahead.operators import gaps
from wattahead.operators.timeline import Timeline
from wattahead.operators.windows import number_rows


def test_only_cells_near_a_gap_are_unpivoted(spark, monkeypatch):
    readings = np.random.default_rng(1).normal(size=(20, 3)).tolist()
    readings[10][1] = None
    records = [(1, at(i), *row) for i, row in enumerate(readings)]
    df = spark.createDataFrame(
        records, "id int, ts timestamp_ntz, a double, b double, c double"
    )
    original_fill, row_counts = gaps.fill_gaps, []
    monkeypatch.setattr(
        gaps,
        "fill_gaps",
        lambda *args: row_counts.append(args[0].count()) or original_fill(*args),
    )
    filled = gaps.fill_columns(df, ["id"], ["a", "b", "c"])
    assert row_counts == [20 + 5]
    assert_tables_equal(
        filled, original_fill(df, ["id"], "b").drop("fill_kind"), tolerance=0
    )


def test_fill_columns_sets_huge_method_limit_unless_configured(spark):
    session = spark.newSession()
    setting = "spark.sql.codegen.hugeMethodLimit"
    df = session.sql("SELECT 1 AS id, TIMESTAMP_NTZ '2020-01-01' AS ts, 1d AS a")
    for expected in ("8000", "9000"):
        gaps.fill_columns(df, ["id"], ["a"])
        assert session.conf.get(setting) == expected
        session.conf.set(setting, "9000")


def test_filled_rows_are_reassembled_and_numbered_with_one_sort(spark, capsys):
    records = [
        (1, at(i), None if i == 2 else float(i), None if i < 2 else 7.0)
        for i in range(5)
    ]
    df = spark.createDataFrame(records, "id int, ts timestamp_ntz, a double, b double")
    numbered = number_rows(gaps.fill_columns(df, ["id"], ["a", "b"]), ["id"])
    numbered.explain()
    post_fill_plan = capsys.readouterr().out.partition("lag(_point")[0]
    assert post_fill_plan.count("Sort [") == 1 and "Aggregate" not in post_fill_plan
    assert values(numbered, "a") == pytest.approx([0, 1, 2, 3, 4])
    assert values(numbered, "b") == [None, None, 7, 7, 7]


@pytest.mark.parametrize("value", ["NULL", "'NaN'", "'Infinity'", "'-Infinity'"])
def test_timeline_validation_rejects_null_and_non_finite_values(spark, value):
    df = spark.range(3).selectExpr(
        "1L AS market_id",
        "id AS ts",
        f"if(id = 1, double({value}), 2d) AS x",
        "5d AS price_sa",
    )
    timeline = Timeline.of(df, feature_names=["x"], regions=["SA"])
    with pytest.raises(Exception, match="Incomplete feature row: 1 1"):
        timeline.validated().rows.collect()
