"""Unit tests for the time series operators, using small DataFrames."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import assert_tables_equal, at, rows, values
from wattahead.operators import clean
from wattahead.operators.calendar import add_calendar_features, add_holiday_flags
from wattahead.operators.gaps import fill_columns, fill_gaps, find_gap_runs
from wattahead.operators.quantiles import exact_median
from wattahead.operators.regions import join_regions
from wattahead.operators.resample import resample
from wattahead.operators.splits import RollingOrigin, Split, build_horizon_pairs
from wattahead.operators.timeline import Timeline
from wattahead.operators.windows import add_differences, number_rows, shift_columns
from wattahead.plans import features, series

KEY = ["id"]
SERIES_SCHEMA = "id int, ts timestamp_ntz, reading double"


def make_hourly_df(spark, readings):
    records = [
        (1, at(i), None if v is None else float(v)) for i, v in enumerate(readings)
    ]
    return spark.createDataFrame(records, SERIES_SCHEMA)


def test_resample_weights_timestamps_equally_and_emits_empty_buckets(spark):
    samples = [(11, 5.0), (11, 15.0), (11.5, 20.0), (12, None), (14.99, 40.0)]
    readings = spark.createDataFrame(
        [(1, at(t), value) for t, value in samples], SERIES_SCHEMA
    )
    assert rows(resample(readings, KEY, ["reading"]).drop("id")) == [
        (at(11), 15, 3),
        (at(12), None, 1),
        (at(13), None, 0),
        (at(14), 40, 1),
    ]
    half_hourly = resample(readings, KEY, ["reading"], timedelta(minutes=30))
    assert values(half_hourly, "reading") == [10, 20, None, None, None, None, None, 40]


@pytest.mark.parametrize(
    "period, expected",
    [(1, [None, 3, None, None, 6]), (-1, [-3, None, None, -6, None])],
)
def test_differences_are_null_across_gaps(spark, period, expected):
    df = make_hourly_df(spark, [10, 13, None, 20, 26]).withColumnRenamed(
        "reading", "a.b`c"
    )
    assert values(add_differences(df, KEY, ["a.b`c"], period), "d_a.b`c") == expected


def test_shift_applies_fill_value_only_at_series_boundary(spark):
    shifted = shift_columns(
        make_hourly_df(spark, [10, 13, None, 20, 26]), KEY, 1, fill=0
    )
    assert values(shifted, "reading") == [13, None, 20, 26, 0]


def test_fill_gaps_applies_each_fill_kind(spark):
    filled = fill_gaps(
        make_hourly_df(spark, [None, 1, 8, None, 64, 125, None, 135, None]), KEY
    )
    assert values(filled, "reading") == pytest.approx(
        [None, 1, 8, 27, 64, 125, 130, 135, 135]
    )
    kinds = [kind for kind in values(filled, "fill_kind") if kind != "observed"]
    assert kinds == ["leading", "cubic", "linear", "held"]


def test_find_gap_runs_reports_bounds_length_and_position(spark):
    runs = find_gap_runs(make_hourly_df(spark, [None, None, 1, None, 2, None]), KEY)
    assert rows(runs.drop("id")) == [
        (at(0), at(1), 2, "leading"),
        (at(3), at(3), 1, "interior"),
        (at(5), at(5), 1, "trailing"),
    ]
    assert rows(find_gap_runs(make_hourly_df(spark, [None]), KEY), "position_kind") == [
        ("whole",)
    ]


_READING_STRATEGY = st.none() | st.floats(-1e3, 1e3)


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.tuples(_READING_STRATEGY, _READING_STRATEGY), min_size=1, max_size=25
        ),
        min_size=2,
        max_size=6,
    )
)
def test_fill_columns_matches_per_series_fill_gaps(spark, groups):
    records = [
        (k, at(i), *row)
        for k, group in enumerate(groups)
        for i, row in enumerate(group)
    ]
    wide_df = spark.createDataFrame(
        records[::-1], "id int, ts timestamp_ntz, a double, b double"
    )
    expected = fill_gaps(clean.to_long(wide_df, KEY, ["a", "b"]), [*KEY, "signal_name"])
    actual = clean.to_long(
        fill_columns(wide_df.repartition(5), KEY, ["a", "b"]), KEY, ["a", "b"]
    )
    assert_tables_equal(actual, expected.drop("fill_kind"))


def test_join_regions_drops_hours_outside_anchor_range(spark):
    readings = [
        ("A", 1, 1.0),
        ("A", 3, 3.0),
        ("B", 0, 10.0),
        ("B", 1, 11.0),
        ("C", 2, 99.0),
    ]
    df = spark.createDataFrame(
        [(1, region, at(t), v) for region, t, v in readings],
        "id int, region string, ts timestamp_ntz, price double",
    )

    def join_with_anchor(anchor):
        return rows(join_regions(df, KEY, ["price"], ["A", "B"], anchor).drop("id"))

    assert join_with_anchor("A") == [
        (at(1), 1, 11),
        (at(2), None, None),
        (at(3), 3, None),
    ]
    assert join_with_anchor("B") == [(at(0), None, 10), (at(1), 1, 11)]
    with pytest.raises(ValueError, match="anchor"):
        join_with_anchor("C")


def test_split_labels_and_horizon_pairs_for_100_rows(spark):
    numbered = number_rows(make_hourly_df(spark, range(100)), KEY)
    labelled = numbered.withColumns(
        {"split_name": Split().label(), "merged": Split().label(False)}
    )
    tail = ["gap"] + ["test"] * 4 + ["gap", "origin"]
    assert (
        values(labelled, "split_name")
        == ["train"] * 88 + ["gap"] + ["validation"] * 4 + tail
    )
    assert values(labelled, "merged") == ["train"] * 93 + tail
    pairs = build_horizon_pairs(labelled, KEY, "reading", [3, 4]).where(
        "split_name = 'test'"
    )
    assert rows(pairs, "horizon", "reading", "label") == [(3, 94, 97)]


def test_split_bounds_match_in_python_and_spark(spark):
    sizes = spark.range(1, 2000).toDF("n")
    bounds = Split().bounds(sizes.n)
    for n, *actual in sizes.select("n", bounds["train"][1], *bounds["test"]).collect():
        expected = Split().bounds(n)
        assert actual == [expected["train"][1], *expected["test"]]
        assert actual[:2] == [9 * (n - 2) // 10, 19 * (n - 2) // 20 + 1]


def test_split_rejects_empty_test_set():
    with pytest.raises(ValueError, match="no test rows"):
        Split(95, 5)


def test_rolling_folds_have_one_day_gap_between_train_and_test():
    folds = RollingOrigin().folds(205)
    assert [fold.test.start for fold in folds] == [102, 123, 143, 164, 184]
    assert all(fold.train == range(fold.test.start - 24) for fold in folds)
    assert folds[-1].test.stop == 205


def test_horizon_pairs_use_row_offsets_unless_interval_is_given(spark):
    df = (
        make_hourly_df(spark, [0, 1, None, 3])
        .dropna()
        .selectExpr("*", "'train' AS split_name")
    )
    assert rows(build_horizon_pairs(df, KEY, "reading", [2]), "reading", "label") == [
        (0, 3)
    ]
    time_based_pairs = build_horizon_pairs(df, KEY, "reading", [2], timedelta(hours=1))
    assert rows(time_based_pairs, "reading", "label") == [(1, 3)]


def test_calendar_features_from_timestamp_and_string_columns(spark):
    timestamps = [
        datetime(2019, 11, 9, 11),
        datetime(2019, 12, 31, 23),
        datetime(2020, 2, 29),
        None,
    ]
    strings = ["9/11/2019 11:00", "2019-12-31T23:00:00", "2020-02-29", "soon"]
    df = spark.createDataFrame(zip(timestamps, strings), "t timestamp_ntz, text string")
    expected = [(None,) * 4, (1, 365, True, 23), (5, 60, False, 0), (5, 313, False, 11)]
    for source_col, drop_source in (("t", True), ("text", False)):
        result = add_calendar_features(df, source_col, drop_source)
        assert (
            rows(result, "dayofweek", "dayofyear", "is_quarter_end", "hour") == expected
        )
        assert (source_col in result.columns) != drop_source


def test_holiday_state_codes_are_validated_for_australia_only(spark):
    holidays = spark.createDataFrame(
        [("NZ", "AUK", date(2019, 11, 11))],
        "country string, state_code string, holiday_date date",
    )
    assert (
        add_holiday_flags(make_hourly_df(spark, [1]), holidays, "NZ", ["AUK"])
        .first()
        .holiday_auk
    )
    with pytest.raises(ValueError, match="AUK"):
        add_holiday_flags(make_hourly_df(spark, [1]), holidays, "AU", ["SA", "AUK"])


def test_time_range_is_inclusive_and_requires_start_before_end(spark, odd_dir):
    filtered = clean.filter_time_range(make_hourly_df(spark, range(5)), at(1), at(3))
    assert values(filtered, "reading") == [1, 2, 3]
    with pytest.raises(ValueError, match="must start before"):
        series.compare_series(spark, odd_dir, at(1), at(1))


def test_columns_are_cast_to_numeric_and_suffixed_with_region(spark):
    df = spark.createDataFrame(
        [("1d", " 2 ", 3, "text")], "a string, b string, c int, d string"
    )
    result = clean.add_region_suffix(clean.coerce_numeric(df, "abc"), ["a", "b"], "SA")
    assert result.first().asDict() == {"a_sa": None, "b_sa": 2.0, "c": 3.0, "d": "text"}


def test_scan_filters_by_time_range_period_type_and_dataset(spark, odd_dir):
    scan = series.scan_series(spark, odd_dir, at(0), at(2), "Actual", [300, 301])
    assert {row.dataset_id for row in scan.collect()} == {300, 301}
    assert max(values(scan, "ts")) == at(1 + 35 / 60)
    assert all(
        row.price == row.price_actual for row in scan.where("minute(ts) = 35").collect()
    )


def test_targets_include_outlook_prices_only_when_requested(spark, odd_dir):
    def get_first_price(period_type):
        snapshot = features.snapshot(spark, odd_dir, period_type)
        return values(
            snapshot.where("market_id = 3").select("ts", "price_sa"), "price_sa"
        )[0]

    mixed_price = values(
        series.join_regions(spark, odd_dir).where("market_id = 3"), "price_sa"
    )[0]
    assert (
        get_first_price(None) == pytest.approx(mixed_price) != get_first_price("Actual")
    )


def test_validation_raises_on_incomplete_row(spark, odd_dir):
    with pytest.raises(Exception, match="Incomplete feature row"):
        Timeline.of(features.snapshot(spark, odd_dir)).validated().rows.collect()


@pytest.mark.parametrize("accuracy", [10, 100, 10_000])
def test_median_is_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = np.random.default_rng(2)
    groups = [rng.normal(size=n) for n in (1, 2, 11, 12, 101, 102, 3000)]
    groups += [np.repeat([1.0, 5.0], 500), rng.integers(4, size=999).astype(float)]
    records = [(k, float(v)) for k, group in enumerate(groups) for v in group] + [
        (0, None)
    ]
    medians = exact_median(
        spark.createDataFrame(records, "id int, x double"), KEY, "x", accuracy
    )
    assert values(medians, "median", "id") == [np.median(group) for group in groups]
