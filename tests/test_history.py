"""Tests comparing linear forecasts from alternative feature tables with NumPy reference fits."""

import os

import pandas as pd
import pytest

from tests import brute_force
from tests.support import to_pandas, run_sql
from wattahead.domain import MEASURED_FEATURES
from wattahead.operators.features import fill_and_drop_incomplete
from wattahead.operators.splines import fill_by_smoothing
from wattahead.plans import features, features_sql, forecasting
from wattahead.plans.runs import Run, feature_source_from_feeds
from wattahead.sources.tables import read_table

SMALL_DIR = f"{os.environ['TEST_DATA_DIR']}/sf0.001"


def assert_matches_linear_fit(rows, features_pdf, **fit_kwargs):
    assert any(row.n_train for row in rows)
    for row in rows:
        market_pdf = features_pdf[features_pdf.market_id == row.market_id].sort_values(
            "ts"
        )
        n_train, predict = brute_force.fit_linear_model(
            market_pdf, row.region, row.horizon, **fit_kwargs
        )
        assert (row.origin_ts, row.n_train) == (market_pdf.ts.max(), n_train)
        assert row.prediction == pytest.approx(predict(market_pdf)[-1], abs=1e-5)


def test_forecast_with_same_hour_feature_selection(spark, odd_dir):
    rows = forecasting.linear_forecast_same_time(
        spark, odd_dir, horizons=(1, 12)
    ).collect()
    assert_matches_linear_fit(
        rows, to_pandas(features.feature_table(spark, odd_dir, None)), same_time=True
    )


def test_forecast_with_per_feed_anchors(spark, odd_dir):
    source = feature_source_from_feeds(period_type=None, own_anchors=True)
    rows = forecasting.linear_forecast(
        spark, odd_dir, source=source, horizons=(1, 12)
    ).collect()
    joined_pdf = (
        run_sql(odd_dir, features_sql.JOIN_FEEDS)
        .to_pandas()
        .sort_values("ts")
        .set_index("ts")
    )
    filled_pdfs = [
        market_pdf.assign(
            **market_pdf[list(MEASURED_FEATURES)].apply(brute_force.filled)
        )
        for _, market_pdf in joined_pdf.groupby("market_id")
    ]
    assert_matches_linear_fit(rows, pd.concat(filled_pdfs).dropna().reset_index())


def test_forecast_with_gaps_filled_by_smoothing(spark, odd_dir):
    source = feature_source_from_feeds(fill=fill_by_smoothing)
    rows = forecasting.linear_forecast(
        spark, odd_dir, source=source, horizons=[1]
    ).collect()
    assert_matches_linear_fit(
        rows,
        to_pandas(
            fill_and_drop_incomplete(
                features.snapshot(spark, odd_dir), fill_by_smoothing
            )
        ),
    )


def test_catalog_update_starts_new_run(spark, odd_dir, tmp_path, out_dir):
    for feed in ("market_readings.parquet", "weather_readings.parquet"):
        (tmp_path / feed).symlink_to(f"{odd_dir}/{feed}")
    counts = []
    for predicate in ("market_id = 1", "market_id > 1"):
        catalog_df = read_table(spark, odd_dir, "datasets").where(predicate)
        catalog_df.write.mode("append").parquet(f"{tmp_path}/datasets.parquet")
        counts.append(Run(spark, str(tmp_path), out_dir).timeline.rows.count())
    assert 0 < counts[0] < counts[1]
