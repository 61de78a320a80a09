"""DuckDB reference queries for the expected contents of each live table after all data arrives."""

from wattahead.domain import MARKET_SIGNALS, WEATHER_SIGNALS
from wattahead.plans.scoring_sql import MODEL_STORE, SCORE_SAVED_LINEAR
from wattahead.plans.shared_sql import (
    DATASET_PRICES,
    IS_ACTUAL,
    IS_FORECAST,
    LOGGED_FORECASTS,
    PAIRS,
    MARKET_REGION_SQL,
    REGIONAL_WEATHER,
    format_each,
    finite_sql,
    densify_sql,
    hourly_mean_sql,
    with_market_region_sql,
)

STREAM_INGEST_READINGS = f"""
SELECT dataset_id, ts, period_type, price, scheduled_generation, count(*) AS n_deliveries,
       min(received_at) AS first_received_at, min(received_at) > ts + INTERVAL 1 HOUR AS is_late
FROM (SELECT * REPLACE ({format_each(finite_sql("{0}") + " AS {0}", MARKET_SIGNALS)}) FROM market_readings)
WHERE ({IS_ACTUAL} OR {IS_FORECAST}) AND (price IS NOT NULL OR scheduled_generation IS NOT NULL)
GROUP BY dataset_id, ts, period_type, price, scheduled_generation"""

STREAM_HOURLY_MEANS = f"""
SELECT * FROM {hourly_mean_sql("weather_readings", "dataset_id", WEATHER_SIGNALS)}
JOIN (SELECT dataset_id, date_trunc('hour', ts) AS ts, max(received_at) AS last_received_at
      FROM weather_readings GROUP BY ALL) USING (dataset_id, ts)"""

STREAM_JOIN_FEEDS = f"""
SELECT a.* EXCLUDE (n_rows), o.price AS price_forecast, {", ".join(WEATHER_SIGNALS)}
FROM {hourly_mean_sql(with_market_region_sql("market_readings", IS_ACTUAL), MARKET_REGION_SQL, MARKET_SIGNALS)} a
LEFT JOIN {hourly_mean_sql(with_market_region_sql("market_readings", IS_FORECAST), MARKET_REGION_SQL, ["price"])} o USING ({MARKET_REGION_SQL}, ts)
LEFT JOIN {REGIONAL_WEATHER} USING ({MARKET_REGION_SQL}, ts)"""

STREAM_PRICE_CHANGES = f"""
SELECT dataset_id, ts, price,
       price - lag(price) OVER (PARTITION BY dataset_id ORDER BY ts) AS d_price
FROM {densify_sql(DATASET_PRICES, "dataset_id")}"""

STREAM_FORECAST_ERRORS = f"""
SELECT market_id, model_name, region, forecast_ts::DATE AS forecast_date, count(*) AS n_pairs,
       avg(error * error) AS mse, avg(abs(error)) AS mae
FROM {PAIRS} GROUP BY ALL"""

STREAM_LATEST_FORECAST = f"""
SELECT *, count(DISTINCT run_id) OVER slot AS n_versions
FROM {LOGGED_FORECASTS} WHERE prediction IS NOT NULL
WINDOW slot AS (PARTITION BY market_id, model_name, region, forecast_ts)
QUALIFY row_number() OVER (slot ORDER BY origin_ts DESC, run_at DESC, run_id DESC) = 1"""

STREAM_LIVE_FORECAST = f"""
SELECT s.market_id, s.region, horizon, model_id, ts AS origin_ts, forecast_ts, prediction
FROM ({SCORE_SAVED_LINEAR}) s JOIN ({MODEL_STORE}) USING (model_id)
QUALIFY ts = max(ts) OVER (PARTITION BY model_id)"""
