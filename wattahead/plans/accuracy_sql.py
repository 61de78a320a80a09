"""DuckDB reference queries for the ``accuracy`` jobs."""

from wattahead.domain import MARKET_SIGNALS
from wattahead.plans.shared_sql import (
    FORECASTS_WITH_ACTUALS,
    IS_ACTUAL,
    IS_FORECAST,
    MODEL_ORDER,
    PAIRS,
    MARKET_REGION_SQL,
    format_each,
    hourly_mean_sql,
    with_market_region_sql,
)

JOIN_ACTUALS = f"""
SELECT run_id, model_name, region, horizon, market_id, forecast_ts, prediction, actual, error
FROM {PAIRS}"""

METRICS_BY_TARGET = f"""
SELECT market_id, model_name, region, horizon, count(error) AS n_pairs, avg(error * error) AS mse,
       sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae,
       avg(100 * abs(error / actual)) FILTER (abs(actual) >= 1e-9) AS mape,
       count(error) FILTER (abs(actual) < 1e-9) AS n_zero
FROM {FORECASTS_WITH_ACTUALS} GROUP BY ALL"""

HORIZON_SUMMARY = f"""
SELECT market_id, model_name, region, count(mse)::INT AS n_horizons, avg(mse) AS mean_mse,
       sqrt(avg(mse)) AS root_mean_mse,
       first(horizon ORDER BY round(mse, 6) DESC, horizon) FILTER (n_pairs > 0) AS worst_horizon
FROM ({METRICS_BY_TARGET}) GROUP BY ALL"""

BEST_MODEL = f"""
SELECT market_id, region, (count(*) OVER (PARTITION BY {MARKET_REGION_SQL}))::INT AS n_models, model_name,
       mean_mse AS score, lead(model_name) OVER w AS runner_up,
       lead(mean_mse) OVER w AS runner_up_score
FROM ({HORIZON_SUMMARY}) WHERE mean_mse IS NOT NULL AND {MODEL_ORDER} > 0
WINDOW w AS (PARTITION BY {MARKET_REGION_SQL} ORDER BY round(mean_mse, 6), {MODEL_ORDER})
QUALIFY row_number() OVER w = 1"""

SELECTION_REPLAY = f"""
WITH runs AS (SELECT DISTINCT market_id, run_at FROM forecast_log),
per_horizon AS (
    SELECT r.market_id, r.run_at, model_name, horizon, avg(error * error) AS mse
    FROM runs r JOIN {PAIRS} p
      ON r.market_id = p.market_id AND p.run_at < r.run_at
     AND p.forecast_ts + INTERVAL 1 HOUR <= r.run_at
    WHERE region = 'SA' AND {MODEL_ORDER} > 0 GROUP BY ALL),
winners AS (
    SELECT market_id, run_at, model_name, avg(mse) AS score
    FROM per_horizon GROUP BY market_id, run_at, model_name
    QUALIFY row_number() OVER (PARTITION BY market_id, run_at
                               ORDER BY round(score, 6), {MODEL_ORDER}) = 1)
SELECT *, coalesce(model_name <> lag(model_name) OVER (PARTITION BY market_id ORDER BY run_at),
                   false) AS switched
FROM runs LEFT JOIN winners USING (market_id, run_at)"""

SKILL_AGAINST_FEED = f"""
SELECT p.market_id, model_name, p.region, count(*) AS n_pairs, avg(error * error) AS model_mse,
       avg((o.price - actual) ** 2) AS feed_mse,
       CASE WHEN feed_mse >= 1e-9 THEN 1 - model_mse / feed_mse END AS skill
FROM {PAIRS} p JOIN {hourly_mean_sql(with_market_region_sql("market_readings", IS_FORECAST), MARKET_REGION_SQL, ["price"])} o
  ON (p.market_id, p.region, p.forecast_ts) = (o.market_id, o.region, o.ts)
WHERE o.price IS NOT NULL GROUP BY p.market_id, model_name, p.region"""

_REGIME = """CASE WHEN round({0}, 6) > 300 THEN 'spike' WHEN round({0}, 6) < 0 THEN 'negative'
                  ELSE 'normal' END"""
SPIKE_ERRORS = f"""
SELECT model_name, region, regime, count(*) AS n_pairs,
       count(*) FILTER (regime = {_REGIME.format("prediction")}) AS n_foreseen,
       avg(error) AS bias, avg(abs(error)) AS mae, avg(error * error) AS mse,
       sum(error * error)
       / nullif(sum(sum(error * error)) OVER (PARTITION BY model_name, region), 0) AS error_share
FROM (SELECT *, {_REGIME.format("actual")} AS regime FROM {PAIRS})
GROUP BY model_name, region, regime"""

_DIRECTION = "if(abs(b.{0} - a.{0}) < 1e-6, 0, sign(b.{0} - a.{0}))"
TREND_ACCURACY = f"""
WITH pairs AS {PAIRS}
SELECT market_id, model_name, region, count(*) AS n_moves,
       count(*) FILTER ({format_each(_DIRECTION, ["prediction", "actual"], " = ")}) AS n_right,
       n_right / n_moves AS hit_rate
FROM pairs a JOIN pairs b USING (market_id, run_id, model_name, region)
WHERE b.horizon = a.horizon + 1 GROUP BY market_id, model_name, region"""

FEED_FORECAST_ACCURACY = f"""
WITH errors AS (
    SELECT dataset_id, ts, unnest({list(MARKET_SIGNALS)}) AS signal_name,
           unnest([{format_each("o.{0} - a.{0}", MARKET_SIGNALS)}]) AS e
    FROM {hourly_mean_sql(f"(FROM market_readings WHERE {IS_ACTUAL})", "dataset_id", MARKET_SIGNALS)} a
    JOIN {hourly_mean_sql(f"(FROM market_readings WHERE {IS_FORECAST})", "dataset_id", MARKET_SIGNALS)} o
    USING (dataset_id, ts))
SELECT dataset_id, signal_name, hour(ts)::INT AS hour, count(*) AS n_hours, avg(e) AS bias,
       avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse
FROM errors WHERE e IS NOT NULL GROUP BY ALL"""
