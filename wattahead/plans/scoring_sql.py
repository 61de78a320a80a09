"""DuckDB SQL equivalents of the ``scoring`` jobs that can be expressed in SQL."""

from wattahead.domain import FEATURES
from wattahead.plans.features_sql import FEATURE_TABLE, unpivot_sql
from wattahead.plans.shared_sql import format_each

MODEL_STORE = f"""
SELECT market_id, model_name, region, horizon, model_id, saved_at,
       count(*) OVER (PARTITION BY market_id, model_name, region, horizon) AS n_versions,
       coalesce(array_to_string(feature_names, ','), '') AS features, intercept,
       {format_each("coalesce(len({0}), 0)::INT AS n_{0}", ["coefficients", "trees", "layers"])}
FROM saved_models
QUALIFY row_number() OVER (PARTITION BY market_id, model_name, region, horizon
                           ORDER BY saved_at DESC, model_id DESC) = 1"""

SCORE_SAVED_LINEAR = f"""
WITH terms AS (
    SELECT model_id, market_id, region, horizon, intercept, len(feature_names) AS n_terms,
           unnest(feature_names) AS name, unnest(coefficients) AS coefficient
    FROM saved_models
    WHERE model_name = 'linear' AND isfinite(intercept) AND len(coefficients) = len(feature_names))
SELECT model_id, ts, market_id, region, ts + to_hours(horizon) AS forecast_ts,
       intercept + sum(coefficient * reading) AS prediction
FROM terms JOIN {unpivot_sql(f"({FEATURE_TABLE})", FEATURES)} USING (market_id, name)
WHERE isfinite(coefficient)
GROUP BY model_id, ts, market_id, region, horizon, intercept, n_terms HAVING count(*) = n_terms"""
