"""DuckDB SQL equivalents of the ``publishing`` jobs."""

from wattahead.plans.accuracy_sql import BEST_MODEL
from wattahead.plans.audits_sql import CHECK_SIGNALS
from wattahead.plans.shared_sql import LOGGED_FORECASTS, finite_sql

_VALID_VALUES = f"""(
    SELECT * EXCLUDE (cell), {finite_sql("cell")} AS reading
    FROM (SELECT upload_id, row_no, dataset_id, title, list_price, t AS ts,
                 unnest(column_names) AS signal_name, unnest(cells) AS cell
          FROM upload_requests q JOIN (SELECT DISTINCT * FROM upload_rows) USING (upload_id)
          WHERE list_unique(column_names) = len(column_names)
            AND NOT EXISTS (FROM upload_rows r WHERE r.upload_id = q.upload_id
                            AND (r.t IS NULL OR len(r.cells) <> len(q.column_names)))))"""

# The output of ``publish_new_datasets``, excluding the generated dataset IDs.
NEW_DATASET_VALUES = f"""
SELECT upload_id, row_no, signal_name, title, list_price, ts, reading FROM {_VALID_VALUES}
WHERE dataset_id IS NULL AND title IS NOT NULL AND list_price >= 0"""

PUBLISH_APPEND = f"""
SELECT upload_id, row_no, signal_name, dataset_id, ts, reading FROM {_VALID_VALUES}
WHERE dataset_id IS NOT NULL AND upload_id NOT IN (SELECT upload_id FROM ({CHECK_SIGNALS}))"""

WRITE_FORECASTS = f"""
SELECT *, CASE model_name WHEN 'linear' THEN region || '_linModel-inferred'
                          WHEN 'forest' THEN region || '_RFRModel-inferred'
                          ELSE 'prices_' || region END AS series_name
FROM {LOGGED_FORECASTS}"""

PUBLISH_BEST_FORECAST = f"""
SELECT market_id, f.region, horizon, model_name, run_id, forecast_ts, prediction, score
FROM {LOGGED_FORECASTS} f JOIN ({BEST_MODEL}) w USING (market_id, model_name)
WHERE w.region = 'SA'
QUALIFY run_id = first(run_id) OVER (PARTITION BY market_id ORDER BY run_at DESC, run_id DESC)"""
