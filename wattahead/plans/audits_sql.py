"""DuckDB reference queries for the ``audits`` jobs."""

from wattahead.domain import MARKET_SIGNALS, WEATHER_SIGNALS

LIST_SIGNALS = """
WITH registered AS (
    SELECT dataset_id, s.signal_name, min(s.value_type) AS value_type, true AS listed
    FROM (SELECT dataset_id, unnest(signals) AS s FROM datasets) GROUP BY ALL),
delivered AS (
    SELECT dataset_id, p.signal_name, count(DISTINCT response_id) AS n,
           max(fetched_at) AS last_fetched_at
    FROM (SELECT dataset_id, response_id, fetched_at, unnest(properties[2:]) AS p
          FROM api_responses WHERE http_status = 200)
    GROUP BY ALL)
SELECT dataset_id, signal_name, coalesce(listed, false) AS registered, value_type,
       coalesce(n, 0) AS n_responses, last_fetched_at
FROM registered FULL JOIN delivered USING (dataset_id, signal_name)
WHERE signal_name IS NOT NULL"""

CHECK_ROW_CAP = """
SELECT response_id, dataset_id, coalesce(len(timestamps), 0)::INT AS n_timestamps,
       CASE WHEN http_status <> 200 OR timestamps IS NULL OR properties IS NULL THEN 'failed'
            WHEN n_timestamps >= 10000 THEN 'capped'
            WHEN n_fitting < len(properties) THEN 'ragged'
            WHEN n_timestamps = 0 THEN 'empty' ELSE 'ok' END AS verdict,
       CASE WHEN verdict = 'capped' THEN coalesce(list_max(timestamps), start_time)
            WHEN verdict IN ('failed', 'ragged') THEN start_time END AS refetch_from,
       CASE WHEN verdict IN ('failed', 'capped', 'ragged') THEN end_time END AS refetch_to
FROM (SELECT *, len(list_filter(properties, lambda p: len(p.vals) = len(timestamps))) AS n_fitting
      FROM api_responses)"""

CHECK_SIGNALS = """
WITH named AS (
    SELECT upload_id, dataset_id, unnest(column_names) AS column_name,
           unnest(range(len(column_names)))::INT AS column_no
    FROM upload_requests WHERE dataset_id IS NOT NULL),
registered AS (SELECT dataset_id, unnest(signals).signal_name AS name FROM datasets)
SELECT upload_id, column_no, dataset_id, column_name,
       CASE WHEN dataset_id NOT IN (SELECT dataset_id FROM datasets) THEN 'unknown_dataset'
            WHEN NOT EXISTS (FROM registered r
                             WHERE r.dataset_id = n.dataset_id AND r.name = n.column_name)
            THEN 'unknown_signal'
            WHEN column_no > min(column_no) OVER (PARTITION BY upload_id, column_name)
            THEN 'repeated' END AS problem
FROM named n QUALIFY problem IS NOT NULL"""

FEED_QUALITY_REPORT = " UNION ALL ".join(
    f"""
SELECT dataset_id, '{signal}' AS signal_name, count(*) AS n_rows,
       count(DISTINCT ts) AS n_timestamps,
       count(*) FILTER (received_at > ts + INTERVAL 1 HOUR) AS n_late,
       min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) FILTER ({signal} IS NULL OR NOT isfinite({signal})) AS n_missing,
       min({signal}) FILTER (isfinite({signal})) AS min_value,
       max({signal}) FILTER (isfinite({signal})) AS max_value,
       n_rows - n_missing >= 2 AND min_value = max_value AS is_stuck
FROM {table} GROUP BY dataset_id"""
    for table, signals in (
        ("market_readings", MARKET_SIGNALS),
        ("weather_readings", WEATHER_SIGNALS),
    )
    for signal in signals
)
