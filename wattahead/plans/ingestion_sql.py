"""DuckDB SQL equivalents of the ``ingestion`` jobs."""

from wattahead.domain import MARKET_SIGNALS, WEATHER_SIGNALS
from wattahead.plans.audits_sql import CHECK_ROW_CAP
from wattahead.plans.shared_sql import (
    IS_ACTUAL,
    IS_FORECAST,
    MARKET_REGION_SQL,
    hourly_mean_sql,
    with_market_region_sql,
    number,
)
from wattahead.sources.responses import WEATHER_SIGNAL_ALIASES

INGEST_RESPONSES = f"""
WITH signals AS (
    SELECT response_id, dataset_id, period_filter, fetched_at, timestamps,
           unnest(properties[2:]) AS p
    FROM api_responses
    WHERE response_id IN (SELECT response_id FROM ({CHECK_ROW_CAP}) WHERE verdict = 'ok')),
cells AS (
    SELECT response_id, dataset_id, fetched_at, coalesce(period_filter, 'all') AS period_type,
           p.signal_name, unnest(timestamps) AS ts, unnest(p.vals) AS cell
    FROM signals WHERE p.signal_name NOT IN ('periodType', 'description'))
SELECT dataset_id, period_type, signal_name, ts, avg({number("cell")}) AS reading, response_id
FROM cells WHERE ts IS NOT NULL
GROUP BY dataset_id, period_type, signal_name, ts, response_id, fetched_at
QUALIFY row_number() OVER (PARTITION BY dataset_id, period_type, signal_name, ts
                           ORDER BY fetched_at DESC, response_id DESC) = 1"""


def _parse_timestamp_sql(expr: str, pattern: str, *formats: str) -> str:
    parsed = f"try_strptime({expr}, {list(formats)})"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {parsed} END"


_YEAR_FIRST = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", "%Y-%m-%d %H:%M:%S"
_DAY_FIRST = (
    r"\d\d?/\d\d?/\d{4} \d\d?:\d\d(:\d\d)?",
    "%d/%m/%Y %H:%M",
    "%d/%m/%Y %H:%M:%S",
)
_LINES = r"regexp_split_to_array(body, '\r?\n')"
_CSV_SIGNALS = ", ".join(
    f"CASE WHEN feed = '{feed}' THEN {number(f'fields[{position}]')} END AS {signal}"
    for feed, signals in (("electricity", MARKET_SIGNALS), ("weather", WEATHER_SIGNALS))
    for position, signal in enumerate(signals, start=2)
)
INGEST_REGION_CSV = f"""
WITH lines AS (
    SELECT file_id, market_id, split_part(file_name, '-', 1) AS feed,
           regexp_extract(file_name, '[A-Z]+') AS region, unnest({_LINES}[2:]) AS line
    FROM csv_files WHERE regexp_full_match(file_name, '(electricity|weather)-[A-Z]+[.]csv')),
split AS (SELECT *, string_split(line, ',') AS fields, trim(fields[1], ' ') AS stamp FROM lines)
SELECT file_id, market_id, feed, region,
       coalesce({_parse_timestamp_sql("stamp", *_DAY_FIRST)}, {_parse_timestamp_sql("stamp", *_YEAR_FIRST)}) AS ts, {_CSV_SIGNALS}
FROM split WHERE ts IS NOT NULL AND len(fields) = if(feed = 'weather', 7, 3)"""

STITCH_SNAPSHOTS = f"""
WITH files AS (
    SELECT market_id, kind, snapshot_id, {_LINES} AS lines,
           string_split(lines[1], ',')[2:] AS names
    FROM snapshot_files),
kept AS (
    SELECT *, string_split(line, ',') AS fields, {_parse_timestamp_sql("fields[1]", *_YEAR_FIRST)} AS ts
    FROM (SELECT * EXCLUDE (lines), unnest(lines[2:]) AS line FROM files)
    WHERE ts IS NOT NULL AND len(fields) = len(names) + 1),
every_name AS (SELECT DISTINCT market_id, kind, unnest(names) AS column_name FROM files)
SELECT market_id, kind, snapshot_id, ts,
       dense_rank() OVER (PARTITION BY market_id, kind ORDER BY ts) AS ts_rank, column_name,
       {number("fields[list_position(names, column_name) + 1]")} AS reading
FROM kept JOIN every_name USING (market_id, kind)"""

ALIGN_SNAPSHOTS = f"""
SELECT * EXCLUDE (ts_rank), substr(column_name, nullif(strpos(column_name, '_'), 0) + 1) AS region
FROM ({STITCH_SNAPSHOTS}) WHERE kind IN ('features', 'targets')
QUALIFY count(DISTINCT kind) OVER (PARTITION BY market_id, ts) = 2"""

_PERIODS = f"(FROM market_readings WHERE {IS_ACTUAL} OR {IS_FORECAST})"
REFRESH_HOURLY_TABLE = f"""
SELECT * FROM {hourly_mean_sql(_PERIODS, "dataset_id, period_type", MARKET_SIGNALS)}
JOIN (SELECT dataset_id, period_type, date_trunc('hour', ts) AS ts,
             min(date_trunc('week', received_at))::DATE AS first_load,
             max(date_trunc('week', received_at))::DATE AS last_load
      FROM {_PERIODS} GROUP BY ALL) USING (dataset_id, period_type, ts)"""

_UNPIVOTED = f"""
    {MARKET_REGION_SQL}, ts, unnest({list(WEATHER_SIGNALS)}) AS signal_name,
    unnest([{", ".join(WEATHER_SIGNALS)}]) AS reading"""
_WEATHER_SOURCES = f"""(
    SELECT {_UNPIVOTED}, 1 AS source FROM {with_market_region_sql("weather_readings")}
    UNION ALL
    SELECT {MARKET_REGION_SQL}, ts, (MAP {WEATHER_SIGNAL_ALIASES})[signal_name], reading, 2
    FROM {with_market_region_sql(f"({INGEST_RESPONSES})", "period_type = 'all'")}
    UNION ALL
    SELECT {_UNPIVOTED}, 3 FROM ({INGEST_REGION_CSV}))"""
BACKFILL_WEATHER_HISTORY = f"""
SELECT {MARKET_REGION_SQL}, signal_name, ts, arg_min(reading, source) AS reading,
       ['readings', 'responses', 'csv'][min(source)] AS source_name, count(*)::INT AS n_sources
FROM {hourly_mean_sql(_WEATHER_SOURCES, f"{MARKET_REGION_SQL}, signal_name, source", ["reading"])}
WHERE reading IS NOT NULL AND signal_name IS NOT NULL
GROUP BY {MARKET_REGION_SQL}, signal_name, ts"""
