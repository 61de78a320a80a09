"""DuckDB SQL equivalents of the jobs in ``series``."""

from wattahead.domain import MARKET_SIGNALS, REGIONS, WEATHER_SIGNALS
from wattahead.operators.calendar import AUSTRALIAN_STATES
from wattahead.plans.shared_sql import (
    CALENDAR_FIELDS,
    DATASET_PRICES,
    IS_ACTUAL,
    IS_FORECAST,
    MARKET_REGION_SQL,
    REGIONAL_PRICES,
    REGIONAL_WEATHER,
    format_each,
    finite_sql,
    densify_sql,
    hourly_mean_sql,
    with_market_region_sql,
)

SCAN_SERIES = f"""
SELECT dataset_id, ts, count(*) AS n_rows,
       {format_each("avg({0}) FILTER (isfinite({0})) AS {0}", MARKET_SIGNALS)},
       {format_each("avg({0}) FILTER (isfinite({0}) AND is_outlook) AS {0}_forecast", MARKET_SIGNALS)}
FROM (SELECT *, {IS_FORECAST} AS is_outlook FROM market_readings)
WHERE ts >= TIMESTAMP '2019-11-09 11:00:00' AND ts < TIMESTAMP '2020-01-07 00:00:00'
GROUP BY ALL"""


def _unpivot_signals_sql(source: str, id_columns: str, signals: tuple[str, ...]) -> str:
    return f"""
    SELECT {id_columns}, unnest({list(signals)}) AS signal_name,
           unnest([{format_each(finite_sql("{0}"), signals)}]) AS reading
    FROM {source}"""


_TAGS = f"{MARKET_REGION_SQL}, dataset_id, ts"
SCAN_FEEDS = f"""
{_unpivot_signals_sql(with_market_region_sql("market_readings"), f"{_TAGS}, period_type, 'electricity' AS feed", MARKET_SIGNALS)}
UNION ALL BY NAME
{_unpivot_signals_sql(with_market_region_sql("weather_readings"), f"{_TAGS}, 'weather' AS feed", WEATHER_SIGNALS)}"""

_PERIODS = f"(FROM market_readings WHERE {IS_ACTUAL} OR {IS_FORECAST})"
_SERIES = "dataset_id, period_type"
RESAMPLE_HOURLY = f"""
SELECT * REPLACE (coalesce(n_rows, 0) AS n_rows)
FROM {densify_sql(hourly_mean_sql(_PERIODS, _SERIES, MARKET_SIGNALS), _SERIES)}"""


def anchor_join_sql(
    source: str, signals: tuple[str, ...], grid: str | None = None
) -> str:
    """Build a subquery that left-joins each region's hourly signals onto ``grid``.

    The default grid covers every hour in the time range of each market's NSW data.
    """
    default_grid = densify_sql(
        "(SELECT market_id, ts FROM means WHERE region = 'NSW')", "market_id"
    )
    columns = ", ".join(f"{r}.{s} AS {s}_{r.lower()}" for s in signals for r in REGIONS)
    joins = format_each(
        "LEFT JOIN (FROM means WHERE region = '{0}') {0} USING (market_id, ts)",
        REGIONS,
        " ",
    )
    return f"""(
        WITH means AS {hourly_mean_sql(source, MARKET_REGION_SQL, signals)}
        SELECT market_id, ts, {columns} FROM {grid or default_grid} {joins})"""


JOIN_REGIONS = f"SELECT * FROM {anchor_join_sql(with_market_region_sql('market_readings'), MARKET_SIGNALS)}"

_WEATHER_HOURS = densify_sql(
    hourly_mean_sql("weather_readings", "dataset_id", WEATHER_SIGNALS), "dataset_id"
)
WEATHER_GRID = _unpivot_signals_sql(_WEATHER_HOURS, "dataset_id, ts", WEATHER_SIGNALS)

DIFFERENCES = f"""
SELECT *, reading - lag(reading) OVER w AS d_prev, reading - lag(reading, 24) OVER w AS d_day,
       reading - lead(reading) OVER w AS d_next
FROM ({WEATHER_GRID}) WINDOW w AS (PARTITION BY dataset_id, signal_name ORDER BY ts)"""

_ACTUAL_HOURS = hourly_mean_sql(
    f"(FROM market_readings WHERE {IS_ACTUAL})", "dataset_id", MARKET_SIGNALS
)
TIME_SHIFT = f"""
SELECT * EXCLUDE (n_rows), lead(price) OVER w AS price_next,
       {format_each("lead({0}, 24, 0) OVER w AS {0}_ahead", MARKET_SIGNALS)}
FROM {densify_sql(_ACTUAL_HOURS, "dataset_id")} WINDOW w AS (PARTITION BY dataset_id ORDER BY ts)"""


def fill_gaps_sql(grid: str, keys: str) -> str:
    """Build a subquery that fills gaps in ``reading`` by local cubic (Newton) interpolation."""
    return f"""(
    WITH numbered AS (
        SELECT *, epoch(ts) / 3600 AS t,
               count(reading) OVER (PARTITION BY {keys} ORDER BY ts) AS knot
        FROM ({grid})),
    knots AS (
        SELECT {keys}, knot, lag(t) OVER w AS t0, t AS t1, lead(t) OVER w AS t2,
               lead(t, 2) OVER w AS t3, lag(reading) OVER w AS y0, reading AS y1,
               lead(reading) OVER w AS y2, lead(reading, 2) OVER w AS y3
        FROM numbered WHERE reading IS NOT NULL WINDOW w AS (PARTITION BY {keys} ORDER BY ts)),
    divided AS (
        SELECT *, (y2 - y1) / (t2 - t1) AS slope,
               (slope - (y1 - y0) / (t1 - t0)) / (t2 - t0) AS bend,
               (((y3 - y2) / (t3 - t2) - slope) / (t3 - t1) - bend) / (t3 - t0) AS twist
        FROM knots)
    SELECT {keys}, ts,
           coalesce(reading, y1 + (t - t1) * (slope + (t - t2) * (bend + (t - t0) * twist)),
                    y1 + (t - t1) * slope, y1) AS reading,
           CASE WHEN reading IS NOT NULL THEN 'observed' WHEN y1 IS NULL THEN 'leading'
                WHEN y2 IS NULL THEN 'held' WHEN twist IS NULL THEN 'linear' ELSE 'cubic'
           END AS fill_kind
    FROM numbered LEFT JOIN divided USING ({keys}, knot))"""


FILL_GAPS = f"SELECT * FROM {fill_gaps_sql(WEATHER_GRID, 'dataset_id, signal_name')}"

GAP_RUNS = f"""
WITH counted AS (
    SELECT *, count(reading) OVER (PARTITION BY dataset_id, signal_name ORDER BY ts) AS before,
           count(reading) OVER (PARTITION BY dataset_id, signal_name) AS total
    FROM ({WEATHER_GRID}))
SELECT dataset_id, signal_name, min(ts) AS gap_start, max(ts) AS gap_end, count(*) AS n_hours,
       CASE WHEN total = 0 THEN 'whole' WHEN before = 0 THEN 'leading'
            WHEN before = total THEN 'trailing' ELSE 'interior' END AS position_kind
FROM counted WHERE reading IS NULL GROUP BY dataset_id, signal_name, before, total"""

CALENDAR_FEATURES = f"""
SELECT o_orderkey, {CALENDAR_FIELDS} FROM (SELECT o_orderkey, o_orderdate AS ts FROM orders)"""

_FLAG = """EXISTS (FROM public_holidays WHERE holiday_date = ts::DATE AND country = 'AU'
                   AND coalesce(state_code = upper('{0}'), true)) AS holiday_{0}"""
HOLIDAY_FLAGS = f"""
SELECT dataset_id, ts, price, {format_each(_FLAG, map(str.lower, AUSTRALIAN_STATES))}
FROM {DATASET_PRICES}"""

_COMPARED = f"""(
    SELECT {MARKET_REGION_SQL}, 'price' AS series_name, ts, price AS reading FROM {REGIONAL_PRICES}
    UNION ALL
    SELECT {MARKET_REGION_SQL}, 'temperature', ts, temperature FROM {REGIONAL_WEATHER}
    WHERE temperature IS NOT NULL)"""
COMPARE_SERIES = f"""
SELECT *, reading - lag(reading) OVER (PARTITION BY {MARKET_REGION_SQL}, series_name ORDER BY ts) AS difference
FROM {densify_sql(_COMPARED, f"{MARKET_REGION_SQL}, series_name")}
WHERE ts BETWEEN TIMESTAMP '2019-11-10 00:00:00' AND TIMESTAMP '2019-11-25 00:00:00'"""

CHRONO_SPLIT = f"""
WITH numbered AS (
    SELECT dataset_id, ts, price,
           row_number() OVER (PARTITION BY dataset_id ORDER BY ts) - 1 AS row_no,
           count(*) OVER (PARTITION BY dataset_id) AS n
    FROM {DATASET_PRICES}),
bounded AS (SELECT *, floor(0.9 * (n - 2)) AS a, floor(0.95 * (n - 2)) AS b FROM numbered)
SELECT dataset_id, ts, price, row_no, n AS n_rows,
       CASE WHEN row_no = n - 1 THEN 'origin' WHEN row_no < a THEN 'train'
            WHEN row_no > a AND row_no < b THEN 'validation'
            WHEN row_no > b AND row_no < n - 2 THEN 'test' ELSE 'gap' END AS network_split,
       CASE WHEN row_no < b THEN 'train' ELSE network_split END AS linear_split
FROM bounded"""

_PAIRS = f"""
WITH parts AS (FROM ({CHRONO_SPLIT}) WHERE network_split IN ('train', 'validation', 'test'))
SELECT x.dataset_id, x.horizon::INT AS horizon, x.ts, x.network_split AS split_name, x.price,
       y.ts AS label_ts, y.price AS label
FROM (SELECT *, unnest(range(1, 25)) AS horizon FROM parts) x
JOIN parts y ON x.dataset_id = y.dataset_id AND x.network_split = y.network_split"""
HORIZON_PAIRS = f"{_PAIRS} AND y.row_no = x.row_no + x.horizon"
HORIZON_PAIRS_BY_CLOCK = f"{_PAIRS} AND y.ts = x.ts + to_hours(x.horizon)"
