"""DuckDB SQL fragments shared across the job queries."""

from collections.abc import Iterable

from wattahead.domain import MODEL_NAMES, WEATHER_SIGNALS


def format_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Format ``template`` with each name as ``{0}`` and join the results."""
    return separator.join(template.format(name) for name in names)


def finite_sql(expr: str) -> str:
    """Build an expression that replaces non-finite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def number(expr: str) -> str:
    """Build an expression that parses a string as a finite ASCII decimal, or null if invalid."""
    decimal_pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    trimmed = f"trim({expr}, ' ')"
    value = finite_sql(f"TRY_CAST({trimmed} AS DOUBLE)")
    return (
        f"CASE WHEN regexp_full_match({trimmed}, '{decimal_pattern}') THEN {value} END"
    )


def hourly_mean_sql(source: str, keys: str, signals: Iterable[str]) -> str:
    """Build a subquery that averages finite values per timestamp, then per hour."""
    return f"""(
        SELECT {keys}, date_trunc('hour', ts) AS ts, {format_each("avg({0}) AS {0}", signals)},
               sum(n_rows)::BIGINT AS n_rows
        FROM (SELECT {keys}, ts, {format_each("avg({0}) FILTER (isfinite({0})) AS {0}", signals)},
                     count(*) AS n_rows
              FROM {source} GROUP BY ALL)
        GROUP BY ALL)"""


def densify_sql(hourly_source: str, keys: str) -> str:
    """Build a subquery that adds rows for missing hours within each series' time range."""
    return f"""(
        WITH hours AS {hourly_source},
        grid AS (SELECT {keys}, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts
                 FROM hours GROUP BY {keys})
        SELECT * FROM grid LEFT JOIN hours USING ({keys}, ts))"""


def with_market_region_sql(table: str, condition: str = "true") -> str:
    """Build a subquery that adds the dataset's market and region, dropping rows missing either."""
    return f"""(
        SELECT r.*, d.market_id, d.region FROM {table} r JOIN datasets d USING (dataset_id)
        WHERE d.market_id IS NOT NULL AND d.region IS NOT NULL AND {condition})"""


MARKET_REGION_SQL = "market_id, region"
IS_ACTUAL = "period_type = 'Actual'"
IS_FORECAST = "period_type = 'Forecast'"
HAS_PRICE = f"{IS_ACTUAL} AND isfinite(price)"
MODEL_ORDER = f"list_position({list(MODEL_NAMES)}, model_name)"

DATASET_PRICES = f"""(
    SELECT dataset_id, ts, price
    FROM {hourly_mean_sql(f"(FROM market_readings WHERE {HAS_PRICE})", "dataset_id", ["price"])})"""
REGIONAL_PRICES = f"""(
    SELECT {MARKET_REGION_SQL}, ts, price
    FROM {hourly_mean_sql(with_market_region_sql("market_readings", HAS_PRICE), MARKET_REGION_SQL, ["price"])})"""
REGIONAL_WEATHER = hourly_mean_sql(
    with_market_region_sql("weather_readings"), MARKET_REGION_SQL, WEATHER_SIGNALS
)

CALENDAR_FIELDS = """
    year(ts)::INT AS year, month(ts)::INT AS month, day(ts)::INT AS day,
    (isodow(ts) - 1)::INT AS dayofweek, dayofyear(ts)::INT AS dayofyear,
    strftime(ts, '%m-%d') IN ('03-31', '06-30', '09-30', '12-31') AS is_quarter_end,
    hour(ts)::INT AS hour"""

CORRELATION = (
    "CASE WHEN least(stddev_pop(x), stddev_pop(y)) >= 1e-9 THEN corr(x, y) END"
)

LOGGED_FORECASTS = f"""(
    SELECT * REPLACE ({finite_sql("prediction")} AS prediction),
           origin_ts + to_hours(horizon) AS forecast_ts
    FROM (SELECT DISTINCT * FROM forecast_log))"""

FORECASTS_WITH_ACTUALS = f"""(
    SELECT f.*, p.price AS actual, f.prediction - p.price AS error
    FROM {LOGGED_FORECASTS} f LEFT JOIN {REGIONAL_PRICES} p
      ON (f.market_id, f.region, f.forecast_ts) = (p.market_id, p.region, p.ts))"""

PAIRS = f"(FROM {FORECASTS_WITH_ACTUALS} WHERE error IS NOT NULL)"
