"""DuckDB reference queries for the ``features`` jobs."""

from collections.abc import Sequence

from wattahead import domain
from wattahead.domain import FEATURES, MEASURED_FEATURES, MEASURES, REGIONS, TARGETS
from wattahead.plans.series_sql import anchor_join_sql, fill_gaps_sql
from wattahead.plans.shared_sql import (
    CALENDAR_FIELDS,
    CORRELATION,
    IS_ACTUAL,
    IS_FORECAST,
    format_each,
    with_market_region_sql,
)


def unpivot_sql(
    table: str, columns: Sequence[str], id_columns: str = "market_id, ts"
) -> str:
    """Build a subquery that unpivots ``columns`` into ``name, reading`` rows."""
    return f"""(
        SELECT {id_columns}, unnest({list(columns)}) AS name,
               unnest([{format_each('"{0}"::DOUBLE', columns)}]) AS reading
        FROM {table})"""


def _with_differences(table: str, signals: Sequence[str]) -> str:
    columns = [f"{signal}_{region.lower()}" for signal in signals for region in REGIONS]
    return f"""(
        SELECT *, {format_each("{0} - lag({0}) OVER w AS d_{0}", columns)}
        FROM {table} WINDOW w AS (PARTITION BY market_id ORDER BY ts))"""


_WEATHER = with_market_region_sql("weather_readings")
_OUTLOOK = f"""(
    SELECT *, {format_each("{0} AS {0}_forecast", domain.MARKET_SIGNALS)}
    FROM {with_market_region_sql("market_readings", IS_FORECAST)})"""

FEATURE_SNAPSHOT = f"""
WITH prices AS {anchor_join_sql(with_market_region_sql("market_readings", IS_ACTUAL), domain.MARKET_SIGNALS)},
levels AS (
    FROM prices JOIN {anchor_join_sql(_WEATHER, domain.WEATHER_SIGNALS, "prices")} USING (market_id, ts)
    JOIN {anchor_join_sql(_OUTLOOK, domain.OUTLOOK_SIGNALS, "prices")} USING (market_id, ts))
SELECT *, {CALENDAR_FIELDS} FROM {_with_differences("levels", domain.SIGNALS)}"""


def _anchored_feed_sql(source: str, signals: tuple[str, ...]) -> str:
    return _with_differences(anchor_join_sql(source, signals), signals)


JOIN_FEEDS = f"""
SELECT *, {CALENDAR_FIELDS} FROM {_anchored_feed_sql(with_market_region_sql("market_readings"), domain.MARKET_SIGNALS)}
LEFT JOIN {_anchored_feed_sql(_WEATHER, domain.WEATHER_SIGNALS)} USING (market_id, ts)
LEFT JOIN {_anchored_feed_sql(_OUTLOOK, domain.OUTLOOK_SIGNALS)} USING (market_id, ts)"""

_FILLED = f"""
WITH snapshot AS ({FEATURE_SNAPSHOT}),
filled AS {fill_gaps_sql(unpivot_sql("snapshot", MEASURED_FEATURES), "market_id, name")}"""

FEATURE_TABLE = f"""
{_FILLED},
complete AS (
    SELECT market_id, ts, {format_each("max(reading) FILTER (name = '{0}') AS {0}", MEASURED_FEATURES)}
    FROM filled GROUP BY market_id, ts HAVING count(reading) = count(*))
SELECT complete.*, {", ".join(TARGETS)}, {CALENDAR_FIELDS}
FROM complete JOIN snapshot USING (market_id, ts)
WHERE {format_each("{0} IS NOT NULL", TARGETS, " AND ")}"""

CHECK_ALIGNMENT = f"""
{_FILLED},
missing AS (
    SELECT market_id, ts, (count(*) - count(reading))::INT AS missing_features,
           min(name) FILTER (reading IS NULL) AS first_missing_feature
    FROM filled GROUP BY ALL)
SELECT missing.*, {format_each("({0} IS NULL)::INT", TARGETS, " + ")} AS missing_targets,
       CASE WHEN missing_targets = 0 THEN 'no_features'
            WHEN missing_features = 0 THEN 'no_targets' ELSE 'both' END AS reason
FROM missing JOIN snapshot USING (market_id, ts) WHERE missing_targets + missing_features > 0"""

LATEST_ROW = f"""
SELECT * FROM ({FEATURE_TABLE}) QUALIFY ts = max(ts) OVER (PARTITION BY market_id)"""

REGION_FEATURES = f"WITH features AS ({FEATURE_TABLE}) " + " UNION ALL ".join(
    f"""SELECT market_id, '{region}' AS region, ts, {CALENDAR_FIELDS},
               {", ".join(f"{measure}_{region.lower()} AS {measure}" for measure in MEASURES)}
        FROM features""" for region in REGIONS
)

NETWORK_INPUTS = f"""
SELECT market_id, ts, [{format_each('"{0}"::DOUBLE', domain.NETWORK_INPUTS)}] AS inputs,
       {", ".join(TARGETS)}
FROM ({FEATURE_TABLE})"""

CORRELATION_MATRIX = f"""
WITH cells AS {unpivot_sql(f"({FEATURE_SNAPSHOT})", TARGETS + FEATURES)},
pairs AS (
    SELECT market_id, a.name AS left_name, b.name AS right_name,
           if(b.reading IS NULL, NULL, a.reading) AS x, if(a.reading IS NULL, NULL, b.reading) AS y
    FROM cells a JOIN cells b USING (market_id, ts) WHERE a.name <= b.name)
SELECT market_id, left_name, right_name, count(x) AS n_rows, {CORRELATION} AS correlation
FROM pairs GROUP BY ALL"""


def _top_correlated(label_index_sql: str, condition: str) -> str:
    return f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY market_id ORDER BY ts) - 1 AS i,
           count(*) OVER (PARTITION BY market_id) AS n
    FROM ({FEATURE_TABLE})),
labels AS (
    SELECT f.market_id, f.i, horizon, upper(split_part(name, '_', 2)) AS region, reading AS y
    FROM (SELECT market_id, i, n, unnest(range(1, 25))::INT AS horizon FROM numbered) f
    JOIN {unpivot_sql("numbered", TARGETS, "market_id, i")} p
      ON f.market_id = p.market_id AND p.i = {label_index_sql}
    WHERE {condition}),
correlations AS (
    SELECT market_id, region, horizon, name AS feature, {CORRELATION} AS correlation,
           count(*) AS n_pairs
    FROM (SELECT *, reading AS x FROM {unpivot_sql("numbered", FEATURES, "market_id, i")})
    JOIN labels USING (market_id, i) GROUP BY ALL)
SELECT *, (row_number() OVER (PARTITION BY market_id, region, horizon
                              ORDER BY round(correlation, 9) DESC NULLS LAST, feature)
          )::INT AS feature_rank, feature_rank <= 19 AS in_linear
FROM correlations QUALIFY feature_rank <= 21"""


TOP_CORRELATED = _top_correlated("f.i + horizon", "p.i < floor(0.95 * (n - 2))")
TOP_CORRELATED_SAME_TIME = _top_correlated(
    "f.i", "f.i >= horizon AND f.i < n - horizon"
)
