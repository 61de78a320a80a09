"""DuckDB SQL equivalents of the ``prices`` jobs."""

from wattahead.domain import WEATHER_SIGNALS
from wattahead.plans.shared_sql import (
    CORRELATION,
    MARKET_REGION_SQL,
    REGIONAL_PRICES,
    REGIONAL_WEATHER,
)

WEATHER_LEAD_CORRELATION = f"""
WITH weather AS (
    SELECT {MARKET_REGION_SQL}, ts, unnest({list(WEATHER_SIGNALS)}) AS signal_name,
           unnest([{", ".join(WEATHER_SIGNALS)}]) AS x
    FROM {REGIONAL_WEATHER}),
later AS (
    SELECT {MARKET_REGION_SQL}, lead_hours, ts - to_hours(lead_hours) AS ts, price AS y
    FROM (SELECT *, unnest(range(25))::INT AS lead_hours FROM {REGIONAL_PRICES}))
SELECT {MARKET_REGION_SQL}, signal_name, lead_hours, count(*) AS n_pairs, {CORRELATION} AS correlation
FROM weather JOIN later USING ({MARKET_REGION_SQL}, ts) WHERE x IS NOT NULL GROUP BY ALL"""

CALENDAR_PRICE_PROFILE = f"""
WITH labelled AS (
    SELECT *, CASE WHEN EXISTS (FROM public_holidays WHERE holiday_date = ts::DATE
                                AND country = 'AU' AND coalesce(state_code = region, true))
                   THEN 'holiday' WHEN isodow(ts) > 5 THEN 'weekend' ELSE 'weekday' END AS day_type
    FROM {REGIONAL_PRICES})
SELECT region, day_type, hour(ts)::INT AS hour, count(*) AS n_hours, avg(price) AS mean_price,
       median(price) AS median_price, max(price) AS max_price,
       count(*) FILTER (round(price, 6) > 300) AS n_spikes,
       count(*) FILTER (round(price, 6) < 0) AS n_negative
FROM labelled GROUP BY ALL"""

PRICE_SPIKES = f"""
WITH spikes AS (
    SELECT *, lag(ts) OVER (PARTITION BY {MARKET_REGION_SQL} ORDER BY ts)
              IS DISTINCT FROM ts - INTERVAL 1 HOUR AS opens
    FROM {REGIONAL_PRICES} WHERE round(price, 6) > 300),
episodes AS (
    SELECT {MARKET_REGION_SQL}, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_hours,
           avg(price) AS mean_price, max(price) AS peak_price,
           first(ts ORDER BY round(price, 6) DESC, ts) AS peak_ts
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY {MARKET_REGION_SQL} ORDER BY ts) AS episode FROM spikes)
    GROUP BY {MARKET_REGION_SQL}, episode)
SELECT *, (SELECT count(DISTINCT region) FROM spikes s
           WHERE s.market_id = e.market_id AND s.region <> e.region
             AND s.ts BETWEEN e.start_ts AND e.end_ts)::INT AS n_other_regions
FROM episodes e"""
