"""DuckDB SQL equivalents of the general-purpose table operator queries."""

from closebook.functions.text import NULL_KEY_TEXT
from closebook.queries.inputs_sql import STORED_PRICES_CTE, finite

SCAN_BY_PATTERN = f"""
WITH {STORED_PRICES_CTE}
SELECT 'raw_' || type || '_prices' AS source_table, ticker, count(*) AS n_rows,
       min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp,
       count(DISTINCT country) AS n_countries
FROM stored GROUP BY type, ticker
"""

UNION_TABLES = f"""
WITH {STORED_PRICES_CTE}
SELECT 'raw_' || stored.type || '_prices' AS source_relation,
       strftime(timestamp, '%Y-%m-%d %H:%M:%S') AS timestamp, country, name, ticker, price,
       NULL::DOUBLE AS daily_return, NULL::VARCHAR AS type
FROM stored
UNION ALL
SELECT 'raw_prices', timestamp, NULL, NULL, ticker, price, daily_return, type FROM raw_prices
"""

BUILD_DATE_SPINE = """
WITH spine AS (
    SELECT unnest(range(min(arrived_at)::DATE, max(arrived_at)::DATE + 1, INTERVAL 1 MINUTE))
        AS date_minute
    FROM tick_messages
)
SELECT date_minute, count(msg_id) AS n_messages
FROM spine LEFT JOIN tick_messages ON date_trunc('minute', arrived_at) = date_minute
GROUP BY date_minute
"""

GENERATE_SERIES = """
SELECT generated_number, count(*) AS n_tickers
FROM (
    SELECT row_number() OVER (PARTITION BY ticker) AS generated_number
    FROM raw_prices WHERE ticker IS NOT NULL
)
GROUP BY generated_number
"""

CONDITIONAL_PIVOT = """
SELECT ticker, count(*) FILTER (daily_return > 0 AND NOT isnan(daily_return)) AS n_up,
       count(*) FILTER (daily_return < 0) AS n_down, count(*) - n_up - n_down AS n_flat
FROM raw_prices GROUP BY ticker
"""

UNPIVOT_COLUMNS = """
SELECT ticker, quote_time, unnest(['open', 'high', 'low', 'close', 'volume']) AS field_name,
       unnest([open, high, low, close, volume::DOUBLE]) AS value
FROM commodity_quotes
"""

SELECT_EXCEPT = """
SELECT ticker AS feed_ticker, quote_time AS feed_quote_time, open AS feed_open, high AS feed_high,
       low AS feed_low, close AS feed_close
FROM commodity_quotes
"""

CLASSIFY_AND_NAME_TICKS = """
SELECT row_id, ticker, coalesce(instruments.type, 'unknown') AS asset_type, name,
       raw_prices.type AS sent_type
FROM raw_prices LEFT JOIN instruments USING (ticker)
"""

BLANK_TO_NULL = """
SELECT row_id, nullif(timestamp, '') AS timestamp, nullif(ticker, '') AS ticker, price,
       daily_return, nullif(type, '') AS type
FROM raw_prices
"""

DEDUPLICATE = """
SELECT * FROM raw_prices
WHERE row_id IN (SELECT max(row_id) FROM raw_prices GROUP BY ticker, timestamp)
"""

TOP_VALUES = """
SELECT msg_key AS value, count(*) AS n_records,
       row_number() OVER (ORDER BY count(*) DESC, msg_key) AS position
FROM tick_messages WHERE msg_key IS NOT NULL GROUP BY msg_key
QUALIFY position <= 100
"""

ADD_SURROGATE_KEY = f"""
SELECT row_id, type, ticker, timestamp,
       md5(coalesce(type, '{NULL_KEY_TEXT}') || '-' || coalesce(ticker, '{NULL_KEY_TEXT}') || '-'
           || coalesce(timestamp, '{NULL_KEY_TEXT}')) AS surrogate_key
FROM raw_prices
"""

ADD_SAFE_MEASURES = f"""
SELECT fetch_id, ticker, quote_time,
       coalesce(o, 0) + coalesce(h, 0) + coalesce(l, 0) + coalesce(c, 0) AS price_total,
       coalesce(h, 0) - coalesce(l, 0) AS day_range, c / nullif(o, 0) AS close_to_open
FROM (
    SELECT *, {finite("open")} AS o, {finite("high")} AS h, {finite("low")} AS l,
           {finite("close")} AS c
    FROM commodity_quotes
)
"""

BUCKET_HISTOGRAM = """
SELECT type, least(greatest(floor(daily_return * 128) + 17, 0), 33)::INTEGER AS bucket,
       count(*) AS n_records
FROM raw_prices WHERE isfinite(daily_return) GROUP BY ALL
"""

ADD_DISTANCE = f"""
WITH points AS (
    SELECT fetch_id, exchange_id,
           radians({finite("collector_lat")}) AS lat_a, radians({finite("lat")}) AS lat_b,
           radians({finite("lon - collector_lon")}) AS lon_gap
    FROM fetch_log LEFT JOIN exchanges USING (exchange_id)
)
SELECT fetch_id, exchange_id,
       3961 * atan2(
           sqrt(pow(cos(lat_b) * sin(lon_gap), 2)
                + pow(cos(lat_a) * sin(lat_b) - sin(lat_a) * cos(lat_b) * cos(lon_gap), 2)),
           sin(lat_a) * sin(lat_b) + cos(lat_a) * cos(lat_b) * cos(lon_gap)
       ) AS distance_mi,
       distance_mi * 1.60934 AS distance_km
FROM points
"""

ENRICH_URLS = """
WITH stripped AS (
    SELECT fetch_id, url, replace(replace(url, 'http://', ''), 'https://', '') AS rest,
           replace(replace(replace(url, 'android-app://', ''), 'http://', ''), 'https://', '')
               AS bare
    FROM fetch_log
)
SELECT fetch_id, regexp_extract(bare, '^[^/?]*') AS host,
       CASE WHEN contains(rest, '/') THEN split_part(rest[strpos(rest, '/') + 1:], '?', 1)
            WHEN contains(rest, '?') THEN ''
            ELSE rest END AS path,
       nullif(regexp_extract(url, '(?s)range=(.*?)(&|range=|$)', 1), '') AS range_param,
       nullif(regexp_extract(url, '(?s)interval=(.*?)(&|interval=|$)', 1), '') AS interval_param
FROM stripped
"""

EXACT_FEED_CARDINALITY = """
SELECT arrived_at::DATE AS arrival_date, count(*) AS n_messages,
       count(DISTINCT msg_key) AS n_keys, count(DISTINCT msg_value) AS n_payloads
FROM tick_messages GROUP BY ROLLUP (arrival_date)
"""
