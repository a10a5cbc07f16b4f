"""DuckDB SQL for the ingestion queries. Messages are given as fields, not serialized payloads."""

from closebook.queries.inputs_sql import (
    QUOTES_CTES,
    STORED_PRICES_CTE,
    finite,
    tick_time,
)

INGEST_INDEX_QUOTES = f"""
WITH {QUOTES_CTES}
SELECT fetch_id, timestamp, country, name, ticker, price, status FROM reviewed WHERE type = 'index'
"""

INGEST_COMMODITY_QUOTES = f"""
WITH {QUOTES_CTES}
SELECT fetch_id, timestamp, name, ticker, price, status FROM reviewed WHERE type = 'commodity'
"""

SCAN_PRICE_FILES = f"""
WITH split AS (
    SELECT file_name, line_no, [
        CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
    FROM price_file_lines WHERE line <> ''
),
named AS (
    SELECT body.file_name, body.line_no, len(body.fields) <= len(head.fields) AS fits,
           body.fields[list_position(head.fields, 'timestamp')] AS time_text,
           body.fields[list_position(head.fields, 'ticker')] AS ticker,
           try_cast(body.fields[list_position(head.fields, 'price')] AS DOUBLE) AS price,
           try_cast(body.fields[list_position(head.fields, 'daily_return')] AS DOUBLE) AS move
    FROM split body LEFT JOIN split head ON head.file_name = body.file_name AND head.line_no = 1
    WHERE body.line_no > 1
),
judged AS (
    SELECT *, {tick_time("time_text")} AS moment,
           coalesce(fits AND ticker <> '' AND moment IS NOT NULL, false) AS is_record
    FROM named
)
SELECT file_name, line_no, is_record,
       CASE WHEN is_record THEN moment END AS timestamp,
       CASE WHEN is_record THEN ticker END AS ticker,
       CASE WHEN is_record THEN {finite("price")} END AS price,
       CASE WHEN is_record THEN {finite("move")} END AS daily_return
FROM judged
"""

LOAD_DAILY_PRICES = f"""
WITH {STORED_PRICES_CTE}, {QUOTES_CTES}
SELECT *, false AS is_new FROM stored
UNION ALL
SELECT type, ticker, timestamp, name, country, price, true
FROM first_quotes ANTI JOIN stored USING (type, ticker, timestamp)
WHERE DATE '2025-06-27' - timestamp::DATE
      BETWEEN 0 AND CASE WHEN type IN (SELECT type FROM stored) THEN 2 ELSE 89 END
"""

BACKFILL_PRICES = f"""
WITH {STORED_PRICES_CTE}, {QUOTES_CTES}
SELECT type, ticker, timestamp, name, country, price
FROM first_quotes ANTI JOIN stored USING (type, ticker, timestamp)
WHERE timestamp::DATE BETWEEN DATE '2025-03-30' AND DATE '2025-06-27'
"""

APPLY_PRICE_REVISIONS = f"""
WITH {STORED_PRICES_CTE}, {QUOTES_CTES},
newest AS (
    SELECT * FROM quotes
    QUALIFY row_number() OVER (
        PARTITION BY type, ticker, timestamp ORDER BY fetch_id DESC, price
    ) = 1
)
SELECT type, ticker, timestamp,
       CASE WHEN stored.ticker IS NULL THEN 'insert' ELSE 'update' END AS action,
       {finite("stored.price")} AS old_price, newest.price
FROM newest LEFT JOIN stored USING (type, ticker, timestamp)
WHERE stored.price IS DISTINCT FROM newest.price
"""

RAW_PRICE_MESSAGE_FIELDS = f"""
WITH {QUOTES_CTES}
SELECT type || '_data' AS topic, NULL::VARCHAR AS msg_key,
       strftime(timestamp, '%Y-%m-%d %H:%M:%S') AS timestamp, country, name, ticker, price
FROM quotes
"""

LATEST_TICK_MESSAGE_FIELDS = f"""
WITH marks AS ({SCAN_PRICE_FILES})
SELECT 'daily.raw' AS topic, coalesce(type, 'unknown') || '|' || ticker AS msg_key,
       strftime(marks.timestamp, '%Y-%m-%d %H:%M:%S') AS timestamp, ticker,
       printf('%.2f', price)::DOUBLE AS price,
       printf('%.6f', daily_return)::DOUBLE AS daily_return,
       coalesce(type, 'unknown') AS type
FROM marks LEFT JOIN instruments USING (ticker)
WHERE marks.timestamp = (SELECT max(timestamp) FROM marks)
"""

SNAPSHOT_QUOTE_VERSIONS = f"""
WITH {QUOTES_CTES},
downloads AS (
    SELECT type, ticker, timestamp, fetch_id, min(price) AS price FROM quotes GROUP BY ALL
),
marked AS (
    SELECT *, price IS DISTINCT FROM lag(price) OVER close AS is_change FROM downloads
    WINDOW close AS (PARTITION BY type, ticker, timestamp ORDER BY fetch_id)
),
numbered AS (
    SELECT *, count(*) FILTER (is_change) OVER close AS version FROM marked
    WINDOW close AS (PARTITION BY type, ticker, timestamp ORDER BY fetch_id)
),
versions AS (
    SELECT type, ticker, timestamp, version, price, min(fetch_id) AS fetch_id,
           count(*) AS n_downloads
    FROM numbered GROUP BY ALL
)
SELECT versions.*, started_at AS valid_from, lead(started_at) OVER close AS valid_to,
       lead(version) OVER close IS NULL AS is_current
FROM versions LEFT JOIN fetch_log USING (fetch_id)
WINDOW close AS (PARTITION BY type, ticker, timestamp ORDER BY version)
"""

ARCHIVE_TICKS = f"""
WITH timed AS (
    SELECT row_id, ticker, {tick_time("timestamp")} AS tick_time,
           coalesce(tick_time IS NOT NULL AND ticker <> '' AND isfinite(price), false) AS is_usable
    FROM raw_prices
),
sorted AS (
    SELECT *, is_usable AND row_id = max(row_id) OVER rivals AS is_archived FROM timed
    WINDOW rivals AS (PARTITION BY is_usable, ticker, tick_time)
)
SELECT tick_time::DATE AS tick_date, count(*) FILTER (is_archived) AS n_archived,
       count(*) FILTER (is_usable AND NOT is_archived) AS n_superseded,
       count(*) FILTER (NOT is_usable) AS n_quarantined,
       count(DISTINCT ticker) FILTER (is_archived) AS n_tickers,
       min(tick_time) FILTER (is_archived) AS first_tick,
       max(tick_time) FILTER (is_archived) AS last_tick
FROM sorted GROUP BY ALL
"""
