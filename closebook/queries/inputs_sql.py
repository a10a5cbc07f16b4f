"""Shared SQL expressions and common table expressions (CTEs) for the DuckDB queries."""


def finite(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def tick_time(text: str) -> str:
    regex = r"\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?"
    return f"CASE WHEN regexp_full_match({text}, '{regex}') THEN try_cast({text} AS TIMESTAMP) END"


QUOTE_TIME = (
    f"CASE WHEN length(quote_time) >= 19 THEN {tick_time('left(quote_time, 19)')} END"
)

SERIES_WINDOW = "PARTITION BY type, ticker ORDER BY timestamp"

STORED_PRICES_CTE = """
stored AS (
    SELECT 'index' AS type, ticker, timestamp, name, country, price FROM raw_index_prices
    UNION ALL
    SELECT 'commodity', ticker, timestamp, name, NULL, price FROM raw_commodity_prices
)"""

QUOTES_CTES = f"""
landed AS (
    SELECT 'index' AS type, fetch_id, timestamp, cell.ticker AS ticker, cell.close AS close
    FROM (SELECT fetch_id, timestamp, unnest(closes) AS cell FROM index_quotes)
    UNION ALL
    SELECT 'commodity', fetch_id, {QUOTE_TIME}, ticker, close FROM commodity_quotes
),
reviewed AS (
    SELECT type, ticker, timestamp, fetch_id, name, {finite("close")} AS price,
           CASE WHEN type = 'index' THEN country END AS country,
           CASE WHEN instruments.ticker IS NULL THEN 'unlisted'
                WHEN close IS NULL OR NOT isfinite(close) THEN 'no_close'
                WHEN timestamp IS NULL THEN 'bad_time'
                ELSE 'accepted' END AS status
    FROM landed LEFT JOIN instruments USING (type, ticker)
),
quotes AS (SELECT * EXCLUDE (status) FROM reviewed WHERE status = 'accepted'),
first_quotes AS (
    SELECT * FROM quotes
    QUALIFY row_number() OVER (PARTITION BY type, ticker, timestamp ORDER BY fetch_id, price) = 1
)"""

HISTORY_CTES = f"""
series AS (
    SELECT type, ticker, timestamp, {finite("close")} AS close
    FROM price_history
    WHERE ticker IS NOT NULL AND timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY type, ticker, timestamp ORDER BY row_id) = 1
),
changes AS (
    SELECT *, close / nullif(lag(close) OVER ({SERIES_WINDOW}), 0) - 1 AS daily_return FROM series
),
weeks AS (
    SELECT *,
           CASE WHEN count(close) OVER week = 7 THEN avg(close) OVER week END AS rolling_avg,
           CASE WHEN count(daily_return) OVER week = 7
                THEN stddev_samp(daily_return) OVER week END AS rolling_volatility,
           avg(daily_return) OVER week AS mean_return,
           max(close) OVER ({SERIES_WINDOW} ROWS UNBOUNDED PRECEDING) AS peak
    FROM changes
    WINDOW week AS ({SERIES_WINDOW} ROWS 6 PRECEDING)
),
history AS (
    SELECT *, (daily_return - mean_return) / nullif(rolling_volatility, 0) AS z_score FROM weeks
)"""


def build_model_ctes(prices_table: str) -> str:
    """Build CTEs for ``staged`` returns and ``metrics`` from the prices of both asset classes."""
    return f"""
paired AS (
    SELECT *, lag(price) OVER ({SERIES_WINDOW}) AS prev_price
    FROM (SELECT * REPLACE ({finite("price")} AS price) FROM {prices_table})
),
staged AS (
    SELECT *,
           CASE WHEN price IS NULL OR prev_price IS NULL THEN 0
                ELSE (price - prev_price) / nullif(prev_price, 0) END AS daily_return
    FROM paired
),
framed AS (
    SELECT *,
           avg(daily_return) OVER ({SERIES_WINDOW} ROWS 19 PRECEDING) AS rolling_avg_mo,
           avg(daily_return) OVER ({SERIES_WINDOW} ROWS 6 PRECEDING) AS weekly_avg_return,
           stddev_samp(daily_return) OVER ({SERIES_WINDOW} ROWS 19 PRECEDING) AS rolling_volatility_mo
    FROM staged
),
metrics AS (
    SELECT *,
           CASE WHEN daily_return > 0 THEN 'up' WHEN daily_return < 0 THEN 'down'
                ELSE 'flat' END AS trend,
           rolling_avg_mo / nullif(rolling_volatility_mo, 0) AS sharpe_mo,
           (daily_return - rolling_avg_mo) / nullif(rolling_volatility_mo, 0) AS z_score_mo
    FROM framed
),
plausible AS (
    SELECT type, ticker, timestamp, daily_return FROM staged
    WHERE price IS NOT NULL AND prev_price IS NOT NULL AND abs(daily_return) <= 0.5
)"""


STORED_MODEL_CTES = f"{STORED_PRICES_CTE}, {build_model_ctes('stored')}"


def _json_string(name: str) -> str:
    return f"CASE WHEN json_type(body, '$.{name}') = 'VARCHAR' THEN body ->> '$.{name}' END"


def _json_number(name: str) -> str:
    is_number = f"json_type(body, '$.{name}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')"
    return finite(
        f"CASE WHEN {is_number} THEN try_cast(body ->> '$.{name}' AS DOUBLE) END"
    )


# DuckDB parses unquoted infinity tokens as numbers, but they are not valid JSON.
_HAS_UNQUOTED_INFINITY = (
    r"""regexp_replace(msg_value, '"([^"\\]|\\.)*"', '', 'g') ILIKE '%inf%'"""
)

MESSAGES = f"""
decoded AS (
    SELECT msg_id,
           {_json_string("timestamp")} AS timestamp,
           {_json_string("ticker")} AS ticker,
           {_json_number("price")} AS price,
           {_json_number("daily_return")} AS daily_return,
           {_json_string("type")} AS type
    FROM (SELECT *, try_cast(msg_value AS JSON) AS body FROM tick_messages)
    WHERE json_type(body) = 'OBJECT' AND NOT {_HAS_UNQUOTED_INFINITY}
),
ticks AS (
    SELECT * FROM (SELECT * REPLACE ({tick_time("timestamp")} AS timestamp) FROM decoded)
    WHERE ticker IS NOT NULL AND price IS NOT NULL AND timestamp IS NOT NULL
)"""
