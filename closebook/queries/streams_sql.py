"""DuckDB SQL batch queries that reproduce the final tables of the streaming jobs."""

from closebook.queries.inputs_sql import (
    MESSAGES,
    QUOTES_CTES,
    STORED_PRICES_CTE,
    STORED_MODEL_CTES,
    build_model_ctes,
)

CONSUME_TICK_STREAM = f"""
WITH {MESSAGES}
SELECT 'stored' AS origin, row_id AS source_id, * EXCLUDE (row_id) FROM raw_prices
UNION ALL
SELECT 'stream', * FROM decoded
"""

REFRESH_ON_QUIET = f"""
WITH {STORED_PRICES_CTE}, {MESSAGES},
loaded AS (
    SELECT type, ticker, timestamp, price FROM stored
    UNION ALL
    SELECT type, ticker, timestamp, arg_min(price, msg_id)
    FROM ticks ANTI JOIN stored USING (type, ticker, timestamp)
    WHERE type IN ('index', 'commodity') GROUP BY ALL
),
{build_model_ctes("loaded")}
SELECT type, ticker, timestamp, daily_return, rolling_avg_mo, rolling_volatility_mo
FROM metrics WHERE rolling_avg_mo IS NOT NULL
"""

QUIET_PERIODS = """
WITH gaps AS (
    SELECT topic, arrived_at, arrived_at - lag(arrived_at) OVER arrivals AS gap
    FROM tick_messages WINDOW arrivals AS (PARTITION BY topic ORDER BY arrived_at)
),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 15 SECONDS) OVER arrivals AS burst
    FROM gaps WINDOW arrivals AS (PARTITION BY topic ORDER BY arrived_at)
)
SELECT topic, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival,
       count(*) AS n_messages, max(arrived_at) + INTERVAL 15 SECONDS AS quiet_at
FROM numbered GROUP BY topic, burst
"""

STREAM_LANDED_QUOTES = f"""
WITH {QUOTES_CTES}
SELECT type, ticker, timestamp, name, country, price, fetch_id FROM first_quotes
"""

STREAM_UNIQUE_TICKS = f"""
WITH {MESSAGES}
SELECT ticker, timestamp, msg_id, price FROM ticks
QUALIFY msg_id = min(msg_id) OVER (PARTITION BY ticker, timestamp)
"""

STREAM_LATEST_PRICES = f"""
WITH {MESSAGES}
SELECT ticker, timestamp, price, max(price) OVER whole AS peak_price,
       (price - peak_price) / nullif(peak_price, 0) AS drawdown, count(*) OVER whole AS n_ticks
FROM ticks
WINDOW whole AS (PARTITION BY ticker)
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY timestamp DESC, msg_id DESC) = 1
"""

STREAM_DAILY_BARS = f"""
WITH {MESSAGES}
SELECT ticker, timestamp::DATE AS bar_date, first(price ORDER BY timestamp, msg_id) AS open,
       max(price) AS high, min(price) AS low, last(price ORDER BY timestamp, msg_id) AS close,
       count(*) AS n_ticks
FROM ticks GROUP BY ALL
"""

STREAM_RETURN_ALERTS = f"""
WITH {STORED_MODEL_CTES}, {MESSAGES},
recent AS (
    SELECT * FROM staged
    QUALIFY row_number() OVER (PARTITION BY type, ticker ORDER BY timestamp DESC) <= 20
),
baselines AS (
    SELECT type, ticker, avg(daily_return) AS mean, stddev_samp(daily_return) AS deviation
    FROM recent GROUP BY type, ticker HAVING deviation > 0
)
SELECT msg_id, type, ticker, daily_return AS sent_return,
       (daily_return - mean) / deviation AS z_score
FROM decoded JOIN baselines USING (type, ticker) WHERE abs(z_score) > 3
"""
