"""DuckDB SQL equivalents of the warehouse models."""

from closebook.queries.inputs_sql import (
    QUOTES_CTES,
    SERIES_WINDOW,
    STORED_PRICES_CTE,
    STORED_MODEL_CTES,
    finite,
    build_model_ctes,
)

STAGED_RETURNS = f"""
WITH {STORED_MODEL_CTES}
SELECT type, country, ticker, timestamp, price, prev_price, daily_return FROM staged
"""

ROLLING_METRICS = f"""
WITH {STORED_MODEL_CTES}
SELECT type, ticker, timestamp, rolling_avg_mo, weekly_avg_return, rolling_volatility_mo, trend,
       daily_return, sharpe_mo, z_score_mo
FROM metrics WHERE rolling_avg_mo IS NOT NULL
"""

_TICK_WINDOW = "PARTITION BY ticker ORDER BY timestamp NULLS LAST, row_id"

TICK_RETURNS = f"""
SELECT row_id, timestamp, ticker, type, price,
       (price - lag(price) OVER ticks) / nullif(lag(price) OVER ticks, 0) AS daily_return
FROM (SELECT * REPLACE ({finite("price")} AS price) FROM raw_prices)
WINDOW ticks AS ({_TICK_WINDOW})
"""

REBUILD_TICK_METRICS = f"""
WITH framed AS (
    SELECT row_id, ticker, timestamp, daily_return,
           avg(daily_return) OVER frame AS rolling_avg_mo,
           stddev_samp(daily_return) OVER frame AS rolling_volatility_mo
    FROM ({TICK_RETURNS})
    WINDOW frame AS ({_TICK_WINDOW} ROWS 19 PRECEDING)
)
SELECT *, rolling_avg_mo / nullif(rolling_volatility_mo, 0) AS sharpe_mo,
       (daily_return - rolling_avg_mo) / nullif(rolling_volatility_mo, 0) AS z_score_mo
FROM framed WHERE rolling_volatility_mo IS NOT NULL
"""

REFRESH_WAREHOUSE = f"""
WITH {STORED_MODEL_CTES},
modelled AS (
    SELECT 'stg_' || type || '_returns' AS model, * FROM metrics
    UNION ALL
    SELECT 'stg_' || type || '_metrics', * FROM metrics WHERE rolling_avg_mo IS NOT NULL
),
counted AS (
    SELECT model,
           count(type) FILTER (ticker IS NULL) AS "not_null ticker",
           count(type) FILTER (timestamp IS NULL) AS "not_null timestamp",
           count(type) FILTER (daily_return IS NULL) AS "not_null daily_return",
           count(type) FILTER (abs(daily_return) > 0.5) AS "accepted_range daily_return",
           count(type) FILTER (abs(rolling_avg_mo) > 0.3) AS "accepted_range rolling_avg_mo",
           count(type) FILTER (abs(sharpe_mo) > 2) AS "accepted_range sharpe_mo",
           count(DISTINCT trend) FILTER (trend NOT IN ('up', 'down', 'flat'))
               AS "accepted_values trend"
    FROM (VALUES ('stg_index_returns'), ('stg_commodity_returns'),
                 ('stg_index_metrics'), ('stg_commodity_metrics')) AS models (model)
    LEFT JOIN modelled USING (model)
    GROUP BY model
)
SELECT model, split_part(label, ' ', 1) AS check_name, split_part(label, ' ', 2) AS column_name,
       failures, failures > 0 AS should_warn, failures > 0 AS should_error
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (model)) INTO NAME label VALUE failures)
WHERE model LIKE '%metrics' OR column_name IN ('ticker', 'timestamp', 'daily_return')
"""

BOOTSTRAP_WAREHOUSE = f"""
WITH {QUOTES_CTES},
loaded AS (
    SELECT * FROM first_quotes
    WHERE timestamp::DATE BETWEEN DATE '2025-03-30' AND DATE '2025-06-27'
),
{build_model_ctes("loaded")}
SELECT type, ticker, timestamp, count(*) OVER whole AS n_prices, price, daily_return,
       rolling_avg_mo, rolling_volatility_mo, sharpe_mo
FROM metrics
WINDOW whole AS (PARTITION BY type, ticker)
QUALIFY timestamp = max(timestamp) OVER whole
"""

REPAIR_METRICS_AFTER_LATE_PRICES = f"""
WITH {STORED_PRICES_CTE}, {QUOTES_CTES},
loaded AS (
    SELECT type, ticker, timestamp, price, false AS is_new FROM stored
    UNION ALL
    SELECT type, ticker, timestamp, price, true
    FROM first_quotes ANTI JOIN stored USING (type, ticker, timestamp)
),
{build_model_ctes("loaded")}
SELECT type, ticker, timestamp, is_new, daily_return, rolling_avg_mo, rolling_volatility_mo
FROM metrics
QUALIFY bool_or(is_new) OVER ({SERIES_WINDOW} ROWS 20 PRECEDING)
"""

RESTATE_METRICS = f"""
WITH {STORED_PRICES_CTE}, {QUOTES_CTES},
winners AS (
    SELECT type, ticker, timestamp, first(price ORDER BY fetch_id DESC, price) AS price
    FROM quotes GROUP BY ALL
),
revised AS (
    SELECT * FROM winners
    UNION ALL
    SELECT type, ticker, timestamp, price
    FROM stored ANTI JOIN winners USING (type, ticker, timestamp)
),
earlier AS (WITH {build_model_ctes("stored")} SELECT * FROM metrics),
later AS (WITH {build_model_ctes("revised")} SELECT * FROM metrics)
SELECT type, ticker, timestamp,
       earlier.daily_return AS old_return, later.daily_return AS new_return,
       earlier.rolling_volatility_mo AS old_volatility,
       later.rolling_volatility_mo AS new_volatility
FROM earlier JOIN later USING (type, ticker, timestamp)
WHERE (old_return IS NULL) <> (new_return IS NULL) OR abs(new_return - old_return) > 1e-6
   OR (old_volatility IS NULL) <> (new_volatility IS NULL)
   OR abs(new_volatility - old_volatility) > 1e-6
"""
