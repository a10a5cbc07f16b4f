"""DuckDB SQL for the model-independent columns of the machine learning queries."""

from closebook.queries.inputs_sql import HISTORY_CTES, SERIES_WINDOW, STORED_MODEL_CTES

VOLATILITY_OUTCOMES = f"""
WITH {HISTORY_CTES}
SELECT type, ticker, timestamp, stddev_samp(daily_return) OVER last_week AS recent,
       CASE WHEN count(*) OVER next_week = 7
            THEN stddev_samp(daily_return) OVER next_week END AS actual
FROM changes WHERE abs(daily_return) <= 0.5
WINDOW last_week AS ({SERIES_WINDOW} ROWS 6 PRECEDING),
       next_week AS ({SERIES_WINDOW} ROWS BETWEEN 1 FOLLOWING AND 7 FOLLOWING)
QUALIFY row_number() OVER ({SERIES_WINDOW}) >= 20 AND timestamp >= DATE '2025-04-01'
"""

TREND_OUTCOMES = f"""
WITH {STORED_MODEL_CTES},
moves AS (
    SELECT type, ticker, timestamp, ['down', 'flat', 'up'][sign(daily_return) + 2] AS trend,
           lead(daily_return > 0) OVER days AS next_up, lead(timestamp) OVER days AS known_at
    FROM plausible WINDOW days AS ({SERIES_WINDOW})
),
rates AS (
    SELECT trend, (count(*) FILTER (next_up) + 1) / (count(*) + 2) AS rate
    FROM moves WHERE known_at < DATE '2025-06-02' GROUP BY trend
)
SELECT type, ticker, timestamp, trend, next_up, coalesce(rate, 0.5) AS past_rate_of_ups
FROM moves LEFT JOIN rates USING (trend) WHERE timestamp >= DATE '2025-06-02'
"""

RISK_PROFILES = f"""
WITH {STORED_MODEL_CTES}
SELECT type, ticker, avg(daily_return) AS mean_return, stddev_samp(daily_return) AS volatility
FROM plausible GROUP BY type, ticker HAVING count(*) >= 20
"""
