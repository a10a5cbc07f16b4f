"""DuckDB SQL equivalents of the reporting queries."""

from closebook.queries.correlations_sql import CORRELATION_MATRIX, RETURNS_WIDE_LABELS
from closebook.queries.history_sql import (
    PRICE_ANALYTICS,
    SHARPE_RATIOS,
    VOLATILITY_PERCENTILE,
)
from closebook.queries.inputs_sql import HISTORY_CTES, STORED_PRICES_CTE

EXPORT_PRICE_ANALYTICS = PRICE_ANALYTICS

BUILD_DAILY_REPORT = f"""
WITH {HISTORY_CTES},
newest AS (SELECT * FROM history QUALIFY timestamp = max(timestamp) OVER (PARTITION BY type))
SELECT type, ticker,
       row_number() OVER (PARTITION BY type ORDER BY daily_return DESC, ticker) AS position,
       name, daily_return, sharpe_ratio, z_score, volatility_pctile
FROM newest
JOIN ({SHARPE_RATIOS}) USING (type, ticker)
JOIN ({VOLATILITY_PERCENTILE}) USING (type, ticker)
LEFT JOIN (SELECT ticker, name FROM instruments) USING (ticker)
WHERE rolling_volatility <> 0
"""

FORMAT_SCORECARD = f"""
SELECT type, ticker, name,
       printf('%.2f%%', 100 * scores.daily_return) AS daily_return,
       printf('%.2f', sharpe_ratio) AS sharpe_ratio,
       printf('%.2f', z_score) AS z_score,
       printf('%.2f', volatility_pctile) AS volatility_pctile,
       CASE WHEN scores.daily_return > 0 THEN 'gain' ELSE 'loss' END AS shade
FROM ({BUILD_DAILY_REPORT}) scores
"""

CORRELATION_HEATMAP_CELLS = f"""
WITH axis AS (
    SELECT labels.*, coalesce(name, ticker) AS label
    FROM ({RETURNS_WIDE_LABELS}) labels LEFT JOIN instruments USING (ticker)
)
SELECT cells.type, ticker_a, ticker_b, a.position AS position_a, b.position AS position_b,
       a.label AS label_a, b.label AS label_b, correlation
FROM ({CORRELATION_MATRIX}) cells
JOIN axis a ON a.type = cells.type AND a.ticker = ticker_a
JOIN axis b ON b.type = cells.type AND b.ticker = ticker_b
"""

COMPUTE_NORMALIZED_TREND = f"""
WITH {HISTORY_CTES},
recent AS (
    SELECT * FROM history
    QUALIFY timestamp >= max(timestamp) OVER (PARTITION BY type) - INTERVAL 30 DAYS
)
SELECT recent.type, ticker, timestamp, name AS label, rolling_avg,
       (rolling_avg - min(rolling_avg) OVER line)
           / nullif(max(rolling_avg) OVER line - min(rolling_avg) OVER line, 0) AS normalized
FROM recent JOIN instruments USING (ticker)
WHERE name IS NOT NULL
WINDOW line AS (PARTITION BY recent.type, name)
"""

GET_LATEST_SNAPSHOT = f"""
WITH {STORED_PRICES_CTE}
SELECT * FROM stored QUALIFY timestamp = max(timestamp) OVER (PARTITION BY type)
"""

EXPORT_CORRELATION_GRID = f"""
SELECT type, ticker_a AS ticker,
       row_number() OVER (PARTITION BY type ORDER BY ticker_a) AS position,
       list(correlation ORDER BY ticker_b) AS correlations
FROM ({CORRELATION_MATRIX}) GROUP BY type, ticker_a
"""
