"""DuckDB SQL for the correlation queries, computed by brute force over all pairs."""

from closebook.queries.inputs_sql import HISTORY_CTES, STORED_MODEL_CTES


def _pairs_cte(returns: str, join_condition: str) -> str:
    return f"""
pairs AS (
    SELECT a.type, a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS n_shared,
           CASE WHEN min(a.daily_return) < max(a.daily_return)
                 AND min(b.daily_return) < max(b.daily_return)
                THEN corr(a.daily_return, b.daily_return) END AS correlation
    FROM {returns} a JOIN {returns} b ON a.timestamp = b.timestamp AND {join_condition}
    GROUP BY ALL
)"""


_NON_NULL_RETURNS = "(SELECT * FROM changes WHERE daily_return IS NOT NULL)"
_PLAUSIBLE_RETURNS = "(SELECT * FROM changes WHERE abs(daily_return) <= 0.5)"
_TICKERS_CTE = "tickers AS (SELECT DISTINCT type, ticker FROM series)"

RETURNS_WIDE = f"""
WITH {HISTORY_CTES}, {_TICKERS_CTE}
SELECT type, timestamp, list(daily_return ORDER BY ticker) AS returns,
       count(daily_return) AS n_returns
FROM (SELECT DISTINCT type, timestamp FROM series)
JOIN tickers USING (type)
LEFT JOIN changes USING (type, ticker, timestamp)
GROUP BY type, timestamp
"""

RETURNS_WIDE_LABELS = f"""
WITH {HISTORY_CTES}, {_TICKERS_CTE}
SELECT *, row_number() OVER (PARTITION BY type ORDER BY ticker) AS position FROM tickers
"""

CORRELATION_MATRIX = f"""
WITH {HISTORY_CTES}, {_TICKERS_CTE}, {_pairs_cte(_NON_NULL_RETURNS, "a.type = b.type")},
cells AS (
    SELECT type, a.ticker AS ticker_a, b.ticker AS ticker_b
    FROM tickers a JOIN tickers b USING (type)
)
SELECT type, ticker_a, ticker_b, coalesce(n_shared, 0) AS n_shared, correlation
FROM cells LEFT JOIN pairs USING (type, ticker_a, ticker_b)
"""

CROSS_ASSET_PEERS = f"""
WITH {HISTORY_CTES}, {_pairs_cte(_PLAUSIBLE_RETURNS, "a.type = 'index' AND b.type = 'commodity'")}
SELECT ticker_a AS index_ticker,
       row_number() OVER (
           PARTITION BY ticker_a ORDER BY round(abs(correlation), 9) DESC, ticker_b
       ) AS position,
       ticker_b AS commodity_ticker, n_shared, correlation
FROM pairs WHERE n_shared >= 20 AND correlation IS NOT NULL
QUALIFY position <= 3
"""

CORRELATION_CLUSTERS = f"""
WITH RECURSIVE {HISTORY_CTES}, {_TICKERS_CTE}, {_pairs_cte(_PLAUSIBLE_RETURNS, "a.type = b.type")},
links AS MATERIALIZED (SELECT * FROM pairs WHERE n_shared >= 20 AND correlation >= 0.6),
reachable AS (
    SELECT type, ticker, ticker AS reached FROM tickers
    UNION
    SELECT links.type, ticker, ticker_b
    FROM reachable JOIN links ON links.type = reachable.type AND ticker_a = reached
)
SELECT type, ticker, min(reached) AS cluster_ticker, count(*) AS cluster_size
FROM reachable GROUP BY type, ticker
"""

ALL_CORRELATED_PAIRS = f"""
WITH {STORED_MODEL_CTES}, {_pairs_cte("plausible", "a.type = b.type AND a.ticker < b.ticker")}
SELECT * FROM pairs WHERE n_shared >= 60 AND correlation >= 0.8
"""
