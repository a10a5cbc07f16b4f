"""DuckDB SQL for the price history queries."""

from closebook.queries.inputs_sql import HISTORY_CTES, SERIES_WINDOW

PRICE_ANALYTICS = f"""
WITH {HISTORY_CTES}
SELECT type, ticker, timestamp, close, daily_return, rolling_avg, rolling_volatility,
       (close - peak) / nullif(peak, 0) AS drawdown
FROM history
"""

SHARPE_RATIOS = f"""
WITH {HISTORY_CTES}
SELECT type, ticker, count(*) AS n_returns,
       avg(daily_return) / nullif(stddev_samp(daily_return), 0) AS sharpe_ratio
FROM changes WHERE daily_return IS NOT NULL GROUP BY type, ticker
"""

RETURN_Z_SCORES = f"""
WITH {HISTORY_CTES}
SELECT type, ticker, timestamp, daily_return, z_score FROM history
"""

VOLATILITY_PERCENTILE = f"""
WITH {HISTORY_CTES},
rounded AS (SELECT *, round(rolling_volatility, 12) AS volatility FROM history),
ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY type, ticker ORDER BY volatility NULLS LAST)
               + (count(*) OVER (PARTITION BY type, ticker, volatility) - 1) / 2 AS mean_rank,
           count(volatility) OVER (PARTITION BY type, ticker) AS n_values
    FROM rounded
)
SELECT type, ticker, volatility AS last_volatility, n_values,
       CASE WHEN volatility IS NOT NULL THEN 100 * mean_rank / n_values END AS volatility_pctile
FROM ranked
QUALIFY timestamp = max(timestamp) OVER (PARTITION BY type, ticker)
"""

DECAYED_VOLATILITY = f"""
WITH RECURSIVE {HISTORY_CTES},
numbered AS MATERIALIZED (
    SELECT type, ticker, timestamp, daily_return, row_number() OVER ({SERIES_WINDOW}) AS step
    FROM changes WHERE daily_return IS NOT NULL
),
decayed AS (
    SELECT *, daily_return * daily_return AS variance FROM numbered WHERE step = 1
    UNION ALL
    SELECT later.*, 0.94 * variance + 0.06 * later.daily_return * later.daily_return
    FROM decayed JOIN numbered later
      ON later.type = decayed.type AND later.ticker = decayed.ticker
     AND later.step = decayed.step + 1
)
SELECT type, ticker, timestamp, daily_return, sqrt(variance) AS volatility FROM decayed
"""

DRAWDOWN_EPISODES = f"""
WITH {HISTORY_CTES},
flagged AS (
    SELECT *, close < max(close) OVER days AS is_under, lag(timestamp) OVER days AS time_before,
           lag(close) OVER days AS close_before, lead(timestamp) OVER days AS time_after
    FROM series WHERE close > 0
    WINDOW days AS ({SERIES_WINDOW})
),
runs AS (SELECT *, count(*) FILTER (NOT is_under) OVER ({SERIES_WINDOW}) AS run FROM flagged)
SELECT type, ticker, min(time_before) AS peak_at,
       first(close_before ORDER BY timestamp) AS peak_close,
       first(timestamp ORDER BY close, timestamp) AS trough_at,
       (min(close) - peak_close) / peak_close AS depth, count(*) AS n_rows,
       last(time_after ORDER BY timestamp) AS recovered_at
FROM runs WHERE is_under GROUP BY type, ticker, run
"""

MONTHLY_PERFORMANCE = f"""
WITH {HISTORY_CTES},
months AS (
    SELECT type, ticker, date_trunc('month', timestamp)::DATE AS month, count(*) AS n_closes,
           arg_max(close, timestamp) AS last_close
    FROM series WHERE close IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT this.*,
           (this.last_close - prior.last_close) / nullif(prior.last_close, 0) AS month_return
    FROM months this LEFT JOIN months prior
      ON prior.type = this.type AND prior.ticker = this.ticker
     AND prior.month + INTERVAL 1 MONTH = this.month
)
SELECT *, CASE WHEN month_return IS NOT NULL THEN
              rank() OVER (PARTITION BY type, month ORDER BY month_return DESC NULLS LAST)
          END AS return_rank
FROM compared
"""

BACKTEST_VALUE_AT_RISK = f"""
WITH {HISTORY_CTES},
windowed AS (
    SELECT *, list(daily_return) OVER ({SERIES_WINDOW} ROWS BETWEEN 250 PRECEDING AND 1 PRECEDING) AS past
    FROM changes WHERE daily_return IS NOT NULL
),
tails AS (SELECT *, list_sort(past)[:(len(past) + 19) // 20] AS tail FROM windowed)
SELECT type, ticker, timestamp, daily_return, len(past) AS n_window, -tail[-1] AS value_at_risk,
       -list_avg(tail) AS expected_shortfall, daily_return < tail[-1] AS is_breach,
       avg(is_breach::INT) OVER ({SERIES_WINDOW}) AS breach_rate
FROM tails WHERE len(past) >= 60
"""

BACKTEST_SHARPE_ROTATION = f"""
WITH {HISTORY_CTES},
months AS (
    SELECT type, ticker, date_trunc('month', timestamp)::DATE AS month,
           count(*) >= 15 AND min(daily_return) < max(daily_return) AS is_candidate,
           round(avg(daily_return) / nullif(stddev_samp(daily_return), 0), 9) AS score,
           product(1 + daily_return) - 1 AS earned
    FROM changes WHERE abs(daily_return) <= 0.5 GROUP BY 1, 2, 3
),
candidates AS (
    SELECT type, ticker, (month + INTERVAL 1 MONTH)::DATE AS month,
           5 * (row_number() OVER (league ORDER BY score DESC, ticker) - 1)
               < count(*) OVER league AS is_held
    FROM months WHERE is_candidate
    WINDOW league AS (PARTITION BY type, months.month)
),
held_before AS (
    SELECT type, ticker, (month + INTERVAL 1 MONTH)::DATE AS month, is_held AS was_held
    FROM candidates
),
results AS (
    SELECT type, month, count(*) FILTER (is_held) AS n_held,
           count(*) FILTER (is_held AND was_held IS NOT true) AS n_bought,
           avg(coalesce(earned, 0)) FILTER (is_held) AS portfolio_return,
           avg(coalesce(earned, 0)) AS benchmark_return
    FROM candidates
    JOIN (SELECT type, max(month) AS last_month FROM months GROUP BY type) USING (type)
    LEFT JOIN months USING (type, ticker, month)
    LEFT JOIN held_before USING (type, ticker, month)
    WHERE month <= last_month GROUP BY type, month
)
SELECT *, product(1 + portfolio_return) OVER (PARTITION BY type ORDER BY month) AS wealth
FROM results
"""
