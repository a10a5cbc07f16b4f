"""DuckDB SQL for the daily market views and audits."""

from closebook.queries.inputs_sql import (
    HISTORY_CTES,
    SERIES_WINDOW,
    STORED_PRICES_CTE,
    STORED_MODEL_CTES,
    finite,
    tick_time,
)

DAILY_TOP_MOVERS = f"""
WITH {STORED_MODEL_CTES}
SELECT type, timestamp, CASE WHEN daily_return > 0 THEN 'gainer' ELSE 'loser' END AS side,
       row_number() OVER (
           PARTITION BY type, timestamp, daily_return > 0 ORDER BY abs(daily_return) DESC, ticker
       ) AS position,
       ticker, name, daily_return
FROM staged WHERE daily_return <> 0
QUALIFY position <= 5
"""

COMPUTE_COUNTRY_BREADTH = f"""
WITH {STORED_MODEL_CTES},
days AS (
    SELECT country, timestamp,
           count(*) FILTER (trend = 'up') AS n_up,
           count(*) FILTER (trend = 'down') AS n_down,
           count(*) FILTER (trend = 'flat') AS n_flat,
           avg(daily_return) AS mean_return
    FROM metrics WHERE type = 'index' GROUP BY country, timestamp
)
SELECT *, (sum(n_up - n_down) OVER line)::BIGINT AS advance_decline
FROM days WINDOW line AS (PARTITION BY country ORDER BY timestamp)
"""

ROLLING_MARKET_BETA = f"""
WITH {STORED_MODEL_CTES},
against AS (
    SELECT *, avg(daily_return) OVER (PARTITION BY type, timestamp) AS market_return FROM plausible
)
SELECT type, ticker, timestamp, market_return,
       covar_samp(daily_return, market_return) OVER frame
           / nullif(var_samp(market_return) OVER frame, 0) AS beta,
       {finite("corr(daily_return, market_return) OVER frame")} AS correlation
FROM against
WINDOW frame AS ({SERIES_WINDOW} ROWS 19 PRECEDING)
QUALIFY count(*) OVER frame = 20
"""

MISSING_TRADING_DAYS = f"""
WITH {STORED_PRICES_CTE},
days AS (
    SELECT type, ticker, timestamp::DATE AS missing_date, bool_or(isfinite(price)) AS has_price
    FROM stored GROUP BY ALL
),
calendar AS (
    SELECT type, ticker,
           unnest(generate_series(min(missing_date), max(missing_date), INTERVAL 1 DAY))::DATE
               AS missing_date
    FROM days GROUP BY type, ticker
),
closed AS (SELECT ticker, holidays FROM instruments JOIN exchanges USING (exchange_id))
SELECT type, ticker, missing_date, days.ticker IS NOT NULL AS has_row
FROM calendar LEFT JOIN days USING (type, ticker, missing_date) LEFT JOIN closed USING (ticker)
WHERE isodow(missing_date) <= 5 AND has_price IS NOT TRUE
  AND list_contains(holidays, missing_date) IS NOT TRUE
"""

RECONCILE_TICK_RETURNS = f"""
WITH {STORED_PRICES_CTE},
dated AS (SELECT *, ({tick_time("timestamp")})::DATE::TIMESTAMP AS midnight FROM raw_prices),
closes AS (SELECT * FROM stored WHERE isfinite(price))
SELECT row_id, dated.ticker, closes.timestamp AS close_timestamp, closes.price AS prev_close,
       ({finite("dated.price")} - closes.price) / nullif(closes.price, 0) AS implied_return,
       abs({finite("daily_return")} - implied_return) > 0.01 AS is_mismatch
FROM dated ASOF LEFT JOIN closes
  ON dated.type = closes.type AND dated.ticker = closes.ticker AND midnight > closes.timestamp
WHERE midnight IS NOT NULL
"""

_VENDOR_TICK_WINDOW = "PARTITION BY ticker ORDER BY timestamp, price, row_id"

SCREEN_VENDOR_TICKS = f"""
WITH stepped AS (
    SELECT *, row_id > min(row_id) OVER (PARTITION BY ticker, timestamp, price) AS is_resent,
           abs(ln(price / lag(price) OVER ({_VENDOR_TICK_WINDOW}))) AS move
    FROM vendor_ticks
    WHERE ticker <> '' AND timestamp IS NOT NULL AND isfinite(price) AND price > 0
),
framed AS (
    SELECT *,
           exp(avg(ln(move + 1e-4)) FILTER (NOT is_resent) OVER (PARTITION BY ticker)) AS noise,
           [list(price) FILTER (NOT is_resent) OVER earlier,
            list(price) FILTER (NOT is_resent) OVER later] AS sides
    FROM stepped
    WINDOW earlier AS ({_VENDOR_TICK_WINDOW} ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
           later AS ({_VENDOR_TICK_WINDOW} ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING)
),
centred AS (SELECT *, [list_sort(side)[len(side) // 2 + 1] FOR side IN sides] AS mids FROM framed),
scored AS (
    SELECT row_id, is_resent,
           list_min([greatest(abs(price - mid) - 0.01, 0) / least(price, mid)
                     FOR mid IN mids IF mid IS NOT NULL]) / noise AS score
    FROM centred
)
SELECT row_id, ticker, timestamp, price, score,
       CASE WHEN is_resent IS NULL THEN 'unusable' WHEN is_resent THEN 'resent'
            WHEN score > 10 THEN 'bad_print' ELSE 'ok' END AS verdict
FROM vendor_ticks LEFT JOIN scored USING (row_id)
"""

REALIZED_VOLATILITY = f"""
WITH changes AS (
    SELECT ticker, timestamp::DATE AS day, ln(price / lag(price) OVER ticks) AS change,
           ln(lag(price) OVER ticks / lag(price, 2) OVER ticks) AS change_before
    FROM ({SCREEN_VENDOR_TICKS}) WHERE verdict = 'ok'
    WINDOW ticks AS (PARTITION BY ticker, timestamp::DATE ORDER BY timestamp, price, row_id)
),
days AS (
    SELECT ticker, day, count(*) AS n_ticks, sum(change * change) AS variance,
           variance + 2 * sum(change * change_before) AS denoised,
           1 - pi() / 2 * sum(abs(change * change_before)) / nullif(variance, 0) AS jumps
    FROM changes GROUP BY ticker, day
)
SELECT ticker, day, n_ticks, sqrt(variance) AS realized_volatility,
       sqrt(if(denoised < 0, 0, denoised)) AS denoised_volatility,
       if(jumps < 0, 0, jumps) AS jump_share
FROM days
"""

SCREEN_DAILY_CLOSES = f"""
WITH {STORED_PRICES_CTE},
usable AS (SELECT *, log10(abs(price)) AS digits FROM stored WHERE isfinite(price) AND price <> 0),
framed AS (
    SELECT *, price IS DISTINCT FROM lag(price) OVER ({SERIES_WINDOW}) AS is_new,
           count(*) OVER earlier = 3 OR count(*) OVER later = 3 AS has_full_side,
           [if(count(*) OVER earlier = 3, median(digits) OVER earlier, lag(digits) OVER ({SERIES_WINDOW})),
            if(count(*) OVER later = 3, median(digits) OVER later, lead(digits) OVER ({SERIES_WINDOW}))]
               AS sides
    FROM usable
    WINDOW earlier AS ({SERIES_WINDOW} ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
           later AS ({SERIES_WINDOW} ROWS BETWEEN 1 FOLLOWING AND 3 FOLLOWING)
),
runs AS (
    SELECT *, sum(is_new::INT) OVER ({SERIES_WINDOW}) AS run,
           [if(abs(digits - side - round(digits - side)) <= 0.1, round(digits - side), 0)
            FOR side IN sides IF side IS NOT NULL] AS shifts
    FROM framed
),
judged AS (
    SELECT type, ticker, timestamp,
           if(has_full_side AND list_min(shifts) = list_max(shifts), shifts[1], 0) AS slip,
           NOT is_new AND count(*) OVER (PARTITION BY type, ticker, run) >= 5 AS is_stale
    FROM runs
)
SELECT type, ticker, timestamp, price,
       CASE WHEN price = 0 THEN 'zero' WHEN slip IS NULL THEN 'missing'
            WHEN slip <> 0 THEN 'decimal_slip' WHEN is_stale THEN 'stale' ELSE 'ok' END AS verdict,
       if(verdict <> 'stale', price / pow(10, slip), NULL) AS clean_price
FROM stored LEFT JOIN judged USING (type, ticker, timestamp)
"""

BUILD_COUNTRY_COMPOSITES = f"""
WITH {STORED_MODEL_CTES},
days AS (
    SELECT country, timestamp, count(*) AS n_members, avg(daily_return) AS mean_return
    FROM plausible JOIN stored USING (type, ticker, timestamp)
    WHERE type = 'index' GROUP BY country, timestamp
),
levels AS (
    SELECT *, 100 * product(1 + mean_return) OVER (PARTITION BY country ORDER BY timestamp) AS level
    FROM days
)
SELECT *, level / greatest(100, max(level) OVER so_far) - 1 AS drawdown
FROM levels WINDOW so_far AS (PARTITION BY country ORDER BY timestamp)
"""

COMPUTE_TAIL_EXPOSURE = f"""
WITH {HISTORY_CTES},
known AS (SELECT * FROM changes WHERE abs(daily_return) <= 0.5),
days AS (SELECT type, timestamp, avg(daily_return) AS class_return FROM known GROUP BY ALL),
worst AS (
    SELECT * FROM days
    QUALIFY row_number() OVER (PARTITION BY type ORDER BY class_return, timestamp)
            <= ceil(count(*) OVER (PARTITION BY type) / 20)
)
SELECT type, ticker, count(*) AS n_returns, count(class_return) AS n_stress_days,
       avg(daily_return) FILTER (class_return IS NOT NULL) AS stress_return,
       stress_return / nullif(avg(class_return), 0) AS downside_capture
FROM known LEFT JOIN worst USING (type, timestamp) GROUP BY type, ticker
"""

COMPUTE_VARIANCE_RATIOS = f"""
WITH {HISTORY_CTES},
logs AS (SELECT *, ln(1 + if(abs(daily_return) <= 0.5, daily_return, NULL)) AS move FROM changes),
centred AS (
    SELECT type, ticker, row_number() OVER ({SERIES_WINDOW}) AS place,
           move - avg(move) OVER (PARTITION BY type, ticker) AS excess
    FROM logs
),
pairs AS (
    SELECT type, ticker, a.place - b.place AS apart,
           2 * (1 - apart / 5) * a.excess * b.excess AS term
    FROM centred a JOIN centred b USING (type, ticker) WHERE a.place - b.place BETWEEN 1 AND 4
),
sums AS (
    SELECT type, ticker, sum(term) AS surplus, sqrt(sum(term * term)) AS spread
    FROM pairs WHERE term IS NOT NULL GROUP BY type, ticker HAVING count(DISTINCT apart) = 4
),
own AS (
    SELECT type, ticker, count(excess) AS n_returns,
           if(avg(excess * excess) > 1e-18, sum(excess * excess), NULL) AS squares
    FROM centred GROUP BY type, ticker
)
SELECT type, ticker, n_returns, 1 + surplus / squares AS variance_ratio,
       if(squares > 0, surplus / nullif(spread, 0), NULL) AS z_score,
       CASE WHEN z_score > 1.96 THEN 'trending' WHEN z_score < -1.96 THEN 'reverting'
            WHEN z_score IS NOT NULL THEN 'random_walk' END AS behaviour
FROM own LEFT JOIN sums USING (type, ticker)
"""
