"""DuckDB SQL equivalents of the data quality checks and reconciliations."""

from closebook.queries.inputs_sql import QUOTE_TIME, STORED_PRICES_CTE, finite

CHECK_NOT_NULL = """
SELECT row_id, 'ticker' AS column_name FROM raw_prices WHERE ticker IS NULL
UNION ALL
SELECT row_id, 'timestamp' FROM raw_prices WHERE timestamp IS NULL
UNION ALL
SELECT row_id, 'daily_return' FROM raw_prices WHERE daily_return IS NULL OR isnan(daily_return)
"""

CHECK_ACCEPTED_RANGE = """
SELECT * FROM raw_prices WHERE abs(daily_return) > 0.5 AND NOT isnan(daily_return)
"""

CHECK_ACCEPTED_VALUES = """
SELECT type AS value_field, count(*) AS n_records
FROM raw_prices WHERE type NOT IN ('index', 'commodity', 'unknown') GROUP BY type
"""

CHECK_NOT_ACCEPTED_VALUES = """
SELECT DISTINCT type AS value_field
FROM raw_prices WHERE type IN ('unknown', 'test', 'bond', 'demo')
"""

CHECK_UNIQUE = """
SELECT msg_value AS unique_field, count(*) AS n_records
FROM tick_messages WHERE msg_value IS NOT NULL GROUP BY msg_value HAVING count(*) > 1
"""

CHECK_UNIQUE_COMBINATION = """
SELECT type, ticker, timestamp, count(*) AS n_records
FROM price_history GROUP BY ALL HAVING count(*) > 1
"""

CHECK_EXPRESSION = """
SELECT fetch_id, ticker, quote_time, low, close, high
FROM commodity_quotes
WHERE (low > close AND NOT isnan(low)) OR (close > high AND NOT isnan(close))
"""

CHECK_AT_LEAST_ONE = """
SELECT ticker, count(*) AS n_records
FROM raw_prices GROUP BY ticker HAVING count(*) FILTER (NOT isnan(price)) = 0
"""

CHECK_NOT_CONSTANT = f"""
WITH {STORED_PRICES_CTE}
SELECT type, ticker, any_value(stored.price) AS price, count(*) AS n_records
FROM stored WHERE NOT isnan(stored.price)
GROUP BY type, ticker HAVING count(DISTINCT stored.price) = 1
"""

CHECK_NOT_EMPTY_STRING = f"""
WITH {STORED_PRICES_CTE}
SELECT type, ticker, timestamp FROM stored WHERE replace(name, ' ', '') = ''
"""

CHECK_NOT_NULL_PROPORTION = """
SELECT ticker, count(*) AS n_records,
       count(*) FILTER (NOT isnan(price)) / count(*) AS not_null_proportion
FROM raw_prices GROUP BY ticker HAVING 20 * count(*) FILTER (NOT isnan(price)) < 19 * count(*)
"""

CHECK_RELATIONSHIPS = """
SELECT ticker, timestamp FROM raw_index_prices
WHERE isfinite(price) AND ticker NOT IN (SELECT ticker FROM instruments WHERE type = 'index')
"""

CHECK_SEQUENTIAL = """
SELECT msg_id, topic, msg_partition, msg_offset, lag(msg_offset) OVER offsets AS previous_offset
FROM tick_messages
WINDOW offsets AS (PARTITION BY topic, msg_partition ORDER BY msg_offset, msg_id)
QUALIFY msg_offset <> previous_offset + 1
"""

CHECK_EXCLUSIVE_RANGES = """
WITH paired AS (
    SELECT fetch_id, collector, started_at, finished_at,
           lead(started_at) OVER runs AS next_started_at
    FROM fetch_log
    WINDOW runs AS (PARTITION BY collector ORDER BY started_at, finished_at NULLS LAST, fetch_id)
)
SELECT *, (started_at < finished_at) IS NOT TRUE AS bad_range,
       next_started_at IS NOT NULL AND (finished_at <= next_started_at) IS NOT TRUE AS overlaps_next
FROM paired WHERE bad_range OR overlaps_next
"""

CHECK_RECENCY = f"""
WITH {STORED_PRICES_CTE}
SELECT type, ticker, max(timestamp) AS most_recent, TIMESTAMP '2025-06-24 17:00:00' AS threshold
FROM stored GROUP BY type, ticker HAVING most_recent < threshold
"""

CHECK_EQUAL_ROWCOUNT = f"""
WITH a AS (
    SELECT ticker, date_trunc('month', timestamp)::DATE AS month, count(*) AS count_a
    FROM raw_commodity_prices GROUP BY ALL
),
b AS (
    SELECT ticker, date_trunc('month', moment)::DATE AS month, count(DISTINCT moment) AS count_b
    FROM (SELECT ticker, {QUOTE_TIME} AS moment FROM commodity_quotes)
    WHERE moment IS NOT NULL GROUP BY ALL
)
SELECT ticker, month, count_a, count_b, abs(count_a - count_b) AS diff_count
FROM a FULL JOIN b USING (ticker, month) WHERE count_a IS DISTINCT FROM count_b
"""

CHECK_FEWER_ROWS = """
WITH a AS (SELECT ticker, count(*) AS n FROM raw_index_prices GROUP BY ticker),
     b AS (SELECT ticker, count(*) AS n FROM raw_prices GROUP BY ticker)
SELECT coalesce(a.ticker, b.ticker) AS ticker,
       a.n AS count_our_model, b.n AS count_comparison_model,
       CASE WHEN a.n > b.n THEN a.n - b.n WHEN a.n = b.n THEN 1 ELSE 0 END AS row_count_delta
FROM a FULL JOIN b ON a.ticker IS NOT DISTINCT FROM b.ticker WHERE (a.n < b.n) IS NOT TRUE
"""

_SYMMETRIC_DIFFERENCE = """
SELECT 'a_minus_b' AS which_diff, * FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT 'b_minus_a', * FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
"""

TABLE_DIFF = f"""
WITH
a AS (SELECT timestamp, ticker, round({finite("price")}, 2) AS price FROM raw_commodity_prices),
b AS (SELECT {QUOTE_TIME}, ticker, round({finite("close")}, 2) FROM commodity_quotes)
{_SYMMETRIC_DIFFERENCE}
"""

FREQUENCY_DIFF = f"""
WITH {STORED_PRICES_CTE},
a AS (SELECT name, count(DISTINCT (type, ticker)) AS num_rows FROM stored GROUP BY name),
b AS (SELECT name, count(*) FROM instruments GROUP BY name)
{_SYMMETRIC_DIFFERENCE}
"""
