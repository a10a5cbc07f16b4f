"""Input table schemas and constants shared by all jobs."""

INDEX = "index"
COMMODITY = "commodity"
ASSET_CLASSES = (INDEX, COMMODITY)

# A series is keyed by asset class and ticker; a stored price is keyed by series and timestamp.
SERIES_KEY = ("type", "ticker")
PRICE_KEY = ("type", "ticker", "timestamp")

TABLES = {
    "instruments": "ticker string, name string, country string, type string, exchange_id bigint",
    "exchanges": (
        "exchange_id bigint, name string, country string, lat double, lon double, "
        "holidays array<date>"
    ),
    "fetch_log": (
        "fetch_id bigint, collector string, exchange_id bigint, url string, "
        "started_at timestamp_ntz, finished_at timestamp_ntz, status string, error_text string, "
        "collector_lat double, collector_lon double"
    ),
    "index_quotes": (
        "fetch_id bigint, timestamp timestamp_ntz, "
        "closes array<struct<ticker: string, close: double>>"
    ),
    "commodity_quotes": (
        "fetch_id bigint, ticker string, quote_time string, "
        "open double, high double, low double, close double, volume bigint"
    ),
    "raw_index_prices": (
        "timestamp timestamp_ntz, country string, name string, ticker string, price double"
    ),
    "raw_commodity_prices": "timestamp timestamp_ntz, name string, ticker string, price double",
    "price_history": (
        "row_id bigint, type string, timestamp timestamp_ntz, ticker string, close double"
    ),
    "price_file_lines": "file_name string, line_no bigint, line string",
    "tick_messages": (
        "msg_id bigint, topic string, msg_partition int, msg_offset bigint, "
        "arrived_at timestamp_ntz, msg_key string, msg_value string"
    ),
    "raw_prices": (
        "row_id bigint, timestamp string, ticker string, price double, daily_return double, "
        "type string"
    ),
    "vendor_ticks": (
        "row_id bigint, timestamp timestamp_ntz, ticker string, price double, daily_return double"
    ),
}
