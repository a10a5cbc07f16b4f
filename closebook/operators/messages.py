"""Encode and decode the JSON messages of the price feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.functions.columns import evaluate_once
from closebook.functions.numeric import finite
from closebook.functions.temporal import format_timestamp, parse_tick_time
from closebook.operators.catalog import classify_assets
from closebook.operators.strict_json import parse_object
from closebook.schemas import INDEX

TICK_TOPIC = "daily.raw"
INDEX_TOPIC = "index_data"
COMMODITY_TOPIC = "commodity_data"

TICK_FIELDS = ("timestamp", "ticker", "price", "daily_return", "type")
CLOSE_FIELDS = ("timestamp", "country", "name", "ticker", "price")
NUMBER_FIELDS = ("price", "daily_return")

PRICE_PLACES = 2
RETURN_PLACES = 6

# The publisher's layout: all tick fields in order, without nulls or escape sequences.
_SIMPLE_STRING_PATTERN = r'"[^"\\\x00-\x1f]*+"'
_SIMPLE_NUMBER_PATTERN = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"
_SIMPLE_MEMBERS_PATTERN = ", ?+".join(
    f'"{name}": ?+{_SIMPLE_NUMBER_PATTERN if name in NUMBER_FIELDS else _SIMPLE_STRING_PATTERN}'
    for name in TICK_FIELDS
)
_SIMPLE_TICK_PATTERN = rf"\A\{{{_SIMPLE_MEMBERS_PATTERN}\}}\z"
# Token index of each field's value after splitting a tick in that layout on double quotes.
_SIMPLE_FIELD_INDEXES = {
    "timestamp": 3,
    "ticker": 7,
    "price": 10,
    "daily_return": 12,
    "type": 15,
}

# A valid JSON object that Spark parses correctly: no nesting, and well within the parser's limits.
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_NUMBER_PATTERN = r"-?+(?:0|[1-9]\d{0,99}+)(?:\.\d{1,99}+)?+(?:[eE][+-]?+\d{1,4}+)?+"
_MEMBER_PATTERN = f"{_STRING_PATTERN}{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}(?:{_STRING_PATTERN}|{_NUMBER_PATTERN}|null|true|false|NaN){_WHITESPACE_PATTERN}"
_FLAT_OBJECT_PATTERN = rf"\A{_WHITESPACE_PATTERN}\{{{_WHITESPACE_PATTERN}(?:{_MEMBER_PATTERN}(?:,{_WHITESPACE_PATTERN}{_MEMBER_PATTERN})*+)?+\}}{_WHITESPACE_PATTERN}\z"
_MAX_FLAT_OBJECT_BYTES = 40_000


def encode_closes(quotes: DataFrame) -> DataFrame:
    """Encode each quote as an unkeyed message for its asset class topic, keeping payload columns."""
    is_index = F.col("type") == INDEX
    commodity_fields = [name for name in CLOSE_FIELDS if name != "country"]
    value = F.when(is_index, _to_json(CLOSE_FIELDS)).otherwise(
        _to_json(commodity_fields)
    )
    return quotes.withColumn("timestamp", format_timestamp("timestamp")).select(
        F.when(is_index, INDEX_TOPIC).otherwise(COMMODITY_TOPIC).alias("topic"),
        F.lit(None).cast("string").alias("msg_key"),
        value.alias("msg_value"),
        *CLOSE_FIELDS,
    )


def encode_ticks(
    marks: DataFrame, catalog: DataFrame, topic: str = TICK_TOPIC
) -> DataFrame:
    """Encode each price mark as a tick message, keeping the payload columns.

    Messages are keyed by ``type|ticker`` so that the broker preserves per-ticker ordering.
    """
    ticks = classify_assets(marks, catalog).select(
        format_timestamp("timestamp").alias("timestamp"),
        "ticker",
        F.bround("price", PRICE_PLACES).alias("price"),
        F.bround("daily_return", RETURN_PLACES).alias("daily_return"),
        F.col("asset_type").alias("type"),
    )
    return ticks.select(
        F.lit(topic).alias("topic"),
        F.concat_ws("|", "type", "ticker").alias("msg_key"),
        _to_json(TICK_FIELDS).alias("msg_value"),
        *TICK_FIELDS,
    )


def decode_messages(
    messages: DataFrame, fields: Sequence[str] = TICK_FIELDS
) -> DataFrame:
    """Parse the given tick fields from ``msg_value`` and add an ``is_object`` flag.

    A field that is missing or has the wrong JSON type is null; other fields are unaffected. All
    fields are null unless the value is exactly one complete JSON object. Unquoted NaN is allowed.

    Ticks in the publisher's layout take a fast path that splits on double quotes, at about half
    the cost of parsing. Other flat objects use Spark's JSON parser. Only nested, oversized or
    malformed messages fall back to a strict Python parser.
    """
    value = F.col("msg_value")
    layout = F.col("_layout")
    is_flat = (F.octet_length(value) <= _MAX_FLAT_OBJECT_BYTES) & value.rlike(
        _FLAT_OBJECT_PATTERN
    )
    layout_expr = (
        F.when(value.rlike(_SIMPLE_TICK_PATTERN), "plain")
        .when(is_flat, "flat")
        .otherwise("other")
    )
    field_types = {
        name: "double" if name in NUMBER_FIELDS else "string" for name in fields
    }

    def extract_field(name: str) -> Column:
        return (
            F.when(layout == "plain", _extract_simple_field(F.col("_pieces"), name))
            .when(layout == "flat", _extract_parsed_field(F.col("_flat"), name))
            .otherwise(F.col("_other")[name])
        )

    return (
        messages.withColumn("_layout", evaluate_once(layout_expr))
        .withColumn(
            "_other",
            evaluate_once(parse_object(F.when(layout == "other", value), field_types)),
        )
        .withColumn(
            "_flat", evaluate_once(F.when(layout == "flat", _parse_json(value, fields)))
        )
        .withColumn(
            "_pieces", evaluate_once(F.when(layout == "plain", F.split(value, '"')))
        )
        .withColumn("is_object", (layout != "other") | F.col("_other").isNotNull())
        .withColumns({name: extract_field(name) for name in fields})
        .withColumns({name: finite(name) for name in fields if name in NUMBER_FIELDS})
        .drop("_layout", "_other", "_flat", "_pieces")
    )


def decode_valid_ticks(messages: DataFrame, *extra_fields: str) -> DataFrame:
    """Return ticks that have a ticker, a finite price and a valid timestamp, with ``msg_id``."""
    decoded = decode_messages(messages, ["ticker", "timestamp", "price", *extra_fields])
    timestamp = parse_tick_time("timestamp").alias("timestamp")
    tick = evaluate_once(F.struct("ticker", timestamp, "price", *extra_fields))
    ticks = decoded.select("msg_id", tick.alias("tick")).select("msg_id", "tick.*")
    return ticks.dropna(subset=["ticker", "timestamp", "price"])


def _to_json(fields: Sequence[str]) -> Column:
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def _extract_simple_field(tokens: Column, name: str) -> Column:
    token = F.get(tokens, _SIMPLE_FIELD_INDEXES[name])
    return (
        F.btrim(token, F.lit(":, ")).cast("double") if name in NUMBER_FIELDS else token
    )


def _parse_json(value: Column, fields: Sequence[str]) -> Column:
    # Use variant because a string field would also accept numbers and nested objects as text.
    ddl_fields = [
        f"{name} {'double' if name in NUMBER_FIELDS else 'variant'}" for name in fields
    ]
    return F.from_json(value, ", ".join(ddl_fields), {"allowNonNumericNumbers": "true"})


def _extract_parsed_field(parsed: Column, name: str) -> Column:
    if name in NUMBER_FIELDS:
        return parsed[name]
    return F.when(
        F.schema_of_variant(parsed[name]) == "STRING", parsed[name].cast("string")
    )
