import json
import math
import random
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from closebook.operators.messages import NUMBER_FIELDS, TICK_FIELDS, decode_messages
from closebook.sources.channels import FolderChannel, from_kafka_records
from tests.support import values

# Synthetic payloads that are deliberately not a single, complete JSON object.
REJECTED_PAYLOADS = [
    None,
    "",
    "null",
    '"text"',
    '[{"ticker": "A"}]',
    '{"ticker": "A"',
    '{"ticker": "A",}',
    "{'ticker': 'A'}",
    '{"ticker": "A"} trailing',
    '{"ticker": "A"}]',
    '{"ticker": "A"},{"ticker": "B"}',
    '{"ticker": "A"},{"_end": 1}]',
    '{"price": 01}',
    '{"price": Infinity}',
    '{"price": -Infinity}',
    '{"price": +INF}',
    '{"extra": [-INF]}',
    '{"price": [1,,2], "ticker": "A"}',
]


def decode(spark, payloads):
    df = decode_messages(
        spark.createDataFrame([(payload,) for payload in payloads], "msg_value string")
    )
    return [
        (
            row.is_object,
            {name: row[name] for name in TICK_FIELDS if row[name] is not None},
        )
        for row in df.collect()
    ]


def test_rejects_payloads_that_are_not_a_single_json_object(spark):
    assert decode(spark, REJECTED_PAYLOADS) == [(False, {})] * len(REJECTED_PAYLOADS)


def test_field_with_wrong_type_does_not_affect_other_fields(spark):
    valid_fields = {"ticker": "A", "price": 5}
    cases = {
        " {}\n": {},
        '{"ticker": " a\\u00e9", "price": 5}': {"ticker": " aé", "price": 5},
        '{"type": ""}': {"type": ""},
        '{"ticker": 7, "timestamp": "7", "price": "7"}': {"timestamp": "7"},
        '{"price": NaN, "daily_return": 1e999, "type": true, "ticker": "NaN"}': {
            "ticker": "NaN"
        },
        '{"price": {"price": 1}, "ticker": ["A"], "daily_return": -1e-3}': {
            "daily_return": -0.001
        },
        '{"Ticker": "A", "extra": {"ticker": "B"}, "_end": "x", "price": null}': {},
        '{"type":{"a":{"b":1,"b":2},"ticker":"Z"},"ticker":"A","price":5}': valid_fields,
        f'{{"extra": {"9" * 1500}, "ticker": "A", "price": 5}}': valid_fields,
        f'{{"ticker": "A", "price": 5.{"0" * 1500}}}': valid_fields,
        f'{{"{"k" * 60_000}": 1, "ticker": "A", "price": 5}}': valid_fields,
        f'{{"deep": {"[" * 1200}{"]" * 1200}, "ticker": "A", "price": 5}}': valid_fields,
    }
    assert decode(spark, cases) == [(True, fields) for fields in cases.values()]


def reference_decode(payload):
    try:
        body = json.loads(payload, parse_int=float)
    except ValueError:
        return False, {}
    if not isinstance(body, dict):
        return False, {}

    def is_valid_field(name, value):
        if name in NUMBER_FIELDS:
            return isinstance(value, float) and math.isfinite(value)
        return name in TICK_FIELDS and isinstance(value, str)

    return True, {
        name: value for name, value in body.items() if is_valid_field(name, value)
    }


def test_decoding_matches_python_reference_on_corrupted_ticks(spark):
    # Fuzz with synthetic ticks, some with nested values, mutating up to two characters in each.
    rng, payloads = random.Random(9), []
    tick = dict(
        zip(TICK_FIELDS, ["2025-06-27 10:00:00", "^A", 120.5, -1.5e-07, "index"])
    )
    for _ in range(20_000):
        nested = {
            rng.choice([*TICK_FIELDS, "extra"]): [{"ticker": "Z", "a": {"b": 1}}, []]
        }
        body = rng.choice([tick, tick, tick | nested])
        payload = json.dumps(body, separators=rng.choice([(",", ":"), (", ", ": ")]))
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(payload) + 1)
            inserted = rng.choice(["", *'"\\{}[],: \t\n0019.eE+-é'])
            payload = (
                payload[:position] + inserted + payload[position + rng.randrange(2) :]
            )
        payloads.append(payload)
    decoded = dict(zip(payloads, decode(spark, payloads)))
    assert [
        payload for payload in payloads if decoded[payload] != reference_decode(payload)
    ] == []


def test_folder_channel_message_ids_increase_across_sends(spark, tmp_path):
    channel = FolderChannel(f"{tmp_path}/messages")
    for payload in ("first", "zweite ä"):
        rows = [("topic", None, payload)] * 3
        channel.send(
            spark.createDataFrame(
                rows, "topic string, msg_key string, msg_value string"
            )
        )
    received_df = channel.read(spark).dropDuplicates(["msg_id"]).orderBy("msg_id")
    assert values(received_df, "msg_value") == ["first"] * 3 + ["zweite ä"] * 3


def test_kafka_message_ids_are_unique_and_increase_with_offset(spark):
    sent_at = datetime(2025, 11, 2, 6, 30, tzinfo=UTC)
    offsets = (0, 1, 2**40)
    positions = [
        (topic, partition, offset)
        for offset in offsets
        for topic in "ab"
        for partition in (0, 9)
    ]
    records_df = spark.createDataFrame(
        [(b"index|A", "é".encode(), *position, sent_at) for position in positions],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp",
    )
    messages = from_kafka_records(records_df, ["b", "a"]).collect()
    ids = [message.msg_id for message in messages]
    assert ids == sorted(set(ids))
    assert messages[0][1:] == ("a", sent_at.replace(tzinfo=None), "index|A", "é")
    with pytest.raises(Exception, match="unique only up to"):
        from_kafka_records(
            records_df.withColumn("partition", F.lit(10_000)), ["a", "b"]
        ).collect()
