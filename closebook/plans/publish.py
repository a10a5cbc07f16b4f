"""Publish prices as JSON messages."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from closebook.operators.messages import TICK_TOPIC, encode_closes, encode_ticks
from closebook.runtime import materialize
from closebook.sources.channels import Channel, try_send
from closebook.sources.csv_files import get_latest_records, read_lines


class PublishResult(NamedTuple):
    messages: DataFrame
    was_sent: bool


def publish_raw_prices(quotes: DataFrame, channel: Channel) -> PublishResult:
    """Publish each quote to its asset class's topic. An unavailable channel does not raise."""
    messages = encode_closes(quotes)
    return PublishResult(messages, try_send(channel, messages))


def publish_latest_ticks(
    source: Sequence[str] | DataFrame,
    catalog: DataFrame,
    channel: Channel,
    topic: str = TICK_TOPIC,
) -> DataFrame:
    """Publish the records with the latest timestamp in price CSV files and return the messages.

    ``source`` is a sequence of file paths, directories or globs, or a DataFrame of numbered lines.
    """
    lines = (
        source
        if isinstance(source, DataFrame)
        else read_lines(catalog.sparkSession, source)
    )
    messages = materialize(encode_ticks(get_latest_records(lines), catalog, topic))
    channel.send(messages)
    return messages
