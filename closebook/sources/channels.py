"""Message channels backed by a Kafka broker or a directory that emulates one.

Both accept rows with ``topic``, ``msg_key`` and ``msg_value`` columns. Reads return those columns
plus an ``arrived_at`` timestamp and a unique ``msg_id`` that increases monotonically per key.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.sources.files import StoragePath, stream_files

logger = logging.getLogger(__name__)

_FOLDER_SCHEMA = (
    "topic string, key binary, value binary, msg_id bigint, arrived_at timestamp_ntz"
)
_MAX_KAFKA_PARTITIONS = 10_000
_BATCH_MESSAGES_PER_CORE = 5_000_000


class Channel(Protocol):
    def send(self, messages: DataFrame) -> None: ...

    def stream(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame: ...


@dataclass(frozen=True)
class KafkaChannel:
    """Kafka-backed channel.

    Requires Spark's Kafka connector (``spark-sql-kafka-0-10``) and passes ``options`` to it.
    """

    servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def send(self, messages: DataFrame) -> None:
        _serialize_messages(messages).write.format("kafka").options(
            **self._options
        ).save()

    def stream(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        """Stream messages from ``topics``.

        A query with a new checkpoint starts at the latest offsets unless ``startingOffsets`` is set.
        """
        cores = spark.sparkContext.defaultParallelism
        # minPartitions lets multiple tasks read a Kafka partition that contains a hot key.
        reader = spark.readStream.format("kafka").options(
            subscribe=",".join(topics),
            minPartitions=cores,
            maxOffsetsPerTrigger=_BATCH_MESSAGES_PER_CORE * cores,
        )
        return from_kafka_records(reader.options(**self._options).load(), topics)

    @property
    def _options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


@dataclass(frozen=True)
class FolderChannel:
    """Channel backed by a directory of Parquet files. Supports only one writer at a time."""

    path: str

    def send(self, messages: DataFrame) -> None:
        spark = messages.sparkSession
        last_id = 0
        if StoragePath(spark, self.path).exists():
            last_id = self.read(spark).agg(F.max("msg_id")).first()[0] or 0
        metadata = {
            "msg_id": last_id + 1 + F.monotonically_increasing_id(),
            "arrived_at": _to_utc_ntz(F.current_timestamp()),
        }
        _serialize_messages(messages).withColumns(metadata).write.mode(
            "append"
        ).parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages sent so far."""
        return _deserialize_messages(
            spark.read.schema(_FOLDER_SCHEMA).parquet(self.path)
        )

    def stream(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        records = stream_files(spark, self.path, _FOLDER_SCHEMA)
        return _deserialize_messages(records.where(F.col("topic").isin(*topics)))


def try_send(channel: Channel, messages: DataFrame) -> bool:
    """Send the messages, logging a warning and returning False if the channel is unavailable.

    Errors from evaluating ``messages``, such as an unreadable input file, are propagated.
    """
    try:
        channel.send(messages)
    except (PySparkException, Py4JJavaError, OSError) as error:
        # Spark raises the same exception types for channel and evaluation errors. Write to the
        # noop sink to distinguish them: only an evaluation error will be raised again.
        messages.write.format("noop").mode("append").save()
        logger.warning("Could not publish to %s: %s", type(channel).__name__, error)
        return False
    return True


def from_kafka_records(records: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Convert Kafka records to messages, deriving ``msg_id`` from offset, topic and partition."""
    topic_index = F.array_position(F.lit(sorted(topics)), F.col("topic")) - 1
    base_id = F.col("offset") * len(topics) + topic_index
    limit_error = F.raise_error(
        f"Ids are unique only up to {_MAX_KAFKA_PARTITIONS} partitions."
    )
    partition = F.when(F.col("partition") < _MAX_KAFKA_PARTITIONS, F.col("partition"))
    metadata = {
        "msg_id": base_id * _MAX_KAFKA_PARTITIONS + partition.otherwise(limit_error),
        "arrived_at": _to_utc_ntz(F.col("timestamp")),
    }
    return _deserialize_messages(records.withColumns(metadata))


def _to_utc_ntz(timestamp: Column) -> Column:
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("microsecond", F.unix_micros(timestamp), epoch)


def _serialize_messages(messages: DataFrame) -> DataFrame:
    return messages.select(
        "topic",
        F.col("msg_key").cast("binary").alias("key"),
        F.col("msg_value").cast("binary").alias("value"),
    )


def _deserialize_messages(records: DataFrame) -> DataFrame:
    return records.select(
        "msg_id",
        "topic",
        "arrived_at",
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
    )
