"""Streaming consumer that appends messages to the tick table with exactly-once semantics."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.operators.messages import TICK_FIELDS, decode_messages
from closebook.runtime import cached, create_empty_df, ensure_min_partitions
from closebook.sources.files import StoragePath
from closebook.streaming.runner import RunMode, run_batches

# Unique key of a stored tick. Sorting by it puts imported ticks before streamed ones.
TICK_ORDER_COLUMNS = ("origin", "source_id")

_TICKS_SCHEMA = (
    "origin string, source_id bigint, timestamp string, ticker string, price double, "
    "daily_return double, type string"
)
_REJECTS_SCHEMA = (
    "msg_id bigint, topic string, arrived_at timestamp_ntz, msg_value string"
)


@dataclass(frozen=True)
class TickStore:
    """Storage for the tick table, the dead-letter table and their streaming checkpoint.

    Each micro-batch writes its own partition of both tables. A batch replayed after a restart
    overwrites that partition, so no message is lost or duplicated.
    """

    spark: SparkSession
    path: str

    def ticks(self) -> DataFrame:
        return self._read("raw_prices", _TICKS_SCHEMA)

    def rejects(self) -> DataFrame:
        return self._read("rejected_messages", _REJECTS_SCHEMA)

    def import_ticks(self, ticks: DataFrame) -> None:
        """Import historical ticks that predate the stream, keyed by ``row_id``."""
        self._write(
            "raw_prices", "imported", _to_storage_schema(ticks, "stored", "row_id")
        )

    def store_batch(self, messages: DataFrame, batch_id: str) -> None:
        is_object = F.col("is_object")
        rejected_value = F.when(~is_object, F.col("msg_value"))
        raw_messages = ensure_min_partitions(messages).select(
            "msg_id", "topic", "arrived_at", "msg_value"
        )
        decoded = decode_messages(raw_messages)
        with cached(decoded.withColumn("msg_value", rejected_value)) as batch:
            ticks = _to_storage_schema(batch.where(is_object), "stream", "msg_id")
            self._write("raw_prices", batch_id, ticks)
            rejects = batch.where(~is_object).drop("is_object", *TICK_FIELDS)
            self._write("rejected_messages", batch_id, rejects)

    def _write(self, table: str, batch: str, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/{table}/batch={batch}")

    def _read(self, table: str, schema: str) -> DataFrame:
        path = f"{self.path}/{table}"
        if not StoragePath(self.spark, path).exists():
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(f"{schema}, batch string")
            .parquet(path)
            .drop("batch")
        )


def consume_ticks(
    messages: DataFrame, store: TickStore, mode: RunMode | None = None
) -> None:
    """Store every JSON object message as received, including duplicates and late arrivals.

    Other messages go to the dead-letter table with their raw value and do not fail the stream.
    """
    run_batches(
        messages, f"{store.path}/_checkpoints/consumer", store.store_batch, mode
    )


def _to_storage_schema(ticks: DataFrame, origin: str, source_id_col: str) -> DataFrame:
    keyed_ticks = ticks.withColumns(
        {"origin": F.lit(origin), "source_id": F.col(source_id_col)}
    )
    return keyed_ticks.select(*TICK_ORDER_COLUMNS, *TICK_FIELDS)
