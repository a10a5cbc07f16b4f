"""Tables maintained incrementally from the tick stream.

These jobs use no watermark, so late ticks are never dropped. Where streaming state would grow
unbounded, the table itself serves as the state and each batch writes only the rows it changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.functions.numeric import relative_change
from closebook.operators.messages import decode_messages, decode_valid_ticks
from closebook.operators.metrics import return_baselines
from closebook.runtime import cached, materialize, is_small_input, ensure_min_partitions
from closebook.schemas import SERIES_KEY
from closebook.sources.table import Table, partition_by_day, partition_by_hash
from closebook.streaming.runner import RunMode, run_batches, run_writer

BAR_COLUMNS = ("ticker", "bar_date", "open", "high", "low", "close", "n_ticks")

_UNIQUE_TICKS = "ticker string, timestamp timestamp_ntz, msg_id bigint, price double"
_BOARD = (
    "ticker string, timestamp timestamp_ntz, price double, peak_price double, drawdown double, "
    "n_ticks bigint"
)
_BARS = (
    "ticker string, bar_date date, open double, high double, low double, close double, "
    "n_ticks bigint, opened_by struct<timestamp: timestamp_ntz, msg_id: bigint>, "
    "closed_by struct<timestamp: timestamp_ntz, msg_id: bigint>"
)


def keep_unique_ticks(
    messages: DataFrame, path: str, mode: RunMode | None = None
) -> Table:
    """Deduplicate ticks by ticker and timestamp with no time limit, keeping the first message."""
    key = ("ticker", "timestamp")
    partitioning = partition_by_day("timestamp")
    table = Table(
        messages.sparkSession, path, "unique_ticks", _UNIQUE_TICKS, key, partitioning
    )

    def on_batch(batch: DataFrame, batch_id: str) -> None:
        first_ticks = (
            decode_valid_ticks(ensure_min_partitions(batch))
            .groupBy(*key)
            .agg(
                F.min("msg_id").alias("msg_id"),
                F.min_by("price", "msg_id").alias("price"),
            )
        )
        table.offer(first_ticks, displaces=F.col("msg_id") < F.col("stored.msg_id"))

    run_batches(messages, table.checkpoint, on_batch, mode)
    return table


def keep_latest_prices(
    messages: DataFrame, path: str, mode: RunMode | None = None, buckets: int = 8
) -> Table:
    """Maintain a table of each ticker's latest price, peak price and drawdown from that peak.

    Spark's state store holds one row per ticker, and each batch upserts the rows that changed.
    """
    partitioning = partition_by_hash("ticker", buckets)
    table = Table(
        messages.sparkSession, path, "latest_prices", _BOARD, ("ticker",), partitioning
    )
    latest_prices = (
        decode_valid_ticks(messages)
        .groupBy("ticker")
        .agg(
            F.max(F.struct("timestamp", "msg_id", "price")).alias("newest"),
            F.max("price").alias("peak_price"),
            F.count("*").alias("n_ticks"),
        )
        .select("ticker", "newest.timestamp", "newest.price", "peak_price", "n_ticks")
        .withColumn("drawdown", relative_change("price", "peak_price"))
    )

    def on_batch(updates: DataFrame, batch_id: str) -> None:
        table.upsert(updates)

    run_batches(latest_prices, table.checkpoint, on_batch, mode, output_mode="update")
    return table


def keep_daily_bars(
    messages: DataFrame, path: str, mode: RunMode | None = None
) -> Table:
    """Maintain daily OHLC bars for each ticker, updating them when late ticks arrive.

    ``opened_by`` and ``closed_by`` record a bar's first and last ticks so that bars can be merged.
    """
    key = ("ticker", "bar_date")
    partitioning = partition_by_day("bar_date")
    table = Table(messages.sparkSession, path, "daily_bars", _BARS, key, partitioning)

    def merge_bars(bars: DataFrame) -> DataFrame:
        return bars.groupBy(*key).agg(
            F.min_by("open", "opened_by").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "closed_by").alias("close"),
            F.sum("n_ticks").alias("n_ticks"),
            F.min("opened_by").alias("opened_by"),
            F.max("closed_by").alias("closed_by"),
        )

    def on_batch(batch: DataFrame, batch_id: str) -> None:
        if table.last_batch == batch_id:
            return
        single_tick_bars = decode_valid_ticks(ensure_min_partitions(batch)).select(
            "ticker",
            F.col("timestamp").cast("date").alias("bar_date"),
            *(F.col("price").alias(name) for name in ("open", "high", "low", "close")),
            F.lit(1).alias("n_ticks"),
            *(
                F.struct("timestamp", "msg_id").alias(name)
                for name in ("opened_by", "closed_by")
            ),
        )
        with cached(merge_bars(single_tick_bars)) as new_bars:
            table.upsert(
                merge_bars(table.matching(new_bars).unionByName(new_bars)),
                batch=batch_id,
            )

    run_batches(messages, table.checkpoint, on_batch, mode)
    return table


def raise_return_alerts(
    messages: DataFrame,
    prices: DataFrame,
    path: str,
    mode: RunMode | None = None,
    z_score_threshold: float = 3.0,
) -> DataFrame:
    """Append an alert for each message with an outlier return for its series; return all alerts.

    Baselines are computed once, at job start, from the latest stored ``prices``. Spark's file sink
    commits each batch's alerts exactly once.
    """
    baselines = materialize(return_baselines(prices))
    # Spark underestimates the size of decoded messages, so without a hint it broadcasts the batch.
    baselines = baselines.hint(
        "broadcast" if is_small_input(baselines) else "shuffle_hash"
    )
    z_score = F.try_divide(F.col("daily_return") - F.col("mean"), "deviation")
    alerts = (
        decode_messages(messages, ["type", "ticker", "daily_return"])
        .join(baselines, list(SERIES_KEY))
        .withColumns({"sent_return": F.col("daily_return"), "z_score": z_score})
        .where(F.abs("z_score") > z_score_threshold)
        .select("msg_id", *SERIES_KEY, "sent_return", "z_score")
    )
    table_path = f"{path}/return_alerts"
    writer = alerts.writeStream.format("parquet").option("path", table_path)
    run_writer(writer, f"{path}/_checkpoints/return_alerts", mode)
    return messages.sparkSession.read.schema(alerts.schema).parquet(table_path)
