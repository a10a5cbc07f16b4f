"""Run streaming queries with idle detection and graceful shutdown."""

from __future__ import annotations

import json
import threading
import time
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from closebook.operators.bursts import SESSION_GAP_SECONDS
from closebook.runtime import scratch_scope
from closebook.sources.files import StoragePath

_POLL_SECONDS = 0.2
_STOP_GRACE_SECONDS = 60

# Without this, a small cached batch would write one file per shuffle partition.
_COALESCE_CACHED_PLANS = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


@dataclass(frozen=True)
class RunMode:
    """Trigger settings for a job. By default it processes the available messages and returns.

    With ``follow`` it keeps running and polls for new messages every ``trigger_seconds``, until
    ``stop`` is set or the process is interrupted.
    """

    follow: bool = False
    trigger_seconds: float = 5.0
    stop: threading.Event = field(default_factory=threading.Event)


def run_batches(
    stream: DataFrame,
    checkpoint: str,
    on_batch: Callable[[DataFrame, str], None],
    mode: RunMode | None = None,
    *,
    on_silence: Callable[[], None] | None = None,
    quiet_seconds: float = SESSION_GAP_SECONDS,
    output_mode: str = "append",
) -> None:
    """Call ``on_batch`` for each micro-batch. The last batch may be replayed after a restart.

    Batch IDs include the checkpoint's query ID, so batches from a new checkpoint are never mistaken
    for replays. Scratch space allocated by a callback is released when it returns.

    ``on_silence`` is called once per idle period longer than ``quiet_seconds``, and after all
    available messages have been processed. It never runs concurrently with ``on_batch``.
    """
    mode = mode or RunMode()
    on_silence = scratch_scope()(on_silence or (lambda: None))
    timer = _IdleTimer(quiet_seconds, on_silence)

    def process_batch(batch: DataFrame, epoch_id: int) -> None:
        # The batch has its own SparkSession, so this does not affect the caller's config.
        batch.sparkSession.conf.set(_COALESCE_CACHED_PLANS, "true")
        metadata = json.loads(
            StoragePath(batch.sparkSession, f"{checkpoint}/metadata").read_text()
        )
        with timer.busy, scratch_scope():
            on_batch(batch, f"{metadata['id']}-{epoch_id}")
            timer.rearm()

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    run_writer(writer, checkpoint, mode, while_idle=timer.fire_if_due)
    if not mode.follow and not mode.stop.is_set():
        on_silence()


def run_writer(
    writer: DataStreamWriter,
    checkpoint: str,
    mode: RunMode | None = None,
    while_idle: Callable[[], None] = lambda: None,
) -> None:
    """Run a streaming write from its checkpoint, propagating query errors to the caller."""
    mode = mode or RunMode()
    if mode.follow:
        writer = writer.trigger(
            processingTime=f"{round(mode.trigger_seconds * 1000)} milliseconds"
        )
    else:
        writer = writer.trigger(availableNow=True)
    query = writer.option("checkpointLocation", checkpoint).start()
    try:
        while not mode.stop.is_set() and not query.awaitTermination(_POLL_SECONDS):
            if mode.follow and _has_caught_up(query):
                while_idle()
    finally:
        _stop_between_batches(query)


class _IdleTimer:
    """Fires once per idle period. Starts armed, as a stopped run may have left pending work."""

    def __init__(self, seconds: float, action: Callable[[], None]):
        self.busy = threading.Lock()
        self._seconds = seconds
        self._action = action
        self.rearm()

    def rearm(self) -> None:
        self._due_at: float | None = time.monotonic() + self._seconds

    def fire_if_due(self) -> None:
        with self.busy:
            if self._due_at is not None and time.monotonic() > self._due_at:
                self._due_at = None
                self._action()


def _has_caught_up(query: StreamingQuery) -> bool:
    status = query.status
    return status["message"].startswith("Waiting") and not status["isDataAvailable"]


def _stop_between_batches(query: StreamingQuery) -> None:
    """Give the in-flight batch time to commit, then stop. If interrupted, it replays on restart."""
    deadline = time.monotonic() + _STOP_GRACE_SECONDS
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and time.monotonic() < deadline
    ):
        time.sleep(_POLL_SECONDS)
    query.stop()
