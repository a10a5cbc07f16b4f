"""Utilities for Spark sessions, shared scratch storage and reuse of intermediate results."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.sources.files import StoragePath, WorkFolder

Item = TypeVar("Item")
Result = TypeVar("Result")

# Spark reads an input below this size in a single task, so recomputing it is cheaper than
# materializing it, and no skewed key can overload a task.
SMALL_INPUT_BYTES = 4 * 1024 * 1024
SMALL_INPUT_SETTING = "spark.closebook.smallInputBytes"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Makes Spark delete shuffle files when a query ends instead of waiting for garbage collection.
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_folders: ContextVar[list[WorkFolder] | None] = ContextVar(
    "scoped_folders", default=None
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings.

    If ``master`` is omitted, it is taken from spark-submit.
    """
    builder = SparkSession.builder.appName("closebook")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a scratch directory accessible to all executors and return its path.

    It is deleted when the enclosing :func:`scratch_scope` exits, or otherwise at application exit.
    """
    folder = WorkFolder(StoragePath(spark, _shared_root(spark)), f"closebook-{label}")
    folder.remove_at_exit()
    if (scope_folders := _scoped_folders.get()) is not None:
        scope_folders.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created in this context on exit.

    DataFrames created inside the context must not be used afterwards.
    """
    folders: list[WorkFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return f"file:{Path(tempfile.gettempdir()).resolve()}"


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    return (
        spark.range(1)
        .select(F.inline(F.array().cast(f"array<struct<{schema}>>")))
        .limit(0)
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared scratch storage and read them back.

    This truncates the lineage and tolerates executor loss. It also gives Spark accurate size
    statistics, so a later join broadcasts the result only if it is below the broadcast threshold.
    """
    return _write_and_read_parquet(rows, create_scratch_dir(rows.sparkSession, "rows"))


def materialize_steps(spark: SparkSession, steps: Callable[[], DataFrame]) -> DataFrame:
    """Run ``steps`` and :func:`materialize` the result, keeping only the final output on disk.

    Shuffle files are deleted after each step, and scratch tables after the result is written.
    """
    path = create_scratch_dir(spark, "rows")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        with scratch_scope():
            return _write_and_read_parquet(steps(), path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)


def _write_and_read_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def is_small_input(rows: DataFrame) -> bool:
    """Return whether the total input size of ``rows`` is within the small-input threshold.

    Uses plan statistics and does not trigger a Spark job.
    """
    scans = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (scans.apply(i).stats().sizeInBytes() for i in range(scans.size()))
    threshold_bytes = int(
        rows.sparkSession.conf.get(SMALL_INPUT_SETTING, str(SMALL_INPUT_BYTES))
    )
    return sum(int(str(size)) for size in sizes) <= threshold_bytes


def prepare_for_reuse(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` unless the input is small, so rescans are cheap and size is known."""
    return rows if is_small_input(rows) else materialize(rows)


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Repartition a freshly scanned input to default parallelism if it has too few partitions."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores) if 4 * rows.rdd.getNumPartitions() <= cores else rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` until the context exits. Lineage is kept, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def map_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item in a thread pool to run independent Spark jobs concurrently.

    Returns results in input order. If a call fails, its exception is raised after all calls finish.
    """
    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
    return [future.result() for future in futures]


def run_in_parallel(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run zero-argument callables concurrently using :func:`map_in_parallel`."""
    return map_in_parallel(spark, lambda action: action(), actions)
