"""Versioned Parquet tables with snapshot reads and atomic, retryable writes.

A write never modifies live data files. It writes to an unused directory, then commits a small
manifest listing the directories in the new version. Readers see either the old or the new version
in full, and a failed or interrupted write has no effect. A directory is reused once neither the
current nor the previous version references it. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from closebook.operators.joins import stack
from closebook.operators.reshape import deduplicate
from closebook.runtime import cached, create_empty_df
from closebook.sources.files import StoragePath

# A partition with more segments than this has its small segments compacted.
MAX_PIECES = 16

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PATCH_COLUMNS = "_version bigint, _removed boolean"


def write_snapshot(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite an unversioned, full-refresh table and read it back.

    The rows form one partition, which Spark stages and swaps in only once it is complete. Until
    then, and if the write fails, the old rows stay readable.
    """
    spark = rows.sparkSession
    snapshot_dir = StoragePath(spark, f"{path}/snapshot=current")
    previous_files = snapshot_dir.child_names()
    writer = rows.withColumn("snapshot", F.lit("current")).write.partitionBy("snapshot")
    writer.option("partitionOverwriteMode", "dynamic").parquet(path, mode="overwrite")
    if snapshot_dir.child_names() == previous_files:
        # Dynamic partition overwrite replaces nothing when the input is empty.
        spark.createDataFrame([], rows.schema).limit(0).write.parquet(
            snapshot_dir.path, mode="overwrite"
        )
    return spark.read.schema(rows.schema).parquet(snapshot_dir.path)


class Partitioning(NamedTuple):
    """A partition column and the SQL expression that derives it from the key column ``source``.

    By default, each task writes one file per partition without a shuffle. Set ``narrow`` where that
    would produce many small files, so that rows are shuffled by partition before the write.
    """

    name: str
    source: str
    expression: str
    narrow: bool = False


BY_MONTH = Partitioning("month", "timestamp", "trunc(cast(timestamp AS date), 'month')")


def partition_by_day(name: str) -> Partitioning:
    return Partitioning("day", name, f"cast({name} AS date)", narrow=True)


def partition_by_hash(name: str, n_buckets: int) -> Partitioning:
    return Partitioning("bucket", name, f"pmod(hash({name}), {n_buckets})", narrow=True)


class _PartitionSegment(NamedTuple):
    """The files one write added to a partition. A patch supersedes earlier rows with its keys."""

    folder: int
    size: int
    is_patch: bool


class _TableVersion(NamedTuple):
    number: int
    last_batch: str | None
    partitions: dict[str, list[_PartitionSegment]]


@dataclass(frozen=True)
class Table:
    """A table that is unique on ``key``. Files are sorted by the key to enable data skipping."""

    spark: SparkSession
    folder: str
    name: str
    schema: str
    key: tuple[str, ...]
    partitioning: Partitioning = BY_MONTH

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Table:
        """Open the existing table at ``path`` using the definition in its manifest."""
        if not (manifests := _read_version_records(StoragePath(spark, path))):
            raise FileNotFoundError(f"There is no table at {path}.")
        schema, key, partitioning = manifests[0]["definition"]
        folder, _, name = path.rstrip("/").rpartition("/")
        return cls(
            spark, folder or ".", name, schema, tuple(key), Partitioning(*partitioning)
        )

    @property
    def path(self) -> str:
        return f"{self.folder}/{self.name}"

    @property
    def checkpoint(self) -> str:
        """The checkpoint location of the stream that writes this table. Keep it with the table."""
        return f"{self.folder}/_checkpoints/{self.name}"

    @cached_property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).fieldNames()

    @property
    def last_batch(self) -> str | None:
        """The last batch ID passed to :meth:`upsert`, used to detect replayed batches."""
        return self._versions()[0].last_batch

    def exists(self) -> bool:
        return self._versions()[0].number > 0

    def create(self) -> None:
        """Create an empty table with the declared schema if it does not exist."""
        if not self.exists():
            self._commit(_TableVersion(1, None, {}))

    def partitions(self) -> list[str]:
        """Return the partition values as sorted strings."""
        return sorted(self._versions()[0].partitions)

    def read(self, since: date | None = None) -> DataFrame:
        """Read all partitions, or those on or after ``since``. A missing table reads as empty."""
        stored = self._versions()[0].partitions
        selected = {
            value: stored[value] for value in stored if not since or value >= str(since)
        }
        return self._live(self._newest(selected))

    def matching(self, rows: DataFrame, on: Sequence[str] | None = None) -> DataFrame:
        """Return stored rows that match ``rows`` on the full key, or on the key columns ``on``.

        Only the partitions and range covered by ``rows`` are scanned. Pass cached or materialized
        rows so that Spark knows their size and can broadcast a small input to avoid a shuffle.
        """
        if not (stored := self._versions()[0].partitions):
            return create_empty_df(self.spark, self.schema)
        on, source_col = list(on or self.key), self.partitioning.source
        partition_expr = F.expr(
            f"ifnull(string({self.partitioning.expression}), '{_NULL_PARTITION}')"
        )
        bound_exprs = (agg_fn(source_col).cast("string") for agg_fn in (F.min, F.max))
        partition_values, *bounds = rows.agg(
            F.collect_set(partition_expr), *bound_exprs
        ).first()
        low, high = (
            F.lit(bound).cast(rows.schema[source_col].dataType) for bound in bounds
        )

        def filter_matches(df: DataFrame) -> DataFrame:
            return df.where(F.col(source_col).between(low, high)).join(
                rows.select(on), on, "semi"
            )

        selected = {
            value: stored[value] for value in partition_values if value in stored
        }
        return self._live(self._newest(selected, filter_matches))

    def without(self, rows: DataFrame, excluded: DataFrame) -> DataFrame:
        """Anti-join ``rows`` against ``excluded`` on the table key."""
        return rows.join(excluded, list(self.key), "left_anti")

    def overwrite(self, rows: DataFrame) -> None:
        self._write(
            rows.select(self.columns), staying=dict.fromkeys(self.partitions(), 0)
        )

    def append(self, rows: DataFrame) -> None:
        """Append rows. Their keys must never have existed in the table."""
        self._write(rows.select(self.columns))
        self._tidy()

    def insert_absent(self, rows: DataFrame, existing: DataFrame | None = None) -> None:
        """Insert rows whose keys are not in the table, leaving stored rows unchanged.

        ``rows`` must be unique on the key. If known, pass all stored rows that could conflict as
        ``existing`` to avoid a full table scan.
        """
        self.append(self.without(rows, self.read() if existing is None else existing))

    def offer(self, rows: DataFrame, displaces: Column) -> None:
        """Insert rows as in :meth:`insert_absent`, and update matches where ``displaces`` is true.

        The condition can reference the existing row through the ``stored`` struct column.
        """
        if not self.partitions():
            self.append(rows)
            return
        is_absent = F.col("stored").isNull()
        with cached(rows):
            existing = self.matching(rows).select(
                *self.key, F.struct("*").alias("stored")
            )
            to_write = rows.join(existing, list(self.key), "left").where(
                is_absent | displaces
            )
            with cached(
                to_write.select(*self.columns, is_absent.alias("is_absent"))
            ) as changes:
                updates = changes.where("NOT is_absent")
                n_updates = updates.count()
                self.append(changes.where("is_absent"))
                if n_updates:
                    self.upsert(updates)

    def upsert(
        self, rows: DataFrame, removed: Column | None = None, batch: str | None = None
    ) -> None:
        """Insert or replace rows by key. ``rows`` must be unique on the key.

        Where ``removed`` is true, the key is deleted instead. Only the input rows are written, as a
        patch. Streams with non-idempotent upserts pass a ``batch`` ID to commit with the data.
        """
        metadata_cols = {
            "_version": F.lit(self._versions()[0].number + 1).cast("bigint"),
            "_removed": F.lit(False) if removed is None else removed,
        }
        patch = rows.withColumns(metadata_cols).select(*self.columns, *metadata_cols)
        self._write(patch, is_patch=True, batch=batch)
        self._tidy()

    def compact(self, partitions: Sequence[object] | None = None) -> None:
        """Compact the given partitions (all by default) into fewer files with patches applied."""
        selected = self.partitions() if partitions is None else map(str, partitions)
        self._gather({value: 0 for value in selected if value in self.partitions()})

    def _tidy(self) -> None:
        """Compact the latest segments of each partition that exceeds ``MAX_PIECES``.

        Leading segments larger than all later ones combined are retained, so a row is rewritten
        only when newer data would at least double the size of its segment.
        """

        def count_retained(segments: list[_PartitionSegment]) -> int:
            sizes = [segment.size for segment in segments]
            return next(
                (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])), 0
            )

        stored = self._versions()[0].partitions
        fragmented = (value for value in stored if len(stored[value]) > MAX_PIECES)
        self._gather({value: count_retained(stored[value]) for value in fragmented})

    def _gather(self, staying: Mapping[str, int]) -> None:
        if not staying:
            return
        stored = self._versions()[0].partitions
        to_compact = {
            value: stored[value][n_retained:] for value, n_retained in staying.items()
        }
        rows = self._newest(to_compact)
        is_patch = any(
            segment.is_patch for segments in to_compact.values() for segment in segments
        )
        rebalancing_table = replace(
            self, partitioning=self.partitioning._replace(narrow=True)
        )
        rebalancing_table._write(
            rows if any(staying.values()) else self._live(rows), is_patch, staying
        )

    def _newest(
        self,
        partitions: Mapping[str, Sequence[_PartitionSegment]],
        scan_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Return the latest row for each key in the given segments, including tombstones."""
        schema = f"{self.schema}, {_PATCH_COLUMNS}"
        unpatched_paths = []
        patched_base_paths = []
        patch_paths = []
        for value, segments in partitions.items():
            base_paths = (
                patched_base_paths
                if any(segment.is_patch for segment in segments)
                else unpatched_paths
            )
            for segment in segments:
                path = f"{self.path}/_data/{segment.folder}/{self.partitioning.name}={value}"
                (patch_paths if segment.is_patch else base_paths).append(path)

        def read_segments(paths: list[str]) -> DataFrame:
            if not paths:
                return create_empty_df(self.spark, schema)
            return scan_filter(self.spark.read.schema(schema).parquet(*paths))

        if not patch_paths:
            return read_segments(unpatched_paths)
        changes = read_segments(patch_paths)
        latest = deduplicate(changes, self.key, [F.desc("_version")])
        return stack(
            [
                read_segments(unpatched_paths),
                self.without(read_segments(patched_base_paths), changes),
                latest,
            ]
        )

    def _live(self, rows: DataFrame) -> DataFrame:
        return rows.where("_removed IS NOT TRUE").select(self.columns)

    def _write(
        self,
        rows: DataFrame,
        is_patch: bool = False,
        staying: Mapping[str, int] | None = None,
        batch: str | None = None,
    ) -> None:
        """Write the rows and commit a new version.

        ``staying`` maps partition values to the number of leading segments to retain. Other
        partitions retain all their segments.
        """
        versions = self._versions()
        partition_col = self.partitioning.name
        current, staying = versions[0], staying or {}
        referenced = [
            segments for version in versions for segments in version.partitions.values()
        ]
        used_dir_ids = {
            segment.folder for segments in referenced for segment in segments
        }
        free_dir_id = min(set(range(len(used_dir_ids) + 1)) - used_dir_ids)
        target = StoragePath(self.spark, f"{self.path}/_data/{free_dir_id}")

        df = rows.withColumn(partition_col, F.expr(self.partitioning.expression))
        if self.partitioning.narrow:
            # Unlike a repartition, a rebalance splits a partition that is too large for one task.
            df = df.hint("rebalance", partition_col)
        writer = df.sortWithinPartitions(partition_col, *self.key).write.partitionBy(
            partition_col
        )
        writer.option("partitionOverwriteMode", "static").parquet(
            target.path, mode="overwrite"
        )

        partitions = {
            value: existing[: staying.get(value)]
            for value, existing in current.partitions.items()
        }
        for child in target.child_names():
            if child.startswith(f"{partition_col}="):
                segments = partitions.setdefault(child.partition("=")[2], [])
                segments.append(
                    _PartitionSegment(
                        free_dir_id,
                        (target / child).size(),
                        is_patch and bool(segments),
                    )
                )
        non_empty = {
            value: segments for value, segments in partitions.items() if segments
        }
        self._commit(
            _TableVersion(current.number + 1, batch or current.last_batch, non_empty)
        )

    def _commit(self, version: _TableVersion) -> None:
        """Write the version manifest.

        Commits alternate between two files, so a partial write leaves the last version intact.
        """
        manifest = version._asdict() | {
            "definition": [self.schema, self.key, self.partitioning]
        }
        manifest_file = StoragePath(
            self.spark, f"{self.path}/_version-{version.number % 2}.json"
        )
        manifest_file.write_text(json.dumps(manifest) + "\n")

    def _versions(self) -> list[_TableVersion]:
        """Return the current and previous versions, or an empty version 0 for a missing table."""
        versions = [
            _TableVersion(
                manifest["number"],
                manifest["last_batch"],
                {
                    value: [*map(_PartitionSegment._make, segments)]
                    for value, segments in manifest["partitions"].items()
                },
            )
            for manifest in _read_version_records(StoragePath(self.spark, self.path))
        ]
        return versions or [_TableVersion(0, None, {})]


def _read_version_records(table: StoragePath) -> list[dict]:
    contents = ((table / f"_version-{slot}.json").read_text() or "" for slot in (0, 1))
    complete_manifests = [json.loads(text) for text in contents if text.endswith("\n")]
    return sorted(complete_manifests, key=lambda manifest: -manifest["number"])
