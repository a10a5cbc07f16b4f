"""Tests for atomic table commits, idempotent writes and minimal write amplification."""

import random
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from closebook.runtime import materialize
from closebook.sources import table as table_module
from closebook.sources.table import Table, write_snapshot
from tests.support import Stopped, assert_rows_equal, day, get_final_plan, create_df

SCHEMA = "ticker string, timestamp timestamp_ntz, n bigint"
JANUARY = day(0)
FEBRUARY = day(30)
MARCH = day(60)
STORED_ROWS = [("b", JANUARY, 1), ("a", JANUARY, 2), ("a", FEBRUARY, 3)]


@pytest.fixture
def rows(spark):
    return lambda *records: create_df(spark, records, SCHEMA).coalesce(1)


@pytest.fixture
def missing(spark, tmp_path):
    return Table(spark, str(tmp_path), "counts", SCHEMA, ("ticker", "timestamp"))


@pytest.fixture
def table(missing, rows):
    missing.append(rows(*STORED_ROWS))
    return missing


def files(table, month="*"):
    """Return the data files in the current table version, optionally filtered by month."""
    paths = (Path(uri.removeprefix("file://")) for uri in table.read().inputFiles())
    return {path for path in paths if path.match(f"month={month}/*")}


def n_rows(paths):
    return sum(pq.read_metadata(path).num_rows for path in paths)


def inject_row_failure(rows):
    return rows.withColumn(
        "n", F.when(F.col("n") < 0, 0).otherwise(F.raise_error("bad row"))
    )


def test_create_persists_schema_and_preserves_existing_rows(spark, missing, rows):
    assert missing.read().dtypes == rows().dtypes and missing.read().isEmpty()
    missing.create()
    assert Table.at(spark, missing.path) == missing
    missing.append(rows(*STORED_ROWS))
    missing.create()
    assert_rows_equal(missing.read(), STORED_ROWS)


def test_files_are_partitioned_by_month_and_sorted_by_key(table):
    (january_file,) = files(table, "2025-01-01")
    assert pq.read_table(january_file)["ticker"].to_pylist() == ["a", "b"]
    assert_rows_equal(table.read(since=date(2025, 2, 1)), STORED_ROWS[2:])


def test_overwrite_drops_old_partitions_even_in_dynamic_mode(table, rows, configure):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    for n in range(4):
        table.overwrite(rows(("c", MARCH, n)))
    assert_rows_equal(table.read(), [("c", MARCH, 3)])
    assert len(list(Path(table.path).glob("_data/*"))) == 3


def test_overwrite_is_atomic_and_isolates_existing_readers(table, rows):
    snapshot_df = table.read()
    with pytest.raises(Exception, match="bad row"):
        table.overwrite(inject_row_failure(rows(*STORED_ROWS)))
    assert_rows_equal(table.read(), STORED_ROWS)
    table.overwrite(rows(("c", MARCH, 1)))
    assert_rows_equal(snapshot_df, STORED_ROWS)


def test_write_snapshot_preserves_data_on_failure_and_accepts_empty_input(
    spark, rows, tmp_path
):
    path = f"{tmp_path}/snapshot"
    write_snapshot(rows(*STORED_ROWS), path)
    with pytest.raises(Exception, match="bad row"):
        write_snapshot(inject_row_failure(rows(*STORED_ROWS)), path)
    assert_rows_equal(spark.read.parquet(path).drop("snapshot"), STORED_ROWS)
    assert write_snapshot(rows(), path).isEmpty() and spark.read.parquet(path).isEmpty()


def test_insert_absent_skips_existing_keys(table, rows):
    for _ in range(2):
        table.insert_absent(rows(("a", JANUARY, 9), ("c", JANUARY, 9)))
    assert_rows_equal(table.read(), [*STORED_ROWS, ("c", JANUARY, 9)])


def test_offer_writes_only_new_keys_and_qualifying_updates(table, rows):
    files_before = files(table)
    source_df = rows(
        ("a", JANUARY, 9), ("c", JANUARY, 9), ("a", FEBRUARY, 0), ("d", FEBRUARY, 9)
    )
    table.offer(source_df, displaces=F.col("n") < F.col("stored.n"))
    expected = [
        *STORED_ROWS[:2],
        ("c", JANUARY, 9),
        ("a", FEBRUARY, 0),
        ("d", FEBRUARY, 9),
    ]
    assert_rows_equal(table.read(), expected)
    assert files_before < files(table) and n_rows(files(table) - files_before) == 3


def test_upsert_does_not_rewrite_unchanged_rows(table, rows):
    files_before = files(table)
    table.upsert(rows(("a", JANUARY, 9), ("a", MARCH, 9)))
    assert_rows_equal(
        table.read(),
        [STORED_ROWS[0], STORED_ROWS[2], ("a", JANUARY, 9), ("a", MARCH, 9)],
    )
    assert files_before < files(table) and n_rows(files(table) - files_before) == 2


def test_small_batch_lookup_avoids_shuffle_and_prunes_partitions(table, rows):
    matched_df = table.matching(materialize(rows(("a", JANUARY, 9), ("c", JANUARY, 9))))
    assert_rows_equal(matched_df, [STORED_ROWS[1]])
    plan = get_final_plan(matched_df)
    assert (
        "Exchange hashpartitioning" not in plan
        and "GreaterThanOrEqual(timestamp" in plan
    )
    assert not any("2025-02-01" in uri for uri in matched_df.inputFiles())


def test_compact_preserves_rows_and_reduces_file_count(table, rows):
    table.append(rows(("c", JANUARY, 4), ("c", FEBRUARY, 5)))
    table.upsert(rows(("a", JANUARY, 6), ("b", JANUARY, 0)), removed=F.col("n") == 0)
    rows_before = table.read().collect()
    table.compact([date(2025, 1, 1), date(2030, 1, 1)])
    assert_rows_equal(table.read(), rows_before)
    assert [len(files(table, month)) for month in ("2025-01-01", "2025-02-01")] == [
        1,
        2,
    ]
    assert n_rows(files(table)) == len(rows_before)


def test_auto_compaction_merges_small_files_and_skips_large_files(
    missing, rows, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_PIECES", 3)
    rng, expected = random.Random(0), {f"T{n}": n + 1 for n in range(5000)}
    missing.append(rows(*((ticker, JANUARY, n) for ticker, n in expected.items())))
    base_files = files(missing)
    for step in range(5):
        changes = {f"T{n}": rng.randrange(3) for n in rng.sample(range(8), 4)}
        changes_df = rows(*((ticker, JANUARY, n) for ticker, n in changes.items()))
        missing.upsert(changes_df, removed=F.col("n") == 0)
        missing.append(rows((f"new{step}", JANUARY, 1)))
        expected |= changes | {f"new{step}": 1}
    assert_rows_equal(
        missing.read(), [(ticker, JANUARY, n) for ticker, n in expected.items() if n]
    )
    assert base_files < files(missing) and len(files(missing)) <= 3


def test_partitioning_supports_min_and_max_years(table, rows):
    for n in (2, 1):
        extreme_dates_df = rows(
            ("a", datetime(1, 1, 2), n), ("a", datetime(9999, 12, 30), n)
        )
        table.offer(extreme_dates_df, displaces=F.col("n") < F.col("stored.n"))
    years_df = (
        table.read()
        .select(F.year("timestamp").alias("year"), "n")
        .where("year != 2025")
    )
    assert_rows_equal(years_df, [(1, 1), (9999, 1)])


@pytest.mark.parametrize("moment", ["written", "half recorded", "recorded"])
def test_batch_retried_after_crash_is_applied_exactly_once(
    table, rows, stop_once, moment
):
    def apply_batch(n, batch_id):
        if table.last_batch != batch_id:
            batch_df = rows(("b", JANUARY, n))
            totals_df = (
                table.matching(batch_df)
                .union(batch_df)
                .groupBy(*table.key)
                .agg(F.sum("n").alias("n"))
            )
            table.upsert(totals_df, batch=batch_id)

    stop_once(Table, "_commit", after=moment != "written")
    with pytest.raises(Stopped):
        apply_batch(10, "first")
    if moment == "half recorded":
        version_file = table_module.StoragePath(
            table.spark, f"{table.path}/_version-0.json"
        )
        version_file.write_text(version_file.read_text()[:40])

    apply_batch(10, "first")
    apply_batch(100, "second")
    assert_rows_equal(table.read(), [("b", JANUARY, 111), *STORED_ROWS[1:]])
