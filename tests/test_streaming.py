"""Verify that final stream output is unaffected by batching, file order, crashes and restarts."""

import json
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from closebook.queries import streams_sql
from closebook.queries.inputs import create_empty_warehouse, create_seeded_warehouse
from closebook.runtime import SMALL_INPUT_BYTES, SMALL_INPUT_SETTING
from closebook.schemas import PRICE_KEY
from closebook.sources.dataset import Dataset
from closebook.sources.table import Table
from closebook.streaming import loading, tick_views
from closebook.streaming.consumer import TickStore, consume_ticks
from closebook.streaming.quiet import signal_quiet_periods
from closebook.streaming.runner import RunMode
from tests.awkward_data import write_part
from tests.support import Stopped, assert_matches_sql, assert_rows_equal, day, values


@pytest.fixture
def data(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


@pytest.fixture
def messages(data):
    """Stream three micro-batches that each span the whole log, so most messages arrive late."""
    return data.stream("tick_messages", files_per_batch=1)


class FakeMessageLog:
    """A message log that tests append to one file (one micro-batch) at a time."""

    def __init__(self, spark, data_dir):
        self.data = Dataset(spark, str(data_dir), use_starter_catalog=True)
        self.parts = 0

    def land(self, *offsets, topic="daily.raw", ticker="^GSPC", date=None):
        rows = []
        for offset in offsets:
            time_and_price = {"timestamp": str(date or day(offset)), "price": 5}
            tick = {"type": "index", "ticker": ticker.format(offset), **time_and_price}
            rows.append(
                (
                    offset,
                    topic,
                    0,
                    offset,
                    day(0, seconds=offset),
                    None,
                    json.dumps(tick),
                )
            )
        self.parts += 1
        write_part(self.data.path, "tick_messages", self.parts, rows)
        time.sleep(0.01)

    def stream(self):
        return self.data.stream("tick_messages", files_per_batch=1)


@pytest.fixture
def feed(spark, tmp_path):
    return FakeMessageLog(spark, tmp_path / "feed")


def run_with_crash_and_restart(run_job):
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        run_job()
    run_job()
    return run_job()


@contextmanager
def following(job):
    mode = RunMode(follow=True, trigger_seconds=0.2)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job, mode)
        try:
            yield future
        finally:
            mode.stop.set()


def wait_until(condition, timeout_seconds=120):
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline, "timed out"
        time.sleep(0.1)


def test_consumer_stores_or_rejects_each_message_exactly_once(
    data, messages, stop_once, tmp_path
):
    store = TickStore(data.spark, str(tmp_path))
    store.import_ticks(data.table("raw_prices"))
    stop_once(TickStore, "_write", call=3, after=True)
    run_with_crash_and_restart(lambda: consume_ticks(messages, store))

    assert_matches_sql(store.ticks(), data.path, streams_sql.CONSUME_TICK_STREAM)
    appended_df = (
        store.ticks().where("origin = 'stream'").selectExpr("source_id AS msg_id")
    )
    unmatched_df = data.table("tick_messages").join(appended_df, "msg_id", "left_anti")
    assert not unmatched_df.isEmpty()
    assert_rows_equal(store.rejects(), unmatched_df.select(store.rejects().columns))


@pytest.mark.parametrize(
    "job, write, statement",
    [
        (tick_views.keep_unique_ticks, "append", streams_sql.STREAM_UNIQUE_TICKS),
        (tick_views.keep_latest_prices, "upsert", streams_sql.STREAM_LATEST_PRICES),
        (tick_views.keep_daily_bars, "upsert", streams_sql.STREAM_DAILY_BARS),
        (signal_quiet_periods, "upsert", streams_sql.QUIET_PERIODS),
    ],
    ids=["unique ticks", "latest prices", "daily bars", "quiet periods"],
)
def test_views_match_sql_after_restart(
    data, messages, stop_once, tmp_path, job, write, statement
):
    stop_once(Table, write, call=2, after=True)
    table = run_with_crash_and_restart(lambda: job(messages, str(tmp_path)))
    assert_matches_sql(
        table.read().drop("opened_by", "closed_by"), data.path, statement
    )


def test_checkpoint_reset_preserves_stored_ticks(spark, feed, tmp_path):
    store = TickStore(spark, f"{tmp_path}/ticks")
    other_feed = FakeMessageLog(spark, tmp_path / "other")
    feed.land(0)
    consume_ticks(feed.stream(), store)
    Path(store.path, "_checkpoints").rename(tmp_path / "old_checkpoints")
    other_feed.land(1)
    consume_ticks(other_feed.stream(), store)
    assert sorted(values(store.ticks(), "source_id")) == [0, 1]


@pytest.mark.parametrize(
    "job",
    [signal_quiet_periods, tick_views.keep_latest_prices, tick_views.keep_daily_bars],
)
def test_small_batch_writes_only_changed_rows(feed, tmp_path, job):
    def count_written_rows():
        files = tmp_path.glob("views/*/_data/**/*.parquet")
        return sum(pq.read_metadata(path).num_rows for path in files)

    feed.land(*range(0, 6000, 20), ticker="T{}", date=day(0))
    job(feed.stream(), f"{tmp_path}/views")
    initial_count = count_written_rows()
    feed.land(3010, ticker="T20", date=day(0))
    assert job(feed.stream(), f"{tmp_path}/views").read().count() >= 299
    assert 1 <= count_written_rows() - initial_count <= 2


def test_replayed_batch_does_not_duplicate_alerts(data, messages, tmp_path):
    tick_views.raise_return_alerts(messages, data.stored_prices(), str(tmp_path))
    for commit in (tmp_path / "_checkpoints/return_alerts/commits").glob("*2*"):
        commit.unlink()
    alerts_df = tick_views.raise_return_alerts(
        messages, data.stored_prices(), str(tmp_path)
    )
    assert_matches_sql(alerts_df, data.path, streams_sql.STREAM_RETURN_ALERTS)


@pytest.mark.parametrize(
    "small_bytes, join",
    [(SMALL_INPUT_BYTES, "BroadcastHashJoin"), (0, "ShuffledHashJoin")],
)
def test_alerts_join_never_broadcasts_message_stream(
    spark, feed, configure, monkeypatch, capsys, tmp_path, small_bytes, join
):
    def run_and_explain(writer, checkpoint, mode):
        query = writer.trigger(availableNow=True).start(checkpointLocation=checkpoint)
        query.awaitTermination()
        query.explain()

    monkeypatch.setattr(tick_views, "run_writer", run_and_explain)
    configure({SMALL_INPUT_SETTING: small_bytes})
    prices_df = spark.range(3000).selectExpr(
        "'index' type",
        "string(id % 999) ticker",
        "timestamp(id) timestamp",
        "id + 1d price",
    )
    feed.land(1, 2)
    tick_views.raise_return_alerts(feed.stream(), prices_df, str(tmp_path / "alerts"))
    plan = capsys.readouterr().out
    assert join in plan and "BuildRight" in plan and "BuildLeft" not in plan


def test_keeps_earliest_fetch_regardless_of_arrival_order(data, stop_once):
    warehouse = create_empty_warehouse(data)
    landing_tables = ("index_quotes", "commodity_quotes")
    streams = [data.stream(name, files_per_batch=1) for name in landing_tables]
    stop_once(Table, "upsert")
    run_with_crash_and_restart(
        lambda: loading.load_landed_quotes(*streams, data.catalog(), warehouse)
    )
    prices_df = warehouse.stored_prices().withColumnRenamed("source_id", "fetch_id")
    actual_df = prices_df.select(*PRICE_KEY, "name", "country", "price", "fetch_id")
    assert_matches_sql(actual_df, data.path, streams_sql.STREAM_LANDED_QUOTES)


def test_routed_tick_metrics_match_sql_after_interrupted_refresh(
    data, messages, stop_once
):
    warehouse = create_seeded_warehouse(data)
    stop_once(loading, "refresh_warehouse", call=3)
    run_with_crash_and_restart(
        lambda: loading.refresh_on_quiet(messages, data.catalog(), warehouse)
    )
    metrics_df = warehouse.stored_metrics().select(
        *PRICE_KEY, "daily_return", "rolling_avg_mo", "rolling_volatility_mo"
    )
    assert_matches_sql(metrics_df, data.path, streams_sql.REFRESH_ON_QUIET)
    assert data.spark.read.parquet(warehouse.quality_report_path).count() == 22


@pytest.fixture
def refreshes(monkeypatch):
    """Stub ``refresh_warehouse`` to record the number of stored prices at each call."""
    price_counts = []
    monkeypatch.setattr(
        loading,
        "refresh_warehouse",
        lambda warehouse: price_counts.append(warehouse.stored_prices().count()),
    )
    return price_counts


def test_refresh_runs_after_each_quiet_period_and_final_burst(feed, refreshes):
    warehouse = create_empty_warehouse(feed.data)

    def run_job():
        return loading.refresh_on_quiet(feed.stream(), feed.data.catalog(), warehouse)

    feed.land()
    assert [run_job(), run_job()] == [1, 0]
    for arrival_seconds in ([0, 14], [29], [45], [50, 70, 90], [91]):
        feed.land(*arrival_seconds)
    assert run_job() == 3 and refreshes == [0, 4, 7, 8]
    assert run_job() == 0
    labels_df = warehouse.stored_prices().select("name", "country")
    assert set(labels_df.collect()) == {("S&P 500", "USA")}


def test_pending_refresh_runs_after_restart(feed, refreshes, stop_once):
    warehouse = create_empty_warehouse(feed.data)
    feed.land(0, 1)
    stop_once(loading, "refresh_warehouse")
    with pytest.raises(Stopped):
        loading.refresh_on_quiet(feed.stream(), feed.data.catalog(), warehouse)
    assert loading.refresh_on_quiet(feed.stream(), feed.data.catalog(), warehouse) == 1
    assert refreshes == [2]


def test_running_job_refreshes_once_per_wall_clock_idle_period(spark, feed, refreshes):
    warehouse = create_empty_warehouse(feed.data)
    feed.land(0)

    def run_job(mode):
        return loading.refresh_on_quiet(
            feed.stream(), feed.data.catalog(), warehouse, mode, 1
        )

    with following(run_job) as future:
        wait_until(lambda: refreshes == [1])
        time.sleep(2)
        feed.land(100)
        wait_until(lambda: refreshes == [1, 2])
    assert future.result() == 2
    assert not spark.streams.active


def test_quiet_period_is_signalled_only_after_burst_ends(spark, feed, tmp_path):
    feed.land(0, 15, topic="ended")
    feed.land(31, topic="lasting")
    with following(
        partial(signal_quiet_periods, feed.stream(), str(tmp_path))
    ) as future:
        wait_until(Path(tmp_path, "_checkpoints/quiet_periods/commits/1").exists)
    signals_df = future.result().read().orderBy("topic")
    assert values(signals_df, "quiet_at") == [day(0, seconds=30), None]

    feed.land(40, topic="lasting")
    signals_df = (
        signal_quiet_periods(feed.stream(), str(tmp_path)).read().orderBy("topic")
    )
    assert values(signals_df, "quiet_at") == [day(0, seconds=30), day(0, seconds=55)]
