"""Tests for batch job outputs, idempotent reruns and crash recovery."""

import csv
import json
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from closebook.operators.metrics import rolling_metrics
from closebook.operators.quotes import to_index_download, ingest_index_quotes
from closebook.operators.returns import staged_returns
from closebook.plans import export, load, publish, refresh, repair
from closebook.plans.archive import archive_ticks
from closebook.plans.checks import write_check_outcome
from closebook.plans.restate import restate_metrics
from closebook.plans.tick_models import rebuild_tick_models
from closebook.plans.versions import record_versions, version_history_table
from closebook.queries import (
    correlations_sql,
    history_sql,
    ingestion,
    ingestion_sql,
    models_sql,
    reporting_sql,
)
from closebook.queries.inputs import (
    AS_OF_DATE,
    create_empty_warehouse,
    create_seeded_warehouse,
)
from closebook.sources.catalog import starter_catalog
from closebook.sources.channels import FolderChannel, try_send
from closebook.sources.csv_grid import CsvGrid
from closebook.sources.dataset import Dataset
from closebook.sources.table import Table
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_rows_equal,
    day,
    create_df,
    run_sql,
    values,
)
from tests.support import history as history_of

QUOTES_SCHEMA = (
    "type string, ticker string, timestamp timestamp_ntz, name string, country string, "
    "price double, fetch_id bigint"
)


@pytest.fixture
def data(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


def make_quotes_df(spark, days, asset_class="index", name="Name", price=None):
    rows = [
        (asset_class, "A", day(n), name, None, price or 100.0 + n % 7, 1) for n in days
    ]
    return create_df(spark, rows, QUOTES_SCHEMA)


def make_quote_fetcher(quotes):
    return lambda since: quotes.where(F.col("timestamp").cast("date") >= since)


def collect_stored_prices(warehouse):
    return warehouse.stored_prices().drop("loaded_by", "source_id").collect()


def assert_models_are_current(warehouse):
    staged = staged_returns(warehouse.stored_prices())
    stored_returns = warehouse.stored_returns()
    assert_rows_equal(stored_returns, staged.rows.select(stored_returns.columns))
    assert_rows_equal(warehouse.stored_metrics(), rolling_metrics(staged))


def test_load_uses_per_table_lookback_and_publishes_all_fetched_rows(
    spark, data, tmp_path
):
    warehouse = create_empty_warehouse(data)
    channel = FolderChannel(str(tmp_path))
    warehouse.import_prices(make_quotes_df(spark, [99], price=1.0))
    quotes = make_quotes_df(spark, range(110)).union(
        make_quotes_df(spark, range(110), "commodity")
    )

    result = load.load_prices(
        warehouse, make_quote_fetcher(quotes), day(100).date(), channel=channel
    )
    assert result.n_fetched == {"raw_index_prices": 3, "raw_commodity_prices": 90}
    assert result.was_published
    topic_counts = channel.read(spark).groupBy("topic").count()
    assert dict(topic_counts.collect()) == {"index_data": 3, "commodity_data": 90}
    assert_rows_equal(
        warehouse.prices("index").read().select("timestamp", "price"),
        [(day(98), 100.0), (day(99), 1.0), (day(100), 102.0)],
    )


def test_ingests_wide_format_download(spark):
    schema = "timestamp string, `STX40.JO` double, `^FTSE` double, new int"
    closes = create_df(spark, [("2025-01-06", 1.5, None, 2)], schema)
    quotes = ingest_index_quotes(
        to_index_download(closes, fetch_id=1), starter_catalog(spark)
    )
    assert_rows_equal(
        quotes.select("timestamp", "ticker", "country", "price", "status"),
        [
            (day(0), "STX40.JO", "South Africa", 1.5, "accepted"),
            (day(0), "^FTSE", "UK", None, "no_close"),
            (day(0), "new", None, 2.0, "unlisted"),
        ],
    )


def test_load_completes_when_channel_is_unavailable(spark, data, tmp_path, caplog):
    (tmp_path / "file").touch()
    warehouse = create_empty_warehouse(data)
    broken_channel = FolderChannel(f"{tmp_path}/file/messages")
    fetch = make_quote_fetcher(make_quotes_df(spark, [0]))
    result = load.load_prices(warehouse, fetch, day(0).date(), channel=broken_channel)
    assert not result.was_published and "Could not publish" in caplog.text
    assert warehouse.stored_prices().count() == 1


def test_try_send_propagates_input_read_errors(spark, tmp_path):
    (tmp_path / "quotes").write_text("deliberately no Parquet")
    schema = "topic string, msg_key string, msg_value string"
    messages = spark.read.schema(schema).parquet(f"{tmp_path}/quotes")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        try_send(FolderChannel(f"{tmp_path}/messages"), messages)


def test_missing_catalog_raises_unless_starter_catalog_is_enabled(
    spark, data, tmp_path
):
    with pytest.raises(Exception, match="instruments"):
        Dataset(spark, str(tmp_path)).catalog()
    assert (
        Dataset(spark, str(tmp_path), use_starter_catalog=True).catalog().count() == 22
    )
    assert set(data.quote_statuses()) == {
        "accepted",
        "unlisted",
        "no_close",
        "bad_time",
    }


def test_top_values_returns_default_for_missing_table(data):
    assert_rows_equal(
        data.top_values("later", "size", default=["S", "M"]), [("S", 0, 1), ("M", 0, 2)]
    )
    assert data.top_values("instruments", "type", default=["S"]).first().n_records > 0


def test_bootstrap_retry_after_crash_matches_clean_run(data, stop_once):
    fetch = data.landed_quotes
    baseline = create_empty_warehouse(data)
    interrupted = create_empty_warehouse(data)
    report = refresh.bootstrap_warehouse(baseline, fetch, AS_OF_DATE)

    interrupted.create()
    load.load_prices(
        interrupted,
        make_quote_fetcher(fetch().where(F.dayofmonth("timestamp") < 9)),
        AS_OF_DATE,
    )
    stop_once(Table, "overwrite", call=3)
    with pytest.raises(Stopped):
        refresh.bootstrap_warehouse(interrupted, fetch, AS_OF_DATE)
    assert_rows_equal(
        refresh.bootstrap_warehouse(interrupted, fetch, AS_OF_DATE), report
    )
    assert_rows_equal(
        collect_stored_prices(interrupted), collect_stored_prices(baseline)
    )
    assert_models_are_current(interrupted)


def test_refresh_aborts_on_stage_failure_but_not_on_failed_checks(data, stop_once):
    warehouse = create_seeded_warehouse(data)
    stop_once(Table, "overwrite")
    with pytest.raises(Stopped):
        refresh.refresh_warehouse(warehouse)
    assert not list(Path(warehouse.path).glob("*metrics"))
    assert not Path(warehouse.quality_report_path).exists()

    assert any(values(refresh.refresh_warehouse(warehouse), "should_error"))
    assert_matches_sql(warehouse.stored_returns(), data.path, models_sql.STAGED_RETURNS)
    assert_matches_sql(
        warehouse.stored_metrics(), data.path, models_sql.ROLLING_METRICS
    )


def test_revisions_update_only_prices_and_recover_from_crash(spark, data, stop_once):
    warehouse = create_empty_warehouse(data)
    warehouse.import_prices(make_quotes_df(spark, [0, 1], name="Stored", price=1.0))
    quotes = make_quotes_df(spark, [1, 2], name="Listed", price=2.0)
    stop_once(Table, "_commit")
    with pytest.raises(Stopped):
        load.apply_price_revisions(warehouse, quotes)

    assert load.apply_price_revisions(warehouse, quotes).isEmpty()
    assert_rows_equal(
        warehouse.stored_prices().select("timestamp", "name", "price"),
        [(day(0), "Stored", 1.0), (day(1), "Stored", 2.0), (day(2), "Listed", 2.0)],
    )


def test_repair_retry_after_crash_matches_full_rebuild(data, stop_once):
    warehouse = create_seeded_warehouse(data)
    refresh.refresh_warehouse(warehouse)
    stop_once(Table, "_commit", call=3)
    with pytest.raises(Stopped):
        repair.repair_metrics(warehouse, data.landed_quotes())
    repair.repair_metrics(warehouse, data.landed_quotes())
    assert_models_are_current(warehouse)
    assert repair.repair_metrics(warehouse, data.landed_quotes()).isEmpty()


def test_repair_rewrites_only_changed_row_and_next_twenty_across_sparse_months(
    spark, data
):
    warehouse = create_empty_warehouse(data)
    warehouse.import_prices(make_quotes_df(spark, range(0, 560, 7)).coalesce(1))
    refresh.refresh_warehouse(warehouse)
    metrics = warehouse.metrics("index")
    files_before = set(metrics.read().inputFiles())

    repaired = repair.repair_metrics(warehouse, make_quotes_df(spark, [267]))
    later_days = [day(273) + timedelta(weeks=n) for n in range(20)]
    assert sorted(values(repaired, "timestamp")) == [day(267), *later_days]
    assert_models_are_current(warehouse)
    files_after = set(metrics.read().inputFiles())
    assert (
        files_before < files_after
        and spark.read.parquet(*(files_after - files_before)).count() == 21
    )


def test_restatement_keeps_old_metrics_on_crash_and_updates_on_retry(data, stop_once):
    warehouse = create_seeded_warehouse(data)
    refresh.build_models(warehouse)
    stop_once(Table, "overwrite", call=2)
    with pytest.raises(Stopped):
        restate_metrics(warehouse, data.landed_quotes())
    assert_matches_sql(
        warehouse.stored_metrics(), data.path, models_sql.ROLLING_METRICS
    )
    restate_metrics(warehouse, data.landed_quotes())
    assert_models_are_current(warehouse)


def test_incremental_version_history_matches_single_run(
    spark, data, stop_once, tmp_path
):
    history = version_history_table(spark, str(tmp_path))
    quotes = data.landed_quotes()
    median_fetch_id = quotes.approxQuantile("fetch_id", [0.5], 0)[0]
    record_versions(
        history,
        quotes.where(F.col("fetch_id") <= median_fetch_id),
        data.table("fetch_log"),
    )
    stop_once(Table, "_commit")
    with pytest.raises(Stopped):
        record_versions(history, quotes, data.table("fetch_log"))
    for batch in (quotes.where(F.col("fetch_id") > median_fetch_id), quotes):
        record_versions(history, batch, data.table("fetch_log"))
    versions = history.read().drop("last_fetch_id")
    assert_matches_sql(versions, data.path, ingestion_sql.SNAPSHOT_QUOTE_VERSIONS)


def test_archive_writes_one_file_per_day_and_quarantines_invalid_ticks(
    data, stop_once, tmp_path
):
    ticks = data.table("raw_prices")
    stop_once(Table, "_commit")
    with pytest.raises(Stopped):
        archive_ticks(ticks, str(tmp_path))
    archive = archive_ticks(ticks.repartition(20), str(tmp_path))
    assert_matches_sql(archive.manifest, data.path, ingestion_sql.ARCHIVE_TICKS)
    assert len(archive.ticks.read().inputFiles()) == len(archive.ticks.partitions())
    assert set(values(archive.quarantine, "reason")) == {
        "bad_time",
        "no_ticker",
        "no_price",
    }
    written = (
        archive.ticks.read().drop("tick_time").union(archive.quarantine.drop("reason"))
    )
    assert written.exceptAll(ticks).isEmpty()


def test_grid_csv_preserves_labels_and_is_overwritten_on_rerun(spark, tmp_path):
    tickers = ["", " A", "#1", 'say "B", or\r\nnot', "ticker", "é\\"]
    closes = {
        ticker: [100, 101 + n, 99, 103 - n] for n, ticker in enumerate(tickers)
    } | {"#1": [1]}
    multi_file_grid, single_file_grid = (
        CsvGrid(spark, str(tmp_path), max_cells) for max_cells in (12, 100)
    )
    export.export_correlation_grid(history_of(spark, closes), multi_file_grid)
    rows = sorted(multi_file_grid.read().collect(), key=lambda row: row.position)
    assert len(list(tmp_path.glob("*/*/*.csv"))) == 3

    export.export_correlation_grid(history_of(spark, closes), single_file_grid)
    (csv_path,) = tmp_path.glob("*/*/*.csv")
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        header, *records = csv.reader(csv_file)
    assert header == ["ticker", *tickers]
    parsed = [
        (name, [float(cell) if cell else None for cell in cells])
        for name, *cells in records
    ]
    assert parsed == [(ticker, row["values"]) for ticker, row in zip(tickers, rows)]
    assert_rows_equal(single_file_grid.read(), rows)


def test_rebuild_tick_models_writes_returns_and_quality_report(data, tmp_path):
    models = rebuild_tick_models(data.table("raw_prices"), str(tmp_path))
    returns = assert_matches_sql(models.returns, data.path, models_sql.TICK_RETURNS)
    null_counts = dict(
        zip(models.returns.columns, (column.count(None) for column in zip(*returns)))
    )
    failures = dict(models.quality_report.select("column_name", "failures").collect())
    assert failures == {
        name: null_counts[name] for name in ("ticker", "timestamp", "daily_return")
    }


def test_exports_and_report_tables_are_overwritten_on_rerun(spark, data, tmp_path):
    exports = export.AnalyticsExport(spark, f"{tmp_path}/csv")
    catalog = data.catalog()
    history = data.table("price_history")
    for source in (history.withColumn("type", F.lit("earlier")), history):
        export.export_price_analytics(source, exports)
        report = export.build_daily_report(exports, catalog, f"{tmp_path}/report")

    assert_matches_sql(
        exports.sharpe_ratios.read(), data.path, history_sql.SHARPE_RATIOS
    )
    assert_matches_sql(
        exports.correlations.read(), data.path, correlations_sql.CORRELATION_MATRIX
    )
    assert_matches_sql(
        report.heatmap_cells, data.path, reporting_sql.CORRELATION_HEATMAP_CELLS
    )
    assert_matches_sql(report.trend, data.path, reporting_sql.COMPUTE_NORMALIZED_TREND)

    analytics_keys = []
    for path in sorted(tmp_path.glob("csv/analytics/asset_class=index/*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            analytics_keys += [
                (row["ticker"], row["timestamp"]) for row in csv.DictReader(csv_file)
            ]
    assert len(analytics_keys) > 1000 and analytics_keys == sorted(analytics_keys)
    part_files = sorted(tmp_path.glob("report/scorecard/*/*.parquet"))
    scorecard_keys = [
        (row["type"], row["position"]) for row in pq.read_table(part_files).to_pylist()
    ]
    assert scorecard_keys == sorted(scorecard_keys)


@pytest.mark.parametrize(
    "query, statement",
    [
        (ingestion.publish_raw_prices, ingestion_sql.RAW_PRICE_MESSAGE_FIELDS),
        (ingestion.publish_latest_ticks, ingestion_sql.LATEST_TICK_MESSAGE_FIELDS),
    ],
    ids=["closes", "ticks"],
)
def test_message_payloads_match_expected_fields(spark, data_dir, query, statement):
    messages = query(spark, data_dir)
    assert assert_matches_sql(messages.drop("msg_value"), data_dir, statement)
    for message in messages.collect():
        fields = {name: message[name] for name in messages.columns[3:]}
        if message.topic == "commodity_data":
            del fields["country"]
        assert json.loads(message.msg_value) == fields


def test_publishes_ticks_from_files_split_across_partitions(
    spark, data, configure, tmp_path
):
    configure({"spark.sql.files.maxPartitionBytes": 512})
    file_contents_sql = """SELECT file_name, string_agg(line, chr(13) || chr(10) ORDER BY line_no)
               FROM price_file_lines GROUP BY file_name"""
    for name, text in run_sql(data.path, file_contents_sql)[1]:
        (tmp_path / name).write_text(text, encoding="utf-8-sig", newline="")
    channel = FolderChannel(f"{tmp_path}/messages")
    messages = publish.publish_latest_ticks(
        [f"{tmp_path}/*.csv"], data.catalog(), channel
    )

    statement = ingestion_sql.LATEST_TICK_MESSAGE_FIELDS
    assert_matches_sql(messages.drop("msg_value"), data.path, statement)
    published = pq.read_table(
        channel.path, columns=["topic", "key", "value"]
    ).to_pylist()
    assert_rows_equal(
        [
            (row["topic"], row["key"].decode(), row["value"].decode())
            for row in published
        ],
        messages.select("topic", "msg_key", "msg_value"),
    )


def test_check_failures_equal_row_count_or_sum_of_weights(spark, tmp_path, caplog):
    violations = create_df(spark, [(2,), (None,), (5,)], "weight bigint")
    assert write_check_outcome("sizes", violations, f"{tmp_path}/check").failures == 3
    assert (
        write_check_outcome("sizes", violations.limit(0), f"{tmp_path}/check").failures
        == 0
    )
    assert (
        write_check_outcome("sizes", violations, f"{tmp_path}/check", "weight").failures
        == 7
    )
    assert "sizes: 7 failures" in caplog.text
