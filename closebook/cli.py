"""Run the batch and streaming jobs from the command line: ``python -m closebook JOB --help``."""

from __future__ import annotations

import argparse
import logging
import signal
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from closebook.operators.messages import TICK_TOPIC
from closebook.operators.quotes import ACCEPTED
from closebook.plans.archive import archive_ticks
from closebook.plans.export import (
    AnalyticsExport,
    build_daily_report,
    export_correlation_grid,
    export_price_analytics,
    export_returns_matrix,
)
from closebook.plans.load import (
    BACKFILL_LOOKBACK_DAYS,
    apply_price_revisions,
    load_prices,
)
from closebook.plans.publish import publish_latest_ticks, publish_raw_prices
from closebook.plans.refresh import bootstrap_warehouse, refresh_warehouse
from closebook.plans.repair import repair_metrics
from closebook.plans.restate import restate_metrics
from closebook.plans.tick_models import rebuild_tick_models
from closebook.plans.versions import record_versions, version_history_table
from closebook.runtime import build_session
from closebook.sources.channels import Channel, FolderChannel, KafkaChannel
from closebook.sources.csv_grid import CsvGrid
from closebook.sources.dataset import Dataset
from closebook.sources.warehouse import Warehouse
from closebook.streaming import loading, tick_views
from closebook.streaming.consumer import TICK_ORDER_COLUMNS, TickStore, consume_ticks
from closebook.streaming.quiet import signal_quiet_periods
from closebook.streaming.runner import RunMode

logger = logging.getLogger(__name__)

KAFKA_PREFIX = "kafka://"

# A job may return an exit status; returning nothing means success.
Job = Callable[[SparkSession, Namespace], int | None]

_OPTIONS = {
    "data": {"help": "folder of input tables, each named <table>.parquet"},
    "starter-catalog": {"help": "use the built-in instruments", "action": "store_true"},
    "warehouse": {"help": "folder of the price, returns and metrics tables"},
    "exports": {"help": "folder of the CSV exports"},
    "ticks": {"help": "folder of the stored ticks and their models"},
    "out": {"help": "folder to write the job's tables into"},
    "files": {"help": "price CSV files, folders or globs", "nargs": "+"},
    "channel": {
        "help": f"{KAFKA_PREFIX}HOST:PORT, or a folder that stands in for a broker"
    },
    "topic": {"help": "topic to send on (default: %(default)s)", "default": TICK_TOPIC},
    "topics": {"help": f"topics to read (default: {TICK_TOPIC})", "nargs": "+"},
    "as-of": {"help": "the present day (default: today)", "type": date.fromisoformat},
    "backfill": {"help": "load 90 days instead of 3", "action": "store_true"},
    "follow": {
        "help": "keep running when the input has run out",
        "action": "store_true",
    },
}


def bootstrap(spark: SparkSession, args: Namespace) -> int:
    """Create the warehouse, load 90 days of quotes, build the models and check them."""
    warehouse = Warehouse(spark, args.warehouse)
    fetch = _load_dataset_and_report_rejects(spark, args).landed_quotes
    return _get_exit_code(
        bootstrap_warehouse(
            warehouse, fetch, _get_as_of_date(args), _create_channel(args)
        )
    )


def import_tables(spark: SparkSession, args: Namespace) -> None:
    """Take over a data set's stored prices into a warehouse, or its ticks into a tick store."""
    data = _load_dataset(spark, args)
    if args.warehouse:
        Warehouse(spark, args.warehouse).import_prices(data.stored_prices())
    if args.ticks:
        TickStore(spark, args.ticks).import_ticks(data.table("raw_prices"))


def load(spark: SparkSession, args: Namespace) -> None:
    """Add the last days' closes to the price tables, and publish them."""
    warehouse = Warehouse(spark, args.warehouse)
    fetch = _load_dataset_and_report_rejects(spark, args).landed_quotes
    load_prices(
        warehouse, fetch, _get_as_of_date(args), args.backfill, _create_channel(args)
    )


def refresh(spark: SparkSession, args: Namespace) -> int:
    """Rebuild the returns and metrics tables, and check them."""
    return _get_exit_code(refresh_warehouse(Warehouse(spark, args.warehouse)))


def revise(spark: SparkSession, args: Namespace) -> None:
    """Upsert the newest downloaded closes into the price tables."""
    changes = apply_price_revisions(
        Warehouse(spark, args.warehouse), _load_quotes(spark, args)
    )
    logger.info("Changes: %s", dict(changes.groupBy("action").count().collect()))


def restate(spark: SparkSession, args: Namespace) -> None:
    """Apply revised closes, rebuild the models, and list the published figures that changed."""
    changes = restate_metrics(
        Warehouse(spark, args.warehouse), _load_quotes(spark, args)
    )
    logger.info("Restated %d rows", changes.count())


def versions(spark: SparkSession, args: Namespace) -> None:
    """Extend the history of every version of each downloaded close."""
    history = version_history_table(spark, args.warehouse)
    record_versions(
        history,
        _load_quotes(spark, args),
        _load_dataset(spark, args).table("fetch_log"),
    )


def repair(spark: SparkSession, args: Namespace) -> None:
    """Add late prices, and recompute only the model rows that they affect."""
    repaired = repair_metrics(
        Warehouse(spark, args.warehouse), _load_quotes(spark, args)
    )
    logger.info("Recomputed %d rows", repaired.count())


def compact(spark: SparkSession, args: Namespace) -> None:
    """Gather the small files that loads and streams have added to one month of the price tables."""
    warehouse = Warehouse(spark, args.warehouse)
    month = _get_as_of_date(args).replace(day=1)
    warehouse.for_each_class(lambda name: warehouse.prices(name).compact([month]))


def export(spark: SparkSession, args: Namespace) -> None:
    """Export analytics, Sharpe ratios and correlations of the price history as CSV."""
    export_price_analytics(
        _load_price_history(spark, args), AnalyticsExport(spark, args.exports)
    )


def matrix(spark: SparkSession, args: Namespace) -> None:
    """Write the price history's returns as a date by ticker matrix, with its column labels."""
    export_returns_matrix(_load_price_history(spark, args), args.out)


def grid(spark: SparkSession, args: Namespace) -> None:
    """Export each asset class's correlations as a square CSV with tickers on both axes."""
    files = CsvGrid(spark, f"{args.exports}/correlation_grid")
    export_correlation_grid(_load_price_history(spark, args), files)


def report(spark: SparkSession, args: Namespace) -> None:
    """Build the daily report's tables from the CSV exports."""
    build_daily_report(
        AnalyticsExport(spark, args.exports), _catalog(spark, args), args.out
    )


def publish_closes(spark: SparkSession, args: Namespace) -> int:
    """Publish every landed close on its asset class's topic."""
    return (
        0
        if publish_raw_prices(_load_quotes(spark, args), _create_channel(args)).was_sent
        else 1
    )


def publish_ticks(spark: SparkSession, args: Namespace) -> None:
    """Publish the newest rows of price CSV files as keyed ticks."""
    publish_latest_ticks(
        args.files, _catalog(spark, args), _create_channel(args), args.topic
    )


def consume(spark: SparkSession, args: Namespace) -> None:
    """Append every message of the tick stream to the tick store."""
    consume_ticks(
        _read_message_stream(spark, args),
        TickStore(spark, args.ticks),
        _configure_run_mode(args),
    )


def tick_models(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the returns and metrics of the stored ticks, and report their nulls."""
    rebuild_tick_models(
        TickStore(spark, args.ticks).ticks(), args.ticks, TICK_ORDER_COLUMNS
    )


def archive(spark: SparkSession, args: Namespace) -> None:
    """Compact the stored ticks into a typed archive by day, with a quarantine and a manifest."""
    archive_ticks(TickStore(spark, args.ticks).ticks(), args.out, TICK_ORDER_COLUMNS)


def refresh_on_quiet(spark: SparkSession, args: Namespace) -> None:
    """Route streamed ticks into the price tables, refreshing whenever the feed falls silent."""
    warehouse = Warehouse(spark, args.warehouse)
    catalog = _catalog(spark, args)
    loading.refresh_on_quiet(
        _read_message_stream(spark, args), catalog, warehouse, _configure_run_mode(args)
    )


def stream_quotes(spark: SparkSession, args: Namespace) -> None:
    """Load quote downloads into the price tables as they land."""
    data = _load_dataset(spark, args)
    warehouse = Warehouse(spark, args.warehouse)
    downloads = data.stream("index_quotes")
    histories = data.stream("commodity_quotes")
    loading.load_landed_quotes(
        downloads, histories, data.catalog(), warehouse, _configure_run_mode(args)
    )


def quiet_periods(spark: SparkSession, args: Namespace) -> None:
    """Signal the end of each burst of messages."""
    signal_quiet_periods(
        _read_message_stream(spark, args), args.out, _configure_run_mode(args)
    )


def unique_ticks(spark: SparkSession, args: Namespace) -> None:
    """Keep the first streamed tick of each ticker and timestamp."""
    tick_views.keep_unique_ticks(
        _read_message_stream(spark, args), args.out, _configure_run_mode(args)
    )


def latest_prices(spark: SparkSession, args: Namespace) -> None:
    """Keep a board of each ticker's newest price, peak and drawdown."""
    tick_views.keep_latest_prices(
        _read_message_stream(spark, args), args.out, _configure_run_mode(args)
    )


def daily_bars(spark: SparkSession, args: Namespace) -> None:
    """Keep daily open, high, low and close bars of the tick stream."""
    tick_views.keep_daily_bars(
        _read_message_stream(spark, args), args.out, _configure_run_mode(args)
    )


def alerts(spark: SparkSession, args: Namespace) -> None:
    """Alert on streamed returns that are unusual for their instrument."""
    prices = Warehouse(spark, args.warehouse).stored_prices()
    tick_views.raise_return_alerts(
        _read_message_stream(spark, args), prices, args.out, _configure_run_mode(args)
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="closebook", description="Market-price jobs on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="JOB")

    def add(
        job: Job,
        required: Sequence[str],
        optional: Sequence[str] = (),
        one_of: Sequence[str] = (),
    ) -> None:
        name = job.__name__.replace("_", "-")
        command = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        catalog = (
            ["starter-catalog"] if "data" in (*required, *optional, *one_of) else []
        )
        for option in (*required, *optional, *catalog):
            command.add_argument(
                f"--{option}", required=option in required, **_OPTIONS[option]
            )
        if one_of:
            choice = command.add_mutually_exclusive_group(required=True)
            for option in one_of:
                choice.add_argument(f"--{option}", **_OPTIONS[option])

    add(bootstrap, ["data", "warehouse"], ["as-of", "channel"])
    add(import_tables, ["data"], one_of=["warehouse", "ticks"])
    add(load, ["data", "warehouse"], ["as-of", "backfill", "channel"])
    add(refresh, ["warehouse"])
    for job in (revise, restate, versions, repair):
        add(job, ["data", "warehouse"])
    add(compact, ["warehouse"], ["as-of"])
    add(export, ["exports"], one_of=["data", "warehouse"])
    add(grid, ["exports"], one_of=["data", "warehouse"])
    add(matrix, ["out"], one_of=["data", "warehouse"])
    add(report, ["exports", "out"], ["data"])
    add(publish_closes, ["data", "channel"])
    add(publish_ticks, ["files", "channel"], ["data", "topic"])
    add(consume, ["channel", "ticks"], ["topics", "follow"])
    add(tick_models, ["ticks"])
    add(archive, ["ticks", "out"])
    add(refresh_on_quiet, ["channel", "warehouse"], ["data", "topics", "follow"])
    add(stream_quotes, ["data", "warehouse"], ["follow"])
    for view in (quiet_periods, unique_ticks, latest_prices, daily_bars):
        add(view, ["channel", "out"], ["topics", "follow"])
    add(alerts, ["channel", "warehouse", "out"], ["topics", "follow"])
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one job. The exit status is 1 if a quality check fails, after all tables are written."""
    args = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("closebook").setLevel(logging.INFO)
    return args.job(SparkSession.getActiveSession() or build_session(), args) or 0


def _get_as_of_date(args: Namespace) -> date:
    return args.as_of or date.today()


def _load_dataset(spark: SparkSession, args: Namespace) -> Dataset:
    return Dataset(spark, args.data, args.starter_catalog)


def _load_dataset_and_report_rejects(spark: SparkSession, args: Namespace) -> Dataset:
    """The data set, after reporting how many of its recent quotes are refused and why."""
    data = _load_dataset(spark, args)
    statuses = data.quote_statuses(
        _get_as_of_date(args) - timedelta(days=BACKFILL_LOOKBACK_DAYS - 1)
    )
    level = logging.INFO if ACCEPTED in statuses else logging.WARNING
    logger.log(
        level,
        "Quotes of the last %d days by status: %s",
        BACKFILL_LOOKBACK_DAYS,
        statuses,
    )
    return data


def _catalog(spark: SparkSession, args: Namespace) -> DataFrame:
    if not args.data and not args.starter_catalog:
        raise SystemExit("Name the instruments with --data, or pass --starter-catalog.")
    return _load_dataset(spark, args).catalog()


def _load_quotes(spark: SparkSession, args: Namespace) -> DataFrame:
    return _load_dataset(spark, args).landed_quotes()


def _load_price_history(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.warehouse:
        return Warehouse(spark, args.warehouse).price_history()
    return _load_dataset(spark, args).table("price_history")


def _create_channel(args: Namespace) -> Channel | None:
    if not args.channel:
        return None
    if args.channel.startswith(KAFKA_PREFIX):
        return KafkaChannel(args.channel.removeprefix(KAFKA_PREFIX))
    return FolderChannel(args.channel)


def _read_message_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return _create_channel(args).stream(spark, args.topics or [TICK_TOPIC])


def _configure_run_mode(args: Namespace) -> RunMode:
    """A job that follows its input stops cleanly on Ctrl-C or when it is told to terminate."""
    mode = RunMode(follow=args.follow)
    if args.follow:
        for number in (signal.SIGINT, signal.SIGTERM):
            signal.signal(number, lambda *_: mode.stop.set())
    return mode


def _get_exit_code(quality_report: DataFrame) -> int:
    failed = quality_report.where("should_error").collect()
    for check in failed:
        logger.error("%s: %s on %s has %d failures", *check[:4])
    return 1 if failed else 0
