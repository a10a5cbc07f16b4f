"""Build the returns and metrics tables from the stored prices and run data quality checks."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame

from closebook.operators.check_suite import Check, quality_report
from closebook.operators.metrics import rolling_metrics
from closebook.operators.panel import Panel
from closebook.operators.returns import MAX_PLAUSIBLE_RETURN, staged_returns
from closebook.plans.checks import write_report
from closebook.plans.load import Fetch, load_prices
from closebook.schemas import ASSET_CLASSES
from closebook.sources.channels import Channel
from closebook.sources.warehouse import Warehouse, filter_by_asset_class

logger = logging.getLogger(__name__)

RETURNS_CHECKS = (
    Check.not_null("ticker"),
    Check.not_null("timestamp"),
    Check.not_null("daily_return"),
    Check.accepted_range("daily_return", -MAX_PLAUSIBLE_RETURN, MAX_PLAUSIBLE_RETURN),
)
METRICS_CHECKS = (
    *RETURNS_CHECKS,
    Check.accepted_range("rolling_avg_mo", -0.3, 0.3),
    Check.accepted_range("sharpe_mo", -2, 2),
    Check.accepted_values("trend", ["up", "down", "flat"]),
)


def refresh_warehouse(
    warehouse: Warehouse, prices: DataFrame | None = None
) -> DataFrame:
    """Overwrite the returns tables, then the metrics tables, then validate all four.

    ``prices`` defaults to the warehouse's stored prices. A failed stage aborts downstream stages.
    Failed checks leave the tables in place and appear in the report, which is written and returned.
    """
    build_models(warehouse, prices)
    return check_warehouse(warehouse)


def build_models(warehouse: Warehouse, prices: DataFrame | None = None) -> None:
    """Rebuild the returns tables, then the metrics tables. All stay readable during the rebuild."""
    source_prices = warehouse.stored_prices() if prices is None else prices

    def build_returns(asset_class: str) -> Panel:
        table = warehouse.returns(asset_class)
        staged = staged_returns(
            filter_by_asset_class(source_prices, asset_class), keys=["ticker"]
        )
        table.overwrite(staged.rows)
        return staged.with_rows(table.read())

    def build_metrics(asset_class: str) -> None:
        warehouse.metrics(asset_class).overwrite(rolling_metrics(returns[asset_class]))

    logger.info("Refreshing the warehouse at %s", warehouse.path)
    returns = warehouse.for_each_class(build_returns)
    warehouse.for_each_class(build_metrics)


def check_warehouse(warehouse: Warehouse) -> DataFrame:
    """Run the 22 checks on the stored tables, scanning each once, and write the report."""
    suites = {}
    for asset_class in ASSET_CLASSES:
        returns = warehouse.returns(asset_class)
        metrics = warehouse.metrics(asset_class)
        suites[returns.name] = (returns.read(), RETURNS_CHECKS)
        suites[metrics.name] = (metrics.read(), METRICS_CHECKS)
    return write_report(quality_report(suites), warehouse.quality_report_path)


def bootstrap_warehouse(
    warehouse: Warehouse, fetch: Fetch, as_of: date, channel: Channel | None = None
) -> DataFrame:
    """Initialize the warehouse: create missing price tables, load 90 days, refresh and validate.

    The load always runs as a backfill so that partially loaded tables are also completed.
    """
    warehouse.create()
    load_prices(warehouse, fetch, as_of, backfill=True, channel=channel)
    return refresh_warehouse(warehouse)
