"""Shared query inputs: the dataset's as-of date, return series and scratch warehouses."""

from __future__ import annotations

from datetime import date, datetime, time

from closebook.operators.panel import Panel
from closebook.operators.returns import (
    nullify_implausible_returns,
    close_returns,
    clean_price_history,
    price_returns,
)
from closebook.runtime import create_scratch_dir
from closebook.sources.dataset import Dataset
from closebook.sources.warehouse import Warehouse

# Queries never read the system clock. They run as of the weekday load on this date.
AS_OF_DATE = date(2025, 6, 27)
AS_OF_TIME = datetime.combine(AS_OF_DATE, time(17))


def history_returns(data: Dataset) -> Panel:
    """Clean the price history and add daily returns."""
    return close_returns(clean_price_history(data.table("price_history")))


def plausible_history_returns(data: Dataset) -> Panel:
    return nullify_implausible_returns(history_returns(data))


def plausible_stored_returns(data: Dataset) -> Panel:
    return nullify_implausible_returns(price_returns(data.stored_prices()))


def create_empty_warehouse(data: Dataset) -> Warehouse:
    return Warehouse(data.spark, create_scratch_dir(data.spark, "warehouse"))


def create_seeded_warehouse(data: Dataset) -> Warehouse:
    """Create a scratch warehouse with writable copies of the dataset's stored prices."""
    warehouse = create_empty_warehouse(data)
    warehouse.import_prices(data.stored_prices())
    return warehouse
