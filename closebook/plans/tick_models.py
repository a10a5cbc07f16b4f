"""Rebuild the returns and metrics of the stored ticks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from closebook.operators.check_suite import Check, quality_report
from closebook.operators.metrics import TICK_METRIC_COLUMNS, tick_metrics
from closebook.operators.returns import tick_returns
from closebook.plans.checks import write_report
from closebook.sources.table import write_snapshot

TICK_RETURN_COLUMNS = ("timestamp", "ticker", "type", "price", "daily_return")
TICK_RETURNS_CHECKS = tuple(
    map(Check.not_null, ("ticker", "timestamp", "daily_return"))
)


@dataclass(frozen=True)
class TickModels:
    """The rebuilt tick tables, read back from storage."""

    returns: DataFrame
    metrics: DataFrame
    quality_report: DataFrame


def rebuild_tick_models(
    ticks: DataFrame, path: str, stored_order: Sequence[str] = ("row_id",)
) -> TickModels:
    """Overwrite the tick returns and then the metrics under ``path``, and report not-null checks.

    ``stored_order`` lists the columns that uniquely identify a tick and break timestamp ties.
    """
    panel = tick_returns(ticks, stored_order)
    return_rows = panel.rows.select(*stored_order, *TICK_RETURN_COLUMNS)
    returns = write_snapshot(return_rows, f"{path}/tick_returns")

    metric_rows = tick_metrics(panel.with_rows(returns))
    columns = [*stored_order, "ticker", "timestamp", *TICK_METRIC_COLUMNS]
    metrics = write_snapshot(metric_rows.select(*columns), f"{path}/tick_metrics")

    report = quality_report({"tick_returns": (returns, TICK_RETURNS_CHECKS)})
    return TickModels(
        returns, metrics, write_report(report, f"{path}/tick_quality_report")
    )
