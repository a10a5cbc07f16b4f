"""Export long-term price history analytics as CSV and build the daily report from them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.operators.correlation import correlation_matrix
from closebook.operators.joins import lookup_join
from closebook.operators.matrix import (
    WideReturns,
    pivot_to_arrays,
    returns_wide,
    assign_series_positions,
)
from closebook.operators.panel import Panel
from closebook.operators.report import (
    daily_scorecard,
    heatmap_cells,
    normalized_trend,
    rank_movers,
)
from closebook.operators.returns import close_returns, clean_price_history
from closebook.operators.risk import price_analytics, sharpe_ratios
from closebook.runtime import materialize, run_in_parallel
from closebook.schemas import SERIES_KEY
from closebook.sources.csv_files import CsvExport
from closebook.sources.csv_grid import CsvGrid
from closebook.sources.table import write_snapshot


@dataclass(frozen=True)
class AnalyticsExport:
    """The three CSV exports under one directory, each with a subdirectory per asset class."""

    spark: SparkSession
    path: str

    @property
    def analytics(self) -> CsvExport:
        schema = (
            "type string, ticker string, timestamp timestamp_ntz, close double, "
            "daily_return double, rolling_avg double, rolling_volatility double, drawdown double"
        )
        return CsvExport(self.spark, f"{self.path}/analytics", schema)

    @property
    def sharpe_ratios(self) -> CsvExport:
        schema = "type string, ticker string, n_returns bigint, sharpe_ratio double"
        return CsvExport(self.spark, f"{self.path}/sharpe_ratios", schema)

    @property
    def correlations(self) -> CsvExport:
        schema = "type string, ticker_a string, ticker_b string, n_shared bigint, correlation double"
        return CsvExport(self.spark, f"{self.path}/correlation_matrix", schema)


@dataclass(frozen=True)
class DailyReport:
    """The daily report tables, read back from storage."""

    scorecard: DataFrame
    heatmap_cells: DataFrame
    trend: DataFrame


def export_price_analytics(history: DataFrame, export: AnalyticsExport) -> None:
    """Overwrite the daily analytics, Sharpe ratio and correlation exports for every asset class."""
    analytics = materialize(
        price_analytics(close_returns(clean_price_history(history)))
    )
    run_in_parallel(
        export.spark,
        lambda: export.analytics.write(analytics, order=["ticker", "timestamp"]),
        lambda: export.sharpe_ratios.write(sharpe_ratios(analytics), order=["ticker"]),
        lambda: export.correlations.write(correlation_matrix(Panel.of(analytics))),
    )


def export_returns_matrix(history: DataFrame, path: str) -> WideReturns:
    """Overwrite the date-by-ticker returns matrix and its column labels under ``path``."""
    wide = returns_wide(close_returns(clean_price_history(history)))
    return WideReturns(
        matrix=write_snapshot(wide.matrix, f"{path}/returns_matrix"),
        labels=write_snapshot(wide.labels, f"{path}/returns_matrix_labels"),
    )


def export_correlation_grid(history: DataFrame, grid: CsvGrid) -> None:
    """Overwrite each asset class's correlation matrix CSV, with tickers sorted on both axes."""
    returns = close_returns(clean_price_history(history))
    labels = materialize(assign_series_positions(returns.source))
    pairs = correlation_matrix(returns).withColumnRenamed("ticker_b", "ticker")
    cells = lookup_join(pairs, labels, SERIES_KEY)
    rows = pivot_to_arrays(cells, labels, ["ticker_a"], F.col("correlation"))
    grid.write(rows.withColumnRenamed("ticker_a", "ticker"), labels)


def build_daily_report(
    export: AnalyticsExport, catalog: DataFrame, path: str
) -> DailyReport:
    """Overwrite the ranked scorecard, heatmap and trend tables under ``path``."""
    # All three tables use the analytics, so materialize them to parse the CSV only once.
    analytics = materialize(
        export.analytics.read().drop("close", "rolling_volatility", "drawdown")
    )

    def write_scorecard() -> DataFrame:
        scores = daily_scorecard(
            Panel.of(analytics), catalog, export.sharpe_ratios.read()
        )
        ranked = rank_movers(scores).orderBy("type", "position")
        return write_snapshot(ranked, f"{path}/scorecard")

    def write_heatmap_cells() -> DataFrame:
        cells = heatmap_cells(export.correlations.read(), analytics, catalog)
        return write_snapshot(cells, f"{path}/heatmap_cells")

    def write_trend() -> DataFrame:
        return write_snapshot(
            normalized_trend(Panel.of(analytics), catalog), f"{path}/trend"
        )

    return DailyReport(
        *run_in_parallel(
            export.spark, write_scorecard, write_heatmap_cells, write_trend
        )
    )
