"""Queries for the analytics exports and daily report tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closebook.operators import report, risk
from closebook.operators.correlation import correlation_matrix
from closebook.operators.returns import clean_price_history
from closebook.plans import export
from closebook.queries.inputs import history_returns
from closebook.runtime import create_scratch_dir
from closebook.schemas import PRICE_KEY
from closebook.sources.csv_grid import CsvGrid
from closebook.sources.dataset import Dataset


def export_price_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the daily analytics to CSV and read them back."""
    return _export_analytics(Dataset(spark, data_dir)).analytics.read()


def export_correlation_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each asset class's correlation matrix to CSV and read the rows back."""
    grid = CsvGrid(spark, create_scratch_dir(spark, "grid"))
    export.export_correlation_grid(
        Dataset(spark, data_dir).table("price_history"), grid
    )
    return grid.read().withColumnRenamed("values", "correlations")


def build_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report tables from the CSV exports and return the latest day's ranked scorecard."""
    dataset = Dataset(spark, data_dir)
    path = create_scratch_dir(spark, "report")
    return export.build_daily_report(
        _export_analytics(dataset), dataset.table("instruments"), path
    ).scorecard


def format_scorecard(
    spark: SparkSession, data_dir: str, display_headers: bool = False
) -> DataFrame:
    """Format the latest day's scorecard as text, optionally with display headers."""
    dataset = Dataset(spark, data_dir)
    scorecard = report.daily_scorecard(
        history_returns(dataset), dataset.table("instruments")
    )
    formatted = report.format_scorecard(scorecard)
    return report.with_display_headers(formatted) if display_headers else formatted


def correlation_heatmap_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all correlation heatmap cells, with positions and display names for both axes."""
    dataset = Dataset(spark, data_dir)
    returns = history_returns(dataset)
    catalog = dataset.table("instruments")
    return report.heatmap_cells(correlation_matrix(returns), returns.source, catalog)


def compute_normalized_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the last 30 days of the 7-day rolling average close per display name."""
    dataset = Dataset(spark, data_dir)
    averages = risk.with_rolling_average(
        clean_price_history(dataset.table("price_history"))
    )
    return report.normalized_trend(averages, dataset.table("instruments"))


def get_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored prices at the latest timestamp of each asset class.

    Markets that were closed at that timestamp are excluded.
    """
    snapshot = report.latest_snapshot(
        Dataset(spark, data_dir).stored_prices(), by=["type"]
    )
    return snapshot.select(*PRICE_KEY, "name", "country", "price")


def _export_analytics(dataset: Dataset) -> export.AnalyticsExport:
    output = export.AnalyticsExport(
        dataset.spark, create_scratch_dir(dataset.spark, "export")
    )
    export.export_price_analytics(dataset.table("price_history"), output)
    return output
