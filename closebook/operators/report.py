"""Build the scorecard, heatmap and trend chart tables for the daily report."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.functions.text import format_fixed, format_percent
from closebook.operators.catalog import add_display_names
from closebook.operators.joins import lookup_join, with_group_aggregates
from closebook.operators.matrix import assign_series_positions
from closebook.operators.panel import Panel
from closebook.operators.risk import latest_risk
from closebook.runtime import materialize, prepare_for_reuse
from closebook.schemas import PRICE_KEY, SERIES_KEY

TREND_DAYS = 30

SCORECARD_MEASURES = ("daily_return", "sharpe_ratio", "z_score", "volatility_pctile")

# Display names for the scorecard columns.
DISPLAY_HEADERS = {
    "name": "Name",
    "ticker": "Ticker",
    "daily_return": "Daily Return",
    "sharpe_ratio": "Sharpe Ratio",
    "z_score": "Z-Score",
    "volatility_pctile": "Volatility Percentile",
}


def filter_trailing_days(
    df: DataFrame, days: int, by: Sequence[str] = (), dated: DataFrame | None = None
) -> DataFrame:
    """Return rows at most ``days`` calendar days before their group's latest timestamp.

    The latest timestamp is read from ``dated`` if given, which may be cheaper to scan than ``df``.
    """
    groups = (df if dated is None else dated).groupBy(*by)
    joined = lookup_join(
        df, prepare_for_reuse(groups.agg(F.max("timestamp").alias("_newest"))), by
    )
    return joined.where(F.col("timestamp") >= F.col("_newest") - timedelta(days)).drop(
        "_newest"
    )


def latest_snapshot(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return rows at their group's latest timestamp. Markets closed at that time are excluded."""
    return filter_trailing_days(df, 0, by)


def daily_scorecard(
    returns: Panel, catalog: DataFrame, sharpe: DataFrame | None = None
) -> DataFrame:
    """Compute return, Sharpe ratio, z-score and volatility percentile for each series.

    Uses the latest day of each asset class. A series is included only if it has a z-score on that
    day, which requires a full window of returns with non-zero variance. Pass ``sharpe`` to reuse
    Sharpe ratios that have already been published.
    """
    snapshot = latest_snapshot(materialize(latest_risk(returns)), by=["type"])
    scored = snapshot.where(F.col("z_score").isNotNull())
    if sharpe is not None:
        scored = scored.drop("sharpe_ratio").join(sharpe, list(SERIES_KEY))
    return add_display_names(scored, catalog).select(
        *SERIES_KEY, "name", *SCORECARD_MEASURES
    )


def rank_movers(scorecard: DataFrame) -> DataFrame:
    """Add ``position``, the rank within each asset class by descending return and then ticker."""
    panel = Panel.of(
        prepare_for_reuse(scorecard), ["type"], [-F.col("daily_return"), "ticker"]
    )
    non_key_cols = [name for name in scorecard.columns if name not in SERIES_KEY]
    return panel.numbered("position").rows.select(
        *SERIES_KEY, "position", *non_key_cols
    )


def format_scorecard(scorecard: DataFrame) -> DataFrame:
    """Format measures as text and add ``shade``: ``gain`` for a positive return, else ``loss``."""
    return scorecard.withColumns(
        {
            "daily_return": format_percent("daily_return"),
            "sharpe_ratio": format_fixed("sharpe_ratio"),
            "z_score": format_fixed("z_score"),
            "volatility_pctile": format_fixed("volatility_pctile"),
            "shade": F.when(F.col("daily_return") > 0, "gain").otherwise("loss"),
        }
    )


def with_display_headers(scorecard: DataFrame) -> DataFrame:
    return scorecard.withColumnsRenamed(DISPLAY_HEADERS)


def heatmap_cells(
    matrix: DataFrame, series: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Add the position and label on both axes to each correlation matrix cell.

    ``series`` must contain rows for every series. Labels fall back to the ticker if it has no name.
    """
    axis = prepare_for_reuse(
        add_display_names(assign_series_positions(series), catalog)
    )
    for side in ("a", "b"):
        axis_labels = axis.select(
            "type",
            F.col("ticker").alias(f"ticker_{side}"),
            F.col("position").alias(f"position_{side}"),
            F.coalesce("name", "ticker").alias(f"label_{side}"),
        )
        matrix = matrix.join(axis_labels, ["type", f"ticker_{side}"])
    axis_cols = [
        f"{name}_{side}"
        for name in ("ticker", "position", "label")
        for side in ("a", "b")
    ]
    return matrix.select("type", *axis_cols, "correlation")


def normalized_trend(
    averages: Panel, catalog: DataFrame, days: int = TREND_DAYS
) -> DataFrame:
    """Min-max scale the last ``days`` of ``rolling_avg`` to [0, 1] per asset class and label.

    Tickers without a name are excluded, and tickers that share a name are scaled together.
    """
    df = averages.rows.select(*PRICE_KEY, "rolling_avg")
    recent = filter_trailing_days(df, days, by=["type"], dated=averages.source)
    labelled = add_display_names(recent, catalog).withColumnRenamed("name", "label")
    with_bounds = with_group_aggregates(
        materialize(labelled.where(F.col("label").isNotNull())),
        ["type", "label"],
        low=F.min("rolling_avg"),
        high=F.max("rolling_avg"),
    )
    scaled = F.try_divide(
        F.col("rolling_avg") - F.col("low"), F.col("high") - F.col("low")
    )
    return with_bounds.select(
        *PRICE_KEY, "label", "rolling_avg", scaled.alias("normalized")
    )
