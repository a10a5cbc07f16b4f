"""Rebuild the models from revised closes and report changes to published metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.plans.load import apply_price_revisions
from closebook.plans.refresh import build_models
from closebook.schemas import ASSET_CLASSES, PRICE_KEY
from closebook.sources.table import write_snapshot
from closebook.sources.warehouse import Warehouse

TOLERANCE = 1e-6


def restate_metrics(
    warehouse: Warehouse, quotes: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Upsert the latest closes, rebuild returns and metrics, then write and return the changes.

    A change is a previously published day whose return or volatility has moved by more than
    ``tolerance``, or to or from null. Missing models are first built from the stored prices.
    Each table stays readable and is replaced atomically. A retry after an interruption produces
    the same tables, but reports changes relative to what was published when the retry started.
    """
    if not all(warehouse.metrics(name).exists() for name in ASSET_CLASSES):
        build_models(warehouse)
    # These DataFrames are pinned to the current table versions, which survive one more write.
    published_keys = warehouse.stored_returns().select(*PRICE_KEY)
    old_metrics = _read_published_metrics(warehouse, "old")

    apply_price_revisions(warehouse, quotes)
    build_models(warehouse)

    def has_changed(metric: str) -> Column:
        before = F.col(f"old_{metric}")
        after = F.col(f"new_{metric}")
        return (before.isNull() != after.isNull()) | (F.abs(after - before) > tolerance)

    key_cols = list(PRICE_KEY)
    changes = (
        published_keys.join(old_metrics, key_cols, "full")
        .join(_read_published_metrics(warehouse, "new"), key_cols, "left")
        .where(has_changed("return") | has_changed("volatility"))
        .select(
            *key_cols, "old_return", "new_return", "old_volatility", "new_volatility"
        )
    )
    return write_snapshot(changes, f"{warehouse.path}/restatements")


def _read_published_metrics(warehouse: Warehouse, prefix: str) -> DataFrame:
    """Read return and volatility as prefixed columns. Days without a metrics row have neither."""
    return warehouse.stored_metrics().select(
        *PRICE_KEY,
        F.col("daily_return").alias(f"{prefix}_return"),
        F.col("rolling_volatility_mo").alias(f"{prefix}_volatility"),
    )
