"""Write data quality check results and log their failure counts."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from closebook.sources.table import write_snapshot

logger = logging.getLogger(__name__)


class CheckOutcome(NamedTuple):
    rows: DataFrame
    failures: int


def write_check_outcome(
    name: str, df: DataFrame, path: str, weight: str | None = None
) -> CheckOutcome:
    """Overwrite the table at ``path`` with a check's results and log the failure count.

    The count is the number of rows, or the sum of the ``weight`` column, observed during the write.
    """
    observation = Observation()
    failure_count_expr = F.zeroifnull(F.sum(weight or F.lit(1))).alias("failures")
    snapshot = write_snapshot(df.observe(observation, failure_count_expr), path)
    failures = observation.get.get("failures", 0)
    logger.log(
        logging.WARNING if failures else logging.INFO, "%s: %d failures", name, failures
    )
    return CheckOutcome(snapshot, failures)


def write_report(report: DataFrame, path: str) -> DataFrame:
    """Write a check suite's report (one row per check) and return the written snapshot."""
    return write_check_outcome(
        f"Quality report {path}", report, path, weight="failures"
    ).rows
