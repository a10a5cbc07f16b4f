"""Tests for closing price validation, using synthetic data with injected errors."""

from closebook.operators.close_screen import validate_closes
from tests.support import NAN, assert_rows_equal, day, history


def get_flagged_closes(spark, **closes):
    validated = validate_closes(
        history(spark, closes).withColumnRenamed("close", "price")
    )
    return validated.where("verdict != 'ok'").select(
        "ticker", "timestamp", "verdict", "clean_price"
    )


def test_corrects_decimal_errors_but_preserves_crashes_and_unit_changes(spark):
    flagged = get_flagged_closes(
        spark,
        twice=[50, 51, 52, 530, 540, 55, 56, 57],
        newest=[-50, -51, -52, -0.53],
        new_unit=[50, 51, 52, 53, 540, 550, 560, 570],
        crash=[50, 51, 52, 15, 54, 55, 56],
        short=[5, 50],
    )
    corrections = [("twice", 3, 53.0), ("twice", 4, 54.0), ("newest", 3, -53.0)]
    assert_rows_equal(
        flagged,
        [(ticker, day(n), "decimal_slip", price) for ticker, n, price in corrections],
    )


def test_flags_repeated_closes_as_stale_from_second_occurrence_across_gaps(spark):
    flagged = get_flagged_closes(
        spark, frozen=[6, 7, 7, NAN, 7, 0, 7, 7, 8], pause=[6, 7, 7, 7, 7, 8]
    )
    verdicts = {2: "stale", 3: "missing", 4: "stale", 5: "zero", 6: "stale", 7: "stale"}
    assert_rows_equal(
        flagged, [("frozen", day(n), verdict, None) for n, verdict in verdicts.items()]
    )
