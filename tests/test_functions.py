import hashlib
import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from closebook.functions import numeric, temporal, text
from tests.support import INF, NAN


def apply(spark, func, inputs, data_type="string"):
    df = spark.createDataFrame([(value,) for value in inputs], f"value {data_type}")
    return [result for (result,) in df.select(func("value")).collect()]


def check(spark, func, cases, data_type="string"):
    assert dict(zip(cases, apply(spark, func, cases, data_type))) == cases


def test_finite_and_trend(spark):
    numbers = [2.0, -0.0, -INF, NAN, None]
    assert apply(spark, numeric.finite, numbers, "double") == [
        2.0,
        0.0,
        None,
        None,
        None,
    ]
    trends = apply(spark, numeric.trend_label, numbers, "double")
    assert trends == ["up", "flat", "down", "flat", "flat"]


def test_buckets_include_lower_bound_and_exclude_upper_bound(spark):
    cases = {
        0.9: 0,
        1.0: 1,
        math.nextafter(3, 0): 1,
        3.0: 2,
        math.nextafter(9, 0): 4,
        9.0: 5,
    }
    check(spark, lambda value: numeric.bucket_number(value, 1, 9, 4), cases, "double")
    near_zero = {-1e-20: 1, 0.0: 2}
    check(
        spark, lambda value: numeric.bucket_number(value, -1, 1, 2), near_zero, "double"
    )
    with pytest.raises(ValueError):
        numeric.bucket_number("value", 1, 1, 4)


def test_great_circle_distance_along_equator(spark):
    def distance_from_origin(longitude):
        return numeric.great_circle_distance(
            F.lit(0.0), F.lit(0.0), F.lit(0.0), longitude, "km"
        )

    half_circumference = math.pi * 3961 * 1.60934
    distances = apply(spark, distance_from_origin, [0.0, 90.0, 180.0, INF], "double")
    assert distances == [
        0,
        pytest.approx(half_circumference / 2),
        pytest.approx(half_circumference),
        None,
    ]
    with pytest.raises(ValueError):
        numeric.great_circle_distance("a", "b", "c", "d", unit="furlong")


def test_tick_times_are_parsed_strictly(spark):
    cases = {
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        "2024-02-29": datetime(2024, 2, 29),
    }
    invalid_inputs = [
        "2025-02-29",
        "2025-6-1",
        "2025-06-01T10:00:00",
        "2025-06-01 24:00:00",
    ]
    invalid_inputs += [
        "2025-06-01 10:00:60",
        "2025-06-01\n",
        "0000-01-01",
        "now",
        "",
        None,
    ]
    check(spark, temporal.parse_tick_time, cases | dict.fromkeys(invalid_inputs))


def test_parse_quote_time_drops_utc_offset(spark):
    cases = {"2025-06-16 23:00:00-04:00": datetime(2025, 6, 16, 23), "2025-06-16": None}
    check(spark, temporal.parse_quote_time, cases)


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    timestamp = datetime(2025, 3, 9, 2, 30, 44, 999999)
    check(
        spark,
        temporal.format_timestamp,
        {timestamp: "2025-03-09 02:30:44"},
        "timestamp_ntz",
    )
    floor_cases = {timestamp: datetime(2025, 3, 9, 2, 30, 30)}
    check(
        spark,
        lambda value: temporal.floor_to_seconds(value, 15),
        floor_cases,
        "timestamp_ntz",
    )


def test_csv_fields(spark):
    cases = {
        "a,,b,": ["a", "", "b", ""],
        '"a,""b""", c ,""': ['a,"b"', " c ", ""],
        'five " inch,x': ['five " inch', "x"],
        '"' + 'long, ""' * 20_000 + '"': ['long, "' * 20_000],
    }
    check(spark, lambda line: F.transform(text.csv_fields(line), text.unquote), cases)


def test_parse_number_accepts_only_finite_decimals(spark):
    invalid_cases = dict.fromkeys(["1d", "0x10", "1e999", "inf", "NaN", "n/a", ""])
    check(
        spark,
        text.parse_number,
        {"-1.5E-3": -0.0015, "+.5": 0.5, "7.": 7.0} | invalid_cases,
    )


def test_display_formats(spark):
    cases = {
        0.125: "0.12",
        0.375: "0.38",
        -0.001: "-0.00",
        1234567.0: "1234567.00",
        None: None,
    }
    check(spark, text.format_fixed, cases, "double")
    check(
        spark,
        text.format_percent,
        {-0.0125: "-1.25%", 0.0: "0.00%", None: None},
        "double",
    )


def test_surrogate_key_distinguishes_null_from_empty_string(spark):
    def digest(value):
        return hashlib.md5(f"{value}-7".encode()).hexdigest()

    cases = {"é": digest("é"), "": digest(""), None: digest(text.NULL_KEY_TEXT)}
    check(spark, lambda value: text.surrogate_key([value, F.lit(7)]), cases)


def test_url_parts(spark):
    def extract_url_parts(url):
        return F.array(
            text.url_host(url), text.url_path(url), text.url_parameter(url, "id")
        )

    cases = {
        "https://a.example:80/x/y?id=1&z=2": ["a.example:80", "x/y", "1"],
        "a.example": ["a.example", "a.example", None],
        "a.example?uid=5#top": ["a.example", "", "5#top"],
        "android-app://app.example/x?id=": ["app.example", "/app.example/x", None],
        None: [None, None, None],
    }
    check(spark, extract_url_parts, cases)
