from datetime import datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from math import floor

from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlens.functions import numbers, text, times
from tests.fleet import create_df


def evaluate(spark, schema, cases, expression):
    df = create_df(
        spark, schema, [case if isinstance(case, tuple) else (case,) for case in cases]
    )
    return [row[0] for row in df.select(expression(*map(F.col, df.columns))).collect()]


def assert_maps(spark, schema, expression, cases):
    assert dict(zip(cases, evaluate(spark, schema, cases, expression))) == cases


@given(
    st.lists(
        st.tuples(st.integers(-(10**15), 10**15), st.integers(-(10**12), 10**12)),
        min_size=30,
        max_size=200,
    )
)
@example([(1, 200), (-1, 200), (4_999_999_999, 10**12), (2**63 - 1, 2**40), (5, 0)])
def test_ratios_round_half_away_from_zero_exactly(spark, pairs):
    def compute_expected_ratio(dividend, divisor):
        ratio = Fraction(dividend * 100, divisor)
        return (
            Decimal(floor(abs(ratio) + Fraction(1, 2)) * (1 if ratio > 0 else -1)) / 100
        )

    expected = [compute_expected_ratio(*pair) if pair[1] else None for pair in pairs]
    assert evaluate(spark, "a long, b long", pairs, numbers.rounded_ratio) == expected


def test_size_label_uses_gigabytes_as_largest_unit(spark):
    assert_maps(
        spark,
        "mb decimal(18,3)",
        numbers.size_label,
        {
            None: "—",
            Decimal(0): "0.00 MB",
            Decimal("1023.99"): "1023.99 MB",
            Decimal("1023.995"): "1.00 GB",
            Decimal("1029.12"): "1.01 GB",
            Decimal(2097152): "2048.00 GB",
        },
    )


def test_packed_time_returns_null_for_invalid_date_or_time(spark):
    assert_maps(
        spark,
        "day int, time int",
        times.packed_time,
        {
            (20240105, 5): datetime(2024, 1, 5, 0, 0, 5),
            (20240229, 235959): datetime(2024, 2, 29, 23, 59, 59),
            (20250229, 0): None,
            (20240105, 60): None,
            (20240105, 6000): None,
            (20240105, 240000): None,
            (20240105, -1): None,
            (240105, 0): None,
            (0, 0): None,
        },
    )


def test_durations_allow_any_number_of_hours(spark):
    assert_maps(
        spark,
        "packed int",
        times.packed_seconds,
        {
            130: 90,
            1_000_000: 360_000,
            160: None,
            6000: None,
            -5: None,
        },
    )
    assert_maps(
        spark,
        "text string",
        times.clock_seconds,
        {
            "0:00:01": 1,
            "25:00:00": 90_000,
            "00:60:00": None,
            " 1:00:00": None,
            "1:00:00\n": None,
            "": None,
            None: None,
        },
    )
    assert_maps(
        spark,
        "ms long",
        times.duration_label,
        {
            0: "00:00:00:00:000",
            120 * 86_400_000 + 3_661_007: "120:01:01:01:007",
            None: None,
        },
    )


def test_timestamps_in_dst_gap_are_not_shifted(spark, configure):
    configure("spark.sql.session.timeZone", "America/New_York")
    dst_gap_time = datetime(2025, 3, 9, 2, 30, 9, 120999)
    for expression, expected in [
        (times.hour_start, datetime(2025, 3, 9, 2)),
        (times.iso_millis, "2025-03-09T02:30:09.120"),
        (times.twelve_hour_label, "Mar  9 2025  2:30AM"),
        (
            lambda ts: times.parse_time(
                ts.cast("string"), "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
            ),
            dst_gap_time,
        ),
        (
            lambda ts: times.try_add_interval(ts, F.lit(2**62), timedelta(seconds=1)),
            None,
        ),
    ]:
        assert evaluate(
            spark, "at timestamp_ntz", [dst_gap_time, None], expression
        ) == [expected, None]


def test_xml_element_distinguishes_null_from_empty_string(spark):
    assert_maps(
        spark,
        "text string",
        lambda value: text.xml_element("T", value),
        {
            None: "",
            "": "<T></T>",
            "a<&>\"'\r\n": "<T>a&lt;&amp;&gt;\"'&#x0D;\n</T>",
        },
    )
