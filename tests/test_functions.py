"""Boundary-value tests for column expressions."""

from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

from duecourse.functions import labels
from duecourse.functions.dates import (
    day_of_week,
    month_number,
    parse_timestamp,
    period_start,
    timestamp_literal,
)
from duecourse.functions.numbers import percent, probability_bin, rounded_percent
from duecourse.functions.partitions import id_partition, month_partition
from duecourse.sources.tables import inline_table


def assert_expression_results(spark, sql_type, expression, expected):
    """Assert that ``expression`` maps each key of ``expected``, supplied as column ``x``, to its value."""
    df = inline_table(spark, [(value,) for value in expected], f"x {sql_type}")
    assert dict(df.select("x", expression).collect()) == expected


def test_parse_timestamp_accepts_optional_zero_padding(spark):
    expected = {
        "1/3/2018 2:56": datetime(2018, 1, 3, 2, 56),
        "01/03/2018 02:56": datetime(2018, 1, 3, 2, 56),
        "3/9/2025 2:30": datetime(2025, 3, 9, 2, 30),
    }
    assert_expression_results(spark, "string", parse_timestamp("x"), expected)


def test_parse_timestamp_returns_null_for_malformed_input(spark):
    malformed = [
        "",
        "soon",
        "9/14/25 7:05",
        "11/7/2025",
        "2025-01-01 10:00",
        "1/1/2025 1:5",
        "1/1/2025 1:05:00",
        None,
    ]
    padded = [
        " 1/1/2025 1:05",
        "1/1/2025 1:05 ",
        "1/1/2025 1:05\n",
        "1/1/2025  1:05",
        "001/1/2025 1:05",
    ]
    assert_expression_results(
        spark, "string", parse_timestamp("x"), dict.fromkeys(malformed + padded)
    )


def test_parse_timestamp_accepts_only_valid_dates_and_times(spark):
    def make_datetime_or_none(*fields):
        try:
            return datetime(*fields)
        except ValueError:
            return None

    grid = product(
        [0, 1900, 2024],
        [0, 2, 4, 12, 13],
        [0, 1, 29, 30, 31, 32],
        [0, 23, 24],
        [0, 59, 60],
    )
    expected = {
        "{1}/{2}/{0:04} {3}:{4:02}".format(*fields): make_datetime_or_none(*fields)
        for fields in grid
    }
    assert_expression_results(spark, "string", parse_timestamp("x"), expected)


def test_calendar_fields(spark):
    sunday = datetime(2025, 3, 9, 2, 30)
    saturday = datetime(2025, 3, 1, 23, 59)
    assert_expression_results(
        spark, "timestamp_ntz", day_of_week("x"), {sunday: 0, saturday: 6, None: None}
    )
    assert_expression_results(
        spark, "timestamp_ntz", month_number("x"), {sunday: 2025 * 12 + 2, None: None}
    )
    assert_expression_results(
        spark, "timestamp_ntz", period_start("x", "week"), {sunday: date(2025, 3, 3)}
    )
    assert_expression_results(
        spark, "timestamp_ntz", timestamp_literal(sunday), {saturday: sunday}
    )


def test_delivery_performance(spark):
    expected = {-3: "Early", 0: "On Time", 1: "Late", None: None}
    assert_expression_results(spark, "int", labels.delivery_performance("x"), expected)


def test_null_benefit_is_labelled_profit(spark):
    expected = {-0.01: "Loss", -0.0: "Break Even", 0.01: "Profit", None: "Profit"}
    assert_expression_results(
        spark, "double", labels.order_profitability("x"), expected
    )


def test_value_tier_rounds_to_nearest_cent(spark):
    expected = {
        None: "Low Value",
        499.99: "Low Value",
        500 - 1e-9: "Mid Value",
        999.99: "Mid Value",
        1e3: "High Value",
    }
    assert_expression_results(
        spark, "double", labels.customer_value_tier("x"), expected
    )


def test_price_tier(spark):
    expected = {
        None: "Budget",
        99.99: "Budget",
        100.0: "Mid Range",
        499.99: "Mid Range",
        500.0: "Premium",
    }
    assert_expression_results(spark, "double", labels.product_price_tier("x"), expected)


def test_time_of_day(spark):
    valid_hours = {
        0: "Late Night",
        5: "Late Night",
        6: "Morning",
        11: "Morning",
        12: "Afternoon",
        18: "Evening",
    }
    assert_expression_results(
        spark,
        "int",
        labels.time_of_day("x"),
        valid_hours | {23: "Evening", -1: None, 24: None, None: None},
    )


def test_rounded_percent_rounds_half_away_from_zero(spark):
    pairs = list(product(range(-60, 300), [1, 3, 32, 160, 800, 20_000]))
    df = inline_table(spark, pairs, "part bigint, whole bigint")
    for part, whole, rounded in df.select(
        "*", rounded_percent("part", "whole")
    ).collect():
        assert rounded == float(
            (Decimal(100 * part) / whole).quantize(Decimal("0.01"), ROUND_HALF_UP)
        )


def test_percent_is_null_for_zero_denominator_or_null_input(spark):
    df = inline_table(
        spark, [(1, 0), (1, None), (None, 1)], "part bigint, whole bigint"
    )
    assert set(
        df.select(percent("part", "whole"), rounded_percent("part", "whole")).collect()
    ) == {(None, None)}


def test_probability_bins_include_lower_edge(spark):
    edges = {step / 50: step + 1 for step in range(50)}
    assert_expression_results(
        spark,
        "double",
        probability_bin("x", 50),
        edges | {1.0: 50, 0.579999: 29, 0.5799999: 30},
    )


def test_partition_names(spark):
    assert_expression_results(
        spark,
        "timestamp_ntz",
        month_partition("x"),
        {datetime(2025, 3, 1): "2025-03", None: "undated"},
    )
    assert_expression_results(
        spark,
        "bigint",
        id_partition("x"),
        {0: "0", 2**24: "1", -1: "255", 2**63 - 1: "255"},
    )
