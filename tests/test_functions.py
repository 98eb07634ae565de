"""Tests for scalar column expressions, checked against exact arithmetic in Python."""

import math
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import at, create_df, collect_tuples
from tickloom.functions import clock, numbers, text

MAX_PRICE = Decimal("999999999999.999999")


def evaluate_expression(spark, data_type, values, expression):
    df = create_df(spark, f"x {data_type}", [(value,) for value in values])
    return [
        value for (value,) in collect_tuples(df.select(expression("x").alias("result")))
    ]


def test_timestamps_round_half_up_to_seconds(spark):
    cases = {
        "09:59:59.499999": "09:59:59",
        "09:59:59.500": "10:00:00",
        "23:59:59.700": "2024-01-03 00:00:00",
        "1969-12-31 23:59:58.400": "1969-12-31 23:59:58",
        "2024-03-10 01:59:59.500": "2024-03-10 02:00:00",
    }
    rounded = evaluate_expression(
        spark, "timestamp_ntz", map(at, cases), clock.round_to_second
    )
    assert rounded == list(map(at, cases.values()))


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    hour = clock.truncate_to_hour("x")
    result_df = create_df(
        spark, "x timestamp_ntz", [(at("2024-03-10 02:30:05.250"),)]
    ).select(
        clock.format_timestamp("x", seconds=True),
        clock.format_timestamp(hour),
        clock.parse_hour(clock.format_timestamp(hour)).alias("parsed"),
        clock.subtract_hours(hour, 3),
        clock.period_start(
            clock.period_number("x", clock.DAY_SECONDS), clock.DAY_SECONDS
        ),
    )
    assert collect_tuples(result_df) == [
        (
            "2024-03-10 02:30:05",
            "2024-03-10 02:00",
            at("2024-03-10 02:00"),
            at("2024-03-09 23:00"),
            at("2024-03-10 00:00"),
        )
    ]


def test_prices_round_half_away_from_zero(spark):
    rng = Random(0)
    values = [
        round(rng.uniform(-1, 1) * 10 ** rng.randrange(12), 7) for _ in range(5_000)
    ]
    expected = [
        Decimal(repr(v)).quantize(Decimal("0.000001"), ROUND_HALF_UP) for v in values
    ]
    assert (
        evaluate_expression(spark, "double", values, numbers.storable_price) == expected
    )


def test_volumes_round_half_away_from_zero(spark):
    values = [2.5, -2.5, 0.49999999999999994, -(2.0**63)]
    assert evaluate_expression(spark, "double", values, numbers.storable_volume) == [
        3,
        -3,
        0,
        -(2**63),
    ]


@pytest.mark.parametrize(
    ("expression", "too_large"),
    [
        (numbers.storable_price, 1e12),
        (numbers.storable_volume, 2.0**63),
        (numbers.storable_amount, numbers.AMOUNT_LIMIT),
    ],
)
def test_out_of_range_and_non_finite_values_become_null(spark, expression, too_large):
    values = [too_large, math.nan, math.inf, -math.inf, None]
    assert evaluate_expression(spark, "double", values, expression) == [None] * 5


def test_percent_difference_rounds_exactly(spark):
    def compute_expected(value, base):
        if not base or value is None:
            return None
        basis_points = (Fraction(value) - Fraction(base)) / Fraction(base) * 10_000
        rounded = math.copysign(
            math.floor(abs(basis_points) + Fraction(1, 2)), basis_points
        )
        return pytest.approx(rounded / 100, rel=1e-15)

    small_prices = map(
        Decimal,
        ["200", "200.01", "199.99", "200.009999", "-200", "-200.01", "0", "1e-6"],
    )
    prices = [*small_prices, MAX_PRICE, -MAX_PRICE, None]
    pairs = [(value, base) for value in prices for base in prices]
    df = create_df(spark, "value decimal(18,6), base decimal(18,6)", pairs)

    actual = [
        v
        for (v,) in collect_tuples(
            df.select(numbers.percent_difference("value", "base"))
        )
    ]

    assert actual == [compute_expected(*pair) for pair in pairs]


def test_exact_mean_distinguishes_values_beyond_double_precision(spark):
    tick = Decimal("0.000001")
    totals = [(MAX_PRICE * count - tick, count) for count in (3_599, 3_600)] + [
        (1, 3),
        (2, 6),
    ]
    df = create_df(spark, "total decimal(28,6), count bigint", totals)

    lower, higher, one_third, two_sixths = collect_tuples(
        df.select(numbers.exact_mean("total", "count"))
    )

    assert lower < higher
    assert one_third == two_sixths


def test_percentiles_interpolate(spark):
    arrays = [[10, 20, 30, 40], [7], []]
    p5_values = evaluate_expression(
        spark, "array<bigint>", arrays, lambda x: numbers.percentile_of_sorted(x, 5)
    )
    assert p5_values == [Decimal("11.5"), 7, None]


def test_symbols_are_trimmed_of_spaces_but_not_tabs(spark):
    assert evaluate_expression(
        spark, "string", [" aB ", "ab\t"], text.normalize_symbol
    ) == ["AB", "AB\t"]
    assert evaluate_expression(spark, "string", [None, " ", "\t"], text.is_blank) == [
        True,
        True,
        False,
    ]


def test_parse_iso_date_accepts_only_valid_dates(spark):
    date_strings = [
        "2024-02-29",
        "2023-02-29",
        "2024-2-29",
        "2024-02-29\n",
        "0000-01-01",
        "2024",
        "TTM",
    ]
    is_parsed = evaluate_expression(
        spark, "string", date_strings, lambda x: F.isnotnull(text.parse_iso_date(x))
    )
    assert is_parsed == [True] + [False] * 6
