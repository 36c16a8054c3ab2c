"""Test row-level expressions and tail probabilities."""

import datetime
import math
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from parcelworks.functions import scalars, tails
from parcelworks.functions.sqltext import double_array, literal
from tests.made_up import EDGE_CASE_STRINGS
from tests.support import table, values


def evaluate(spark, inputs, expression):
    df = table(spark, id=range(len(inputs)), x=inputs)
    return values(df.withColumn("result", expression), "result")


def test_sql_literals_round_trip(spark):
    originals = [
        *EDGE_CASE_STRINGS,
        "it's ${user.name}",
        -3,
        2**40,
        0.1,
        -1e-300,
        math.inf,
        True,
        None,
    ]
    assert (
        list(spark.range(1).selectExpr(*map(literal, originals)).first()) == originals
    )


def test_double_array_preserves_precision(spark):
    numbers = [0.1 + 0.2, -5e-324, 1e308, -math.inf]
    assert spark.range(1).selectExpr(double_array(numbers)).first()[0] == numbers


@pytest.mark.parametrize("number", [int, float, Decimal])
def test_recode_returns_null_for_unmapped_values(spark, number):
    codes = [*map(number, (1, 2, 3)), None]
    assert evaluate(spark, codes, scalars.recode("x", {1: "a", 2: None})) == [
        "a",
        None,
        None,
        None,
    ]


def test_exceeds_threshold_is_false_for_missing_values(spark):
    flags = evaluate(
        spark, [29.0, 30.0, None, math.nan], scalars.exceeds_threshold(col("x"), 29)
    )
    assert flags == [False, True, False, False]


@pytest.mark.parametrize(
    "dates",
    [
        ["2016-12-31", "2017-01-01", "2017-99", " 2017-01-01", None],
        [
            datetime.date(*parts)
            for parts in [(2016, 12, 31), (2017, 1, 1), (2017, 12, 31), (2018, 1, 1)]
        ],
        [
            datetime.datetime(*parts)
            for parts in [(2016, 12, 31, 23), (2017, 1, 1), (2017, 12, 31, 23)]
        ],
    ],
)
def test_is_in_year_accepts_strings_dates_and_timestamps(spark, dates):
    df = table(spark, id=range(len(dates)), day=dates)
    assert values(df.filter(scalars.is_in_year(df, "day", 2017)), "id") == [1, 2]


def test_date_parts(spark):
    dates = ["2017-03-09", "2017-3-9", "2017-1", "2017", None]
    assert evaluate(spark, dates, scalars.month_and_day("x")) == [
        "03-09",
        "3-9",
        "1",
        "",
        None,
    ]
    assert evaluate(spark, dates, scalars.month_number("x")) == [
        3,
        None,
        None,
        None,
        None,
    ]


def test_is_valid_date(spark):
    valid = ["2016-02-29", "0001-01-01", "9999-12-31", "1582-10-10"]
    invalid = [
        "2017-02-29",
        "0000-01-01",
        "2017-1-01",
        " 2017-01-01",
        "2017-01-01\n",
        "",
        None,
    ]
    expected = [True] * len(valid) + [False] * len(invalid)
    assert evaluate(spark, valid + invalid, scalars.is_valid_date("x")) == expected


def test_pad_right_does_not_truncate(spark):
    assert evaluate(spark, ["1.5", "123456.5", None], scalars.pad_right("x", 6)) == [
        "1.5000",
        "123456.5",
        None,
    ]


def test_to_decimal_string_returns_shortest_round_trip_representation(spark):
    rng = np.random.default_rng(0)
    codes = [
        round(code, places)
        for code in rng.uniform(6e7, 7e7, 200).tolist()
        for places in range(10)
    ]
    mixed_magnitudes = (
        rng.normal(size=500) * 10.0 ** rng.integers(-20, 15, 500)
    ).tolist()
    numbers = [
        0.0,
        7.0,
        60371066.461001,
        1e8,
        2e23,
        1e-7,
        1e300,
        1e-300,
        *codes,
        *mixed_magnitudes,
    ]
    expected = [np.format_float_positional(number, trim="0") for number in numbers]
    assert evaluate(spark, numbers, scalars.to_decimal_string("x")) == expected


def test_to_decimal_string_returns_null_for_non_finite_values(spark):
    assert (
        evaluate(spark, [None, math.nan, -math.inf], scalars.to_decimal_string("x"))
        == [None] * 3
    )


@pytest.mark.parametrize(
    ("sql", "closed_form"),
    [
        (
            tails.student_t_two_sided_p_value("x", "1"),
            lambda t: 2 / math.pi * math.atan2(1, t),
        ),
        (
            tails.student_t_two_sided_p_value("-x", "2"),
            lambda t: 1 - t / math.sqrt(2 + t * t),
        ),
        (
            tails.student_t_two_sided_p_value("x", "1e13"),
            lambda t: math.erfc(t / math.sqrt(2)) * (1 + t**4 / 4e13),
        ),
        (tails.chi_squared_upper_tail("x", "2"), lambda x: math.exp(-x / 2)),
        (tails.chi_squared_upper_tail("x", "1"), lambda x: math.erfc(math.sqrt(x / 2))),
        (
            tails.normal_upper_tail("x - 1"),
            lambda x: math.erfc((x - 1) / math.sqrt(2)) / 2,
        ),
    ],
    ids=["t1", "t2", "t-huge", "chi2", "chi1", "normal"],
)
def test_tail_probabilities_match_closed_forms(spark, sql, closed_form):
    statistics = [0.0, 1e-6, 0.5, 1.0, 3.0, 30.0]
    *actual, null_result = evaluate(spark, [*statistics, None], expr(sql))
    assert actual == pytest.approx([*map(closed_form, statistics)], rel=1e-9, abs=0)
    assert null_result is None


@pytest.mark.parametrize("degrees", ["5", "1e12"])
def test_infinite_statistic_has_zero_p_value(spark, degrees):
    assert evaluate(
        spark,
        [math.inf, -math.inf],
        expr(tails.student_t_two_sided_p_value("x", degrees)),
    ) == [0, 0]


@pytest.mark.parametrize("t", [0.3, 2.0, 12.0])
def test_student_t_p_value_is_accurate_around_large_dof_threshold(spark, t):
    nodes, weights = np.polynomial.legendre.leggauss(200)

    def integrate_tail(start, degrees):
        return weights @ np.exp(
            -(degrees + 1) / 2 * np.log1p((start + 10 * (nodes + 1)) ** 2 / degrees)
        )

    degrees = [
        1_000,
        tails.LARGE_DEGREES_OF_FREEDOM - 1,
        tails.LARGE_DEGREES_OF_FREEDOM,
        10**10 - 1,
        10**10,
        10**15,
    ]
    expected = [integrate_tail(t, dof) / integrate_tail(0, dof) for dof in degrees]
    actual = evaluate(
        spark, degrees, expr(tails.student_t_two_sided_p_value(f"{t}D", "x"))
    )
    assert actual == pytest.approx(expected, rel=1e-9, abs=0)
