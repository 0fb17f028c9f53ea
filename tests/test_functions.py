"""Tests for column expressions against manually verified values. All input strings are synthetic."""

import csv
import io
import math
import random

import pytest
from pyspark.sql.functions import col, lit
from pytest import approx

from foldwise.functions import metrics, missing, numeric, tails, text
from foldwise.runtime import create_small_df


@pytest.fixture
def apply(spark):
    """Return a helper that applies a function to values in a column whose name requires quoting."""

    def apply_to_values(function, values, data_type="string"):
        df = create_small_df(
            spark, [(value,) for value in values], f"`a.b` {data_type}"
        )
        return [value for (value,) in df.select(function("a.b")).collect()]

    return apply_to_values


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            text.parse_money,
            {
                "$1,250.50": 1250.5,
                " € 998 ": 998.0,
                "-£1e2": -100.0,
                "1 250": None,
                "1d": None,
            },
        ),
        (
            text.parse_rate,
            {"4,75 %": 4.75, "10.00%": 10.0, "nan": None, "1,2,3": None, "1e999": None},
        ),
        (
            text.parse_decimal,
            {
                "5.": 5.0,
                ".5": 0.5,
                " 5": None,
                "5\n": None,
                "Infinity": None,
                "0x1p3": None,
            },
        ),
        (text.parse_integer, {"+7": 7, "9223372036854775808": None, "7.0": None}),
        (
            text.parse_duration,
            {"1 days 01:02:03.5": 90_123.5, "0 days 00:00:07": 7.0, "00:00:07": None},
        ),
        (
            text.name_title,
            {
                "A, Mr. B. C": "Mr",
                "A, Dr, Jr.": "Dr",
                "A, Sir": "Sir",
                "A, ": "",
                "A,Mr.": None,
            },
        ),
        (missing.present_text, {"NA": None, "nA": "nA", " NA": " NA", "": ""}),
    ],
)
def test_string_parsers(apply, function, cases):
    assert apply(function, [*cases, None]) == [*cases.values(), None]


def test_split_code_extracts_prefix_and_number(apply):
    cases = {
        " A/5. 21171 ": ("A5", 21171),
        "007": ("Unknown", 7),
        ". ,12": ("Unknown", 12),
        "/12": ("", 12),
        "walk in": ("walk in", None),
        "PC 99999999999999999999": ("PC", None),
        "": ("", None),
        None: (None, None),
    }
    assert list(map(tuple, apply(text.split_code, cases))) == list(cases.values())


def test_non_finite_values_become_null_and_clip_preserves_null(apply):
    values = [1.5, -9.0, math.nan, math.inf, -math.inf, None]
    assert apply(missing.finite, values, "double") == [
        1.5,
        -9.0,
        None,
        None,
        None,
        None,
    ]
    assert apply(
        lambda column: numeric.clip(column, -1, 1), [1.5, -9.0, 0.5, None], "double"
    ) == [1, -1, 0.5, None]


@pytest.mark.parametrize(
    ("power", "expected"), [(0.0, [math.log(4), -7.5]), (2.0, [7.5, -math.log(4)])]
)
def test_yeo_johnson_uses_log_limits_at_powers_zero_and_two(apply, power, expected):
    assert apply(
        lambda column: numeric.yeo_johnson(column, lit(power)), [3.0, -3.0], "double"
    ) == approx(expected)


def test_metrics_match_expected_values(spark):
    rows = [(0, 0.1, 1.0), (0, 0.4, 1.0), (1, 0.35, 3.0), (1, 0.8, 1.0)]
    metrics_df = create_small_df(
        spark, rows, "label int, score double, weight double"
    ).agg(
        metrics.squared_error(),
        metrics.balanced_accuracy(),
        metrics.balanced_accuracy(weight="weight"),
        metrics.f1(),
        metrics.weighted_f1(),
        metrics.log_loss(),
    )
    expected = (
        0.158125,
        0.75,
        0.625,
        2 / 3,
        (2 / 3 + 0.8) / 2,
        -math.log(0.9 * 0.6 * 0.35 * 0.8) / 4,
    )
    assert tuple(metrics_df.first()) == approx(expected)


def test_skewness_and_correlation_return_null_for_constant_column(spark):
    df = create_small_df(
        spark,
        [(value, 0.1) for value in (1.0, 2.0, 3.0, 10.0, None)],
        "x double, flat double",
    )
    stats_df = df.repartition(3).agg(
        numeric.sample_skewness("x"),
        numeric.sample_skewness("flat"),
        numeric.population_stddev("flat"),
        numeric.correlation(col("x"), col("flat")),
    )
    assert tuple(stats_df.first()) == (approx(1.763633), None, 0.0, None)


def test_tail_probabilities_match_reference_values(spark):
    critical_values_df = create_small_df(
        spark,
        [(1, 3.841459), (2, 5.991465), (5, 11.070498), (8, 15.507313)],
        "dof int, x double",
    )
    actual = critical_values_df.select(
        tails.chi_square_tail(col("x"), col("dof"))
    ).collect()
    assert [tail for (tail,) in actual] == approx([0.05] * 4, rel=1e-5)
    z_scores = [-9.0, -2.5, -0.3, 0.0, 1.959964, 2.4999, 2.5, 6.0, 40.0]
    actual = create_small_df(
        spark, [(z,) for z in [*z_scores, None]], "z double"
    ).select(tails.normal_tail(col("z")))
    expected = [approx(math.erfc(z / math.sqrt(2)) / 2, rel=1e-11) for z in z_scores]
    assert [tail for (tail,) in actual.collect()] == [*expected, None]
    exact_tails = dict(tails.signed_rank_tails(50))
    assert exact_tails[4][10] == 1 / 16 and exact_tails[50][0] == approx(1)
    assert tails.binomial_tail(9, 10) == 11 / 1024
