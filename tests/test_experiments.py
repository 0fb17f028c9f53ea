"""Tests for experiment analysis against manually verified results."""

import pandas as pd
import pytest
from pyspark.sql.functions import col, pandas_udf, product
from pytest import approx
from foldwise.operators.experiments.defaults import best_defaults, shared_default
from foldwise.operators.experiments.portfolios import select_with_group_minimums
from foldwise.operators.experiments.significance import signed_rank_test
from foldwise.operators.experiments.trials import match_configs
from foldwise.operators.experiments.tunability import tunability
from foldwise.runtime import create_small_df
from tests.support.frames import rows


@pytest.fixture
def two_configs(spark):
    scores = [
        ("m", "one", 1, 0.8),
        ("m", "two", 1, 0.6),
        ("m", "one", 2, 0.7),
        ("m", "two", 2, 0.9),
    ]
    return create_small_df(
        spark, scores, "model string, dataset string, config_id long, score double"
    )


def test_tunability_is_gain_over_best_shared_config(two_configs):
    report_df = tunability(
        two_configs, shared_default(two_configs, ["model"]), ["model", "dataset"]
    )
    assert rows(report_df.select("dataset", "default_config_id", "tunability")) == [
        ("one", 2, 0.1),
        ("two", 2, 0.0),
    ]


def test_best_defaults_supports_custom_aggregations(two_configs):
    @pandas_udf("double")
    def negated_sum(scores: pd.Series) -> float:
        return -scores.sum()

    defaults_df = best_defaults(
        two_configs, ["model"], {"product": product, "modesty": negated_sum}
    )
    custom_defaults_df = defaults_df.where(col("rule").isin("product", "modesty")).drop(
        "model"
    )
    assert rows(custom_defaults_df) == [
        ("modesty", 1, approx(-1.4), 2),
        ("product", 2, approx(0.63), 2),
    ]


def test_match_configs_is_null_safe(spark):
    trials_df = create_small_df(
        spark, [(1, None), (2, 3), (3, 4)], "trial_id int, depth int"
    )
    configs_df = create_small_df(spark, [(None,), (3,), (3,)], "depth int")
    assert rows(match_configs(trials_df, configs_df, ["depth"])) == [(1, None), (2, 3)]
    assert rows(match_configs(trials_df, configs_df, ["depth"], keep=False)) == [(3, 4)]


def test_signed_rank_p_value_is_exact_for_four_positive_differences(spark):
    differences_df = create_small_df(
        spark,
        [("g", value) for value in (1.0, 2.0, 0.0, 3.0, 4.0)],
        "group string, difference double",
    )
    assert rows(signed_rank_test(differences_df, ["group"])) == [
        ("g", 4, 10.0, 0.0, 0.0625, 1.0, 0.125)
    ]


@pytest.mark.parametrize(
    ("total", "expected"), [(2, [0, 10, 20]), (5, [0, 1, 2, 10, 20])]
)
def test_group_minimums_take_precedence_over_total(spark, total, expected):
    configs_df = spark.range(30).selectExpr("id", "id div 10 AS family")
    selected_df = select_with_group_minimums(
        configs_df, "family", ["id"], minimum=1, total=total
    )
    assert rows(selected_df.select("position", "id")) == list(
        enumerate(expected, start=1)
    )
