"""Check reports and recommendations against hand-calculated results on data with ties and nulls."""

import math
from pytest import approx
from foldwise.operators.experiments.defaults import consensus_params
from foldwise.operators.experiments.parameters import (
    explained_variation,
    top_param_ranges,
    single_param_gains,
)
from foldwise.operators.experiments.portfolios import coverage_scores
from foldwise.operators.experiments.significance import (
    rank_complete_blocks,
    friedman_test,
)
from foldwise.runtime import create_small_df
from tests.support.frames import rows

RESULTS_SCHEMA = "dataset_id long, model string, param_index long, acc double"


def trials(spark, *records):
    """Create a trials DataFrame for one model from (dataset, method, score, params string) tuples."""
    trial_rows = [
        ("m", trial_no, trial_no, *record) for trial_no, record in enumerate(records)
    ]
    schema = "model string, trial_id long, trial_no int, dataset string, method string, score double, params string"
    return create_small_df(spark, trial_rows, schema)


def test_single_dataset_config_falls_back_to_model_level_stddev(spark):
    results = [
        (1, "m", 1, 0.6),
        (2, "m", 1, 0.8),
        (2, "m", 1, None),
        (1, "m", 2, 0.9),
        (2, "m", 2, math.nan),
    ]
    penalty = 0.8 * math.sqrt(0.02)
    scores_df = coverage_scores(
        create_small_df(spark, results, RESULTS_SCHEMA), "acc"
    ).select("param_index", "n_datasets", "score")
    assert rows(scores_df) == [
        (1, 2, approx(0.7 - penalty + 0.03 * math.log(2))),
        (2, 1, approx(0.9 - penalty)),
    ]


def test_consensus_truncates_integer_param_medians_and_counts_none_as_a_value(spark):
    trials_df = trials(
        spark,
        ("one", "random", 0.9, "{'depth': 3, 'cap': None}"),
        ("one", "random", 0.9, "{'depth': 30, 'cap': 'tied but later'}"),
        ("two", "random", 0.8, "{'depth': 6, 'cap': None}"),
        ("two", "random", 1.0, None),
    )
    assert rows(consensus_params(trials_df, ["model"])) == [
        ("m", "cap", 2, None, "None"),
        ("m", "depth", 2, 4.0, None),
    ]


def test_param_gains_only_count_single_param_changes(spark):
    trials_df = trials(
        spark,
        ("d", "default", 0.6, "{'a': 1, 'b': 1}"),
        ("d", "sweep", 0.7, "{'b': 1, 'a': 2}"),
        ("d", "sweep", 0.7, "{'a': 3, 'b': 1}"),
        ("d", "sweep", 0.5, "{'a': 1, 'b': 2}"),
        ("d", "sweep", 1.0, "{'a': 2, 'b': 2}"),
        ("d", "sweep", 0.9, None),
    )
    gains_df = single_param_gains(trials_df, ["model"]).drop("model")
    assert rows(gains_df) == [
        ("a", 2, 1, approx(0.1), approx(0.25)),
        ("b", 1, 3, 0.0, 0.0),
    ]


def test_variance_is_attributed_per_param_and_ranges_use_top_trials(spark):
    grid = [
        ("d", "grid", 0.5 + 0.3 * a + 0.1 * b, f"{{'a': {a}, 'b': '{b}'}}")
        for a in (0, 1)
        for b in (0, 1)
    ]
    trials_df = trials(spark, *grid, ("d", "grid", 0.1, None))
    assert rows(
        explained_variation(trials_df, ["model"]).select("param", "importance")
    ) == [("a", 0.9), ("b", 0.1)]
    assert rows(top_param_ranges(trials_df, ["model"], at_least=3)) == [
        ("m", "a", 3, approx(0.1), 1.0, 1.0)
    ]


def test_friedman_corrects_for_ties_and_skips_incomplete_blocks(spark):
    scores = {1: (3.0, 2.0, 1.0), 2: (3.0, 3.0, 1.0), 3: (1.0, 9.0)}
    records = [
        ("m", block, method, value)
        for block, block_scores in scores.items()
        for method, value in zip("xyz", block_scores)
    ]
    results_df = create_small_df(
        spark, records, "m string, block int, method string, value double"
    )
    ranked_df = rank_complete_blocks(results_df, ["block"], "value", 3)
    friedman_df = friedman_test(ranked_df, ["m"], "method").select(
        "mean_rank", "chi2", "p_value"
    )
    assert rows(friedman_df) == [
        (rank, approx(26 / 7), approx(math.exp(-13 / 7))) for rank in (1.25, 1.75, 3.0)
    ]
