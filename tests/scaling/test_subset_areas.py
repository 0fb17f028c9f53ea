"""Backward elimination computes exact subset AUCs without exploding to one row per example and subset."""

import numpy as np
from pytest import approx

from foldwise.operators.evaluation import ranking
from foldwise.operators.features import elimination
from foldwise.operators.learning import examples
from foldwise.operators.learning.configs import Config
from foldwise.operators.learning.examples import Examples, FeatureLayout
from foldwise.operators.learning.folds import FoldedExamples
from foldwise.operators.learning.validation import (
    CachingCrossValidator,
    build_fit_specs,
    mean_scores,
)
from foldwise.operators.tables.sampling import fold_from_key

NAIVE_BAYES_CONFIG = Config("bayes", "naive_bayes")


def test_step_auc_matches_model_fitted_on_feature_subset(table, monkeypatch):
    monkeypatch.setattr(ranking, "SCORES_PER_BLOCK", 20)
    monkeypatch.setattr(examples, "_CELLS_IN_ONE_PARTITION", 200)
    data = FoldedExamples(
        Examples.of_table(table, FeatureLayout(["full", "gappy"])),
        fold_from_key("row_id", 2),
    )
    input_row_counts = []

    def spy_map_in_arrow(df, *args, map_in_arrow=type(table).mapInArrow):
        input_row_counts.append(df.count())
        return map_in_arrow(df, *args)

    with monkeypatch.context() as patch:
        patch.setattr(type(table), "mapInArrow", spy_map_in_arrow)
        steps = elimination.eliminate_backward(data, 2)
    assert len(steps) == 2 and max(input_row_counts) == 600
    for step in steps:
        subset_scores = CachingCrossValidator(data.keeping(step.kept)).fold_scores(
            build_fit_specs(data.validation_splits(), [NAIVE_BAYES_CONFIG])
        )
        assert step.auc == approx(
            mean_scores(subset_scores)[NAIVE_BAYES_CONFIG], abs=1e-12
        )


def test_hybrid_selection_excludes_features_that_fail_screening(table, monkeypatch):
    columns = ["telling", "full", "hinting"]
    importances = np.array([0.0, 1.0, 1.0])
    monkeypatch.setattr(
        elimination,
        "screen_features",
        lambda *_: elimination.FeatureScreening(columns, importances, importances),
    )
    df = table.selectExpr(
        "*",
        "label + row_id % 7 / 100 AS telling",
        "label + row_id % 11 / 20 AS hinting",
    )
    assert elimination.fit_hybrid_selection(df, columns).selected == ["hinting"]
