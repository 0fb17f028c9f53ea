"""Test the logic of validation, tuning and model selection jobs, and compare their AUC with logistic regression."""

import json
import math

import numpy as np
import pandas as pd
from pytest import approx
from foldwise.plans.models import validation
from tests.support import brute_force
from tests.support.frames import job, read_csv_folder, read_json

UNRUNNABLE_MODELS = {"tree_draft", "zanith_net"}


def runnable(tables) -> set[str]:
    return set(tables.read("portfolio").name) - UNRUNNABLE_MODELS


def assert_auc_meets_baseline(aucs: pd.Series, tables, tolerance: float) -> None:
    """Assert that AUC is at most `tolerance` below plain logistic regression on datasets large enough to compare."""
    row_counts = pd.Series(
        {name: len(labels) for name, (_, labels) in tables.labelled_tasks().items()}
    )
    assert set(aucs.index) == set(row_counts.index)
    assert ((tables.task_logistic_aucs - aucs)[row_counts >= 1_500] <= tolerance).all()


@job(validation.evaluate_defaults)
def test_default_models_are_scored_when_cross_validation_is_possible(
    result, tables, written
):
    assert dict(result.groupby("dataset").n_rows.first()) == {
        name: len(labels) for name, (_, labels) in tables.labelled_tasks(0).items()
    }
    assert set(result.dropna().dataset) == set(tables.labelled_tasks(3))
    for _, group in result.dropna().groupby("model"):
        assert_auc_meets_baseline(group.set_index("dataset").mean_auc, tables, 0.05)
    assert len(list((written / "results").glob("dataset=*/model=*"))) == len(
        read_csv_folder(written / "summary")
    )


@job(validation.oof_predict)
def test_oof_predictions_cover_all_rows_and_runnable_models(result, tables, written):
    assert set(result.name) == runnable(tables) and len(result) == len(
        runnable(tables)
    ) * len(tables.labels)
    assignments = result[["row_id", "label", "fold"]].drop_duplicates()
    fold_sizes = pd.crosstab(assignments.label, assignments.fold).to_numpy()
    assert assignments.row_id.is_unique and (np.ptp(fold_sizes, axis=1) <= 1).all()
    best_auc = max(
        brute_force.auc(group.label, group.score) for _, group in result.groupby("name")
    )
    assert best_auc >= tables.logistic_cv_auc - 0.02
    reported_aucs = (
        pd.read_parquet(written / "fold_scores").set_index(["name", "fold"]).auc
    )
    assert dict(reported_aucs) == approx(
        {
            key: brute_force.auc(group.label, group.score)
            for key, group in result.groupby(["name", "fold"])
        }
    )
    assert (
        set(pd.read_parquet(written / "entries").dropna(subset="error").name)
        == UNRUNNABLE_MODELS
    )


@job(validation.portfolio_screening)
def test_portfolio_screening_ranks_best_model_of_each_type_first(
    result, tables, written
):
    assert_auc_meets_baseline(result.groupby("dataset").auc.max(), tables, 0.02)
    entries = (
        result.groupby("name")
        .first()
        .join(tables.read("portfolio").set_index("name").family)
    )
    assert np.allclose(
        entries.final_score,
        entries.global_avg - 0.15 * result.groupby("name").auc.std(),
        equal_nan=True,
    )
    assert set(entries.index[entries.position.isna()]) == UNRUNNABLE_MODELS
    ranked = (
        entries.dropna()
        .round(9)
        .sort_values(["final_score", "name"], ascending=[False, True])
    )
    model_types = ranked.family.map(
        {
            "logistic": 0,
            "discriminant": 0,
            "naive_bayes": 1,
            "tree": 2,
            "forest": 2,
            "boosting": 3,
        }
    )
    expected = list(
        dict.fromkeys(
            [*model_types.drop_duplicates().sort_values().index, *ranked.index]
        )
    )
    assert list(ranked.position.sort_values().index) == expected
    assert [
        entry["name"] for entry in read_json(written / "portfolio.json")
    ] == expected


@job(validation.learning_curve)
def test_learning_curve_has_exact_sample_sizes(result, tables):
    tasks = tables.labelled_tasks(0)
    full_data_aucs = result[result.fraction == 100].set_index("dataset").auc
    assert len(result) == 5 * len(tasks)
    for row in result.itertuples():
        class_counts = (
            np.bincount(tasks[row.dataset][1].astype(int), minlength=2)
            * row.fraction
            // 100
        )
        assert row.n_rows == class_counts.sum() and math.isnan(row.auc) == (
            class_counts.min() < 5
        )
        assert row.ratio == approx(row.auc / full_data_aucs[row.dataset], nan_ok=True)
    assert_auc_meets_baseline(full_data_aucs.dropna(), tables, 0.02)
