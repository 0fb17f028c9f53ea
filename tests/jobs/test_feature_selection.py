"""Test feature selection and explainability jobs against reference implementations and on predictive performance."""

import math

import numpy as np
from pytest import approx

from foldwise.plans.models import feature_selection
from tests.support import brute_force
from tests.support.frames import job
from tests.support.tables import NUMERIC, to_matrix


def find_constant_features(tables) -> list[str]:
    return [name for name in NUMERIC if tables.labelled[name].nunique() == 1]


def compute_selection_auc_loss(tables, features) -> float:
    return tables.logistic_cv_auc - brute_force.logistic_cv_auc(
        to_matrix(tables.labelled, features), tables.labels
    )


def assert_ranked_by_importance(ranking) -> None:
    ordered = ranking.assign(place=ranking.column_name.map(NUMERIC.index))
    ordered = ordered.sort_values(["importance", "place"], ascending=[False, True])
    assert (
        list(ordered.position) == list(range(1, 11))
        and (ordered.selected == (ordered.position <= 5)).all()
    )


@job(feature_selection.select_boruta)
def test_boruta_decisions_match_binomial_p_values(result, tables):
    for row in result.itertuples():
        pmf = (
            np.array([math.comb(row.rounds, hits) for hits in range(row.rounds + 1)])
            / 2**row.rounds
        )
        p_values = {
            "confirmed": pmf[row.hits :].sum(),
            "rejected": pmf[: row.hits + 1].sum(),
        }
        assert (
            min(p_values.values()) >= 1e-4
            if row.decision == "tentative"
            else p_values[row.decision] <= 0.05
        )
    assert (result.selected == (result.decision == "confirmed")).all()
    assert (
        result.set_index("column_name").hits[find_constant_features(tables)] == 0
    ).all()
    assert (
        compute_selection_auc_loss(tables, result.column_name[result.selected]) <= 0.05
    )


@job(feature_selection.select_hybrid)
def test_hybrid_selection_screens_then_eliminates_features(result, tables):
    result = result.set_index("column_name").loc[NUMERIC]
    weights = brute_force.logistic(
        tables.standardized[0], tables.labels, c=0.5, l1_ratio=1, balanced=True
    )[1:]
    assert result.l1_weight.to_numpy() == approx(np.abs(weights), abs=1e-5)
    assert result.tree_importance.sum() == approx(1)
    passes_screening = (result.l1_weight >= 0.1 * result.l1_weight.mean()) | (
        result.tree_importance >= 0.034
    )
    assert (result.screened == passes_screening).all() and result.screened[
        result.selected
    ].all()
    assert compute_selection_auc_loss(tables, result.index[result.selected]) <= 0.05


@job(feature_selection.select_backward)
def test_backward_elimination_matches_brute_force(result, tables):
    raw = to_matrix(tables.labelled)
    labels = tables.labels
    folds = tables.labelled.index.to_numpy() % 3
    imputed = [
        np.where(np.isnan(raw), np.nanmedian(raw[folds != fold], axis=0), raw)
        for fold in range(3)
    ]

    def compute_cv_auc(feature_names):
        aucs = []
        for fold, features in enumerate(imputed):
            held_out = folds == fold
            subset = features[:, [NUMERIC.index(name) for name in feature_names]]
            log_odds = brute_force.gaussian_log_odds(
                subset[~held_out], labels[~held_out], subset[held_out]
            )
            aucs.append(brute_force.auc(labels[held_out], log_odds))
        return round(np.mean(aucs), 9)

    remaining = list(NUMERIC)
    result = result.sort_values("step")
    for row in result.itertuples():
        if row.step:
            assert row.removed == max(
                remaining,
                key=lambda name: compute_cv_auc([c for c in remaining if c != name]),
            )
            remaining.remove(row.removed)
        assert (row.n_features, row.auc) == approx(
            (len(remaining), compute_cv_auc(remaining)), abs=1e-8
        )
    assert len(remaining) == 1 and list(result.step[result.is_best]) == [
        result.step[result.auc.round(9)[::-1].idxmax()]
    ]


@job(feature_selection.select_by_forest)
def test_tree_importances_select_predictive_features(result, tables):
    assert sorted(result.model.unique()) == ["boosting", "forest"]
    for _, ranking in result.groupby("model"):
        assert_ranked_by_importance(ranking)
        assert ranking.importance.sum() == approx(1)
        assert (
            ranking.set_index("column_name").importance[find_constant_features(tables)]
            == 0
        ).all()
        assert (
            compute_selection_auc_loss(tables, ranking.column_name[ranking.selected])
            <= 0.05
        )


@job(feature_selection.permutation_importance)
def test_permutation_importance_separates_predictive_from_constant_features(
    result, tables
):
    assert_ranked_by_importance(result)
    assert set(result.n_holdout) == {math.ceil(len(tables.labels) / 5)}
    x_train = tables.standardized[0]
    logistic_accuracy = np.mean(
        (brute_force.logistic_scores(x_train, tables.labels, x_train) >= 0.5)
        == tables.labels
    )
    assert (
        result.base_accuracy.min() >= logistic_accuracy - 0.03
        and result.importance.max() > 0.01
    )
    assert (
        result.set_index("column_name").importance[find_constant_features(tables)] == 0
    ).all()


@job(feature_selection.shapley_values)
def test_shapley_estimates_approximate_exact_values(result, tables):
    x_train, x_test = tables.standardized
    beta = brute_force.logistic(x_train, tables.labels)
    n_features = len(NUMERIC)
    coalitions = np.arange(2**n_features)
    membership = (coalitions[:, None] >> np.arange(n_features)) & 1
    coalition_values = brute_force.sigmoid(beta[0] + (x_test * beta[1:]) @ membership.T)
    exact = np.zeros_like(x_test)
    for feature in range(n_features):
        without = coalitions[membership[:, feature] == 0]
        weights = [
            1 / (n_features * math.comb(n_features - 1, size))
            for size in membership[without].sum(axis=1)
        ]
        exact[:, feature] = (
            coalition_values[:, without + 2**feature] - coalition_values[:, without]
        ) @ weights

    estimated = result.pivot(
        index="row_id", columns="column_name", values="contribution"
    )[NUMERIC].to_numpy()
    errors = np.abs(estimated - exact)
    assert (
        errors.mean() <= 0.001
        and np.quantile(errors, 0.99) <= 0.01
        and (estimated[x_test == 0] == 0).all()
    )
    predictions = (
        result.groupby("row_id")[["probability", "base_value"]].first().to_numpy()
    )
    assert np.allclose(predictions, coalition_values[:, [-1, 0]], atol=1e-7)
    assert np.allclose(
        estimated.sum(axis=1), predictions[:, 0] - predictions[:, 1], atol=1e-9
    )
