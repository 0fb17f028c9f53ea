"""Test models against NumPy references where the solution is unique, else against logistic regression on holdout data."""

import numpy as np
import pandas as pd
from pytest import approx

from foldwise.functions.missing import NULL_STRINGS
from foldwise.plans.models import learners
from foldwise.plans.streams.backfills import stream_score_loans
from tests.support import brute_force
from tests.support.frames import job, read_csv_folder
from tests.support.tables import NUMERIC, to_matrix


def group_by_model(result: pd.DataFrame, model_column: str) -> dict[str, pd.DataFrame]:
    return dict(list(result.sort_values("row_id").groupby(model_column)))


def assert_predicts_from(
    result: pd.DataFrame, column: str = "probability", threshold: float = 0.5
) -> None:
    assert (
        result.prediction == np.where(result[column] >= threshold, "yes", "no")
    ).all()


@job(learners.fit_adaboost)
def test_adaboost_meets_baseline_auc(result, tables):
    assert tables.auc_shortfall(result, "vote_share") <= 0.03 and set(
        result.n_rounds
    ) == {100}
    assert_predicts_from(result, "vote_share")


@job(learners.stack_multilayer)
def test_multilayer_stacking_meets_baseline_auc(result, tables):
    for column in ("layer1_mean", "layer2_mean", "probability"):
        assert tables.auc_shortfall(result, column) <= 0.03


@job(learners.fit_svm)
def test_svm_meets_baseline_auc(result, tables):
    kernels = group_by_model(result, "kernel")
    assert (
        max(tables.auc_shortfall(kernels[name]) for name in ("linear", "rbf")) <= 0.05
    )
    assert result.probability.to_numpy() == approx(
        brute_force.sigmoid(result.margin.to_numpy())
    )


@job(learners.fit_tree_ensembles)
def test_tree_models_meet_baseline_auc(result, tables):
    models = group_by_model(result, "model")
    for name, tolerance in {
        "tree": 0.08,
        "forest": 0.03,
        "extra_trees": 0.03,
        "bagging": 0.03,
    }.items():
        assert tables.auc_shortfall(models[name]) <= tolerance, name
    assert_predicts_from(result)


@job(learners.fit_bagging)
def test_bagged_regression_auc_is_close_to_single_model(result, tables):
    assert abs(tables.auc_shortfall(result)) <= 0.01


@job(learners.fit_boosting)
def test_boosting_meets_baseline_auc(result, tables):
    ((n_rounds, max_rounds),) = set(zip(result.n_rounds, result.max_rounds))
    assert tables.auc_shortfall(result) <= 0.03 and 1 <= n_rounds <= max_rounds


@job(learners.fit_mlp)
def test_mlp_meets_baseline_auc(result, tables):
    assert tables.auc_shortfall(result) <= 0.05


@job(learners.fit_logistic)
def test_logistic_regression_converges_to_reference_solution(result, tables):
    (train, test), models = tables.standardized, group_by_model(result, "penalty")
    for penalty, l1_ratio in {"l2": 0, "elasticnet": 0.5, "l1": 1}.items():
        expected = brute_force.logistic_scores(
            train, tables.labels, test, c=0.1, l1_ratio=l1_ratio, balanced=True
        )
        assert models[penalty].probability.to_numpy() == approx(expected, abs=1e-7)
    assert_predicts_from(result)


@job(stream_score_loans)
def test_streaming_scores_match_batch_scores(result, tables):
    scored = result.set_index("row_id").sort_index()
    assert scored.probability.to_numpy() == approx(
        tables.logistic_scores.to_numpy(), abs=1e-7
    )
    assert (scored.received_on == tables.new.received_at.dt.date).all()


@job(learners.score_saved_model)
def test_reloaded_model_scores_table_with_different_schema(result, tables, written):
    columns = [*NUMERIC, "has_phone"]
    numeric_features = brute_force.standardize(
        to_matrix(tables.labelled, columns),
        to_matrix(tables.new.assign(has_phone=None), columns),
    )
    housing = [
        df.housing.mask(df.housing.isin(NULL_STRINGS))
        for df in (tables.labelled, tables.new)
    ]
    categories = np.array(sorted(housing[0].dropna().unique())[1:])
    one_hot = [
        series.fillna(housing[0].mode()[0]).to_numpy()[:, None] == categories
        for series in housing
    ]
    train, test = map(np.hstack, zip(numeric_features, one_hot))
    expected = brute_force.logistic_scores(train, tables.labels, test)
    assert result.sort_values("row_id").probability.to_numpy() == approx(
        expected, abs=1e-7
    )
    assert len(read_csv_folder(written / "predictions")) == len(tables.new)


@job(learners.fit_discriminant)
def test_discriminant_analysis_matches_reference(result, tables):
    (train, test), models = tables.standardized, group_by_model(result, "kind")
    class_samples = [train[tables.labels == label] for label in (0, 1)]
    pooled_cov = sum(
        np.cov(samples.T) * (len(samples) - 1) for samples in class_samples
    ) / (len(train) - 2)

    def joint_log_likelihood(samples, covariance):
        covariance = covariance + 1e-6 * np.eye(len(NUMERIC))
        centered = test - samples.mean(axis=0)
        mahalanobis_sq = (centered * np.linalg.solve(covariance, centered.T).T).sum(
            axis=1
        )
        return (
            np.log(len(samples))
            - (np.linalg.slogdet(covariance)[1] + mahalanobis_sq) / 2
        )

    for kind, covariances in {
        "linear": [pooled_cov] * 2,
        "quadratic": [np.cov(x.T) for x in class_samples],
    }.items():
        negative, positive = map(joint_log_likelihood, class_samples, covariances)
        assert models[kind].log_odds.to_numpy() == approx(
            positive - negative, rel=1e-7, abs=1e-8
        )
    assert_predicts_from(result, "log_odds", 0)


@job(learners.fit_ridge)
def test_ridge_and_baseline_errors_per_fold(result, tables):
    features = to_matrix(tables.with_profit)
    profit = tables.with_profit.profit.to_numpy()
    folds = tables.with_profit.index.to_numpy() % 5
    predictors = {
        "ridge": brute_force.ridge_values,
        "baseline": lambda train, targets, test: targets.mean(),
    }
    errors = {
        name: brute_force.predict_out_of_fold(features, profit, folds, fn) - profit
        for name, fn in predictors.items()
    }
    assert len(result) == 10
    for row in result.itertuples():
        mse = np.mean(errors[row.model][folds == row.fold] ** 2)
        expected = (
            (folds == row.fold).sum(),
            mse,
            1 - mse / profit[folds == row.fold].var(),
        )
        assert (row.n_rows, row.mse, row.r2) == approx(expected, rel=1e-8, abs=1e-10)


@job(learners.fit_ridge_classifier)
def test_ridge_classifier_matches_reference(result, tables):
    train, test = tables.standardized
    expected = brute_force.ridge_values(train, 2.0 * tables.labels - 1, test)
    assert result.sort_values("row_id").margin.to_numpy() == approx(expected, abs=1e-9)


@job(learners.regression_ensemble)
def test_regression_ensemble_meets_ridge_baseline_mse(result, tables):
    result = result.sort_values("row_id")
    profit = tables.with_profit.profit.to_numpy()
    assert (result.profit == profit).all() and np.ptp(result.fold.value_counts()) <= 1
    assert np.allclose(
        result.prediction, (result.forest_value + result.boosting_value) / 2
    )
    ridge_predictions = brute_force.predict_out_of_fold(
        to_matrix(tables.with_profit),
        profit,
        result.fold.to_numpy(),
        brute_force.ridge_values,
    )
    assert (
        np.mean((result.prediction - profit) ** 2)
        <= np.mean((ridge_predictions - profit) ** 2) + 0.1 * profit.var()
    )


@job(learners.knn_join_approx)
def test_approximate_knn_join_has_high_recall(result, tables):
    points, queries = brute_force.standardize(
        to_matrix(tables.loans), to_matrix(tables.new)
    )
    neighbours = result.pivot(index="row_id", columns="position", values="neighbour_id")
    assert (
        neighbours.shape == (len(queries), 5)
        and (neighbours.nunique(axis=1) == 5).all()
    )
    distances = result.pivot(
        index="row_id", columns="position", values="distance"
    ).to_numpy()
    neighbour_indices = tables.loans.index.get_indexer(
        neighbours.to_numpy().ravel()
    ).reshape(-1, 5)
    assert np.allclose(
        distances, np.linalg.norm(points[neighbour_indices] - queries[:, None], axis=2)
    )
    assert (np.diff(distances) > -1e-9).all()
    kth_distances = np.array(
        [
            np.partition(np.linalg.norm(points - query, axis=1), 4)[4]
            for query in queries
        ]
    )
    assert np.mean(distances <= kth_distances[:, None] + 1e-9) >= 0.9
