"""Test profiling, sampling and feature engineering jobs that have no SQL equivalent."""

import math

import numpy as np
import pandas as pd
from pytest import approx

from foldwise.functions.missing import NULL_STRINGS
from foldwise.plans import inputs
from foldwise.plans.tables import cleaning, features, preparation, profiling, sampling
from tests.support import brute_force
from tests.support.frames import job, read_csv_folder
from tests.support.tables import NUMERIC, to_matrix


def wide(
    result: pd.DataFrame, columns: str = "column_name", values: str = "value"
) -> pd.DataFrame:
    return result.pivot(index="row_id", columns=columns, values=values)


@job(profiling.landmark_profiles)
def test_landmark_profiles_match_reference(result, tables):
    tasks = tables.labelled_tasks()
    assert sorted(result.dataset) == sorted(tasks)
    for row in result.itertuples():
        raw, labels = tasks[row.dataset]
        scaled = brute_force.standardize(raw, raw, np.nanmean)[0]
        folds = np.arange(len(labels)) % 3
        variances = np.linalg.svd(scaled, compute_uv=False) ** 2
        assert row.n_rows == len(labels)
        assert row.pca_ratio == approx(
            ((variances.cumsum() < 0.95 * variances.sum()).sum() + 1) / raw.shape[1]
        )
        assert 0 < row.mean_mi < math.log(2) and 0.49 <= row.stump_score <= 1

        log_odds = brute_force.predict_out_of_fold(
            raw, labels, folds, brute_force.gaussian_log_odds, np.nanmean
        )
        assert row.bayes_score == approx(
            brute_force.balanced_accuracy(labels, brute_force.sigmoid(log_odds)),
            abs=0.03,
        )
        distances = brute_force.distances(scaled[:2_000], scaled[:2_000])
        nearest = np.where(
            folds[:2_000, None] == folds[:2_000], np.inf, distances
        ).argmin(axis=1)
        assert row.nn_score == approx(
            brute_force.balanced_accuracy(labels[:2_000], labels[nearest]), abs=0.1
        )


@job(cleaning.filter_anomalies)
def test_isolation_forest_removes_rows_with_highest_anomaly_scores(
    result, tables, written
):
    ranked = result.sort_values(["anomaly_score", "row_id"], ascending=[False, True])
    assert list(ranked.removed) == [
        rank < len(ranked) // 50 for rank in range(len(tables.loans))
    ]
    assert set(pd.read_parquet(written / "remaining").row_id) == set(
        ranked.row_id[~ranked.removed]
    )

    scores = result.sort_values("row_id").anomaly_score.to_numpy()
    scaled = brute_force.standardize(to_matrix(tables.loans), to_matrix(tables.loans))[
        0
    ]
    assert ((scores > 0) & (scores <= 1)).all()
    assert np.median(scores[(np.abs(scaled) > 4).any(axis=1)]) > np.quantile(
        scores, 0.85
    )
    assert (
        pd.Series(scores).groupby([row.tobytes() for row in scaled]).nunique() == 1
    ).all()


@job(features.pca_features)
def test_pca_components_match_svd(result, tables):
    for dataset, (_, raw) in tables.tasks.items():
        scaled = brute_force.standardize(raw, raw, np.nanmean)[0]
        dataset_df = result[result.dataset == dataset]
        _, singular_values, axes = np.linalg.svd(scaled, full_matrices=False)
        if singular_values.max() < 1e-9:
            assert dataset_df.empty
            continue
        var_ratios = singular_values**2 / (singular_values**2).sum()
        n_components = (var_ratios.cumsum() < 0.999).sum() + 1
        assert dataset_df.groupby(
            "component"
        ).variance_share.first().to_numpy() == approx(var_ratios[:n_components])
        projected = wide(dataset_df, "component").to_numpy()
        loadings = (
            axes[:n_components]
            * np.sign((projected * (scaled @ axes[:n_components].T)).sum(axis=0))[
                :, None
            ]
        )
        assert np.allclose(projected, scaled @ loadings.T, atol=1e-7)
        assert loadings.max(axis=1) == approx(np.abs(loadings).max(axis=1))


def yeo_johnson(values: np.ndarray, power: float) -> np.ndarray:
    exponent = np.where(values >= 0, power, 2 - power)
    base = 1 + np.abs(values)
    return np.sign(values) * np.where(
        exponent == 0, np.log(base), (base**exponent - 1) / (exponent + (exponent == 0))
    )


@job(preparation.scale_power)
def test_power_transform_maximises_log_likelihood(result, tables):
    for name, group in result.sort_values("row_id").groupby("column_name"):
        non_null = (
            pd.Series(to_matrix(tables.loans, [name]).ravel()).dropna().to_numpy()
        )
        (power,) = group.power.unique()
        grid = np.arange(-2_000, 2_001) / 1_000
        mean_signed_log = (np.sign(non_null) * np.log1p(np.abs(non_null))).mean()
        log_likelihoods = [
            (lmbda - 1) * mean_signed_log - np.log(yeo_johnson(non_null, lmbda).std())
            for lmbda in grid
        ]
        assert power == approx(grid[np.argmax(log_likelihoods)], abs=0.001)
        train = yeo_johnson(non_null, power)
        test = yeo_johnson(to_matrix(tables.new, [name]).ravel(), power)
        assert group.value.to_numpy() == approx(
            (test - train.mean()) / train.std(), abs=1e-7, nan_ok=True
        )


@job(preparation.prepare_train_test)
def test_preprocessing_is_fitted_on_train_split_only(result, tables, written):
    is_train = result.groupby("row_id").split.agg(
        lambda splits: set(splits) == {"train"}
    )
    for _, class_is_train in is_train.groupby(tables.labelled.label):
        assert abs((~class_is_train).sum() - len(class_is_train) / 4) <= 1
    raw = to_matrix(tables.labelled)
    mins = np.nanmin(raw[is_train], axis=0)
    ranges = np.nanmax(raw[is_train], axis=0) - np.nanmin(raw[is_train], axis=0)
    assert np.allclose(
        wide(result)[NUMERIC],
        (raw - mins) / np.where(ranges == 0, 1, ranges),
        equal_nan=True,
    )

    categories = tables.labelled[["purpose", "housing", "savings", "sex"]].mask(
        lambda df: df.isin(NULL_STRINGS)
    )
    for name, values in categories.items():
        assert (wide(result)[name] == values.isin(values[is_train].dropna())).all()
    train = read_csv_folder(written / "train")
    test = read_csv_folder(written / "test")
    assert list(train.columns) == list(test.columns) and len(train) == is_train.sum()
    assert len(train.columns) == len(NUMERIC) + categories[is_train].nunique().sum() + 1


@job(sampling.assign_folds)
def test_folds_are_balanced_and_shuffled(result, tables):
    (n_folds,) = result.n_folds.unique()
    assert sorted(result.row_id) == list(tables.labelled.index)
    for folds in [
        result.plain_fold,
        *(group for _, group in result.stratified_fold.groupby(result.label)),
    ]:
        assert (
            sorted(folds.unique()) == list(range(n_folds))
            and np.ptp(folds.value_counts()) <= 1
        )
    fold_diffs = np.diff(result.sort_values("row_id").plain_fold) % n_folds
    assert np.bincount(fold_diffs).max() < 1.5 * len(fold_diffs) / n_folds


@job(sampling.stratified_subsample)
def test_nested_samples_have_exact_class_sizes(result, tables):
    assert sorted(result.row_id) == sorted(
        tables.read("task_rows").dropna(subset="label").row_id
    )
    for _, group in result.groupby(["dataset", "label"]):
        for percent in sampling.SAMPLE_PERCENTS:
            assert (group.smallest_percent <= percent).sum() == len(
                group
            ) * percent // 100


@job(profiling.refine_roles)
def test_refine_roles_reports_exact_gini_and_valid_encodings(result, tables):
    result = result.set_index("column_name")
    assert sorted(result.index) == sorted(inputs.FEATURES)
    for name, values in zip(NUMERIC, to_matrix(tables.labelled).T):
        not_null = ~np.isnan(values)
        gini = abs(2 * brute_force.auc(tables.labels[not_null], values[not_null]) - 1)
        assert (result.raw_gini[name], result.n_distinct[name]) == approx(
            (gini, len(set(values[not_null]))), abs=1e-9
        )
    assert result.treatment["debt_ratio"] == "numeric"
    assert set(result.treatment[list(inputs.CATEGORY_FEATURES)]) <= {
        "integer",
        "frequency",
    }


@job(cleaning.drop_useless_columns)
def test_drops_uninformative_columns_and_preserves_rows(result, tables):
    assert len(result) == len(tables.loans)
    assert {"row_id", "defaulted", "income", "housing", "opened_on"} <= set(
        result.columns
    )
    assert not {"legacy_code", "full_name"} & set(result.columns)


@job(profiling.profile_columns_approx)
def test_approximate_profiles_are_within_error_bounds(result, tables):
    groups = dict(list(tables.read("bench_results").groupby("dataset_id")))
    assert len(result) == 3 * len(groups)
    for row in result.itertuples():
        values = pd.Series(to_matrix(groups[row.dataset_id], [row.column_name]).ravel())
        assert (row.n_values, row.n_missing) == (values.count(), values.isna().sum())
        assert (row.minimum, row.maximum) == approx(
            (values.min(), values.max()), nan_ok=True
        )
        assert row.n_distinct == approx(values.nunique(), rel=0.05, abs=2)
        for quantile, estimate in {0.25: row.q1, 0.5: row.median, 0.75: row.q3}.items():
            assert (values < estimate).sum() <= (quantile + 0.01) * row.n_values + 1
            assert (values <= estimate).sum() >= (quantile - 0.01) * row.n_values - 1
