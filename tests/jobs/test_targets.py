"""Test selection jobs for multiclass, regression, fairness and raw-table inputs using the stored tables."""

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from examples import own_learner
from foldwise.functions.missing import NULL_STRINGS
from foldwise.plans.models import feature_selection
from foldwise.plans.tables import preparation
from tests.support import brute_force
from tests.support.frames import job
from tests.support.tables import NUMERIC, Tables, to_matrix


@pytest.fixture(scope="module")
def tables(request, test_data) -> Tables:
    return Tables(Path(request.config.getoption("--tables") or test_data / "sf0.01"))


def get_train_and_test_lots(tables, target, classes):
    """Return the train and test lots, filtered to rows whose target is in `classes`."""
    test_df = (
        tables.read("new_lots")
        .drop_duplicates("row_id")
        .merge(tables.read("lot_outcomes"))
    )
    return (
        df[df[target].isin(classes)].set_index("row_id")
        for df in (tables.read("lots"), test_df)
    )


def assign_quintile_bins(values: np.ndarray, reference: np.ndarray) -> np.ndarray:
    return (
        np.quantile(reference, [0.2, 0.4, 0.6, 0.8]).round(6)
        <= values.round(6)[:, None]
    ).sum(axis=1)


@job(own_learner.validate_own_learner)
def test_custom_learner_uses_same_preprocessing_and_folds(result, tables):
    def predict_centroid_scores(train, labels, test):
        neg_dist, pos_dist = (
            np.linalg.norm(test - train[labels == label].mean(axis=0), axis=1)
            for label in (0, 1)
        )
        return neg_dist / (neg_dist + pos_dist)

    result, folds = result.sort_values("row_id"), tables.labelled.index.to_numpy() % 5
    expected = brute_force.predict_out_of_fold(
        to_matrix(tables.labelled), tables.labels, folds, predict_centroid_scores
    )
    assert np.allclose(result.own_score, expected)
    custom_auc, best_auc = (
        brute_force.auc(tables.labels, result[name].to_numpy())
        for name in ("own_score", "winner_score")
    )
    assert best_auc >= max(custom_auc, tables.logistic_cv_auc - 0.02) and (
        result.own_position[0] == 1
    ) == (best_auc == custom_auc)


@job(feature_selection.select_regression_features)
def test_mutual_information_with_profit_matches_reference(result, tables):
    result = result.set_index("column_name").loc[NUMERIC]
    features = to_matrix(tables.with_profit)
    profit = tables.with_profit.profit.to_numpy()
    for name, values in zip(
        NUMERIC,
        np.where(np.isnan(features), np.nanmedian(features, axis=0), features).T,
    ):
        joint = pd.crosstab(
            assign_quintile_bins(values, values),
            assign_quintile_bins(profit, profit),
            normalize=True,
        ).to_numpy()
        independent = np.outer(joint.sum(axis=1), joint.sum(axis=0))[joint > 0]
        assert result.mutual_info[name] == approx(
            joint[joint > 0] @ np.log(joint[joint > 0] / independent), abs=1e-9
        )
    assert (
        result.importance.sum() == approx(1)
        and result.info_selected.sum() == result.forest_selected.sum() == 9
    )
    assert result.forest_position[result.mutual_info.idxmax()] <= 4


@job(preparation.apply_treatments)
def test_encoded_features_match_reference(result, tables):
    for (name, encoding), group in result.sort_values("row_id").groupby(
        ["column_name", "treatment"]
    ):
        if name in NUMERIC:
            train, test = (
                pd.Series(to_matrix(df, [name])[:, 0])
                for df in (tables.labelled, tables.new)
            )
            train, test = train.fillna(train.median()), test.fillna(train.median())
        else:
            train, test = (
                df[name].mask(df[name].isin(NULL_STRINGS))
                for df in (tables.labelled, tables.new)
            )
        freqs = train.value_counts(normalize=True).sort_index()
        if encoding == "integer":
            test = np.where(test.isna(), -2, freqs.index.get_indexer(test))
        elif encoding != "numeric":
            test = (
                test.map(freqs).fillna(0)
                if encoding == "frequency"
                else assign_quintile_bins(test.to_numpy(), train)
            )
        assert np.allclose(group.value, test), name
