"""Test jobs on stored predictions and trials that have no SQL equivalent."""

import ast
import math
import re
from collections import Counter
from statistics import NormalDist

import numpy as np
import pandas as pd
from pytest import approx

from foldwise.plans.experiments import parameters, searches
from foldwise.plans.predictions import ensembles, reports
from tests.support import brute_force
from tests.support.frames import job


@job(ensembles.choose_ensemble)
def test_choose_ensemble_selects_first_candidate_with_best_score(result, tables):
    candidate_order = [
        "best",
        "average",
        "logistic_c1",
        "logistic_c01",
        "forest",
        "network",
    ]
    for dataset, base_scores in tables.cases().items():
        labels, holdout = (
            base_scores.index.get_level_values("label"),
            base_scores.index.get_level_values("fold") == 0,
        )
        dataset_df = result[result.dataset == dataset].set_index("candidate")
        if min(labels[holdout].nunique(), labels[~holdout].nunique()) < 2:
            assert dataset_df.empty
            continue
        accuracies = base_scores[holdout].apply(
            lambda scores: brute_force.balanced_accuracy(labels[holdout], scores)
        )
        scores = base_scores[
            (-accuracies.round(9)).sort_values(kind="stable").index[:5]
        ].to_numpy()
        stacked_scores = (
            brute_force.logistic_scores(
                scores[~holdout], labels[~holdout], scores[holdout], c=c
            )
            for c in (1, 0.1)
        )
        candidates = [scores[holdout, 0], scores[holdout].mean(axis=1), *stacked_scores]
        actual = dataset_df.balanced_accuracy[candidate_order]
        assert list(actual[:4]) == approx(
            [
                brute_force.balanced_accuracy(labels[holdout], candidate)
                for candidate in candidates
            ]
        )
        assert list(dataset_df.index[dataset_df.chosen]) == [actual.idxmax()] and set(
            dataset_df.n_holdout
        ) == {holdout.sum()}
        assert holdout.sum() < 1_000 or actual[2:].min() >= actual["average"] - 0.05


@job(ensembles.stack_models)
def test_meta_model_predicts_out_of_fold(result, tables):
    assert len(result) == sum(map(len, tables.cases().values()))
    for dataset, scores in tables.cases().items():
        labels, folds = (
            scores.index.get_level_values(name) for name in ("label", "fold")
        )
        actual = (
            result[result.dataset == dataset]
            .set_index(scores.index.names)
            .probability[scores.index]
            .to_numpy()
        )
        for fold in folds.unique():
            is_train, expected = folds != fold, np.nan
            if labels[is_train].nunique() == 2:
                expected = brute_force.logistic_scores(
                    scores[is_train].to_numpy(),
                    labels[is_train],
                    scores[~is_train].to_numpy(),
                )
            assert np.allclose(actual[~is_train], expected, atol=1e-7, equal_nan=True)


@job(reports.fold_auc_approx)
def test_approximate_auc_is_close_to_exact_auc(result, tables):
    groups = tables.predictions.groupby(["dataset", "model", "fold"])
    assert len(result) == len(groups)
    for row in result.itertuples():
        group = groups.get_group((row.dataset, row.model, row.fold))
        assert (row.n_positive, row.n_negative) == (
            group.label.sum(),
            len(group) - group.label.sum(),
        )
        if group.label.nunique() == 1:
            assert math.isnan(row.auc)
        else:
            assert row.auc == approx(
                brute_force.auc(group.label, group.score), abs=0.0015
            )
            assert group.score.nunique() > 1 or row.auc == 0.5


def signed_rank_tails(differences: np.ndarray) -> tuple[float, float, float]:
    """Return the Wilcoxon positive rank sum (W+) and its inclusive upper- and lower-tail p-values."""
    n = len(differences)
    ranks = pd.Series(np.abs(differences)).rank()
    w_plus = ranks[differences > 0].sum()
    ties = ranks.value_counts()
    if n > 50 or ties.max() > 1:
        variance = n * (n + 1) * (2 * n + 1) / 24 - (ties**3 - ties).sum() / 48
        z = (w_plus - n * (n + 1) / 4) / math.sqrt(variance)
        return w_plus, NormalDist().cdf(-z), NormalDist().cdf(z)
    rank_sum_counts = Counter([0])
    for rank in range(1, n + 1):
        rank_sum_counts += Counter(
            {rank_sum + rank: count for rank_sum, count in rank_sum_counts.items()}
        )
    p_upper = (
        sum(count for rank_sum, count in rank_sum_counts.items() if rank_sum >= w_plus)
        / 2**n
    )
    return w_plus, p_upper, 1 - p_upper + rank_sum_counts[w_plus] / 2**n


@job(searches.wilcoxon_methods)
def test_wilcoxon_signed_rank_matches_reference(result, tables):
    expected = {}
    for key, group in tables.full_data_trials.groupby(["dataset", "model"]):
        pairs = list(
            zip(
                group.score[group.method == "bayes"],
                group.score[group.method == "random"],
            )
        )
        differences = np.array(
            [diff for bayes, random in pairs if (diff := round(bayes - random, 9))]
        )
        if n := len(differences):
            w_plus, p_upper, p_lower = signed_rank_tails(differences)
            expected[key] = (
                n,
                w_plus,
                n * (n + 1) / 2 - w_plus,
                p_upper,
                min(1, 2 * p_upper, 2 * p_lower),
            )
        elif pairs:
            expected[key] = 0, 0, 0, np.nan, np.nan
    assert len(result) == len(expected)
    for dataset, model, *values in result.itertuples(index=False):
        assert values == approx(expected[dataset, model], abs=1.1e-9, nan_ok=True)


@job(searches.score_distribution)
def test_histograms_and_kernel_densities_match_reference(result, tables):
    groups = {
        key: group.to_numpy()
        for key, group in tables.full_data_trials.groupby(["model", "method"]).score
    }
    assert len(result) == 520 * sum(np.ptp(scores) > 0 for scores in groups.values())
    for (model, method, kind), curve in result.sort_values("point").groupby(
        ["model", "method", "kind"]
    ):
        scores = groups[model, method]
        if kind == "histogram":
            bins = np.minimum(
                np.round(20 * (scores - scores.min()) / np.ptp(scores), 9).astype(int),
                19,
            )
            assert list(curve.n_scores) == list(np.bincount(bins, minlength=20))
            assert np.allclose(
                curve.x, np.linspace(scores.min(), scores.max(), 21)[:-1]
            )
        else:
            grid = np.linspace(scores.min() - 0.05, scores.max() + 0.05, 500)
            bandwidth = scores.std(ddof=1) / len(scores) ** 0.2
            density = np.exp(-(((grid[:, None] - scores) / bandwidth) ** 2) / 2).mean(
                axis=1
            ) / (bandwidth * math.sqrt(math.tau))
            assert (
                np.allclose(curve.x, grid)
                and np.abs(curve.density - density).max() <= 0.001 * density.max()
            )


def literal_settings(text: str | None) -> dict | None:
    """Parse a Python dict literal into {name: (kind, number, text)}, or return None if invalid or unsupported."""
    try:
        values = ast.literal_eval(re.sub(r"np\.(?:float|int)64", "", text or ""))
    except (SyntaxError, ValueError):
        return None
    params = {}
    for name, value in values.items():
        if value is None:
            params[name] = "none", None, None
        elif isinstance(value, (bool, str)):
            params[name] = (
                "text" if isinstance(value, str) else "boolean",
                None,
                str(value),
            )
        elif isinstance(value, (int, float)) and math.isfinite(value):
            params[name] = "number", value, None
        else:
            return None
    return params


@job(parameters.expand_trial_params)
def test_trial_params_are_parsed_as_python_literals(arrow_result, tables, written):
    trials = tables.read("trials")
    expected = dict(zip(trials.trial_id, map(literal_settings, trials.params)))
    parsed, keys = {}, {}
    for trial_id, param, *value, key in map(dict.values, arrow_result.to_pylist()):
        parsed.setdefault(trial_id, {})[param] = tuple(value)
        assert keys.setdefault(trial_id, key) == key
    assert parsed == {
        trial_id: params for trial_id, params in expected.items() if params
    }
    pairs = {
        (keys[trial_id], frozenset(params.items()))
        for trial_id, params in parsed.items()
    }
    assert (
        len(pairs)
        == len({key for key, _ in pairs})
        == len({params for _, params in pairs})
    )
    unparseable_ids = [
        trial_id for trial_id, params in expected.items() if params is None
    ]
    assert sorted(pd.read_parquet(written / "unreadable").trial_id) == sorted(
        unparseable_ids
    )


@job(searches.union_trials)
def test_unions_trials_with_different_schemas(result, tables):
    log_trials = result[result.origin == "log"]
    file_trials = result[result.origin == "file"]
    assert sorted(log_trials.trial_id) == sorted(
        tables.read("trials").trial_id.unique()
    )
    assert log_trials.file_path.isna().all() and file_trials.trial_id.isna().all()
    assert (
        len(file_trials)
        and not file_trials.duplicated(["file_path", "iteration"]).any()
    )
