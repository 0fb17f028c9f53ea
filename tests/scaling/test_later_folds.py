"""Test that warm-starting logistic regression from an earlier fold saves passes without leaking data."""

import pytest
from pytest import approx

from foldwise.operators.learning.configs import Config
from foldwise.operators.learning.examples import Examples, FeatureLayout
from foldwise.operators.learning.families import fit_all_or_raise
from foldwise.operators.learning.folds import FoldedExamples
from foldwise.operators.learning.validation import build_fit_specs
from foldwise.operators.tables.sampling import fold_from_key


@pytest.mark.parametrize("l1_ratio, has_one_minimum", [(0.4, True), (1.0, False)])
def test_later_fold_matches_cold_start_model(
    table, monkeypatch, l1_ratio, has_one_minimum
):
    pass_counts = []

    def spy_totals(data, requests, totals=FoldedExamples.totals):
        pass_counts[-1] += 1
        return totals(data, requests)

    def fit_coefficients(data, fit) -> list[float]:
        pass_counts.append(0)
        (model,) = fit_all_or_raise(data, [fit])
        return [model.intercept, *model.weights]

    monkeypatch.setattr(FoldedExamples, "totals", spy_totals)
    df = table.selectExpr("*", "11 * label + full AS telling")
    examples = Examples.of_table(df, FeatureLayout(["telling", "gappy"]))
    warm_data, cold_data = (
        FoldedExamples(examples, fold_from_key("row_id", 5)) for _ in range(2)
    )
    first, second = build_fit_specs(
        warm_data.validation_splits()[:2],
        [Config("logistic", "logistic", {"l1_ratio": l1_ratio})],
    )
    fit_coefficients(warm_data, first)
    assert fit_coefficients(warm_data, second) == approx(
        fit_coefficients(cold_data, second), abs=1e-8
    )
    assert (
        pass_counts[1] < pass_counts[2]
        if has_one_minimum
        else pass_counts[1] == pass_counts[2]
    )
