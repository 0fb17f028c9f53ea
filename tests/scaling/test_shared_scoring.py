"""Test that a shared scoring pass packs predictions into few rows and matches scoring each model separately."""

from pytest import approx

from foldwise.operators.learning import validation
from foldwise.operators.learning.configs import Config, FitSpec
from foldwise.operators.learning.examples import Examples, FeatureLayout
from foldwise.operators.learning.folds import FoldedExamples
from foldwise.operators.tables.sampling import fold_from_key


def test_fold_predictions_are_materialized_as_one_row(table, monkeypatch):
    materialized_dfs = []

    def spy_materialize(df, materialize=validation.materialize):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(validation, "materialize", spy_materialize)
    data = FoldedExamples(
        Examples.of_table(table, FeatureLayout(["full", "gappy"])),
        fold_from_key("row_id", 3),
    )
    validator = validation.CachingCrossValidator(data)
    fit = FitSpec(data.validation_splits()[1], Config("bayes", "naive_bayes"))
    actual = dict(validator.predict([fit]).select("row_id", "score").collect())
    expected_df = (
        validator.model(fit)
        .with_score(data.held_out_rows(fit.split))
        .select("row_id", "score")
    )
    assert len(actual) == 200 and actual == approx(dict(expected_df.collect()))
    assert [df.count() for df in materialized_dfs] == [1]
