"""Boosting checkpoints to shared storage only when the number of rounds exceeds the threshold."""

from foldwise.operators.learning import mllib
from foldwise.operators.learning.configs import Config, FitSpec
from foldwise.operators.learning.examples import Examples, FeatureLayout
from foldwise.operators.learning.families import fit_all_or_raise
from foldwise.operators.learning.fitting import FULL_TABLE_SPLIT
from foldwise.operators.learning.folds import FoldedExamples


def test_short_boosting_skips_checkpointing_without_changing_scores(table, monkeypatch):
    data = FoldedExamples(Examples.of_table(table, FeatureLayout(["full", "gappy"])))
    fit_specs = [
        FitSpec(
            FULL_TABLE_SPLIT,
            Config("boosting", "boosting", {"n_estimators": 11, "max_depth": 1}),
        )
    ]
    (uncheckpointed_fit,) = fit_all_or_raise(data, fit_specs)
    assert uncheckpointed_fit.model.getCheckpointInterval() == -1
    monkeypatch.setattr(mllib, "ROUNDS_WITHOUT_CHECKPOINT", 10)
    (checkpointed_fit,) = fit_all_or_raise(data, fit_specs)
    train_df = data.training_rows(FULL_TABLE_SPLIT)
    assert checkpointed_fit.model.getCheckpointInterval() == 10
    assert (
        uncheckpointed_fit.with_score(train_df).collect()
        == checkpointed_fit.with_score(train_df).collect()
    )
