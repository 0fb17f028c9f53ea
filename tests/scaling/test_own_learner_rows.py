"""Test that custom learners share one preprocessed DataFrame per fold."""

from foldwise.operators.learning.configs import CUSTOM_FAMILY, Config
from foldwise.operators.learning.examples import Examples, FeatureLayout
from foldwise.operators.learning.families import try_fit_all
from foldwise.operators.learning.folds import FoldedExamples
from foldwise.operators.learning.validation import build_fit_specs
from foldwise.operators.tables.sampling import fold_from_key


def test_custom_learners_share_cache_that_is_unpersisted_after_fit(table):
    training_dfs, observations = [], []

    class SpyLearner:
        def fit(self, df):
            training_dfs.append(df)
            observations.append(
                (df.storageLevel.useMemory, df.filter("few = '0'").count())
            )

    data = FoldedExamples(
        Examples.of_table(table, FeatureLayout(["full"]), keep=["few"]),
        fold_from_key("row_id", 2),
    )
    try_fit_all(
        data,
        build_fit_specs(
            data.validation_splits(),
            [Config(name, CUSTOM_FAMILY, learner=SpyLearner()) for name in "ab"],
        ),
    )
    assert observations == [(True, 100)] * 4 and len(set(map(id, training_dfs))) == 2
    assert not any(df.storageLevel.useMemory for df in training_dfs)
