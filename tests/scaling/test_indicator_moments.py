"""Test that fold statistics aggregate one value per row for a one-hot encoded column, regardless of cardinality."""

import numpy as np
from pytest import approx

from foldwise.operators.learning import preparation
from foldwise.operators.learning.examples import Examples, FeatureLayout
from foldwise.operators.learning.fitting import FULL_TABLE_SPLIT
from foldwise.operators.learning.folds import FoldedExamples


def test_zeros_are_counted_for_numeric_but_not_one_hot_features(table, monkeypatch):
    counts = {}

    def spy_collect(df, what, collect=preparation.collect_bounded):
        rows = collect(df, what)
        counts.update((position, count) for _, _, position, count, *_ in rows)
        return rows

    monkeypatch.setattr(preparation, "collect_bounded", spy_collect)
    data = FoldedExamples(
        Examples.of_table(
            table, FeatureLayout(["full"], {"few": ["0", "absent", "1", "2"]})
        )
    )
    preprocessor = data.preparation(FULL_TABLE_SPLIT)
    assert counts == {0: 600, 1: 600, 2: 200, 4: 200, 5: 200, 6: 600, 7: 600}
    assert list(preprocessor.positions) == [0, 1, 3, 4]
    assert list(preprocessor.centre) == approx([np.mean(np.arange(600) % 17), 0, 0, 0])
    assert list(preprocessor.scale) == approx([np.std(np.arange(600) % 17), 1, 1, 1])
