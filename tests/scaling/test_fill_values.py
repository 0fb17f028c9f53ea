"""Test that medians are computed only for features that need imputation."""

from foldwise.operators.features.elimination import screen_features
from foldwise.operators.learning import preparation


def test_screening_computes_medians_only_for_features_with_nulls(table, monkeypatch):
    positions = []

    def spy_medians(
        values_df, *args, compute_medians=preparation.medians_without_each, **kwargs
    ):
        positions.extend(
            row.pos for row in values_df.select("pos").distinct().collect()
        )
        return compute_medians(values_df, *args, **kwargs)

    monkeypatch.setattr(preparation, "medians_without_each", spy_medians)
    screen_features(table, ["full", "gappy"])
    assert positions == [1]
