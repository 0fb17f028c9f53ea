"""Test that values derivable at read time are not shuffled or materialized."""

from foldwise.operators.learning import category_means
from foldwise.operators.learning.examples import Examples, FeatureLayout
from foldwise.operators.tables.sampling import fold_from_key
from foldwise.runtime import create_small_df


def test_one_hot_features_are_derived_on_read(spark):
    categories = ["a", "b", "c", "unseen", "NA", None]
    df = create_small_df(
        spark, enumerate(categories), "row_id bigint, kind string"
    ).selectExpr("*", "7 AS x", "0 AS label")
    layout = FeatureLayout(["x"], {"kind": categories[:3]})
    examples = Examples.of_table(df, layout)
    expected = dict(
        enumerate([[7, 1, 0, 0], [7, 0, 1, 0], [7, 0, 0, 1], *[[7, 0, 0, 0]] * 3])
    )
    assert [row.features for row in examples.stored.collect()] == [[7]] * 6
    assert dict(examples.rows.select("row_id", "features").collect()) == expected
    assert dict(df.select("row_id", layout.features()).collect()) == expected


def test_single_task_target_means_are_materialized_in_features(table, monkeypatch):
    materialized_schemas = []

    def spy_materialize(df, materialize=category_means.materialize):
        materialized_schemas.append(dict(df.dtypes))
        return materialize(df)

    monkeypatch.setattr(category_means, "materialize", spy_materialize)
    examples = Examples.of_table(table, FeatureLayout(["full"], {"many": ()}))
    encoded_df = category_means.FoldTargetStatistics(
        examples, fold_from_key("row_id", 2)
    ).encoded_rows()
    assert (
        materialized_schemas[-1] == dict(encoded_df.dtypes)
        and len(encoded_df.first().features) == 4
    )
