"""Test that a high-cardinality column does not force shuffle joins for the other columns."""

from foldwise.operators.learning.category_means import FoldTargetStatistics
from foldwise.operators.learning.examples import Examples, FeatureLayout
from foldwise.operators.relational import joins
from foldwise.operators.tables.sampling import fold_from_key


def test_only_high_cardinality_column_uses_shuffle_join(table, monkeypatch):
    monkeypatch.setattr(
        "foldwise.operators.learning.examples._CELLS_IN_ONE_PARTITION", 100
    )
    examples = Examples.of_table(
        table, FeatureLayout(["full"], {"few": (), "many": ()})
    )
    target_stats = FoldTargetStatistics(examples, fold_from_key("row_id", 2))
    shuffled_columns = []

    def spy_salted_join(df, lookup_df, *args, join=joins._salted_join):
        shuffled_columns.append(lookup_df.columns[-1])
        return join(df, lookup_df, *args)

    def collect_with_partition_ids() -> list:
        return (
            target_stats.encoded_rows()
            .selectExpr("spark_partition_id()", "row_id", "fold", "features")
            .collect()
        )

    broadcast_result = collect_with_partition_ids()
    monkeypatch.setattr(joins, "_salted_join", spy_salted_join)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10_000)
    assert collect_with_partition_ids() == broadcast_result
    assert shuffled_columns == ["_means_1"]
