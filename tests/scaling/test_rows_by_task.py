"""Test that a task's splits avoid rescanning the rows of all tasks."""

from foldwise.operators.learning import examples
from foldwise.operators.learning.examples import Examples
from foldwise.operators.learning.folds import FoldedExamples
from foldwise.operators.tables.sampling import fold_from_key


def test_task_rows_are_materialized_once_and_preserve_partitioning(table, monkeypatch):
    monkeypatch.setattr(examples, "_CELLS_IN_ONE_PARTITION", 200)
    tasks_df = table.selectExpr(
        "few AS task", "row_id", "label", "array(full, gappy) AS features"
    )
    data = FoldedExamples(Examples(tasks_df), fold_from_key("row_id", 2))
    materialized_dfs = []

    def spy_materialize(df, materialize=examples.materialize):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    def collect_with_partition_ids() -> list:
        splits = [split for split in data.validation_splits() if split.task != "1"]
        return [
            data.training_rows(split).selectExpr("spark_partition_id()", "*").collect()
            for split in splits
        ]

    full_scan_result = collect_with_partition_ids()
    monkeypatch.setattr(examples, "_CELLS_WORTH_A_COPY", 0, raising=False)
    monkeypatch.setattr(examples, "materialize", spy_materialize)
    assert collect_with_partition_ids() == full_scan_result
    assert [df.count() for df in materialized_dfs] == [200, 200]
