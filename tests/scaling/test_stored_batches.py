"""Logistic regression converts rows to batches once and reuses them across iterations."""

from pyspark.sql.functions import col
from pytest import approx

from foldwise.operators.learning import examples
from foldwise.operators.learning.configs import Config
from foldwise.operators.learning.examples import Examples
from foldwise.operators.learning.folds import FoldedExamples
from foldwise.operators.learning.validation import (
    CachingCrossValidator,
    build_fit_specs,
)

CONFIGS = [Config("logistic", "logistic"), Config("bayes", "naive_bayes")]


def test_large_input_is_converted_once_without_changing_scores(table, monkeypatch):
    examples_df = table.selectExpr(
        "few AS task", "int(row_id)", "label", "array(full, gappy) AS features"
    )
    conversion_flags = []

    def spy_map_in_arrow(df, *args, map_in_arrow=type(table).mapInArrow):
        conversion_flags.append("features" in df.columns)
        return map_in_arrow(df, *args)

    def compute_scores() -> dict:
        data = FoldedExamples(Examples(examples_df), col("row_id") % 4 - 1)
        fit_specs = build_fit_specs(
            [
                split
                for split in data.training_sets
                if split.task != "1" and split.fold != 2
            ],
            CONFIGS,
        )
        return {
            (row.task, row.fold, row.name, row.row_id): row.score
            for row in CachingCrossValidator(data).predict(fit_specs).collect()
        }

    baseline_scores = compute_scores()
    monkeypatch.setattr(examples, "_CELLS_WORTH_A_COPY", 0, raising=False)
    monkeypatch.setattr(type(table), "mapInArrow", spy_map_in_arrow)
    assert len(baseline_scores) == 600 and compute_scores() == approx(
        baseline_scores, rel=1e-10
    )
    assert sum(conversion_flags) == 1 and len(conversion_flags) > 3
